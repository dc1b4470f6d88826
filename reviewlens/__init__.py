"""reviewlens: review-sentiment analytics on Spark.

Reads landed review-API responses, review messages and a historical review corpus,
cleans and featurises review text, trains and evaluates sentiment classifiers, and
scores new reviews in batch or with Structured Streaming.  Every job is a Spark
DataFrame plan; see the README for the list of jobs.
"""

__version__ = "0.1.0"
