"""Explicit schemas of the inputs and of the review message.

Reading with a declared schema avoids an inference pass over the input and pins the
column types the jobs rely on.
"""

from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("location", T.StructType([
        T.StructField("address1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("term", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REVIEW_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REVIEW_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("subscription_name", T.StringType()),
])

REVIEW_CORPUS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("text", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

TABLES = {
    "businesses": BUSINESSES,
    "search_responses": SEARCH_RESPONSES,
    "review_responses": REVIEW_RESPONSES,
    "review_messages": REVIEW_MESSAGES,
    "review_corpus": REVIEW_CORPUS,
    "score_requests": SCORE_REQUESTS,
    "stop_words": STOP_WORDS,
}

# One review inside a message or a review-lookup response.
REVIEW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("time_created", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
])

# The review message a business is published as.
MESSAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])

# Flat scored review, the row of the results table.
RESULT_COLUMNS = ["message_id", "position", "title", "review_id", "name", "text", "rating", "sentiment"]
