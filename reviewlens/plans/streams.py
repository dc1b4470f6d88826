"""Scoring, draining and streaming jobs over the raw message table.

State lives below ``<spark.checkpoint.dir>``: outcome logs, reviews tables and stream
checkpoints, one set per input folder.  Running a job again resumes from that state.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators import ingest as I
from reviewlens.operators import scoring as S
from reviewlens.plans.ingest import build_review_messages
from reviewlens.plans.models import sentiment_model
from reviewlens.session import slug, storage_path
from reviewlens.sources.tables import read_table, stop_word_list, table_path
from reviewlens.streaming import messages as SM
from reviewlens.streaming import review_tables as RT


def _state(spark, job, folder, *rest):
    return storage_path(spark, "state", job, slug(folder), *rest)


def drain(spark, folder, raw, log_path, results_format: str = "parquet"):
    """One run of the batch scoring job over ``raw`` as it is now."""
    model = sentiment_model(spark, folder)
    stop = stop_word_list(spark, folder, "cleaning")
    return S.drain_once(spark, raw, log_path, model, stop, results_format)


def score_review_messages(spark, folder):
    """Score every unconsumed message, append to the results table, return the results table."""
    log = _state(spark, "score_review_messages", folder, "log")
    drain(spark, folder, read_table(spark, folder, "review_messages"), log)
    return S.results(S.read_log(spark, log))


def score_published_reviews(spark, folder, results_format: str = "parquet"):
    """From landed API responses to sentiment: publish the messages of new runs, score those not
    scored yet, and return all results.

    The messages go to a folder of this job's own.  Results are appended in ``results_format``,
    any file format that Spark reads back by schema, such as parquet, orc or json.
    """
    topic = _state(spark, "score_published_reviews", folder, "messages")
    log = _state(spark, "score_published_reviews", folder, f"results-{results_format}")
    I.publish(spark, build_review_messages(spark, folder), topic)
    drain(spark, folder, I.published_messages(spark, topic), log, results_format)
    run_id = F.substring_index("message_id", ":", 1)
    return S.results(S.read_log(spark, log, results_format)).select(
        run_id.cast("bigint").alias("run_id"),
        F.col("message_id").substr(F.length(run_id) + 2, F.length("message_id")).alias("business_id"),
        "position", "title", "review_id", "name", "text", "rating", "sentiment")


def _stream_outcomes(spark, folder, job, model=None, stop=None):
    log = _state(spark, job, folder, "log")
    ckpt = _state(spark, job, folder, "checkpoint")
    SM.run_outcome_stream(spark, table_path(folder, "review_messages"), log, ckpt, model, stop)
    return S.read_log(spark, log)


def stream_flatten_messages(spark, folder):
    return S.results(_stream_outcomes(spark, folder, "stream_flatten_messages"), with_sentiment=False)


def stream_quarantine_messages(spark, folder):
    return S.quarantine(_stream_outcomes(spark, folder, "stream_quarantine_messages"))


def stream_score_messages(spark, folder):
    model = sentiment_model(spark, folder)
    stop = stop_word_list(spark, folder, "cleaning")
    return S.results(_stream_outcomes(spark, folder, "stream_score_messages", model, stop))


def _review_tables(spark, folder):
    """One stream keeps reviews, roll-up and streaks; a job finds done what the others have read."""
    tables = _state(spark, "review_changes", folder, "tables")
    RT.run_review_tables(spark, table_path(folder, "review_messages"), tables,
                         _state(spark, "review_changes", folder, "checkpoint"))
    return tables


def stream_upsert_reviews(spark, folder):
    """The current version of every delivered review."""
    return RT.read_reviews(spark, _review_tables(spark, folder))


def stream_business_rollup(spark, folder):
    """Messages, current reviews and ratings of each business title, corrected as reviews change."""
    return RT.read_rollup(spark, _review_tables(spark, folder))


def stream_negative_streaks(spark, folder, min_reviews: int = 3):
    """Businesses that got at least ``min_reviews`` negative reviews with no positive one between them."""
    return RT.read_streaks(spark, _review_tables(spark, folder), min_reviews)


def hourly_ratings_stream(spark, folder):
    table = _state(spark, "hourly_ratings_stream", folder, "hourly")
    ckpt = _state(spark, "hourly_ratings_stream", folder, "checkpoint")
    SM.run_hourly_stream(spark, table_path(folder, "review_messages"), table, ckpt)
    return SM.read_hourly(spark, table)


def rating_sentiment_agreement(spark, folder):
    from reviewlens.plans.messages import rating_sentiment
    scored = score_review_messages(spark, folder).select("message_id", "position",
                                                         F.col("sentiment").alias("predicted_sentiment"))
    rated = rating_sentiment(spark, folder).select("message_id", "position",
                                                   F.col("sentiment").alias("rating_sentiment"))
    pairs = (rated.join(scored, ["message_id", "position"])
                  .groupBy("rating_sentiment", "predicted_sentiment").agg(F.count("*").alias("n_reviews")))
    totals = pairs.groupBy("rating_sentiment").agg(F.sum("n_reviews").alias("_t"))
    # At most 3 x 3 rows on each side.
    return (pairs.join(F.broadcast(totals), "rating_sentiment")
                 .select("rating_sentiment", "predicted_sentiment", "n_reviews",
                         (F.col("n_reviews") / F.col("_t")).alias("share")))


def business_sentiment_summary(spark, folder):
    from reviewlens.plans.messages import latest_review_versions
    scored = score_review_messages(spark, folder)
    latest = latest_review_versions(spark, folder, write=False).select("review_id", "message_id")
    rows = (scored.join(latest, ["review_id", "message_id"])
                  .groupBy("review_id")
                  .agg(F.min_by(F.struct("title", "sentiment"), "position").alias("r"))
                  .select("review_id", "r.title", "r.sentiment"))

    def n(v):
        return F.count(F.when(F.col("sentiment") == v, 1))
    agg = rows.groupBy("title").agg(F.count("*").alias("n_reviews"), n("Positive").alias("n_positive"),
                                    n("Negative").alias("n_negative"), n("Unknown").alias("n_unknown"))
    pn = F.col("n_positive") + F.col("n_negative")
    return agg.withColumn("share_positive", F.when(pn > 0, F.col("n_positive") / pn))


def business_sentiment_trend(spark, folder):
    """Per business title and publish month: scored delivered reviews and their positive share.

    Reads the scoring job's results (scoring first what is not yet consumed), so the
    trend follows exactly the predictions appended to the results table.
    """
    log = _state(spark, "score_review_messages", folder, "log")
    drain(spark, folder, read_table(spark, folder, "review_messages"), log)
    rows = S.read_log(spark, log).filter(F.col("kind") == "result")
    month = F.trunc(F.to_date("publish_time"), "MM").alias("month")

    def n(v):
        return F.count(F.when(F.col("sentiment") == v, 1))
    agg = rows.groupBy("title", month).agg(F.count("*").alias("n_reviews"), n("Positive").alias("n_positive"),
                                           n("Negative").alias("n_negative"))
    pn = F.col("n_positive") + F.col("n_negative")
    return agg.withColumn("share_positive", F.when(pn > 0, F.col("n_positive") / pn))
