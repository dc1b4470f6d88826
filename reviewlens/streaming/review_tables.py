"""The reviews table, the roll-up by title and streaks of negative reviews, kept current from the message stream.

Each micro-batch appends one folder of changes: the versions of the reviews it delivers, what it adds
to and takes from the totals of each title, the streaks of the days whose reviews it changes, and the ids
of its messages.  Readers merge the changes.
When the changes since the last merged copy have grown to its size, a new merged copy is written, so a
batch never rewrites the table and all merges together write about twice its size.

One write commits all parts of a batch, and a replayed batch writes its own folder again from the state
below it, so stops and restarts leave no trace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import messages as M
from reviewlens.operators import reviews as R
from reviewlens.operators import streaks as ST
from reviewlens.operators.scoring import consumed_ids, publish_day
from reviewlens.sources import versioned as V
from reviewlens.streaming.messages import message_stream, run_batches

CHANGE_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("review_id", T.StringType()), ("title", T.StringType()), ("name", T.StringType()),
        ("text", T.StringType()), ("rating", T.IntegerType()), ("message_id", T.StringType()),
        ("times_seen", T.LongType()), ("first_seen", T.TimestampType()), ("last_seen", T.TimestampType())]]
    + [T.StructField(c, T.LongType()) for c in R.TOTAL_COLUMNS + ["code", "votes", "positives", "part", "written"]]
    + [T.StructField("kind", T.StringType()), T.StructField("publish_date", T.DateType())])

PARTITIONS = ["kind", "publish_date"]
MERGED = "merged="


def _write(parts: dict[str, DataFrame], path: str) -> None:
    """Write the parts as one table partitioned by kind, and by date where a part has one."""
    rows = None
    for kind, part in parts.items():
        part = part.withColumn("kind", F.lit(kind))
        part = part.select(*[(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in CHANGE_SCHEMA.fields])
        rows = part if rows is None else rows.unionByName(part)
    rows.hint("rebalance", *PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)


def _changes(spark: SparkSession, table_path: str, kind: str, below: int | None = None) -> DataFrame:
    """The last merged copy and all changes since, still to be merged; optionally as before batch ``below``."""
    merged = [n for n in V.committed_batches(spark, table_path, MERGED) if below is None or n < below]
    last = merged[-1] if merged else 0
    since = V.read_batches(spark, table_path, CHANGE_SCHEMA, after=last, below=below)
    if merged:
        since = V.read_batches(spark, table_path, CHANGE_SCHEMA, MERGED, after=last - 1, below=last + 1).unionByName(since)
    return since.filter(F.col("kind") == kind)


def read_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """One current row per review id."""
    return R.merge_versions(_changes(spark, table_path, "review").select(*R.LATEST_COLUMNS))


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """Messages, current reviews and ratings of each title."""
    return R.rollup_of_totals(_changes(spark, table_path, "total"))


def read_streaks(spark: SparkSession, table_path: str, min_reviews: int = 3) -> DataFrame:
    """One row per streak of negative reviews of a title."""
    return ST.joined_streaks(ST.latest_runs(_changes(spark, table_path, "run")), min_reviews)


def add_batch(batch: DataFrame, table_path: str, number: int) -> None:
    """Append the changes that a batch of raw messages makes to the tables as they were before it."""
    spark = batch.sparkSession
    days = [r[0] for r in batch.select(publish_day()).distinct().collect()]  # as many as dates
    marks = V.read_batches(spark, table_path, CHANGE_SCHEMA, below=number)
    new = M.dedupe_parsed(batch).join(consumed_ids(marks, days), "message_id", "left_anti")
    # Stored without the payloads, which nothing below reads again.
    parsed = M.parse(new).select("message_id", "publish_time", "title", "average_rating", "_reviews", "valid").persist()
    valid = M.valid_messages(parsed)
    latest = R.latest_versions(M.flatten(valid, keep=("publish_time",))).persist()
    # Only rows of delivered reviews are merged; what follows needs neither texts nor names.
    delivered = latest.drop("text", "name")
    before = R.merge_versions(_changes(spark, table_path, "review", below=number).select(*delivered.columns)
                              .join(latest.select("review_id"), "review_id", "left_semi"))
    after = R.merge_versions(before.unionByName(delivered))
    changed = reduce(DataFrame.unionByName, [rows.select("title", "review_id", "rating", "first_seen", F.lit(sign).alias("sign"))
                                             for rows, sign in ((before, -1), (after, 1))]).persist()
    try:
        totals = R.sum_totals(R.message_totals(valid).unionByName(R.review_totals(changed, F.col("sign"))))
        votes = ST.votes(changed)
        review_days = [r[0] for r in votes.select("publish_date").distinct().collect()]  # as many as dates
        held = _changes(spark, table_path, "vote", below=number).filter(F.col("publish_date").isin(review_days))
        standing = ST.standing_votes(held.select(*ST.VOTE, "votes").unionByName(votes))
        runs = ST.runs_of_days(standing, votes).withColumn("written", F.lit(number))
        ids = parsed.select("message_id", publish_day().alias("publish_date"))
        _write({"review": latest, "total": totals, "vote": votes, "run": runs, "message": ids}, V.batch_path(table_path, number))
    finally:
        changed.unpersist()
        latest.unpersist()
        parsed.unpersist()


def merge_changes(spark: SparkSession, table_path: str) -> bool:
    """Write a merged copy of the tables if the changes since the last one have grown to its size."""
    merged, batches = V.committed_batches(spark, table_path, MERGED), V.committed_batches(spark, table_path)
    last = merged[-1] if merged else 0
    since = [V.batch_path(table_path, n) for n in batches if n > last]
    copy = [V.batch_path(table_path, last, MERGED)] if merged else []
    if len(since) < 2 or V.size_in_bytes(spark, since) < V.size_in_bytes(spark, copy):
        return False
    _write({"review": read_reviews(spark, table_path),
            "total": R.sum_totals(_changes(spark, table_path, "total")),
            "vote": ST.standing_votes(_changes(spark, table_path, "vote")),
            "run": ST.latest_runs(_changes(spark, table_path, "run"))}, V.batch_path(table_path, batches[-1], MERGED))
    return True


def run_review_tables(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> None:
    """Bring all tables up to date with every message that the stream has not seen, then stop."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        add_batch(batch, table_path, epoch_id + 1)
        merge_changes(batch.sparkSession, table_path)
    run_batches(message_stream(spark, source_path, files_per_trigger), each, checkpoint)
