"""The scoring job's per-batch work and its outcome log.

A batch of raw messages produces one *outcome* dataset: a row per scored review
(``kind = 'result'``), per quarantined message (``'quarantine'``) and per valid message
(``'message'``, which marks it consumed even when it holds no reviews).  The batch is
written in one Spark write job into its own folder, which commits atomically, so
results and the record of consumed messages can never disagree: a crash before the
commit leaves nothing, a crash after it leaves everything.  The next batch skips
every message id already in a committed folder, and raw rows are never deleted.

The log is partitioned by kind and publish date.  A redelivered message keeps its publish time, so
a batch compares its messages with the marks of its own dates alone.  Each run of the batch job also
records how many rows of which ids it saw for each date; the next run reads only the dates where that
has changed.  Work and reads thus follow what is new, not the history.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.labels import UNKNOWN, sentiment_name
from reviewlens.functions.text import clean_text
from reviewlens.operators import messages as M
from reviewlens.operators import models as MD
from reviewlens.sources import versioned as V

OUTCOME_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("publish_date", T.DateType()),
])

PARTITIONS = ["kind", "publish_date"]

RESULT_COLUMNS = ["message_id", "position", "title", "review_id", "name", "text", "rating", "sentiment"]


def score_flat(flat: DataFrame, model: PipelineModel, cleaning_stop_words) -> DataFrame:
    """Add ``sentiment``: the model's named prediction, Unknown for NULL or empty cleaned text."""
    if MD.cleans(model):  # the text is cleaned on the way to the prediction
        scored, cleaned = MD.score(model, flat, also=[MD.CLEAN_TEXT]), F.col(MD.CLEAN_TEXT)
    else:
        scored, cleaned = MD.score(model, flat), clean_text("text", cleaning_stop_words)
    sentiment = F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(
        sentiment_name("prediction"))
    return scored.withColumn("sentiment", sentiment).select(*flat.columns, "sentiment")


def outcomes(new_raw: DataFrame, model: PipelineModel | None, cleaning_stop_words=None) -> DataFrame:
    """Outcome rows of a batch of not-yet-consumed raw messages (copies already dropped)."""
    parsed = M.parse(new_raw)
    valid = M.valid_messages(parsed)
    flat = M.flatten(valid, keep=("publish_time",))
    if model is not None:
        flat = score_flat(flat, model, cleaning_stop_words)
    else:
        flat = flat.withColumn("sentiment", F.lit(None).cast("string"))
    results = flat.withColumn("kind", F.lit("result"))
    marks = valid.select("message_id", "publish_time", "title", "average_rating").withColumn(
        "kind", F.lit("message"))
    quarantined = parsed.filter(~F.col("valid")).select(
        "message_id", "publish_time", "data", "reason").withColumn("kind", F.lit("quarantine"))
    both = results.unionByName(marks, allowMissingColumns=True).unionByName(quarantined, allowMissingColumns=True)
    return in_log_form(both.withColumn("publish_date", publish_day()))


def in_log_form(rows: DataFrame) -> DataFrame:
    """The columns of the log; those that ``rows`` lacks are NULL."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in OUTCOME_SCHEMA.fields])


def publish_day() -> Column:
    """The date of ``publish_time``; rows without one share the first day of 1970."""
    return F.coalesce(F.to_date("publish_time"), F.lit("1970-01-01").cast("date"))


def of_days(rows: DataFrame, days: list[date]) -> DataFrame:
    """The raw rows published on ``days``; the range of times also reaches the scan, which skips other files."""
    time = F.col("publish_time")
    first, last = F.lit(min(days)).cast("timestamp"), F.lit(max(days) + timedelta(days=1)).cast("timestamp")
    return rows.filter(time.isNull() | (time >= first) & (time < last)).filter(publish_day().isin(days))


def consumed_ids(log: DataFrame, days: list[date]) -> DataFrame:
    """Ids of the consumed messages among those published on ``days``."""
    return log.filter(F.col("kind").isin("message", "quarantine") & F.col("publish_date").isin(days)).select("message_id")


def unconsumed(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Raw messages (one per id, payload parsed once) not yet recorded in the outcome log."""
    days = [r[0] for r in raw.select(publish_day()).distinct().collect()]  # as many as dates
    return M.dedupe_parsed(raw).join(consumed_ids(log, days), "message_id", "left_anti")


def write_batch(spark: SparkSession, raw: DataFrame, log_path: str, number: int,
                model: PipelineModel | None, cleaning_stop_words=None, fmt: str = "parquet",
                seen_days: dict[str, str] | None = None) -> None:
    """Process the unconsumed messages of ``raw`` into outcome folder ``number`` (overwriting it).

    Only batches numbered below ``number`` count as already consumed, so replaying a
    batch after a crash rewrites the same folder with the same rows.
    """
    log = V.read_batches(spark, log_path, OUTCOME_SCHEMA, below=number, fmt=fmt)
    out = outcomes(unconsumed(raw, log), model, cleaning_stop_words)
    if seen_days is not None:
        seen = spark.createDataFrame([("days", json.dumps(seen_days))], "kind string, data string")
        out = out.unionByName(in_log_form(seen))
    # One file for a small date, several for a large one.
    out.hint("rebalance", *PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).format(fmt).save(
        V.batch_path(log_path, number))


def delivered_days(raw: DataFrame) -> dict[str, str]:
    """For each publish date a mark that changes with the rows delivered for it: one entry per date."""
    ids = F.sum(F.xxhash64("message_id").cast("decimal(38,0)"))
    days = raw.groupBy(publish_day().alias("day")).agg(F.concat_ws(":", F.count("*"), ids).alias("mark"))
    return {str(r.day): r.mark for r in days.collect()}


def drain_once(spark: SparkSession, raw: DataFrame, log_path: str,
               model: PipelineModel | None, cleaning_stop_words=None, fmt: str = "parquet") -> int:
    """Run the batch job once over the raw table as it is now; returns the number of the last batch.

    Payloads are read only for dates with rows that the last run did not see; without any, no batch is written.
    """
    done = V.committed_batches(spark, log_path)
    last = max(done) if done else 0
    before = V.read_batches(spark, log_path, OUTCOME_SCHEMA, after=last - 1, fmt=fmt).filter("kind = 'days'").first()
    before, now = json.loads(before.data) if before else {}, delivered_days(raw)
    changed = [date.fromisoformat(day) for day, mark in now.items() if before.get(day) != mark]
    if changed:
        last += 1
        write_batch(spark, of_days(raw, changed), log_path, last, model, cleaning_stop_words, fmt, before | now)
    return last


ERASED = "erased="


def erase_results(spark: SparkSession, log_path: str, places: DataFrame) -> None:
    """Take results out of the log for good, given their ``message_id, position``.

    The places are added beside the batches and every reader leaves them out, so no committed batch
    is ever rewritten and a message whose results are gone still counts as consumed.
    """
    found = places.join(results(read_log(spark, log_path)), ["message_id", "position"], "left_semi")
    if not found.isEmpty():
        done = V.committed_batches(spark, log_path, ERASED)
        found.select("message_id", "position").write.mode("overwrite").parquet(
            V.batch_path(log_path, max(done, default=0) + 1, ERASED))


def read_log(spark: SparkSession, log_path: str, fmt: str = "parquet") -> DataFrame:
    """All outcomes but the erased results."""
    log = V.read_batches(spark, log_path, OUTCOME_SCHEMA, fmt=fmt)
    if not V.committed_batches(spark, log_path, ERASED):
        return log
    places = T.StructType([OUTCOME_SCHEMA["message_id"], OUTCOME_SCHEMA["position"]])
    erased = V.read_batches(spark, log_path, places, ERASED)
    return log.join(erased, ["message_id", "position"], "left_anti").select(log.columns)


def results(log: DataFrame, with_sentiment: bool = True) -> DataFrame:
    rows = log.filter(F.col("kind") == "result")
    cols = RESULT_COLUMNS if with_sentiment else M.FLAT_COLUMNS
    return rows.select(*cols)


def quarantine(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind") == "quarantine").select(*M.QUARANTINE_COLUMNS)
