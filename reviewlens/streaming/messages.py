"""Structured Streaming jobs over the raw review-message table.

The raw table is read as a file stream with its declared schema.  Each job runs with
``trigger(availableNow=True)``: it processes everything not yet seen and stops; the
checkpoint makes the next run resume where this one ended.  Results go through
``foreachBatch`` into per-batch folders named by the batch id, so a batch replayed after
a failure overwrites its own folder instead of appending twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.operators import messages as M
from reviewlens.operators import scoring as S
from reviewlens.sources import versioned as V

#: Rows exactly three days late still count.
LATE_ROWS = "3 days 1 second"


def message_stream(spark: SparkSession, source_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a stream: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schemas.REVIEW_MESSAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, source_path):
        # A file stream lists a folder; a one-character glob class makes it match exactly this file.
        source_path = f"{source_path[:-1]}[{source_path[-1]}]"
    return reader.parquet(source_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def run_batches(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def run_outcome_stream(spark: SparkSession, source_path: str, log_path: str, checkpoint: str,
                       model: PipelineModel | None = None, cleaning_stop_words=None,
                       files_per_trigger: int | None = None) -> None:
    """Flatten (and score, given a model) every new message once; quarantine invalid ones."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        S.write_batch(batch.sparkSession, batch, log_path, epoch_id + 1, model, cleaning_stop_words)
    run_batches(message_stream(spark, source_path, files_per_trigger), each, checkpoint)


HOURLY_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("n_messages", T.LongType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("rating_sum", T.LongType()), T.StructField("rating_count", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def run_hourly_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> None:
    """Per title and publish hour: messages, reviews and rating sums, late rows up to 3 days."""
    s = (message_stream(spark, source_path, files_per_trigger)
         .withWatermark("publish_time", LATE_ROWS)
         .dropDuplicates(["message_id", "publish_time"]))
    valid = M.valid_messages(M.parse(s))
    ratings = F.filter(F.transform("_reviews", lambda e: M.J.integer_or_null(M.J.get(e, "$.rating"))),
                       lambda r: r.isNotNull())
    per_msg = valid.select("title", "publish_time", F.size("_reviews").alias("n_rev"),
                           F.aggregate(ratings, F.lit(0).cast("bigint"), lambda a, r: a + r).alias("r_sum"),
                           F.size(ratings).alias("r_cnt"))
    agg = (per_msg.groupBy("title", F.window("publish_time", "1 hour").alias("w"))
           .agg(F.count("*").alias("n_messages"), F.sum("n_rev").alias("n_reviews"),
                F.sum("r_sum").alias("rating_sum"), F.sum("r_cnt").alias("rating_count")))

    def each(batch: DataFrame, epoch_id: int) -> None:
        (batch.select("title", F.col("w.start").alias("hour"), "n_messages", "n_reviews",
                      "rating_sum", "rating_count", F.lit(epoch_id).cast("bigint").alias("batch"))
              .write.mode("overwrite").parquet(V.batch_path(table_path, epoch_id + 1, "u")))
    run_batches(agg, each, checkpoint, output_mode="update")


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest state of every (title, hour) from the update folders."""
    ups = V.read_batches(spark, table_path, HOURLY_SCHEMA, prefix="u")
    latest = ups.groupBy("title", "hour").agg(
        F.max_by(F.struct("n_messages", "n_reviews", "rating_sum", "rating_count"), "batch").alias("s"))
    return latest.select(
        "title", "hour", F.col("s.n_messages").alias("n_messages"), F.col("s.n_reviews").alias("n_reviews"),
        F.when(F.col("s.rating_count") > 0, F.col("s.rating_sum") / F.col("s.rating_count")).alias("avg_rating"))
