"""The extraction job: searched businesses joined with their fetched reviews into
review messages, publishing, run summaries and the business directory merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.sources import landing as L
from reviewlens.sources import versioned as V

MESSAGE_COLUMNS = ["run_id", "business_id", "title", "average_rating", "n_reviews", "reviews", "payload"]


def build_messages(search: DataFrame, reviews_resp: DataFrame) -> DataFrame:
    """One review message per run and searched business that has a used review attempt."""
    businesses = L.search_businesses(search).select("run_id", "business_id", F.col("name").alias("title"))
    used = L.used_review_attempts(reviews_resp)
    reviews = F.transform(F.coalesce("_reviews", F.array().cast("array<variant>")), L.review_struct)
    attempts = used.select("run_id", "business_id", reviews.alias("reviews"))
    joined = businesses.join(attempts, ["run_id", "business_id"])
    rated = F.filter(F.transform("reviews", lambda r: r["rating"]), lambda x: x.isNotNull())
    total = F.aggregate(rated, F.lit(0).cast("bigint"), lambda a, x: a + x)
    avg = F.when(F.size(rated) == 0, F.lit(0.0)).otherwise(total.cast("double") / F.size(rated))
    msg = joined.withColumn("average_rating", avg).withColumn("n_reviews", F.size("reviews").cast("int"))
    payload = F.to_json(F.struct("title", "average_rating", "reviews"), {"ignoreNullFields": "false"})
    return msg.withColumn("payload", payload).select(*MESSAGE_COLUMNS)


#: A published message is a row of the raw message table, with the run and business that it stems from.
PUBLISHED_SCHEMA = T.StructType([*schemas.REVIEW_MESSAGES.fields, T.StructField("run_id", T.LongType()),
                                 T.StructField("business_id", T.StringType())])


def publish(spark: SparkSession, messages: DataFrame, topic_path: str, text_path: str | None = None) -> DataFrame:
    """Write messages of runs not yet published as one new batch folder; return what was written.

    The scoring jobs take the folder as their raw message table: ``published_messages`` reads
    it, and a stream reads ``<topic_path>/b*``.
    The folder commits atomically; a failed write raises and nothing is reported.  With
    ``text_path`` the same batch is also written as UTF-8 JSON lines (one message per
    line), the form a file-based message consumer or a Kafka producer takes.
    """
    done = V.read_batches(spark, topic_path, PUBLISHED_SCHEMA)
    new = (messages.join(done.select("run_id").distinct(), "run_id", "left_anti")
                   .select(F.concat_ws(":", F.col("run_id").cast("string"), "business_id").alias("message_id"),
                           F.current_timestamp().alias("publish_time"), F.col("payload").alias("data"),
                           F.lit(None).cast("string").alias("attributes"),
                           F.lit(None).cast("string").alias("subscription_name"), "run_id", "business_id"))
    nums = V.committed_batches(spark, topic_path)
    number = (max(nums) if nums else 0) + 1
    target = V.batch_path(topic_path, number)
    new.write.mode("overwrite").parquet(target)
    written = (spark.read.schema(PUBLISHED_SCHEMA).parquet(target)
               .select(F.col("message_id").alias("message_key"), "run_id", "business_id", F.col("data").alias("payload")))
    if text_path is not None:
        written.select("payload").write.mode("overwrite").text(V.batch_path(text_path, number))
    return written


def published_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """All messages published to a folder, as rows of the raw message table."""
    return V.read_batches(spark, topic_path, schemas.REVIEW_MESSAGES)


def run_summary(search: DataFrame, reviews_resp: DataFrame) -> DataFrame:
    runs = (L.search_bodies(search).groupBy("run_id")
            .agg(F.count("*").alias("search_attempts"), F.max("accepted").alias("search_ok"),
                 F.min("requested_at").alias("_s0"), F.max("requested_at").alias("_s1")))
    n_biz = L.search_businesses(search).groupBy("run_id").agg(F.count("*").alias("n_businesses"))
    lookups = (L.final_lookups(reviews_resp).groupBy("run_id")
               .agg(F.count(F.when(F.col("ok"), 1)).alias("lookups_ok"),
                    F.count(F.when(~F.col("ok"), 1)).alias("lookups_failed"),
                    F.min("first_at").alias("_r0"), F.max("last_at").alias("_r1")))
    n_rev = L.landed_reviews(reviews_resp).groupBy("run_id").agg(F.count("*").alias("n_reviews"))
    out = runs.join(n_biz, "run_id", "left").join(lookups, "run_id", "left").join(n_rev, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "search_attempts", "search_ok",
        F.coalesce(F.col("n_businesses").cast("bigint"), z).alias("n_businesses"),
        F.coalesce(F.col("lookups_ok").cast("bigint"), z).alias("lookups_ok"),
        F.coalesce(F.col("lookups_failed").cast("bigint"), z).alias("lookups_failed"),
        F.coalesce(F.col("n_reviews").cast("bigint"), z).alias("n_reviews"),
        F.least("_s0", "_r0").alias("started_at"), F.greatest("_s1", "_r1").alias("ended_at"))


DIRECTORY_COLUMNS = ["business_id", "alias", "name", "categories", "city", "state", "rating",
                     "review_count", "price", "is_closed", "updated_at", "source"]


def directory_rows(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", "alias", "name", "categories",
                             F.col("location.city").alias("city"), F.col("location.state").alias("state"),
                             "rating", "review_count", "price", "is_closed", "updated_at",
                             F.lit("directory").alias("source"))


def merge_directory(directory: DataFrame, search_rows: DataFrame) -> DataFrame:
    """Newest version per business: a search version wins when observed after the directory row."""
    fields = ["alias", "name", "categories", "city", "state", "rating", "review_count", "price", "is_closed"]
    best = (search_rows.groupBy("business_id")
            .agg(F.max_by(F.struct(*fields, "requested_at"),
                          F.struct("requested_at", "run_id", (-F.col("position")).alias("p"))).alias("s")))
    j = directory.alias("d").join(best.alias("b"), "business_id", "full")
    take = F.col("d.updated_at").isNull() | (F.col("b.s.requested_at") > F.col("d.updated_at"))
    take = F.col("b.s").isNotNull() & F.coalesce(take, F.lit(True))
    cols = [F.when(take, F.col(f"b.s.{f}")).otherwise(F.col(f"d.{f}")).alias(f) for f in fields]
    return j.select("business_id", *cols,
                    F.when(take, F.col("b.s.requested_at")).otherwise(F.col("d.updated_at")).alias("updated_at"),
                    F.when(take, F.lit("search")).otherwise(F.col("d.source")).alias("source")
                    ).select(*DIRECTORY_COLUMNS)


def local_search(businesses: DataFrame, term: str, city: str, limit: int) -> DataFrame:
    """Open businesses of a category in a city, best rated first, as the search service answers."""
    def norm(c):
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    t, c = term.strip().lower(), city.strip().lower()
    hits = businesses.filter(
        F.exists(F.coalesce("categories", F.array().cast("array<string>")), lambda x: norm(x) == F.lit(t))
        & (norm(F.col("location.city")) == F.lit(c)) & (F.col("is_closed") == F.lit(False)))
    order = [F.desc("rating"), F.desc("review_count"), F.asc("business_id")]
    top = hits.orderBy(*order).limit(limit)
    from pyspark.sql import Window
    # At most ``limit`` rows remain, so numbering them in one ordered pass is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "business_id", "name", "rating", "review_count")
