"""Delivered reviews across messages: current version per review id, repeats, roll-ups
and frequent words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import materialize

VERSION_COLUMNS = ["title", "name", "text", "rating", "message_id"]
LATEST_COLUMNS = ["review_id", *VERSION_COLUMNS, "times_seen", "first_seen", "last_seen"]


def latest_versions(flat: DataFrame) -> DataFrame:
    """One row per review id: the version from the latest message.

    Order: latest publish_time, then larger message_id (text order), then smaller
    position.  ``max_by`` is a partial aggregate, so a review id seen in many messages
    does not gather its rows in one task.
    """
    rows = flat.filter(F.col("review_id").isNotNull())
    order = F.struct(F.col("publish_time"), F.col("message_id"), (-F.col("position")).alias("np"))
    version = F.struct("title", "name", "text", "rating", "message_id")
    agg = (rows.groupBy("review_id")
               .agg(F.max_by(version, order).alias("v"),
                    F.countDistinct("message_id").alias("times_seen"),
                    F.min("publish_time").alias("first_seen"),
                    F.max("publish_time").alias("last_seen")))
    return agg.select("review_id", "v.title", "v.name", "v.text", "v.rating", "v.message_id",
                      "times_seen", "first_seen", "last_seen")


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per review id from several latest-version tables put together (``LATEST_COLUMNS`` form).

    Columns of a version that the rows don't have, such as long texts, are left out of the result.
    The newest version wins (publish time, then message id); counts of distinct
    messages add up, which is exact when the tables hold disjoint messages.
    """
    order = F.struct("last_seen", "message_id")
    version = [c for c in VERSION_COLUMNS if c in rows.columns]
    agg = (rows.groupBy("review_id")
               .agg(F.max_by(F.struct(*version), order).alias("v"),
                    F.sum("times_seen").cast("bigint").alias("times_seen"),
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen")))
    return agg.select("review_id", *[f"v.{c}" for c in version], "times_seen", "first_seen", "last_seen")


def merge_reviews_table(spark: SparkSession, latest: DataFrame, path: str) -> DataFrame:
    """Upsert the latest versions into the reviews table at ``path`` keyed by review id.

    ``latest`` is recomputed from all messages, so it replaces every key it holds; keys
    only in the stored table are kept.  Writing goes to a new version folder and a
    pointer file names the current one, so a failed write never damages the table.
    """
    from reviewlens.sources.versioned import read_current, write_next
    current = read_current(spark, path)
    if current is None:
        merged = latest
    else:
        kept = current.join(latest.select("review_id"), "review_id", "left_anti")
        merged = kept.select(*LATEST_COLUMNS).unionByName(latest.select(*LATEST_COLUMNS))
    return write_next(spark, merged.select(*LATEST_COLUMNS), path)


def seen_again(flat: DataFrame) -> DataFrame:
    """Review ids in two or more messages, with whether text or rating changed."""
    rows = flat.filter(F.col("review_id").isNotNull())

    def changed(c: str):
        col = F.col(c)
        return ((F.max(col) != F.min(col))
                | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1))))).alias(f"{c}_changed")
    agg = rows.groupBy("review_id").agg(
        F.countDistinct("message_id").alias("n_messages"), changed("text"), changed("rating"))
    return agg.filter(F.col("n_messages") >= 2).select(
        "review_id", "n_messages",
        F.coalesce("text_changed", F.lit(False)).alias("text_changed"),
        F.coalesce("rating_changed", F.lit(False)).alias("rating_changed"))


def rollup(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Per title: valid messages, current review ids, mean rating and 1-5 counts."""
    msgs = valid.groupBy("title").agg(F.count("*").alias("n_messages"))

    def n(v):
        return F.count(F.when(F.col("rating") == v, 1))
    revs = latest.groupBy("title").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"),
        n(1).alias("ones"), n(2).alias("twos"), n(3).alias("threes"), n(4).alias("fours"),
        n(5).alias("fives"))
    out = msgs.join(revs, "title", "left")
    counts = ["n_reviews", "ones", "twos", "threes", "fours", "fives"]
    return out.select("title", F.col("n_messages").cast("bigint"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[:1]],
                      "avg_rating",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[1:]])


#: What a title's row in the roll-up is made of; sums of these over several tables are the sums over all.
TOTAL_COLUMNS = ["n_messages", "n_reviews", "rating_sum", "rating_count", "ones", "twos", "threes", "fours", "fives"]


def review_totals(latest: DataFrame, sign: Column | int = 1) -> DataFrame:
    """What each current review adds to its title, or takes from it where ``sign`` is -1."""
    rating = F.col("rating")
    stars = [F.when(rating == i, sign).otherwise(0).alias(name) for i, name in enumerate(TOTAL_COLUMNS[4:], 1)]
    return latest.select("title", F.lit(0).alias("n_messages"), F.lit(sign).alias("n_reviews"),
                         (F.coalesce(rating, F.lit(0)) * sign).alias("rating_sum"),
                         F.when(rating.isNotNull(), sign).otherwise(0).alias("rating_count"), *stars)


def message_totals(valid: DataFrame) -> DataFrame:
    """What each valid message adds to its title."""
    return valid.select("title", *[F.lit(int(c == "n_messages")).alias(c) for c in TOTAL_COLUMNS])


def sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("title").agg(*[F.sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS])


def rollup_of_totals(totals: DataFrame) -> DataFrame:
    """The same rows as ``rollup``, from totals by title."""
    average = F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")
    return sum_totals(totals).select("title", "n_messages", "n_reviews", average, *TOTAL_COLUMNS[4:])


def frequent_terms(texts: DataFrame, col: str, k: int) -> DataFrame:
    """Misra-Gries frequent words: per-partition summaries of at most k counters, merged.

    Each partition streams its words through k counters (bounded memory, one pass) and
    emits at most k (term, count) pairs.  Summing the summaries by term and subtracting
    the (k+1)-th largest sum keeps the Misra-Gries guarantee: every reported count lies
    between true - T/(k+1) and the true count, and every word with more than T/(k+1)
    occurrences is reported.
    """
    import pandas as pd

    def summarize(batches):
        counters: dict[str, int] = {}
        for pdf in batches:
            for text in pdf[col]:
                if text is None:
                    continue
                for w in text.split(" "):
                    if not w:
                        continue
                    if w in counters:
                        counters[w] += 1
                    elif len(counters) < k:
                        counters[w] = 1
                    else:
                        dead = []
                        for key in counters:
                            counters[key] -= 1
                            if counters[key] == 0:
                                dead.append(key)
                        for key in dead:
                            del counters[key]
        if counters:
            yield pd.DataFrame({"term": list(counters.keys()),
                                "approx_count": list(counters.values())})

    summaries = texts.select(col).mapInPandas(summarize, "term string, approx_count bigint")
    # Stored, as two parts of the plan read it: at most k rows per partition.  Texts are read once, and
    # both parts see the same summaries, which depend on the order of the rows.
    merged = materialize(texts.sparkSession, summaries.groupBy("term").agg(F.sum("approx_count").alias("approx_count")))
    cut = (merged.orderBy(F.desc("approx_count")).limit(k + 1)
                 .agg(F.when(F.count("*") > k, F.min("approx_count")).otherwise(F.lit(0)).alias("c")))
    threshold = cut.scalar()
    return (merged.withColumn("approx_count", (F.col("approx_count") - threshold).cast("bigint"))
                  .filter(F.col("approx_count") > 0))
