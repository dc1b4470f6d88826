"""Streaks of negative reviews of a business, kept by day so that new reviews touch only their own days.

A streak is what lies between two positive reviews, so it is known by the number of positive reviews before
it.  Within a day that number is counted review by review; across days it takes only one total for each day.
A business with a large share of all reviews is thus never ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import rating_code

VOTE = ["publish_date", "title", "review_id", "first_seen", "code"]


def votes(changes: DataFrame) -> DataFrame:
    """Rated reviews that come (``votes`` 1) or go (-1), by the day they were first seen on (``publish_date``).

    ``changes`` has current reviews and ``sign``.  Reviews that went and came unchanged are left out.
    """
    day = F.coalesce(F.to_date("first_seen"), F.lit("1970-01-01").cast("date"))
    return (changes.withColumn("code", rating_code("rating")).filter("code is not null")
            .groupBy(day.alias("publish_date"), "title", "review_id", "first_seen", "code")
            .agg(F.sum("sign").alias("votes")).filter("votes <> 0"))


def standing_votes(changes: DataFrame) -> DataFrame:
    """The votes that are left of all that came and went."""
    return changes.groupBy(*VOTE).agg(F.sum("votes").alias("votes")).filter("votes <> 0")


def runs_of_days(standing: DataFrame, days: DataFrame) -> DataFrame:
    """The negative runs of each title and day in ``days``: ``title, publish_date, positives, part`` and the run.

    ``part`` is the number of positive reviews before the run on its day, and ``positives`` that of the whole
    day.  A day without a negative review has one row with ``n_reviews`` 0, also if no review is left.
    """
    own = ["title", "publish_date"]
    day, so_far = Window.partitionBy(*own), Window.partitionBy(*own).orderBy("first_seen", "review_id")
    counted = (days.select(*own).distinct().join(standing, own, "left")
               .withColumn("part", F.coalesce(F.sum("code").over(so_far), F.lit(0)))
               .withColumn("positives", F.coalesce(F.sum("code").over(day), F.lit(0)))
               .withColumn("negative", F.col("code") == 0))
    seen = F.when(F.col("negative"), F.col("first_seen"))
    runs = counted.groupBy(*own, "positives", "part").agg(
        F.count(F.when(F.col("negative"), 1)).alias("n_reviews"), F.min(F.when(F.col("negative"), F.struct("first_seen", "review_id"))).alias("f"),
        F.max(seen).alias("last_seen"))
    # Of the parts without a negative review only the last is kept, which says that the day was looked at.
    return (runs.filter((F.col("n_reviews") > 0) | (F.col("part") == F.col("positives")))
            .select(*own, "positives", "part", "n_reviews", "f.review_id", "f.first_seen", "last_seen"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Of each title and day the runs ``written`` last."""
    newest = runs.groupBy("title", "publish_date").agg(F.max("written").alias("written"))
    return runs.join(newest, ["title", "publish_date", "written"], "left_semi")


def joined_streaks(runs: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Runs of days put together: one row per streak of at least ``min_reviews`` negative reviews."""
    by_day = runs.groupBy("title", "publish_date").agg(F.max("positives").alias("positives"))
    title = Window.partitionBy("title")
    before = title.orderBy("publish_date").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.select("title", "publish_date", F.coalesce(F.sum("positives").over(before), F.lit(0)).alias("before"),
                         F.sum("positives").over(title).alias("total"))
    return (runs.filter("n_reviews > 0").join(days, ["title", "publish_date"])
            .groupBy("title", "total", (F.col("before") + F.col("part")).alias("place"))
            .agg(F.min(F.struct("first_seen", "review_id")).alias("f"), F.sum("n_reviews").alias("n_reviews"), F.max("last_seen").alias("ended_at"))
            .filter(F.col("n_reviews") >= min_reviews)
            .select("title", F.col("f.review_id").alias("first_review_id"), "n_reviews", F.col("f.first_seen").alias("started_at"),
                    "ended_at", (F.col("place") == F.col("total")).alias("is_open")))
