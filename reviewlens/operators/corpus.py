"""Historical review corpus: the training table, labels, splits and corpus profiles.

The corpus arrives as many JSON chunk files; a review can be listed twice (equal
content, possibly another chunk).  ``training_corpus`` keeps one row per review_id
with non-NULL text.  Aggregating jobs select only the columns they need, so Catalyst
prunes the text column out of the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import label_ge4, label_gt3

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def training_corpus(raw: DataFrame) -> DataFrame:
    """One row per review_id with non-NULL text: review_id, business_id, user_id, stars, text."""
    return (raw.filter(F.col("text").isNotNull())
               .select("review_id", "business_id", "user_id", "stars", "text", "date")
               .dropDuplicates(["review_id"]))


def distinct_versions(raw: DataFrame) -> DataFrame:
    """``review_id, stars, text`` of all rows with text; equal rows count once, changed ones of an id each count.

    Rows are compared by a digest of their text, so jobs that need no text do not shuffle it.
    """
    rows = raw.filter(F.col("text").isNotNull()).select("review_id", "stars", "text", F.sha2("text", 256).alias("_digest"))
    return rows.dropDuplicates(["review_id", "stars", "_digest"]).drop("_digest")


def one_file(raw: DataFrame, source_file: str | None = None) -> DataFrame:
    """Rows of one chunk file (default: the smallest file name) as training rows."""
    if source_file is None:
        chosen = raw.select(F.min("source_file")).scalar()
        raw = raw.filter(F.col("source_file") == chosen)
    else:
        raw = raw.filter(F.col("source_file") == F.lit(source_file))
    return training_corpus(raw)


def with_labels(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("label", label_ge4("stars"))


def parse_date(col: str = "date"):
    """Timestamp of a 'YYYY-MM-DD HH:MM:SS' text (UTC), NULL when absent or not a valid time."""
    c = F.col(col)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_timestamp(c, F.lit(DATE_FORMAT)))


def split_bucket(key: str = "review_id", buckets: int = 10_000):
    """A stable bucket 0..buckets-1 from the md5 of the key: same key, same bucket, always."""
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def split_parts(corpus: DataFrame, fractions: dict[str, float], key: str = "review_id") -> DataFrame:
    """Assign each row a part by cumulative fractions over a stable hash bucket of ``key``."""
    buckets = 10_000
    b = split_bucket(key, buckets)
    expr, upper = None, 0.0
    items = list(fractions.items())
    for i, (name, frac) in enumerate(items):
        upper += frac
        cond = b < F.lit(int(round(upper * buckets))) if i < len(items) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return corpus.withColumn("part", expr)


def train_test(corpus: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    return split_parts(corpus, {"train": train_fraction, "test": 1.0 - train_fraction})


def train_validation_test(corpus: DataFrame, fractions=(0.6, 0.2, 0.2)) -> DataFrame:
    return split_parts(corpus, dict(zip(("train", "validation", "test"), fractions)))


def label_distribution(corpus: DataFrame) -> DataFrame:
    total = corpus.select(F.count("*")).scalar()
    return (corpus.groupBy("stars").agg(F.count("*").alias("n_reviews"))
                  .select("stars", "n_reviews",
                          label_ge4("stars").alias("label_ge4"),
                          label_gt3("stars").cast("int").alias("label_gt3"),
                          (F.col("n_reviews") / total).alias("share")))


def duplicate_texts(corpus: DataFrame) -> DataFrame:
    """Texts (not blank) held by two or more review ids."""
    return (corpus.filter(~F.col("text").rlike(r"(?U)^\s*$"))
                  .groupBy("text")
                  .agg(F.sort_array(F.collect_set("review_id")).alias("review_ids"),
                       F.countDistinct("business_id").alias("n_businesses"))
                  .withColumn("n_reviews", F.size("review_ids").cast("bigint"))
                  .filter(F.col("n_reviews") >= 2)
                  .select("text", "n_reviews", "n_businesses", "review_ids"))


def business_average_stars(businesses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per directory business: reviews, rated reviews, mean stars (0.0 when none).

    The corpus is aggregated per business before the join, so a business holding a
    large share of all reviews is one row by the time it meets the directory.
    """
    per_biz = (corpus.groupBy("business_id")
                     .agg(F.count("*").alias("n_reviews"), F.count("stars").alias("n_rated"),
                          F.avg("stars").alias("avg_stars")))
    return (businesses.select("business_id", "name")
                      .join(per_biz, "business_id", "left")
                      .select("business_id", "name",
                              F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                              F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"),
                              F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars")))


def distinct_reviewers(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact distinct reviews and HyperLogLog++ distinct users per business."""
    # Apart, so that one sketch for each business crosses the shuffle and not one for each review.
    reviews = raw.groupBy("business_id").agg(F.countDistinct("review_id").alias("exact_reviews"))
    users = raw.groupBy("business_id").agg(F.approx_count_distinct("user_id", relative_error).alias("approx_users"))
    return reviews.join(users, "business_id")


def length_quantiles(corpus: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of text length (code points) per business, by a mergeable sketch."""
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9], accuracy)
    return (corpus.groupBy("business_id")
                  .agg(F.count("*").alias("n_reviews"), q.alias("_q"))
                  .select("business_id", "n_reviews",
                          F.col("_q")[0].cast("int").alias("p50"),
                          F.col("_q")[1].cast("int").alias("p90")))


def validate_files(raw: DataFrame) -> DataFrame:
    """Per chunk file: row counts and data-quality counts, every row counted."""
    repeated = (raw.groupBy("review_id").agg(F.count("*").alias("_n"))
                   .filter(F.col("_n") > 1).select("review_id", F.lit(True).alias("_rep")))
    ids = (raw.select("source_file", "review_id").distinct()
              .join(repeated, "review_id", "left")
              .groupBy("source_file")
              .agg(F.count("review_id").alias("distinct_reviews"),
                   F.count("_rep").alias("repeated_ids")))
    text, stars, date = F.col("text"), F.col("stars"), F.col("date")
    blank = text.isNotNull() & text.rlike(r"(?U)^\s*$")
    def n(cond):
        return F.count(F.when(cond, 1))
    rows = (raw.groupBy("source_file")
               .agg(F.count("*").alias("rows"),
                    n(text.isNull()).alias("null_text"),
                    n(blank).alias("blank_text"),
                    n(text.isNotNull() & ~blank & ~text.rlike(r"\p{L}")).alias("no_letter_text"),
                    n(stars.isNull()).alias("null_stars"),
                    n(stars.isNotNull() & ((stars < 1.0) | (stars > 5.0))).alias("bad_stars"),
                    n(date.isNull()).alias("null_date"),
                    n(date.isNotNull() & parse_date("date").isNull()).alias("bad_date")))
    cols = ["source_file", "rows", "distinct_reviews", "repeated_ids", "null_text", "blank_text",
            "no_letter_text", "null_stars", "bad_stars", "null_date", "bad_date"]
    return rows.join(ids, "source_file", "left").select(
        *[F.col(c) if c == "source_file" else F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in cols])


def category_sentiment(businesses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per category title: businesses, reviews, positives, positive share, mean stars."""
    per_biz = (with_labels(corpus).groupBy("business_id")
               .agg(F.count("*").alias("reviews"), F.sum("label").alias("positive"),
                    F.sum("stars").alias("_sum_stars"), F.count("stars").alias("_rated")))
    cats = (businesses.select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
                      .filter(F.col("category").isNotNull()))
    agg = (cats.join(per_biz, "business_id")
               .groupBy("category")
               .agg(F.count("*").alias("businesses"), F.sum("reviews").alias("reviews"),
                    F.sum("positive").alias("positive"), F.sum("_sum_stars").alias("_s"),
                    F.sum("_rated").alias("_r")))
    return agg.select("category", F.col("businesses").cast("bigint"), F.col("reviews").cast("bigint"),
                      F.col("positive").cast("bigint"),
                      (F.col("positive") / F.col("reviews")).alias("positive_share"),
                      F.when(F.col("_r") > 0, F.col("_s") / F.col("_r")).alias("avg_stars"))


def monthly_stars(corpus: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date(parse_date("date")), "MM")
    return (with_labels(corpus).withColumn("month", month).filter(F.col("month").isNotNull())
            .groupBy("business_id", "month")
            .agg(F.count("*").alias("reviews"), F.count("stars").alias("rated"),
                 F.avg("stars").alias("avg_stars"), F.sum("label").cast("bigint").alias("positive")))


def reviewer_activity(raw: DataFrame) -> DataFrame:
    reviews = raw.select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                         parse_date("date").alias("ts")).dropDuplicates(["review_id"])
    return (reviews.groupBy("user_id")
                   .agg(F.count("*").alias("reviews"), F.countDistinct("business_id").alias("businesses"),
                        F.avg("stars").alias("avg_stars"),
                        F.sum("useful").cast("bigint").alias("useful"),
                        F.sum("funny").cast("bigint").alias("funny"),
                        F.sum("cool").cast("bigint").alias("cool"),
                        F.min("ts").alias("first_review"), F.max("ts").alias("last_review")))
