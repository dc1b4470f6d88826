"""Multinomial naive Bayes in closed form over hashed term counts.

With additive smoothing 1 and two classes the fitted model is
``log_prior_c = ln(n_c + 1) - ln(N + 2)`` and
``log_theta_cj = ln(m_cj + 1) - ln(T_c + B)`` where ``m_cj`` counts class-c tokens
in bucket j, ``T_c`` all class-c tokens and ``B`` the number of buckets; buckets a
class never hit take ``log_unseen_c = -ln(T_c + B)``.  This equals what
``pyspark.ml.classification.NaiveBayes`` fits on the same features, and its table has
at most 2 x B rows whatever the corpus size, so scoring broadcasts it safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS, bucket_counts
from reviewlens.session import materialize


def weights(labelled_counts: DataFrame, labelled_reviews: DataFrame,
            num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """label, bucket, count, log_prior, log_theta, log_unseen for classes 0 and 1.

    ``labelled_counts``: review_id, label, bucket, count.  ``labelled_reviews``: one
    row per review with its label (reviews without tokens count in the priors).
    """
    n_total = labelled_reviews.select(F.count("*")).scalar()
    priors = (labelled_reviews.groupBy("label").agg(F.count("*").alias("n_c"))
              .withColumn("log_prior", F.log(F.col("n_c") + 1) - F.log(F.lit(n_total) + 2)))
    # Stored, as three parts of the plan read it: at most two rows per bucket.
    by_bucket = materialize(labelled_counts.sparkSession,
                            labelled_counts.groupBy("label", "bucket").agg(F.sum("count").alias("m")))
    totals = by_bucket.groupBy("label").agg(F.sum("m").alias("t_c"))
    classes = (F.broadcast(
        priors.select("label", "log_prior").join(totals, "label", "full")
              .select("label", F.coalesce("log_prior", F.log(F.lit(1.0)) - F.log(F.lit(n_total) + 2))
                      .alias("log_prior"),
                      F.coalesce("t_c", F.lit(0)).alias("t_c"))))
    all_classes = F.array(F.lit(0), F.lit(1))
    grid = by_bucket.select("bucket").distinct().select("bucket", F.explode(all_classes).alias("label"))
    full = grid.join(by_bucket, ["label", "bucket"], "left").join(classes, "label", "left")
    denom = F.log(F.coalesce(F.col("t_c"), F.lit(0)) + F.lit(num_buckets))
    return full.select(
        F.col("label").cast("int"), F.col("bucket").cast("int"),
        F.coalesce("m", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("log_prior", F.log(F.lit(1.0)) - F.log(F.lit(n_total) + 2)).alias("log_prior"),
        (F.log(F.coalesce("m", F.lit(0)) + 1) - denom).alias("log_theta"),
        (F.lit(0.0) - denom).alias("log_unseen"))


def class_table(w: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-bucket theta0/theta1, one-row priors and unseen values) from ``weights``."""
    per_bucket = (w.groupBy("bucket")
                   .agg(F.max(F.when(F.col("label") == 0, F.col("log_theta"))).alias("theta0"),
                        F.max(F.when(F.col("label") == 1, F.col("log_theta"))).alias("theta1")))
    consts = w.agg(F.max(F.when(F.col("label") == 0, F.col("log_prior"))).alias("prior0"),
                   F.max(F.when(F.col("label") == 1, F.col("log_prior"))).alias("prior1"),
                   F.max(F.when(F.col("label") == 0, F.col("log_unseen"))).alias("unseen0"),
                   F.max(F.when(F.col("label") == 1, F.col("log_unseen"))).alias("unseen1"))
    return per_bucket, consts


def score(docs: DataFrame, counts: DataFrame, w: DataFrame, key: str) -> DataFrame:
    """Posterior of class 1 and prediction for each row of ``docs``.

    ``docs``: one row per ``key`` with a boolean ``has_text``; ``counts``: key,
    bucket, count.  Rows without text get NULL probability and prediction.
    """
    per_bucket, consts = class_table(w)
    c = consts.first()
    prior0, prior1, unseen0, unseen1 = c.prior0, c.prior1, c.unseen0, c.unseen1
    # per_bucket has at most B rows (B = number of buckets): a bounded broadcast.
    sums = (counts.join(F.broadcast(per_bucket), "bucket", "left")
                  .groupBy(key)
                  .agg(F.sum(F.col("count") * F.coalesce("theta0", F.lit(unseen0))).alias("_s0"),
                       F.sum(F.col("count") * F.coalesce("theta1", F.lit(unseen1))).alias("_s1")))
    s0 = F.lit(prior0) + F.coalesce("_s0", F.lit(0.0))
    s1 = F.lit(prior1) + F.coalesce("_s1", F.lit(0.0))
    out = docs.join(sums, key, "left")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))
    pred = F.when(s1 > s0, F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select("*", F.when(F.col("has_text"), prob).alias("probability"),
                      F.when(F.col("has_text"), pred).alias("prediction")).drop("_s0", "_s1")


def sentiment_drivers(tf: DataFrame, w: DataFrame, k: int = 10) -> DataFrame:
    """Per title and direction, the ``k`` terms that speak most for it and most against it.

    ``tf`` has ``title, term, tf``, one row per review and term.  A term weighs as much as its bucket tells
    class 1 from class 0; its impact is that weight times its occurrences.  Terms of buckets that no
    training review hit are left out.
    """
    per_title = tf.groupBy("title", "term").agg(F.sum("tf").cast("bigint").alias("occurrences"), F.count("*").alias("n_reviews"))
    per_bucket, _ = class_table(w)
    placed = bucket_counts(per_title.withColumn("_terms", F.array("term")), "_terms").drop("count")
    # per_bucket has at most B rows (B = number of buckets): a bounded broadcast.
    found = (placed.join(F.broadcast(per_bucket), "bucket")
             .withColumn("impact", F.round(F.col("occurrences") * (F.col("theta1") - F.col("theta0")), 6)).filter("impact <> 0")
             .withColumn("direction", F.when(F.col("impact") > 0, "for").otherwise("against")))
    strongest = Window.partitionBy("title", "direction").orderBy(F.desc(F.abs("impact")), "term")
    return (found.withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= k)
            .select("title", "direction", "rank", "term", "occurrences", "n_reviews", "impact"))
