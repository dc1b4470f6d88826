"""Term statistics of the training corpus: tokens, document frequency, TF-IDF,
count-vector vocabulary, hashed term counts and per-label top terms.

These are the term-level ("long") forms of the ML feature stages: one row per
(review, term) or per term, computed with explode + groupBy so each statistic is a
partial-aggregated shuffle.  They define what the ML stages compute and are checked
against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import hashing
from reviewlens.functions.labels import label_ge4
from reviewlens.functions.text import feature_tokens, remove_stop_words
from reviewlens.operators.joins import hot_split_join
from reviewlens.session import materialize


def tokenize(corpus: DataFrame) -> DataFrame:
    """review_id, words: the feature-stage tokens of each review."""
    return corpus.select("review_id", feature_tokens("text").alias("words"))


def filtered_tokens(corpus: DataFrame, stop_words: Iterable[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """review_id, filtered: feature tokens without the feature stop words."""
    return corpus.select("review_id", *keep,
                         remove_stop_words(feature_tokens("text"), stop_words).alias("filtered"))


def term_counts(tokens: DataFrame, keep: tuple[str, ...] = (), one_row_each: bool = False) -> DataFrame:
    """One row per review and distinct term with its count ``tf``.

    If the caller knows that ``tokens`` has one row for each review (``one_row_each``), the terms are
    counted inside the rows.  A task then holds the terms of one review, not those of all its reviews.
    """
    if not one_row_each:
        return (tokens.select("review_id", *keep, F.explode("filtered").alias("term"))
                      .groupBy("review_id", *keep, "term").agg(F.count("*").cast("int").alias("tf")))
    # Equal terms lie side by side once sorted; a run ends where the next one starts.  Runs are kept as the
    # places where they start, so that only distinct terms are put into rows.
    ordered = tokens.select("review_id", *keep, F.sort_array("filtered").alias("_terms"))
    starts = F.transform("_terms", lambda term, at: F.when(
        (at == 0) | ~term.eqNullSafe(F.get("_terms", at - 1)), at))
    runs = ordered.withColumn("_starts", F.array_compact(starts))
    counted = F.transform("_starts", lambda at, k: F.struct(
        F.get("_terms", at).alias("term"),
        (F.coalesce(F.get("_starts", k + 1), F.size("_terms")) - at).alias("tf")))
    return runs.select("review_id", *keep, F.inline(counted))


def document_frequency(tf: DataFrame, n_docs) -> DataFrame:
    """term, doc_freq, total_count, idf = ln((N+1)/(doc_freq+1))."""
    return (tf.groupBy("term")
              .agg(F.count("*").alias("doc_freq"), F.sum("tf").cast("bigint").alias("total_count"))
              .withColumn("idf", F.log((F.lit(n_docs) + 1) / (F.col("doc_freq") + 1))))


def tf_idf(tf: DataFrame, df_table: DataFrame) -> DataFrame:
    """review_id, term, tf, idf, weight; the join splits off hot terms (e.g. the empty token)."""
    joined = hot_split_join(tf, df_table.select("term", "doc_freq", "idf"), "term", "doc_freq")
    return joined.select("review_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def vocabulary(df_table: DataFrame, vocab_size: int = 1 << 18) -> DataFrame:
    """The ``vocab_size`` most frequent terms with their totals and 0-based index.

    Terms are dealt out in ranges of their order and numbered inside each; the sizes of the ranges
    before give the rest of the index.  No task sees more than its range.
    """
    spark = df_table.sparkSession
    order = (F.desc("total_count"), F.asc("term"))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as ranges may be cut elsewhere when the plan runs again.
    ranged = materialize(spark, df_table.select("term", "total_count", "doc_freq")
                         .repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranged.join(F.broadcast(starts.filter(F.col("_start") < vocab_size)), "_range")
                  .withColumn("index", (F.col("_start") + own).cast("int")).filter(F.col("index") < vocab_size)
                  .drop("_range", "_start"))


def count_vectors(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """review_id, term, index, count for vocabulary terms present in each review."""
    joined = hot_split_join(tf, vocab.select("term", "index", "doc_freq"), "term", "doc_freq")
    return joined.select("review_id", "term", "index", F.col("tf").cast("bigint").alias("count"))


def hashed_counts(tokens: DataFrame, num_buckets: int = hashing.NUM_BUCKETS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """review_id, bucket, count: hashed term frequencies of each review."""
    return hashing.bucket_counts(tokens.select("review_id", *keep, "filtered"), "filtered", num_buckets)


def reviews_by_term(reviews: DataFrame, stop_words: Iterable[str], one_row_each: bool = False) -> DataFrame:
    """term, reviews: how many reviews contain each term except the empty one; rows of one id form one review.

    A review with a single row counts once for each of its distinct terms, so only reviews with several rows
    are told apart by id.  ``one_row_each`` says that the caller knows that there are none of these.
    """
    repeated = F.lit(None).cast("string")
    if not one_row_each:
        rows = reviews.groupBy("review_id").agg(F.count("*").alias("_rows"))
        reviews = hot_split_join(reviews, rows, "review_id", "_rows")
        repeated = F.when(F.col("_rows") > 1, F.col("review_id"))
    tokens = filtered_tokens(reviews.withColumn("_repeated", repeated), stop_words, keep=("_repeated",))
    return (tokens.select("_repeated", F.explode(F.array_distinct("filtered")).alias("term"))
                  .filter(F.col("term") != "")
                  .groupBy("term", "_repeated").agg(F.count("*").alias("_n"))
                  .groupBy("term").agg(F.sum(F.when(F.col("_repeated").isNull(), F.col("_n")).otherwise(1)).alias("reviews")))


def vocabulary_drift(historical: DataFrame, delivered: DataFrame, stop_words: Iterable[str],
                     delivered_once: bool = False) -> DataFrame:
    """Per term, how many historical and delivered reviews contain it, their shares, and the ratio of these.

    Both inputs have ``review_id, text``.  Rows of one id form one review; rows without id or text are none.
    ``delivered_once`` says that the caller knows that ``delivered`` has one row for each review.
    """
    stop_words = list(stop_words)

    def containing(reviews, side, one_row_each=False):
        reviews = reviews.filter(F.col("review_id").isNotNull() & F.col("text").isNotNull())
        total = reviews.select(F.count_distinct("review_id")).scalar()
        terms = reviews_by_term(reviews, stop_words, one_row_each).withColumnRenamed("reviews", f"{side}_reviews")
        return terms, total

    (old, n_old), (new, n_new) = containing(historical, "historical"), containing(delivered, "delivered", delivered_once)
    both = old.join(new, "term", "full").fillna(0, ["historical_reviews", "delivered_reviews"])
    shares = both.select("*", *[
        F.coalesce(F.try_divide(F.col(f"{side}_reviews").cast("double"), total), F.lit(0.0)).alias(f"{side}_share")
        for side, total in (("historical", n_old), ("delivered", n_new))])
    return shares.withColumn("ratio", F.try_divide("delivered_share", "historical_share"))


def top_terms_by_label(corpus: DataFrame, stop_words: Iterable[str], k: int = 20,
                       slices: int = 256) -> DataFrame:
    """Per label, the k terms found in most reviews (empty token excluded)."""
    labelled = corpus.withColumn("label", label_ge4("stars"))
    n_by_label = labelled.groupBy("label").agg(F.count("*").alias("_n"))
    toks = filtered_tokens(labelled, stop_words, keep=("label",))
    terms = (toks.select("review_id", "label", F.explode(F.array_distinct("filtered")).alias("term"))
                 .filter(F.col("term") != "")
                 .groupBy("label", "term").agg(F.count("*").alias("doc_freq")))
    # Two-stage top-k: terms are spread over hash slices of each label and each slice
    # keeps its own k best, so the final per-label ranking sees at most slices x k rows
    # instead of the whole vocabulary of a label in one task.  Exact, because every
    # overall top-k term is among the k best of its own slice.
    by_doc_freq = (F.desc("doc_freq"), F.asc("term"))
    sliced = terms.withColumn("_slice", F.pmod(F.xxhash64("term"), F.lit(slices)))
    w_slice = Window.partitionBy("label", "_slice").orderBy(*by_doc_freq)
    candidates = (sliced.withColumn("_r", F.row_number().over(w_slice))
                        .filter(F.col("_r") <= k).drop("_r", "_slice"))
    w = Window.partitionBy("label").orderBy(*by_doc_freq)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (ranked.join(F.broadcast(n_by_label), "label")
                  .select(F.col("label").cast("int"), F.col("rank").cast("int"), "term", "doc_freq",
                          (F.col("doc_freq") / F.col("_n")).alias("share")))
