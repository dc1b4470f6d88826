"""Hashed term features: how often the terms of a row fall in each of a fixed number of buckets."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 1 << 18


def bucket_counts(rows: DataFrame, terms: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """One row per input row and bucket that its terms hit, with ``bucket`` and ``count`` for ``terms``.

    ``HashingTF`` places and counts the terms, so the buckets are those of the model features.
    Rows whose terms are NULL or empty give none.
    """
    hashed = HashingTF(inputCol=terms, outputCol="_vector", numFeatures=num_buckets).transform(
        rows.filter(F.col(terms).isNotNull()))
    vector = F.unwrap_udt("_vector")
    found = F.explode(F.map_from_arrays(vector["indices"], vector["values"])).alias("bucket", "_count")
    others = [c for c in rows.columns if c != terms]
    return hashed.select(*others, found).select(*others, "bucket", F.col("_count").cast("int").alias("count"))
