"""Exact duplicates against stored snapshots, screened by binary fuse filters.

Every batch of documents becomes an immutable snapshot: one row per different text, in buckets
by hash.  Each bucket has a static filter of about nine bits a text.  A new batch is grouped
first, then meets only the filters; the few texts that pass are compared with the exact bucket.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, stored, texts

#: Texts in a bucket on average; a filter of this size takes some 75 KB.
BUCKET_ROWS = 1 << 16


def text_digests(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, digest, n_bytes, key``: SHA-256 and length of the text with A-Z lower-cased."""
    def digest(batches):
        for batch in batches:
            texts = [(x.as_py() or b"").lower() for x in batch.column("text").cast(pa.binary())]
            hashes = [hashlib.sha256(x).digest() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hashes, pa.binary()), pa.array(map(len, texts), pa.int64()),
                 pa.array([int.from_bytes(x[:8], "little", signed=True) for x in hashes], pa.int64())],
                ["doc_id", "digest", "n_bytes", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts(docs)
            .mapInArrow(digest, f"doc_id {kind}, digest binary, n_bytes long, key long"))


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class FuseFilter:
    """A static set of 64-bit keys: no key is missed, and one foreign key in 256 passes.

    Each key has a slot in three neighbouring segments, and the XOR of the three slots is its
    eight-bit fingerprint.  Slots are filled by peeling: a slot that only one open key uses can be
    set last for that key, in rounds over all such slots at once.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(keys, seed, segment, size) -> tuple[np.ndarray, np.ndarray]:
        x = _mixed(keys, seed)
        segments = np.uint64(size // segment - 2)
        first = (x >> np.uint64(32)) * segments >> np.uint64(32)
        inner = np.stack([x & np.uint64(segment - 1), (x >> np.uint64(18)) & np.uint64(segment - 1),
                          _mixed(x, 1) & np.uint64(segment - 1)])
        places = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inner
        return places.astype(np.int64), (_mixed(x, 2) & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        size = (int(len(keys) * max(1.13, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3)))) // segment + 3) * segment
        for seed in range(1000):
            places, prints = cls._places(keys, seed, segment, size)
            uses = np.bincount(places.ravel(), minlength=size)
            owners = np.zeros(size, np.int64)  # XOR of the keys that still use a slot
            for row in places:
                np.bitwise_xor.at(owners, row, np.arange(len(keys)))
            rounds, open_keys = [], len(keys)
            while open_keys:
                alone = np.flatnonzero(uses == 1)
                found, at = np.unique(owners[alone], return_index=True)
                if not len(found):
                    break
                rounds.append((found, alone[at]))
                gone = places[:, found]
                np.subtract.at(uses, gone.ravel(), 1)
                np.bitwise_xor.at(owners, gone.ravel(), np.tile(found, 3))
                open_keys -= len(found)
            if open_keys:
                continue
            slots = np.zeros(size, np.uint8)
            for found, at in reversed(rounds):
                slots[at] = 0
                slots[at] = prints[found] ^ np.bitwise_xor.reduce(slots[places[:, found]], axis=0)
            return cls(seed, segment, slots)
        raise ValueError("no seed gives a filter for these keys")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == prints


def text_groups(digests: DataFrame, n_buckets: int) -> DataFrame:
    """One row per different text of a batch: the ``keep_id`` that stays (the largest) and the group's size."""
    return (digests.groupBy("digest", "n_bytes", "key")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("bucket", F.pmod("key", F.lit(n_buckets)).cast("int")))


def build_filters(snapshot: DataFrame) -> DataFrame:
    """The fuse filter of every bucket of a snapshot."""
    def build(bucket: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(bucket["key"].to_numpy())
        return pd.DataFrame({"bucket": bucket["bucket"][:1], "seed": f.seed, "segment": f.segment,
                             "slots": [f.slots.tobytes()]})
    return (snapshot.select("bucket", "key").groupBy("bucket")
            .applyInPandas(build, "bucket int, seed int, segment int, slots binary"))


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The groups whose key a snapshot's filter lets pass; groups and filters meet by bucket."""
    def passing(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if new.empty or held.empty:
            return new[:0]
        row = held.iloc[0]
        f = FuseFilter(int(row["seed"]), int(row["segment"]), np.frombuffer(row["slots"], np.uint8))
        return new[f.may_hold(new["key"].to_numpy())]
    own = groups.select("bucket", "key", "digest", "n_bytes")
    return own.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(passing, own.schema)


def mark_exact_copies(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Find all documents with equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The collection arrives in ``n_batches`` batches by hash of the id.  Each is screened against
    the filters of all earlier snapshots, and what passes is joined with the exact buckets on the
    whole digest and the byte length.  Groups of one batch are formed before, so many copies cost
    one lookup.  Equal means identical after lower-casing A-Z; null counts as empty.  The row with
    the largest ``doc_id`` stays.  Repeated rows of one id count in ``group_size``; all of them
    have ``kept`` true if their id stays.  An empty table gives no rows.
    """
    with scratch_tables(docs.sparkSession):
        return kept_table(_mark(stored(text_digests(docs), "digests"), n_batches), "exact-copies")


def _mark(digests: DataFrame, n_batches: int) -> DataFrame:
    n_buckets = max(1, digests.count() // n_batches // BUCKET_ROWS)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    snapshots: list[DataFrame] = []
    filters: list[DataFrame] = []
    matches: list[DataFrame] = []
    for n in range(n_batches):
        groups = stored(text_groups(digests.filter(batch == n), n_buckets), "snapshot")
        for earlier, filtered in zip(snapshots, filters):
            known = screen(groups, filtered).select("digest", "n_bytes")
            matches.append(earlier.join(known, ["digest", "n_bytes"], "left_semi"))
        snapshots.append(groups)
        if n + 1 < n_batches:
            filters.append(stored(build_filters(groups), "filters"))
    # A text of several batches: its groups are merged.  All others stay as they were grouped.
    repeated = reduce(DataFrame.unionByName, matches).select("digest", "n_bytes").distinct() if matches else None
    groups = reduce(DataFrame.unionByName, snapshots)
    if repeated is not None:
        merged = (groups.join(repeated, ["digest", "n_bytes"], "left_semi").groupBy("digest", "n_bytes")
                  .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        groups = (groups.join(repeated, ["digest", "n_bytes"], "left_anti")
                  .select("digest", "n_bytes", "keep_id", "group_size").unionByName(merged))
    return (digests.join(groups.select("digest", "n_bytes", "keep_id", "group_size"), ["digest", "n_bytes"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of another, and which one of each group stays."""
    return mark_exact_copies(read_documents(spark, folder))
