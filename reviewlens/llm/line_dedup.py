"""Removal of lines that earlier documents already hold, against levelled runs of line hashes.

Every batch of documents leaves a run: its new line hashes with the document that owns each,
bucketed and sorted by hash.  A batch is merge-joined with the runs there are; runs of a level
are merged into one of the next, so their number stays logarithmic in the number of batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.common import kept_table, new_folder, read_documents, scratch_tables, stored, texts, unused_name

BLANK = b" \t\n\v\f\r"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The 128-bit hash of a stripped line with A-Z lower-cased; none for short lines."""
    line = line.strip(BLANK).lower()
    if len(line) < least_chars or len(line) < 4 * least_chars and len(line.decode()) < least_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def document_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Rows ``doc_id, key``: the different lines of each document that are long enough to count."""
    def lines(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                own = {line_key(x, least_chars) for x in (text.as_py() or b"").split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("doc_id").type),
                                              pa.array(keys, pa.binary())], ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts(docs.filter("doc_id is not null"))
            .mapInArrow(lines, f"doc_id {kind}, key binary"))


class LineRuns:
    """The stored runs ``key, owner`` by level."""

    def __init__(self, spark: SparkSession, merge_at: int = 2):
        self.spark, self.merge_at = spark, merge_at
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.names: list[str] = []

    def __iter__(self):
        return (run for level in self.levels for run in level)

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", new_folder(self.spark, "line-run")).saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the runs out of the catalog; their files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, rows: DataFrame) -> None:
        """Store new keys as a run; a level with ``merge_at`` runs becomes one run of the next."""
        run, level = self._write(rows), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.merge_at:
                return
            run = self._write(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            level += 1


def repeated_lines(lines: DataFrame, n_batches: int = 3) -> DataFrame:
    """Rows ``doc_id, key`` of lines that a document with a smaller id holds too.

    Documents arrive in ``n_batches`` batches of ascending ids.
    """
    spark = lines.sparkSession
    cuts = lines.agg(F.percentile_approx("doc_id", [n / n_batches for n in range(1, n_batches)], 1000)).first()[0] or []
    runs, dropped = LineRuns(spark), []
    try:
        for n in range(len(cuts) + 1):
            batch = lines
            if n:
                batch = batch.filter(F.col("doc_id") > cuts[n - 1])
            if n < len(cuts):
                batch = batch.filter(F.col("doc_id") <= cuts[n])
            fresh = stored(batch.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count("*").alias("holders")), "lines")
            shared = []
            for run in runs:
                shared.append(fresh.select("key").join(run, "key"))
                fresh = fresh.join(run, "key", "left_anti")
            shared.append(fresh.filter("holders > 1").select("key", "owner"))
            owners = reduce(DataFrame.unionByName, shared)
            dropped.append(stored(batch.join(owners, "key").filter("doc_id > owner").select("doc_id", "key"), "dropped"))
            if n < len(cuts):
                runs.add(fresh.select("key", "owner"))
    finally:
        runs.forget()
    return reduce(DataFrame.unionByName, dropped)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, with_counts: bool = True) -> DataFrame:
    """The documents without lines that a document with a smaller ``doc_id`` holds.

    Lines are compared without white space at their ends and with A-Z lower-cased; those under
    ``least_chars`` characters always stay.  The columns of ``docs`` are kept, with ``text``
    rewritten, and ``n_lines`` (before) and ``n_dropped`` are added or replaced; without
    ``with_counts``, columns of these names are kept like all others.  A null text stays null and counts as one empty line.  Rows of one id count as one document, rows without
    an id keep all lines, and a text that loses every line becomes empty.
    """
    own_id, own_drops = unused_name(docs, "_doc_id"), unused_name(docs, "_drops")
    with scratch_tables(docs.sparkSession):
        drops = (repeated_lines(stored(document_lines(docs, least_chars), "document-lines"))
                 .groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_list("key").alias(own_drops)))
        drops = kept_table(drops, "lines-to-drop")
    counts = ["n_lines", "n_dropped"] if with_counts else []
    kept = docs.drop(*counts)
    columns_kept = kept.columns
    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, T.LongType()) for name in counts)])

    def rewrite(batches):
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, drop in zip(batch.column("text").cast(pa.binary()), batch.column(own_drops).to_pylist()):
                text = text.as_py()
                lines = (text or b"").split(b"\n")
                left = lines
                if drop:
                    drop = set(drop)
                    left = [x for x in lines if line_key(x, least_chars) not in drop]
                    text = b"\n".join(left)
                texts.append(text)
                totals.append(len(lines))
                gone.append(len(lines) - len(left))
            at = batch.schema.get_field_index("text")
            columns = [batch.column(n) for n in columns_kept]
            columns[at] = pa.array(texts, pa.binary()).cast(batch.schema.field("text").type)
            columns += [pa.array(n, pa.int64()) for n in (totals, gone)][:len(counts)]
            yield pa.RecordBatch.from_arrays(columns, [*columns_kept, *counts])

    return (kept.join(drops, F.col("doc_id") == F.col(own_id), "left").drop(own_id).mapInArrow(rewrite, schema))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the hash of the text that is left."""
    return (drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))
