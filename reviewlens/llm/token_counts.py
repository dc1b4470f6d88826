"""Token counts of whole documents, long ones cut into chunks that are counted in parallel."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents
from reviewlens.llm.token_transducer import counter

#: ASCII white space, which no token spans.
GAP = re.compile(rb"[\x20\x09-\x0D]")


def count_tokens(docs: DataFrame, tokenizer: str, chunk_chars: int = 1 << 20) -> DataFrame:
    """Rows ``doc_id, n_bytes, n_tokens``: UTF-8 bytes and tokens of every whole text.

    ``tokenizer`` is the path of a byte-level pair-merge tokenizer file with word ends.  Counts
    equal those of the tokenizer's own library without added begin or end tokens.

    A text is cut every ``chunk_chars`` characters.  What a chunk does to the transducer depends
    on the unfinished word it is entered with, and only up to the first white space.  Its state
    map is therefore three values: the characters before the first gap, the tokens between the
    first and the last gap, and the unfinished word after the last one.  Maps compose by joining
    neighbouring ends, so chunks are counted on any executor and only their ends meet.

    A null or empty text has no bytes and no tokens.  Repeated rows each give a row, and a null
    ``doc_id`` stays null.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chunks = (docs.select("doc_id", text.alias("text"))
              .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                      F.octet_length("text").cast("long").alias("n_bytes"),
                      F.greatest(F.ceil(F.length("text") / chunk_chars), F.lit(1)).cast("int").alias("n"))
              .select("row", "doc_id", "n_bytes", "n", "text", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
              .select("row", "doc_id", "n_bytes", "n", "k",
                      F.when(F.col("n") == 1, F.col("text"))
                      .otherwise(F.substring("text", F.col("k") * chunk_chars + 1, F.lit(chunk_chars))).alias("text")))

    def maps(batches):
        tokens = counter(tokenizer)
        for batch in batches:
            inner, ends = [], []
            for n, chunk in zip(batch.column("n").to_pylist(), batch.column("text").cast(pa.binary())):
                chunk = chunk.as_py()
                first = GAP.search(chunk) if n > 1 else None
                if n == 1:
                    inner.append(tokens.count(chunk))
                    ends.append("")
                elif first is None:
                    inner.append(0)
                    ends.append(chunk.decode())
                else:
                    last = max(map(chunk.rfind, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
                    inner.append(tokens.count(chunk[first.start():last]))
                    ends.append((chunk[:first.start()] + b" " + chunk[last + 1:]).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "n_bytes", "k")), pa.array(inner, pa.int64()),
                 pa.array(ends, pa.string())], ["row", "doc_id", "n_bytes", "k", "inner", "ends"])

    def joined(batches):
        tokens = counter(tokenizer)
        for batch in batches:
            seams = [tokens.count(x.encode()) for x in batch.column("ends").to_pylist()]
            total = pa.compute.add(batch.column("inner"), pa.array(seams, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), total],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    by_chunk = chunks.mapInArrow(maps, f"row long, doc_id {kind}, n_bytes long, k int, inner long, ends string")
    whole = (by_chunk.groupBy("row", "doc_id", "n_bytes")
             .agg(F.sum("inner").alias("inner"), F.array_sort(F.collect_list(F.struct("k", "ends"))).alias("ends"))
             .withColumn("ends", F.array_join("ends.ends", "")))
    return whole.mapInArrow(joined, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (count_tokens(read_documents(spark, folder), tokenizer)
            .withColumn("over_limit", F.col("n_tokens") > limit))
