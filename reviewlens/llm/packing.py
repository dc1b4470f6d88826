"""Packing of tokenised documents into fixed windows by best-fit decreasing.

Windows and pieces have at most a few thousand different lengths, so the fit is planned on the
counts of pieces per length alone: all pieces of one length that go into equally full windows
are placed in one step.  The plan has a bounded size at any number of documents, and Spark then
looks up the place of every piece by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, slices, stored, texts


#: A full stop or comma beside anything but white space, a Latin letter or a digit: one word with it.
#: The bytes are UTF-8; C3 97 and C3 B7 are the multiplication and division signs.
JOINED = re.compile(rb"[.,](?:(?<=[^A-Za-z0-9\s\x80-\xbf].)|(?<=[^\xc3][\x80-\xbf].)|(?<=\xc3[\x97\xb7].)"
                    rb"|(?=[^A-Za-z0-9\s\xc3])|(?=\xc3[\x97\xb7]))", re.DOTALL)


class TokenIds:
    """Token ids of texts by the tokenizer's library, which sees every recent word once.

    The tokenizer must lower-case words, drop white space and take punctuation for words of its own.
    Words are kept with their ids until they take about ``most_bytes``.
    """

    def __init__(self, path: str, most_bytes: int = 64 << 20):
        self.library = Tokenizer.from_file(path)
        self.merges, self.most_bytes, self.held, self.words = self.library.model, most_bytes, 0, {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids.  No token spans ASCII white space, so the runs between are encoded.

        Case and single full stops or commas are taken off first, so that more runs are known.
        """
        if self.held > self.most_bytes:
            self.forget()
        split = []
        for text in texts:
            if b"<|" not in text and not JOINED.search(text):
                text = text.lower().replace(b".", b" . ").replace(b",", b" , ")
            split.append(text.split())
        new = list(set().union(*split).difference(self.words))
        for word in new:
            if word.isalpha() and word.islower():  # ASCII letters are one word, which goes straight to the merges
                found = [token.id for token in self.merges.tokenize(word.decode())]
            else:
                found = self.library.encode(word.decode(), add_special_tokens=False).ids
            ids = self.words[word] = array("I", found).tobytes()
            self.held += len(word) + len(ids) + 150  # with what Python needs for two objects and their entry
        return [b"".join(map(self.words.__getitem__, runs)) for runs in split]

    def forget(self) -> None:
        """Free the words."""
        self.words.clear()
        self.held = 0


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def cut_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                  with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut off full windows.

    Rows ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids`` (little-endian
    unsigned 32-bit).  A null or empty text is one piece that holds only the end id.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        tokens = token_ids(tokenizer)
        try:
            for batch in slices(batches, "text"):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), tokens.encode(
                        [x.as_py() or b"" for x in batch.column("text").cast(pa.binary())])):
                    text += closing
                    for at in range(0, len(text), 4 * window):
                        piece = text[at:at + 4 * window]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(text) // 4, piece))
                columns = list(zip(*rows))[:len(names)]
                types = [batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        finally:
            tokens.forget()  # the worker lives on after the task

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return texts(docs).mapInArrow(cut, schema)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.full = [False] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.full[node] = bool(self.groups[room])
        while node > 1:
            node //= 2
            self.full[node] = self.full[2 * node] or self.full[2 * node + 1]

    def add(self, room: int, first: int, n: int) -> None:
        if n:
            self.groups[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        group = self.groups[room].pop()
        self._mark(room)
        return group

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open window has."""
        node = length + self.leaves
        while not self.full[node]:
            while node & 1:  # a right child: its parent has nothing further right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.full[2 * node])
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, longest first, each in the tightest open window that has room.

    Rows ``(length, first_rank, n, first_window, each, offset)``: the ``n`` pieces of a length
    from ``first_rank`` on go to consecutive windows, ``each`` to one, from ``offset`` on.

    A step either ends a length or uses up a group of equally full windows, which at least halves
    its room.  A length splits off three groups at most, so the plan has no more than
    ``3 * window * (log2(window) + 1)`` rows.
    """
    open_windows, used, plan = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_windows.tightest(length)
            if room is None:
                room = window
                n = -(-left // (window // length))
                open_windows.add(room, used, n)
                used += n
            first, n = open_windows.take(room)
            each = room // length
            whole = min(n, left // each)
            for windows, pieces in ((whole, each), (1, left % each if whole < n and left < n * each else 0)):
                if windows and pieces:
                    plan.append((length, rank, windows * pieces, first, pieces, window - room))
                    open_windows.add(room - pieces * length, first, windows)
                    first, n = first + windows, n - windows
                    rank, left = rank + windows * pieces, left - windows * pieces
            open_windows.add(room, first, n)
    return plan


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the window of each piece and its place there.

    ``pieces`` has a ``length`` of 1 to ``window`` and must give the same rows whenever it is
    read, so pass a stored table.  Ranks within a length are counted in hashed buckets first, so
    a very common length is spread over many tasks.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in pieces.columns if c != "length"]
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = (bucketed.withColumn("_own", F.row_number().over(own) - 1)
              .join(starts, ["length", "_bucket"]).withColumn("_rank", F.col("_before") + F.col("_own")))
    plan = spark.createDataFrame(best_fit_plan(counts, window), "length long, _first long, _n long, _window long, "
                                                                "_each long, _offset long")
    placed = ranked.join(F.broadcast(plan), "length").filter(
        (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_n")))
    at = F.col("_rank") - F.col("_first")
    return placed.select(*pieces.columns, (F.col("_window") + F.floor(at / F.col("_each"))).alias("sequence_id"),
                         (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document, closed by an end id, in training sequences of at most 2048 tokens."""
    return pack_collection(read_documents(spark, folder), tokenizer)


def pack_collection(docs: DataFrame, tokenizer: str | None = None, window: int = 2048) -> DataFrame:
    """Tokenise, cut and pack the documents: one row per piece with its window and place.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with scratch_tables(docs.sparkSession):
        return kept_table(pack(stored(cut_documents(docs, tokenizer, window), "pieces"), window), "packed-pieces")
