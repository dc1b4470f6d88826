"""Byte-pair encoding of whole documents, cut first where no token can reach across.

A pair of neighbouring bytes that occurs inside no token of the vocabulary is a forced boundary:
no merge ever joins the text before it with the text after it.  The fragments between forced
boundaries are encoded by themselves, each different one once, and their ids are joined.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.common import read_documents, slices, texts

#: UTF-8 of the white-space characters beyond ASCII.
WIDE_SPACE = re.compile("|".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                           0x205F, 0x3000])).encode())


#: A run of Latin letters with at most one space before it.
WORD = re.compile(" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentIds(dict):
    """Ids of fragments by the tokenizer's library, kept until they take about ``most_bytes``.

    A single word needs no splitting, so it goes straight to the merges.
    """

    def __init__(self, library: Tokenizer, most_bytes: int):
        super().__init__()
        self.library, self.merges, self.most_bytes, self.held = library, library.model, most_bytes, 0
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if WORD.fullmatch(text):
            found = [t.id for t in self.merges.tokenize(fragment.decode("latin-1").translate(self.letters))]
        else:
            found = self.library.encode(text, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        size = len(fragment) + len(ids) + 200  # with what Python needs for two small objects and their entry
        if self.held + size > self.most_bytes:
            self.clear()
            self.held = 0
        if size <= self.most_bytes // 1000:
            self[fragment] = ids
            self.held += size
        return ids


class FragmentEncoder:
    """Encodes and decodes with a byte-level pair-merge tokenizer file.

    The tokenizer must keep the text as it is (no normaliser, no added leading space) and split it
    into runs of letters, digits and other signs, with one leading space.
    """

    def __init__(self, path: str, most_bytes: int = 64 << 20):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings["pre_tokenizer"] or {}
        if (settings["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter["use_regex"]):
            raise ValueError(f"{path} is no byte-level tokenizer that keeps its text as it is")
        added = settings["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        byte_of = byte_letters()
        self.pieces = {i: bytes(map(byte_of.__getitem__, token)) for token, i in settings["model"]["vocab"].items()}
        self.certain = self._forced_boundaries(self.pieces.values())
        self.added = {t["content"].encode(): array("I", [t["id"]]).tobytes() for t in added}
        self.pieces |= {t["id"]: t["content"].encode() for t in added}
        self.specials = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        self.known = FragmentIds(self.library, most_bytes)

    @staticmethod
    def _forced_boundaries(tokens) -> np.ndarray:
        """For each byte pair whether a text is surely cut between the two.

        The pair occurs in no token.  Three more rules keep the splitter from seeing a different
        context: no cut inside a character, after white space, or before an apostrophe.
        """
        inside = np.zeros(1 << 16, bool)
        joined = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint16)
        pairs = joined[:-1] << 8 | joined[1:]
        ends = np.cumsum([len(t) for t in tokens])[:-1] - 1
        inside[np.delete(pairs, ends)] = True
        certain = ~inside.reshape(256, 256)
        certain[list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f")] = False
        certain[:, 0x80:0xC0] = False
        certain[:, ord("'")] = False
        return certain.reshape(-1)

    def fragments(self, text: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
        """The text cut at its forced boundaries, in lists of about ``block`` bytes."""
        wide = WIDE_SPACE.search(text) is not None
        start = 0
        for at in range(0, len(text), block):
            codes = np.frombuffer(text, np.uint8, min(block + 1, len(text) - at), at).astype(np.uint16)
            cut = self.certain[codes[:-1] << 8 | codes[1:]]
            if wide:  # the character before might be white space
                cut &= codes[:-1] < 0x80
            edges = [start, *(np.flatnonzero(cut) + (at + 1)).tolist()]
            start = edges[-1]
            yield [text[i:j] for i, j in pairwise(edges)]
        yield [text[start:]] if start < len(text) else []

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        ids, start = [], 0
        for special in chain(self.specials.finditer(text), [None]):
            plain = text[start:special.start() if special else None]
            ids += [b"".join(map(self.known.__getitem__, fragments)) for fragments in self.fragments(plain)]
            if special:
                ids.append(self.added[special.group()])
                start = special.end()
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, array("I", ids))).decode(errors="replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows ``doc_id, ids``: the token ids of every whole text, little-endian unsigned 32-bit.

    ``tokenizer`` is the path of a byte-level pair-merge tokenizer file.  Ids equal those of the
    tokenizer's own library without added begin or end tokens; strings of special tokens inside a
    text become those tokens.  A null or empty text has no ids, repeated rows each give a row, a
    null ``doc_id`` stays null, and an empty table gives no rows.  Other columns are ignored.
    """
    def run(batches):
        tokens = encoder(tokenizer)
        for batch in slices(batches, "text"):
            found = [tokens.encode(x.as_py() or b"") for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows ``doc_id, ids, text``: the text that each row's ``ids`` stand for, special tokens included."""
    def run(batches):
        tokens = encoder(tokenizer)
        for batch in slices(batches, "ids"):
            text = [tokens.decode(x.as_py() or b"") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def document_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of ids and text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode(encode(read_documents(spark, folder), tokenizer), tokenizer).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
