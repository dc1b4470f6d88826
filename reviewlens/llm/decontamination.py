"""Passages of benchmark items in documents, found by shared q-grams and banded alignment.

Two passages within ``k`` edits share at least ``m - q + 1 - k * q`` runs of ``q`` characters,
and these lie on at most ``k + 1`` neighbouring diagonals.  So shared runs are counted in
overlapping bands of diagonals, and only bands that reach this number are aligned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewlens.llm.common import read_documents, slices, texts

#: Characters of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_CHARS = 1 << 20
#: Characters of the short passages by which excerpts are found, and how far apart these start:
#: any excerpt of 49 characters holds a whole one.
EXCERPT, STEP = 40, 10
GRAM = 12
BITS = 22


def characters(text: str) -> np.ndarray:
    """Code points in lower case, with white space as blanks; as many as the text has."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    codes = np.frombuffer(low.encode("utf-32-le"), np.uint32)
    return np.where((codes <= 13) & (codes >= 9), np.uint32(32), codes)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``GRAM`` (12) characters, built up from runs of 1, 2, 4 and 8."""
    runs, base = codes.astype(np.uint64), 0x9E3779B97F4A7C15
    fours = runs
    for n in (1, 2, 4):
        if len(runs) <= n:
            return np.empty(0, np.uint64)
        runs = runs[:-n] * np.uint64(pow(base, n, 2**64)) + runs[n:]
        fours = runs if n == 2 else fours
    whole = runs[:max(0, len(fours) - 8)] * np.uint64(pow(base, 4, 2**64)) + fours[8:]
    return whole ^ (whole >> np.uint64(29))


def align(patterns: list[np.ndarray], texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each pattern into a part of its text, and where that part ends.

    Only ``width`` diagonals from the text's first character on are filled.  All pairs advance
    together, one pattern character at a time.
    """
    longest = max(map(len, patterns))
    p = np.zeros((len(patterns), longest), np.uint32)
    t = np.full((len(patterns), longest + width), np.uint32(0xFFFFFFFF))
    for row, (pattern, text) in enumerate(zip(patterns, texts)):
        p[row, :len(pattern)] = pattern
        t[row, :min(len(text), t.shape[1])] = text[:t.shape[1]]
    lengths, steps = np.array(list(map(len, patterns))), np.arange(width)
    costs = np.zeros((len(patterns), width), np.int64)
    best, ends = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
    for i in range(longest):
        skipped = np.pad(costs[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=1 << 20)
        costs = np.minimum(costs + (t[:, i:i + width] != p[:, i:i + 1]), skipped)
        costs = np.minimum.accumulate(costs - steps, axis=1) + steps
        done = np.flatnonzero(lengths == i + 1)
        best[done], ends[done] = costs[done].min(axis=1), costs[done].argmin(axis=1) + i + 1
    return best, ends


class PassageIndex:
    """The q-grams of benchmark passages.

    An item is cut into passages of ``size`` characters that overlap by half, which may hold many
    edits.  With ``short``, it is also cut into passages of so many characters, one every ``STEP``,
    by which shorter excerpts are found.  Those of few different characters, such as rules and
    blanks, stand in many texts and tell no item.  Items under ``least`` characters are
    found only as they stand, from word boundary to word boundary.
    """

    def __init__(self, items: list[tuple], error: float = 0.07, size: int = 128, least: int = 32, short: int = 0):
        self.items, self.passages, self.short = [], [], []
        self.brief: dict[int, dict[bytes, list]] = {}
        for item, text in items:
            codes = characters(text or "")
            if len(codes) < least and len(own := characters((text or "").strip())):
                self.brief.setdefault(len(own), {}).setdefault(own.tobytes(), []).append(item)
            starts = [0] if len(codes) < size * 3 // 2 else [*range(0, len(codes) - size, size // 2), len(codes) - size]
            for start in starts if len(codes) >= least else ():
                self.items.append(item)
                self.passages.append(codes[start:start + size] if len(starts) > 1 else codes)
                self.short.append(False)
            for start in [*range(0, len(codes) - short, STEP), len(codes) - short] if len(codes) > short > 0 else ():
                if len(np.unique(own := codes[start:start + short])) >= 8:
                    self.items.append(item)
                    self.passages.append(own)
                    self.short.append(True)
        self.sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budgets = np.minimum((self.sizes * error).astype(np.int64), (self.sizes - GRAM) // GRAM)
        self.needed = self.sizes - GRAM + 1 - self.budgets * GRAM
        hashes = [gram_hashes(p) for p in self.passages]
        joined = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.of = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(h) for h in hashes])[order]
        self.at = np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes])[order] if hashes else np.empty(0, np.int32)
        self.known = np.zeros(1 << BITS, bool)
        self.known[joined >> np.uint64(64 - BITS)] = True

    def _verbatim(self, joined: np.ndarray, starts: np.ndarray) -> list[tuple]:
        """Rows like those of ``find`` for the items that are found only as they stand."""
        rows, runs, base = [], joined.astype(np.uint64), 0x9E3779B97F4A7C15
        for n in range(1, max(self.brief, default=0) + 1):
            if n > 1:
                runs = runs[:-1] * np.uint64(base) + joined[n - 1:]
            if n not in self.brief:
                continue
            wanted = [sum(c * pow(base, n - 1 - i, 2**64) for i, c in enumerate(np.frombuffer(own, np.uint32).tolist())) % 2**64
                      for own in self.brief[n]]
            for at in np.flatnonzero(np.isin(runs, np.array(wanted, np.uint64))).tolist():
                before, after = joined[max(0, at - 1):at + 1] if at else (0,), joined[at + n - 1:at + n + 1]
                if any(all(chr(c).isalnum() for c in pair) for pair in (before, after)):
                    continue  # within a word
                text = int(np.searchsorted(starts, at, side="right")) - 1
                first = at - int(starts[text])
                rows += [(text, item, first, first + n, 0, False) for item in self.brief[n].get(joined[at:at + n].tobytes(), ())]
        return rows

    def find(self, texts: list[str]) -> list[tuple[int, object, int, int, int, bool]]:
        """Rows ``(text number, item, start, end, edits, short)`` of all passages within their edit budget."""
        codes = [characters(x) for x in texts]
        starts = np.cumsum([0, *(len(c) + GRAM for c in codes)])
        joined = np.zeros(starts[-1], np.uint32)  # gaps keep runs from reaching into the next text
        for start, own in zip(starts, codes):
            joined[start:start + len(own)] = own
        rows = self._verbatim(joined, starts)
        hashes = gram_hashes(joined)
        places = np.flatnonzero(self.known[hashes >> np.uint64(64 - BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
        n = high - low
        if not n.sum():
            return rows
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage, diagonal = self.of[entry], np.repeat(places, n) - self.at[entry] + GRAM * 32
        text = np.searchsorted(starts, np.repeat(places, n), side="right") - 1
        half = self.budgets[passage] + 1
        found = set()
        for shift in (0, 1):  # bands of twice the span, moved by half a band
            band = (diagonal + shift * half) // (2 * half)
            keys, counts = np.unique(np.stack([text, passage, band]), axis=1, return_counts=True)
            for t, p, b in keys[:, counts >= self.needed[keys[1]]].T.tolist():
                k = int(self.budgets[p])
                found.add((t, p, b * 2 * (k + 1) - shift * (k + 1) - GRAM * 32 - k - int(starts[t])))
        groups = sorted(found, key=lambda x: (self.sizes[x[1]], x))  # passages of like length are aligned together
        for i in range(0, len(groups), 512):
            part = groups[i:i + 512]
            width = 4 * max(int(self.budgets[p]) for _, p, _ in part) + 4
            firsts = [max(0, first) for *_, first in part]
            edits, ends = align([self.passages[p] for _, p, _ in part],
                                [codes[t][first:] for (t, *_), first in zip(part, firsts)], width)
            good = [j for j, (_, p, _) in enumerate(part) if edits[j] <= self.budgets[p]]
            if not good:
                continue
            ends = ends + firsts
            # Backwards from its end, the same alignment tells where a passage starts.
            # It may be shorter than its pattern, so characters that match nothing come first.
            most = int(self.budgets.max())
            none = np.full(most, 0xFFFFFFFE, np.uint32)
            _, back = align([self.passages[part[j][1]][::-1] for j in good],
                            [np.concatenate([none, codes[part[j][0]][:ends[j]][::-1]]) for j in good], 1 + 2 * most)
            back -= most
            rows += [(part[j][0], self.items[part[j][1]], max(0, int(ends[j] - b)), int(min(ends[j], len(codes[part[j][0]]))),
                      int(edits[j]), self.short[part[j][1]]) for j, b in zip(good, back)]
        return rows


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``doc_id, item_id, start, end, edits``: each document that holds text of a benchmark item.

    ``start`` and ``end`` (exclusive) are characters of the whole text and span all passages found;
    ``edits`` is the fewest of any, short ones aside where a longer one is found.  Letter case and kinds of white space do not count as edits.
    Null and empty texts hold nothing, an empty benchmark finds nothing, and repeated rows of one
    id give one row an item.  Items are indexed in slices of a bounded size, each in a pass of its
    own, so a benchmark may have any size.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("length(text) > 0").distinct()
    n_slices = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // INDEX_CHARS)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits long, short boolean"
    own = texts(docs)

    def search(shared):
        def find(batches):
            index = shared.value
            for batch in slices(batches, "text", 2 << 20):
                ids = batch.column("doc_id")
                rows = index.find([x or "" for x in batch.column("text").to_pylist()])
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type),
                     *(pa.array(c, pa.int64()) for c in columns[2:5]), pa.array(columns[5], pa.bool_())],
                    ["doc_id", "item_id", "start", "end", "edits", "short"])
        return find

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = None
    for n in range(n_slices):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices)) == n).collect()
        hits = own.mapInArrow(search(spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in part], short=EXCERPT))), schema)
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                  F.min(F.struct("short", "edits"))["edits"].alias("edits"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, and where."""
    return benchmark_passages(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
