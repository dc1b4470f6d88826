"""Spelling variants: words one character apart, found exactly over the nodes of two tries.

The nodes of the trie of all words are numbered, and so are those of the trie of all reversed
words.  A place in a word is then a pair of whole numbers: the node of what stands before it and the
node of what stands after it.  Two words that agree in the pair around a skipped character differ in
that character alone; a word whose pair around a skipped character is the pair of a gap in another
word has just that character more.  Pairs are joined by equality, and no strings are compared.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, ship_package, stored

LETTERS = r"A-Za-z\u00C0-\u00FF"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shared_length(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def trie_paths(words: Iterable[str], number: int, lower: tuple[str, list[int]] = ("", [0]),
               upper: tuple[str, list[int]] = ("", [0])) -> Iterator[list[int]]:
    """The trie nodes from the root to each of the sorted ``words``, new ones numbered from ``number``.

    ``lower`` and ``upper`` are words at or beyond the two ends of ``words`` with their known nodes.
    Any node that also has words beyond an end lies on the path to the word there.
    """
    previous, path = lower
    for word in words:
        path = path[:shared_length(previous, word) + 1]
        path += upper[1][len(path):shared_length(word, upper[0]) + 1]
        new = len(word) + 1 - len(path)
        path.extend(range(number, number + new))
        number += new
        previous = word
        yield path


def number_nodes(words: DataFrame, column: str, name: str, each: int = 50_000) -> DataFrame:
    """Add ``id`` and ``name``: the place of the row in the order of ``column``, and its trie path.

    ``column`` holds different non-null words.  Rows are dealt into ranges of about ``each`` words, and every
    range numbers its own part of the trie.  Only the words that bound the ranges reach the driver.
    """
    spark = words.sparkSession
    ranges = -(-words.count() // each)
    few = words.select(column).sample(min(1.0, 20 / each), seed=1) if ranges > 1 else words.select(column).limit(0)
    found = sorted(r[0] for r in few.toLocalIterator())
    bounds = [""] + sorted({found[i * len(found) // ranges] for i in range(1, ranges)} if found else ())
    known = [(word, path) for word, path in zip(bounds, trie_paths(bounds, 1))] + [("", [0])]

    def deal(batches):
        for batch in batches:
            at = [bisect_right(bounds, word) - 1 for word in batch.column(column).to_pylist()]
            yield batch.append_column("_range", pa.array(at, pa.int32()))

    def walk(group: pa.Table) -> pa.Table:
        group = group.sort_by(column)
        at = group["_range"][0].as_py()
        first = (at + 1) << 40
        paths = pa.array(trie_paths(group[column].to_pylist(), first, known[at], known[at + 1]), pa.list_(pa.int64()))
        return (group.drop_columns(["_range"]).append_column("id", pa.array(range(first, first + len(group)), pa.int64()))
                .append_column(name, paths))

    ship_package(spark)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return (words.mapInArrow(deal, f"{schema}, _range int").groupBy("_range")
            .applyInArrow(walk, f"{schema}, id long, {name} array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """Rows ``id, near, near_n``, both ways, for words that differ by one character.

    ``words`` has ``id``, ``word``, ``n`` and the trie paths ``before`` and ``after``.  A pair of
    words appears once each way.  At a pair of nodes no more words can meet than there are characters.
    """
    characters = F.split("word", "").alias("c")
    after = F.reverse("after")
    skips = F.arrays_zip(F.slice("before", 1, F.length("word")).alias("p"), F.slice(after, 2, F.length("word")).alias("s"),
                         characters, F.slice(F.split("word", ""), 2, F.length("word")).alias("d"))
    gaps = F.arrays_zip(F.col("before").alias("p"), after.alias("s"))
    # In a run of equal characters any may be skipped to the same effect: the last one stands for all.
    skipped = words.select("id", "n", F.explode(skips).alias("x")).select(
        "x.p", "x.s", F.when(F.col("x.c").eqNullSafe(F.col("x.d")), F.lit(0)).otherwise(F.lit(1)).alias("kind"), "id", "n")
    places = skipped.unionByName(words.select("id", "n", F.explode(gaps).alias("x")).select(
        "x.p", "x.s", F.lit(2).alias("kind"), "id", "n"))
    met = (places.groupBy("p", "s").agg(F.collect_list(F.struct("kind", "id", "n")).alias("words"))
           .filter(F.size("words") > 1))

    def near(a: Column, b: Column) -> Column:
        return (a["id"] != b["id"]) & ((a["kind"] < 2) & (b["kind"] < 2) | (a["kind"] + b["kind"] == 3))
    return (met.select("words", F.explode("words").alias("a")).select("a", F.explode("words").alias("b"))
            .filter(near(F.col("a"), F.col("b"))).select("a.id", F.col("b.id").alias("near"), F.col("b.n").alias("near_n")))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Rows ``word, form, root, n, n_near, form_n`` for a table of different words and their counts ``n``.

    Words are near if they differ by one inserted, deleted or replaced character.  The form of a word
    is its most frequent near word (ties: first in code-point order) if that is at least ``times`` as
    frequent; else null.  The root is reached by following forms; a word without form is its own.

    Rows with a null or repeated word must be left out before.  An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms end")
    spark = words.sparkSession
    with scratch_tables(spark):
        words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
        ahead = number_nodes(words, "word", "before")
        behind = number_nodes(words.select("word", F.reverse("word").alias("back")), "back", "after")
        placed = stored(ahead.join(behind.select("word", "after"), "word"), "trie_paths")
        best = F.max(F.struct("near_n", (-F.col("near")).alias("back"))).alias("best")
        chosen = near_words(placed).groupBy("id").agg(F.count("*").alias("n_near"), best)
        is_form = F.col("best.near_n") >= F.col("n") * times
        linked = stored(placed.select("id", "word", "n").join(chosen, "id", "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.back")).alias("form_id"), F.when(is_form, F.col("best.near_n")).alias("form_n")),
            "forms")

        # Each round doubles the steps that a pointer has taken, so a handful ends all chains.
        jumps = linked.filter("form_id is not null").select("id", F.col("form_id").alias("to"))
        while True:
            further = jumps.select(F.col("id").alias("to"), F.col("to").alias("next"))
            jumps = stored(jumps.join(further, "to", "left").select(
                "id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "roots")
            if jumps.filter("moved").isEmpty():
                break
            jumps = jumps.drop("moved")
        names = linked.select(F.col("id").alias("_id"), F.col("word").alias("_word"))
        forms = names.select(F.col("_id").alias("form_id"), F.col("_word").alias("form"))
        roots = jumps.join(names, F.col("to") == F.col("_id")).select("id", F.col("_word").alias("root"))
        return kept_table(linked.join(forms, "form_id", "left").join(roots, "id", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling_variants")


def find_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Rows ``doc_id, word``: every run of Latin letters of at least ``least_length``, A-Z in lower case.

    A null or empty text has no words.  Other columns are ignored.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def count_words(words: DataFrame, least_n: int = 2) -> DataFrame:
    """Rows ``word, n`` for each different word that occurs at least ``least_n`` times."""
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_n)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of the collection under their most common spelling."""
    return group_variants(count_words(find_words(read_documents(spark, folder))))
