"""Divergence audit: how far the word use of each source is from the other sources of its language.

Arrow's own functions count words inside each task, and only partial counts are shuffled.  The
merged counts of a language are then dealt into shards of terms.  A shard holds one column of counts
for each term over all sources of the language, and gives its share of every divergence.

All shares are whole numbers: the share of a term in ``N`` occurrences of ``V`` terms is
``p = 1 + floor(10^9 * (count + 1) / (N + V))``, and a term adds ``floor((p - q)^2 / q)`` to the
divergence of shares ``p`` from shares ``q``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, ship_package, slices, stored

#: What lies between terms: ASCII other than letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def text_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and holding documents of each term, by ``lang`` and ``source`` of the batch."""
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), GAPS)
    words = split.flatten().dictionary_encode()
    rows = pa.table({"row": pc.list_parent_indices(split), "code": words.indices})
    by_row = rows.group_by(["row", "code"]).aggregate([([], "count_all")])
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
    keys = pa.table({"lang": pc.take(groups.field("lang"), by_row["row"]),
                     "source": pc.take(groups.field("source"), by_row["row"]),
                     "code": by_row["code"], "n": by_row["count_all"]})
    merged = keys.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    terms = pc.take(words.dictionary, merged["code"])
    return pa.table([merged["lang"], merged["source"], terms, merged["n_sum"], merged["n_count"]],
                    ["lang", "source", "term", "n", "docs"]).filter(pc.not_equal(terms, ""))


def merge_counts(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns(["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs`` of ASCII-lower-cased terms, summed within tasks.

    A task passes its counts on whenever they exceed ``most_rows`` rows, so its memory is bounded.
    """
    ship_package(docs.sparkSession)
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches):
        held, rows = [], 0
        for batch in slices(batches, "text", 16 << 20):
            held.append(text_terms(batch))
            rows += held[-1].num_rows
            if rows > most_rows:
                held = [merge_counts(held)]
                rows = held[0].num_rows
                if rows > most_rows // 2:
                    yield from held[0].select(names).combine_chunks().to_batches(100_000)
                    held, rows = [], 0
        if held:
            yield from merge_counts(held).select(names).combine_chunks().to_batches(100_000)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / total)``, exact for totals up to 9 * 10^15."""
    found, rest = np.divmod(counts + 1, total)
    for _ in range(3):  # three digits at a time, so that no product outgrows 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def terms_added(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each term adds to the divergence of ``p`` from ``q``."""
    gap = p - q
    return gap * gap // q


def shard_divergences(counts: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """One shard's part of all source pairs, and its terms that may be among the ``top`` of a source.

    ``counts`` has ``source, term, n``; ``sources`` names all sources of the language with their
    ``total``, the ``lang_total`` of all of them, and the number ``v`` of terms.
    """
    lang, v = sources["lang"][0], sources["v"][0].as_py()
    names = sources["source"].combine_chunks()
    terms = counts["term"].combine_chunks().dictionary_encode()
    table = np.zeros((len(names), len(terms.dictionary)), np.int64)
    table[pc.index_in(counts["source"], names).to_numpy(), terms.indices.to_numpy()] = counts["n"].to_numpy()
    p = shares(table, sources["total"].to_numpy()[:, None] + v)
    q = shares(table.sum(axis=0), sources["lang_total"][0].as_py() + v)
    found = []

    def add(part, of, items, values):
        n = len(values)
        found.append(pa.table([pa.repeat(lang, n), pa.repeat(names[of], n), pa.repeat(part, n), items,
                               pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]))

    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        sums = np.array([terms_added(p[i], p[j]).sum() for j in others], np.int64)
        add("pair", i, names.take(pa.array(others)), sums)
        more = np.flatnonzero((table[i] > 0) & (p[i] > q))
        values = terms_added(p[i][more], q[more])
        if len(values) > top:  # ties of the last value stay
            near = values >= np.partition(values, -top)[-top]
            more, values = more[near], values[near]
        add("term", i, terms.dictionary.take(pa.array(more)), values)
    return pa.concat_tables(found)


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, cells: int = 1 << 20) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``: what sets each source of a language apart.

    ``docs`` has ``text``, ``lang`` and ``source``.  A language keeps the terms that at least
    ``least_docs`` of its rows hold.  Part ``pair`` gives the divergence of the source from each other
    source of its language, largest first.  Part ``term`` gives the ``top`` terms that the source
    uses more than its language does, by what they add to the divergence from the language.

    A null text, language or source counts as empty.  Repeated rows count as often as they occur.
    A source without terms is compared like any other; a language without kept terms has pairs of
    value 0 and no terms.  Ties rank by UTF-8 order of the item, and an empty table gives no rows.
    Other columns are ignored.  A task works on about ``cells`` counts, whatever the vocabulary.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    with scratch_tables(spark):
        partial = count_terms(docs)
        merged = stored(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                        "term_counts")
        kept = (merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
                .filter(F.col("docs") >= least_docs).select("lang", "term"))
        counts = stored(merged.join(kept, ["lang", "term"]).select("lang", "source", "term", "n"), "kept_counts")

        groups = docs.select("lang", "source").distinct()
        totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sizes = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
            F.count("*").alias("v"), F.sum("n").alias("lang_total"))
        sources = (groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                   .fillna(0, ["total", "v", "lang_total"]))
        widths = groups.groupBy("lang").agg(F.count("*").alias("_sources")).join(sizes.select("lang", "v"), "lang", "left")
        shards = widths.select("lang", F.greatest(F.ceil(F.col("_sources") * F.coalesce("v", F.lit(0)) / cells),
                                                  F.lit(1)).cast("int").alias("shards"))
        sources = stored(sources.join(shards, "lang"), "sources")
        shards = sources.select("lang", "shards").distinct()

        def shard_of(term: Column, shards: Column) -> Column:
            return F.pmod(F.xxhash64(term), shards).cast("int")

        dealt = counts.join(shards, "lang").withColumn("shard", shard_of(F.col("term"), F.col("shards"))).drop("shards")
        beside = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            return shard_divergences(left, right, top)

        found = stored(dealt.groupBy("lang", "shard").cogroup(beside.groupBy("lang", "shard")).applyInArrow(
            compare, "lang string, source string, part string, item string, value long"), "divergences")
        pairs = (found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
        order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
        ranked = (pairs.withColumn("rank", F.row_number().over(order))
                  .unionByName(found.filter("part = 'term'").withColumn("rank", F.row_number().over(order))
                               .filter(F.col("rank") <= top)))
        return kept_table(ranked, "source_audit")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word use of every source of the collection within its language."""
    return audit_sources(read_documents(spark, folder))
