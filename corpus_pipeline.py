"""Prepares the documents of a text collection for training a language model.

Toxic documents go, lines that earlier documents hold go, one document of every group of near
copies stays, documents that hold benchmark passages go, and the rest is packed into sequences.

No stage drops a document for a null or empty text.  Rows of one id count as one document and go or
stay together, save that toxicity is judged row by row; rows without an id are compared with no
others and stay unless they are toxic.  Other columns pass unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, stored
from reviewlens.llm.decontamination import benchmark_passages
from reviewlens.llm.line_dedup import drop_repeated_lines
from reviewlens.llm.packing import pack_collection
from reviewlens.llm.shingle_join import near_duplicate_groups
from reviewlens.llm.toxicity import drop_toxic, train_examples


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that labelled examples do not show to be toxic."""
    return drop_toxic(docs, train_examples(docs, read_documents(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines of earlier ones; a document may lose all of its text."""
    return drop_repeated_lines(docs, with_counts=False)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near copies."""
    copies = near_duplicate_groups(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    leaks = stored(benchmark_passages(docs, read_documents(spark, sf_dir, "benchmark")), "leaks")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return pack_collection(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line duplicates", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it.

    Only the last result outlives the run.
    """
    with scratch_tables(spark):
        docs = read_documents(spark, sf_dir)
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        return kept_table(STAGES[-1][1](spark, docs, sf_dir), "prepared-documents")
