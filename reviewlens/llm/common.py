"""Helpers shared by the text-collection operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import storage_path


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the Python workers, once for a session."""
    context = spark.sparkContext
    if not any(name.startswith("reviewlens") for name in context._python_includes):
        package = Path(__file__).resolve().parents[1]
        folder = tempfile.mkdtemp(prefix="reviewlens-code-")
        context.addPyFile(shutil.make_archive(f"{folder}/reviewlens", "zip", package.parent, package.name))


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One table of the text collection, with the columns its files have."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The ids and texts alone, ready for functions of this package that run in Python workers."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", docs["text"].cast("string").alias("text"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own below the shared storage folder; an open ``scratch_tables`` deletes it."""
    path = storage_path(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    for made in _scratch[-1:]:
        made.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared storage folder and continue from that copy.

    Later reads start from the files, so the work is done once and survives lost executors.
    Every call takes a new folder.  Inside ``scratch_tables`` the folder goes when the block ends.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: The folders made by each open block of ``scratch_tables``.
_scratch: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes in this block when it ends.

    Results that outlive the block are written with ``kept_table``.
    """
    _scratch.append([])
    try:
        yield
    finally:
        hadoop, configuration = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
        for path in _scratch.pop():
            folder = hadoop.Path(path)
            folder.getFileSystem(configuration).delete(folder, True)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, but the table outlives the open block of ``scratch_tables``.

    If that block lies in another one, the table belongs to the outer one.
    """
    own = _scratch.pop() if _scratch else None
    try:
        return stored(df, name)
    finally:
        if own is not None:
            _scratch.append(own)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece take about ``most_bytes``.

    A single longer text forms a piece of its own: texts are never cut here.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        first = held = 0
        for i, size in enumerate(sizes):
            if i > first and held + size > most_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)
