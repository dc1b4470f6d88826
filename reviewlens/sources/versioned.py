"""Tables kept as numbered versions with an atomic commit marker.

A table at ``path`` is a set of folders ``v000001``, ``v000002``, ...; Spark writes a
``_SUCCESS`` file when a write job commits, and the current version is the highest
committed one.  A write that dies half-way leaves an uncommitted folder that readers
ignore, so an upsert either fully happens or not at all.  Works on any Hadoop file
system (HDFS, object stores, local).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[1:]) for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName()[1:].isdigit())


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:06d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def write_next(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back from storage."""
    nxt = (max(all_versions(spark, path)) if all_versions(spark, path) else 0) + 1
    target = version_path(path, nxt)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def committed_batches(spark: SparkSession, path: str, prefix: str = "batch=") -> list[int]:
    """Numbers of committed batch folders ``<prefix>NNNNNN`` below ``path``."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def batch_path(path: str, number: int, prefix: str = "batch=") -> str:
    return f"{path.rstrip('/')}/{prefix}{number:06d}"


def read_batches(spark: SparkSession, path: str, schema, prefix: str = "batch=", below: int | None = None,
                 after: int = 0, fmt: str = "parquet") -> DataFrame:
    """Union of committed batch folders, optionally only those numbered below ``below`` and above ``after``.

    Batches may be partitioned inside; a filter on the partition columns then leaves their other files unread.
    """
    nums = [n for n in committed_batches(spark, path, prefix) if n > after and (below is None or n < below)]
    if not nums:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    if prefix.endswith("="):
        reader = reader.option("basePath", path)
    return reader.load([batch_path(path, n, prefix) for n in nums]).select(schema.names)


def size_in_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes of all files below the folders."""
    total = 0
    for path in paths:
        fs, p, _ = _fs(spark, path)
        total += fs.getContentSummary(p).getLength()
    return total
