"""Readers for the landed tables.

Each table is one Parquet dataset named after the table inside a folder; the folder
is an argument.  Every reader declares its schema, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_format(spark: SparkSession, fmt: str, path: str | None = None, schema=None,
                **options: str) -> DataFrame:
    """Read a table through any Spark connector (parquet, orc, json, jdbc, ...)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_format(df: DataFrame, fmt: str, path: str | None = None, mode: str = "append", **options: str) -> None:
    """Write results through any Spark connector (parquet, json, jdbc, kafka, ...)."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


def read_corpus_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read historical review chunk files (JSON lines, wildcards allowed) as one input.

    The declared schema replaces inference; ``source_file`` records the chunk each row
    came from.
    """
    from pyspark.sql import functions as F
    fields = [f for f in schemas.REVIEW_CORPUS.fields if f.name != "source_file"]
    from pyspark.sql import types as T
    df = spark.read.schema(T.StructType(fields)).json(paths)
    return df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))


def stop_words(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """The words of one stop-word list, lower case, once each."""
    from pyspark.sql import functions as F
    return (read_table(spark, folder, "stop_words")
            .filter(F.col("list_name") == list_name)
            .select(F.lower("word").alias("word")).distinct())


def stop_word_list(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    """A stop-word list as a sorted Python list.

    Stop-word lists are small, fixed vocabularies (hundreds of words) that do not grow
    with the data; the size is checked so a wrong table cannot flood the driver.
    """
    limit = 100_000
    rows = stop_words(spark, folder, list_name).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop-word list {list_name!r} holds more than {limit} words")
    return sorted(r.word for r in rows)
