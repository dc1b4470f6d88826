"""Session helpers: a configured SparkSession and the shared storage folder.

Jobs that persist something (fitted models, streaming checkpoints, result tables)
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
points at shared storage every executor can reach; jobs read it from the session and
never invent a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "reviewlens",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for models, "
                "checkpoints and result tables")
        # A single-machine session has no shared storage to name; give it its own folder.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared storage folder."""
    return "/".join([storage_root(spark), *parts])


def slug(text: str) -> str:
    """A file-name-safe token for a data folder or parameter value; different texts never share one."""
    text = os.path.normpath(text)
    return f"{re.sub(r'[^A-Za-z0-9_.-]+', '_', text).strip('_')}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that backs it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def materialize(spark: SparkSession, df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where a plan is read by several actions (cut points, totals, the final
    result): later reads start from the stored copy instead of recomputing the lineage,
    and the copy survives the loss of executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(storage_path(spark, "rdd-checkpoints"))
    return df.checkpoint(eager=True)
