"""Spark session helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "adverselens",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on; operators use ``try_*`` functions where junk is
    expected.  Adaptive execution re-plans joins and coalesces shuffle
    partitions at run time, and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        # Only effective when this call starts the JVM (local runs).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep state between runs (incremental ingest, streaming) or
    cut long lineages write below this folder, which a cluster sets to
    shared storage.  On a cluster a missing setting is an error: a
    machine-local fallback would not survive the loss of an executor.  In
    local mode (one machine, nothing to lose) a fresh temporary folder is
    taken instead and set as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as checkpoint folder only when the session names none.

    For local runs and tests; a cluster sets ``spark.checkpoint.dir`` itself.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(default)
        return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run below the checkpoint root."""
    import uuid
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back.

    Cuts the lineage of a result that later steps read several times: they
    read the stored files instead of re-running the plan, and a lost
    executor does not force a recomputation from the raw tables.  Hadoop
    deletes the folder when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.parquet(path)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system for any scheme."""
    if "://" not in path and not path.startswith("/"):
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
