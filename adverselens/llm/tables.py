"""Table helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.session import checkpoint_root

BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    Later steps read the files instead of running the plan again, also after
    an executor is lost.  Hadoop deletes the folder when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    files, folder = _hadoop_folder(spark, path)
    files.deleteOnExit(folder)
    kept = spark.read.schema(df.schema).parquet(path)
    kept.kept_at = path
    return kept


def keep_in_buckets(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Write a table bucketed by ``keys``, so that later joins and groups on them read it without a shuffle."""
    spark = df.sparkSession
    run = uuid.uuid4().hex
    path, table = f"{checkpoint_root(spark)}/{name}/{run}", f"{name}_{run}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("compression", "zstd").option("path", path)
     .saveAsTable(table))
    files, folder = _hadoop_folder(spark, path)
    files.deleteOnExit(folder)
    kept = spark.table(table)
    kept.kept_at, kept.kept_as = path, table
    return kept


def limit_batches(spark: SparkSession) -> None:
    """Pass texts to Python in batches of at most 8 MB, for this session's later queries.

    Executors and their Python workers hold several copies of a batch at a
    time; a lower limit that the session has already stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(name, f"{BATCH_BYTES}b")


def discard_table(kept: DataFrame) -> None:
    """Delete a table that :func:`keep_in_buckets` returned, once no later step reads it."""
    kept.sparkSession.sql(f"DROP TABLE {kept.kept_as}")
    discard(kept)


def discard(kept: DataFrame) -> None:
    """Delete the files of a table that :func:`keep` returned, once no later step reads it."""
    files, folder = _hadoop_folder(kept.sparkSession, kept.kept_at)
    files.delete(folder, True)


def _hadoop_folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def packed(docs: DataFrame) -> DataFrame:
    """All columns as one struct ``row``, so that added columns cannot clash with them."""
    return docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"))


def quoted(name: str) -> Column:
    """A column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
