"""Table profiling: missing values, frequencies, top values, numeric summaries, shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .graph import range_parts


def missing_rate(df: DataFrame) -> DataFrame:
    """Null count and share (percent, half-even to 2 places) per column, highest first.

    One pass computes every column's null count; ``stack`` turns the single
    wide row into one row per column.  Empty text is not null.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', m{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("__rows", f"stack({len(cols)}, {pairs}) as (column_name, n_missing)")
    pct = F.when(F.col("__rows") > 0,
                 F.bround(F.col("n_missing") * 100.0 / F.col("__rows"), 2)).otherwise(F.lit(0.0))
    # One row per column of the table: the window sees a handful of rows.
    w = Window.orderBy(F.desc("n_missing"), F.asc("column_name"))
    return (long.select("column_name", F.col("n_missing").cast("bigint").alias("n_missing"),
                        pct.alias("pct_missing"))
                .withColumn("rank", F.row_number().over(w).cast("int")))


def value_counts(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Rows per distinct non-null value (case and blanks matter), repeats included."""
    if where is not None:
        df = df.where(where)
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def top_values(df: DataFrame, column: str, k: int = 20, where: Column | None = None) -> DataFrame:
    """The ``k`` most frequent values, ties by value; ranks 1 to k.

    ``orderBy(...).limit(k)`` is a top-k: each task keeps k rows, so only
    k rows per task move.
    """
    counts = value_counts(df, column, where)
    top = counts.orderBy(F.desc("n"), F.asc("value")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value", "n")


def spelling_variants(drug: DataFrame, term: str, k: int = 20, column: str = "drugname") -> DataFrame:
    """Most frequent raw spellings of names containing ``term``, ignoring case."""
    rows = drug.where(F.lower(F.col(column)).contains(term.lower()))
    counts = rows.groupBy(F.col(column).alias("drugname")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("drugname")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("drugname"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "drugname", "n")


def quantiles(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """One row with the exact quantiles ``q0, q1, ...`` of a column, interpolated between closest ranks.

    Distinct values are counted and cut into sorted ranges.  The totals of
    the ranges below and the counts inside a range give each value its
    ranks, so no task holds more than a range.
    """
    value = F.col(column).cast("double")
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts = range_parts(counts, "value")
    # One row per range, so windows over all of them are small.
    sizes = parts.groupBy("_part").agg(F.sum("n").alias("size"))
    below = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_part", F.coalesce(F.sum("size").over(below), F.lit(0)).alias("below"),
                         F.sum("size").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_part").orderBy("value")
    ranked = parts.withColumn("until", F.sum("n").over(inside)).join(sizes, "_part").withColumn("until", F.col("below") + F.col("until"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("until") - F.col("n") <= rank) & (rank < F.col("until")), F.col("value")))

    places = [F.lit(p) * (F.col("total") - 1) for p in probs]
    found = ranked.agg(*[at(f(p)).alias(f"{side}{i}") for i, p in enumerate(places) for side, f in (("low", F.floor), ("high", F.ceil))],
                       F.max("total").alias("total"))
    part = [p - F.floor(p) for p in places]
    return found.select(*[(F.col(f"low{i}") * (1 - p) + F.col(f"high{i}") * p).alias(f"q{i}") for i, p in enumerate(part)])


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a column."""
    c = F.col(column).cast("double")
    whole = df.where(c.isNotNull()).agg(
        F.count(c).cast("bigint").alias("count"), F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max"))
    # Both sides are one row.
    quartiles = quantiles(df, column, [0.25, 0.5, 0.75]).withColumn("_one", F.lit(1))
    return (whole.withColumn("_one", F.lit(1)).join(quartiles, "_one")
                 .select("count", "mean", "stddev", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                         F.col("q2").alias("p75"), "max"))


def preview(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct non-null values in code-point order; ranks 1 to k."""
    vals = (df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
              .distinct().orderBy("value").limit(k))
    return vals.select(F.row_number().over(Window.orderBy("value")).cast("int").alias("rank"), "value")


def table_shapes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and each column's simple type name, per table.

    Row counts read no columns; schemas come from the Parquet footers.
    """
    out = None
    for name, df in tables.items():
        fields = [(name, f.name, i + 1, f.dataType.simpleString(), len(df.columns))
                  for i, f in enumerate(df.schema.fields)]
        meta = spark.createDataFrame(fields, "table_name string, column_name string, position int, "
                                             "data_type string, n_columns int")
        n = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn("table_name", F.lit(name))
        part = meta.join(n, "table_name").select("table_name", "column_name", "position",
                                                 "data_type", "n_rows", "n_columns")
        out = part if out is None else out.unionByName(part)
    return out


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored file of a written table, with its partition folder.

    Counts come from the hidden ``_metadata.file_path`` column.  Files
    without rows come from a listing of the paths, which reads no content
    and stays on the executors.
    """
    def norm(c):
        # The listing and the row metadata spell local paths differently
        # (file:/ and file:///); compare one spelling.
        return F.regexp_replace(c, r"^file:/+", "file:///")

    counts = (spark.read.parquet(path).select(norm(F.col("_metadata.file_path")).alias("file_path"))
                .groupBy("file_path").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
                  .select(norm(F.col("path")).alias("file_path")))
    folder = F.regexp_extract(F.col("file_path"), r"/([^/=]+=[^/]*)/[^/]*$", 1)
    return (files.join(counts, "file_path", "left")
                 .select("file_path", F.when(folder != "", folder).alias("partition"),
                         F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))
