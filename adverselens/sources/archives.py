"""Quarter, year and format era from archive names.

Archives are named ``faers_ascii_<quarter>.zip``.  The quarter label is the
upper-cased text between the prefix and ``.zip``; the year is taken from the
first ``_``-separated token of the stem that starts with four digits.
Archives of 2014 on (or with no year) use the current ``$``-delimited layout,
era 3; 2012 and 2013 are era 2 and earlier years era 1.  Only era 3 is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_ERA_START = 2014
TRANSITION_ERA_START = 2012


def archive_stem(archive: Column) -> Column:
    return F.regexp_replace(archive, r"\.zip$", "")


def archive_quarter(archive: Column) -> Column:
    return F.upper(F.regexp_extract(archive, r"^faers_ascii_(.*)\.zip$", 1))


def archive_year(archive: Column) -> Column:
    """Four leading digits of the first ``_``-separated stem token that has them.

    The ``.zip`` suffix cannot change which token starts with four digits,
    so the name is searched as it is.
    """
    year = F.regexp_extract(archive, r"(?:^|_)([0-9]{4})", 1)
    return F.when(year != "", year.cast("int"))


def archive_era(archive: Column) -> Column:
    year = archive_year(archive)
    return (F.when(year.isNull() | (year >= CURRENT_ERA_START), F.lit(3))
            .when(year >= TRANSITION_ERA_START, F.lit(2))
            .otherwise(F.lit(1)))


def tag_period(df: DataFrame) -> DataFrame:
    """Add ``quarter`` and ``year`` from the archive name."""
    q = archive_quarter(F.col("archive"))
    return df.withColumn("quarter", q).withColumn("year", F.substring(q, 1, 4).try_cast("int"))


def current_era(df: DataFrame) -> DataFrame:
    """Rows of archives in the current layout, from 2014 on; an archive without a year is left out."""
    return df.where(archive_year(F.col("archive")) >= CURRENT_ERA_START)


def archive_inventory(tables: list[DataFrame], quarter_filter: str | None = None) -> DataFrame:
    """One row per landed archive: quarter, year, era, whether a run reads it, rows.

    ``quarter_filter`` is a case-insensitive substring of the archive stem, so
    ``2024`` selects a whole year.  Rows are counted over all given tables,
    repeats included.
    """
    rows = None
    for t in tables:
        part = t.select("archive")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("archive").agg(F.count(F.lit(1)).alias("n_rows"))
    era = archive_era(F.col("archive"))
    selected = era == 3
    if quarter_filter is not None:
        selected = selected & F.upper(archive_stem(F.col("archive"))).contains(quarter_filter.upper())
    return counts.select(
        "archive",
        archive_quarter(F.col("archive")).alias("quarter"),
        archive_year(F.col("archive")).alias("year"),
        era.alias("era"),
        selected.alias("selected"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def require_selection(inventory: DataFrame) -> DataFrame:
    """Fail at once when no archive is selected; otherwise return the inventory unchanged."""
    if inventory.where("selected").isEmpty():
        raise ValueError("no landed archive matches the quarter filter")
    return inventory
