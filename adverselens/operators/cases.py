"""Report versions: parse, keep the newest version of each case, restrict children.

A case is amended by sending a new version (a larger ``primaryid``) with
the same ``caseid``.  The cleaned patient table keeps one row per case.  By
default the newest version wins and each of its empty fields is filled with
the newest non-empty value of an older version; ``fill=False`` keeps the
newest row whole.  Ties on ``primaryid`` go to the later quarter, then to the
later line of the member file.

The grouping uses ``max_by`` aggregates, which Spark combines on the map
side before the shuffle, so a case with very many versions costs one
partial row per map task instead of a single huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import age_to_years, parse_id, parse_number, weight_to_kg
from ..sources.archives import current_era, tag_period
from ..sources.tables import LOCATOR

DEMO_VALUE_COLUMNS = ["fda_dt", "rept_cod", "gndr_cod", "age", "age_cod", "wt", "wt_cod",
                      "occp_cod", "reporter_country"]
DEMO_COLUMNS = (["primaryid", "caseid"] + DEMO_VALUE_COLUMNS
                + ["quarter", "year", "age_years", "weight_kg"])


def parse_demo(raw: DataFrame) -> DataFrame:
    """Current-era patient rows with typed ids and numbers and their period.

    Rows whose ``primaryid`` or ``caseid`` is not a valid id are dropped.
    """
    df = tag_period(current_era(raw))
    df = (df.withColumn("primaryid", parse_id(F.col("primaryid")))
            .withColumn("caseid", parse_id(F.col("caseid")))
            .withColumn("age", parse_number(F.col("age")))
            .withColumn("wt", parse_number(F.col("wt"))))
    return df.where(F.col("primaryid").isNotNull() & F.col("caseid").isNotNull())


def _version_order() -> Column:
    return F.struct("primaryid", "quarter", "line_no")


def newest_version(parsed: DataFrame, keys: list[str], fill: bool = True,
                   value_columns: list[str] = DEMO_VALUE_COLUMNS) -> DataFrame:
    """One row per ``keys`` group from its newest version.

    With ``fill`` every value column takes the newest non-null value of the
    group; otherwise all columns come from the newest row.  Exact repeated
    rows need no de-duplication here: copies of a line carry the same values
    and the same order key, so they cannot change a maximum.
    """
    order = _version_order()
    winner = ["primaryid", "caseid", "quarter", "year"]
    winner = [c for c in winner if c not in keys]
    if fill:
        aggs = [F.max_by(F.col(c), order).alias(c) for c in winner]
        aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
                 for c in value_columns]
        out = parsed.groupBy(*keys).agg(*aggs)
    else:
        cols = winner + value_columns
        out = (parsed.groupBy(*keys)
               .agg(F.max_by(F.struct(*cols), order).alias("_row"))
               .select(*keys, *[F.col("_row")[c].alias(c) for c in cols]))
    return out


def with_units(df: DataFrame) -> DataFrame:
    """Add ``age_years`` and ``weight_kg`` and put the columns in table order."""
    return (df.withColumn("age_years", age_to_years(F.col("age"), F.col("age_cod")))
              .withColumn("weight_kg", weight_to_kg(F.col("wt"), F.col("wt_cod")))
              .select(*DEMO_COLUMNS))


def latest_case_version(raw_demo: DataFrame, scope: str = "global",
                        fill: bool = True) -> DataFrame:
    """The cleaned patient table from raw patient rows.

    ``scope="global"`` keeps one row per case across all quarters;
    ``scope="quarter"`` keeps one row per case and quarter, each quarter
    de-duplicated on its own.
    """
    keys = ["caseid"] if scope == "global" else ["caseid", "quarter"]
    return with_units(newest_version(parse_demo(raw_demo), keys, fill=fill))


def parse_child(raw: DataFrame, id_columns: list[str]) -> DataFrame:
    """Current-era child rows with their period and parsed id columns."""
    df = tag_period(current_era(raw))
    for c in id_columns:
        df = df.withColumn(c, parse_id(F.col(c)))
    return df


def keep_current_versions(child: DataFrame, demo: DataFrame) -> DataFrame:
    """Child rows whose report version survives in the patient table.

    Superseded versions and orphans (no patient row) are dropped, and an
    exact repeated line counts once.  Both sides are dealt by ``primaryid``
    and the rows sorted there, so a task holds one shuffle partition: neither
    all current reports, whose stored size is a small part of what they take in
    memory, nor all rows of the files it scans.
    """
    current = demo.select("primaryid").hint("shuffle_hash")
    kept = child.where(F.col("primaryid").isNotNull()).join(current, "primaryid", "left_semi")
    copies = Window.partitionBy("primaryid", *LOCATOR).orderBy("line_no")
    return kept.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
