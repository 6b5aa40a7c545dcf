"""Ingest jobs: raw report tables -> cleaned, current-version tables.

The patient table keeps the newest version of every case across all
quarters; the drug, reaction and outcome tables keep the rows of those
versions only, so every later statistic counts each case once.  Archives of
the old layouts (before 2014) are skipped, and an exact repeated line of a
member file counts once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_name
from ..operators.cases import keep_current_versions, latest_case_version, parse_child, parse_demo
from ..sources.archives import current_era
from ..sources.sinks import write_partitioned
from ..session import path_exists
from ..sources.tables import LOCATOR, REPORT_TABLES, read_report, table_path
from . import sqltext as _q

log = logging.getLogger(__name__)

DRUG_COLUMNS = ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "route",
                "drugname_lower", "prod_ai_lower", "quarter", "year"]
REAC_COLUMNS = ["primaryid", "caseid", "pt", "drug_rec_act", "quarter", "year"]
OUTC_COLUMNS = ["primaryid", "caseid", "outc_cod", "quarter", "year"]

PRIMARY_SUSPECT = ("PS",)


def ingest_demo(spark: SparkSession, data_dir: str, scope: str = "global",
                fill: bool = True) -> DataFrame:
    """Cleaned patient table: one row per case (or per case and quarter)."""
    return latest_case_version(read_report(spark, data_dir, "demo"), scope=scope, fill=fill)


def ingest_demo_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient table de-duplicated within each quarter only."""
    return ingest_demo(spark, data_dir, scope="quarter")


def ingest_demo_newest_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every case taken whole, gaps not filled."""
    return ingest_demo(spark, data_dir, fill=False)


def filter_roles(drug: DataFrame, roles: tuple[str, ...] = PRIMARY_SUSPECT) -> DataFrame:
    """Rows whose role code is one of ``roles``, compared exactly; null is dropped."""
    return drug.where(F.col("role_cod").isin(*roles))


def clean_drug(drug: DataFrame, demo: DataFrame,
               roles: tuple[str, ...] = PRIMARY_SUSPECT) -> DataFrame:
    """Primary-suspect drug rows of current versions with matching keys."""
    parsed = parse_child(drug, ["primaryid", "caseid", "drug_seq"])
    kept = keep_current_versions(filter_roles(parsed, roles), demo)
    return (kept.withColumn("drugname_lower", clean_name(F.col("drugname")))
                .withColumn("prod_ai_lower", clean_name(F.col("prod_ai")))
                .select(*DRUG_COLUMNS))


def clean_reac(reac: DataFrame, demo: DataFrame) -> DataFrame:
    """Reaction rows of current versions, terms kept exactly as read."""
    parsed = parse_child(reac, ["primaryid", "caseid"])
    return keep_current_versions(parsed, demo).select(*REAC_COLUMNS)


def clean_outc(outc: DataFrame, demo: DataFrame) -> DataFrame:
    """Outcome rows of current versions, codes kept as read."""
    parsed = parse_child(outc, ["primaryid", "caseid"])
    return keep_current_versions(parsed, demo).select(*OUTC_COLUMNS)


def ingest_drug(spark: SparkSession, data_dir: str, demo: DataFrame | None = None) -> DataFrame:
    demo = demo if demo is not None else ingest_demo(spark, data_dir)
    return clean_drug(read_report(spark, data_dir, "drug"), demo)


def ingest_reac(spark: SparkSession, data_dir: str, demo: DataFrame | None = None) -> DataFrame:
    demo = demo if demo is not None else ingest_demo(spark, data_dir)
    return clean_reac(read_report(spark, data_dir, "reac"), demo)


def ingest_outc(spark: SparkSession, data_dir: str, demo: DataFrame | None = None) -> DataFrame:
    demo = demo if demo is not None else ingest_demo(spark, data_dir)
    return clean_outc(read_report(spark, data_dir, "outc"), demo)


def cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables whose raw tables have landed, sharing one patient-table plan.

    The child tables follow the patient table, so without that there are none.
    """
    landed = [t for t in REPORT_TABLES if path_exists(spark, table_path(data_dir, REPORT_TABLES[t]))]
    if "demo" not in landed:
        return {}
    demo = ingest_demo(spark, data_dir)
    children = {"drug": ingest_drug, "reac": ingest_reac, "outc": ingest_outc}
    return {"demo": demo} | {t: build(spark, data_dir, demo) for t, build in children.items() if t in landed}


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str,
               tables: tuple[str, ...] = ("demo", "drug", "reac", "outc"),
               overwrite: bool = False) -> dict[str, str]:
    """Write the cleaned tables as ``<out_dir>/faers_<table>.parquet/year=...``.

    The patient table is written first and the child tables are restricted
    against the written copy, so the de-duplication runs once.  Row counts
    before and after de-duplication and before and after the role filter
    are logged; each is one aggregate (the counts after come from the
    written files).
    """
    paths = {t: f"{out_dir.rstrip('/')}/faers_{t}.parquet" for t in tables}
    demo = None
    if "demo" in paths:
        write_partitioned(ingest_demo(spark, data_dir), paths["demo"], overwrite=overwrite)
        demo = spark.read.parquet(paths["demo"])
        before = parse_demo(read_report(spark, data_dir, "demo")).count()
        log.info("demo rows before de-duplication %s, after %s", before, demo.count())
    else:
        demo = ingest_demo(spark, data_dir)
    for t in ("drug", "reac", "outc"):
        if t not in paths:
            continue
        raw = read_report(spark, data_dir, t)
        out = {"drug": clean_drug, "reac": clean_reac, "outc": clean_outc}[t](raw, demo)
        write_partitioned(out, paths[t], overwrite=overwrite)
        if t == "drug":
            roles = parse_child(raw, ["primaryid"]).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("role_cod").isin(*PRIMARY_SUSPECT)).alias("kept")).first()
            log.info("drug rows before role filter %s, after %s", roles["rows"], roles["kept"])
    return paths


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each ingest step, to show where rows are lost.

    Stages: demo_read, demo_valid_ids, demo_current, drug_read,
    drug_primary_suspect, drug_current.  Each read stage counts distinct
    lines (an exact repeat once) of current-era archives.
    """
    from ..functions.numeric import parse_id
    demo_raw = current_era(read_report(spark, data_dir, "demo")).dropDuplicates(LOCATOR)
    demo_counts = demo_raw.agg(
        F.count(F.lit(1)).alias("demo_read"),
        F.count_if(parse_id(F.col("primaryid")).isNotNull()
                   & parse_id(F.col("caseid")).isNotNull()).alias("demo_valid_ids"))
    drug_raw = current_era(read_report(spark, data_dir, "drug")).dropDuplicates(LOCATOR)
    drug_counts = drug_raw.agg(
        F.count(F.lit(1)).alias("drug_read"),
        F.count_if(F.col("role_cod").isin(*PRIMARY_SUSPECT)).alias("drug_primary_suspect"))
    demo = ingest_demo(spark, data_dir)
    current = demo.agg(F.count(F.lit(1)).alias("demo_current"))
    drug_current = ingest_drug(spark, data_dir, demo).agg(F.count(F.lit(1)).alias("drug_current"))
    stages = ["demo_read", "demo_valid_ids", "demo_current", "drug_read",
              "drug_primary_suspect", "drug_current"]
    parts = [demo_counts.select(F.lit(1).alias("stage_no"), F.lit(stages[0]).alias("stage"),
                                F.col(stages[0]).alias("rows_out")),
             demo_counts.select(F.lit(2), F.lit(stages[1]), F.col(stages[1])),
             current.select(F.lit(3), F.lit(stages[2]), F.col(stages[2])),
             drug_counts.select(F.lit(4), F.lit(stages[3]), F.col(stages[3])),
             drug_counts.select(F.lit(5), F.lit(stages[4]), F.col(stages[4])),
             drug_current.select(F.lit(6), F.lit(stages[5]), F.col(stages[5]))]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    # Six rows: the window below sees the whole (tiny) stage table at once.
    table = F.when(F.col("stage_no") <= 3, F.lit("demo")).otherwise(F.lit("drug"))
    w = Window.partitionBy(table).orderBy("stage_no")
    rows_in = F.coalesce(F.lag("rows_out").over(w), F.col("rows_out"))
    return (rows.withColumn("rows_in", rows_in)
                .select(F.col("stage_no").cast("int").alias("stage_no"), "stage",
                        F.col("rows_in").cast("bigint").alias("rows_in"),
                        F.col("rows_out").cast("bigint").alias("rows_out"),
                        F.when(F.col("rows_in") > 0,
                               F.bround(F.lit(100.0) * (F.col("rows_in") - F.col("rows_out"))
                                        / F.col("rows_in"), 2)).alias("pct_removed"))
                .orderBy("stage_no"))


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-table report ids with no patient row of any version.

    Ids are parsed and current-era only; invalid ids are ignored on both
    sides.  ``n_orphans`` is the number of such ids of the child table.
    """
    from ..functions.numeric import parse_id
    parents = (current_era(read_report(spark, data_dir, "demo"))
               .select(parse_id(F.col("primaryid")).alias("primaryid"))
               .where(F.col("primaryid").isNotNull()))
    found = None
    for t in ("drug", "reac", "outc"):
        ids = (current_era(read_report(spark, data_dir, t))
               .select(F.lit(t).alias("child_table"),
                       parse_id(F.col("primaryid")).alias("primaryid"))
               .where(F.col("primaryid").isNotNull()))
        found = ids if found is None else found.unionByName(ids)
    orphans = found.distinct().join(parents, "primaryid", "left_anti")
    counts = orphans.groupBy("child_table").agg(F.count(F.lit(1)).alias("n_orphans"))
    # At most three rows, one per child table.
    return (orphans.join(F.broadcast(counts), "child_table")
                   .select("child_table", "primaryid", F.col("n_orphans").cast("bigint")))


def monthly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per month of receipt; an unparseable or missing date is its own row."""
    from ..functions.numeric import parse_report_date
    demo = ingest_demo(spark, data_dir)
    month = F.trunc(parse_report_date(F.col("fda_dt")), "month")
    return demo.groupBy(month.alias("month")).agg(F.count(F.lit(1)).cast("bigint").alias("n_reports"))


# Reference SQL (DuckDB) for the ingest jobs.

_DEMO_FIELDS = ["fda_dt", "rept_cod", "gndr_cod", "age", "age_cod", "wt", "wt_cod", "occp_cod",
                "reporter_country"]


def _units_sql(age: str = "age", age_cod: str = "age_cod", wt: str = "wt", wt_cod: str = "wt_cod") -> str:
    af = (f"CASE upper({age_cod}) WHEN 'YR' THEN CAST(1 AS DOUBLE) WHEN 'DEC' THEN CAST(10 AS DOUBLE) "
          f"WHEN 'MON' THEN CAST(1 AS DOUBLE)/12 WHEN 'WK' THEN CAST(1 AS DOUBLE)/CAST(52.18 AS DOUBLE) "
          f"WHEN 'DY' THEN CAST(1 AS DOUBLE)/CAST(365.25 AS DOUBLE) WHEN 'HR' THEN CAST(1 AS DOUBLE)/8766 END")
    wf = (f"CASE upper({wt_cod}) WHEN 'KG' THEN CAST(1 AS DOUBLE) WHEN 'LBS' THEN CAST(0.453592 AS DOUBLE) "
          f"WHEN 'LB' THEN CAST(0.453592 AS DOUBLE) END")
    return (f"CASE WHEN {age} * ({af}) BETWEEN 0 AND 120 THEN {age} * ({af}) END AS age_years, "
            f"CASE WHEN {wt} * ({wf}) BETWEEN 1 AND 500 THEN {wt} * ({wf}) END AS weight_kg")


VALID_DEMO_ROWS_SQL = f"""
SELECT archive, member, line_no,
       {_q.valid_id('primaryid')} AS primaryid, {_q.valid_id('caseid')} AS caseid,
       fda_dt, rept_cod, gndr_cod, {_q.number('age')} AS age, age_cod, {_q.number('wt')} AS wt,
       wt_cod, occp_cod, reporter_country,
       {_q.quarter()} AS quarter, TRY_CAST(substr({_q.quarter()}, 1, 4) AS INTEGER) AS year
FROM report_demo
WHERE {_q.current_era()}
  AND {_q.valid_id('primaryid')} IS NOT NULL AND {_q.valid_id('caseid')} IS NOT NULL
"""


def _newest_sql(keys: str, fill: bool) -> str:
    w = (f"PARTITION BY {keys} ORDER BY primaryid, quarter, line_no "
         f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    if fill:
        fields = ", ".join(f"last_value({c} IGNORE NULLS) OVER ({w}) AS {c}" for c in _DEMO_FIELDS)
    else:
        fields = ", ".join(_DEMO_FIELDS)
    return f"""
SELECT primaryid, caseid, {", ".join(_DEMO_FIELDS)}, quarter, year, {_units_sql()}
FROM (
  SELECT primaryid, caseid, quarter, year, {fields},
         row_number() OVER (PARTITION BY {keys} ORDER BY primaryid DESC, quarter DESC, line_no DESC) AS rn
  FROM ({VALID_DEMO_ROWS_SQL})
) WHERE rn = 1
"""


# Newest version of each case, gaps filled from older versions.
CURRENT_CASES_SQL = _newest_sql("caseid", fill=True)
# The same, de-duplicated within each quarter only.
CURRENT_CASES_BY_QUARTER_SQL = _newest_sql("caseid, quarter", fill=True)
# Newest version of each case taken whole.
NEWEST_WHOLE_CASES_SQL = _newest_sql("caseid", fill=False)


def _child_sql(table: str, id_cols: list[str], text_cols: list[str], where: str = "TRUE") -> str:
    ids = ", ".join(f"{_q.valid_id(c)} AS {c}" for c in id_cols)
    return f"""
SELECT {ids}, {", ".join(text_cols)}, {_q.quarter()} AS quarter,
       TRY_CAST(substr({_q.quarter()}, 1, 4) AS INTEGER) AS year
FROM (SELECT DISTINCT ON (archive, member, line_no) * FROM {table} WHERE {_q.current_era()}) t
WHERE {where}
  AND {_q.valid_id('primaryid')} IN (SELECT primaryid FROM ({CURRENT_CASES_SQL}))
"""


# Primary-suspect drug rows of current versions with matching keys.
CURRENT_DRUG_ROWS_SQL = f"""
SELECT primaryid, caseid, drug_seq, role_cod, drugname, prod_ai, route,
       {_q.clean('drugname')} AS drugname_lower, {_q.clean('prod_ai')} AS prod_ai_lower, quarter, year
FROM ({_child_sql('report_drug', ['primaryid', 'caseid', 'drug_seq'],
                  ['role_cod', 'drugname', 'prod_ai', 'route'], "role_cod = 'PS'")})
"""
# Reaction rows of current versions.
CURRENT_REACTION_ROWS_SQL = _child_sql("report_reac", ["primaryid", "caseid"], ["pt", "drug_rec_act"])
# Outcome rows of current versions.
CURRENT_OUTCOME_ROWS_SQL = _child_sql("report_outc", ["primaryid", "caseid"], ["outc_cod"])

# Current reports per month of receipt.
MONTHLY_REPORTS_SQL = f"""
SELECT CASE WHEN regexp_full_match(fda_dt, '[0-9]{{8}}')
            THEN date_trunc('month', TRY_STRPTIME(fda_dt, '%Y%m%d'))::DATE END AS month,
       count(*) AS n_reports
FROM ({CURRENT_CASES_SQL}) GROUP BY 1
"""

# Child report ids with no patient row of any version.
ORPHAN_IDS_SQL = f"""
WITH parents AS (SELECT DISTINCT {_q.valid_id('primaryid')} AS primaryid FROM report_demo
                 WHERE {_q.current_era()} AND {_q.valid_id('primaryid')} IS NOT NULL),
ids AS (
  SELECT DISTINCT 'drug' AS child_table, {_q.valid_id('primaryid')} AS primaryid FROM report_drug WHERE {_q.current_era()}
  UNION SELECT DISTINCT 'reac', {_q.valid_id('primaryid')} FROM report_reac WHERE {_q.current_era()}
  UNION SELECT DISTINCT 'outc', {_q.valid_id('primaryid')} FROM report_outc WHERE {_q.current_era()}
),
orphans AS (SELECT * FROM ids WHERE primaryid IS NOT NULL AND primaryid NOT IN (SELECT primaryid FROM parents))
SELECT child_table, primaryid, count(*) OVER (PARTITION BY child_table) AS n_orphans FROM orphans
"""

# Rows before and after each ingest step.
ROW_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT ON (archive, member, line_no) * FROM report_demo WHERE {_q.current_era()}),
g AS (SELECT DISTINCT ON (archive, member, line_no) * FROM report_drug WHERE {_q.current_era()}),
s AS (
  SELECT 1 AS stage_no, 'demo_read' AS stage, (SELECT count(*) FROM d) AS rows_out
  UNION ALL SELECT 2, 'demo_valid_ids', (SELECT count(*) FROM d WHERE {_q.valid_id('primaryid')} IS NOT NULL
                                         AND {_q.valid_id('caseid')} IS NOT NULL)
  UNION ALL SELECT 3, 'demo_current', (SELECT count(*) FROM ({CURRENT_CASES_SQL}))
  UNION ALL SELECT 4, 'drug_read', (SELECT count(*) FROM g)
  UNION ALL SELECT 5, 'drug_primary_suspect', (SELECT count(*) FROM g WHERE role_cod = 'PS')
  UNION ALL SELECT 6, 'drug_current', (SELECT count(*) FROM ({CURRENT_DRUG_ROWS_SQL}))
),
f AS (SELECT stage_no, stage,
             coalesce(lag(rows_out) OVER (PARTITION BY stage_no <= 3 ORDER BY stage_no), rows_out) AS rows_in,
             rows_out FROM s)
SELECT stage_no, stage, rows_in, rows_out,
       CASE WHEN rows_in > 0 THEN round_even(100.0 * (rows_in - rows_out) / rows_in, 2) END AS pct_removed
FROM f
"""
