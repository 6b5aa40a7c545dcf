"""Validation and profiling jobs over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling, quality
from ..sources.tables import read_report, read_table
from .ingest import (CURRENT_CASES_SQL, CURRENT_DRUG_ROWS_SQL, CURRENT_OUTCOME_ROWS_SQL,
                     CURRENT_REACTION_ROWS_SQL, cleaned_tables, ingest_demo)

CLEANED = ("demo", "drug", "reac", "outc")


def _counts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: df.agg(F.count(F.lit(1)).alias("n")) for t, df in tables.items()}


def findings(spark: SparkSession, tables: dict[str, DataFrame], expected: DataFrame | None = None,
             quarter: str | None = None) -> DataFrame:
    """Union of the presence, quarter-count, ratio and key-uniqueness findings."""
    expected = expected if expected is not None else quality.expected_ranges(spark)
    present = quality.check_tables_present(spark, [t for t in CLEANED if t in tables])
    if any(t not in tables for t in CLEANED):
        return present
    parts = [present,
             quality.check_quarter_counts(tables["demo"], expected, quarter),
             quality.check_table_ratios(spark, _counts(tables)),
             quality.check_key_unique(tables["demo"], "caseid")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame],
                    expected: DataFrame | None = None) -> DataFrame:
    """One verdict over given cleaned tables (missing ones make it INCOMPLETE)."""
    incomplete = any(t not in tables for t in CLEANED)
    return quality.validation_summary(findings(spark, tables, expected), incomplete=incomplete)


def validate_reports(spark: SparkSession, data_dir: str, expected: DataFrame | None = None) -> DataFrame:
    """One verdict over the cleaned tables; ``expected`` has the row range of each quarter."""
    return validate_tables(spark, cleaned_tables(spark, data_dir), expected)


def validate_stored(spark: SparkSession, out_dir: str, report_dir: str) -> int:
    """Validate written tables, write findings and verdict as JSON, return the exit code."""
    from ..session import path_exists
    from ..sources.sinks import write_json_report
    tables = {}
    for t in CLEANED:
        p = f"{out_dir.rstrip('/')}/faers_{t}.parquet"
        if path_exists(spark, p):
            tables[t] = spark.read.parquet(p)
    f = findings(spark, tables)
    verdict = quality.validation_summary(f, incomplete=len(tables) < len(CLEANED))
    write_json_report(f, f"{report_dir.rstrip('/')}/findings.json")
    write_json_report(verdict, f"{report_dir.rstrip('/')}/verdict.json")
    return int(verdict.first()["exit_code"])


def check_tables_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_tables_present(spark, list(cleaned_tables(spark, data_dir)))


def check_quarter_counts(spark: SparkSession, data_dir: str, quarter: str | None = None) -> DataFrame:
    return quality.check_quarter_counts(ingest_demo(spark, data_dir), quality.expected_ranges(spark),
                                        quarter)


def check_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_missing_quarters(ingest_demo(spark, data_dir), quality.expected_ranges(spark))


def check_table_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_table_ratios(spark, _counts(cleaned_tables(spark, data_dir)))


def check_caseid_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_key_unique(ingest_demo(spark, data_dir), "caseid")


def column_missing_rates(spark: SparkSession, data_dir: str, table: str = "report_demo") -> DataFrame:
    return profiling.missing_rate(read_table(spark, data_dir, table))


def value_frequencies(spark: SparkSession, data_dir: str, table: str = "report_drug",
                      column: str = "role_cod", where: str | None = None) -> DataFrame:
    return profiling.value_counts(read_table(spark, data_dir, table), column,
                                  F.expr(where) if where else None)


def top_values(spark: SparkSession, data_dir: str, table: str = "report_drug",
               column: str = "drugname", k: int = 20) -> DataFrame:
    return profiling.top_values(read_table(spark, data_dir, table), column, k)


def spelling_variants(spark: SparkSession, data_dir: str, term: str = "mycin",
                      k: int = 20) -> DataFrame:
    return profiling.spelling_variants(read_report(spark, data_dir, "drug"), term, k)


def numeric_summary(spark: SparkSession, data_dir: str, column: str = "age_years") -> DataFrame:
    return profiling.describe_numeric(ingest_demo(spark, data_dir), column)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["report_demo", "report_drug", "report_reac", "report_outc", "vocab_conso",
             "pair_effects", "drug_catalog"]
    return profiling.table_shapes(spark, {n: read_table(spark, data_dir, n) for n in names})


def preview_distinct_values(spark: SparkSession, data_dir: str, table: str = "report_reac",
                            column: str = "pt", k: int = 20) -> DataFrame:
    return profiling.preview(read_table(spark, data_dir, table), column, k)


def file_row_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per file of the written patient table (written first when ``out_dir`` is new)."""
    from ..session import new_run_dir
    from ..sources.sinks import write_partitioned
    out = out_dir or new_run_dir(spark, "file_row_counts")
    path = f"{out}/faers_demo.parquet"
    write_partitioned(ingest_demo(spark, data_dir), path)
    return profiling.file_row_counts(spark, path)



# Reference SQL (DuckDB) for the checks and profiles, with the jobs' defaults.
_RANGES = "(VALUES " + ", ".join(f"('{q}', {lo}.0, {hi}.0)" for q, lo, hi in quality.EXPECTED_QUARTER_ROWS) + \
    ") AS r(quarter, expected_min, expected_max)"

# Quarter counts graded against the expected ranges.
QUARTER_COUNT_CHECK_SQL = f"""
SELECT 'quarter_count' AS "check", c.quarter AS subject,
       CASE WHEN r.expected_min IS NULL THEN 'WARN'
            WHEN abs(c.actual - (r.expected_min + r.expected_max) / 2) / ((r.expected_min + r.expected_max) / 2) > 0.5 THEN 'FAIL'
            WHEN abs(c.actual - (r.expected_min + r.expected_max) / 2) / ((r.expected_min + r.expected_max) / 2) > 0.25 THEN 'WARN'
            ELSE 'OK' END AS level,
       CAST(c.actual AS DOUBLE) AS actual, r.expected_min, r.expected_max,
       CASE WHEN r.expected_min IS NULL THEN 'no expected range'
            ELSE printf('%d reports; expected %d to %d', c.actual, CAST(r.expected_min AS BIGINT),
                        CAST(r.expected_max AS BIGINT)) END AS message
FROM (SELECT quarter, count(*) AS actual FROM ({CURRENT_CASES_SQL}) GROUP BY 1) c
LEFT JOIN {_RANGES} USING (quarter)
"""

# Expected quarters with no current reports.
MISSING_QUARTERS_SQL = f"""
SELECT 'missing_quarter' AS "check", quarter AS subject, 'FAIL' AS level, 0.0 AS actual,
       expected_min, expected_max, 'no reports in an expected quarter' AS message
FROM {_RANGES} WHERE quarter NOT IN (SELECT quarter FROM ({CURRENT_CASES_SQL}))
"""

_COUNTS = f"""(SELECT (SELECT count(*) FROM ({CURRENT_CASES_SQL})) AS demo,
                      (SELECT count(*) FROM ({CURRENT_DRUG_ROWS_SQL})) AS drug,
                      (SELECT count(*) FROM ({CURRENT_REACTION_ROWS_SQL})) AS reac,
                      (SELECT count(*) FROM ({CURRENT_OUTCOME_ROWS_SQL})) AS outc)"""

# Rows per report of the child tables against their bounds.
TABLE_RATIO_CHECK_SQL = f"""
WITH c AS {_COUNTS}
SELECT 'table_ratio' AS "check", 'drug' AS subject,
       CASE WHEN drug / demo < 2 OR drug / demo > 6 THEN 'WARN' ELSE 'OK' END AS level,
       CAST(drug AS DOUBLE) / demo AS actual, 2.0 AS expected_min, 6.0 AS expected_max,
       CASE WHEN drug / demo < 2 OR drug / demo > 6 THEN 'drug rows per report outside bounds'
            ELSE 'drug rows per report within bounds' END AS message FROM c WHERE demo > 0
UNION ALL SELECT 'table_ratio', 'reac', CASE WHEN reac / demo < 1.5 OR reac / demo > 5 THEN 'WARN' ELSE 'OK' END,
       CAST(reac AS DOUBLE) / demo, 1.5, 5.0,
       CASE WHEN reac / demo < 1.5 OR reac / demo > 5 THEN 'reac rows per report outside bounds'
            ELSE 'reac rows per report within bounds' END FROM c WHERE demo > 0
UNION ALL SELECT 'table_ratio', 'outc', 'OK', CAST(outc AS DOUBLE) / demo, NULL, NULL,
       'outc rows per report: no bound' FROM c WHERE demo > 0
UNION ALL SELECT 'table_ratio', 'demo', 'ERROR', 0.0, NULL, NULL, 'the patient table is empty' FROM c WHERE demo = 0
"""

# Duplicate case ids of the patient table.
CASEID_UNIQUE_CHECK_SQL = f"""
SELECT 'key_unique' AS "check", 'caseid' AS subject,
       CASE WHEN dup = 0 THEN 'OK' WHEN CAST(dup AS DOUBLE) / n <= 0.05 THEN 'WARN' ELSE 'FAIL' END AS level,
       CAST(dup AS DOUBLE) AS actual, 0.0 AS expected_min, 0.0 AS expected_max,
       printf('%d duplicate keys in %d rows', dup, n) AS message
FROM (SELECT count(*) AS n, count(*) - count(DISTINCT caseid) AS dup FROM ({CURRENT_CASES_SQL}))
"""

# One verdict over the four cleaned tables.
VALIDATION_VERDICT_SQL = f"""
WITH f AS (
  SELECT level FROM ({QUARTER_COUNT_CHECK_SQL})
  UNION ALL SELECT level FROM ({TABLE_RATIO_CHECK_SQL})
  UNION ALL SELECT level FROM ({CASEID_UNIQUE_CHECK_SQL})
  UNION ALL SELECT 'OK' FROM range(4)
), c AS (SELECT count(*) FILTER (WHERE level = 'OK') AS n_pass, count(*) FILTER (WHERE level = 'WARN') AS n_warn,
                count(*) FILTER (WHERE level = 'FAIL') AS n_fail, count(*) FILTER (WHERE level = 'ERROR') AS n_error FROM f)
SELECT CASE WHEN n_fail > 0 OR n_error > 0 THEN 'FAIL' WHEN n_warn > 0 THEN 'WARN' ELSE 'PASS' END AS status,
       n_pass, n_warn, n_fail, n_error,
       CAST(CASE WHEN n_fail > 0 OR n_error > 0 THEN 2 WHEN n_warn > 0 THEN 1 ELSE 0 END AS INTEGER) AS exit_code
FROM c
"""

# Null counts and shares per column of the raw patient table.
MISSING_RATES_SQL = """
WITH t AS (SELECT count(*) AS n FROM report_demo),
m AS (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in
    ["archive", "member", "line_no", "primaryid", "caseid", "fda_dt", "rept_cod", "gndr_cod", "age",
     "age_cod", "wt", "wt_cod", "occp_cod", "reporter_country"]) + """ FROM report_demo)
      ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing,
       CASE WHEN n > 0 THEN round_even(100.0 * n_missing / n, 2) ELSE 0.0 END AS pct_missing,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank
FROM m, t
"""

# Rows per role code of the raw drug table.
ROLE_FREQUENCIES_SQL = "SELECT role_cod AS value, count(*) AS n FROM report_drug WHERE role_cod IS NOT NULL GROUP BY 1"

# The twenty most frequent raw drug names.
TOP_DRUG_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n FROM (
  SELECT drugname AS value, count(*) AS n FROM report_drug WHERE drugname IS NOT NULL GROUP BY 1
  ORDER BY n DESC, value LIMIT 20)
"""

# The most frequent raw spellings of names containing 'mycin'.
SPELLING_VARIANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, drugname) AS INTEGER) AS rank, drugname, n FROM (
  SELECT drugname, count(*) AS n FROM report_drug WHERE strpos(lower(drugname), 'mycin') > 0
  GROUP BY 1 ORDER BY n DESC, drugname LIMIT 20)
"""

# Summary of age in years of the patient table.
AGE_SUMMARY_SQL = f"""
SELECT count(age_years) AS count, avg(age_years) AS mean, stddev_samp(age_years) AS stddev,
       min(age_years) AS min, quantile_cont(age_years, 0.25) AS p25, quantile_cont(age_years, 0.5) AS p50,
       quantile_cont(age_years, 0.75) AS p75, max(age_years) AS max
FROM ({CURRENT_CASES_SQL})
"""

# The twenty smallest distinct reaction terms.
FIRST_REACTION_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS rank, value FROM (
  SELECT DISTINCT pt AS value FROM report_reac WHERE pt IS NOT NULL ORDER BY value LIMIT 20)
"""

# All four cleaned tables are built by the job, so each is present.
TABLES_PRESENT_SQL = """
SELECT 'tables_present' AS "check", t AS subject, 'OK' AS level, 1.0 AS actual,
       1.0 AS expected_min, 1.0 AS expected_max, 'present' AS message
FROM (VALUES ('demo'), ('drug'), ('reac'), ('outc')) AS v(t)
"""
