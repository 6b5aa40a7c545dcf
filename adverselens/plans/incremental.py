"""Incremental and streaming maintenance of the cleaned patient table, and the archive inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from . import sqltext as _q
from ..sources.archives import archive_inventory as inventory_of
from ..sources.archives import require_selection
from ..sources.tables import REPORT_TABLES, read_report, table_path
from ..streaming.patient_store import ingest_new_quarter as merge_new_quarter
from ..streaming.patient_store import stream_ingest


def archive_inventory(spark: SparkSession, data_dir: str, quarter_filter: str | None = None) -> DataFrame:
    """Landed archives with quarter, year, era and whether a filtered run reads them.

    Fails when no archive is selected.
    """
    tables = [read_report(spark, data_dir, t).select("archive") for t in REPORT_TABLES]
    return require_selection(inventory_of(tables, quarter_filter))


def ingest_new_quarter(spark: SparkSession, data_dir: str, quarter: str | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Merge one landed quarter into a stored patient table (a new store by default)."""
    root = store_root or new_run_dir(spark, "patient_store")
    return merge_new_quarter(spark, read_report(spark, data_dir, "demo"), root, quarter)


def stream_ingest_reports(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stream the landed patient rows into a store and return the maintained table."""
    root = store_root or new_run_dir(spark, "patient_stream")
    raw = read_report(spark, data_dir, "demo")
    # As a pattern, the path may be a single file as well as a folder.
    landing = table_path(data_dir, REPORT_TABLES["demo"]).replace(".parquet", ".parque[t]")
    return stream_ingest(spark, landing, root, raw.schema)


# Reference SQL (DuckDB): the landed archives with quarter, year, era and selection (no filter).
ARCHIVE_INVENTORY_SQL = f"""
SELECT archive, {_q.quarter()} AS quarter, {_q.archive_year()} AS year,
       CAST(CASE WHEN {_q.archive_year()} IS NULL OR {_q.archive_year()} >= 2014 THEN 3
                 WHEN {_q.archive_year()} >= 2012 THEN 2 ELSE 1 END AS INTEGER) AS era,
       {_q.current_era()} AS selected, count(*) AS n_rows
FROM (SELECT archive FROM report_demo UNION ALL SELECT archive FROM report_drug
      UNION ALL SELECT archive FROM report_reac UNION ALL SELECT archive FROM report_outc)
GROUP BY archive
"""
