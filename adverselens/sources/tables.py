"""Readers for the landed tables.

Report tables arrive as one row per line of a member file of a quarterly
archive: ``archive``, ``member`` and ``line_no`` locate the line, every field
is text.  The vocabulary, the drug-pair effect table and the drug catalog
are reference sources.  Tables are stored as ``<name>.parquet`` below a data
folder; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_TABLES = {"demo": "report_demo", "drug": "report_drug", "reac": "report_reac",
                 "outc": "report_outc"}
VOCABULARY = "vocab_conso"
PAIR_EFFECTS = "pair_effects"
CATALOG = "drug_catalog"

# Declared text fields of each report table, after the locating columns.
REPORT_FIELDS = {
    "demo": ["primaryid", "caseid", "fda_dt", "rept_cod", "gndr_cod", "age", "age_cod", "wt",
             "wt_cod", "occp_cod", "reporter_country"],
    "drug": ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "route"],
    "reac": ["primaryid", "caseid", "pt", "drug_rec_act"],
    "outc": ["primaryid", "caseid", "outc_cod"],
}
LOCATOR = ["archive", "member", "line_no"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one stored table, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw report table (``demo``, ``drug``, ``reac`` or ``outc``) with its locator."""
    return read_table(spark, data_dir, REPORT_TABLES[table], LOCATOR + REPORT_FIELDS[table])


def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOCABULARY)


def read_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAIR_EFFECTS)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)
