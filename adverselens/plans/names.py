"""Name-resolution jobs: vocabulary -> name index and ingredient map -> name lookup."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matching, vocabulary
from ..sources.sinks import write_json_report, write_table
from ..sources.tables import read_vocabulary
from ..session import stage
from . import sqltext as _q
from .ingest import CURRENT_DRUG_ROWS_SQL, ingest_drug

log = logging.getLogger(__name__)


def vocabulary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """English, unsuppressed vocabulary names of the kept sources and term types."""
    return vocabulary.load_vocabulary(read_vocabulary(spark, data_dir))


def kept_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.filter_vocabulary(read_vocabulary(spark, data_dir))


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.name_index(kept_vocabulary(spark, data_dir))


def ingredient_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.ingredient_map(kept_vocabulary(spark, data_dir))


def vocabulary_search(spark: SparkSession, data_dir: str, text: str = "mycin",
                      sab: str = "RXNORM", tty: str = "IN") -> DataFrame:
    return vocabulary.search_vocabulary(vocabulary_load(spark, data_dir), text, sab, tty)


def distinct_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.distinct_names(ingest_drug(spark, data_dir))


def core_drug_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reported name with its core name (dose, route, form, salt removed)."""
    from ..functions.text import core_name
    names = matching.distinct_names(ingest_drug(spark, data_dir)).select("drugname_lower")
    return names.withColumn("core_name", core_name(F.col("drugname_lower")))


def _index_parts(spark: SparkSession, data_dir: str):
    kept = kept_vocabulary(spark, data_dir)
    index = vocabulary.name_index(kept)
    ingredients = vocabulary.ingredient_map(kept)
    return index, ingredients


def match_exact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    index, ingredients = _index_parts(spark, data_dir)
    names = matching.distinct_names(ingest_drug(spark, data_dir))
    return matching.match_exact(names, vocabulary.resolve_index(index, ingredients))


def match_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    index, ingredients = _index_parts(spark, data_dir)
    names = matching.distinct_names(ingest_drug(spark, data_dir))
    return matching.match_first_word(names, vocabulary.resolve_index(index, ingredients))


def match_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best fuzzy vocabulary name for every non-empty distinct name, with its score."""
    index, _ = _index_parts(spark, data_dir)
    names = matching.distinct_names(ingest_drug(spark, data_dir))
    queries = names.select("drugname_lower", F.col("drugname_lower").alias("query"))
    return matching.match_fuzzy(queries, index)


def resolve_drug_names(spark: SparkSession, data_dir: str, drug: DataFrame | None = None,
                       column: str = "drugname_lower") -> DataFrame:
    """The name lookup for every distinct name of the cleaned drug table."""
    index, ingredients = _index_parts(spark, data_dir)
    drug = drug if drug is not None else ingest_drug(spark, data_dir)
    # One row per distinct name; read by the lookup tiers, the fuzzy tier
    # and the final join, so it is checkpointed once instead of re-running
    # ingest for each branch.
    names = stage(matching.distinct_names(drug, column).select("drugname_lower"), "distinct_names")
    return matching.resolve_names(names, index, ingredients)


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_rate_report(resolve_drug_names(spark, data_dir))


def attach_drug_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    drug = ingest_drug(spark, data_dir)
    return matching.attach_concepts(drug, resolve_drug_names(spark, data_dir, drug))


def match_active_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched drug rows that gain a concept through their active-ingredient text."""
    drug = ingest_drug(spark, data_dir)
    attached = matching.attach_concepts(drug, resolve_drug_names(spark, data_dir, drug))
    by_ai = resolve_drug_names(spark, data_dir, drug, column="prod_ai_lower")
    gained = by_ai.where(~F.col("match_tier").isin(*matching.UNMATCHED_TIERS)).select(
        F.col("drugname_lower").alias("prod_ai_lower"),
        F.col("ingredient_rxcui").alias("ai_ingredient"), F.col("match_tier").alias("ai_tier"))
    misses = attached.where(F.col("match_tier").isin(*matching.UNMATCHED_TIERS))
    return (misses.join(gained, "prod_ai_lower")
                  .select("primaryid", "drug_seq", "drugname_lower", "prod_ai_lower",
                          F.col("ai_ingredient").alias("ingredient_rxcui"),
                          F.col("ai_tier").alias("match_tier"), F.lit("prod_ai").alias("source")))


def analysis_drug_rows(spark: SparkSession, data_dir: str,
                       countries: list[str] | None = None) -> DataFrame:
    """Drug rows mapped to a concept, optionally from chosen reporter countries."""
    from .ingest import ingest_demo
    demo = ingest_demo(spark, data_dir)
    drug = ingest_drug(spark, data_dir, demo)
    attached = matching.attach_concepts(drug, resolve_drug_names(spark, data_dir, drug))
    rows = (attached.where(F.col("ingredient_rxcui").isNotNull())
                    .join(demo.select("primaryid", "reporter_country"), "primaryid", "left"))
    if countries is not None:
        rows = rows.where(F.col("reporter_country").isin(*countries))
    return rows.select("primaryid", "drug_seq", "drugname_lower", "ingredient_rxcui", "match_tier",
                       "reporter_country")


def run_name_resolution(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the name lookup, its JSON match report and the enriched drug table."""
    out = out_dir.rstrip("/")
    kept = vocabulary.filter_vocabulary(read_vocabulary(spark, data_dir)).count()
    log.info("vocabulary rows before filter %s, after %s", read_vocabulary(spark, data_dir).count(), kept)
    drug = ingest_drug(spark, data_dir)
    lookup = resolve_drug_names(spark, data_dir, drug)
    write_table(lookup, f"{out}/drug_name_to_rxcui_lookup.parquet")
    lookup = spark.read.parquet(f"{out}/drug_name_to_rxcui_lookup.parquet")
    report = matching.match_rate_report(lookup)
    write_json_report(report, f"{out}/match_rate_report.json")
    attached = matching.attach_concepts(drug, lookup)
    from ..sources.sinks import write_partitioned
    write_partitioned(attached, f"{out}/faers_drug_normalized.parquet", overwrite=True)
    written = spark.read.parquet(f"{out}/faers_drug_normalized.parquet")
    n_in, n_out = drug.count(), written.count()
    if n_in != n_out:
        raise RuntimeError(f"drug row count changed from {n_in} to {n_out}")
    return report



# Reference SQL (DuckDB) for the vocabulary and name jobs.
_KEPT_VOCAB = (f"SELECT *, {_q.clean('str')} AS str_lower FROM vocab_conso "
               "WHERE lat = 'ENG' AND suppress IN ('N', 'O') AND sab IN ('RXNORM', 'MMSL') "
               "AND tty IN ('IN', 'PIN', 'MIN', 'BN', 'SY', 'TMSY', 'PSN')")

# Kept vocabulary rows with their matching key.
LOADED_VOCABULARY_SQL = f"SELECT rxcui, lat, sab, tty, str, suppress, str_lower FROM ({_KEPT_VOCAB})"

# Case-insensitive substring search within one source and term type (defaults of the job).
VOCABULARY_SEARCH_SQL = (f"SELECT rxcui, str, sab, tty FROM ({_KEPT_VOCAB}) "
                         "WHERE strpos(upper(str), 'MYCIN') > 0 AND sab = 'RXNORM' AND tty = 'IN'")

_ID_NUM = "TRY_CAST({c} AS DECIMAL(38,0))"

# One concept per name: best term type, then smallest numeric id.
NAME_INDEX_SQL = f"""
SELECT str_lower, rxcui, tty FROM (
  SELECT str_lower, rxcui, tty,
         row_number() OVER (PARTITION BY str_lower ORDER BY
           CASE tty WHEN 'IN' THEN 0 WHEN 'PIN' THEN 1 WHEN 'MIN' THEN 2 WHEN 'PSN' THEN 3
                    WHEN 'SY' THEN 4 WHEN 'BN' THEN 5 WHEN 'TMSY' THEN 6 ELSE 7 END,
           {_ID_NUM.format(c='rxcui')} NULLS LAST, rxcui) AS rn
  FROM ({_KEPT_VOCAB}) WHERE str_lower <> ''
) WHERE rn = 1
"""

# Every concept mapped to an ingredient concept, or to itself.
INGREDIENT_MAP_SQL = f"""
WITH k AS ({_KEPT_VOCAB}),
first_names AS (
  SELECT rxcui, str_lower AS first_name FROM (
    SELECT rxcui, str_lower, row_number() OVER (PARTITION BY rxcui ORDER BY
           {_ID_NUM.format(c='rxaui')} NULLS LAST, rxaui) AS rn FROM k) WHERE rn = 1),
has_in AS (SELECT DISTINCT rxcui FROM k WHERE tty = 'IN'),
ing AS (
  SELECT str_lower, rxcui AS ing FROM (
    SELECT str_lower, rxcui, row_number() OVER (PARTITION BY str_lower ORDER BY
           {_ID_NUM.format(c='rxcui')} NULLS LAST, rxcui) AS rn FROM k WHERE tty = 'IN') WHERE rn = 1)
SELECT f.rxcui,
       CASE WHEN f.rxcui IN (SELECT rxcui FROM has_in) THEN f.rxcui ELSE coalesce(i.ing, f.rxcui) END
         AS ingredient_rxcui
FROM first_names f LEFT JOIN ing i ON i.str_lower = f.first_name
"""

# Distinct names of the cleaned drug table with their rows and reports.
DISTINCT_NAMES_SQL = f"""
SELECT drugname_lower, count(*) AS n_rows, count(DISTINCT primaryid) AS n_reports
FROM ({CURRENT_DRUG_ROWS_SQL}) WHERE drugname_lower IS NOT NULL GROUP BY 1
"""

_RESOLVED_INDEX = f"""
SELECT n.str_lower, n.rxcui AS concept, coalesce(m.ingredient_rxcui, n.rxcui) AS ingredient
FROM ({NAME_INDEX_SQL}) n LEFT JOIN ({INGREDIENT_MAP_SQL}) m ON m.rxcui = n.rxcui
"""

# Names equal to a vocabulary name, with their ingredient concept.
EXACT_MATCHES_SQL = f"""
SELECT d.drugname_lower, r.ingredient AS rxcui
FROM ({DISTINCT_NAMES_SQL}) d JOIN ({_RESOLVED_INDEX}) r ON r.str_lower = d.drugname_lower
WHERE d.drugname_lower <> ''
"""

# Names whose first word (over three characters) is a vocabulary name.
FIRST_WORD_MATCHES_SQL = f"""
SELECT drugname_lower, first_word, r.ingredient AS rxcui
FROM (SELECT drugname_lower, regexp_extract(drugname_lower, '^([^{_q.WS[1:-1]}]*)', 1) AS first_word
      FROM ({DISTINCT_NAMES_SQL})) d
JOIN ({_RESOLVED_INDEX}) r ON r.str_lower = d.first_word
WHERE length(first_word) > 3
"""
