"""Jobs that link the reports to reference sources and export relational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import relational as R
from ..session import new_run_dir, stage
from ..sources.sinks import export_jdbc, write_if_not_empty, write_table
from ..sources.tables import read_catalog, read_pair_effects
from . import sqltext as _q
from .analytics import score_links, triangulate
from .ingest import (CURRENT_CASES_SQL, CURRENT_DRUG_ROWS_SQL, CURRENT_OUTCOME_ROWS_SQL,
                     CURRENT_REACTION_ROWS_SQL, cleaned_tables, ingest_demo, ingest_drug, ingest_outc,
                     ingest_reac)
from .names import INGREDIENT_MAP_SQL, attach_drug_concepts, ingredient_map
from .signals import signal_table, stored_contingency


def worst_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.worst_outcome(ingest_outc(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_reports(ingest_demo(spark, data_dir))


def export_report_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_report_drugs(ingest_drug(spark, data_dir))


def export_report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    demo = ingest_demo(spark, data_dir)
    return R.export_report_events(ingest_reac(spark, data_dir, demo),
                                  R.worst_outcome(ingest_outc(spark, data_dir, demo)))


def relational_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = cleaned_tables(spark, data_dir)
    return {"reports": R.export_reports(t["demo"]),
            "report_drugs": R.export_report_drugs(t["drug"]),
            "report_events": R.export_report_events(t["reac"], R.worst_outcome(t["outc"]))}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the three export tables."""
    from ..operators.quality import check_constraints as constraint_violations
    r = relational_tables(spark, data_dir)
    return constraint_violations(r["reports"], r["report_drugs"], r["report_events"])


def signal_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The relational signal tables: statistics, link scores, and validated pairs that refer to both.

    Ids are unique within a table.  The first two tables are stored before
    they are referred to, so that their ids stay as they are.
    """
    cells = stored_contingency(spark, data_dir)
    signals = stage(signal_table(spark, data_dir, cells=cells), "signals")
    scores = stage(score_links(spark, data_dir, cells=cells), "link_scores")
    statistics = [F.col(c).try_cast("decimal(10,4)").alias(c) for c in
                  ("prr", "prr_lower95", "ror", "ror_lower95", "ebgm", "eb05")]
    number = F.monotonically_increasing_id().alias("id")
    disproportionality = stage(signals.select(number, "drug_name", "event_name", F.col("n_reports").cast("int"), *statistics),
                               "disproportionality")
    numbered = stage(scores.select(number, "drug_name", "event_name", F.col("score").cast("decimal(8,6)"), "model_version"),
                     "numbered_scores")
    pair = ["drug_name", "event_name"]
    validated = (triangulate(signals, scores)
                 .join(disproportionality.select(*pair, F.col("id").alias("disp_id")), pair)
                 .join(numbered.select(*pair, F.col("id").alias("gnn_id")), pair)
                 .select(number, *pair, "disp_id", "gnn_id", F.col("agreement_score").cast("decimal(6,4)"), "status"))
    return {"disproportionality": disproportionality, "link_scores": numbered, "validated_pairs": validated}


def _load(spark: SparkSession, tables: dict[str, DataFrame], url: str | None, out_dir: str | None,
          properties: dict | None) -> dict[str, DataFrame]:
    """Append the tables through JDBC, or write them as Parquet below a folder; returns what was loaded."""
    if url is not None:
        for name, df in tables.items():
            export_jdbc(df, url, name, properties=properties)
        return tables
    out = out_dir or new_run_dir(spark, "relational_store")
    for name, df in tables.items():
        write_table(df, f"{out}/{name}.parquet")
    return {name: spark.read.parquet(f"{out}/{name}.parquet") for name in tables}


def export_signal_tables(spark: SparkSession, data_dir: str, url: str | None = None,
                         out_dir: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish the three signal tables and return the disproportionality statistics.

    They go where :func:`load_relational_store` puts its tables.
    """
    return _load(spark, signal_tables(spark, data_dir), url, out_dir, properties)["disproportionality"].drop("id")


def load_relational_store(spark: SparkSession, data_dir: str, url: str | None = None,
                          out_dir: str | None = None, properties: dict | None = None) -> DataFrame:
    """Load the report and signal tables into a relational store and count rows per table.

    With a JDBC ``url`` the tables are appended through JDBC; without one
    they are written as Parquet tables below ``out_dir`` (by default a new
    folder under the checkpoint root), the shape the store is loaded from.
    """
    tables = _load(spark, relational_tables(spark, data_dir) | signal_tables(spark, data_dir), url, out_dir, properties)
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def approved_drug_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approved_drug_classes(read_catalog(spark, data_dir))


def catalog_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalog_interactions(read_catalog(spark, data_dir))


def normalize_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.map_ids_to_ingredient(read_pair_effects(spark, data_dir), ingredient_map(spark, data_dir))


def write_pair_id_mapping(spark: SparkSession, data_dir: str, path: str) -> bool:
    """Write the id mapping; an empty mapping is not written."""
    return write_if_not_empty(normalize_pair_ids(spark, data_dir), path)


def id_mapping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.id_mapping_stats(normalize_pair_ids(spark, data_dir))


def crosscheck_pair_prr(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crosscheck_pair_prr(read_pair_effects(spark, data_dir))


def bridge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ingredient concepts occur in the reports, the pair table and the catalog."""
    ingredients = ingredient_map(spark, data_dir)
    reports = (attach_drug_concepts(spark, data_dir)
               .where(F.col("ingredient_rxcui").isNotNull())
               .groupBy("ingredient_rxcui")
               .agg(F.count_distinct("primaryid").alias("n_reports")))
    pairs = (C.map_ids_to_ingredient(read_pair_effects(spark, data_dir), ingredients)
              .select("ingredient_rxcui").distinct().withColumn("in_pairs", F.lit(True)))
    cat = (read_catalog(spark, data_dir).where(F.col("rxcui").isNotNull())
           .select(F.col("rxcui")).distinct()
           .join(ingredients, "rxcui", "left")
           .select(F.coalesce("ingredient_rxcui", "rxcui").alias("ingredient_rxcui"))
           .distinct().withColumn("in_catalog", F.lit(True)))
    joined = (reports.withColumn("in_reports", F.lit(True))
                     .join(pairs, "ingredient_rxcui", "full")
                     .join(cat, "ingredient_rxcui", "full"))
    return joined.select("ingredient_rxcui",
                         F.coalesce("in_reports", F.lit(False)).alias("in_reports"),
                         F.coalesce("in_pairs", F.lit(False)).alias("in_pairs"),
                         F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                         F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"))


def drug_pair_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per pair of co-reported drugs (any role) and reaction.

    A report's drug pairs are formed inside the report, after its names are
    de-duplicated; each report yields its own pairs only, so the work grows
    with the number of drugs per report, not with the number of reports.
    """
    from ..functions.text import clean_name
    from ..operators.cases import parse_child
    from ..operators.signals import report_events
    from ..sources.tables import read_report
    demo = ingest_demo(spark, data_dir)
    raw = parse_child(read_report(spark, data_dir, "drug"), ["primaryid"])
    # Both sides of the self-join read one stored copy of the report drugs.
    drugs = stage(raw.where(F.col("role_cod").isNotNull() & F.col("primaryid").isNotNull())
                     .select("primaryid", clean_name(F.col("drugname")).alias("drug"))
                     .where(F.col("drug").isNotNull() & (F.col("drug") != ""))
                     .join(demo.select("primaryid"), "primaryid", "left_semi")
                     .distinct(), "pair_report_drugs")
    events = report_events(ingest_reac(spark, data_dir, demo))
    d1 = drugs.withColumnRenamed("drug", "drug1")
    d2 = drugs.withColumnRenamed("drug", "drug2")
    pairs = d1.join(d2, "primaryid").where(F.col("drug1") < F.col("drug2"))
    n_pair = pairs.groupBy("drug1", "drug2").agg(F.count(F.lit(1)).alias("n_pair"))
    a = (pairs.join(events, "primaryid")
              .groupBy("drug1", "drug2", "event_name").agg(F.count(F.lit(1)).alias("a")))
    return a.join(n_pair, ["drug1", "drug2"]).select(
        "drug1", "drug2", "event_name", F.col("a").cast("bigint"), F.col("n_pair").cast("bigint"))



# Reference SQL (DuckDB) for the relational, catalog and pair-table jobs.

# Most severe known outcome per current report.
WORST_OUTCOME_SQL = f"""
SELECT primaryid, outc_cod AS outcome_code, sev AS severity FROM (
  SELECT primaryid, outc_cod, sev,
         row_number() OVER (PARTITION BY primaryid ORDER BY sev DESC, CASE outc_cod WHEN 'DS' THEN 0 ELSE 1 END) AS rn
  FROM (SELECT primaryid, outc_cod,
               CASE outc_cod WHEN 'DE' THEN 6 WHEN 'LT' THEN 5 WHEN 'HO' THEN 4 WHEN 'DS' THEN 3
                             WHEN 'CA' THEN 3 WHEN 'RI' THEN 2 WHEN 'OT' THEN 1 END AS sev
        FROM ({CURRENT_OUTCOME_ROWS_SQL})) WHERE sev IS NOT NULL
) WHERE rn = 1
"""

# The relational reports table.
EXPORT_REPORTS_SQL = f"""
SELECT primaryid AS report_id, quarter, CAST(trunc(age_years) AS SMALLINT) AS age_years,
       CASE WHEN gndr_cod IN ('M', 'F') THEN gndr_cod ELSE 'U' END AS sex,
       CAST(round(weight_kg, 1) AS DECIMAL(6,1)) AS weight_kg,
       occp_cod AS reporter_type, reporter_country AS country
FROM ({CURRENT_CASES_SQL})
"""

# The relational report_drugs table.
EXPORT_REPORT_DRUGS_SQL = f"""
SELECT primaryid AS report_id, drugname_lower AS drug_name, role_cod AS role, route,
       CAST(NULL AS VARCHAR) AS dose_unit
FROM ({CURRENT_DRUG_ROWS_SQL}) WHERE drugname_lower IS NOT NULL
"""

# The relational report_events table with each report's most severe outcome.
EXPORT_REPORT_EVENTS_SQL = f"""
SELECT r.primaryid AS report_id, r.pt AS meddra_pt, w.outcome_code
FROM ({CURRENT_REACTION_ROWS_SQL}) r LEFT JOIN ({WORST_OUTCOME_SQL}) w USING (primaryid)
WHERE r.pt IS NOT NULL
"""

# Constraint violations of the three export tables.
CONSTRAINT_VIOLATIONS_SQL = f"""
WITH rp AS ({EXPORT_REPORTS_SQL}), rd AS ({EXPORT_REPORT_DRUGS_SQL}), re AS ({EXPORT_REPORT_EVENTS_SQL})
SELECT 'reports' AS table_name, 'report_id' AS column_name, 'not_null' AS rule,
       (SELECT count(*) FROM rp WHERE report_id IS NULL) AS violations
UNION ALL SELECT 'reports', 'report_id', 'unique', (SELECT count(*) - count(DISTINCT report_id) FROM rp)
UNION ALL SELECT 'report_drugs', 'report_id', 'not_null', (SELECT count(*) FROM rd WHERE report_id IS NULL)
UNION ALL SELECT 'report_drugs', 'report_id', 'foreign_key',
  (SELECT count(*) FROM rd WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT report_id FROM rp WHERE report_id IS NOT NULL))
UNION ALL SELECT 'report_drugs', 'drug_name', 'not_null', (SELECT count(*) FROM rd WHERE drug_name IS NULL)
UNION ALL SELECT 'report_events', 'report_id', 'not_null', (SELECT count(*) FROM re WHERE report_id IS NULL)
UNION ALL SELECT 'report_events', 'report_id', 'foreign_key',
  (SELECT count(*) FROM re WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT report_id FROM rp WHERE report_id IS NOT NULL))
UNION ALL SELECT 'report_events', 'meddra_pt', 'not_null', (SELECT count(*) FROM re WHERE meddra_pt IS NULL)
"""

# Approved catalog drugs and their distinct ATC codes.
APPROVED_CLASSES_SQL = """
SELECT drugbank_id, name, rxcui, atc_code FROM (
  SELECT drugbank_id, name, rxcui, unnest(CASE WHEN len(list_distinct(atc_codes)) = 0 THEN [NULL]
                                              ELSE list_distinct(atc_codes) END) AS atc_code
  FROM drug_catalog WHERE list_contains(groups, 'approved'))
"""

# Known interactions as unordered pairs.
INTERACTION_PAIRS_SQL = """
WITH l AS (SELECT drugbank_id AS src, i.drugbank_id AS dst, i.description AS description
           FROM (SELECT drugbank_id, unnest(interactions) AS i FROM drug_catalog)),
by_lister AS (SELECT src, dst, min(description) AS description FROM l
              WHERE dst IS NOT NULL AND src <> dst GROUP BY 1, 2)
SELECT least(src, dst) AS drug_a, greatest(src, dst) AS drug_b, CAST(count(*) AS INTEGER) AS n_listed,
       arg_min(description, CASE WHEN src = least(src, dst) THEN 0 ELSE 1 END) AS description
FROM by_lister GROUP BY 1, 2
"""

_CANON = ("CASE WHEN regexp_full_match(raw, '[0-9]+(\\.[0-9]+)?') "
          "THEN CAST(CAST(regexp_extract(raw, '^([0-9]+)', 1) AS DECIMAL(38,0)) AS VARCHAR) ELSE raw END")

# Every distinct drug id of the pair table mapped to its ingredient.
PAIR_ID_MAPPING_SQL = f"""
WITH ids AS (SELECT DISTINCT {_CANON} AS drug_rxcui FROM (
  SELECT drug1_rxcui AS raw FROM pair_effects UNION ALL SELECT drug2_rxcui FROM pair_effects) WHERE raw IS NOT NULL)
SELECT i.drug_rxcui, coalesce(m.ingredient_rxcui, i.drug_rxcui) AS ingredient_rxcui
FROM ids i LEFT JOIN ({INGREDIENT_MAP_SQL}) m ON m.rxcui = i.drug_rxcui
"""

# Summary of the pair-table id mapping.
PAIR_ID_STATS_SQL = f"""
SELECT count(*) AS n_ids, count(DISTINCT ingredient_rxcui) AS n_ingredients,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE ingredient_rxcui = drug_rxcui) / count(*), 2)
            ELSE 0.0 END AS pct_self
FROM ({PAIR_ID_MAPPING_SQL})
"""

# Published PRR against the PRR recomputed from the cells.
PAIR_PRR_CHECK_SQL = """
SELECT drug1_rxcui, drug2_rxcui, condition_meddra_id, prr, prr_calc,
       CASE WHEN prr_calc <> 0 THEN abs(prr - prr_calc) / prr_calc END AS rel_diff,
       CASE WHEN a <> 0 AND a + b <> 0 AND c <> 0 AND c + d <> 0
                 AND 1.0/a - 1.0/(a+b) + 1.0/c - 1.0/(c+d) >= 0
            THEN sqrt(1.0/a - 1.0/(a+b) + 1.0/c - 1.0/(c+d)) END AS error_calc
FROM (SELECT *, CASE WHEN a + b <> 0 AND c <> 0 AND c + d <> 0
                     THEN (CAST(a AS DOUBLE)/(a+b)) / (CAST(c AS DOUBLE)/(c+d)) END AS prr_calc
      FROM pair_effects)
"""

# Reports per pair of co-reported drugs and reaction.
DRUG_PAIR_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_q.valid_id('primaryid')} AS primaryid, {_q.clean('drugname')} AS drug
           FROM (SELECT DISTINCT ON (archive, member, line_no) * FROM report_drug WHERE {_q.current_era()})
           WHERE role_cod IS NOT NULL),
dd AS (SELECT * FROM d WHERE drug IS NOT NULL AND drug <> ''
       AND primaryid IN (SELECT primaryid FROM ({CURRENT_CASES_SQL}))),
ev AS (SELECT DISTINCT primaryid, pt AS event_name FROM ({CURRENT_REACTION_ROWS_SQL}) WHERE pt IS NOT NULL),
pr AS (SELECT x.primaryid, x.drug AS drug1, y.drug AS drug2 FROM dd x JOIN dd y
       ON x.primaryid = y.primaryid AND x.drug < y.drug),
np AS (SELECT drug1, drug2, count(*) AS n_pair FROM pr GROUP BY 1, 2)
SELECT drug1, drug2, event_name, count(*) AS a, any_value(n_pair) AS n_pair
FROM pr JOIN ev USING (primaryid) JOIN np USING (drug1, drug2) GROUP BY 1, 2, 3
"""
