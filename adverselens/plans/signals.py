"""Signal-detection jobs: cleaned reports -> contingency -> PRR, ROR, EBGM -> flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import signals as S
from ..session import new_run_dir, stage
from .ingest import (CURRENT_CASES_SQL, CURRENT_DRUG_ROWS_SQL, CURRENT_REACTION_ROWS_SQL,
                     ingest_demo, ingest_drug, ingest_reac)

CONTINGENCY_COLUMNS = ["drug_name", "event_name", "a", "b", "c", "d", "n_total", "expected"]
SIGNAL_COLUMNS = ["drug_name", "event_name", "n_reports", "prr", "prr_lower95", "ror",
                  "ror_lower95", "ebgm", "eb05", "prr_flag", "ror_flag", "eb05_flag"]


def report_sides(spark: SparkSession, data_dir: str):
    """Distinct (report, drug) and (report, event) rows of current reports."""
    demo = ingest_demo(spark, data_dir)
    drugs = S.report_drugs(ingest_drug(spark, data_dir, demo))
    events = S.report_events(ingest_reac(spark, data_dir, demo))
    return demo, drugs, events


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells (with the margins) for every co-reported drug and reaction."""
    _, drugs, events = report_sides(spark, data_dir)
    return S.contingency(drugs, events)


def stored_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contingency table with its lineage cut.

    Jobs that read the table several times (graph, prior fit, cohorts)
    checkpoint it once to the session's checkpoint folder, which a cluster
    keeps on shared storage, instead of re-running ingest per branch.
    """
    return stage(contingency_table(spark, data_dir), "contingency")


def drug_event_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return contingency_table(spark, data_dir).select(*CONTINGENCY_COLUMNS)


def prr_ror_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (S.prr_ror(contingency_table(spark, data_dir))
             .select("drug_name", "event_name", "a", "prr", "prr_lower95", "rrr", "ror",
                     "ror_lower95"))


def ebgm_scores(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    return (S.ebgm_single(contingency_table(spark, data_dir), alpha)
             .select("drug_name", "event_name", "ebgm", "eb05"))


def signal_table(spark: SparkSession, data_dir: str, min_reports: int = 3,
                 alpha: float = 0.5, cells: DataFrame | None = None) -> DataFrame:
    """Every pair with at least ``min_reports`` reports, its statistics and flags.

    Margins, N and the shrinkage are computed over all pairs; the report
    filter comes last.  The Arrow-batched EB05 search runs after the
    filter, on the pairs that are kept only.
    """
    cells = cells if cells is not None else contingency_table(spark, data_dir)
    stats = S.prr_ror(cells)
    shape = F.col("a").cast("double") + F.lit(alpha)
    rate = F.col("expected") + F.lit(alpha)
    from ..functions.special import digamma
    stats = stats.withColumn("ebgm", F.exp(digamma(shape) - F.log(rate)))
    kept = stats.where(F.col("a") >= min_reports)
    kept = kept.withColumn("eb05", S.mixture_quantile(0.05, [(F.lit(1.0), shape, rate)]))
    return S.flag_signals(kept, min_reports).select(*SIGNAL_COLUMNS)


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_table(spark, data_dir)


def write_signal_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the signal table, one row per drug and event, laid out for look-ups.

    Rows are sorted by lower-cased drug and event, ``drug_key`` and
    ``event_key``, so that a drug's rows are together; a Bloom filter tells
    which blocks can hold an event.
    """
    keys = {"drug_key": F.lower("drug_name"), "event_key": F.lower("event_name")}
    (signal_table(spark, data_dir).withColumns(keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("parquet.bloom.filter.enabled#drug_key", "true")
     .option("parquet.bloom.filter.enabled#event_key", "true").parquet(path))


def lookup_stored_signals(spark: SparkSession, path: str, drug: str | None = None, event: str | None = None) -> DataFrame:
    """Signals of one drug, one event or both, ignoring case, from a table that :func:`write_signal_table` stored.

    The names are compared with the stored keys, so the scan skips blocks without them.
    """
    stored = spark.read.parquet(path)
    for key, name in (("drug_key", drug), ("event_key", event)):
        if name is not None:
            stored = stored.where(F.col(key) == F.lower(F.lit(name)))
    return lookup_signals(stored)


def lookup_signals(signals: DataFrame, drug: str | None = None, event: str | None = None) -> DataFrame:
    """Stored signals of one drug, one event or both, ignoring case; no limit."""
    cond = F.lit(True)
    if drug is not None:
        cond = cond & (F.lower(F.col("drug_name")) == drug.lower())
    if event is not None:
        cond = cond & (F.lower(F.col("event_name")) == event.lower())
    return signals.where(cond).select("drug_name", "event_name", "n_reports", "prr",
                                      "ror_lower95", "eb05", "prr_flag", "ror_flag", "eb05_flag")


def signals_by_year(spark: SparkSession, data_dir: str, min_reports: int = 3) -> DataFrame:
    """Contingency and PRR within each report year (the year of the patient row)."""
    demo, drugs, events = report_sides(spark, data_dir)
    # All current reports, too many for every task to hold.
    years = demo.select("primaryid", "year").hint("shuffle_hash")
    drugs = stage(drugs.join(years, "primaryid"), "report_drugs")
    events = stage(events.join(years, "primaryid"), "report_events")
    cells = S.contingency_cells(drugs, events, group=["year"])
    stats = S.prr_ror(cells)
    a, b, c, d = (F.col(x).cast("double") for x in ("a", "b", "c", "d"))
    flag = (F.col("a") >= min_reports) & F.coalesce(a * (c + d) > 2.0 * c * (a + b), F.lit(False))
    return stats.select(F.col("year").cast("int").alias("year"), "drug_name", "event_name", "a",
                        "n_drug", "n_event", "n_total", "prr", flag.alias("prr_flag"))


def lookup_signals_job(spark: SparkSession, data_dir: str, drug: str | None = None,
                       event: str | None = "nausea", stored: str | None = None) -> DataFrame:
    """Signals of one reaction (by default), one drug or both, ignoring case.

    With ``stored``, the path of a signal table, nothing is computed;
    otherwise the table is stored first.
    """
    if stored is None:
        stored = f"{new_run_dir(spark, 'signals')}/signals.parquet"
        write_signal_table(spark, data_dir, stored)
    return lookup_stored_signals(spark, stored, drug, event)


# Reference SQL (DuckDB) for the contingency and ratio jobs.
_SIDES = f"""
rd AS (SELECT DISTINCT primaryid, drugname_lower AS drug_name FROM ({CURRENT_DRUG_ROWS_SQL})
       WHERE drugname_lower IS NOT NULL AND drugname_lower <> ''),
re AS (SELECT DISTINCT primaryid, pt AS event_name FROM ({CURRENT_REACTION_ROWS_SQL}) WHERE pt IS NOT NULL)
"""

# Two-by-two report counts for every co-reported drug and reaction.
CONTINGENCY_SQL = f"""
WITH {_SIDES},
rep AS (SELECT primaryid FROM rd INTERSECT SELECT primaryid FROM re),
nt AS (SELECT count(*) AS n FROM rep),
nd AS (SELECT drug_name, count(*) AS n_drug FROM rd WHERE primaryid IN (SELECT primaryid FROM rep) GROUP BY 1),
ne AS (SELECT event_name, count(*) AS n_event FROM re WHERE primaryid IN (SELECT primaryid FROM rep) GROUP BY 1),
pa AS (SELECT drug_name, event_name, count(*) AS a FROM rd JOIN re USING (primaryid) GROUP BY 1, 2)
SELECT drug_name, event_name, a, n_drug - a AS b, n_event - a AS c, n - n_drug - n_event + a AS d,
       n AS n_total, CAST(n_drug AS DOUBLE) * n_event / n AS expected
FROM pa JOIN nd USING (drug_name) JOIN ne USING (event_name), nt
"""


def _ratios_sql(src: str) -> str:
    return f"""
SELECT *,
  CASE WHEN c > 0 AND c + d > 0 THEN (CAST(a AS DOUBLE) / (a + b)) / (CAST(c AS DOUBLE) / (c + d)) END AS prr,
  CASE WHEN c > 0 AND c + d > 0 THEN exp(ln((CAST(a AS DOUBLE) / (a + b)) / (CAST(c AS DOUBLE) / (c + d)))
       - 1.96 * sqrt(1.0 / a - 1.0 / (a + b) + 1.0 / c - 1.0 / (c + d))) END AS prr_lower95,
  CASE WHEN expected <> 0 THEN a / expected END AS rrr,
  CASE WHEN b > 0 AND c > 0 AND d > 0 THEN CAST(a AS DOUBLE) * d / (CAST(b AS DOUBLE) * c) END AS ror,
  CASE WHEN b > 0 AND c > 0 AND d > 0 THEN exp(ln(CAST(a AS DOUBLE) * d / (CAST(b AS DOUBLE) * c))
       - 1.96 * sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)) END AS ror_lower95
FROM ({src})
"""


# PRR, ROR and their lower bounds per pair.
PRR_ROR_SQL = _ratios_sql(CONTINGENCY_SQL)

# Contingency and PRR within each report year.
SIGNALS_BY_YEAR_SQL = f"""
WITH {_SIDES},
yr AS (SELECT primaryid, year FROM ({CURRENT_CASES_SQL})),
rdy AS (SELECT * FROM rd JOIN yr USING (primaryid)),
rey AS (SELECT * FROM re JOIN yr USING (primaryid)),
rep AS (SELECT primaryid, year FROM rdy INTERSECT SELECT primaryid, year FROM rey),
nt AS (SELECT year, count(*) AS n_total FROM rep GROUP BY 1),
nd AS (SELECT year, drug_name, count(*) AS n_drug FROM rdy WHERE (primaryid, year) IN (SELECT (primaryid, year) FROM rep) GROUP BY 1, 2),
ne AS (SELECT year, event_name, count(*) AS n_event FROM rey WHERE (primaryid, year) IN (SELECT (primaryid, year) FROM rep) GROUP BY 1, 2),
pa AS (SELECT year, drug_name, event_name, count(*) AS a FROM rdy JOIN re USING (primaryid) GROUP BY 1, 2, 3),
cells AS (SELECT year, drug_name, event_name, a, n_drug, n_event, n_total,
                 n_drug - a AS b, n_event - a AS c, n_total - n_drug - n_event + a AS d
          FROM pa JOIN nd USING (year, drug_name) JOIN ne USING (year, event_name) JOIN nt USING (year))
SELECT year, drug_name, event_name, a, n_drug, n_event, n_total,
  CASE WHEN c > 0 AND c + d > 0 THEN (CAST(a AS DOUBLE) / (a + b)) / (CAST(c AS DOUBLE) / (c + d)) END AS prr,
  a >= 3 AND CAST(a AS DOUBLE) * (c + d) > 2.0 * c * (a + b) AS prr_flag
FROM cells
"""
