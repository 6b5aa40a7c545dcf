"""Projection of the cleaned tables to the relational export schema.

``reports``, ``report_drugs`` and ``report_events`` follow the relational
store's declared types: a small-integer age, a one-decimal weight and a
one-letter sex code.  Each report's most severe outcome travels with its
reactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Severity of outcome codes, most severe first (disability and congenital
# anomaly share a rank).
OUTCOME_SEVERITY = {"DE": 6, "LT": 5, "HO": 4, "DS": 3, "CA": 3, "RI": 2, "OT": 1}
# Ties on severity go to the code listed first here.
OUTCOME_TIE_ORDER = ["DS", "CA"]


def worst_outcome(outc: DataFrame) -> DataFrame:
    """The most severe known outcome code of each report and its severity.

    ``max_by`` with a (severity, tie rank) key aggregates on the map side.
    Unknown codes, other case and nulls are ignored.
    """
    sev = F.create_map(*[x for k, v in OUTCOME_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    tie = F.create_map(*[x for i, k in enumerate(OUTCOME_TIE_ORDER)
                         for x in (F.lit(k), F.lit(len(OUTCOME_TIE_ORDER) - i))])
    known = outc.where(F.col("outc_cod").isin(*OUTCOME_SEVERITY))
    s = F.try_element_at(sev, F.col("outc_cod"))
    t = F.coalesce(F.try_element_at(tie, F.col("outc_cod")), F.lit(0))
    return (known.groupBy("primaryid")
                 .agg(F.max_by(F.col("outc_cod"), F.struct(s, t)).alias("outcome_code"),
                      F.max(s).alias("severity"))
                 .select("primaryid", "outcome_code", F.col("severity").cast("int")))


def export_reports(demo: DataFrame) -> DataFrame:
    """``reports``: id, quarter, whole-year age, sex M/F/U, weight to 0.1 kg, reporter, country."""
    sex = F.when(F.col("gndr_cod").isin("M", "F"), F.col("gndr_cod")).otherwise(F.lit("U"))
    age = F.when(F.col("age_years").isNotNull(), F.col("age_years").cast("bigint").cast("smallint"))
    weight = F.round(F.col("weight_kg"), 1).cast("decimal(6,1)")
    return demo.select(F.col("primaryid").alias("report_id"), "quarter", age.alias("age_years"),
                       sex.alias("sex"), weight.alias("weight_kg"),
                       F.col("occp_cod").alias("reporter_type"),
                       F.col("reporter_country").alias("country"))


def export_report_drugs(drug: DataFrame) -> DataFrame:
    """``report_drugs``: one row per cleaned drug row with a name."""
    return (drug.where(F.col("drugname_lower").isNotNull())
                .select(F.col("primaryid").alias("report_id"),
                        F.col("drugname_lower").alias("drug_name"),
                        F.col("role_cod").alias("role"), "route",
                        F.lit(None).cast("string").alias("dose_unit")))


def export_report_events(reac: DataFrame, worst: DataFrame) -> DataFrame:
    """``report_events``: each reaction with its report's most severe outcome."""
    return (reac.where(F.col("pt").isNotNull())
                .join(worst.select("primaryid", "outcome_code"), "primaryid", "left")
                .select(F.col("primaryid").alias("report_id"), F.col("pt").alias("meddra_pt"),
                        "outcome_code"))
