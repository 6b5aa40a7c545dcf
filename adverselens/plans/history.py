"""The signal history job: which signals each quarter raised or dropped as reports landed and were amended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_name
from ..operators import history
from ..operators.cases import parse_child, parse_demo
from ..operators.matching import UNMATCHED_TIERS
from ..session import stage
from ..sources.archives import current_era, tag_period
from ..sources.tables import read_report
from .ingest import filter_roles
from .names import resolve_drug_names

HISTORY = "quarter string, ingredient_rxcui string, event_name string, change string, n_reports bigint, eb05 double"


def signal_history(spark: SparkSession, data_dir: str, min_reports: int = 3) -> DataFrame:
    """Replay the landed quarters; a row per quarter and pair whose standing as a signal changed.

    Drugs are counted by ingredient, so that spellings and brands of one
    substance add up; names without an ingredient count as no drug.  The
    result equals flagging the cleaned tables anew after each quarter.
    """
    demo = read_report(spark, data_dir, "demo")
    # One row per quarter, so a short list.
    quarters = sorted(r["quarter"] for r in tag_period(current_era(demo)).select("quarter").distinct().collect())
    if not quarters:
        return spark.createDataFrame([], HISTORY)
    number = history.quarter_number(quarters)
    versions = parse_demo(demo).select("caseid", "primaryid", number.alias("number"))
    periods = stage(history.current_periods(versions, len(quarters)), "periods")

    drug = filter_roles(parse_child(read_report(spark, data_dir, "drug"), ["primaryid"]))
    drug = stage(drug.where("primaryid IS NOT NULL")
                 .groupBy("primaryid", clean_name(F.col("drugname")).alias("drugname_lower")).agg(F.min(number).alias("number")), "drugs")
    lookup = (resolve_drug_names(spark, data_dir, drug).where(~F.col("match_tier").isin(*UNMATCHED_TIERS))
              .select("drugname_lower", F.col("ingredient_rxcui").alias("drug_name")))
    drugs = stage(drug.join(lookup, "drugname_lower").groupBy("primaryid", "drug_name").agg(F.min("number").alias("number")), "ingredients")
    reac = parse_child(read_report(spark, data_dir, "reac"), ["primaryid"]).where("primaryid IS NOT NULL AND pt IS NOT NULL")
    events = stage(reac.groupBy("primaryid", F.col("pt").alias("event_name")).agg(F.min(number).alias("number")), "events")

    cells = history.cells_by_quarter(periods, drugs, events, len(quarters), min_reports)
    changes = history.standing_changes(cells, min_reports)
    name = F.element_at(F.array(*[F.lit(q) for q in quarters]), F.col("number") + 1)
    return changes.select(name.alias("quarter"), F.col("drug_name").alias("ingredient_rxcui"), "event_name", "change", "n_reports", "eb05")
