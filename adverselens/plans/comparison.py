"""Jobs that set our own reports beside published drug-pair statistics and known interactions.

Drugs are compared as ingredient concepts and reactions by name, so that
brands, spellings and sources meet on common ground.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_id, clean_name
from ..operators import catalog as C
from ..operators.cases import parse_child
from ..session import stage
from ..sources.tables import read_catalog, read_pair_effects, read_report
from . import sqltext as _q
from .ingest import CURRENT_REACTION_ROWS_SQL, ingest_demo, ingest_reac
from .names import ingredient_map, resolve_drug_names

MIN_REPORTS = 3
MIN_RATIO = 2


def report_ingredients(spark: SparkSession, data_dir: str, demo: DataFrame) -> DataFrame:
    """Distinct ``primaryid, ingredient`` of current reports, over drugs of any role."""
    raw = parse_child(read_report(spark, data_dir, "drug"), ["primaryid"])
    named = stage(raw.where(F.col("role_cod").isNotNull() & F.col("primaryid").isNotNull())
                     .select("primaryid", clean_name(F.col("drugname")).alias("drugname_lower"))
                     .where(F.col("drugname_lower").isNotNull())
                     .join(demo.select("primaryid"), "primaryid", "left_semi").distinct(), "named_drugs")
    lookup = resolve_drug_names(spark, data_dir, named).where(F.col("ingredient_rxcui").isNotNull())
    return (named.join(lookup.select("drugname_lower", F.col("ingredient_rxcui").alias("ingredient")), "drugname_lower")
                 .select("primaryid", "ingredient").distinct())


def report_terms(spark: SparkSession, data_dir: str, demo: DataFrame) -> DataFrame:
    """Distinct ``primaryid, term`` of current reports; case and outer white space do not count."""
    return (ingest_reac(spark, data_dir, demo).select("primaryid", clean_name(F.col("pt")).alias("term"))
            .where(F.col("term").isNotNull()).distinct())


def joint_use(ingredients: DataFrame) -> DataFrame:
    """``primaryid, drug1, drug2`` for every two ingredients of a report, ``drug1`` the smaller.

    Pairs form within a report only, so the rows grow with the number of reports.
    """
    left, right = (ingredients.select("primaryid", F.col("ingredient").alias(n)) for n in ("drug1", "drug2"))
    return left.join(right, "primaryid").where("drug1 < drug2")


def joint_cells(together: DataFrame, terms: DataFrame, n_reports: int, wanted: DataFrame | None = None) -> DataFrame:
    """``drug1, drug2, term`` with report counts ``a``, ``b``, ``c`` and ``d``.

    ``a`` has both drugs and the term, ``b`` both drugs only, ``c`` the term
    but not both drugs, ``d`` the rest of ``n_reports``.  Without ``wanted``
    there is a row for all that occur together; with it, one for each of its
    rows.
    """
    key = ["drug1", "drug2", "term"]
    a = together.join(terms, "primaryid").groupBy(*key).agg(F.count(F.lit(1)).alias("a"))
    n_pair = together.groupBy("drug1", "drug2").agg(F.count(F.lit(1)).alias("n_pair"))
    n_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    cells = a if wanted is None else wanted.join(a, key, "left")
    cells = (cells.join(n_pair, ["drug1", "drug2"], "left").join(n_term, "term", "left")
                  .fillna(0, ["a", "n_pair", "n_term"]))
    return cells.select(*key, "a", (F.col("n_pair") - F.col("a")).alias("b"), (F.col("n_term") - F.col("a")).alias("c"),
                        (F.lit(n_reports) - F.col("n_pair") - F.col("n_term") + F.col("a")).alias("d"))


def reporting_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """The proportional reporting ratio of four cells; null on division by zero."""
    return F.when((a + b != 0) & (c != 0), (a / (a + b)) / (c / (c + d)))


def compare_pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published drug-pair row with the same statistic counted from our own reports.

    The two drugs meet as ingredients in either order, the condition by name.
    Own counts are null where a drug is unknown or both are the same.
    """
    pairs = read_pair_effects(spark, data_dir)
    mapping = stage(C.map_ids_to_ingredient(pairs, ingredient_map(spark, data_dir)), "pair_ingredients")
    for i in (1, 2):
        ids = mapping.select(F.col("drug_rxcui").alias(f"_id{i}"), F.col("ingredient_rxcui").alias(f"drug{i}_ingredient"))
        pairs = pairs.withColumn(f"_id{i}", canonical_id(F.col(f"drug{i}_rxcui"))).join(ids, f"_id{i}", "left")
    first, second = F.col("drug1_ingredient"), F.col("drug2_ingredient")
    both = first.isNotNull() & second.isNotNull() & (first != second)
    pairs = stage(pairs.select("drug1_ingredient", "drug2_ingredient", "condition_concept_name", "prr",
                               F.when(both, F.least(first, second)).alias("drug1"),
                               F.when(both, F.greatest(first, second)).alias("drug2"),
                               clean_name(F.col("condition_concept_name")).alias("term")), "published_pairs")
    wanted = pairs.where("drug1 is not null and term is not null").select("drug1", "drug2", "term").distinct()

    demo = stage(ingest_demo(spark, data_dir), "current_reports")
    published = wanted.select(F.explode(F.array("drug1", "drug2")).alias("ingredient")).distinct()
    ingredients = stage(report_ingredients(spark, data_dir, demo).join(published, "ingredient", "left_semi"), "report_ingredients")
    together = joint_use(ingredients).join(wanted.select("drug1", "drug2").distinct(), ["drug1", "drug2"], "left_semi")
    terms = report_terms(spark, data_dir, demo).join(wanted.select("term").distinct(), "term", "left_semi")
    cells = joint_cells(stage(together, "joint_use"), stage(terms, "report_terms"), demo.count(), wanted)
    own = [F.col(c) for c in "abcd"]
    return pairs.join(cells, ["drug1", "drug2", "term"], "left").select(
        "drug1_ingredient", "drug2_ingredient", "condition_concept_name", "prr",
        *[c.cast("bigint").alias(f"own_{n}") for c, n in zip(own, "abcd", strict=True)], reporting_ratio(*own).alias("own_prr"))


def known_interactions(catalog: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Distinct ``drug1, drug2`` ingredients of which a catalog drug of one lists one of the other."""
    drugs = (catalog.where("rxcui is not null").join(ingredients, "rxcui", "left")
             .select("drugbank_id", F.coalesce("ingredient_rxcui", "rxcui").alias("ingredient")))
    source, target = (drugs.select(F.col("drugbank_id").alias(n), F.col("ingredient").alias(f"{n}_ingredient"))
                      for n in ("drug_a", "drug_b"))
    return (C.catalog_interactions(catalog).join(source, "drug_a").join(target, "drug_b")
            .select(F.least("drug_a_ingredient", "drug_b_ingredient").alias("drug1"),
                    F.greatest("drug_a_ingredient", "drug_b_ingredient").alias("drug2"))
            .where("drug1 != drug2").distinct())


def interaction_signals(spark: SparkSession, data_dir: str, min_reports: int = MIN_REPORTS,
                        min_ratio: int = MIN_RATIO) -> DataFrame:
    """Pairs of ingredients whose joint use is reported unusually often with a reaction.

    Kept are those in at least ``min_reports`` reports with a reporting ratio
    above ``min_ratio``; ``known`` says whether the drug catalog lists the
    two as interacting.
    """
    demo = stage(ingest_demo(spark, data_dir), "current_reports")
    together = stage(joint_use(stage(report_ingredients(spark, data_dir, demo), "report_ingredients")), "joint_use")
    cells = joint_cells(together, stage(report_terms(spark, data_dir, demo), "report_terms"), demo.count())
    known = known_interactions(read_catalog(spark, data_dir), ingredient_map(spark, data_dir)).withColumn("known", F.lit(True))
    a, b, c, d = (F.col(x) for x in "abcd")
    kept = cells.where((a >= min_reports) & (a * (c + d) > min_ratio * c * (a + b)))
    return kept.join(known, ["drug1", "drug2"], "left").select(
        "drug1", "drug2", F.col("term").alias("event_name"), "a", "b", "c", "d",
        reporting_ratio(a, b, c, d).alias("prr"), F.coalesce("known", F.lit(False)).alias("known"))


def link_reaction_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported reactions and published conditions of the same name, with terms that only one side has."""
    reported = (report_terms(spark, data_dir, ingest_demo(spark, data_dir))
                .groupBy("term").agg(F.count(F.lit(1)).alias("n_reports")))
    published = (read_pair_effects(spark, data_dir)
                 .select(clean_name(F.col("condition_concept_name")).alias("term"), "condition_meddra_id")
                 .where("term is not null").groupBy("term", "condition_meddra_id").agg(F.count(F.lit(1)).alias("n_published")))
    return (reported.join(published, "term", "full").fillna(0, ["n_reports", "n_published"])
            .select("term", "condition_meddra_id", "n_reports", "n_published"))


# Reference SQL (DuckDB): reported reactions and published conditions by name.
REACTION_CONDITIONS_SQL = f"""
WITH r AS (SELECT {_q.clean('pt')} AS term, count(DISTINCT primaryid) AS n_reports
           FROM ({CURRENT_REACTION_ROWS_SQL}) WHERE pt IS NOT NULL GROUP BY 1),
p AS (SELECT {_q.clean('condition_concept_name')} AS term, condition_meddra_id, count(*) AS n_published
      FROM pair_effects WHERE condition_concept_name IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.term, p.term) AS term, condition_meddra_id,
       coalesce(n_reports, 0) AS n_reports, coalesce(n_published, 0) AS n_published
FROM r FULL JOIN p ON r.term = p.term
"""
