"""Laws of the jobs whose exact output is open: counts kept, subsets, bounds."""

import pytest
from pyspark.sql import functions as F

import oracle
from adverselens.plans import ingest, linking, names, quality


@pytest.fixture(scope="module")
def folder(data_root):
    return oracle.data_dir("sf0.001")


def test_attach_keeps_every_drug_row(spark, folder):
    drug = ingest.ingest_drug(spark, folder)
    attached = names.attach_drug_concepts(spark, folder)
    assert attached.count() == drug.count()
    tiers = {r[0] for r in attached.select("match_tier").distinct().collect()}
    assert tiers <= {"empty", "exact", "stripped", "first_word", "fuzzy", "unmapped", None}
    assert attached.where(F.col("drugname_lower").isNull() & F.col("match_tier").isNotNull()).count() == 0


def test_resolver_covers_each_name_once(spark, folder):
    lookup = names.resolve_drug_names(spark, folder)
    distinct = names.distinct_drug_names(spark, folder)
    assert lookup.count() == distinct.count() == lookup.select("drugname_lower").distinct().count()
    unmatched = lookup.where(F.col("match_tier").isin("unmapped", "empty"))
    assert unmatched.where(F.col("ingredient_rxcui").isNotNull()).count() == 0
    report = names.match_rate_report(spark, folder).collect()[0]
    assert report["total_unique_names"] == lookup.count()
    assert report["matched"] + report["unmapped"] == report["total_unique_names"]
    assert len(report["sample_unmapped"]) <= 30


def test_active_ingredient_retries_only_unmatched_rows(spark, folder):
    rows = names.match_active_ingredient(spark, folder)
    assert rows.where(F.col("match_tier").isin("unmapped", "empty")).count() == 0
    assert rows.where(F.col("source") != "prod_ai").count() == 0


def test_analysis_rows_are_mapped_subset(spark, folder):
    rows = names.analysis_drug_rows(spark, folder)
    assert rows.where(F.col("ingredient_rxcui").isNull()).count() == 0
    us = names.analysis_drug_rows(spark, folder, countries=["US"])
    assert us.where(F.col("reporter_country") != "US").count() == 0 and us.count() <= rows.count()


def test_bridge_counts_reports_per_ingredient(spark, folder):
    b = linking.bridge_sources(spark, folder)
    assert b.count() == b.select("ingredient_rxcui").distinct().count()
    assert b.where(F.col("in_reports") != (F.col("n_reports") > 0)).count() == 0
    assert b.where(~(F.col("in_reports") | F.col("in_pairs") | F.col("in_catalog"))).count() == 0


def test_file_counts_add_up(spark, folder):
    counts = quality.file_row_counts(spark, folder)
    assert counts.agg(F.sum("n_rows")).first()[0] == ingest.ingest_demo(spark, folder).count()
    assert counts.where(~F.col("partition").startswith("year=")).count() == 0
