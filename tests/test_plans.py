"""Physical plan checks and partitioning properties of the core jobs."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adverselens.operators import signals as S
from adverselens.plans import ingest, signals

PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_python_only_for_the_gamma_quantile(spark, folder):
    plan = _plan(signals.disproportionality_signals(spark, folder))
    assert "ArrowEvalPython" in plan
    assert not [p for p in ("BatchEvalPython", "MapInArrow", "FlatMapGroupsInPandas") if p in plan]


def test_scan_reads_only_the_columns_a_job_needs(spark, folder):
    plan = _plan(ingest.monthly_report_counts(spark, folder))
    schemas = [line[line.index("ReadSchema: "):] for line in plan.splitlines()
               if "FileScan parquet" in line and "report_demo" in line]
    assert schemas
    for schema in schemas:
        assert "fda_dt" in schema
        assert not [c for c in ("gndr_cod", "age:", "wt:", "occp_cod", "reporter_country") if c in schema]


rows = st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["d1", "d2", "d3", "D1 "]),
                          st.sampled_from(["e1", "e2", "E1"])), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drug_rows=rows, event_rows=rows)
def test_contingency_is_partition_invariant_and_cells_sum_to_n(spark, drug_rows, event_rows):
    # Made-up (report, drug) and (report, event) rows, repeats included.
    drugs = spark.createDataFrame([(r, d) for r, d, _ in drug_rows], "primaryid bigint, drug_name string")
    events = spark.createDataFrame([(r, e) for r, _, e in event_rows], "primaryid bigint, event_name string")
    drugs, events = drugs.distinct(), events.distinct()

    def cells(parts):
        out = S.contingency(drugs.repartition(parts), events.repartition(parts))
        return sorted(tuple(r) for r in out.collect())

    one, many = cells(1), cells(7)
    assert one == many
    both = {r for r, _, _ in drug_rows} & {r for r, _, _ in event_rows}
    for row in S.contingency(drugs, events).select(
            (F.col("a") + F.col("b") + F.col("c") + F.col("d")).alias("sum"), "n_total").collect():
        assert row["sum"] == row["n_total"] == len(both)
