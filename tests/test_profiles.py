"""Quantiles by rank against Spark's own, and look-ups in a stored signal table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from adverselens.operators import profiling
from adverselens.plans import ingest, signals
from adverselens.session import new_run_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_equal_percentiles(spark, scale):
    folder, probs = oracle.data_dir(scale), [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    tables = [ingest.ingest_demo(spark, folder), spark.read.parquet(f"{folder}/pair_effects.parquet")]
    for table in tables:
        for column in [f.name for f in table.schema if isinstance(f.dataType, (T.DoubleType, T.LongType))]:
            want = table.agg(F.percentile(column, probs)).first()[0]
            assert list(profiling.quantiles(table, column, probs).first()) == pytest.approx(want, rel=1e-12)


def test_quantiles_of_few_values(spark):
    one = spark.createDataFrame([(3.0,), (None,)], "x double")
    assert tuple(profiling.quantiles(one, "x", [0.1, 0.9]).first()) == (3.0, 3.0)
    assert tuple(profiling.describe_numeric(one.where("x IS NULL"), "x").first()) == (0, *[None] * 7)


def test_stored_signals_are_looked_up_by_a_pushed_filter(spark):
    folder = oracle.data_dir("sf0.001")
    path = new_run_dir(spark, "signals")
    signals.write_signal_table(spark, folder, path)
    every = signals.signal_table(spark, folder)
    drug, event = every.select("drug_name", "event_name").first()
    found = signals.lookup_signals_job(spark, "/absent", drug.upper(), None, stored=path)
    want = signals.lookup_signals(every, drug, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plan = signals.lookup_stored_signals(spark, path, drug.upper(), event)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(drug_key," in plan and "EqualTo(event_key," in plan and plan.count("FileScan") == 1
    assert signals.lookup_stored_signals(spark, path, drug, event.upper()).count() == 1
