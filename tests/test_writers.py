"""Jobs that write tables: ingest, name resolution, validation and link analysis."""

import json
import os
import tempfile

import pytest

import oracle
from adverselens.plans import ingest, names, quality


@pytest.fixture(scope="module")
def folder(data_root):
    return oracle.data_dir("sf0.001")


def _json_rows(path):
    rows = []
    for f in os.listdir(path):
        if f.endswith(".json"):
            with open(os.path.join(path, f)) as fh:
                rows += [json.loads(line) for line in fh if line.strip()]
    return rows


def test_ingest_writes_partitioned_tables_and_respects_overwrite(spark, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = ingest.run_ingest(spark, folder, out)
    n_demo = spark.read.parquet(paths["demo"]).count()
    assert n_demo == ingest.ingest_demo(spark, folder).count()
    assert any(d.startswith("year=") for d in os.listdir(paths["demo"]))
    drug = spark.read.parquet(paths["drug"])
    assert drug.count() == ingest.ingest_drug(spark, folder).count()
    first = sorted(os.listdir(paths["demo"]))
    ingest.run_ingest(spark, folder, out)
    assert sorted(os.listdir(paths["demo"])) == first
    ingest.run_ingest(spark, folder, out, overwrite=True)
    assert spark.read.parquet(paths["demo"]).count() == n_demo
    report_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = quality.validate_stored(spark, out, report_dir)
    verdict = _json_rows(os.path.join(report_dir, "verdict.json"))[0]
    assert code == verdict["exit_code"] and verdict["status"] in ("PASS", "WARN", "FAIL")
    assert _json_rows(os.path.join(report_dir, "findings.json"))
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert quality.validate_stored(spark, missing, tempfile.mkdtemp(prefix="run-", dir="/tmp")) == 2


def test_name_resolution_writes_lookup_report_and_drugs(spark, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names.run_name_resolution(spark, folder, out)
    lookup = spark.read.parquet(os.path.join(out, "drug_name_to_rxcui_lookup.parquet"))
    report = _json_rows(os.path.join(out, "match_rate_report.json"))[0]
    assert report["total_unique_names"] == lookup.count()
    enriched = spark.read.parquet(os.path.join(out, "faers_drug_normalized.parquet"))
    assert enriched.count() == ingest.ingest_drug(spark, folder).count()
