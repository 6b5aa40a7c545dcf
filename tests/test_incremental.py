"""Streaming restarts, absent tables, and archive selection."""

from __future__ import annotations

import os
import shutil

import pytest

from adverselens.plans import incremental, ingest, quality
from adverselens.session import new_run_dir
from adverselens.sources.archives import current_era
from adverselens.sources.tables import read_report
from adverselens.streaming.patient_store import stream_ingest


def same_rows(left, right) -> bool:
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_stream_over_an_old_store_and_a_folder_table(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    raw = read_report(spark, data, "demo")
    for half in (0, 1):
        raw.where(f"pmod(hash(caseid), 2) = {half}").repartition(2).write.parquet(f"{tmp_path}/half{half}")
    want = ingest.ingest_demo(spark, data)
    root = new_run_dir(spark, "store")
    # Each landing has a checkpoint of its own, so batch numbers start again; the last landing is a repeat.
    for i, half in enumerate((0, 1, 0)):
        table = stream_ingest(spark, f"{tmp_path}/half{half}", root, raw.schema, checkpoint=f"{tmp_path}/checkpoint{i}")
    assert same_rows(want, table)
    raw.repartition(3).write.parquet(f"{tmp_path}/landed/report_demo.parquet")
    assert same_rows(want, incremental.stream_ingest_reports(spark, f"{tmp_path}/landed"))


def test_an_absent_table_is_an_error(spark, data_root, tmp_path):
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "report_outc.parquet":
            shutil.copy(f"{data_root}/sf0.001/{name}", tmp_path)
    levels = {r["subject"]: r["level"] for r in quality.check_tables_present(spark, str(tmp_path)).collect()}
    assert levels == {"demo": "OK", "drug": "OK", "reac": "OK", "outc": "ERROR"}
    verdict = quality.validate_reports(spark, str(tmp_path)).first()
    assert (verdict["status"], verdict["exit_code"]) == ("INCOMPLETE", 2)


def test_archive_selection(spark, data_root):
    with pytest.raises(ValueError, match="quarter filter"):
        incremental.archive_inventory(spark, f"{data_root}/sf0.001", "1999")
    named = spark.createDataFrame([("faers_ascii_latest.zip",), ("faers_ascii_2024Q4.zip",)], "archive string")
    assert [r[0] for r in current_era(named).collect()] == ["faers_ascii_2024Q4.zip"]
