"""Signal history against flagging the cleaned tables anew after every quarter."""

import numpy as np
import pytest

import oracle
from adverselens.operators import history
from adverselens.plans import history as jobs
from adverselens.plans import ingest
from adverselens.sources.tables import read_report

STATE_SQL = f"""
WITH rd AS (SELECT DISTINCT primaryid, ingredient FROM ({ingest.CURRENT_DRUG_ROWS_SQL}) JOIN lookup USING (drugname_lower)),
re AS (SELECT DISTINCT primaryid, pt FROM ({ingest.CURRENT_REACTION_ROWS_SQL}) WHERE pt IS NOT NULL),
rep AS (SELECT primaryid FROM rd INTERSECT SELECT primaryid FROM re),
nd AS (SELECT ingredient, count(*) AS n_drug FROM rd SEMI JOIN rep USING (primaryid) GROUP BY 1),
ne AS (SELECT pt, count(*) AS n_event FROM re SEMI JOIN rep USING (primaryid) GROUP BY 1),
pa AS (SELECT ingredient, pt, count(*) AS a FROM rd JOIN re USING (primaryid) GROUP BY 1, 2)
SELECT ingredient, pt, a, n_drug, n_event, (SELECT count(*) FROM rep) AS n FROM pa JOIN nd USING (ingredient) JOIN ne USING (pt)
"""


def test_periods_of_amended_cases(spark):
    rows = [(1, 101, 0), (1, 101, 2), (1, 103, 2), (1, 102, 3),  # 102 lands after a newer version
            (2, 201, 1), (3, 201, 0), (3, 301, 2),  # one id under two cases
            (4, 401, 1), (4, 402, 1)]
    versions = spark.createDataFrame(rows, "caseid long, primaryid long, number int")
    got = sorted(map(tuple, history.current_periods(versions, 4).collect()))
    covered = {i: sorted(q for p, first, until in got if p == i for q in range(first, until)) for i, *_ in got}
    assert covered == {101: [0, 1], 103: [2, 3], 201: [0, 1, 2, 3], 301: [2, 3], 402: [1, 2, 3]}


def test_no_quarter_to_replay(spark, tmp_path):
    for table, name in (("demo", "report_demo"), ("drug", "report_drug"), ("reac", "report_reac")):
        read_report(spark, oracle.data_dir("odd"), table).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.signal_history(spark, str(tmp_path)).count() == 0
