"""Disproportionality statistics against worked values and flag rules."""

import pytest
from pyspark.sql import functions as F

from adverselens.operators import signals as S

# (a, n_drug, n_event, N) -> prr, prr_lower95, rrr, ror, ror_lower95, ebgm, eb05 under Gamma(0.5, 0.5).
WORKED = [
    ((1, 10, 100, 1000), (1.0, 0.1543, 1.0, 1.0, 0.1254, 0.6914, 0.1173)),
    ((20, 100, 120, 10000), (19.8, 12.7797, 16.6667, 24.5, 14.4480, 11.7659, 8.0369)),
    ((1, 2, 50, 10000), (102.0204, 24.8133, 100.0, 203.0408, 12.5206, 2.0337, 0.3449)),
    ((3, 3, 30, 1000), (36.9259, 25.4535, 33.3333, None, None, 5.1079, 1.8367)),
    ((3, 10, 3, 1000), (None, None, 100.0, None, None, 5.6862, 2.0447)),
]


@pytest.fixture(scope="module")
def cells(spark):
    rows = []
    for (a, nd, ne, n), _ in WORKED:
        rows.append((f"d{a}_{nd}", f"e{ne}", a, nd - a, ne - a, n - nd - ne + a, n, nd * ne / n))
    return spark.createDataFrame(rows, "drug_name string, event_name string, a bigint, b bigint, "
                                       "c bigint, d bigint, n_total bigint, expected double")


def test_worked_statistics(spark, cells):
    out = S.ebgm_single(S.prr_ror(cells)).orderBy("drug_name").collect()
    by_key = {r["drug_name"]: r for r in out}
    for (a, nd, ne, n), want in WORKED:
        r = by_key[f"d{a}_{nd}"]
        got = (r["prr"], r["prr_lower95"], r["rrr"], r["ror"], r["ror_lower95"], r["ebgm"], r["eb05"])
        for g, w in zip(got, want):
            if w is None:
                assert g is None
            else:
                assert g == pytest.approx(w, abs=1e-4)


def test_flags(spark, cells):
    flagged = S.flag_signals(S.ebgm_single(S.prr_ror(cells))).collect()
    by_key = {r["drug_name"]: r for r in flagged}
    assert set(by_key) == {"d20_100", "d3_3", "d3_10"}
    # An event seen only with this drug (c = 0) is flagged by the PRR rule.
    assert by_key["d3_10"]["prr_flag"] and by_key["d3_10"]["prr"] is None
    assert not by_key["d3_10"]["ror_flag"]
    assert by_key["d20_100"]["eb05_flag"] and not by_key["d3_3"]["eb05_flag"]


def test_contingency_counts_distinct_reports(spark):
    # Report 1 names drug x twice and event e twice; report 3 has no event.
    drugs = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "")],
                                  "primaryid bigint, drugname_lower string")
    events = spark.createDataFrame([(1, "e"), (1, "e"), (2, "f"), (4, "e"), (5, "e")],
                                   "primaryid bigint, pt string")
    cells = S.contingency(S.report_drugs(drugs), S.report_events(events)).collect()
    got = {(r["drug_name"], r["event_name"]): (r["a"], r["b"], r["c"], r["d"], r["n_total"]) for r in cells}
    assert got == {("x", "e"): (1, 1, 0, 0, 2), ("x", "f"): (1, 1, 0, 0, 2), ("y", "f"): (1, 0, 0, 1, 2)}
    for r in cells:
        assert r["a"] + r["b"] + r["c"] + r["d"] == r["n_total"]


def test_zero_cell_correction_is_optional(spark):
    # Made-up cells: one pair never reported without the drug (c = 0).
    cells = spark.createDataFrame([("d", "e", 4, 6, 0, 90, 0.4)],
                                  "drug_name string, event_name string, a bigint, b bigint, c bigint, "
                                  "d bigint, expected double")
    plain = S.prr_ror(cells).collect()[0]
    assert plain["prr"] is None and plain["ror"] is None and plain["rrr"] == pytest.approx(10.0)
    fixed = S.prr_ror(cells, zero_cell_correction=0.5).collect()[0]
    a, b, c, d = 4.5, 6.5, 0.5, 90.5
    assert fixed["prr"] == pytest.approx((a / (a + b)) / (c / (c + d)))
    assert fixed["ror"] == pytest.approx(a * d / (b * c))
    assert fixed["rrr"] == pytest.approx(10.0) and fixed["c"] == 0
