"""Prior fit, graph ids and samples, link metrics, causal effects and the patient store."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from adverselens.operators import bayes as B


def test_prior_fit_reaches_the_planted_likelihood(spark):
    rng = np.random.default_rng(5)
    truth = (0.3, 0.2, 4.0, 2.0, 0.4)
    e = rng.lognormal(0.0, 1.0, 4000)
    comp = rng.random(4000) < truth[4]
    lam = np.where(comp, rng.gamma(truth[0], 1 / truth[1], 4000), rng.gamma(truth[2], 1 / truth[3], 4000))
    a = rng.poisson(lam * e)
    keep = a >= 1
    rows = [(f"d{i}", "e", int(x), float(y)) for i, (x, y) in enumerate(zip(a[keep], e[keep]))]
    cells = spark.createDataFrame(rows, "drug_name string, event_name string, a bigint, expected double")
    fit = B.fit_gamma_prior(cells).collect()[0]
    at_truth = B.np_truncated_loglik(truth, a[keep].astype(float), e[keep], np.ones(keep.sum()))
    assert fit["loglik"] >= at_truth - 1.0
    assert math.isclose(fit["loglik"], B.np_truncated_loglik(
        (fit["alpha1"], fit["beta1"], fit["alpha2"], fit["beta2"], fit["p"]),
        a[keep].astype(float), e[keep], np.ones(keep.sum())), rel_tol=1e-6)
    scored = B.ebgm_mixture(cells, fit.asDict()).where(F.col("eb05") > F.col("ebgm")).count()
    assert scored == 0


def test_prior_summary_keeps_weight_and_small_counts(spark):
    rng = np.random.default_rng(11)
    e = rng.lognormal(0.0, 2.0, 3000)
    a = 1 + rng.poisson(e * rng.gamma(0.5, 4.0, 3000))
    rows = [(f"d{i}", "e", int(x), float(y)) for i, (x, y) in enumerate(zip(a, e))]
    cells = spark.createDataFrame(rows, "drug_name string, event_name string, a bigint, expected double")
    merged = B.likelihood_summary(cells).collect()
    assert len(merged) < len(rows)
    w = np.array([r["w"] for r in merged])
    assert w.sum() == len(rows)
    assert math.isclose(float((np.array([r["a"] for r in merged]) * w).sum()), float(a.sum()), rel_tol=1e-9)
    assert math.isclose(float((np.array([r["e"] for r in merged]) * w).sum()), float(e.sum()), rel_tol=1e-9)
    assert all(float(r["a"]).is_integer() for r in merged if r["a"] <= B.EXACT_COUNTS)


def test_likelihood_is_exact_for_huge_parameters(spark):
    # The rising factorial as a plain product, where log-gamma differences would be rounding noise.
    theta, rows = (3e12, 2e12, 0.4, 0.7, 0.6), [(1, 0.3), (4, 2.5), (30, 11.0)]

    def log_nb(a, e, alpha, beta):
        rising = math.fsum(math.log(alpha + i) for i in range(a))
        return rising - math.lgamma(a + 1) - alpha * math.log1p(e / beta) + a * math.log(e / (beta + e))

    a1, b1, a2, b2, p = theta
    want = 0.0
    for a, e in rows:
        mixed = p * math.exp(log_nb(a, e, a1, b1)) + (1 - p) * math.exp(log_nb(a, e, a2, b2))
        seen = -p * math.expm1(-a1 * math.log1p(e / b1)) - (1 - p) * math.expm1(-a2 * math.log1p(e / b2))
        want += math.log(mixed / seen)
    cells = spark.createDataFrame(rows, "a bigint, expected double")
    assert math.isclose(cells.agg(B.truncated_loglik(cells, theta)).first()[0], want, rel_tol=1e-9)
    a, e = (np.array(c, float) for c in zip(*rows))
    assert math.isclose(B.np_truncated_loglik(theta, a, e, np.ones(len(rows))), want, rel_tol=1e-9)


def test_store_merges_in_any_order_and_is_idempotent(spark, data_root):
    from adverselens.plans.ingest import ingest_demo
    from adverselens.sources.tables import read_report
    from adverselens.streaming.patient_store import PatientStore
    folder = f"{data_root}/odd"
    raw = read_report(spark, folder, "demo")
    full = ingest_demo(spark, folder)
    store = PatientStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    late, early = raw.where(F.col("archive") >= "faers_ascii_2023"), raw.where(F.col("archive") < "faers_ascii_2023")
    store.merge_rows(late)
    store.merge_rows(early)
    store.merge_rows(late)
    table = store.table()
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0
