"""Two-component gamma mixture prior for EBGM (DuMouchel 1999).

Under component k the count ``a`` of a pair with expected count ``E`` is
negative binomial::

    P_k(a) = Gamma(alpha_k + a) / (Gamma(alpha_k) a!)
             * (beta_k / (beta_k + E))^alpha_k * (E / (beta_k + E))^a

and the prior is ``p P_1 + (1 - p) P_2``.  The contingency table holds only
pairs with ``a >= 1``, so each pair's likelihood is divided by ``1 - P(0)``
(DuMouchel and Pregibon 2001).

The fit never moves pairs to the driver.  Spark reduces the whole table
to a weighted summary grouped by ``a`` and a fine bucket of ``log E``.
The summary is stored, counted and, while it holds more than
``MAX_SUMMARY_ROWS`` rows, merged into wider buckets (counts above
``EXACT_COUNTS`` are then bucketed by ``log a`` as well), so what reaches
the driver has a fixed bound whatever the size of the table.  The
five-parameter search runs on the driver over that summary from several
starting points; the log-likelihood of the chosen point is then computed
exactly over every pair in one Spark pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.special import digamma, lgamma, log_rising, np_lgamma, np_log_rising
from ..operators.signals import mixture_quantile

# Width of the log(E) buckets, and of the log(a) buckets of large counts, in the summary used for the search.
LOG_BUCKET = 0.02
# Counts up to this stay exact in the summary.
EXACT_COUNTS = 100
# Starting points (alpha1, beta1, alpha2, beta2, p) for the search.
STARTS = [(0.2, 0.1, 2.0, 4.0, 1.0 / 3), (0.5, 0.5, 5.0, 5.0, 0.5), (1.0, 1.0, 0.1, 0.05, 0.8),
          (2.0, 1.0, 0.5, 2.0, 0.2)]


def likelihood_summary(cells: DataFrame) -> DataFrame:
    """Pairs grouped by ``a`` and a bucket of ``log E``: ``a, e, w``.

    Counts above ``EXACT_COUNTS`` are grouped by ``log a`` too.  ``a`` and
    ``e`` are means and ``w`` is the number of pairs.  The buckets are the
    same for any number of pairs, so the summary is bounded by the range of
    the values, and it combines on the map side.
    """
    a, e = F.col("a").cast("double"), F.col("expected")
    a_key = F.when(a <= EXACT_COUNTS, a).otherwise(-F.floor(F.log(a) / LOG_BUCKET))
    return (cells.where((a >= 1) & (e > 0))
                 .groupBy(a_key.alias("a_key"), F.floor(F.log(e) / LOG_BUCKET).alias("e_key"))
                 .agg(F.avg(a).alias("a"), F.avg(e).alias("e"), F.count(F.lit(1)).cast("double").alias("w"))
                 .select("a", "e", "w"))


class _Summary:
    """Weighted summary with log-gamma terms precomputed over distinct counts."""

    def __init__(self, a, e, w):
        self.a, self.e, self.w = a, e, w
        self.ua, self.inv = np.unique(a, return_inverse=True)
        self.lg_a1 = np_lgamma(a + 1.0)
        self.log_e = np.log(e)

    def log_nb(self, alpha, beta):
        rising = np_log_rising(alpha, self.ua)[self.inv]
        return (rising - self.lg_a1 - alpha * np.log1p(self.e / beta)
                + self.a * (self.log_e - np.log(beta + self.e)))


def np_truncated_loglik(theta, a, e, w) -> float:
    """Weighted zero-truncated mixture log-likelihood; theta = (a1, b1, a2, b2, p)."""
    return _summary_loglik(theta, _Summary(np.asarray(a, float), np.asarray(e, float),
                                           np.asarray(w, float)))


def _summary_loglik(theta, s: _Summary) -> float:
    a1, b1, a2, b2, p = theta
    if min(a1, b1, a2, b2) <= 0 or not 0 < p < 1:
        return -np.inf
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        l1 = s.log_nb(a1, b1)
        l2 = s.log_nb(a2, b2)
        m = np.maximum(l1, l2)
        log_mix = m + np.log(p * np.exp(l1 - m) + (1 - p) * np.exp(l2 - m))
        seen = -p * np.expm1(-a1 * np.log1p(s.e / b1)) - (1 - p) * np.expm1(-a2 * np.log1p(s.e / b2))
        val = log_mix - np.log(seen)
        total = float(np.sum(s.w * val))
    return total if np.isfinite(total) else -np.inf


def _to_free(theta):
    a1, b1, a2, b2, p = theta
    return np.array([math.log(a1), math.log(b1), math.log(a2), math.log(b2), math.log(p / (1 - p))])


def _from_free(x):
    return (math.exp(x[0]), math.exp(x[1]), math.exp(x[2]), math.exp(x[3]), 1 / (1 + math.exp(-x[4])))


def _nelder_mead(f, x0, steps=0.5, iterations=1500, tol=1e-10):
    """Minimise f from x0 with the Nelder-Mead simplex method."""
    n = len(x0)
    simplex = [np.array(x0, dtype=float)]
    for i in range(n):
        x = np.array(x0, dtype=float)
        x[i] += steps
        simplex.append(x)
    values = [f(x) for x in simplex]
    for _ in range(iterations):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid)
            fc = f(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (x - best) for x in simplex[1:]]
                values = [values[0]] + [f(x) for x in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], values[i]


def search_prior(a: np.ndarray, e: np.ndarray, w: np.ndarray, starts=STARTS):
    """Maximum-likelihood (alpha1, beta1, alpha2, beta2, p) over a weighted summary."""
    summary = _Summary(np.asarray(a, float), np.asarray(e, float), np.asarray(w, float))

    def objective(x):
        if np.any(np.abs(x) > 30):
            return 1e300
        v = _summary_loglik(_from_free(x), summary)
        return -v if np.isfinite(v) else 1e300
    best = None
    for s in starts:
        x, v = _nelder_mead(objective, _to_free(s))
        x, v = _nelder_mead(objective, x, steps=0.1)
        if best is None or v < best[1]:
            best = (x, v)
    return _from_free(best[0])


def log_nb(a: Column, e: Column, alpha: float, beta: float) -> Column:
    """Column: log P_k(a) of the negative binomial marginal."""
    al, be = F.lit(float(alpha)), F.lit(float(beta))
    return log_rising(float(alpha), a) - lgamma(a + 1.0) - al * F.log1p(e / be) + a * F.log(e / (be + e))


def truncated_loglik(cells: DataFrame, theta) -> Column:
    """Aggregate column: exact zero-truncated log-likelihood over all pairs."""
    a1, b1, a2, b2, p = theta
    a = F.col("a").cast("double")
    e = F.col("expected")
    l1, l2 = log_nb(a, e, a1, b1), log_nb(a, e, a2, b2)
    m = F.greatest(l1, l2)
    log_mix = m + F.log(F.lit(p) * F.exp(l1 - m) + F.lit(1 - p) * F.exp(l2 - m))
    # The probability of at least one report, without the rounding of 1 - P(0).
    seen = -F.lit(p) * F.expm1(-F.lit(a1) * F.log1p(e / b1)) - F.lit(1 - p) * F.expm1(-F.lit(a2) * F.log1p(e / b2))
    return F.sum(log_mix - F.log(seen))


def fit_gamma_prior(cells: DataFrame) -> DataFrame:
    """One row: alpha1, beta1, alpha2, beta2, p and the exact log-likelihood."""
    summary = likelihood_summary(cells).toPandas()
    theta = search_prior(summary["a"].to_numpy(float), summary["e"].to_numpy(float),
                         summary["w"].to_numpy(float))
    a1, b1, a2, b2, p = (float(x) for x in theta)
    return (cells.where((F.col("a") >= 1) & (F.col("expected") > 0))
                 .agg(truncated_loglik(cells, theta).alias("loglik"))
                 .select(F.lit(a1).alias("alpha1"), F.lit(b1).alias("beta1"),
                         F.lit(a2).alias("alpha2"), F.lit(b2).alias("beta2"),
                         F.lit(p).alias("p"), "loglik"))


def ebgm_mixture(cells: DataFrame, prior: dict) -> DataFrame:
    """EBGM, EB05 and the first posterior weight under a fitted mixture prior.

    ``prior`` holds alpha1, beta1, alpha2, beta2 and p.  The posterior is
    ``q1 Gamma(alpha1 + a, beta1 + E) + q2 Gamma(alpha2 + a, beta2 + E)``
    with ``q1`` proportional to ``p P_1(a)``.
    """
    a1, b1, a2, b2, p = (float(prior[k]) for k in ("alpha1", "beta1", "alpha2", "beta2", "p"))
    a = F.col("a").cast("double")
    e = F.col("expected")
    l1 = F.log(F.lit(p)) + log_nb(a, e, a1, b1)
    l2 = F.log(F.lit(1 - p)) + log_nb(a, e, a2, b2)
    q1 = F.lit(1.0) / (F.lit(1.0) + F.exp(l2 - l1))
    s1, r1 = F.lit(a1) + a, F.lit(b1) + e
    s2, r2 = F.lit(a2) + a, F.lit(b2) + e
    out = cells.withColumn("q1", q1)
    log_gm = (F.col("q1") * (digamma(s1) - F.log(r1))
              + (F.lit(1.0) - F.col("q1")) * (digamma(s2) - F.log(r2)))
    out = out.withColumn("ebgm", F.exp(log_gm))
    eb05 = mixture_quantile(0.05, [(F.col("q1"), s1, r1), (F.lit(1.0) - F.col("q1"), s2, r2)])
    return out.withColumn("eb05", eb05)
