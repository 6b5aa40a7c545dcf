"""Disproportionality statistics over distinct reports.

For a drug and a reaction reported together, counting distinct reports
among the ``N`` reports that name at least one drug and one reaction::

    a = reports with both          b = reports with the drug - a
    c = reports with the event - a d = N - a - b - c
    expected = n_drug * n_event / N

Drug and reaction rows are one-to-many with a report, so both sides are
de-duplicated per report before the join and every count is of distinct
reports.  Statistics follow Evans et al. (2001) for the PRR, van Puijenbroek
et al. (2002) for the ROR and DuMouchel (1999) for the gamma-Poisson
shrinkage; an undefined ratio is null (no zero-cell correction).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.special import digamma, np_mixture_quantile
from ..session import scalar, stage

Z95 = 1.96


def report_drugs(drug: DataFrame, column: str = "drugname_lower") -> DataFrame:
    """Distinct (report, drug) pairs with a non-empty drug name."""
    return (drug.select("primaryid", F.col(column).alias("drug_name"))
                .where(F.col("drug_name").isNotNull() & (F.col("drug_name") != ""))
                .distinct())


def report_events(reac: DataFrame) -> DataFrame:
    """Distinct (report, reaction term) pairs; terms compare exactly."""
    return (reac.select("primaryid", F.col("pt").alias("event_name"))
                .where(F.col("event_name").isNotNull())
                .distinct())


def contingency_cells(drugs: DataFrame, events: DataFrame, group: list[str] | None = None,
                      n_total: int | None = None) -> DataFrame:
    """a, b, c, d, N and expected from distinct (report, drug) and (report, event) rows.

    Both inputs carry ``primaryid`` and any ``group`` columns, which must be
    attributes of the report (such as its ``year``).  ``a`` counts the
    reports of each co-reported pair.  The margins count distinct reports
    per drug and per event among the reports that name both a drug and an
    event; they are taken from the two sides, not from the co-reported
    rows, which are the largest intermediate and are never stored.  Every
    aggregate combines on the map side, so a drug named in a large share of
    reports does not become one oversized task.  N is counted per group;
    without groups it is one number, which may be passed as ``n_total``.
    """
    g = list(group or [])
    report_ids = ["primaryid", *g]
    with_event = events.select(*report_ids).distinct()
    with_drug = drugs.select(*report_ids).distinct()
    a = (drugs.join(events, report_ids)
              .groupBy(*g, "drug_name", "event_name").agg(F.count(F.lit(1)).alias("a")))
    n_drug = (drugs.join(with_event, report_ids, "left_semi")
                   .groupBy(*g, "drug_name").agg(F.count(F.lit(1)).alias("n_drug")))
    n_event = (events.join(with_drug, report_ids, "left_semi")
                     .groupBy(*g, "event_name").agg(F.count(F.lit(1)).alias("n_event")))
    cells = a.join(n_drug, [*g, "drug_name"]).join(n_event, [*g, "event_name"])
    both = with_drug.join(with_event, report_ids, "left_semi")
    if not g and n_total is None:
        n_total = int(scalar(both.agg(F.count(F.lit(1)))) or 0)
    if g:
        totals = both.groupBy(*g).agg(F.count(F.lit(1)).alias("n_total"))
        cells = cells.join(totals, g)
        n = F.col("n_total")
    else:
        n = F.lit(n_total).cast("bigint")
        cells = cells.withColumn("n_total", n)
    return cells.select(
        *g, "drug_name", "event_name",
        F.col("a").cast("bigint").alias("a"),
        (F.col("n_drug") - F.col("a")).cast("bigint").alias("b"),
        (F.col("n_event") - F.col("a")).cast("bigint").alias("c"),
        (n - F.col("n_drug") - F.col("n_event") + F.col("a")).cast("bigint").alias("d"),
        n.cast("bigint").alias("n_total"),
        F.col("n_drug").cast("bigint").alias("n_drug"),
        F.col("n_event").cast("bigint").alias("n_event"),
        (F.col("n_drug").cast("double") * F.col("n_event").cast("double") / n.cast("double"))
        .alias("expected"))


def contingency(drugs: DataFrame, events: DataFrame) -> DataFrame:
    """Two-by-two report counts for every drug and event reported together.

    The distinct (report, drug) and (report, event) rows are stored once
    below the session's checkpoint folder, so ingest runs once per table;
    ``N``, the number of reports naming both a drug and an event, is counted
    from those copies and used as a literal.
    """
    drugs = stage(drugs, "report_drugs")
    events = stage(events, "report_events")
    return contingency_cells(drugs, events)


def _div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def prr_ror(cells: DataFrame, zero_cell_correction: float = 0.0) -> DataFrame:
    """PRR, ROR, their lower 95% bounds and the observed-to-expected ratio.

    ``prr = (a/(a+b)) / (c/(c+d))``,
    ``prr_lower95 = exp(ln prr - 1.96 sqrt(1/a - 1/(a+b) + 1/c - 1/(c+d)))``,
    ``ror = a d / (b c)``,
    ``ror_lower95 = exp(ln ror - 1.96 sqrt(1/a + 1/b + 1/c + 1/d))``,
    ``rrr = a / expected``.  A value is null whenever a division is by zero
    or a logarithm is of zero.  With a ``zero_cell_correction`` above 0
    (0.5 is the Haldane-Anscombe choice), that amount is added to all four
    cells of a pair that has a zero cell before PRR and ROR are computed;
    ``rrr`` and the stored counts are unchanged.
    """
    a, b, c, d = (F.col(x).cast("double") for x in ("a", "b", "c", "d"))
    if zero_cell_correction > 0:
        k = F.when(F.least(a, b, c, d) == 0, F.lit(float(zero_cell_correction))).otherwise(F.lit(0.0))
        a, b, c, d = a + k, b + k, c + k, d + k
    prr = _div(_div(a, a + b), _div(c, c + d))
    prr = F.when((c > 0) & (c + d > 0) & (a + b > 0) & (a > 0), prr)
    prr_se = F.sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))
    prr_lo = F.when(prr > 0, F.exp(F.log(prr) - Z95 * prr_se))
    ror = F.when((b > 0) & (c > 0) & (d > 0) & (a > 0), a * d / (b * c))
    ror_se = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    ror_lo = F.when(ror > 0, F.exp(F.log(ror) - Z95 * ror_se))
    rrr = _div(F.col("a").cast("double"), F.col("expected"))
    return cells.withColumns({"prr": prr, "prr_lower95": prr_lo, "rrr": rrr, "ror": ror,
                              "ror_lower95": ror_lo})


def ebgm_single(cells: DataFrame, alpha: float = 0.5) -> DataFrame:
    """EBGM and EB05 under one Gamma(alpha, alpha) prior on the relative rate.

    The posterior of a pair is Gamma(alpha + a, alpha + expected);
    ``ebgm = exp(psi(alpha + a) - ln(alpha + expected))`` is a native
    expression and ``eb05``, its 5th percentile, an Arrow-batched quantile
    search on executors.
    """
    shape = F.col("a").cast("double") + F.lit(alpha)
    rate = F.col("expected") + F.lit(alpha)
    ebgm = F.exp(digamma(shape) - F.log(rate))
    eb05 = _mixture_quantile_udf(0.05, 1)(F.lit(1.0), shape, rate)
    return cells.withColumns({"ebgm": ebgm, "eb05": eb05})


def _mixture_quantile_udf(prob: float, k: int):
    """Pandas UDF: quantile of a k-component gamma mixture (weight, shape, rate)*k."""

    @F.pandas_udf(T.DoubleType())
    def quantile(*cols: pd.Series) -> pd.Series:
        import numpy as np
        weights = [cols[3 * i].to_numpy(dtype=float) for i in range(k)]
        shapes = [cols[3 * i + 1].to_numpy(dtype=float) for i in range(k)]
        rates = [cols[3 * i + 2].to_numpy(dtype=float) for i in range(k)]
        if len(shapes[0]) == 0:
            return pd.Series([], dtype=float)
        bad = np.zeros(len(shapes[0]), dtype=bool)
        for s, r in zip(shapes, rates):
            bad |= ~np.isfinite(s) | ~np.isfinite(r) | (s <= 0) | (r <= 0)
        safe_s = [np.where(bad, 1.0, s) for s in shapes]
        safe_r = [np.where(bad, 1.0, r) for r in rates]
        safe_w = [np.where(bad, 1.0 / k, w) for w in weights]
        q = np_mixture_quantile(prob, safe_w, safe_s, safe_r)
        return pd.Series(np.where(bad, np.nan, q))

    return quantile


def mixture_quantile(prob: float, components: list[tuple[Column, Column, Column]]) -> Column:
    """Column: ``prob`` quantile of a gamma mixture given (weight, shape, rate) columns."""
    cols = [c for comp in components for c in comp]
    return _mixture_quantile_udf(prob, len(components))(*cols)


def flag_signals(stats: DataFrame, min_reports: int = 3, prr_threshold: float = 2.0,
                 ror_lower_threshold: float = 1.0, eb05_threshold: float = 2.0) -> DataFrame:
    """Pairs with at least ``min_reports`` reports and their three flags.

    The PRR test is ``a (c + d) > 2 c (a + b)``, so a reaction seen only
    with this drug (c = 0, PRR undefined) is still flagged.  A null
    statistic gives false.  Apply after margins and priors are computed
    over all pairs.
    """
    flags = flag_columns(prr_threshold, ror_lower_threshold, eb05_threshold)
    return (stats.where(F.col("a") >= min_reports)
                 .withColumns({"n_reports": F.col("a").cast("bigint")} | flags))


def flag_columns(prr_threshold: float = 2.0, ror_lower_threshold: float = 1.0,
                 eb05_threshold: float = 2.0) -> dict[str, Column]:
    """The three flags of a row with the cells ``a`` to ``d``, ``ror_lower95`` and ``eb05``."""
    a, b, c, d = (F.col(x).cast("double") for x in ("a", "b", "c", "d"))
    return {"prr_flag": F.coalesce(a * (c + d) > F.lit(prr_threshold) * c * (a + b), F.lit(False)),
            "ror_flag": F.coalesce(F.col("ror_lower95") > ror_lower_threshold, F.lit(False)),
            "eb05_flag": F.coalesce(F.col("eb05") > eb05_threshold, F.lit(False))}
