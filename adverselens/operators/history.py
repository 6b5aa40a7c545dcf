"""Signals over time, from the changes that each quarter brings instead of a rebuild per quarter.

A report version counts from the quarter in which it is the newest of its
case until a newer one lands.  Its drugs and reactions may land later than
the version itself.  So every report, drug and reaction has a period of
quarters, and a count in a quarter is the number of periods that cover it.
Each period adds one in its first quarter and takes one back after its last;
these changes are summed once for all quarters.

Quarters are numbered from 0 in the order they are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .signals import flag_columns, mixture_quantile, prr_ror


def quarter_number(quarters: list[str]) -> Column:
    """Number of the first replayed quarter that sees a row of column ``quarter``."""
    replayed = F.array(*[F.lit(q) for q in sorted(quarters)])
    return F.size(F.filter(replayed, lambda q: q < F.col("quarter")))


def current_periods(versions: DataFrame, n_quarters: int) -> DataFrame:
    """``primaryid, first, until``: when each report version is the newest of its case.

    ``versions`` has ``caseid, primaryid, number`` (the quarter's) per landed
    row.  Periods of one id do not overlap, also when it stands under
    several cases.  ``until`` is the first quarter without it.
    """
    landed = versions.groupBy("caseid", "primaryid").agg(F.min("number").alias("first"))
    newer = Window.partitionBy("caseid").orderBy(F.desc("primaryid")).rowsBetween(Window.unboundedPreceding, -1)
    periods = landed.select("primaryid", "first", F.coalesce(F.min("first").over(newer), F.lit(n_quarters)).alias("until"))
    before = Window.partitionBy("primaryid").orderBy("first", "until").rowsBetween(Window.unboundedPreceding, -1)
    return (periods.where("first < until")
            .select("primaryid", F.greatest("first", F.max("until").over(before)).alias("first"), "until")
            .where("first < until"))


def counts_by_quarter(periods: DataFrame, keys: list[str], n_quarters: int, name: str) -> DataFrame:
    """Per group of ``keys`` an array with the number of periods that cover each quarter.

    Only changes are summed, and they combine before the shuffle.
    """
    ends = F.explode(F.array(F.struct(F.col("first").alias("number"), F.lit(1).alias("change")),
                             F.struct(F.col("until").alias("number"), F.lit(-1).alias("change"))))
    changes = (periods.where("first < until").select(*keys, ends.alias("end")).where(F.col("end.number") < n_quarters)
               .groupBy(*keys, "end.number").agg(F.sum("end.change").alias("change")))
    # At most one change per quarter in a group.
    each = F.collect_list(F.struct("number", "change"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(n_quarters - 1)), lambda q: F.aggregate(
        F.filter("changes", lambda c: c["number"] <= q), F.lit(0).cast("bigint"), lambda total, c: total + c["change"]))
    return changes.groupBy(*keys).agg(each.alias("changes")).select(*keys, counts.alias(name))


def cells_by_quarter(periods: DataFrame, drugs: DataFrame, events: DataFrame, n_quarters: int,
                     min_reports: int) -> DataFrame:
    """The contingency cells in each quarter of all pairs that ever reach ``min_reports``.

    ``drugs`` has ``primaryid, drug_name, number`` and ``events`` has
    ``primaryid, event_name, number``, with the quarter in which each is
    first seen.  As in a full rebuild, margins and N count reports with at
    least one drug and one event.
    """
    with_drug = drugs.groupBy("primaryid").agg(F.min("number").alias("drug_number"))
    with_event = events.groupBy("primaryid").agg(F.min("number").alias("event_number"))
    reports = stage(periods.join(with_drug, "primaryid").join(with_event, "primaryid")
                    .select("primaryid", F.greatest("first", "drug_number", "event_number").alias("first"), "until")
                    .where("first < until"), "report_periods")

    def since(rows: DataFrame, *numbers: str) -> DataFrame:
        return rows.withColumn("first", F.greatest("first", *numbers))

    pairs = (reports.join(drugs.withColumnRenamed("number", "drug_number"), "primaryid")
             .join(events.withColumnRenamed("number", "event_number"), "primaryid"))
    a = counts_by_quarter(since(pairs, "drug_number", "event_number"), ["drug_name", "event_name"], n_quarters, "a")
    n_drug = counts_by_quarter(since(reports.join(drugs, "primaryid"), "number"), ["drug_name"], n_quarters, "n_drug")
    n_event = counts_by_quarter(since(reports.join(events, "primaryid"), "number"), ["event_name"], n_quarters, "n_event")
    # One row: N in each quarter.
    total = counts_by_quarter(reports.withColumn("all", F.lit(1)), ["all"], n_quarters, "n_total")
    cells = (a.where(F.array_max("a") >= min_reports).join(n_drug, "drug_name").join(n_event, "event_name")
             .withColumn("all", F.lit(1)).join(F.broadcast(total), "all"))
    each = cells.select("drug_name", "event_name", F.posexplode(F.arrays_zip("a", "n_drug", "n_event", "n_total")).alias("number", "n"))
    a, n_drug, n_event, n_total = (F.col(f"n.{c}") for c in ("a", "n_drug", "n_event", "n_total"))
    return each.select("drug_name", "event_name", "number", a.alias("a"), (n_drug - a).alias("b"), (n_event - a).alias("c"),
                       (n_total - n_drug - n_event + a).alias("d"),
                       F.when(n_total > 0, n_drug.cast("double") * n_event / n_total).otherwise(0.0).alias("expected"))


def standing_changes(cells: DataFrame, min_reports: int = 3, alpha: float = 0.5) -> DataFrame:
    """Quarters in which a pair becomes a signal or ceases to be one.

    A signal has all three flags and at least ``min_reports`` reports; before
    quarter 0 nothing is a signal.  The quantile search for EB05 runs only
    where the other flags stand or stood in the quarter before.
    """
    by_pair = Window.partitionBy("drug_name", "event_name").orderBy("number")
    other = (F.col("a") >= min_reports) & F.col("prr_flag") & F.col("ror_flag")
    flags = flag_columns()
    stats = prr_ror(cells).withColumns({k: flags[k] for k in ("prr_flag", "ror_flag")}).withColumn("other", other)
    near = stats.withColumn("before", F.coalesce(F.lag("other").over(by_pair), F.lit(False))).where("other OR before")
    eb05 = mixture_quantile(0.05, [(F.lit(1.0), F.col("a").cast("double") + alpha, F.col("expected") + alpha)])
    scored = near.withColumn("eb05", eb05).withColumn("signal", F.col("other") & flags["eb05_flag"])
    # A quarter left out above was no signal.
    was = (F.lag("number").over(by_pair) == F.col("number") - 1) & F.lag("signal").over(by_pair)
    return (scored.withColumn("was", F.coalesce(was, F.lit(False))).where(F.col("signal") != F.col("was"))
            .select("number", "drug_name", "event_name", F.when(F.col("signal"), "raised").otherwise("dropped").alias("change"),
                    F.col("a").alias("n_reports"), F.when(F.col("a") > 0, F.col("eb05")).alias("eb05")))
