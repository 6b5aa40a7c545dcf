"""Data-quality checks on the cleaned tables.

Every check returns finding rows with the columns
``check, subject, level, actual, expected_min, expected_max, message``, so
that findings of all checks can be unioned and summarised into one verdict.
Only aggregated counts ever reach these checks; report rows stay on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINDING_SCHEMA = ("check string, subject string, level string, actual double, "
                  "expected_min double, expected_max double, message string")
FINDING_COLUMNS = ["check", "subject", "level", "actual", "expected_min", "expected_max", "message"]

# Published ranges of patient rows per quarter: quarter, minimum, maximum.
EXPECTED_QUARTER_ROWS = [
    ("2020Q1", 230_000, 340_000), ("2020Q2", 200_000, 310_000), ("2020Q3", 220_000, 330_000),
    ("2020Q4", 240_000, 360_000), ("2021Q1", 240_000, 360_000), ("2021Q2", 230_000, 350_000),
    ("2021Q3", 250_000, 380_000), ("2021Q4", 220_000, 340_000), ("2022Q1", 230_000, 350_000),
    ("2022Q2", 220_000, 340_000), ("2022Q3", 220_000, 340_000), ("2022Q4", 240_000, 360_000),
    ("2023Q1", 230_000, 360_000), ("2023Q2", 230_000, 360_000), ("2023Q3", 210_000, 330_000),
    ("2023Q4", 240_000, 370_000), ("2024Q1", 220_000, 350_000), ("2024Q2", 220_000, 350_000),
    ("2024Q3", 215_000, 345_000), ("2024Q4", 225_000, 360_000), ("2025Q1", 220_000, 360_000),
    ("2025Q2", 205_000, 340_000), ("2025Q3", 240_000, 380_000), ("2025Q4", 220_000, 360_000),
]

# Relative distance from the middle of the expected range for WARN and FAIL.
WARN_TOLERANCE = 0.25
FAIL_TOLERANCE = 0.50

# Rows per report of the child tables: (min, max); None means no bound.
RATIO_BOUNDS = {"drug": (2.0, 6.0), "reac": (1.5, 5.0), "outc": None}

DUPLICATE_WARN_SHARE = 0.05

LEVEL_ORDER = ["OK", "WARN", "FAIL", "ERROR"]
EXIT_CODES = {"PASS": 0, "WARN": 1}


def expected_ranges(spark: SparkSession, rows=EXPECTED_QUARTER_ROWS) -> DataFrame:
    rows = [(q, float(lo), float(hi)) for q, lo, hi in rows]
    return spark.createDataFrame(rows, "quarter string, expected_min double, expected_max double")


def _finding(check: str, subject: Column, level: Column, actual: Column, lo: Column,
             hi: Column, message: Column) -> list[Column]:
    return [F.lit(check).alias("check"), subject.cast("string").alias("subject"),
            level.alias("level"), actual.cast("double").alias("actual"),
            lo.cast("double").alias("expected_min"), hi.cast("double").alias("expected_max"),
            message.alias("message")]


def check_tables_present(spark: SparkSession, present: list[str],
                         expected: tuple[str, ...] = ("demo", "drug", "reac", "outc")) -> DataFrame:
    """One finding per expected table: OK if written, ERROR if missing."""
    rows = [(t, t in present) for t in expected]
    df = spark.createDataFrame(rows, "subject string, ok boolean")
    return df.select(*_finding(
        "tables_present", F.col("subject"),
        F.when(F.col("ok"), F.lit("OK")).otherwise(F.lit("ERROR")),
        F.when(F.col("ok"), F.lit(1)).otherwise(F.lit(0)), F.lit(1), F.lit(1),
        F.when(F.col("ok"), F.lit("present")).otherwise(F.lit("missing"))))


def check_quarter_counts(demo: DataFrame, expected: DataFrame,
                         quarter: str | None = None) -> DataFrame:
    """Grade each quarter's report count by its distance from the range's middle.

    ``dev = |actual - mid| / mid``: above 0.50 FAIL, above 0.25 WARN, else
    OK, even outside the range.  A quarter without a range is WARN.
    """
    counts = demo.groupBy("quarter").agg(F.count(F.lit(1)).alias("actual"))
    if quarter is not None:
        counts = counts.where(F.col("quarter").contains(quarter.upper()))
    joined = counts.join(F.broadcast(expected), "quarter", "left")
    mid = (F.col("expected_min") + F.col("expected_max")) / 2.0
    dev = F.abs(F.col("actual") - mid) / mid
    level = (F.when(F.col("expected_min").isNull(), F.lit("WARN"))
              .when(dev > FAIL_TOLERANCE, F.lit("FAIL"))
              .when(dev > WARN_TOLERANCE, F.lit("WARN"))
              .otherwise(F.lit("OK")))
    msg = F.when(F.col("expected_min").isNull(), F.lit("no expected range"))
    msg = msg.otherwise(F.format_string("%d reports; expected %d to %d", F.col("actual"),
                                        F.col("expected_min").cast("bigint"),
                                        F.col("expected_max").cast("bigint")))
    return joined.select(*_finding("quarter_count", F.col("quarter"), level, F.col("actual"),
                                   F.col("expected_min"), F.col("expected_max"), msg)
                         ).orderBy("subject")


def check_missing_quarters(demo: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected quarters with no current report at all."""
    seen = demo.select("quarter").distinct()
    missing = expected.join(seen, "quarter", "left_anti")
    return missing.select(*_finding("missing_quarter", F.col("quarter"), F.lit("FAIL"), F.lit(0),
                                    F.col("expected_min"), F.col("expected_max"),
                                    F.lit("no reports in an expected quarter")))


def check_table_ratios(spark: SparkSession, counts: dict[str, DataFrame],
                       bounds: dict = RATIO_BOUNDS) -> DataFrame:
    """Rows per report of each child table against its bounds.

    ``counts`` maps ``demo`` and each child table to a one-row count
    DataFrame (column ``n``).  An empty patient table gives one ERROR
    finding instead.  The one-row counts are combined by a union and one
    global aggregate.
    """
    parts = [counts["demo"].select(F.lit("demo").alias("t"), F.col("n"))]
    for t in bounds:
        parts.append(counts[t].select(F.lit(t).alias("t"), F.col("n")))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    wide = allc.agg(*[F.max(F.when(F.col("t") == t, F.col("n"))).alias(t) for t in ["demo", *bounds]])
    rows = []
    for t, b in bounds.items():
        lo = F.lit(b[0] if b else None).cast("double")
        hi = F.lit(b[1] if b else None).cast("double")
        ratio = F.col(t) / F.col("demo")
        level = F.lit("OK") if not b else F.when((ratio < lo) | (ratio > hi), F.lit("WARN")).otherwise(F.lit("OK"))
        msg = (F.lit(f"{t} rows per report: no bound") if not b else
               F.when(level == "WARN", F.lit(f"{t} rows per report outside bounds"))
                .otherwise(F.lit(f"{t} rows per report within bounds")))
        rows.append(wide.where(F.col("demo") > 0).select(*_finding(
            "table_ratio", F.lit(t), level, ratio, lo, hi, msg)))
    rows.append(wide.where(F.col("demo") == 0).select(*_finding(
        "table_ratio", F.lit("demo"), F.lit("ERROR"), F.lit(0), F.lit(None), F.lit(None),
        F.lit("the patient table is empty"))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_key_unique(df: DataFrame, key: str = "caseid") -> DataFrame:
    """Duplicates = rows - distinct non-null keys; OK if none, WARN up to 5%, else FAIL."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("keys"))
    dup = F.col("rows") - F.col("keys")
    share = F.when(F.col("rows") > 0, dup / F.col("rows")).otherwise(F.lit(0.0))
    level = (F.when(dup == 0, F.lit("OK")).when(share <= DUPLICATE_WARN_SHARE, F.lit("WARN"))
              .otherwise(F.lit("FAIL")))
    return agg.select(*_finding("key_unique", F.lit(key), level, dup, F.lit(0), F.lit(0),
                                F.format_string("%d duplicate keys in %d rows", dup, F.col("rows"))))


def validation_summary(findings: DataFrame, incomplete: bool = False) -> DataFrame:
    """One verdict row: status, counts per level and the exit code.

    A missing table makes the status INCOMPLETE.  Otherwise FAIL or ERROR
    findings make it FAIL, WARN findings WARN, and the rest PASS.
    Exit codes: PASS 0, WARN 1, anything else 2.
    """
    agg = findings.agg(
        F.count_if(F.col("level") == "OK").alias("n_pass"),
        F.count_if(F.col("level") == "WARN").alias("n_warn"),
        F.count_if(F.col("level") == "FAIL").alias("n_fail"),
        F.count_if(F.col("level") == "ERROR").alias("n_error"))
    status = (F.lit("INCOMPLETE") if incomplete else
              F.when((F.col("n_fail") > 0) | (F.col("n_error") > 0), F.lit("FAIL"))
               .when(F.col("n_warn") > 0, F.lit("WARN")).otherwise(F.lit("PASS")))
    out = agg.withColumn("status", status)
    code = (F.when(F.col("status") == "PASS", F.lit(0)).when(F.col("status") == "WARN", F.lit(1))
             .otherwise(F.lit(2)))
    return out.select("status", *[F.col(c).cast("bigint").alias(c)
                                  for c in ["n_pass", "n_warn", "n_fail", "n_error"]],
                      code.cast("int").alias("exit_code"))


def check_constraints(reports: DataFrame, report_drugs: DataFrame,
                      report_events: DataFrame) -> DataFrame:
    """Primary-key, not-null, unique and foreign-key violations of the export tables.

    Each rule is one aggregate or one anti join; the per-rule counts are
    unioned into ``table_name, column_name, rule, violations``.
    """
    def row(table: str, column: str, rule: str, n: Column, df: DataFrame) -> DataFrame:
        return df.agg(n.cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"), F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))

    ids = reports.select("report_id").where(F.col("report_id").isNotNull())
    parts = [
        row("reports", "report_id", "not_null", F.count_if(F.col("report_id").isNull()), reports),
        row("reports", "report_id", "unique",
            F.count(F.lit(1)) - F.count_distinct("report_id"), reports),
        row("report_drugs", "report_id", "not_null", F.count_if(F.col("report_id").isNull()), report_drugs),
        row("report_drugs", "report_id", "foreign_key", F.count(F.lit(1)),
            report_drugs.where(F.col("report_id").isNotNull()).join(ids, "report_id", "left_anti")),
        row("report_drugs", "drug_name", "not_null", F.count_if(F.col("drug_name").isNull()), report_drugs),
        row("report_events", "report_id", "not_null", F.count_if(F.col("report_id").isNull()), report_events),
        row("report_events", "report_id", "foreign_key", F.count(F.lit(1)),
            report_events.where(F.col("report_id").isNotNull()).join(ids, "report_id", "left_anti")),
        row("report_events", "meddra_pt", "not_null", F.count_if(F.col("meddra_pt").isNull()), report_events),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
