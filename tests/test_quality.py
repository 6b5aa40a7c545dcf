"""Quality checks: grading levels, duplicate shares and the verdict."""

from adverselens.operators import quality as Q


def test_quarter_levels(spark):
    demo = spark.createDataFrame([(q,) for q, n in [("A", 125), ("B", 126), ("C", 150), ("D", 151)]
                                  for _ in range(n)], "quarter string")
    expected = spark.createDataFrame([(q, 80.0, 120.0) for q in "ABCD"],
                                     "quarter string, expected_min double, expected_max double")
    got = {r["subject"]: r["level"] for r in Q.check_quarter_counts(demo, expected).collect()}
    assert got == {"A": "OK", "B": "WARN", "C": "WARN", "D": "FAIL"}
    extra = spark.createDataFrame([("Z",)], "quarter string")
    assert Q.check_quarter_counts(extra, expected).collect()[0]["level"] == "WARN"


def test_key_unique_levels(spark):
    for dups, level in [(0, "OK"), (5, "WARN"), (6, "FAIL")]:
        keys = list(range(100 - dups)) + list(range(dups))
        df = spark.createDataFrame([(k,) for k in keys], "caseid bigint")
        r = Q.check_key_unique(df).collect()[0]
        assert (r["actual"], r["level"]) == (dups, level)


def test_verdict_counts_errors_as_fail(spark):
    f = spark.createDataFrame([("table_ratio", "demo", "ERROR", 0.0, None, None, "empty")], Q.FINDING_SCHEMA)
    r = Q.validation_summary(f).collect()[0]
    assert (r["status"], r["n_error"], r["exit_code"]) == ("FAIL", 1, 2)
    ok = spark.createDataFrame([("x", "y", "OK", 0.0, None, None, "")], Q.FINDING_SCHEMA)
    assert Q.validation_summary(ok).collect()[0]["exit_code"] == 0
    assert Q.validation_summary(ok, incomplete=True).collect()[0]["status"] == "INCOMPLETE"


def test_table_ratio_empty_demo(spark):
    counts = {t: spark.createDataFrame([(n,)], "n bigint") for t, n in
              [("demo", 0), ("drug", 3), ("reac", 2), ("outc", 1)]}
    rows = Q.check_table_ratios(spark, counts).collect()
    assert [(r["subject"], r["level"]) for r in rows] == [("demo", "ERROR")]
