"""Case de-duplication, lenient parsing and unit conversion on built rows."""

from pyspark.sql import functions as F

from adverselens.functions.numeric import age_to_years, parse_id, parse_number, weight_to_kg
from adverselens.operators.cases import keep_current_versions, latest_case_version

DEMO_SCHEMA = ("archive string, member string, line_no bigint, primaryid string, caseid string, "
               "fda_dt string, rept_cod string, gndr_cod string, age string, age_cod string, "
               "wt string, wt_cod string, occp_cod string, reporter_country string")


def _demo(spark, rows):
    full = [r + (None,) * (14 - len(r)) for r in rows]
    return spark.createDataFrame(full, DEMO_SCHEMA)


def test_newest_version_wins_across_quarters_and_fills_gaps(spark):
    rows = [("faers_ascii_2020Q1.zip", "DEMO20Q1.TXT", 2, "99", "1", "20200101", "EXP", "F", "40", "YR",
             "70", "KG"),
            ("faers_ascii_2020Q2.zip", "DEMO20Q2.TXT", 2, "100", "1", "20200401", "EXP", "F", "41", "YR",
             None, None),
            ("faers_ascii_2020Q2.zip", "DEMO20Q2.TXT", 2, "100", "1", "20200401", "EXP", "F", "41", "YR",
             None, None)]
    df = _demo(spark, rows)
    filled = latest_case_version(df).collect()
    assert len(filled) == 1 and filled[0]["primaryid"] == 100 and filled[0]["weight_kg"] == 70.0
    whole = latest_case_version(df, fill=False).collect()
    assert whole[0]["weight_kg"] is None
    per_quarter = latest_case_version(df, scope="quarter").collect()
    assert sorted(r["primaryid"] for r in per_quarter) == [99, 100]


def test_ties_go_to_later_quarter_then_line(spark):
    rows = [("faers_ascii_2021Q1.zip", "DEMO21Q1.TXT", 5, "200", "2", None, None, "M"),
            ("faers_ascii_2021Q2.zip", "DEMO21Q2.TXT", 3, "200", "2", None, None, None, "30", "YR"),
            ("faers_ascii_2012Q3.zip", "DEMO12Q3.TXT", 9, "300", "2", None, None, "F")]
    got = latest_case_version(_demo(spark, rows)).collect()[0]
    assert got["quarter"] == "2021Q2" and got["gndr_cod"] == "M" and got["age_years"] == 30.0


def test_invalid_ids_are_dropped(spark):
    rows = [("faers_ascii_2022Q1.zip", "m", 2, "1234567801.0", "12345678"),
            ("faers_ascii_2022Q1.zip", "m", 3, "1234567802A", "12345678"),
            ("faers_ascii_2022Q1.zip", "m", 4, None, "7"),
            ("faers_ascii_2022Q1.zip", "m", 5, " 55 ", "8")]
    got = sorted((r["caseid"], r["primaryid"]) for r in latest_case_version(_demo(spark, rows)).collect())
    assert got == [(8, 55), (12345678, 1234567801)]


def test_parsing_and_units(spark):
    df = spark.createDataFrame(
        [("7", "0", "YR", "132", "LBS"), ("7.0", "120", "yr", "1", "KG"), ("7.5", "121", "YR", "500", "KG"),
         ("5d", "-1", "YR", "0.5", "KG"), ("NaN", "7", "DEC", "501", "KG"), ("1e2", "5", None, "70", "GMS"),
         ("70,5", "10", "Yr ", "70", None)],
        "i string, age string, age_cod string, wt string, wt_cod string")
    out = df.select(parse_id(F.col("i")).alias("id"), parse_number(F.col("i")).alias("num"),
                    age_to_years(parse_number(F.col("age")), F.col("age_cod")).alias("years"),
                    weight_to_kg(parse_number(F.col("wt")), F.col("wt_cod")).alias("kg")).collect()
    assert [r["id"] for r in out] == [7, 7, None, None, None, None, None]
    assert [r["num"] for r in out] == [7.0, 7.0, 7.5, None, None, 100.0, None]
    assert [r["years"] for r in out] == [0.0, 120.0, None, None, 70.0, None, None]
    assert out[0]["kg"] == 132 * 0.453592
    assert [r["kg"] for r in out[1:]] == [1.0, 500.0, None, None, None, None]


def test_children_keep_current_versions_only(spark):
    demo = spark.createDataFrame([(100,)], "primaryid bigint")
    child = spark.createDataFrame(
        [(100, "a", "m", 1), (100, "a", "m", 1), (99, "a", "m", 2), (555, "a", "m", 3)],
        "primaryid bigint, archive string, member string, line_no bigint")
    assert keep_current_versions(child, demo).count() == 1


def test_child_rows_are_dealt_before_repeats_are_dropped(spark):
    child = spark.createDataFrame([(1, "a", "m", 2, "x"), (1, "a", "m", 2, "x"), (1, "a", "m", 3, "x"), (9, "a", "m", 4, "y")],
                                  "primaryid long, archive string, member string, line_no long, pt string")
    # So few reports that the join does not shuffle.
    kept = keep_current_versions(child, spark.range(1, 2).toDF("primaryid"))
    # Below the shuffle are the scans, which must not gather their rows.
    scans = kept._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(primaryid", 1)[1]
    assert "Aggregate" not in scans
    assert sorted(r["line_no"] for r in kept.collect()) == [2, 3]


def test_no_task_holds_all_current_reports(spark):
    child = spark.createDataFrame([(1, "a", "m", 2, "x"), (9, "a", "m", 4, "y")],
                                  "primaryid long, archive string, member string, line_no long, pt string")
    kept = keep_current_versions(child, spark.range(1, 2).toDF("primaryid"))
    assert [r["line_no"] for r in kept.collect()] == [2]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
