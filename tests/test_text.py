"""Name clean-up functions: stripping, core names, first words, canonical ids."""

import pytest
from pyspark.sql import functions as F

from adverselens.functions.text import canonical_id, clean_name, core_name, first_word, token_sort


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


CORE_CASES = [
    ("aspirin 81 mg", "aspirin"), ("fentanyl 100 mcg", "fentanyl"),
    ("metformin oral tablet", "metformin"), ("atorvastatin 10 mg oral", "atorvastatin"),
    ("metformin hydrochloride", "metformin"), ("amoxicillin 500 mg/ml", "amoxicillin"),
    ("", ""), ("aspirin", "aspirin"), ("metformin er", "metformin"),
    ("omega 3 liquid", "omega"), ("potassium chloride 10 meq", "potassium"),
    ("x 500/125 mg", "x 500/125 mg"), ("x gelatin", "x"),
    ("nifedipine extended-release", "nifedipine"), ("drug (brand) -", "drug (brand)"),
    ("ivermectin", "ivermectin"), ("drug iv", "drug"), ("drug ivory", "drug ivory"),
]


def test_core_name_cases(spark):
    got = _apply(spark, core_name, [c for c, _ in CORE_CASES])
    assert got == [w for _, w in CORE_CASES]


def test_clean_name_strips_tabs_and_no_break_spaces(spark):
    # Made-up names with tabs, a no-break space and an information separator.
    got = _apply(spark, clean_name, ["\tASPIRIN ", " Tylenol  Extra ", "\x1cx\x1f", None, ""])
    assert got == ["aspirin", "tylenol  extra", "x", None, ""]


def test_first_word_and_token_sort(spark):
    assert _apply(spark, first_word, ["abmycin/ollitrazepam 5 mg", "asa", ""]) == \
        ["abmycin/ollitrazepam", "asa", ""]
    assert _apply(spark, token_sort, ["b  a c", "single", ""]) == ["a b c", "single", ""]


@pytest.mark.parametrize("raw,want", [("580452.0", "580452"), ("1191", "1191"), ("1.2.3", "1.2.3"),
                                      ("12.7", "12"), ("abc", "abc")])
def test_canonical_id(spark, raw, want):
    assert _apply(spark, canonical_id, [raw]) == [want]
