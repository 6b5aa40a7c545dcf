"""Vocabulary tables and the name-resolution tiers on a small built vocabulary."""

import random

import pytest
from pyspark.sql import functions as F

from adverselens.functions.similarity import lcs_length
from adverselens.operators import matching, vocabulary

VOCAB_SCHEMA = "rxcui string, lat string, sab string, tty string, str string, suppress string, rxaui string"
# A small vocabulary: aspirin and acetaminophen with synonyms and brands.
VOCAB = [("1191", "ENG", "RXNORM", "IN", "aspirin", "N", "1"),
         ("1191", "ENG", "RXNORM", "SY", "ASA", "N", "2"),
         ("41493", "ENG", "RXNORM", "IN", "acetaminophen", "N", "3"),
         ("1191", "ENG", "MMSL", "BN", "Bayer Aspirin", "N", "4"),
         ("36567", "ENG", "RXNORM", "BN", "Tylenol", "N", "5"),
         ("36567", "ENG", "MMSL", "SY", "Paracetamol", "N", "6"),
         ("99999", "ENG", "RXNORM", "BN", "aspirin", "N", "7"),
         ("77777", "SPA", "RXNORM", "IN", "aspirina", "N", "8"),
         ("88888", "ENG", "VANDF", "IN", "vandfname", "N", "9"),
         ("66666", "ENG", "RXNORM", "IN", "suppressed", "Y", "10")]


@pytest.fixture(scope="module")
def tables(spark):
    kept = vocabulary.filter_vocabulary(spark.createDataFrame(VOCAB, VOCAB_SCHEMA))
    return vocabulary.name_index(kept), vocabulary.ingredient_map(kept)


def _resolve(spark, tables, names):
    index, ingredients = tables
    df = spark.createDataFrame([(n,) for n in names], "drugname_lower string")
    out = matching.resolve_names(df, index, ingredients).collect()
    return {r["drugname_lower"]: (r["ingredient_rxcui"], r["match_tier"]) for r in out}


def test_filter_and_index(spark, tables):
    index, ingredients = tables
    idx = {r["str_lower"]: (r["rxcui"], r["tty"]) for r in index.collect()}
    assert idx["aspirin"] == ("1191", "IN")
    assert "aspirina" not in idx and "vandfname" not in idx and "suppressed" not in idx
    ing = {r["rxcui"]: r["ingredient_rxcui"] for r in ingredients.collect()}
    assert ing == {"1191": "1191", "41493": "41493", "36567": "36567", "99999": "1191"}


def test_tiers(spark, tables):
    got = _resolve(spark, tables, ["aspirin", "asa", "aspirin 81 mg", "aspirin oral", "aspirin acme",
                                   "asa acme", "", "unknowncode", "asprin", "aspiron", "spirin"])
    assert got["aspirin"] == ("1191", "exact")
    assert got["asa"] == ("1191", "exact")
    assert got["aspirin 81 mg"] == ("1191", "stripped")
    assert got["aspirin oral"] == ("1191", "stripped")
    assert got["aspirin acme"] == ("1191", "first_word")
    assert got["asa acme"] == (None, "unmapped")
    assert got[""] == (None, "empty")
    assert got["unknowncode"] == (None, "unmapped")
    assert got["asprin"] == ("1191", "fuzzy")
    assert got["aspiron"] == (None, "unmapped")
    assert got["spirin"] == (None, "unmapped")


def test_fuzzy_score(spark, tables):
    index, _ = tables
    q = spark.createDataFrame([("asprin", "asprin")], "drugname_lower string, query string")
    row = matching.match_fuzzy(q, index).collect()[0]
    assert row["matched_name"] == "aspirin" and round(row["score"], 1) == 92.3


def test_match_rate_report(spark):
    lookup = spark.createDataFrame([("a", "exact"), ("b", "unmapped"), ("c", "unmapped"), ("", "empty")],
                                   "drugname_lower string, match_tier string")
    r = matching.match_rate_report(lookup).collect()[0]
    assert (r["total_unique_names"], r["matched"], r["unmapped"], r["match_rate_pct"]) == (4, 1, 3, 25.0)
    assert r["by_tier"] == {"exact": 1, "unmapped": 2, "empty": 1}
    assert r["sample_unmapped"] == ["b", "c"]


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_lcs_matches_a_plain_dynamic_program(spark):
    rng = random.Random(3)
    pairs = [("".join(rng.choice("abc d") for _ in range(rng.randint(0, 9))),
              "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 9)))) for _ in range(200)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(lcs_length(F.col("a"), F.col("b"))).collect()]
    assert got == [_lcs(a, b) for a, b in pairs]


def test_fuzzy_prefilters_lose_no_match(spark):
    """Blocked, pre-filtered matching equals a brute-force scan of the same prefix block."""
    rng = random.Random(11)
    words = ["aspirin", "aspirina", "asprin", "aspiron", "aspen", "asparagus", "aspirin c",
             "c aspirin", "asp", "as"]
    vocab = sorted(set(words))
    index = spark.createDataFrame([(w, str(i)) for i, w in enumerate(vocab)], "str_lower string, rxcui string")
    queries = sorted({"".join(rng.sample("aspirinx ", rng.randint(2, 8))).strip() or "a" for _ in range(80)}
                     | {"asprin", "aspirn", "as", "aspirin  c"})
    qdf = spark.createDataFrame([(q, q) for q in queries], "drugname_lower string, query string")
    got = {r["drugname_lower"]: r["matched_name"] for r in matching.match_fuzzy(qdf, index).collect()}

    def tsort(s):
        return " ".join(sorted(s.split()))

    want = {}
    for q in queries:
        best = None
        for c in vocab:
            if c[:3] != q[:3]:
                continue
            a, b = tsort(q), tsort(c)
            if not a or not b:
                continue
            lcs = _lcs(a, b)
            if 200 * lcs >= 88 * (len(a) + len(b)):
                key = (-200 * lcs / (len(a) + len(b)), c)
                best = key if best is None or key < best else best
        if best:
            want[q] = best[1]
    assert got == want
