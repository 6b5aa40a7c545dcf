"""Resolve free-text drug names to vocabulary ingredient concepts.

Names are matched once per distinct lower-cased name, never per drug row.
Tiers are tried from cheapest to costliest and the first that applies wins:

``empty``       the name is empty text;
``exact``       the name is a vocabulary name;
``stripped``    the core name (dose, route, form and salt words removed) is
                a vocabulary name, when it is non-empty and differs;
``first_word``  the first white-space token of the name, if longer than three
                characters, is a vocabulary name;
``fuzzy``       the best vocabulary name sharing the query's first three
                characters scores at least 88 on the token-sort ratio;
``unmapped``    nothing applies.

The three lookup tiers are a single join: every name is expanded into at
most three (tier, key) rows, joined to the name index once, and the best
tier per name kept with ``min_by``.  Only the names left over go to the fuzzy
tier, which is blocked by an equi-join on (prefix, candidate length) so that
only pairs that can reach the cutoff are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import (lcs_length, levenshtein_compatible, ratio, score_at_least)
from ..functions.text import core_name, first_word, name_prefix, token_sort

TIERS = ["empty", "exact", "stripped", "first_word", "fuzzy", "unmapped"]
UNMATCHED_TIERS = ["unmapped", "empty"]
FUZZY_THRESHOLD = 88
PREFIX_LEN = 3
FIRST_WORD_MIN_LEN = 4


def distinct_names(drug: DataFrame, column: str = "drugname_lower") -> DataFrame:
    """Each distinct non-null name once, with its rows and distinct reports."""
    return (drug.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("drugname_lower"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("primaryid").alias("n_reports")))


def lookup_keys(names: DataFrame) -> DataFrame:
    """Up to three lookup keys per name: exact, stripped and first word."""
    name = F.col("drugname_lower")
    core = core_name(name)
    word = first_word(name)
    keys = F.array(
        F.struct(F.lit(1).alias("rank"), F.lit("exact").alias("tier"), name.alias("key")),
        F.when((core != "") & (core != name),
               F.struct(F.lit(2).alias("rank"), F.lit("stripped").alias("tier"), core.alias("key"))),
        F.when(F.length(word) >= FIRST_WORD_MIN_LEN,
               F.struct(F.lit(3).alias("rank"), F.lit("first_word").alias("tier"), word.alias("key"))))
    return (names.where(name != "")
                 .select(name, F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k"))
                 .select("drugname_lower", "k.rank", "k.tier", "k.key"))


def match_lookup_tiers(names: DataFrame, resolved_index: DataFrame) -> DataFrame:
    """Best lookup tier per name: ``drugname_lower, tier, concept, ingredient, key``."""
    idx = resolved_index.select(F.col("str_lower").alias("key"), "concept", "ingredient")
    hits = lookup_keys(names).join(idx, "key")
    best = (hits.groupBy("drugname_lower")
                .agg(F.min_by(F.struct("tier", "concept", "ingredient", "key"), F.col("rank")).alias("b")))
    return best.select("drugname_lower", "b.tier", "b.concept", "b.ingredient", "b.key")


def match_exact(names: DataFrame, resolved_index: DataFrame) -> DataFrame:
    """Names equal to a vocabulary name: ``drugname_lower, rxcui`` (ingredient)."""
    idx = resolved_index.select(F.col("str_lower").alias("drugname_lower"), "ingredient")
    return (names.where(F.col("drugname_lower") != "").select("drugname_lower")
                 .join(idx, "drugname_lower")
                 .select("drugname_lower", F.col("ingredient").alias("rxcui")))


def match_first_word(names: DataFrame, resolved_index: DataFrame) -> DataFrame:
    """Names whose first word (over three characters) is a vocabulary name."""
    idx = resolved_index.select(F.col("str_lower").alias("first_word"), "ingredient")
    words = (names.select("drugname_lower", first_word(F.col("drugname_lower")).alias("first_word"))
                  .where(F.length("first_word") >= FIRST_WORD_MIN_LEN))
    return words.join(idx, "first_word").select("drugname_lower", "first_word",
                                                 F.col("ingredient").alias("rxcui"))


def _candidates(index: DataFrame) -> DataFrame:
    s = token_sort(F.col("str_lower"))
    return index.select(
        F.col("str_lower").alias("matched_name"), F.col("rxcui").alias("cand_rxcui"),
        name_prefix(F.col("str_lower"), PREFIX_LEN).alias("prefix"),
        s.alias("cand_sorted"), F.length(s).alias("cand_len"))


def match_fuzzy(queries: DataFrame, index: DataFrame, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Best vocabulary name per query by token-sort ratio, within its prefix block.

    ``queries`` has ``drugname_lower`` and ``query``; ``index`` has
    ``str_lower, rxcui``.  Candidates share the query's first three
    characters (taken before token sorting).  The query is expanded over the
    candidate lengths that can reach the cutoff and equi-joined on
    (prefix, length), then filtered by edit distance before the exact LCS
    score.  Ties go to the smallest candidate text.  Returns
    ``drugname_lower, matched_name, rxcui, score``.
    """
    q_sorted = token_sort(F.col("query"))
    q = (queries.where(F.col("query") != "")
                .select("drugname_lower",
                        name_prefix(F.col("query"), PREFIX_LEN).alias("prefix"),
                        q_sorted.alias("q_sorted"), F.length(q_sorted).alias("q_len")))
    # Lengths L with 200*min(q_len, L) >= threshold*(q_len + L).
    lo = F.ceil(F.col("q_len") * threshold / F.lit(200 - threshold)).cast("int")
    hi = F.floor(F.col("q_len") * (200 - threshold) / F.lit(threshold)).cast("int")
    q = (q.where(F.col("q_len") > 0)
          .withColumn("cand_len", F.explode(F.sequence(lo, F.greatest(lo, hi))))
          .where(F.col("cand_len") <= hi))
    cands = _candidates(index)
    pairs = q.join(cands, ["prefix", "cand_len"])
    pairs = pairs.where(levenshtein_compatible(F.col("q_sorted"), F.col("cand_sorted"),
                                               F.col("q_len"), F.col("cand_len"), threshold))
    # The score is computed once per surviving pair, in the projection
    # under the aggregate; pairs below the cutoff get a null order key,
    # which min_by skips.
    pairs = pairs.withColumn("lcs", lcs_length(F.col("q_sorted"), F.col("cand_sorted")))
    score = ratio(F.col("lcs"), F.col("q_len"), F.col("cand_len"))
    ok = score_at_least(F.col("lcs"), F.col("q_len"), F.col("cand_len"), threshold)
    best = (pairs.groupBy("drugname_lower")
                 .agg(F.min_by(F.struct(F.col("matched_name"), F.col("cand_rxcui"), score.alias("score")),
                               F.when(ok, F.struct((-score).alias("s"), F.col("matched_name")))).alias("b"))
                 .where(F.col("b").isNotNull()))
    return best.select("drugname_lower", F.col("b.matched_name").alias("matched_name"),
                       F.col("b.cand_rxcui").alias("rxcui"), F.col("b.score").alias("score"))


def resolve_names(names: DataFrame, index: DataFrame, ingredients: DataFrame,
                  threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """The name lookup: ``drugname_lower, rxcui, ingredient_rxcui, match_tier``.

    One row per input name.  Both id columns hold the ingredient concept.
    The fuzzy query is the core name, or the name itself when that is empty.
    """
    from .vocabulary import resolve_index
    resolved = resolve_index(index, ingredients)
    base = names.select("drugname_lower").where(F.col("drugname_lower").isNotNull())
    looked = match_lookup_tiers(base, resolved)
    with_tiers = base.join(looked.select("drugname_lower", "tier", "ingredient"),
                           "drugname_lower", "left")
    misses = with_tiers.where(F.col("tier").isNull() & (F.col("drugname_lower") != ""))
    core = core_name(F.col("drugname_lower"))
    queries = misses.select("drugname_lower",
                            F.when(core != "", core).otherwise(F.col("drugname_lower")).alias("query"))
    fuzzy = match_fuzzy(queries, index, threshold)
    fuzzy = (fuzzy.join(resolved.select(F.col("concept").alias("rxcui"), "ingredient").distinct(),
                        "rxcui", "left")
                  .select("drugname_lower", F.coalesce("ingredient", "rxcui").alias("fuzzy_ingredient")))
    out = with_tiers.join(fuzzy, "drugname_lower", "left")
    tier = (F.when(F.col("drugname_lower") == "", F.lit("empty"))
             .when(F.col("tier").isNotNull(), F.col("tier"))
             .when(F.col("fuzzy_ingredient").isNotNull(), F.lit("fuzzy"))
             .otherwise(F.lit("unmapped")))
    ing = F.coalesce(F.col("ingredient"), F.col("fuzzy_ingredient"))
    return out.select("drugname_lower", ing.alias("rxcui"), ing.alias("ingredient_rxcui"),
                      tier.alias("match_tier"))


def match_rate_report(lookup: DataFrame, sample_size: int = 30) -> DataFrame:
    """One-row summary of a name lookup: totals, rate, count per tier, unmapped sample.

    Counts names, not drug rows.  ``sample_unmapped`` holds the first names
    of tier ``unmapped`` in code-point order; it comes from a top-k (each
    task keeps at most ``sample_size`` names), so no unbounded list is
    gathered.  The two one-row parts are combined by a union and a global
    aggregate.
    """
    by_tier = lookup.groupBy("match_tier").agg(F.count(F.lit(1)).alias("n"))
    totals = by_tier.select(
        F.col("n").alias("total"),
        F.when(F.col("match_tier").isin(*UNMATCHED_TIERS), F.col("n")).otherwise(0).alias("unmapped"),
        F.struct("match_tier", "n").alias("entry"),
        F.lit(None).cast("string").alias("name"))
    sample = (lookup.where(F.col("match_tier") == "unmapped")
                    .select("drugname_lower").orderBy("drugname_lower").limit(sample_size)
                    .select(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("unmapped"),
                            F.lit(None).cast("struct<match_tier:string,n:bigint>").alias("entry"),
                            F.col("drugname_lower").alias("name")))
    agg = totals.unionByName(sample).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("unmapped"), F.lit(0)).cast("bigint").alias("unmapped"),
        F.collect_list("entry").alias("entries"),
        F.array_sort(F.collect_list("name")).alias("sample_unmapped"))
    total, unmapped = F.col("total"), F.col("unmapped")
    return agg.select(
        total.alias("total_unique_names"),
        (total - unmapped).alias("matched"),
        unmapped.alias("unmapped"),
        F.bround((total - unmapped) / F.greatest(total, F.lit(1)) * 100.0, 2).alias("match_rate_pct"),
        F.map_from_entries(F.col("entries")).cast("map<string,bigint>").alias("by_tier"),
        F.col("sample_unmapped"))


def attach_concepts(drug: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drug rows with ``rxcui, ingredient_rxcui, match_tier`` of their name.

    A left join on the unique ``drugname_lower``; the row count cannot change.
    A name that the lookup does not hold is an error; a null name gets nulls.
    """
    missing = F.raise_error(F.concat(F.lit("no lookup row for drug name "), F.col("drugname_lower"))).cast("string")
    tier = F.when(F.col("drugname_lower").isNotNull() & F.col("match_tier").isNull(), missing).otherwise(F.col("match_tier"))
    return (drug.join(lookup.select("drugname_lower", "rxcui", "ingredient_rxcui", "match_tier"), "drugname_lower", "left")
            .select(*drug.columns, "rxcui", "ingredient_rxcui", tier.alias("match_tier")))
