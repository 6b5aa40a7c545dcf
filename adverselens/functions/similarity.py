"""String similarity as native column expressions.

The fuzzy name score is the token-sort ratio: both strings are split on
white space, the tokens sorted and re-joined with one space, and
``score = 200 * LCS / (len1 + len2)``, where LCS is the length of the
longest common subsequence.  LCS is a dynamic program written with nested
``aggregate`` higher-order functions, so it runs in the JVM without a
Python worker.  Callers should apply the cheap necessary conditions
(``length_compatible``, ``levenshtein_compatible``) first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two strings (0 if either is empty)."""
    ca = F.split(a, "")
    cb = F.split(b, "")
    nb = F.size(cb)

    def row_step(prev: Column, x: Column) -> Column:
        def cell(cur: Column, j: Column) -> Column:
            value = F.when(x == F.get(cb, j - 1), F.get(prev, j - 1) + 1).otherwise(
                F.greatest(F.get(prev, j), F.get(cur, j - 1)))
            return F.concat(cur, F.array(value))
        return F.aggregate(F.sequence(F.lit(1), nb), F.array(F.lit(0)), cell)

    final = F.aggregate(ca, F.array_repeat(F.lit(0), nb + 1), row_step)
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(F.get(final, nb))


def length_compatible(len1: Column, len2: Column, threshold: int = 88) -> Column:
    """Necessary for a score >= threshold: ``200*min(l1, l2) >= threshold*(l1 + l2)``."""
    return F.lit(200) * F.least(len1, len2) >= F.lit(threshold) * (len1 + len2)


def levenshtein_compatible(a: Column, b: Column, len1: Column, len2: Column,
                           threshold: int = 88) -> Column:
    """Necessary for a score >= threshold, as edit distance never exceeds indel distance."""
    return F.lit(100) * F.levenshtein(a, b) <= F.lit(100 - threshold) * (len1 + len2)


def score_at_least(lcs: Column, len1: Column, len2: Column, threshold: int = 88) -> Column:
    """The cutoff in integers: ``200*LCS >= threshold*(len1 + len2)``."""
    return F.lit(200) * lcs >= F.lit(threshold) * (len1 + len2)


def ratio(lcs: Column, len1: Column, len2: Column) -> Column:
    return F.lit(200.0) * lcs / (len1 + len2)
