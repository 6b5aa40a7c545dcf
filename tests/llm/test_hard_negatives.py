"""Hard negatives against a search of all rows, on small made-up vectors with ties and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adverselens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def plain(ids, vectors, labels, anchors):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[a]]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(ids[a], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:5])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("size", [10, 100_000])
def test_equals_a_search_of_all_rows(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(hard_negatives, "SCORED_AT_ONCE", 7)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8)) * 3
    vectors = np.floor((centres[draw.integers(0, 6, 600)] + draw.normal(size=(600, 8)) / 3) * size)
    vectors[200:400] = vectors[200]  # a third of all rows are copies
    vectors[5] = 0
    labels = draw.integers(0, 4, 600)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1, ""), (800, [1.0] * 8, None, ""), (900, [math.nan] * 8, 1, ""), (1000, [None] * 8, 1, ""),
           (1100, [1.0], 1, ""), (None, [1.0] * 8, 1, "")]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 5, scale=1, dimensions=8).collect()
    want = plain(np.arange(600), vectors.astype(np.int64), labels, range(5, 600, 10))
    assert sorted(map(tuple, got)) == want and len(want) > 500


def test_bounds_hold_every_score_and_rule_out_windows():
    draw = np.random.default_rng(4)
    references = np.eye(3, 8)
    anchors, centre = draw.integers(-50, 50, (400, 8)), draw.integers(-50, 50, 8)
    out = 0
    for spread in (0, 1, 5, 100):
        rows = centre + draw.integers(-spread, spread + 1, (30, 8))
        norms, angles = hard_negatives.angles_to(references, rows)
        low, high = hard_negatives.score_bounds(*hard_negatives.angles_to(references, anchors), (norms.min(), norms.max()),
                                                angles.min(axis=0), angles.max(axis=0))
        scores = anchors @ rows.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        out += (high < 0.8 * norms.max() * 140).sum()
    assert out > 100


def test_repeated_rows_and_tables_without_anchors(spark):
    rows = [(10, [1.0, 0.0], 1, ""), (10, [1.0, 0.0], 1, ""), (11, [1.0, 0.0], 1, ""), (12, [1.0, 0.0], 2, ""), (12, [1.0, 0.0], 2, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 10, scale=10, dimensions=2).collect()
    assert sorted(map(tuple, got)) == [(10, 11, 1, 12, 100, 100), (10, 11, 2, 12, 100, 100)]
    for none in (df.where("vec_id = 11"), df.limit(0)):
        assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") == 10, dimensions=2).count() == 0
