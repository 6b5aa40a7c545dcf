"""Dimension-sharded clustering against plain k-means on integers, on small made-up vectors with odd rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from adverselens.llm import vector_clusters
from adverselens.llm.tables import discard_table, keep_in_buckets

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(vectors: np.ndarray, k: int, rounds: int):
    centroids = vectors[:k].copy()

    def nearest():
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        clusters, _ = nearest()
        for c in set(clusters.tolist()):
            centroids[c] = vectors[clusters == c].sum(axis=0) // (clusters == c).sum()
    return *nearest(), centroids


def test_equals_plain_k_means(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 7)).round(2)
    vectors[100:180] = vectors[100]  # a large group of copies, also among the first
    vectors[1] = vectors[0]  # a centroid that stays empty, as ties go to the first
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [math.nan] * 7, "x"), (903, [math.inf] * 7, "x"), (904, [None] * 7, "x")]
    for shard_width in (3, 7, 20):
        df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
        got, centroids = vector_clusters.cluster_vectors(df, 12, 4, F.col("vec_id"), 10, 7, shard_width)
        clusters, distances, want = plain(np.floor(10 * vectors).astype(int), 12, 4)
        assert got.orderBy("vec_id").collect() == [(i, c, d) for i, (c, d) in enumerate(zip(clusters, distances))]
        assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == want.tolist()


def test_few_repeated_and_no_rows(spark):
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [3.0, 4.0], "")]
    got, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 9, 2, F.col("vec_id"), 1, 2)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert centroids.count() == 3
    got, centroids = vector_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA), 9, 2, F.col("vec_id"))
    assert got.count() == centroids.count() == 0


def test_bucketed_blocks_are_joined_without_a_shuffle(spark):
    blocks = keep_in_buckets(spark.range(100).selectExpr("id chunk", "id % 2 shard", "id x"), "blocks", "chunk", "shard")
    told = spark.range(100).selectExpr("id chunk", "id % 2 shard").hint("merge")
    plan = blocks.join(told, ["chunk", "shard"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    discard_table(blocks)
