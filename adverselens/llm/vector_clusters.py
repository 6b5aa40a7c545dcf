"""K-means over embeddings whose dimensions are dealt to shards.

The vectors are stored once, cut into chunks of rows and blocks of columns.
In each round a task for a block needs only its own columns of the
centroids.  It gives exact partial distances to them; these are added over
the blocks of a chunk, and the smallest sum says where each vector belongs.
The blocks then learn that assignment and sum their own columns by cluster,
which moves each shard's slice of the centroids.

The blocks are bucketed by chunk and shard, so the vectors are never
shuffled again: a round shuffles partial distances and assignments.  All numbers are
integers, so that results do not depend on the order of additions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.tables import discard, discard_table, keep, keep_in_buckets, quoted, read_table
from adverselens.llm.vectors import exact_product, integers, matrix, whole_vector

BLOCKS = "chunk string, shard int, ids array<bigint>, block binary"
DISTANCES = "chunk string, ids array<bigint>, distances binary"
ASSIGNED = "chunk string, ids array<bigint>, clusters array<int>, distances array<bigint>"
SUMS = "shard int, cluster int, n bigint, sums array<bigint>"


def _batch(columns: dict, **kinds) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for k, v in columns.items()], names=list(columns))


def column_blocks(width: int):
    """Cut each Arrow batch of vectors into blocks of ``width`` columns; the first carries the ids."""
    def cut(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(b for b in batches if b.num_rows):
            rows = matrix(batch.column(1)).astype("<i4")
            blocks = [rows[:, i:i + width].tobytes() for i in range(0, rows.shape[1], width)]
            yield _batch({"chunk": [f"{part}-{number}"] * len(blocks), "shard": range(len(blocks)),
                          "ids": [batch.column(0).to_pylist()] + [None] * (len(blocks) - 1), "block": blocks},
                         chunk=pa.string(), shard=pa.int32(), ids=pa.list_(pa.int64()), block=pa.binary())
    return cut


def partial_distances(k: int):
    """Squared distances of each block's columns to the same columns of all centroids."""
    def measure(batches):
        for batch in batches:
            for chunk, ids, block, centroids in zip(*(batch[c] for c in ("chunk", "ids", "block", "centroids"))):
                there = np.asarray(centroids.values).reshape(k, -1)
                here = np.frombuffer(block.as_py(), "<i4").reshape(-1, there.shape[1])
                squares = [np.einsum("ij,ij->i", x, x) for x in (here.astype(np.int64), there.astype(np.int64))]
                distances = squares[0][:, None] + squares[1] - 2 * exact_product(here, there).astype(np.int64)
                small = distances.max(initial=0) < 1 << 32
                yield _batch({"chunk": [chunk.as_py()], "ids": [ids.as_py()],
                              "distances": [(b"4" if small else b"8") + distances.astype("<u4" if small else "<i8").tobytes()]},
                             chunk=pa.string(), ids=pa.list_(pa.int64()), distances=pa.binary())
    return measure


def nearest_centroids(k: int):
    """Add the partial distances of one chunk and take the smallest sum; ties go to the smaller number."""
    def add(blocks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, "<u4" if d[:1] == b"4" else "<i8", offset=1).astype(np.int64)
                    for d in blocks["distances"].to_pylist()).reshape(-1, k)
        nearest = total.argmin(axis=1)
        ids = next(i for i in blocks["ids"].to_pylist() if i is not None)
        return pa.Table.from_batches([_batch(
            {"chunk": [blocks["chunk"][0].as_py()], "ids": [ids], "clusters": [nearest.astype(np.int32)],
             "distances": [total[np.arange(len(total)), nearest]]},
            chunk=pa.string(), ids=pa.list_(pa.int64()), clusters=pa.list_(pa.int32()), distances=pa.list_(pa.int64()))])
    return add


def cluster_sums(k: int):
    """Sums and counts by cluster of the blocks that a task reads, one row per shard and cluster."""
    def total(batches):
        sums, counts = {}, {}
        for batch in batches:
            for shard, block, clusters in zip(*(batch[c] for c in ("shard", "block", "clusters"))):
                shard, clusters = shard.as_py(), np.asarray(clusters.values)
                rows = np.frombuffer(block.as_py(), "<i4").reshape(len(clusters), -1).astype(np.int64)
                if shard not in sums:
                    sums[shard], counts[shard] = np.zeros((k, rows.shape[1]), np.int64), np.zeros(k, np.int64)
                np.add.at(sums[shard], clusters, rows)
                counts[shard] += np.bincount(clusters, minlength=k)
        for shard in sums:
            yield _batch({"shard": [shard] * k, "cluster": range(k), "n": counts[shard], "sums": list(sums[shard])},
                         shard=pa.int32(), cluster=pa.int32(), n=pa.int64(), sums=pa.list_(pa.int64()))
    return total


def _slices(places: DataFrame) -> DataFrame:
    """Each shard's columns of all centroids as one list, cluster after cluster; small, as it grows with neither rows nor rounds."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "place", "value")))
    return places.groupBy("shard").agg(F.transform(ordered, lambda x: x["value"]).alias("centroids"))


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, order: Column, scale: int = 256, dimensions: int = 64,
                    width: int = 32) -> tuple[DataFrame, DataFrame]:
    """Cluster rows of ``vec_id, embedding``; returns ``vec_id, cluster, distance`` and ``cluster, centroid``.

    A component ``x`` counts as ``floor(scale * x)``.  The first ``k`` vectors
    by ``order`` are the starting centroids.  Each round assigns all vectors
    to the nearest centroid by squared distance (ties: the smaller number)
    and moves each centroid to the floor of its vectors' mean; one without
    vectors stays.  A last assignment follows.

    Left out are rows whose embedding is null, has another length than
    ``dimensions``, or holds a null or a number that is not finite.  Repeated rows and
    rows without an id are clustered each; other columns are ignored.  Fewer than ``k`` vectors give fewer
    centroids, an empty table gives empty results.
    """
    spark = vectors.sparkSession
    embedding = quoted("embedding")
    kept = (vectors.where(whole_vector(embedding) & (F.size(embedding) == dimensions))
            .select(quoted("vec_id").cast("bigint").alias("vec_id"), integers(embedding, scale).alias("vector"), order.alias("order")))
    first = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(k)
    starts = first.agg(F.sort_array(F.collect_list(F.struct(F.col("order").isNull(), "order", "vector"))).alias("starts"))
    places = keep(starts.select(F.posexplode("starts").alias("cluster", "start"))
                  .select("cluster", F.posexplode("start.vector").alias("dimension", "value"))
                  .select((F.col("dimension") / width).cast("int").alias("shard"), "cluster",
                          (F.col("dimension") % width).alias("place"), F.col("value").cast("bigint").alias("value")), "centroids")
    k = places.select("cluster").distinct().count()
    if not k:
        return (spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"),
                spark.createDataFrame([], "cluster int, centroid array<bigint>"))
    blocks = keep_in_buckets(kept.select("vec_id", "vector").mapInArrow(column_blocks(width), BLOCKS), "blocks", "chunk", "shard")
    shards = -(-dimensions // width)

    def assign() -> DataFrame:
        near = blocks.join(F.broadcast(_slices(places)), "shard").mapInArrow(partial_distances(k), DISTANCES)
        return keep(near.groupBy("chunk").applyInArrow(nearest_centroids(k), ASSIGNED), "assigned")

    assigned = assign()
    for _ in range(rounds):
        told = assigned.select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        sums = (blocks.join(told, ["chunk", "shard"]).select("shard", "block", "clusters").mapInArrow(cluster_sums(k), SUMS)
                .select("shard", "cluster", "n", F.posexplode("sums").alias("place", "value"))
                .groupBy("shard", "cluster", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("total")))
        floor = F.expr("(total - pmod(total, n)) div n")
        moved = keep(places.join(sums, ["shard", "cluster", "place"])
                     .select("shard", "cluster", "place", F.when(F.col("n") > 0, floor).otherwise(F.col("value")).alias("value")),
                     "centroids")
        discard(places)
        discard(assigned)
        places = moved
        assigned = assign()
    discard_table(blocks)
    ordered = F.sort_array(F.collect_list(F.struct("shard", "place", "value")))
    centroids = places.groupBy("cluster").agg(F.transform(ordered, lambda x: x["value"]).alias("centroid"))
    each = assigned.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
    return each.select(F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance")), centroids


def vector_cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its cluster of 40, its distance, the sums of distances, and a digest of its centroid."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"), k=40, rounds=5, order=order)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    # A row per cluster: never more than the number of clusters asked for.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    clusters = sums.join(F.broadcast(centroids.select("cluster", digest.alias("centroid_sha256"))), "cluster")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
