"""Hard negatives for training embeddings: rows of another label that score almost as high as a true match.

Rows are stored in windows of similar direction.  Each window keeps the range
of its angles to a few reference directions and of its norms.  By the triangle inequality of
angles these bound the cosine, and so the score, between an anchor and every
row of a window.  Only windows whose bounds overlap the scores looked for are scored, on integers.

Anchors are searched in blocks of bounded size, each against all windows, so
no join forms pairs: what tasks send on are the best few rows per anchor.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, quoted
from adverselens.llm.vectors import exact_product, integers, matrix, whole_vector

REFERENCES = 8
WINDOW_ROWS = 512
# Windows that give each anchor a first idea of its best scores; it saves work and changes no result.
FIRST_WINDOWS = 16
ANCHORS_AT_ONCE = 1 << 17
# Anchors scored against a window in one product.
SCORED_AT_ONCE = 1 << 12
# Rows that a task gathers before it keeps the best of each search.
GATHERED = 1 << 20
# Angles are off by less than this, as arc cosines near 0 and pi lose half the digits.
ANGLE_SLACK = 1e-6

PLACED = "vec_id bigint, label bigint, vector array<int>, near int, angle double"
WINDOWS = ("ids array<bigint>, labels array<bigint>, vectors binary, norms array<double>, "
           "least_angles array<double>, most_angles array<double>")
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, search int, vec_id bigint, score bigint"


def angles_to(references: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to unit vectors; a vector of zeros gets angles of a half turn's half."""
    vectors = vectors.astype(float)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    cosines = vectors @ references.T / np.where(norms, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms, angles, window_norms, least, most) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each anchor can have with any row of a window."""
    nearest = np.maximum(angles - most, least - angles).max(axis=1, initial=0) - ANGLE_SLACK
    farthest = np.minimum(angles + most, 2 * np.pi - angles - least).min(axis=1, initial=np.pi) + ANGLE_SLACK
    high, low = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    shortest, longest = window_norms
    slack = 1 + 1e-12 * norms * longest
    return (np.floor(norms * low * np.where(low > 0, shortest, longest) - slack),
            np.ceil(norms * high * np.where(high > 0, longest, shortest) + slack))


def _place(references: np.ndarray):
    """Add the nearest reference direction of each row and the angle to it."""
    def place(batches):
        for batch in batches:
            if batch.num_rows:
                _, angles = angles_to(references, matrix(batch.column(2)))
                near = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.astype(np.int32)), pa.array(angles[np.arange(len(near)), near])],
                    names=["vec_id", "label", "vector", "near", "angle"])
    return place


def _window(references: np.ndarray):
    """Pack sorted rows into windows with the ranges of their norms and angles."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW_ROWS):
                ids, labels, vectors = batch.slice(at, WINDOW_ROWS).columns[:3]
                vectors = matrix(vectors)
                norms, angles = angles_to(references, vectors)
                values = [ids.to_pylist(), labels.to_pylist(), vectors.astype("<i4").tobytes(), [norms.min(), norms.max()],
                          angles.min(axis=0), angles.max(axis=0)]
                kinds = [pa.list_(pa.int64())] * 2 + [pa.binary()] + [pa.list_(pa.float64())] * 3
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                                 names=[c.split()[0] for c in WINDOWS.split(", ")])
    return pack


def stored_windows(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Store ``vec_id, label, vector`` in windows of neighbouring directions."""
    placed = rows.mapInArrow(_place(references), PLACED)
    order = ["near", "angle", "vec_id"]
    return keep(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_window(references), WINDOWS), "windows")


class Best:
    """The first few rows of each search by falling score, then rising id, among those added so far."""

    def __init__(self, searches: int, size: int, lowest: np.ndarray):
        self.size, self.lowest = size, lowest.copy()
        self.kept = [np.empty(0, np.int64)] * 3
        self.added, self.waiting = [], 0

    def add(self, search: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        self.added.append((search, score, vec_id))
        self.waiting += len(search)
        if self.waiting > GATHERED:
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Drop what cannot be among the first, and look for higher scores from now on."""
        search, score, vec_id = (np.concatenate(c) for c in zip(self.kept, *self.added))
        order = np.lexsort((vec_id, -score, search))
        search, score, vec_id = search[order], score[order], vec_id[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        full = place == self.size - 1
        self.lowest[search[full]] = np.maximum(self.lowest[search[full]], score[full])
        first = place < self.size
        self.kept, self.added, self.waiting = [search[first], score[first], vec_id[first]], [], 0
        return self.kept


def _scan(shared, same_label: bool, size: int):
    """Find the best rows of a task's windows for all searches of a block of anchors."""
    def scan(batches):
        anchors = shared.value
        best = Best(len(anchors["anchor"]), size, anchors["lowest"])
        for batch in batches:
            for ids, labels, vectors, norms, least, most in zip(*batch.columns):
                ids, labels = np.asarray(ids.values), np.asarray(labels.values)
                rows = np.frombuffer(vectors.as_py(), "<i4").reshape(len(ids), -1)
                low, high = score_bounds(anchors["norms"], anchors["angles"], np.asarray(norms.values),
                                         np.asarray(least.values), np.asarray(most.values))
                of = anchors["anchor"]
                overlap = np.flatnonzero((high[of] >= best.lowest) & (low[of] <= anchors["highest"]))
                for at in range(0, len(overlap), SCORED_AT_ONCE):
                    _score(anchors, overlap[at:at + SCORED_AT_ONCE], ids, labels, rows, same_label, best)
        search, score, vec_id = best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (anchors["ids"][anchors["anchor"][search]], anchors["positive_id"][search],
                                   anchors["positive_score"][search], search.astype(np.int32), vec_id, score)],
            names=[c.split()[0] for c in FOUND.split(", ")])
    return scan


def _score(anchors, searches, ids, labels, rows, same_label: bool, best: Best) -> None:
    """Score a window's rows for some searches, which stand in order of their anchors."""
    of = anchors["anchor"][searches]
    own, starts = np.unique(of, return_index=True)
    scores = exact_product(anchors["vectors"][own], rows)
    lowest = np.minimum.reduceat(best.lowest[searches], starts)
    highest = np.maximum.reduceat(anchors["highest"][searches], starts)
    # No score reaches 2**24 in the smallest number type, so neither need the limits.
    limit = 1 << 24 if scores.dtype == np.float32 else 1 << 62
    fits = scores >= np.clip(lowest, -limit, limit).astype(scores.dtype)[:, None]
    fits &= scores <= np.clip(highest, -limit, limit).astype(scores.dtype)[:, None]
    fits &= (anchors["labels"][own][:, None] == labels) == same_label
    anchor, row = np.nonzero(fits)
    score = scores[anchor, row].astype(np.int64)
    other = anchors["ids"][own][anchor] != ids[row]
    anchor, row, score = anchor[other], row[other], score[other]
    counts = np.diff(np.append(starts, len(searches)))
    for i in range(counts.max(initial=0)):
        has = counts[anchor] > i
        search = searches[starts[anchor[has]] + i]
        within = (score[has] >= best.lowest[search]) & (score[has] <= anchors["highest"][search])
        best.add(search[within], score[has][within], ids[row[has][within]])


def _first(windows: DataFrame, anchors: dict, same_label: bool, size: int) -> DataFrame:
    """The best rows of each search over all windows, as ``found`` in order."""
    shared = windows.sparkSession.sparkContext.broadcast(anchors)
    keys = ["anchor_id", "positive_id", "positive_score", "search"]
    found = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("fall"), "vec_id")))
    return windows.mapInArrow(_scan(shared, same_label, size), FOUND).groupBy(*keys).agg(F.slice(found, 1, size).alias("found"))


def _searches(anchors: dict, anchor, lowest, highest, positive_id, positive_score) -> dict:
    columns = {"anchor": anchor, "lowest": lowest, "highest": highest, "positive_id": positive_id, "positive_score": positive_score}
    return anchors | {k: np.asarray(v, np.int64) for k, v in columns.items()}


def _mine(windows: DataFrame, first: DataFrame, anchors: dict, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    """Results for one block of anchors."""
    n, far = len(anchors["ids"]), 1 << 62
    nothing = np.zeros(n, np.int64)
    lowest = np.full(n, -far)
    for some in (first, windows):
        best = _first(some, _searches(anchors, np.arange(n), lowest, nothing + far, nothing, nothing), True, positives).toArrow()
        search, found = np.asarray(best["search"]), best["found"].to_pylist()
        for i, rows in zip(search, found):
            if len(rows) == positives:
                lowest[i] = -rows[-1]["fall"]
    matches = sorted((int(i), row["vec_id"], -row["fall"]) for i, rows in zip(search, found) for row in rows if row["fall"] <= 0)
    anchor, positive_id, score = (np.array(c, np.int64) for c in zip(*matches)) if matches else [nothing[:0]] * 3
    low, high = share
    searches = _searches(anchors, anchor, [-(-low * s // 100) for s in score.tolist()], [high * s // 100 for s in score.tolist()],
                         positive_id, score)
    found = _first(windows, searches, False, negatives).select("*", F.posexplode("found").alias("place", "negative"))
    return keep(found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                             "positive_score", (-F.col("negative.fall")).alias("negative_score")), "negatives")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        share: tuple[int, int] = (80, 100), scale: int = 256, dimensions: int = 64) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score within a share of the positive.

    ``vectors`` has ``vec_id, embedding, label``; a component ``x`` counts as
    ``floor(scale * x)`` and a score is the inner product.  An anchor's
    positives are its first ``positives`` other rows of its label.  Negatives
    score between ``share[0]`` and ``share[1]`` percent of the positive.
    Higher scores come first, ties by smaller id.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or label, without a vector of ``dimensions`` components,
    or with a component that is null or not finite take no part.  A repeated row counts
    each time, but never as another row for its own id, and as one anchor.
    An empty table, or one without anchors, gives an empty result; other columns are ignored.
    """
    embedding = quoted("embedding")
    rows = (vectors.where(whole_vector(embedding) & (F.size(embedding) == dimensions))
            .where(quoted("vec_id").isNotNull() & quoted("label").isNotNull())
            .select(quoted("vec_id").cast("bigint").alias("vec_id"), quoted("label").cast("bigint").alias("label"),
                    integers(embedding, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    anchors = keep(rows.where("is_anchor").select("vec_id", "label", "vector").distinct(), "anchors")
    n_anchors = anchors.count()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(REFERENCES).select("vector").collect()
    references = np.array([r["vector"] for r in drawn if any(r["vector"])] or np.eye(1, dimensions), float)
    references /= np.sqrt((references ** 2).sum(axis=1))[:, None]
    windows = stored_windows(rows.select("vec_id", "label", "vector"), references)
    number = F.xxhash64(F.element_at("ids", 1))
    first = windows.where(F.pmod(number, F.lit(max(1, windows.count() // FIRST_WINDOWS))) == 0)
    blocks = max(1, -(-n_anchors // ANCHORS_AT_ONCE))
    results = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = matrix(part["vector"].combine_chunks()) if part.num_rows else np.empty((0, dimensions), np.int32)
        norms, angles = angles_to(references, found)
        block_anchors = {"ids": np.asarray(part["vec_id"]), "labels": np.asarray(part["label"]), "vectors": found,
                         "norms": norms, "angles": angles}
        results.append(_mine(windows, first, block_anchors, positives, negatives, share))
    return reduce(DataFrame.unionByName, results)
