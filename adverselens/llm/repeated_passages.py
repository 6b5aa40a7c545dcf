"""Removes passages that occur more than once in the whole corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adverselens.llm.tables import discard, keep, limit_batches, quoted, read_table
from adverselens.llm.words import mix, text_blocks

#: Length of the strings by which windows first meet.
_GRAM = 32
#: Neighbouring windows that are compared together before each is compared alone.
_STEP = 12
_BASE = 0x9E3779B97F4A7C15


class ByteCodes:
    """Codes of byte strings within a block of texts, from one running sum."""

    _factors = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))

    def __init__(self, data: np.ndarray):
        if len(data) >= len(ByteCodes._factors[0]):
            size = 1 << max(21, int(len(data) + 1).bit_length())
            ByteCodes._factors = tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, f, np.uint64)))
                                       for f in (_BASE, pow(_BASE, -1, 1 << 64)))
        factors, self._inverse = ByteCodes._factors
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * factors[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, length) -> np.ndarray:
        return mix((self._sums[starts + length] - self._sums[starts]) * self._inverse[starts])


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring windows with the same anchor.

    A window's anchor is its first string of ``_GRAM`` bytes with the smallest
    code.  Equal windows have equal anchors at the same distance, wherever
    they are.  Returns text, anchor code, first window, windows, and distance
    of the anchor from the first window.
    """
    codes = ByteCodes(data)(np.arange(len(data) - _GRAM + 1), _GRAM)
    least, span, width = codes, length - _GRAM + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | (codes[:len(least) - 1] == least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(begins)
    run = np.cumsum(begins)[inside] - 1
    count = np.bincount(run, minlength=len(first))
    # The anchor is where the last window's code reappears first.
    hits = np.flatnonzero(codes[:len(least)] == least) if len(least) else starts
    at = np.searchsorted(hits, first + count - 1)
    anchor = np.where(at < len(hits), hits[np.minimum(at, max(0, len(hits) - 1))], -1) if len(hits) else np.full(len(first), -1)
    wrong = (anchor < 0) | (anchor >= first + count - 1 + span) | (codes[np.maximum(anchor, 0)] != least[first])
    for i in np.flatnonzero(wrong):
        last = first[i] + count[i] - 1
        anchor[i] = last + np.argmax(codes[last:last + span] == least[last])
    return text[first], least[first], first, count, anchor - first


def _exact(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), signed=True)


@F.arrow_udf(T.BinaryType())
def _compressed(texts: pa.Array) -> pa.Array:
    """Texts as Zstandard frames behind their size, which halves what a shuffle writes."""
    views = (text.as_buffer() for text in texts)
    return pa.array((None if v is None else v.size.to_bytes(8) + pa.compress(v, codec="zstd", asbytes=True) for v in views), pa.binary())


@F.arrow_udf(T.StringType())
def _restored(frames: pa.Array) -> pa.Array:
    views = (frame.as_buffer() for frame in frames)
    return pa.array((None if v is None else pa.decompress(v[8:], int.from_bytes(v[:8]), codec="zstd", asbytes=True) for v in views),
                    pa.string())


def _runs(length: int):
    def runs(texts: pa.Array) -> pa.Array:
        sizes, columns = [], []
        for _, data, offsets in text_blocks(texts):
            found = np.zeros((6, 0), np.int64)
            if len(data) >= length:
                text, code, first, count, distance = _anchored_runs(data, offsets, length)
                raw = data.tobytes()
                whole = [_exact(raw[a:a + n + length - 1]) for a, n in zip(first.tolist(), count.tolist(), strict=True)]
                found = np.stack([text, code.view(np.int64), np.array(whole, np.int64), first - offsets[text], count, distance])
            sizes.append(np.bincount(found[0], minlength=len(offsets) - 1))
            columns.append(found[1:])
        values = np.concatenate(columns, axis=1) if columns else np.zeros((5, 0), np.int64)
        ends = np.append(0, np.cumsum(np.concatenate(sizes))) if sizes else np.zeros(1, np.int64)
        items = pa.StructArray.from_arrays([pa.array(v) for v in values], ["anchor", "whole", "start", "windows", "distance"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)
    return F.arrow_udf(runs, "array<struct<anchor: bigint, whole: bigint, start: bigint, windows: bigint, distance: bigint>>")


def _cut(texts: pa.Array, runs: pa.Array, length: pa.Array) -> pa.Array:
    """The bytes of each run of windows."""
    out = []
    for text, own, size in zip(texts, runs, length, strict=True):
        raw = text.as_py().encode()
        out.append([raw[r["start"]:r["start"] + r["windows"] + size.as_py() - 1] for r in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _steps(length: int):
    def steps(pieces: pa.Array, windows: pa.Array, distances: pa.Array) -> pa.Array:
        """Groups of ``_STEP`` windows by distance to the anchor: the bytes that all such windows share, and all bytes."""
        out = []
        for piece, count, distance in zip(pieces, windows.to_pylist(), distances.to_pylist(), strict=True):
            raw, own = piece.as_py(), []
            for step in range((distance - count + 1) // _STEP, distance // _STEP + 1):
                low, high = distance - step * _STEP - _STEP + 1, distance - step * _STEP
                first, last = max(0, low), min(count - 1, high)
                own.append({"core": _exact(raw[high:low + length]), "hull": _exact(raw[first:last + length] + bytes([first - low])),
                            "first": first, "count": last - first + 1})
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("core", pa.int64()), ("hull", pa.int64()), ("first", pa.int64()), ("count", pa.int64())])))
    return F.arrow_udf(steps, "array<struct<core: bigint, hull: bigint, first: bigint, count: bigint>>")


def _windows(length: int):
    def windows(pieces: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([[_exact(piece.as_py()[i:i + length]) for i in range(first, first + count)]
                         for piece, first, count in zip(pieces, firsts.to_pylist(), counts.to_pylist(), strict=True)],
                        pa.list_(pa.int64()))
    return F.arrow_udf(windows, "array<bigint>")


def _open(rows: DataFrame, group: str, exact: str, details: list[str]) -> DataFrame:
    """Of groups with several different members, one row of each member."""
    members = rows.groupBy(group, exact).agg(F.min(F.struct(*details)).alias("one"))
    several = members.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return members.join(several, group, "left_semi").select(group, exact, "one.*")


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(*keys)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``id, version, spans``: where strings of ``length`` bytes lie that occur again anywhere.

    Windows are compared in classes that grow in length, breadth first: by an
    anchor of a few bytes, by what a few neighbouring windows share, and at
    full length.  A class with one member is dropped at once, and a longer
    string that occurs again settles all its windows.  Every step is an
    aggregate or a join, so a passage that a large share of all documents
    holds never meets in one task.
    """
    key = ["anchor", "whole"]
    runs = keep(docs.select("id", "version", F.explode(_runs(length)(F.col("text"))).alias("run")).select("id", "version", "run.*"),
                "window_runs")
    # Stored first, so that the join reads plain shuffles, which adaptive execution can split at a hot anchor.
    anchors = keep(_repeated(runs, ["anchor"]), "repeated_anchors")
    every, runs = runs, keep(runs.join(anchors, "anchor", "left_semi"), "repeated_runs")
    discard(every)
    pieces = (_open(runs, *key, ["id", "version", "start", "windows", "distance"])
              .groupBy("id", "version").agg(F.collect_list(F.struct(*key, "start", "windows", "distance")).alias("runs")))
    cut = F.arrow_udf(_cut, "array<binary>")
    texts = docs.select("id", "version", _compressed("text").alias("frame"))
    pieces = keep(_join_documents(texts, pieces, "inner").withColumn("text", _restored("frame"))
                  .select(F.explode(F.arrays_zip("runs", cut("text", "runs", F.lit(length)).alias("bytes"))).alias("p"))
                  .select("p.runs.*", "p.bytes").dropDuplicates(key), "window_pieces")
    steps = keep(pieces.select(*key, F.explode(_steps(length)("bytes", "windows", "distance")).alias("step"))
                 .select(*key, "step.*"), "window_steps")
    alone = (_open(steps, "core", "hull", [*key, "first", "count"]).join(pieces.select(*key, "bytes"), key)
             .select("core", "hull", "first", F.posexplode(_windows(length)("bytes", "first", "count")).alias("at", "window")))
    alone = keep(alone, "windows")
    alone = (alone.join(_repeated(alone, ["window"]), "window", "left_semi").groupBy("core", "hull").agg(F.collect_list("at").alias("at")))
    whole_steps = _repeated(steps, ["core", "hull"]).withColumn("all", F.lit(True))
    found = (steps.join(whole_steps, ["core", "hull"], "left").join(alone, ["core", "hull"], "left")
             .where("all or at is not null")
             .select(*key, F.explode(F.when(F.col("all"), F.array(F.struct(F.col("first").alias("a"), F.col("count").alias("n"))))
                                     .otherwise(F.transform("at", lambda i: F.struct((F.col("first") + i).alias("a"), F.lit(1).cast("long").alias("n")))))
                     .alias("span")).groupBy(*key).agg(F.collect_list("span").alias("spans")))
    whole_runs = _repeated(runs, key).withColumn("all", F.lit(True))
    spans = (runs.join(whole_runs, key, "left").join(found, key, "left").where("all or spans is not null")
             .select("id", "version", F.when(F.col("all"), F.array(F.struct(F.col("start").alias("a"), F.col("windows").alias("n"))))
                     .otherwise(F.transform("spans", lambda s: F.struct((F.col("start") + s.a).alias("a"), s.n.alias("n")))).alias("spans")))
    return spans.groupBy("id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _join_documents(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({"id": "_id", "version": "_version"})
    return docs.join(other, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), how).drop("_id", "_version")


def _remove(length: int):
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, removed, runs = [], [], [], []
        for text, own in zip(texts, spans, strict=True):
            raw, pieces, reached, count, cut = (text.as_py() or "").encode(), [], 0, 0, 0
            end = -1
            for a, b in sorted((s["a"], s["a"] + s["n"] + length - 1) for s in own.as_py() or ()):
                if a > end:
                    pieces.append(raw[reached:a])
                    count, cut = count + 1, cut + b - a
                    end = b
                elif b > end:
                    cut, end = cut + b - end, b
                reached = end
            kept.append(b"".join([*pieces, raw[reached:]]))
            sizes.append(len(raw))
            removed.append(cut)
            runs.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs))],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])
    return F.arrow_udf(remove, "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Documents without any byte that a string of ``length`` bytes covers which starts anywhere else too.

    Texts count as UTF-8; strings never cross documents, may overlap, and are
    judged on the input.  Returns ``row`` (all columns as they came), ``kept``
    (the other bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes).  Null texts are empty.  Rows that repeat each other are
    two documents with the same text, so what is long enough in them goes.
    """
    limit_batches(docs.sparkSession)
    text = quoted(text_col)
    texts = docs.select(quoted(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    others = F.struct(F.lit(0).alias("_"), *[quoted(c) for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("others"), quoted(id_col).alias("id"), F.xxhash64(text).alias("version"), _compressed(text).alias("frame"))
    marked = _join_documents(rows, repeated_spans(texts, length), "left").withColumn("text", _restored("frame"))
    row = F.struct(*[(F.col("text") if c == text_col else F.col("others").getField(c)).alias(c) for c in docs.columns])
    return marked.select(row.alias("row"), _remove(length)(F.col("text"), F.col("spans")).alias("out")).select("row", "out.*")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
