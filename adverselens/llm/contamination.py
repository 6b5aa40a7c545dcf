"""Finds benchmark passages in documents with a Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, packed, read_table
from adverselens.llm.words import ALPHANUMERIC, Words, sequence_codes, text_blocks

_SHIFT_SLOTS = 1 << 20
_LANE = 512
_FOUND = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"


class PatternTables:
    """Search tables for patterns of one length, in words.

    ``shifts`` maps a block of two words to how far the window may move on
    without missing a pattern.  A shift of zero means that a pattern may end
    here; ``suffixes`` then selects the patterns with the same last words.
    """

    def __init__(self, patterns: np.ndarray):
        count, self.length = patterns.shape
        self.block = min(2, self.length)
        self.suffix = min(6, self.length)
        suffixes = sequence_codes(patterns[:, -self.suffix:].ravel(), self.suffix)[::self.suffix]
        self.order = np.argsort(suffixes, kind="stable")
        self.patterns, self.suffixes = patterns[self.order], suffixes[self.order]
        self.shifts = np.full(_SHIFT_SLOTS, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            blocks = sequence_codes(patterns[:, end - self.block:end].ravel(), self.block)[::self.block]
            np.minimum.at(self.shifts, blocks & np.uint64(_SHIFT_SLOTS - 1), self.length - end)

    def search(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence that lies inside one text."""
        shift_at = self.shifts[sequence_codes(codes, self.block) & np.uint64(_SHIFT_SLOTS - 1)]
        # Many windows move at once: one for each stretch of possible end positions.
        begins, stops = [], []
        for first, last in zip(offsets[:-1] + self.length - 1, offsets[1:], strict=True):
            if first < last:
                cuts = np.arange(first, last, _LANE)
                begins.append(cuts)
                stops.append(np.append(cuts[1:], last))
        if not begins:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, stop = np.concatenate(begins), np.concatenate(stops)
        ends = []
        while len(at):
            shift = shift_at[at - self.block + 1]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(ends)
        if not len(ends):
            return ends, ends
        rows = ends[:, None] - np.arange(self.suffix)[::-1]
        suffixes = sequence_codes(codes[rows].ravel(), self.suffix)[::self.suffix]
        low, high = (np.searchsorted(self.suffixes, suffixes, side=side) for side in ("left", "right"))
        found, which = [], []
        while (more := low < high).any():
            ends, low, high = ends[more], low[more], high[more]
            same = (codes[ends[:, None] - np.arange(self.length)[::-1]] == self.patterns[low]).all(axis=1)
            found.append(ends[same] - self.length + 1)
            which.append(self.order[low[same]])
            low = low + 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found), np.concatenate(which)


def _windows(items: list[tuple[str, str]], window: int) -> dict[int, dict[tuple, set[str]]]:
    """Word windows of the items by length, each with the items that hold it."""
    windows: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    column = pa.array([text for _, text in items], pa.string())
    for row, data, offsets in text_blocks(column):
        words = Words(data, offsets, ALPHANUMERIC)
        for i, (first, last) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
            size = min(window, last - first)
            for at in range(first, last - size + 1 if size else first):
                windows[int(size)][tuple(words.codes[at:at + size].tolist())].add(items[row + i][0])
    return windows


def _finder(items: list[tuple[str, str]], window: int):
    searches = []
    for _, patterns in sorted(_windows(items, window).items()):
        searches.append((PatternTables(np.array(list(patterns), np.uint64)), [sorted(x) for x in patterns.values()]))

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        n_words, spans, names = [], [], []
        for _, data, offsets in text_blocks(texts):
            words = Words(data, offsets, ALPHANUMERIC)
            own_spans: dict[int, list[int]] = defaultdict(list)
            own_names: dict[int, set[str]] = defaultdict(set)
            for tables, holders in searches:
                starts, which = tables.search(words.codes, words.offsets)
                texts_of = np.searchsorted(words.offsets, starts, side="right") - 1
                for text, start, pattern in sorted(zip(texts_of.tolist(), starts.tolist(), which.tolist(), strict=True)):
                    start -= int(words.offsets[text])
                    known, end = own_spans[text], start + tables.length
                    if known and known[-2] <= start <= known[-1]:
                        known[-1] = max(known[-1], end)
                    else:
                        known += [start, end]
                    own_names[text].update(holders[pattern])
            n_words += np.diff(words.offsets).tolist()
            spans += [own_spans.get(i, []) for i in range(len(offsets) - 1)]
            names += [sorted(own_names.get(i, ())) for i in range(len(offsets) - 1)]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
            ["n_words", "spans", "items"])
    return find


def _covered(spans: pa.Array) -> pa.Array:
    """How many words lie in at least one of the spans (start, end, start, end, ...)."""
    counts = []
    for flat in spans:
        values, total, reached = flat.as_py() or [], 0, 0
        for start, end in sorted(zip(values[::2], values[1::2], strict=True)):
            total += max(0, end - max(start, reached))
            reached = max(reached, end)
        counts.append(total)
    return pa.array(counts, pa.int64())


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 13, min_share: float = 0.05,
                       block_bytes: int = 16 << 20) -> DataFrame:
    """Documents with the benchmark items whose word windows occur in them.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    in lower case.  A benchmark item counts by its windows of ``window`` words,
    or as a whole if it is shorter.  Returns ``row`` (all columns as they
    came), ``n_words``, ``n_hit`` (words inside any occurrence), ``items``
    (sorted ids as strings) and ``contaminated``: at least one word is hit and
    the hit words make up ``min_share`` or more.

    The benchmark is searched in blocks of about ``block_bytes`` of text, one
    after the other, so that the search tables of only one block exist at a
    time.  The hits of all but the last are stored by the digest of the text;
    a benchmark of one block needs no shuffle.  Null and empty texts have no words.  Items without an id
    or words are left out, repeated items count once, and an empty benchmark
    hits nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = packed(docs)
    text = F.col("row").getField(text_col)

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        find = _finder([tuple(r) for r in part.collect()], window).asNondeterministic()  # Else a filter would search again.
        return found.select("row", find(text).alias("found"))

    stored = [keep(search(block).where("size(found.items) > 0").select(F.sha2(text, 256).alias("digest"), "found.spans", "found.items")
                   .dropDuplicates(["digest"]), "benchmark_hits") for block in range(blocks - 1)]
    found = search(blocks - 1)
    spans, names = F.col("found.spans"), F.col("found.items")
    if stored:
        hits = reduce(DataFrame.unionByName, stored).groupBy("digest").agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        found = found.join(hits, F.sha2(text, 256) == F.col("digest"), "left")
        spans, names = (F.concat(c, F.coalesce(more, F.array().cast(kind))) for c, more, kind in
                        ((spans, "more_spans", "array<bigint>"), (names, "more_items", "array<string>")))
    found = found.select("row", F.col("found.n_words").alias("n_words"), F.arrow_udf(_covered, "bigint")(spans).alias("n_hit"),
                         F.array_sort(F.array_distinct(names)).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= min_share * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they came."""
    return mark_contamination(docs, benchmark).where("not contaminated").select("row.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words hit by the benchmark, the items found, and the verdict."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, sf_dir, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
