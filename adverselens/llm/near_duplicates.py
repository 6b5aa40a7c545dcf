"""Exact near-duplicate groups by word shingles, found with PartEnum signatures."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.llm.components import connected_components
from adverselens.llm.tables import keep, quoted, read_table
from adverselens.llm.words import NON_SPACE, Words, mix, sequence_codes, text_blocks

#: Bits of a signature that name its size band, and one that marks the first partitioning of the band.
_BAND_BITS, _FIRST = 6, 1 << 6
#: A signature that more sets share gives no pairs by itself.
_COMMON = 16
#: Of large sets, the slice of the feature domain that holds about _SAMPLE features is cut into _PARTS parts.
#: Of these, over _LIKELY differ in one similar pair of 70,000 at the limit, over _MOST in one of a billion.
_SAMPLE, _PARTS, _LIKELY, _MOST = 120, 80, 50, 58
_SEED = np.uint64(0x9E3779B97F4A7C15)


class Band:
    """Sets of similar size, and how the feature domain is partitioned for them.

    Two sets that are similar enough and of which the smaller lies in the band
    differ in at most ``differing`` features, so of the parts that one of them
    fills, all but ``differing`` are the same in both.  Signatures are subsets of
    one part: larger subsets would need several times as many for the same guarantee.
    """

    def __init__(self, number: int, largest: int, similarity: Fraction, sample: bool):
        self.number, self.largest = number, largest
        self.whole = not sample or largest <= _SAMPLE
        self.differing = self.most = int(largest * (1 - similarity) / similarity)
        self.parts, self.slice = 2 * self.differing + 2, 2**64
        if not self.whole:
            self.differing, self.most, self.parts, self.slice = _LIKELY, _MOST, _PARTS, 2**64 * _SAMPLE // largest

    @cached_property
    def bounds(self) -> np.ndarray:
        """The last feature of each part."""
        return np.array([self.slice * i // self.parts - 1 for i in range(1, self.parts + 1)], np.uint64)

    def signatures(self, features: np.ndarray) -> list[np.ndarray]:
        """One signature for each part with features.

        A small set may fall into too few parts to guarantee a common one.  It
        is then partitioned again, until it falls into enough; every set does
        this in the same order, so two sets share the partitioning in which
        the first of them has enough.
        """
        found = []
        for attempt in count():
            if attempt:
                features = np.sort(mix(features + _SEED))
            sums = np.zeros(len(features) + 1, np.uint64)
            np.cumsum(mix(features ^ _SEED), out=sums[1:])
            ends = np.searchsorted(features, self.bounds, side="right")
            begins = np.concatenate(([0], ends[:-1]))
            filled = np.flatnonzero(ends > begins)
            parts = mix(sums[ends[filled]] - sums[begins[filled]] + mix(filled.astype(np.uint64) + np.uint64(1000 * attempt)))
            tag = self.number | (0 if attempt else _FIRST)
            found.append(parts << np.uint64(_BAND_BITS + 1) | np.uint64(tag))
            if len(filled) > self.differing or not self.whole:
                return found


def size_bands(similarity: Fraction, sample: bool = True) -> list[Band]:
    """Bands up to 100 million features; similar sets lie in the same band or in adjacent ones."""
    bands, largest = [], 0
    while largest < 10**8 and len(bands) < 1 << _BAND_BITS:
        largest = int((largest + 1) / similarity)
        bands.append(Band(len(bands), largest, similarity, sample))
    return bands


def shingle_sets(texts: pa.Array, size: int):
    """For each text, its distinct shingles as sorted codes; a shorter text is one shingle."""
    for _, data, offsets in text_blocks(texts):
        words = Words(data, offsets, NON_SPACE)
        runs = sequence_codes(words.codes, size)
        for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
            if last - first >= size:
                yield np.unique(runs[first:last - size + 1])
            else:
                yield sequence_codes(words.codes[first:last], last - first) if last > first else runs[:0]


def _signer(size: int, bands: list[Band]):
    limits = [band.largest for band in bands]

    def sign(texts: pa.Array) -> pa.Array:
        numbers, ends, signatures, total = [], [0], [], 0
        for features in shingle_sets(texts, size):
            own, emitted = int(np.searchsorted(limits, len(features))), [0, 0]
            if len(features):
                for at, band in enumerate(bands[max(0, own - 1):own + 1], 1 if own == 0 else 0):
                    signed = band.signatures(features)
                    emitted[at] = len(signed[0])
                    signatures += signed
                    total += sum(map(len, signed))
            ends.append(total)
            keys = (int(mix(x).sum(dtype=np.uint64).astype(np.int64)) for x in (features, features ^ _SEED))
            numbers.append((len(features), *keys, own, *emitted))
        values = np.concatenate(signatures).view(np.int64) if signatures else np.zeros(0, np.int64)
        columns = [pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)] or [pa.array([], pa.int64())] * 6
        return pa.StructArray.from_arrays(
            [*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
            ["n", "a", "b", "band", "below", "own", "signatures"])
    return F.arrow_udf(sign, "struct<n: bigint, a: bigint, b: bigint, band: bigint, below: bigint, own: bigint, "
                             "signatures: array<bigint>>")


def _linked(size: int, similarity: Fraction):
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(shingle_sets(left, size), shingle_sets(right, size), strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(common * similarity.denominator >= (len(a) + len(b) - common) * similarity.numerator)
        return pa.array(found, pa.bool_())
    return F.arrow_udf(linked, "boolean")


def _rare_pairs(members: DataFrame, hot: DataFrame, most: Column) -> DataFrame:
    """Pairs of nodes that share as many rare signatures as similar ones must."""
    rare = members.where(F.col("nodes") <= _COMMON)
    left, right = (rare.select("signature", F.col("node").alias(n), F.col("emitted").alias(f"{n}_emitted")) for n in "ab")
    first = F.col("signature").bitwiseAND(_FIRST) != 0
    pairs = (left.join(right, "signature").where("a < b").withColumn("band", _band("signature"))
             .groupBy("a", "b", "band").agg(F.count_if(first).alias("common"), F.count_if(~first).alias("later"),
                                            F.min("a_emitted").alias("a_emitted"), F.min("b_emitted").alias("b_emitted"))
             .where((F.col("later") > 0) | (F.col("common") > 0)))
    for n in "ab":
        pairs = pairs.join(hot.select(F.col("node").alias(n), "band", F.col("hot").alias(f"{n}_hot")), [n, "band"], "left")
    least = F.greatest(*[F.col(f"{n}_emitted") - F.coalesce(f"{n}_hot", F.lit(0)) for n in "ab"]) - most
    return pairs.where((F.col("later") > 0) | (F.col("common") >= least)).select("a", "b").distinct()


def _differences(size: int, similarity: Fraction):
    """Compares texts with a pivot: are they linked, and if not, in what must a similar text differ from the pivot too?

    Let two sets differ from the pivot in ``a`` and ``b`` features.  They differ
    from each other in ``a + b`` less twice the differences they share.  If the
    first is not linked to the pivot, they can only be similar when they share
    at least so many differences that one is among the first of each, in any
    order.  Features the pivot lacks come first, as fewer texts share those.
    ``sought`` has these first differences for a text without a link to the
    pivot, ``offered`` those for any partner of such a text.
    A partner that shares none of the ``added`` features has at most ``most``.
    """
    low, high = similarity.numerator, similarity.denominator

    def compare(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        linked, sought, offered, numbers = [], [], [], []
        for own, pivot in zip(shingle_sets(texts, size), shingle_sets(pivots, size), strict=True):
            added = np.setdiff1d(own, pivot, assume_unique=True)
            removed = np.setdiff1d(pivot, own, assume_unique=True)
            common, apart = len(own) - len(added), len(added) + len(removed)
            codes = mix(np.concatenate((added, removed)) + mix(pivot).sum(dtype=np.uint64)).view(np.int64)
            linked.append(common * high >= (common + apart) * low)
            shared = max(1, apart - len(own) * (high - low) // low)
            sought.append(codes[:0] if linked[-1] else codes[:apart - shared + 1])
            shared = (apart * (high + low) + (len(pivot) - len(own)) * (high - low)) // (2 * (high + low)) + 1
            offered.append(codes[:max(0, apart - shared + 1)])
            numbers.append((len(own), len(added), common * (high + low) // low - len(own)))
        columns = [pa.array([row[i] for row in numbers], pa.int64()) for i in range(3)]
        return pa.StructArray.from_arrays([pa.array(linked, pa.bool_()), _lists(sought), _lists(offered), *columns],
                                          ["linked", "sought", "offered", "size", "added", "most"])
    return F.arrow_udf(compare, "struct<linked: boolean, sought: array<bigint>, offered: array<bigint>, "
                                "size: bigint, added: bigint, most: bigint>")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows) if rows else [], pa.int64()))


def _pivot_links(members: DataFrame, needy: DataFrame, docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Links ``a, b`` that connect all similar nodes among those that share common signatures.

    Each node is compared with one pivot per signature, the node that has the
    most in common with others.  Similar nodes that are both linked to the pivot
    need no link of their own; the others meet in a difference from the pivot.
    """
    rest = (members.where(F.col("nodes") > _COMMON).withColumn("band", _band("signature"))
            .join(needy.select("node", "band", "weight"), ["node", "band"]).select("signature", "node", "weight"))
    pivots = rest.groupBy("signature").agg(F.max(F.struct("weight", "node")).getField("node").alias("pivot"))
    pairs = keep(rest.join(pivots, "signature").where("node != pivot").select("node", "pivot").distinct(), "pivots")
    texts, pivot_texts = (docs.join(pairs.select(F.col(n).alias("id")).distinct(), "id", "left_semi")
                          .select(F.col("id").alias(n), F.col("text").alias(f"{n}_text")) for n in ("node", "pivot"))
    compared = keep(pairs.join(texts, "node").join(pivot_texts, "pivot")
                    .select("node", "pivot", _differences(size, similarity)("node_text", "pivot_text").alias("found"))
                    .select("node", "pivot", "found.*"), "differences")
    seeking = compared.select(F.col("node").alias("a"), "added", "most", F.posexplode("sought").alias("position", "difference"))
    offering = compared.select(F.col("node").alias("b"), "size", F.explode("offered").alias("difference"))
    met = (seeking.join(offering, "difference").where("a != b and (position < added or size <= most)")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return (compared.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
            .unionByName(similar_pairs(met, docs, size, similarity)))


def _band(signature: str):
    return F.col(signature).bitwiseAND((1 << _BAND_BITS) - 1).cast("int")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """The pairs ``a, b`` whose texts in ``docs(id, text)`` are similar, by comparing their whole sets."""
    pairs = keep(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = keep(docs.join(nodes, "id", "left_semi"), "pair_texts")
    left, right = (texts.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .where(_linked(size, similarity)(F.col("text_a"), F.col("text_b"))).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.75, sample: bool = True) -> DataFrame:
    """``id, n_shingles, component`` of each document with an id.

    Words are runs without ASCII white space, A-Z in lower case.  Two texts
    are linked when the Jaccard similarity of their sets of word shingles is
    at least ``similarity``; the component is the smallest id that links
    reach.  Texts with equal sets are handled as one node.

    Signatures that few nodes share give their pairs.  A node with more such
    signatures than similar sets can differ in meets every similar node there.
    The others are compared with pivots, see :func:`_pivot_links`.

    Sets of over 120 shingles are signed by a sample of their features, which
    can miss a link close to the limit with a very small probability.  Without
    ``sample`` no link can be missed, for about one stored number per shingle.

    Null and empty texts have no shingles and stand alone.  Rows without an id
    are left out.  Rows that share an id count as one node with the links of
    all their texts.
    """
    similarity = Fraction(similarity).limit_denominator(10**6)
    bands = size_bands(similarity, sample)
    texts = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text")).where("id is not null")
    signed = keep(texts.select("id", _signer(shingle_words, bands)("text").alias("set")).select("id", "set.*"), "signatures")
    nodes = (signed.where("n > 0").groupBy("a", "b")
             .agg(F.min("id").alias("node"), F.first(F.struct("band", "below", "own", "signatures")).alias("set"))
             .select("node", "set.band", "set.below", "set.own", F.explode("set.signatures").alias("signature")))
    shared = nodes.groupBy("signature").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    members = keep(nodes.select("signature", "node", F.when(_band("signature") == F.col("band"), F.col("own"))
                                .otherwise(F.col("below")).cast("int").alias("emitted"))
                   .join(shared, "signature"), "shared_signatures")
    differing, most = (F.array(*[F.lit(getattr(band, n)) for band in bands])[F.col("band")] for n in ("differing", "most"))
    hot = keep(members.where(F.col("nodes") > _COMMON).groupBy("node", _band("signature").alias("band"))
               .agg(F.count_if(F.col("signature").bitwiseAND(_FIRST) != 0).alias("hot"),
                    F.min("emitted").alias("emitted"), F.sum("nodes").alias("weight")), "common_signatures")
    needy = hot.where(F.col("emitted") - F.col("hot") <= differing)
    links = (similar_pairs(_rare_pairs(members, hot, most), texts, shingle_words, similarity)
             .unionByName(_pivot_links(members, needy, texts, shingle_words, similarity)))
    components = connected_components(links)

    same = signed.where("n > 0").groupBy("a", "b").agg(F.min("id").alias("node"))
    return (signed.select("id", "n", "a", "b").join(same, ["a", "b"], "left").join(components, "node", "left")
            .groupBy("id").agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "node", "id")).alias("component")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, similarity: float = 0.75) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns stay as they are.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, similarity)
    others = groups.where("id != component").select(F.col("id").alias("_near_duplicate"))
    return docs.join(others, quoted(id_col) == F.col("_near_duplicate"), "left_anti")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: size of its shingle set and the smallest doc_id of its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
