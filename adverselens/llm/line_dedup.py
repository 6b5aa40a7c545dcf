"""Drops lines that many documents repeat, keeping one document's copy."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from adverselens.llm.tables import keep, packed, read_table

_SPACE = b"\t\n\x0b\x0c\r "


def _long_lines(min_chars: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint, line: int>>")
    def long_lines(texts: pa.Array) -> pa.Array:
        ends, digests, numbers = [0], [], []
        for text in texts:
            for number, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                key = line.strip(_SPACE)
                if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                    digests.append(hashlib.blake2b(key.lower(), digest_size=16).digest())
                    numbers.append(number)
            ends.append(len(numbers))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        lines = pa.StructArray.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(numbers, pa.int32())], ["a", "b", "line"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
    return long_lines


def _stream_runs(min_documents: int, schema: pa.Schema):
    """Decide sorted occurrences in one pass.

    A run holds the occurrences of one line, the largest document first, which
    keeps the line.  Occurrences wait only until the run has ``min_documents``
    documents; from then on each further one is dropped as it comes.  The
    first and the last run of a partition may go on in its neighbours: what
    cannot be decided here leaves with the line's key, and one more row says
    how many documents this partition saw and which was the largest.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = top = current = None
        waiting: list[tuple] = []
        out: list[tuple] = []
        documents, opening = 0, True
        for batch in batches:
            for *line_key, id_, version, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                document = (id_, version)
                if key != line_key:
                    if opening and key is not None:
                        out.append((*top, None, *key, documents))
                        opening = False
                    key, top, current, waiting, documents = line_key, document, document, [], 1
                elif current != document:
                    current, documents = document, documents + 1
                    if documents == min_documents and not opening:
                        out.extend((*row, None, None, None) for row in waiting)
                        waiting = []
                if opening:
                    out.append((*document, line, *key, None))
                elif documents >= min_documents:
                    out.append((*document, line, None, None, None))
                elif document != top:
                    waiting.append((*document, line))
            if len(out) >= 20000:
                yield _batch(out, schema)
                out = []
        if key is not None:
            out.append((*top, None, *key, documents))
            out.extend((*row, *key, None) for row in waiting)
        if out:
            yield _batch(out, schema)
    return stream


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _bitmaps(dropped: pa.Array) -> pa.Array:
    """Compressed bitmap of the lines to keep, in whole bytes up to the last dropped one."""
    bitmaps = []
    for lines in dropped:
        positions = np.array(lines.as_py(), np.int64)
        bits = np.ones((positions.max() // 8 + 1) * 8, bool)
        bits[positions] = False
        bitmaps.append(zlib.compress(np.packbits(bits).tobytes()))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, totals, drops = [], [], []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        text, bitmap = text.as_py(), bitmap.as_py()
        total, dropped = (text or "").count("\n") + 1, 0
        if bitmap is not None:
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:total]
            stay = [line for line, bit in zip(lines, bits.tolist(), strict=False) if bit] + lines[len(bits):]
            text, dropped = "\n".join(stay), total - len(stay)
        kept.append(text)
        totals.append(total)
        drops.append(dropped)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``id, version, bitmap`` of each document that loses a line.

    Occurrences are range-partitioned by line, then document, so a line that
    a large share of all documents holds spreads over many partitions.  Only
    two summary rows per partition are joined back to settle the lines that
    cross a partition border.
    """
    occurrences = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                               F.explode(_long_lines(min_chars)(F.col(text_col))).alias("at"))
                   .select("at.a", "at.b", "id", "version", "at.line"))
    order = [F.col("a"), F.col("b"), F.col("id").desc(), F.col("version").desc()]
    schema = occurrences.select("id", "version", "line", "a", "b", F.lit(0).cast("long").alias("documents")).schema
    schema = StructType([StructField(f.name, f.dataType) for f in schema])
    decided = keep(occurrences.repartitionByRange(*order).sortWithinPartitions(*order, "line")
                   .mapInArrow(_stream_runs(min_documents, to_arrow_schema(schema)), schema), "line_runs")
    crossing = (decided.where("documents is not null").groupBy("a", "b")
                .agg(F.sum("documents").alias("total"), F.max(F.struct("id", "version")).alias("top"))
                .where(F.col("total") >= min_documents))
    settled = (decided.where("documents is null and a is not null")
               .join(F.broadcast(crossing), ["a", "b"])
               .where(~F.struct("id", "version").eqNullSafe(F.col("top"))))
    columns = ["id", "version", "line"]
    return (decided.where("documents is null and a is null").select(columns).unionByName(settled.select(columns))
            .groupBy("id", "version").agg(F.collect_list("line").alias("lines"))
            .select("id", "version", F.arrow_udf(_bitmaps, "binary")("lines").alias("bitmap")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents hold.

    A line counts by its text without outer ASCII white space and with A-Z in
    lower case, if that has at least ``min_chars`` characters.  The document
    with the largest id keeps its copies.  Returns ``row`` (all columns as
    they came), ``text`` (null stays null), ``n_lines`` before dropping and
    ``n_dropped``.

    A null or empty text is one empty line, which stays.  A row that repeats
    another's id and text counts once and gets the same result; rows that
    share an id but not the text count as two documents.  A null id is
    smaller than every other.  An empty table gives an empty result.
    """
    bitmaps = keep_bitmaps(docs.select(id_col, text_col), id_col, text_col, min_chars, min_documents)
    rows = packed(docs)
    text = F.col("row").getField(text_col)
    apply_bitmaps = F.arrow_udf(_apply_bitmaps, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    return (rows.join(bitmaps, F.col("row").getField(id_col).eqNullSafe(F.col("id"))
                      & (F.xxhash64(text) == F.col("version")), "left")
            .select("row", apply_bitmaps(text, F.col("bitmap")).alias("kept"))
            .select("row", "kept.text", "kept.n_lines", "kept.n_dropped"))


def without_repeated_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with their shortened texts in the columns they came with."""
    return drop_repeated_lines(docs, text_col=text_col).select(
        F.col("row").withField(f"`{text_col}`", F.col("text")).alias("row")).select("row.*")


def repeated_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, dropped lines, and the SHA-256 of the text that stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
