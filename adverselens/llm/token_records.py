"""Documents as token ids in length-delimited binary files, with an offset index for reads in any order.

A record file holds one record after another, framed as in TFRecord files:

    length of the data     8 bytes
    its masked CRC-32C     4 bytes
    data
    its masked CRC-32C     4 bytes

The data of a document are its id (8 bytes), 1 or 0 for whether it has one and
the bytes a token takes (2 bytes each), then its token ids.  All numbers are little-endian.
The documents stand in ascending order of their ids, over the files and within each.

Documents are dealt to files by ranges of ids, and each task streams its range to one file.  The index
has a row per record; it is written when all files are, so it names the files of finished tasks only.
"""

from __future__ import annotations

import os
import struct
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.checksums import crc32c, masked
from adverselens.llm.tables import quoted, read_table
from adverselens.session import new_run_dir

INDEX = "doc_id bigint, part int, file string, position bigint, n_bytes bigint, first_token bigint, n_tokens bigint"
RECORDS = "doc_id bigint, part int, first_token bigint, n_tokens bigint, ids binary"
HEAD = struct.Struct("<qHH")
# Distinct words whose ids a Python worker keeps; others are encoded each time.
KEPT_WORDS = 600_000
# Stands between words that are encoded together.
MARK = "\0"
# Characters that a task encodes together, and bytes that it reads before it passes records on.
PORTION = 2 << 20
FLUSH_BYTES = 8 << 20


class WordIds:
    """Token ids, as bytes, of texts whose words are encoded once each."""

    def __init__(self, tokenizer, kind):
        self.tokenizer, self.kind, self.known = tokenizer, kind, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        here = {word: self.known.get(word) for word in set().union(*split)}
        new = [word for word, ids in here.items() if ids is None]
        found = dict(zip(new, self.encoded(new)))
        here |= found
        if len(self.known) < KEPT_WORDS:
            self.known |= found
        return [b"".join(map(here.__getitem__, words)) for words in split]

    def encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded as one text with a mark between words."""
        mark = np.array(self.tokenizer.encode(MARK, add_special_tokens=False).ids, self.kind)
        ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ()
        if len(ends) != len(words) - 1:  # a word holds the mark
            return [np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes() for word in words]
        cuts, raw = (ends * ids.itemsize).tolist(), ids.tobytes()
        return [raw[start:end] for start, end in zip([0] + [cut + ids.itemsize for cut in cuts], cuts + [len(raw)])]


@lru_cache(maxsize=1)
def encoder(specification: str, words_apart: bool):
    """A function from texts to the bytes of their token ids, and the number type of an id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(specification)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    if words_apart:
        return WordIds(tokenizer, kind), kind
    return lambda texts: [np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes() for text in texts], kind


@lru_cache(maxsize=1 << 16)
def _length(n: int) -> bytes:
    length = struct.pack("<Q", n)
    return length + struct.pack("<I", masked(crc32c(length)))


def document(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """The data of one record."""
    return HEAD.pack(doc_id or 0, doc_id is not None, width) + ids


def framed(data: bytes) -> bytes:
    """One record of a record file."""
    return b"".join([_length(len(data)), data, struct.pack("<I", masked(crc32c(data)))])


def unframed(source, name: str) -> bytes | None:
    """The data of the record at which an open file stands, or None at its end; damage is an error."""
    length = source.read(12)
    if not length:
        return None
    data = source.read(struct.unpack_from("<Q", length)[0]) if length == _length(struct.unpack_from("<Q", length)[0]) else b""
    if len(data) < HEAD.size or source.read(4) != struct.pack("<I", masked(crc32c(data))):
        raise ValueError(f"{name}: damaged record")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, words_apart: bool = False) -> DataFrame:
    """Write the token ids of every whole ``text`` below a new folder and return the stored index.

    ``tokenizer`` is the content of a tokenizers file.  Each document ends
    with ``end_id``.  With ``words_apart``, which is right only for a
    tokenizer that drops white space and never looks past it, each distinct
    word is encoded once in a task.

    ``doc_id`` must be a number; rows without one come first, repeated rows
    are written each, a null text has the end id alone, other columns are left out.  An empty table gives an
    empty index.  A folder with files is an error.
    """
    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound and store.get_file_info(fs.FileSelector(root)):
        raise ValueError(f"{folder} is not empty")
    store.create_dir(f"{root}/records", recursive=True)

    def write(batches):
        encode, kind = encoder(tokenizer, words_apart)
        end = np.array([end_id], kind).tobytes()
        part, position, first = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tfrecord"
        store, root = fs.FileSystem.from_uri(folder)
        out = None
        for ids_here, texts in _portions(batches):
            out = out or store.open_output_stream(f"{root}/records/{name}")
            rows, records = [], []
            for doc_id, ids in zip(ids_here, encode(texts)):
                record = framed(document(doc_id, ids + end, kind.itemsize))
                n_tokens = len(ids) // kind.itemsize + 1
                rows.append((doc_id, part, name, position, len(record), first, n_tokens))
                position, first = position + len(record), first + n_tokens
                records.append(record)
            out.write(b"".join(records))
            yield _batch(rows, INDEX)
        if out:
            out.close()

    tie = F.xxhash64("text")
    dealt = (docs.select(quoted("doc_id").cast("bigint").alias("doc_id"), quoted("text").alias("text"))
             .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie))
    dealt.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    index = read_index(spark, folder)
    _drop_unfinished(index, folder)
    return index


def _portions(batches):
    """Ids and texts in lists of about ``PORTION`` characters, or of one longer text."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > PORTION:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _drop_unfinished(index: DataFrame, folder: str) -> None:
    """Delete the files that tasks of this write left when they failed or were run twice."""
    finished = {r["file"] for r in index.select("file").distinct().toLocalIterator()}
    store, root = fs.FileSystem.from_uri(folder)
    for found in store.get_file_info(fs.FileSelector(f"{root}/records")):
        if found.base_name not in finished:
            store.delete_file(found.path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: its document, file, place in the file, and tokens before it in the file."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _record(data: bytes, part: int, first: int) -> tuple:
    doc_id, has_id, width = HEAD.unpack_from(data)
    ids = np.frombuffer(data, f"<u{width}", offset=HEAD.size)
    return doc_id if has_id else None, part, first, len(ids), ids.astype("<u4").tobytes()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the order of their files, checked, with ``ids`` as 4-byte little-endian numbers.

    Each task reads whole files from start to end.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, name in zip(*(c.to_pylist() for c in batch.columns)):
                first, rows, waiting = 0, [], 0
                with store.open_input_stream(f"{root}/records/{name}", buffer_size=FLUSH_BYTES) as source:
                    while (data := unframed(source, name)) is not None:
                        rows.append(_record(data, part, first))
                        first, waiting = first + rows[-1][3], waiting + len(data)
                        if waiting > FLUSH_BYTES:
                            yield _batch(rows, RECORDS)
                            rows, waiting = [], 0
                yield _batch(rows, RECORDS)

    files = read_index(spark, folder).groupBy("part", "file").agg(F.count(F.lit(1)).alias("n")).select("part", "file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """All documents in an order drawn by ``seed``, as an epoch of training reads them.

    Only the index is shuffled; each record is then read from its place.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, waiting, opened = [], 0, {}
            for part, name, position, first in zip(*(c.to_pylist() for c in batch.columns)):
                if name not in opened:
                    if len(opened) >= 64:
                        opened.pop(next(iter(opened))).close()
                    opened[name] = store.open_input_file(f"{root}/records/{name}")
                opened[name].seek(position)
                rows.append(_record(unframed(opened[name], name), part, first))
                waiting += len(rows[-1][-1])
                if waiting > FLUSH_BYTES:
                    yield _batch(rows, RECORDS)
                    rows, waiting = [], 0
            yield _batch(rows, RECORDS)
            for source in opened.values():
                source.close()

    order = F.xxhash64(F.lit(seed), "file", "position")
    return (read_index(spark, folder).orderBy(order, "file", "position")
            .select("part", "file", "position", "first_token").mapInArrow(read, RECORDS))


def with_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Records with ``start``, the tokens of all documents before each, in place of the count within its file.

    One row per file, so few, goes through a single task.
    """
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (records.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids"))


def token_record_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids and describe each as its record file gives it back.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is over the ids as 4-byte little-endian numbers.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_run_dir(spark, "token_records")
    index = write_records(read_table(spark, sf_dir, "documents"), folder, tokenizer, end_id=1, words_apart=True)
    return (with_starts(read_records(spark, folder), index)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
