"""Record files of token ids against plain encoding, on small made-up texts with odd rows."""

import os
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from adverselens.llm import token_records
from adverselens.llm.checksums import crc32c, masked
from adverselens.session import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def specification():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def odd_texts():
    return {1: "Two words", 2: "", 3: None, 4: " \n\t ", 5: "ΟΔΟΣ ΟΔΟΣ, naïve café it's\r\n3.14 <|endoftext|> x y\x1cz ́a",
            6: "a" * 30_000, 7: "long text it's " * 20_000, 9: "Two words"}


def test_checksum_of_the_standard_example():
    assert crc32c(b"123456789") == 0xE3069283
    assert masked(0) == 0xA282EAD8


@pytest.mark.parametrize("words_apart", [True, False])
def test_files_give_back_every_document(spark, specification, words_apart):
    rows = [(i, text, 1) for i, text in odd_texts().items()] + [(9, "Two words", 2), (None, "no id", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part int")
    folder = new_run_dir(spark, "records")
    index = token_records.write_records(docs, folder, specification, end_id=1, words_apart=words_apart)
    got = token_records.with_starts(token_records.read_records(spark, folder), index).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)

    shuffled = [token_records.read_shuffled(spark, folder, seed).collect() for seed in (1, 1, 2)]
    assert shuffled[0] == shuffled[1] != shuffled[2]
    plain = token_records.read_records(spark, folder).collect()
    assert all(sorted(map(str, rows)) == sorted(map(str, plain)) for rows in shuffled)
    with pytest.raises(ValueError, match="not empty"):
        token_records.write_records(docs, folder, specification, end_id=1)


def test_each_record_stands_where_the_index_says(spark, specification):
    docs = spark.createDataFrame([(2, "b c"), (1, "a")], "doc_id long, text string")
    folder = new_run_dir(spark, "records")
    index = token_records.write_records(docs, folder, specification, end_id=1).collect()
    for row in index:
        path = os.path.join(folder.removeprefix("file:"), "records", row["file"])
        with open(path, "rb") as file:
            content = file.read()
        record = content[row["position"]:row["position"] + row["n_bytes"]]
        size, length_sum = struct.unpack_from("<QI", record)
        assert size == len(record) - 16 and length_sum == masked(crc32c(record[:8]))
        assert struct.unpack("<I", record[-4:])[0] == masked(crc32c(record[12:-4]))
    with open(path, "r+b") as file:  # damage made for the test
        file.seek(20)
        file.write(b"?")
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(spark, folder).collect()


def test_an_empty_table_gives_an_empty_index(spark, specification):
    folder = new_run_dir(spark, "records")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_records.write_records(docs, folder, specification, end_id=1).count() == 0
    assert token_records.read_records(spark, folder).count() == token_records.read_shuffled(spark, folder, 1).count() == 0
