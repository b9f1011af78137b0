import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstar.llm import token_files
from marketstar.llm.bpe_codec import TrieEncoder, encode_texts
from marketstar.llm.merges import read_tokenizer
from marketstar.llm.token_counts import count_tokens
from marketstar.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files
from odd_texts import odd_texts


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    tokenizers = pytest.importorskip("tokenizers")
    return lambda name: tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, name))


def test_counts_equal_the_library(documents, library):
    texts = odd_texts()
    counted = {row["doc_id"]: row for row in count_tokens(documents(texts).withColumnRenamed("lang", "n_tokens")).collect()}
    byte_level = library("byte_bpe_50k.json")
    for i, text in enumerate(texts):
        assert counted[i]["n_tokens"] == len(byte_level.encode(text or "", add_special_tokens=False).ids), text
        assert counted[i]["n_bytes"] == len((text or "").encode())


def test_runs_without_a_break_and_new_letters_count_as_in_the_library(documents, library):
    rng = random.Random(3)
    letters = "".join(rng.choices("etaoinshrdlu", k=30000))
    texts = ["a" * 100000, "ab" * 30000, "-=" * 20000, letters, f"x {letters[:2000]} y {letters[5000:9000]}'s", "\U0001E5F9'ssa \U0001E5F1\U000105C0b"]
    counted = {row["doc_id"]: row["n_tokens"] for row in count_tokens(documents(texts)).collect()}
    byte_level = library("byte_bpe_50k.json")
    assert counted == {i: len(byte_level.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_ids_and_decoded_text_equal_the_library(documents, library):
    texts = odd_texts()
    encoded = {row["doc_id"]: row for row in encode_texts(documents(texts)).collect()}
    words = library("word_bpe_49k.json")
    for i, text in enumerate(texts):
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert encoded[i]["ids"] == ids, text
        assert encoded[i]["decoded"] == words.decode(ids, skip_special_tokens=False)


def test_latin_stretches_are_split_at_once_as_the_library_does(library, tokenizer_dir):
    rng = random.Random(9)
    letters = [chr(i) for i in (9, 13, *range(33, 127), *range(0xC0, 0x130), *range(0x131, 0x180))]
    stretches = letters + ["".join(rng.choices([*letters, "'s", "'RE", "<|endoftext|>"], k=rng.randint(2, 9))) for _ in range(5000)]
    encoder, words = TrieEncoder(read_tokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))), library("word_bpe_49k.json")
    encoder.splitter = None  # which takes one stretch at a time
    for stretch, ids in zip(stretches, encoder(stretches), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.encode(stretch, add_special_tokens=False).ids, stretch


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 63, 64, 65, 1000):
        ids = rng.integers(0, 1 << bits, count, dtype=np.uint64).astype(np.uint32)
        packed = pack_ids(ids, bits)
        assert packed.nbytes == 8 * -(-count * bits // 64)
        assert (unpack_ids(packed, count, bits) == ids).all()


def test_token_files_hold_all_documents_in_order(documents, library, scratch):
    texts = odd_texts()
    files = write_token_files(documents(texts, first_id=5).repartition(7), f"{scratch}/tokens")
    found = {row["doc_id"]: row for row in read_token_files(files).collect()}
    words, start = library("word_bpe_49k.json"), 0
    for i, text in enumerate(texts, 5):
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        want = (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(found[i]) == want
        start += len(ids)


def test_documents_of_one_id_are_written_in_order_of_their_texts(documents, scratch):
    texts = [f"{word} text" * (i + 1) for i, word in enumerate("dbca")]
    once = documents(texts).withColumn("doc_id", F.lit(7).cast("long"))
    read = lambda rows, name: sorted(tuple(r) for r in read_token_files(write_token_files(rows, f"{scratch}/{name}")).collect())
    assert read(once.repartition(4), "some") == read(once.orderBy(F.desc("text")).coalesce(1), "others")


def test_hadoop_addresses_of_s3_are_understood():
    system, path = token_files.open_folder("s3a://bucket/folder?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")


def test_token_file_reads_any_stretch(documents, scratch):
    files = write_token_files(documents(["word " * 90000, "other words"]).coalesce(1), f"{scratch}/tokens").collect()
    file = TokenFile(max(files, key=lambda row: row["n_ids"])["path"])
    everything = file.read(0, file.ids)
    for first, last in ((0, 1), (65535, 65537), (70000, 90000), (file.ids - 1, file.ids), (4, 4)):
        assert (file.read(first, last) == everything[first:last]).all()


def test_empty_tables(documents, scratch):
    none = documents([])
    assert count_tokens(none).count() == encode_texts(none).count() == 0
    assert read_token_files(write_token_files(none, f"{scratch}/tokens")).count() == 0
