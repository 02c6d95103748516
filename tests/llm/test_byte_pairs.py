"""Byte-pair encoding against the tiktoken library. All texts are made up for the tests."""

import os
import random

import pytest
import tiktoken

pytest.importorskip("tidepool.llm")

from tidepool.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def some_texts():
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", " ", "\n", "\t", " ", "\x1c", "a", "é", "漢", "1", "²", "!", '"', "🙂", "'s", "'ll", "S", "r", "́"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    return [*texts, None, "", "'", "a" * 3000, "ab" * 4000, "漢字" * 700, "1" * 900, " " * 500, "<|endoftext|>", *texts[:3]]


def test_ids_and_bytes_equal_the_library(spark):
    texts = some_texts()
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    encoded = byte_pairs.encode_byte_pairs(docs, RANKS)
    found = {row.doc_id: row for row in byte_pairs.decode_byte_pairs(encoded, RANKS).collect()}
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=byte_pairs.BytePairs(RANKS).ranks, special_tokens={})
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (found[i].ids, found[i].n_tokens, bytes(found[i].decoded)) == (ids, len(ids), (text or "").encode())
        cuts = [0, *found[i].ends]
        assert [(text or "").encode()[a:b] for a, b in zip(cuts, cuts[1:])] == library.decode_tokens_bytes(ids)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one")], "doc_id long, text string")
    assert byte_pairs.encode_byte_pairs(docs.where("false"), RANKS).count() == 0
    broken = docs.selectExpr("doc_id", "cast(unhex('61FF62') as string) as text")
    row = byte_pairs.decode_byte_pairs(byte_pairs.encode_byte_pairs(broken, RANKS), RANKS).collect()[0]
    assert row.doc_id is None and bytes(row.decoded).decode() == "a�b"
    absent = spark.createDataFrame([(1, None, None), (2, [64], [1])], "doc_id long, ids array<int>, ends array<int>")
    assert [row.decoded for row in byte_pairs.decode_byte_pairs(absent, RANKS).collect()] == [None, b"a"]
