"""Byte-pair encoding against the tokenizer library with the same ranks, and back again."""

from __future__ import annotations

import random

import pytest
import tiktoken

from kestrel.llm.byte_pairs import SPLIT, BytePairCoder, decode_ids, encode_and_decode, encode_texts, read_ranks
from kestrel.llm.jobs import read_rank_file


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})


def test_ids_equal_the_library(spark, ranks, library):
    texts = [None, "", " ", "We'll  see\n\n x\x00", "a\x1cb \x1c c\x85 d", "mañana 漢字 \U0001f600", "We'll  see\n\n x\x00"]
    table = spark.createDataFrame(list(enumerate(texts)), "ids_ long, text string")
    encoded = encode_texts(table, ranks)
    rows = decode_ids(encoded, ranks).collect()
    assert len(rows) == len(texts)
    assert {row.ids_: row for row in rows} == {row.ids_: row for row in encode_and_decode(table, ranks).collect()}
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_texts(table.limit(0), ranks).count() == 0


def test_null_and_unknown_ids_decode_to_nothing(spark, ranks):
    table = spark.createDataFrame([(1, None), (2, []), (3, [None, 10**9])], "n int, ids array<int>")
    assert [bytes(row.decoded) for row in decode_ids(table, ranks).collect()] == [b""] * 3


def test_random_and_very_long_words(ranks, library):
    coder, dice = BytePairCoder(ranks), random.Random(3)
    texts = ["".join(dice.choices("abcthe ing\n'sLM19,.é漢字ñ　", k=dice.randint(1, 80))) for _ in range(2000)]
    texts += ["".join(dice.choices("etaoinsh", k=size)) for size in (60, 66, 67, 131, 132, 133, 264, 265, 900, 5000)]
    texts += ["a" * 701, "ab" * 400, "漢" * 300, " " * 700]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
    assert len(coder.known) > 2000


def test_forgotten_words_keep_their_ids(ranks, library, monkeypatch):
    monkeypatch.setattr("kestrel.llm.byte_pairs.REMEMBERED", 2)
    coder = BytePairCoder(ranks)
    for text in ("orasco nuthed", "nuthed vella", "orasco vella tindor", "nuthed"):
        assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)
