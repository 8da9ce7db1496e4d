"""Operators that hash or remember words read every letter of a text."""

from __future__ import annotations

import os
import random

import pytest

from kestrel.llm.jobs import read_tokenizer
from kestrel.llm.tokens import TextEncoder
from kestrel.llm.toxicity import fit_toxicity_model, score_toxicity


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_remembered_words_have_the_tokenizers_ids(name, by_word):
    encoder, dice = TextEncoder(read_tokenizer(os.environ["TOKENIZER_DIR"], name), remembered=500), random.Random(2)
    assert encoder.by_word == by_word
    texts = ["".join(dice.choices("abcTHEİıßñÑé.,;'’19 \n-漢字́ǅſKΣς", k=dice.randint(0, 12))) for _ in range(20_000)]
    for text in [*texts, "İ.", "İ,", "İİ..", *texts[:2000]]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_toxicity_reads_words_to_their_ends(spark):
    # Texts and labels made up for this test: only the last letter of a long run tells them apart.
    dice = random.Random(1)
    fill = ["river", "stone", "of", "a", "light", "paper"]
    rows = [
        (n, " ".join([*dice.choices(fill, k=5), "unbrokenrunoflettersthatgoesonand" + "xy"[n % 2]]), n % 2) for n in range(400)
    ]
    rows += [(1000 + n, "語" * 20 + "甲乙"[n % 2], n % 2) for n in range(400)]
    docs = spark.createDataFrame([(n, text, 0.5) for n, text, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(n, label) for n, _, label in rows], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    odd = [None, "", "a", "x" * 300_000, "stone " * 50_000, *(text for _, text, _ in rows[:2] + rows[-2:])]
    table = spark.createDataFrame([(n % 8, text, 0.5) for n, text in enumerate(odd)], docs.schema)
    found = score_toxicity(table, model).collect()
    assert len(found) == len(odd) and all(0 <= row._score <= 1 and row.score == 0.5 for row in found)
    assert [row._score >= 0.5 for row in found[-4:]] == [False, True, False, True]
    assert found[0]._score == found[1]._score
    assert score_toxicity(table.limit(0), model).count() == 0
