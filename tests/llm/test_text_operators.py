"""Operators on whole texts against brute force over small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import ngram_join
from kestrel.llm.decontamination import find_contamination
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.ngram_join import join_similar_documents
from kestrel.llm.packing import pack_documents, pack_lengths
from kestrel.llm.personal_data import find_personal_data
from kestrel.llm.sharding import assign_shards, write_shards
from kestrel.llm.toxicity import fit_toxicity_model, score_toxicity

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, kept_text string, score double"


def made_up_docs():
    """Invented texts with shared lines and passages, near copies, nulls, ties and a repeated row."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \n\n", "One", "one\ttwo", "ÉCOLE École école", "x" * 50_000]
    for _ in range(40):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        lines.insert(rng.randint(0, len(lines)), rng.choice([" A shared Line of text\r", "a shared line of text", passage]))
        texts += ["\n".join(lines)] * rng.choice([1, 1, 2])
        texts.append("\n".join(lines) + " " + rng.choice(vocabulary))
    rows = [(number, text, "own", 2.0) for number, text in enumerate(texts)]
    return rows + [rows[10], (None, "a shared line of text", None, None)], passage


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs()[0], SCHEMA)


def test_repeated_lines_stay_only_in_the_smallest_document(docs):
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                held[key(line)].add(doc)
    want = Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = [doc is not None and len(held[key(x)]) > 1 and doc != min(held[key(x)]) for x in lines]
        want[doc, "\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone)] += 1
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "kept_text", "score", "_kept_text", "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r._kept_text, r.n_lines, r.n_dropped) for r in out.collect()) == want


@pytest.mark.parametrize("max_bytes", [4000, 1 << 30])
def test_shards_hold_the_whole_rows(docs, scratch, max_bytes):
    folder = os.path.join(scratch, "shards")
    written = write_shards(docs, folder, max_bytes=max_bytes)
    assert written.columns == [*docs.columns, "shard_bytes", "oversized", "shard"]
    rows = written.collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(map(tuple, docs.collect()))
    labels = assign_shards(docs, max_bytes=max_bytes).collect()
    assert Counter((r.doc_id, r.shard, r.shard_bytes) for r in rows) == Counter((r.doc_id, r.shard, r.shard_bytes) for r in labels)
    assert sum(name.startswith("shard=") for name in os.listdir(folder)) == len({row.shard for row in rows})


@pytest.mark.parametrize("block_grams", [ngram_join.CLUSTER_BLOCK_GRAMS, 100])
def test_similar_documents_have_the_components_of_all_pairs(docs, monkeypatch, block_grams):
    monkeypatch.setattr(ngram_join, "CLUSTER_BLOCK_GRAMS", block_grams)
    rows = {row.doc_id: row.text for row in docs.collect() if row.doc_id is not None}
    sets = {}
    for doc, text in rows.items():
        words = re.findall("[^ \t-\r]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[doc]] == group[doc] for doc in group):
            break
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in join_similar_documents(docs).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize(("words", "similarity", "part_grams"), [(3, 90, ngram_join.PART_GRAMS), (5, 80, 20)])
def test_long_texts_with_several_replaced_words_are_linked(spark, monkeypatch, words, similarity, part_grams):
    monkeypatch.setattr(ngram_join, "PART_GRAMS", part_grams)
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        # Made-up text, and a copy with words replaced away from its ends.
        text = [f"w{rng.randrange(2000)}" for _ in range(rng.randint(100, 500))]
        copy = list(text)
        for at in rng.sample(range(10, len(text) - 10), rng.randint(1, len(text) // 60 + 1)):
            copy[at] = f"new{rng.randrange(2000)}"
        texts += [text, copy]
    sets = [{tuple(text[at : at + words]) for at in range(len(text) - words + 1)} for text in texts]
    want = {}
    for doc, grams in enumerate(sets):
        similar = (other for other in range(doc) if 100 * len(grams & sets[other]) >= similarity * len(grams | sets[other]))
        want[doc] = next((want[other] for other in similar), doc)
    assert sum(doc != component for doc, component in want.items()) > 40
    rows = spark.createDataFrame([(doc, " ".join(text)) for doc, text in enumerate(texts)], "doc_id long, text string")
    got = join_similar_documents(rows, words=words, similarity=similarity)
    assert {row.doc_id: row.component_id for row in got.collect()} == want


def test_benchmark_passages_are_found_word_for_word(spark, docs):
    passage = made_up_docs()[1]
    items = [(1, passage.upper().replace("É", "é")), (2, "one"), (3, None), (4, ""), (5, "never seen here"), (2, "one")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    want = {}
    for row in docs.where("doc_id is not null").collect():
        words, hit, found = split(row.text), set(), set()
        for item, text in items:
            own = split(text)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(str(item))
        if hit:
            want[row.doc_id] = (len(hit), sorted(found))
    found = find_contamination(docs.where("doc_id is not null"), spark.createDataFrame(items, "item_id long, text string"))
    assert {row.doc_id: (row.n_hit, row.item_ids) for row in found.collect()} == want and want


def test_personal_data_positions_and_learnt_contexts(spark):
    # Invented addresses and numbers, made up for this test.
    texts = [f"Mail é a.b{n}@x{n}.example.org now, hotline: +1 (555) 010-{n:04d} ok" for n in range(20)]
    texts += ["hotline: 555 010 7777 ok", "a@b.c_d@e.f 300.1.1.1 1.2.3.4.5.6.7.8, 4111 1111 1111 1111", None, "9" * 20_000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {row.doc_id: row for row in found.collect()}
    assert rows[3].base_spans == "email:7:26,phone:41:58" and rows[3].n_phone == 1
    assert rows[20].base_spans == "" and rows[20].spans == "phone:9:21"
    assert rows[21].base_spans == "email:0:5,email:5:11,ip:22:29,ip:30:37,card:39:58"
    assert rows[22].spans == rows[23].base_spans == ""


def test_very_many_addresses_in_one_text(spark):
    # Made-up addresses for the test.
    text = "".join(f"\U0001f600 a{at}@example.org" for at in range(16000))
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    want = ",".join(f"email:{match.start()}:{match.end()}" for match in re.finditer(pattern, text))
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.base_spans) == (16000, want)


def test_packing_gives_back_every_token(docs):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(definition)
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(rows, definition, capacity=256).collect()
    docs_of, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        docs_of[piece.doc_id].append((piece.start, piece.ids))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for row in rows.collect():
        ids = b"".join(ids for _, ids in sorted(docs_of[row.doc_id]))
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u4").tolist() == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 3000, 500).tolist()
    sizes = [sum(length for _, _, length in pieces) for pieces in pack_lengths(lengths)]
    assert sum(sizes) == sum(lengths)
    assert sum(2048 - size for size in sizes if size & (size - 1)) < 0.01 * sum(sizes)


def test_every_shard_fits_and_shares_its_prefix(docs):
    rows = assign_shards(docs.where("length(text) < 40000 or text is null"), max_bytes=4000).collect()
    held = Counter()
    for row in rows:
        held[row.shard] += row.n_bytes
    assert len(held) > 4 and max(held.values()) <= 4000
    assert all(held[row.shard] == row.shard_bytes for row in rows)
    shards = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))


def test_toxicity_learns_pairs_of_harmless_words(spark):
    rng = random.Random(5)
    filler = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)]
    rows = []
    for doc in range(1200):
        marks = [["group"], ["insult"], ["group", "insult"], []][doc % 4]
        text = rng.sample(filler, 12) + marks
        rng.shuffle(text)
        rows.append((doc, " ".join(text), int(len(marks) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = table.where("doc_id < 1000")
    scored = score_toxicity(table, fit_toxicity_model(train, train.select("doc_id", "toxic"))).where("doc_id >= 1000")
    right = sum((row.score >= 0.5) == bool(row.toxic) for row in scored.collect())
    assert right >= 190
    assert {r._score for r in score_toxicity(spark.createDataFrame([(1, None, "x", 1.0)], SCHEMA), None).collect()} == {0.0}


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert drop_repeated_lines(empty).count() == join_similar_documents(empty).count() == 0
    assert find_contamination(empty, items).count() == find_personal_data(empty).count() == assign_shards(empty).count() == 0
    assert write_shards(empty, os.path.join(scratch, "shards")).count() == 0
    assert fit_toxicity_model(empty, spark.createDataFrame([], "doc_id long, toxic int")) is None


def test_lines_are_dropped_once_however_the_result_is_filtered(spark):
    docs = spark.createDataFrame([(1, "a line of some length"), (2, "a line of some length\nother")], "doc_id long, text string")
    left = drop_repeated_lines(docs).where("n_dropped = 0 or trim(kept_text) != ''")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {(row.doc_id, row.kept_text) for row in left.collect()} == {(1, "a line of some length"), (2, "other")}
