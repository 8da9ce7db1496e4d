"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words.  A factorization machine also learns a
weight for each *pair* of terms, through short vectors per term, so that two
harmless words that are hostile together raise the score.

The model is fitted on the Spark driver from a bounded sample of labelled
documents (``max_training_documents``); every document is then scored in
parallel from its whole text.

Defined results: a null or empty text has no terms and gets the score of the
intercept; a document whose id is repeated is learnt and scored once for each row; labelled rows whose document is missing, and labels that are null,
are not used; when the labels do not hold both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import free_name, slices

TERM_BITS = 20
STEM_LETTERS = 5
MAX_TRAINING_DOCUMENTS = 20_000
CHUNK_CHARACTERS = 1_000_000

# Letters of scripts without spaces between words: Thai and Lao, Burmese, Khmer, East Asian.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xABFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


@dataclass
class Terms:
    """Sparse rows: row ``i`` has terms ``ids[starts[i]:starts[i+1]]``."""

    starts: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def rows(self, chosen: np.ndarray) -> Terms:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[chosen] - starts[:-1], sizes)
        return Terms(starts, self.ids[at], self.values[at])


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point: that of its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0])
    return codes


def _run_hashes(letters: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of ``sizes[i]`` letters from ``begin[i]`` on, order included."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    mixed = np.add.reduceat(letters[np.repeat(begin, sizes) + place] * powers[place], starts)
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def hashed_terms(texts: list[str]) -> Terms:
    """Hashed terms of each whole text, with dampened, length-normalised counts.

    Terms are whole words, stems (the first ``STEM_LETTERS`` letters of longer words),
    and pairs of neighbouring letters in scripts that put no spaces between words.
    """
    codes = _letter_codes()[np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "replace"), "<u4")]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    begin, sizes = edges[::2], edges[1::2] - edges[::2]
    stem = begin[sizes > STEM_LETTERS]
    unspaced = np.zeros(len(codes), bool)
    if codes.max(initial=0) >= UNSPACED[0][0]:
        for first, last in UNSPACED:
            unspaced |= (codes >= first) & (codes <= last)
    pair = np.flatnonzero(unspaced[:-1] & unspaced[1:])
    at = np.concatenate((begin, stem, pair))
    document = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), at, side="right")

    letters = (codes + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    letters ^= letters >> np.uint64(29)
    hashes = [
        _run_hashes(letters, begin, sizes),
        _run_hashes(letters, stem, np.full(len(stem), STEM_LETTERS)) + np.uint64(1 << 63),
        _run_hashes(letters, pair, np.full(len(pair), 2)) + np.uint64(1 << 62),
    ]
    shift = np.uint64(64 - TERM_BITS)
    keys = document << TERM_BITS | (np.concatenate(hashes) >> shift).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)

    row = keys >> TERM_BITS
    starts = np.searchsorted(row, np.arange(len(texts) + 1))
    weight = 1 + np.log(counts)
    norm = np.sqrt(np.bincount(row, weight**2, minlength=len(texts)))
    return Terms(starts, (keys & (1 << TERM_BITS) - 1).astype(np.int32), (weight / norm[row]).astype(np.float32))


def _row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row, zero for rows without terms."""
    total = np.zeros((len(starts) - 1, values.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        total[filled] = np.add.reduceat(values, starts[filled], axis=0)
    return total


@dataclass
class FactorizationMachine:
    """``bias + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j`` through a logistic link.

    ``slots`` maps a term id to its row of ``weights``: the linear weight, then
    the factors.  Row 0 is all zero and serves every term not learnt.
    """

    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def forward(self, slots: np.ndarray, terms: Terms):
        """Raw score of each row, with the weighted terms and their row sums."""
        weighted = self.weights[slots] * terms.values[:, None]
        sums = _row_sums(weighted, terms.starts)
        squares = _row_sums(weighted[:, 1:] ** 2, terms.starts)
        raw = self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares.sum(1))
        return raw, weighted, sums

    def score(self, terms: Terms) -> np.ndarray:
        raw = self.forward(self.slots[terms.ids], terms)[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_factorization_machine(
    terms: Terms,
    labels: np.ndarray,
    factors: int = 4,
    steps: int = 240,
    rate: float = 0.1,
    decay: float = 5e-5,
    batch: int = 512,
    positive_weight: float = 3.0,
    rare: int = 10,
    seed: int = 7,
) -> FactorizationMachine:
    """Adam on the logistic loss, in shuffled batches; repeatable for a seed.

    Terms in fewer than ``rare`` documents are not learnt.  A fifth of the
    rows is kept out of the fit and sets the intercept, so that 0.5 is the score
    that best separates the two labels.
    """
    rng = np.random.default_rng(seed)
    learnt = np.flatnonzero(np.bincount(terms.ids, minlength=1 << TERM_BITS) >= rare)
    slots = np.zeros(1 << TERM_BITS, np.int32)
    slots[learnt] = np.arange(1, len(learnt) + 1)
    weights = rng.normal(0, 0.05, (len(learnt) + 1, 1 + factors)).astype(np.float32)
    weights[:, 0] = 0
    weights[0] = 0
    positives = labels.sum()
    model = FactorizationMachine(float(np.log((positives + 1) / (len(labels) - positives + 1))), slots, weights)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    order = rng.permutation(len(labels))
    aside, order = order[: len(order) // 5], order[len(order) // 5 :]
    passes = np.concatenate([rng.permutation(order) for _ in range(-(-steps * batch // max(len(order), 1)))])
    for step in range(1, steps + 1):
        pace = rate * (1 - (step - 1) / steps)
        chosen = passes[(step - 1) * batch : step * batch]
        part, wanted = terms.rows(chosen), labels[chosen]
        own = slots[part.ids]
        raw, weighted, sums = model.forward(own, part)
        error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted
        error *= np.where(wanted == 1, positive_weight, 1.0) / len(chosen)
        row = np.repeat(np.arange(len(chosen)), np.diff(part.starts))
        push = error[row] * part.values
        gradient = decay * weights
        gradient[:, 0] += np.bincount(own, push, len(weights))
        for k in range(1, 1 + factors):
            gradient[:, k] += np.bincount(own, push * (sums[row, k] - weighted[:, k]), len(weights))
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        weights -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights[0] = 0
        model.bias -= pace * float(error.sum())
    model.bias -= _best_threshold(model, terms.rows(aside), labels[aside])
    return model


def _best_threshold(model: FactorizationMachine, terms: Terms, labels: np.ndarray) -> float:
    """Raw score in the middle of the gap that gives the best F1 over ``labels``."""
    if not labels.any():
        return 0.0
    raw = model.forward(model.slots[terms.ids], terms)[0]
    order = np.argsort(-raw)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    best = int(np.flatnonzero(f1 >= f1.max() - 1e-9)[-1])
    after = min(best + 1, len(order) - 1)
    return float(raw[order[best]] + raw[order[after]]) / 2


def _chunks(batches, column: int, limit: int = CHUNK_CHARACTERS):
    """Slices of Arrow batches whose texts together hold about ``limit`` characters at most."""
    for batch in slices(batches):
        texts = [text or "" for text in batch.column(column).to_pylist()]
        ends = np.cumsum([len(text) for text in texts])
        at = 0
        while at < len(texts):
            base = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(at, upto - at), texts[at:upto]
            at = upto


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> FactorizationMachine | None:
    """Fit on at most ``max_training_documents`` labelled documents, chosen by a hash of their id.

    ``None`` when the labels do not hold both kinds.
    """
    wanted = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_training_documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _chunks(batches, 1):
            terms = hashed_terms(texts)
            cut = terms.starts.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(2),
                    pa.ListArray.from_arrays(cut, terms.ids),
                    pa.ListArray.from_arrays(cut, terms.values),
                ],
                names=["id", "label", "ids", "values"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    found = (
        texts.join(F.broadcast(wanted), "id")
        .select("id", "text", "label")
        .mapInArrow(terms_of, f"id {id_type}, label int, ids array<int>, values array<float>")
        .toArrow()
        .combine_chunks()
        .sort_by("id")
    )
    kinds = found["label"].to_numpy().astype(np.float32)
    if len(set(kinds.tolist())) < 2:
        return None
    ids, values = found["ids"].combine_chunks(), found["values"].combine_chunks()
    sizes = ids.value_lengths().to_numpy()
    terms = Terms(
        np.concatenate(([0], np.cumsum(sizes))),
        ids.flatten().to_numpy().astype(np.int32, copy=False),
        values.flatten().to_numpy().astype(np.float32, copy=False),
    )
    return fit_factorization_machine(terms, kinds)


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine | None,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """All rows and columns of ``docs`` with a toxicity score from 0 to 1.

    The score column is named ``score_column``, with leading underscores when
    ``docs`` already has a column of that name.
    """
    name = free_name(docs, score_column)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            whole = [pa.RecordBatch.from_arrays([batch], names=["text"])]
            parts = [shared.value.score(hashed_terms(texts)) for _, texts in _chunks(whole, 0)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(name, score(F.col(text_column)))
