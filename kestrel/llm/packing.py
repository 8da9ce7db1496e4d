"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence first give off full sequences.  What remains of
them is spread by Karmarkar-Karp differencing: every piece starts as a partial
partition of its own, and the two partitions with the largest imbalance are
merged, largest window against smallest, until one partition is left whose
windows are almost equal.  Tokens above the capacity move to further windows, so
the number of windows rises whenever the capacity is exceeded.

Each task packs the documents it reads, ``GROUP_PIECES`` at a time, so no text or
token is shuffled.  What does not fill a last sequence is cut into sequences whose
lengths are powers of two, which need no padding.

Defined results: a null or empty text is only the end token; repeated ids are
packed as separate documents; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.tables import slices
from kestrel.llm.tokens import TextEncoder

CAPACITY = 2048
GROUP_PIECES = 2048

Piece = tuple[int, int, int]
"""Document number, first token, number of tokens."""


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Split item numbers into ``windows`` groups whose sizes sum to almost the same."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    made = len(sizes)
    heap = []
    for item, size in enumerate(sizes):
        sums, groups = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], groups[0] = size, item
        heap.append((-size, item, sums, groups))
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, sums_a, groups_a = heapq.heappop(heap)
        _, _, sums_b, groups_b = heapq.heappop(heap)
        sums, a, b = sums_a + sums_b[::-1], groups_a, groups_b[::-1]
        both = np.flatnonzero((a >= 0) & (b >= 0))
        groups = np.maximum(a, b)
        groups[both] = made + np.arange(len(both))
        left.append(a[both])
        right.append(b[both])
        made += len(both)
        order = np.argsort(-sums, kind="stable")
        sums, groups = sums[order], groups[order]
        sums -= sums[-1]
        tie += 1
        heapq.heappush(heap, (-int(sums[0]), tie, sums, groups))
    parents = np.concatenate(left), np.concatenate(right)
    out = []
    for group in heap[0][3].tolist() if heap else []:
        items, open_groups = [], [group] if group >= 0 else []
        while open_groups:
            at = open_groups.pop()
            if at < len(sizes):
                items.append(at)
            else:
                open_groups += [int(side[at - len(sizes)]) for side in parents]
        out.append(items)
    return out


def _cut(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``tokens`` tokens of ``pieces``, and the rest."""
    taken = []
    for at, (doc, start, length) in enumerate(pieces):
        if length >= tokens:
            rest = [(doc, start + tokens, length - tokens)] if length > tokens else []
            return [*taken, (doc, start, tokens)] if tokens else taken, rest + pieces[at + 1 :]
        taken.append((doc, start, length))
        tokens -= length
    return taken, []


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Cut documents of these lengths into sequences of at most ``capacity`` tokens."""
    sequences, pieces = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        sequences += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            pieces.append((doc, whole, length - whole))
    pieces.sort(key=lambda piece: -piece[2])
    windows, spare = divmod(sum(length for _, _, length in pieces), capacity)
    extra, pieces = _cut(pieces, spare)
    if windows:
        for items in balanced_windows([length for _, _, length in pieces], windows):
            window, surplus = _cut([pieces[item] for item in items], capacity)
            sequences.append(window)
            extra += surplus
    left = sum(length for _, _, length in extra)
    while left:
        length = min(capacity, 1 << left.bit_length() - 1)
        sequence, extra = _cut(extra, length)
        sequences.append(sequence)
        left -= length
    return sequences


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_token: int = 1,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts, its ids, and its place in a sequence.

    ``tokenizer`` is the text of a tokenizer's JSON definition.  ``ids`` holds the
    piece's token ids as little-endian 32-bit integers; ``doc_tokens`` counts the
    document's tokens with its end token.  ``offset`` runs without gaps from 0 in
    each ``sequence_id``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        for names, tokens in _groups(batches, encoder, end_token):
            sequences = pack_lengths([len(ids) for ids in tokens], capacity)
            rows = [
                (doc, start, length, sequence + number, offset)
                for number, pieces in enumerate(sequences)
                for (doc, start, length), offset in zip(
                    pieces, np.cumsum([0] + [length for _, _, length in pieces]).tolist()
                )
            ]
            sequence += len(sequences)
            for at in range(0, len(rows), 1024):
                part = rows[at : at + 1024]
                doc, start, length, number, offset = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [
                        names.take(pa.array(doc)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array([tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in part], pa.binary()),
                        pa.array([len(tokens[d]) for d in doc], pa.int64()),
                        pa.array(number, pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return docs.select(id_column, text_column).mapInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _groups(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_token: int):
    """Ids and token arrays of about ``GROUP_PIECES`` documents at a time."""
    names, tokens = [], []
    end = np.array([end_token], encoder.dtype)
    for part in slices(batches):
        names.append(part.column(0))
        tokens += [np.concatenate((encoder.encode(text or ""), end)) for text in part.column(1).to_pylist()]
        if len(tokens) >= GROUP_PIECES:
            yield pa.chunked_array(names).combine_chunks(), tokens
            names, tokens = [], []
    if tokens:
        yield pa.chunked_array(names).combine_chunks(), tokens
