"""Documents joined by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-grams overlap by at least ``similarity`` per
cent.  Under any fixed order of all n-grams, two such sets share one among the first
few of each set, its prefix.  Candidates come from prefixes under the order of rarity,
where common passages sort last, with bounds on size, position and the parity of the
n-grams in each of 256 hash classes.  Sets of many n-grams are split by hash into parts
small enough for these bounds to tell unrelated ones apart: if two sets are similar,
at least one of their parts is at least as similar.  Candidates that hang together form
a cluster.  Within it, pairs must also share a prefix under two hashed orders before the
sets themselves are compared, all pairs at once as a matrix of shared n-grams.  What
leaves a task is never a list of pairs, only for each set the smallest one that it hangs
together with.

Rarity is read from a table of counters over all documents, merged from all tasks.
Equal sets are one node of the join, so exact copies are never paired.  N-grams that
very many sets have in their prefix, and large clusters, are dealt to several tasks,
block against block.

Words are parted by ASCII white space and compared with ASCII letters in lower case;
words, n-grams and sets are told apart by 64-bit hashes.  Defined results: a text of
fewer words than an n-gram has is one n-gram as a whole; a null text, or one without
words, has no n-grams and links with nothing; rows without an id are left out; rows
with the same id count as links of one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise, slices

WORDS = 3
SIMILARITY = 90
COUNTERS = 1 << 22
SEGMENTS = 64
BLOCK_SETS = 4096
CLUSTER_BLOCK_SETS = 1024
CLUSTER_BLOCK_GRAMS = 1 << 21
MATRIX_COLUMNS = 4096
PARITY_CLASSES = 256
PART_GRAMS = 192
MIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = (np.uint64(0xD1B54A32D192ED03), np.uint64(0x2545F4914F6CDD1D))


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of ``text``."""
    parts = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    grams = np.full(len(hashes) - length + 1, np.uint64(length))
    for at in range(length):
        grams = (grams ^ hashes[at : at + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _needed(size, similarity: int):
    """Fewest n-grams that a set of this size shares with any set it links with."""
    return -(-size * similarity // 100)


def _fingerprint(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1


def _parities(grams: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Per part one bit for each hash class: whether the part has an odd number of n-grams there.

    Each bit in which two parts differ stands for at least one n-gram that only one has.
    """
    classes = part * PARITY_CLASSES + (grams & np.uint64(PARITY_CLASSES - 1)).astype(np.int64)
    number = np.bincount(classes, minlength=parts * PARITY_CLASSES)
    return np.packbits((number & 1).astype(bool)).view(np.int64).reshape(parts, -1)


def _part_numbers(size: int, similarity: int) -> list[int]:
    """Into how many parts a set is split, once for each number that a similar set may have."""
    fewest, most = (max(number // PART_GRAMS, 1).bit_length() - 1 for number in (_needed(size, similarity), size))
    return [1 << power for power in range(fewest, most + 1)]


def _prefixes(grams: np.ndarray, level: np.ndarray, parts: int, similarity: int) -> tuple[np.ndarray, ...]:
    """Positions of the n-grams in the prefixes of all parts, with part, size and place; and the parts' parities."""
    part = (grams // np.uint64(PARITY_CLASSES) & np.uint64(parts - 1)).astype(np.int64)
    sizes = np.bincount(part, minlength=parts)
    order = np.lexsort((grams, level, part))
    part_of = part[order]
    place = np.arange(len(grams)) - (np.cumsum(sizes) - sizes)[part_of]
    first = place <= (sizes - _needed(sizes, similarity))[part_of]
    return order[first], part_of[first], sizes[part_of[first]], place[first], _parities(grams, part, parts)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and fingerprint, and per task its n-gram counters in segments."""
    step = COUNTERS // SEGMENTS
    names = ["doc_id", "size", "node", "segment", "counts"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        id_kind = pa.null()
        for batch in slices(batches):
            id_kind = batch.column(0).type
            sizes, nodes = [], []
            for text in batch.column(1).to_pylist():
                grams = ngram_set(text, words)
                places, number = np.unique(_counter(grams), return_counts=True)
                counts[places] += number.astype(np.uint32)
                sizes.append(len(grams))
                nodes.append(_fingerprint(grams) if len(grams) else None)
            none = pa.nulls(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())],
                names=names,
            )
        for segment in range(SEGMENTS if counts.any() else 0):
            part = np.minimum(counts[segment * step : (segment + 1) * step], 0xFFFF).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1).cast(id_kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([segment], pa.int32()), pa.array([part.tobytes()])],
                names=names,
            )

    builders = 2 * docs.sparkSession.sparkContext.defaultParallelism
    return materialise(
        docs.coalesce(builders).mapInArrow(
            summarise, f"doc_id {id_type}, size long, node long, segment int, counts binary"
        ),
        "ngram-summaries",
    )


def _rarity(summaries: DataFrame) -> np.ndarray:
    """For each counter how far it exceeds the mean, in eighths of a power of two."""
    step = COUNTERS // SEGMENTS

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(column.to_pylist() for column in batch.columns)):
                part = np.frombuffer(counts, "<u2").astype(np.uint64)
                merged[segment] = merged[segment] + part if segment in merged else part
        for segment, counts in merged.items():
            above = np.maximum(counts.astype(float) - counts.mean(), 0)
            level = np.minimum(np.round(8 * np.log2(1 + above)), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "levels": [level.tobytes()]})

    merged = (
        summaries.where("segment is not null")
        .select("segment", "counts")
        .repartition(SEGMENTS, "segment")
        .mapInArrow(merge, "segment int, levels binary")
    )
    levels = np.zeros(COUNTERS, np.uint8)
    for row in merged.toLocalIterator():
        levels[row.segment * step : (row.segment + 1) * step] = np.frombuffer(row.levels, np.uint8)
    return levels


def _postings(docs: DataFrame, levels, words: int, similarity: int) -> DataFrame:
    """Prefix of each part of each distinct set under the order of rarity: gram, node, size, place, parities."""
    columns = ["gram", "node", "size", "place", *(f"parity_{at}" for at in range(PARITY_CLASSES // 64))]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches):
            found = []
            for text in batch.column(0).to_pylist():
                grams = ngram_set(text, words)
                node = _fingerprint(grams)
                if not len(grams) or node in seen:
                    continue
                seen.add(node)
                level = levels.value[_counter(grams)]
                for parts in _part_numbers(len(grams), similarity):
                    first, part, size, place, parities = _prefixes(grams, level, parts, similarity)
                    blocks = (np.exp2(level[first] / 8) / BLOCK_SETS).astype(np.int64) + 1
                    own = node % blocks
                    # A gram of several blocks goes to every cell that pairs its own block with another.
                    other = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    row, own = np.repeat(np.arange(len(first)), blocks), np.repeat(own, blocks)
                    cell = np.minimum(own, other) << 32 | np.maximum(own, other)
                    key = (grams[first][row] ^ np.uint64(parts - 1)) + cell.astype(np.uint64) * MIX
                    found.append((key.view(np.int64), np.full(len(row), node), size[row], place[row], *parities[part[row]].T))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found)], names=columns
                )

    return docs.select("text").mapInArrow(prefixes, ", ".join(f"{name} long" for name in columns))


def _pairs_of(rows: np.ndarray, similarity: int) -> np.ndarray:
    """Pairs of nodes that share a gram and may be similar enough; rows sorted by gram and size."""
    gram, node, size, place = rows[:4]
    parities = rows[4:]
    pairs = [np.zeros((2, 0), np.int64)]
    left = np.arange(len(gram))
    distance = 1
    while len(left):
        left = left[left + distance < len(gram)]
        right = left + distance
        near = (gram[left] == gram[right]) & (100 * size[left] >= similarity * size[right])
        left, right = left[near], right[near]
        shared = np.minimum(size[left] - place[left], size[right] - place[right])
        enough = (100 + similarity) * shared >= similarity * (size[left] + size[right])
        enough &= node[left] != node[right]
        one, other = left[enough], right[enough]
        # Of a negative number bitwise_count takes the absolute value, so the bits are counted unsigned.
        differing = (parities[:, one] ^ parities[:, other]).view(np.uint64)
        apart = np.bitwise_count(differing).sum(axis=0, dtype=np.int64)
        close = (100 + similarity) * apart <= (100 - similarity) * (size[one] + size[other])
        found = np.stack((node[one[close]], node[other[close]]))
        pairs.append(np.sort(found, axis=0))
        distance += 1
    return np.unique(np.concatenate(pairs, axis=1), axis=1)


def _smallest_reached(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Links (a, b) from each node of these pairs to the smallest node that it hangs together with."""
    nodes, at = np.unique(np.concatenate((one, other)), return_inverse=True)
    left, right = at[: len(one)], at[len(one) :]
    label = np.arange(len(nodes))
    while True:
        lowest = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, lowest)
        np.minimum.at(new, right, lowest)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[label[moved]]), pa.array(nodes[moved])], names=["a", "b"])


def _candidates(postings: DataFrame, similarity: int) -> DataFrame:
    """Links that hold together the nodes which pass the filters of the rarity order."""
    width = len(postings.columns)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((width, 0), np.int64)
        for batch in _columns(batches):
            rows = np.concatenate((rest, batch), axis=1)
            complete = np.searchsorted(rows[0], rows[0, -1])
            rest = rows[:, complete:]
            yield _smallest_reached(*_pairs_of(rows[:, :complete], similarity))
        yield _smallest_reached(*_pairs_of(rest, similarity))

    return (
        postings.repartition("gram").sortWithinPartitions("gram", "size").mapInArrow(join, "a long, b long").distinct()
    )


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield np.stack([column.to_numpy() for column in batch.columns])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(one) for one in sets])[order]
    grams = grams[order]
    del order
    first = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    del grams
    common = ~(first & np.append(first[1:], True)[: len(first)])
    owner, gram = owner[common], np.cumsum(first[common], dtype=np.int32) - 1
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(gram, (first, first + MATRIX_COLUMNS)))
        held = np.zeros((len(sets), min(MATRIX_COLUMNS, int(gram[-1]) + 1 - first)), np.float32)
        held[owner[part], gram[part] - first] = 1
        total += held @ held.T
    return total


def linked_sets(sets: list[np.ndarray], similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each two sets that share a prefix under every hashed order and are similar enough."""
    sizes = np.array([len(grams) for grams in sets])
    prefix = sizes - _needed(sizes, similarity) + 1
    able = ~np.eye(len(sets), dtype=bool)
    for order in ORDERS:
        able &= _shared([np.partition(s * order, k - 1)[:k] for s, k in zip(sets, prefix.tolist())]) > 0
    rows = np.flatnonzero(able.any(1))
    if not len(rows):
        return rows, rows
    shared = _shared([sets[row] for row in rows]).astype(np.int64)
    union = sizes[rows][:, None] + sizes[rows] - shared
    one, other = np.nonzero(np.triu(able[np.ix_(rows, rows)] & (100 * shared >= similarity * union), 1))
    return rows[one], rows[other]


def _links(docs: DataFrame, clusters: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (a, b) that hold together the similar documents of each cluster (doc_id, size, cluster)."""
    blocks = F.greatest(F.count("*") / CLUSTER_BLOCK_SETS, F.sum("size") / CLUSTER_BLOCK_GRAMS)
    sizes = clusters.groupBy("cluster").agg(F.ceil(blocks).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    others = F.filter(others, lambda other: (other != own) | (F.col("blocks") == 1))
    # Every two blocks of a cluster meet in one cell, where the sets of each also meet each other.
    cells = F.transform(others, lambda other: F.xxhash64("cluster", F.least(own, other), F.greatest(own, other)))
    placed = materialise(clusters.join(sizes, "cluster").select("doc_id", cells.alias("cells")), "cluster-cells")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams = [ngram_set(text, words).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(grams, pa.binary())], names=["doc_id", "cells", "grams"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, held = None, [], []
        for batch in slices(batches):
            for next_cell, doc, grams in zip(*(column.to_pylist() for column in batch.columns)):
                if next_cell != cell:
                    yield from linked(ids, held)
                    cell, ids, held = next_cell, [], []
                ids.append(doc)
                held.append(np.frombuffer(grams, "<u8"))
        yield from linked(ids, held)

    def linked(ids: list, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            rank = np.argsort(np.argsort(np.array(ids)))
            named = pa.array(sorted(ids))
            one, other = linked_sets(held, similarity)
            found = _smallest_reached(rank[one], rank[other])
            yield pa.RecordBatch.from_arrays([named.take(found[0]), named.take(found[1])], names=["a", "b"])

    return (
        docs.join(placed, "doc_id")
        .mapInArrow(sets, f"doc_id {id_type}, cells array<long>, grams binary")
        .select(F.explode("cells").alias("cell"), "doc_id", "grams")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, f"a {id_type}, b {id_type}")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of the links (a, b)."""
    both = materialise(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    labels = materialise(
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "components",
    )
    while True:
        near = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        lowest = both.join(near, "other").groupBy("node").agg(F.min("near").alias("near"))
        stepped = materialise(
            labels.join(lowest, "node").select(
                "node", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved")
            ),
            "components",
        )
        if not stepped.where("moved").take(1):
            return labels
        above = stepped.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = materialise(
            stepped.join(above, "component").select("node", F.col("above").alias("component")), "components"
        )


def join_similar_documents(
    docs: DataFrame,
    words: int = WORDS,
    similarity: int = SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest id that links reach from the document, its own
    included.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    summaries = _summaries(docs, words)
    levels = docs.sparkSession.sparkContext.broadcast(_rarity(summaries))
    members = summaries.where("segment is null").select("doc_id", "size", "node")
    reps = materialise(
        members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("rep"), F.max("size").alias("size")),
        "distinct-sets",
    )
    clusters = connected_components(_candidates(_postings(docs, levels, words, similarity), similarity))
    clusters = clusters.join(reps, "node").select(
        F.col("rep").alias("doc_id"), "size", F.col("component").alias("cluster")
    )
    links = _links(docs, materialise(clusters, "clusters"), words, similarity)
    components = connected_components(links).withColumnRenamed("node", "rep")
    placed = materialise(
        reps.join(components, "rep", "left").select("node", F.coalesce("component", "rep").alias("component")),
        "set-components",
    )
    return members.join(placed, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
