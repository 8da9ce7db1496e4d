"""Nearest vectors by inner product, through a navigable small-world graph per shard.

Vectors are dealt to shards of about ``SHARD_VECTORS`` by a hash of their id.  Each
shard gets a hierarchical graph, stored as one flat neighbour array per layer.  A
block of queries walks the graphs of all shards, from the sparse top layer down to
the full one, and the shards' results are merged.  Scores are exact; which vectors
are found is approximate.

Largest inner product is turned into smallest distance by one more coordinate that
gives all vectors of a shard the same length.

Defined results: vectors that are null, empty, zero, or hold a null or non-finite
number take no part, nor do null ids; vectors are only compared with those of their
own dimension; equal vectors share one node of the graph and are all returned, with
ties going to the smaller id; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LINKS = 16
CANDIDATES = 48
BEAM = 96
WIDTH = 4


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of each row, largest first."""
    if count < scores.shape[1]:
        top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    else:
        top = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


def _layer(vectors: np.ndarray, nodes: np.ndarray, links: int) -> np.ndarray:
    """Neighbour array over all vectors for the layer that holds ``nodes``; -1 fills up.

    Each node picks neighbours that are closer to it than to those already picked,
    then the nearest of the others; links are made to run both ways.
    """
    own = vectors[nodes]
    count = min(CANDIDATES, len(nodes) - 1)
    flat = np.full((len(vectors), 2 * links), -1, np.int32)
    if count < 1:
        return flat
    source, target, order = [], [], []
    for at in range(0, len(nodes), 512):
        block = own[at : at + 512]
        scores = block @ own.T
        scores[np.arange(len(block)), at + np.arange(len(block))] = -np.inf
        near = _best(scores, count)
        score = np.take_along_axis(scores, near, 1)
        between = np.matmul(own[near], own[near].transpose(0, 2, 1))
        picked = np.zeros(near.shape, bool)
        for c in range(count):
            covered = (picked[:, :c] & (between[:, c, :c] > score[:, c, None])).any(1)
            picked[:, c] = ~covered
        place = np.argsort(~picked, axis=1, kind="stable")[:, :links]
        source.append(np.repeat(at + np.arange(len(block)), place.shape[1]))
        target.append(np.take_along_axis(near, place, 1).ravel())
        order.append(np.tile(np.arange(place.shape[1]), len(block)))
    source, target, order = map(np.concatenate, (source, target, order))
    ends = np.concatenate((source * len(nodes) + target, target * len(nodes) + source))
    ends, first = np.unique(ends, return_index=True)
    order = np.concatenate((order, order + links))[first]
    source, target = ends // len(nodes), ends % len(nodes)
    by_source = np.lexsort((order, source))
    source, target = source[by_source], target[by_source]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    kept = rank < 2 * links
    flat[nodes[source[kept]], rank[kept]] = nodes[target[kept]]
    return flat


def build_graph(vectors: np.ndarray, links: int = LINKS, seed: int = 7) -> list[np.ndarray]:
    """Neighbour arrays from the full layer up to the sparsest one."""
    lengths = np.einsum("nd,nd->n", vectors, vectors)
    level = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    even = np.column_stack((vectors, level)).astype(np.float32)
    heights = -np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(links)
    heights[0] = max(heights.max(), 1)
    return [_layer(even, np.flatnonzero(heights >= at), links) for at in range(int(heights[0]) + 1)]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Up to ``beam`` nearest vectors for each query, nearest first; -1 fills up."""
    rows = np.arange(len(queries))
    at = np.zeros(len(queries), np.int32)
    best = queries @ vectors[0]
    for layer in reversed(layers[1:]):
        moved = rows
        while len(moved):
            near = layer[at[moved]]
            scores = np.einsum("qd,qnd->qn", queries[moved], vectors[near])
            scores[near < 0] = -np.inf
            pick = scores.argmax(1)
            found = scores[np.arange(len(moved)), pick]
            better = found > best[moved]
            near, found, moved = near[np.arange(len(moved)), pick][better], found[better], moved[better]
            at[moved], best[moved] = near, found

    ids = np.full((len(queries), beam), -1, np.int32)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    ids[:, 0], scores[:, 0], open_[:, 0] = at, best, True
    seen[rows, at] = True
    active = rows
    while len(active):
        own = np.arange(len(active))[:, None]
        first = np.argsort(~open_[active], axis=1, kind="stable")[:, :WIDTH]
        chosen = np.where(open_[active][own, first], ids[active][own, first], -1)
        open_[active[:, None], first] = False
        near = np.where(chosen[:, :, None] >= 0, layers[0][chosen], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        new = np.einsum("qd,qnd->qn", queries[active], vectors[near])
        new[near < 0] = -np.inf
        both = np.concatenate((scores[active], new), 1)
        top = _best(both, beam)
        scores[active] = np.take_along_axis(both, top, 1)
        ids[active] = np.take_along_axis(np.concatenate((ids[active], near), 1), top, 1)
        fresh = np.concatenate((open_[active], near >= 0), 1)
        open_[active] = np.take_along_axis(fresh, top, 1)
        active = active[open_[active].any(1)]
    return ids


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each query row.

    Both tables have the same two columns; a query never finds the row with its own
    id.  Returns query_id, rank from 1, vec_id and score.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & _usable(F.col("vector"))
        )

    rows = usable(vectors).withColumn("dimension", F.size("vector"))
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        width = key[1].as_py()
        numbers = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        distinct, node = np.unique(numbers, axis=0, return_inverse=True)
        layers = build_graph(distinct)
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "dimension": pa.array([width], pa.int32()),
                "ids": [table["id"].to_numpy().tobytes()],
                "nodes": [node.astype(np.int32).tobytes()],
                "vectors": [distinct.tobytes()],
                "layers": [[layer.tobytes() for layer in layers]],
            }
        )

    index = materialise(
        rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .groupBy("shard", "dimension")
        .applyInArrow(
            build, "shard long, dimension int, ids binary, nodes binary, vectors binary, layers array<binary>"
        ),
        "vector-index",
    )
    asked = (
        usable(queries)
        .groupBy(F.size("vector").alias("dimension"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )

    def search(table: pa.Table) -> pa.Table:
        found = []
        for row in range(table.num_rows):
            ids, nodes = (
                np.frombuffer(table[name][row].as_buffer(), kind) for name, kind in (("ids", "<i8"), ("nodes", "<i4"))
            )
            width = table["dimension"][row].as_py()
            stored = np.frombuffer(table["vectors"][row].as_buffer(), "<f8").reshape(-1, width)
            layers = [np.frombuffer(x.as_buffer(), "<i4").reshape(len(stored), -1) for x in table["layers"][row].values]
            block = table["asked"][row].values
            asked = block.field("vector").flatten().to_numpy().reshape(-1, width)
            near = search_graph(stored.astype(np.float32), layers, asked.astype(np.float32))
            by_node = np.argsort(nodes, kind="stable")
            starts = np.searchsorted(nodes[by_node], np.arange(len(stored) + 1))
            for own, vector, hits in zip(block.field("id").to_pylist(), asked, near):
                hits = hits[hits >= 0]
                # Of equal vectors only the smallest ids can be among the nearest.
                sizes = np.minimum(np.diff(starts)[hits], count + 1)
                at = np.arange(sizes.sum()) + np.repeat(starts[hits] - np.cumsum(sizes) + sizes, sizes)
                scores = np.repeat(stored[hits] @ vector, sizes)
                names = ids[by_node[at]]
                order = np.lexsort((names, -scores))
                order = order[names[order] != own][:count]
                found.append((np.full(len(order), own), names[order], scores[order]))
        columns = [np.concatenate(part) for part in zip(*found)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    hits = (
        asked.join(index, ["shard", "dimension"])
        .groupBy("shard", "dimension", "block")
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
