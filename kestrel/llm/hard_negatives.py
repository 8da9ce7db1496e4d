"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Vectors are dealt to shards by a hash of their id, and every shard gets a multiway
hyperplane tree.  A node picks a few split points and gives each row to the nearest one;
for every child it stores the smallest and the largest distance of its rows to each of
the sibling split points.  A search asks for scores within a window.  Seen from the
anchor such a window is an annulus, and a child whose distance ranges do not meet it is
passed over.  What remains is compared exactly in the leaves, for many anchors at once.

The first search finds each anchor's positives, the nearest rows of its own label.  Each
positive then gives a window of scores for the second one, among the other labels.

Largest inner product is turned into smallest distance by one more coordinate that gives
all vectors of a shard the same length.  Scores are inner products of the components in
whole steps of 1 / ``steps``; they are exact up to 2**53.

Defined results: rows whose id, label or vector is null, or whose vector is empty or holds
a null or non-finite number, take no part; of several rows with one id the one with the
smallest label and vector counts; vectors are only compared with those of their own
dimension; ties go to the smaller id; an anchor without positives, and a positive
without fitting negatives, has no rows; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise

SHARD_VECTORS = 16384
BLOCK_ANCHORS = 1024
SPLITS = 16
LEAF = 512
COMPARED = 1024

TREE = ("start", "end", "first", "count", "points", "near", "far")


def build_tree(rows: np.ndarray, splits: int = SPLITS, leaf: int = LEAF) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """An order of ``rows`` in which every node is one slice, and the tree's arrays.

    ``count`` children of a node start at number ``first``; ``points`` holds the split
    point of each node, ``near`` and ``far`` its rows' distances to all sibling points.
    """
    order = np.arange(len(rows))
    dice = np.random.default_rng(11)
    none = np.zeros(splits), np.full(splits, np.inf)
    nodes = [[0, len(rows), 0, 0, rows[0], *none]]
    at = 0
    while at < len(nodes):
        start, end = nodes[at][:2]
        own = rows[order[start:end]]
        points = np.unique(own[dice.permutation(len(own))[:splits]], axis=0) if len(own) > leaf else own[:1]
        if len(points) > 1:
            distance = _distances(own, points)
            child = distance.argmin(1)
            by_child = np.argsort(child, kind="stable")
            order[start:end] = order[start:end][by_child]
            nodes[at][2:4] = len(nodes), len(points)
            ends = np.searchsorted(child[by_child], np.arange(len(points) + 1))
            for number, point in enumerate(points):
                inside = distance[by_child[ends[number] : ends[number + 1]]]
                near, far = np.zeros(splits), np.full(splits, np.inf)
                if len(inside):
                    near[: len(points)], far[: len(points)] = inside.min(0), inside.max(0)
                nodes.append([start + ends[number], start + ends[number + 1], 0, 0, point, near, far])
        at += 1
    return order, {name: np.array(values) for name, values in zip(TREE, zip(*nodes))}


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = np.einsum("nd,nd->n", rows, rows)[:, None] + np.einsum("nd,nd->n", points, points) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def lift(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """``vectors`` with one more coordinate that makes them equally long, and the square of that length."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack((vectors, np.sqrt(squares.max() - squares))), float(squares.max())


def search_tree(
    index: dict[str, np.ndarray],
    asked: dict[str, np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    same_label: bool,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best scores in each window of each anchor, and their ids; -inf fills up.

    ``low`` and ``high`` have a row per anchor and a column per window.
    """
    best = np.full((*low.shape, count), -np.inf)
    ids = np.full(best.shape, np.iinfo(np.int64).max)
    vectors = asked["vectors"]
    flat = np.column_stack((vectors, np.zeros(len(vectors))))
    reach = np.einsum("qd,qd->q", vectors, vectors) + float(index["square"])
    blur = 1e-6 * np.sqrt(reach + float(index["square"])) + 1e-9
    low = low.copy()
    waiting = [(0, np.arange(len(vectors)), np.zeros((len(vectors), 0)))]
    while waiting:
        node, rows, distance = waiting.pop()
        outer = np.sqrt(np.maximum(reach[rows] - 2 * low[rows].min(1), 0)) + blur[rows]
        inner = np.sqrt(np.maximum(reach[rows] - 2 * high[rows].max(1), 0)) - blur[rows]
        near, far = index["near"][node, : distance.shape[1]], index["far"][node, : distance.shape[1]]
        meets = (near <= distance + outer[:, None]) & (far >= np.maximum(distance - outer[:, None], inner[:, None] - distance))
        rows = rows[meets.all(1)]
        first, children, end = index["first"][node], index["count"][node], index["end"][node]
        if not len(rows):
            continue
        if children:
            distance = _distances(flat[rows], index["points"][first : first + children])
            waiting += [(child, rows, distance) for child in range(first, first + children)]
            continue
        for start in range(index["start"][node], end, COMPARED):
            part = slice(start, min(start + COMPARED, end))
            scores = vectors[rows] @ index["vectors"][part].T
            fits = (asked["labels"][rows, None] == index["labels"][part]) == same_label
            fits &= asked["ids"][rows, None] != index["ids"][part]
            scores[~fits] = -np.inf
            for window in range(low.shape[1]):
                _keep(scores, index["ids"][part], rows, low[:, window], high[:, window], best[:, window], ids[:, window])
    return best, ids


def _keep(scores, names, rows, low, high, best, ids) -> None:
    """Merge the scores that lie in the anchors' windows into their best ones, and raise ``low`` to the last of these."""
    inside = (scores >= low[rows, None]) & (scores <= high[rows, None])
    hit = np.flatnonzero(inside.any(1))
    if not len(hit):
        return
    left = np.where(inside[hit], scores[hit], -np.inf)
    own, count = rows[hit], best.shape[1]
    found = [(best[own], ids[own])]
    for _ in range(min(count, left.shape[1])):
        at = left.argmax(1)[:, None]
        found.append((np.take_along_axis(left, at, 1), names[at]))
        np.put_along_axis(left, at, -np.inf, 1)
    value, name = (np.concatenate(side, 1) for side in zip(*found))
    name = np.where(np.isneginf(value), np.iinfo(np.int64).max, name)
    order = np.lexsort((name, -value), axis=1)[:, :count]
    best[own], ids[own] = np.take_along_axis(value, order, 1), np.take_along_axis(name, order, 1)
    low[own] = np.maximum(low[own], best[own, -1])


def _numbers(table: pa.Table, row: int, name: str, kind: str = "<f8") -> np.ndarray:
    return np.frombuffer(table[name][row].as_buffer(), kind)


def _search_shards(asked: DataFrame, index: DataFrame, shards: int, same_label: bool, count: int) -> DataFrame:
    """anchor_id, window, found_id and score of the best rows of every window (low, high) of every anchor."""
    blocks = -(-asked.count() // BLOCK_ANCHORS) or 1
    blocked = (
        asked.groupBy("dimension", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )

    def search(table: pa.Table) -> pa.Table:
        out = []
        for row in range(table.num_rows):
            width = table["dimension"][row].as_py()
            tree = {name: _numbers(table, row, name, "<i8") for name in ("ids", "labels", *TREE[:4])}
            tree |= {name: _numbers(table, row, name) for name in ("vectors", *TREE[4:], "square")}
            tree |= {"vectors": tree["vectors"].reshape(-1, width), "points": tree["points"].reshape(-1, width + 1)}
            tree |= {name: tree[name].reshape(-1, SPLITS) for name in ("near", "far")}
            block = table["asked"][row].values
            ids = block.field("id").to_numpy()
            vectors = block.field("vector").flatten().to_numpy().reshape(-1, width)
            own = {"ids": ids, "labels": block.field("label").to_numpy(), "vectors": vectors}
            windows = block.field("windows").to_pylist()
            # Anchors with fewer windows than others get empty ones.
            bounds = np.full((2, len(ids), max(map(len, windows))), [[[np.inf]], [[-np.inf]]])
            for number, given in enumerate(windows):
                for place, window in enumerate(given):
                    bounds[:, number, place] = window["low"], window["high"]
            best, found = search_tree(tree | {"square": tree["square"][0]}, own, *bounds, same_label, count)
            anchor, window, place = np.nonzero(best > -np.inf)
            out.append((ids[anchor], window, found[anchor, window, place], best[anchor, window, place].astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "window", "found_id", "score"), map(np.concatenate, zip(*out)))))

    found = (
        blocked.join(index, ["shard", "dimension"])
        .groupBy("shard", "dimension", "block")
        .applyInArrow(search, "anchor_id long, window long, found_id long, score long")
    )
    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels.

    A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's.  ``is_anchor`` is a condition on the columns of ``vectors``.  Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.
    """
    vector = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * steps).cast("double"))
    odd = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .where(~odd & (F.size(vector_column) > 0))
        .select(
            F.col(id_column).cast("long").alias("id"),
            F.struct(F.col(label_column).cast("long").alias("label"), vector.alias("vector")).alias("row"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select("id", "row.*", "is_anchor", F.size("row.vector").alias("dimension"))
    )
    rows = materialise(rows, "labelled-vectors")
    shards = -(-rows.count() // SHARD_VECTORS) or 1

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # In order of ids, the first of equal scores has the smallest id within a leaf.
        table = table.sort_by("id")
        numbers = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        lifted, square = lift(numbers)
        order, tree = build_tree(lifted)
        columns = {
            "ids": table["id"].to_numpy()[order],
            "labels": table["label"].to_numpy()[order],
            "vectors": numbers[order],
            "square": np.array([square]),
        } | tree
        packed = {name: [np.ascontiguousarray(values).tobytes()] for name, values in columns.items()}
        return pa.table({"shard": [key[0].as_py()], "dimension": pa.array([key[1].as_py()], pa.int32())} | packed)

    binaries = ", ".join(f"{name} binary" for name in ("ids", "labels", "vectors", "square", *TREE))
    index = materialise(
        rows.drop("is_anchor")
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .groupBy("shard", "dimension")
        .applyInArrow(build, f"shard long, dimension int, {binaries}"),
        "hyperplane-trees",
    )

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    anchors = rows.where("is_anchor").drop("is_anchor")
    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = _search_shards(anchors.withColumn("windows", everything), index, shards, True, positives)
    near = materialise(
        near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"),
        "positives",
    )
    # Whole numbers n with least * positive <= 100 * n <= most * positive.
    positive = F.col("positive_score")
    low = -F.floor(-positive * least_percent / 100)
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", window(low, F.floor(positive * most_percent / 100)).alias("w")))),
            lambda x: x["w"],
        ).alias("windows")
    )
    far = _search_shards(anchors.join(windows, "id"), index, shards, False, negatives)
    return far.join(
        near.withColumn("window", F.col("rank").cast("long") - 1).drop("rank"), ["anchor_id", "window"]
    ).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
