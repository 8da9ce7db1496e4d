"""Finding passages of benchmark items in training documents.

A passage is a window of ``WINDOW_WORDS`` consecutive words of an item; an item with
fewer words is one window.  A document holds a window only if it holds all its words,
so it is enough to look where the window's rarest word occurs: words are ordered by
how often the documents use them, and each window is joined on the first one alone.
A candidate place must leave room for the whole window in the document, and is then
compared word for word.

Defined results: a null text, or one without words, holds nothing and is held by
nothing; equal items are reported each under its own id; an item without an id marks
words as hit and is not listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise
from kestrel.llm.words import words

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 200_000


def item_windows(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every window of every item: item_id and the window's words, joined by spaces."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        items.select(F.col(id_column).alias("item_id"), words(F.col(text_column)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.array_join(F.slice("words", F.col("start"), WINDOW_WORDS), " ").alias("window"))
        .distinct()
    )


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window with its length, its rarest word and that word's place."""
    placed = windows.select("window").distinct().select(
        "window", F.posexplode(F.split("window", " ")).alias("place", "word")
    )
    vocabulary = placed.select("word").distinct()
    used = docs.select(F.explode("words").alias("word")).groupBy("word").count()
    frequency = vocabulary.join(used, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("count"))
    return (
        placed.join(frequency, "word")
        .groupBy("window")
        .agg(F.min(F.struct("count", "word", "place")).alias("rarest"), F.count("*").cast("int").alias("length"))
        .where("rarest.count > 0")
        .select("window", "length", "rarest.word", "rarest.place")
    )


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the (start, length) spans, sorted by start."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("covered")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["start"] + span["length"]).alias("upto"),
            (
                done["covered"]
                + F.greatest(span["start"] + span["length"] - F.greatest(done["upto"], span["start"]), F.lit(0))
            ).alias("covered"),
        ),
    )
    return merged["covered"].cast("long")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document that holds a window: doc_id, n_hit words and the sorted item_ids as text."""
    worded = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(text_column)).alias("words"))
    windows = materialise(item_windows(items, item_id, text_column), "item-windows")
    keyed = materialise(_with_rarest_word(windows, worded), "keyed-windows")
    # Windows are broadcast in parts of a bounded size; a larger set takes more passes.
    parts = -(-keyed.count() // BROADCAST_WINDOWS) or 1
    places = worded.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.array_join(F.slice("words", start + 1, F.col("length")), " ") == F.col("window")
    found = [
        places.join(F.broadcast(keyed.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)), "word")
        .where(fits & same)
        .select("doc_id", start.alias("start"), "length", "window")
        for part in range(parts)
    ]
    hits = materialise(reduce(DataFrame.unionAll, found), "benchmark-hits")
    spans = hits.groupBy("doc_id").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "length")))).alias("n_hit")
    )
    held = (
        hits.select("doc_id", "window")
        .distinct()
        .join(windows, "window")
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return spans.join(held, F.col("doc_id").eqNullSafe(F.col("holder"))).drop("holder")
