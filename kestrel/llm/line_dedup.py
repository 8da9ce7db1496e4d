"""Removal of lines that repeat across documents.

A line counts as repeated when its key (stripped of white space at both ends, with
ASCII letters in lower case) occurs in at least two documents.  It then stays only
in the document with the smallest id.

Two Bloom filters are built over all lines, one of keys seen in some document and
one of keys seen in a second one.  Only lines that the second filter knows are
shuffled, as digests, to confirm the repeat exactly and find its first document.
False positives cost some shuffle and never change the result.

The filters grow with the number of lines, up to ``MAX_FILTER_BITS`` each; on
larger inputs more lines are sent for confirmation and the result stays the same.

Defined results: a null or empty text is one empty line; rows with the same id are
one document; rows without an id keep all their lines and do not count as places
where a line occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import free_name, materialise, slices

WHITE_SPACE = " \t\n\v\f\r"
MIN_KEY_CHARACTERS = 10
BITS_PER_LINE = 16
MIN_FILTER_BITS = 1 << 20
MAX_FILTER_BITS = 1 << 30
SEGMENTS = 64


def line_keys(text: str | None) -> list[bytes | None]:
    """The key of each line of ``text``; ``None`` for lines too short to count as repeats."""
    stripped = [line.strip(WHITE_SPACE) for line in (text or "").split("\n")]
    return [line.encode().lower() if len(line) >= MIN_KEY_CHARACTERS else None for line in stripped]


class BloomPair:
    """Which hashes were seen, and which of them more than once."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    @staticmethod
    def _places(hashes: np.ndarray, bits: int):
        for part in (hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)):
            place = part & np.uint64(bits - 1)
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    @classmethod
    def known(cls, filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in cls._places(hashes, len(filled) * 8):
            found &= filled[byte] & bit != 0
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes of which each stands for one document's line."""
        hashes, counts = np.unique(hashes, return_counts=True)
        again = hashes[(counts > 1) | self.known(self.once, hashes)]
        for filled, new in ((self.twice, again), (self.once, hashes)):
            for byte, bit in self._places(new, self.bits):
                np.bitwise_or.at(filled, byte, bit)


def repeated_filter(docs: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """Bloom filter that knows every line key held by at least two rows."""
    text = F.col(text_column)
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    bits = min(max(1 << (BITS_PER_LINE * lines).bit_length(), MIN_FILTER_BITS), MAX_FILTER_BITS)
    step = bits // 8 // SEGMENTS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = BloomPair(bits)
        for batch in slices(batches, 2048):
            hashes = [
                digest
                for text in batch.column(0).to_pylist()
                for digest in {xxhash.xxh3_64_intdigest(key) for key in line_keys(text) if key}
            ]
            seen.add(np.array(hashes, np.uint64))
        yield from _segments(seen.once, seen.twice, step)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
                if row["segment"] in merged:
                    before, repeated = merged[row["segment"]]
                    once, twice = once | before, twice | repeated | (once & before)
                merged[row["segment"]] = once, twice
        for segment, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "twice": [twice.tobytes()]})

    # A few builders per core: each holds one pair of filters, whatever the number of input splits.
    builders = 2 * docs.sparkSession.sparkContext.defaultParallelism
    merged = (
        docs.where(F.col(id_column).isNotNull())
        .select(text_column)
        .coalesce(builders)
        .mapInArrow(build, "segment int, once binary, twice binary")
        .repartition(SEGMENTS, "segment")
        .mapInArrow(merge, "segment int, twice binary")
    )
    filled = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        filled[row.segment * step : (row.segment + 1) * step] = np.frombuffer(row.twice, np.uint8)
    return filled


def _segments(once: np.ndarray, twice: np.ndarray, step: int) -> Iterator[pa.RecordBatch]:
    for segment in range(SEGMENTS):
        part = slice(segment * step, (segment + 1) * step)
        if once[part].any():
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([segment], pa.int32()),
                    "once": [once[part].tobytes()],
                    "twice": [twice[part].tobytes()],
                }
            )


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with three more: the kept text and two counts.

    ``kept_text`` holds the remaining lines, ``n_lines`` counts the lines before and
    ``n_dropped`` those removed.  The three names get leading underscores where
    ``docs`` already has such a column.
    """
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_filter(docs, id_column, text_column))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, keys = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = {key for key in line_keys(text) if key}
                owners += [row] * len(own)
                keys += own
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            found = np.flatnonzero(BloomPair.known(repeated.value, hashes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([owners[at] for at in found], pa.int64())),
                    pa.array([_digest(keys[at]) for at in found], pa.binary()),
                ],
                names=["id", "digest"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    held = materialise(
        docs.where(F.col(id_column).isNotNull())
        .select(id_column, text_column)
        .mapInArrow(suspects, f"id {id_type}, digest binary"),
        "suspected-lines",
    )
    first = materialise(
        held.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"),
        "repeated-lines",
    )
    losing = (
        held.join(first, "digest")
        .where("id > first")
        .groupBy(F.col("id").alias("losing_id"))
        .agg(F.collect_set("digest").alias("digests"))
    )

    @F.arrow_udf("struct<kept: string, lines: long, dropped: long>")
    def without(texts: pa.Array, digests: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for text, gone in ((text.as_py(), gone.as_py()) for text, gone in zip(texts, digests)):
            own = (text or "").split("\n")
            left = own
            if gone:
                gone = set(gone)
                left = [line for line, key in zip(own, line_keys(text)) if not key or _digest(key) not in gone]
            kept.append("\n".join(left))
            lines.append(len(own))
            dropped.append(len(own) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            names=["kept", "lines", "dropped"],
        )

    # Spark repeats a deterministic function for a later filter on its result, with a second Python process per task.
    without = without.asNondeterministic()
    columns = docs.columns
    names = [free_name(docs, name) for name in ("kept_text", "n_lines", "n_dropped")]
    joined = docs.alias("d").join(losing.alias("l"), F.col(f"d.`{id_column}`") == F.col("l.losing_id"), "left")
    result = joined.select("d.*", without(F.col(f"d.`{text_column}`"), F.col("l.digests")).alias("_result"))
    return result.select(
        *[f"`{name}`" for name in columns],
        *[F.col(f"_result.{part}").alias(name) for part, name in zip(("kept", "lines", "dropped"), names)],
    )
