"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each document's hash.  Several
entries may point to one shard: a shard that holds too many bytes is split on one
more bit, and only that one, until every shard fits.  The directory itself is a
distributed table; when one of its entries is still too large, it is made anew
with more bits.

Rows that agree in id and text cannot be told apart by their hash and share a
shard.  Only a shard of nothing but such rows, or of one row longer than the
limit, can stay above it; it is marked ``oversized``.  Null ids and texts hash and
count like empty ones; an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import free_name, materialise

SHARD_BYTES = 32 << 20
SPARE_BITS = 8
MAX_BITS = 60


def _prefix(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document with its bytes of text, its shard and the shard's bytes.

    ``shard`` is the string of hash bits that all documents of the shard share.
    """
    rows, directory, bits = _placed(docs, max_bytes, id_column, text_column)
    return (
        rows.withColumn("entry", _prefix(F.col("hashed"), bits))
        .join(directory, "entry")
        .select("doc_id", "n_bytes", "shard", "shard_bytes", "oversized")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the whole rows to ``folder``, one subfolder of Parquet files per shard, and read them back.

    The rows gain ``shard``, ``shard_bytes`` and ``oversized``, as in :func:`assign_shards`.
    A shard of no hash bits, which holds the whole table, is in the subfolder of the null value.
    """
    _, directory, bits = _placed(docs, max_bytes, id_column, text_column)
    entry, *names = (free_name(docs, name) for name in ("entry", "shard_bytes", "oversized", "shard"))
    directory = directory.select("entry", "shard_bytes", "oversized", "shard").toDF(entry, *names)
    placed = docs.withColumn(entry, _prefix(F.xxhash64(id_column, text_column), bits)).join(directory, entry)
    # A shard is a range of entries, so each task writes to few shards and a large shard has several tasks.
    rows = placed.repartitionByRange(entry).select(*docs.columns, *names)
    rows.write.partitionBy(names[-1]).parquet(folder)
    written = docs.sparkSession.read.schema(rows.schema).parquet(folder)
    return written.withColumn(names[-1], F.coalesce(names[-1], F.lit(""))).select(rows.columns)


def _placed(docs: DataFrame, max_bytes: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, int]:
    """Hash and bytes of each document, the directory of shards, and the hash bits of its entries."""
    rows = materialise(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(id_column, text_column).alias("hashed"),
            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    first = max(0, (total // max_bytes).bit_length() - 1)
    bits = min(first + SPARE_BITS, MAX_BITS)
    while True:
        directory = materialise(_directory(rows, first, bits, max_bytes), "shard-directory")
        if bits == MAX_BITS or not directory.where("oversized and divisible").take(1):
            break
        bits = min(bits + SPARE_BITS, MAX_BITS)
    return rows, directory, bits


def _directory(rows: DataFrame, first: int, bits: int, max_bytes: int) -> DataFrame:
    """Entry of ``bits`` hash bits -> its shard, the shortest prefix from ``first`` bits on that fits."""
    entries = rows.groupBy(_prefix(F.col("hashed"), bits).alias("entry")).agg(
        F.sum("n_bytes").alias("entry_bytes"), (F.min("hashed") != F.max("hashed")).alias("divisible")
    )
    sizes = [
        F.struct(
            F.sum("entry_bytes")
            .over(Window.partitionBy(F.shiftrightunsigned("entry", bits - depth) if depth else F.lit(0)))
            .alias("held"),
            F.lit(depth).alias("depth"),
        )
        for depth in range(first, bits + 1)
    ]
    chosen = F.coalesce(F.get(F.filter("sizes", lambda size: size["held"] <= max_bytes), 0), F.element_at("sizes", -1))
    return (
        entries.withColumn("sizes", F.array(*sizes))
        .withColumn("size", chosen)
        .select(
            "entry",
            F.expr(f"substring(lpad(bin(entry), {bits}, '0'), 1, size.depth)").alias("shard"),
            F.col("size.held").alias("shard_bytes"),
            (F.col("size.held") > max_bytes).alias("oversized"),
            "divisible",
        )
    )
