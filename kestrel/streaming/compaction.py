"""Few, even files per day for the table that continuous ingest leaves in many small ones.

A compaction writes the whole table anew and then publishes a small list of the files it
has merged.  Readers take the compacted rows and those of all files that came later, so
every row is found exactly once, also while ingest goes on.  Nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.weblog_jobs import INGEST_SCHEMA, TYPED, TYPED_ACCESS_COLUMNS
from kestrel.sources.snapshots import latest_snapshot, new_snapshot

MAX_ROWS = 100_000
KEYS = ("kind", "log_date")


def _compacted(spark: SparkSession, table_dir: str) -> tuple[str | None, set[str]]:
    """Folder of the newest compaction and the files that it merged."""
    snapshot = latest_snapshot(spark, f"{table_dir}-compacted/merged")
    if snapshot is None:
        return None, set()
    rows = spark.read.parquet(snapshot).collect()
    return rows[0].folder, {row.file for row in rows}


def table_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed and quarantined rows of the ingested table, each once, with the ``file`` that holds them."""
    folder, merged = _compacted(spark, table_dir)
    ingested = spark.read.schema(INGEST_SCHEMA).parquet(table_dir)
    if folder is not None:
        later = sorted(set(ingested.inputFiles()) - merged)
        ingested = spark.read.schema(INGEST_SCHEMA).option("basePath", table_dir).parquet(*later) if later else None
    compacted = None if folder is None else spark.read.schema(INGEST_SCHEMA).parquet(folder)
    parts = [part.withColumn("file", F.col("_metadata.file_path")) for part in (compacted, ingested) if part is not None]
    return reduce(DataFrame.unionByName, parts)


def compact_table(spark: SparkSession, table_dir: str, max_rows: int = MAX_ROWS) -> None:
    """Rewrite the table with at most ``max_rows`` rows a file and about as few files as that allows.

    A day's rows are dealt evenly to as many writers as it needs files, so a busy day is
    written by many tasks and a quiet one by a single task.
    """
    rows = table_rows(spark, table_dir)
    # One row per day, and as many shuffle partitions as files: a task's share does not grow with the table.
    sizes = rows.groupBy(F.col("kind").alias("of_kind"), F.col("log_date").alias("of_date")).agg(
        F.ceil(F.count("*") / max_rows).alias("writers")
    )
    found = sizes.collect()
    files = max(1, sum(day.writers for day in found))
    sizes = spark.createDataFrame(found, sizes.schema)
    same_day = (F.col("kind") == F.col("of_kind")) & F.col("log_date").eqNullSafe(F.col("of_date"))
    writer = F.pmod(F.xxhash64("line_id", "log_file"), "writers").alias("writer")
    dealt = rows.drop("file").join(F.broadcast(sizes), same_day).select(*[name for name in rows.columns if name != "file"], writer)
    folder = new_snapshot(f"{table_dir}-compacted/rows")
    merged = {*rows.inputFiles()} | _compacted(spark, table_dir)[1]
    even = dealt.repartition(files, *KEYS, "writer").drop("writer")
    even.write.option("maxRecordsPerFile", max_rows).partitionBy(*KEYS).parquet(folder)
    listed = spark.createDataFrame([(folder, file) for file in sorted(merged)], "folder string, file string")
    listed.coalesce(1).write.parquet(new_snapshot(f"{table_dir}-compacted/merged"))


def file_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day of the typed table: its lines, its files, and the rows of the fullest one."""
    files = table_rows(spark, table_dir).where(F.col("kind") == TYPED).groupBy("log_date", "file").agg(F.count("*").alias("rows"))
    return files.groupBy("log_date").agg(
        F.sum("rows").alias("lines"), F.count("*").alias("files"), F.max("rows").alias("largest_file")
    )


def read_table_once(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed rows of the ingested table, compacted or not."""
    return table_rows(spark, table_dir).where(F.col("kind") == TYPED).select(*TYPED_ACCESS_COLUMNS)
