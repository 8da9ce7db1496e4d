"""Distinct clients of any span of days, from one small summary per day.

A summary is a HyperLogLog sketch of the day's clients.  Sketches merge without loss, so
new lines, late ones included, are added to their day, and a week is the union of its
days; old log lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import weblogs
from kestrel.sources.snapshots import latest_snapshot, new_snapshot

# 2**14 registers of 8 bits: a standard error below one percent.
REGISTER_BITS = 14


def daily_summaries(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """log_date and ``clients``, a sketch of the clients seen on that day of the server's wall clock."""
    return weblogs.dated_clients(lines, strict_host).groupBy("log_date").agg(
        F.hll_sketch_agg("client", F.lit(REGISTER_BITS)).alias("clients")
    )


def add_lines(lines: DataFrame, folder: str, strict_host: bool = False) -> None:
    """Add the clients of new lines to the summaries stored in ``folder``."""
    spark = lines.sparkSession
    new, stored = daily_summaries(lines, strict_host), latest_snapshot(spark, folder)
    if stored is not None:
        both = new.unionByName(spark.read.parquet(stored))
        new = both.groupBy("log_date").agg(F.hll_union_agg("clients").alias("clients"))
    new.write.parquet(new_snapshot(folder))


def weekly_clients(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per stored day: its clients, and those of the ``days`` calendar days that end with it."""
    snapshot = latest_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"no summaries under {folder}")
    stored = spark.read.parquet(snapshot)
    spans = stored.select(
        F.explode(F.sequence("log_date", F.date_add("log_date", days - 1))).alias("log_date"), F.col("clients").alias("within")
    )
    weeks = spans.groupBy("log_date").agg(F.hll_sketch_estimate(F.hll_union_agg("within")).cast("double").alias("week_clients"))
    return stored.join(weeks, "log_date").select(
        "log_date", F.hll_sketch_estimate("clients").cast("double").alias("day_clients"), "week_clients"
    )
