"""Naming DataFrames as temporary views and querying them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` over it.

    The SQL text and the DataFrame API compile to the same optimized plan, so
    either can express a step; views are session-scoped and replaced on reuse.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def records_frame(spark, records, schema):
    """A DataFrame from local records (tuples or dicts) with an explicit schema,
    ready to be written to a collection; meant for small, hand-made inputs."""
    return spark.createDataFrame(records, schema)
