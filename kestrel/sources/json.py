"""JSON sources: JSON Lines files and strings, with schema inference over all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines files (one object per line).

    Without a schema, Spark infers one from every record (``samplingRatio``
    1.0) in a distributed pass; malformed lines are kept with null fields
    and their text in ``_corrupt_record`` when that column is in the schema.
    """
    reader = spark.read.option("samplingRatio", 1.0).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read files that each hold one JSON document or an array of documents,
    which may span many lines."""
    reader = spark.read.option("multiLine", "true").option("samplingRatio", 1.0)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
