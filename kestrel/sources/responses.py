"""Saved responses of a search server: one JSON object per file, which may span lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_search_hits(spark: SparkSession, folder: str, fields: str, where: Column | None = None) -> DataFrame:
    """The documents that the responses under ``folder`` hold, each id once.

    ``fields`` declares the wanted fields besides ``_id``; the parser skips all others.  The
    condition ``where`` on them is applied before documents are compared by id.  A
    response is read by one task, and a damaged one stops the job, since nobody could
    tell which documents it held.
    """
    hit = StructType().add("_id", "string").add("_source", StructType.fromDDL(fields))
    schema = StructType().add("hits", StructType().add("hits", ArrayType(hit)))
    responses = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(folder)
    hits = responses.select(F.explode("hits.hits").alias("hit"))
    docs = hits.select("hit._id", "hit._source.*")
    if where is not None:
        docs = docs.where(where)
    return docs.dropDuplicates(["_id"])
