"""Operators over document collections (``_id`` plus typed, possibly nested fields)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.functions.jsondocs import with_json_fields
from kestrel.functions.messages import message_event_time

# Severity at or below which a syslog level counts as an error (error,
# critical, alert, emergency).
ERROR_LEVEL = 3

# Field names of the all-text account projection, space-separated.
ACCOUNT_STRING_FIELDS = "accountNum balance firstname lastname age gender address"


def error_messages(level_column: str = "level") -> Column:
    """Default query predicate: severity error or worse; a null level never matches."""
    return F.col(level_column) <= F.lit(ERROR_LEVEL)


def count_documents(docs: DataFrame, name: str = "documents") -> DataFrame:
    """One row: the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias(name))


def key_documents_by_id(docs: DataFrame, id_column: str = "_id") -> DataFrame:
    """Each document wrapped in a one-entry map from its id to its fields."""
    fields = [c for c in docs.columns if c != id_column]
    return docs.select(F.create_map(F.col(id_column), F.struct(*fields)).alias("document"))


def first_document(docs: DataFrame, order_column: str = "_id") -> DataFrame:
    """The document with the smallest ``order_column``: a repeatable pick.

    Runs as a per-task top-1 followed by a merge of one row per task.
    """
    return docs.orderBy(F.col(order_column).asc_nulls_last()).limit(1)


def census_with_first(docs: DataFrame, order_column: str = "_id") -> DataFrame:
    """One row: document count and the smallest id, in a single aggregation."""
    return docs.agg(
        F.count(F.lit(1)).alias("documents"), F.min(order_column).alias("first_id")
    )


def first_element_field(array_column: str, field: str) -> Column:
    """``array[0].field``; null for a null or empty array or a null field."""
    return F.get(F.col(array_column), 0).getField(field)


def first_address_city(docs: DataFrame) -> DataFrame:
    """_id and the city of the first address, exact text."""
    return docs.select("_id", first_element_field("address", "city").alias("city"))


def documents_per_first_city(docs: DataFrame) -> DataFrame:
    """Documents per city of the first address; missing cities form one null group."""
    return (
        docs.select(first_element_field("address", "city").alias("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def project_string_fields(rows: DataFrame, names: str = ACCOUNT_STRING_FIELDS, body_column: str = "body") -> DataFrame:
    """line_id plus one nullable STRING column per space-separated name.

    For a body that is one JSON object, each column holds that key's value as
    text (numbers in their JSON text); a missing key, a null value or an
    invalid body gives null.
    """
    schema = StructType([StructField(name, StringType()) for name in names.split()])
    return with_json_fields(rows.select("line_id", body_column), schema, body_column).drop("valid")


def message_patterns(docs: DataFrame) -> DataFrame:
    """Per facility and message pattern: documents, errors, first and last time.

    A pattern is the message with every run of digits replaced by ``#``, so
    messages that differ only in their numbers count together.
    """
    return (
        docs.select(
            "facility",
            F.regexp_replace("message", "[0-9]+", "#").alias("pattern"),
            "level",
            message_event_time(F.col("timestamp")).alias("event_time"),
        )
        .groupBy("facility", "pattern")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(error_messages()).alias("errors"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
