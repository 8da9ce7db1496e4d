"""Accounts JSON export: validation, typed parsing, schema inference, profiling.

Input rows carry ``line_id`` and ``body`` (one JSON document per row, possibly
pretty-printed over several lines).  Everything runs as built-in JSON and
VARIANT expressions plus grouped counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.jsondocs import is_one_json_object, json_members, json_value_type, with_json_fields

# Declared columns of an account record and their types, in name order (what
# inference over a full export yields: drifting numeric ids and ages are text).
ACCOUNT_JSON_SCHEMA = (
    "account_number STRING, address STRING, age STRING, balance DOUBLE, city STRING, "
    "email STRING, employer STRING, firstname STRING, gender STRING, lastname STRING, "
    "phone STRING, state STRING"
)
ACCOUNT_COLUMNS = tuple(part.strip().split(" ")[0] for part in ACCOUNT_JSON_SCHEMA.split(","))


def parse_account_json_strings(rows: DataFrame, schema: str = ACCOUNT_JSON_SCHEMA) -> DataFrame:
    """The other columns of ``rows``, valid and the typed columns; an invalid body gives all nulls."""
    return with_json_fields(rows, StructType.fromDDL(schema))


def account_json_quarantine(rows: DataFrame) -> DataFrame:
    """Rows whose body is not exactly one JSON object, unchanged."""
    return rows.where(~is_one_json_object(F.col("body"))).select("line_id", "body")


_VALUE_KINDS = ("string", "double", "bigint", "boolean", "array", "struct")


def _kind_flags():
    """Per-key aggregates: whether any value of the key had each kind."""
    return [F.max((F.col("t") == t).cast("int")).alias(t) for t in _VALUE_KINDS]


def _field_type() -> Column:
    """The inferred type of a key from its kind flags."""
    numeric_only = (F.col("boolean") + F.col("array") + F.col("struct")) == 0
    single_kind = (F.col("boolean") + F.col("array") + F.col("struct") + F.greatest("double", "bigint")) == 1
    return (
        F.when(F.col("string") == 1, "string")
        .when(numeric_only & (F.col("double") == 1), "double")
        .when(numeric_only & (F.col("bigint") == 1), "bigint")
        .when(single_kind & (F.col("boolean") == 1), "boolean")
        .when(single_kind & (F.col("array") == 1), "array")
        .when(single_kind & (F.col("struct") == 1), "struct")
        .otherwise("string")
    )


def infer_json_schema(rows: DataFrame) -> DataFrame:
    """One row per top-level key of the valid bodies and its inferred type.

    Every body counts.  A key is 'string' if any value is text or if it only
    ever holds null; otherwise 'double' if any number has a fraction or an
    exponent, else 'bigint'; 'boolean', 'array' and 'struct' as found; keys
    whose values disagree otherwise widen to 'string'.  The per-key type
    flags are aggregated partially in each task, so only one small row per key
    and task is shuffled.
    """
    valid = rows.where(is_one_json_object(F.col("body")))
    pairs = valid.select(
        F.explode(json_members(F.col("body"))).alias("field", "value")
    ).select("field", json_value_type(F.col("value")).alias("t"))
    return pairs.groupBy("field").agg(*_kind_flags()).select("field", _field_type().alias("type"))


def schema_and_invalid_count(rows: DataFrame) -> DataFrame:
    """Inferred schema and number of invalid bodies from ONE pass over the bodies.

    Rows ``(field, type, invalid_bodies)``: one per top-level key of the valid
    bodies, typed as in :func:`infer_json_schema` (invalid_bodies 0), plus, when
    any body is invalid, one row with a null field and type whose
    invalid_bodies counts them.  Each valid body contributes its (key, kind)
    pairs and each invalid body one marker pair to a single grouped
    aggregation, combined partially inside each task; the result holds one
    row per distinct key, small enough to read on the driver.
    """
    body = F.col("body")
    entries = F.map_entries(json_members(body))
    key_kinds = F.transform(
        entries, lambda e: F.struct(e["key"].alias("field"), json_value_type(e["value"]).alias("t"))
    )
    marker = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("t")))
    pairs = rows.select(
        F.inline(F.when(is_one_json_object(body), key_kinds).otherwise(marker))
    )
    grouped = pairs.groupBy("field").agg(
        *_kind_flags(), F.count_if(F.col("t") == "invalid").alias("invalid_bodies")
    )
    return grouped.select(
        "field",
        F.when(F.col("field").isNotNull(), _field_type()).alias("type"),
        "invalid_bodies",
    )


def record_frequencies(typed: DataFrame, columns=ACCOUNT_COLUMNS) -> DataFrame:
    """Occurrences of each distinct record over ``columns`` (null equals null)."""
    return typed.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))


@dataclass
class JsonProfile:
    """Result of :func:`profile_account_json`."""

    schema: DataFrame
    invalid_bodies: DataFrame
    records: DataFrame


def profile_account_json(rows: DataFrame) -> JsonProfile:
    """Schema inferred over all valid bodies, the invalid count and record frequencies."""
    typed = parse_account_json_strings(rows)
    records = record_frequencies(typed.where(F.col("valid")))
    invalid = typed.agg(F.count_if(~F.col("valid")).alias("invalid_bodies"))
    return JsonProfile(schema=infer_json_schema(rows), invalid_bodies=invalid, records=records)
