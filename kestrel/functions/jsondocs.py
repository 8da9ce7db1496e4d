"""Column expressions for JSON text held in a string column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Strings and everything else that comes before a number, from the last match on.
_BEFORE = r'(?s)\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-]++'
_NUMBER = _BEFORE + r")*+)(-?[0-9][0-9.eE+-]*+)"
_FRACTION = _BEFORE + r"|-?[0-9]++(?![.eE]))*+)-?[0-9]++[.eE][0-9.eE+-]*+"

# A JSON string appended after the text under test; it must come back as the
# array's second element, which proves nothing followed the first value.
_END_MARK = "\u0001end"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_object(body: Column) -> Column:
    """True when the text is exactly one JSON object (it may span lines).

    The text is placed in an array followed by an end marker: Jackson must
    read exactly two elements and find the marker second, which rejects
    truncated text, stray characters (or a closing bracket) after the object
    and several values in a row.  The first non-blank character must open an
    object, which rules out bare arrays, scalars and empty text.  The strict
    parser must accept it too, which rejects single quotes, ``NaN`` and raw control
    characters in strings.  A key may be repeated.  Never null.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(',"\\u0001end"]'))
    two = F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))
    marker_second = F.coalesce(F.get_json_object(wrapped, "$[1]") == F.lit(_END_MARK), F.lit(False))
    opens_object = F.coalesce(body.rlike(r"^\s*\{"), F.lit(False))
    strict = F.from_json(wrapped, "array<string>", STRICT).isNotNull()
    return two & marker_second & opens_object & strict


def json_value_type(value: Column) -> Column:
    """Spark type name of one JSON value held as a VARIANT.

    'string', 'double' (a number with a fraction or exponent), 'bigint' (a
    whole number), 'boolean', 'array', 'struct', or null for a JSON null.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t == "BIGINT", "bigint")
        .when(t.startswith("DECIMAL") & t.endswith(",0)"), "bigint")
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), "double")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "struct")
        .otherwise("string")
    )


def with_json_validity(df: DataFrame, body_column: str = "body", keep=None) -> DataFrame:
    """``keep`` columns plus ``valid`` (:func:`is_one_json_object` of the body).

    The flag is materialised once per row behind a generator, so later filters
    on it and expressions guarded by it do not parse the body again.
    """
    keep = list(df.columns) if keep is None else list(keep)
    carried = keep if body_column in keep else keep + [body_column]
    return df.select(*carried, F.explode(F.array(is_one_json_object(F.col(body_column)))).alias("valid"))


def with_json_fields(df: DataFrame, schema: StructType, body_column: str = "body") -> DataFrame:
    """The other columns of ``df``, ``valid`` and one column per field of ``schema``.

    A number in a text field keeps its JSON text (``12.50``, ``1e3``): the body
    is also read with its numbers in quotes.  An invalid body gives nulls.  The
    parsed body is materialised once per row, not once per field.
    """
    keep = [c for c in df.columns if c != body_column]
    body = F.col(body_column)
    texts = StructType([field for field in schema if field.dataType == StringType()])
    quoted = F.regexp_replace(body, _NUMBER, '$1"$2"')
    both = F.struct(F.from_json(body, schema).alias("plain"), F.from_json(quoted, texts).alias("quoted"))
    parsed = with_json_validity(df, body_column, keep).select(*keep, "valid", F.explode(F.array(both)).alias("_json"))

    def value(name: str) -> Column:
        plain = F.col("_json.plain").getField(name)
        if name not in texts.names:
            return plain
        # Arrays and objects keep their own numbers as they are.
        return F.when(plain.rlike(r"^[\[{]"), plain).otherwise(F.col("_json.quoted").getField(name))

    return parsed.select(*keep, "valid", *[F.when(F.col("valid"), value(name)).alias(name) for name in schema.names])


def json_members(body: Column) -> Column:
    """Top-level keys and values (VARIANT) of an object, for their types alone.

    Every number written with a fraction or an exponent reads as -0.5, so that
    ``10.0`` does not pass for a whole number.
    """
    return F.from_json(F.regexp_replace(body, _FRACTION, "$1-0.5"), "MAP<STRING, VARIANT>")
