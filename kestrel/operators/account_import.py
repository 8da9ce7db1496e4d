"""Records of an accounts export as documents of the nested account collection.

Equal records are one.  An account number decides which stored documents a record
replaces, so a number with differing records is ambiguous and none of them is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.accounts import ACCOUNT_COLUMNS, parse_account_json_strings

REPLACED = "account_number"


def _whole_number(text: str) -> Column:
    """The text as BIGINT, null unless it is digits after an optional minus."""
    return F.when(F.col(text).rlike(r"^-?[0-9]+\z"), F.col(text).try_cast("bigint"))


def records_by_number(lines: DataFrame) -> DataFrame:
    """Per account number how many distinct records the lines (body) hold, and one of them."""
    valid = parse_account_json_strings(lines.select("body")).where("valid")
    distinct = valid.groupBy(*ACCOUNT_COLUMNS).agg(F.lit(1).alias("one"))
    return (
        distinct.withColumn("number", _whole_number("account_number"))
        .where("number is not null")
        .groupBy("number")
        .agg(F.count("one").alias("records"), F.first(F.struct(*ACCOUNT_COLUMNS)).alias("record"))
    )


def storable_documents(numbers: DataFrame) -> DataFrame:
    """The records whose account number is theirs alone, as documents with one address."""
    records = numbers.where("records = 1").select("number", "record.*")
    none = F.lit(None).cast("string")
    address = F.struct(F.col("address").alias("street"), "city", "state", none.alias("postcode"))
    return records.select(
        F.col("number").alias("account_number"),
        "firstname",
        "lastname",
        _whole_number("age").alias("age"),
        "gender",
        "balance",
        "email",
        "employer",
        "phone",
        F.array(address).alias("address"),
    )


def rejected_lines(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """The lines (body) that cannot be stored, unchanged, with the reason."""
    read = parse_account_json_strings(lines.select("body", F.col("body").alias("line")))
    read = read.select("line", "valid", _whole_number("account_number").alias("number"))
    ambiguous = numbers.where("records > 1").select("number", F.lit(True).alias("ambiguous"))
    reason = (
        F.when(~F.col("valid"), "no JSON object")
        .when(F.col("number").isNull(), "no account number")
        .when(F.col("ambiguous"), "differing records")
    )
    return read.join(ambiguous, "number", "left").select("line", reason.alias("reason")).where("reason is not null")


def replace_by_number(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The stored documents without those whose account number the records have, and the records."""
    kept = stored.join(records.select(REPLACED), REPLACED, "left_anti")
    return records.unionByName(kept, allowMissingColumns=True)
