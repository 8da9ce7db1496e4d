"""JSON documents of unknown and differing structure: profile, one common schema, distinct records.

Validity is decided by Spark's own JSON functions.  Nesting has no fixed depth, so the
documents themselves are walked in Python, in Arrow batches inside the tasks; each batch
sends only its distinct paths, or a digest per document, into the shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from kestrel.functions.jsondocs import with_json_fields, with_json_validity
from kestrel.functions.jsonvalues import canonical_text, keeps_value, path_text, read_value, typed_paths
from kestrel.session import fresh_folder

OTHER = "_other"


@dataclass
class JsonProfile:
    """``paths``: path, type and documents; ``schema``: one schema for all valid documents."""

    paths: DataFrame
    schema: StructType


def profile_documents(documents: DataFrame, body_column: str = "body") -> JsonProfile:
    """Every path in the valid documents with the types it takes, and their common schema.

    A document counts once for a path and type, however many array elements agree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, inexact = Counter(), set()
            for text in batch.column(0).to_pylist():
                own = set()
                for path, kind, value in typed_paths(read_value(text)):
                    own |= {(None, path_text(path), kind), (json.dumps(path), None, kind)}
                    if kind in ("integer", "number") and not keeps_value(value):
                        inexact.add((json.dumps(path), None, kind))
                found.update(own)
            columns = list(zip(*[(*key, number, key not in inexact) for key, number in found.items()])) or [[]] * 5
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_())
            names = ["keys", "path", "type", "documents", "exact"]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types)], names)

    valid = with_json_validity(documents, body_column, [body_column]).where("valid").select(body_column)
    counted = valid.mapInArrow(count, "keys string, path string, type string, documents long, exact boolean")
    folder = fresh_folder(documents.sparkSession, "json-paths")
    counted.groupBy("keys", "path", "type").agg(F.sum("documents").alias("documents"), F.min("exact").alias("exact")).write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder)
    schema = common_schema((tuple(json.loads(row.keys)), row.type, row.exact) for row in found.where("path IS NULL").toLocalIterator())
    return JsonProfile(found.where("path IS NOT NULL").select("path", "type", "documents"), schema)


def common_schema(paths: Iterable[tuple[tuple, str, bool]]) -> StructType:
    """One schema that keeps every value, from (path, type, whether doubles hold its numbers) rows.

    A path with one type gets it; whole numbers and others together are doubles.  Where
    types disagree, where numbers are too long, and where an object has no keys or keys
    that differ only in case, the value is kept as its JSON text.  Keys of the document
    itself that cannot be columns are left out; :func:`mixed_table` keeps them in a map.
    """
    types: dict[tuple, dict[str, bool]] = {}
    inside: dict[tuple, set[str]] = {}
    for path, kind, exact in paths:
        types.setdefault(path, {})[kind] = exact
        inside.setdefault(path[:-1], set()).add(path[-1])

    def fields(path: tuple) -> list[StructField]:
        return [StructField(key, data_type((*path, key))) for key in sorted(inside.get(path, set()) - {0})]

    def data_type(path: tuple) -> DataType:
        own = {kind: exact for kind, exact in types[path].items() if kind != "null"}
        if own.keys() == {"object"}:
            members = fields(path)
            return StructType(members) if members and _distinct(members) else StringType()
        if own.keys() == {"array"}:
            return ArrayType(data_type((*path, 0)) if (*path, 0) in types else StringType())
        if own and own.keys() <= {"integer", "number"} and all(own.values()):
            return DoubleType() if "number" in own else LongType()
        return BooleanType() if own.keys() == {"boolean"} else StringType()

    top = fields(())
    names = Counter(field.name.lower() for field in top)
    return StructType([field for field in top if field.name and names[field.name.lower()] == 1 and field.name != OTHER])


def _distinct(fields: list[StructField]) -> bool:
    return all(field.name for field in fields) and len({field.name.lower() for field in fields}) == len(fields)


def mixed_table(documents: DataFrame, schema: StructType, body_column: str = "body") -> DataFrame:
    """The valid documents under one schema, with a map ``_other`` of the keys that have no column."""
    named = F.array(*map(F.lit, schema.names)) if schema.names else F.array().cast("array<string>")
    every = F.from_json(F.col(body_column), "map<string,string>")
    other = documents.withColumn(OTHER, F.map_filter(every, lambda key, _: ~F.array_contains(named, key)))
    return with_json_fields(other, schema, body_column).where("valid").drop("valid")


def distinct_records(rows: DataFrame) -> DataFrame:
    """The first of all equal JSON records, by line_id, and how often each occurs.

    Records are equal when their JSON values are; no field is named.  Each body is
    reduced to a 256-bit digest of its canonical text, so bodies are compared by
    digests and only the first body of each record and task is shuffled.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hashlib.sha256(canonical_text(read_value(text)).encode()).digest() for text in batch["body"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["line_id", "body", "record"])

    valid = with_json_validity(rows.select("line_id", "body")).where("valid").drop("valid")
    keyed = valid.mapInArrow(digest, "line_id long, body string, record binary")
    first = keyed.groupBy("record").agg(F.min(F.struct("line_id", "body")).alias("first"), F.count("*").alias("occurrences"))
    return first.select("first.line_id", "first.body", "occurrences")
