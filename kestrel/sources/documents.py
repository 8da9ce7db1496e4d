"""Document collections: keyed records stored as Parquet under one folder.

A collection is a folder of Parquet files whose rows carry ``_id`` plus the
document's fields (nested arrays and structs included).  Every write appends
new files; nothing is rewritten in place:

* writing without an id column gives each document a new ``uuid()`` id, so a
  second write of the same records adds copies;
* writing with an id column marks the rows as keyed; reading keeps, per
  ``_id``, the document of the latest write, so rewriting a document replaces it.

The collection keeps its schema beside the data, one small file per write in
``_schemas``.  The file's number is the number of the write, which orders the
versions of a document, and readers need not open every data file to learn the
fields.  A later write may add fields.  Of two writes that start at the same
moment, one fails before it stores anything and can be run again.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ID = "_id"
VERSION = "_version"
KEYED = "_keyed"
SCHEMAS = "_schemas"


def _schema_folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, SCHEMAS)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _latest_schema(spark: SparkSession, path: str) -> tuple[int, StructType | None]:
    """Number of the latest write and the collection's fields; (0, None) before the first."""
    files, folder = _schema_folder(spark, path)
    if not files.exists(folder):
        return 0, None
    latest = max((s.getPath() for s in files.listStatus(folder) if s.getLen() > 0), key=lambda p: p.getName())
    stream = files.open(latest)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(latest.getName()), StructType.fromJson(json.loads(text))


def _append(docs: DataFrame, path: str, keyed: bool) -> None:
    """Store documents that have their ``_id``, under the next write number."""
    spark = docs.sparkSession
    last, stored = _latest_schema(spark, path)
    types = {field.name: field.dataType for field in stored or ()}
    docs = docs.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in docs.columns])
    # One number orders all versions: the write first, then the row within it.
    first = F.lit(Decimal((last + 1) << 63)).cast("decimal(38,0)")
    docs = docs.withColumn(VERSION, (first + F.monotonically_increasing_id()).cast("decimal(38,0)"))
    if keyed:
        docs = docs.withColumn(KEYED, F.lit(True))
    merged = StructType([*(stored or ()), *(field for field in docs.schema if field.name not in types)])
    files, folder = _schema_folder(spark, path)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{last + 1:012d}")
    stream = files.create(name, False)
    stream.write(merged.json().encode())
    stream.close()
    docs.write.mode("append").parquet(path)


def write_documents(
    df: DataFrame,
    path: str,
    id_column: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Append ``df`` to the collection at ``path``, creating it when missing.

    With ``id_column`` the value becomes the document id and a later write of
    the same id replaces the document; without it, or where the value is null,
    a row gets a new id.  Of rows with the same id in one write, one stays.
    Another data source ``fmt`` (a document-store connector) receives the rows
    with ``_id`` and its ``options`` unchanged, and applies its own id rules.
    """
    if fmt != "parquet":
        docs = df if id_column is None else df.withColumnRenamed(id_column, ID)
        docs.write.format(fmt).options(**(options or {})).mode("append").save(path)
        return
    new_id = F.expr("uuid()")
    doc_id = new_id if id_column is None else F.coalesce(F.col(id_column).cast("string"), new_id)
    fields = [c for c in df.columns if c not in (id_column, ID)]
    _append(df.select(doc_id.alias(ID), *fields), path, keyed=id_column is not None)


def scan_documents(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Every current document of the collection: ``_id`` and its fields.

    ``where`` is an optional predicate over the fields (no predicate means all
    documents).  For collections that received keyed writes, the latest
    version of each id is found on two narrow columns and joined back to the
    documents; ``where`` applies to the resolved documents (a field predicate
    that only an older version meets must not bring that version back), so
    only predicates on ``_id`` alone reach the Parquet scan.  Without keyed
    writes the whole predicate is pushed into the scan.  A folder of Parquet
    files written by other means is read as it is, and another data source
    ``fmt`` with its ``options``.
    """
    if fmt != "parquet":
        docs = spark.read.format(fmt).options(**(options or {})).load(path)
        return docs if where is None else docs.where(where)
    _, schema = _latest_schema(spark, path)
    raw = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    fields = [c for c in raw.columns if c not in (ID, VERSION, KEYED)]
    if KEYED in raw.columns:
        latest = raw.groupBy(ID).agg(F.max(VERSION).alias(VERSION))
        raw = raw.join(latest, [ID, VERSION])
    docs = raw.select(ID, *fields)
    return docs if where is None else docs.where(where)


def compact_documents(spark: SparkSession, path: str, out: str) -> None:
    """Write the current version of every document of ``path`` to ``out``.

    A collection that received many keyed rewrites holds every version until
    it is compacted; the compacted copy holds one row per id (keeping the
    ids), so its scans need no resolution step.  ``out`` must not exist yet.
    """
    if _latest_schema(spark, out)[0]:
        raise FileExistsError(f"{out} already holds a collection")
    _append(scan_documents(spark, path), out, keyed=False)
