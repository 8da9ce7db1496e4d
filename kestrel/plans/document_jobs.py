"""Jobs over the document collections (log messages, nested accounts) and the
accounts JSON export."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.jsondocs import is_one_json_object
from kestrel.operators import account_import, accounts, documents, mixed_json
from kestrel.session import checkpoint_root, fresh_folder, table_path
from kestrel.sources.documents import compact_documents, scan_documents, write_documents
from kestrel.sources.responses import read_search_hits
from kestrel.sources.snapshots import latest_snapshot, new_snapshot
from kestrel.sources.text import write_pairs_text
from kestrel.sources.views import records_frame

log = logging.getLogger(__name__)

LOG_MESSAGE_COLUMNS = (
    "_id", "timestamp", "level", "facility", "source", "title", "message", "full_message", "ex",
    "file", "line", "function", "pid", "process_name", "thread_name", "project", "environment",
    "app_version", "version", "domain", "username", "log_type", "log_for", "currency",
    "send_email", "customer_settings", "input", "output", "gl2_source_input", "gl2_source_node",
    "streams",
)
LOG_MESSAGE_FIELDS = ", ".join(
    f"`{name}` {({'level': 'bigint', 'line': 'bigint', 'pid': 'bigint', 'streams': 'array<string>'}).get(name, 'string')}"
    for name in LOG_MESSAGE_COLUMNS[1:]
)
ACCOUNT_DOC_COLUMNS = (
    "_id", "account_number", "firstname", "lastname", "age", "gender", "balance", "email",
    "employer", "address",
)


def log_messages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    return scan_documents(spark, table_path(tables_dir, "log_messages"), where)


def account_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_documents(spark, table_path(tables_dir, "account_docs"))


def account_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "account_json")).select("line_id", "body")


def scan_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_messages(spark, tables_dir).select(*LOG_MESSAGE_COLUMNS)


def scan_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_docs(spark, tables_dir).select(*ACCOUNT_DOC_COLUMNS)


def query_log_messages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    predicate = documents.error_messages() if where is None else where
    return log_messages(spark, tables_dir, predicate).select("_id", "timestamp", "level", "facility", "message")


def count_error_messages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    predicate = documents.error_messages() if where is None else where
    return documents.count_documents(log_messages(spark, tables_dir, predicate), "matching")


def first_log_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.first_document(scan_log_messages(spark, tables_dir))


def log_message_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.census_with_first(log_messages(spark, tables_dir).select("_id"))


def document_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = documents.key_documents_by_id(account_docs(spark, tables_dir))
    accounts_count = documents.count_documents(keyed).select(F.lit("account_docs").alias("collection"), "documents")
    messages = documents.count_documents(log_messages(spark, tables_dir).select("_id"))
    messages_count = messages.select(F.lit("log_messages").alias("collection"), "documents")
    return accounts_count.unionByName(messages_count)


def first_address_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.first_address_city(account_docs(spark, tables_dir))


def export_city_counts(docs: DataFrame, out: str) -> DataFrame:
    """Count documents per first-address city and write ``(city,count)`` lines.

    Logs one document and the collection size, writes the text folder (an
    existing folder is an error, never overwritten) and returns the counts.
    The counts (one row per city) are checkpointed to the session's
    checkpoint folder, so the total, the write and the caller all reuse them
    without recounting and without pinning executor memory.  The logged document is
    any one (a plain limit reads as few splits as it can), not a full scan
    for the smallest id.
    """
    sample = docs.limit(1).collect()
    checkpoint_root(docs.sparkSession)
    counts = documents.documents_per_first_city(docs).checkpoint()
    total = counts.agg(F.sum("documents")).collect()[0][0] or 0
    log.info("collection size %d; first document %s", total, sample[0] if sample else None)
    write_pairs_text(counts, "city", "documents", out, mode="errorifexists")
    return counts


def city_counts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "city_counts")
    return export_city_counts(account_docs(spark, tables_dir), out)


def accounts_as_strings(spark: SparkSession, tables_dir: str, names: str = documents.ACCOUNT_STRING_FIELDS) -> DataFrame:
    return documents.project_string_fields(account_json(spark, tables_dir), names)


def parse_account_json_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.parse_account_json_strings(account_json(spark, tables_dir))


def account_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.account_json_quarantine(account_json(spark, tables_dir))


def infer_account_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.infer_json_schema(account_json(spark, tables_dir))


def _report_schema(rows: DataFrame) -> None:
    """Log the inferred schema and the number of invalid bodies, found in one pass."""
    invalid = 0
    for row in accounts.schema_and_invalid_count(rows).orderBy("field").toLocalIterator():
        if row.field is None:
            invalid = row.invalid_bodies
        else:
            log.info("inferred field %s: %s", row.field, row.type)
    log.info("invalid bodies: %d", invalid)


def account_json_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the inferred schema and the invalid-body count, return record counts."""
    rows = account_json(spark, tables_dir)
    _report_schema(rows)
    return accounts.profile_account_json(rows).records


def profile_account_files(spark: SparkSession, folder: str, view: str = "accounts") -> DataFrame:
    """Profile an accounts export in JSON Lines files.

    Logs the inferred schema and the number of lines that are no JSON object,
    registers the records as ``view`` and returns how often each occurs.
    """
    rows = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("body"))
    _report_schema(rows)
    records = accounts.parse_account_json_strings(rows).where("valid").drop("valid")
    records.createOrReplaceTempView(view)
    return accounts.record_frequencies(records)


def import_account_files(spark: SparkSession, folder: str, collection: str, quarantine: str) -> DataFrame:
    """Import an accounts export in JSON Lines files into a collection of snapshots.

    Logs the inferred schema.  Each record replaces the stored documents of its account
    number; the new state of the collection becomes visible at once, and importing the
    same files again changes nothing.  Lines that cannot be stored go to a new snapshot of
    ``quarantine`` as they are, with the reason.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("body"))
    _report_schema(lines)
    checkpoint_root(spark)
    numbers = account_import.records_by_number(lines).checkpoint()
    account_import.rejected_lines(lines, numbers).write.parquet(new_snapshot(quarantine))
    stored = latest_snapshot(spark, collection)
    records = account_import.storable_documents(numbers)
    if stored is not None:
        records = account_import.replace_by_number(spark.read.parquet(stored), records)
    snapshot = new_snapshot(collection)
    records.write.parquet(snapshot)
    return spark.read.schema(records.schema).parquet(snapshot)


def load_search_responses(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """The log messages in saved search responses that meet ``where``, each once."""
    return read_search_hits(spark, folder, LOG_MESSAGE_FIELDS, where)


def account_write_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every account (without its id) to a new collection; count it back."""
    target = fresh_folder(spark, "accounts_collection")
    records = account_docs(spark, tables_dir).drop("_id")
    write_documents(records, target)
    return documents.count_documents(scan_documents(spark, target))


def append_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every account twice without an id field: each write adds copies."""
    target = fresh_folder(spark, "accounts_appended")
    records = account_docs(spark, tables_dir).withColumnRenamed("_id", "source_id")
    write_documents(records, target)
    write_documents(records, target)
    docs = scan_documents(spark, target).withColumnRenamed("_id", "write_id")
    return docs.select("write_id", "source_id", *ACCOUNT_DOC_COLUMNS[1:])


def upsert_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accounts keyed by _id, then rewrite them with a balance change."""
    target = fresh_folder(spark, "accounts_keyed")
    records = account_docs(spark, tables_dir)
    write_documents(records, target, id_column="_id")
    older = F.col("age").isNull() | (F.col("age") > 60)
    changed = records.withColumn("balance", F.when(older, F.col("balance") + 1).otherwise(F.col("balance")))
    write_documents(changed, target, id_column="_id")
    return scan_documents(spark, target).select(*ACCOUNT_DOC_COLUMNS)


def compact_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed writes and a rewrite of the accounts, then compaction to current documents."""
    target = fresh_folder(spark, "accounts_keyed")
    records = account_docs(spark, tables_dir)
    write_documents(records, target, id_column="_id")
    older = F.col("age").isNull() | (F.col("age") > 60)
    changed = records.withColumn("balance", F.when(older, F.col("balance") + 1).otherwise(F.col("balance")))
    write_documents(changed, target, id_column="_id")
    compacted = fresh_folder(spark, "accounts_compacted")
    compact_documents(spark, target, compacted)
    return scan_documents(spark, compacted).select(*ACCOUNT_DOC_COLUMNS)


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.message_patterns(log_messages(spark, tables_dir))


LOCAL_RECORDS = (("Ronald", 25), ("Dany", 25))


def append_local_records(spark: SparkSession, tables_dir: str, records=LOCAL_RECORDS) -> DataFrame:
    """Append records of (name, age) to a collection of accounts and read all of it back."""
    target = fresh_folder(spark, "accounts_and_people")
    write_documents(account_docs(spark, tables_dir).drop("_id"), target)
    write_documents(records_frame(spark, records, "name string, age bigint"), target)
    return scan_documents(spark, target).select("name", *ACCOUNT_DOC_COLUMNS[1:])


def load_json_documents(documents: DataFrame, table: str, rejected: str) -> DataFrame:
    """Load JSON documents of any structure into one table; returns each path with its types.

    The schema comes from every valid document.  Texts that are not one JSON object go
    to ``rejected``, unchanged.
    """
    profile = mixed_json.profile_documents(documents)
    mixed_json.mixed_table(documents, profile.schema).write.parquet(table)
    documents.where(~is_one_json_object(F.col("body"))).write.parquet(rejected)
    return profile.paths


def deduplicate_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first of all equal records of the accounts export, and how often each occurs."""
    return mixed_json.distinct_records(account_json(spark, tables_dir))
