"""Jobs over the ``access_log`` line table (line_id, log_file, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.accesslog import ACCESS_FIELDS, with_access_fields, with_log_times
from kestrel.operators import active_clients, errorlogs, visits, weblogs
from kestrel.session import fresh_folder, read_table
from kestrel.sources.snapshots import latest_snapshot, new_snapshot
from kestrel.sources.text import read_text_folder


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table, pruned to the three columns the jobs use."""
    return read_table(spark, tables_dir, "access_log").select("line_id", "log_file", "line")


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.parse_access_lines(access_lines(spark, tables_dir))


def parse_access_lines_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.parse_access_lines_blank(access_lines(spark, tables_dir))


def status_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.status_per_line(access_lines(spark, tables_dir))


def client_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.client_per_line(access_lines(spark, tables_dir))


def method_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.method_per_line(access_lines(spark, tables_dir))


def method_or_null_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.method_or_null_per_line(access_lines(spark, tables_dir))


def requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.requests_by_status(access_lines(spark, tables_dir))


def requests_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.requests_by_client(access_lines(spark, tables_dir))


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.requests_by_method(access_lines(spark, tables_dir))


def count_unauthorized(spark: SparkSession, tables_dir: str, code: str = "401") -> DataFrame:
    return weblogs.count_status(access_lines(spark, tables_dir), code)


def unauthorized_lines(spark: SparkSession, tables_dir: str, code: str = "401") -> DataFrame:
    return weblogs.lines_with_status(access_lines(spark, tables_dir), code)


def methods_for_unauthorized(spark: SparkSession, tables_dir: str, code: str = "401", field: str = "method") -> DataFrame:
    return weblogs.distinct_values_for_status(access_lines(spark, tables_dir), code, field)


def unauthorized_by_client(spark: SparkSession, tables_dir: str, code: str = "401") -> DataFrame:
    return weblogs.status_by_client(access_lines(spark, tables_dir), code)


def bad_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.bad_access_lines(access_lines(spark, tables_dir))


def duplicate_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Digesting a line is light work, so the scan is used as stored: spreading
    # a one-split table would shuffle the very text the digests avoid moving.
    lines = read_table(spark, tables_dir, "access_log").select("log_file", "line")
    return weblogs.duplicate_access_lines(lines)


def split_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.split_request_lines(access_lines(spark, tables_dir))


def parse_access_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.parse_access_times(access_lines(spark, tables_dir))


def hourly_requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.hourly_requests_by_status(access_lines(spark, tables_dir))


def daily_requests_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.daily_requests_by_client(access_lines(spark, tables_dir))


def access_log_report_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.access_log_report(access_lines(spark, tables_dir))


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.distinct_clients_approx(access_lines(spark, tables_dir))


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.heavy_hitter_clients(access_lines(spark, tables_dir))


# ---------------------------------------------------------------- ingest

# Values of the ``kind`` partition column of ingested rows.
TYPED = "typed"
QUARANTINE = "quarantine"

TYPED_ACCESS_COLUMNS = (
    "line_id",
    "log_file",
    "log_date",
    "client",
    "ident",
    "remote_user",
    "method",
    "url",
    "protocol",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
    "local_time",
    "event_time",
)


# All columns of the ingested rows, so that an empty table can be read too.
INGEST_SCHEMA = (
    "line_id BIGINT, log_file STRING, client STRING, ident STRING, remote_user STRING, method STRING, url STRING, "
    "protocol STRING, status INT, bytes_sent BIGINT, referer STRING, user_agent STRING, local_time TIMESTAMP_NTZ, "
    "event_time TIMESTAMP, line STRING, kind STRING, log_date DATE"
)


def typed_access_rows(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Parsed lines as typed rows plus the ``parsed`` flag (stateless, stream-safe).

    status becomes INT, bytes_sent BIGINT ("-" gives null), the time text
    becomes local_time / event_time, and log_date is the calendar date of the
    wall clock.  Lines read from text files have no line_id, and neither have their rows.
    """
    keep = [c for c in ("line_id", "log_file", "line") if c in lines.columns]
    parsed = with_access_fields(lines, keep=keep, strict_host=strict_host)
    timed = with_log_times(parsed)
    return timed.select(
        *keep,
        "parsed",
        F.to_date("local_time").alias("log_date"),
        *[c for c in ACCESS_FIELDS if c not in ("time_text", "status", "bytes_sent", "extra")],
        F.col("status").try_cast("int").alias("status"),
        F.col("bytes_sent").try_cast("bigint").alias("bytes_sent"),
        "local_time",
        "event_time",
    )


def ingest_rows(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Typed and quarantined lines as one set of rows, told apart by ``kind``.

    kind is 'typed' for a parsed line (typed columns set, ``line`` null) and
    'quarantine' for a line that fails the grammar (only line_id, log_file and
    the line without one trailing CR).  Stateless, so batch and streaming
    ingest share it.
    """
    typed = typed_access_rows(lines, strict_host)
    return typed.select(
        F.when(F.col("parsed"), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("kind"),
        *[c for c in TYPED_ACCESS_COLUMNS if c in typed.columns],
        F.when(~F.col("parsed"), weblogs.strip_one_cr(F.col("line"))).alias("line"),
    )


def ingest_access_log(lines: DataFrame, out_dir: str, strict_host: bool = False) -> str:
    """Batch ingest into a typed table partitioned by log_date plus a quarantine.

    One scan and one parse per line: both kinds of rows are written together
    as one snapshot partitioned by ``kind`` and ``log_date``, and the readers
    (:func:`read_ingested`, :func:`read_quarantine`) prune to one kind.  Each
    run writes a new snapshot (see :mod:`kestrel.sources.snapshots`) and
    readers take the latest completed one, so running the job again on the
    same input leaves the same rows, not twice as many, without deleting
    anything; typed rows and quarantine become visible together.  The rows are
    rebalanced by day before the write: quiet days get one file, and adaptive
    execution splits a busy day over many writers.  Returns the snapshot name.
    """
    snapshot = new_snapshot(out_dir)
    rows = ingest_rows(lines, strict_host).hint("rebalance", "kind", "log_date")
    rows.write.mode("errorifexists").partitionBy("kind", "log_date").parquet(snapshot)
    return snapshot.rsplit("/", 1)[1]


def _latest_kind(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    snapshot = latest_snapshot(spark, out_dir)
    if snapshot is None:
        raise FileNotFoundError(f"no completed ingest under {out_dir}")
    return spark.read.schema(INGEST_SCHEMA).parquet(snapshot).where(F.col("kind") == kind)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest typed access table, in its declared column order."""
    return _latest_kind(spark, out_dir, TYPED).select(*TYPED_ACCESS_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest quarantine of unparsed lines."""
    return _latest_kind(spark, out_dir, QUARANTINE).select("line_id", "log_file", "line")


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the line table and read the typed table back."""
    out = fresh_folder(spark, "access_log_ingest")
    lines = read_table(spark, tables_dir, "access_log").select("line_id", "log_file", "line")
    ingest_access_log(lines, out)
    return read_ingested(spark, out)


def ingest_text_logs(spark: SparkSession, folder: str, out_dir: str, strict_host: bool = False) -> DataFrame:
    """Ingest a folder of log text files (LF or CRLF) and read the typed table back."""
    ingest_access_log(read_text_folder(spark, folder), out_dir, strict_host)
    return read_ingested(spark, out_dir).drop("line_id")


def strict_host_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.strict_host_rejects(access_lines(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, idle_seconds: int = 1800) -> DataFrame:
    return weblogs.client_sessions(access_lines(spark, tables_dir), idle_seconds).select(
        "client", "started", "ended", "requests", "unauthorized"
    )


def page_transitions(spark: SparkSession, tables_dir: str, idle_seconds: int = 1800) -> DataFrame:
    return visits.page_transitions(access_lines(spark, tables_dir), idle_seconds)


def guessed_passwords(spark: SparkSession, tables_dir: str, refusals: int = 3) -> DataFrame:
    return visits.guessed_passwords(access_lines(spark, tables_dir), refusals)


# ---------------------------------------------------------------- error logs


def error_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the error log; lines that are none go to a quarantine table."""
    lines = read_table(spark, tables_dir, "error_log").select("line_id", "log_file", "line")
    errorlogs.bad_error_lines(lines).write.parquet(fresh_folder(spark, "error_log_quarantine"))
    return errorlogs.error_log_entries(lines)


def error_log_requests(spark: SparkSession, tables_dir: str, strict_host: bool = False) -> DataFrame:
    """Each error with the latest request of its client to the same server."""
    server = F.regexp_extract("log_file", r"(?s)^(.*)/", 1).alias("server")
    entries = errorlogs.error_log_entries(read_table(spark, tables_dir, "error_log"))
    errors = entries.where("client is not null and logged_at is not null").select(
        F.col("line_id").alias("error_line_id"), server, "client", "logged_at", "message"
    )
    fields = ("parsed", "client", "time_text", "method", "url", "status")
    parsed = with_access_fields(access_lines(spark, tables_dir), fields=fields, keep=["line_id", "log_file"], strict_host=strict_host)
    timed = with_log_times(parsed.where("parsed")).where("local_time is not null")
    requests = timed.select(F.col("line_id").alias("request_line_id"), server, "client", "local_time", "method", "url", "status")
    return errorlogs.latest_requests(errors, requests)


def weekly_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per day and running week, from stored daily summaries alone."""
    summaries = fresh_folder(spark, "client_summaries")
    active_clients.add_lines(access_lines(spark, tables_dir), summaries)
    return active_clients.weekly_clients(spark, summaries)
