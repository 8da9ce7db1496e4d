"""Streaming ingest and running breakdowns over access-log lines.

The source is a folder receiving files of (line_id, log_file, line) rows.  With
``strict_host`` only dotted names and addresses are clients, as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.accesslog import strip_one_cr
from kestrel.operators import weblogs
from kestrel.plans.weblog_jobs import INGEST_SCHEMA, QUARANTINE, TYPED, TYPED_ACCESS_COLUMNS, ingest_rows
from kestrel.sources.snapshots import latest_snapshot, new_snapshot

LINE_SCHEMA = "line_id BIGINT, log_file STRING, line STRING"


def _file_stream(spark: SparkSession, files_per_batch: int | None):
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def read_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                     source_format: str = "parquet") -> DataFrame:
    """Stream of log-line rows from files arriving in ``source_dir``.

    By default a micro-batch takes every file that arrived since the last
    one, so throughput grows with the cluster; ``files_per_batch`` bounds the
    size of a micro-batch (for example after a long stop).
    """
    return (
        _file_stream(spark, files_per_batch)
        .schema(LINE_SCHEMA)
        .format(source_format)
        .load(source_dir)
    )


def read_text_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of (log_file, line) rows from raw log text files arriving anywhere under ``folder``.

    Lines are split on LF only and lose one trailing CR (CRLF files); log_file
    is the file's path as Spark reports it.  Suits the running counts, which
    need no line position.  ``files_per_batch`` as in :func:`read_line_stream`.
    """
    raw = (
        _file_stream(spark, files_per_batch)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("value"), F.col("_metadata.file_path").alias("log_file"))
    )
    return raw.select("log_file", strip_one_cr(F.col("value")).alias("line"))


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_access_stream(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_once: bool = True,
    strict_host: bool = False,
) -> StreamingQuery:
    """Parse each micro-batch once; append typed rows and quarantined lines.

    Both kinds of rows go to one file sink partitioned by ``kind`` ('typed' or
    'quarantine') and ``log_date``.  The sink commits each micro-batch through
    its metadata log, so a batch replayed after a failure or restart is never
    visible twice and nothing is rewritten; readers go through
    :func:`read_streamed_table` / :func:`read_streamed_quarantine`, which prune
    to one kind.  Late lines are kept; nothing depends on event-time order.
    """
    writer = (
        ingest_rows(lines, strict_host).writeStream.format("parquet")
        .partitionBy("kind", "log_date")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(writer, trigger_once)


def read_streamed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed rows written by :func:`ingest_access_stream`."""
    return spark.read.schema(INGEST_SCHEMA).parquet(output_dir).where(F.col("kind") == TYPED).select(*TYPED_ACCESS_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The unparsed lines written by :func:`ingest_access_stream`."""
    table = spark.read.schema(INGEST_SCHEMA).parquet(output_dir).where(F.col("kind") == QUARANTINE)
    return table.select("line_id", "log_file", "line")


def _complete_to_table(counts: DataFrame, result_dir: str, checkpoint_dir: str, trigger_once: bool) -> StreamingQuery:
    """Run an aggregation in complete mode, writing a snapshot per micro-batch.

    The aggregation state lives in the checkpoint (restored on restart).  Each
    micro-batch writes the full result (one row per group) as a new snapshot
    ordered by batch id; a replayed batch writes an identical snapshot, and
    :func:`read_counts` takes the newest completed one.  Nothing is deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_snapshot(result_dir, order=batch_id))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger_once)


def read_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest result written by a running-count stream."""
    snapshot = latest_snapshot(spark, result_dir)
    if snapshot is None:
        raise FileNotFoundError(f"no completed result under {result_dir}")
    return spark.read.parquet(snapshot)


def status_counts_stream(
    lines: DataFrame, result_dir: str, checkpoint_dir: str, trigger_once: bool = True, strict_host: bool = False
) -> StreamingQuery:
    """Running requests per status (unparsed lines under "0")."""
    return _complete_to_table(weblogs.requests_by_status(lines, strict_host=strict_host), result_dir, checkpoint_dir, trigger_once)


def hourly_status_stream(
    lines: DataFrame, result_dir: str, checkpoint_dir: str, trigger_once: bool = True, strict_host: bool = False
) -> StreamingQuery:
    """Running requests per (UTC event hour, status); late lines always counted.

    No watermark is set, so no line is ever too late; the state holds one
    row per hour and status, which grows with the time span covered, not with
    the number of lines.
    """
    counts = weblogs.hourly_requests_by_status(lines, strict_host=strict_host)
    return _complete_to_table(counts, result_dir, checkpoint_dir, trigger_once)


def read_hourly(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_counts(spark, result_dir).select("hour_start", "status", "requests")
