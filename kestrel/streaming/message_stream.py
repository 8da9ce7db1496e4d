"""Streaming ingest of application log messages, exactly once per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.messages import message_event_time

MESSAGE_COLUMNS = ("_id", "event_time", "level", "facility", "message")
# Columns of an incoming message document that the table is built from.
SOURCE_COLUMNS = ("_id", "timestamp", "level", "facility", "message")


def typed_messages(docs: DataFrame) -> DataFrame:
    return docs.select(
        "_id", message_event_time(F.col("timestamp")).alias("event_time"), "level", "facility", "message"
    )


def _first_per_id_in_batch():
    """A function keeping the first row of each _id within each Arrow batch.

    Memory stays at one batch, and an id repeated many times in a micro-batch
    (a re-delivered document) leaves each task at most once per Arrow batch.
    Built as a closure so it travels to the Python workers by value.
    """

    def thin(batches):
        for pdf in batches:
            yield pdf.drop_duplicates(subset="_id", keep="first")

    return thin


def combine_repeated_ids(docs: DataFrame) -> DataFrame:
    """The five source columns with repeated _ids thinned out inside each task.

    Streaming de-duplication shuffles rows by _id before its state lookup and
    has no map-side combine, so without this step every copy of a hot id
    would land in one task.  Thinning happens per Arrow batch inside the
    task that read the rows; no rows move.
    """
    pre = docs.select(*SOURCE_COLUMNS)
    return pre.mapInPandas(_first_per_id_in_batch(), schema=pre.schema)


def ingest_message_stream(
    docs: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Append each new document once, dropping any _id seen before.

    Repeated ids are first thinned out inside each reading task
    (:func:`combine_repeated_ids`), so a hot id sends few rows into the
    shuffle.  ``dropDuplicates("_id")`` then keeps the ids already stored in
    the streaming state (checkpointed, restored on restart, partitioned by id
    hash across the shuffle partitions); the file sink commits each
    micro-batch atomically through its metadata log, so a replayed batch is
    never stored twice.
    """
    deduped = typed_messages(combine_repeated_ids(docs)).dropDuplicates(["_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed rows of the message table (uncommitted files are ignored)."""
    return spark.read.parquet(table_dir).select(*MESSAGE_COLUMNS)
