"""Session-level helpers: where jobs keep their durable working files.

Jobs that write tables, exports, streaming progress or lineage checkpoints put
them under the session's ``spark.checkpoint.dir``, the shared folder a cluster
names for this purpose.  The setting is read from the session; only a local
(single-machine) session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    local session without one is given a fresh temporary folder, which is then
    also registered as the SparkContext checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    folder = tempfile.mkdtemp(prefix="kestrel-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing, folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 << 20) -> dict:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of input (at least one wave of tasks over all cores); adaptive execution
    then coalesces small partitions and splits skewed join partitions at run
    time.  Streaming state is kept in RocksDB.  Apply the result when
    building the session.
    """
    partitions = max(cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Streaming state (seen document ids, running counts) on local disk
        # instead of the JVM heap, so large id sets do not exhaust memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
