"""Versioned outputs: every run writes a new snapshot folder, readers take the latest.

A job that must "replace its output" on a rerun writes a fresh, time-ordered
``snapshot=<stamp>`` folder under its output root instead of overwriting
files in place.  Readers pick the newest snapshot that finished (Spark writes
``_SUCCESS`` last), so a failed or running write is never read and nothing is
ever deleted by the job; old snapshots can be expired by the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "snapshot="


def new_snapshot(root: str, order: int | None = None) -> str:
    """Path of a new snapshot folder under ``root``, sorting after all earlier ones.

    ``order`` (for example a streaming batch id) sorts first; otherwise the
    wall clock in nanoseconds is used.  A random suffix keeps a retried write
    from colliding with a half-written earlier attempt.
    """
    stamp = order if order is not None else time.time_ns()
    return f"{root.rstrip('/')}/{PREFIX}{stamp:020d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest completed snapshot folder under ``root`` (None if none)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return None
    names = []
    for status in fs.listStatus(base):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                names.append(path.getName())
    if not names:
        return None
    return f"{root.rstrip('/')}/{max(names)}"
