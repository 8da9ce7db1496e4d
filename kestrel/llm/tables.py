"""Small helpers for tables that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kestrel.session import fresh_folder

# Each task holds one row group in memory while it writes or reads long texts.
ROW_GROUP_BYTES = 16 << 20


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared job folder and read it back.

    Work that several later steps need is done once, and a lost executor costs
    no more than the step it was running.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that is not a column of ``df``."""
    taken = {name.lower() for name in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of a few rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts whose text or list ``column`` holds about ``size`` bytes or items, one row at least."""
    for batch in batches:
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            upto = max(int(np.searchsorted(ends, before + size, "right")), at + 1)
            yield batch.slice(at, upto - at)
            at = upto
