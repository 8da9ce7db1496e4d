"""Column expressions for application log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_event_time(text: Column) -> Column:
    """Wall-clock time of a message timestamp text, as TIMESTAMP_NTZ.

    'yyyy-MM-dd HH:mm:ss.SSS', or 'yyyy-MM-ddTHH:mm:ssZ' read as UTC; any
    other text gives null.
    """
    plain = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z")
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")

    def num(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    millis = F.when(plain, num(21, 3)).otherwise(F.lit(0))
    seconds = (num(18, 2) + millis / F.lit(1000.0)).cast("decimal(8,6)")
    return F.when(
        (plain | iso) & (num(18, 2) < 60),
        F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds),
    )
