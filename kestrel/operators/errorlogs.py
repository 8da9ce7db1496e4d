"""Web-server error logs: structured entries, and the request behind each error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.accesslog import MONTHS, strip_one_cr

# Time, level, client and message of an entry are groups 1, 3, 5 and 6.
ENTRY_GRAMMAR = r"^\[([^\]]+)\] (\[([^\] ]+)\] )?(\[client ([^\]]+)\] )?([\s\S]*)\z"
TIME_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) +(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} +"
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} +[0-9]{4}\z"
)


def entry_time(text: Column) -> Column:
    """Wall clock of a time like ``Mon Mar  4 06:48:09 2024``; null unless it is a real one."""
    parts = F.split(text, "[ :]+")
    day, hour, minute, second, year = (F.get(parts, i).try_cast("int") for i in range(2, 7))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.get(parts, 1)).cast("int")
    time = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(TIME_SHAPE) & (second < 60), time)


def error_log_entries(lines: DataFrame) -> DataFrame:
    """line_id, log_file, logged_at, level, client and message of every entry.

    Level and client are null when absent, logged_at when it is no real time.
    """
    line = strip_one_cr(F.col("line"))

    def group(number: int) -> Column:
        return F.regexp_extract(line, ENTRY_GRAMMAR, number)

    return lines.where(line.rlike(ENTRY_GRAMMAR)).select(
        "line_id",
        "log_file",
        entry_time(group(1)).alias("logged_at"),
        F.nullif(group(3), F.lit("")).alias("level"),
        F.nullif(group(5), F.lit("")).alias("client"),
        group(6).alias("message"),
    )


def bad_error_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither an entry nor empty, without one trailing carriage return."""
    stripped = lines.select("line_id", "log_file", strip_one_cr(F.col("line")).alias("line"))
    return stripped.where((F.col("line") != "") & ~F.col("line").rlike(ENTRY_GRAMMAR))


def latest_requests(errors: DataFrame, requests: DataFrame) -> DataFrame:
    """Each error with the latest request of the same client to the same server.

    ``errors`` has error_line_id, server, client, logged_at and message;
    ``requests`` has request_line_id, server, client, local_time, method, url
    and status.  Requests later than the error do not count; of equal times the
    greatest request_line_id wins; without a request its columns are null.

    The search runs within each client's day, so a busy client is spread over
    many tasks.  An error with no earlier request that day takes the last one of
    the days before, found on one row per client and day.
    """
    key = ["server", "client", "day"]
    found = ["local_time", "request_line_id", "method", "url", "status"]
    asked = requests.join(errors.select("server", "client").distinct(), ["server", "client"], "left_semi").select(
        "server", "client", F.col("local_time").alias("at"), F.struct(*found).alias("request")
    )
    failed = errors.select(
        "server", "client", F.col("logged_at").alias("at"), F.struct("error_line_id", "logged_at", "message").alias("error")
    )
    events = asked.unionByName(failed, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At the same moment, requests come before errors.
    order = Window.partitionBy(*key).orderBy("at", F.col("error").isNotNull(), "request.request_line_id")
    same_day = events.withColumn(
        "same_day", F.last("request", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    before = Window.partitionBy("server", "client").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key).agg(F.max("request").alias("last"))
    earlier = days.select(*key, F.last("last", ignorenulls=True).over(before).alias("earlier"))
    matched = same_day.where("error is not null").join(earlier, key)
    request = F.coalesce("same_day", "earlier")
    return matched.select(
        "error.error_line_id", "error.logged_at", "client", "error.message",
        *[request.getField(name).alias(name) for name in ("request_line_id", "local_time", "method", "url", "status")],
    )
