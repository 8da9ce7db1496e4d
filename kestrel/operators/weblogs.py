"""Access-log structuring, projections and traffic breakdowns.

Every function takes a DataFrame of log lines with at least ``line`` (and
``line_id`` / ``log_file`` where the output carries them) and returns a
DataFrame.  Lines are parsed by :mod:`kestrel.functions.accesslog`; lines that
fail the grammar are never dropped silently: breakdowns count them under
"" (client, method) or "0" (status), per-line projections give a sentinel or
null, and :func:`bad_access_lines` quarantines them.

Breakdowns are ``groupBy(...).count()`` style aggregations, so Spark combines
partial counts inside each task before the shuffle; a client that sends a large
share of all lines (a hot key) is collapsed map-side and never lands whole in
one reducer.

With ``strict_host`` only dotted names and addresses are clients: a line from
any other client counts as one that does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.accesslog import (
    ACCESS_FIELDS,
    strip_one_cr,
    utc_hour_start,
    with_access_fields,
    with_log_times,
)

UNPARSED_STATUS = "0"
UNPARSED_CLIENT = ""
UNPARSED_METHOD = ""


def parse_access_lines(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id, parsed and the twelve text fields; bad lines keep null fields."""
    return with_access_fields(lines, keep=["line_id"], strict_host=strict_host)


def parse_access_lines_blank(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """As :func:`parse_access_lines`, but a bad line gives "" in all twelve fields.

    Only a wholly failed line is blanked; on a parsed Common-format line the
    absent url/referer/agent stay null.
    """
    parsed = with_access_fields(lines, keep=["line_id"], strict_host=strict_host)
    return parsed.select(
        "line_id",
        *[F.when(F.col("parsed"), F.col(f)).otherwise(F.lit("")).alias(f) for f in ACCESS_FIELDS],
    )


def _with(lines: DataFrame, fields, keep=("line_id",), strict_host: bool = False) -> DataFrame:
    return with_access_fields(lines, fields=("parsed",) + tuple(fields), keep=list(keep), strict_host=strict_host)


def status_per_line(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id and status, "0" for a line that does not parse."""
    return _with(lines, ["status"], strict_host=strict_host).select(
        "line_id", F.coalesce("status", F.lit(UNPARSED_STATUS)).alias("status")
    )


def client_per_line(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id and client, "" for a line that does not parse."""
    return _with(lines, ["client"], strict_host=strict_host).select(
        "line_id", F.coalesce("client", F.lit(UNPARSED_CLIENT)).alias("client")
    )


def method_per_line(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id and method, "" for a line that does not parse."""
    return _with(lines, ["method"], strict_host=strict_host).select(
        "line_id", F.coalesce("method", F.lit(UNPARSED_METHOD)).alias("method")
    )


def method_or_null_per_line(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id and method, null for a line that does not parse."""
    return _with(lines, ["method"], strict_host=strict_host).select("line_id", "method")


def _breakdown(lines: DataFrame, field: str, unparsed_value: str, out_name: str, strict_host: bool = False) -> DataFrame:
    keyed = _with(lines, [field], keep=(), strict_host=strict_host).select(
        F.coalesce(field, F.lit(unparsed_value)).alias(out_name)
    )
    return keyed.groupBy(out_name).agg(F.count(F.lit(1)).alias("requests"))


def requests_by_status(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Lines per status; unparsed lines count under "0"."""
    return _breakdown(lines, "status", UNPARSED_STATUS, "status", strict_host=strict_host)


def requests_by_client(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Lines per client; unparsed lines count under ""."""
    return _breakdown(lines, "client", UNPARSED_CLIENT, "client", strict_host=strict_host)


def requests_by_method(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Lines per method; unparsed lines count under ""."""
    return _breakdown(lines, "method", UNPARSED_METHOD, "method", strict_host=strict_host)


def count_status(lines: DataFrame, code: str = "401", strict_host: bool = False) -> DataFrame:
    """One row (status, requests): parsed lines answered with ``code``, 0 if none."""
    hits = _with(lines, ["status"], keep=(), strict_host=strict_host).agg(
        F.count_if(F.col("status") == F.lit(code)).alias("requests")
    )
    return hits.select(F.lit(code).alias("status"), "requests")


def lines_with_status(lines: DataFrame, code: str = "401", strict_host: bool = False) -> DataFrame:
    """Parsed lines whose status equals ``code`` with line_id and all fields."""
    parsed = with_access_fields(lines, keep=["line_id"], strict_host=strict_host)
    return parsed.where(F.col("parsed") & (F.col("status") == F.lit(code))).select(
        "line_id", *ACCESS_FIELDS
    )


def distinct_values_for_status(
    lines: DataFrame, code: str = "401", field: str = "method", strict_host: bool = False
) -> DataFrame:
    """Distinct values of ``field`` among parsed lines with status ``code``."""
    parsed = _with(lines, ["status", field], keep=(), strict_host=strict_host)
    return parsed.where(F.col("parsed") & (F.col("status") == F.lit(code))).select(field).distinct()


def status_by_client(lines: DataFrame, code: str = "401", strict_host: bool = False) -> DataFrame:
    """Per client with at least one ``code`` line: that count and all its parsed lines."""
    parsed = _with(lines, ["client", "status"], keep=(), strict_host=strict_host).where(F.col("parsed"))
    per_client = parsed.groupBy("client").agg(
        F.count_if(F.col("status") == F.lit(code)).alias("unauthorized"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per_client.where(F.col("unauthorized") > 0)


def bad_access_lines(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Quarantine: line_id, log_file and the line (one trailing CR removed)."""
    checked = with_access_fields(lines, fields=("parsed",), keep=["line_id", "log_file", "line"], strict_host=strict_host)
    return checked.where(~F.col("parsed")).select(
        "line_id", "log_file", strip_one_cr(F.col("line")).alias("line")
    )


def _file_line_digest(log_file: Column, line: Column) -> Column:
    """64-bit hash of (log_file, line); equal pairs always share it.

    Never null, so no null test is inferred and the hash is computed once
    per line; a collision only adds a candidate that the exact regrouping
    drops again.
    """
    return F.xxhash64(log_file, line)


def duplicate_access_lines(lines: DataFrame) -> DataFrame:
    """(log_file, line) pairs occurring at least twice, with their occurrences.

    Log lines are nearly all distinct, so grouping on the text would shuffle
    the whole log.  Instead 64-bit hashes of (log_file, line) are counted first,
    and only lines whose hash occurs more than once are grouped on their actual
    text, which keeps the result exact whatever hashes collide.
    """
    keyed = lines.select("log_file", strip_one_cr(F.col("line")).alias("line"))
    digest = _file_line_digest(F.col("log_file"), F.col("line"))
    repeated = keyed.select(digest.alias("_digest")).groupBy("_digest").count().where("count > 1").select("_digest")
    candidates = keyed.withColumn("_digest", digest).join(repeated, "_digest", "left_semi")
    counts = candidates.groupBy("log_file", "line").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def split_request_lines(lines: DataFrame) -> DataFrame:
    """Method, URL and protocol from the quoted request, when it has exactly 3 tokens.

    The request is the text between the first and second double quote.  It is
    right-trimmed of spaces and split at every single space; any other token
    count (or no request) gives three nulls.
    """
    line = F.col("line")
    has_request = F.size(F.split(line, '"', 3)) >= 3
    request = F.when(has_request, F.split(line, '"', 3).getItem(1))
    tokens = F.split(F.regexp_replace(request, r" +\z", ""), " ", -1)
    three = F.size(tokens) == 3
    return lines.select(
        "line_id",
        *[F.when(three, tokens.getItem(i)).alias(n) for i, n in enumerate(("method", "url", "protocol"))],
    )


def parse_access_times(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """line_id, local_time (wall clock) and event_time (instant) of each line."""
    return with_log_times(_with(lines, ["time_text"], strict_host=strict_host), keep=["line_id"])


def _timed(lines: DataFrame, fields, strict_host: bool = False) -> DataFrame:
    parsed = _with(lines, ["time_text", *fields], keep=(), strict_host=strict_host).where(F.col("parsed"))
    return with_log_times(parsed, keep=list(fields))


def hourly_requests_by_status(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Lines per (UTC hour of event time, status); unparsed / untimed lines left out."""
    timed = _timed(lines, ["status"], strict_host=strict_host).where(F.col("event_time").isNotNull())
    return (
        timed.select(utc_hour_start(F.col("event_time")).alias("hour_start"), "status")
        .groupBy("hour_start", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def daily_requests_by_client(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """Lines per (calendar day of the server's wall clock, client)."""
    return dated_clients(lines, strict_host).groupBy("log_date", "client").agg(F.count(F.lit(1)).alias("requests"))


def dated_clients(lines: DataFrame, strict_host: bool = False) -> DataFrame:
    """The calendar day of the server's wall clock and the client of every parsed line with a time."""
    timed = _timed(lines, ["client"], strict_host=strict_host).where(F.col("local_time").isNotNull())
    return timed.select(F.to_date("local_time").alias("log_date"), "client")


def access_log_report(lines: DataFrame, code: str = "401", strict_host: bool = False) -> DataFrame:
    """The whole traffic report from ONE scan and ONE shuffle.

    Each line contributes one (dimension, value) row for client, method and
    status (unparsed lines under "", "" and "0"); a single grouped count gives
    all three breakdowns.  The ('unauthorized', code) row is read off the
    aggregated status counts, and is present with 0 when no line has that
    status.
    """
    parsed = _with(lines, ["client", "method", "status"], keep=(), strict_host=strict_host)
    dims = F.array(
        F.struct(F.lit("client").alias("dimension"), F.coalesce("client", F.lit(UNPARSED_CLIENT)).alias("value")),
        F.struct(F.lit("method").alias("dimension"), F.coalesce("method", F.lit(UNPARSED_METHOD)).alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.coalesce("status", F.lit(UNPARSED_STATUS)).alias("value")),
    )
    counted = (
        parsed.select(F.inline(dims))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    # A global conditional sum over the grouped counts: it always yields one
    # row (0 on empty input) and, having no filter to push down, shares the
    # grouped counts' shuffle instead of parsing the lines a second time.
    is_code = (F.col("dimension") == "status") & (F.col("value") == F.lit(code))
    unauthorized = counted.agg(
        F.coalesce(F.sum(F.when(is_code, F.col("requests"))), F.lit(0)).cast("long").alias("requests")
    ).select(F.lit("unauthorized").alias("dimension"), F.lit(code).alias("value"), "requests")
    return counted.unionByName(unauthorized)


def distinct_clients_approx(lines: DataFrame, relative_sd: float = 0.01, strict_host: bool = False) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients among parsed lines (one row)."""
    parsed = _with(lines, ["client"], keep=(), strict_host=strict_host).where(F.col("parsed"))
    return parsed.agg(F.approx_count_distinct("client", rsd=relative_sd).cast("double").alias("clients"))


def heavy_hitter_clients(lines: DataFrame, share: float = 0.01, strict_host: bool = False) -> DataFrame:
    """Clients sending at least ``share`` of all parsed lines, with their counts.

    Requests are counted per client inside each task before the shuffle; the
    total is the sum of those counts.
    """
    parsed = _with(lines, ["client"], keep=(), strict_host=strict_host).where(F.col("parsed"))
    counts = parsed.groupBy("client").agg(F.count(F.lit(1)).cast("double").alias("requests"))
    total = counts.agg(F.sum("requests"))
    return counts.where(F.col("requests") >= F.lit(share) * total.scalar())


def strict_host_rejects(lines: DataFrame) -> DataFrame:
    """Clients without a dot, which ``strict_host`` would reject, and their lines."""
    parsed = _with(lines, ["client"], keep=()).where(F.col("parsed") & ~F.col("client").contains("."))
    return parsed.groupBy("client").agg(F.count(F.lit(1)).alias("requests"))


def _joined_visits(parts: DataFrame, keys: list[str], idle_seconds: int) -> DataFrame:
    """Parts of visits (started, ended, requests, unauthorized) joined where less than the idle time lies between."""
    order = Window.partitionBy(*keys).orderBy("started")
    idle = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(order))
    marked = parts.withColumn("first", F.when(idle <= idle_seconds, 0).otherwise(1))
    return (
        marked.withColumn("visit", F.sum("first").over(order))
        .groupBy(*keys, "visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("unauthorized").alias("unauthorized"),
        )
        .drop("visit")
    )


def client_sessions(
    lines: DataFrame, idle_seconds: int = 1800, code: str = "401", strict_host: bool = False
) -> DataFrame:
    """Visits of each client: requests with at most the idle time between them.

    Lines are first counted per client and second, visits are then formed
    within each day and joined across days, so a busy client's lines never
    meet in one task.
    """
    timed = _timed(lines, ["client", "status"], strict_host=strict_host).where(F.col("event_time").isNotNull())
    seconds = timed.groupBy("client", F.col("event_time").alias("started")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == F.lit(code)).alias("unauthorized")
    )
    parts = seconds.withColumn("ended", F.col("started")).withColumn("day", F.floor(F.unix_seconds("started") / 86400))
    by_day = _joined_visits(parts, ["client", "day"], idle_seconds)
    return _joined_visits(by_day, ["client"], idle_seconds)
