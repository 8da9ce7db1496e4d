"""What clients do one request after another: moves between pages, guessed passwords.

Requests are ordered per client by event time, then ``line_id``.  A busy client may
send a large share of all lines, so its requests are ordered hour by hour in many
tasks.  Only a short summary of each hour is then put in order per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.accesslog import with_access_fields, with_log_times

SLICE = ["client", "hour"]


def _requests(lines: DataFrame, fields: list[str], strict_host: bool) -> DataFrame:
    """Parsed lines with a time: line_id, client, the fields, event_time and hour."""
    parsed = with_access_fields(
        lines, fields=("parsed", "client", "time_text", *fields), keep=["line_id"], strict_host=strict_host
    )
    timed = with_log_times(parsed.where("parsed"), keep=["line_id", "client", *fields]).where("event_time is not null")
    return timed.select(
        "line_id", "client", *fields, "event_time", F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    )


def _break_before(started: str, ended: str, order, idle_seconds: int):
    """1 where more than the idle time has passed since the row before, or there is none."""
    idle = F.unix_seconds(started) - F.unix_seconds(F.lag(ended).over(order))
    return F.when(idle <= idle_seconds, 0).otherwise(1)


def page_transitions(lines: DataFrame, idle_seconds: int = 1800, strict_host: bool = False) -> DataFrame:
    """How often one page follows another within a visit, and its share of all moves from there.

    A page is a URL up to its first question mark.  Requests without a URL keep a visit
    going but are no page.
    """
    requests = _requests(lines, ["url"], strict_host).select(
        "line_id", *SLICE, "event_time", F.substring_index("url", "?", 1).alias("page")
    )
    order = Window.partitionBy(*SLICE).orderBy("event_time", "line_id")
    placed = requests.withColumn("break", _break_before("event_time", "event_time", order, idle_seconds))
    placed = placed.withColumn("part", F.sum("break").over(order))
    within = Window.partitionBy(*SLICE, "part").orderBy("event_time", "line_id")
    inner = placed.where("page is not null").select(
        F.col("page").alias("from_page"), F.lead("page").over(within).alias("to_page")
    )
    # Of each part only its ends can belong to a move that crosses into another hour.
    at = F.when(F.col("page").isNotNull(), F.struct("event_time", "line_id"))
    parts = placed.groupBy(*SLICE, "part").agg(
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        F.min_by("page", at).alias("first_page"),
        F.max_by("page", at).alias("last_page"),
    )
    by_client = Window.partitionBy("client").orderBy("hour", "part")
    parts = parts.withColumn("break", _break_before("started", "ended", by_client, idle_seconds))
    parts = parts.withColumn("visit", F.sum("break").over(by_client)).where("first_page is not null")
    by_visit = Window.partitionBy("client", "visit").orderBy("hour", "part")
    crossing = parts.select(
        F.col("last_page").alias("from_page"), F.lead("first_page").over(by_visit).alias("to_page")
    )
    moves = (
        inner.unionAll(crossing)
        .where("from_page is not null and to_page is not null")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    starts = moves.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    return moves.join(starts, "from_page").select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("all_moves")).alias("share")
    )


def guessed_passwords(
    lines: DataFrame, refusals: int = 3, code: str = "401", strict_host: bool = False
) -> DataFrame:
    """Requests let in (status 2xx) right after at least ``refusals`` refused ones of the same client."""
    requests = _requests(lines, ["status", "remote_user", "url"], strict_host)
    refused = F.coalesce(F.col("status") == F.lit(code), F.lit(False))
    before = Window.partitionBy(*SLICE).orderBy("event_time", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    # A run is a series of refusals with the request that ends it, if that lies in the same hour.
    runs = (
        requests.withColumn("refused", refused)
        .withColumn("run", F.coalesce(F.sum((~F.col("refused")).cast("long")).over(before), F.lit(0)))
        .groupBy(*SLICE, "run")
        .agg(
            F.count_if("refused").alias("refusals"),
            F.min(F.when(F.col("refused"), F.col("event_time"))).alias("first_refused"),
            F.max(
                F.when(~F.col("refused"), F.struct("line_id", "event_time", "status", "remote_user", "url"))
            ).alias("next"),
        )
        # Other requests end no run: one was refused just before neither in this hour nor in the one before.
        .where("refusals > 0 or run = 0")
    )
    earlier = Window.partitionBy("client").orderBy("hour", "run").rowsBetween(Window.unboundedPreceding, -1)
    joined = (
        runs.withColumn("series", F.coalesce(F.count("next").over(earlier), F.lit(0)))
        .groupBy("client", "series")
        .agg(
            F.sum("refusals").alias("refusals"),
            F.min("first_refused").alias("first_refused"),
            F.max("next").alias("next"),
        )
    )
    return joined.where((F.col("refusals") >= refusals) & F.col("next.status").startswith("2")).select(
        F.col("next.line_id").alias("line_id"),
        "client",
        "first_refused",
        "refusals",
        F.col("next.event_time").alias("accepted_at"),
        F.col("next.remote_user").alias("remote_user"),
        F.col("next.url").alias("url"),
    )
