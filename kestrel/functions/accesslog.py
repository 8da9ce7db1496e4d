"""Column expressions that structure Apache access-log lines.

A line is accepted when, after dropping one trailing carriage return, it wholly
matches LINE_GRAMMAR.  Its twelve groups, in order, are the twelve text fields
of ACCESS_FIELDS.  The grammar is anchored, keeps the whole first token as the
client (IPv4, IPv6, host names with or without dots), accepts any user name and
an empty referer or agent, and rejects ``OPTIONS *`` and a bare ``"-"`` request.

All fields come from ONE regex evaluation per line: the line is rewritten into
its groups joined by a control character and split once, instead of running
the pattern once per field.  A line that itself contains that control
character takes an exact per-field path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted access-log line; groups 1-12 are ACCESS_FIELDS in order.
LINE_GRAMMAR = (
    r'^(\S+) (\S+) ([^\[]+) \[([^\]]+)\] "(\S+) (/.*?)? (HTTP/[^"\s]+)" '
    r'(\d{3}) (\d+|-)( "(.*?)" "(.*)")?$'
)

# The twelve text fields of a structured line, in group order.
ACCESS_FIELDS = (
    "client",
    "ident",
    "remote_user",
    "time_text",
    "method",
    "url",
    "protocol",
    "status",
    "bytes_sent",
    "extra",
    "referer",
    "user_agent",
)

# Java-regex form of LINE_GRAMMAR for one line of text: '.' also spans a stray
# carriage return, and the match must end at the very end of the text (Java's
# '$' would also accept a final line terminator).
JAVA_LINE_GRAMMAR = "(?s)" + LINE_GRAMMAR[:-1] + r"\z"
# The same for dotted names and addresses only.
STRICT_HOST_GRAMMAR = JAVA_LINE_GRAMMAR.replace(r"^(\S+)", r"^([^\s.]*\.\S*)", 1)

_SEP = "\u0001"
_GROUPS_JOINED = _SEP + _SEP.join(f"${i}" for i in range(1, 13))
_PARTS = "_kestrel_parts"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return (lines of CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(
        line
    )


def _group_parts(line: Column, grammar: str) -> Column:
    """[""] followed by the 12 groups for a matching line; one element otherwise.

    The common path rewrites the line into its groups with one regex pass and
    splits it.  A line that contains the separator itself is matched field by
    field instead, which is exact but slower.
    """
    rewritten = F.regexp_replace(line, F.lit(grammar), F.lit(_GROUPS_JOINED))
    one_pass = F.split(rewritten, _SEP, -1)
    per_field = F.when(
        line.rlike(grammar),
        F.array(F.lit(""), *[F.regexp_extract(line, grammar, i) for i in range(1, 13)]),
    ).otherwise(F.array(F.lit("")))
    return F.when(F.instr(line, _SEP) > 0, per_field).otherwise(one_pass)


def _field_columns(parts: Column, fields) -> dict[str, Column]:
    parsed = F.size(parts) > 1
    out: dict[str, Column] = {}
    for name in fields:
        if name == "parsed":
            out[name] = parsed
            continue
        value = parts.getItem(ACCESS_FIELDS.index(name) + 1)
        if name == "url":
            value = F.when(value != "", value)
        elif name in ("referer", "user_agent"):
            value = F.when(parts.getItem(10) != "", value)
        out[name] = F.when(parsed, value)
    return out


def with_access_fields(
    df: DataFrame,
    line_col: str = "line",
    fields=("parsed",) + ACCESS_FIELDS,
    keep=None,
    strict_host: bool = False,
) -> DataFrame:
    """Add ``parsed`` and the requested ACCESS_FIELDS parsed from ``line_col``.

    ``keep`` lists the input columns to carry along (default: all).  A line
    that does not parse has ``parsed = false`` and null fields; ``url`` is null
    when empty; on a Common-format line ``extra`` is "" and referer/user_agent
    are null.  The regex rewrite is materialised once per line, however many
    fields are asked for and however the result is filtered.  With
    ``strict_host`` a line whose client holds no dot does not parse.
    """
    keep = list(df.columns) if keep is None else list(keep)
    grammar = STRICT_HOST_GRAMMAR if strict_host else JAVA_LINE_GRAMMAR
    # explode(array(x)) yields x once per line; as a Generate node it also stops
    # Catalyst from pushing filters on parsed fields below it, which would
    # otherwise inline the regex into the filter and run it twice per line.
    staged = df.select(
        *keep, F.explode(F.array(_group_parts(strip_one_cr(F.col(line_col)), grammar))).alias(_PARTS)
    )
    cols = _field_columns(F.col(_PARTS), fields)
    return staged.select(*keep, *[c.alias(n) for n, c in cols.items()])


# Bracketed log time, exactly: dd/MMM/yyyy:HH:mm:ss, a space, +hhmm or -hhmm.
TIME_SHAPE = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}[0-9]{2}\z"
)

# English month abbreviations as written in log times, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _time_number(time_text: Column, start: int, length: int) -> Column:
    """The digits at 1-based ``start`` of a log time text, as INT (null if not digits)."""
    return time_text.substr(start, length).try_cast("int")


def _wall_clock(time_text: Column) -> Column:
    """The text's wall-clock time as TIMESTAMP_NTZ; null unless it is valid."""
    ok = time_text.rlike(TIME_SHAPE)

    def num(start: int, length: int) -> Column:
        return _time_number(time_text, start, length)

    day, year = num(1, 2), num(8, 4)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), time_text.substr(4, 3)).cast(
        "int"
    )
    hour, minute, second = num(13, 2), num(16, 2), num(19, 2)
    off_h, off_m = num(23, 2), num(25, 2)
    valid_clock = (hour < 24) & (minute < 60) & (second < 60) & (off_h < 24) & (off_m < 60)
    return F.when(
        ok & valid_clock,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def _instant(time_text: Column, local: Column) -> Column:
    """The instant of a valid wall clock ``local`` read from ``time_text``."""

    def num(start: int, length: int) -> Column:
        return _time_number(time_text, start, length)

    hour, minute, second = num(13, 2), num(16, 2), num(19, 2)
    sign = F.when(time_text.substr(22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m = num(23, 2), num(25, 2)
    days = F.datediff(F.to_date(local), F.lit("1970-01-01").cast("date")).cast("long")
    wall_seconds = days * 86400 + hour * 3600 + minute * 60 + second
    offset_seconds = sign * (off_h * 3600 + off_m * 60)
    return F.when(local.isNotNull(), F.timestamp_seconds(wall_seconds - offset_seconds))


def log_time_columns(time_text: Column) -> dict[str, Column]:
    """``local_time`` (wall clock, TIMESTAMP_NTZ) and ``event_time`` (instant).

    The text must have the exact TIME_SHAPE and name a real calendar date and
    time (no roll-over: day 32 or second 60 give null).  ``event_time`` is the
    wall clock minus the offset, so ``-0800`` adds eight hours to reach UTC.  The
    arithmetic is done on epoch seconds, so the session time zone plays no part.
    """
    local = _wall_clock(time_text)
    return {"local_time": local, "event_time": _instant(time_text, local)}


def with_log_times(df: DataFrame, time_col: str = "time_text", keep=None) -> DataFrame:
    """``keep`` columns plus ``local_time`` and ``event_time`` of ``time_col``.

    As :func:`log_time_columns`, but the wall clock is materialised once per
    row (behind the same generator barrier as the line parse), so filters on
    the times do not repeat the shape check and calendar conversion.
    """
    keep = list(df.columns) if keep is None else list(keep)
    carried = keep if time_col in keep else keep + [time_col]
    staged = df.select(*carried, F.explode(F.array(_wall_clock(F.col(time_col)))).alias("local_time"))
    return staged.select(
        *keep, "local_time", _instant(F.col(time_col), F.col("local_time")).alias("event_time")
    )


def utc_hour_start(instant: Column) -> Column:
    """The instant truncated to its whole UTC hour, independent of session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
