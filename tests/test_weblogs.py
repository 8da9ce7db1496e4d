"""Access-log parsing and breakdowns against DuckDB and hand-written lines."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from kestrel.operators import weblogs
from kestrel.operators import weblogs_sql as S
from kestrel.plans import weblog_jobs as J

from .conftest import assert_same_rows

T = "[05/Jan/2024:16:05:49 -0800]"
# Made-up log lines for the test: addresses, hosts and agents are invented,
# and some lines are deliberately broken.
EDGE_LINES = [
    (f'192.0.2.1 - - {T} "GET /a?b=1 HTTP/1.1" 200 12', True),
    (f'a.example.org - kim {T} "POST /a HTTP/1.0" 304 - "-" "agent/1 (x)"', True),
    (f'192.0.2.1 - - {T} "GET /a b HTTP/1.1" 200 12', True),
    (f'192.0.2.1 - - {T} "GET  HTTP/1.1" 200 12', True),
    (f'192.0.2.1 - - {T} "GET / HTTP/1.1" 200 12 "-" "a \\"b\\""', True),
    (f'localhost - - {T} "GET / HTTP/1.1" 200 12', True),
    (f'web1.com - - {T} "GET / HTTP/1.1" 200 12', True),
    (f'::1 - - {T} "GET / HTTP/1.1" 200 12\r', True),
    (f'192.0.2.1 - a.b {T} "GET / HTTP/1.1" 200 12', True),
    (f'192.0.2.1 - - {T} "GET / HTTP/1.1" 200 12 "" "agent"', True),
    (f'192.0.2.1 - - {T} "OPTIONS * HTTP/1.0" 200 -', False),
    (f'192.0.2.1 - - {T} "-" 408 -', False),
    (f'192.0.2.1 - - {T} "GET / HTTP/1.1" 200 12 junk', False),
    ("", False),
    (f'192.0.2.1 - - {T} "GET / HTTP/1.1" 200 12\r\r', False),
    (f'sep\u0001host - - {T} "GET / HTTP/1.1" 200 12', True),
]


@pytest.fixture()
def edge(spark):
    rows = [(i, "f/access_log.1", line) for i, (line, _) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id long, log_file string, line string")


def test_edge_lines_parse_as_specified(edge):
    got = {r.line_id: r for r in weblogs.parse_access_lines(edge).collect()}
    for i, (_, ok) in enumerate(EDGE_LINES):
        assert got[i].parsed is ok, EDGE_LINES[i][0]
    assert got[0].url == "/a?b=1" and got[0].referer is None and got[0].extra == ""
    assert got[1].remote_user == "kim" and got[1].referer == "-" and got[1].user_agent == "agent/1 (x)"
    assert got[2].url == "/a b"
    assert got[3].url is None
    assert got[4].user_agent == 'a \\"b\\"'
    assert got[6].client == "web1.com" and got[7].client == "::1"
    assert got[9].referer == "" and got[9].user_agent == "agent"
    assert got[15].client == "sep\u0001host" and got[15].status == "200"
    assert all(getattr(got[10], f) is None for f in ("client", "status", "extra"))


def test_blank_variant_keeps_nulls_of_parsed_lines(edge):
    got = {r.line_id: r for r in weblogs.parse_access_lines_blank(edge).collect()}
    assert got[0].referer is None and got[0].extra == ""
    assert all(getattr(got[10], f) == "" for f in ("client", "url", "referer"))


def test_per_line_sentinels(edge):
    status = {r.line_id: r.status for r in weblogs.status_per_line(edge).collect()}
    method = {r.line_id: r.method for r in weblogs.method_per_line(edge).collect()}
    nullable = {r.line_id: r.method for r in weblogs.method_or_null_per_line(edge).collect()}
    assert status[11] == "0" and method[11] == "" and nullable[11] is None
    assert status[1] == "304" and method[1] == "POST"


def test_split_request_lines_edge(spark):
    rows = [
        (1, '1.2.3.4 - - [T] "GET /a HTTP/1.1" 200 1'),
        (2, '1.2.3.4 - - [T] "GET /a HTTP/1.1 " 200 1'),
        (3, '1.2.3.4 - - [T] "GET" 200 1'),
        (4, '1.2.3.4 - - [T] "GET  HTTP/1.1" 200 1'),
        (5, '1.2.3.4 - - [T] "GET /a b HTTP/1.1" 200 1'),
        (6, "no quotes here"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: (r.method, r.url, r.protocol) for r in weblogs.split_request_lines(df).collect()}
    assert got[1] == ("GET", "/a", "HTTP/1.1") and got[2] == got[1]
    assert got[3] == (None, None, None) and got[5] == (None, None, None) and got[6] == (None, None, None)
    assert got[4] == ("GET", "", "HTTP/1.1")


def test_log_times(spark):
    rows = [
        (1, f'1.2.3.4 - - {T} "GET / HTTP/1.1" 200 1'),
        (2, '1.2.3.4 - - [32/Jan/2024:16:05:49 -0800] "GET / HTTP/1.1" 200 1'),
        (3, '1.2.3.4 - - [29/Feb/2023:16:05:49 +0000] "GET / HTTP/1.1" 200 1'),
        (4, '1.2.3.4 - - [05/jan/2024:16:05:49 -0800] "GET / HTTP/1.1" 200 1'),
        (5, '1.2.3.4 - - [05/Jan/2024:23:59:60 +0530] "GET / HTTP/1.1" 200 1'),
        (6, '1.2.3.4 - - [05/Jan/2024:23:30:00 +0530] "GET / HTTP/1.1" 200 1'),
        (7, '1.2.3.4 - - [05/Jan/2024:23:30:00 +0530\r] "GET / HTTP/1.1" 200 1'),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: r for r in weblogs.parse_access_times(df).collect()}
    assert got[1].local_time == datetime.datetime(2024, 1, 5, 16, 5, 49)
    utc = got[1].event_time.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    assert utc == datetime.datetime(2024, 1, 6, 0, 5, 49)
    for i in (2, 3, 4, 5, 7):
        assert got[i].local_time is None and got[i].event_time is None
    utc6 = got[6].event_time.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    assert utc6 == datetime.datetime(2024, 1, 5, 18, 0, 0)


def test_report_on_empty_input_has_zero_unauthorized(spark):
    empty = spark.createDataFrame([], "line_id long, log_file string, line string")
    rows = weblogs.access_log_report(empty).collect()
    assert [(r.dimension, r.value, r.requests) for r in rows] == [("unauthorized", "401", 0)]


def test_heavy_hitter_never_collapses_hot_key(spark):
    rows = [(i, "f", f'hot - - {T} "GET / HTTP/1.1" 200 1') for i in range(300)]
    rows += [(1000 + i, "f", f'c{i} - - {T} "GET / HTTP/1.1" 200 1') for i in range(700)]
    df = spark.createDataFrame(rows, "line_id long, log_file string, line string").repartition(7)
    got = {r.client: r.requests for r in weblogs.heavy_hitter_clients(df).collect()}
    assert got == {"hot": 300.0}


def test_heavy_hitters_are_counted_exactly(spark):
    # Made-up traffic: clients just above and just below a share of 2 %.
    clients = ["a"] * 900 + ["b"] * 100 + ["c"] * 99 + [f"t{k}" for k in range(3901)]
    rows = [(i, "f", f'{client} - - {T} "GET / HTTP/1.1" 200 1') for i, client in enumerate(clients)]
    df = spark.createDataFrame(rows, "line_id long, log_file string, line string").repartition(4)
    got = {r.client: r.requests for r in weblogs.heavy_hitter_clients(df, 0.02).collect()}
    assert got == {"a": 900.0, "b": 100.0}


CASES = [
    ("parse_access_lines", S.PARSE_ACCESS_LINES_SQL),
    ("parse_access_lines_blank", S.PARSE_ACCESS_LINES_BLANK_SQL),
    ("status_per_line", S.STATUS_PER_LINE_SQL),
    ("client_per_line", S.CLIENT_PER_LINE_SQL),
    ("method_per_line", S.METHOD_PER_LINE_SQL),
    ("method_or_null_per_line", S.METHOD_OR_NULL_PER_LINE_SQL),
    ("requests_by_status", S.REQUESTS_BY_STATUS_SQL),
    ("requests_by_client", S.REQUESTS_BY_CLIENT_SQL),
    ("requests_by_method", S.REQUESTS_BY_METHOD_SQL),
    ("count_unauthorized", S.COUNT_UNAUTHORIZED_SQL),
    ("unauthorized_lines", S.UNAUTHORIZED_LINES_SQL),
    ("methods_for_unauthorized", S.METHODS_FOR_UNAUTHORIZED_SQL),
    ("unauthorized_by_client", S.UNAUTHORIZED_BY_CLIENT_SQL),
    ("bad_access_lines", S.BAD_ACCESS_LINES_SQL),
    ("duplicate_access_lines", S.DUPLICATE_ACCESS_LINES_SQL),
    ("split_request_lines", S.SPLIT_REQUEST_LINES_SQL),
    ("parse_access_times", S.PARSE_ACCESS_TIMES_SQL),
    ("hourly_requests_by_status", S.HOURLY_REQUESTS_BY_STATUS_SQL),
    ("daily_requests_by_client", S.DAILY_REQUESTS_BY_CLIENT_SQL),
    ("access_log_report_of_table", S.ACCESS_LOG_REPORT_SQL),
    ("access_log_ingest", S.ACCESS_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_expected_sql(spark, medium_dir, job, sql):
    df = getattr(J, job)(spark, medium_dir)
    if "event_time" in df.columns or "hour_start" in df.columns:
        ts = "event_time" if "event_time" in df.columns else "hour_start"
        df = df.withColumn(ts, F.to_timestamp_ntz(F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss")))
    assert_same_rows(df, sql, medium_dir)


def test_odd_tables_match(spark):
    import os

    from .conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.exists(odd):
        pytest.skip("no odd tables")
    assert_same_rows(J.requests_by_status(spark, odd), S.REQUESTS_BY_STATUS_SQL, odd)
    assert_same_rows(J.parse_access_lines(spark, odd), S.PARSE_ACCESS_LINES_SQL, odd)


def test_distinct_clients_estimate_within_five_percent(spark, medium_dir):
    est = J.distinct_clients_approx(spark, medium_dir).collect()[0].clients
    exact = J.requests_by_client(spark, medium_dir).where("client != ''").count()
    assert abs(est - exact) / exact <= 0.05


def test_ingest_rerun_replaces_instead_of_appending(spark, scratch):
    rows = [(i, "f/access_log.1", line) for i, (line, _) in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "line_id long, log_file string, line string")
    out = f"{scratch}/ingest"
    J.ingest_access_log(lines, out)
    J.ingest_access_log(lines, out)
    typed = J.read_ingested(spark, out)
    bad = J.read_quarantine(spark, out)
    assert typed.count() == sum(ok for _, ok in EDGE_LINES)
    assert bad.count() == sum(not ok for _, ok in EDGE_LINES)
    got = {r.line_id: r for r in typed.collect()}
    assert got[1].status == 304 and got[1].bytes_sent is None and got[0].bytes_sent == 12
    assert str(got[0].log_date) == "2024-01-05"


def test_heavy_hitters_meet_their_guarantees(spark, medium_dir):
    got = {r.client: r.requests for r in J.heavy_hitter_clients(spark, medium_dir).collect()}
    exact = {r.client: r.requests for r in J.requests_by_client(spark, medium_dir).collect() if r.client != ""}
    n = sum(exact.values())
    for client, count in exact.items():
        if count >= 0.01 * n:
            assert client in got and abs(got[client] - count) <= 0.05 * count
        if count < 0.005 * n:
            assert client not in got


def test_parse_and_times_match_python_brute_force(spark, medium_dir):
    import datetime
    import os
    import re

    import duckdb

    from kestrel.functions.accesslog import LINE_GRAMMAR

    pattern = re.compile(LINE_GRAMMAR)
    raw = duckdb.sql(f"SELECT line_id, line FROM '{os.path.join(medium_dir, 'access_log.parquet')}'").fetchall()
    parsed = {r.line_id: r for r in J.parse_access_lines(spark, medium_dir).collect()}
    times = {r.line_id: r.local_time for r in J.parse_access_times(spark, medium_dir).collect()}
    for line_id, line in raw:
        text = line[:-1] if line.endswith("\r") else line
        m = pattern.match(text)
        ok = m is not None and m.end() == len(text)
        row = parsed[line_id]
        assert row.parsed is ok, text
        if not ok:
            assert times[line_id] is None
            continue
        groups = m.groups()
        assert (row.client, row.method, row.status, row.bytes_sent) == (groups[0], groups[4], groups[7], groups[8])
        assert row.url == (groups[5] or None)
        try:
            local = datetime.datetime.strptime(row.time_text, "%d/%b/%Y:%H:%M:%S %z").replace(tzinfo=None)
        except ValueError:
            local = None
        assert times[line_id] == local, row.time_text


def test_duplicates_by_hash_equal_direct_grouping(spark):
    # Made-up lines: CRLF copies, empty lines, case and spacing variants, and
    # the same text in two files.
    texts = ["a b", "a b\r", "A b", "a  b", "", "", "\r", "x", "x", "x", "y"]
    rows = [(i, "f1", t) for i, t in enumerate(texts)] + [(100, "f2", "a b"), (101, "f2", "y"), (102, "f2", "y")]
    lines = spark.createDataFrame(rows, "line_id long, log_file string, line string").repartition(3)
    want = {("f1", "a b"): 2, ("f1", ""): 3, ("f1", "x"): 3, ("f2", "y"): 2}
    got = {(r.log_file, r.line): r.occurrences for r in weblogs.duplicate_access_lines(lines).collect()}
    assert got == want


def test_duplicates_shuffle_only_candidate_lines(spark):
    rows = [(i, "f", f"line {i % 7}") for i in range(50)]
    lines = spark.createDataFrame(rows, "line_id long, log_file string, line string")
    plan = weblogs.duplicate_access_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan


def test_duplicates_stay_exact_when_every_hash_collides(spark, monkeypatch):
    # Made-up lines; the hash is forced to one value so every line is a candidate.
    monkeypatch.setattr(weblogs, "_file_line_digest", lambda log_file, line: F.lit(7).cast("long"))
    rows = [(1, "f", "a"), (2, "f", "a"), (3, "f", "b"), (4, "g", "a")]
    lines = spark.createDataFrame(rows, "line_id long, log_file string, line string")
    got = [tuple(r) for r in weblogs.duplicate_access_lines(lines).collect()]
    assert got == [("f", "a", 2)]
