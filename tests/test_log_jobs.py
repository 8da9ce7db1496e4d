"""Error logs, visits, the strict host rule and ingest of log text files."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import errorlogs, weblogs
from kestrel.operators import weblogs_sql as S
from kestrel.plans import weblog_jobs as J

from .conftest import assert_same_rows, data_root

CASES = [
    ("error_log_entries", S.ERROR_LOG_ENTRIES_SQL),
    ("error_log_requests", S.ERROR_LOG_REQUESTS_SQL),
    ("client_sessions", S.CLIENT_SESSIONS_SQL),
    ("strict_host_rejects", S.STRICT_HOST_REJECTS_SQL),
    ("page_transitions", S.PAGE_TRANSITIONS_SQL),
    ("guessed_passwords", S.GUESSED_PASSWORDS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_expected_sql(spark, tables, job, sql):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    rows = getattr(J, job)(spark, folder)
    for name, kind in rows.dtypes:
        if kind == "timestamp":
            utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(name).cast("timestamp_ntz"))
            rows = rows.withColumn(name, utc)
    assert_same_rows(rows, sql, folder)


def _line(client, time, status=200):
    return f'{client} - - [{time} +0000] "GET / HTTP/1.1" {status} 5'


def _lines(spark, *lines):
    return spark.createDataFrame([(i, "s/log", line) for i, line in enumerate(lines)], "line_id long, log_file string, line string")


def test_visits_end_after_more_than_the_idle_time_and_cross_midnight(spark):
    # Made-up requests for the test.
    lines = _lines(
        spark,
        _line("a", "01/Jan/2024:23:50:00"),
        _line("a", "02/Jan/2024:00:20:00", 401),
        _line("a", "02/Jan/2024:00:50:01"),
        _line("a", "01/Jan/2024:23:50:00"),
        _line("b", "01/Jan/2024:23:50:00"),
        "no log line",
    )
    got = sorted((r.client, r.requests, r.unauthorized) for r in weblogs.client_sessions(lines).collect())
    assert got == [("a", 1, 0), ("a", 3, 1), ("b", 1, 0)]


def test_strict_host_counts_undotted_clients_as_unparsed(spark):
    # Made-up requests for the test.
    time = "01/Jan/2024:00:00:00"
    lines = _lines(spark, *[_line(c, time) for c in ("localhost", "::1", "a.example.org", "::ffff:1.2.3.4", "localhost")])
    by_client = {r.client: r.requests for r in weblogs.requests_by_client(lines, strict_host=True).collect()}
    assert by_client == {"": 3, "a.example.org": 1, "::ffff:1.2.3.4": 1}
    assert {r.client: r.requests for r in weblogs.strict_host_rejects(lines).collect()} == {"localhost": 2, "::1": 1}


def test_error_entries_and_quarantine(spark):
    # Made-up error-log lines for the test.
    lines = _lines(
        spark,
        "[Mon Feb  5 06:48:09 2024] [error] [client 192.0.2.1] [core] lost\r",
        "[Tue Feb 30 06:48:09 2024] started",
        "[Mon feb 5 06:48:09 2024] [warn] ",
        "",
        "\r",
        "stack trace",
    )
    got = [tuple(r)[2:] for r in errorlogs.error_log_entries(lines).orderBy("line_id").collect()]
    assert got == [
        (datetime.datetime(2024, 2, 5, 6, 48, 9), "error", "192.0.2.1", "[core] lost"),
        (None, None, None, "started"),
        (None, "warn", None, ""),
    ]
    assert [r.line for r in errorlogs.bad_error_lines(lines).collect()] == ["stack trace"]


def test_latest_request_may_lie_days_back_and_ties_go_to_the_last_line(spark):
    def at(day, hour):
        return datetime.datetime(2024, 1, day, hour)

    errors = spark.createDataFrame(
        [(1, "s", "a", at(1, 1), "early"), (2, "s", "a", at(1, 5), "tie"), (3, "s", "a", at(9, 5), "late"), (4, "t", "a", at(9, 5), "other")],
        "error_line_id long, server string, client string, logged_at timestamp_ntz, message string",
    )
    requests = spark.createDataFrame(
        [(1, "s", "a", at(1, 5), "GET", "/1", "200"), (2, "s", "a", at(1, 5), "GET", None, "200"), (3, "s", "a", at(1, 4), "GET", "/3", "200"), (9, "s", "a", at(9, 6), "GET", "/9", "200")],
        "request_line_id long, server string, client string, local_time timestamp_ntz, method string, url string, status string",
    )
    got = {r.error_line_id: r.request_line_id for r in errorlogs.latest_requests(errors, requests).collect()}
    assert got == {1: None, 2: 2, 3: 2, 4: None}


def test_folder_of_text_logs_is_ingested(spark, scratch):
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(folder, "web"))
    assert J.ingest_text_logs(spark, folder, out).count() == 0
    # Made-up requests for the test.
    good = _line("a", "01/Jan/2024:00:00:00")
    with open(os.path.join(folder, "web", "one.log"), "w", newline="") as file:
        file.write(f"{good}\n{good}\nbad\n")
    with open(os.path.join(folder, "two.log"), "w", newline="") as file:
        file.write(f"{good}\r\nworse\r\n")
    for _ in range(2):
        rows = J.ingest_text_logs(spark, folder, out)
        assert sorted(r.log_file for r in rows.collect()) == ["two.log", "web/one.log", "web/one.log"]
        assert sorted((r.log_file, r.line) for r in J.read_quarantine(spark, out).collect()) == [("two.log", "worse"), ("web/one.log", "bad")]
