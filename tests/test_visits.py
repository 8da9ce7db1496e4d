"""Moves between pages and guessed passwords over hand-made lines that cross hours."""

from __future__ import annotations

from kestrel.operators.visits import guessed_passwords, page_transitions


def lines(spark, *requests):
    """Made-up log lines of (client, time, url, status) for the test."""
    rows = [
        (at, f'{client} - amy [01/Jan/2024:{time} +0000] "GET {url} HTTP/1.1" {status} 5')
        for at, (client, time, url, status) in enumerate(requests)
    ]
    return spark.createDataFrame(rows, "line_id long, line string")


def test_moves_cross_hours_but_not_visits(spark):
    logged = lines(
        spark,
        ("a", "09:50:00", "/c?q=2", 200),
        ("a", "08:59:00", "/a?q=1", 200),
        ("a", "09:00:00", "/b", 200),
        ("a", "09:25:00", "/b", 200),
        ("a", "10:20:00", "/a", 200),
        ("a", "10:50:01", "/b", 200),
        ("b", "10:50:01", "/a", 200),
    )
    got = {(r.from_page, r.to_page): (r.moves, r.share) for r in page_transitions(logged).collect()}
    assert got == {("/a", "/b"): (1, 1.0), ("/b", "/b"): (1, 0.5), ("/b", "/c"): (1, 0.5), ("/c", "/a"): (1, 1.0)}


def test_refusals_add_up_over_hours(spark):
    refused = [("a", time, "/", 401) for time in ("07:59:59", "08:10:00", "11:00:00")]
    logged = lines(
        spark,
        *refused,
        ("a", "11:00:00", "/in", 204),
        ("b", "07:00:00", "/", 401),
        ("b", "07:10:00", "/", 401),
        ("b", "08:00:00", "/", 200),
        ("b", "08:00:01", "/", 401),
        ("b", "08:00:02", "/", 200),
        *[("c", "07:00:00", "/", 401)] * 3,
        ("c", "09:00:00", "/", 404),
        ("c", "09:00:01", "/", 200),
        *[("d", "07:00:00", "/", 401)] * 3,
    )
    got = [(r.line_id, r.client, r.refusals, r.remote_user, r.url) for r in guessed_passwords(logged).collect()]
    assert got == [(3, "a", 3, "amy", "/in")]


def test_moves_skip_requests_without_a_page_within_linear_frames(spark):
    logged = lines(spark, ("a", "09:00:00", "/a", 200), ("a", "09:00:02", "/b", 200), ("a", "09:00:03", "/a", 200))
    odd = spark.createDataFrame([(9, 'a - - [01/Jan/2024:09:00:01 +0000] "-" 408 0')], logged.schema)
    moves = page_transitions(logged.unionAll(odd))
    assert {(r.from_page, r.to_page, r.moves) for r in moves.collect()} == {("/a", "/b", 1), ("/b", "/a", 1)}
    # A frame that ends with the visit would be read again for each of its requests.
    assert "unboundedfollowing" not in moves._jdf.queryExecution().optimizedPlan().toString().lower()
