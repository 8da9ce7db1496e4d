"""Streaming jobs over small hand-made file feeds, with a stop and a restart."""

from __future__ import annotations

import os

from kestrel.operators import weblogs
from kestrel.streaming import access_stream, message_stream

# Made-up log lines and messages for the test.
T = "[05/Jan/2024:16:05:49 -0800]"


def _lines(spark, start, count, status):
    rows = [(start + i, "s/access_log.1", f'10.0.0.{i % 3} - - {T} "GET / HTTP/1.1" {status} 1') for i in range(count)]
    rows.append((start + count, "s/access_log.1", "garbage line"))
    return spark.createDataFrame(rows, access_stream.LINE_SCHEMA)


def test_status_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "src")
    result, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = _lines(spark, 0, 5, 200)
    first.coalesce(1).write.parquet(os.path.join(source, "a"))

    def run():
        lines = access_stream.read_line_stream(spark, os.path.join(source, "*"))
        access_stream.status_counts_stream(lines, result, ckpt).awaitTermination()

    run()
    second = _lines(spark, 100, 3, 401)
    second.coalesce(1).write.parquet(os.path.join(source, "b"))
    run()
    got = {r.status: r.requests for r in access_stream.read_counts(spark, result).collect()}
    want = {r.status: r.requests for r in weblogs.requests_by_status(first.unionByName(second)).collect()}
    assert got == want == {"200": 5, "401": 3, "0": 2}


def test_hourly_counts_include_late_lines(spark, scratch):
    source = os.path.join(scratch, "src")
    result, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    rows = [
        (1, "f", f'a - - [05/Jan/2024:16:05:49 -0800] "GET / HTTP/1.1" 200 1'),
        (2, "f", f'a - - [05/Jan/2024:22:05:49 -0800] "GET / HTTP/1.1" 200 1'),
    ]
    spark.createDataFrame(rows, access_stream.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "a"))

    def run():
        lines = access_stream.read_line_stream(spark, os.path.join(source, "*"))
        access_stream.hourly_status_stream(lines, result, ckpt).awaitTermination()

    run()
    late = [(3, "f", f'a - - [05/Jan/2024:16:59:00 -0800] "GET / HTTP/1.1" 200 1')]
    spark.createDataFrame(late, access_stream.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "b"))
    run()
    got = sorted((r.hour_start.hour, r.requests) for r in access_stream.read_hourly(spark, result).collect())
    assert got == [(0, 2), (6, 1)]


def test_message_ingest_drops_replayed_ids(spark, scratch):
    source = os.path.join(scratch, "src")
    table, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = "_id string, timestamp string, level bigint, facility string, message string"
    # Made-up log messages for the test.
    batch = [("b", "2025-06-01 10:00:00.250", 3, "f", "m1"), ("a", "2025-06-01T10:00:00Z", 6, "f", "m2"),
             ("c", "June 1st", None, "g", "m3")]
    spark.createDataFrame(batch, schema).coalesce(1).write.parquet(os.path.join(source, "a"))

    def run():
        docs = spark.readStream.schema(schema).parquet(os.path.join(source, "*"))
        message_stream.ingest_message_stream(docs, table, ckpt).awaitTermination()

    run()
    replay = batch[:2] + [("d", "2025-06-02 00:00:00.000", 1, "g", "m4")]
    spark.createDataFrame(replay, schema).coalesce(1).write.parquet(os.path.join(source, "b"))
    run()
    got = {r._id: r.event_time for r in message_stream.read_messages(spark, table).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    assert got["c"] is None
    assert got["b"].microsecond == 250000 and got["a"].hour == 10


def test_status_counts_from_arriving_text_files(spark, scratch):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    result, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    with open(os.path.join(source, "a.log"), "wb") as f:
        f.write(f'1.2.3.4 - - {T} "GET / HTTP/1.1" 200 5\r\n\r\njunk\r\n'.encode())

    def run():
        lines = access_stream.read_text_stream(spark, source)
        access_stream.status_counts_stream(lines, result, ckpt).awaitTermination()

    run()
    with open(os.path.join(source, "b.log"), "wb") as f:
        f.write(f'1.2.3.4 - - {T} "GET / HTTP/1.1" 404 5\n'.encode())
    run()
    got = {r.status: r.requests for r in access_stream.read_counts(spark, result).collect()}
    assert got == {"200": 1, "0": 2, "404": 1}


def test_message_ingest_with_a_hot_id(spark, scratch):
    source = os.path.join(scratch, "src")
    table, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = "_id string, timestamp string, level bigint, facility string, message string"
    # Made-up messages: one id re-delivered thousands of times, plus a null level.
    hot = [("hot", "2025-06-01 10:00:00.000", 3, "f", "again")] * 3000
    rest = [(f"id{i}", "2025-06-01 10:00:00.000", i if i % 2 else None, "f", "m") for i in range(20)]
    spark.createDataFrame(hot[:1500] + rest, schema).repartition(3).write.parquet(os.path.join(source, "a"))
    spark.createDataFrame(hot[1500:] + rest[:5], schema).repartition(2).write.parquet(os.path.join(source, "b"))
    docs = spark.readStream.schema(schema).parquet(os.path.join(source, "*"))
    message_stream.ingest_message_stream(docs, table, ckpt).awaitTermination()
    rows = message_stream.read_messages(spark, table).collect()
    assert sorted(r._id for r in rows) == sorted(["hot"] + [f"id{i}" for i in range(20)])
    levels = {r._id: r.level for r in rows}
    assert levels["id1"] == 1 and levels["id2"] is None


def test_repeated_ids_are_thinned_before_the_shuffle(spark):
    schema = "_id string, timestamp string, level bigint, facility string, message string"
    # Made-up messages for the test.
    rows = [("x", "t", 1, "f", "m")] * 500 + [("y", "t", None, "f", "m"), ("z", None, 2, None, None)]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    thinned = message_stream.combine_repeated_ids(df)
    got = sorted(tuple(r) for r in thinned.collect())
    assert got == [("x", "t", 1, "f", "m"), ("y", "t", None, "f", "m"), ("z", None, 2, None, None)]


def test_line_stream_takes_all_new_files_unless_bounded(spark, scratch):
    source = os.path.join(scratch, "src")
    for i in range(3):
        _lines(spark, 10 * i, 2, 200).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    batches = {}
    for bound in (None, 1):
        result, ckpt = os.path.join(scratch, f"out{bound}"), os.path.join(scratch, f"ckpt{bound}")
        lines = access_stream.read_line_stream(spark, os.path.join(source, "*"), files_per_batch=bound)
        query = access_stream.status_counts_stream(lines, result, ckpt)
        query.awaitTermination()
        batches[bound] = sum(1 for p in query.recentProgress if p["numInputRows"] > 0)
        got = {r.status: r.requests for r in access_stream.read_counts(spark, result).collect()}
        assert got == {"200": 6, "0": 3}
    assert batches == {None: 1, 1: 3}


def test_strict_hosts_in_running_counts(spark, scratch):
    source, result = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows = [(at, "f", f'{client} - - [05/Jan/2024:16:05:49 -0800] "GET / HTTP/1.1" 200 1') for at, client in enumerate(("a", "a.b"))]
    spark.createDataFrame(rows, access_stream.LINE_SCHEMA).write.parquet(source)
    lines = access_stream.read_line_stream(spark, source)
    access_stream.status_counts_stream(lines, result, os.path.join(scratch, "ckpt"), strict_host=True).awaitTermination()
    assert {r.status: r.requests for r in access_stream.read_counts(spark, result).collect()} == {"200": 1, "0": 1}
