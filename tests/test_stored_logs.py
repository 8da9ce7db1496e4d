"""Compacted ingest tables and stored client summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from kestrel.operators import active_clients
from kestrel.plans import weblog_jobs
from kestrel.streaming import access_stream, compaction


def log_lines(spark, days, clients, first=0, repeat=1):
    """Made-up log lines: every client once a day, with one broken line."""
    start = datetime.date(2024, 3, 1)
    rows = [
        (first + 1000 * day + 10 * client + copy, "s/a", f'10.0.{client // 250}.{client % 250} - - [{start + datetime.timedelta(day):%d/%b/%Y}:10:00:00 +0000] "GET /a HTTP/1.1" 200 5')
        for day in days for client in clients for copy in range(repeat)
    ]
    return spark.createDataFrame([*rows, (first + 999_999, "s/a", "broken")], "line_id long, log_file string, line string")


def ingest(spark, lines, root, name):
    lines.repartition(6).write.parquet(f"{root}/source/{name}")
    stream = access_stream.read_line_stream(spark, f"{root}/source/*")
    access_stream.ingest_access_stream(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()


def test_compaction_leaves_every_row_once_in_few_files(spark, scratch):
    table = f"{scratch}/table"
    ingest(spark, log_lines(spark, range(3), range(90)), scratch, "first")
    ingest(spark, log_lines(spark, range(1), range(50), first=10**7, repeat=4), scratch, "second")
    key = lambda rows: sorted((row.line_id, row.client, str(row.log_date)) for row in rows.withColumn("log_date", F.to_date("local_time")).collect())
    before = key(access_stream.read_streamed_table(spark, table))
    assert max(row.files for row in compaction.file_report(spark, table).collect()) > 2
    for _ in range(2):
        compaction.compact_table(spark, table, max_rows=60)
        assert key(compaction.read_table_once(spark, table)) == before
        report = {row.log_date.day: row for row in compaction.file_report(spark, table).collect()}
        assert {day: row.lines for day, row in report.items()} == {1: 290, 2: 90, 3: 90}
        assert all(row.largest_file <= 60 and row.files <= 2 * -(-row.lines // 60) for row in report.values())
    # Rows that arrive later are found beside the compacted ones.
    ingest(spark, log_lines(spark, [5], range(7), first=2 * 10**7), scratch, "third")
    assert compaction.read_table_once(spark, table).count() == len(before) + 7
    compaction.compact_table(spark, table)
    assert {row.log_date.day: row.files for row in compaction.file_report(spark, table).collect()} == {1: 1, 2: 1, 3: 1, 6: 1}


def test_batch_ingest_writes_one_file_per_quiet_day(spark, scratch):
    weblog_jobs.ingest_access_log(log_lines(spark, range(3), range(90)).repartition(8), scratch)
    rows = weblog_jobs.read_ingested(spark, scratch).select(F.to_date("local_time"), F.input_file_name())
    assert rows.distinct().count() == 3


def test_weeks_come_from_daily_summaries(spark, scratch):
    active_clients.add_lines(log_lines(spark, [0, 1, 9], range(400)), scratch)
    # Late lines of a stored day, by clients old and new.
    active_clients.add_lines(log_lines(spark, [1, 4], range(300, 900), repeat=2), scratch)
    found = {row.log_date.day: (row.day_clients, row.week_clients) for row in active_clients.weekly_clients(spark, scratch).collect()}
    exact = {1: (400, 400), 2: (900, 900), 5: (600, 900), 10: (400, 900)}
    assert found.keys() == exact.keys()
    for day, numbers in exact.items():
        assert all(abs(got - want) <= 0.05 * want for got, want in zip(found[day], numbers)), (day, found[day])


def test_compaction_spreads_files_over_tasks_whatever_the_shuffle_setting(spark, scratch):
    ingest(spark, log_lines(spark, range(3), range(90)), scratch, "first")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        compaction.compact_table(spark, f"{scratch}/table", max_rows=20)
    finally:
        spark.conf.set(setting, before)
    files = compaction.table_rows(spark, f"{scratch}/table").select("file").distinct().collect()
    # File names start with the number of the task that wrote them.
    assert len({row.file.rsplit("/", 1)[1][:10] for row in files}) > 3
