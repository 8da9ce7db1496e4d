"""Sources and sinks: text folders with CRLF files, CSV, JSON Lines, views."""

from __future__ import annotations

import os

import pytest
from kestrel.sources.json import read_json_documents, read_json_lines
from kestrel.sources.text import read_text_folder, write_pairs_text
from kestrel.sources.views import query_view, records_frame


def test_text_folder_strips_lf_and_crlf(spark, scratch):
    # Made-up file contents for the test.
    os.makedirs(os.path.join(scratch, "srv"))
    with open(os.path.join(scratch, "srv", "access_log.1"), "wb") as f:
        f.write(b"a\r\nb\r\n\r\nc\r\r\n")
    with open(os.path.join(scratch, "access_log.2"), "wb") as f:
        f.write(b"x\ny\n\n")
    rows = sorted((r.log_file, r.line) for r in read_text_folder(spark, scratch).collect())
    assert rows == sorted([
        ("srv/access_log.1", "a"), ("srv/access_log.1", "b"), ("srv/access_log.1", ""),
        ("srv/access_log.1", "c\r"), ("access_log.2", "x"), ("access_log.2", "y"), ("access_log.2", ""),
    ])


def test_pairs_text(spark, scratch):
    df = spark.createDataFrame([("a", 2), (None, 1)], "k string, n long")
    out = os.path.join(scratch, "pairs")
    write_pairs_text(df, "k", "n", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(a,2)", "(null,1)"]


def test_json_lines_inference_sees_every_record(spark, scratch):
    path = os.path.join(scratch, "a.json")
    with open(path, "w") as f:
        f.write('{"n": 1, "s": "x"}\n{"n": 2.5}\n{"n": 3, "t": true}\n')
    df = read_json_lines(spark, path)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"n": "double", "s": "string", "t": "boolean"}
    multi = os.path.join(scratch, "b.json")
    with open(multi, "w") as f:
        f.write('[{"n": 1},\n {"n": 2}]')
    assert read_json_documents(spark, multi).count() == 2


def test_view_query_and_records(spark):
    # Made-up records for the test.
    df = records_frame(spark, [("kim", 30), ("lee", 41)], "name string, age int")
    out = query_view(df, "people", "SELECT name FROM people WHERE age > 35").collect()
    assert [r.name for r in out] == ["lee"]


def test_scale_settings_size_partitions_by_input():
    from kestrel.session import scale_settings

    big = scale_settings(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    small = scale_settings(1 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"


def test_text_folder_names_with_spaces_and_plus(spark, scratch):
    root = os.path.join(scratch, "logs dir+1")
    os.makedirs(os.path.join(root, "web 1"))
    with open(os.path.join(root, "web 1", "access+log%2.txt"), "wb") as f:
        f.write(b"line one\r\n")
    rows = [(r.log_file, r.line) for r in read_text_folder(spark, root).collect()]
    assert rows == [("web 1/access+log%2.txt", "line one")]


def test_command_line_runner_writes_parquet(spark, small_dir, scratch):
    from kestrel.__main__ import main

    out = os.path.join(scratch, "cli_out")
    main(["weblog_jobs.requests_by_status", small_dir, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sum(r.requests for r in rows) == spark.read.parquet(os.path.join(small_dir, "access_log.parquet")).count()
