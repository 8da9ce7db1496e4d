"""Imports of files: accounts into a stored collection, saved search responses."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans.document_jobs import import_account_files, load_search_responses
from kestrel.sources.snapshots import latest_snapshot, new_snapshot

# Made-up export lines for the test.
STORED_TWICE = '{"account_number": 7, "firstname": "Ann", "age": "x1", "address": "1 Elm St", "city": "Ulm"}'
REJECTED = {
    '{"account_number": "01", "age": 3}': "differing records",
    '{"account_number": 1, "age": 3}': "differing records",
    '{"account_number": 99999999999999999999}': "no account number",
    '{"firstname": "Bo"}': "no account number",
    '{"account_number": 8': "no JSON object",
    "": "no JSON object",
}


def test_accounts_replace_stored_ones(spark, scratch):
    collection, quarantine, export = (os.path.join(scratch, name) for name in ("accounts", "rejected", "export"))
    old = [(7, "Old", "a"), (7, "Older", "b"), (1, "Kept", "c"), (None, "No number", "d")]
    spark.createDataFrame(old, "account_number long, firstname string, note string").write.parquet(new_snapshot(collection))
    texts = [STORED_TWICE, STORED_TWICE, '{"account_number": "-5", "age": 30, "balance": 2}', *REJECTED]
    spark.createDataFrame([(text,) for text in texts], "value string").write.text(export)
    states = []
    for _ in range(2):
        rows = import_account_files(spark, export, collection, quarantine)
        states.append(sorted((r.account_number or 0, r.firstname or "", r.age, r.balance, r.note) for r in rows.collect()))
        rejected = spark.read.parquet(latest_snapshot(spark, quarantine)).collect()
        assert sorted((r.line, r.reason) for r in rejected) == sorted(REJECTED.items())
    assert states[0] == states[1] == [
        (-5, "", 30, 2.0, None),
        (0, "No number", None, None, "d"),
        (1, "Kept", None, None, "c"),
        (7, "Ann", None, None, None),
    ]
    street = rows.where("account_number = 7").select(F.inline("address")).collect()
    assert [tuple(row) for row in street] == [("1 Elm St", "Ulm", None, None)]


def test_first_import_creates_the_collection(spark, scratch):
    export = os.path.join(scratch, "export")
    spark.createDataFrame([(STORED_TWICE,)], "value string").write.text(export)
    rows = import_account_files(spark, export, os.path.join(scratch, "accounts"), os.path.join(scratch, "rejected"))
    assert [row.account_number for row in rows.collect()] == [7]


def save(folder, name, *sources):
    hits = [{"_id": source["_id"], "_score": 1.0, "_source": source} for source in sources]
    with open(os.path.join(folder, name), "w") as file:
        json.dump({"took": 2, "hits": {"total": len(hits), "hits": hits}}, file, indent=1, ensure_ascii=False)


def test_messages_of_several_responses_come_once(spark, scratch):
    # Made-up messages for the test.
    one = {"_id": "1", "level": 3, "message": "Größe\nzwei", "streams": []}
    two = {"_id": "2", "level": 6, "title": "007", "took": 5}
    save(scratch, "a.json", one, two)
    save(scratch, "b.json", one)
    save(scratch, "none.json")
    got = {row._id: row for row in load_search_responses(spark, scratch).collect()}
    assert sorted(got) == ["1", "2"]
    assert (got["1"].message, got["1"].streams, got["1"].title) == ("Größe\nzwei", [], None)
    assert (got["2"].title, got["2"].streams) == ("007", None)
    assert [row._id for row in load_search_responses(spark, scratch, F.col("level") <= 3).collect()] == ["1"]


def test_damaged_response_stops_the_load(spark, scratch):
    with open(os.path.join(scratch, "cut.json"), "w") as file:
        file.write('{"hits": {"hits": [{"_id": "1", "_so')
    with pytest.raises(Exception, match="(?i)malformed"):
        load_search_responses(spark, scratch).collect()
