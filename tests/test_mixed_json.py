"""JSON of differing structure: every path and type, one lossless schema, distinct records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kestrel.functions.jsonvalues import canonical_text, read_value
from kestrel.operators import mixed_json
from kestrel.plans.document_jobs import load_json_documents

BODIES = [
    '{"a": 1, "b": {"c": [{"d": 1.50}, {"d": "x"}, null], "e": null}, "a.b": 2}',
    '{"a": {"b": true}, "b": {"c": [], "e": true, "E2": {}}, "k": [1, [2, 3]]}',
    '{"Ab": 1, "aB": "two", "": 5}',
    '{"b": {"x.y": 3, "c": [{"d": [7]}]}, "w": 9007199254740993, "w2": 1e400, "w3": 0.1}',
    '{"w": 1, "w3": 2, "a": 1, "a": {"b": false}}',
    "[1]",
    "{bad",
    '{"a": 1} {}',
    None,
]


def table(spark, bodies):
    return spark.createDataFrame([(n, body) for n, body in enumerate(bodies)], "line_id long, body string")


def test_paths_and_types(spark):
    profile = mixed_json.profile_documents(table(spark, BODIES))
    got = {(row.path, row.type): row.documents for row in profile.paths.collect()}
    assert got == {
        ("", "integer"): 1, ("Ab", "integer"): 1, ("aB", "string"): 1, ("a", "integer"): 1, ("a", "object"): 2,
        ("a.b", "integer"): 1, ("a.b", "boolean"): 2, ("b", "object"): 3, ("b.c", "array"): 3, ("b.c[]", "object"): 2,
        ("b.c[]", "null"): 1, ("b.c[].d", "number"): 1, ("b.c[].d", "string"): 1, ("b.c[].d", "array"): 1,
        ("b.c[].d[]", "integer"): 1, ("b.e", "null"): 1, ("b.e", "boolean"): 1, ("b.E2", "object"): 1, ("b.x.y", "integer"): 1,
        ("k", "array"): 1, ("k[]", "integer"): 1, ("k[]", "array"): 1, ("k[][]", "integer"): 1,
        ("w", "integer"): 2, ("w2", "number"): 1, ("w3", "number"): 1, ("w3", "integer"): 1,
    }
    assert mixed_json.profile_documents(table(spark, [])).paths.count() == 0


def test_every_value_is_in_the_table(spark, scratch):
    rows = table(spark, BODIES)
    load_json_documents(rows, f"{scratch}/table", f"{scratch}/rejected")
    stored = {row.line_id: row for row in spark.read.parquet(f"{scratch}/table").collect()}
    assert sorted(stored) == [0, 1, 2, 3, 4]
    assert stored[0].a == "1" and json.loads(stored[1].a) == {"b": True} and stored[0]["a.b"] == 2
    assert [item and item.d for item in stored[0].b.c] == ["1.5", "x", None] and stored[3].b.c[0].d == "[7]"
    assert stored[1].k == ["1", "[2,3]"] and stored[3].b["x.y"] == 3
    assert stored[2]._other == {"Ab": "1", "aB": "two", "": "5"} and stored[1]._other == {}
    assert stored[3].w == "9007199254740993" and stored[3].w2 == "1e400" and (stored[3].w3, stored[4].w3) == (0.1, 2.0)
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert {row.line_id: row.body for row in rejected} == {n: BODIES[n] for n in range(5, 9)}


def test_equal_values_have_one_text():
    same = ['{"a": [1, "é"], "b": {"c": -0.50, "d": 0}}', '{"b":{"d":-0.0e7,"c":-5e-1},"a":[1.0,"\\u00e9"]}']
    assert len({canonical_text(read_value(text)) for text in same}) == 1
    others = ['{"a":1}', '{"a":"1"}', '{"a":null}', "{}", '{"a":[1]}', '{"a":10}', '{"a":-1}', '{"a":true}', '{"A":1}', '{"a":1e999999}']
    assert len({canonical_text(read_value(text)) for text in others}) == len(others)


def test_first_of_equal_records_stays(spark):
    bodies = ['{"a":1,"b":[1,2]}', "{}", '{ "b": [1e0, 2.0], "a": 1.00 }', '{"b":[2,1],"a":1}', '{"a":0,"a":1,"b":[1,2]}', "{", "{}"]
    got = sorted(map(tuple, mixed_json.distinct_records(table(spark, bodies)).collect()))
    assert got == [(0, bodies[0], 3), (1, "{}", 2), (3, bodies[3], 1)]


def test_exports_keep_their_documents(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/account_json.parquet")
    valid = rows.count() - mixed_json.distinct_records(rows).agg(F.sum("occurrences")).first()[0]
    from kestrel.operators.accounts import account_json_quarantine

    assert valid == account_json_quarantine(rows).count()


def test_strict_validity(spark):
    good = ['{"a":1,"a":2}', ' {\n"a": {"b": [1, -2.5e3, true, null, "\\u0041"]}} ', "{}"]
    bad = ["{'a':1}", '{"a":NaN}', '{"a":-Infinity}', '{"a":"\t"}', '{"a":01}', '{"a":1,}', "{a:1}", '{"a":1}]', '{"a":1},{"b":2}', "", "{", "1", None]
    bad += ['{"a":{"b":NaN}}', '{"a":["\t"]}', '{"a":{"b":01}}', "{\"a\":{'b':1}}", '{"a":1} x', '{"a":tru}', '{"a":"\\x"}']
    from kestrel.functions.jsondocs import with_json_validity

    found = {row.body: row.valid for row in with_json_validity(table(spark, good + bad)).collect()}
    assert found == {body: body in good for body in good + bad}
