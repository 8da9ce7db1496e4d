"""Vectors, web addresses and tool calls over small rows, odd ones included."""

from __future__ import annotations

import json

import numpy as np

from kestrel.llm.tool_calls import link_tool_calls
from kestrel.llm.url_filter import RULES, fit_url_classifier, judge_urls, labelled_urls
from kestrel.llm.vector_search import nearest_vectors


def test_nearest_vectors_find_nearly_all(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[0]
    rows = [(number, vector.tolist()) for number, vector in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (None, [1.0] * 16), (5004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        assert abs(row.score - vectors[row.query_id] @ vectors[row.vec_id]) < 1e-9
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, 1500, 50))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        order = [int(at) for at in np.lexsort((np.arange(1500), -scores.round(9))) if at != query][:20]
        hits += len(set(order) & set(near))
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(n, [1.0, float(n)]) for n in range(4)], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_longest_rule_decides_and_the_rest_is_learnt(spark):
    urls = {
        "http://A.Example.org/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org": ("notexample.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://free-bets.example.net/en/7": ("free-bets.example.net", "/en/7", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(url, "own") for url in urls], "url string, _host string")
    judged = judge_urls(table, fit_url_classifier(labelled_urls(spark)), RULES)
    got = {r.url: (r.judgement.host, r.judgement.path, r.judgement.rule, r.judgement.verdict) for r in judged.collect()}
    assert got == urls and judged.columns == ["url", "_host", "judgement"]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls and results made up for this test.
    calls = [
        (1, "c", 3, "add", '{"b": 2, "a": 1.5}', "b"),
        (1, "b", 2, "add", '{"a": "x"}', "a"),
        (1, "a", 1, "add", "[1", "unknown"),
        (1, "p", 5, "none", "{}", "q"),
        (1, "q", 6, "add", None, "p"),
        (None, "a", 1, "add", "{}", None),
        (1, "c", 9, "later", "{}", None),
    ]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(
            [(1, "c", "3.5"), (2, "z", "lost"), (2, None, "nameless"), (2, None, "other")],
            "conv_id long, call_id string, content string",
        ),
        spark.createDataFrame(
            [("add", "a", "number", True), ("add", "b", "integer", True)],
            "name string, parameter string, type string, required boolean",
        ),
    )
    found = linked.collect()
    rows = {row.call_id: row for row in found if row.conv_id == 1}
    assert {key: row.step for key, row in rows.items()} == {"a": 0, "b": 1, "c": 2, "p": None, "q": None}
    assert rows["c"].answered and rows["c"].problems == []
    assert rows["c"].json == '{"arguments":{"a":1.5,"b":2},"id":"c","name":"add","result":"3.5"}'
    assert rows["b"].problems == ["missing b", "a is no number"]
    assert rows["a"].problems == ["arguments are no JSON object"] and rows["p"].problems == ["unknown tool"]
    assert json.loads(rows["b"].json)["id"] == "b"
    alone = sorted((row for row in found if row.conv_id != 1), key=lambda row: row.json)
    assert [row.json for row in alone] == ['{"id":"z","result":"lost"}', '{"result":"nameless"}', '{"result":"other"}']
    assert all((row.turn, row.step, row.answered, row.problems) == (None, None, True, ["no call"]) for row in alone)
