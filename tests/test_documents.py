"""Document collections, nested fields and the accounts JSON export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import accounts, documents
from kestrel.operators import documents_sql as S
from kestrel.plans import document_jobs as J
from kestrel.sources.documents import compact_documents, scan_documents, write_documents

from .conftest import assert_same_rows, data_root

CASES = [
    ("scan_log_messages", S.SCAN_LOG_MESSAGES_SQL),
    ("scan_account_documents", S.SCAN_ACCOUNT_DOCUMENTS_SQL),
    ("query_log_messages", S.QUERY_LOG_MESSAGES_SQL),
    ("count_error_messages", S.COUNT_ERROR_MESSAGES_SQL),
    ("first_log_message", S.FIRST_LOG_MESSAGE_SQL),
    ("log_message_census", S.LOG_MESSAGE_CENSUS_SQL),
    ("document_census", S.DOCUMENT_CENSUS_SQL),
    ("first_address_city", S.FIRST_ADDRESS_CITY_SQL),
    ("city_counts_export", S.CITY_COUNTS_EXPORT_SQL),
    ("account_write_readback", S.ACCOUNT_WRITE_READBACK_SQL),
    ("upsert_account_documents", S.UPSERT_ACCOUNT_DOCUMENTS_SQL),
    ("compact_account_documents", S.UPSERT_ACCOUNT_DOCUMENTS_SQL),
    ("account_json_quarantine", S.ACCOUNT_JSON_QUARANTINE_SQL),
    ("parse_account_json_strings", S.PARSE_ACCOUNT_JSON_STRINGS_SQL),
    ("account_json_profile", S.ACCOUNT_JSON_PROFILE_SQL),
    ("accounts_as_strings", S.ACCOUNTS_AS_STRINGS_SQL),
    ("infer_account_json_schema", S.INFER_ACCOUNT_JSON_SCHEMA_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_expected_sql(spark, tables, job, sql):
    folder = os.path.join(data_root(), tables)
    if not os.path.exists(folder):
        pytest.skip("tables missing")
    assert_same_rows(getattr(J, job)(spark, folder), sql, folder)


# Bodies made up for the test: valid objects, pretty-printed, with drift, and
# several kinds of broken text.
BODIES = [
    (1, '{"account_number": 1, "balance": 10.5, "age": 31, "firstname": "A"}', True),
    (2, '{\n  "age": "31",\n  "account_number": "1"\n}', True),
    (3, '{"account_number": 1, "balance": 3', False),
    (4, '{"a": 1} junk', False),
    (5, '{"a": 1}{"b": 2}', False),
    (6, '[{"a": 1}]', False),
    (7, "42", False),
    (8, "", False),
    (9, '  {"name": "caf\\u00e9", "phone": "555"}  ', True),
    (10, '{"a": 1}, {"b": 2}', False),
    (11, '{"a": 1}]', False),
    (12, '{"a": 1}] [{"b": 1}', False),
    (13, '{"a": "x\\"}"}\n', True),
]


@pytest.fixture()
def bodies(spark):
    return spark.createDataFrame([(i, b) for i, b, _ in BODIES], "line_id long, body string")


def test_validity_and_typed_values(bodies):
    got = {r.line_id: r for r in accounts.parse_account_json_strings(bodies).collect()}
    for i, _, ok in BODIES:
        assert got[i].valid is ok, i
    assert got[1].account_number == "1" and got[1].age == "31" and got[1].balance == 10.5
    assert got[2].age == "31" and got[2].balance is None
    assert got[3].account_number is None
    assert got[9].phone == "555"
    quarantined = {r.line_id for r in accounts.account_json_quarantine(bodies).collect()}
    assert quarantined == {i for i, _, ok in BODIES if not ok}


def test_inferred_types(spark):
    # Made-up bodies exercising every inference rule.
    rows = [
        (1, '{"i": 1, "f": 1, "s": "x", "n": null, "b": true, "arr": [1], "obj": {"k": 1}, "m": 1}'),
        (2, '{"i": 2, "f": 2.5, "s": 3, "n": null, "b": false, "arr": [], "obj": {}, "m": "t"}'),
        (3, '{"e": 1e3}'),
        (4, "not json"),
    ]
    df = spark.createDataFrame(rows, "line_id long, body string")
    got = {r.field: r.type for r in accounts.infer_json_schema(df).collect()}
    assert got == {
        "i": "bigint", "f": "double", "s": "string", "n": "string", "b": "boolean",
        "arr": "array", "obj": "struct", "m": "string", "e": "double",
    }


def test_string_projection_reads_missing_keys_as_null(bodies):
    got = {r.line_id: r for r in documents.project_string_fields(bodies, "account_number age nope").collect()}
    assert got[1].account_number == "1" and got[1].age == "31" and got[1].nope is None
    assert got[4].account_number is None


def test_append_without_id_adds_copies(spark, scratch):
    target = os.path.join(scratch, "c")
    recs = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    write_documents(recs, target)
    write_documents(recs, target)
    docs = scan_documents(spark, target).collect()
    assert len(docs) == 4 and len({d._id for d in docs}) == 4


def test_keyed_write_replaces(spark, scratch):
    target = os.path.join(scratch, "k")
    write_documents(spark.createDataFrame([("1", 5), ("2", 6)], "_id string, n int"), target, id_column="_id")
    write_documents(spark.createDataFrame([("2", 7), ("3", 8)], "_id string, n int"), target, id_column="_id")
    got = {r._id: r.n for r in scan_documents(spark, target).collect()}
    assert got == {"1": 5, "2": 7, "3": 8}
    matching = scan_documents(spark, target, F.col("n") > 6).collect()
    assert sorted(r._id for r in matching) == ["2", "3"]
    # A predicate that only an older version meets must not bring it back.
    assert scan_documents(spark, target, F.col("n") == 6).count() == 0


def test_id_predicate_reaches_the_scan_of_a_keyed_collection(spark, scratch):
    target = os.path.join(scratch, "k")
    write_documents(spark.createDataFrame([("1", 5), ("2", 6)], "_id string, n int"), target, id_column="_id")
    write_documents(spark.createDataFrame([("2", 7)], "_id string, n int"), target, id_column="_id")
    scan = scan_documents(spark, target, F.col("_id") == "2")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    # Once for the versions and once for the documents.
    assert plan.count("EqualTo(_id,2)") == 2 and plan.count("PushedFilters: []") == 0
    assert [tuple(r) for r in scan.collect()] == [("2", 7)]


def test_first_city_edge_cases(spark):
    schema = "_id string, address array<struct<street:string, city:string, state:string, postcode:string>>"
    rows = [
        ("a", [("s", " Little Orrin ", None, None), ("t", "Second", None, None)]),
        ("b", []),
        ("c", None),
        ("d", [("s", None, None, None)]),
        ("e", [("s", "Little Orrin", None, None)]),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r._id: r.city for r in documents.first_address_city(df).collect()}
    assert got == {"a": " Little Orrin ", "b": None, "c": None, "d": None, "e": "Little Orrin"}
    counts = {r.city: r.documents for r in documents.documents_per_first_city(df).collect()}
    assert counts == {" Little Orrin ": 1, None: 3, "Little Orrin": 1}


def test_city_export_writes_pairs_and_refuses_existing(spark, scratch):
    schema = "_id string, address array<struct<street:string, city:string, state:string, postcode:string>>"
    df = spark.createDataFrame([("a", [("s", "X", None, None)]), ("b", None), ("c", [("s", "X", None, None)])], schema)
    out = os.path.join(scratch, "cities")
    J.export_city_counts(df, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["(X,2)", "(null,1)"]
    with pytest.raises(Exception):
        J.export_city_counts(df, out)


def test_first_document_is_smallest_id(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "_id string, n int").repartition(3)
    assert documents.first_document(df).collect()[0]._id == "a"


def test_compaction_keeps_latest_versions(spark, scratch):
    target, out = os.path.join(scratch, "k"), os.path.join(scratch, "compact")
    write_documents(spark.createDataFrame([("1", 5), ("2", 6)], "_id string, n int"), target, id_column="_id")
    write_documents(spark.createDataFrame([("2", 7)], "_id string, n int"), target, id_column="_id")
    compact_documents(spark, target, out)
    assert "_keyed" not in spark.read.parquet(out).columns
    assert {r._id: r.n for r in scan_documents(spark, out).collect()} == {"1": 5, "2": 7}


def test_collections_in_another_format(spark, scratch):
    target = os.path.join(scratch, "json_collection")
    recs = spark.createDataFrame([("1", 5), ("2", 6)], "_id string, n int")
    write_documents(recs, target, fmt="json")
    got = sorted((r._id, r.n) for r in scan_documents(spark, target, F.col("n") > 5, fmt="json").collect())
    assert got == [("2", 6)]


def test_json_rows_match_python_brute_force(spark, medium_dir):
    import json

    import duckdb

    path = os.path.join(medium_dir, "account_json.parquet")
    raw = duckdb.sql(f"SELECT line_id, body FROM '{path}'").fetchall()
    got = {r.line_id: r for r in J.parse_account_json_strings(spark, medium_dir).collect()}
    for line_id, body in raw:
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        row = got[line_id]
        assert row.valid is isinstance(obj, dict)
        if row.valid:
            for column in ("account_number", "age", "firstname", "email", "phone"):
                value = obj.get(column)
                expected = value if value is None or isinstance(value, str) else json.dumps(value)
                assert getattr(row, column) == expected
            balance = obj.get("balance")
            assert row.balance == (float(balance) if isinstance(balance, (int, float)) else None)


def test_schema_and_invalid_count_in_one_pass(spark, bodies):
    # Made-up bodies: every inference rule, an empty object and invalid text.
    rows = [
        (1, '{"i": 1, "f": 1, "s": "x", "n": null, "b": true, "arr": [1], "obj": {"k": 1}, "m": 1}'),
        (2, '{"i": 2, "f": 2.5, "s": 3, "n": null, "b": false, "arr": [], "obj": {}, "m": "t"}'),
        (3, '{"e": 1e3}'),
        (4, "not json"),
        (5, "{}"),
        (6, '{"i": 3} trailing'),
    ]
    for df in (spark.createDataFrame(rows, "line_id long, body string"), bodies):
        summary = accounts.schema_and_invalid_count(df).collect()
        types = {r.field: r.type for r in summary if r.field is not None}
        assert types == {r.field: r.type for r in accounts.infer_json_schema(df).collect()}
        invalid = sum(r.invalid_bodies for r in summary if r.field is None)
        assert invalid == accounts.account_json_quarantine(df).count()
    valid_only = spark.createDataFrame([(1, '{"a": 1}')], "line_id long, body string")
    assert [tuple(r) for r in accounts.schema_and_invalid_count(valid_only).collect()] == [("a", "bigint", 0)]


def test_numbers_keep_their_json_text(spark):
    # Made-up accounts for the test.
    rows = spark.createDataFrame(
        [
            (1, '{"account_number": 12.50, "age": 1e3, "balance": 10.0, "city": "no 1.50, \\"2.50\\" 3"}'),
            (2, '{"city": "x 1", "address": {"no": 7, "flats": [1, 2]}, "phone": -0.10}'),
            (3, "{'account_number': 1}"),
            (4, '{"city": "a\nb 1"}'),
        ],
        "line_id int, body string",
    )
    got = {r.line_id: r for r in accounts.parse_account_json_strings(rows).collect()}
    assert (got[1].account_number, got[1].age, got[1].balance, got[1].city) == ("12.50", "1e3", 10.0, 'no 1.50, "2.50" 3')
    assert (got[2].city, got[2].address, got[2].phone) == ("x 1", '{"no":7,"flats":[1,2]}', "-0.10")
    assert not got[3].valid and not got[4].valid and got[3].account_number is None
    types = {r.field: r.type for r in accounts.infer_json_schema(rows).collect()}
    assert types == {
        "account_number": "double", "age": "double", "balance": "double", "city": "string", "address": "struct", "phone": "double"
    }


def test_long_strings_with_digits_stay_as_they_are(spark):
    text = "a1 " * 30_000
    rows = spark.createDataFrame([(1, '{"city": "%s", "age": 5}' % text)], "line_id int, body string")
    row = accounts.parse_account_json_strings(rows).first()
    assert row.city == text and row.age == "5"
    assert {r.field: r.type for r in accounts.infer_json_schema(rows).collect()} == {"city": "string", "age": "bigint"}


def test_later_write_wins_and_may_add_fields(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "c")
    write_documents(spark.createDataFrame([("1", 5), ("1", 6), (None, 9)], "k string, n long"), target, id_column="k")
    monkeypatch.setattr("time.time_ns", lambda: 0)
    write_documents(spark.createDataFrame([("1", 7, "new")], "k string, n int, s string"), target, id_column="k")
    docs = scan_documents(spark, target)
    assert sorted((r.n, r.s) for r in docs.collect()) == [(7, "new"), (9, None)]
    assert "SortAggregate" not in docs._jdf.queryExecution().executedPlan().toString()


def test_each_document_is_keyed_by_its_id(spark):
    docs = spark.createDataFrame([("a", 1, None), ("b", None, "x")], "_id string, n int, s string")
    keyed = [r.document for r in documents.key_documents_by_id(docs).collect()]
    assert [{k: tuple(v) for k, v in d.items()} for d in keyed] == [{"a": (1, None)}, {"b": (None, "x")}]


def test_local_records_join_the_accounts(spark, medium_dir):
    got = J.append_local_records(spark, medium_dir)
    assert_same_rows(got, S.APPEND_LOCAL_RECORDS_SQL, medium_dir)


def test_message_patterns(spark, medium_dir):
    assert_same_rows(J.log_message_patterns(spark, medium_dir), S.LOG_MESSAGE_PATTERNS_SQL, medium_dir)


def test_profile_of_json_lines_files(spark, scratch):
    folder = os.path.join(scratch, "lines")
    # Made-up accounts for the test.
    lines = ['{"city": "a", "age": 1}', '{"age": 1, "city": "\\u0061"}', '{"city": "A"}', "no json", ""]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(folder)
    got = {(r.city, r.age): r.occurrences for r in J.profile_account_files(spark, folder, "people").collect()}
    assert got == {("a", "1"): 2, ("A", None): 1}
    assert spark.sql("SELECT count(*) FROM people").first()[0] == 3
