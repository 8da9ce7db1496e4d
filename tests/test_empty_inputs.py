"""Every operator accepts empty input and returns an empty (or zero) result."""

from __future__ import annotations

from kestrel.operators import accounts, documents, sales, weblogs

LINES = "line_id long, log_file string, line string"
ADDRESS = "array<struct<street:string, city:string, state:string, postcode:string>>"


def test_weblog_operators_on_empty_lines(spark):
    empty = spark.createDataFrame([], LINES)
    for op in (weblogs.parse_access_lines, weblogs.requests_by_status, weblogs.requests_by_client,
               weblogs.bad_access_lines, weblogs.duplicate_access_lines, weblogs.hourly_requests_by_status,
               weblogs.daily_requests_by_client, weblogs.heavy_hitter_clients, weblogs.split_request_lines,
               weblogs.status_by_client, weblogs.distinct_values_for_status):
        assert op(empty).count() == 0, op.__name__
    assert [tuple(r) for r in weblogs.count_status(empty).collect()] == [("401", 0)]
    assert weblogs.distinct_clients_approx(empty).collect()[0].clients == 0.0


def test_document_operators_on_empty_collections(spark):
    docs = spark.createDataFrame([], f"_id string, address {ADDRESS}")
    assert documents.first_document(docs).count() == 0
    assert documents.documents_per_first_city(docs).count() == 0
    assert documents.count_documents(docs).collect()[0].documents == 0
    census = documents.census_with_first(docs).collect()[0]
    assert census.documents == 0 and census.first_id is None
    bodies = spark.createDataFrame([], "line_id long, body string")
    assert accounts.infer_json_schema(bodies).count() == 0
    assert accounts.profile_account_json(bodies).records.count() == 0
    assert accounts.account_json_quarantine(bodies).count() == 0


def test_sales_operators_on_empty_tables(spark):
    train = spark.createDataFrame([], "Store string, DayOfWeek string, Date string, Sales string, Customers string, "
                                      "Open string, Promo string, StateHoliday string, SchoolHoliday string")
    test = spark.createDataFrame([], "Id string, Store string, DayOfWeek string, Date string, Open string, "
                                     "Promo string, StateHoliday string, SchoolHoliday string")
    assert sales.prepare_training(train).count() == 0
    assert sales.prepare_scoring(test).count() == 0
    assert sales.rows_dropped(train, test).count() == 0
    assert sales.sales_holdout_split(train).count() == 0
    preds = spark.createDataFrame([], "PredId string, Sales double")
    assert sales.complete_predictions(test, preds).count() == 0
