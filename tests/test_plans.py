"""Physical-plan checks: pushdown, pruning, single parse, no Python in the data path."""

from __future__ import annotations

from kestrel.plans import document_jobs, sales_jobs, weblog_jobs


def _executed(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_report_parses_each_line_once(spark, medium_dir):
    plan = _executed(weblog_jobs.access_log_report_of_table(spark, medium_dir))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
    assert "EvalPython" not in plan


def test_filters_on_parsed_fields_do_not_repeat_the_regex(spark, medium_dir):
    plan = _executed(weblog_jobs.unauthorized_lines(spark, medium_dir))
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_document_query_is_pushed_into_the_scan(spark, medium_dir):
    df = document_jobs.query_log_messages(spark, medium_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(level), LessThanOrEqual(level,3)]" in plan
    assert "full_message" not in plan.split("ReadSchema:")[1]


def test_complete_predictions_has_no_full_outer_join(spark, medium_dir):
    from kestrel.operators import sales

    raw = sales_jobs.raw_test(spark, medium_dir)
    preds = sales.prepare_scoring(raw).selectExpr("Id AS PredId", "Store * 10 AS Sales")
    plan = _executed(sales.complete_predictions(raw, preds))
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan or "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_ingest_scans_and_parses_each_line_once(spark, medium_dir):
    rows = weblog_jobs.ingest_rows(weblog_jobs.access_lines(spark, medium_dir))
    plan = _executed(rows)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("regexp_replace") == 1


def test_time_filters_do_not_repeat_the_calendar_conversion(spark, medium_dir):
    for job in (weblog_jobs.hourly_requests_by_status, weblog_jobs.daily_requests_by_client):
        plan = _executed(job(spark, medium_dir))
        assert plan.count("make_timestamp_ntz") == 1
        assert plan.count("regexp_replace") == 1


def test_json_validity_is_checked_once_per_body(spark, medium_dir):
    for job in (document_jobs.account_json_profile, document_jobs.parse_account_json_strings):
        plan = _executed(job(spark, medium_dir))
        assert plan.count("get_json_object") == 1


def test_sales_cleaning_extracts_the_day_once(spark, medium_dir):
    plan = _executed(sales_jobs.prepare_sales_training(spark, medium_dir))
    assert plan.count("regexp_extract") == 1
