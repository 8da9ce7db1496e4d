"""Store-sales cleaning, encoding and models: expected-result SQL, brute force and laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import forecast, sales
from kestrel.operators import sales_sql as S
from kestrel.plans import sales_jobs as J

from .conftest import assert_same_rows, data_root

CASES = [
    ("lenient_sales_casts", S.LENIENT_SALES_CASTS_SQL),
    ("sales_day_of_month", S.SALES_DAY_OF_MONTH_SQL),
    ("prepare_sales_training", S.PREPARE_SALES_TRAINING_SQL),
    ("prepare_sales_scoring", S.PREPARE_SALES_SCORING_SQL),
    ("scoring_required_rows", S.SCORING_REQUIRED_ROWS_SQL),
    ("drop_incomplete_rows", S.DROP_INCOMPLETE_ROWS_SQL),
    ("distinct_scoring_ids", S.DISTINCT_SCORING_IDS_SQL),
    ("sales_holdout_split", S.SALES_HOLDOUT_SPLIT_SQL),
    ("sales_rows_dropped", S.SALES_ROWS_DROPPED_SQL),
    ("holiday_indexes", S.HOLIDAY_INDEXES_SQL),
    ("one_hot_sales_features", S.ONE_HOT_SALES_FEATURES_SQL),
    ("sales_feature_vectors", S.SALES_FEATURE_VECTORS_SQL),
    ("sales_feature_model", S.SALES_FEATURE_MODEL_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_expected_sql(spark, tables, job, sql):
    folder = os.path.join(data_root(), tables)
    if not os.path.exists(folder):
        pytest.skip("tables missing")
    assert_same_rows(getattr(J, job)(spark, folder), sql, folder)


def test_casts_and_day_of_month(spark):
    df = spark.createDataFrame([("", "2015-07-09"), ("-", "2015-02-31"), ("7", "07/09/2015"), ("1.0", "x 1-2-3 4-5-6")], "v string, d string")
    got = df.select(F.col("v").try_cast("double").alias("dbl"), F.col("v").try_cast("int").alias("i"),
                    sales.day_of_month(F.col("d")).alias("dom")).collect()
    assert [(r.dbl, r.i, r.dom) for r in got] == [(None, None, 9.0), (None, None, 31.0), (7.0, 7, None), (1.0, None, 3.0)]


def test_indexer_and_one_hot_follow_frequency_and_position_rules(spark):
    rows = [(1.0, 1, 1.0, "b", "0", 1.0, 10.0), (3.0, 1, 2.0, "a", "0", 2.0, 11.0),
            (7.0, 0, 3.0, "c", "1", 3.0, 12.0), (3.0, 1, 1.0, "c", "0", 4.0, 13.0)]
    df = spark.createDataFrame(rows, "Store double, Open int, DayOfWeek double, StateHoliday string, "
                                     "SchoolHoliday string, DayOfMonth double, label double")
    model = forecast.fit_features(df)
    idx = {(r.column, r.value): r.idx for r in forecast.holiday_indexes(spark, model).collect()}
    assert idx[("StateHoliday", "c")] == 0.0 and idx[("StateHoliday", "a")] == 1.0 and idx[("StateHoliday", "b")] == 2.0
    layout = {(r.column, r.value): (r.width, r.slot) for r in forecast.one_hot_layout(df, model).collect()}
    assert layout[("Store", "1")] == (7, 1) and layout[("Store", "3")] == (7, 3) and layout[("Store", "7")] == (7, None)
    assert layout[("StateHoliday", "b")] == (2, None)


def test_encoding_fails_on_unseen_values(spark):
    train = spark.createDataFrame([(1.0, 1, 1.0, "0", "0", 1.0), (2.0, 1, 2.0, "a", "1", 2.0)],
                                  "Store double, Open int, DayOfWeek double, StateHoliday string, SchoolHoliday string, DayOfMonth double")
    model = forecast.fit_features(train)
    bad = spark.createDataFrame([(1.0, 1, 1.0, "z", "0", 1.0)], train.schema)
    with pytest.raises(Exception):
        model.transform(bad).collect()
    beyond = spark.createDataFrame([(9.0, 1, 1.0, "0", "0", 1.0)], train.schema)
    with pytest.raises(Exception):
        model.transform(beyond).collect()


def test_plain_linear_fit_equals_least_squares(spark, medium_dir):
    training = sales.prepare_training(J.raw_train(spark, medium_dir))
    model = forecast.fit_features(training)
    vectors = model.transform(training).select("features", "label")
    got = {r.term: r.coefficient for r in forecast.fit_plain_linear(vectors).collect()}
    rows = vectors.collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    used = np.flatnonzero(np.abs(x).sum(axis=0) > 0)
    design = np.hstack([np.ones((len(y), 1)), x[:, used]])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert math.isclose(got["intercept"], beta[0], rel_tol=0.01, abs_tol=0.01)
    for j, pos in enumerate(used):
        assert math.isclose(got[f"slot_{pos}"], beta[j + 1], rel_tol=0.01, abs_tol=0.01), pos
    for pos in set(range(x.shape[1])) - set(used):
        assert got[f"slot_{pos}"] == 0.0


def test_holdout_metrics_formulas(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0), (8.0, 6.0)], "prediction double, label double")
    m = forecast.holdout_metrics(df).collect()[0]
    assert math.isclose(m.explained_variance, 9.0)
    assert math.isclose(m.mse, 5 / 3)
    assert math.isclose(m.r2, 9 / 14)
    assert math.isclose(m.rmse, math.sqrt(5 / 3))


def test_complete_predictions_edge_cases(spark):
    raw = spark.createDataFrame([("1",), ("1",), ("2",)], "Id string")
    preds = spark.createDataFrame([("1", 5.0), ("3", -2.0)], "PredId string, Sales double")
    got = sorted((r.Id or "", r.Sales) for r in sales.complete_predictions(raw, preds).collect())
    assert got == [("", -2.0), ("1", 5.0), ("2", 0.0)]


def test_split_is_stable_under_repartitioning(spark, medium_dir):
    raw = J.raw_train(spark, medium_dir)
    a = sales.sales_holdout_split(raw)
    b = sales.sales_holdout_split(raw.repartition(5, "Date"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("side = 'holdout'").count() / a.count()
    assert abs(share - 0.2) <= 0.02
    per_key = a.groupBy("Store", "Date").agg(F.countDistinct("side").alias("n")).where("n > 1").count()
    assert per_key == 0


def test_tuned_linear_model_laws(spark, medium_dir):
    table = J.tune_sales_linear(spark, medium_dir).collect()
    assert len(table) == 20 and sum(r.chosen for r in table) == 1
    best = min(r.validation_rmse for r in table)
    chosen = [r for r in table if r.chosen][0]
    assert chosen.validation_rmse == best
    label_sd = sales.prepare_training(J.raw_train(spark, medium_dir)).agg(F.stddev("label")).collect()[0][0]
    assert chosen.validation_rmse < label_sd
    metrics = J.sales_holdout_metrics(spark, medium_dir).collect()[0]
    assert metrics.r2 >= 0.75


def test_forest_predictions_lie_in_label_range(spark, medium_dir):
    out = J.fit_sales_forest(spark, medium_dir)
    rows = out.collect()
    labels = sales.prepare_training(J.raw_train(spark, medium_dir)).agg(F.min("label"), F.max("label")).collect()[0]
    assert all(labels[0] <= r.prediction <= labels[1] for r in rows)
    y = np.array([r.label for r in rows])
    p = np.array([r.prediction for r in rows])
    assert 1 - ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.4


def test_scores_cover_prepared_rows(spark, medium_dir):
    scored = J.score_sales(spark, medium_dir)
    prepared = J.prepare_sales_scoring(spark, medium_dir)
    assert scored.count() == prepared.count()
    assert scored.where(F.isnan("Sales") | F.col("Sales").isNull()).count() == 0


def test_tuned_forest_laws(spark, medium_dir):
    table = J.tune_sales_forest(spark, medium_dir).collect()
    assert len(table) == 27 and sum(r.chosen for r in table) == 1
    chosen = [r for r in table if r.chosen][0]
    assert chosen.validation_rmse == min(r.validation_rmse for r in table)
    label_sd = sales.prepare_training(J.raw_train(spark, medium_dir)).agg(F.stddev("label")).collect()[0][0]
    assert chosen.validation_rmse < label_sd


def test_rows_dropped_lists_failed_columns_in_order(spark):
    # Made-up sales rows, some with deliberately unreadable fields.
    train = spark.createDataFrame(
        [("1", "2", "2015-07-09", "100", "5", "1", "0", "0", "0"),
         ("1", "x", "09/07/2015", None, "5", "1.0", "0", "0", "0"),
         ("2", "3", "2015-07-10", "7", None, "1", None, "a", "1")],
        "Store string, DayOfWeek string, Date string, Sales string, Customers string, Open string, "
        "Promo string, StateHoliday string, SchoolHoliday string",
    )
    test = spark.createDataFrame(
        [("1", "1", "4", "2015-08-01", "1", "0", "0", "0"),
         (None, "1", "4", "2015-08-01", "1", "0", None, "0"),
         ("3", "1", "4", "bad", "0", "0", "0", "0")],
        "Id string, Store string, DayOfWeek string, Date string, Open string, Promo string, "
        "StateHoliday string, SchoolHoliday string",
    )
    got = sorted(((r.source, r.Id, r.Store, r.Date, r.failed) for r in sales.rows_dropped(train, test).collect()), key=repr)
    assert got == sorted([
        ("train", None, "1", "09/07/2015", "label,Open,DayOfWeek,DayOfMonth"),
        ("test", None, "1", "2015-08-01", "Id,StateHoliday"),
        ("test", "3", "1", "bad", "DayOfMonth"),
    ], key=repr)
    assert sales.prepare_training(train).count() == 2
    assert sales.prepare_scoring(test).count() == 1


def test_forest_forecast_laws(spark, medium_dir):
    train, test = J.raw_train(spark, medium_dir), J.raw_test(spark, medium_dir)
    result = J.forecast_sales(train, test, "forest")
    assert result.metrics.collect()[0].r2 >= 0.4
    labels = sales.prepare_training(train).agg(F.min("label"), F.max("label")).collect()[0]
    kept = {r.Id for r in sales.prepare_scoring(test).select("Id").distinct().collect()}
    rows = result.predictions.collect()
    assert all(r.Id is not None for r in rows)
    assert all(labels[0] <= r.Sales <= labels[1] for r in rows if r.Id in kept)


def test_unseen_values_fail_are_skipped_or_kept(spark):
    train = spark.createDataFrame(
        [(1.0, 1.0, 1, 1.0, "0", "0"), (2.0, 2.0, 1, 2.0, "a", "1")],
        "Store double, DayOfWeek double, Open int, DayOfMonth double, StateHoliday string, SchoolHoliday string",
    )
    later = spark.createDataFrame([(9.0, 1.0, 1, 1.0, "0", "0"), (1.0, 1.0, 1, 1.0, "z", "0"), (2.0, 1.0, 1, 1.0, "0", "0")], train.schema)
    assert [r.Store for r in forecast.encode(forecast.fit_features(train, "skip"), later).collect()] == [2.0]
    kept = forecast.encode(forecast.fit_features(train, "keep"), later).select("features").collect()
    # Open is always set; of the five codes, the unseen one sets no slot in training's columns.
    assert len(kept) == 3 and kept[0].features.numNonzeros() == 5 and kept[2].features.numNonzeros() == 6
    with pytest.raises(Exception):
        forecast.encode(forecast.fit_features(train), later).collect()


def test_backtest_predicts_the_last_weeks_from_the_past(spark, medium_dir):
    rows = J.sales_backtest(spark, medium_dir).collect()
    assert rows and min(r.Date for r in rows) >= J.FIRST_HOLDOUT_DATE
    mean = sum(r.label for r in rows) / len(rows)
    assert 1 - sum((r.prediction - r.label) ** 2 for r in rows) / sum((r.label - mean) ** 2 for r in rows) >= 0.7


def test_sales_summary_in_sql(spark, medium_dir):
    assert_same_rows(J.sales_sql_summary(spark, medium_dir), S.STORE_SALES_SUMMARY_SQL, medium_dir)
    assert J.sales_sql_summary(spark, medium_dir, "shops", "SELECT count(*) AS n FROM shops").first().n > 0
