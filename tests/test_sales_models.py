"""Stored sales models: saved, loaded, and replaced only by better ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from kestrel.operators import forecast, sales
from kestrel.plans import sales_jobs, sales_models


def raw_rows(spark, factor_after, stores=4, days=60, label=lambda store, day: 100 * store + 10 * (day % 7)):
    """Made-up sales by store and weekday; from day 22 on they are multiplied by ``factor_after``."""
    start = datetime.date(2015, 4, 1)
    rows = []
    for store in range(1, stores + 1):
        for day in range(days):
            date = start + datetime.timedelta(day)
            value = label(store, day) * (factor_after if day >= 22 else 1)
            rows.append((str(store), str(day % 7 + 1), str(date), str(value), "1", "1", "0", "0", "0"))
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in sales_jobs.TRAIN_COLUMNS))


def refreshed(spark, rows, root):
    dated = sales_jobs.dated_training_rows(rows).cache()
    first = sales_models.train_until(dated, "2015-04-21")
    sales_models.store_model(first[0], root, *first[1:])
    results = {str(row.trained_until): row for row in sales_models.refresh_model(dated, root, "2015-05-21").collect()}
    return dated, results


def test_a_better_model_becomes_current_and_predicts_as_before(spark, scratch):
    dated, results = refreshed(spark, raw_rows(spark, 3), scratch)
    assert results["2015-05-21"].rmse < results["2015-04-21"].rmse
    assert results["2015-05-21"].current and not results["2015-04-21"].current
    assert (results["2015-04-21"].training_rows, results["2015-05-21"].training_rows) == (80, 200)
    assert results["2015-04-21"].holdout_rows == 40
    model, until, rows = sales_models.current_model(spark, scratch)
    assert (until, rows) == ("2015-05-21", 200)
    again = sales_models.train_until(dated, until)[0]
    predict = lambda m: [round(row.prediction, 6) for row in m.transform(dated).orderBy("Store", "day").collect()]
    assert predict(model) == predict(again)


def test_a_worse_model_does_not_replace_the_stored_one(spark, scratch):
    # A broken month before the last weeks spoils the newer model.
    rows = raw_rows(spark, 1).withColumn("Sales", F.when(F.col("Date").between("2015-04-21", "2015-05-20"), "9999").otherwise(F.col("Sales")))
    _, results = refreshed(spark, rows, scratch)
    assert results["2015-04-21"].current and not results["2015-05-21"].current
    assert sales_models.current_model(spark, scratch)[1] == "2015-04-21"


def test_odd_stores_are_dropped_and_reported(spark):
    rows = raw_rows(spark, 1, stores=2, days=20)
    odd = rows.limit(1)
    for store in ("NaN", "1.5", "-1", "1e10", "Infinity"):
        rows = rows.unionAll(odd.withColumn("Store", F.lit(store)))
    prepared = sales.prepare_training(rows)
    assert prepared.count() == 40
    forecast.fit_features(prepared, "keep").transform(prepared).count()
    scoring = rows.limit(0).withColumn("Id", F.lit("1"))
    dropped = sales.rows_dropped(rows, scoring).collect()
    assert sorted(row.Store for row in dropped) == ["-1", "1.5", "1e10", "Infinity", "NaN"]
    assert {row.failed for row in dropped} == {"Store"}


def test_wide_features_converge(spark):
    """More than 4096 stores, where the normal equations are not used."""
    rows = spark.range(9000).select(
        (F.col("id") % 4500).cast("double").alias("Store"), F.lit(1).alias("Open"), (F.col("id") % 7 + 1).cast("double").alias("DayOfWeek"),
        F.lit("0").alias("StateHoliday"), F.lit("0").alias("SchoolHoliday"), (F.col("id") % 28 + 1).cast("double").alias("DayOfMonth"),
        (F.col("id") % 4500 * 2 + F.col("id") % 7 * 50).cast("double").alias("label"),
    )
    vectors = forecast.fit_features(rows, "keep").transform(rows)
    model = forecast.linear_candidate({"regParam": 0.01, "elasticNetParam": 0.0, "fitIntercept": True}).fit(vectors)
    assert model.numFeatures > 4096 and model.summary.totalIterations < 2000
    assert model.summary.r2 > 0.99


def test_linear_fits_see_one_row_per_store_and_find_the_same_model(spark, medium_dir):
    inputs = sales_jobs.model_inputs(sales_jobs.raw_train(spark, medium_dir))
    rows = forecast.train_side(inputs.vectors)
    params = {"regParam": 0.1, "elasticNetParam": 0.5, "fitIntercept": True}
    whole = forecast.linear_candidate(params).fit(rows)
    with inputs.condensed(rows) as few:
        model = forecast.weighted_candidate(params).fit(few)
        assert few.count() < 200 < rows.count()
        assert abs(forecast.rmse(whole.transform(few)) / forecast.rmse(whole.transform(rows)) - 1) < 1e-9
    inputs.release()
    assert max(abs(whole.coefficients.toArray() - model.coefficients.toArray())) < 0.01
    assert abs(whole.intercept - model.intercept) < 0.01


def test_few_tasks_share_the_rows_of_a_store(spark):
    rows = raw_rows(spark, 1, stores=2, days=400).repartition(100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        tasks = sales_jobs.dealt(rows).withColumn("task", F.spark_partition_id()).groupBy("Store").agg(F.count_distinct("task").alias("tasks"))
        assert all(1 < row.tasks <= sales_jobs.STORE_SHARES for row in tasks.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_wide_models_are_fitted_together_only(spark, monkeypatch):
    monkeypatch.setattr(sales_jobs, "MAX_ONE_PASS_FEATURES", 10)
    monkeypatch.setattr(forecast, "weighted_candidate", None)
    rows = raw_rows(spark, 1, stores=12, days=40)
    prepared = sales.prepare_training(rows, keep_raw=True)
    scored = sales_jobs.fit_sales_pipeline(prepared).transform(prepared)
    assert forecast.holdout_metrics(scored).first().r2 > 0.99
