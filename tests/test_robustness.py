"""Results that must not depend on how the input is stored, and odd cell texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.functions.jsondocs import is_one_json_object
from kestrel.operators import forecast, sales
from kestrel.plans import sales_jobs
from kestrel.session import read_table


def test_forest_is_the_same_for_any_storage_of_its_input(spark, small_dir):
    raw = read_table(spark, small_dir, "store_train").cache()
    predictions = []
    for parts in (2, 7):
        inputs = sales_jobs.model_inputs(raw.repartition(parts), fixed_order=True)
        model = forecast.forest_candidate({"numTrees": 3, "maxDepth": 4}).fit(forecast.train_side(inputs.vectors))
        rows = model.transform(inputs.vectors).agg(F.sum("prediction"), F.max("prediction"), F.min("prediction"))
        predictions.append([round(value, 3) for value in rows.first()])
        inputs.release()
    assert predictions[0] == predictions[1]


def test_loose_json_is_no_json_object(spark):
    # Deliberately malformed texts, made up for this test.
    bodies = ['{"a": 1}', "{'a': 1}", '{"a": "x\ny"}', '{"a": 1} x', '{"a":\n1}']
    table = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert [row[0] for row in table.select(is_one_json_object(F.col("body"))).collect()] == [True, False, False, False, True]


def test_equal_labels_have_no_r2(spark):
    row = forecast.holdout_metrics(spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "prediction double, label double")).first()
    assert row.r2 is None and row.mse == 1.0


def test_nan_sales_are_dropped(spark, small_dir):
    raw = read_table(spark, small_dir, "store_train").limit(50)
    assert sales.prepare_training(raw.withColumn("Sales", F.lit("NaN"))).count() == 0
