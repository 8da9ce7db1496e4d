"""Forests over sparse vectors: compared with plain trees, Spark's forests and each other."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from kestrel.operators import forecast
from kestrel.plans import sales_jobs


def r2(model, rows):
    return forecast.holdout_metrics(model.transform(rows)).first().r2


def test_forest_predicts_as_well_as_sparks(spark, medium_dir):
    inputs = sales_jobs.model_inputs(sales_jobs.raw_train(spark, medium_dir))
    train, held = forecast.train_side(inputs.vectors), forecast.holdout_side(inputs.vectors)
    own = forecast.forest_candidate({"numTrees": 20, "maxDepth": 5}).fit(train)
    other = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, seed=7).fit(train)
    assert r2(own, held) > r2(other, held) - 0.05
    inputs.release()


def test_vectors_are_never_widened(spark):
    """Half a million features, of which each row holds three."""
    width = 500_000
    rows = [(Vectors.sparse(width, {at * 1000: 1.0, width - 2: 1.0 + at % 3, width - 1: -1.0 * (at % 2)}), float(at % 3)) for at in range(400)]
    table = spark.createDataFrame(rows, ["features", "label"])
    model = forecast.forest_candidate({"numTrees": 30, "maxDepth": 6}).fit(table)
    assert r2(model, table) > 0.5
    assert set(model.marks.position) == {width - 2, width - 1}
