"""A stored sales model that later runs load, use, and replace only by a better one.

Encoding and regressor are saved together, so loading one folder is enough to score raw
prepared rows, in batch or in a stream.  Every model has a folder of its own; a small
snapshot names the current one, so readers switch from one whole model to the next.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import forecast, sales
from kestrel.plans.sales_jobs import FIRST_HOLDOUT_DATE, dated_training_rows, dealt, fit_sales_pipeline, raw_test, raw_train
from kestrel.session import fresh_folder
from kestrel.sources.snapshots import latest_snapshot, new_snapshot

log = logging.getLogger(__name__)

STORED_UNTIL = "2015-04-27"


def store_model(model: PipelineModel, root: str, trained_until: str, training_rows: int) -> None:
    """Save ``model`` under ``root`` and make it the current one."""
    spark = SparkSession.active()
    path = f"{root}/models/{trained_until}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    about = spark.createDataFrame([(path, trained_until, training_rows)], "path string, trained_until string, training_rows long")
    about.coalesce(1).write.parquet(new_snapshot(f"{root}/current"))


def current_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str, int]:
    """The current model, the date before which its training rows lie, and their number."""
    snapshot = latest_snapshot(spark, f"{root}/current")
    if snapshot is None:
        raise FileNotFoundError(f"no stored model under {root}")
    about = spark.read.parquet(snapshot).first()
    return PipelineModel.load(about.path), about.trained_until, about.training_rows


def train_until(rows: DataFrame, date: str) -> tuple[PipelineModel, str, int]:
    """A model of the rows dated before ``date``, with that date and their number."""
    past = rows.where(F.col("day") < date)
    return fit_sales_pipeline(past), date, past.count()


def refresh_model(rows: DataFrame, root: str, new_until: str = FIRST_HOLDOUT_DATE) -> DataFrame:
    """Train a newer model and keep the better one; one row of holdout results per model.

    Both models predict the rows from ``new_until`` on.  The stored model is loaded, not
    trained again, and stays current unless the new one has a lower error.
    """
    spark = rows.sparkSession
    stored, new = current_model(spark, root), train_until(rows, new_until)
    later = rows.where(F.col("day") >= new_until)
    count, found = later.count(), []
    for model, until, training_rows in (stored, new):
        metrics = forecast.holdout_metrics(model.transform(later)).first()
        found.append((until, training_rows, count, metrics.rmse, metrics.r2))
    better = found[1][3] is not None and found[1][3] < found[0][3]
    if better:
        store_model(new[0], root, *new[1:])
    log.info("current sales model is trained until %s", found[better][0])
    results = [(*row, (number == 1) == better) for number, row in enumerate(found)]
    schema = "trained_until string, training_rows long, holdout_rows long, rmse double, r2 double, current boolean"
    return spark.createDataFrame(results, schema).withColumn("trained_until", F.col("trained_until").cast("date"))


def score_with(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """(PredId, Sales) for prepared scoring rows; predictions are not clamped."""
    return model.transform(scoring).select(F.col("Id").alias("PredId"), F.col("prediction").alias("Sales"))


def sales_model_refresh(
    spark: SparkSession, tables_dir: str, stored_until: str = STORED_UNTIL, new_until: str = FIRST_HOLDOUT_DATE
) -> DataFrame:
    """A first run stores a model, a later one refreshes it and scores the scoring rows with the better one."""
    root = fresh_folder(spark, "sales_model")
    # Both fits and every count and score read the rows as typed once, on all cores.
    rows = dated_training_rows(dealt(raw_train(spark, tables_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = train_until(rows, stored_until)
        store_model(first[0], root, *first[1:])
        results = refresh_model(rows, root, new_until)
    finally:
        rows.unpersist()
    scored = score_with(current_model(spark, root)[0], sales.prepare_scoring(raw_test(spark, tables_dir)))
    scored.write.parquet(new_snapshot(f"{root}/scores"))
    return results
