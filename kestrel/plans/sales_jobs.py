"""Store-sales jobs: cleaning, encoding, model search, evaluation and export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import forecast, sales
from kestrel.operators.condensing import MAX_OTHER_FEATURES, StoreSums, condensed, condensed_parts
from kestrel.operators.forest import fit_forests
from kestrel.operators.store_effects import fit_store_models, merged, store_model_errors
from kestrel.session import read_table
from kestrel.sources.csv import read_csv_text, write_csv
from kestrel.sources.views import query_view

log = logging.getLogger(__name__)

TRAIN_COLUMNS = ("Store", "DayOfWeek", "Date", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday")
TEST_COLUMNS = ("Id", "Store", "DayOfWeek", "Date", "Open", "Promo", "StateHoliday", "SchoolHoliday")
LINEAR_TYPES = {"regParam": "double", "fitIntercept": "boolean", "elasticNetParam": "double"}
# With more features Spark fits a linear model in steps that each read all rows.
MAX_ONE_PASS_FEATURES = 4096
FOREST_TYPES = {"minInstancesPerNode": "int", "maxDepth": "int", "numTrees": "int"}


def raw_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_train").select(*TRAIN_COLUMNS)


def raw_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_test").select(*TEST_COLUMNS)


def lenient_sales_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.lenient_sales_casts(raw_train(spark, tables_dir))


def sales_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.dates_with_day_of_month(raw_train(spark, tables_dir), raw_test(spark, tables_dir))


def prepare_sales_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.prepare_training(raw_train(spark, tables_dir))


def prepare_sales_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.prepare_scoring(raw_test(spark, tables_dir))


def scoring_required_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.scoring_required_rows(raw_test(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.drop_incomplete_rows(raw_train(spark, tables_dir))


def distinct_scoring_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.distinct_ids(raw_test(spark, tables_dir))


def sales_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_holdout_split(raw_train(spark, tables_dir))


def sales_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rows_dropped(raw_train(spark, tables_dir), raw_test(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = sales.prepare_training(raw_train(spark, tables_dir))
    return training, forecast.fit_features(training)


def holiday_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, model = _features(spark, tables_dir)
    return forecast.holiday_indexes(spark, model)


def one_hot_sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    training, model = _features(spark, tables_dir)
    return forecast.one_hot_layout(training, model)


def sales_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    training, model = _features(spark, tables_dir)
    return forecast.feature_vectors(training, model)


def sales_feature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, model = _features(spark, tables_dir)
    scoring = sales.prepare_scoring(raw_test(spark, tables_dir))
    return forecast.with_sparse_parts(model.transform(scoring), ["Id"])


def fit_sales_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    training, model = _features(spark, tables_dir)
    return forecast.fit_plain_linear(model.transform(training).select("features", "label"))


@dataclass
class SalesModelInputs:
    """Vectorised, split training rows, the fitted encoding, and what is cached for both."""

    encoding: object
    vectors: DataFrame
    cached: list[DataFrame]

    def condensed(self, rows: DataFrame):
        """Few weighted rows that stand for ``rows`` of the vectors in linear fits."""
        return condensed(rows, *forecast.feature_slots(self.encoding), forecast.ASSEMBLY_ORDER[1:])

    def condensed_sides(self, rows: DataFrame, side: Column):
        """What stands in linear fits for the rows where ``side`` holds, and for the others."""
        slots = forecast.feature_slots(self.encoding)
        return condensed_parts(rows, [side, ~side], *slots, forecast.ASSEMBLY_ORDER[1:], as_sums=self._wide() is not None)

    def _wide(self) -> tuple[int, int] | None:
        """Numbers of store and other features, if there are too many for Spark's one-pass fit."""
        store_slots, others = forecast.feature_slots(self.encoding)
        if store_slots + len(others) <= MAX_ONE_PASS_FEATURES or len(others) > MAX_OTHER_FEATURES:
            return None
        return store_slots, len(others)

    def linear_errors(self, fitting, validation, settings: list[dict]) -> list[float] | None:
        """Validation errors of linear models with very many features, all settings at once."""
        wide = self._wide()
        return wide and store_model_errors(fitting, validation, *wide, settings)

    def fit_linear(self, fitting, validation, setting: dict):
        """The linear model of the condensed rows of both sides."""
        wide, summed = self._wide(), isinstance(fitting, StoreSums)
        rows = merged(fitting, validation) if summed else fitting.unionAll(validation)
        models = wide and fit_store_models(rows, *wide, [setting])
        return models[0] if models else forecast.weighted_candidate(setting).fit(rows)

    def release(self):
        for rows in self.cached:
            rows.unpersist()


def encoded_inputs(rows: DataFrame, unseen: str, keep_vectors: bool = False) -> SalesModelInputs:
    """Inputs for fits on prepared rows with a ``side``; the rows are cleaned once and cached.

    ``keep_vectors`` also caches the vectors, for fits that read them many times.
    """
    rows = rows.withColumn(forecast.INNER_FRACTION, forecast.inner_fraction()).persist(StorageLevel.MEMORY_AND_DISK)
    encoding = forecast.fit_features(rows, unseen)
    vectors = forecast.with_split_side(rows, encoding)
    if keep_vectors:
        vectors = vectors.drop(*forecast.ASSEMBLY_ORDER)
        return SalesModelInputs(encoding, vectors.persist(StorageLevel.MEMORY_AND_DISK), [vectors, rows])
    return SalesModelInputs(encoding, vectors, [rows])


FOREST_PARTITIONS = 32
# Tasks that share the rows of one store.
STORE_SHARES = 16


def dealt(raw: DataFrame) -> DataFrame:
    """The rows dealt to all cores, however few files hold them.

    A store's rows go to few tasks, so that each of them adds up many rows of a store, not one or two.
    """
    return raw.repartition("Store", F.pmod(F.xxhash64("Date"), F.lit(STORE_SHARES)))


def model_inputs(train_raw: DataFrame, fixed_order: bool = False, unseen: str = "error") -> SalesModelInputs:
    """Prepared rows with their split side, encoded by an encoding fitted on all of them.

    The rows are cached once (memory, spilling to disk) and reused by every
    fit and evaluation.  With ``fixed_order`` they are dealt to ``FOREST_PARTITIONS``
    by store and date and sorted, for fits that depend on how their input is stored.
    """
    if fixed_order:
        train_raw = train_raw.repartition(FOREST_PARTITIONS, "Store", "Date").sortWithinPartitions(*train_raw.columns)
    else:
        train_raw = dealt(train_raw)
    return encoded_inputs(sales.split_training(train_raw), unseen, keep_vectors=fixed_order)


def fit_sales_forest(spark: SparkSession, tables_dir: str, num_trees: int = 20, max_depth: int = 5) -> DataFrame:
    inputs = model_inputs(raw_train(spark, tables_dir))
    try:
        model = forecast.forest_candidate({"numTrees": num_trees, "maxDepth": max_depth}).fit(
            forecast.train_side(inputs.vectors)
        )
    finally:
        inputs.release()
    # The holdout rows are re-derived from the table when the result is read;
    # the cached vectors only serve the fit.
    held = forecast.holdout_side(inputs.vectors)
    return model.transform(held).select(
        F.col("raw_Store").alias("Store"), F.col("raw_Date").alias("Date"), "label", "prediction"
    )


def _tune(inputs: SalesModelInputs, kind: str, parallelism: int | None = None, refit: bool = False) -> forecast.Tuning:
    """The search over all settings; with ``refit`` also the model of the best one over the whole training side."""
    train_rows = forecast.train_side(inputs.vectors)
    if kind == "linear":
        return forecast.tune(train_rows, forecast.weighted_candidate, forecast.LINEAR_GRID,
                             forecast.LINEAR_FIT_SHARE, parallelism=parallelism, condense=inputs.condensed_sides,
                             errors_of_all=inputs.linear_errors, refit=inputs.fit_linear if refit else None)
    tuning = forecast.tune(train_rows, forecast.forest_candidate, forecast.FOREST_GRID,
                           forecast.FOREST_FIT_SHARE, parallelism=parallelism, fit_all=fit_forests)
    if refit:
        tuning.model = forecast.forest_candidate(tuning.best).fit(train_rows.select("features", "label"))
    return tuning


def tune_sales_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = model_inputs(raw_train(spark, tables_dir))
    try:
        tuning = _tune(inputs, "linear")
    finally:
        inputs.release()
    return forecast.tuning_table(spark, tuning, forecast.LINEAR_GRID, LINEAR_TYPES)


def tune_sales_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = model_inputs(raw_train(spark, tables_dir))
    try:
        tuning = _tune(inputs, "forest")
    finally:
        inputs.release()
    return forecast.tuning_table(spark, tuning, forecast.FOREST_GRID, FOREST_TYPES)


def tuned_pipeline(train_raw: DataFrame) -> PipelineModel:
    """Encoding and tuned linear model of the raw rows' training side as one model."""
    inputs = model_inputs(train_raw)
    try:
        return PipelineModel([*inputs.encoding.stages, _tune(inputs, "linear", refit=True).model])
    finally:
        inputs.release()


def sales_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = model_inputs(raw_train(spark, tables_dir))
    try:
        model = _tune(inputs, "linear", refit=True).model
        metrics = forecast.holdout_metrics(model.transform(forecast.holdout_side(inputs.vectors)))
        # One row, computed while the holdout vectors are still cached.
        rows = metrics.collect()
    finally:
        inputs.release()
    return spark.createDataFrame(rows, metrics.schema)


def score_rows(encoding, model, scoring: DataFrame) -> DataFrame:
    """(PredId, Sales) for prepared scoring rows; predictions are not clamped."""
    scored = model.transform(forecast.encode(encoding, scoring))
    return scored.select(F.col("Id").alias("PredId"), F.col("prediction").alias("Sales"))


def forecast_rows(train_raw: DataFrame, scoring: DataFrame, unseen: str = "error") -> DataFrame:
    """(PredId, Sales) for prepared scoring rows by the tuned linear model of ``train_raw``.

    ``unseen`` says what stores, days and holiday codes do that training lacks:
    ``error`` fails, ``skip`` drops the row, ``keep`` gives them no effect.
    """
    inputs = model_inputs(train_raw, unseen=unseen)
    try:
        model = _tune(inputs, "linear", refit=True).model
    finally:
        inputs.release()
    return score_rows(inputs.encoding, model, scoring)


def score_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_rows(raw_train(spark, tables_dir), sales.prepare_scoring(raw_test(spark, tables_dir)))


FIRST_HOLDOUT_DATE = "2015-06-14"


def sales_backtest(spark: SparkSession, tables_dir: str, first_date: str = FIRST_HOLDOUT_DATE) -> DataFrame:
    """Train on the rows before ``first_date`` and predict those from it on.

    Encoding, choice of the model and fit see earlier rows only; a store or
    holiday code that first appears later adds nothing to its prediction.  Logs
    the holdout metrics.  Rows without a real yyyy-MM-dd date are left out.
    """
    raw = raw_train(spark, tables_dir)
    past = dated_training_rows(dealt(raw)).where(F.col("day") < first_date)
    # Real dates sort as their texts do, so that only late rows need to be typed again.
    late = raw.where(F.col("Date") >= F.lit(first_date).cast("date").cast("string"))
    later = dated_training_rows(dealt(late)).where(F.col("day") >= first_date)
    predicted = fit_sales_pipeline(past).transform(later)
    log.info("backtest metrics %s", forecast.holdout_metrics(predicted).first().asDict())
    return predicted.select(F.col("raw_Store").alias("Store"), F.col("raw_Date").alias("Date"), "label", "prediction")


def dated_training_rows(train_raw: DataFrame) -> DataFrame:
    """Prepared training rows with a real yyyy-MM-dd date, as ``day``."""
    day = F.when(F.col("raw_Date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("raw_Date").try_cast("date"))
    return sales.prepare_training(train_raw, keep_raw=True).withColumn("day", day).where("day IS NOT NULL")


def fit_sales_pipeline(rows: DataFrame) -> PipelineModel:
    """Encoding and tuned linear model of prepared rows as one model; values it never saw have no effect."""
    inputs = encoded_inputs(rows.withColumn("side", F.lit(sales.TRAIN)), unseen="keep")
    try:
        model = _tune(inputs, "linear", refit=True).model
    finally:
        inputs.release()
    return PipelineModel([*inputs.encoding.stages, model])


# Trading days and sales of each store, with and without promotion.
STORE_SALES_SQL = """
WITH days AS (
  SELECT DISTINCT Store, Date, Promo, try_cast(Sales AS DOUBLE) AS Sales FROM {view}
), marked AS (
  SELECT *, coalesce(Sales > 0 AND Sales < double('Infinity'), false) AS trading, Promo <=> '1' AS promoted FROM days
)
SELECT Store,
       count_if(trading) AS trading_days,
       coalesce(sum(Sales) FILTER (WHERE trading), 0D) AS total_sales,
       avg(Sales) FILTER (WHERE trading AND promoted) AS promo_mean,
       avg(Sales) FILTER (WHERE trading AND NOT promoted) AS plain_mean
FROM marked GROUP BY Store
"""


def sales_sql_summary(
    spark: SparkSession, tables_dir: str, view: str = "store_sales", sql: str | None = None
) -> DataFrame:
    """Register the raw sales table as ``view`` and run ``sql`` over it."""
    return query_view(raw_train(spark, tables_dir), view, sql or STORE_SALES_SQL.format(view=view))


@dataclass
class ForecastResult:
    tuning: forecast.Tuning
    metrics: DataFrame
    predictions: DataFrame


def forecast_sales(train_raw: DataFrame, test_raw: DataFrame, kind: str = "linear",
                   out: str | None = None, parallelism: int | None = None) -> ForecastResult:
    """Clean both tables, tune the regressor, report holdout metrics, export.

    ``kind`` is 'linear' (20 elastic-net settings) or 'forest' (27 forest
    settings).  The chosen setting is refit on the training side; the holdout
    side is only ever scored.  With ``out`` the complete predictions (every
    raw scoring Id, 0 for Ids lost in cleaning) are written as one CSV folder
    (a header in every part file); an existing folder is an error.
    """
    inputs = model_inputs(train_raw)
    try:
        tuning = _tune(inputs, kind, parallelism, refit=True)
        model = tuning.model
        held = model.transform(forecast.holdout_side(inputs.vectors))
        metric_rows = forecast.holdout_metrics(held).collect()
    finally:
        inputs.release()
    metrics = train_raw.sparkSession.createDataFrame(metric_rows, forecast.holdout_metrics(held).schema)
    for row in metric_rows:
        log.info("holdout metrics %s", row.asDict())
    scored = score_rows(inputs.encoding, model, sales.prepare_scoring(test_raw))
    complete = sales.complete_predictions(test_raw, scored)
    if out is not None:
        write_csv(complete, out)
    return ForecastResult(tuning=tuning, metrics=metrics, predictions=complete)


def forecast_sales_csv(spark: SparkSession, train_csv: str, test_csv: str, out: str,
                       kind: str = "linear") -> DataFrame:
    """End-to-end run from the two CSV files to the exported prediction folder.

    Returns the exported rows read back from ``out``.
    """
    forecast_sales(read_csv_text(spark, train_csv), read_csv_text(spark, test_csv), kind, out)
    return read_csv_text(spark, out).select("Id", F.col("Sales").try_cast("double").alias("Sales"))
