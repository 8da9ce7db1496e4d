"""Feature encoding, model fitting, tuning, evaluation and scoring for sales.

The encoding is fitted once on the prepared training rows:

* StateHoliday / SchoolHoliday are numbered by descending row count (ties by
  ascending text) with ``StringIndexer``;
* Store, DayOfWeek, DayOfMonth and both holiday indexes are one-hot encoded
  with ``OneHotEncoder`` (values are used as positions; width = largest value,
  the largest value/index sets no slot);
* ``VectorAssembler`` concatenates Store, DayOfWeek, Open, DayOfMonth,
  StateHoliday and SchoolHoliday.

Unknown categories or out-of-range values in later data make the transform
fail instead of guessing, unless the caller chooses to skip or keep such rows.  Regressors come from ``pyspark.ml``; the vectorised
training rows are cached once and shared by all tuning candidates, which are
fitted concurrently (``parallelism`` Spark jobs at a time).  Linear candidates
are fitted and compared on few rows that stand for all (see ``condensing``).
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.forest import StoreForest
from kestrel.operators.sales import HOLDOUT, TRAIN, keyed_fraction

HOLIDAY_COLUMNS = ("StateHoliday", "SchoolHoliday")
POSITION_COLUMNS = ("Store", "DayOfWeek", "DayOfMonth")
# Order in which the encoded inputs are concatenated into the feature vector.
ASSEMBLY_ORDER = ("Store", "DayOfWeek", "Open", "DayOfMonth", "StateHoliday", "SchoolHoliday")

# Candidate grids searched by the tuners.
LINEAR_GRID = {
    "regParam": (0.1, 0.01),
    "fitIntercept": (True, False),
    "elasticNetParam": (0.0, 0.25, 0.5, 0.75, 1.0),
}
FOREST_GRID = {
    "minInstancesPerNode": (1, 5, 15),
    "maxDepth": (2, 4, 8),
    "numTrees": (20, 50, 100),
}
# Most candidate fits run at once.  Each fit merges its statistics on the
# driver (a least-squares fit up to a 4096 x 4096 normal matrix), so concurrency is capped by driver memory,
# not by the size of the cluster.
MAX_CONCURRENT_FITS = 8
LINEAR_FIT_SHARE = 0.75
FOREST_FIT_SHARE = 0.55
DEFAULT_SEED = 12345
INNER_FRACTION = "inner_fraction"


def feature_pipeline(unseen: str = "error") -> Pipeline:
    """The unfitted encoding: indexers, one-hot encoders and the assembler.

    ``unseen`` says what values do that the training rows lack: ``error`` fails,
    ``skip`` drops the row (see :func:`encode`) and ``keep`` keeps it, with no
    slot set for them.  With ``keep`` every trained value has a slot of its own.
    """
    indexer = StringIndexer(
        inputCols=list(HOLIDAY_COLUMNS),
        outputCols=[f"{c}_idx" for c in HOLIDAY_COLUMNS],
        stringOrderType="frequencyDesc",
        handleInvalid=unseen,
    )
    encoded_inputs = list(POSITION_COLUMNS) + [f"{c}_idx" for c in HOLIDAY_COLUMNS]
    encoder = OneHotEncoder(
        inputCols=encoded_inputs,
        outputCols=[f"{c}_vec" for c in POSITION_COLUMNS + HOLIDAY_COLUMNS],
        dropLast=True,
        handleInvalid="keep" if unseen == "keep" else "error",
    )
    assembler = VectorAssembler(
        inputCols=[c if c == "Open" else f"{c}_vec" for c in ASSEMBLY_ORDER],
        outputCol="features",
        handleInvalid="error",
    )
    return Pipeline(stages=[indexer, encoder, assembler])


def fit_features(training: DataFrame, unseen: str = "error") -> PipelineModel:
    """Fit the encoding on prepared training rows."""
    return feature_pipeline(unseen).fit(training)


def encode(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with their features; an encoding fitted to skip drops rows with values beyond the trained ones."""
    indexer, encoder = _stages(model)
    if indexer.getHandleInvalid() == "skip":
        for column, size in zip(POSITION_COLUMNS, encoder.categorySizes):
            rows = rows.where(F.col(column) < size)
    return model.transform(rows)


def _stages(model: PipelineModel):
    indexer, encoder, _ = model.stages
    return indexer, encoder


def feature_slots(model: PipelineModel) -> tuple[int, list[Column]]:
    """Number of features that mark the store, which come first, and the value of each later one."""
    indexer, encoder = _stages(model)
    last = 0 if encoder.getHandleInvalid() == "keep" else 1
    widths = {c: size - last for c, size in zip(POSITION_COLUMNS + HOLIDAY_COLUMNS, encoder.categorySizes)}
    codes = dict(zip(HOLIDAY_COLUMNS, indexer.labelsArray))
    values = []
    for column in ASSEMBLY_ORDER[1:]:
        if column == "Open":
            values.append(F.col(column).cast("double"))
        else:
            marked = codes.get(column, range(widths.get(column, 0)))[: widths[column]]
            values += [(F.col(column) == F.lit(value)).cast("double") for value in marked]
            values += [F.lit(0.0)] * (widths[column] - len(marked))
    return widths["Store"], values


def holiday_indexes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(column, value, idx) numbering of each holiday code, most frequent first."""
    indexer, _ = _stages(model)
    rows = [
        (column, value, float(i))
        for column, labels in zip(HOLIDAY_COLUMNS, indexer.labelsArray)
        for i, value in enumerate(labels)
    ]
    return spark.createDataFrame(rows, "column string, value string, idx double")


def one_hot_layout(training: DataFrame, model: PipelineModel) -> DataFrame:
    """(column, value, width, slot) of every value seen in the training rows.

    The positional columns' distinct values come from one scan (each row
    contributes three (column, value) pairs); holiday codes come from the
    fitted indexer's labels.
    """
    indexer, encoder = _stages(model)
    sizes = dict(zip(POSITION_COLUMNS + HOLIDAY_COLUMNS, encoder.categorySizes))
    width = F.create_map(*[x for c in POSITION_COLUMNS for x in (F.lit(c), F.lit(sizes[c] - 1))])
    pairs = training.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("v")) for c in POSITION_COLUMNS]))
    ).distinct()
    positions = pairs.select(
        "column",
        F.col("v").cast("string").alias("value"),
        width[F.col("column")].cast("int").alias("width"),
        F.when(F.col("v") < width[F.col("column")], F.col("v")).cast("int").alias("slot"),
    )
    spark = training.sparkSession
    rows = []
    for c, labels in zip(HOLIDAY_COLUMNS, indexer.labelsArray):
        width = sizes[c] - 1
        rows += [(c, v, width, i if i < width else None) for i, v in enumerate(labels)]
    holidays = spark.createDataFrame(rows, "column string, value string, width int, slot int")
    return positions.unionByName(holidays)


# Storage layout of an ML vector (its SQL type): 0 = sparse, 1 = dense.
_VECTOR_LAYOUT = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def with_sparse_parts(df: DataFrame, keep, vector_column: str = "features") -> DataFrame:
    """``keep`` columns plus size, indices and values of a vector column.

    The vector is read through its own storage layout (sparse: size, indices,
    values; dense: values), so the work per row follows the number of stored
    entries, not the vector's width: a one-hot vector over a million stores
    costs as little as one over ten.  Explicit zeros are dropped.
    """
    layout = F.from_json(F.to_json(F.struct(F.col(vector_column).alias("v"))), f"v {_VECTOR_LAYOUT}").getField("v")
    stored = df.select(*keep, layout.alias("_vec"))
    v = F.col("_vec")
    sparse = v.getField("type") == 0
    size = F.when(sparse, v.getField("size")).otherwise(F.size(v.getField("values")))
    positions = F.when(sparse, v.getField("indices")).otherwise(
        F.sequence(F.lit(0), F.size(v.getField("values")) - 1)
    )
    pairs = F.filter(
        F.arrays_zip(positions.alias("i"), v.getField("values").alias("x")), lambda e: e["x"] != 0.0
    )
    entries = stored.select(*keep, size.alias("size"), pairs.alias("_pairs"))
    return entries.select(
        *keep,
        "size",
        F.transform(F.col("_pairs"), lambda e: e["i"]).alias("indices"),
        F.transform(F.col("_pairs"), lambda e: e["x"]).alias("values"),
    )


def feature_vectors(training: DataFrame, model: PipelineModel) -> DataFrame:
    """The assembled vector of each distinct combination of the six inputs."""
    combos = training.select(*ASSEMBLY_ORDER).distinct()
    return with_sparse_parts(model.transform(combos), list(ASSEMBLY_ORDER))


def fit_plain_linear(vectors: DataFrame) -> DataFrame:
    """Ordinary least squares on the vectors: (term, coefficient) rows.

    Up to 4096 features one pass over the data builds the normal equations
    (partial sums per task, merged in a tree), solved exactly on the driver;
    constant-zero positions get 0.  Wider vectors (many stores) are solved
    iteratively with L-BFGS to a tight tolerance, each iteration one
    distributed pass.
    """
    lr = LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="auto", maxIter=1000, tol=1e-10,
    )
    fitted = lr.fit(vectors)
    spark = vectors.sparkSession
    rows = [("intercept", float(fitted.intercept))] + [
        (f"slot_{i}", float(c)) for i, c in enumerate(fitted.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _grid(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, combo)) for combo in itertools.product(*(grid[k] for k in keys))]


def linear_candidate(params: dict) -> LinearRegression:
    """An elastic-net fit, iterated until it stands still whatever the number of features."""
    return LinearRegression(featuresCol="features", labelCol="label", maxIter=2000, tol=1e-9, **params)


def weighted_candidate(params: dict) -> LinearRegression:
    """The same fit of rows with a ``weight``."""
    return linear_candidate(params).setWeightCol("weight")


def forest_candidate(params: dict, seed: int = 7) -> StoreForest:
    """A seeded forest of regression trees."""
    return StoreForest(params, seed)


def rmse(predictions: DataFrame) -> float:
    weight = F.col("weight") if "weight" in predictions.columns else F.lit(1.0)
    squares = F.sum(weight * F.pow(F.col("prediction") - F.col("label"), 2))
    row = predictions.agg(F.sqrt(F.try_divide(squares, F.sum(weight)))).collect()[0]
    return float(row[0]) if row[0] is not None else math.nan


@dataclass
class Tuning:
    """Validation error of every candidate, the chosen one, and its model where one was asked for."""

    results: list[tuple[dict, float]]
    best: dict
    model: object = None


@contextmanager
def both_sides(vectors: DataFrame, side: Column):
    """The rows where ``side`` holds, and the others."""
    yield vectors.where(side), vectors.where(~side)


def tune(
    vectors: DataFrame,
    make_estimator,
    grid: dict,
    fit_share: float,
    seed: int = DEFAULT_SEED,
    parallelism: int | None = None,
    condense=both_sides,
    fit_all=None,
    errors_of_all=None,
    refit=None,
) -> Tuning:
    """Fit every candidate on one inner split and score it on the rest.

    ``condense`` may replace the rows of both sides by what stands for them
    in fits, for as long as its context is open.  ``fit_all`` may fit all candidates on some
    rows at once; where it is missing or returns nothing, each is fitted on its own.
    ``errors_of_all`` may give the validation errors of all candidates without a model of each.
    ``refit`` makes the model of the chosen candidate from the rows of both sides.

    The inner split is keyed by the row's raw Store and Date text, so it is
    the same for all candidates and for any partitioning; its key fraction is
    normally computed once with the vectors (see :func:`with_split_side`), so
    the cached rows serve every candidate without a second copy.  Up to
    ``parallelism`` candidates are fitted at once (default: as many as the
    cluster has cores, at most one per candidate and at most
    ``MAX_CONCURRENT_FITS``); each fit is itself a set of distributed Spark
    jobs.
    """
    if INNER_FRACTION in vectors.columns and seed == DEFAULT_SEED:
        fraction = F.col(INNER_FRACTION)
    else:
        fraction = inner_fraction(seed)
    side = fraction < F.lit(fit_share)
    candidates = _grid(grid)
    workers = parallelism or min(
        len(candidates), vectors.sparkSession.sparkContext.defaultParallelism, MAX_CONCURRENT_FITS
    )

    with condense(vectors, side) as (fitting, validation):
        errors = errors_of_all and errors_of_all(fitting, validation, candidates)
        if errors:
            results = list(zip(candidates, errors))
        else:
            models = fit_all and fit_all(fitting, candidates) or [None] * len(candidates)

            def evaluate(params, model):
                model = model or make_estimator(params).fit(fitting)
                return params, rmse(model.transform(validation))

            with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
                results = list(pool.map(evaluate, candidates, models))
        best = min(results, key=lambda r: (math.isnan(r[1]), r[1]))[0]
        return Tuning(results=results, best=best, model=refit and refit(fitting, validation, best))


def tuning_table(spark: SparkSession, tuning: Tuning, grid: dict, types: dict) -> DataFrame:
    keys = list(grid)
    rows = [
        tuple(params[k] for k in keys) + (float(score), params == tuning.best)
        for params, score in tuning.results
    ]
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", validation_rmse double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """explained_variance, r2, mse and rmse of (prediction, label) pairs in one pass.

    explained_variance = mean((p - mean y)^2) = var_pop(p) + (mean p - mean y)^2,
    in squared label units; r2 = 1 - SSE / SST.  Variances use Spark's
    numerically stable merges, so partial results combine across tasks.  r2 is
    null when all labels are equal.
    """
    stats = predictions.agg(
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"),
        F.var_pop("label").alias("var_y"),
        F.var_pop("prediction").alias("var_p"),
        F.avg("label").alias("mean_y"),
        F.avg("prediction").alias("mean_p"),
    )
    return stats.select(
        (F.col("var_p") + F.pow(F.col("mean_p") - F.col("mean_y"), 2)).alias("explained_variance"),
        (F.lit(1.0) - F.try_divide("mse", "var_y")).alias("r2"),
        F.col("mse"),
        F.sqrt("mse").alias("rmse"),
    )


def inner_fraction(seed: int = DEFAULT_SEED):
    """Key fraction of the inner (tuning) split, independent of the outer one."""
    return keyed_fraction(seed + 1, F.col("raw_Store"), F.col("raw_Date"))


def with_split_side(split_rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Vectorise split training rows (keeps label, side, inputs, raw keys and the inner fraction)."""
    if INNER_FRACTION not in split_rows.columns:
        split_rows = split_rows.withColumn(INNER_FRACTION, inner_fraction())
    return model.transform(split_rows).select(
        "features", "label", "side", *ASSEMBLY_ORDER, "raw_Store", "raw_Date", INNER_FRACTION
    )


def train_side(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("side") == TRAIN)


def holdout_side(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("side") == HOLDOUT)
