"""Score store-sales rows as they arrive, with a model fitted beforehand."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import sales
from kestrel.plans.sales_models import score_with

SCORING_SCHEMA = (
    "Id STRING, Store STRING, DayOfWeek STRING, Date STRING, Open STRING, Promo STRING, "
    "StateHoliday STRING, SchoolHoliday STRING"
)


def score_stream(
    raw_rows: DataFrame,
    model: PipelineModel,
    table_dir: str,
    checkpoint_dir: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Clean, encode and score each micro-batch; append (PredId, Sales) exactly once.

    ``model`` holds encoding and regressor; a restart loads the stored one again.

    Cleaning and scoring are per-row, so the stream needs no state; the file
    sink's metadata log makes a replayed batch invisible to readers.
    """
    scored = score_with(model, sales.prepare_scoring(raw_rows))
    writer = (
        scored.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("PredId", "Sales")
