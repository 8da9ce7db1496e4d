"""Typing and cleaning of the store-sales CSV tables, and the repeatable split.

Raw tables arrive with every column as text.  Casts are lenient: text that is
not a valid literal of the target type becomes null (``try_cast``), and rows
missing a model input are dropped, never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the raw scoring table that must be present before typing.
SCORING_REQUIRED = ("Id", "Store", "Open", "DayOfWeek", "StateHoliday", "SchoolHoliday")
TRAINING_COLUMNS = ("label", "Store", "Open", "DayOfWeek", "StateHoliday", "SchoolHoliday", "DayOfMonth")
SCORING_COLUMNS = ("Id", "Store", "Open", "DayOfWeek", "StateHoliday", "SchoolHoliday", "DayOfMonth")
# First digits-dash-digits-dash-digits run of a date text; group 3 is the day.
DATE_RUN = r"([0-9]+)-([0-9]+)-([0-9]+)"

HOLDOUT = "holdout"
TRAIN = "train"


def as_double(c: str) -> Column:
    return F.col(c).try_cast("double")


def sales_label() -> Column:
    """Sales as DOUBLE; the text ``NaN`` is no figure and gives null."""
    sales = as_double("Sales")
    return F.when(~F.isnan(sales), sales)


def as_int(c: str) -> Column:
    return F.col(c).try_cast("int")


def is_position(value: Column) -> Column:
    """Whether ``value`` can be a position in a one-hot layout: a whole number from 0 to the largest INT."""
    return (value >= 0) & (value <= 2**31 - 1) & (value == F.floor(value))


def as_position(value: Column) -> Column:
    """``value`` where it is a position, else null; computed once however it is checked."""
    return F.get(F.filter(F.array(value), is_position), F.lit(0))


def day_of_month(date_text: Column) -> Column:
    """Third number of the first n-n-n run, as DOUBLE; no calendar check."""
    return F.regexp_extract(date_text, DATE_RUN, 3).try_cast("double")


def lenient_sales_casts(raw: DataFrame) -> DataFrame:
    """Store, DayOfWeek and Sales as DOUBLE, Open as INT, Date unchanged."""
    return raw.select(
        as_double("Store").alias("Store"),
        as_double("DayOfWeek").alias("DayOfWeek"),
        F.col("Date"),
        as_double("Sales").alias("Sales"),
        as_int("Open").alias("Open"),
    )


def _typed_features() -> list[Column]:
    return [
        as_double("Store").alias("Store"),
        as_int("Open").alias("Open"),
        as_double("DayOfWeek").alias("DayOfWeek"),
        F.col("StateHoliday"),
        F.col("SchoolHoliday"),
        day_of_month(F.col("Date")).alias("DayOfMonth"),
    ]


def _typed_once(df: DataFrame, columns) -> DataFrame:
    """``df`` projected onto ``columns``, materialised once per row.

    The projection passes through a generator, so the null checks that
    follow filter the typed values instead of recomputing the casts and the
    day-of-month regex inside a pushed-down filter.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _all_present(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _positions() -> Column:
    return is_position(F.col("Store")) & is_position(F.col("DayOfWeek")) & is_position(F.col("DayOfMonth"))


def prepare_training(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed training rows; rows with any of the seven columns null are dropped.

    A store or day that is no whole number from 0 on counts as unreadable.

    With ``keep_raw`` the raw ``Store`` and ``Date`` texts ride along as
    ``raw_Store`` and ``raw_Date`` (used for the repeatable split).
    """
    extra = [F.col("Store").alias("raw_Store"), F.col("Date").alias("raw_Date")] if keep_raw else []
    typed = _typed_once(raw, [sales_label().alias("label"), *_typed_features(), *extra])
    return typed.where(_all_present(TRAINING_COLUMNS) & _positions()).select(
        *TRAINING_COLUMNS, *(["raw_Store", "raw_Date"] if keep_raw else [])
    )


def scoring_required_rows(raw: DataFrame) -> DataFrame:
    """Raw scoring rows whose six required columns are all present, unchanged."""
    return raw.where(_all_present(SCORING_REQUIRED))


def prepare_scoring(raw: DataFrame) -> DataFrame:
    """Typed scoring rows keyed by Id; incomplete rows are dropped."""
    typed = _typed_once(scoring_required_rows(raw), [F.col("Id"), *_typed_features()])
    return typed.where(_all_present(SCORING_COLUMNS) & _positions()).select(*SCORING_COLUMNS)


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Rows with no null in any column (an empty string is not null)."""
    return raw.na.drop(how="any")


def distinct_ids(raw: DataFrame, key: str = "Id") -> DataFrame:
    """Every distinct non-null key value."""
    return raw.select(key).where(F.col(key).isNotNull()).distinct()


def dates_with_day_of_month(*tables: DataFrame) -> DataFrame:
    """Each distinct non-null Date text of the tables with its day of month."""
    dates = None
    for t in tables:
        d = t.select("Date")
        dates = d if dates is None else dates.unionByName(d)
    return (
        dates.where(F.col("Date").isNotNull())
        .distinct()
        .select("Date", day_of_month(F.col("Date")).alias("DayOfMonth"))
    )


def keyed_fraction(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the key texts alone.

    The first 48 bits of ``md5(seed, keys...)``: the same on every run and for
    any partitioning, so a row lands on the same side however often a task is
    retried or the input is reshuffled.
    """
    digest = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[k.cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("double") / float(1 << 48)


def holdout_side(seed: int, fraction: float, *keys: Column) -> Column:
    return F.when(keyed_fraction(seed, *keys) < F.lit(fraction), HOLDOUT).otherwise(TRAIN)


def split_training(raw: DataFrame, fraction: float = 0.2, seed: int = 12345) -> DataFrame:
    """Prepared training rows with raw Store/Date text and side train/holdout."""
    prepared = prepare_training(raw, keep_raw=True)
    return prepared.withColumn("side", holdout_side(seed, fraction, F.col("raw_Store"), F.col("raw_Date")))


def sales_holdout_split(raw: DataFrame, fraction: float = 0.2, seed: int = 12345) -> DataFrame:
    """Store, Date (raw text) and side of every prepared training row."""
    return split_training(raw, fraction, seed).select(
        F.col("raw_Store").alias("Store"), F.col("raw_Date").alias("Date"), "side"
    )


def _failed(names_and_cols) -> Column:
    return F.concat_ws(",", *[F.when(c.isNull(), F.lit(n)) for n, c in names_and_cols])


def rows_dropped(raw_train: DataFrame, raw_test: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the typed columns that came out null."""
    feature_checks = [
        ("Store", as_position(as_double("Store"))),
        ("Open", as_int("Open")),
        ("DayOfWeek", as_position(as_double("DayOfWeek"))),
        ("StateHoliday", F.col("StateHoliday")),
        ("SchoolHoliday", F.col("SchoolHoliday")),
        ("DayOfMonth", as_position(day_of_month(F.col("Date")))),
    ]
    train_checks = [("label", sales_label())] + feature_checks
    test_checks = [("Id", F.col("Id"))] + feature_checks
    train = _typed_once(raw_train, [
        F.lit("train").alias("source"),
        F.lit(None).cast("string").alias("Id"),
        F.col("Store"),
        F.col("Date"),
        _failed(train_checks).alias("failed"),
    ])
    test = _typed_once(raw_test, [
        F.lit("test").alias("source"), F.col("Id"), F.col("Store"), F.col("Date"),
        _failed(test_checks).alias("failed"),
    ])
    return train.unionByName(test).where(F.col("failed") != "")


def complete_predictions(raw_scoring: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every distinct raw Id with its predictions, or Sales 0 when it has none.

    The result of a full outer equi-join of the distinct raw Ids with
    (PredId, Sales): an Id matched by several predictions gets one row each,
    an Id without a prediction gets Sales 0, and a prediction without a raw Id
    keeps its Sales with a null Id.  It is computed as two skew-tolerant
    halves instead of one full outer join (which adaptive execution cannot
    split when one Id carries a large share of the predictions):

    * predictions LEFT JOIN distinct Ids: the prediction side streams, so a
      hot PredId partition can be split by adaptive skew handling;
    * distinct Ids LEFT ANTI JOIN distinct PredIds: both sides are
      de-duplicated first, so a hot key shrinks to one row before the shuffle.
    """
    ids = distinct_ids(raw_scoring).select(F.col("Id").alias("_raw_id"))
    preds = predictions.select(F.col("PredId").alias("_pred_id"), F.col("Sales").cast("double").alias("_sales"))
    matched = preds.join(ids, F.col("_pred_id") == F.col("_raw_id"), "left").select(
        F.col("_raw_id").alias("Id"), F.coalesce(F.col("_sales"), F.lit(0.0)).alias("Sales")
    )
    predicted = preds.select("_pred_id").where(F.col("_pred_id").isNotNull()).distinct()
    unmatched = ids.join(predicted, F.col("_raw_id") == F.col("_pred_id"), "left_anti").select(
        F.col("_raw_id").alias("Id"), F.lit(0.0).alias("Sales")
    )
    return matched.unionByName(unmatched)
