"""Expected-result SQL (DuckDB dialect) for the store-sales cleaning and encoding queries.

Views: ``store_train`` and ``store_test`` with every column as text.  An INT
cast only accepts an optionally signed run of digits (so '1.0' is null), as
Spark's strict ``try_cast`` does.
"""

_INT_OPEN = "CASE WHEN regexp_full_match(trim(Open), '[+-]?[0-9]+') THEN TRY_CAST(Open AS INTEGER) END"
_DAY = "TRY_CAST(regexp_extract(Date, '([0-9]+)-([0-9]+)-([0-9]+)', 3) AS DOUBLE)"

LENIENT_SALES_CASTS_SQL = f"""
SELECT TRY_CAST(Store AS DOUBLE) AS Store, TRY_CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, Date,
       TRY_CAST(Sales AS DOUBLE) AS Sales, {_INT_OPEN} AS Open
FROM store_train
"""

SALES_DAY_OF_MONTH_SQL = f"""
SELECT Date, {_DAY} AS DayOfMonth
FROM (SELECT Date FROM store_train UNION SELECT Date FROM store_test)
WHERE Date IS NOT NULL
"""

PREPARED_TRAINING_CTE = f"""
WITH typed_train AS (
  SELECT TRY_CAST(Sales AS DOUBLE) AS label, TRY_CAST(Store AS DOUBLE) AS Store, {_INT_OPEN} AS Open,
         TRY_CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, StateHoliday, SchoolHoliday, {_DAY} AS DayOfMonth,
         Store AS raw_Store, Date AS raw_Date
  FROM store_train
), prepared_train AS (
  SELECT * FROM typed_train
  WHERE label IS NOT NULL AND Store IS NOT NULL AND Open IS NOT NULL AND DayOfWeek IS NOT NULL
    AND StateHoliday IS NOT NULL AND SchoolHoliday IS NOT NULL AND DayOfMonth IS NOT NULL
)
"""

PREPARE_SALES_TRAINING_SQL = PREPARED_TRAINING_CTE + (
    "SELECT label, Store, Open, DayOfWeek, StateHoliday, SchoolHoliday, DayOfMonth FROM prepared_train"
)

PREPARED_SCORING_CTE = f"""
WITH typed_test AS (
  SELECT Id, TRY_CAST(Store AS DOUBLE) AS Store, {_INT_OPEN} AS Open, TRY_CAST(DayOfWeek AS DOUBLE) AS DayOfWeek,
         StateHoliday, SchoolHoliday, {_DAY} AS DayOfMonth
  FROM store_test
  WHERE Id IS NOT NULL AND Store IS NOT NULL AND Open IS NOT NULL AND DayOfWeek IS NOT NULL
    AND StateHoliday IS NOT NULL AND SchoolHoliday IS NOT NULL
), prepared_test AS (
  SELECT * FROM typed_test
  WHERE Id IS NOT NULL AND Store IS NOT NULL AND Open IS NOT NULL AND DayOfWeek IS NOT NULL
    AND StateHoliday IS NOT NULL AND SchoolHoliday IS NOT NULL AND DayOfMonth IS NOT NULL
)
"""

PREPARE_SALES_SCORING_SQL = PREPARED_SCORING_CTE + "SELECT * FROM prepared_test"

SCORING_REQUIRED_ROWS_SQL = """
SELECT Id, Store, DayOfWeek, Date, Open, Promo, StateHoliday, SchoolHoliday FROM store_test
WHERE Id IS NOT NULL AND Store IS NOT NULL AND Open IS NOT NULL AND DayOfWeek IS NOT NULL
  AND StateHoliday IS NOT NULL AND SchoolHoliday IS NOT NULL
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM store_train
WHERE Store IS NOT NULL AND DayOfWeek IS NOT NULL AND Date IS NOT NULL AND Sales IS NOT NULL
  AND Customers IS NOT NULL AND Open IS NOT NULL AND Promo IS NOT NULL AND StateHoliday IS NOT NULL
  AND SchoolHoliday IS NOT NULL
"""

DISTINCT_SCORING_IDS_SQL = "SELECT DISTINCT Id FROM store_test WHERE Id IS NOT NULL"

SALES_HOLDOUT_SPLIT_SQL = PREPARED_TRAINING_CTE + """
SELECT raw_Store AS Store, raw_Date AS Date,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws(chr(1), '12345', raw_Store, raw_Date)), 1, 12)) AS BIGINT)
                 / 281474976710656.0 < 0.2 THEN 'holdout' ELSE 'train' END AS side
FROM prepared_train
"""


def _failed(checks) -> str:
    return "concat_ws(',', " + ", ".join(f"CASE WHEN {expr} IS NULL THEN '{name}' END" for name, expr in checks) + ")"


_FEATURE_CHECKS = [
    ("Store", "TRY_CAST(Store AS DOUBLE)"),
    ("Open", _INT_OPEN),
    ("DayOfWeek", "TRY_CAST(DayOfWeek AS DOUBLE)"),
    ("StateHoliday", "StateHoliday"),
    ("SchoolHoliday", "SchoolHoliday"),
    ("DayOfMonth", _DAY),
]

SALES_ROWS_DROPPED_SQL = f"""
SELECT * FROM (
  SELECT 'train' AS source, CAST(NULL AS VARCHAR) AS Id, Store, Date,
         {_failed([("label", "TRY_CAST(Sales AS DOUBLE)")] + _FEATURE_CHECKS)} AS failed
  FROM store_train
  UNION ALL
  SELECT 'test', Id, Store, Date, {_failed([("Id", "Id")] + _FEATURE_CHECKS)} FROM store_test
) WHERE failed <> ''
"""

HOLIDAY_INDEX_CTE = PREPARED_TRAINING_CTE + """
, holiday_counts AS (
  SELECT 'StateHoliday' AS "column", StateHoliday AS value, count(*) AS n FROM prepared_train GROUP BY 2
  UNION ALL
  SELECT 'SchoolHoliday', SchoolHoliday, count(*) FROM prepared_train GROUP BY 2
), holiday_index AS (
  SELECT "column", value,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx,
         count(*) OVER (PARTITION BY "column") AS k
  FROM holiday_counts
), widths AS (
  SELECT CAST(max(Store) AS INT) AS w_store, CAST(max(DayOfWeek) AS INT) AS w_dow,
         CAST(max(DayOfMonth) AS INT) AS w_dom,
         (SELECT CAST(k AS INT) - 1 FROM holiday_index WHERE "column" = 'StateHoliday' LIMIT 1) AS w_state,
         (SELECT CAST(k AS INT) - 1 FROM holiday_index WHERE "column" = 'SchoolHoliday' LIMIT 1) AS w_school
  FROM prepared_train
)
"""

HOLIDAY_INDEXES_SQL = HOLIDAY_INDEX_CTE + 'SELECT "column", value, idx FROM holiday_index'

ONE_HOT_SALES_FEATURES_SQL = HOLIDAY_INDEX_CTE + """
, positions AS (
  SELECT DISTINCT 'Store' AS "column", CAST(Store AS INT) AS v FROM prepared_train
  UNION ALL SELECT DISTINCT 'DayOfWeek', CAST(DayOfWeek AS INT) FROM prepared_train
  UNION ALL SELECT DISTINCT 'DayOfMonth', CAST(DayOfMonth AS INT) FROM prepared_train
)
SELECT p."column", CAST(p.v AS VARCHAR) AS value, w.width,
       CASE WHEN p.v < w.width THEN p.v END AS slot
FROM positions p JOIN (
  SELECT 'Store' AS "column", w_store AS width FROM widths
  UNION ALL SELECT 'DayOfWeek', w_dow FROM widths
  UNION ALL SELECT 'DayOfMonth', w_dom FROM widths
) w USING ("column")
UNION ALL
SELECT h."column", h.value, CAST(h.k - 1 AS INT) AS width,
       CASE WHEN h.idx < h.k - 1 THEN CAST(h.idx AS INT) END AS slot
FROM holiday_index h
"""


def _vector_sql(source: str, key_columns: str) -> str:
    """Sparse vector (size, indices, values) of the rows of ``source``, as SQL."""
    return HOLIDAY_INDEX_CTE + f"""
, encoded AS (
  SELECT {key_columns},
         w.w_store + w.w_dow + 1 + w.w_dom + w.w_state + w.w_school AS size,
         [CASE WHEN CAST(r.Store AS INT) < w.w_store THEN CAST(r.Store AS INT) END,
          CASE WHEN CAST(r.DayOfWeek AS INT) < w.w_dow THEN w.w_store + CAST(r.DayOfWeek AS INT) END,
          CASE WHEN r.Open <> 0 THEN w.w_store + w.w_dow END,
          CASE WHEN CAST(r.DayOfMonth AS INT) < w.w_dom THEN w.w_store + w.w_dow + 1 + CAST(r.DayOfMonth AS INT) END,
          CASE WHEN hs.idx < w.w_state THEN w.w_store + w.w_dow + 1 + w.w_dom + CAST(hs.idx AS INT) END,
          CASE WHEN hc.idx < w.w_school THEN w.w_store + w.w_dow + 1 + w.w_dom + w.w_state + CAST(hc.idx AS INT) END
         ] AS slots,
         [1.0, 1.0, CAST(r.Open AS DOUBLE), 1.0, 1.0, 1.0] AS vals
  FROM {source} r CROSS JOIN widths w
  JOIN holiday_index hs ON hs."column" = 'StateHoliday' AND hs.value = r.StateHoliday
  JOIN holiday_index hc ON hc."column" = 'SchoolHoliday' AND hc.value = r.SchoolHoliday
)
SELECT {key_columns}, size,
       list_transform(list_filter(list_zip(slots, vals), lambda p: p[1] IS NOT NULL AND p[2] <> 0), lambda p: p[1]) AS indices,
       list_transform(list_filter(list_zip(slots, vals), lambda p: p[1] IS NOT NULL AND p[2] <> 0), lambda p: p[2]) AS "values"
FROM encoded
"""


SALES_FEATURE_VECTORS_SQL = _vector_sql(
    "(SELECT DISTINCT Store, DayOfWeek, Open, DayOfMonth, StateHoliday, SchoolHoliday FROM prepared_train)",
    "Store, DayOfWeek, Open, DayOfMonth, StateHoliday, SchoolHoliday",
)

SALES_FEATURE_MODEL_SQL = _vector_sql(
    "(" + PREPARED_SCORING_CTE.replace("WITH typed_test", "SELECT * FROM (WITH typed_test", 1) + " SELECT * FROM prepared_test))",
    "Id",
)

STORE_SALES_SUMMARY_SQL = """
WITH days AS (
  SELECT DISTINCT Store, Date, coalesce(Promo, '') = '1' AS promoted, TRY_CAST(Sales AS DOUBLE) AS s FROM store_train
), trading AS (SELECT * FROM days WHERE s > 0 AND isfinite(s))
SELECT Store, count(s) AS trading_days, coalesce(sum(s), 0.0) AS total_sales,
       avg(s) FILTER (WHERE promoted) AS promo_mean, avg(s) FILTER (WHERE NOT promoted) AS plain_mean
FROM (SELECT DISTINCT Store FROM store_train) LEFT JOIN trading USING (Store) GROUP BY Store
"""
