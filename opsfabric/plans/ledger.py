"""Vendor-ledger jobs: staging, profiling and a closed-amount regression.

The ledger (``vendor_ledger``) holds one row per entry: ``entry_no``,
``vendor_no``, posting/due/close/document dates, ``closed_by_amount`` and
more.  The staged ledger is the six columns the model uses, restricted to
entries with a positive closed amount (NaN counts as missing).

Warehouse tables are Spark catalog tables by default; pass a
``JdbcWarehouse`` to write to a SQL database instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.operators import profiling, regression
from opsfabric.operators.columns import normalize_names, project_rename, require_columns
from opsfabric.operators.filters import keep_positive
from opsfabric.sinks.warehouse import CatalogWarehouse, JdbcWarehouse
from opsfabric.sources.tables import read_table

KEY = "entry_no"
TARGET = "closed_by_amount"
DATE_COLUMNS = ["posting_date", "due_date", "closed_at_date", "document_date"]
STAGED_COLUMNS = ["entry_no", "posting_date", "due_date", "closed_at_date", "closed_by_amount",
                  "document_date"]
STAGING_TABLE = "Transformed_Vendor_LedgerEntry"
PREDICTION_TABLE = "Predicted_Transformed_Vendor_LedgerEntry"
BRONZE_TABLE = "vendor_ledger_bronze"
SEED = 42
TEST_PERCENT = 30
DEBUG_TEST_PERCENT = 20
FEATURES = ("entry_no",)

Warehouse = CatalogWarehouse | JdbcWarehouse


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else CatalogWarehouse(spark)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_ledger")


def stage(raw: DataFrame) -> DataFrame:
    """The six model columns of entries with a positive closed amount."""
    return keep_positive(raw.select(*STAGED_COLUMNS), TARGET)


def staged_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return stage(ledger(spark, folder))


STAGED_LEDGER_SQL = """
SELECT entry_no, posting_date, due_date, closed_at_date, closed_by_amount, document_date
FROM vendor_ledger WHERE closed_by_amount > 0 AND NOT isnan(closed_by_amount)"""


def ledger_staging(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the staging table with the staged ledger and return it as read back."""
    return _warehouse(spark, warehouse).replace(staged_ledger(spark, folder), STAGING_TABLE)


LEDGER_STAGING_SQL = STAGED_LEDGER_SQL


def project_rename_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry number, vendor, posting date, and the closed amount renamed to ``amount``."""
    return project_rename(ledger(spark, folder), {"entry_no": "entry_no", "vendor_no": "vendor_no",
                                                  "posting_date": "posting_date",
                                                  "closed_by_amount": "amount"})


PROJECT_RENAME_SQL = "SELECT entry_no, vendor_no, posting_date, closed_by_amount AS amount FROM vendor_ledger"


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with spaces in column names replaced by underscores."""
    return normalize_names(ledger(spark, folder))


NORMALIZE_COLUMN_NAMES_SQL = "SELECT * FROM vendor_ledger"


def require_ledger_columns(df: DataFrame) -> DataFrame:
    return require_columns(df, TARGET, DATE_COLUMNS)


def require_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staged ledger, after checking the target and date columns are present."""
    require_ledger_columns(read_table(spark, folder, "vendor_ledger"))
    return require_ledger_columns(staged_ledger(spark, folder))


REQUIRE_COLUMNS_SQL = STAGED_LEDGER_SQL


def filter_positive_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries with a closed amount above zero."""
    return keep_positive(read_table(spark, folder, "vendor_ledger", [KEY, TARGET]), TARGET)


FILTER_POSITIVE_AMOUNT_SQL = """
SELECT entry_no, closed_by_amount FROM vendor_ledger
WHERE closed_by_amount > 0 AND NOT isnan(closed_by_amount)"""


def limit_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Preview: the ``n`` entries with the smallest entry numbers (a top-n, not a sample)."""
    df = read_table(spark, folder, "vendor_ledger", [KEY, "posting_date", TARGET])
    return df.orderBy(KEY).limit(n)


LIMIT_ROWS_SQL = """
SELECT entry_no, posting_date, closed_by_amount FROM vendor_ledger ORDER BY entry_no LIMIT 5"""


def table_replace(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the bronze ledger table with the normalized ledger; return it read back."""
    return _warehouse(spark, warehouse).replace(normalize_column_names(spark, folder), BRONZE_TABLE)


TABLE_REPLACE_SQL = "SELECT * FROM vendor_ledger"


# --------------------------------------------------------------------------
# The ledger in a SQL warehouse
# --------------------------------------------------------------------------

LEDGER_COLUMNS = ["entry_no", "vendor_no", "posting_date", "document_type", "document_no", "description",
                  "due_date", "closed_at_date", "closed_by_amount", "document_date", "is_open"]


def ledger_table_scan(warehouse: JdbcWarehouse, table: str, partitions: int = 8) -> DataFrame:
    """The whole ledger table, read in ``partitions`` parallel ranges of entry_no.

    Amounts may be stored as text, as in databases that have no NaN.
    """
    rows = warehouse.read_in_ranges(table, KEY, partitions)
    return rows.withColumn(TARGET, F.col(TARGET).cast("double")).select(*LEDGER_COLUMNS)


def ledger_extract(warehouse: JdbcWarehouse, table: str, partitions: int = 8) -> DataFrame:
    """The staged-ledger extract with its filter evaluated by the database.

    ``closed_by_amount > 0`` and the six-column projection are pushed into
    each range query (see ``PushedFilters`` in the plan); the NaN check,
    which SQL databases cannot take, runs on the fetched rows.
    """
    df = warehouse.read_in_ranges(table, KEY, partitions).select(*STAGED_COLUMNS)
    return keep_positive(df.where(F.col(TARGET) > 0), TARGET)


# --------------------------------------------------------------------------
# Profiles of the staged ledger
# --------------------------------------------------------------------------

def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the staged ledger's numeric columns."""
    return profiling.correlation_matrix(staged_ledger(spark, folder), [KEY, TARGET])


_CORR_CELL = """
SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
       THEN {value} END AS corr
FROM staged"""

CORRELATION_MATRIX_SQL = f"WITH staged AS ({STAGED_LEDGER_SQL})" + " UNION ALL ".join(
    _CORR_CELL.format(a=a, b=b, value="1.0" if a == b else f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))")
    for a in (KEY, TARGET) for b in (KEY, TARGET))


def amount_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Staged closed amounts in 30 equal-width bins."""
    return profiling.histogram(staged_ledger(spark, folder), TARGET, bins)


AMOUNT_HISTOGRAM_SQL = f"""
WITH staged AS ({STAGED_LEDGER_SQL}),
r AS (SELECT CASE WHEN min(closed_by_amount) = max(closed_by_amount) THEN min(closed_by_amount) - 0.5
                  ELSE min(closed_by_amount) END AS lo,
             CASE WHEN min(closed_by_amount) = max(closed_by_amount) THEN max(closed_by_amount) + 0.5
                  ELSE max(closed_by_amount) END AS hi FROM staged),
w AS (SELECT lo, hi, (hi - lo) / 30 AS width FROM r),
b AS (SELECT CAST(k AS INTEGER) AS bin FROM range(1, 31) t(k)),
x AS (SELECT s.closed_by_amount AS v, w.lo, w.width FROM staged s, w)
SELECT b.bin, w.lo + (b.bin - 1) * w.width AS lower, w.lo + b.bin * w.width AS upper,
  (SELECT COUNT(*) FROM x WHERE x.v >= x.lo + (b.bin - 1) * x.width
      AND (x.v < x.lo + b.bin * x.width OR b.bin = 30)) AS count
FROM b, w"""


def amount_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of staged closed amounts on a 200-point grid."""
    return profiling.kernel_density(staged_ledger(spark, folder), TARGET, points)


AMOUNT_DENSITY_SQL = f"""
WITH staged AS ({STAGED_LEDGER_SQL}),
st AS (SELECT count(*) AS n, min(closed_by_amount) AS lo, max(closed_by_amount) AS hi,
              stddev_samp(closed_by_amount) AS sd FROM staged),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x, n,
             sd * pow(n, -0.2) AS h FROM st, range(0, 200) t(i) WHERE n >= 2 AND sd > 0)
SELECT g.point, g.x,
       sum(exp(-0.5 * pow((g.x - s.closed_by_amount) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, staged s GROUP BY g.point, g.x, g.n, g.h"""


# --------------------------------------------------------------------------
# Regression of closed amount on entry number
# --------------------------------------------------------------------------

def split(df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED) -> DataFrame:
    return df.withColumn("is_test", regression.is_test_row(KEY, seed, test_percent))


def _duck_is_test(percent: int) -> str:
    return (f"(CAST(('0x' || substr(md5('{SEED}:' || CAST(entry_no AS VARCHAR)), 1, 8)) AS UBIGINT)"
            f" % 100) < {percent}")


def train_test_split(spark: SparkSession, folder: str, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Each staged entry marked test or train by a seeded hash of its entry number."""
    return split(staged_ledger(spark, folder), test_percent).select(KEY, "is_test")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT entry_no, {_duck_is_test(TEST_PERCENT)} AS is_test FROM ({STAGED_LEDGER_SQL})"""


def select_features_job(spark: SparkSession, folder: str,
                        features: Sequence[str] = FEATURES) -> DataFrame:
    """The staged ledger as (entry_no, feature array, label)."""
    return regression.select_features(staged_ledger(spark, folder), features, TARGET, keep=[KEY])


SELECT_FEATURES_SQL = f"""
SELECT entry_no, [CAST(entry_no AS DOUBLE)] AS features, closed_by_amount AS label FROM ({STAGED_LEDGER_SQL})"""


def standard_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry numbers centred and scaled by the training rows' mean and population deviation."""
    df = split(staged_ledger(spark, folder))
    scaled = regression.standard_scale(df, KEY, ~F.col("is_test"))
    return df.select(KEY, "is_test", scaled.alias("scaled"))


STANDARD_SCALE_SQL = f"""
WITH s AS (SELECT entry_no, {_duck_is_test(TEST_PERCENT)} AS is_test FROM ({STAGED_LEDGER_SQL})),
m AS (SELECT avg(entry_no) AS m, CASE WHEN stddev_pop(entry_no) = 0 THEN 1 ELSE stddev_pop(entry_no) END AS sd
      FROM s WHERE NOT is_test)
SELECT s.entry_no, s.is_test, (s.entry_no - m.m) / m.sd AS scaled FROM s, m"""


def fit(df: DataFrame, features: Sequence[str] = FEATURES) -> regression.LinearFit:
    train = df.where(~F.col("is_test") & F.col(TARGET).isNotNull())
    return regression.fit_least_squares(train, features, TARGET)


def fit_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and slope of closed amount on entry number over the training rows."""
    model = fit(split(staged_ledger(spark, folder)))
    return spark.range(1).select(F.lit(model.train_rows).cast("bigint").alias("train_rows"),
                                 F.lit(model.intercept).alias("intercept"),
                                 F.lit(model.coefficients[0]).alias("slope"))


def _duck_fit(percent: int) -> str:
    return f"""
WITH s AS (SELECT entry_no, closed_by_amount, {_duck_is_test(percent)} AS is_test FROM ({STAGED_LEDGER_SQL})),
f AS (SELECT count(*) AS train_rows, regr_intercept(closed_by_amount, entry_no) AS a,
             regr_slope(closed_by_amount, entry_no) AS b FROM s WHERE NOT is_test)"""


FIT_LINEAR_REGRESSION_SQL = _duck_fit(TEST_PERCENT) + """
SELECT train_rows, a AS intercept, b AS slope FROM f"""


def scored_holdout(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    model = fit(df, features)
    return (df.where(F.col("is_test"))
            .withColumn("predicted_closed_by_amount", model.predict())
            .withColumn("actual_closed_by_amount", F.col(TARGET)))


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Each test entry's actual closed amount beside the fitted line's prediction."""
    return scored_holdout(split(staged_ledger(spark, folder))).select(
        KEY, "predicted_closed_by_amount", "actual_closed_by_amount")


SCORE_HOLDOUT_SQL = _duck_fit(TEST_PERCENT) + """
SELECT entry_no, a + b * entry_no AS predicted_closed_by_amount, closed_by_amount AS actual_closed_by_amount
FROM s, f WHERE is_test"""


def _errors(spark: SparkSession, folder: str, percent: int) -> DataFrame:
    scored = scored_holdout(split(staged_ledger(spark, folder), percent))
    return regression.error_summary(scored, "actual_closed_by_amount", "predicted_closed_by_amount")


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Test mean squared error of the fitted line."""
    return _errors(spark, folder, TEST_PERCENT).select("test_rows", "mse")


MEAN_SQUARED_ERROR_SQL = _duck_fit(TEST_PERCENT) + """
SELECT count(*) AS test_rows, avg(pow(closed_by_amount - (a + b * entry_no), 2)) AS mse FROM s, f WHERE is_test"""


def mean_absolute_error(spark: SparkSession, folder: str) -> DataFrame:
    """Test mean absolute error of the fitted line."""
    return _errors(spark, folder, TEST_PERCENT).select("test_rows", "mae")


MEAN_ABSOLUTE_ERROR_SQL = _duck_fit(TEST_PERCENT) + """
SELECT count(*) AS test_rows, avg(abs(closed_by_amount - (a + b * entry_no))) AS mae FROM s, f WHERE is_test"""


def ledger_prediction_debug(spark: SparkSession, folder: str) -> DataFrame:
    """The regression with a 20 percent holdout: train and test sizes and test MSE."""
    df = split(staged_ledger(spark, folder), DEBUG_TEST_PERCENT)
    model = fit(df)
    err = F.col(TARGET) - model.predict()
    return df.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                  F.count_if(F.col("is_test")).alias("test_rows"),
                  F.avg(F.when(F.col("is_test"), err * err)).alias("mse"))


LEDGER_PREDICTION_DEBUG_SQL = _duck_fit(DEBUG_TEST_PERCENT) + """
SELECT (SELECT train_rows FROM f) AS train_rows, count(*) FILTER (WHERE is_test) AS test_rows,
       avg(pow(closed_by_amount - (a + b * entry_no), 2)) FILTER (WHERE is_test) AS mse FROM s, f"""


PREDICTION_COLUMNS = ["entry_no", "posting_date", "due_date", "closed_at_date", "document_date",
                      "predicted_closed_by_amount", "actual_closed_by_amount"]


def ledger_prediction(spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """Validate, stage, profile, fit, score and store: the whole ledger prediction job.

    The required columns are checked on the schema before any data is read.
    The staged ledger is written once to the staging table, and every later
    pass reads that table.  Profiles (correlation, histogram, density) and
    the test errors are written as warehouse tables beside the predictions;
    the predictions table is returned as read back.
    """
    wh = _warehouse(spark, warehouse)
    require_ledger_columns(ledger(spark, folder))
    # Stage once; the profiles, the fit and the scoring all read the staged table.
    staged = require_ledger_columns(wh.replace(staged_ledger(spark, folder), STAGING_TABLE))
    wh.replace(profiling.correlation_matrix(staged, [KEY, TARGET]), "Ledger_Correlation")
    wh.replace(profiling.histogram(staged, TARGET, 30), "Ledger_Amount_Histogram")
    wh.replace(profiling.kernel_density(staged, TARGET, 200), "Ledger_Amount_Density")
    scored = scored_holdout(split(staged), features).select(*PREDICTION_COLUMNS)
    stored = wh.replace(scored, PREDICTION_TABLE)
    wh.replace(regression.error_summary(stored, "actual_closed_by_amount", "predicted_closed_by_amount"),
               "Ledger_Prediction_Errors")
    return stored


LEDGER_PREDICTION_SQL = _duck_fit(TEST_PERCENT).replace(
    "SELECT entry_no, closed_by_amount,", "SELECT entry_no, posting_date, due_date, closed_at_date, "
    "document_date, closed_by_amount,") + """
SELECT entry_no, posting_date, due_date, closed_at_date, document_date,
       a + b * entry_no AS predicted_closed_by_amount, closed_by_amount AS actual_closed_by_amount
FROM s, f WHERE is_test"""
