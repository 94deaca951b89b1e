import pytest

from opsfabric.plans import ledger
from tests.oracle import assert_same

CHECKED = [
    (ledger.ledger_staging, ledger.LEDGER_STAGING_SQL),
    (ledger.project_rename_job, ledger.PROJECT_RENAME_SQL),
    (ledger.normalize_column_names, ledger.NORMALIZE_COLUMN_NAMES_SQL),
    (ledger.require_columns_job, ledger.REQUIRE_COLUMNS_SQL),
    (ledger.filter_positive_amount, ledger.FILTER_POSITIVE_AMOUNT_SQL),
    (ledger.limit_rows, ledger.LIMIT_ROWS_SQL),
    (ledger.table_replace, ledger.TABLE_REPLACE_SQL),
    (ledger.correlation_matrix, ledger.CORRELATION_MATRIX_SQL),
    (ledger.amount_histogram, ledger.AMOUNT_HISTOGRAM_SQL),
    (ledger.amount_density, ledger.AMOUNT_DENSITY_SQL),
    (ledger.train_test_split, ledger.TRAIN_TEST_SPLIT_SQL),
    (ledger.select_features_job, ledger.SELECT_FEATURES_SQL),
    (ledger.standard_scale_job, ledger.STANDARD_SCALE_SQL),
    (ledger.fit_linear_regression, ledger.FIT_LINEAR_REGRESSION_SQL),
    (ledger.score_holdout, ledger.SCORE_HOLDOUT_SQL),
    (ledger.mean_squared_error, ledger.MEAN_SQUARED_ERROR_SQL),
    (ledger.mean_absolute_error, ledger.MEAN_ABSOLUTE_ERROR_SQL),
    (ledger.ledger_prediction_debug, ledger.LEDGER_PREDICTION_DEBUG_SQL),
    (ledger.ledger_prediction, ledger.LEDGER_PREDICTION_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
