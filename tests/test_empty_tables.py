"""Every job over empty copies of all tables: no rows, or a deliberate refusal."""

import glob
import os

import pytest

from opsfabric.__main__ import jobs

# Jobs that refuse empty input on purpose: no complete export run to refresh from, and
# least-squares fits (and what depends on them) that need training rows.
REFUSALS = {
    "claims.claim_amount_prediction": "empty training set",
    "exports.raw_entity_load": "no export run has a complete page chain",
    "ledger.fit_linear_regression": "empty training set",
    "ledger.ledger_prediction": "empty training set",
    "ledger.ledger_prediction_debug": "empty training set",
    "ledger.mean_absolute_error": "empty training set",
    "ledger.mean_squared_error": "empty training set",
    "ledger.score_holdout": "empty training set",
}
# Jobs that report over no data with fixed rows: a count, one row a link, a total, view row
# counts, empty bins, null correlations.
FIXED_ROWS = {"case_data.lookup_integrity_check": 12, "case_tracking.agent_declines_report": 1, "cases.global_count": 1, "report_views.publish_report_views": 3, "ledger.amount_histogram": 30,
              "ledger.correlation_matrix": 4}


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for path in glob.glob(os.path.join(small, "*.parquet")):
        spark.read.parquet(path).limit(0).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_over_empty_tables(spark, empty, name):
    job = jobs()[name]
    if name in REFUSALS:
        with pytest.raises(Exception, match=REFUSALS[name]):
            job(spark, empty).count()
        return
    assert job(spark, empty).count() == FIXED_ROWS.get(name, 0)
