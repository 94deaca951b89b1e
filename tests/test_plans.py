"""Checks on physical plans: the shapes that keep the jobs scalable."""

import pytest
from hypothesis import example, given, settings, strategies as st

from opsfabric.operators import profiling
from opsfabric.plans import cases, exports, ledger, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [cases.claims_journey, cases.productivity_report, cases.claims_detail, cases.rank_case_audits,
        cases.turnaround_quantiles, ledger.score_holdout, ledger.amount_density, exports.infer_record_schema,
        exports.odata_page_ingest, users.flatten_users, users.user_record_adapter, users.skip_bad_records]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_in_any_plan(spark, small, job):
    text = plan(job(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_hop_pivot_limits_each_case_to_five_rows_before_the_shuffle(spark, small):
    df = cases.coalesce_hops(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2 and "Partial" in text and "Final" in text
    assert text.count("Window [") == 1


def test_detail_counts_memberships_once(spark, small):
    text = cases.claims_detail(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("count(1) AS TeamCount") == 1


def test_filters_and_columns_reach_the_parquet_scan(spark, small):
    text = plan(ledger.filter_positive_amount(spark, small))
    assert "PushedFilters: [IsNotNull(closed_by_amount), GreaterThan(closed_by_amount,0.0)]" in text \
        or "GreaterThan(closed_by_amount,0.0)" in text
    assert "ReadSchema: struct<entry_no:bigint,closed_by_amount:double>" in text
    text = plan(cases.filter_date_cutoff(spark, small))
    assert "GreaterThanOrEqual(createdon" in text


def test_productivity_pairs_counted_sides_only(spark, small):
    text = cases.productivity_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # Audits are aggregated before any join, and the membership side is aggregated per team.
    assert text.count("Aggregate") >= 3


@example([0.0, 1.4767920193137909e-149, -1.0])
@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                min_size=1, max_size=40))
def test_histogram_counts_sum_to_non_null_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = profiling.histogram(df, "x", 30).collect()
    assert len(rows) == 30
    assert sum(r["count"] for r in rows) == sum(v is not None for v in values)
    present = [v for v in values if v is not None]
    for v in present:
        # The last bin is closed on both sides and holds everything up to the maximum,
        # even where its printed upper edge rounds below the maximum.
        hits = [r for r in rows if r["lower"] <= v < r["upper"]
                or (r["bin"] == 30 and r["lower"] <= v <= max(present))]
        assert hits


@pytest.mark.parametrize("job", [exports.infer_record_schema, exports.odata_page_ingest, users.flatten_users,
                                 users.skip_bad_records, users.user_record_adapter],
                         ids=lambda j: j.__name__)
def test_each_message_is_parsed_once(spark, small, job):
    text = plan(job(spark, small))
    assert text.count("from_json(") <= 2 and text.count("md5(") <= 1


@pytest.mark.parametrize("job", [cases.claims_detail, cases.turnaround_days, cases.claims_journey],
                         ids=lambda j: j.__name__)
def test_left_joins_onto_repeating_keys_are_split(spark, small, job):
    text = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in text and "Union" in text
