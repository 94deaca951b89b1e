import pytest

from opsfabric.plans import cases
from tests.oracle import assert_same

CHECKED = [
    (cases.cast_audit_timestamps, cases.CAST_AUDIT_TIMESTAMPS_SQL),
    (cases.rank_case_audits, cases.RANK_CASE_AUDITS_SQL),
    (cases.first_row_per_case, cases.FIRST_ROW_PER_CASE_SQL),
    (cases.audit_hops_per_case, cases.AUDIT_HOPS_PER_CASE_SQL),
    (cases.filter_date_cutoff, cases.FILTER_DATE_CUTOFF_SQL),
    (cases.filter_in_list, cases.FILTER_IN_LIST_SQL),
    (cases.filter_team_membership, cases.FILTER_TEAM_MEMBERSHIP_SQL),
    (cases.correlated_count, cases.CORRELATED_COUNT_SQL),
    (cases.filter_exclusion_list, cases.FILTER_EXCLUSION_LIST_SQL),
    (cases.filter_not_null, cases.FILTER_NOT_NULL_SQL),
    (cases.join_inner_lookups, cases.JOIN_INNER_LOOKUPS_SQL),
    (cases.join_left_optional, cases.JOIN_LEFT_OPTIONAL_SQL),
    (cases.turnaround_days, cases.TURNAROUND_DAYS_SQL),
    (cases.grouped_avg_days, cases.GROUPED_AVG_DAYS_SQL),
    (cases.join_unkeyed_fanout, cases.JOIN_UNKEYED_FANOUT_SQL),
    (cases.grouped_count, cases.GROUPED_COUNT_SQL),
    (cases.global_count, cases.GLOBAL_COUNT_SQL),
    (cases.decode_option_codes, cases.DECODE_OPTION_CODES_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
