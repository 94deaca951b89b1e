"""The live board of cases and the monthly credit for resolutions."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from opsfabric.plans import case_tracking
from opsfabric.streaming import case_board
from tests.oracle import assert_same

CHECKED = [(case_tracking.live_case_board, case_tracking.LIVE_CASE_BOARD_SQL),
           (case_tracking.resolver_productivity, case_tracking.RESOLVER_PRODUCTIVITY_SQL)]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_board_is_the_same_for_any_order_and_number_of_runs(spark, small, tmp_path):
    audits = spark.read.parquet(f"{small}/case_audits.parquet")
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    for part in (2, 0, 1):
        audits.where(F.pmod(F.xxhash64("audit_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{folder}/case_audits.parquet")
        got = rows(case_tracking.live_case_board(spark, folder, state, {"maxFilesPerTrigger": "1"}))
    assert got == rows(case_tracking.live_case_board(spark, small))
    assert got == rows(case_tracking.live_case_board(spark, folder, state))


def audit(audit_id, case, hour, owner=None, team=None, status=None):
    return (audit_id, case, f"2024-01-01T{hour:02d}:00:00Z", owner, team, status)


def test_unparseable_times_stop_the_board(spark, tmp_path):
    spark.createDataFrame([(1, 1, "soon", None, None, None)], case_board.AUDITS).write.parquet(f"{tmp_path}/case_audits.parquet")
    with pytest.raises(Exception, match="unparseable timestamp text: soon"):
        case_tracking.live_case_board(spark, str(tmp_path))


def test_resolutions_go_to_the_holder_of_the_moment(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    audits = [(1, 1, "Ann", "2024-01-02T10:00:00Z"), (2, 1, "Ann", "2024-01-03T10:00:00Z"), (3, 1, None, "2024-01-04T10:00:00Z"),
              (4, 1, "Bo", "2024-01-05T10:00:00Z"), (5, 1, "Cy", "2024-01-05T10:00:00Z"), (5, 1, "Cy", "2024-01-05T10:00:00Z")]
    incidents = spark.createDataFrame([(1, at(1, 23)), (2, at(9))], "incidentid long, createdon timestamp_ntz")
    # Before any holder, while Ann holds it, exactly at two hand-overs, a case without audits, and an unknown case.
    resolutions = [(1, 1, at(2)), (2, 1, at(4, 23)), (3, 1, at(5, 10)), (4, 2, at(8)), (5, 99, at(8))]
    got = case_tracking.resolver_report(spark.createDataFrame(resolutions, "activityid long, _incidentid_value long, createdon timestamp_ntz"),
                                        incidents, spark.createDataFrame(audits, "audit_id long, _new_case_value long, new_textsystemuser string, createdon string"))
    month = dt.date(2024, 1, 1)
    assert rows(got) == sorted([(month, None, 2, 0.0, None), (month, "Ann", 1, 3.0, 2.0), (month, "Cy", 1, 4.0, 0.0)], key=str)
