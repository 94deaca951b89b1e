"""Reports on cases, audits, claims and vendors against plain SQL and hand-made rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsfabric.operators.regression import is_test_row
from opsfabric.plans import case_data, case_tracking, claims, vendors
from opsfabric.sources.tables import read_table
from tests.oracle import assert_same

CHECKED = [
    (case_tracking.case_owner_periods, case_tracking.CASE_OWNER_PERIODS_SQL),
    (case_tracking.daily_case_backlog, case_tracking.DAILY_CASE_BACKLOG_SQL),
    (case_tracking.case_resolution_curve, case_tracking.CASE_RESOLUTION_CURVE_SQL),
    (case_tracking.agent_declines_report, case_tracking.AGENT_DECLINES_REPORT_SQL),
    (case_data.case_audits_clean, case_data.CASE_AUDITS_CLEAN_SQL),
    (case_data.lookup_integrity_check, case_data.LOOKUP_INTEGRITY_CHECK_SQL),
    (vendors.vendor_amount_forecast, vendors.VENDOR_AMOUNT_FORECAST_SQL),
    (vendors.payables_ageing, vendors.PAYABLES_AGEING_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


AUDITS = "audit_id long, _new_case_value long, new_textsystemuser string, createdon string"


def test_owner_periods_return_ties_and_copies(spark):
    rows = [(1, 7, "Ann", "2024-01-01T10:00:00Z"), (1, 7, "Ann", "2024-01-01T10:00:00Z"), (3, 7, "Bo", "2024-01-01T13:00:00+03:00"),
            (2, 7, "ann", "2024-01-01T10:00:00Z"), (4, 7, None, "2024-01-02T00:00:00Z"), (5, 7, "Bo", "2024-01-03T00:00:00Z"),
            (6, 7, "Ann", "2024-01-04T00:00:00Z"), (7, None, "Ann", "2024-01-04T00:00:00Z"), (8, 9, "Cy", "2024-01-04T00:00:00Z")]
    got = case_tracking.owner_periods(spark.createDataFrame(rows, AUDITS)).orderBy("case_id", "period").collect()
    assert [tuple(r) for r in got] == [
        (7, 1, "Ann", 1, at(1, 10), at(1, 10)), (7, 2, "ann", 1, at(1, 10), at(1, 10)), (7, 3, "Bo", 2, at(1, 10), at(4)),
        (7, 4, "Ann", 1, at(4), None), (9, 1, "Cy", 1, at(4), None)]


def test_a_case_spread_over_tasks_has_the_same_periods(spark):
    random.seed(2)
    rows = [(i, 1 if i % 3 else i % 7, random.choice(["Ann", "Ann", "Ann", "Bo"]), f"2024-01-{1 + i // 40:02d}T00:00:00Z") for i in range(900)]
    audits = spark.createDataFrame(rows, AUDITS)
    whole, parts = [sorted(map(tuple, case_tracking.owner_periods(audits, size).collect()), key=str) for size in (4_000_000, 50)]
    assert whole == parts and len(whole) > 300


def test_backlog_has_every_day_and_closes_no_case_early(spark):
    incidents = spark.createDataFrame([(1, at(1, 9), 5), (2, at(3, 9), 5), (3, at(2), None)], "incidentid long, createdon timestamp_ntz, _jub_teamname_value long")
    resolutions = spark.createDataFrame([(1, at(5)), (1, at(4)), (2, at(1)), (99, at(20))], "_incidentid_value long, createdon timestamp_ntz")
    teams = spark.createDataFrame([(5, "A")], "teamid long, name string")
    got = case_tracking.case_backlog(incidents, resolutions, teams).orderBy("team_id", "day").collect()
    assert [(r.team_id, r.Team_Name, r.day.day, r.opened, r.closed, r.backlog) for r in got] == [
        (None, None, 1, 0, 0, 0), (None, None, 2, 1, 0, 1), (None, None, 3, 0, 0, 1), (None, None, 4, 0, 0, 1),
        (5, "A", 1, 1, 0, 1), (5, "A", 2, 0, 0, 1), (5, "A", 3, 1, 1, 1), (5, "A", 4, 0, 1, 0)]


def test_nameless_lines_stay_apart_from_totals(spark, small):
    report = case_tracking.agent_declines_report(spark, small)
    levels = {r.level: r for r in report.groupBy("level").agg(F.sum("Cases").alias("n"), F.count(F.when(F.col("Business_Line").isNull(), 1)).alias("nameless"), F.count("*").alias("rows")).collect()}
    assert len({r.n for r in levels.values()}) == 1
    assert 0 < levels["line"].nameless < levels["line"].rows and levels["all"].rows == 1


def test_clean_and_quarantined_audits_hold_each_once(spark, odd):
    clean = case_data.case_audits_clean(spark, odd)
    orphans, raw = spark.read.table(case_data.QUARANTINE_TABLE), read_table(spark, odd, "case_audits")
    assert orphans.columns == raw.columns and orphans.schema["createdon"].dataType.simpleString() == "string"
    ids = clean.select("audit_id").unionAll(orphans.select("audit_id"))
    assert ids.count() == ids.distinct().count() == raw.select("audit_id").distinct().count()


def test_unparseable_times_stop_the_cleaning(spark, small):
    raw = case_data.match_audits(read_table(spark, small, "case_audits").withColumn("createdon", F.lit("soon")), read_table(spark, small, "incidents"))
    with pytest.raises(Exception, match="unparseable timestamp text: soon"):
        case_data.repair_audits(raw).collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_claim_predictions_equal_dense_least_squares(spark, request, which):
    incidents = read_table(spark, request.getfixturevalue(which), "incidents")
    got = {r.incidentid: r for r in claims.predict_claims(incidents).collect()}
    rows = incidents.where("casetypecode IN (5, 6) AND jub_claimamount IS NOT NULL AND NOT isnan(jub_claimamount)").withColumn("test", is_test_row("incidentid")).collect()
    train = [r for r in rows if not r.test]
    names = {key: i + 1 for i, key in enumerate(sorted({(f, r[f]) for r in train for f in claims.CLAIM_FEATURES}, key=str))}

    def encode(part):
        x = np.zeros((len(part), len(names) + 1))
        x[:, 0] = 1
        for i, r in enumerate(part):
            for f in claims.CLAIM_FEATURES:
                if (f, r[f]) in names:
                    x[i, names[f, r[f]]] = 1
        return x

    x, y = encode(train), np.array([r.jub_claimamount for r in train])
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    _, sizes, directions = np.linalg.svd(x)
    null = directions[int((sizes > 1e-9).sum()):]
    tests = [r for r in rows if r.test]
    assert set(got) == {r.incidentid for r in tests} and len(tests) > 5
    for r, own in zip(tests, encode(tests)):
        predicted = got[r.incidentid].predicted_amount
        if any((f, r[f]) not in names for f in claims.CLAIM_FEATURES):
            assert predicted is None
        elif not len(null) or np.abs(null @ own).max() < 1e-8:
            assert predicted == pytest.approx(own @ effects, rel=1e-7, abs=1e-4)
        assert got[r.incidentid].actual_amount == r.jub_claimamount


def test_claims_need_training_rows(spark, small):
    with pytest.raises(ValueError, match="empty training set"):
        claims.predict_claims(read_table(spark, small, "incidents").where("casetypecode = 1"))


def test_a_vendor_of_one_month_and_a_falling_one(spark):
    rows = [("one", dt.datetime(2024, 12, 5), 8.0), ("falls", dt.datetime(2024, 10, 1), 90.0), ("falls", dt.datetime(2024, 11, 30), 30.0),
            ("one", dt.datetime(2024, 12, 5), float("nan")), ("no", dt.datetime(2025, 5, 1), -1.0)]
    got = vendors.forecast_amounts(spark.createDataFrame(rows, "vendor_no string, posting_date timestamp_ntz, closed_by_amount double"), 2)
    assert sorted((r.vendor_no, str(r.month), r.months, round(r.forecast_amount, 6)) for r in got.collect()) == [
        ("falls", "2025-01-01", 3, 0.0), ("falls", "2025-02-01", 3, 0.0), ("one", "2025-01-01", 1, 8.0), ("one", "2025-02-01", 1, 8.0)]
