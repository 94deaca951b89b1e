import json
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsfabric.plans import cases, report_views, users

SCHEMA = "id string, name string, v long"


def test_rejects_name_the_first_failing_check(spark):
    # Made-up user-service messages covering each rejection reason.
    good_user = {"gender": "f", "name": {"title": "Ms", "first": "Ann", "last": "Lee"},
                 "location": {"street": {"number": 7, "name": "Oak"}, "city": "C", "state": "S", "country": "X",
                              "postcode": 123, "coordinates": {"latitude": "1", "longitude": "2"},
                              "timezone": {"description": "T"}},
                 "email": "ann@example.test", "login": {"username": "ann", "password": "pw"},
                 "dob": {"date": "2000-01-01", "age": 25}, "registered": {"date": "2020-01-01", "age": 5},
                 "phone": "1", "cell": "2", "picture": {"large": "l", "medium": "m", "thumbnail": "t"}, "nat": "XX"}
    no_email = dict(good_user, email=None)
    messages = [
        (0, json.dumps({"results": [good_user, no_email]}).encode()),
        (1, None),
        (2, b'{"results": [{"gender": "f"'),
        (3, b"[1, 2]"),
        (4, json.dumps({"results": []}).encode()),
        (5, json.dumps({"info": {}}).encode()),
        (6, json.dumps({"results": [no_email]}).encode()),
        (7, b"\xff\xfe{}"),
    ]
    df = spark.createDataFrame([(None, m, "user_responses", 0, o, None) for o, m in messages],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp_ntz")
    got = {r["offset"]: (r["status"], r["reason"]) for r in users.classify_frame(df).collect()}
    assert got == {0: ("ok", None), 1: ("rejected", "null_message"), 2: ("rejected", "malformed"),
                   3: ("rejected", "malformed"), 4: ("rejected", "no_result"), 5: ("rejected", "no_result"),
                   6: ("rejected", "missing_field"), 7: ("rejected", "malformed")}
    flat = users.flatten_frame(df).where("offset = 0").first()
    assert flat["street"] == "7 Oak" and flat["postcode"] == "123" and flat["age"] == 25


@pytest.mark.parametrize("which", ["small", "odd"])
def test_turnaround_quantiles_are_within_rank_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["Team_Name"]: r for r in cases.turnaround_quantiles(spark, folder).collect()}
    i = spark.read.parquet(f"{folder}/incidents.parquet")
    r = spark.read.parquet(f"{folder}/resolutions.parquet").withColumnRenamed("createdon", "resolved")
    t = spark.read.parquet(f"{folder}/teams.parquet")
    pairs = (i.join(r, i.incidentid == r._incidentid_value).join(t, i._jub_teamname_value == t.teamid, "left")
             .select("name", F.datediff(F.to_date("resolved"), F.to_date(i.createdon)).alias("d")).collect())
    by_team: dict = {}
    for p in pairs:
        by_team.setdefault(p["name"], []).append(p["d"])
    assert set(got) == set(by_team)
    for team, days in by_team.items():
        days = np.sort(np.array(days))
        n = len(days)
        assert got[team]["resolved"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(days == got[team][col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def test_report_views_count_the_reports_and_can_be_replaced(spark, small):
    first = {r["view_name"]: r["rows"] for r in report_views.publish_report_views(spark, small).collect()}
    again = {r["view_name"]: r["rows"] for r in report_views.publish_report_views(spark, small).collect()}
    assert first == again
    assert first == {"claims_journey_view": cases.claims_journey(spark, small).count(),
                     "productivity_report_view": cases.productivity_report(spark, small).count(),
                     "claims_detail_view": cases.claims_detail(spark, small).count()}
