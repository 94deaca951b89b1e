"""Hand-built case tables for the productivity and detail reports' edge rows.

All names and ids below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsfabric.plans import cases

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    audits = spark.createDataFrame([
        # case, assigned team, owner, type
        (1, 10, "ann", "Life Claim"),
        (1, 10, "ann", "Life Claim"),        # exact repeat counts again
        (2, 10, "bob", "Service"),
        (3, 20, "ann", "Life Claim"),
        (4, 30, "cy", "Life Claim"),          # team 30 has no members
        (5, 10, None, "Life Claim"),          # no owner: dropped
        (6, 40, "dee", "Service"),            # team 40 has a null name
        (7, 10, "ann", "Life Claim"),         # incident team differs: dropped
    ], "_new_case_value long, _new_teamassigned_value long, new_textsystemuser string, new_casetype string")
    incidents = spark.createDataFrame([
        (1, 10, T(2024, 1, 1, 23, 59), 0, 1, 1),
        (2, 10, T(2024, 1, 5, 8, 0), 7, 1, 1),     # unknown state code
        (3, 20, T(2024, 1, 9, 8, 0), 8, 1, 1),     # another unknown state code
        (4, 30, T(2024, 1, 9, 8, 0), 1, 1, 1),
        (5, 10, T(2024, 1, 9, 8, 0), 1, 1, 1),
        (6, 40, T(2024, 1, 9, 8, 0), 1, 1, 1),
        (7, 99, T(2024, 1, 9, 8, 0), 1, 1, 1),
    ], "incidentid long, _jub_teamname_value long, createdon timestamp_ntz, statecode int, "
       "_jub_disposition_value long, _jub_businessline_value long")
    resolutions = spark.createDataFrame([
        (1, T(2024, 1, 2, 0, 1)),              # 23:59 to 00:01 is one day
        (1, T(2023, 12, 30, 12, 0)),           # a second resolution, before creation
        (3, T(2024, 1, 12, 8, 0)),
    ], "_incidentid_value long, createdon timestamp_ntz")
    members = spark.createDataFrame([(10, 100), (10, 101), (20, 102), (40, 103), (50, 104)],
                                    "teamid long, systemuserid long")
    teams = spark.createDataFrame([(10, "Claims", 973570001), (20, "Claims", 973570001), (30, "Empty", 973570002),
                                   (40, None, 973570003), (50, "Test Team", 973570001)],
                                  "teamid long, name string, jub_region int")
    dispositions = spark.createDataFrame([(1, "Paid")], "jub_dispositionid long, jub_name string")
    business_lines = spark.createDataFrame([(1, "Life")], "jub_businesslineid long, jub_name string")
    return dict(audits=audits, incidents=incidents, resolutions=resolutions, members=members, teams=teams,
                dispositions=dispositions, business_lines=business_lines)


def rows(df):
    return sorted(((r["Case_Owner"], r["Case_Type"], r["Case_Resolved_On"], r["Team_Name"], r["Country"],
                    r["CRM_Status"], r["E2E_TAT"], r["Case_Count"]) for r in df.collect()), key=repr)


def test_assigned_team_report(tables):
    got = rows(cases.productivity_report_assigned_frame(**tables))
    assert got == sorted([
        ("ann", "Life Claim", T(2024, 1, 12, 8, 0), "Claims", "Kenya", "None", 3, 1),
        ("ann", "Life Claim", T(2023, 12, 30, 12, 0), "Claims", "Kenya", "Active", -2, 2),
        ("ann", "Life Claim", T(2024, 1, 2, 0, 1), "Claims", "Kenya", "Active", 1, 2),
        ("bob", "Service", None, "Claims", "Kenya", "None", None, 1),
    ], key=repr)


def test_keyless_report_multiplies_by_memberships_per_team_name(tables):
    got = rows(cases.productivity_report_frame(**tables))
    # Every kept audit row pairs with every membership of every named, non-excluded team:
    # "Claims" (teams 10 and 20, region Kenya) has 3 memberships; "Empty" has none.
    assert got == sorted([
        ("ann", "Life Claim", T(2024, 1, 12, 8, 0), "Claims", "Kenya", "None", 3, 3),
        ("ann", "Life Claim", T(2023, 12, 30, 12, 0), "Claims", "Kenya", "Active", -2, 6),
        ("ann", "Life Claim", T(2024, 1, 2, 0, 1), "Claims", "Kenya", "Active", 1, 6),
        ("bob", "Service", None, "Claims", "Kenya", "None", None, 3),
        ("cy", "Life Claim", None, "Claims", "Kenya", "Resolved", None, 3),
        ("dee", "Service", None, "Claims", "Kenya", "Resolved", None, 3),
    ], key=repr)


def test_claims_detail_edges(spark):
    # Made-up incidents: (id, created, case type, owner, owning user, business line, claim type)
    incidents = spark.createDataFrame([
        (1, T(2024, 4, 1), 5, 100, 100, 1, 973570001),      # exactly at the cutoff; owner in one team
        (2, T(2024, 5, 1), 6, 101, 100, 1, 42),             # owner in default + another team; unknown claim code
        (3, T(2024, 5, 1), 5, 102, 100, 1, None),           # owner only in the default team
        (4, T(2024, 5, 1), 5, 103, 100, 1, 973570000),      # owner with no team: dropped
        (5, T(2024, 3, 31, 23, 59), 5, 100, 100, 1, 973570000),  # before the cutoff: dropped
        (6, T(2024, 5, 1), 2, 100, 100, 1, 973570000),      # not a claim type: dropped
        (7, T(2024, 5, 1), 5, 104, 101, 1, 973570000),      # duplicate membership; differing owning user
    ], "incidentid long, createdon timestamp_ntz, casetypecode int, _ownerid_value long, "
       "_owninguser_value long, _jub_businessline_value long, jub_claimtype int")
    for c in ("title", "ticketnumber", "jub_vouchernumber", "jub_claimno", "jub_policyno"):
        incidents = incidents.withColumn(c, F.lit(None).cast("string"))
    for c in ("statecode", "caseorigincode", "jub_voucherstatus", "jub_casecreationtype", "jub_region",
              "jub_claimstatus", "jub_ofapaymentstatus", "jub_ofauploadstatus", "jub_dispositionslife",
              "jub_dispositionspension"):
        incidents = incidents.withColumn(c, F.lit(None).cast("int"))
    for c in ("_owningteam_value", "_jub_teamname_value"):
        incidents = incidents.withColumn(c, F.lit(None).cast("bigint"))
    for c in ("jub_claimamount", "jub_tatverification", "jub_tatofaupload", "jub_tatvouchercreation",
              "jub_tatapprova"):
        incidents = incidents.withColumn(c, F.lit(None).cast("double"))
    for c in ("jub_casematuritydate", "jub_dateassigned", "jub_dateprocessed", "jub_dateuploaded"):
        incidents = incidents.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    resolutions = spark.createDataFrame([(2, T(2024, 5, 3)), (2, T(2024, 5, 4))],
                                        "_incidentid_value long, createdon timestamp_ntz")
    business_lines = spark.createDataFrame([(1, "Life")], "jub_businesslineid long, jub_name string")
    members = spark.createDataFrame([(1, 100), (0, 101), (2, 101), (0, 102), (1, 104), (1, 104)],
                                    "teamid long, systemuserid long")
    teams = spark.createDataFrame([(0, "default-crm"), (1, "Claims A"), (2, "Claims B")], "teamid long, name string")
    users_ = spark.createDataFrame([(100, "Owner One"), (101, "Owner Two")], "systemuserid long, fullname string")
    got = sorted((r["incidentid"], r["Case_Resolved_On"] is not None, r["Team"], r["Owner"], r["TeamCount"],
                  r["Claim_Type"], r["Case_Type"])
                 for r in cases.claims_detail_frame(incidents, resolutions, business_lines, members, teams,
                                                    users_).collect())
    assert got == [
        (1, False, "Claims A", "Owner One", 1, "Death Claim", "Life Claim"),
        (2, True, "Claims B", "Owner One", 2, "NULL", "Pension Claim"),
        (2, True, "Claims B", "Owner One", 2, "NULL", "Pension Claim"),
        (3, False, "default-crm", "Owner One", 1, "NULL", "Life Claim"),
        (7, False, "Claims A", "Owner Two", 2, "Maturity Claim", "Life Claim"),
        (7, False, "Claims A", "Owner Two", 2, "Maturity Claim", "Life Claim"),
    ]
