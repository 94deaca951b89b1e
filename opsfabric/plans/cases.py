"""Case-management reports over the claims warehouse.

Tables (one Parquet file each in a folder): ``case_audits`` (the audit trail
of every case, loaded raw from the CRM, ISO text timestamps), ``incidents``
(one row per case), ``resolutions``, ``case_notes``, ``teams``,
``team_members``, ``system_users``, ``dispositions`` and ``business_lines``.

Each ``(spark, folder)`` function below is one job; the report builders take
DataFrames so they can run on any source.  The ``*_SQL`` constants state the
same results in plain relational SQL (self-joins, correlated counts, the
literal keyless join) for DuckDB over views of the same names; the tests
compare both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.functions import codes
from opsfabric.functions.timestamps import calendar_days, iso_to_utc
from opsfabric.operators.filters import keep_in, keep_present, keep_since, membership_rule, not_listed
from opsfabric.operators.joins import attach_count, bounded_broadcast, count_by, left_join_spread
from opsfabric.operators.sequences import (first_k_per_group, first_per_group, hops_per_group,
                                           number_within_groups, pivot_hops)
from opsfabric.plans.report_views import DEFAULT_TEAM, DETAIL_CUTOFF, EXCLUDED_TEAMS, HOP_FIELDS, STAGE_VALUES, publish_view
from opsfabric.sources.tables import read_table

CASE_KEY = "new_casenumber"
HOP_ORDER = ["audit_time", "audit_id"]


def duck_iso(c: str) -> str:
    """DuckDB text of ``iso_to_utc``: ISO-8601 text to its UTC wall time."""
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN regexp_matches({c}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            f"THEN timezone('UTC', CAST({c} AS TIMESTAMPTZ)) ELSE CAST({c} AS TIMESTAMP) END")


def _duck_case(c: str, labels: dict[int, str], default: str = "None") -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {c} {whens} ELSE '{default}' END"


def _duck_days(a: str, b: str) -> str:
    return f"CAST(date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE)) AS INTEGER)"


# --------------------------------------------------------------------------
# Audit trail: timestamps and hop order
# --------------------------------------------------------------------------

def with_audit_time(audits: DataFrame) -> DataFrame:
    """Add ``audit_time``: ``createdon`` as a UTC wall time."""
    return audits.withColumn("audit_time", iso_to_utc("createdon"))


def cast_audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail's three ISO text timestamps as UTC timestamps; bad text fails."""
    a = read_table(spark, folder, "case_audits",
                   ["audit_id", "createdon", "new_incidentcreatedon", "new_previouslyassigned"])
    return a.select("audit_id", *[iso_to_utc(c).alias(c) for c in
                                  ("createdon", "new_incidentcreatedon", "new_previouslyassigned")])


CAST_AUDIT_TIMESTAMPS_SQL = f"""
SELECT audit_id, {duck_iso('createdon')} AS createdon,
       {duck_iso('new_incidentcreatedon')} AS new_incidentcreatedon,
       {duck_iso('new_previouslyassigned')} AS new_previouslyassigned
FROM case_audits"""


def rank_case_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Number each case's audit rows 1, 2, ... by audit time, then audit id."""
    a = with_audit_time(read_table(spark, folder, "case_audits",
                                   ["audit_id", CASE_KEY, "createdon"]))
    ranked = number_within_groups(a, CASE_KEY, HOP_ORDER, "rn")
    return ranked.select("audit_id", CASE_KEY, "audit_time", "rn")


RANK_CASE_AUDITS_SQL = f"""
SELECT audit_id, new_casenumber, audit_time,
       CAST(row_number() OVER (PARTITION BY new_casenumber ORDER BY audit_time, audit_id) AS INTEGER) AS rn
FROM (SELECT audit_id, new_casenumber, {duck_iso('createdon')} AS audit_time FROM case_audits)"""


def first_row_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest audit row of each case number (null case numbers are one group)."""
    a = with_audit_time(read_table(spark, folder, "case_audits",
                                   ["audit_id", CASE_KEY, "createdon", "_new_case_value",
                                    "new_casetype", "new_textsystemuser"]))
    first = first_per_group(a, CASE_KEY, HOP_ORDER,
                            ["_new_case_value", "new_casetype", "new_textsystemuser"])
    return first.select(CASE_KEY, "audit_id", "_new_case_value", "audit_time",
                        "new_casetype", "new_textsystemuser")


FIRST_ROW_PER_CASE_SQL = f"""
SELECT new_casenumber, audit_id, _new_case_value, audit_time, new_casetype, new_textsystemuser
FROM (SELECT *, row_number() OVER (PARTITION BY new_casenumber ORDER BY audit_time, audit_id) AS rn
      FROM (SELECT *, {duck_iso('createdon')} AS audit_time FROM case_audits))
WHERE rn = 1"""


def pivot_ranked_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Owner and time of each case's first five hops side by side, with its hop count."""
    a = with_audit_time(read_table(spark, folder, "case_audits",
                                   ["audit_id", CASE_KEY, "createdon", "new_textsystemuser"]))
    top = first_k_per_group(a, CASE_KEY, HOP_ORDER, 5)
    wide = pivot_hops(top, CASE_KEY, "rn", 5, ["new_textsystemuser", "audit_time"])
    counts = a.groupBy(CASE_KEY).agg(F.count(F.lit(1)).alias("hops")).withColumnRenamed(CASE_KEY, "_k")
    joined = wide.join(counts, wide[CASE_KEY].eqNullSafe(counts["_k"]))
    cols = [CASE_KEY, "hops"]
    for i in range(1, 6):
        cols += [F.col(f"hop{i}.new_textsystemuser").alias(f"owner_{i}"),
                 F.col(f"hop{i}.audit_time").alias(f"time_{i}")]
    return joined.select(*cols)


def audit_hops_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Per case number: audit rows, distinct audits, first and last audit time."""
    a = with_audit_time(read_table(spark, folder, "case_audits",
                                   ["audit_id", CASE_KEY, "createdon"]))
    a = a.where(F.col(CASE_KEY).isNotNull())
    return (hops_per_group(a, CASE_KEY, "audit_time", "audit_id")
            .withColumn("more_than_five", F.col("audits") > 5))


AUDIT_HOPS_PER_CASE_SQL = f"""
SELECT new_casenumber, count(*) AS audits, count(DISTINCT audit_id) AS distinct_audits,
       min(audit_time) AS first_audit, max(audit_time) AS last_audit, count(*) > 5 AS more_than_five
FROM (SELECT *, {duck_iso('createdon')} AS audit_time FROM case_audits)
WHERE new_casenumber IS NOT NULL
GROUP BY new_casenumber"""


# --------------------------------------------------------------------------
# Claims journey: each claim's first five owners, stage TATs, dates and notes
# --------------------------------------------------------------------------


def claims_journey_report(audits: DataFrame, notes: DataFrame,
                          claim_types: Iterable[str] = codes.CLAIM_CASE_LABELS) -> DataFrame:
    """One row per claim (per note of it): first five owners, stage TATs and dates.

    Audits are numbered per case number over the whole trail; a case is kept
    when its first hop is a claim type, and its notes are attached to the
    first hop's case id (a claim with n notes gives n rows).  The notes join
    is split so that a case with very many notes is spread over tasks; the
    per-claim pivot it reads twice is checkpointed once.
    """
    a = (with_audit_time(audits)
         .withColumn("incident_time", iso_to_utc("new_incidentcreatedon")))
    top = first_k_per_group(a, CASE_KEY, HOP_ORDER, 5)
    wide = pivot_hops(top, CASE_KEY, "rn", 5, HOP_FIELDS, prefix="h")
    wide = wide.where(F.col("h1.new_casetype").isin(list(claim_types)))

    def first_of(field: str, hops: int):
        return F.coalesce(*[F.col(f"h{i}.{field}") for i in range(1, hops + 1)])

    n = notes.select(F.col("_objectid_value").alias("_note_case"), "subject")
    wide = wide.withColumn("_case", F.col("h1._new_case_value"))
    joined = left_join_spread(wide, n, "_case", "_note_case", materialize_left=True)
    return joined.select(
        F.col("h1.incident_time").alias("Case Creation Date"),
        F.col("h1.new_userregion").alias("Country"),
        F.col("h1.new_textteam").alias("new_textteam"),
        F.col("h1.new_casetype").alias("new_casetype"),
        F.col("h1.new_policynumber").alias("new_policynumber"),
        F.col("h1.new_claimtype").alias("new_claimtype"),
        *[first_of(c, n).alias(name) for name, (c, n) in STAGE_VALUES.items()],
        F.col(CASE_KEY),
        F.col("h1.new_caseorigin").alias("new_caseorigin"),
        F.col("h1.new_name").alias("new_name"),
        F.col("h1.audit_time").alias("createdon"),
        F.col("h1.new_customername").alias("new_customername"),
        F.col("h1.statecode").alias("statecode"),
        F.col("h1.new_casestatus").alias("new_casestatus"),
        F.col("h1.new_textsystemuser").alias("First_Owner"),
        F.col("h1.new_usertat").alias("FirstOwner_TAT"),
        F.col("h1.new_textowner").alias("First_CaseOwner"),
        F.col("h2.new_textsystemuser").alias("Second_Owner"),
        F.col("h2.new_textowner").alias("Second_CaseOwner"),
        F.col("h2.new_usertat").alias("second_user_tat"),
        F.col("h2.audit_time").alias("Date of Assigning by CX to Claims"),
        F.col("h3.new_textsystemuser").alias("third_owner"),
        F.col("h3.new_textowner").alias("Third_CaseOwner"),
        F.col("h3.new_usertat").alias("third_user_tat"),
        F.col("h3.audit_time").alias("Date of Re-assigning by Claims to CX"),
        F.col("h4.new_textsystemuser").alias("fourth_owner"),
        F.col("h4.new_textowner").alias("Fourth_CaseOwner"),
        F.col("h4.new_usertat").alias("fourth_user_tat"),
        F.col("h4.audit_time").alias("Date of Re-assigning by CX to Claims"),
        F.col("h5.new_textsystemuser").alias("fifth_name"),
        F.col("h5.new_textowner").alias("Fifth_CaseOwner"),
        F.col("h5.new_usertat").alias("fifth_user_tat"),
        F.col("subject"),
    )


def coalesce_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Per case number, each stage value as the first non-null over its early hops."""
    fields = sorted({c for c, _ in STAGE_VALUES.values()})
    a = with_audit_time(read_table(spark, folder, "case_audits", ["audit_id", CASE_KEY, "createdon", *fields]))
    wide = pivot_hops(first_k_per_group(a, CASE_KEY, HOP_ORDER, 5), CASE_KEY, "rn", 5, fields, prefix="h")
    return wide.select(CASE_KEY, *[F.coalesce(*[F.col(f"h{i}.{c}") for i in range(1, n + 1)]).alias(name)
                                   for name, (c, n) in STAGE_VALUES.items()])


def claims_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Claims journey report over the whole audit trail and case notes."""
    audits = read_table(spark, folder, "case_audits")
    notes = read_table(spark, folder, "case_notes", ["_objectid_value", "subject"])
    return claims_journey_report(audits, notes)


# --------------------------------------------------------------------------
# Productivity report
# --------------------------------------------------------------------------

_GROUP_KEYS = ["Case_Owner", "Case_Type", "Case_Creation_Date", "Case_Resolved_On",
               "Disposition", "_statecode", "Business_Line"]
_REPORT_COLUMNS = ["Case_Count", "Case_Owner", "Case_Type", "Case_Creation_Date", "Case_Resolved_On",
                   "E2E_TAT", "Average_TAT", "Team_Name", "Country", "Disposition", "CRM_Status",
                   "Business_Line"]


def _audit_case_groups(audits: DataFrame, incidents: DataFrame, resolutions: DataFrame,
                       dispositions: DataFrame, business_lines: DataFrame,
                       keep_team: bool) -> DataFrame:
    """Audit rows joined to their incident, resolutions and lookups, pre-counted.

    Audits are first counted per (case, assigned team, owner, type), which
    folds repeated rows and a case's many audits into one row before any
    join, so a case holding a large share of the trail never becomes a hot
    join key.
    """
    a = keep_present(audits, "new_textsystemuser", "new_casetype")
    a = (a.groupBy("_new_case_value", "_new_teamassigned_value",
                   F.col("new_textsystemuser").alias("Case_Owner"),
                   F.col("new_casetype").alias("Case_Type"))
         .agg(F.count(F.lit(1)).alias("_rows")))
    i = incidents.select("incidentid", "_jub_teamname_value", F.col("createdon").alias("Case_Creation_Date"),
                         F.col("statecode").alias("_statecode"), "_jub_disposition_value",
                         "_jub_businessline_value")
    ai = a.join(i, (a["_new_case_value"] == i["incidentid"])
                & (a["_new_teamassigned_value"] == i["_jub_teamname_value"]))
    r = resolutions.select(F.col("_incidentid_value"), F.col("createdon").alias("Case_Resolved_On"))
    air = left_join_spread(ai, r, "_new_case_value", "_incidentid_value", materialize_left=True)
    d = dispositions.select(F.col("jub_dispositionid"), F.col("jub_name").alias("Disposition"))
    b = business_lines.select(F.col("jub_businesslineid"), F.col("jub_name").alias("Business_Line"))
    joined = (air.join(d, air["_jub_disposition_value"] == d["jub_dispositionid"])
              .join(b, F.col("_jub_businessline_value") == b["jub_businesslineid"]))
    keys = _GROUP_KEYS + (["_new_teamassigned_value"] if keep_team else [])
    return joined.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))


def _finish_report(grouped: DataFrame) -> DataFrame:
    tat = calendar_days("Case_Creation_Date", "Case_Resolved_On")
    return grouped.select(
        F.col("Case_Count").cast("bigint").alias("Case_Count"), "Case_Owner", "Case_Type",
        "Case_Creation_Date", "Case_Resolved_On", tat.alias("E2E_TAT"), tat.alias("Average_TAT"),
        "Team_Name", codes.decode("_region", codes.TEAM_REGION).alias("Country"), "Disposition",
        codes.decode("_statecode", codes.STATE).alias("CRM_Status"), "Business_Line")


def productivity_report_frame(audits: DataFrame, incidents: DataFrame, resolutions: DataFrame,
                              members: DataFrame, teams: DataFrame, dispositions: DataFrame,
                              business_lines: DataFrame, excluded: Iterable[str] = EXCLUDED_TEAMS) -> DataFrame:
    """Case counts and turnaround by owner, type, team, disposition, status and line.

    The membership join names no key, so every surviving audit row is paired
    with every membership of every team.  A group's count is therefore the
    audit-side count times the memberships of teams sharing that name and
    region: both sides are counted first, and only the two counted tables
    are paired.  The team side has at most one row per team, a dimension.
    Resolutions are attached with the split left join (a case with many
    resolutions is spread over tasks) after the audit groups are checkpointed.
    """
    cases = _audit_case_groups(audits, incidents, resolutions, dispositions, business_lines, False)
    t = teams.where(not_listed("name", excluded)).select("teamid", "name", "jub_region")
    team_side = (members.select("teamid").join(t, "teamid")
                 .groupBy(F.col("name").alias("Team_Name"), F.col("jub_region").alias("_region"))
                 .agg(F.count(F.lit(1)).alias("_members")))
    paired = cases.join(bounded_broadcast(team_side), how="cross")
    return _finish_report(paired.withColumn("Case_Count", F.col("_rows") * F.col("_members")))


def productivity_report_assigned_frame(audits: DataFrame, incidents: DataFrame,
                                       resolutions: DataFrame, members: DataFrame, teams: DataFrame,
                                       dispositions: DataFrame, business_lines: DataFrame,
                                       excluded: Iterable[str] = EXCLUDED_TEAMS) -> DataFrame:
    """The productivity report credited only to each audit's assigned team.

    The team must have at least one membership; memberships do not multiply rows.
    """
    cases = _audit_case_groups(audits, incidents, resolutions, dispositions, business_lines, True)
    staffed = members.select("teamid").distinct()
    t = (teams.where(not_listed("name", excluded))
         .join(staffed, "teamid", "left_semi")
         .select(F.col("teamid").alias("_tid"), F.col("name").alias("Team_Name"),
                 F.col("jub_region").alias("_region")))
    joined = cases.join(t, cases["_new_teamassigned_value"] == t["_tid"])
    grouped = (joined.groupBy(*_GROUP_KEYS, "Team_Name", "_region")
               .agg(F.sum("_rows").alias("Case_Count")))
    return _finish_report(grouped)


def _report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "audits": read_table(spark, folder, "case_audits",
                             ["_new_case_value", "_new_teamassigned_value", "new_textsystemuser",
                              "new_casetype"]),
        "incidents": read_table(spark, folder, "incidents"),
        "resolutions": read_table(spark, folder, "resolutions", ["_incidentid_value", "createdon"]),
        "members": read_table(spark, folder, "team_members", ["teamid", "systemuserid"]),
        "teams": read_table(spark, folder, "teams", ["teamid", "name", "jub_region"]),
        "dispositions": read_table(spark, folder, "dispositions", ["jub_dispositionid", "jub_name"]),
        "business_lines": read_table(spark, folder, "business_lines", ["jub_businesslineid", "jub_name"]),
    }


def productivity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Productivity report with the keyless membership pairing; also published as ``productivity_report_view``."""
    publish_view(spark, folder, "productivity_report_view")
    return productivity_report_frame(**_report_tables(spark, folder))


def productivity_report_assigned_team(spark: SparkSession, folder: str) -> DataFrame:
    """Productivity report credited only to each audit's assigned team."""
    return productivity_report_assigned_frame(**_report_tables(spark, folder))


# --------------------------------------------------------------------------
# Claims detail
# --------------------------------------------------------------------------

def claims_detail_frame(incidents: DataFrame, resolutions: DataFrame, business_lines: DataFrame,
                        members: DataFrame, teams: DataFrame, users: DataFrame,
                        cutoff: str = DETAIL_CUTOFF, case_types: Iterable[int] = codes.CLAIM_CASE_TYPES,
                        default_team: str = DEFAULT_TEAM) -> DataFrame:
    """Decoded life and pension claims since ``cutoff`` with owner, team and business line.

    One row per incident, resolution and owner membership.  ``TeamCount`` is
    the owner's number of memberships, counted once over all memberships and
    joined; an owner's default team is dropped only when they have several.
    """
    i = keep_in(keep_since(incidents, "createdon", cutoff), "casetypecode", case_types)
    team_count = count_by(members, "systemuserid", "TeamCount")
    m = (members.select(F.col("systemuserid").alias("_member"), "teamid")
         .join(teams.select("teamid", F.col("name").alias("Team")), "teamid"))
    m = attach_count(m, "_member", team_count, "systemuserid", "TeamCount")
    m = m.where(membership_rule("TeamCount", "Team", default_team))
    r = resolutions.select("_incidentid_value", F.col("createdon").alias("Case_Resolved_On"))
    b = business_lines.select("jub_businesslineid", F.col("jub_name").alias("Entity"))
    u = users.select(F.col("systemuserid").alias("_user"), F.col("fullname").alias("Owner"))
    joined = (left_join_spread(i, r, "incidentid", "_incidentid_value")
              .join(b, F.col("_jub_businessline_value") == b["jub_businesslineid"])
              .join(bounded_broadcast(m), F.col("_ownerid_value") == m["_member"])
              .join(u, F.col("_owninguser_value") == u["_user"]))
    return joined.select(
        F.col("createdon").alias("Case_Created_On"), "Case_Resolved_On", "title", "ticketnumber",
        codes.decode("jub_voucherstatus", codes.VOUCHER_STATUS).alias("Voucher_Status"),
        "incidentid", "_ownerid_value", "jub_casematuritydate",
        codes.decode("statecode", codes.STATE).alias("Statecode"),
        codes.decode("caseorigincode", codes.CASE_ORIGIN).alias("Case_Origin"),
        codes.decode("jub_casecreationtype", codes.CASE_CREATION_TYPE).alias("Case_Creation_Type"),
        "jub_claimamount",
        codes.decode("casetypecode", codes.CASE_TYPE).alias("Case_Type"),
        "jub_dispositionslife", "jub_dispositionspension", "jub_dateassigned", "_jub_businessline_value",
        "jub_tatverification", "jub_vouchernumber", "_owningteam_value", "jub_tatofaupload",
        "jub_tatvouchercreation", "jub_tatapprova", "jub_dateprocessed", "jub_ofapaymentstatus",
        codes.decode("jub_claimtype", codes.CLAIM_TYPE, "NULL").alias("Claim_Type"),
        "jub_ofauploadstatus", "jub_claimno", "jub_policyno", "_jub_teamname_value",
        F.col("jub_dateuploaded").alias("OFA Date"),
        codes.decode("jub_region", codes.INCIDENT_REGION).alias("Region"),
        "jub_claimstatus", "Entity", "Team", "Owner", "TeamCount")


def claims_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Claims detail report: decoded life and pension claims with owner and team."""
    return claims_detail_frame(
        read_table(spark, folder, "incidents"),
        read_table(spark, folder, "resolutions", ["_incidentid_value", "createdon"]),
        read_table(spark, folder, "business_lines", ["jub_businesslineid", "jub_name"]),
        read_table(spark, folder, "team_members", ["teamid", "systemuserid"]),
        read_table(spark, folder, "teams", ["teamid", "name"]),
        read_table(spark, folder, "system_users", ["systemuserid", "fullname"]))


# --------------------------------------------------------------------------
# Building blocks of the reports, each as its own job
# --------------------------------------------------------------------------

def filter_date_cutoff(spark: SparkSession, folder: str, cutoff: str = DETAIL_CUTOFF) -> DataFrame:
    """Incidents created at or after ``cutoff``."""
    i = read_table(spark, folder, "incidents", ["incidentid", "createdon"])
    return keep_since(i, "createdon", cutoff)


FILTER_DATE_CUTOFF_SQL = """
SELECT incidentid, createdon FROM incidents WHERE createdon >= TIMESTAMP '2024-04-01 00:00:00'"""


def filter_in_list(spark: SparkSession, folder: str,
                   case_types: Iterable[int] = codes.CLAIM_CASE_TYPES) -> DataFrame:
    """Incidents whose case type code is listed (by default life and pension claims)."""
    i = read_table(spark, folder, "incidents", ["incidentid", "casetypecode"])
    return keep_in(i, "casetypecode", case_types)


FILTER_IN_LIST_SQL = "SELECT incidentid, casetypecode FROM incidents WHERE casetypecode IN (5, 6)"


def filter_team_membership(spark: SparkSession, folder: str,
                           default_team: str = DEFAULT_TEAM) -> DataFrame:
    """Incident-owner memberships, without the default team of owners with several teams."""
    i = read_table(spark, folder, "incidents", ["incidentid", "_ownerid_value"])
    members = read_table(spark, folder, "team_members", ["teamid", "systemuserid"])
    teams = read_table(spark, folder, "teams", ["teamid", "name"])
    m = members.join(teams.withColumnRenamed("name", "Team"), "teamid")
    m = attach_count(m, "systemuserid", count_by(members, "systemuserid", "TeamCount").withColumnRenamed(
        "systemuserid", "_u"), "_u", "TeamCount")
    # Owners are skewed; with the membership side broadcast, incidents are never shuffled by owner.
    joined = i.join(bounded_broadcast(m), i["_ownerid_value"] == m["systemuserid"])
    return (joined.where(membership_rule("TeamCount", "Team", default_team))
            .select("incidentid", "teamid", "Team", "TeamCount"))


FILTER_TEAM_MEMBERSHIP_SQL = """
SELECT i.incidentid, m.teamid, t.name AS Team,
       CAST((SELECT COUNT(1) FROM team_members c WHERE c.systemuserid = i._ownerid_value) AS BIGINT) AS TeamCount
FROM incidents i
JOIN team_members m ON m.systemuserid = i._ownerid_value
JOIN teams t ON t.teamid = m.teamid
WHERE (SELECT COUNT(1) FROM team_members c WHERE c.systemuserid = i._ownerid_value) = 1
   OR ((SELECT COUNT(1) FROM team_members c WHERE c.systemuserid = i._ownerid_value) > 1
       AND t.name IS NOT NULL AND t.name <> 'default-crm')"""


def correlated_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident owner's number of team memberships; zero when they have none."""
    i = read_table(spark, folder, "incidents", ["incidentid", "_ownerid_value"])
    members = read_table(spark, folder, "team_members", ["systemuserid"])
    counts = count_by(members, "systemuserid", "TeamCount")
    return attach_count(i, "_ownerid_value", counts, "systemuserid", "TeamCount").select(
        "incidentid", "_ownerid_value", "TeamCount")


CORRELATED_COUNT_SQL = """
SELECT i.incidentid, i._ownerid_value,
       CAST((SELECT COUNT(1) FROM team_members m WHERE m.systemuserid = i._ownerid_value) AS BIGINT) AS TeamCount
FROM incidents i"""


def filter_exclusion_list(spark: SparkSession, folder: str,
                          excluded: Iterable[str] = EXCLUDED_TEAMS) -> DataFrame:
    """Teams with a name that is not on the exclusion list."""
    t = read_table(spark, folder, "teams", ["teamid", "name"])
    return t.where(not_listed("name", excluded))


FILTER_EXCLUSION_LIST_SQL = """
SELECT teamid, name FROM teams WHERE name IS NOT NULL AND name NOT IN ('Test Team')"""


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows naming both an owner and a case type."""
    a = read_table(spark, folder, "case_audits", ["audit_id", "new_textsystemuser", "new_casetype"])
    return keep_present(a, "new_textsystemuser", "new_casetype")


FILTER_NOT_NULL_SQL = """
SELECT audit_id, new_textsystemuser, new_casetype FROM case_audits
WHERE new_textsystemuser IS NOT NULL AND new_casetype IS NOT NULL"""


def join_inner_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with disposition, business line and owning user names (all must match)."""
    i = read_table(spark, folder, "incidents",
                   ["incidentid", "_jub_disposition_value", "_jub_businessline_value", "_owninguser_value"])
    d = read_table(spark, folder, "dispositions", ["jub_dispositionid", "jub_name"]).withColumnRenamed(
        "jub_name", "Disposition")
    b = read_table(spark, folder, "business_lines", ["jub_businesslineid", "jub_name"]).withColumnRenamed(
        "jub_name", "Business_Line")
    u = read_table(spark, folder, "system_users", ["systemuserid", "fullname"]).withColumnRenamed(
        "fullname", "Owner")
    joined = (i.join(d, i["_jub_disposition_value"] == d["jub_dispositionid"])
              .join(b, i["_jub_businessline_value"] == b["jub_businesslineid"])
              .join(u, i["_owninguser_value"] == u["systemuserid"]))
    return joined.select("incidentid", "Disposition", "Business_Line", "Owner")


JOIN_INNER_LOOKUPS_SQL = """
SELECT i.incidentid, d.jub_name AS Disposition, b.jub_name AS Business_Line, u.fullname AS Owner
FROM incidents i
JOIN dispositions d ON i._jub_disposition_value = d.jub_dispositionid
JOIN business_lines b ON i._jub_businessline_value = b.jub_businesslineid
JOIN system_users u ON i._owninguser_value = u.systemuserid"""


def _incident_resolutions(spark: SparkSession, folder: str, how: str,
                          columns: Iterable[str] = ()) -> DataFrame:
    i = read_table(spark, folder, "incidents", ["incidentid", "createdon", *columns])
    r = read_table(spark, folder, "resolutions", ["activityid", "_incidentid_value", "createdon"])
    r = r.withColumnRenamed("createdon", "Case_Resolved_On")
    joined = (left_join_spread(i, r, "incidentid", "_incidentid_value") if how == "left"
              else i.join(r, i["incidentid"] == r["_incidentid_value"], how))
    return joined.withColumnRenamed("createdon", "Case_Created_On")


def join_left_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with each of their resolutions; unresolved incidents kept once."""
    return _incident_resolutions(spark, folder, "left").select(
        "incidentid", "activityid", "Case_Created_On", "Case_Resolved_On")


JOIN_LEFT_OPTIONAL_SQL = """
SELECT i.incidentid, r.activityid, i.createdon AS Case_Created_On, r.createdon AS Case_Resolved_On
FROM incidents i LEFT JOIN resolutions r ON i.incidentid = r._incidentid_value"""


def turnaround_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-day turnaround (midnights crossed) from creation to each resolution."""
    j = _incident_resolutions(spark, folder, "left")
    return j.select("incidentid", "activityid", "Case_Created_On", "Case_Resolved_On",
                    calendar_days("Case_Created_On", "Case_Resolved_On").alias("E2E_TAT"))


TURNAROUND_DAYS_SQL = f"""
SELECT i.incidentid, r.activityid, i.createdon AS Case_Created_On, r.createdon AS Case_Resolved_On,
       {_duck_days('i.createdon', 'r.createdon')} AS E2E_TAT
FROM incidents i LEFT JOIN resolutions r ON i.incidentid = r._incidentid_value"""


def grouped_avg_days(spark: SparkSession, folder: str) -> DataFrame:
    """Average turnaround days per case type code, truncated toward zero."""
    j = _incident_resolutions(spark, folder, "left", ["casetypecode"])
    j = j.withColumn("_d", calendar_days("Case_Created_On", "Case_Resolved_On"))
    g = j.groupBy("casetypecode").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count("_d").alias("resolved"),
                                     F.sum("_d").alias("_sum"))
    # Integral division truncates toward zero; CASE keeps it from dividing by zero.
    avg = F.when(F.col("resolved") > 0, F.expr("_sum div resolved")).cast("int")
    return g.select("casetypecode", "rows", "resolved", avg.alias("Average_TAT"))


GROUPED_AVG_DAYS_SQL = f"""
SELECT i.casetypecode, COUNT(*) AS rows, COUNT(r.createdon) AS resolved,
       CAST(trunc(SUM({_duck_days('i.createdon', 'r.createdon')}) / COUNT(r.createdon)) AS INTEGER)
         AS Average_TAT
FROM incidents i LEFT JOIN resolutions r ON i.incidentid = r._incidentid_value
GROUP BY i.casetypecode"""


def turnaround_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of turnaround days per team.

    ``percentile_approx`` keeps a bounded sketch per team and merges partial
    sketches across partitions, so a team with most cases is no hot spot.
    """
    i = read_table(spark, folder, "incidents", ["incidentid", "createdon", "_jub_teamname_value"])
    r = read_table(spark, folder, "resolutions", ["_incidentid_value", "createdon"]).withColumnRenamed(
        "createdon", "_resolved")
    t = read_table(spark, folder, "teams", ["teamid", "name"])
    j = (i.join(r, i["incidentid"] == r["_incidentid_value"])
         .join(t, i["_jub_teamname_value"] == t["teamid"], "left"))
    j = j.withColumn("_d", calendar_days("createdon", "_resolved"))
    g = j.groupBy(F.col("name").alias("Team_Name")).agg(
        F.count(F.lit(1)).alias("resolved"),
        F.percentile_approx("_d", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("Team_Name", "resolved", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


def join_unkeyed_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per staffed team: memberships and the rows it adds to the keyless membership join.

    Audit rows are counted per (case, assigned team) before joining the
    incidents, so a case with a large share of the trail is one row per
    partition, not a hot join key.
    """
    a = read_table(spark, folder, "case_audits", ["_new_case_value", "_new_teamassigned_value"])
    a = a.groupBy("_new_case_value", "_new_teamassigned_value").agg(F.count(F.lit(1)).alias("_rows"))
    i = read_table(spark, folder, "incidents", ["incidentid", "_jub_teamname_value"])
    matched = a.join(i, (a["_new_case_value"] == i["incidentid"])
                     & (a["_new_teamassigned_value"] == i["_jub_teamname_value"]))
    audit_rows = F.coalesce(matched.agg(F.sum("_rows")).scalar(), F.lit(0))
    members = read_table(spark, folder, "team_members", ["teamid"])
    teams = read_table(spark, folder, "teams", ["teamid", "name"])
    per_team = count_by(members, "teamid", "memberships").join(teams, "teamid")
    return per_team.select("teamid", F.col("name").alias("Team_Name"), "memberships",
                           (F.col("memberships") * audit_rows).cast("bigint").alias("paired_rows"))


JOIN_UNKEYED_FANOUT_SQL = """
SELECT t.teamid, t.name AS Team_Name, COUNT(*) AS memberships,
       CAST(COUNT(*) * (SELECT COUNT(*) FROM case_audits a JOIN incidents i
                        ON a._new_case_value = i.incidentid
                       AND a._new_teamassigned_value = i._jub_teamname_value) AS BIGINT) AS paired_rows
FROM teams t JOIN team_members m ON m.teamid = t.teamid
GROUP BY t.teamid, t.name"""


def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case references per audit owner and case type, every audit row counted."""
    a = read_table(spark, folder, "case_audits", ["new_textsystemuser", "new_casetype", "_new_case_value"])
    return a.groupBy(F.col("new_textsystemuser").alias("Case_Owner"),
                     F.col("new_casetype").alias("Case_Type")).agg(
        F.count("_new_case_value").alias("Case_Count"))


GROUPED_COUNT_SQL = """
SELECT new_textsystemuser AS Case_Owner, new_casetype AS Case_Type, COUNT(_new_case_value) AS Case_Count
FROM case_audits GROUP BY new_textsystemuser, new_casetype"""


def global_count(spark: SparkSession, folder: str) -> DataFrame:
    """All audit rows, and those of life or pension claims."""
    a = read_table(spark, folder, "case_audits", ["new_casetype"])
    return a.agg(F.count(F.lit(1)).alias("audit_rows"),
                 F.count_if(F.col("new_casetype").isin(list(codes.CLAIM_CASE_LABELS)))
                 .alias("claim_audit_rows"))


GLOBAL_COUNT_SQL = """
SELECT COUNT(*) AS audit_rows,
       COUNT(*) FILTER (WHERE new_casetype IN ('Life Claim', 'Pension Claim')) AS claim_audit_rows
FROM case_audits"""


def decode_option_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's option codes as report labels, with literal defaults."""
    i = read_table(spark, folder, "incidents")
    return i.select(
        "incidentid",
        codes.decode("statecode", codes.STATE).alias("Statecode"),
        codes.decode("caseorigincode", codes.CASE_ORIGIN).alias("Case_Origin"),
        codes.decode("jub_casecreationtype", codes.CASE_CREATION_TYPE).alias("Case_Creation_Type"),
        codes.decode("casetypecode", codes.CASE_TYPE).alias("Case_Type"),
        codes.decode("jub_claimtype", codes.CLAIM_TYPE, "NULL").alias("Claim_Type"),
        codes.decode("jub_voucherstatus", codes.VOUCHER_STATUS).alias("Voucher_Status"),
        codes.decode("jub_region", codes.INCIDENT_REGION).alias("Region"))


DECODE_OPTION_CODES_SQL = f"""
SELECT incidentid,
  {_duck_case('statecode', codes.STATE)} AS Statecode,
  {_duck_case('caseorigincode', codes.CASE_ORIGIN)} AS Case_Origin,
  {_duck_case('jub_casecreationtype', codes.CASE_CREATION_TYPE)} AS Case_Creation_Type,
  {_duck_case('casetypecode', codes.CASE_TYPE)} AS Case_Type,
  {_duck_case('jub_claimtype', codes.CLAIM_TYPE, 'NULL')} AS Claim_Type,
  {_duck_case('jub_voucherstatus', codes.VOUCHER_STATUS)} AS Voucher_Status,
  {_duck_case('jub_region', codes.INCIDENT_REGION)} AS Region
FROM incidents"""
