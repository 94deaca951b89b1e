"""The three case reports as named views that always show the tables as they are.

A view made from a DataFrame keeps the list of files and the join strategy of
the moment it was made.  These views are SQL text over the tables' folders:
Spark plans them anew for every query, so new files appear without a refresh.
Their rows equal those of the report jobs in ``opsfabric.plans.cases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.functions import codes
from opsfabric.functions.timestamps import iso_to_utc_sql
from opsfabric.sources.tables import table_path

DEFAULT_TEAM = "default-crm"
EXCLUDED_TEAMS = ("Test Team",)
DETAIL_CUTOFF = "2024-04-01 00:00:00"

# What the journey report needs of each hop.
HOP_FIELDS = [
    "audit_id", "_new_case_value", "incident_time", "audit_time", "new_userregion", "new_textteam",
    "new_casetype", "new_policynumber", "new_claimtype", "new_voucher", "new_voucherapprovaltat",
    "new_voucherofauploadtat", "new_voucherverificationtat", "new_dateapproved", "new_dateuploaded",
    "new_dateprocessed", "new_voucherverificationdate", "new_caseduedate", "new_caseorigin",
    "new_name", "new_customername", "statecode", "new_casestatus", "new_textsystemuser",
    "new_usertat", "new_textowner",
]

# Stage values shown per case: the first non-null over hops 1-4 (hops 1-5
# for the verification date), as output name -> audit column.
STAGE_VALUES = {
    "TAT for Processor": ("new_voucher", 4),
    "TAT for Approver": ("new_voucherapprovaltat", 4),
    "TAT OFA Upload": ("new_voucherofauploadtat", 4),
    "TAT for Verifier": ("new_voucherverificationtat", 4),
    "Voucher Approval Date": ("new_dateapproved", 4),
    "Voucher OFA Upload Date": ("new_dateuploaded", 4),
    "Voucher Process Date": ("new_dateprocessed", 4),
    "Voucher Verification Date": ("new_voucherverificationdate", 5),
    "Maturity Date": ("new_caseduedate", 4),
}


def _names(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


_STAGES = ",\n       ".join(f"coalesce({', '.join(f'h{i}.{c}' for i in range(1, n + 1))}) AS `{name}`"
                           for name, (c, n) in STAGE_VALUES.items())

# A case without a number has only its first hop.
CLAIMS_JOURNEY_VIEW = f"""
WITH timed AS (SELECT *, {iso_to_utc_sql('createdon')} AS audit_time, {iso_to_utc_sql('new_incidentcreatedon')} AS incident_time
               FROM {{case_audits}}),
hops AS (SELECT new_casenumber, struct({', '.join(HOP_FIELDS)}) AS hop,
                row_number() OVER (PARTITION BY new_casenumber ORDER BY audit_time, audit_id) AS rn FROM timed),
wide AS (SELECT new_casenumber, any_value(hop) FILTER (WHERE rn = 1) AS h1,
                {', '.join(f"any_value(hop) FILTER (WHERE rn = {i} AND new_casenumber IS NOT NULL) AS h{i}" for i in range(2, 6))}
         FROM hops WHERE rn <= 5 GROUP BY new_casenumber)
SELECT h1.incident_time AS `Case Creation Date`, h1.new_userregion AS Country, h1.new_textteam, h1.new_casetype,
       h1.new_policynumber, h1.new_claimtype,
       {_STAGES},
       new_casenumber, h1.new_caseorigin, h1.new_name, h1.audit_time AS createdon, h1.new_customername, h1.statecode, h1.new_casestatus,
       h1.new_textsystemuser AS First_Owner, h1.new_usertat AS FirstOwner_TAT, h1.new_textowner AS First_CaseOwner,
       h2.new_textsystemuser AS Second_Owner, h2.new_textowner AS Second_CaseOwner, h2.new_usertat AS second_user_tat,
       h2.audit_time AS `Date of Assigning by CX to Claims`,
       h3.new_textsystemuser AS third_owner, h3.new_textowner AS Third_CaseOwner, h3.new_usertat AS third_user_tat,
       h3.audit_time AS `Date of Re-assigning by Claims to CX`,
       h4.new_textsystemuser AS fourth_owner, h4.new_textowner AS Fourth_CaseOwner, h4.new_usertat AS fourth_user_tat,
       h4.audit_time AS `Date of Re-assigning by CX to Claims`,
       h5.new_textsystemuser AS fifth_name, h5.new_textowner AS Fifth_CaseOwner, h5.new_usertat AS fifth_user_tat, subject
FROM wide LEFT JOIN {{case_notes}} ON h1._new_case_value = _objectid_value
WHERE h1.new_casetype IN ({_names(codes.CLAIM_CASE_LABELS)})"""

# The membership join names no key: every audit row is paired with every
# membership, so both sides are counted before they are paired.
PRODUCTIVITY_REPORT_VIEW = f"""
WITH a AS (SELECT _new_case_value, _new_teamassigned_value, new_textsystemuser AS Case_Owner, new_casetype AS Case_Type, count(*) AS n
           FROM {{case_audits}} WHERE new_textsystemuser IS NOT NULL AND new_casetype IS NOT NULL GROUP BY ALL),
c AS (SELECT Case_Owner, Case_Type, i.createdon AS Case_Creation_Date, r.createdon AS Case_Resolved_On, d.jub_name AS Disposition,
             i.statecode, b.jub_name AS Business_Line, sum(n) AS n
      FROM a JOIN {{incidents}} i ON _new_case_value = incidentid AND _new_teamassigned_value = _jub_teamname_value
      LEFT JOIN {{resolutions}} r ON incidentid = _incidentid_value
      JOIN {{dispositions}} d ON _jub_disposition_value = jub_dispositionid
      JOIN {{business_lines}} b ON _jub_businessline_value = jub_businesslineid GROUP BY ALL),
t AS (SELECT name AS Team_Name, jub_region, count(*) AS members FROM {{team_members}} JOIN {{teams}} USING (teamid)
      WHERE name NOT IN ({_names(EXCLUDED_TEAMS)}) GROUP BY ALL)
SELECT n * members AS Case_Count, Case_Owner, Case_Type, Case_Creation_Date, Case_Resolved_On,
       datediff(Case_Resolved_On, Case_Creation_Date) AS E2E_TAT, datediff(Case_Resolved_On, Case_Creation_Date) AS Average_TAT,
       Team_Name, {codes.decode_sql('jub_region', codes.TEAM_REGION)} AS Country, Disposition,
       {codes.decode_sql('statecode', codes.STATE)} AS CRM_Status, Business_Line
FROM c CROSS JOIN t"""

CLAIMS_DETAIL_VIEW = f"""
WITH counts AS (SELECT systemuserid, count(*) AS TeamCount FROM {{team_members}} GROUP BY systemuserid),
m AS (SELECT systemuserid, name AS Team, TeamCount FROM {{team_members}} JOIN {{teams}} USING (teamid) JOIN counts USING (systemuserid)
      WHERE TeamCount = 1 OR name <> '{DEFAULT_TEAM}')
SELECT i.createdon AS Case_Created_On, r.createdon AS Case_Resolved_On, title, ticketnumber,
       {codes.decode_sql('jub_voucherstatus', codes.VOUCHER_STATUS)} AS Voucher_Status, incidentid, _ownerid_value, jub_casematuritydate,
       {codes.decode_sql('i.statecode', codes.STATE)} AS Statecode, {codes.decode_sql('caseorigincode', codes.CASE_ORIGIN)} AS Case_Origin,
       {codes.decode_sql('jub_casecreationtype', codes.CASE_CREATION_TYPE)} AS Case_Creation_Type, jub_claimamount,
       {codes.decode_sql('casetypecode', codes.CASE_TYPE)} AS Case_Type, jub_dispositionslife, jub_dispositionspension, jub_dateassigned,
       _jub_businessline_value, jub_tatverification, jub_vouchernumber, _owningteam_value, jub_tatofaupload, jub_tatvouchercreation,
       jub_tatapprova, jub_dateprocessed, jub_ofapaymentstatus, {codes.decode_sql('jub_claimtype', codes.CLAIM_TYPE, 'NULL')} AS Claim_Type,
       jub_ofauploadstatus, jub_claimno, jub_policyno, _jub_teamname_value, jub_dateuploaded AS `OFA Date`,
       {codes.decode_sql('jub_region', codes.INCIDENT_REGION)} AS Region, jub_claimstatus, b.jub_name AS Entity, Team, u.fullname AS Owner, TeamCount
FROM {{incidents}} i LEFT JOIN {{resolutions}} r ON incidentid = _incidentid_value
JOIN {{business_lines}} b ON _jub_businessline_value = jub_businesslineid
JOIN m ON _ownerid_value = m.systemuserid JOIN {{system_users}} u ON _owninguser_value = u.systemuserid
WHERE i.createdon >= TIMESTAMP_NTZ '{DETAIL_CUTOFF}' AND casetypecode IN ({', '.join(map(str, codes.CLAIM_CASE_TYPES))})"""

REPORT_VIEWS = {
    "claims_journey_view": CLAIMS_JOURNEY_VIEW,
    "productivity_report_view": PRODUCTIVITY_REPORT_VIEW,
    "claims_detail_view": CLAIMS_DETAIL_VIEW,
}

TABLES = ("case_audits", "case_notes", "incidents", "resolutions", "team_members", "teams", "system_users", "dispositions", "business_lines")


def publish_view(spark: SparkSession, folder: str, name: str) -> None:
    """Create or replace the report view ``name`` over the tables of ``folder``."""
    text = REPORT_VIEWS[name]
    for table in TABLES:
        text = text.replace(f"{{{table}}}", f"parquet.`{table_path(folder, table).replace('`', '``')}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace the three report views; return each view's row count.

    Running the job again replaces the definitions.
    """
    counts = []
    for name in REPORT_VIEWS:
        publish_view(spark, folder, name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
