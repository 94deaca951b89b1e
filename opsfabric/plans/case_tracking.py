"""How cases move over time: who holds them, how many are open, and how long they take.

Each job is a function of the session and the folder of tables; the frame
functions below them take DataFrames.  The ``*_SQL`` constants state the same
results in plain relational SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsfabric.functions.timestamps import calendar_days, iso_to_utc
from opsfabric.operators.sequences import number_runs
from opsfabric.plans.cases import duck_iso
from opsfabric.session import work_folder
from opsfabric.sources.tables import read_table, table_path
from opsfabric.streaming import case_board

SPLIT_ROWS = 4_000_000


def owner_periods(audits: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Periods in which one user held a case without a break.

    Audits without a case or a user are left out and copies of an audit count
    once.  A period ends when the next one of its case starts; the last one is
    open.  A case of more than ``split_rows`` audits is spread over tasks.
    """
    rows = (audits.where("_new_case_value IS NOT NULL AND new_textsystemuser IS NOT NULL")
            .select("audit_id", F.col("_new_case_value").alias("case_id"), F.col("new_textsystemuser").alias("owner"),
                    iso_to_utc("createdon").alias("at")).dropDuplicates(["audit_id"]))
    runs = number_runs(rows, "case_id", ["at", "audit_id"], "owner", "period", split_rows)
    # The row that starts a period also ends the one before it, which saves a join of neighbours.
    own = F.struct("period", "owner", F.col("at").alias("started_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at"))
    earlier = F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("string").alias("owner"),
                       F.lit(None).cast("timestamp_ntz").alias("started_at"), F.col("at").alias("ended_at"))
    told = F.when(F.col("period_start") & (F.col("period") > 1), F.array(own, earlier)).otherwise(F.array(own))
    return (runs.select("case_id", F.explode(told).alias("x")).select("case_id", "x.*")
            .groupBy("case_id", "period").agg(F.max("owner").alias("owner"), F.count("owner").alias("audits"),
                                              F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")))


def case_owner_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Who held each case from when to when, over its whole audit trail."""
    return owner_periods(read_table(spark, folder, "case_audits", ["audit_id", "_new_case_value", "new_textsystemuser", "createdon"]))


CASE_OWNER_PERIODS_SQL = f"""
WITH a AS (SELECT DISTINCT audit_id, _new_case_value AS case_id, new_textsystemuser AS owner, {duck_iso('createdon')} AS moment
           FROM case_audits WHERE _new_case_value IS NOT NULL AND new_textsystemuser IS NOT NULL),
b AS (SELECT *, lag(owner) OVER (PARTITION BY case_id ORDER BY moment, audit_id) IS DISTINCT FROM owner AS starts FROM a),
c AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY case_id ORDER BY moment, audit_id) AS INT) AS period FROM b)
SELECT case_id, period, min(owner) AS owner, count(*) AS audits, min(moment) AS started_at,
       lead(min(moment)) OVER (PARTITION BY case_id ORDER BY period) AS ended_at
FROM c GROUP BY case_id, period"""


def first_resolutions(resolutions: DataFrame) -> DataFrame:
    """The date of each case's earliest resolution: ``resolved_case``, ``resolved_on``."""
    return resolutions.groupBy(F.col("_incidentid_value").alias("resolved_case")).agg(F.to_date(F.min("createdon")).alias("resolved_on"))


def case_backlog(incidents: DataFrame, resolutions: DataFrame, teams: DataFrame) -> DataFrame:
    """Cases opened, closed and still open per team for every day from the first opening to the last event.

    A case closes on the date of its earliest resolution, or on its opening
    date if that is later.  Cases without a team form a team of their own.
    """
    first = first_resolutions(resolutions)
    opened = F.to_date("createdon")
    cases = incidents.join(first, F.col("incidentid") == F.col("resolved_case"), "left").select(
        F.col("_jub_teamname_value").alias("team_id"), opened.alias("opened_on"), F.greatest("resolved_on", F.when(F.col("resolved_on").isNotNull(), opened)).alias("closed_on"))
    moves = (cases.select("team_id", F.explode(F.array(F.struct(F.col("opened_on").alias("day"), F.lit(1).alias("opened")),
                                                       F.struct(F.col("closed_on").alias("day"), F.lit(0).alias("opened")))).alias("x"))
             .where("x.day IS NOT NULL").groupBy("team_id", "x.day")
             .agg(F.sum("x.opened").alias("opened"), F.sum(1 - F.col("x.opened")).alias("closed")))
    ends = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = moves.select("team_id").distinct().crossJoin(days).select(F.lit(0).cast("long").alias("opened"), F.lit(0).cast("long").alias("closed"), "team_id", "day")
    dense = moves.unionByName(calendar).groupBy("team_id", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    names = teams.select(F.col("teamid"), F.col("name").alias("Team_Name"))
    return (dense.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))
            .join(names, F.col("team_id") == F.col("teamid"), "left").select("team_id", "Team_Name", "day", "opened", "closed", "backlog"))


def daily_case_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Whether teams keep up: cases opened, closed and still open on every calendar day."""
    return case_backlog(read_table(spark, folder, "incidents", ["incidentid", "createdon", "_jub_teamname_value"]),
                        read_table(spark, folder, "resolutions", ["_incidentid_value", "createdon"]), read_table(spark, folder, "teams", ["teamid", "name"]))


_FIRST_RESOLVED_SQL = "SELECT _incidentid_value AS id, CAST(min(createdon) AS DATE) AS resolved FROM resolutions GROUP BY 1"

DAILY_CASE_BACKLOG_SQL = f"""
WITH r AS ({_FIRST_RESOLVED_SQL}),
c AS (SELECT _jub_teamname_value AS team_id, CAST(createdon AS DATE) AS opened_on,
             CASE WHEN resolved IS NOT NULL THEN greatest(resolved, CAST(createdon AS DATE)) END AS closed_on
      FROM incidents LEFT JOIN r ON id = incidentid),
d AS (SELECT CAST(unnest(generate_series(min(opened_on), greatest(max(opened_on), max(closed_on)), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
t AS (SELECT DISTINCT team_id FROM c)
SELECT t.team_id, (SELECT name FROM teams WHERE teamid = t.team_id) AS Team_Name, day,
       count(*) FILTER (opened_on = day) AS opened, count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (opened_on <= day AND (closed_on IS NULL OR closed_on > day)) AS backlog
FROM t CROSS JOIN d LEFT JOIN c ON c.team_id IS NOT DISTINCT FROM t.team_id GROUP BY t.team_id, day"""


def resolution_curve(incidents: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Share of cases still open after each number of days, per case type (the Kaplan-Meier estimate).

    Open cases count as at risk up to the last date in the data.  Only days on
    which a case of the type was resolved have a row.
    """
    cases = incidents.select("incidentid", "casetypecode", F.to_date("createdon").alias("opened_on")).join(
        first_resolutions(resolutions), F.col("incidentid") == F.col("resolved_case"), "left")
    counts = cases.groupBy("casetypecode", "opened_on", "resolved_on").agg(F.count(F.lit(1)).alias("n"))
    end = counts.agg(F.greatest(F.max("opened_on"), F.max("resolved_on")).alias("end"))
    length = F.greatest(F.datediff(F.coalesce("resolved_on", "end"), "opened_on"), F.lit(0))
    lengths = counts.crossJoin(F.broadcast(end)).groupBy("casetypecode", length.alias("day")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("resolved_on").isNotNull(), F.col("n")).otherwise(0)).alias("resolved"))
    later = Window.partitionBy("casetypecode").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    risked = lengths.withColumn("at_risk", F.sum("n").over(later)).where("resolved > 0")
    so_far = Window.partitionBy("casetypecode").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # A product as a sum of logarithms; once everybody is resolved it is zero.
    left = 1 - F.col("resolved") / F.col("at_risk")
    share = F.when(F.min(left).over(so_far) > 0, F.exp(F.sum(F.log(F.when(left > 0, left))).over(so_far))).otherwise(0.0)
    return risked.select("casetypecode", "day", "at_risk", "resolved", share.alias("share_open"))


def case_resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How fast cases of each type get resolved, open ones counted in."""
    return resolution_curve(read_table(spark, folder, "incidents", ["incidentid", "createdon", "casetypecode"]),
                            read_table(spark, folder, "resolutions", ["_incidentid_value", "createdon"]))


CASE_RESOLUTION_CURVE_SQL = f"""
WITH r AS ({_FIRST_RESOLVED_SQL}),
c AS (SELECT casetypecode, CAST(createdon AS DATE) AS opened, resolved FROM incidents LEFT JOIN r ON id = incidentid),
e AS (SELECT greatest(max(opened), max(resolved)) AS ending FROM c),
l AS (SELECT casetypecode, resolved IS NOT NULL AS done, CAST(greatest(coalesce(resolved, ending) - opened, 0) AS INT) AS day FROM c, e),
d AS (SELECT DISTINCT casetypecode, day FROM l WHERE done),
k AS (SELECT d.casetypecode, d.day, count(*) AS at_risk, count(*) FILTER (l.day = d.day AND done) AS resolved
      FROM d JOIN l ON l.casetypecode IS NOT DISTINCT FROM d.casetypecode AND l.day >= d.day GROUP BY 1, 2)
SELECT casetypecode, day, at_risk, resolved, (SELECT product(1 - b.resolved / b.at_risk) FROM k b
       WHERE b.casetypecode IS NOT DISTINCT FROM k.casetypecode AND b.day <= k.day) AS share_open FROM k"""


def declines_report(incidents: DataFrame, dispositions: DataFrame, business_lines: DataFrame, users: DataFrame,
                    declined: str = "Rejected") -> DataFrame:
    """Cases, complaints and declined claims per agent and business line, per agent, and overall.

    Business lines that are null or unknown form one line without a name,
    which ``level`` tells from the totals.  No incidents give one row of zeros.
    """
    lines = business_lines.select("jub_businesslineid", F.col("jub_name").alias("Business_Line"))
    outcomes = dispositions.select("jub_dispositionid", (F.col("jub_name") == declined).alias("is_declined"))
    no = F.coalesce(F.col("is_declined"), F.lit(False))
    amount = F.when(no & ~F.isnan("jub_claimamount"), F.col("jub_claimamount"))
    facts = (incidents.join(lines, F.col("_jub_businessline_value") == F.col("jub_businesslineid"), "left")
             .join(outcomes, F.col("_jub_disposition_value") == F.col("jub_dispositionid"), "left")
             .groupBy(F.col("_ownerid_value").alias("agent_id"), "Business_Line")
             .agg(F.count(F.lit(1)).alias("Cases"), F.count(F.when(F.col("casetypecode") == 1, 1)).alias("Complaints"),
                  F.count(F.when(no, 1)).alias("Declines"), F.sum(amount).alias("Declined_Amount")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("Cases", "Complaints", "Declines")] + [
        F.coalesce(F.sum("Declined_Amount"), F.lit(0.0)).alias("Declined_Amount")]
    # The two finer levels come from one pass over the counted groups; a plain total has a row even without any.
    level = F.when(F.grouping("Business_Line") == 0, "line").otherwise("agent").alias("level")
    finer = facts.groupingSets([["agent_id", "Business_Line"], ["agent_id"]], "agent_id", "Business_Line").agg(level, *sums)
    total = facts.agg(*sums).select(F.lit("all").alias("level"), F.lit(None).cast("long").alias("agent_id"), F.lit(None).cast("string").alias("Business_Line"), "*")
    names = users.select("systemuserid", F.col("fullname").alias("Agent_Name"))
    return finer.unionByName(total).join(names, F.col("agent_id") == F.col("systemuserid"), "left").select(
        "level", "agent_id", "Agent_Name", "Business_Line", "Cases", "Complaints", "Declines", "Declined_Amount")


def agent_declines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declined claims per agent and business line, with totals per agent and overall."""
    columns = ["_ownerid_value", "_jub_businessline_value", "_jub_disposition_value", "casetypecode", "jub_claimamount"]
    return declines_report(read_table(spark, folder, "incidents", columns), *[read_table(spark, folder, t) for t in ("dispositions", "business_lines", "system_users")])


AGENT_DECLINES_REPORT_SQL = """
WITH f AS (SELECT _ownerid_value AS agent_id, b.jub_name AS line, casetypecode = 1 AS complaint, coalesce(d.jub_name = 'Rejected', false) AS declined,
                  CASE WHEN NOT isnan(jub_claimamount) THEN jub_claimamount END AS amount
           FROM incidents LEFT JOIN business_lines b ON jub_businesslineid = _jub_businessline_value
           LEFT JOIN dispositions d ON jub_dispositionid = _jub_disposition_value),
g AS (SELECT CASE grouping(agent_id, line) WHEN 0 THEN 'line' WHEN 1 THEN 'agent' ELSE 'all' END AS level, agent_id, line AS Business_Line,
             count(*) AS Cases, count(*) FILTER (complaint) AS Complaints, count(*) FILTER (declined) AS Declines,
             coalesce(sum(amount) FILTER (declined), 0) AS Declined_Amount
      FROM f GROUP BY GROUPING SETS ((agent_id, line), (agent_id), ()))
SELECT level, agent_id, fullname AS Agent_Name, Business_Line, Cases, Complaints, Declines, Declined_Amount
FROM g LEFT JOIN system_users ON systemuserid = agent_id"""


def resolver_report(resolutions: DataFrame, incidents: DataFrame, audits: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Resolutions per month and the user who held the case at that moment.

    ``average_held_days`` counts from the day on which the unbroken holding
    began.  Resolutions before a case had a holder go to the null owner.
    """
    done = resolutions.join(incidents.select("incidentid", F.col("createdon").alias("opened_at")), F.col("_incidentid_value") == F.col("incidentid")).select(
        "activityid", "incidentid", F.col("createdon").alias("resolved_at"), "opened_at")
    held = owner_periods(audits, split_rows)
    during = (F.col("started_at") <= F.col("resolved_at")) & (F.col("ended_at").isNull() | (F.col("resolved_at") < F.col("ended_at")))
    found = done.join(held, (F.col("incidentid") == F.col("case_id")) & during)
    # An inner join, which Spark can split for a case with very many audits; the rest comes in by the grouping.
    keys = ["activityid", "resolved_at", "opened_at"]
    nobody = done.select(*keys, F.lit(None).cast("string").alias("owner"), F.lit(None).cast("timestamp_ntz").alias("started_at"))
    credited = found.select(*keys, "owner", "started_at").unionByName(nobody).groupBy(*keys).agg(F.max("owner").alias("owner"), F.max("started_at").alias("started_at"))
    return credited.groupBy(F.trunc("resolved_at", "month").alias("month"), "owner").agg(
        F.count(F.lit(1)).alias("resolutions"), F.avg(calendar_days("opened_at", "resolved_at")).alias("average_case_days"),
        F.avg(calendar_days("started_at", "resolved_at")).alias("average_held_days"))


def resolver_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Who resolved how many cases each month, how old they were and how long their holder had them."""
    return resolver_report(read_table(spark, folder, "resolutions", ["activityid", "_incidentid_value", "createdon"]),
                           read_table(spark, folder, "incidents", ["incidentid", "createdon"]),
                           read_table(spark, folder, "case_audits", ["audit_id", "_new_case_value", "new_textsystemuser", "createdon"]))


RESOLVER_PRODUCTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT audit_id, _new_case_value AS case_id, new_textsystemuser AS owner, {duck_iso('createdon')} AS moment
           FROM case_audits WHERE new_textsystemuser IS NOT NULL),
h AS (SELECT activityid, r.createdon AS resolved, i.createdon AS opened, owner, moment,
             row_number() OVER (PARTITION BY activityid ORDER BY moment DESC, audit_id DESC) AS back
      FROM resolutions r JOIN incidents i ON incidentid = _incidentid_value LEFT JOIN a ON case_id = incidentid AND moment <= r.createdon),
l AS (SELECT *, first_value(owner) OVER (PARTITION BY activityid ORDER BY back) AS holder FROM h),
c AS (SELECT *, min(CASE WHEN owner <> holder THEN back END) OVER (PARTITION BY activityid) AS other FROM l),
s AS (SELECT activityid, min(resolved) AS resolved, min(opened) AS opened, min(holder) AS owner, min(moment) FILTER (other IS NULL OR back < other) AS since
      FROM c GROUP BY activityid)
SELECT CAST(date_trunc('month', resolved) AS DATE) AS month, owner, count(*) AS resolutions,
       avg(CAST(resolved AS DATE) - CAST(opened AS DATE)) AS average_case_days, avg(CAST(resolved AS DATE) - CAST(since AS DATE)) AS average_held_days
FROM s GROUP BY 1, 2"""


def live_case_board(spark: SparkSession, folder: str, state: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Each case's current owner, team and status, kept up to date from the audit trail.

    A later run with the same ``state`` folder reads only audits that came
    since.  ``options`` go to the reader of the audits.
    """
    state = state or work_folder(spark, "case-board")
    table = case_board.board_table(spark, f"{state}/table")
    case_board.follow_cases(spark, case_board.stream_audits(spark, table_path(folder, "case_audits"), options), f"{state}/checkpoint", table.upsert)
    return table.read().select(*case_board.COLUMNS)


LIVE_CASE_BOARD_SQL = f"""
SELECT _new_case_value AS case_id, max(moment) AS changed_at,
       {', '.join(f"last({c} ORDER BY moment, audit_id) FILTER ({c} IS NOT NULL) AS {name}" for name, c in case_board.LATEST.items())}
FROM (SELECT *, {duck_iso('createdon')} AS moment FROM case_audits) WHERE _new_case_value IS NOT NULL GROUP BY 1"""
