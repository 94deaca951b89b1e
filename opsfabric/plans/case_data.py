"""Repair and checks of the raw case tables: a clean audit trail, and links that match nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from opsfabric.functions.codes import CASE_TYPE
from opsfabric.functions.timestamps import iso_to_utc
from opsfabric.plans.cases import duck_iso
from opsfabric.session import checkpoint_root
from opsfabric.sinks.warehouse import CatalogWarehouse, JdbcWarehouse
from opsfabric.sources.tables import read_table

CLEAN_TABLE, QUARANTINE_TABLE = "Clean_Case_Audits", "Orphaned_Case_Audits"
TIME_COLUMNS = ("createdon", "new_incidentcreatedon", "new_previouslyassigned")


def tidy_label(label: Column | str) -> Column:
    """A case type as its label is written if only case or outer spaces differ; other text stays."""
    label = F.col(label) if isinstance(label, str) else label
    known = F.create_map(*[F.lit(x) for name in CASE_TYPE.values() for x in (name.lower(), name)])
    return F.coalesce(F.try_element_at(known, F.lower(F.trim(label))), label)


def match_audits(audits: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each audit once, with the ``ticketnumber`` of its case; null if it has none."""
    cases = incidents.select("incidentid", "ticketnumber")
    return (audits.dropDuplicates(["audit_id"])
            .join(cases, F.col("_new_case_value") == F.col("incidentid"), "left").drop("incidentid"))


def repair_audits(matched: DataFrame) -> DataFrame:
    """Audits with the case number of their case, typed timestamps and tidy case types."""
    changed = {"new_casenumber": F.col("ticketnumber"), "new_casetype": tidy_label("new_casetype"),
               **{c: iso_to_utc(c) for c in TIME_COLUMNS}}
    return matched.select(*[changed.get(c, F.col(c)).alias(c) for c in matched.columns if c != "ticketnumber"])


def case_audits_clean(spark: SparkSession, folder: str, warehouse: CatalogWarehouse | JdbcWarehouse | None = None) -> DataFrame:
    """Replace the clean audit table and return it; audits without a case go to the quarantine table as they are.

    Both tables together hold every audit once.  They are written from one
    stored pass over the raw trail.  Unparseable timestamps of audits that
    have a case stop the job before either table changes.
    """
    warehouse = warehouse if warehouse is not None else CatalogWarehouse(spark)
    checkpoint_root(spark)
    matched = match_audits(read_table(spark, folder, "case_audits"), read_table(spark, folder, "incidents", ["incidentid", "ticketnumber"])).checkpoint()
    clean = warehouse.replace(repair_audits(matched.where("ticketnumber IS NOT NULL")), CLEAN_TABLE)
    warehouse.replace(matched.where("ticketnumber IS NULL").drop("ticketnumber"), QUARANTINE_TABLE)
    return clean


_LABEL_SQL = "CASE lower(trim(new_casetype, ' ')) " + " ".join(f"WHEN '{x.lower()}' THEN '{x}'" for x in CASE_TYPE.values()) + " ELSE new_casetype END"

CASE_AUDITS_CLEAN_SQL = f"""
SELECT DISTINCT ON (audit_id) a.* REPLACE (ticketnumber AS new_casenumber, {_LABEL_SQL} AS new_casetype,
       {', '.join(f'{duck_iso("a." + c)} AS {c}' for c in TIME_COLUMNS)})
FROM case_audits a JOIN incidents ON incidentid = _new_case_value"""


# Every link between the case tables: the id it looks for, and where.
LINKS = {
    "incidents.incidentid": ("case_audits._new_case_value", "resolutions._incidentid_value", "case_notes._objectid_value"),
    "teams.teamid": ("case_audits._new_teamassigned_value", "incidents._jub_teamname_value", "incidents._owningteam_value", "team_members.teamid"),
    "system_users.systemuserid": ("incidents._ownerid_value", "incidents._owninguser_value", "team_members.systemuserid"),
    "business_lines.jub_businesslineid": ("incidents._jub_businessline_value",),
    "dispositions.jub_dispositionid": ("incidents._jub_disposition_value",),
}


def check_links(tables: dict[str, DataFrame], links: dict[str, tuple[str, ...]] = LINKS) -> DataFrame:
    """For each link, how many rows have no id, an id that the target has, and one that it lacks.

    Each table is read once for all links that start in it.  Ids are counted
    before they meet the targets, so a frequent id is one row a task.
    """
    pairs = [(source, target) for target, sources in links.items() for source in sources]
    found = []
    for table in dict.fromkeys(source.split(".")[0] for source, _ in pairs):
        ids = [F.struct(F.lit(source).alias("source"), F.lit(target).alias("target"), F.col(source.split(".")[1]).cast("long").alias("id"))
               for source, target in pairs if source.startswith(f"{table}.")]
        found.append(tables[table].select(F.explode(F.array(*ids)).alias("x")).select("x.*"))
    counted = reduce(DataFrame.unionByName, found).groupBy("source", "target", "id").agg(F.count(F.lit(1)).alias("n"))
    there = [tables[t.split(".")[0]].select(F.lit(t).alias("in"), F.col(t.split(".")[1]).cast("long").alias("there")) for t in links]
    there = reduce(DataFrame.unionByName, there).where("there IS NOT NULL").distinct()
    checked = counted.join(there, (F.col("target") == F.col("in")) & (F.col("id") == F.col("there")), "left")
    is_null, hit = F.col("id").isNull(), F.col("there").isNotNull()
    # One row of no ids for each link makes it appear even if its table is empty.
    every = tables["incidents"].sparkSession.createDataFrame(pairs, "source string, target string").select(
        "*", F.lit(None).cast("long").alias("id"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("in"), F.lit(None).cast("long").alias("there"))

    def number(which: Column, name: str) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)

    return checked.unionByName(every).groupBy("source", "target").agg(
        F.sum("n").alias("rows"), number(is_null, "null_ids"), number(hit, "matched"), number(~is_null & ~hit, "unmatched"),
        F.count(F.when(~is_null & ~hit, 1)).alias("unmatched_ids"))


def lookup_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null and unmatched ids of the twelve links between the case tables, which inner joins drop silently."""
    columns: dict[str, list[str]] = {}
    for target, sources in LINKS.items():
        for name in (target, *sources):
            table, column = name.split(".")
            if column not in columns.setdefault(table, []):
                columns[table].append(column)
    return check_links({table: read_table(spark, folder, table, names) for table, names in columns.items()})


def _link_sql(source: str, target: str) -> str:
    (table, column), (other, key) = source.split("."), target.split(".")
    hit = f"{column} IN (SELECT {key} FROM {other})"
    return (f"SELECT '{source}' AS source, '{target}' AS target, count(*) AS rows, count(*) - count({column}) AS null_ids, "
            f"count(*) FILTER ({hit}) AS matched, count(*) FILTER (NOT {hit}) AS unmatched, count(DISTINCT {column}) FILTER (NOT {hit}) AS unmatched_ids FROM {table}")


LOOKUP_INTEGRITY_CHECK_SQL = " UNION ALL ".join(_link_sql(source, target) for target, sources in LINKS.items() for source in sources)
