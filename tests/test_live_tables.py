"""Views, sinks and checks on tables that change, and rows worked out in plain Python."""

import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opsfabric.operators.sequences import number_within_groups
from opsfabric.plans import cases, ledger, report_views, users
from opsfabric.session import work_folder
from opsfabric.streaming import user_stream as us


def test_numbering_of_a_large_group_has_no_gaps(spark):
    n = 400_000
    df = spark.range(n).select(F.lit("one").alias("k"), F.xxhash64("id").alias("t"), "id").union(
        spark.range(1000).select(F.lit("two"), F.col("id"), F.col("id")))
    rows = number_within_groups(df, "k", ["t", "id"], split_rows=30_000)
    plain = spark.sql("SELECT * FROM {d}", d=df).selectExpr("k", "id", "row_number() OVER (PARTITION BY k ORDER BY t, id) AS want")
    assert rows.join(plain, ["k", "id"]).where("rn = want").count() == n + 1000


def test_two_streams_fill_one_keyed_table(spark):
    schema = us.KEYED_SCHEMA
    folder = work_folder(spark, "two-streams")
    table = us.keyed_user_table(spark, folder + "/table")
    for k in (1, 2):
        row = spark.range(10).select(*[(F.concat(F.lit(f"u{k}-"), "id") if c.name == "id" else F.lit(None)).cast(c.dataType).alias(c.name)
                                       for c in spark.createDataFrame([], schema).schema])
        row.write.parquet(f"{folder}/in{k}")
        for _ in range(2):  # the second run has nothing new
            stream = spark.readStream.schema(schema).parquet(f"{folder}/in{k}")
            us.upsert_users(spark, stream, table, f"{folder}/checkpoint{k}").awaitTermination()
    assert table.read().count() == 20


def test_views_follow_the_tables(spark, small):
    folder = work_folder(spark, "live") + "/tables"
    os.makedirs(folder)
    for name in os.listdir(small):
        if name.startswith("case_audits"):
            os.makedirs(f"{folder}/{name}")
            shutil.copy(f"{small}/{name}", f"{folder}/{name}/one.parquet")
        else:
            shutil.copy(f"{small}/{name}", f"{folder}/{name}")
    report_views.publish_report_views(spark, folder)
    before = spark.table("productivity_report_view").agg(F.sum("Case_Count")).first()[0]
    shutil.copy(f"{small}/case_audits.parquet", f"{folder}/case_audits.parquet/two.parquet")
    assert spark.table("productivity_report_view").agg(F.sum("Case_Count")).first()[0] == 2 * before
    assert cases.productivity_report(spark, folder).agg(F.sum("Case_Count")).first()[0] == 2 * before


@pytest.mark.parametrize("which", ["small", "odd"])
def test_views_equal_their_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {r.view_name: r.rows for r in report_views.publish_report_views(spark, folder).collect()}
    for job in (cases.claims_journey, cases.productivity_report, cases.claims_detail):
        report, view = job(spark, folder), spark.table(f"{job.__name__}_view")
        assert view.columns == report.columns and [f.dataType for f in view.schema] == [f.dataType for f in report.schema]
        assert sorted(map(repr, view.collect())) == sorted(map(repr, report.collect()))
        assert rows[f"{job.__name__}_view"] == report.count() > 0


def test_text_after_an_object_is_malformed(spark):
    # Messages made up for the test.
    good = b'{"id": "1", "first_name": "Ada"}'
    values = [good, good + b" more", good + good, b"\xff" + good, b"[1]", None]
    df = spark.createDataFrame([(0, k, bytearray(v) if v else None) for k, v in enumerate(values)],
                               "partition int, offset long, value binary")
    assert [r["id"] for r in users.parse_messages_frame(df).orderBy("offset").collect()] == ["1"] + [None] * 5
    reasons = [r["reason"] for r in users.classify_frame(df).orderBy("offset").collect()]
    assert reasons == ["no_result", "malformed", "malformed", "malformed", "malformed", "null_message"]


def test_all_missing_ledger_columns_are_named(spark, small):
    folder = work_folder(spark, "ledger-gaps")
    spark.read.parquet(f"{small}/vendor_ledger.parquet").drop("due_date", "document_date").write.parquet(f"{folder}/vendor_ledger.parquet")
    with pytest.raises(Exception, match="(?s)due_date.*document_date|document_date.*due_date"):
        ledger.require_columns_job(spark, folder)


def test_hops_by_hand(spark, small):
    audits = defaultdict(list)
    frame = cases.with_audit_time(spark.read.parquet(f"{small}/case_audits.parquet"))
    for r in frame.select("new_casenumber", "audit_time", "audit_id", "new_textsystemuser", "new_voucher").collect():
        audits[r[0]].append(r)
    for hops in audits.values():
        hops.sort(key=lambda r: (r[1], r[2]))
    audits.pop(None, None)
    for row in cases.pivot_ranked_hops(spark, small).where("new_casenumber IS NOT NULL").collect():
        hops = audits[row["new_casenumber"]]
        times = [r[1] for r in hops[:5]] + [None] * (5 - len(hops))
        assert (row["hops"], [row[f"time_{i}"] for i in range(1, 6)]) == (len(hops), times)
    for row in cases.coalesce_hops(spark, small).where("new_casenumber IS NOT NULL").collect():
        ties = len({(r[1], r[2]) for r in audits[row["new_casenumber"]]}) < len(audits[row["new_casenumber"]])
        first = next((r[4] for r in audits[row["new_casenumber"]][:4] if r[4] is not None), None)
        assert ties or row["TAT for Processor"] == first
