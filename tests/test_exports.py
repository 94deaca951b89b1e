import pytest

from opsfabric.plans import exports
from tests.oracle import assert_same

CHECKED = [
    (exports.odata_page_ingest, exports.ODATA_PAGE_INGEST_SQL),
    (exports.union_pages, exports.UNION_PAGES_SQL),
    (exports.infer_record_schema, exports.INFER_RECORD_SCHEMA_SQL),
    (exports.page_chain_check, exports.PAGE_CHAIN_CHECK_SQL),
    (exports.page_chain_order, exports.PAGE_CHAIN_ORDER_SQL),
    (exports.cast_timestamps, exports.CAST_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_raw_entity_load_takes_the_newest_complete_run(spark, request, which):
    import duckdb
    folder = request.getfixturevalue(which)
    checks = {r["run_id"]: r for r in exports.page_chain_check(spark, folder).collect()}
    newest = max(run for run, r in checks.items() if r["complete"])
    table = exports.raw_entity_load(spark, folder)
    assert table.count() == checks[newest]["records"]
    keys = duckdb.sql(f"""
        WITH p AS (SELECT min(body) AS body FROM read_parquet('{folder}/audit_pages.parquet')
                   WHERE status = 200 AND run_id = {newest} GROUP BY page_url)
        , r AS (SELECT unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS r FROM p)
        SELECT DISTINCT unnest(json_keys(r)) FROM r""").fetchall()
    assert sorted(table.columns) == sorted(k[0] for k in keys)
    ids = duckdb.sql(f"""
        WITH p AS (SELECT min(body) AS body FROM read_parquet('{folder}/audit_pages.parquet')
                   WHERE status = 200 AND run_id = {newest} GROUP BY page_url),
        r AS (SELECT unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS r FROM p)
        SELECT TRY_CAST(json_extract_string(r, '$.new_caseauditid') AS BIGINT) AS id FROM r""").fetchall()
    assert sorted(r[0] for r in table.select("new_caseauditid").collect()) == sorted(i[0] for i in ids)


def test_field_types_follow_json_kinds(spark):
    from opsfabric.sources.pages import page_records
    # Made-up export pages: one run, two pages, ragged records.
    body1 = ('{"value": [{"i": 1, "d": 1, "x": 1.0, "e": 1e5, "s": "a", "b": true, "o": {"k": 1}, "a": [1], '
             '"n": null, "m": 1}, {"i": 2, "d": 2.5, "x": 2, "e": 3, "s": "b", "b": false, "o": {"k": 2}, '
             '"a": [], "m": "text"}], "@odata.nextLink": "p2"}')
    body2 = '{"value": [{"i": 3, "n": null, "late": "only here"}]}'
    pages = spark.createDataFrame([("p1", 1, 200, body1), ("p2", 1, 200, body2), ("p2", 1, 200, body2),
                                   ("p3", 1, 503, '{"error": {}}')],
                                  "page_url string, run_id long, status int, body string")
    got = {r["field"]: (r["type"], r["present"], r["non_null"])
           for r in exports.field_types(page_records(pages, with_text=True)).collect()}
    assert got == {"i": ("bigint", 3, 3), "d": ("double", 2, 2), "x": ("double", 2, 2), "e": ("double", 2, 2),
                   "s": ("string", 2, 2), "b": ("boolean", 2, 2), "o": ("struct", 2, 2), "a": ("array", 2, 2),
                   "n": ("null", 2, 0), "m": ("string", 2, 2), "late": ("string", 1, 1)}


def test_only_bodies_of_pages_that_landed_twice_are_shuffled(spark, small, tmp_path):
    from opsfabric.sources.pages import landed_once
    # Made-up fetches: a page landed once, one landed twice, one with two different bodies, and pages without a run.
    rows = [(1, "a", "x"), (1, "b", "y"), (1, "b", "y"), (2, "a", "z"), (2, "a", "w"), (None, "a", "n"), (None, "a", "n"), (3, "c", None)]
    got = landed_once(spark.createDataFrame(rows, "run_id long, page_url string, body string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "a", "x"), (1, "b", "y"), (2, "a", "w"), (None, "a", "n"), (3, "c", None)], key=str)
    plan = exports.odata_page_ingest(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
