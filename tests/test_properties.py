"""Property tests of the scalar functions against plain Python."""

import datetime as dt
import hashlib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from opsfabric.functions.timestamps import calendar_days, iso_to_utc
from opsfabric.functions.users import user_id
from opsfabric.operators.regression import hash_bucket

moments = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60)


def iso_text(moment: dt.datetime, offset_minutes: int | None, micros: bool) -> str:
    text = moment.strftime("%Y-%m-%dT%H:%M:%S") + (f".{moment.microsecond:06d}" if micros else "")
    if offset_minutes is None:
        return text
    if offset_minutes == 0:
        return text + "Z"
    sign = "+" if offset_minutes > 0 else "-"
    h, m = divmod(abs(offset_minutes), 60)
    return f"{text}{sign}{h:02d}:{m:02d}"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(moments, st.one_of(st.none(), offsets), st.booleans()), min_size=1, max_size=30))
def test_iso_text_becomes_the_utc_wall_time(spark, values):
    rows = [(iso_text(m, o, f),) for m, o, f in values]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(iso_to_utc("t")).collect()]
    for (m, o, f), value in zip(values, got):
        wall = m if f else m.replace(microsecond=0)
        want = wall - dt.timedelta(minutes=o or 0)
        assert value == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=30))
def test_calendar_days_match_date_differences(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(calendar_days("a", "b")).collect()]
    assert got == [(b.date() - a.date()).days for a, b in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=12))),
                min_size=1, max_size=30))
def test_user_id_is_the_laid_out_md5(spark, pairs):
    df = spark.createDataFrame(pairs, "u string, e string")
    got = [r[0] for r in df.select(user_id(F.col("u"), F.col("e"))).collect()]
    for (name, email), value in zip(pairs, got):
        if name is None or email is None:
            assert value is None
            continue
        h = hashlib.md5(f"{name}:{email}".encode("utf-8")).hexdigest()
        assert value == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-2**62, max_value=2**62), min_size=1, max_size=30))
def test_hash_split_matches_python(spark, keys):
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k long").select(hash_bucket("k")).collect()]
    assert got == [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(min_value=0, max_value=20),
              st.integers(min_value=0, max_value=5)),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(min_value=1, max_value=30))
def test_split_numbering_equals_the_window(spark, rows, split_rows):
    from pyspark.sql import Window

    from opsfabric.operators.sequences import number_within_groups

    # Rows equal in (t, id) are exact copies here, as the numbering assumes.
    df = spark.createDataFrame([(k, t, i, f"{k}-{t}-{i}") for k, t, i in rows], "k string, t long, id long, v string")
    split = number_within_groups(df, "k", ["t", "id"], split_rows=split_rows)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(tuple, split.select("k", "t", "id", "v", "rn").collect()), key=repr) == \
        sorted(map(tuple, plain.select("k", "t", "id", "v", "rn").collect()), key=repr)


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_first_per_group_is_the_minimum(spark, rows):
    from opsfabric.operators.sequences import first_per_group

    df = spark.createDataFrame(rows, "k string, t long, id long")
    got = {r["k"]: (r["t"], r["id"]) for r in first_per_group(df, "k", ["t", "id"], []).collect()}
    want: dict = {}
    for k, t, i in rows:
        want[k] = min(want.get(k, (t, i)), (t, i))
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=14)), min_size=1, max_size=15))
def test_chain_order_matches_a_backward_walk(spark, links):
    from opsfabric.operators.chains import order_chains

    # Node i links to links[i]; targets beyond the node list are missing pages.
    n = len(links)
    nodes = [(1, f"p{i:02d}", None if t is None else f"p{t:02d}") for i, t in enumerate(links)]
    got = {r["url"]: (r["chain_start"], r["hop"])
           for r in order_chains(spark.createDataFrame(nodes, "run long, url string, next string"),
                                 "run", "url", "next").collect()}
    preds: dict = {}
    for i, t in enumerate(links):
        if t is not None and t < n:
            preds[t] = min(preds.get(t, i), i)
    for i in range(n):
        seen, node, hop = set(), i, 0
        while node in preds and node not in seen:
            seen.add(node)
            node, hop = preds[node], hop + 1
        want = (f"p{node:02d}", hop) if node not in preds else (None, None)
        assert got[f"p{i:02d}"] == want


json_values = st.one_of(st.none(), st.booleans(), st.integers(min_value=-10**12, max_value=10**12),
                        st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=5),
                        st.dictionaries(st.sampled_from("xy"), st.integers(), max_size=2),
                        st.lists(st.integers(), max_size=2))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), json_values, max_size=4),
                min_size=1, max_size=8))
def test_field_types_agree_with_python_json(spark, records):
    import json

    from opsfabric.plans.exports import field_types
    from opsfabric.sources.pages import page_records

    body = json.dumps({"value": records})
    pages = spark.createDataFrame([("p1", 1, 200, body)], "page_url string, run_id long, status int, body string")
    got = {r["field"]: (r["type"], r["present"], r["non_null"])
           for r in field_types(page_records(pages, with_text=True)).collect()}

    def kind(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint"
        if isinstance(v, float):
            return "double"
        return {str: "string", dict: "struct", list: "array"}[type(v)]

    want = {}
    for key in {k for r in records for k in r}:
        values = [r[key] for r in records if key in r]
        kinds = {kind(v) for v in values} - {None}
        if not kinds:
            t = "null"
        elif kinds <= {"bigint", "double"}:
            t = "double" if "double" in kinds else "bigint"
        elif len(kinds) == 1:
            t = kinds.pop()
        else:
            t = "string"
        want[key] = (t, len(values), sum(v is not None for v in values))
    assert got == want
