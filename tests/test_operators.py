import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from opsfabric.functions.timestamps import calendar_days, iso_to_utc
from opsfabric.operators import profiling, regression
from opsfabric.operators.chains import order_chains
from opsfabric.operators.columns import normalize_names, require_columns
from opsfabric.operators.joins import bounded_broadcast
from opsfabric.operators.sequences import number_within_groups


def test_numbering_splits_heavy_groups_exactly(spark):
    rows = []
    # One hot case with many rows, ties in time and exact copies; a null-key
    # group that is also heavy; and light cases.
    for i in range(3000):
        rows.append(("HOT", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i // 3), i // 2))
    for i in range(400):
        rows.append((None, dt.datetime(2024, 2, 1) + dt.timedelta(seconds=i), 10_000 + i))
    for k in range(50):
        for i in range(k % 7 + 1):
            rows.append((f"C{k}", dt.datetime(2024, 3, 1) + dt.timedelta(hours=i), 20_000 + 10 * k + i))
    df = spark.createDataFrame(rows, "case string, t timestamp_ntz, id long").repartition(6)
    split = number_within_groups(df, "case", ["t", "id"], split_rows=100)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("case").orderBy("t", "id")))
    got = sorted((tuple(r) for r in split.select("case", "t", "id", "rn").collect()), key=repr)
    want = sorted((tuple(r) for r in plain.select("case", "t", "id", "rn").collect()), key=repr)
    assert got == want


def test_order_chains_handles_gaps_cycles_and_long_chains(spark):
    nodes = [(1, "a", "b"), (1, "b", "c"), (1, "c", None),          # whole chain
             (2, "x", "y"), (2, "y", "gone"), (2, "z", None),        # missing page after y
             (3, "p", "q"), (3, "q", "p"),                           # cycle without a start
             (4, "s", "t"), (4, "r", "t"), (4, "t", None)]           # two pages link to t
    nodes += [(5, f"n{i:03d}", f"n{i + 1:03d}" if i < 99 else None) for i in range(100)]
    df = spark.createDataFrame(nodes, "run long, url string, next string")
    got = {(r["run"], r["url"]): (r["chain_start"], r["hop"])
           for r in order_chains(df, "run", "url", "next").collect()}
    assert got[(1, "a")] == ("a", 0) and got[(1, "c")] == ("a", 2)
    assert got[(2, "y")] == ("x", 1) and got[(2, "z")] == ("z", 0)
    assert got[(3, "p")] == (None, None) and got[(3, "q")] == (None, None)
    assert got[(4, "t")] == ("r", 1) and got[(4, "s")] == ("s", 0)
    assert got[(5, "n099")] == ("n000", 99)
    assert len(got) == len(nodes)


def test_iso_timestamps_honour_offsets_and_fail_on_bad_text(spark):
    df = spark.createDataFrame([("2024-05-01T03:00:00+03:00",), ("2024-05-01T00:00:00Z",),
                                ("2024-05-01T00:00:00.250Z",), ("2024-05-01T00:00:00",), (None,)], "t string")
    got = [r[0] for r in df.select(iso_to_utc("t")).collect()]
    assert got == [dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1, 0, 0, 0, 250000),
                   dt.datetime(2024, 5, 1), None]
    bad = spark.createDataFrame([("2024-05-01T00:00:00Z",), ("yesterday",)], "t string")
    with pytest.raises(Exception, match="unparseable timestamp"):
        bad.select(iso_to_utc("t")).collect()
    for partial in ("2024-05", "2024", "2024-05-01"):
        with pytest.raises(Exception, match="unparseable timestamp"):
            spark.createDataFrame([(partial,)], "t string").select(iso_to_utc("t")).collect()


def test_calendar_days_count_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)),
                                (dt.datetime(2024, 1, 3, 8), dt.datetime(2024, 1, 1, 9)),
                                (dt.datetime(2024, 1, 3, 8), None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(calendar_days("a", "b")).collect()] == [1, -2, None]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (3.0,), (None,)], "x double")
    h = {r["bin"]: r for r in profiling.histogram(df, "x", 3).collect()}
    assert [h[k]["count"] for k in (1, 2, 3)] == [1, 1, 2]
    assert h[3]["upper"] == pytest.approx(3.0)
    constant = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    c = sorted(profiling.histogram(constant, "x", 30).collect())
    assert len(c) == 30 and sum(r["count"] for r in c) == 2
    assert c[0]["lower"] == 4.5 and c[-1]["upper"] == pytest.approx(5.5)


def test_kernel_density_matches_numpy_and_skips_degenerate_input(spark):
    values = [1.0, 2.0, 2.5, 4.0, 7.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(profiling.kernel_density(df, "x", 11).collect())
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 11)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r["density"] for r in got] == pytest.approx(list(want))
    assert profiling.kernel_density(df.limit(1), "x", 11).count() == 0
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert profiling.kernel_density(flat, "x", 11).count() == 0


def test_correlation_uses_complete_pairs_and_is_null_without_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.1, 1.0), (3.0, None, 1.0), (4.0, 8.0, 1.0)],
                               "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef([1.0, 2.0, 4.0], [2.0, 4.1, 8.0])[0, 1]
    assert got[("a", "b")] == pytest.approx(want) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None


def test_least_squares_fit(spark):
    line = spark.createDataFrame([(float(x), 3.0 + 2.0 * x) for x in range(10)], "x double, y double")
    fit = regression.fit_least_squares(line, ["x"], "y")
    assert fit.intercept == pytest.approx(3.0) and fit.coefficients[0] == pytest.approx(2.0)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    fit = regression.fit_least_squares(constant, ["x"], "y")
    assert fit.coefficients == (0.0,) and fit.intercept == pytest.approx(3.0)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 2))
    y = 1.5 + x @ np.array([0.5, -2.0]) + rng.normal(scale=0.1, size=50)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = regression.fit_least_squares(df, ["a", "b"], "y")
    want = np.linalg.lstsq(np.column_stack([np.ones(50), x]), y, rcond=None)[0]
    assert [fit.intercept, *fit.coefficients] == pytest.approx(list(want))
    with pytest.raises(ValueError, match="empty training set"):
        regression.fit_least_squares(df.where("a > 100"), ["a"], "y")


def test_split_is_the_same_under_any_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "entry_no")
    a = {r[0]: r[1] for r in df.repartition(7).select("entry_no", regression.is_test_row("entry_no")).collect()}
    b = {r[0]: r[1] for r in df.coalesce(1).select("entry_no", regression.is_test_row("entry_no")).collect()}
    assert a == b and 0.2 < sum(a.values()) / len(a) < 0.4


def test_null_feature_fails(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 3.0)], "entry_no long, y double")
    with pytest.raises(Exception, match="null value in features"):
        regression.select_features(df, ["entry_no"], "y").collect()


def test_column_guards_fail_before_any_job(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError, match="both become"):
        normalize_names(df)
    ledger = spark.createDataFrame([(1, 2.0)], "entry_no long, due_date double")
    with pytest.raises(KeyError, match="closed_by_amount"):
        require_columns(ledger, "closed_by_amount", ["posting_date"])
    with pytest.raises(KeyError, match="posting_date, document_date"):
        require_columns(ledger.withColumn("closed_by_amount", F.lit(1.0)), "closed_by_amount",
                        ["posting_date", "due_date", "document_date"])


def test_bounded_broadcast_falls_back_above_the_limit(spark):
    small = spark.range(5)
    assert "broadcast" in str(bounded_broadcast(small, 10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(bounded_broadcast(small, 2)._jdf.queryExecution().logical()).lower()


def test_left_join_spread_equals_a_left_join(spark):
    from opsfabric.operators.joins import left_join_spread

    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")], "k long, lv string")
    right = spark.createDataFrame([(1, i) for i in range(500)] + [(3, 7), (9, 9), (None, 0)], "rk long, rv long")
    want = sorted(map(tuple, left.join(right, left.k == right.rk, "left").collect()), key=repr)
    for materialize in (False, True):
        got = sorted(map(tuple, left_join_spread(left, right, "k", "rk", materialize).collect()), key=repr)
        assert got == want
    with pytest.raises(ValueError, match="both sides"):
        left_join_spread(left, left, "k", "k")
