"""Relational operators on small rows made up for the test, with NULL keys,
repeats and empty inputs, against plain-Python answers."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import relational as rel

ROWS = [(1, "a", "bag", 10), (1, "a", "meal", 20), (1, "b", "wifi", None), (2, "a", "bag", 20),
        (2, None, "bag", 30), (3, None, None, 30), (None, "c", "meal", 40), (None, "c", "wifi", 40),
        (None, "c", "bag", 50)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "k long, g string, item string, v long")


def test_groups_containing_all(df):
    got = {r["k"] for r in rel.groups_containing_all(df, "k", "item", ["bag", "meal", "wifi"]).collect()}
    items = {}
    for k, _, item, _ in ROWS:
        items.setdefault(k, set()).add(item)
    assert got == {k for k, s in items.items() if {"bag", "meal", "wifi"} <= s}
    assert {r["k"] for r in rel.groups_containing_all(df, "k", "item", []).collect()} == set(items)


def test_flag_membership_ignores_null_lookup_keys(spark, df):
    lookup = spark.createDataFrame([(1,), (None,), (1,)], "k long")
    got = {(r["k"], r["hit"]) for r in rel.flag_membership(df.select("k").distinct(), lookup, "k", "hit").collect()}
    assert got == {(1, True), (2, False), (3, False), (None, False)}


def test_nth_largest_counts_repeats(spark, df):
    assert [r[0] for r in rel.nth_largest(df, "v", 2).collect()] == [40]
    assert [r[0] for r in rel.nth_largest(df, "v", 3).collect()] == [40]
    assert rel.nth_largest(df, "v", 9).collect() == []


def test_percent_share_adds_to_100(df):
    got = {r["g"]: (r["n_rows"], r["pct"]) for r in rel.percent_share(df, "g").collect()}
    assert got["a"][0] == 3 and got[None][0] == 2 and got["c"][0] == 3
    assert sum(p for _, p in got.values()) == pytest.approx(100.0)


def test_collect_distinct_sorted(df):
    got = {r["k"]: (r["values"], r["n_values"])
           for r in rel.collect_distinct_sorted(df.where(F.col("item").isNotNull()), "k", "item").collect()}
    assert got == {1: (["bag", "meal", "wifi"], 3), 2: (["bag"], 1), None: (["bag", "meal", "wifi"], 3)}


def test_global_summary_and_mean_filter(df):
    row = rel.global_summary(df, "v").first()
    values = [v for *_, v in ROWS if v is not None]
    assert (row["n_rows"], row["n_priced"], row["total_price"], row["max_price"]) == (
        len(ROWS), len(values), sum(values), max(values))
    assert row["avg_price"] == pytest.approx(sum(values) / len(values))
    above = {r["v"] for r in rel.above_global_mean(df, "v").collect()}
    assert above == {v for v in values if v > sum(values) / len(values)}


def test_join_dimension_broadcasts_only_small_sides(spark, df):
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    small = rel.join_dimension(df, dim, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["k"], r["name"]) for r in small.collect()) == [(1, "one")] * 3 + [(2, "two")] * 2
    forced = rel.join_dimension(df, dim, "k", max_rows=1)
    assert sorted((r["k"], r["name"]) for r in forced.collect()) == [(1, "one")] * 3 + [(2, "two")] * 2
    assert not rel.fits_broadcast(dim, max_rows=10, max_bytes=8)


def test_set_algebra_treats_null_as_a_value(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",), ("x",)], "c string")
    b = spark.createDataFrame([(None,), ("y",), ("z",)], "c string")
    assert sorted(rel.intersect_distinct(a, b).collect(), key=repr) == sorted([(None,), ("y",)], key=repr)
    assert [tuple(r) for r in rel.except_distinct(a, b).collect()] == [("x",)]
    assert rel.union_all(a, b).count() == 7


def test_spread_only_when_the_scan_is_narrow(spark):
    narrow = spark.range(0, 100, numPartitions=1)
    wide = spark.range(0, 100, numPartitions=16)
    assert rel.spread(narrow, 8).rdd.getNumPartitions() == 8
    assert rel.spread(wide, 8) is wide
    assert sorted(r[0] for r in rel.spread(narrow, 8).collect()) == list(range(100))


def test_measured_size_counts_text_bytes(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "é")], "k long, s string")
    assert rel.measured_size(df, 10) == (3, 3 * rel.FIXED_VALUE_BYTES + 2 + 2)
    assert rel.measured_size(df, 1)[0] == 2
