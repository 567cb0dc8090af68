"""The hot-group-safe window operators agree with plain SQL windows.

The input has one group holding most rows (the skew the operators exist
for), a NULL group key, NULL order values and many ties; a tiny range width
forces the multi-range numbering paths to run.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import windows as win


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for i in range(1, 1201):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if i % 17 == 0 else rng.choice([10, 20, 20, 30, 40, 50])
        ts = None if i % 29 == 0 else rng.randint(0, 40)
        data.append((i, key, value, ts))
    return spark.createDataFrame(data, "id long, k string, v long, t long")


def test_rank_desc(rows):
    got = win.rank_desc(rows, "k", "v", "r").select("id", "r")
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    want = rows.select("id", F.rank().over(w).alias("r"))
    assert sorted_rows(got) == sorted_rows(want)


@pytest.mark.parametrize("order", ["t", "v"])
def test_running_sum_shares_totals_among_ties(rows, order):
    got = win.running_sum(rows, "k", order, "v", "s").select("id", "s")
    # A row whose order value is NULL is at or before no other row, so it is
    # sorted last here, where it falls in no other row's frame.
    w = (Window.partitionBy("k").orderBy(F.col(order).asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = rows.select("id", F.when(F.col(order).isNotNull(), F.sum("v").over(w)).alias("s"))
    assert sorted_rows(got) == sorted_rows(want)


@pytest.mark.parametrize("width", [7, 1 << 20])
def test_group_number_desc(rows, width):
    got = win.group_number_desc(rows, "k", "id", "n", range_width=width).select("id", "n")
    want = rows.select("id", F.row_number().over(Window.partitionBy("k").orderBy(F.col("id").desc())).alias("n"))
    assert sorted_rows(got) == sorted_rows(want)


def test_surplus_copies(rows):
    keys = ["k", "v"]
    got_last = win.surplus_copies_keep_max(rows, keys, "id", "n", range_width=11).select("id", "n")
    w = Window.partitionBy(*keys).orderBy(F.col("id").desc())
    numbered = rows.select("id", F.row_number().over(w).alias("n"))
    assert sorted_rows(got_last) == sorted_rows(numbered.where("n > 1"))
    got_first = win.surplus_copies_keep_min(rows, keys, "id").select("id")
    w_first = Window.partitionBy(*keys).orderBy("id")
    firsts = rows.select("id", F.row_number().over(w_first).alias("n"))
    assert sorted_rows(got_first) == sorted_rows(firsts.where("n > 1").select("id"))
    kept = win.with_first_copy(rows, keys, "id").where("id = _first").select("id")
    assert sorted_rows(kept) == sorted_rows(firsts.where("n = 1").select("id"))


def test_top_one_per_group(rows):
    got = win.top_one_per_group(rows, "k", "v", "id").select("k", "id", "v")
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last(), "id")
    want = rows.select("k", "id", "v", F.row_number().over(w).alias("n")).where("n = 1").drop("n")
    assert sorted_rows(got) == sorted_rows(want)


def test_running_product(spark, rows):
    ts_rows = rows.where(F.col("t").isNotNull()).select(
        "id", "k", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz").alias("ts"),
        (F.lit(1.0) + F.col("id") % 3 / 10.0).alias("f"))
    got = win.running_product(ts_rows, "k", "ts", "id", F.col("f"), "p", range_micros=4 * 3_600_000_000)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = ts_rows.select("id", F.product("f").over(w).alias("p"))
    got_map = {r["id"]: r["p"] for r in got.select("id", "p").collect()}
    want_map = {r["id"]: r["p"] for r in want.collect()}
    assert got_map.keys() == want_map.keys()
    for i, p in want_map.items():
        assert got_map[i] == pytest.approx(p, rel=1e-12)
