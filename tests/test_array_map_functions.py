"""Array and map expressions against Python list and dict semantics, on
seeded random lists over a small alphabet (so repeats are common) plus NULL
arrays, empty arrays and NULL elements."""

import random

import pytest
from pyspark.sql import functions as F

from tarmac.functions import arrays as arr
from tarmac.functions import maps as mp

# Tag values, grids and fee maps below are made up for the test.
ALPHABET = ["bag", "meal", "wifi", "seat", "lounge", "xl", None]


def random_lists(n=300, seed=11):
    rng = random.Random(seed)
    out = [None, [], [None], ["bag"], ["bag", "bag"], [None, "bag", None, "bag"]]
    for _ in range(n):
        out.append([rng.choice(ALPHABET) for _ in range(rng.randint(0, 7))])
    return out


LISTS = random_lists()


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LISTS)], "id int, a array<string>")


def column(df, expr):
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


def py_get(a, pos):
    if a is None:
        return None
    try:
        return a[pos]
    except IndexError:
        return None


def test_element_and_slice(lists):
    for pos in (0, 1, -1, -2, 9):
        assert column(lists, arr.element("a", pos)) == [py_get(a, pos) for a in LISTS]
    assert column(lists, arr.get_slice("a", 1, 3)) == [None if a is None else a[1:3] for a in LISTS]


def test_insert_and_set(lists):
    def py_insert(a):
        if a is None:
            return None
        b = list(a)
        b.insert(1, "hub")
        return b

    def py_set(a):
        if a is None:
            return None
        b = list(a)
        if len(b) > 1:
            b[1] = "hub"
        return b
    assert column(lists, arr.insert_at("a", 1, F.lit("hub"))) == [py_insert(a) for a in LISTS]
    assert column(lists, arr.insert_at("a", 1, F.lit("hub"), replace=True)) == [py_set(a) for a in LISTS]


def test_remove_first(lists):
    def py_remove(a):
        if a is None:
            return None
        b = list(a)
        if "bag" in b:
            b.remove("bag")
        return b
    assert column(lists, arr.remove_first("a", F.lit("bag"))) == [py_remove(a) for a in LISTS]


def test_pop_and_clear(lists):
    popped, rest = arr.pop_at("a")
    got = [tuple(r) for r in lists.orderBy("id").select(popped, rest, arr.cleared("a")).collect()]
    want = [(None, None, None) if a is None else (a[-1] if a else None, a[:-1], []) for a in LISTS]
    assert got == want


def test_search(lists):
    assert column(lists, arr.count_equal("a", F.lit("bag"))) == [
        None if a is None else a.count("bag") for a in LISTS]
    assert column(lists, arr.contains_value("a", F.lit("meal"))) == [
        None if a is None else "meal" in a for a in LISTS]

    def py_from(a, start=2):
        if a is None:
            return None
        return next((i for i in range(start, len(a)) if a[i] == "bag"), -1)
    assert column(lists, arr.position_from("a", F.lit("bag"), 2)) == [py_from(a) for a in LISTS]


def test_sort_by_length_is_stable(lists):
    def py_sort(a):
        if a is None:
            return None
        return sorted(a, key=lambda x: (x is None, len(x) if x is not None else 0))
    assert column(lists, arr.sort_values("a", key="length")) == [py_sort(a) for a in LISTS]


def test_extend_and_zip(spark):
    rows = [(1, ["a", "b"], ["x"]), (2, None, ["x"]), (3, ["a"], None), (4, [], ["x", "y"]),
            (5, ["a", None, "c"], ["x", "y"])]
    df = spark.createDataFrame(rows, "id int, a array<string>, b array<string>")
    assert column(df, arr.extend("a", "b")) == [["a", "b", "x"], None, ["a"], ["x", "y"], ["a", None, "c", "x", "y"]]
    zipped = column(df, arr.zip_to_shorter("a", "b"))
    assert [None if z is None else [(r[0], r[1]) for r in z] for z in zipped] == [
        [("a", "x")], None, None, [], [("a", "x"), (None, "y")]]


GRIDS = [None, [], [[1, 2, 3], [4, 5, 6]], [[1, 2, 3], [4, 5]], [[0, None, 25], [30, 0, 0]], [[], [1]],
         [[7]], [None, [3, 21]]]


@pytest.fixture(scope="module")
def grids(spark):
    return spark.createDataFrame([(i, g) for i, g in enumerate(GRIDS)], "id int, g array<array<bigint>>")


def test_grid_reductions(grids):
    def nn(r):
        return [x for x in (r or []) if x is not None]
    assert column(grids, arr.row_sums("g")) == [None if g is None else [sum(nn(r)) for r in g] for g in GRIDS]
    assert column(grids, arr.row_max("g")) == [
        None if g is None else [max(nn(r)) if r is not None and nn(r) else None for r in g] for g in GRIDS]
    assert column(grids, arr.total("g")) == [None if g is None else sum(sum(nn(r)) for r in g) for g in GRIDS]
    assert column(grids, arr.flatten_rows("g")) == [
        None if g is None else [x for r in g for x in (r or [])] for g in GRIDS]


def test_transpose_cuts_to_shortest_row(grids):
    def py_t(g):
        if g is None:
            return None
        if not g:
            return []
        m = min(len(r or []) for r in g)
        return [[(r or [None] * m)[j] if r is not None else None for r in g] for j in range(m)]
    assert column(grids, arr.transpose("g")) == [py_t(g) for g in GRIDS]


MAPS = [None, {}, {"bag": 10}, {"bag": None, "seat": 5}, {"change": 7, "meal": 3}, {"lounge": 1, "wifi": None}]


@pytest.fixture(scope="module")
def maps(spark):
    return spark.createDataFrame([(i, m) for i, m in enumerate(MAPS)], "id int, m map<string,bigint>")


def test_map_edits(maps):
    update = {"bag": 2500, "lounge": 4000}
    assert column(maps, mp.upsert("m", update)) == [None if m is None else {**m, **update} for m in MAPS]
    assert column(maps, mp.drop_key("m", "change")) == [
        None if m is None else {k: v for k, v in m.items() if k != "change"} for m in MAPS]
    assert column(maps, mp.sum_values("m")) == [
        None if m is None else sum(v for v in m.values() if v is not None) for m in MAPS]
    assert column(maps, mp.sorted_keys("m")) == [None if m is None else sorted(m) for m in MAPS]
    assert column(maps, mp.values_by_sorted_key("m")) == [
        None if m is None else [m[k] for k in sorted(m)] for m in MAPS]
