"""The operators over time, and whole-table numbering, against plain searches.

Spans are short and one key holds most rows, so that states are carried between spans; NULLs and ties are frequent.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import timelines, windows

START = dt.datetime(2026, 3, 1)
HOUR = 3_600_000_000


def moment(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def draw():
    rng = random.Random(8)
    return rng, lambda: rng.choice(["hot"] * 6 + ["a", "b", None]), lambda: rng.choice([None] + [i / 2 for i in range(60)])


@pytest.mark.parametrize("span", [2 * HOUR, 10_000 * HOUR])
def test_as_of_finds_the_latest_value(spark, draw, span):
    rng, key, hours = draw
    asked = [(key(), moment(hours())) for _ in range(150)] + [("alone", moment(1)), ("hot", moment(-500)), ("hot", moment(900))]
    known = [(key(), moment(hours()), (i, rng.choice([None, i]))) for i in range(60)]
    known += known[:9]
    history = spark.createDataFrame(known, "k string, at timestamp_ntz, value struct<id:int,read:int>")
    found = timelines.as_of(spark.createDataFrame(asked, "k string, at timestamp_ntz"), history, "k", "at", "value", span).collect()
    want = {}
    for k, at in asked:
        if k is not None and at is not None:
            past = [(t, v[0], v) for name, t, v in known if name == k and t is not None and t <= at]
            want[k, at] = max(past, key=lambda p: p[:2])[2] if past else None
    assert {(r.k, r.at): r.value and tuple(r.value) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("span", [3 * HOUR, 10_000 * HOUR])
def test_most_at_once_counts_every_moment(spark, draw, span):
    _, key, hours = draw
    rows = [(key(), moment(hours()), moment(hours())) for _ in range(300)] + [("touching", moment(0), moment(1)), ("touching", moment(1), moment(2))]
    found = timelines.most_at_once(spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz"), "k", "a", "b", span).collect()
    want = {}
    for k in {r[0] for r in rows}:
        own = [(a, b) for name, a, b in rows if name == k and a is not None and b is not None and a < b]
        if own:
            held = {at: sum(a <= at < b for a, b in own) for at, _ in own}
            peak = max(held.values())
            want[k] = (len(own), peak, min(at for at, n in held.items() if n == peak))
    assert {r.k: tuple(r)[1:] for r in found} == want


@pytest.mark.parametrize("n_spans", [2, 5])
def test_least_within_looks_at_every_offer(spark, draw, n_spans):
    rng, key, _ = draw
    at = lambda: rng.choice([None] + list(range(-20, 120)))
    asked = [(key(), at()) for _ in range(300)] + [("alone", 3), ("hot", -500), ("hot", 900)]
    offers = [(key(), at(), rng.choice([None, 1, 1, 2, 3, 9])) for _ in range(150)]
    found = timelines.least_within(spark.createDataFrame(asked, "k string, at long"), spark.createDataFrame(offers, "k string, at long, v int"),
                                   "k", "at", "v", 7, n_spans).collect()
    want = {}
    for k, t in asked:
        held = [v for name, u, v in offers if None not in (k, t, u, v) and name == k and t <= u <= t + 7 * n_spans]
        if held:
            want[k, t] = min(held)
    assert {(r.k, r.at): r.v for r in found} == want and len(found) == len(want)


def test_least_within_keeps_every_row_that_is_asked_for(spark):
    asked = [(1, "a", 0), (1, "a", 0), (2, "a", 0), (3, "a", 13), (4, "a", 14), (5, "b", 5), (6, None, 5), (7, "a", None), (None, "a", -14), (8, "a", -15)]
    offers = [("a", 0, 5), ("a", 14, 4), ("a", 14, 4), ("a", 27, 3), ("a", 28, 2), (None, 5, 1), ("a", None, 1), ("b", 6, None)]
    found = timelines.least_within(spark.createDataFrame(asked, "id int, k string, at long"), spark.createDataFrame(offers, "k string, at long, v int"),
                                   "k", "at", "v", 7, 2, keep=["id"])
    assert found.columns == ["k", "at", "id", "v"]
    assert sorted(((r.id, r.v) for r in found.collect()), key=repr) == sorted(
        [(1, 4), (1, 4), (2, 4), (3, 3), (4, 2), (5, None), (None, 5), (8, None)], key=repr)


@pytest.mark.parametrize("span", [3 * HOUR, 10_000 * HOUR])
def test_clashes_equal_a_comparison_of_all_pairs(spark, draw, span):
    rng, key, hours = draw
    rows = [(i, key(), moment(a := hours()), moment(None if a is None else a + rng.choice([-1, 0, 0.5, 1, 4]))) for i in range(200)]
    rows += [(900, "touching", moment(0), moment(1)), (901, "touching", moment(1), moment(2)), (902, "b", moment(3), None)]
    found = timelines.clashes(spark.createDataFrame(rows, "id int, k string, a timestamp_ntz, b timestamp_ntz"), "k", "a", "b", span)
    real = [r for r in rows if None not in r and r[2] < r[3]]
    want = {i: n for i, k, a, b in real if (n := sum(k == l and a < d and c < b for _, l, c, d in real) - 1)}
    assert {r.id: r.n_clashes for r in found.collect()} == want and found.columns == ["id", "k", "a", "b", "n_clashes"]


def test_earliest_arrivals_equal_a_search_over_all_links(spark):
    rng = random.Random(9)
    places = [f"p{i}" for i in range(12)] + [None]
    links = [(i, rng.choice(places), rng.choice(places), moment(t := rng.randint(0, 90)), moment(t + rng.choice([-1, 0, 1, 1, 2, 9]))) for i in range(250)]
    links += [(900, "p1", "far", None, moment(3)), (901, "nowhere", "p2", moment(0), moment(1)), (902, "p0", "p0", moment(5), moment(6))]
    reached = {"p0": moment(4)}
    while True:  # relax every link until nothing changes
        better = dict(reached)
        for _, a, b, leaves, arrives in links:
            if a in reached and b is not None and leaves and leaves < arrives and leaves >= reached[a]:
                better[b] = min(better.get(b, arrives), arrives)
        if better == reached:
            break
        reached = better
    want = {(place, at, min(i for i, a, b, leaves, arrives in links
                            if b == place and arrives == at and a in reached and leaves and reached[a] <= leaves < arrives))
            for place, at in reached.items() if place != "p0"}
    table = spark.createDataFrame(links, "link_id long, origin string, target string, leaves timestamp_ntz, arrives timestamp_ntz")
    ready = F.lit(str(moment(4))).cast("timestamp_ntz")
    assert {tuple(r) for r in timelines.earliest_arrivals(table, "p0", ready).collect()} == want
    assert timelines.earliest_arrivals(table, "unknown", ready).collect() == []


def test_rows_are_numbered_without_gaps(spark):
    rows = [(i, None if i % 7 == 0 else i % 3) for i in range(500)]
    random.Random(1).shuffle(rows)
    found = windows.number_rows(spark.createDataFrame(rows, "id int, v int"), [F.col("v").asc_nulls_last(), F.desc("id")], "n")
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, -r[0]))
    assert [(r.id, r.v) for r in sorted(found.collect(), key=lambda r: r.n)] == want
    assert sorted(r.n for r in found.collect()) == list(range(1, 501))
    assert windows.number_rows(spark.createDataFrame([], "id int"), [F.col("id")]).collect() == []
