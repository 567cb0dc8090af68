"""Batch ingest and upsert of the raw insert feed, on a small made-up feed
that exercises each validity rule, version choice, ties and re-sends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import ingest
from tarmac.sources import store as st
from tarmac.sources.tables import FLIGHT_INSERTS

T1 = dt.datetime(2026, 3, 1, 8, 0)
T2 = dt.datetime(2026, 3, 1, 9, 0)
T3 = dt.datetime(2026, 3, 2, 8, 0)
DEP, ARR = "2026-04-01 10:00:00", "2026-04-01 12:30:00"

# Feed rows, made up for the test:
# (batch_id, received_at, flight_id, airline_id, source, destination, departure, arrival, price)
FEED = [
    (1, T1, 200, 1, "alder", "brook", DEP, ARR, "600"),            # new flight, earliest version
    (1, T2, 200, 1, "alder", "brook", DEP, ARR, "600"),            # exact re-send: counts once
    (2, T3, 200, 1, "alder", "brook", DEP, ARR, "700"),            # later version of 200
    (1, T1, 100, 2, "alder", "cove", DEP, ARR, "450"),             # flight already stored
    (1, T1, 300, 9, "alder", "cove", DEP, ARR, "450"),             # unknown airline
    (1, T1, 301, 1, "alder", "cove", "2026-02-31 10:00:00", ARR, "450"),  # impossible date
    (1, T1, 302, 1, "alder", "cove", DEP, ARR, "1,200"),           # thousands comma
    (1, T1, 303, 1, "alder", "cove", DEP, ARR, " 750.50 "),        # padded price: valid
    (1, T1, 304, 1, "alder", "cove", DEP, ARR, "300"),             # differing rows tied earliest
    (1, T1, 304, 1, "alder", "cove", DEP, ARR, "350"),
    (2, T3, 305, 2, "Cove ", "alder", DEP, None, "0"),             # no arrival: valid, text kept
    (1, T1, None, 1, "alder", "cove", DEP, ARR, "100"),            # no flight id
    (2, T3, 306, 1, "x" * 51, "cove", DEP, ARR, "100"),            # source too wide
    (1, T1, 307, 1, "alder", "cove", "2026-04-01 24:00:00", ARR, "100"),  # hour 24
    (1, T1, 308, 1, "alder", "cove", DEP, ARR, "12.345"),          # three decimals
    (1, T1, 309, 1, "alder", "cove", DEP, "2026/04/01 12:00:00", "100"),  # malformed arrival
]
STORED = [(100, 2, "alder", "cove", dt.datetime(2026, 1, 5, 7, 0), dt.datetime(2026, 1, 5, 9, 0), "450.00"),
          (101, 1, "brook", "alder", dt.datetime(2026, 1, 6, 7, 0), None, "99.99")]


@pytest.fixture()
def setup(spark, scratch):
    feed = spark.createDataFrame(FEED, FLIGHT_INSERTS)
    stored = spark.createDataFrame(STORED, "flight_id long, airline_id long, source string, destination string, "
                                           "departure_time timestamp_ntz, arrival_time timestamp_ntz, price string")
    store = os.path.join(scratch, "flights")
    st.create_store(stored.withColumn("price", F.col("price").cast("decimal(10,2)")), store)
    airline_ids = spark.createDataFrame([(1,), (2,)], "airline_id long")
    return feed, store, airline_ids, os.path.join(scratch, "quarantine")


def as_dict(df):
    return {r["flight_id"]: r.asDict() for r in df.collect()}


def test_ingest_appends_each_valid_new_flight_once(spark, setup):
    feed, store, airline_ids, quarantine = setup
    got = as_dict(ingest.ingest_batches(spark, feed, store, airline_ids, quarantine))
    assert set(got) == {200, 303, 305}
    assert str(got[200]["price"]) == "600.00"
    assert str(got[303]["price"]) == "750.50"
    assert got[305]["source"] == "Cove " and got[305]["arrival_time"] is None
    assert got[200]["departure_time"] == dt.datetime(2026, 4, 1, 10, 0)

    reasons = {(r["flight_id"], r["reason"]) for r in spark.read.parquet(quarantine).collect()}
    for flight_id, reason in [(100, "existing_flight"), (300, "unknown_airline"), (301, "bad_departure_time"),
                              (302, "bad_price"), (304, "conflicting_tie"), (None, "null_flight_id"),
                              (306, "wide_source"), (307, "bad_departure_time"), (308, "bad_price"),
                              (309, "bad_arrival_time"), (200, "repeat"), (200, "later_version")]:
        assert (flight_id, reason) in reasons
    stored_ids = {r["flight_id"] for r in st.read_store(spark, store).collect()}
    assert stored_ids == {100, 101, 200, 303, 305}


def test_ingest_is_idempotent_and_applies_batches_once(spark, setup):
    feed, store, airline_ids, quarantine = setup
    first = as_dict(ingest.ingest_batches(spark, feed.where("batch_id = 1"), store, airline_ids, quarantine))
    assert set(first) == {200, 303}
    both = as_dict(ingest.ingest_batches(spark, feed, store, airline_ids, quarantine))
    again = as_dict(ingest.ingest_batches(spark, feed, store, airline_ids, quarantine))
    assert set(both) == set(again) == {200, 303, 305}
    assert both == again
    assert st.read_store(spark, store).count() == 5


def test_upsert_latest_valid_version_wins(spark, setup):
    feed, store, airline_ids, quarantine = setup
    merged = as_dict(ingest.upsert_batches(spark, feed, store, airline_ids, quarantine))
    assert set(merged) == {100, 101, 200, 303, 304, 305}
    assert str(merged[200]["price"]) == "700.00"
    assert str(merged[100]["price"]) == "450.00" and merged[100]["departure_time"] == dt.datetime(2026, 4, 1, 10)
    assert merged[101]["arrival_time"] is None and str(merged[101]["price"]) == "99.99"
    assert str(merged[304]["price"]) in {"300.00", "350.00"}
    rerun = as_dict(ingest.upsert_batches(spark, feed, store, airline_ids, quarantine))
    assert rerun == merged


def test_one_run_equals_a_run_per_batch(spark, setup, scratch):
    feed, store, airline_ids, quarantine = setup
    # Made up: batch 2 has one more row of flight 304, whose earliest rows conflict in batch 1; batch 0 has a stored flight.
    more = spark.createDataFrame([(2, T3, 304, 1, "alder", "cove", DEP, ARR, "310"),
                                  (0, T1, 100, 1, "alder", "cove", DEP, ARR, "1")], FLIGHT_INSERTS)
    feed = feed.unionByName(more)
    other = os.path.join(scratch, "together")
    st.create_store(st.read_store(spark, store), other)
    for batch in (0, 1, 2):
        ingest.ingest_batches(spark, feed.where(F.col("batch_id") == batch), store, airline_ids, quarantine)
    ingest.ingest_batches(spark, feed, other, airline_ids, quarantine + "_together")
    stored = as_dict(st.read_store(spark, store))
    assert stored == as_dict(st.read_store(spark, other))
    assert set(stored) == {100, 101, 200, 303, 305} and str(stored[100]["price"]) == "450.00"


def test_an_old_batch_applied_again_changes_nothing(spark, setup):
    feed, store, airline_ids, quarantine = setup
    prices = []
    for batch in (1, 2, 1):
        merged = ingest.upsert_batches(spark, feed.where(F.col("batch_id") == batch), store, airline_ids, quarantine)
        prices.append(str(as_dict(merged)[200]["price"]))
    assert prices == ["600.00", "700.00", "700.00"]


def test_a_failed_replacement_leaves_the_table(spark, setup):
    _, store, _, _ = setup
    before = as_dict(st.read_store(spark, store))
    broken = st.read_store(spark, store, with_load=True).withColumn("price", F.raise_error(F.lit("lost")).cast("decimal(10,2)"))
    with pytest.raises(Exception, match="lost"):
        st.replace_store(broken, store)
    assert as_dict(st.read_store(spark, store)) == before


def test_append_batches_keeps_every_row(spark, scratch):
    # Flight rows made up for the test, one of them repeated.
    rows = [(1, 1, "a", "b", dt.datetime(2026, 1, 1, 10), None, "10.50"),
            (2, None, None, "b", None, dt.datetime(2026, 1, 1, 12), None),
            (1, 1, "a", "b", dt.datetime(2026, 1, 1, 10), None, "10.50")]
    df = spark.createDataFrame(rows, "flight_id long, airline_id long, source string, destination string, "
                                     "departure_time timestamp_ntz, arrival_time timestamp_ntz, price string")
    first, second = df.where("flight_id = 2"), df
    stored = ingest.append_flight_batches(spark, [first, second], os.path.join(scratch, "appended"))
    assert stored.dtypes[-1] == ("price", "decimal(10,2)")

    def typed(batch):
        return [tuple(r) for r in batch.withColumn("price", F.col("price").cast("decimal(10,2)")).collect()]
    assert sorted((tuple(r) for r in stored.collect()), key=repr) == sorted(typed(first) + typed(second), key=repr)
