"""The streaming jobs reach the batch jobs' results, with a stop and restart
between deliveries, late rows and re-sent rows included."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tarmac.plans import ingest
from tarmac.plans import weather as weather_plans
from tarmac.sources import store as st
from tarmac.sources.tables import AIRPORT_WEATHER, FLIGHT_INSERTS
from tarmac.streaming import feed as feed_stream
from tarmac.streaming import weather as weather_stream
from tests.test_ingest import FEED, STORED


def deliver(df, landing, tag):
    """Write ``df`` as one Parquet file and place it in the landing folder."""
    staging = tempfile.mkdtemp(prefix="tarmac-staging-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(staging + "/out")):
        if name.endswith(".parquet"):
            with open(os.path.join(staging, "out", name), "rb") as src, \
                    open(os.path.join(landing, f"{tag}-{name}"), "wb") as dst:
                dst.write(src.read())


def new_store(spark, folder):
    stored = spark.createDataFrame(STORED, "flight_id long, airline_id long, source string, destination string, "
                                           "departure_time timestamp_ntz, arrival_time timestamp_ntz, price string")
    path = os.path.join(folder, "flights")
    st.create_store(stored.withColumn("price", F.col("price").cast("decimal(10,2)")), path)
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_stream_with_restart_equals_batch_ingest(spark, scratch):
    feed = spark.createDataFrame(FEED, FLIGHT_INSERTS)
    airline_ids = spark.createDataFrame([(1,), (2,)], "airline_id long")
    batch = ingest.ingest_batches(spark, feed, new_store(spark, os.path.join(scratch, "batch")), airline_ids,
                                  os.path.join(scratch, "batch_quarantine"))
    want = rows(batch)

    work = os.path.join(scratch, "stream")
    landing = os.path.join(work, "landing")
    store = new_store(spark, work)
    # The second drop holds a row received before rows of the first (late).
    deliver(feed.where("batch_id = 1 AND received_at > '2026-03-01 08:00:00'"), landing, "d1")
    feed_stream.start(spark, landing, work, airline_ids).awaitTermination()
    deliver(feed.where("batch_id = 2 OR received_at <= '2026-03-01 08:00:00'"), landing, "d2")
    feed_stream.start(spark, landing, work, airline_ids).awaitTermination()
    got = feed_stream.apply(spark, work, store)
    assert rows(got) == want
    assert rows(feed_stream.apply(spark, work, store)) == want
    assert rows(spark.read.parquet(os.path.join(work, "quarantine"))) == rows(
        spark.read.parquet(os.path.join(scratch, "batch_quarantine")).select(*FLIGHT_INSERTS.fieldNames(), "reason"))


def test_applying_after_every_part_of_a_batch_ends_with_the_same_store(spark, scratch):
    feed = spark.createDataFrame(FEED, FLIGHT_INSERTS)
    airline_ids = spark.createDataFrame([(1,), (2,)], "airline_id long")
    want = rows(ingest.ingest_batches(spark, feed, new_store(spark, os.path.join(scratch, "batch")), airline_ids,
                                      os.path.join(scratch, "batch_quarantine")))
    work = os.path.join(scratch, "stream")
    store = new_store(spark, work)
    # Flight 304 is stored after the second part; the third brings the row that ties with it.
    for i, part in enumerate(["batch_id = 2", "batch_id = 1 and price != '350'", "price = '350'"]):
        deliver(feed.where(part), os.path.join(work, "landing"), f"d{i}")
        feed_stream.start(spark, os.path.join(work, "landing"), work, airline_ids).awaitTermination()
        got = rows(feed_stream.apply(spark, work, store))
        assert (304 in {r[0] for r in got}) == (i == 1)
    assert got == want == rows(ingest.appended_flights(spark, store))


def made_up_observations():
    """Observations made up for the test: two cities, half-hour grid, some
    received up to three days late, some re-sent whole."""
    out = []
    obs_id = 1
    start = dt.datetime(2026, 6, 1)
    for step in range(0, 6 * 48):
        observed = start + dt.timedelta(minutes=30 * step)
        for city, unit, base in (("Port Alder", "C", 12.0), (" port alder", "F", 54.0), ("Brookmere", "c", 20.5)):
            late = dt.timedelta(days=2, hours=20) if obs_id % 23 == 0 else dt.timedelta(minutes=5)
            temp = None if obs_id % 31 == 0 else base + (step % 7) * 0.5
            row = (obs_id, city, observed, observed + late, temp, unit, 90.0, 10.0, 8.0)
            out.append(row)
            if obs_id % 19 == 0:
                out.append(row[:3] + (observed + dt.timedelta(days=1),) + row[4:])
            obs_id += 1
    return out


def test_weather_stream_with_restart_equals_daily_summary(spark, scratch):
    obs = spark.createDataFrame(made_up_observations(), AIRPORT_WEATHER)
    want = rows(weather_plans.summarize_days(weather_plans.observation_keys(obs)))

    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "job")
    cut = dt.datetime(2026, 6, 4)
    for tag, part in (("d1", obs.where(F.col("received_at") < cut)), ("d2", obs.where(F.col("received_at") >= cut))):
        for i, piece in enumerate(part.orderBy("received_at").randomSplit([1.0, 1.0], seed=1)):
            deliver(piece.orderBy("received_at"), landing, f"{tag}-{i}")
        weather_stream.start(spark, landing, work).awaitTermination()
    got = rows(weather_stream.current(spark, work))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        for a, b in zip(g[4:], w[4:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_late_and_repeated_observations_count_after_a_restart(spark, scratch):
    made_up = made_up_observations()[:600]
    late = [(9001, "Brookmere", dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 6, 10, 9), 30.0, "C", 90.0, 10.0, 8.0),
            (9002, None, dt.datetime(2026, 6, 2, 9), dt.datetime(2027, 6, 2, 9), None, "C", 90.0, 10.0, 8.0)]
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for tag, part in (("a", made_up), ("b", [*late, *made_up[:5]]), ("c", late)):
        deliver(spark.createDataFrame(part, AIRPORT_WEATHER), landing, tag)
        weather_stream.start(spark, landing, work).awaitTermination()
    want = weather_plans.summarize_days(weather_plans.observation_keys(spark.createDataFrame([*made_up, *late], AIRPORT_WEATHER)))
    short = lambda df: sorted(((r["city_key"], r["day"], r["n_obs"], r["n_temp"], r["max_c"]) for r in df.collect()), key=repr)
    assert short(weather_stream.current(spark, work)) == short(want)
