"""The log of what the insert feed changes about each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir
from tarmac.sources import feed as fd
from tarmac.sources.tables import read_table

LOGGED = ["departure_time", "arrival_time", "price"]


def changes_by_feed(feed: DataFrame, flights: DataFrame, airline_ids: DataFrame) -> DataFrame:
    """One row per feed position that changes a flight's times or price, with the values before and after.

    A flight starts from its stored row or, without one, from its first valid feed
    row.  Differing rows of one flight at one position are ruled out first, equal
    ones count once.  A flight's state at the end of a batch is carried into its
    next batch, and so is its number of changes; the windows over single positions
    stay within a batch, however often one flight is sent.
    """
    checkpoint_dir(feed.sparkSession)
    state = F.struct(F.col("dep_ts").alias("departure_time"), F.col("arr_ts").alias("arrival_time"), F.col("price_dec").alias("price"))
    valid = fd.classify(feed, airline_ids).where("reason is null")
    sent = (valid.groupBy("flight_id", "batch_id", "received_at").agg(F.min(state).alias("new"), F.max(state).alias("other"))
            .where(F.col("new").eqNullSafe(F.col("other"))).drop("other"))
    stored = flights.select("flight_id", F.struct(*LOGGED).alias("stored"))
    per_batch = sent.groupBy("flight_id", "batch_id").agg(F.max_by("new", "received_at").alias("last"))
    by_batch = Window.partitionBy("flight_id").orderBy("batch_id")
    carried = per_batch.withColumn("before", F.lag("last").over(by_batch)).join(stored, "flight_id", "left").select(
        "flight_id", "batch_id", F.coalesce("before", "stored").alias("before"))
    in_batch = Window.partitionBy("flight_id", "batch_id").orderBy("received_at")
    old = F.coalesce(F.lag("new").over(in_batch), "before")
    changed = (sent.join(carried, ["flight_id", "batch_id"]).withColumn("old", old)
               .where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).drop("before").checkpoint())
    earlier = by_batch.rowsBetween(Window.unboundedPreceding, -1)
    counts = changed.groupBy("flight_id", "batch_id").agg(F.count(F.lit(1)).alias("n")).select(
        "flight_id", "batch_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.row_number().over(in_batch)
    return changed.join(counts, ["flight_id", "batch_id"]).select(
        "flight_id", number.alias("change_no"), "batch_id", "received_at",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in LOGGED for side in ("old", "new")])


def fare_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of price or times that the stored feed makes to a flight."""
    return changes_by_feed(*[read_table(spark, tables_dir, name) for name in ("flight_inserts", "flights", "airlines")])


_TIME = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
FARE_CHANGE_LOG_SQL = f"""
WITH p AS (
  SELECT flight_id, batch_id, received_at, arrival_time AS sent_arrival, {_TIME.format("departure_time")} AS a, {_TIME.format("arrival_time")} AS b,
         CASE WHEN regexp_full_match(trim(price), '-?[0-9]+([.][0-9]{{1,2}})?') THEN try_cast(trim(price) AS DECIMAL(10,2)) END AS c
  FROM flight_inserts
  WHERE flight_id IS NOT NULL AND airline_id IN (SELECT airline_id FROM airlines) AND length(source) <= 50 AND length(destination) <= 50),
v AS (
  SELECT flight_id, batch_id, received_at, any_value(s) AS s FROM (
    SELECT DISTINCT flight_id, batch_id, received_at, struct_pack(a := a, b := b, c := c) AS s
    FROM p WHERE a IS NOT NULL AND c IS NOT NULL AND (b IS NOT NULL OR sent_arrival IS NULL))
  GROUP BY ALL HAVING count(*) = 1
  UNION ALL
  SELECT flight_id, NULL, NULL, struct_pack(a := departure_time, b := arrival_time, c := price) FROM flights),
o AS (SELECT *, lag(s) OVER (PARTITION BY flight_id ORDER BY batch_id NULLS FIRST, received_at) AS old FROM v)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY batch_id, received_at) AS change_no, batch_id, received_at,
       old.a AS old_departure_time, s.a AS new_departure_time, old.b AS old_arrival_time, s.b AS new_arrival_time,
       old.c AS old_price, s.c AS new_price
FROM o WHERE old IS NOT NULL AND old IS DISTINCT FROM s
"""
