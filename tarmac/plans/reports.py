"""Reports that draw on several tables: merged airlines, the airline scorecard, returning passengers, ratings by word."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import arrays as arr
from tarmac.functions import text as tx
from tarmac.functions.numeric import exact_mean
from tarmac.operators import relational as rel
from tarmac.session import work_path
from tarmac.sources.tables import AIRLINES, FLIGHTS, read_table


def merge_airlines(airlines: DataFrame, flights: DataFrame, out_path: str) -> DataFrame:
    """Store airlines without those entered again under one name, and flights that
    point to the ones that stay; return the stored flights.

    Names are compared lower-cased and without outer whitespace; a missing or
    blank name equals no other.  The smallest airline_id of a name stays.
    """
    name = F.lower(tx.trim_ws("airline_name"))
    named = airlines.select("airline_id", name.alias("_name")).where("_name <> ''")
    stays = named.groupBy("_name").agg(F.min("airline_id").alias("_stays"))
    gone = named.join(stays, "_name").where("airline_id <> _stays").select("airline_id", "_stays")
    airlines.join(gone, "airline_id", "left_anti").select(AIRLINES.names).write.parquet(os.path.join(out_path, "airlines.parquet"))
    moved = rel.join_dimension(flights, gone, "airline_id", "left").withColumn("airline_id", F.coalesce("_stays", "airline_id"))
    path = os.path.join(out_path, "flights.parquet")
    moved.select(FLIGHTS.names).write.parquet(path)
    return flights.sparkSession.read.schema(FLIGHTS).parquet(path)


def airline_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole flights table after repeated airlines were merged."""
    return merge_airlines(read_table(spark, tables_dir, "airlines"), read_table(spark, tables_dir, "flights"),
                          out_path or work_path(spark, "merged_airlines"))


_NAME = r"nullif(lower(regexp_replace(airline_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')), '')"
AIRLINE_MERGE_SQL = f"""
WITH a AS (SELECT airline_id, min(airline_id) OVER (PARTITION BY coalesce({_NAME}, ' ' || airline_id)) AS stays FROM airlines)
SELECT flight_id, coalesce(a.stays, f.airline_id) AS airline_id, source, destination, departure_time, arrival_time, price
FROM flights f LEFT JOIN a ON f.airline_id = a.airline_id
"""


def airline_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per airline: flights, legs sold and their fares, reviews and their mean rating, checked bags.

    Legs, reviews and seat maps are each reduced to sums per flight before they
    meet, so none of them multiplies another and one join serves all three.
    """
    table = lambda name: read_table(spark, tables_dir, name)
    legs = table("bookings").select(F.explode("legs").alias("leg")).select(
        "leg.flight_id", F.lit(1).alias("legs_sold"), F.col("leg.fare_cents").alias("fare_cents"))
    reviews = table("reviews").select("flight_id", F.lit(1).alias("n_reviews"), "rating", F.col("rating").isNotNull().cast("int").alias("n_rated"))
    bags = table("seat_maps").select("flight_id", arr.total("bag_kg").alias("bag_kg"))
    measures = ["legs_sold", "fare_cents", "n_reviews", "rating", "n_rated", "bag_kg"]
    sums = lambda df, key: df.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures if m in df.columns])
    parts = [sums(part, "flight_id") for part in (legs, reviews, bags)]
    per_flight = sums(parts[0].unionByName(parts[1], True).unionByName(parts[2], True).where("flight_id is not null"), "flight_id")
    flown = table("flights").where("airline_id is not null").select("flight_id", "airline_id").join(per_flight, "flight_id", "left")
    totals = flown.groupBy("airline_id").agg(F.count(F.lit(1)).alias("n_flights"), *[F.sum(m).alias(m) for m in measures])
    filled = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return table("airlines").join(totals, "airline_id", "left").select(
        "airline_id", "airline_name", *[filled(c) for c in ("n_flights", "legs_sold", "fare_cents", "n_reviews")],
        F.try_divide(F.col("rating").cast("double"), F.col("n_rated").cast("double")).alias("avg_rating"), filled("bag_kg"))


AIRLINE_SCORECARD_SQL = """
WITH l AS (SELECT leg.flight_id AS flight_id, count(*) AS n, sum(leg.fare_cents) AS c FROM (SELECT unnest(legs) AS leg FROM bookings) GROUP BY 1),
r AS (SELECT flight_id, count(*) AS n, sum(rating) AS s, count(rating) AS k FROM reviews GROUP BY 1),
b AS (SELECT flight_id, sum(list_sum(flatten(bag_kg))) AS kg FROM seat_maps GROUP BY 1),
t AS (SELECT airline_id, count(*) AS n_flights, sum(l.n) AS legs_sold, sum(l.c) AS fare_cents, sum(r.n) AS n_reviews,
             sum(r.s) / nullif(sum(r.k), 0) AS avg_rating, sum(b.kg) AS bag_kg
      FROM flights f LEFT JOIN l USING (flight_id) LEFT JOIN r USING (flight_id) LEFT JOIN b USING (flight_id) GROUP BY airline_id)
SELECT a.airline_id, a.airline_name, coalesce(n_flights, 0) AS n_flights, coalesce(legs_sold, 0) AS legs_sold,
       coalesce(fare_cents, 0) AS fare_cents, coalesce(n_reviews, 0) AS n_reviews, avg_rating, coalesce(bag_kg, 0) AS bag_kg
FROM airlines a LEFT JOIN t ON a.airline_id = t.airline_id
"""


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the passengers who first booked in each month, how many booked again in each later one, and their share.

    Bookings are reduced to one row per passenger and month before anything else.
    """
    active = read_table(spark, tables_dir, "bookings").select(
        "passenger_id", F.trunc("booked_at", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("passenger_id"))
    later = F.months_between("month", "first_month").cast("int")
    counts = (active.withColumn("first_month", first).groupBy("first_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_passengers")))
    all_of_month = F.max(F.when(F.col("months_later") == 0, F.col("n_passengers"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("n_passengers") / all_of_month)


PASSENGER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT passenger_id, CAST(date_trunc('month', booked_at) AS DATE) AS month FROM bookings),
f AS (SELECT *, min(month) OVER (PARTITION BY passenger_id) AS first_month FROM m),
n AS (SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later, count(*) AS n_passengers FROM f GROUP BY ALL)
SELECT *, n_passengers / max(n_passengers) FILTER (WHERE months_later = 0) OVER (PARTITION BY first_month) AS share FROM n
"""


def rating_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word (letters only, lower-cased) of the rated reviews, how many of them use it and their mean rating."""
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    used = read_table(spark, tables_dir, "reviews").where("rating is not null").select("rating", F.explode(terms).alias("term"))
    return used.groupBy("term").agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("rating").alias("avg_rating"))


RATING_BY_TERM_SQL = r"""
SELECT term, count(*) AS n_reviews, avg(rating) AS avg_rating FROM (
  SELECT DISTINCT review_id, rating, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS term FROM reviews WHERE rating IS NOT NULL)
GROUP BY term
"""
