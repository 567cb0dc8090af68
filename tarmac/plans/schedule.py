"""Jobs over the flight schedule: connections, flights back, weather at departure, flights in the air, fares listed and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import text as tx
from tarmac.functions.numeric import epoch_micros
from tarmac.operators import timelines
from tarmac.operators.estimates import estimate_missing
from tarmac.operators import windows as win
from tarmac.plans.flights import HUB_CITY, PRICE_RANK_BY_NAME_SQL, price_rank_by_name
from tarmac.plans.weather import temp_celsius
from tarmac.sources.tables import read_table

TRAVEL_START = "2026-01-01 00:00:00"
RETURN_DAYS = 14            # how long after landing a flight back may leave
_CITY = r"lower(regexp_replace({}, '^[\s\p{{Z}}\x0b\x85]+|[\s\p{{Z}}\x0b\x85]+$', '', 'g'))"


def city_key(col: str):
    """A city name as it is compared: lower-cased, without outer whitespace."""
    return F.lower(tx.trim_ws(col))


def earliest_arrivals(spark: SparkSession, tables_dir: str, start: str = HUB_CITY, ready: str = TRAVEL_START) -> DataFrame:
    """From ``start`` at ``ready``, when each other city can first be reached by any
    chain of flights, and the smallest flight_id that arrives there then."""
    links = read_table(spark, tables_dir, "flights").select(
        F.col("flight_id").alias("link_id"), city_key("source").alias("origin"), city_key("destination").alias("target"),
        F.col("departure_time").alias("leaves"), F.col("arrival_time").alias("arrives"))
    return timelines.earliest_arrivals(links, start, F.lit(ready).cast("timestamp_ntz")).select(
        F.col("place").alias("city"), F.col("arrives").alias("arrival_time"), F.col("link_id").alias("last_flight_id"))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE f AS (
  SELECT flight_id, {_CITY.format("source")} AS src, {_CITY.format("destination")} AS dst, departure_time, arrival_time
  FROM flights WHERE source IS NOT NULL AND destination IS NOT NULL AND arrival_time > departure_time),
taken AS (
  SELECT flight_id, dst, arrival_time FROM f WHERE src = '{HUB_CITY}' AND departure_time >= TIMESTAMP '{TRAVEL_START}'
  UNION
  SELECT f.flight_id, f.dst, f.arrival_time FROM taken t JOIN f ON f.src = t.dst AND f.departure_time >= t.arrival_time),
first AS (SELECT dst, min(arrival_time) AS arrival_time FROM taken WHERE dst <> '{HUB_CITY}' GROUP BY dst)
SELECT dst AS city, arrival_time, min(flight_id) AS last_flight_id FROM taken JOIN first USING (dst, arrival_time) GROUP BY ALL
"""


def departure_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with the weather last observed at its source city up to its departure, however old.

    All weather columns are NULL where there is none, or no city or departure time.
    """
    flights = read_table(spark, tables_dir, "flights").select("flight_id", city_key("source").alias("city"), F.col("departure_time").alias("at"))
    seen = read_table(spark, tables_dir, "airport_weather").select(city_key("city").alias("city"), F.col("observed_at").alias("at"), F.struct(
        "obs_id", "observed_at", temp_celsius().alias("temp_c"), "wind_speed_kt", "visibility_km").alias("seen"))
    return flights.join(timelines.as_of(flights, seen, "city", "at", "seen"), ["city", "at"], "left").select("flight_id", "seen.*")


DEPARTURE_WEATHER_SQL = f"""
WITH o AS (
  SELECT {_CITY.format("city")} AS city, observed_at, max(obs_id) AS obs_id,
         arg_max(struct_pack(t := CASE upper(trim(temp_unit)) WHEN 'C' THEN temperature WHEN 'F' THEN (temperature - 32.0) * 5.0 / 9.0 END,
                             w := wind_speed_kt, v := visibility_km), obs_id) AS r
  FROM airport_weather WHERE city IS NOT NULL GROUP BY ALL)
SELECT f.flight_id, o.obs_id, o.observed_at, o.r.t AS temp_c, o.r.w AS wind_speed_kt, o.r.v AS visibility_km
FROM (SELECT flight_id, {_CITY.format("source")} AS city, departure_time FROM flights) f
ASOF LEFT JOIN o ON f.city = o.city AND f.departure_time >= o.observed_at
"""


def peak_airborne(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline_id as stored: flights that take some time, the most of them in the air at once, and since when."""
    flights = read_table(spark, tables_dir, "flights").select("airline_id", "departure_time", "arrival_time")
    return timelines.most_at_once(flights, "airline_id", "departure_time", "arrival_time").select(
        "airline_id", F.col("n_periods").alias("n_flights"), F.col("peak").alias("peak_flights"), "peak_from")


PEAK_AIRBORNE_SQL = """
WITH f AS (SELECT airline_id, departure_time AS a, arrival_time AS b FROM flights WHERE arrival_time > departure_time),
e AS (SELECT airline_id, t, sum(d) AS d FROM (SELECT airline_id, a AS t, 1 AS d FROM f UNION ALL SELECT airline_id, b, -1 FROM f) GROUP BY ALL),
r AS (SELECT airline_id, t, sum(d) OVER (PARTITION BY airline_id ORDER BY t) AS n FROM e),
m AS (SELECT airline_id, max(n) AS n FROM r GROUP BY airline_id)
SELECT m.airline_id, (SELECT count(*) FROM f WHERE f.airline_id IS NOT DISTINCT FROM m.airline_id) AS n_flights,
       CAST(m.n AS BIGINT) AS peak_flights, min(r.t) AS peak_from
FROM m JOIN r ON r.airline_id IS NOT DISTINCT FROM m.airline_id AND r.n = m.n GROUP BY ALL
"""


def fare_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flights with a known airline as one numbered list: by airline name (NULL last), price rank descending, flight_id."""
    ranked = price_rank_by_name(spark, tables_dir).withColumnRenamed("price_rank", "rank_no")
    order = [F.col("airline_name").asc_nulls_last(), F.col("rank_no").desc(), F.col("flight_id").asc()]
    return win.number_rows(ranked, order).select("line_no", "airline_name", "flight_id", "price", "rank_no")


FARE_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY airline_name ASC NULLS LAST, price_rank DESC, flight_id) AS line_no,
       airline_name, flight_id, price, price_rank AS rank_no
FROM ({PRICE_RANK_BY_NAME_SQL})
"""


def route_nth_cheapest(spark: SparkSession, tables_dir: str, n: int = 2, out: str = "second_price") -> DataFrame:
    """The n-th lowest fare of each route, repeated values counted; routes with fewer fares give no row.

    Every task keeps the n lowest fares per route before anything is shuffled.
    """
    fares = read_table(spark, tables_dir, "flights").select(
        city_key("source").alias("source"), city_key("destination").alias("destination"), "price").dropna()
    place = F.row_number().over(Window.partitionBy("source", "destination").orderBy("price"))
    return fares.withColumn("place", place).where(F.col("place") == n).select(
        "source", "destination", F.col("price").alias(out))


ROUTE_SECOND_CHEAPEST_SQL = f"""
SELECT source, destination, price AS second_price FROM (
  SELECT *, row_number() OVER (PARTITION BY source, destination ORDER BY price) AS n FROM (
    SELECT {_CITY.format("source")} AS source, {_CITY.format("destination")} AS destination, price FROM flights)
  WHERE source IS NOT NULL AND destination IS NOT NULL AND price IS NOT NULL)
WHERE n = 2
"""


def return_trip_fares(spark: SparkSession, tables_dir: str, days: int = RETURN_DAYS) -> DataFrame:
    """Every flight with the cheapest flight back that leaves within ``days`` (two or more) of its landing, and both fares together.

    Of equally cheap flights back the first to leave counts, then the smallest
    flight_id.  Flights that lack a city, a time or a price, or that take no time,
    have no flight back and are none.
    """
    flights = read_table(spark, tables_dir, "flights").select(
        "flight_id", "price", city_key("source").alias("a"), city_key("destination").alias("b"),
        epoch_micros("departure_time").alias("leaves"), epoch_micros("arrival_time").alias("lands"))
    usable = F.expr("a is not null and b is not null and price is not null and coalesce(lands > leaves, false)")
    flown = flights.where(usable)
    landings = flown.select(F.struct(F.col("b").alias("start"), F.col("a").alias("end")).alias("route"), F.col("lands").alias("at"), "flight_id", "price")
    offers = flown.select(F.struct(F.col("a").alias("start"), F.col("b").alias("end")).alias("route"), F.col("leaves").alias("at"),
                          F.struct("price", "leaves", "flight_id").alias("back"))
    found = timelines.least_within(landings, offers, "route", "at", "back", timelines.DAY_MICROS, days, keep=["flight_id", "price"])
    nothing = F.lit(None).cast(found.schema["back"].dataType).alias("back")
    trips = found.select("flight_id", "price", "back").unionByName(flights.where(~usable).select("flight_id", "price", nothing))
    return trips.select("flight_id", F.col("back.flight_id").alias("return_flight_id"), F.col("back.price").alias("return_price"),
                        (F.col("price") + F.col("back.price")).alias("total_price"))


RETURN_TRIP_FARES_SQL = f"""
WITH f AS (
  SELECT flight_id, {_CITY.format("source")} AS a, {_CITY.format("destination")} AS b, departure_time AS leaves, arrival_time AS lands, price
  FROM flights WHERE arrival_time > departure_time AND price IS NOT NULL),
best AS (
  SELECT o.flight_id, arg_min(struct_pack(id := r.flight_id, price := r.price, total := o.price + r.price),
                              struct_pack(p := r.price, t := r.leaves, i := r.flight_id)) AS r
  FROM f o JOIN f r ON r.a = o.b AND r.b = o.a AND r.leaves BETWEEN o.lands AND o.lands + INTERVAL {RETURN_DAYS * 24} HOUR GROUP BY ALL)
SELECT flight_id, r.id AS return_flight_id, r.price AS return_price, r.total AS total_price FROM flights LEFT JOIN best USING (flight_id)
"""


def fare_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated fare for every flight stored without a price: the median fare of flights like it.

    Fares follow the time in the air most closely, so flights are alike when they
    take about as long (within a tenth, or else within a factor of two); where the
    times are unknown or impossible, when they fly the same route.
    """
    flights = read_table(spark, tables_dir, "flights")
    hours = (epoch_micros("arrival_time") - epoch_micros("departure_time")) / F.lit(3_600_000_000)
    octave = F.when(hours > 0, F.log2(hours))
    route = F.when(F.col("source").isNotNull() & F.col("destination").isNotNull(), F.struct(city_key("source"), city_key("destination")))
    return estimate_missing(flights, "price", [F.floor(octave * 8), F.floor(octave), route], "est_price").select("flight_id", "est_price")
