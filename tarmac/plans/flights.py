"""Jobs over the flight schedule and the airline catalog.

Flights is the large fact table; airlines is a small catalog (a few hundred
rows) joined many-to-one after a size check.  Grouping is by the stored
airline name, exactly as stored: two ids sharing a name form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import numeric as num
from tarmac.functions import text as tx
from tarmac.operators import relational as rel
from tarmac.operators import windows as win
from tarmac.sources.tables import FLIGHTS, load_typed_table, read_table

HUB_CITY = "port margro"      # the hub used by the membership and logic filters
PRICE_THRESHOLD = 500         # the price filter's threshold
MEAN_THRESHOLD = 700          # the grouped-mean filter's threshold
COPY_KEYS = ["source", "destination", "departure_time"]   # a repeated schedule


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def _airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airlines")


def _flights_with_names(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Flights inner-joined to airlines on airline_id, with ``cols`` of flights."""
    flights = _flights(spark, tables_dir).select("airline_id", *cols)
    names = _airlines(spark, tables_dir).select("airline_id", "airline_name")
    return rel.join_dimension(flights, names, "airline_id")


# ---------------------------------------------------------------- loading
def load_typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored flight, cast to the declared schema; nothing altered."""
    return load_typed_table(_flights(spark, tables_dir), FLIGHTS)


LOAD_TYPED_FLIGHTS_SQL = """
SELECT flight_id, airline_id, source, destination, departure_time, arrival_time,
       CAST(price AS DECIMAL(10,2)) AS price
FROM flights
"""


# ---------------------------------------------------------------- filters
def priced_above(spark: SparkSession, tables_dir: str, threshold=PRICE_THRESHOLD) -> DataFrame:
    """Flights priced strictly above ``threshold``, with id and price."""
    return rel.filter_project(_flights(spark, tables_dir), F.col("price") > F.lit(threshold),
                              ["flight_id", "price"])


PRICED_ABOVE_SQL = "SELECT flight_id, price FROM flights WHERE price > 500"


def duration_in_range(spark: SparkSession, tables_dir: str, lo: int = 60, hi: int = 180,
                      inclusive: bool = True) -> DataFrame:
    """Flights whose whole-minute duration lies in [lo, hi] (or (lo, hi))."""
    df = _flights(spark, tables_dir).select(
        "flight_id", num.minutes_between("departure_time", "arrival_time").alias("duration_min"))
    return df.where(rel.in_range("duration_min", lo, hi, inclusive))


DURATION_IN_RANGE_SQL = """
SELECT flight_id, duration_min FROM (
  SELECT flight_id,
         CAST((epoch_us(arrival_time) - epoch_us(departure_time)) / 60000000 AS BIGINT) AS duration_min
  FROM flights)
WHERE duration_min BETWEEN 60 AND 180
"""


def logic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(airline_id divisible by 3 and by 5) or (from the hub and not to dorven);
    exact, case-sensitive comparisons; a test on NULL never keeps a row."""
    f = _flights(spark, tables_dir)
    divisible = (F.pmod("airline_id", F.lit(3)) == 0) & (F.pmod("airline_id", F.lit(5)) == 0)
    route = (F.col("source") == F.lit(HUB_CITY)) & (F.col("destination") != F.lit("dorven"))
    return f.where(divisible | route).select("flight_id", "airline_id", "source", "destination")


LOGIC_FILTER_SQL = """
SELECT flight_id, airline_id, source, destination FROM flights
WHERE (airline_id % 3 = 0 AND airline_id % 5 = 0)
   OR (source = 'port margro' AND destination <> 'dorven')
"""


def empty_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of flights: row count, NULLs, and falsy non-NULL values (0
    for numbers, '' for strings, never for timestamps).  One scan."""
    f = _flights(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in FLIGHTS.fields:
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name == "string":
            empty = F.count_if(c == F.lit(""))
        elif type_name.startswith("timestamp"):
            empty = F.lit(0).cast("bigint")
        else:
            empty = F.count_if(c == F.lit(0))
        aggs += [F.count_if(c.isNull()).alias(f"null__{field.name}"), empty.alias(f"empty__{field.name}")]
    wide = f.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(fl.name).alias("column_name"),
                              F.col(f"null__{fl.name}").alias("n_null"),
                              F.col(f"empty__{fl.name}").alias("n_empty")) for fl in FLIGHTS.fields])
    return (wide.select("n_rows", F.inline(rows))
            .select("column_name", "n_rows", "n_null", "n_empty"))


EMPTY_VALUE_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM flights)
SELECT 'flight_id' AS column_name, (SELECT n FROM t) AS n_rows, count(*) FILTER (WHERE flight_id IS NULL) AS n_null, count(*) FILTER (WHERE flight_id = 0) AS n_empty FROM flights
UNION ALL SELECT 'airline_id', (SELECT n FROM t), count(*) FILTER (WHERE airline_id IS NULL), count(*) FILTER (WHERE airline_id = 0) FROM flights
UNION ALL SELECT 'source', (SELECT n FROM t), count(*) FILTER (WHERE source IS NULL), count(*) FILTER (WHERE source = '') FROM flights
UNION ALL SELECT 'destination', (SELECT n FROM t), count(*) FILTER (WHERE destination IS NULL), count(*) FILTER (WHERE destination = '') FROM flights
UNION ALL SELECT 'departure_time', (SELECT n FROM t), count(*) FILTER (WHERE departure_time IS NULL), 0 FROM flights
UNION ALL SELECT 'arrival_time', (SELECT n FROM t), count(*) FILTER (WHERE arrival_time IS NULL), 0 FROM flights
UNION ALL SELECT 'price', (SELECT n FROM t), count(*) FILTER (WHERE price IS NULL), count(*) FILTER (WHERE price = 0) FROM flights
"""


def fare_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack (source, destination, price) into one record, then unpack it by
    position into renamed columns origin, dest, fare."""
    packed = _flights(spark, tables_dir).select(
        "flight_id", F.struct("source", "destination", "price").alias("rec"))
    return packed.select("flight_id", "rec.*").toDF("flight_id", "origin", "dest", "fare")


FARE_RECORDS_SQL = "SELECT flight_id, source AS origin, destination AS dest, price AS fare FROM flights"


# ---------------------------------------------------------------- SQL forms
def routes_with_known_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named-subquery form of the flight-to-airline join; the unused CTE is
    removed by the optimizer and never scanned."""
    return spark.sql(
        """
        WITH carriers AS (SELECT airline_id, airline_name FROM {airlines}),
             unused AS (SELECT country FROM {airlines})
        SELECT f.flight_id, f.source, f.destination, f.price
        FROM {flights} f JOIN carriers c ON f.airline_id = c.airline_id
        """,
        flights=_flights(spark, tables_dir), airlines=_airlines(spark, tables_dir))


ROUTES_WITH_KNOWN_AIRLINE_SQL = """
SELECT f.flight_id, f.source, f.destination, f.price
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
"""


def mean_price_by_name_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived-table form of the mean price per airline name."""
    return spark.sql(
        """
        SELECT airline_name, CAST(sum_price AS DOUBLE) / n_priced AS avg_price
        FROM (SELECT a.airline_name, sum(f.price) AS sum_price, count(f.price) AS n_priced
              FROM {flights} f JOIN {airlines} a ON f.airline_id = a.airline_id
              GROUP BY a.airline_name)
        """,
        flights=_flights(spark, tables_dir), airlines=_airlines(spark, tables_dir))


MEAN_PRICE_BY_NAME_SQL = """
SELECT a.airline_name, sum(f.price)::DOUBLE / count(f.price) AS avg_price
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
GROUP BY a.airline_name
"""


# ---------------------------------------------------------------- joins
def flights_with_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with a known airline, with the airline's name."""
    return _flights_with_names(spark, tables_dir, "flight_id", "source", "destination", "price").select(
        "flight_id", "airline_name", "source", "destination", "price")


FLIGHTS_WITH_AIRLINE_SQL = """
SELECT f.flight_id, a.airline_name, f.source, f.destination, f.price
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
"""


def priced_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights priced strictly above the mean of all non-NULL prices."""
    return rel.above_global_mean(_flights(spark, tables_dir).select("flight_id", "price"), "price")


PRICED_ABOVE_MEAN_SQL = """
SELECT flight_id, price FROM flights
WHERE price::DOUBLE > (SELECT sum(price)::DOUBLE / count(price) FROM flights)
"""


def count_mean_by_name_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean per airline name as two grouped results joined on the
    name (a NULL name matches nothing and drops out)."""
    j = _flights_with_names(spark, tables_dir, "flight_id", "price")
    return rel.group_count_mean_joined(j, "airline_name", "flight_id", "price")


COUNT_MEAN_BY_NAME_JOINED_SQL = """
WITH j AS (SELECT a.airline_name, f.flight_id, f.price FROM flights f JOIN airlines a ON f.airline_id = a.airline_id),
c AS (SELECT airline_name, count(flight_id) AS total_flights FROM j GROUP BY airline_name),
m AS (SELECT airline_name, sum(price)::DOUBLE / count(price) AS avg_price FROM j GROUP BY airline_name)
SELECT c.airline_name, c.total_flights, m.avg_price FROM c JOIN m ON c.airline_name = m.airline_name
"""


def airlines_serving_hub(spark: SparkSession, tables_dir: str, hub: str = HUB_CITY) -> DataFrame:
    """Every airline with has_flight: whether it flies to ``hub`` at all."""
    lookup = _flights(spark, tables_dir).where(F.col("destination") == F.lit(hub)).select("airline_id")
    return rel.flag_membership(_airlines(spark, tables_dir).select("airline_id"), lookup,
                               "airline_id", "has_flight")


AIRLINES_SERVING_HUB_SQL = """
SELECT a.airline_id,
       a.airline_id IN (SELECT airline_id FROM flights WHERE destination = 'port margro' AND airline_id IS NOT NULL) AS has_flight
FROM airlines a
"""


def orphan_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose non-NULL airline_id matches no airline."""
    f = _flights(spark, tables_dir).select("flight_id", "airline_id").where(F.col("airline_id").isNotNull())
    ids = _airlines(spark, tables_dir).select("airline_id")
    return rel.join_dimension(f, ids, "airline_id", how="left_anti").select("flight_id", "airline_id")


ORPHAN_FLIGHTS_SQL = """
SELECT flight_id, airline_id FROM flights f
WHERE airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airlines a WHERE a.airline_id = f.airline_id)
"""


# ---------------------------------------------------------------- aggregates
def price_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table count, priced count, exact sum, mean and maximum of prices."""
    return rel.global_summary(_flights(spark, tables_dir).select("price"), "price")


PRICE_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(price) AS n_priced, CAST(sum(price) AS DECIMAL(20,2)) AS total_price,
       sum(price)::DOUBLE / count(price) AS avg_price, max(price) AS max_price
FROM flights
"""


def mean_price_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per stored airline name (ids sharing a name form one group)."""
    return rel.group_mean(_flights_with_names(spark, tables_dir, "price"), "airline_name", "price")


def names_with_mean_above(spark: SparkSession, tables_dir: str, threshold=MEAN_THRESHOLD) -> DataFrame:
    """Airline names whose mean price is strictly above ``threshold``."""
    return rel.group_filter_mean(_flights_with_names(spark, tables_dir, "price"), "airline_name",
                                 "price", threshold)


NAMES_WITH_MEAN_ABOVE_SQL = """
SELECT * FROM (
  SELECT a.airline_name, sum(f.price)::DOUBLE / count(f.price) AS avg_price
  FROM flights f JOIN airlines a ON f.airline_id = a.airline_id GROUP BY a.airline_name)
WHERE avg_price > 700
"""


def airline_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flights each airline name has, and at what mean price.

    One aggregation pass over the join: partial aggregates are combined
    map-side, so the hot airline costs one partial row per task.
    """
    j = _flights_with_names(spark, tables_dir, "flight_id", "price")
    return rel.group_count_mean(j, "airline_name", "flight_id", "price")


AIRLINE_PRICE_SUMMARY_SQL = """
SELECT a.airline_name, count(f.flight_id) AS total_flights,
       sum(f.price)::DOUBLE / count(f.price) AS avg_price
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
GROUP BY a.airline_name
"""


def on_the_hour_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline_id: all rows, flights departing at minute 0, and their fare sum."""
    f = _flights(spark, tables_dir).select("airline_id", "departure_time", "price")
    return rel.conditional_sum(f, "airline_id", "price", F.minute("departure_time") == 0).withColumn(
        "match_total", F.col("match_total").cast("decimal(20,2)"))


ON_THE_HOUR_FARES_SQL = """
SELECT airline_id, count(*) AS n_rows, count(*) FILTER (WHERE minute(departure_time) = 0) AS n_match,
       CAST(coalesce(sum(price) FILTER (WHERE minute(departure_time) = 0), 0) AS DECIMAL(20,2)) AS match_total
FROM flights GROUP BY airline_id
"""


def destinations_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline_id, the sorted distinct destinations and how many."""
    f = _flights(spark, tables_dir).select("airline_id", "destination")
    # NULL destinations stay in, so that an airline without any other keeps its row; lists leave them out.
    return rel.collect_distinct_sorted(f, "airline_id", "destination", "destinations", "n_destinations").select(
        "airline_id", "n_destinations", "destinations")


DESTINATIONS_BY_AIRLINE_SQL = """
SELECT airline_id, CAST(len(d) AS BIGINT) AS n_destinations, d AS destinations FROM (
  SELECT airline_id,
         coalesce(list_sort(list_distinct(list(destination) FILTER (WHERE destination IS NOT NULL))), []::VARCHAR[]) AS d
  FROM flights GROUP BY airline_id)
"""


def nth_highest_price(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The n-th highest non-NULL price, counting repeats (no row if fewer)."""
    return rel.nth_largest(_flights(spark, tables_dir), "price", n)


NTH_HIGHEST_PRICE_SQL = """
SELECT price FROM flights WHERE price IS NOT NULL ORDER BY price DESC LIMIT 1 OFFSET 1
"""


# ---------------------------------------------------------------- windows
def price_rank_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each joined flight's price within its airline name, highest
    first; ties share a rank and leave a gap; NULL prices rank last."""
    j = _flights_with_names(spark, tables_dir, "flight_id", "price")
    return win.rank_desc(j, "airline_name", "price", "price_rank").select(
        "airline_name", "flight_id", "price", "price_rank")


PRICE_RANK_BY_NAME_SQL = """
SELECT a.airline_name, f.flight_id, f.price,
       CAST(rank() OVER (PARTITION BY a.airline_name ORDER BY f.price DESC NULLS LAST) AS INTEGER) AS price_rank
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
"""


def ranked_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked flights as one total order: name descending (NULL last),
    then rank, then flight_id.  A range-partitioned global sort."""
    return price_rank_by_name(spark, tables_dir).orderBy(
        F.col("airline_name").desc_nulls_last(), F.col("price_rank").asc(), F.col("flight_id").asc())


RANKED_LISTING_SQL = PRICE_RANK_BY_NAME_SQL + """
ORDER BY a.airline_name DESC NULLS LAST, price_rank ASC, f.flight_id ASC
"""


def top_flight_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flight per airline name: highest price, ties to the smallest id."""
    j = _flights_with_names(spark, tables_dir, "flight_id", "price")
    return win.top_one_per_group(j, "airline_name", "price", "flight_id").select(
        "airline_name", "flight_id", "price")


TOP_FLIGHT_BY_NAME_SQL = """
SELECT airline_name, flight_id, price FROM (
  SELECT a.airline_name, f.flight_id, f.price,
         row_number() OVER (PARTITION BY a.airline_name ORDER BY f.price DESC NULLS LAST, f.flight_id) AS rn
  FROM flights f JOIN airlines a ON f.airline_id = a.airline_id)
WHERE rn = 1
"""


def repeated_schedules_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of a schedule when the highest flight_id survives,
    numbered by descending flight_id from 1 (rnk > 1 only).  Reads only."""
    f = _flights(spark, tables_dir).select("flight_id", "airline_id", *COPY_KEYS)
    return win.surplus_copies_keep_max(f, COPY_KEYS, "flight_id", "rnk").select(
        "flight_id", "airline_id", "source", "destination", "departure_time", "rnk")


REPEATED_SCHEDULES_KEEP_LAST_SQL = """
SELECT flight_id, airline_id, source, destination, departure_time, rnk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source, destination, departure_time ORDER BY flight_id DESC) AS INTEGER) AS rnk
  FROM flights)
WHERE rnk > 1
"""


def repeated_schedules_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of a schedule when the lowest flight_id survives."""
    f = _flights(spark, tables_dir).select("flight_id", *COPY_KEYS)
    return win.surplus_copies_keep_min(f, COPY_KEYS, "flight_id")


REPEATED_SCHEDULES_KEEP_FIRST_SQL = """
SELECT flight_id, source, destination, departure_time FROM (
  SELECT *, row_number() OVER (PARTITION BY source, destination, departure_time ORDER BY flight_id) AS rn
  FROM flights)
WHERE rn > 1
"""


def running_fares_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fare total per airline name in departure order; flights
    departing at the same time share a total."""
    j = _flights_with_names(spark, tables_dir, "flight_id", "departure_time", "price")
    return win.running_sum(j, "airline_name", "departure_time", "price").select(
        "flight_id", "airline_name", "departure_time", "price",
        F.col("running_total").cast("decimal(20,2)").alias("running_total"))


RUNNING_FARES_BY_TIME_SQL = """
SELECT f.flight_id, a.airline_name, f.departure_time, f.price,
       CAST(CASE WHEN f.departure_time IS NULL THEN NULL ELSE
         sum(f.price) OVER (PARTITION BY a.airline_name ORDER BY f.departure_time ASC NULLS LAST
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(20,2)) AS running_total
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
"""


def running_fares_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fare total per airline name in ascending price order; equal
    prices share a total; NULL prices get NULL."""
    j = _flights_with_names(spark, tables_dir, "flight_id", "price")
    return win.running_sum(j, "airline_name", "price", "price").select(
        "flight_id", "airline_name", "price",
        F.col("running_total").cast("decimal(20,2)").alias("running_total"))


RUNNING_FARES_BY_PRICE_SQL = """
SELECT f.flight_id, a.airline_name, f.price,
       CAST(CASE WHEN f.price IS NULL THEN NULL ELSE
         sum(f.price) OVER (PARTITION BY a.airline_name ORDER BY f.price ASC NULLS FIRST
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(20,2)) AS running_total
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
"""


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare revenue per airline_id and departure month, with the running total
    over the airline's months.  A flight without a departure time falls in a
    NULL month, which sorts after every real month, so its running total is
    the airline's whole revenue.

    The window runs over the monthly aggregate, which holds at most one row
    per calendar month per airline however many flights there are, so a
    window partition never exceeds the calendar span of the data.
    """
    f = _flights(spark, tables_dir).select(
        "airline_id", F.trunc(F.to_date("departure_time"), "month").alias("month"), "price")
    monthly = f.groupBy("airline_id", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    w = (Window.partitionBy("airline_id").orderBy(F.col("month").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("airline_id", "month", "n_flights", "revenue",
                          F.sum("revenue").over(w).cast("decimal(20,2)").alias("cum_revenue"))


MONTHLY_REVENUE_SQL = """
SELECT airline_id, month, n_flights, revenue,
       CAST(sum(revenue) OVER (PARTITION BY airline_id ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cum_revenue
FROM (SELECT airline_id, CAST(date_trunc('month', departure_time) AS DATE) AS month, count(*) AS n_flights,
             CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS revenue
      FROM flights GROUP BY ALL)
"""


# ---------------------------------------------------------------- set algebra
def expensive_or_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union, duplicates kept, of flights over 1000 and flights before 06:00."""
    f = _flights(spark, tables_dir)
    a = f.where(F.col("price") > 1000).select("flight_id", "price")
    b = f.where(F.hour("departure_time") < 6).select("flight_id", "price")
    return rel.union_all(a, b)


EXPENSIVE_OR_EARLY_SQL = """
SELECT flight_id, price FROM flights WHERE price > 1000
UNION ALL
SELECT flight_id, price FROM flights WHERE hour(departure_time) < 6
"""


def cities_both_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct city values used both as a source and as a destination."""
    f = _flights(spark, tables_dir)
    return rel.intersect_distinct(f.select(F.col("source").alias("city")),
                                  f.select(F.col("destination").alias("city")))


CITIES_BOTH_ENDS_SQL = "SELECT source AS city FROM flights INTERSECT SELECT destination FROM flights"


def cities_source_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source values that never occur as a destination."""
    f = _flights(spark, tables_dir)
    return rel.except_distinct(f.select(F.col("source").alias("city")),
                               f.select(F.col("destination").alias("city")))


CITIES_SOURCE_ONLY_SQL = "SELECT source AS city FROM flights EXCEPT SELECT destination FROM flights"


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact (source, destination) pairs."""
    return rel.distinct_rows(_flights(spark, tables_dir), ["source", "destination"])


DISTINCT_ROUTES_SQL = "SELECT DISTINCT source, destination FROM flights"


# ---------------------------------------------------------------- measures
def flight_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, its minute-of-hour remainder, fare per hour, squared and
    cube-rooted fare.  The square is an exact decimal product, rounded once
    to a double."""
    f = _flights(spark, tables_dir)
    dur = num.minutes_between("departure_time", "arrival_time")
    price = F.col("price").cast("double")
    return f.select(
        "flight_id", dur.alias("duration_min"),
        num.positive_mod(dur, 60).cast("bigint").alias("min_of_hour"),
        F.when(dur > 0, price / (dur.cast("double") / 60.0)).alias("price_per_hour"),
        (F.col("price") * F.col("price")).cast("double").alias("price_sq"),
        F.cbrt(price).alias("price_cbrt"))


FLIGHT_MEASURES_SQL = """
SELECT flight_id, duration_min, CAST(((duration_min % 60) + 60) % 60 AS BIGINT) AS min_of_hour,
       CASE WHEN duration_min > 0 THEN price::DOUBLE / (duration_min::DOUBLE / 60.0) END AS price_per_hour,
       (price * price)::DOUBLE AS price_sq, cbrt(price::DOUBLE) AS price_cbrt
FROM (SELECT flight_id, price,
             CAST((epoch_us(arrival_time) - epoch_us(departure_time)) / 60000000 AS BIGINT) AS duration_min
      FROM flights)
"""


def fare_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple interest (6.5% over 2.5 years) and compound interest (5.5% a
    year, compounded yearly, 3 years) on each fare as principal."""
    f = _flights(spark, tables_dir)
    return f.select("flight_id",
                    num.accrue_interest("price", 0.065, 2.5).alias("simple_interest"),
                    num.accrue_interest("price", 0.055, 3, periods=1).alias("compound_interest"))


FARE_INTEREST_SQL = """
SELECT flight_id, price::DOUBLE * 0.065 * 2.5 AS simple_interest,
       price::DOUBLE * pow(1.0 + 0.055 / 1, 1 * 3) - price::DOUBLE AS compound_interest
FROM flights
"""


# ---------------------------------------------------------------- routes and sketches
def _route_key(col: str):
    return F.lower(tx.trim_ws(col))


def route_fare_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised route: flights, priced flights, mean and lowest fare, and
    the smallest flight_id offering the lowest fare.  One aggregation."""
    f = (_flights(spark, tables_dir)
         .where(F.col("source").isNotNull() & F.col("destination").isNotNull())
         .select(_route_key("source").alias("source"), _route_key("destination").alias("destination"),
                 "flight_id", "price"))
    cheapest = F.when(F.col("price").isNotNull(), F.struct("price", "flight_id"))
    return f.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("price").alias("n_priced"),
        num.exact_mean("price").alias("avg_price"), F.min("price").alias("min_price"),
        F.min(cheapest)["flight_id"].alias("cheapest_flight_id"))


ROUTE_FARE_BOARD_SQL = r"""
WITH r AS (
  SELECT lower(regexp_replace(source, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS src,
         lower(regexp_replace(destination, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS dst,
         flight_id, price
  FROM flights WHERE source IS NOT NULL AND destination IS NOT NULL),
g AS (SELECT src, dst, count(*) AS n_flights, count(price) AS n_priced,
             sum(price)::DOUBLE / count(price) AS avg_price, min(price) AS min_price
      FROM r GROUP BY src, dst)
SELECT g.src AS source, g.dst AS destination, n_flights, n_priced, avg_price, min_price,
       (SELECT min(r.flight_id) FROM r WHERE r.src = g.src AND r.dst = g.dst AND r.price = g.min_price) AS cheapest_flight_id
FROM g
"""


def price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile price per airline_id.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot airline
    is summarised map-side; rank error is at most 1/accuracy of the group.
    """
    f = _flights(spark, tables_dir).select("airline_id", "price")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return f.groupBy("airline_id").agg(F.count("price").alias("n_priced"), q.alias("_q")).select(
        "airline_id", "n_priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def route_count_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct exact routes per airline_id (HyperLogLog++), with
    the exact row count.  Pairs with a NULL city are not counted."""
    f = _flights(spark, tables_dir).select("airline_id", "source", "destination")
    route = F.when(F.col("source").isNotNull() & F.col("destination").isNotNull(),
                   F.struct("source", "destination"))
    return f.groupBy("airline_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.approx_count_distinct(route, rsd).alias("approx_routes"))


# ---------------------------------------------------------------- airline names
def name_prefix_and_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five characters of each airline name, and the name with
    characters 2 to 4 masked by '*' (length unchanged)."""
    a = _airlines(spark, tables_dir)
    return a.select("airline_id", F.substring("airline_name", 1, 5).alias("prefix5"),
                    tx.mask_span("airline_name", 2, 4).alias("masked"))


NAME_PREFIX_AND_MASK_SQL = """
SELECT airline_id, substring(airline_name, 1, 5) AS prefix5,
       CASE WHEN airline_name IS NULL THEN NULL
            WHEN length(airline_name) <= 1 THEN airline_name
            ELSE substring(airline_name, 1, 1) || repeat('*', least(length(airline_name), 4) - 1)
                 || substring(airline_name, 5) END AS masked
FROM airlines
"""


def reversed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline names reversed by character and by word."""
    a = _airlines(spark, tables_dir)
    return a.select("airline_id", tx.reverse_text("airline_name", "chars").alias("reversed_chars"),
                    tx.reverse_text("airline_name", "words").alias("reversed_words"))


REVERSED_NAMES_SQL = r"""
SELECT airline_id,
       array_to_string(list_reverse(string_split(airline_name, '')), '') AS reversed_chars,
       array_to_string(list_reverse(regexp_extract_all(airline_name, '[^\s\p{Z}\x0b\x85]+')), ' ') AS reversed_words
FROM airlines
"""


# ---------------------------------------------------------------- operations reports
def _country_key(col: str):
    return F.upper(tx.trim_ws(col))


def country_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline country (trimmed, upper-cased; NULL is one group): how many
    airlines fly, how many flights they have and their exact mean price.
    Flights whose airline is unknown drop out.  The catalog is joined after a
    size check and the summary is one map-side-combined aggregation."""
    f = _flights(spark, tables_dir).select("airline_id", "price")
    a = _airlines(spark, tables_dir).select("airline_id", _country_key("country").alias("country"))
    j = rel.join_dimension(f, a, "airline_id")
    return j.groupBy("country").agg(
        F.count_distinct("airline_id").alias("n_airlines"), F.count(F.lit(1)).alias("n_flights"),
        num.exact_mean("price").alias("avg_price"))


COUNTRY_PRICE_SUMMARY_SQL = r"""
SELECT upper(regexp_replace(a.country, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS country,
       count(DISTINCT f.airline_id) AS n_airlines, count(*) AS n_flights,
       sum(f.price)::DOUBLE / count(f.price) AS avg_price
FROM flights f JOIN airlines a ON f.airline_id = a.airline_id
GROUP BY 1
"""


def route_airline_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised route and airline_id (NULL is one airline group): the
    airline's flights on the route and their percentage of all the route's
    flights.  Rows with a NULL city are skipped.

    The counts are a map-side-combined aggregation; the route total is a
    window over those counts, whose partitions hold one row per airline
    flying the route (bounded by the catalog's size), so a route holding a
    third of all flights never lands on one task."""
    f = (_flights(spark, tables_dir)
         .where(F.col("source").isNotNull() & F.col("destination").isNotNull())
         .select(_route_key("source").alias("source"), _route_key("destination").alias("destination"),
                 "airline_id"))
    per_airline = f.groupBy("source", "destination", "airline_id").agg(F.count(F.lit(1)).alias("n_flights"))
    route_total = F.sum("n_flights").over(Window.partitionBy("source", "destination"))
    return per_airline.select("source", "destination", "airline_id", "n_flights",
                              (F.col("n_flights") * F.lit(100.0) / route_total).alias("pct_of_route"))


ROUTE_AIRLINE_SHARE_SQL = r"""
WITH r AS (
  SELECT lower(regexp_replace(source, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS source,
         lower(regexp_replace(destination, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS destination,
         airline_id
  FROM flights WHERE source IS NOT NULL AND destination IS NOT NULL)
SELECT source, destination, airline_id, count(*) AS n_flights,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY source, destination) AS pct_of_route
FROM r GROUP BY source, destination, airline_id
"""


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of departure (0-23; NULL for a missing time): flights, priced
    flights, exact mean price and the hour's percentage of all flights."""
    f = _flights(spark, tables_dir).select(F.hour("departure_time").alias("dep_hour"), "price")
    hours = f.groupBy("dep_hour").agg(F.count(F.lit(1)).alias("n_flights"), F.count("price").alias("n_priced"),
                                      num.exact_mean("price").alias("avg_price"))
    total = hours.select(F.sum("n_flights")).scalar()
    return hours.withColumn("pct_of_flights", F.col("n_flights") * F.lit(100.0) / total)


HOURLY_DEPARTURE_PROFILE_SQL = """
SELECT hour(departure_time) AS dep_hour, count(*) AS n_flights, count(price) AS n_priced,
       sum(price)::DOUBLE / count(price) AS avg_price,
       count(*) * 100.0 / (SELECT count(*) FROM flights) AS pct_of_flights
FROM flights GROUP BY 1
"""
