"""Jobs over bookings: itineraries as arrays, legs as arrays of records, fees
as maps.

Per-booking jobs are narrow projections with higher-order functions.  Per-
passenger jobs aggregate; one frequent passenger holds a large share of the
bookings, so every per-passenger job combines partial aggregates map-side
before the shuffle rather than moving that passenger's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import arrays as arr
from tarmac.functions import maps as mp
from tarmac.functions import text as tx
from tarmac.operators import relational as rel
from tarmac.operators import timelines
from tarmac.operators import windows as win
from tarmac.sources.tables import read_table

HUB_CITY = "port margro"                              # inserted into routes
REQUIRED_TAGS = ["bag", "meal", "wifi"]               # the tag set every qualifying passenger has
FEE_UPDATE = {"bag": 2500, "lounge": 4000}            # fee update merged into every booking


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bookings")


# ---------------------------------------------------------------- per passenger
def booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, every booking as (booked_at, booking_id, n_legs), in
    time order, and how many."""
    b = _bookings(spark, tables_dir).select(
        "passenger_id", "booked_at", "booking_id",
        F.coalesce(F.size("legs"), F.lit(0)).alias("n_legs"))
    hist = rel.collect_ordered(b, "passenger_id", ["booked_at", "booking_id"], [F.col("n_legs")])
    return hist.select("passenger_id", F.size("history").cast("bigint").alias("n_bookings"), "history")


BOOKING_HISTORY_SQL = """
SELECT passenger_id, count(*) AS n_bookings,
       list(struct_pack(booked_at := booked_at, booking_id := booking_id, n_legs := CAST(coalesce(len(legs), 0) AS INTEGER))
            ORDER BY booked_at, booking_id) AS history
FROM bookings GROUP BY passenger_id
"""


def growth_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking, the product of (1 + legs / 10) over the passenger's
    bookings so far, in (booked_at, booking_id) order."""
    b = _bookings(spark, tables_dir).select("booking_id", "passenger_id", "booked_at", "legs")
    factor = F.lit(1.0) + F.coalesce(F.size("legs"), F.lit(0)).cast("double") / 10.0
    out = win.running_product(b, "passenger_id", "booked_at", "booking_id", factor, "growth_index")
    return out.select("booking_id", "passenger_id", "growth_index")


GROWTH_INDEX_SQL = """
SELECT booking_id, passenger_id,
       product(1.0 + coalesce(len(legs), 0)::DOUBLE / 10.0) OVER (
         PARTITION BY passenger_id ORDER BY booked_at, booking_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth_index
FROM bookings
"""


def passengers_with_all_tags(spark: SparkSession, tables_dir: str, required=tuple(REQUIRED_TAGS)) -> DataFrame:
    """Passengers whose tags, over all bookings, include every required tag."""
    tags = _bookings(spark, tables_dir).select("passenger_id", F.explode("tags").alias("tag"))
    if not required:
        return _bookings(spark, tables_dir).select("passenger_id").distinct()
    return rel.groups_containing_all(tags, "passenger_id", "tag", list(required))


PASSENGERS_WITH_ALL_TAGS_SQL = """
SELECT passenger_id FROM (SELECT passenger_id, unnest(tags) AS tag FROM bookings)
WHERE tag IN ('bag', 'meal', 'wifi') GROUP BY passenger_id HAVING count(DISTINCT tag) = 3
"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, a map from tag to occurrences over all bookings; an
    empty map when the passenger has no tag.  Counting (passenger, tag) first
    bounds each map by the number of distinct tags."""
    b = _bookings(spark, tables_dir)
    pairs = b.select("passenger_id", F.explode_outer("tags").alias("tag"))
    counts = pairs.groupBy("passenger_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", "n"))
    return counts.groupBy("passenger_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("tag_counts"))


TAG_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT passenger_id FROM bookings),
t AS (SELECT passenger_id, unnest(tags) AS tag FROM bookings),
c AS (SELECT passenger_id, tag, count(*) AS n FROM t WHERE tag IS NOT NULL GROUP BY ALL),
m AS (SELECT passenger_id, map_from_entries(list(struct_pack(k := tag, v := n))) AS tag_counts FROM c GROUP BY passenger_id)
SELECT p.passenger_id, coalesce(m.tag_counts, MAP {}) AS tag_counts FROM p LEFT JOIN m USING (passenger_id)
"""


def passenger_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger: bookings, cents on leg fares, cents on fees, and total."""
    b = _bookings(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    fares = F.aggregate(F.coalesce("legs", F.array()), zero,
                        lambda t, leg: t + F.coalesce(leg["fare_cents"], zero))
    fees = F.coalesce(mp.sum_values("fees"), zero)
    per = b.select("passenger_id", fares.alias("_fare"), fees.alias("_fee"))
    out = per.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n_bookings"),
                                          F.sum("_fare").alias("fare_cents"), F.sum("_fee").alias("fee_cents"))
    return out.withColumn("total_cents", F.col("fare_cents") + F.col("fee_cents"))


PASSENGER_SPEND_SQL = """
WITH per AS (SELECT passenger_id,
                    coalesce(list_sum(list_transform(legs, lambda l: l.fare_cents)), 0) AS fare,
                    coalesce(list_sum(map_values(fees)), 0) AS fee
             FROM bookings)
SELECT passenger_id, count(*) AS n_bookings, CAST(sum(fare) AS BIGINT) AS fare_cents, CAST(sum(fee) AS BIGINT) AS fee_cents,
       CAST(sum(fare) + sum(fee) AS BIGINT) AS total_cents
FROM per GROUP BY passenger_id
"""


# ---------------------------------------------------------------- arrays per booking
def route_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """route[0], route[-1] and the half-open slice route[1:3]."""
    return _bookings(spark, tables_dir).select(
        "booking_id", arr.get_slice("route", 0).alias("first_city"), arr.get_slice("route", -1).alias("last_city"),
        arr.get_slice("route", 1, 3).alias("middle"))


ROUTE_PICKS_SQL = """
SELECT booking_id, route[1] AS first_city, route[-1] AS last_city, route[2:3] AS middle FROM bookings
"""


def tags_appended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags plus 'checked', and tags extended by every route city."""
    return _bookings(spark, tables_dir).select(
        "booking_id", F.array_append("tags", F.lit("checked")).alias("appended"),
        arr.extend("tags", "route").alias("extended"))


TAGS_APPENDED_SQL = """
SELECT booking_id, CASE WHEN tags IS NULL THEN NULL ELSE list_append(tags, 'checked') END AS appended,
       CASE WHEN tags IS NULL THEN NULL WHEN route IS NULL THEN tags ELSE list_concat(tags, route) END AS extended
FROM bookings
"""


def route_with_hub(spark: SparkSession, tables_dir: str, hub: str = HUB_CITY) -> DataFrame:
    """The hub inserted before position 1, and written over position 1."""
    v = F.lit(hub)
    return _bookings(spark, tables_dir).select(
        "booking_id", arr.insert_at("route", 1, v).alias("inserted"),
        arr.insert_at("route", 1, v, replace=True).alias("replaced"))


ROUTE_WITH_HUB_SQL = """
SELECT booking_id,
       CASE WHEN route IS NULL THEN NULL WHEN len(route) < 1 THEN ['port margro']
            ELSE list_concat(route[1:1], ['port margro'], route[2:]) END AS inserted,
       CASE WHEN route IS NULL THEN NULL WHEN len(route) < 2 THEN route
            ELSE list_concat(route[1:1], ['port margro'], route[3:]) END AS replaced
FROM bookings
"""


def tags_without_first_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags with only the first 'bag' removed."""
    return _bookings(spark, tables_dir).select(
        "booking_id", arr.remove_first("tags", F.lit("bag")).alias("tags_out"))


TAGS_WITHOUT_FIRST_BAG_SQL = """
SELECT booking_id,
       CASE WHEN tags IS NULL THEN NULL
            WHEN coalesce(list_position(tags, 'bag'), 0) = 0 THEN tags
            ELSE list_concat(tags[1:list_position(tags, 'bag') - 1], tags[list_position(tags, 'bag') + 1:]) END AS tags_out
FROM bookings
"""


def tags_popped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last tag, the tags without it, and the emptied list."""
    popped, rest = arr.pop_at("tags", -1)
    return _bookings(spark, tables_dir).select(
        "booking_id", popped.alias("popped"), rest.alias("rest"), arr.cleared("tags").alias("cleared"))


TAGS_POPPED_SQL = """
SELECT booking_id, tags[-1] AS popped, tags[1:len(tags) - 1] AS rest,
       CASE WHEN tags IS NULL THEN NULL ELSE []::VARCHAR[] END AS cleared
FROM bookings
"""


def tag_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, membership of 'meal', count of 'bag', first 'bag' at or after 2."""
    t = F.col("tags")
    bag = arr.search(t, F.lit("bag"), 2)
    return _bookings(spark, tables_dir).select(
        "booking_id", bag["n"].alias("n_tags"), arr.contains_value(t, F.lit("meal")).alias("has_meal"),
        bag["matches"].alias("n_bag"), bag["first_pos"].alias("bag_from_2"))


TAG_SEARCH_SQL = """
SELECT booking_id, CAST(len(tags) AS INTEGER) AS n_tags,
       CASE WHEN tags IS NULL THEN NULL ELSE coalesce(list_position(tags, 'meal'), 0) > 0 END AS has_meal,
       CAST(len(list_filter(tags, lambda x: x = 'bag')) AS INTEGER) AS n_bag,
       CASE WHEN tags IS NULL THEN NULL ELSE CAST(coalesce(list_position(
            list_transform(tags, lambda x, i: coalesce(i - 1 >= 2 AND x = 'bag', false)), true), 0) - 1 AS INTEGER) END AS bag_from_2
FROM bookings
"""


def tags_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags by value (NULLs last), stably by length (NULLs last), reversed."""
    return _bookings(spark, tables_dir).select(
        "booking_id", F.array_sort("tags").alias("by_value"), arr.sort_values("tags", "length").alias("by_length"),
        F.reverse("tags").alias("reversed"))


TAGS_ORDERED_SQL = """
SELECT booking_id, list_sort(tags, 'ASC', 'NULLS LAST') AS by_value,
       list_transform(list_sort(list_transform(tags, lambda x, i: struct_pack(nl := x IS NULL, k := length(x), i := i, v := x))),
                      lambda s: s.v) AS by_length,
       list_reverse(tags) AS reversed
FROM bookings
"""


def tags_as_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags deduplicated keeping first occurrences, then with 'upgrade' added
    if absent, and without 'bag'."""
    return _bookings(spark, tables_dir).select(
        "booking_id", arr.set_edit("tags").alias("uniq"), arr.set_edit("tags", add=["upgrade"]).alias("with_upgrade"),
        arr.set_edit("tags", remove=["bag"]).alias("without_bag"))


TAGS_AS_SET_SQL = """
WITH u AS (
  SELECT booking_id,
         list_filter(tags, lambda x, i: CASE WHEN x IS NULL
                                        THEN list_position(list_transform(tags, lambda y: y IS NULL), true) = i
                                        ELSE list_position(tags, x) = i END) AS uniq
  FROM bookings)
SELECT booking_id, uniq,
       CASE WHEN uniq IS NULL THEN NULL WHEN coalesce(list_position(uniq, 'upgrade'), 0) > 0 THEN uniq
            ELSE list_append(uniq, 'upgrade') END AS with_upgrade,
       list_filter(uniq, lambda x: x IS NULL OR x <> 'bag') AS without_bag
FROM u
"""


def route_leg_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per position below both the route and legs lengths: the city
    and the flight of the leg departing from it."""
    b = _bookings(spark, tables_dir).select(
        "booking_id", arr.zip_to_shorter("route", F.col("legs.flight_id")).alias("_z"))
    return b.select("booking_id", F.posexplode("_z").alias("pos", "_p")).select(
        "booking_id", F.col("pos").cast("int").alias("pos"), F.col("_p")["route"].alias("from_city"),
        F.col("_p")["flight_id"].alias("flight_id"))


ROUTE_LEG_PAIRS_SQL = """
SELECT booking_id, CAST(i - 1 AS INTEGER) AS pos, route[i] AS from_city, legs[i].flight_id AS flight_id
FROM (SELECT booking_id, route, legs, unnest(range(1, least(len(route), len(legs)) + 1)) AS i FROM bookings
      WHERE route IS NOT NULL AND legs IS NOT NULL)
"""


def leg_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight ids and the fares of each booking's legs, in order."""
    return _bookings(spark, tables_dir).select(
        "booking_id", F.col("legs.flight_id").alias("flight_ids"), F.col("legs.fare_cents").alias("fares"))


LEG_FIELDS_SQL = """
SELECT booking_id, list_transform(legs, lambda l: l.flight_id) AS flight_ids,
       list_transform(legs, lambda l: l.fare_cents) AS fares
FROM bookings
"""


# ---------------------------------------------------------------- maps per booking
def fee_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee kinds sorted, their amounts in that order, and whether 'bag' is a key."""
    return _bookings(spark, tables_dir).select(
        "booking_id", mp.inspect("fees", "bag").alias("_f")).select(
        "booking_id", F.col("_f.keys").alias("fee_kinds"), F.col("_f.values").alias("fee_values"),
        F.col("_f.has_key").alias("has_bag"))


FEE_LISTING_SQL = """
SELECT booking_id, list_sort(map_keys(fees)) AS fee_kinds,
       list_transform(list_sort(map_keys(fees)), lambda k: fees[k]) AS fee_values,
       CASE WHEN fees IS NULL THEN NULL ELSE list_contains(map_keys(fees), 'bag') END AS has_bag
FROM bookings
"""


def fees_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees merged with the fixed update; the update wins on shared keys."""
    return _bookings(spark, tables_dir).select("booking_id", mp.upsert("fees", FEE_UPDATE).alias("merged"))


FEES_UPSERTED_SQL = """
SELECT booking_id, CASE WHEN fees IS NULL THEN NULL ELSE map_concat(fees, CAST(MAP {'bag': 2500, 'lounge': 4000} AS MAP(VARCHAR, BIGINT))) END AS merged
FROM bookings
"""


def fees_without_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees without the 'change' entry."""
    return _bookings(spark, tables_dir).select("booking_id", mp.drop_key("fees", "change").alias("fees_out"))


FEES_WITHOUT_CHANGE_SQL = """
SELECT booking_id, CASE WHEN fees IS NULL THEN NULL
                        ELSE map_from_entries(list_filter(map_entries(fees), lambda e: e.key <> 'change')) END AS fees_out
FROM bookings
"""


def fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each booking's non-NULL fee amounts."""
    return _bookings(spark, tables_dir).select("booking_id", mp.sum_values("fees").alias("total_fees"))


FEE_TOTALS_SQL = """
SELECT booking_id, CASE WHEN fees IS NULL THEN NULL ELSE CAST(coalesce(list_sum(map_values(fees)), 0) AS BIGINT) END AS total_fees
FROM bookings
"""


def double_booked_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats of a flight that at least two bookings claim, with those bookings' ids.

    Seats are compared upper-cased and without outer whitespace.  A seat is
    disputed when its smallest and largest booking differ, so lists are built for
    disputed seats only.
    """
    claims = (_bookings(spark, tables_dir).select("booking_id", F.explode("legs").alias("leg"))
              .select("leg.flight_id", F.upper(tx.trim_ws("leg.seat")).alias("seat"), "booking_id")
              .where("flight_id is not null and seat <> ''"))
    disputed = (claims.groupBy("flight_id", "seat").agg(F.min("booking_id").alias("a"), F.max("booking_id").alias("b"))
                .where("a < b").select("flight_id", "seat"))
    return rel.collect_distinct_sorted(claims.join(disputed, ["flight_id", "seat"], "left_semi"), ["flight_id", "seat"], "booking_id",
                                       "booking_ids", "n_bookings").select("flight_id", "seat", "n_bookings", "booking_ids")


DOUBLE_BOOKED_SEATS_SQL = r"""
WITH c AS (
  SELECT DISTINCT leg.flight_id AS flight_id, upper(regexp_replace(leg.seat, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')) AS seat, booking_id
  FROM (SELECT booking_id, unnest(legs) AS leg FROM bookings))
SELECT flight_id, seat, count(*) AS n_bookings, list(booking_id ORDER BY booking_id) AS booking_ids
FROM c WHERE flight_id IS NOT NULL AND seat <> '' GROUP BY flight_id, seat HAVING count(*) > 1
"""


def passenger_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of a passenger that are in the air together with another flight they booked, and with how many."""
    booked = (_bookings(spark, tables_dir).select("passenger_id", F.explode("legs").alias("leg"))
              .select("passenger_id", "leg.flight_id").where("flight_id is not null").distinct())
    times = read_table(spark, tables_dir, "flights").select("flight_id", "departure_time", "arrival_time").where("departure_time < arrival_time")
    return timelines.clashes(rel.join_dimension(booked, times, "flight_id"), "passenger_id", "departure_time", "arrival_time").select(
        "passenger_id", "flight_id", "n_clashes")


PASSENGER_CLASHES_SQL = """
WITH b AS (
  SELECT DISTINCT passenger_id, leg.flight_id AS flight_id FROM (SELECT passenger_id, unnest(legs) AS leg FROM bookings)),
f AS (SELECT passenger_id, flight_id, departure_time AS a, arrival_time AS z FROM b JOIN flights USING (flight_id) WHERE arrival_time > departure_time)
SELECT x.passenger_id, x.flight_id, count(*) AS n_clashes
FROM f x JOIN f y ON x.passenger_id = y.passenger_id AND x.flight_id <> y.flight_id AND x.a < y.z AND y.a < x.z GROUP BY ALL
"""
