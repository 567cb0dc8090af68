"""Parsing and validation of the raw flight insert feed.

The feed arrives as text.  Parsing never raises: text that does not fit its
declared type becomes NULL, and validation says why a row was rejected.  All
checks are built-in expressions, evaluated in the task that reads the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import fits_broadcast
from tarmac.sources.tables import DECLARED_WIDTHS, PRICE

# Exact shape of a timestamp: yyyy-MM-dd HH:mm:ss, ASCII digits, seconds 00-59.
TIMESTAMP_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# A price: optional minus, digits, optionally a dot and one or two digits.
PRICE_TEXT_RE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

CONTENT_COLUMNS = ["airline_id", "source", "destination", "departure_time", "arrival_time", "price"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp_text(col: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-free timestamp; NULL for any
    other shape or an impossible calendar time (day 31 of a 30-day month,
    hour 24).  No session time zone is involved."""
    c = _c(col)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
                                  field(18, 2).cast("decimal(8,6)"))
    return F.when(c.rlike(TIMESTAMP_TEXT_RE), ts)


def parse_price_text(col: str | Column) -> Column:
    """Price text (surrounding spaces allowed) to decimal(10,2); NULL when the
    text is not a plain decimal with at most two places or does not fit."""
    t = F.trim(_c(col))
    return F.when(t.rlike(PRICE_TEXT_RE), t.try_cast(PRICE))


def too_wide(col: str | Column, width: int) -> Column:
    return F.length(_c(col)) > F.lit(width)


def typed_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed columns ``dep_ts``, ``arr_ts`` and ``price_dec``."""
    return feed.withColumns({
        "dep_ts": parse_timestamp_text("departure_time"),
        "arr_ts": parse_timestamp_text("arrival_time"),
        "price_dec": parse_price_text("price"),
    })


def rejection_reason(known_airline: Column) -> Column:
    """First rule a typed feed row breaks, or NULL when the row is valid.

    ``known_airline`` is true when the row's airline_id exists in the catalog.
    """
    w = DECLARED_WIDTHS
    return (F.when(F.col("flight_id").isNull(), F.lit("null_flight_id"))
            .when(F.col("airline_id").isNull(), F.lit("null_airline_id"))
            .when(~F.coalesce(known_airline, F.lit(False)), F.lit("unknown_airline"))
            .when(F.col("source").isNull(), F.lit("null_source"))
            .when(F.col("destination").isNull(), F.lit("null_destination"))
            .when(too_wide("source", w["source"]), F.lit("wide_source"))
            .when(too_wide("destination", w["destination"]), F.lit("wide_destination"))
            .when(F.col("dep_ts").isNull(), F.lit("bad_departure_time"))
            .when(F.col("arrival_time").isNotNull() & F.col("arr_ts").isNull(), F.lit("bad_arrival_time"))
            .when(F.col("price_dec").isNull(), F.lit("bad_price")))


def classify(feed: DataFrame, airline_ids: DataFrame) -> DataFrame:
    """The typed feed with a ``reason`` column (NULL for a valid row).

    ``airline_ids`` is the catalog's id column; it is small and broadcast
    after a size check.
    """
    ids = airline_ids.select(F.col("airline_id").alias("_known_id")).distinct()
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    typed = typed_feed(feed)
    joined = typed.join(ids, typed["airline_id"] == ids["_known_id"], "left")
    return joined.withColumn("reason", rejection_reason(F.col("_known_id").isNotNull())).drop("_known_id")


def as_flight_row(prefix: str = "") -> list[Column]:
    """Typed flights columns from a decided feed row (strings as sent)."""
    p = prefix
    return [F.col("flight_id"),
            F.col(f"{p}airline_id").alias("airline_id"),
            F.col(f"{p}source").alias("source"),
            F.col(f"{p}destination").alias("destination"),
            parse_timestamp_text(F.col(f"{p}departure_time")).alias("departure_time"),
            parse_timestamp_text(F.col(f"{p}arrival_time")).alias("arrival_time"),
            parse_price_text(F.col(f"{p}price")).alias("price")]
