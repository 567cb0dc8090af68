"""Declared schemas of the flight-operations tables and typed readers.

Every table is read with its schema declared, never inferred, so a file whose
column types drift fails loudly at the scan instead of changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)

AIRLINES = T.StructType([
    T.StructField("airline_id", T.LongType(), False),
    T.StructField("airline_name", T.StringType()),
    T.StructField("country", T.StringType()),
])

FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType(), False),
    T.StructField("airline_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("price", PRICE),
])

FLIGHT_INSERTS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("flight_id", T.LongType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_time", T.StringType()),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("price", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("flight_id", T.LongType()),
    T.StructField("posted_at", T.TimestampNTZType(), False),
    T.StructField("lang", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

LEG = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("seat", T.StringType()),
    T.StructField("fare_cents", T.LongType()),
])

BOOKINGS = T.StructType([
    T.StructField("booking_id", T.LongType(), False),
    T.StructField("passenger_id", T.LongType(), False),
    T.StructField("booked_at", T.TimestampNTZType(), False),
    T.StructField("route", T.ArrayType(T.StringType())),
    T.StructField("legs", T.ArrayType(LEG)),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("fees", T.MapType(T.StringType(), T.LongType())),
])

SEAT_MAPS = T.StructType([
    T.StructField("seat_map_id", T.LongType(), False),
    T.StructField("flight_id", T.LongType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("bag_kg", T.ArrayType(T.ArrayType(T.LongType()))),
])

AIRPORT_WEATHER = T.StructType([
    T.StructField("obs_id", T.LongType(), False),
    T.StructField("city", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("temp_unit", T.StringType()),
    T.StructField("wind_dir_deg", T.DoubleType()),
    T.StructField("wind_speed_kt", T.DoubleType()),
    T.StructField("visibility_km", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "airlines": AIRLINES,
    "flights": FLIGHTS,
    "flight_inserts": FLIGHT_INSERTS,
    "reviews": REVIEWS,
    "bookings": BOOKINGS,
    "seat_maps": SEAT_MAPS,
    "airport_weather": AIRPORT_WEATHER,
}

# Declared widths of the text columns, in characters.
DECLARED_WIDTHS = {
    "airline_name": 100,
    "country": 50,
    "source": 50,
    "destination": 50,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_typed_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column of ``df`` to ``schema``'s type, in schema order.

    Values are not altered: casts between equal types are no-ops that Catalyst
    removes, so filters on the result still push down to the scan.
    """
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append a batch of rows to a stored Parquet table, coerced to ``schema``."""
    load_typed_table(df, schema).write.mode("append").parquet(path)
