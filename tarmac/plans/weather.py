"""Jobs over airport weather observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import numeric as num
from tarmac.functions import text as tx
from tarmac.sources.tables import read_table


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airport_weather")


def _unit() -> Column:
    return F.upper(tx.trim_ws("temp_unit"))


def temp_celsius() -> Column:
    """Temperature in Celsius; NULL for an unknown or missing unit."""
    t = F.col("temperature")
    return F.when(_unit() == "C", t).when(_unit() == "F", num.convert_units(t, "f_to_c"))


def temp_fahrenheit() -> Column:
    t = F.col("temperature")
    return F.when(_unit() == "C", num.convert_units(t, "c_to_f")).when(_unit() == "F", t)


def rounded_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, as its printed one-place decimal, rounded half to even."""
    return _weather(spark, tables_dir).select(
        "obs_id", "temp_unit", num.round_half_even("temperature", 0).alias("temp_rounded"))


ROUNDED_TEMPERATURES_SQL = """
SELECT obs_id, temp_unit, CAST(round_even(CAST(temperature AS DECIMAL(20,1)), 0) AS DECIMAL(10,0)) AS temp_rounded
FROM airport_weather
"""


def converted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature in Celsius and Fahrenheit, wind direction in radians."""
    return _weather(spark, tables_dir).select(
        "obs_id", temp_celsius().alias("temp_c"), temp_fahrenheit().alias("temp_f"),
        num.convert_units("wind_dir_deg", "deg_to_rad").alias("wind_dir_rad"))


CONVERTED_READINGS_SQL = """
SELECT obs_id,
       CASE upper(trim(temp_unit)) WHEN 'C' THEN temperature WHEN 'F' THEN (temperature - 32.0) * 5.0 / 9.0 END AS temp_c,
       CASE upper(trim(temp_unit)) WHEN 'C' THEN temperature * 9.0 / 5.0 + 32.0 WHEN 'F' THEN temperature END AS temp_f,
       wind_dir_deg * pi() / 180.0 AS wind_dir_rad
FROM airport_weather
"""


def observation_keys(df: DataFrame) -> DataFrame:
    """The columns a daily summary needs, per observation row."""
    return df.select("obs_id", F.lower(tx.trim_ws("city")).alias("city_key"),
                     F.to_date("observed_at").alias("day"), temp_celsius().alias("temp_c"))


def summarize_days(obs: DataFrame) -> DataFrame:
    """Daily per-city summary of de-duplicated observations.

    Re-sent rows repeat an obs_id with identical values, so the first level
    collapses (city, day, obs_id) with map-side combining; the second level
    summarises each (city, day).  Neither level puts a hot key on one task.
    """
    one = obs.groupBy("city_key", "day", "obs_id").agg(F.max("temp_c").alias("temp_c"))
    return one.groupBy("city_key", "day").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count("temp_c").alias("n_temp"),
        F.avg("temp_c").alias("mean_c"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature summary per normalised city, in Celsius, re-sent
    observations counted once."""
    return summarize_days(observation_keys(_weather(spark, tables_dir)))


DAILY_SUMMARY_SQL = r"""
WITH o AS (SELECT DISTINCT obs_id,
                  lower(regexp_replace(city, '^[\s\p{Z}\x{0b}\x{85}]+|[\s\p{Z}\x{0b}\x{85}]+$', '', 'g')) AS city_key,
                  CAST(observed_at AS DATE) AS day,
                  CASE upper(trim(temp_unit)) WHEN 'C' THEN temperature WHEN 'F' THEN (temperature - 32.0) * 5.0 / 9.0 END AS temp_c
           FROM airport_weather)
SELECT city_key, day, count(*) AS n_obs, count(temp_c) AS n_temp, avg(temp_c) AS mean_c, min(temp_c) AS min_c, max(temp_c) AS max_c
FROM o GROUP BY city_key, day
"""
