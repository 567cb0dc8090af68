"""Jobs over cabin seat maps: grids of checked-bag weights per seat row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import arrays as arr
from tarmac.operators import relational as rel
from tarmac.sources.tables import read_table

HEAVY_KG = 20     # bags strictly heavier than this are reported as heavy


def _seat_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seat_maps")


def cabin_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cabin's share of all seat maps, in percent."""
    return rel.percent_share(_seat_maps(spark, tables_dir).select("cabin"), "cabin")


CABIN_SHARE_SQL = """
SELECT cabin, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM seat_maps) AS pct
FROM seat_maps GROUP BY cabin
"""


def heavy_bags(spark: SparkSession, tables_dir: str, limit_kg: int = HEAVY_KG) -> DataFrame:
    """Bag weights above ``limit_kg``, read row by row, left to right."""
    return _seat_maps(spark, tables_dir).select(
        "seat_map_id", F.filter(arr.flatten_rows("bag_kg"), lambda x: x > limit_kg).alias("heavy"))


HEAVY_BAGS_SQL = """
SELECT seat_map_id, list_filter(flatten(bag_kg), lambda x: x > 20) AS heavy FROM seat_maps
"""


def grid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seat map: each row's sum and maximum, and the grid total."""
    g = F.col("bag_kg")
    return _seat_maps(spark, tables_dir).select(
        "seat_map_id", arr.row_sums(g).alias("row_sums"), arr.row_max(g).alias("row_max"),
        arr.total(g).alias("total_kg"))


GRID_TOTALS_SQL = """
SELECT seat_map_id, list_transform(bag_kg, lambda r: CAST(coalesce(list_sum(r), 0) AS BIGINT)) AS row_sums,
       list_transform(bag_kg, lambda r: list_max(r)) AS row_max,
       CASE WHEN bag_kg IS NULL THEN NULL ELSE CAST(coalesce(list_sum(flatten(bag_kg)), 0) AS BIGINT) END AS total_kg
FROM seat_maps
"""


def transposed_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grid transposed; ragged rows cut to the shortest row."""
    return _seat_maps(spark, tables_dir).select("seat_map_id", arr.transpose("bag_kg").alias("transposed"))


TRANSPOSED_GRIDS_SQL = """
SELECT seat_map_id,
       CASE WHEN bag_kg IS NOT NULL THEN
         list_transform(range(1, coalesce(list_min(list_transform(bag_kg, lambda r: coalesce(len(r), 0))), 0) + 1),
                        lambda j: list_transform(bag_kg, lambda r: r[j])) END AS transposed
FROM seat_maps
"""


def cabin_load_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight in the seat maps: maps, total bag weight, occupied seats,
    and the flight's airline.  Seat maps are aggregated per flight before the
    join, so the join carries one row per flight."""
    s = _seat_maps(spark, tables_dir)
    flat = arr.flatten_rows("bag_kg")
    per_map = s.select("flight_id", arr.total("bag_kg").alias("_kg"),
                       F.size(F.filter(flat, lambda x: x > 0)).alias("_occ"))
    load = per_map.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_maps"), F.coalesce(F.sum("_kg"), F.lit(0).cast("bigint")).alias("total_kg"),
        F.coalesce(F.sum("_occ"), F.lit(0)).cast("bigint").alias("occupied"))
    flights = read_table(spark, tables_dir, "flights").select("flight_id", "airline_id")
    # Only the flights that have seat maps are looked up.  Adaptive execution
    # broadcasts their ids if they turn out to be few.
    wanted = flights.join(load.select("flight_id"), "flight_id", "left_semi")
    return load.join(wanted, "flight_id", "left").select(
        "flight_id", "airline_id", "n_maps", "total_kg", "occupied")


CABIN_LOAD_BY_FLIGHT_SQL = """
WITH m AS (SELECT flight_id, coalesce(list_sum(flatten(bag_kg)), 0) AS kg,
                  coalesce(len(list_filter(flatten(bag_kg), lambda x: x > 0)), 0) AS occ FROM seat_maps),
l AS (SELECT flight_id, count(*) AS n_maps, CAST(sum(kg) AS BIGINT) AS total_kg, CAST(sum(occ) AS BIGINT) AS occupied
      FROM m GROUP BY flight_id)
SELECT l.flight_id, f.airline_id, l.n_maps, l.total_kg, l.occupied FROM l LEFT JOIN flights f ON l.flight_id = f.flight_id
"""


def load_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight, the grids of all its cabins by seat_map_id as one sheet, with
    totals per seat row, per grid and over all.  A NULL row or grid has a NULL
    total and adds nothing above; seat maps without a flight are left out."""
    added = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda t, x: t + F.coalesce(x, F.lit(0).cast("bigint")))
    grids = (read_table(spark, tables_dir, "seat_maps").where("flight_id is not null")
             .groupBy("flight_id").agg(F.array_sort(F.collect_list(F.struct("seat_map_id", "bag_kg"))).alias("maps")))
    by_row = F.transform("sheet", lambda grid: F.transform(grid, added))
    return (grids.select("flight_id", F.col("maps.bag_kg").alias("sheet")).withColumn("row_kg", by_row)
            .withColumn("map_kg", F.transform("row_kg", added)).withColumn("total_kg", added(F.col("map_kg"))))


LOAD_SHEETS_SQL = """
SELECT flight_id, sheet, row_kg, map_kg, coalesce(list_sum(map_kg), 0)::BIGINT AS total_kg FROM (
  SELECT *, list_transform(row_kg, lambda g: CASE WHEN g IS NOT NULL THEN coalesce(list_sum(g), 0)::BIGINT END) AS map_kg FROM (
    SELECT *, list_transform(sheet, lambda g: list_transform(g, lambda r: CASE WHEN r IS NOT NULL THEN coalesce(list_sum(r), 0)::BIGINT END)) AS row_kg
    FROM (SELECT flight_id, list(bag_kg ORDER BY seat_map_id) AS sheet FROM seat_maps WHERE flight_id IS NOT NULL GROUP BY flight_id)))
"""
