"""Estimated fares: the class that decides on small rows, and the error on flights whose price was hidden."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.estimates import estimate_missing
from tarmac.plans import schedule
from tarmac.sources.tables import read_table
from tests.conftest import DATA_ROOT


def test_the_closest_class_with_enough_values_decides(spark):
    known = [(i, "x", "p", v) for i, v in enumerate([1.0, 2.0, 9.0])] + [(10, "y", "p", 50.0)] + [(20 + i, None, "q", 70.0) for i in range(3)]
    asked = [(100, "x", "q", None), (101, "y", "q", None), (102, "y", None, None), (103, "new", "new", None), (104, None, None, None)]
    df = spark.createDataFrame(known + asked, "id int, a string, b string, v double")
    found = {r.id: r.guess for r in estimate_missing(df, "v", [F.col("a"), F.col("b")], "guess", min_rows=3).collect()}
    assert found == {100: 2.0, 101: 70.0, 102: 50.0, 103: 50.0, 104: 50.0}
    assert estimate_missing(df.where("v is null"), "v", [F.col("a")], "guess").collect() == []
    assert estimate_missing(df.where("v is not null"), "v", [F.col("a")], "guess").collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_hidden_prices_are_met_better_than_by_their_mean(spark, scratch, dataset):
    flights = read_table(spark, os.path.join(DATA_ROOT, dataset), "flights")
    hidden = F.pmod(F.xxhash64("flight_id"), F.lit(10)) == 0
    flights.withColumn("price", F.when(~hidden, F.col("price"))).write.parquet(f"{scratch}/flights.parquet")
    found = schedule.fare_estimates(spark, scratch)
    mean = flights.where(~hidden).agg(F.avg("price")).first()[0]
    error, plain, n = flights.where(hidden & F.col("price").isNotNull()).join(found, "flight_id", "left").agg(
        F.avg(F.abs(F.col("est_price") - F.col("price"))), F.avg(F.abs(F.col("price") - mean)), F.count_if(F.col("est_price").isNull())).first()
    assert n == 0 and error <= 0.7 * float(plain)
    assert found.count() == flights.where(hidden | F.col("price").isNull()).count()
