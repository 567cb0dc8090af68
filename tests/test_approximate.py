"""Sketch-based jobs stay within their stated error of the exact answers."""

import math
import os

import duckdb

from tarmac.plans import flights


def exact(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{os.path.join(tables, 'flights.parquet')}')")
    return con.execute(sql).fetchall()


def test_price_quantiles_within_one_percent_of_rank(spark, tables):
    got = {r["airline_id"]: r for r in flights.price_quantiles(spark, tables).collect()}
    prices = {}
    for airline_id, price in exact(tables, "SELECT airline_id, price FROM flights WHERE price IS NOT NULL"):
        prices.setdefault(airline_id, []).append(price)
    ids = {r[0] for r in exact(tables, "SELECT DISTINCT airline_id FROM flights")}
    assert set(got) == ids
    for airline_id, row in got.items():
        values = sorted(prices.get(airline_id, []))
        assert row["n_priced"] == len(values)
        if not values:
            assert row["p50"] is None and row["p90"] is None
            continue
        slack = math.ceil(0.01 * len(values))
        for q, answer in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks, (airline_id, q, answer)
            assert min(abs(r - target) for r in ranks) <= slack, (airline_id, q)


def test_route_counts_within_five_percent(spark, tables):
    got = {r["airline_id"]: (r["n_rows"], r["approx_routes"])
           for r in flights.route_count_estimate(spark, tables).collect()}
    want = {a: (n, d) for a, n, d in exact(tables, """
        SELECT airline_id, count(*),
               count(DISTINCT CASE WHEN source IS NOT NULL AND destination IS NOT NULL
                                   THEN (source, destination) END)
        FROM flights GROUP BY airline_id""")}
    assert got.keys() == want.keys()
    for airline_id, (n_rows, routes) in want.items():
        assert got[airline_id][0] == n_rows
        assert abs(got[airline_id][1] - routes) <= 0.05 * routes, airline_id
