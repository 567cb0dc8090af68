"""Jobs on a few rows whose results were worked out by hand: NULLs, ties, repeats and unusual spellings."""

import datetime as dt
import decimal

import pytest

from tarmac.plans import bookings, changes, flights, ingest, reports, reviews, schedule, seats, statements, weather
from tarmac.sources.tables import SCHEMAS


@pytest.fixture()
def store(spark, scratch):
    """Writes tables to a fresh folder and returns it."""
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def day(d, h=0):
    return dt.datetime(2026, 1, d, h)


def euros(text):
    return None if text is None else decimal.Decimal(text)


def flight(i, source="a", destination="b", leaves=day(2), arrives=day(3), price="10.00", airline=1):
    return (i, airline, source, destination, leaves, arrives, euros(price))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def shuffles(df):
    """How often the plan of a result that has not run yet moves rows between tasks."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_second_cheapest_fare_counts_repeats(spark, store):
    tables = store(flights=[
        flight(1, price="5.00"), flight(2, " A", "B\t", price="5.00"), flight(3, price="7.00"), flight(4, price=None),
        flight(5, "b", "a", price="-1.00"), flight(6, "b", "a", price="0.00"),
        flight(7, "c", "a"), flight(8, "c", None), flight(9, None, "a"), flight(10, None, "a")])
    assert rows(schedule.route_nth_cheapest(spark, tables)) == [("a", "b", euros("5.00")), ("b", "a", euros("0.00"))]


def test_seats_claimed_by_two_bookings(spark, store):
    leg = lambda flight_id, seat: (flight_id, seat, 100)
    booked = lambda i, legs: (i, 7, day(1), None, legs, None, None)
    tables = store(bookings=[
        booked(3, [leg(1, "2a"), leg(1, " 2A "), None]), booked(2, [leg(1, "2A\n"), leg(2, "2A")]), booked(9, [leg(1, "2a")]),
        booked(4, [leg(5, "1C"), leg(5, "1c")]), booked(5, None), booked(6, []),
        booked(7, [leg(None, "9F"), leg(8, None), leg(8, "  ")]), booked(8, [leg(None, "9F"), leg(8, None), leg(8, "  ")])])
    assert rows(bookings.double_booked_seats(spark, tables)) == [(1, "2A", 3, [2, 3, 9])]


def test_load_sheets_total_every_level(spark, store):
    tables = store(seat_maps=[
        (3, 1, "economy", [[1, None], [], None]), (2, 1, "business", None), (1, 1, "economy", [[4]]), (4, 1, "economy", [[4]]),
        (5, 2, "economy", []), (6, None, "economy", [[9]]), (7, 3, "economy", None)])
    assert rows(seats.load_sheets(spark, tables)) == [
        (1, [[[4]], None, [[1, None], [], None], [[4]]], [[4], None, [1, 0, None], [4]], [4, None, 1, 4], 9),
        (2, [[]], [[]], [0], 0), (3, [None], [None], [None], 0)]


def test_change_log_compares_each_row_with_the_state_before(spark, store):
    text = lambda at: None if at is None else str(at)
    sent = lambda batch, at, i, price, leaves=day(5), arrives=day(6), airline=1: (
        batch, at, i, airline, "a", "b", text(leaves), text(arrives), price)
    tables = store(airlines=[(1, "x", "y")], flights=[flight(1, leaves=day(5), arrives=day(6))], flight_inserts=[
        sent(1, day(9), 1, "12.5"), sent(1, day(9), 1, "12.50"),                # agree as typed values: one change
        sent(1, day(8), 1, "10"),                                               # received earlier: changes nothing
        sent(2, day(7), 1, "13"), sent(2, day(7), 1, "14"),                     # differ at one position: both invalid
        sent(2, day(8), 1, "10", arrives=None), sent(3, day(8), 1, "10"),       # the arrival goes and comes back
        sent(4, day(1), 1, "n/a"), sent(4, day(1), 1, None), sent(4, day(1), 1, "99", airline=2),
        sent(1, day(1), 2, "1"), sent(5, day(1), 2, "1"), sent(6, day(1), 2, "2"), sent(1, day(1), None, "3")])
    at = [day(5), day(5), day(6), day(6)]
    assert rows(changes.fare_change_log(spark, tables)) == sorted([
        (1, 1, 1, day(9), *at, euros("10.00"), euros("12.50")),
        (1, 2, 2, day(8), *at[:3], None, euros("12.50"), euros("10.00")),
        (1, 3, 3, day(8), *at[:2], None, day(6), euros("10.00"), euros("10.00")),
        (2, 1, 6, day(1), *at, euros("1.00"), euros("2.00"))], key=repr)


def test_statements_call_tables_by_name(spark):
    numbers = spark.createDataFrame([(1, "x{2}"), (2, None)], "n int, t string")
    statement = """WITH doubled (m) AS (SELECT 2 * n FROM numbers), unused AS (SELECT 1 / 0 AS never),
                        numbers AS (SELECT * FROM numbers WHERE t RLIKE 'x.{3}')
                   SELECT m, (SELECT count(*) FROM numbers) AS c FROM doubled ORDER BY m DESC;  """
    assert [tuple(r) for r in statements.query_tables(spark, statement, {"numbers": numbers}).collect()] == [(4, 1), (2, 1)]
    assert not spark.catalog.tableExists("numbers")


def test_statement_of_named_subqueries(spark, store):
    tables = store(airlines=[(1, "x", None), (2, None, None), (3, "none", None)], flights=[
        flight(1, price="1.00"), flight(2, airline=2, price="9.00"), flight(3, airline=2, price=None), flight(4, airline=8, price="9.00")])
    assert rows(statements.airlines_above_mean(spark, tables)) == [(2, None, 1, 9.0)]


def test_filter_by_divisors_or_cities(spark, store):
    tables = store(flights=[
        flight(1, airline=15), flight(2, airline=5), flight(3, "port margro", "b", airline=1), flight(4, "port margro", "dorven", airline=1),
        flight(5, "Port Margro", "b", airline=1), flight(6, "port margro", None, airline=1), flight(7, None, "b", airline=None),
        flight(8, "port margro", "Dorven", airline=None), flight(9, airline=0)])
    assert [r[0] for r in rows(flights.logic_filter(spark, tables))] == [1, 3, 8, 9]


def test_empty_values_per_column(spark, store):
    tables = store(flights=[
        flight(0, "", None, airline=0, price="0.00"), flight(1, " ", "b", airline=None, price=None), flight(2, leaves=None, arrives=None)])
    assert {r[0]: r[1:] for r in rows(flights.empty_value_profile(spark, tables))} == {
        "flight_id": (3, 0, 1), "airline_id": (3, 1, 1), "source": (3, 0, 1), "destination": (3, 1, 0),
        "departure_time": (3, 1, 0), "arrival_time": (3, 1, 0), "price": (3, 1, 1)}


def test_flights_of_unknown_airlines(spark, store):
    tables = store(airlines=[(1, None, None), (1, "twice", None)], flights=[flight(1), flight(2, airline=2), flight(3, airline=None), flight(4, airline=2)])
    assert rows(flights.orphan_flights(spark, tables)) == [(2, 2), (4, 2)]


def test_feed_values_out_of_bounds(spark, store):
    sent = lambda i, source="a", leaves="2026-01-01 10:00:00", arrives=None, price="1": (1, day(1), i, 1, source, "b", leaves, arrives, price)
    tables = store(flight_inserts=[
        sent(1), sent(2, source="é" * 50), sent(3, source="x" * 51), sent(4, leaves="2026-02-30 10:00:00"), sent(5, arrives=""),
        sent(6, price="1.234"), sent(7, price=" -12.30 "), sent(8, price="123456789.00"), sent(None, leaves=None, price=None)])
    assert [(r[2], r[3]) for r in rows(ingest.feed_bound_violations(spark, tables))] == [
        (3, "source"), (4, "departure_time"), (5, "arrival_time"), (6, "price"), (8, "price")]


def test_airline_catalog_rules(spark, store):
    tables = store(airlines=[(1, "a", "b"), (2, None, "c" * 51), (3, "n" * 101, None), (4, "x", "c" * 50), (4, "x", "y"), (4, None, "y"), (5, "", "")])
    assert rows(ingest.airline_catalog_issues(spark, tables)) == [
        (2, "null_name"), (2, "wide_country"), (3, "wide_name"), (4, "dup_key"), (4, "null_name")]


def test_fares_on_the_hour(spark, store):
    half = dt.datetime(2026, 1, 2, 9, 30)
    tables = store(flights=[flight(1, price="1.50"), flight(2, price=None), flight(3, leaves=half), flight(4, leaves=None), flight(5, leaves=half, airline=None)])
    assert rows(flights.on_the_hour_fares(spark, tables)) == [(1, 4, 2, euros("1.50")), (None, 1, 0, euros("0.00"))]


def test_measures_of_a_flight(spark, store):
    tables = store(flights=[
        flight(1, leaves=day(2, 10), arrives=dt.datetime(2026, 1, 2, 12, 30), price="8.00"), flight(2, leaves=day(2), arrives=day(2), price="-8.00"),
        flight(3, leaves=dt.datetime(2026, 1, 2, 0, 10), arrives=day(2), price="1.00"), flight(4, arrives=None, price=None)])
    found = {r[0]: r[1:] for r in rows(flights.flight_measures(spark, tables))}
    assert found[1] == pytest.approx((150, 30, 3.2, 64.0, 2.0)) and found[4] == (None,) * 5
    assert found[2][:3] == (0, 0, None) and found[2][3:] == pytest.approx((64.0, -2.0))
    assert found[3][:2] == (-10, 50)


def test_monthly_revenue_adds_up_by_month(spark, store):
    tables = store(flights=[
        flight(1, leaves=dt.datetime(2026, 3, 31, 23), price="2.00"), flight(2, leaves=day(1), price="1.00"), flight(3, leaves=day(9), price=None),
        flight(4, leaves=None, price="4.00"), flight(5, leaves=dt.datetime(2026, 2, 1), price=None)])
    assert [(r[1] and r[1].month, r[2], r[3], r[4]) for r in sorted(flights.monthly_revenue(spark, tables).collect(), key=lambda r: str(r[1]))] == [
        (1, 2, euros("1.00"), euros("1.00")), (2, 1, euros("0.00"), euros("1.00")), (3, 1, euros("2.00"), euros("3.00")), (None, 1, euros("4.00"), euros("7.00"))]


def test_boards_and_shares_of_routes(spark, store):
    tables = store(flights=[
        flight(4, price="2.00"), flight(3, " A", "b", price="2.00"), flight(5, "A", "B ", price="5.00", airline=2), flight(6, price=None, airline=None),
        flight(7, "b", "a", price=None), flight(8, None, "a")])
    assert rows(flights.route_fare_board(spark, tables)) == [("a", "b", 4, 3, 3.0, euros("2.00"), 3), ("b", "a", 1, 0, None, None, None)]
    assert [r for r in rows(flights.route_airline_share(spark, tables)) if r[0] == "a"] == [
        ("a", "b", 1, 2, 50.0), ("a", "b", 2, 1, 25.0), ("a", "b", None, 1, 25.0)]


def test_countries_and_hours(spark, store):
    tables = store(airlines=[(1, "x", " Norland"), (2, "y", "NORLAND"), (3, "z", None), (4, "no flights", "Elsewhere")], flights=[
        flight(1, leaves=day(1, 5), price="1.00"), flight(2, leaves=day(2, 5), airline=2, price="4.00"), flight(3, leaves=None, airline=3, price=None),
        flight(4, leaves=day(2, 6), airline=9)])
    assert rows(flights.country_price_summary(spark, tables)) == [("NORLAND", 2, 2, 2.5), (None, 1, 1, None)]
    assert [(r[0], r[1], r[-1]) for r in rows(flights.hourly_departure_profile(spark, tables)) if r[0] is not None] == [(5, 2, 50.0), (6, 1, 25.0)]


def test_temperatures_round_half_to_even(spark, store):
    seen = lambda i, value: (i, "a", day(1), day(1), value, "C", None, None, None)
    tables = store(airport_weather=[seen(i, v) for i, v in enumerate([0.5, 1.5, 2.5, -0.5, -1.5, 2.4, None])])
    assert [None if r[2] is None else int(r[2]) for r in sorted(weather.rounded_temperatures(spark, tables).collect())] == [0, 2, 2, 0, -2, 2, None]


def test_tags_and_spending_per_passenger(spark, store):
    booked = lambda i, who, tags, fares, fees: (i, who, day(1), None, fares and [(1, "1A", f) for f in fares], tags, fees)
    tables = store(bookings=[
        booked(1, 7, ["bag", "bag", None], [100, None], {"bag": 5, "seat": None}), booked(2, 7, ["meal", "bag"], None, None), booked(3, 8, None, [], {})])
    assert rows(bookings.tag_counts(spark, tables)) == [(7, {"bag": 3, "meal": 1}), (8, {})]
    assert rows(bookings.passenger_spend(spark, tables)) == [(7, 2, 100, 5, 105), (8, 1, 0, 0, 0)]


def test_cabin_loads_and_review_scores(spark, store):
    wrote = lambda i, on, rating, text="x": (i, on, day(1), "en", rating, text)
    tables = store(airlines=[(1, "x", None), (2, "x", None)], flights=[flight(1), flight(2, airline=2), flight(3, airline=None)],
                   seat_maps=[(1, 1, "economy", [[0, 5], [None]]), (2, 1, "economy", [[7]]), (3, 3, "economy", None), (4, None, "economy", [[1]])],
                   reviews=[wrote(1, 1, 5, "A  b\n"), wrote(2, 2, 2, "a B"), wrote(3, 1, None, " "), wrote(4, None, 1, None), wrote(5, 3, 1, ""), wrote(6, 9, 1, "other")])
    assert rows(seats.cabin_load_by_flight(spark, tables))[:1] == [(1, 1, 2, 12, 2)]
    assert rows(reviews.review_scores_by_airline(spark, tables)) == [("x", 3, 3.5)]
    assert rows(reviews.copy_groups(spark, tables)) == [(1, 1, 2), (2, 1, 2)]


def test_airlines_of_one_name_are_merged(spark, store, tmp_path):
    tables = store(airlines=[(3, "Alder", "x"), (2, " ALDER\t", "y"), (5, None, None), (6, None, None), (7, " ", None), (8, "", None)],
                   flights=[flight(i, airline=a) for i, a in enumerate([3, 2, 5, 6, 7, 8, None, 99])])
    once = reports.airline_merge(spark, tables, str(tmp_path / "once"))
    assert [r[1] for r in rows(once)] == [2, 2, 5, 6, 7, 8, None, 99]
    assert [r[0] for r in rows(spark.read.parquet(str(tmp_path / "once/airlines.parquet")))] == [2, 5, 6, 7, 8]
    assert rows(reports.airline_merge(spark, str(tmp_path / "once"), str(tmp_path / "twice"))) == rows(once)


def test_scorecard_counts_everything_once(spark, store):
    tables = store(airlines=[(1, "x", None), (2, "x", None)], flights=[flight(1), flight(2), flight(3, airline=None)],
                   bookings=[(i, 7, day(1), None, legs, None, None) for i, legs in enumerate([[(1, "1A", 5), (1, "1B", None), None], [(3, "1A", 9)], None])],
                   reviews=[(i, on, day(1), "en", rating, "") for i, (on, rating) in enumerate([(1, 4), (1, None), (2, 1), (None, 5), (9, 5)])],
                   seat_maps=[(1, 1, "a", [[1, None], [2]]), (2, 1, "a", [[1, None], [2]]), (3, None, "a", [[50]]), (4, 2, "a", None)])
    assert rows(reports.airline_scorecard(spark, tables)) == [(1, "x", 2, 2, 5, 3, 2.5, 6), (2, "x", 0, 0, 0, 0, None, 0)]


def test_retention_and_ratings(spark, store):
    booked = lambda who, month, d=1: (0, who, dt.datetime(2026, month, d), None, None, None, None)
    tables = store(bookings=[booked(1, 1, 31), booked(1, 3), booked(1, 3), booked(2, 1), booked(3, 3)],
                   reviews=[(1, 1, day(1), "en", 5, "Été été 7x"), (2, 1, day(1), "en", 2, "x"), (3, 1, day(1), "en", None, "x"), (4, 1, day(1), "en", 1, None)])
    first = lambda month: dt.date(2026, month, 1)
    assert rows(reports.passenger_retention(spark, tables)) == [(first(1), 0, 2, 1.0), (first(1), 2, 1, 0.5), (first(3), 0, 1, 1.0)]
    assert rows(reports.rating_by_term(spark, tables)) == [("x", 2, 3.5), ("été", 1, 5.0)]


def test_flights_back_are_found_in_one_shuffle(spark, store):
    out = flight(1, " A", "b", day(2), day(3), "10.00")
    tables = store(flights=[
        out, out, flight(2, "B", "a\t", day(3), day(4), "7.00"), flight(3, "b", "a", day(17), day(18), "5.00"),
        flight(4, "b", "a", day(17, 1), day(18), "1.00"), flight(5, "b", "a", day(5), day(5), "1.00"), flight(6, "b", "a", day(5), day(6), None),
        flight(7, None, "a", day(5), day(6)), flight(8, "b", "a", None, day(6)), flight(9, "b", "a", day(17), day(19), "5.00")])
    found = schedule.return_trip_fares(spark, tables)
    assert shuffles(found) == 1
    assert rows(found) == [(1, 3, euros("5.00"), euros("15.00"))] * 2 + [(i, None, None, None) for i in range(2, 10)]


def test_commonest_character_splits_each_text_once(spark, store):
    texts = ["b\n\na", "ba", "aAA a", "", None, "\U0001f600é\U0001f600é", " ", "e\u0301e\u0301", "$\\1$\\1.", "xyyx\u2028", "y" + "z" * 100_000]
    tables = store(reviews=[(i, None, day(1), None, None, text) for i, text in enumerate(texts)] + [(0, None, day(1), None, None, texts[0])])
    found = reviews.commonest_char(spark, tables)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(text") == 1
    assert sorted(map(tuple, found.collect())) == [
        (0, "\n", 2), (0, "\n", 2), (1, "b", 1), (2, "a", 2), (5, "\U0001f600", 2), (6, " ", 1), (7, "e", 2), (8, "$", 2), (9, "x", 2), (10, "z", 100_000)]


def test_passengers_with_clashing_flights(spark, store):
    leg = lambda flight_id: (flight_id, None, None)
    booked = lambda i, passenger, *legs: (i, passenger, day(1), None, [*legs], None, None)
    tables = store(
        flights=[
            flight(1, leaves=day(2), arrives=day(9)), flight(2, leaves=day(4), arrives=day(4, 3)), flight(3, leaves=day(4, 3), arrives=day(4, 5)),
            flight(4, leaves=day(9), arrives=day(10)), flight(5, leaves=day(3), arrives=day(3)), flight(6, leaves=None), flight(7, arrives=None),
            flight(8, None, None, day(20), day(21)), flight(8, None, None, day(20), day(21))],
        bookings=[
            booked(1, 1, leg(1), leg(2), leg(2), None, leg(None)), booked(2, 1, leg(3), leg(4), leg(5), leg(6), leg(7), leg(99), leg(1)),
            booked(3, 2, leg(2), leg(3)), booked(4, 3, leg(8)), booked(5, 4), (6, 1, day(1), None, None, None, None)])
    found = bookings.passenger_clashes(spark, tables)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 4
    assert rows(found) == [(1, 1, 2), (1, 2, 1), (1, 3, 1), (3, 8, 1), (3, 8, 1)]  # a flight stored twice clashes with itself
