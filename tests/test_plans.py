"""Physical plans stay in the JVM, avoid pairwise joins, and push work into
the Parquet scan."""

import pytest

from tarmac.operators import relational
from tarmac.plans import flights, reviews, seats
from tests.test_sql_agreement import PAIRS

WRITES_TABLES = {"review_text_profile", "schedule_dedupe"}
EXTRA = {
    "price_quantiles": flights.price_quantiles,
    "route_count_estimate": flights.route_count_estimate,
    "ranked_listing": flights.ranked_listing,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(PAIRS) - WRITES_TABLES) + sorted(EXTRA))
def test_no_python_rows_or_pairwise_joins(spark, small_tables, name):
    job = EXTRA.get(name) or PAIRS[name][0]
    plan = plan_text(job(spark, small_tables))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, (name, operator)


def test_price_filter_reaches_the_scan(spark, small_tables):
    plan = plan_text(flights.priced_above(spark, small_tables))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,500.00)]" in plan
    assert "ReadSchema: struct<flight_id:bigint,price:decimal(10,2)>" in plan


def test_join_reads_only_needed_columns(spark, small_tables):
    plan = plan_text(flights.airline_price_summary(spark, small_tables))
    assert "ReadSchema: struct<flight_id:bigint,airline_id:bigint,price:decimal(10,2)>" in plan
    assert "ReadSchema: struct<airline_id:bigint,airline_name:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_per_review_text_jobs_do_not_shuffle(spark, small_tables):
    for job in (reviews.length_stats, reviews.trimmed_text, reviews.match_flags, reviews.letter_profile):
        assert "Exchange" not in plan_text(job(spark, small_tables))


def test_flights_are_filtered_by_referenced_ids_before_fact_joins(spark, small_tables):
    for job in (seats.cabin_load_by_flight, reviews.review_scores_by_airline):
        df = job(spark, small_tables)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
        assert "LeftSemi" in plan and "BroadcastHashJoin" in plan, job.__name__


def test_copy_sets_and_distinct_lists_read_and_shuffle_flights_once_per_need(spark, small_tables):
    """Without static broadcasts, as on tables too large for them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, scans, shuffles in ((flights.repeated_schedules_keep_first, 2, 2), (flights.destinations_by_airline, 1, 2)):
            plan = plan_text(job(spark, small_tables))
            assert plan.count("FileScan") <= scans, job.__name__
            assert plan.count("Exchange hashpartitioning") <= shuffles, job.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_building_fact_joins_scans_no_fact_table(spark, small_tables, monkeypatch):
    measured = []
    monkeypatch.setattr(relational, "fits_broadcast", lambda df, *bounds: measured.append(df.columns) or True)
    seats.cabin_load_by_flight(spark, small_tables)
    reviews.review_scores_by_airline(spark, small_tables)
    assert measured == [["airline_id", "airline_name"]]
