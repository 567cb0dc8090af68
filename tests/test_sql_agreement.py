"""Every job with a DuckDB statement of its result agrees with it.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys, so NULL handling, ties and copies are exercised.
"""

import os

import pytest

from tarmac.plans import bookings, changes, flights, ingest, reports, reviews, schedule, seats, statements, weather
from tests.conftest import DATA_ROOT
from tests.oracle import assert_matches

PAIRS = {
    "load_typed_flights": (flights.load_typed_flights, flights.LOAD_TYPED_FLIGHTS_SQL),
    "priced_above": (flights.priced_above, flights.PRICED_ABOVE_SQL),
    "duration_in_range": (flights.duration_in_range, flights.DURATION_IN_RANGE_SQL),
    "logic_filter": (flights.logic_filter, flights.LOGIC_FILTER_SQL),
    "empty_value_profile": (flights.empty_value_profile, flights.EMPTY_VALUE_PROFILE_SQL),
    "fare_records": (flights.fare_records, flights.FARE_RECORDS_SQL),
    "routes_with_known_airline": (flights.routes_with_known_airline, flights.ROUTES_WITH_KNOWN_AIRLINE_SQL),
    "mean_price_by_name_derived": (flights.mean_price_by_name_derived, flights.MEAN_PRICE_BY_NAME_SQL),
    "flights_with_airline": (flights.flights_with_airline, flights.FLIGHTS_WITH_AIRLINE_SQL),
    "priced_above_mean": (flights.priced_above_mean, flights.PRICED_ABOVE_MEAN_SQL),
    "count_mean_by_name_joined": (flights.count_mean_by_name_joined, flights.COUNT_MEAN_BY_NAME_JOINED_SQL),
    "airlines_serving_hub": (flights.airlines_serving_hub, flights.AIRLINES_SERVING_HUB_SQL),
    "orphan_flights": (flights.orphan_flights, flights.ORPHAN_FLIGHTS_SQL),
    "price_totals": (flights.price_totals, flights.PRICE_TOTALS_SQL),
    "mean_price_by_name": (flights.mean_price_by_name, flights.MEAN_PRICE_BY_NAME_SQL),
    "names_with_mean_above": (flights.names_with_mean_above, flights.NAMES_WITH_MEAN_ABOVE_SQL),
    "airline_price_summary": (flights.airline_price_summary, flights.AIRLINE_PRICE_SUMMARY_SQL),
    "on_the_hour_fares": (flights.on_the_hour_fares, flights.ON_THE_HOUR_FARES_SQL),
    "destinations_by_airline": (flights.destinations_by_airline, flights.DESTINATIONS_BY_AIRLINE_SQL),
    "nth_highest_price": (flights.nth_highest_price, flights.NTH_HIGHEST_PRICE_SQL),
    "price_rank_by_name": (flights.price_rank_by_name, flights.PRICE_RANK_BY_NAME_SQL),
    "top_flight_by_name": (flights.top_flight_by_name, flights.TOP_FLIGHT_BY_NAME_SQL),
    "repeated_schedules_keep_last": (flights.repeated_schedules_keep_last,
                                     flights.REPEATED_SCHEDULES_KEEP_LAST_SQL),
    "repeated_schedules_keep_first": (flights.repeated_schedules_keep_first,
                                      flights.REPEATED_SCHEDULES_KEEP_FIRST_SQL),
    "running_fares_by_time": (flights.running_fares_by_time, flights.RUNNING_FARES_BY_TIME_SQL),
    "running_fares_by_price": (flights.running_fares_by_price, flights.RUNNING_FARES_BY_PRICE_SQL),
    "monthly_revenue": (flights.monthly_revenue, flights.MONTHLY_REVENUE_SQL),
    "expensive_or_early": (flights.expensive_or_early, flights.EXPENSIVE_OR_EARLY_SQL),
    "cities_both_ends": (flights.cities_both_ends, flights.CITIES_BOTH_ENDS_SQL),
    "cities_source_only": (flights.cities_source_only, flights.CITIES_SOURCE_ONLY_SQL),
    "distinct_routes": (flights.distinct_routes, flights.DISTINCT_ROUTES_SQL),
    "flight_measures": (flights.flight_measures, flights.FLIGHT_MEASURES_SQL),
    "fare_interest": (flights.fare_interest, flights.FARE_INTEREST_SQL),
    "route_fare_board": (flights.route_fare_board, flights.ROUTE_FARE_BOARD_SQL),
    "country_price_summary": (flights.country_price_summary, flights.COUNTRY_PRICE_SUMMARY_SQL),
    "route_airline_share": (flights.route_airline_share, flights.ROUTE_AIRLINE_SHARE_SQL),
    "hourly_departure_profile": (flights.hourly_departure_profile, flights.HOURLY_DEPARTURE_PROFILE_SQL),
    "name_prefix_and_mask": (flights.name_prefix_and_mask, flights.NAME_PREFIX_AND_MASK_SQL),
    "reversed_names": (flights.reversed_names, flights.REVERSED_NAMES_SQL),
    "review_text_profile": (reviews.review_text_profile, reviews.REVIEW_TEXT_PROFILE_SQL),
    "length_stats": (reviews.length_stats, reviews.LENGTH_STATS_SQL),
    "case_forms": (reviews.case_forms, reviews.CASE_FORMS_SQL),
    "trimmed_text": (reviews.trimmed_text, reviews.TRIMMED_TEXT_SQL),
    "replaced_text": (reviews.replaced_text, reviews.REPLACED_TEXT_SQL),
    "stripped_text": (reviews.stripped_text, reviews.STRIPPED_TEXT_SQL),
    "match_flags": (reviews.match_flags, reviews.MATCH_FLAGS_SQL),
    "find_substring": (reviews.find_substring, reviews.FIND_SUBSTRING_SQL),
    "question_mark_index": (reviews.question_mark_index, reviews.QUESTION_MARK_INDEX_SQL),
    "split_and_join": (reviews.split_and_join, reviews.SPLIT_AND_JOIN_SQL),
    "token_classes_by_lang": (reviews.token_classes_by_lang, reviews.TOKEN_CLASSES_SQL),
    "char_histogram": (reviews.char_histogram, reviews.CHAR_HISTOGRAM_SQL),
    "commonest_char": (reviews.commonest_char, reviews.COMMONEST_CHAR_SQL),
    "letter_profile": (reviews.letter_profile, reviews.LETTER_PROFILE_SQL),
    "extreme_words": (reviews.extreme_words, reviews.EXTREME_WORDS_SQL),
    "prefix_word_counts": (reviews.prefix_word_counts, reviews.PREFIX_WORD_COUNTS_SQL),
    "palindromes": (reviews.palindromes, reviews.PALINDROMES_SQL),
    "anagram_sets": (reviews.anagram_sets, reviews.ANAGRAM_SETS_SQL),
    "review_scores_by_airline": (reviews.review_scores_by_airline, reviews.REVIEW_SCORES_BY_AIRLINE_SQL),
    "copy_groups": (reviews.copy_groups, reviews.COPY_GROUPS_SQL),
    "booking_history": (bookings.booking_history, bookings.BOOKING_HISTORY_SQL),
    "growth_index": (bookings.growth_index, bookings.GROWTH_INDEX_SQL),
    "passengers_with_all_tags": (bookings.passengers_with_all_tags, bookings.PASSENGERS_WITH_ALL_TAGS_SQL),
    "tag_counts": (bookings.tag_counts, bookings.TAG_COUNTS_SQL),
    "passenger_spend": (bookings.passenger_spend, bookings.PASSENGER_SPEND_SQL),
    "route_picks": (bookings.route_picks, bookings.ROUTE_PICKS_SQL),
    "tags_appended": (bookings.tags_appended, bookings.TAGS_APPENDED_SQL),
    "route_with_hub": (bookings.route_with_hub, bookings.ROUTE_WITH_HUB_SQL),
    "tags_without_first_bag": (bookings.tags_without_first_bag, bookings.TAGS_WITHOUT_FIRST_BAG_SQL),
    "tags_popped": (bookings.tags_popped, bookings.TAGS_POPPED_SQL),
    "tag_search": (bookings.tag_search, bookings.TAG_SEARCH_SQL),
    "tags_ordered": (bookings.tags_ordered, bookings.TAGS_ORDERED_SQL),
    "tags_as_set": (bookings.tags_as_set, bookings.TAGS_AS_SET_SQL),
    "route_leg_pairs": (bookings.route_leg_pairs, bookings.ROUTE_LEG_PAIRS_SQL),
    "leg_fields": (bookings.leg_fields, bookings.LEG_FIELDS_SQL),
    "fee_listing": (bookings.fee_listing, bookings.FEE_LISTING_SQL),
    "fees_upserted": (bookings.fees_upserted, bookings.FEES_UPSERTED_SQL),
    "fees_without_change": (bookings.fees_without_change, bookings.FEES_WITHOUT_CHANGE_SQL),
    "fee_totals": (bookings.fee_totals, bookings.FEE_TOTALS_SQL),
    "cabin_share": (seats.cabin_share, seats.CABIN_SHARE_SQL),
    "heavy_bags": (seats.heavy_bags, seats.HEAVY_BAGS_SQL),
    "grid_totals": (seats.grid_totals, seats.GRID_TOTALS_SQL),
    "transposed_grids": (seats.transposed_grids, seats.TRANSPOSED_GRIDS_SQL),
    "cabin_load_by_flight": (seats.cabin_load_by_flight, seats.CABIN_LOAD_BY_FLIGHT_SQL),
    "rounded_temperatures": (weather.rounded_temperatures, weather.ROUNDED_TEMPERATURES_SQL),
    "converted_readings": (weather.converted_readings, weather.CONVERTED_READINGS_SQL),
    "daily_summary": (weather.daily_summary, weather.DAILY_SUMMARY_SQL),
    "duplicate_feed_keys": (ingest.duplicate_feed_keys, ingest.DUPLICATE_FEED_KEYS_SQL),
    "feed_bound_violations": (ingest.feed_bound_violations, ingest.FEED_BOUND_VIOLATIONS_SQL),
    "parsed_feed_times": (ingest.parsed_feed_times, ingest.PARSED_FEED_TIMES_SQL),
    "airline_catalog_issues": (ingest.airline_catalog_issues, ingest.AIRLINE_CATALOG_ISSUES_SQL),
    "earliest_arrivals": (schedule.earliest_arrivals, schedule.EARLIEST_ARRIVALS_SQL),
    "departure_weather": (schedule.departure_weather, schedule.DEPARTURE_WEATHER_SQL),
    "peak_airborne": (schedule.peak_airborne, schedule.PEAK_AIRBORNE_SQL),
    "fare_list": (schedule.fare_list, schedule.FARE_LIST_SQL),
    "airline_merge": (reports.airline_merge, reports.AIRLINE_MERGE_SQL),
    "airline_scorecard": (reports.airline_scorecard, reports.AIRLINE_SCORECARD_SQL),
    "passenger_retention": (reports.passenger_retention, reports.PASSENGER_RETENTION_SQL),
    "rating_by_term": (reports.rating_by_term, reports.RATING_BY_TERM_SQL),
    "fare_change_log": (changes.fare_change_log, changes.FARE_CHANGE_LOG_SQL),
    "route_second_cheapest": (schedule.route_nth_cheapest, schedule.ROUTE_SECOND_CHEAPEST_SQL),
    "return_trip_fares": (schedule.return_trip_fares, schedule.RETURN_TRIP_FARES_SQL),
    "passenger_clashes": (bookings.passenger_clashes, bookings.PASSENGER_CLASHES_SQL),
    "load_sheets": (seats.load_sheets, seats.LOAD_SHEETS_SQL),
    "double_booked_seats": (bookings.double_booked_seats, bookings.DOUBLE_BOOKED_SEATS_SQL),
    "airlines_above_mean": (statements.airlines_above_mean, statements.AIRLINES_ABOVE_MEAN_SQL),
    "schedule_dedupe": (ingest.schedule_dedupe, ingest.SCHEDULE_DEDUPE_SQL),
}

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(DATA_ROOT, d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, dataset):
    job, sql = PAIRS[name]
    tables = os.path.join(DATA_ROOT, dataset)
    assert_matches(job(spark, tables), tables, sql)


def test_sorted_listing_keeps_its_order(spark, small_tables):
    assert_matches(flights.ranked_listing(spark, small_tables), small_tables, flights.RANKED_LISTING_SQL,
                   ordered=True)
