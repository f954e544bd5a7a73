from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from math import nan

import pytest

from cabstand.analytics import demand, estimates, queries, sql, vendors
from cabstand.functions.sql import LOADED_TRIPS_CTE, is_finite
from tests import brute_force
from tests.helpers import NOON, collect_sorted_rows, fetch_sql_rows, trip, make_trips_df


def test_flow_rank_matches_exact_pagerank(spark, data_dir):
    routes = fetch_sql_rows(f"WITH {sql.ROUTES_CTE} FROM routes", data_dir)
    ranks = collect_sorted_rows(queries.zone_flow_rank(spark, data_dir))
    scores = {zone: score for zone, score, _, _ in ranks}
    assert scores == pytest.approx(brute_force.page_rank(routes), rel=1e-8)
    for zone, _, out_trips, in_trips in ranks:
        assert out_trips == sum(count for origin, _, count in routes if origin == zone)
        assert in_trips == sum(
            count for _, destination, count in routes if destination == zone
        )


def test_travel_times_match_shortest_paths_over_median_durations(spark, data_dir):
    legs = fetch_sql_rows(sql.OBSERVED_LEGS, data_dir)
    direct_times = {leg[:2]: leg[2] for leg in legs}
    expected = [
        (*path, direct_times.get(path[:2])) for path in brute_force.shortest_paths(legs)
    ]
    assert collect_sorted_rows(queries.zone_travel_times(spark, data_dir)) == expected


def test_distinct_instants_are_estimated_within_five_percent(spark, data_dir):
    keys_by_file_sql = f"""WITH {LOADED_TRIPS_CTE} SELECT source_file,
        list(id_time_pickup) || list(id_time_dropoff) FROM keyed GROUP BY 1 ORDER BY 1"""
    expected, seen_keys = [], set()
    for file_name, keys in fetch_sql_rows(keys_by_file_sql, data_dir):
        file_keys = set(keys) - {None}
        seen_keys |= file_keys
        approx_counts = [
            pytest.approx(len(distinct), rel=0.05, abs=2)
            for distinct in (file_keys, seen_keys)
        ]
        expected.append((file_name, len(keys) - keys.count(None), *approx_counts))
    assert (
        collect_sorted_rows(queries.approx_distinct_instants(spark, data_dir))
        == expected
    )


def test_new_and_reissued_files_update_sketches_incrementally(spark, tmp_path):
    sketches = estimates.TimeKeySketches(spark, str(tmp_path))
    sketches.add_files(
        make_trips_df(spark, trip(source_file="b"), trip(source_file="c"))
    )
    second_batch = [
        trip(source_file="a", seconds=1),
        trip(None, source_file="c", seconds=2),
    ]
    sketches.add_files(make_trips_df(spark, *second_batch))
    assert collect_sorted_rows(sketches.estimates()) == [
        ("a", 2, 2, 2),
        ("b", 2, 2, 3),
        ("c", 1, 1, 4),
    ]


def test_amount_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    totals_by_zone_sql = f"""SELECT pulocationid, list_sort(list(total_amount)) FROM yellow_trips
        WHERE pulocationid IS NOT NULL AND {is_finite("total_amount")} GROUP BY 1"""
    totals_by_zone = dict(fetch_sql_rows(totals_by_zone_sql, data_dir))
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert dict(row[:2] for row in actual) == {
        zone: len(totals) for zone, totals in totals_by_zone.items()
    }
    for zone, count, *quantiles in actual:
        for probability, value in zip(estimates.AMOUNT_QUANTILES.values(), quantiles):
            assert value in totals_by_zone[zone]
            assert (
                bisect_left(totals_by_zone[zone], value)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(totals_by_zone[zone], value)
                >= (probability - 0.005) * count - 1
            )


def test_demand_spike_must_strictly_exceed_baseline(spark):
    trips_per_day = {0: 5, 28: 10, 35: 1, 100: 5, 101: 4}
    trips = [
        trip(NOON + timedelta(days=day)) for day in Counter(trips_per_day).elements()
    ]
    spikes = demand.detect_demand_spikes(make_trips_df(spark, *trips))
    assert collect_sorted_rows(spikes, "trip_count", "baseline") == [
        (5, 0.0),
        (10, 0.75),
    ]


def test_peak_concurrency_counts_multi_day_trips_and_excludes_dropoff_time(spark):
    back_to_back = [trip(), trip(NOON + timedelta(minutes=10))]
    trips = [trip(datetime(2024, 1, 8), seconds=5 * 86_400), *back_to_back]
    peaks = vendors.compute_daily_peak_concurrency(make_trips_df(spark, *trips))
    expected = [(1, 1, datetime(2024, 1, 8)), (2, 2, NOON)]
    assert collect_sorted_rows(peaks, "trip_count", "peak_trips", "peak_at") == expected


def test_satisfaction_accounts_for_sample_size_and_ignores_cash_tips(spark):
    large_sample = [trip(fare_amount=10.0, tip_amount=2.0)] * 90
    large_sample += [trip(payment_type=2, tip_amount=0.0)] * 6
    large_sample += [
        trip(total_amount=0.0),
        trip(total_amount=0.0, payment_type=4),
        trip(payment_type=3),
    ]
    large_sample += [
        trip(payment_type=None),
        trip(total_amount=-10.0),
        trip(total_amount=nan),
    ]
    tip_outlier = trip(vendorid=2, tip_amount=1e9)
    refund = trip(vendorid=7, total_amount=-1.0)
    ranked = vendors.satisfaction(
        make_trips_df(spark, *large_sample, tip_outlier, tip_outlier, refund)
    )
    first, second = ranked.orderBy("place").collect()
    assert first[1:8] == pytest.approx((100, 0.02, 0.02, 0.01, 1.0, 0.2, 0.97))
    assert first[8:10] == pytest.approx((0.9155, 0.9897), abs=1e-4)
    assert (second.ride_count, second.satisfaction, second.mean_tip_rate) == (2, 1, 1)
