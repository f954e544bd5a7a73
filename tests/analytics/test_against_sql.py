import pytest

from cabstand.analytics import queries, sql
from tests.helpers import assert_matches_sql

CASES = {
    queries.top_zones_by_hour: sql.TOP_ZONES_BY_HOUR,
    queries.demand_spikes: sql.DEMAND_SPIKES,
    queries.zone_hourly_balance: sql.ZONE_HOURLY_BALANCE,
    queries.zone_flow_matrix: sql.ZONE_FLOW_MATRIX,
    queries.zone_catchments: sql.ZONE_CATCHMENTS,
    queries.vendor_trip_durations: sql.VENDOR_TRIP_DURATIONS,
    queries.peak_concurrent_trips: sql.PEAK_CONCURRENT_TRIPS,
    queries.vendor_wait_gaps: sql.VENDOR_WAIT_GAPS,
    queries.approx_frequent_routes: sql.FREQUENT_ROUTES,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, CASES[query], data_dir)
