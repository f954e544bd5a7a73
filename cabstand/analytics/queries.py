"""Trip analytics queries. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import demand, estimates, flows, vendors
from cabstand.sources.dataset import read_trips, read_zone_lookup
from cabstand.sources.filesystem import create_scratch_folder


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones for each hour of the week."""
    return demand.get_top_zones_by_hour(read_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups far exceed its weekday baseline, such as special events."""
    return demand.detect_demand_spikes(read_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickups and dropoffs per zone, with the day's cumulative net inflow."""
    return demand.compute_hourly_balance(read_trips(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between each pair of zones, in both directions."""
    return flows.build_flow_matrix(
        read_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the passenger flow graph."""
    return flows.compute_flow_rank(read_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into dispatch areas by their most frequent destinations."""
    return flows.find_catchments(read_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone-to-zone travel times using shortest paths over observed routes."""
    return flows.compute_shortest_travel_times(read_trips(spark, data_dir))


def vendor_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration statistics per vendor and hour of the day."""
    return vendors.compute_hourly_duration_stats(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per vendor and day."""
    return vendors.compute_daily_peak_concurrency(read_trips(spark, data_dir))


def vendor_wait_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropoff-to-pickup wait times per vendor and zone."""
    return vendors.compute_wait_gaps(read_trips(spark, data_dir))


def vendor_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by a proxy for passenger satisfaction, with refund and tip metrics."""
    return vendors.satisfaction(read_trips(spark, data_dir))


def approx_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time dimension's cardinality, per file and cumulatively across files."""
    sketches = estimates.TimeKeySketches(
        spark, create_scratch_folder(spark, "sketches")
    )
    sketches.add_files(read_trips(spark, data_dir))
    return sketches.estimates()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 total amount per pickup zone."""
    return estimates.estimate_amount_quantiles(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all trips."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))
