"""Report queries over the star schema. Each takes a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.reports import dashboard, extracts, summaries, view
from cabstand.schemas import FACT, STAR_SCHEMAS
from cabstand.sources.dataset import read_existing_tables, read_star, read_table
from cabstand.sources.filesystem import create_scratch_folder
from cabstand.sources.tables import Table


def trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's nine-column denormalized view, with one row per trip."""
    return view.build_trip_view(read_star(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: trip count, revenue and cancellation rate."""
    return dashboard.compute_kpis(trip_view(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones and top ten dropoff zones by trip count."""
    return dashboard.get_busiest_zones(trip_view(spark, data_dir))


def time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month, week, day and hour, labelled and ranked in calendar order."""
    return dashboard.build_chart_series(trip_view(spark, data_dir), view.TIME_PARTS)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the week, derived from the pickup time key."""
    return dashboard.count_trips_by_weekday(view.star_join(read_star(spark, data_dir)))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per payment method, ranked by descending count."""
    return dashboard.count_trips_by_payment(trip_view(spark, data_dir))


def vendor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count and mean total per vendor; also write the significant-vendor chart."""
    dashboard_tables = dashboard.Dashboard(
        spark, create_scratch_folder(spark, "dashboard")
    )
    return dashboard_tables.refresh_vendors(trip_view(spark, data_dir))


def zero_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled trips. The filter is pushed down to the fact scan, before the joins."""
    return view.build_trip_view(
        view.filter_star(read_star(spark, data_dir), dashboard.is_cancelled())
    )


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight dashboard chart series in a single pass over the trips."""
    return dashboard.build_chart_series(trip_view(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip view and all dashboard metrics, and return a summary of each series."""
    dashboard_tables = dashboard.Dashboard(
        spark, create_scratch_folder(spark, "dashboard")
    )
    return dashboard.summarize_series(
        dashboard_tables.refresh(read_star(spark, data_dir))
    )


def trip_view_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one million trips, for analysis on a single machine."""
    return extracts.build_capped_view(read_star(spark, data_dir))


def sampled_dashboard(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a uniform one-in-ten sample of the trips and estimate yearly trip counts from it."""
    sample = extracts.sample_trips(read_star(spark, data_dir), seed=seed)
    stored_sample = Table(spark, create_scratch_folder(spark, "sample")).replace(sample)
    return extracts.estimate_yearly_trips(stored_sample)


def trip_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of trip counts and revenue by year, borough, vendor and payment."""
    cube = summaries.build_summary_cube(view.star_join(read_star(spark, data_dir)))
    return Table(spark, create_scratch_folder(spark, "cube")).replace(cube)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of trip counts and revenue with rolling sums."""
    return summaries.compute_daily_revenue(read_table(spark, data_dir, FACT))


def payment_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment method shares and tip rates per year and pickup borough."""
    return summaries.compute_payment_shares(view.star_join(read_star(spark, data_dir)))
