"""Dashboard metrics. Each one takes the trip view and returns a small aggregate."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import labels, numbers
from cabstand.functions.clock import key_weekday
from cabstand.operators.concurrency import run_concurrently
from cabstand.operators.frames import create_literal_df
from cabstand.operators.ranking import with_rank
from cabstand.reports.view import TIME_PARTS, build_trip_view
from cabstand.schemas import TEXT, Star, build_schema
from cabstand.sources.tables import Table

TOP_ZONES = 10
MIN_SIGNIFICANT_TRIPS = 200_000

# Maps each chart series to the trip view column it groups by.
SERIES = {
    "month": "month",
    "week": "week",
    "day": "day",
    "hour": "hour",
    "pickup_zone": "zone_pickup",
    "dropoff_zone": "zone_dropoff",
    "payment": "payment_method",
    "vendor": "vendor_name",
}
ZONE_SERIES = ("pickup_zone", "dropoff_zone")


def is_cancelled() -> Column:
    """Return a predicate for cancelled trips: a total of exactly zero, for any payment type."""
    return F.col("total_amount") == 0


def revenue_aggregates() -> list[Column]:
    """Return the aggregate expressions for `trip_count`, `cancelled_count` and `revenue`."""
    return [
        F.count("*").alias("trip_count"),
        F.count_if(is_cancelled()).alias("cancelled_count"),
        numbers.money_sum("total_amount").alias("revenue"),
    ]


def revenue_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the output of `revenue_aggregates`."""
    return [
        F.sum("trip_count").alias("trip_count"),
        F.sum("cancelled_count").alias("cancelled_count"),
        numbers.money_sum("revenue").alias("revenue"),
    ]


def with_cancellation_rate(metrics: DataFrame) -> DataFrame:
    """Add `cancellation_rate`, as a percentage, to the output of `revenue_aggregates`."""
    rate = numbers.percentage(F.col("cancelled_count"), F.col("trip_count"))
    return metrics.withColumn("cancellation_rate", rate)


def revenue_by_vendor_and_payment(view: DataFrame) -> DataFrame:
    """Compute `revenue_aggregates` per vendor name and payment method."""
    return view.groupBy("vendor_name", "payment_method").agg(*revenue_aggregates())


def compute_kpis(view: DataFrame) -> DataFrame:
    """Return one row with trip counts, revenue and cancellation rate, plus display text."""
    return with_cancellation_rate(view.agg(*revenue_aggregates())).withColumns(
        {
            "revenue_text": numbers.dollars_text(F.col("revenue")),
            "rate_text": numbers.format_percent(F.col("cancellation_rate")),
        }
    )


def build_chart_series(
    view: DataFrame, names: Iterable[str] = SERIES, top_n: int = TOP_ZONES
) -> DataFrame:
    """Compute the named series in one pass, returning series, ordinal, label, trip_count, place.

    Calendar series have an `ordinal` and are ranked in calendar order; the others are ranked by
    descending count, then by label. Rows with a null label are dropped, and zone series are limited
    to `top_n` rows. The dashboard labels ISO weeks 1 to 7 as weekdays; use `count_trips_by_weekday`
    for the actual days of the week.
    """
    columns = {name: SERIES[name] for name in names}
    ordinal_cols = [column for column in columns.values() if column in TIME_PARTS]
    label_cols = [column for column in columns.values() if column not in TIME_PARTS]
    series_name_exprs = [
        F.when(F.grouping(column) == 0, name) for name, column in columns.items()
    ]
    counts = view.groupingSets(
        [[column] for column in columns.values()], *columns.values()
    ).agg(
        F.coalesce(*series_name_exprs).alias("series"), F.count("*").alias("trip_count")
    )
    series = F.col("series")
    ordinal = F.coalesce(*ordinal_cols, F.lit(None).cast("int"))
    label = (
        F.when(series == "month", labels.month_label(ordinal))
        .when(series == "week", labels.weekday_label(ordinal))
        .when(series == "hour", labels.hour_label(ordinal))
        .otherwise(F.coalesce(*label_cols, ordinal.cast("string")))
    )
    points = counts.select(
        series, ordinal.alias("ordinal"), label.alias("label"), "trip_count"
    )
    order_by = ["ordinal", F.desc("trip_count"), "label"]
    ranked = with_rank(points.filter("label IS NOT NULL"), order_by, within=["series"])
    return ranked.filter(~series.isin(*ZONE_SERIES) | (F.col("place") <= top_n))


def get_busiest_zones(view: DataFrame, top_n: int = TOP_ZONES) -> DataFrame:
    """Return the top pickup and dropoff zones by trip count, merging IDs that share a name."""
    return build_chart_series(view, ZONE_SERIES, top_n).select(
        F.substring_index("series", "_", 1).alias("zone_role"),
        "place",
        F.col("label").alias("name_zone"),
        "trip_count",
    )


def count_trips_by_payment(view: DataFrame) -> DataFrame:
    """Count trips per payment method, ranked by descending count."""
    series = build_chart_series(view, ["payment"])
    return series.select(F.col("label").alias("payment_method"), "trip_count", "place")


def count_trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Count star-joined trips per day of the week, derived from the pickup time key."""
    weekday = key_weekday(F.col("id_time_pickup")).alias("weekday")
    counts = trips.groupBy(weekday).agg(F.count("*").alias("trip_count"))
    label = labels.weekday_label(F.col("weekday")).alias("label")
    return counts.select("weekday", label, "trip_count")


def compute_vendor_metrics(
    view: DataFrame, min_trips: int = MIN_SIGNIFICANT_TRIPS
) -> DataFrame:
    """Compute trip count and mean total per vendor name; `significant` needs at least `min_trips`."""
    vendors = view.groupBy("vendor_name").agg(
        F.count("*").alias("trip_count"),
        (F.count("*") >= min_trips).alias("significant"),
        numbers.exact_mean("total_amount").alias("avg_amount"),
    )
    return (
        vendors.filter("vendor_name IS NOT NULL")
        .withColumn("avg_text", numbers.two_decimals(F.col("avg_amount")))
        .withColumn("label", F.concat("vendor_name", F.lit(": "), "avg_text"))
    )


def filter_significant_vendors(metrics: DataFrame) -> DataFrame:
    """Filter the output of `compute_vendor_metrics` to significant vendors for the trip chart."""
    return metrics.filter("significant").select("vendor_name", "trip_count")


def summarize_series(series: DataFrame) -> DataFrame:
    """Return the group count, total and peak of all eight series, including empty ones."""
    all_series = create_literal_df(
        series.sparkSession, [(name,) for name in SERIES], build_schema(series=TEXT)
    )
    return (
        series.unionByName(all_series, allowMissingColumns=True)
        .groupBy("series")
        .agg(
            F.count("trip_count").alias("group_count"),
            F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trip_count"),
            F.max("trip_count").alias("peak"),
        )
    )


class Dashboard:
    """The materialized tables that a dashboard front end reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.view = Table(spark, f"{path}/trip_view")
        self.series = Table(spark, f"{path}/series")
        self.headline = Table(spark, f"{path}/headline")
        self.vendors = Table(spark, f"{path}/vendors")
        self.vendor_chart = Table(spark, f"{path}/vendor_chart")

    def tables(self) -> list[Table]:
        """Return all dashboard tables."""
        return [self.view, self.series, self.headline, self.vendors, self.vendor_chart]

    def refresh(self, star: Star) -> DataFrame:
        """Run the star join once, overwrite all metrics from that snapshot and return the series."""
        view = self.view.replace(build_trip_view(star))
        series, _, _ = run_concurrently(
            self.spark,
            lambda: self.series.replace(build_chart_series(view)),
            lambda: self.headline.replace(compute_kpis(view)),
            lambda: self.refresh_vendors(view),
        )
        return series

    def refresh_vendors(
        self, view: DataFrame, min_trips: int = MIN_SIGNIFICANT_TRIPS
    ) -> DataFrame:
        """Overwrite the vendor metrics and the trip chart derived from them; return the metrics."""
        metrics = self.vendors.replace(compute_vendor_metrics(view, min_trips))
        self.vendor_chart.replace(filter_significant_vendors(metrics))
        return metrics
