"""Taxi demand by zone and time period.

Each analysis aggregates trips by zone and period before applying window functions, so window
partition sizes depend on the number of zones and periods rather than on trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import hour_start, iso_weekday
from cabstand.functions.conditions import all_not_null
from cabstand.operators.frames import explode_records
from cabstand.operators.ranking import top_k_per_group
from cabstand.schemas import DROPOFF, PICKUP

BASELINE_WEEKS = 4


def filter_valid_pickups(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null pickup time and pickup zone."""
    return trips.filter(all_not_null(PICKUP, "pulocationid"))


def get_top_zones_by_hour(trips: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the busiest pickup zones per hour of the week, with their share of its trips."""
    time_cols = ["weekday", "hour"]
    counts = (
        filter_valid_pickups(trips)
        .withColumns({"weekday": iso_weekday(F.col(PICKUP)), "hour": F.hour(PICKUP)})
        .groupBy(*time_cols, "pulocationid")
        .agg(F.count("*").alias("trip_count"))
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(time_cols)
    )
    order_by = [F.desc("trip_count"), "pulocationid"]
    top_zones = top_k_per_group(
        counts.withColumn("share", share), order_by, time_cols, top_k
    )
    return top_zones.select(*time_cols, "place", "pulocationid", "trip_count", "share")


def detect_demand_spikes(
    trips: DataFrame, min_trips: int = 5, factor: float = 4
) -> DataFrame:
    """Find days when a zone has at least `min_trips` pickups and over `factor` times its baseline.

    The baseline is the mean count for the same weekday in the four weeks before and after. Days
    without trips count as 0.
    """
    daily_counts = (
        filter_valid_pickups(trips)
        .groupBy("pulocationid", F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(F.count("*").alias("trip_count"))
    )
    baseline_window = (
        Window.partitionBy("pulocationid", F.weekday("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, 7 * BASELINE_WEEKS)
    )
    count = F.col("trip_count")
    baseline = (F.sum(count).over(baseline_window) - count) / (2 * BASELINE_WEEKS)
    is_spike = (count >= min_trips) & (count > factor * F.col("baseline"))
    return daily_counts.withColumn("baseline", baseline).filter(is_spike)


def compute_hourly_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with cumulative net inflow since midnight."""
    events = trips.select(
        explode_records(
            {
                "zone_id": F.col("pulocationid"),
                "moment": F.col(PICKUP),
                "leaves": F.lit(True),
            },
            {
                "zone_id": F.col("dolocationid"),
                "moment": F.col(DROPOFF),
                "leaves": F.lit(False),
            },
        )
    )
    hourly = (
        events.filter(all_not_null("zone_id", "moment"))
        .groupBy("zone_id", hour_start(F.col("moment")).alias("hour_start"))
        .agg(
            F.count_if("leaves").alias("pickups"),
            F.count_if(~F.col("leaves")).alias("dropoffs"),
        )
    )
    window = Window.partitionBy("zone_id", F.col("hour_start").cast("date")).orderBy(
        "hour_start"
    )
    return hourly.withColumn(
        "day_balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(window)
    )
