"""Multi-year summaries: a drill-down cube, daily revenue and payment shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import time_key_to_date
from cabstand.functions.conditions import all_not_null
from cabstand.functions.numbers import fits_int32, money_sum
from cabstand.reports.dashboard import revenue_rollup_aggregates, revenue_aggregates
from cabstand.schemas import MONEY_TOTAL

CUBE_ATTRIBUTES = ("year", "borough", "vendor_name", "payment_method")


def build_summary_cube(trips: DataFrame) -> DataFrame:
    """Compute `revenue_aggregates` over star-joined trips for all 16 grouping sets of the cube.

    `rolled_up` is a bitmask (8, 4, 2, 1) of the attributes that were rolled up. Trips are
    pre-aggregated at the finest grain, so only the aggregated rows are expanded 16 times.
    """
    pre_aggregated = trips.groupBy(*CUBE_ATTRIBUTES).agg(*revenue_aggregates())
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    cube = pre_aggregated.cube(*CUBE_ATTRIBUTES).agg(
        rolled_up, *revenue_rollup_aggregates()
    )
    return cube.select("rolled_up", *pre_aggregated.columns)


def compute_daily_revenue(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily trip counts and revenue, with 7-day and year-to-date revenue sums.

    Facts are pre-aggregated by date, and 32-bit time keys limit the range to under 50,000 dates.
    """
    time_key = F.col("id_time_pickup")
    pickup_date = F.col("pickup_date")
    is_current_day = F.col("age") == 0
    daily = (
        facts.filter(fits_int32(time_key))
        .groupBy(F.unix_date(time_key_to_date(time_key)).alias("day"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total"))
    )
    date_spine = daily.selectExpr(
        "explode(sequence(min(day), max(day))) AS day", "0 AS age"
    )
    # Each date's revenue contributes to the 7-day rolling sum of that date and the next six.
    rolling_totals = (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(
            F.date_from_unix_date(F.col("day") + F.col("age")).alias("pickup_date")
        )
        .agg(
            F.coalesce(F.sum(F.when(is_current_day, F.col("trips"))), F.lit(0)).alias(
                "trip_count"
            ),
            money_sum(F.when(is_current_day, F.col("total"))).alias("revenue"),
            money_sum("total").alias("revenue_7d"),
            F.bool_or(is_current_day).alias("in_span"),
        )
    )
    revenue_ytd = F.sum("revenue").over(
        Window.partitionBy(F.year(pickup_date)).orderBy(pickup_date)
    )
    totals_in_range = rolling_totals.filter("in_span").drop("in_span")
    return totals_in_range.withColumn("revenue_ytd", revenue_ytd.cast(MONEY_TOTAL))


def compute_payment_shares(trips: DataFrame) -> DataFrame:
    """Compute payment method shares and tip rates of star-joined trips by year and pickup borough."""
    group_cols = ("year", "borough", "payment_method")
    has_fare_and_tip = (F.col("fare_amount") > 0) & F.isnotnull("tip_amount")
    tips = F.sum(F.when(has_fare_and_tip, F.col("tip_amount"))).cast("double")
    fares = F.sum(F.when(has_fare_and_tip, F.col("fare_amount"))).cast("double")
    payment_metrics = (
        trips.filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("trip_count"), (tips / fares).alias("tip_rate"))
    )
    total_trips = F.sum("trip_count").over(Window.partitionBy("year", "borough"))
    year_window = Window.partitionBy("borough", "payment_method").orderBy(
        F.col("year").cast("bigint")
    )
    return (
        payment_metrics.withColumn("share", F.col("trip_count") / total_trips)
        .withColumn(
            "previous_share", F.max("share").over(year_window.rangeBetween(-1, -1))
        )
        .select(*group_cols, "trip_count", "share", "previous_share", "tip_rate")
    )
