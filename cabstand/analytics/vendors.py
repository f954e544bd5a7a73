"""Vendor performance metrics.

Trips are heavily skewed toward one vendor, so no window runs over all of a vendor's trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import labels
from cabstand.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    trip_seconds,
)
from cabstand.functions.conditions import all_not_null, is_true
from cabstand.functions.numbers import is_finite
from cabstand.operators.frames import explode_records
from cabstand.operators.ordered import exact_percentiles, with_preceding_aggregate
from cabstand.operators.ranking import with_rank
from cabstand.schemas import DROPOFF, PICKUP

MAX_WAIT_SECONDS = 3_600
Z_95 = 1.96


def _filter_positive_duration(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col(DROPOFF) > F.col(PICKUP))


def compute_hourly_duration_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration per vendor name and pickup hour."""
    durations = _filter_positive_duration(trips).select(
        labels.vendor_name(F.col("vendorid")).alias("vendor_name"),
        F.hour(PICKUP).alias("hour"),
        trip_seconds().alias("seconds"),
    )
    stats = exact_percentiles(
        durations, ["vendor_name", "hour"], "seconds", {"p50": 50, "p90": 90}
    )
    return stats.select(
        "vendor_name",
        "hour",
        F.col("row_count").alias("trip_count"),
        (F.col("value_sum").cast("double") / F.col("row_count")).alias("mean_seconds"),
        F.col("p50").cast("double").alias("median_seconds"),
        F.col("p90").cast("double").alias("p90_seconds"),
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return peak trip concurrency and when it was first reached, per vendor and pickup date.

    Uses a sweep line with +1 at pickup and -1 at dropoff, so each trip produces two events
    regardless of its duration.
    """
    start = {"instant": epoch_micros(F.col(PICKUP)), "change": F.lit(1)}
    end = {"instant": epoch_micros(F.col(DROPOFF)), "change": F.lit(-1)}
    events = (
        _filter_positive_duration(trips)
        .filter(all_not_null("vendorid"))
        .select("vendorid", explode_records(start, end))
    )
    extra_aggs = {"starts": F.count_if(F.col("change") > 0)}
    totals = with_preceding_aggregate(
        events, ["vendorid"], "instant", "change", F.sum, extra_aggs
    )
    active_trips = F.coalesce("preceding", F.lit(0)) + F.col("change")
    peak = F.max(
        F.struct(active_trips.alias("trips"), (-F.col("instant")).alias("earliness"))
    )
    return (
        totals.filter("starts > 0")
        .groupBy(
            "vendorid",
            from_epoch_micros(F.col("instant")).cast("date").alias("pickup_date"),
        )
        .agg(
            F.sum("starts").alias("trip_count"),
            peak["trips"].alias("peak_trips"),
            from_epoch_micros(-peak["earliness"]).alias("peak_at"),
        )
    )


def compute_wait_gaps(
    trips: DataFrame, max_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Summarize the gap between each pickup and the latest prior dropoff, per vendor and zone.

    The as-of match uses a running maximum over pickup and dropoff events to avoid a pairwise join.
    Pickups with a gap above `max_seconds` are treated as unmatched.
    """

    def build_event(zone_col: str, time_col: str) -> dict[str, Column]:
        micros = epoch_micros(F.col(time_col))
        return {
            "zone_id": F.col(zone_col),
            "instant": micros,
            "is_pickup": F.lit(time_col == PICKUP),
        }

    event_expr = explode_records(
        build_event("pulocationid", PICKUP), build_event("dolocationid", DROPOFF)
    )
    events = (
        trips.select("vendorid", event_expr)
        .filter(all_not_null("vendorid", "zone_id", "instant"))
        .withColumn("dropoff", F.when(~F.col("is_pickup"), F.col("instant")))
    )
    group_cols = ["vendorid", "zone_id"]
    pickups = F.col("pickups")
    gap = F.col("gap")
    extra_aggs = {"pickups": F.count_if("is_pickup")}
    wait_micros = F.col("instant") - F.col("preceding")
    matched_count = F.sum(F.when(gap.isNotNull(), pickups).otherwise(0))
    total_gap_seconds = F.sum(gap.cast("double") * pickups) / MICROS_PER_SECOND
    return (
        with_preceding_aggregate(
            events, group_cols, "instant", "dropoff", F.max, extra_aggs
        )
        .filter(pickups > 0)
        .withColumn(
            "gap", F.when(wait_micros <= max_seconds * MICROS_PER_SECOND, wait_micros)
        )
        .groupBy(group_cols)
        .agg(
            F.sum(pickups).alias("pickup_count"),
            matched_count.alias("matched_count"),
            F.try_divide(total_gap_seconds, matched_count).alias("mean_gap_seconds"),
            (F.max(gap) / MICROS_PER_SECOND).alias("max_gap_seconds"),
        )
    )


def _wilson_bound(share: Column, trials: Column, z: float) -> Column:
    spread = F.sqrt(share * (1 - share) / trials + z * z / (4.0 * trials * trials))
    return (share + z * z / (2.0 * trials) + z * spread) / (1 + z * z / trials)


def satisfaction(trips: DataFrame) -> DataFrame:
    """Rank vendors by a proxy for passenger satisfaction, since trips have no ratings.

    `satisfaction` is the share of rides that were not cancelled, disputed or waived, reported with
    its 95% Wilson interval. Ranking uses the lower bound so that small samples don't rank highly
    by chance. Refund rows duplicate a ride, so they are reported separately, as are tips. Tip
    metrics only include card payments because the meter doesn't record cash tips.
    """
    total = F.col("total_amount")
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    payment_type = F.col("payment_type")
    is_ride = total >= 0
    is_contested = is_true(payment_type.isin(labels.DISPUTE, labels.NO_CHARGE))
    has_tip_data = (
        (total > 0) & (payment_type == labels.CREDIT_CARD) & (fare > 0) & (tip >= 0)
    )
    has_tip_data &= is_finite(fare) & is_finite(tip)

    def rate_per_ride(condition: Column) -> Column:
        return F.try_divide(F.count_if(condition), F.count_if(is_ride))

    vendor_stats = (
        trips.filter(is_finite(total))
        .groupBy(labels.vendor_name(F.col("vendorid")).alias("vendor_name"))
        .agg(
            F.count_if(is_ride).alias("ride_count"),
            rate_per_ride(total == 0).alias("cancelled_share"),
            rate_per_ride(is_ride & is_contested).alias("contested_share"),
            rate_per_ride(total < 0).alias("refunds_per_ride"),
            F.avg(F.when(has_tip_data, (tip > 0).cast("int"))).alias("tipped_share"),
            # Cap the tip rate at 100% of the fare so a mistyped tip can't skew the mean.
            F.avg(F.when(has_tip_data, F.least(tip / fare, F.lit(1.0)))).alias(
                "mean_tip_rate"
            ),
            rate_per_ride((total > 0) & ~is_contested).alias("satisfaction"),
        )
        .filter("ride_count > 0")
    )
    bounds = {
        name: _wilson_bound(F.col("satisfaction"), F.col("ride_count"), z)
        for name, z in (("satisfaction_low", -Z_95), ("satisfaction_high", Z_95))
    }
    return with_rank(
        vendor_stats.withColumns(bounds), [F.desc("satisfaction_low"), "vendor_name"]
    )
