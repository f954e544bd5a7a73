"""Weekly forecast of hourly pickup counts per zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.analytics.demand import filter_valid_pickups
from cabstand.functions.clock import (
    HOURS_PER_WEEK,
    hour_of_week,
    add_hours,
    timestamp_ntz_lit,
)
from cabstand.models.evaluation import mean_poisson_deviance
from cabstand.models.factors import RateModel, Term
from cabstand.models.store import ModelStore
from cabstand.schemas import PICKUP
from cabstand.sources.filesystem import materialize

# The priors shrink low-volume zones towards the citywide weekly seasonality, while high-volume
# zones have enough pickups to fit their own pattern.
HOURLY_PICKUP_MODEL = RateModel(
    terms=(
        Term(("pulocationid",), prior=0.5),
        Term(("hour_of_week",), prior=20),
        Term(("pulocationid", "part_of_day"), prior=5),
        Term(("pulocationid", "weekend", "hour"), prior=20),
    ),
    default_rate=1.0,
)


def _build_weekly_grid(trips: DataFrame, start: date, cutoff: date) -> DataFrame:
    """Count training (`observed`) and holdout (`actual_trips`) pickups per zone and hour of week.

    Only zones with training pickups are included. Missing hours are filled with zero.
    """
    week_end = add_hours(timestamp_ntz_lit(cutoff), F.lit(HOURS_PER_WEEK))
    pickup = F.col(PICKUP)
    is_training = F.col(PICKUP) < timestamp_ntz_lit(cutoff)
    counts = materialize(
        filter_valid_pickups(trips)
        .filter((pickup >= timestamp_ntz_lit(start)) & (pickup < week_end))
        .groupBy("pulocationid", hour_of_week(pickup).alias("hour_of_week"))
        .agg(
            F.count_if(is_training).alias("observed"),
            F.count_if(~is_training).alias("actual_trips"),
        )
    )
    return (
        counts.groupBy("pulocationid")
        .agg(F.sum("observed").alias("zone_pickups"))
        .filter("zone_pickups > 0")
        .withColumn(
            "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
        )
        .join(counts, ["pulocationid", "hour_of_week"], "left")
        .fillna(0, ["observed", "actual_trips"])
    )


def forecast_week(
    trips: DataFrame, store: ModelStore, start: date, cutoff: date
) -> DataFrame:
    """Train on pickups in [`start`, `cutoff`), then store and return a 168-hour forecast.

    Any pickups already recorded for the forecast week appear as `actual_trips`. The stored
    evaluation compares the forecast's error against a baseline of each zone's hourly mean.
    """
    training_hours = (cutoff - start).days * 24
    if training_hours <= 0:
        raise ValueError("the cutoff must lie after the start")
    week_hour = F.col("hour_of_week")
    first_offset = F.pmod(week_hour - 24 * start.weekday(), HOURS_PER_WEEK)
    hours_ahead = F.pmod(week_hour - 24 * cutoff.weekday(), HOURS_PER_WEEK)
    grid = _build_weekly_grid(trips, start, cutoff).withColumns(
        {
            "hour": week_hour % 24,
            "part_of_day": F.floor(week_hour % 24 / 3),
            "weekend": week_hour >= 5 * 24,
        }
    )
    training_df = grid.withColumn(
        "exposure", F.ceil((training_hours - first_offset) / HOURS_PER_WEEK)
    )
    factors = store.parameters.replace(HOURLY_PICKUP_MODEL.fit(training_df))
    forecast = store.predictions.replace(
        HOURLY_PICKUP_MODEL.predict(
            factors, grid.withColumn("exposure", F.lit(1))
        ).select(
            "pulocationid",
            add_hours(timestamp_ntz_lit(cutoff), hours_ahead).alias("hour_start"),
            "actual_trips",
            F.col("expected").alias("predicted_trips"),
            (F.col("zone_pickups") / training_hours).alias("baseline_trips"),
        )
    )
    actual = F.col("actual_trips")
    store.report(
        forecast.agg(
            F.sum(actual).alias("held_out_rows"),
            mean_poisson_deviance(actual, F.col("predicted_trips")).alias(
                "model_error"
            ),
            mean_poisson_deviance(actual, F.col("baseline_trips")).alias(
                "baseline_error"
            ),
        )
    )
    return forecast.drop("baseline_trips")
