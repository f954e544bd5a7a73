"""Anomaly scores for trips whose fare, distance and duration are plausible alone but not jointly.

On a log scale, the three measures are tightly distributed within each tariff. A trip's score is its
Mahalanobis distance from that distribution, in standard deviations. The model is refitted without
the first fit's outliers, so that gross errors can't mask themselves by inflating the covariance.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import trip_seconds
from cabstand.functions.conditions import all_not_null
from cabstand.functions.numbers import is_finite
from cabstand.models.store import ModelStore
from cabstand.operators.joins import broadcast_if_small
from cabstand.schemas import PICKUP, SOURCE_FILE
from cabstand.sources.filesystem import materialize

MEASURES = ("fare_amount", "trip_distance", "duration_seconds")
# Measures are clamped to these minimums: $1, 0.05 miles and 10 seconds.
MEASURE_FLOORS = (1.0, 0.05, 10.0)
LOG_COLUMNS = tuple(f"log_{name}" for name in MEASURES)
# Metered, flat and negotiated fares. All other rate codes, including null, are pooled as tariff 0.
TARIFFS = (1, 2, 5)
# Tariffs with fewer trips than this fall back to the pooled distribution of all trips.
MIN_TRIPS_PER_TARIFF = 30
# Minimum log-scale (relative) standard deviation of every measure, even for flat fares.
MIN_STDDEV = 0.02
INLIER_THRESHOLD = 4.0
ANOMALY_THRESHOLD = 6.0


def _with_log_measures(trips: DataFrame) -> DataFrame:
    """Add `tariff` and the log of each measure, which is null for non-finite values.

    Refunds use the absolute value of the fare.
    """
    tariff = F.when(F.col("ratecodeid").isin(*TARIFFS), F.col("ratecodeid")).otherwise(
        0
    )
    values = [F.abs(MEASURES[0]), *map(F.col, MEASURES[1:])]
    log_measures = {
        name: F.when(is_finite(value), F.log(F.greatest(value, F.lit(floor))))
        for name, value, floor in zip(LOG_COLUMNS, values, MEASURE_FLOORS)
    }
    with_duration = trips.withColumn("duration_seconds", trip_seconds().cast("double"))
    return with_duration.withColumns({"tariff": tariff, **log_measures})


def _fit_tariff_distributions(features: DataFrame) -> DataFrame:
    """Estimate each tariff's mean (`center`) and row-major inverse covariance (`precision`)."""
    is_pooled = F.isnull("tariff")
    covered_tariffs = F.when(is_pooled, F.lit([0, *TARIFFS])).otherwise(
        F.array("tariff")
    )
    moments = (
        features.filter(all_not_null(*LOG_COLUMNS) & (F.least(*MEASURES) > 0))
        .rollup("tariff")
        .agg(
            F.count("*").alias("fitted_trips"),
            F.array([F.avg(name) for name in LOG_COLUMNS]).alias("center"),
            *[
                (
                    F.covar_pop(LOG_COLUMNS[i], LOG_COLUMNS[j])
                    + (i == j) * MIN_STDDEV**2
                ).alias(f"c{i}{j}")
                for i, j in combinations_with_replacement(range(3), 2)
            ],
        )
        .filter(is_pooled | (F.col("fitted_trips") >= MIN_TRIPS_PER_TARIFF))
        .withColumn("pooled", is_pooled)
        .withColumn("tariff", F.explode(covered_tariffs))
        .withColumn(
            "choice",
            F.row_number().over(Window.partitionBy("tariff").orderBy("pooled")),
        )
        .filter("choice = 1")
    )

    def cov(i: int, j: int) -> Column:
        return F.col("c{}{}".format(*sorted((i % 3, j % 3))))

    def cofactor(i: int, j: int) -> Column:
        return cov(i + 1, j + 1) * cov(i + 2, j + 2) - cov(i + 1, j + 2) * cov(
            i + 2, j + 1
        )

    determinant = sum(cov(0, j) * cofactor(0, j) for j in range(3))
    inverse = F.array(
        [cofactor(i, j) / determinant for i in range(3) for j in range(3)]
    )
    return moments.select(
        "tariff", "pooled", "fitted_trips", "center", inverse.alias("precision")
    )


def _score(features: DataFrame, distributions: DataFrame) -> DataFrame:
    """Add the Mahalanobis `score` and `oddest`, the measure least explained by the other two."""
    precision = F.col("precision")
    deltas = [F.col(name) - F.col("center")[i] for i, name in enumerate(LOG_COLUMNS)]
    weighted_deltas = [
        sum(precision[3 * i + j] * deltas[j] for j in range(3)) for i in range(3)
    ]
    z_scores = [
        F.abs(weighted) / F.sqrt(precision[4 * i])
        for i, weighted in enumerate(weighted_deltas)
    ]
    max_z = F.greatest(*z_scores)
    top_measures = [F.when(z == max_z, name) for z, name in zip(z_scores, MEASURES)]
    score_columns = {
        "score": F.sqrt(
            F.abs(
                sum(
                    weighted * delta for weighted, delta in zip(weighted_deltas, deltas)
                )
            )
        ),
        "oddest": F.coalesce(*top_measures),
    }
    scored = features.join(
        broadcast_if_small(distributions), "tariff", "left"
    ).withColumns(score_columns)
    return scored.select(*features.columns, *score_columns)


def fit_anomaly_model(trips: DataFrame, store: ModelStore) -> None:
    """Fit and save each tariff's distribution in two scans that shuffle only partial aggregates."""
    features = _with_log_measures(trips)
    initial_scores = _score(features, materialize(_fit_tariff_distributions(features)))
    store.parameters.replace(
        _fit_tariff_distributions(
            initial_scores.filter(F.col("score") <= INLIER_THRESHOLD)
        )
    )


def score_trips(trips: DataFrame, store: ModelStore) -> DataFrame:
    """Return every trip with its `score`, an `anomalous` flag and, if flagged, the `odd_measure`.

    The score is null only if a measure is missing or non-finite, or if there were no valid training
    trips. Trips with zero distance or duration are scored normally.
    """
    is_anomalous = F.col("score") > ANOMALY_THRESHOLD
    return _score(_with_log_measures(trips), store.parameters.read()).select(
        SOURCE_FILE,
        "vendorid",
        PICKUP,
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        *MEASURES,
        "score",
        is_anomalous.alias("anomalous"),
        F.when(is_anomalous, F.col("oddest")).alias("odd_measure"),
    )
