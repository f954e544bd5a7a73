"""Queries that train and apply models. Each takes a Spark session and a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, clusters, demand
from cabstand.models.store import ModelStore
from cabstand.models.trips import CancellationModel, DurationModel, FareModel
from cabstand.sources.dataset import read_trips
from cabstand.sources.filesystem import create_scratch_folder

HOLDOUT_START_DATE = date(2025, 1, 1)
FORECAST_HISTORY_START_DATE = date(2024, 1, 1)
FORECAST_START_DATE = date(2025, 2, 1)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_folder(spark, "model"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly pickups per zone."""
    trips = read_trips(spark, data_dir)
    return demand.forecast_week(
        trips,
        _create_model_store(spark),
        FORECAST_HISTORY_START_DATE,
        FORECAST_START_DATE,
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for holdout trips."""
    return DurationModel(_create_model_store(spark)).backtest(
        read_trips(spark, data_dir), HOLDOUT_START_DATE
    )


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual fares for holdout trips."""
    return FareModel(_create_model_store(spark)).backtest(
        read_trips(spark, data_dir), HOLDOUT_START_DATE
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation risk and actual outcome for holdout pickups."""
    return CancellationModel(_create_model_store(spark)).backtest(
        read_trips(spark, data_dir), HOLDOUT_START_DATE
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group zones into four clusters by their daily demand profile."""
    return clusters.cluster_zones(
        read_trips(spark, data_dir), _create_model_store(spark), seed=seed
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each trip's combination of fare, distance and duration."""
    trips = read_trips(spark, data_dir)
    store = _create_model_store(spark)
    anomalies.fit_anomaly_model(trips, store)
    return anomalies.score_trips(trips, store)
