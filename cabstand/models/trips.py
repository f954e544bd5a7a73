"""Trip-level models for duration, fare and cancellation risk."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import iso_weekday, trip_seconds, timestamp_ntz_lit
from cabstand.functions.conditions import all_not_null
from cabstand.functions.numbers import is_finite
from cabstand.models.evaluation import (
    compute_mae_with_baseline,
    evaluate_risk_predictions,
)
from cabstand.models.factors import RateModel, Term
from cabstand.models.store import ModelStore
from cabstand.schemas import PICKUP

ROUTE = ("pulocationid", "dolocationid")


class TripModel(ABC):
    """Base class for rate models trained on warehouse trips and saved to a model store."""

    rates: RateModel

    def __init__(self, store: ModelStore):
        self.store = store

    @abstractmethod
    def usable(self) -> Column:
        """Return a predicate for completed trips that are valid for training and evaluation."""

    @abstractmethod
    def observed(self) -> Column:
        """Return the label expression."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return `exposure` and the derived term columns, using only data known at pickup."""

    @abstractmethod
    def present(self, predictions: DataFrame) -> DataFrame:
        """Select the output columns from trips that have `observed` and `expected`."""

    @abstractmethod
    def evaluate(self, predictions: DataFrame, training_df: DataFrame) -> DataFrame:
        """Return a single row of evaluation metrics for the output of `present`."""

    def train(self, trips: DataFrame) -> None:
        """Fit the model on valid trips and store its parameters."""
        training_df = trips.filter(self.usable()).withColumns(self.features())
        self.store.parameters.replace(
            self.rates.fit(training_df.withColumn("observed", self.observed()))
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the stored model's prediction as `expected`, without dropping or shuffling rows."""
        features = self.features()
        features_df = trips.withColumns(features)
        return self.rates.predict(self.store.parameters.read(), features_df).drop(
            *features
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        """Train on pickups before `cutoff`; store, evaluate and return predictions for the rest."""
        valid_trips = trips.filter(self.usable())
        is_training = F.col(PICKUP) < timestamp_ntz_lit(cutoff)
        self.train(trips.filter(is_training))
        holdout_df = self.predict(valid_trips.filter(~is_training)).withColumn(
            "observed", self.observed()
        )
        predictions = self.store.predictions.replace(self.present(holdout_df))
        self.store.report(self.evaluate(predictions, valid_trips.filter(is_training)))
        return predictions


class DurationModel(TripModel):
    """Predicts trip duration in seconds.

    Routes are undirected. Unseen routes fall back to the pickup and drop-off zone factors.
    """

    rates = RateModel(
        terms=(
            Term(("within_zone",), prior=600),
            Term(("pulocationid",), prior=3_000),
            Term(("dolocationid",), prior=3_000),
            Term(("weekend", "hour"), prior=5_000),
            Term(("lower_zone", "higher_zone"), prior=300),
        ),
        default_rate=900.0,
    )

    def usable(self) -> Column:
        return all_not_null(*ROUTE) & trip_seconds().between(60, 10_800)

    def observed(self) -> Column:
        return trip_seconds().cast("double")

    def features(self) -> dict[str, Column]:
        return {
            "exposure": F.lit(1.0),
            "within_zone": F.col("pulocationid") == F.col("dolocationid"),
            "weekend": iso_weekday(F.col(PICKUP)) > 5,
            "hour": F.hour(PICKUP),
            "lower_zone": F.least(*ROUTE),
            "higher_zone": F.greatest(*ROUTE),
        }

    def present(self, predictions: DataFrame) -> DataFrame:
        output_exprs = ("observed AS actual_seconds", "expected AS predicted_seconds")
        return predictions.selectExpr(PICKUP, *ROUTE, *output_exprs)

    def evaluate(self, predictions: DataFrame, training_df: DataFrame) -> DataFrame:
        durations = training_df.select(self.observed().alias("seconds"))
        return compute_mae_with_baseline(
            predictions, "actual_seconds", "predicted_seconds", durations
        )


class FareModel(TripModel):
    """Predicts fares from a rate in dollars per mile, treating the base fare as one extra mile.

    Narrow distance bands per rate code let the model fit both metered and flat fares. The pickup
    zone distinguishes the two if the rate code is unknown, and the hour accounts for slow traffic.
    """

    rates = RateModel(
        terms=(
            Term(("ratecodeid",), prior=20),
            Term(("ratecodeid", "distance_band"), prior=20),
            Term(("ratecodeid", "hour"), prior=200),
            Term(("ratecodeid", "pulocationid"), prior=500),
        ),
        default_rate=4.0,
    )

    def usable(self) -> Column:
        return F.expr(
            "fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100"
        )

    def observed(self) -> Column:
        return F.col("fare_amount")

    def features(self) -> dict[str, Column]:
        distance = F.col("trip_distance")
        charged_miles = F.when(is_finite(distance) & (distance >= 0), distance + 1)
        return {
            "exposure": charged_miles,
            "distance_band": F.floor(F.log(1.05, charged_miles)),
            "hour": F.hour(PICKUP),
        }

    def present(self, predictions: DataFrame) -> DataFrame:
        output_exprs = ("trip_distance", "fare_amount", "expected AS predicted_fare")
        return predictions.selectExpr(PICKUP, *ROUTE, *output_exprs)

    def evaluate(self, predictions: DataFrame, training_df: DataFrame) -> DataFrame:
        fares = training_df.select("fare_amount")
        return compute_mae_with_baseline(
            predictions, "fare_amount", "predicted_fare", fares
        )


class CancellationModel(TripModel):
    """Predicts a pickup's cancellation risk from its vendor, hour and zone."""

    rates = RateModel(
        terms=(
            Term(("vendorid",), prior=1),
            Term(("hour",), prior=2),
            Term(("pulocationid",), prior=2),
        ),
        default_rate=0.001,
    )

    def usable(self) -> Column:
        return is_finite(F.col("total_amount"))

    def observed(self) -> Column:
        return F.col("total_amount") == 0

    def features(self) -> dict[str, Column]:
        return {"exposure": F.lit(1.0), "hour": F.hour(PICKUP)}

    def present(self, predictions: DataFrame) -> DataFrame:
        output_exprs = ("observed AS cancelled", "least(expected, 1D) AS risk")
        return predictions.selectExpr(PICKUP, "vendorid", "pulocationid", *output_exprs)

    def evaluate(self, predictions: DataFrame, training_df: DataFrame) -> DataFrame:
        return evaluate_risk_predictions(predictions, "cancelled", "risk")
