"""Storage for model parameters, predictions and evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.tables import Table

log = logging.getLogger(__name__)


class ModelStore:
    """The output tables of a single model. Retraining overwrites them."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.parameters = Table(spark, f"{path}/parameters")
        self.predictions = Table(spark, f"{path}/predictions")
        self.evaluation = Table(spark, f"{path}/evaluation")

    def report(self, metrics: DataFrame) -> None:
        """Store and log a single row of evaluation metrics."""
        log.info(
            "model in %s: %s",
            self.path,
            self.evaluation.replace(metrics).first().asDict(),
        )
