"""Evaluation metrics for holdout data, compared against featureless baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN_RANK_ERROR = 0.001
# Risk scores are binned to bound the size of the table used to compute the ROC curve.
NUM_RISK_BINS = 100_000


def compute_mae_with_baseline(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    training_labels: DataFrame,
) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = training_labels.approxQuantile(
        training_labels.columns[0], [0.5], MEDIAN_RANK_ERROR
    )
    baseline = F.lit(median[0] if median else None).cast("double")
    return predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col(label_col) - F.col(prediction_col))).alias("model_error"),
        F.avg(F.abs(F.col(label_col) - baseline)).alias("baseline_error"),
    )


def mean_poisson_deviance(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean Poisson deviance of predicted counts."""
    log_ratio = F.when(actual > 0, actual * F.log(actual / predicted)).otherwise(0)
    return F.avg(2 * (log_ratio - actual + predicted))


def evaluate_risk_predictions(
    predictions: DataFrame, label_col: str, risk_col: str
) -> DataFrame:
    """Compute ROC AUC (0.5 is chance), mean predicted risk and the observed positive rate."""
    bins = predictions.groupBy(
        F.floor(F.col(risk_col) * NUM_RISK_BINS).alias("step")
    ).agg(
        F.count_if(label_col).alias("events"),
        F.count_if(~F.col(label_col)).alias("others"),
        F.sum(risk_col).alias("risk_sum"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    positives = F.sum("events")
    negatives = F.sum("others")
    return bins.withColumn("wins", F.col("events") * negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)).alias("held_out_rows"),
        F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum("risk_sum"), positives + negatives).alias("mean_risk"),
        F.try_divide(positives, positives + negatives).alias("observed_share"),
    )
