"""Ranking and top-k selection for aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, the 1-based row number within each group. Intended for pre-aggregated data."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window))


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per group. Spark applies the limit per task before the shuffle."""
    return with_rank(df, order_by, within).filter(F.col("place") <= k)
