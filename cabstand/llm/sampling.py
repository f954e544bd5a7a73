"""Bounded, hash-based training samples that are independent of input partitioning."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabstand.operators.frames import create_literal_df, alias_columns
from cabstand.schemas import LONG, TEXT, build_schema


def collect_sample(
    rows: DataFrame,
    size: int,
    row_key: Column,
    stratify_by: str | None = None,
    **values: Column
) -> list[Row]:
    """Collect `values` for up to `size` rows, sampled about evenly across `stratify_by` groups.

    Rows are deduplicated by `row_key`. Values are computed on the executors, and only for about
    twice the requested number of rows.
    """
    stratified_df = rows.withColumn(
        "_stratum", F.col(stratify_by) if stratify_by else F.lit("")
    )
    counts_df = stratified_df.groupBy("_stratum").count()
    strata = counts_df.orderBy(F.desc("count"), "_stratum").limit(size).collect()
    if not strata:
        return []
    sizes_df = create_literal_df(
        rows.sparkSession, strata, build_schema(_stratum=TEXT, _rows=LONG)
    )
    # Estimate each row's rank within its stratum when ordered by hash.
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64(row_key), 11) / 2.0**53 * F.col("_rows")
    )
    sampled_df = (
        stratified_df.join(F.broadcast(sizes_df), "_stratum")
        .filter(approx_rank < 2 * size / len(strata))
        .select(
            approx_rank.alias("place"), F.struct(*alias_columns(values)).alias("values")
        )
        .groupBy("place")
        .agg(F.min("values").alias("values"))
    )
    return [row["values"] for row in sampled_df.orderBy("place").limit(size).collect()]
