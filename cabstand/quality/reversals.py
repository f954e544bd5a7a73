"""Match refunds to the charges that they reverse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import is_finite
from cabstand.operators.joins import is_small
from cabstand.operators.repeats import repeat_rows
from cabstand.schemas import DROPOFF, PICKUP, SOURCE_FILE
from cabstand.sources.filesystem import materialize

RIDE_KEYS = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")
_GROUP_KEYS = [*RIDE_KEYS, "amount"]


def _count_by_group_and_file(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*_GROUP_KEYS, SOURCE_FILE).count()


def _count_refunds_and_charges(trips: DataFrame) -> DataFrame:
    """Count refunds, and charges with a matching refund, per group, `is_refund` and file."""
    total = F.col("total_amount")
    valid_df = trips.filter(is_finite(total)).withColumn("amount", F.abs(total))
    refunds = materialize(_count_by_group_and_file(valid_df.filter(total < 0)))
    charges = valid_df.filter(total > 0)
    refund_keys = refunds.select(_GROUP_KEYS)
    if is_small(refund_keys):
        charges = _count_by_group_and_file(
            charges.join(F.broadcast(refund_keys), _GROUP_KEYS, "left_semi")
        )
    else:
        # Pre-aggregate so that duplicates of a ride enter the join as one row per file.
        charges = _count_by_group_and_file(charges).join(
            refund_keys.hint("merge"), _GROUP_KEYS, "left_semi"
        )
    flagged_refunds = refunds.withColumn("is_refund", F.lit(True))
    return flagged_refunds.unionByName(charges.withColumn("is_refund", F.lit(False)))


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return one row per refund with its `refund_file` and `charge_file` (null if unmatched).

    A refund can match a charge with the same non-null ride keys and the opposite total. Within
    such a group the k-th refund matches the k-th charge, both ordered by source file.

    Individual rows are never ranked, since a group can be arbitrarily large. Instead, refunds and
    charges are counted per file, so each file covers a run of consecutive positions. Splitting at
    every run boundary gives segments with one refund file and one charge file, which are then
    expanded back into rows.
    """
    is_refund = F.col("is_refund")
    run_end = F.col("run_end")
    file_window = Window.partitionBy(*_GROUP_KEYS, is_refund).orderBy(SOURCE_FILE)
    boundaries = (
        _count_refunds_and_charges(trips)
        .withColumn("run_end", F.sum("count").over(file_window))
        .groupBy(*_GROUP_KEYS, run_end)
        .agg(
            F.max(F.when(is_refund, F.col(SOURCE_FILE))).alias("refund_file"),
            F.max(F.when(~is_refund, F.col(SOURCE_FILE))).alias("charge_file"),
        )
    )
    # Backward-fill each segment's refund and charge file from the nearest run ending at or after it.
    desc_window = Window.partitionBy(_GROUP_KEYS).orderBy(run_end.desc())
    segments = boundaries.select(
        *RIDE_KEYS,
        (-F.col("amount")).alias("total_amount"),
        F.last("refund_file", ignorenulls=True).over(desc_window).alias("refund_file"),
        F.last("charge_file", ignorenulls=True).over(desc_window).alias("charge_file"),
        (run_end - F.lead(run_end, default=0).over(desc_window)).alias("length"),
    )
    return repeat_rows(segments.filter("refund_file IS NOT NULL"), "length")
