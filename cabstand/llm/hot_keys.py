"""Salted joins and group aggregates for skewed data, where one key may hold a third of all rows.

Each row gets one of 64 salts. Per-key data is replicated only to the salts that key uses, so a rare
key costs one row and a hot key is spread over 64 tasks, which adaptive execution may split further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import alias_columns
from cabstand.operators.joins import is_small

_SALT_BITMASK_EXPR = "bit_or(shiftleft(1L, _salt)) AS _salts"


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(64)).cast("int"))


def _salted_join(
    salted_df: DataFrame, per_key_df: DataFrame, key: str, how: str
) -> DataFrame:
    replicated_df = (
        per_key_df.withColumnRenamed(key, "_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(_salts, _copy) = 1")
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_salt") == F.col("_copy")
    )
    return salted_df.join(replicated_df, join_condition, how).drop(
        "_key", "_salt", "_salts", "_copy"
    )


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy `having`.

    Equivalent to a window partitioned by `key`, without shuffling a whole group to one task.
    `salt_by` must name a column that varies within a group. Null keys form their own group.
    """
    salted_df = _add_salt(rows, salt_by)
    totals_df = (
        salted_df.groupBy(key)
        .agg(F.expr(_SALT_BITMASK_EXPR), *alias_columns(aggregates))
        .filter(having)
    )
    return _salted_join(salted_df, totals_df, key, "inner")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a materialized lookup table that has one narrow row per key.

    Broadcast the lookup table if it is small enough. Otherwise, salt the join using `salt_by`.
    """
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    salted_df = _add_salt(rows, salt_by)
    matched_lookup_df = (
        salted_df.groupBy(key).agg(F.expr(_SALT_BITMASK_EXPR)).join(lookup_df, key)
    )
    return _salted_join(salted_df, matched_lookup_df, key, how)
