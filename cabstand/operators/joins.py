"""Joins against lookup tables whose size isn't known in advance."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import get_shuffle_partitions
from cabstand.sources.filesystem import materialize

# Tables up to this size on disk are treated as small without a row count.
TINY_BYTES = 256 * 1024
# Larger tables must meet both limits to be broadcast: a few MB of Parquet can hold millions of keys.
BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_ROWS = 1_000_000
# Maximum number of keys to test with an IN list instead of a join.
LISTED_KEYS = 500
# Inputs up to this size fit in one task regardless of skew, so hot key detection is skipped.
SKEW_BYTES = 128 * 1024 * 1024
# A key is hot if it exceeds this fraction of a sample of about SAMPLE_SIZE rows.
HOT_KEY_MIN_FRACTION = 0.002
SAMPLE_SIZE = 1_000_000
MAX_SALTS = 1_024


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    size = estimate_size_in_bytes(table)
    return size <= TINY_BYTES or (
        size <= BROADCAST_BYTES and table.count() <= BROADCAST_ROWS
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, otherwise a sort-merge join."""
    return table.hint("broadcast" if is_small(table) else "merge")


def _materialize_unless_tiny(df: DataFrame) -> DataFrame:
    return df if estimate_size_in_bytes(df) <= TINY_BYTES else materialize(df)


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Prepare the result of an aggregation or filter for use as the lookup side of a join.

    Unless it is tiny, the result is materialized to measure its size. A small result is broadcast,
    which avoids shuffling the other side. A large one enters the shuffle join as a plain scan. This
    matters because adaptive query execution only handles skew if no aggregation feeds the join.
    """
    return broadcast_if_small(_materialize_unless_tiny(df))


def find_hot_keys(rows: DataFrame, columns: Iterable[str]) -> list[int | None]:
    """Return the frequent values, including null, of the given integer columns.

    Returns at most about 1 / `HOT_KEY_MIN_FRACTION` keys per column. Keys are found by sampling,
    which affects how a join is partitioned but never its result.
    """
    row_count = rows.count() if estimate_size_in_bytes(rows) > SKEW_BYTES else 0
    if not row_count:
        return []
    sample_size = min(row_count, SAMPLE_SIZE)
    keys = rows.sample(sample_size / row_count, seed=0).select(
        F.explode(F.array(*columns)).alias("key")
    )
    hot_keys = (
        keys.groupBy("key")
        .count()
        .filter(F.col("count") > HOT_KEY_MIN_FRACTION * sample_size)
    )
    return [key for key, _ in hot_keys.collect()]


class SkewAwareLookup:
    """A materialized lookup table, prepared for joining its integer `key` to `columns` of `rows`.

    A small table is broadcast. Otherwise, rows with a hot key are salted by input partition ID,
    which distributes even exact duplicates and is stable across task retries. Lookup rows for hot
    keys are replicated for every salt value.
    """

    def __init__(
        self, table: DataFrame, key: str, rows: DataFrame, columns: Iterable[str]
    ):
        can_broadcast = is_small(table)
        self._table = table.hint("broadcast" if can_broadcast else "merge")
        self._key = F.col(key)
        self._hot = [] if can_broadcast else find_hot_keys(rows, columns)

    def join(self, rows: DataFrame, column: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join `rows` to the lookup table on `column`, adding all lookup columns."""
        join_key = F.col(column)
        if not self._hot:
            return rows.join(self._table, join_key == self._key, how)
        num_salts = min(get_shuffle_partitions(rows), MAX_SALTS)
        salt = F.when(
            join_key.isNull() | join_key.isin(self._hot),
            F.spark_partition_id() % num_salts,
        )
        max_salt = F.when(self._key.isin(self._hot), num_salts - 1).otherwise(0)
        replicated_df = self._table.withColumn(
            "_salt_met", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_condition = (join_key == self._key) & (
            F.col("_salt") == F.col("_salt_met")
        )
        salted_df = rows.withColumn("_salt", salt.otherwise(0))
        return salted_df.join(replicated_df, join_condition, how).drop(
            "_salt", "_salt_met"
        )


class MembershipFilter(ABC):
    """A set of integer keys for membership tests on columns. Null is never a member."""

    @abstractmethod
    def flag(self, rows: DataFrame, flags: Mapping[str, str]) -> DataFrame:
        """Add a boolean membership column for each (flag name, source column) entry in `flags`."""

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """Keep rows whose `column` value is in the set."""
        return self.flag(rows, {"_member": column}).filter("_member").drop("_member")

    def drop(self, rows: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Drop rows where any of `columns` has a value in the set."""
        for column in columns:
            rows = (
                self.flag(rows, {"_member": column})
                .filter("NOT _member")
                .drop("_member")
            )
        return rows


class KeySet(MembershipFilter):
    """A membership filter over the distinct non-null values of an integer column.

    Uses an IN list, a broadcast join or a salted join, depending on the number of keys. Null is
    never a member, and keys are deduplicated so that joins never fan out.
    """

    def __init__(self, rows: DataFrame, column: str):
        keys = _materialize_unless_tiny(
            rows.filter(F.isnotnull(column)).select(column).distinct()
        )
        first_keys = [key for (key,) in keys.take(LISTED_KEYS + 1)]
        self._table = keys.toDF("_key") if len(first_keys) > LISTED_KEYS else None
        self._listed = ", ".join(f"{key:d}L" for key in sorted(first_keys)) or "NULL"

    def flag(self, rows: DataFrame, flags: Mapping[str, str]) -> DataFrame:
        """Add a boolean membership column for each (flag name, source column) entry in `flags`."""
        lookup = (
            None
            if self._table is None
            else SkewAwareLookup(self._table, "_key", rows, flags.values())
        )
        for flag_col, column in flags.items():
            if lookup is None:
                rows = rows.withColumn(
                    flag_col, F.expr(f"(`{column}` IN ({self._listed})) IS TRUE")
                )
            else:
                joined_df = lookup.join(rows, column, "left")
                rows = joined_df.withColumn(flag_col, F.isnotnull("_key")).drop("_key")
        return rows
