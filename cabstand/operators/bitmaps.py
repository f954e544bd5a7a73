"""Bitmap sets for dense integer keys, such as timestamps in seconds.

Each `word` covers 64 consecutive keys. Map-side aggregation merges keys into words, so the shuffle
carries up to 64 times fewer rows than there are distinct keys and has no hot keys.
"""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.conditions import is_true
from cabstand.operators.joins import (
    KeySet,
    MembershipFilter,
    is_small,
    prepare_lookup_side,
)

WORDS_PER_BLOCK = 16


def word_index(key_col: str) -> Column:
    """Return the index of the 64-bit word that contains the key."""
    return F.shiftright(key_col, 6).alias("word")


def bit_mask(key_col: str) -> Column:
    """Return a 64-bit mask with only the key's bit set."""
    return F.expr(f"shiftleft(1L, CAST({key_col} & 63 AS INT))")


def find_missing_keys(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct non-null values in `wanted` that are not in `existing`, as `key`.

    Both DataFrames must have a single column.
    """

    def encode_keys(keys: DataFrame, mask_col: str) -> DataFrame:
        non_null_keys = keys.toDF("key").filter("key IS NOT NULL")
        return non_null_keys.select(word_index("key"), bit_mask("key").alias(mask_col))

    return (
        encode_keys(wanted, "wanted")
        .unionByName(encode_keys(existing, "held"), allowMissingColumns=True)
        .groupBy("word")
        .agg(F.expr("bit_or(wanted) & ~coalesce(bit_or(held), 0) AS bits"))
        .filter("bits <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS position")
        .filter("bit_get(bits, position) = 1")
        .selectExpr("shiftleft(word, 6) + position AS key")
    )


class KeyBitmap(MembershipFilter):
    """A key set built from (`word`, `bits`) rows, broadcastable even when the raw keys are not.

    Words are packed into blocks of 1,024 keys, so a year of seconds takes about 31,000 rows.
    """

    def __init__(self, words: DataFrame):
        offset = F.pmod("word", WORDS_PER_BLOCK)
        word_aggs = [
            F.max(F.when(offset == index, F.col("bits")))
            for index in range(WORDS_PER_BLOCK)
        ]
        # A block has at most 16 words, so map-side aggregation would not help.
        by_block = words.withColumn("_block", F.col("word") - offset).repartition(
            "_block"
        )
        self._blocks = prepare_lookup_side(
            by_block.groupBy("_block").agg(F.array(word_aggs).alias("_words"))
        )

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a bitmap from a column's non-null values."""
        words = df.filter(F.isnotnull(column)).groupBy(word_index(column))
        return cls(words.agg(F.bit_or(bit_mask(column)).alias("bits")))

    def flag(self, df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
        """Add a boolean membership column for each (flag name, source column) entry in `flags`."""
        for flag_col, column in flags.items():
            offset = F.pmod(word_index(column), WORDS_PER_BLOCK)
            bit = F.get("_words", offset.cast("int")).bitwiseAND(bit_mask(column))
            df = (
                df.join(
                    self._blocks, F.col("_block") == word_index(column) - offset, "left"
                )
                .withColumn(flag_col, is_true(bit != 0))
                .drop("_block", "_words")
            )
        return df


def build_membership_filter(df: DataFrame, column: str) -> MembershipFilter:
    """Return a `KeySet` of the column's values if the table is small, otherwise a `KeyBitmap`."""
    return (
        KeySet(df, column) if is_small(df.select(column)) else KeyBitmap.of(df, column)
    )
