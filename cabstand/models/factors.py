"""A multiplicative rate model, as used in insurance pricing.

A prediction is the product of an exposure, a base rate and one factor per term. A term is a group
of columns, such as the pickup zone or the route. Terms are fitted sequentially. Each level's factor
is the ratio of its observed total to the total expected from earlier terms, shrunk towards 1 by a
prior, so rare levels have little effect and unseen levels have none.

Fitting needs only sums, so the training data is scanned once and aggregated to one row per
combination of levels. All further work is independent of the number of trips.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import create_literal_df, union_all
from cabstand.operators.joins import broadcast_if_small
from cabstand.schemas import DOUBLE, TEXT, build_schema
from cabstand.sources.filesystem import materialize

BASE_TERM = "base rate"


@dataclass(frozen=True)
class Term:
    """A group of columns with one factor per level. `prior` uses the same unit as `observed`."""

    columns: tuple[str, ...]
    prior: float

    @property
    def name(self) -> str:
        """The term's identifier in the stored model."""
        return " x ".join(self.columns)

    def apply(self, df: DataFrame, factors: DataFrame) -> DataFrame:
        """Multiply each row's `expected` by its level's factor, treating null as its own level."""
        levels = factors.select(
            "factor", *[F.col(name).alias(f"_{name}") for name in self.columns]
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.columns
        ]
        return (
            df.join(broadcast_if_small(levels), join_condition, "left")
            .withColumn(
                "expected", F.col("expected") * F.coalesce("factor", F.lit(1.0))
            )
            .drop(*levels.columns)
        )


@dataclass(frozen=True)
class RateModel:
    """A multiplicative rate model. `default_rate` is the base rate if nothing was observed."""

    terms: Sequence[Term]
    default_rate: float

    def fit(self, df: DataFrame) -> DataFrame:
        """Fit and return the factor table. Requires the term columns, `observed` and `exposure`."""
        columns = list(
            dict.fromkeys(name for term in self.terms for name in term.columns)
        )
        sums = [
            F.sum(F.col(name).cast("double")).alias(name)
            for name in ("observed", "exposure")
        ]
        aggregated_df = materialize(df.groupBy(columns).agg(*sums))
        observed, exposure = aggregated_df.agg(*sums).first()
        base_rate = observed / exposure if observed else self.default_rate
        schema = build_schema(term=TEXT, factor=DOUBLE)
        factor_dfs = [
            create_literal_df(df.sparkSession, [(BASE_TERM, base_rate)], schema)
        ]
        aggregated_df = aggregated_df.withColumn(
            "expected", F.col("exposure") * base_rate
        )
        for term in self.terms:
            factor = (F.sum("observed") + term.prior) / (F.sum("expected") + term.prior)
            factors = materialize(
                aggregated_df.groupBy(*term.columns).agg(factor.alias("factor"))
            )
            aggregated_df = term.apply(aggregated_df, factors)
            factor_dfs.append(factors.withColumn("term", F.lit(term.name)))
        return union_all(factor_dfs, fill_missing=True)

    def predict(self, factors: DataFrame, df: DataFrame) -> DataFrame:
        """Add a finite, positive `expected` column. Requires the term columns and `exposure`."""
        base_rate = factors.filter(F.col("term") == BASE_TERM).select("factor").scalar()
        df = df.withColumn("expected", F.col("exposure") * base_rate)
        for term in self.terms:
            df = term.apply(df, factors.filter(F.col("term") == term.name))
        return df
