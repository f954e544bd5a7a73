"""DataFrame helpers for column names, casts, unions and small literal tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.errors import ColumnCollisionError
from cabstand.schemas import SOURCE_FILE


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; `fill_missing` fills missing columns with nulls."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=fill_missing)
    return union_df


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Build an expression that explodes each input row into one row per record in a single scan."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ColumnCollisionError` if any would collide."""
    lowercase_names = [name.lower() for name in rows.columns]
    duplicates = sorted(
        name for name, count in Counter(lowercase_names).items() if count > 1
    )
    if duplicates:
        raise ColumnCollisionError(
            f"column names collide once lower-cased: {', '.join(duplicates)}"
        )
    return rows.toDF(*lowercase_names)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, ignoring input name case. Missing columns are null."""
    name_map = {name.lower(): name for name in rows.columns}
    exprs = {
        name: F.col(name_map[name]) if name in name_map else F.lit(None)
        for name in schema.names
    }
    return rows.select(
        alias_columns({f.name: exprs[f.name].cast(f.dataType) for f in schema})
    )


def source_files(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct source file names. Collects only one row per file."""
    return sorted(row[0] for row in rows.select(SOURCE_FILE).distinct().collect())


def filter_by_source_files(rows: DataFrame, file_names: Iterable[str]) -> DataFrame:
    """Filter rows by source file. Predicate pushdown lets Parquet skip other files' row groups."""
    return rows.where(F.col(SOURCE_FILE).isin(list(file_names)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
