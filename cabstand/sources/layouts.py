"""Read Parquet files whose schemas differ in column case, order, count and type width.

Spark's `mergeSchema` fails on a column that is an integer in one file and a double in another.
Instead, files are grouped by schema, each group is scanned separately, and the union widens types.
"""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from cabstand.errors import ColumnCollisionError
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import create_literal_df, union_all
from cabstand.schemas import TIMESTAMP_NTZ, build_schema


def read_footer_schema(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    """Read the schema of files written together from one Parquet footer, or None if none exists.

    Trip times are wall-clock times regardless of the declared type, so they map to TIMESTAMP_NTZ.
    """
    try:
        schema = spark.read.parquet(*paths).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        if error.getCondition() == "COLUMN_ALREADY_EXISTS":
            raise ColumnCollisionError(
                f"column names collide once lower-cased in {paths[0]}"
            ) from error
        raise
    timestamp_ltz = TimestampType()
    return build_schema(
        **{
            f.name: TIMESTAMP_NTZ if f.dataType == timestamp_ltz else f.dataType
            for f in schema
        }
    )


def scan_by_schema(
    spark: SparkSession,
    groups: Iterable[tuple[StructType | None, Sequence[str]]],
    **options: bool,
) -> list[DataFrame]:
    """Return one DataFrame per distinct schema in the given (schema, paths) pairs."""
    paths_by_schema: dict[StructType, list[str]] = {}
    for schema, paths in groups:
        if schema is not None:
            paths_by_schema.setdefault(schema, []).extend(paths)
    reader = spark.read.options(**options)
    return [
        reader.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def read_with_merged_schema(
    spark: SparkSession,
    path_groups: Sequence[Sequence[str]],
    fallback_schema: StructType,
) -> DataFrame:
    """Read groups of paths, each with a single schema, and union them by column name."""
    schemas = map_concurrently(
        spark, lambda paths: read_footer_schema(spark, paths), path_groups
    )
    scans = scan_by_schema(spark, zip(schemas, path_groups))
    return (
        union_all(scans, fill_missing=True)
        if scans
        else create_literal_df(spark, [], fallback_schema)
    )
