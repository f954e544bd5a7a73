"""Star schema storage: four dimensions, a fact table sliced by source file, and a quarantine."""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstand.errors import MissingTablesError
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import conform_to_schema
from cabstand.schemas import (
    DIMENSION_KEYS,
    FACT,
    SOURCE_FILE,
    STAR_SCHEMAS,
    TEXT,
    TIME,
    Star,
    build_schema,
)
from cabstand.sources import filesystem
from cabstand.sources.tables import SlicedTable, Table, load_of

STORED_FACT_SCHEMA = build_schema(STAR_SCHEMAS[FACT], source_file=TEXT)


class StarStore:
    """The star schema tables stored under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dimensions = {
            name: Table(spark, f"{path}/{name}", STAR_SCHEMAS[name])
            for name in DIMENSION_KEYS
        }
        self.facts = SlicedTable(spark, f"{path}/{FACT}", STORED_FACT_SCHEMA)
        self.quarantine = SlicedTable(spark, f"{path}/quarantine")
        self.invalid_times = Table(spark, f"{path}/invalid_times", STAR_SCHEMAS[TIME])
        self.still_rejected = Table(spark, f"{path}/still_rejected")
        self.tables = {**self.dimensions, FACT: self.facts}
        for name, table in self.tables.items():
            table.after_commit = partial(self._update_catalog, name)

    def create(self) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in self.tables.values():
            table.create()

    def require_tables(self) -> None:
        """Raise `MissingTablesError` listing all missing tables, if there are any."""
        if missing := [
            name for name, table in self.tables.items() if not table.exists()
        ]:
            raise MissingTablesError(missing)

    def read(self) -> Star:
        """Read the current version of all five tables. Facts include `source_file`."""
        self.require_tables()
        return {name: table.read() for name, table in self.tables.items()}

    def read_facts(self) -> DataFrame:
        """Read the fact table with only its 15 declared columns."""
        return self.facts.read().drop(SOURCE_FILE)

    def missing(self, source_files: Collection[str]) -> list[str]:
        """Return the source files not yet loaded into both the fact and quarantine tables."""
        return sorted(
            {*self.facts.missing(source_files), *self.quarantine.missing(source_files)}
        )

    def replace(self, star: Star) -> None:
        """Overwrite the given tables. The inputs may have been read from this store."""

        def overwrite_table(name: str) -> None:
            self.tables[name].replace(
                conform_to_schema(star[name], self.tables[name].schema)
            )

        map_concurrently(self.spark, overwrite_table, star)

    def register(self, database: str) -> None:
        """Register the tables in the catalog as `database.table`, creating anything missing.

        The catalog tables are external. The database name is persisted so that every later commit
        updates the corresponding catalog table. The fact table gets an extra partition column,
        `slice`, which identifies each row's folder.
        """
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(self.path)}"
        )
        unwritten_dims = [
            name for name, table in self.dimensions.items() if table.location() is None
        ]
        self.replace({name: self.dimensions[name].read() for name in unwritten_dims})
        filesystem.make_folder(self.spark, f"{self.path}/_databases/{database}")
        for name in self.tables:
            self._update_catalog(name)

    def _update_catalog(self, table_name: str) -> None:
        for marker in filesystem.glob(self.spark, f"{self.path}/_databases/*"):
            database = marker.rpartition("/")[2]
            # A session using a different catalog won't have this database, so skip it.
            if not self.spark.catalog.databaseExists(database):
                continue
            if table_name == FACT:
                self._point_at_facts(f"{database}.{table_name}")
            else:
                self._point_at_dimension(
                    f"{database}.{table_name}", self.dimensions[table_name]
                )
            self.spark.catalog.refreshTable(f"{database}.{table_name}")

    def _point_at_dimension(self, qualified_name: str, table: Table) -> None:
        location = _quote_literal(table.location())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")

    def _point_at_facts(self, qualified_name: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({STORED_FACT_SCHEMA.toDDL()}, slice STRING)"
            f" USING parquet PARTITIONED BY (slice) LOCATION {_quote_literal(self.facts.path)}"
        )
        partition_paths = {
            f"{source_id}@{load_of(folder)}": folder
            for source_id, folders in self.facts.folders().items()
            for folder in folders
        }
        partitions = self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        registered_values = {
            partition.removeprefix("slice=") for (partition,) in partitions
        }
        if drop_clauses := [
            _partition_clause(value)
            for value in registered_values - partition_paths.keys()
        ]:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} DROP {', '.join(drop_clauses)}"
            )
        if new_values := partition_paths.keys() - registered_values:
            add_clauses = (
                f"{_partition_clause(value)} LOCATION {_quote_literal(partition_paths[value])}"
                for value in new_values
            )
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")


def _partition_clause(value: str) -> str:
    return f"PARTITION (slice = {_quote_literal(value)})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
