"""Versioned Parquet tables backed by immutable files.

Each write is a single Spark job that targets a new numbered folder under the table, called a load.
A load only takes effect once the job commits and Spark writes its `_SUCCESS` marker. As a result,
readers never see a partial overwrite, interrupted jobs are safe to rerun, a table can be rebuilt
from its own data, and no step requires an atomic rename, which object stores lack. Nothing is
deleted: `superseded` lists the folders that a retention policy may remove.

Each table supports only one writer at a time.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import ColumnCollisionError
from cabstand.operators.frames import create_literal_df
from cabstand.schemas import SOURCE_FILE, TEXT, build_schema
from cabstand.sources import filesystem
from cabstand.sources.layouts import read_with_merged_schema
from cabstand.sources.partitioned import rebalance_if_needed, write_partitioned

LOAD_FOLDER_PATTERN = r"load-[0-9]{8}-[0-9a-f]{8}[^/]*"
_LOAD_GLOB = "load-" + "[0-9]" * 8 + "-*"
_SLICE_ID_PATTERN = r"(?:[a-z0-9-][a-z0-9._-]{0,99}|~[0-9a-f]{64})"
_NULL_SLICE_ID = "~" + "0" * 64
# Compact a table into a single load after this many appends to keep file listing fast.
MAX_APPENDS = 64
# Suffixes for special load kinds: rows appended to slices, and files copied unchanged.
_ADDED, _COPIED = "-added", "-copied"
_METADATA_FILE = "_notes.json"

LoadMetadata = Mapping[str, object]


def slice_id(name: str | None) -> str:
    """Return a slice's folder name: `name` if it is safe on all file systems, otherwise its hash.

    This function is idempotent, so an ID can be passed wherever a name is expected.
    """
    if name is None:
        return _NULL_SLICE_ID
    if re.fullmatch(_SLICE_ID_PATTERN, name):
        return name
    return "~" + hashlib.sha256(name.encode()).hexdigest()


def load_of(slice_folder: str) -> str:
    """Return the name of the load that contains a slice folder."""
    return slice_folder.split("/")[-2]


def _is_load_kind(slice_folder: str, kind: str) -> bool:
    return load_of(slice_folder).partition(".")[0].endswith(kind)


def _slice_id_column(name: Column, known_ids: Sequence[str]) -> Column:
    """Compute `slice_id` as a column expression. Values in `known_ids` skip the regex match."""
    is_valid_id = name.isin(list(known_ids)) | name.rlike(rf"\A{_SLICE_ID_PATTERN}\z")
    digest = F.concat(F.lit("~"), F.sha2(name, 256))
    return F.when(is_valid_id, name).otherwise(
        F.coalesce(digest, F.lit(_NULL_SLICE_ID))
    )


class LoadFolders:
    """Base class for tables stored as a sequence of load folders.

    A load may have a tag (an idempotency key for reruns) and notes (lineage metadata). Both take
    effect only once the load commits, at which point `after_commit` is called.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.after_commit: Callable[[], None] = lambda: None

    def create(self) -> None:
        """Create the table's folder if it doesn't exist."""
        filesystem.make_folder(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return filesystem.exists(self.spark, self.path)

    def loads(self) -> list[str]:
        """List committed load folders, oldest first."""
        markers = filesystem.glob(self.spark, f"{self.path}/{_LOAD_GLOB}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def abandoned(self) -> list[str]:
        """List uncommitted load folders, excluding the latest load, which may still be running."""
        previous_loads = filesystem.glob(self.spark, f"{self.path}/{_LOAD_GLOB}")[:-1]
        return sorted(set(previous_loads) - set(self.loads()))

    def has_load(self, tag: str) -> bool:
        """Return whether a load with this tag has been committed."""
        return bool(
            filesystem.glob(self.spark, f"{self.path}/{_LOAD_GLOB}.{tag}/_SUCCESS")
        )

    def notes(self) -> dict:
        """Merge the metadata of all committed loads, keeping the latest value for each key."""
        paths = filesystem.glob(
            self.spark, f"{self.path}/{_LOAD_GLOB}/{_METADATA_FILE}"
        )
        committed_loads = set(self.loads() if paths else ())
        metadata = {}
        for path in paths:
            if path.rpartition("/")[0] in committed_loads:
                metadata |= json.loads(filesystem.read_bytes(self.spark, path))
        return metadata

    def _next_load(self, tag: str = "", kind: str = "") -> str:
        existing_loads = filesystem.glob(self.spark, f"{self.path}/{_LOAD_GLOB}")
        last_number = (
            int(existing_loads[-1].rpartition("/")[2].split("-")[1])
            if existing_loads
            else 0
        )
        folder = f"{self.path}/load-{last_number + 1:08d}-{uuid.uuid4().hex[:8]}{kind}"
        return f"{folder}.{tag}" if tag else folder

    def _note(self, folder: str, notes: LoadMetadata | None) -> None:
        if notes:
            filesystem.write_bytes(
                self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(notes).encode()
            )

    def _commit(
        self,
        df: DataFrame,
        folder: str,
        notes: LoadMetadata | None,
        partition_col: str = "",
    ) -> None:
        self._note(folder, notes)
        commit_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if partition_col:
            write_partitioned(df, folder, partition_col, **commit_options)
        else:
            df.write.options(**commit_options).parquet(folder, "append")
        self.after_commit()


class Table(LoadFolders):
    """A table supporting full overwrites and appends. The latest load holds its current data."""

    def location(self) -> str | None:
        """Return the latest committed load folder, or None before the first write."""
        return next(reversed(self.loads()), None)

    def replace(
        self, df: DataFrame, tag: str = "", notes: LoadMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._write(df, self._next_load(tag), notes)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the new rows read back from storage.

        An append interrupted during commit may leave some files behind, so callers should append
        only rows that aren't already in the table.
        """
        current_load = self.location()
        if current_load is None:
            return self.replace(df)
        if len(self._appends(current_load)) >= MAX_APPENDS:
            self.replace(self.read())
            current_load = self.location()
        return self._write(df, f"{current_load}/added-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table reads as empty if it declares a schema."""
        current_load = self.location()
        if current_load:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            # Spark treats scans of the same paths as identical, so list each append explicitly.
            return reader.parquet(current_load, *self._appends(current_load))
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_literal_df(self.spark, [], self.schema)

    def superseded(self) -> list[str]:
        """List superseded and abandoned folders, which new readers no longer use."""
        return sorted(self.loads()[:-1] + self.abandoned())

    def _appends(self, load_folder: str) -> list[str]:
        return filesystem.glob(self.spark, f"{load_folder}/added-*")

    def _write(
        self, df: DataFrame, folder: str, notes: LoadMetadata | None = None
    ) -> DataFrame:
        self._commit(df, folder, notes)
        return self.spark.read.schema(df.schema).parquet(folder)


class SlicedTable(LoadFolders):
    """A table partitioned into slices, one per key value, that are overwritten independently.

    A slice consists of its latest version (a standalone Parquet folder) plus any later appends.
    Each task writes its own rows, so a skewed slice doesn't become a bottleneck. Rows are shuffled
    only if a task has too many distinct source files for the open file limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: str = SOURCE_FILE,
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def _all_editions(self) -> list[tuple[str, str]]:
        committed_loads = set(self.loads())
        folders = filesystem.glob(self.spark, f"{self.path}/{_LOAD_GLOB}/slice=*")
        parsed_paths = ((folder, *folder.rsplit("/slice=", 1)) for folder in folders)
        return [
            (name, folder)
            for folder, load, name in parsed_paths
            if load in committed_loads
        ]

    def folders(self) -> dict[str, list[str]]:
        """Map each slice ID to the folders of its current version and any later appends."""
        folders_by_slice: dict[str, list[str]] = {}
        for name, folder in self._all_editions():
            if not _is_load_kind(folder, _ADDED):
                folders_by_slice[name] = []
            folders_by_slice.setdefault(name, []).append(folder)
        return folders_by_slice

    def editions(self) -> Mapping[str, str]:
        """Map each slice ID to the folder of its current version."""
        return {name: folders[0] for name, folders in self.folders().items()}

    def superseded(self) -> list[str]:
        """List superseded and abandoned folders, which new readers no longer use."""
        committed_folders = {folder for _, folder in self._all_editions()}
        return sorted(
            [*committed_folders.difference(*self.folders().values()), *self.abandoned()]
        )

    def missing(self, names: Iterable[str]) -> list[str]:
        """Return the given slice names that don't exist in the table."""
        existing_slices = self.editions()
        return [name for name in names if slice_id(name) not in existing_slices]

    def publish(
        self,
        df: DataFrame,
        names: Iterable[str] = (),
        tag: str = "",
        notes: LoadMetadata | None = None,
        partition_col: str | None = None,
    ) -> None:
        """Atomically overwrite every slice present in `df` or listed in `names`.

        A listed slice with no rows becomes empty. Rows with a null key go to their own slice.
        If given, `partition_col` is used instead of the key column and isn't stored. If `names` is
        not empty, its length is the expected slice count when planning the write.
        """
        slice_ids = [slice_id(name) for name in names]
        self._write(
            df,
            self._next_load(tag),
            slice_ids,
            notes,
            partition_col,
            slices=len(slice_ids) or None,
        )

    def append(self, df: DataFrame, tag: str, slices: int | None = None) -> None:
        """Atomically append rows to their slices, unless a load with this tag has ever committed.

        Pass `slices`, an upper bound on the number of slices in `df`, to avoid an extra scan.
        """
        if not self.has_load(tag):
            self._write(df, self._next_load(tag, _ADDED), [], slices=slices)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing slices with no rows in `df` are kept but emptied."""
        self._write(df, self._next_load(), list(self.editions()))

    def begin_copies(self) -> str:
        """Return a new load path for the caller to populate with `slice=<id>` folders of files."""
        return filesystem.qualify_path(self.spark, self._next_load(kind=_COPIED))

    def commit_copies(self, load_folder: str, notes: LoadMetadata) -> None:
        """Commit a load from `begin_copies`, superseding earlier versions of its slices."""
        self._note(load_folder, notes)
        filesystem.write_bytes(self.spark, f"{load_folder}/_SUCCESS", b"")
        self.after_commit()

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read all or only the named slices, merging schemas by column name if none is declared."""
        folders = self.folders()
        selected_ids = (
            folders.keys()
            if names is None
            else folders.keys() & set(map(slice_id, names))
        )
        return self.read_folders(
            sorted(folder for name in selected_ids for folder in folders[name])
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given slice folders of this table."""
        if self.schema is None:
            schema_groups: dict[str, list[str]] = {}
            for folder in folders:
                group_key = (
                    folder if _is_load_kind(folder, _COPIED) else load_of(folder)
                )
                schema_groups.setdefault(group_key, []).append(folder)
            return read_with_merged_schema(
                self.spark,
                list(schema_groups.values()),
                build_schema(**{self.key: TEXT}),
            )
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        folder: str,
        slice_ids: Sequence[str],
        notes: LoadMetadata | None = None,
        partition_col: str | None = None,
        slices: int | None = None,
    ) -> None:
        if "slice" in map(str.lower, df.columns):
            raise ColumnCollisionError(f"{self.path} can't store a column named slice")
        for name in slice_ids:
            filesystem.make_folder(self.spark, f"{folder}/slice={name}")
        key = F.col(partition_col or self.key).cast("string")
        sliced_df = df.withColumn("slice", _slice_id_column(key, slice_ids))
        # Other keys are derived (e.g. a validation result), so counting would compute them twice.
        if (partition_col or self.key) == SOURCE_FILE:
            sliced_df = rebalance_if_needed(sliced_df, "slice", slices)
        self._commit(
            sliced_df.drop(partition_col) if partition_col else sliced_df,
            folder,
            notes,
            "slice",
        )
