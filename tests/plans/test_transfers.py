from pathlib import Path

import pyarrow as pa
import pytest

from cabstand.errors import RefusedInput
from cabstand.plans.transfers import describe_landing, ingest_folder, ingest_file
from cabstand.sources.objects import find_stored_objects
from cabstand.sources.tables import SlicedTable
from cabstand.sources.task_files import copy_file, strip_scheme
from tests.helpers import INJECTED_FAILURE_MESSAGE, write_parquet


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    write_parquet(source_dir / "a.parquet", VendorID=pa.array([1], pa.int32()))
    write_parquet(
        source_dir / "sub/B b.parquet", vendorid=[1.5, 2.5], booking_fee=[1, 2]
    )
    # These files are intentionally not valid Parquet.
    for name in ("broken.parquet", "notes.txt", "loud.PARQUET"):
        (source_dir / name).write_text("plain text")
    return source_dir


@pytest.fixture
def store(spark, tmp_path):
    return SlicedTable(spark, str(tmp_path / "landing"))


def read_landed_bytes(store) -> dict[str, bytes]:
    objects = find_stored_objects(store.spark, store.path)
    return {obj.key: Path(strip_scheme(*obj.files)).read_bytes() for obj in objects}


def test_failed_transfer_keeps_previous_version_and_does_not_block_other_files(
    source, store
):
    def copy_then_fail(source_path, target_path):
        copy_file(source_path, target_path)
        if source_path.endswith("/a.parquet"):
            raise OSError(INJECTED_FAILURE_MESSAGE)

    ingest_file(str(source), store, "a.parquet")
    previous_contents = read_landed_bytes(store)
    assert list(previous_contents) == ["a.parquet"]
    write_parquet(source / "a.parquet", VendorID=[2])
    outcomes = ingest_folder(str(source), store, copy=copy_then_fail)
    assert list(outcomes.values()) == ["failed", "landed", "landed"]
    assert previous_contents.items() <= read_landed_bytes(store).items()
    assert set(
        ingest_folder(str(source), store, "missing", copy=copy_then_fail).values()
    ) == {"held"}
    ingest_folder(str(source), store)
    assert read_landed_bytes(store) == {
        key: (source / key).read_bytes() for key in outcomes
    }


@pytest.mark.parametrize("name", ["absent.parquet", "notes.txt", "loud.PARQUET"])
def test_ingest_file_rejects_missing_file_or_non_parquet_extension(source, store, name):
    with pytest.raises(RefusedInput, match=name):
        ingest_file(str(source), store, name)
    assert not store.exists()
