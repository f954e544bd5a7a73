"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from cabstand.session import build_session
from tests import awkward

# The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a supplied dataset with enough rows to train the models."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a supplied dataset large enough to measure rare events."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Lower size thresholds so that small inputs exercise the large-input code paths."""
    for threshold in ("TINY_BYTES", "BROADCAST_BYTES", "LISTED_KEYS"):
        monkeypatch.setattr(f"cabstand.operators.joins.{threshold}", 0)
    monkeypatch.setattr("cabstand.operators.repeats.COPIES_PER_CHUNK", 2)
    monkeypatch.setattr("cabstand.operators.graphs.DOUBLING_NODES", 0)
    monkeypatch.setattr("cabstand.reports.view.INDEX_FROM_RATIO", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def awkward_dir_as_if_huge(awkward_dir, nothing_is_small) -> str:
    return awkward_dir


@pytest.fixture(
    params=["sample_dir", "awkward_dir", "awkward_dir_as_if_huge", "empty_dir"]
)
def data_dir(request) -> str:
    """Parametrize a test over the dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pending_results() -> dict[str, dict[Callable, Future]]:
    return {}


@pytest.fixture
def result(request, spark, data_dir, query, pending_results) -> pa.Table:
    """Return `query`'s result. A module's `CASES` run concurrently as they mostly wait on Spark."""
    dataset = request.node.callspec.params["data_dir"]
    if dataset not in pending_results:
        with ThreadPoolExecutor(6) as pool:
            pending_results[dataset] = {
                case: pool.submit(
                    lambda query_fn: query_fn(spark, data_dir).toArrow(), case
                )
                for case in request.module.CASES
            }
    return pending_results[dataset][query].result()
