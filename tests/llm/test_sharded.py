"""Test sum-by-key aggregation of the record batches shuffled to a single shard."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cabstand.llm import sharded

KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])


def make_shard_inputs(num_batches: int):
    """Yield one batch of key counts per simulated upstream task. Every batch contains key 0."""
    rng = np.random.default_rng(0)
    for _ in range(num_batches):
        keys = np.union1d([0], rng.integers(500, size=50))
        yield sharded.make_records(
            KEY_COUNT_DTYPE, key=keys, count=rng.integers(1, 9, len(keys))
        )


@pytest.mark.parametrize(
    "limit, value", [("WAITING_ENTRIES", 1_000), ("WAITING_PARCELS", 20)]
)
def test_sum_by_key_is_exact_with_bounded_memory(monkeypatch, limit, value):
    monkeypatch.setattr(sharded, limit, value)
    expected, input_bytes = Counter(), 0
    for batch in make_shard_inputs(5_000):
        expected.update(dict(batch.tolist()))
        input_bytes += batch.nbytes
    tracemalloc.start()
    try:
        sums = sharded.sum_by_key(make_shard_inputs(5_000), ["count"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums.tolist() == sorted(expected.items())
    assert peak_bytes < input_bytes / 5
