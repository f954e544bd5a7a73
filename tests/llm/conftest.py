"""Sample documents as (doc_id, text) rows for the brute-force reference implementations."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Rows:
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
