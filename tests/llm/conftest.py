"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from staylake.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
