"""Fixtures for the corpus tests."""

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng() -> random.Random:
    """Return a seeded random number generator for reproducible tests."""
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> dict[int, dict]:
    """Return the sample documents keyed by ID, with their ``quality`` label where available."""
    quality = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {
        row["doc_id"]: row | {"quality": quality.get(row["doc_id"])} for row in rows
    }
