"""Fixtures for the sample corpus."""

import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample documents keyed by doc_id."""
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
