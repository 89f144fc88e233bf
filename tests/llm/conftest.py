"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    extra_rows = [
        (50, generate_text(30_000, 1)),
        (-3, "twice"),
        (-3, "twice"),
        (-3, "same id"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]
