"""Shared fixtures for the corpus tests."""

import pytest

from tickwright.llm.text import blocks, terms


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the limits so small corpora span many blocks and most terms are looked up through the join."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(terms, "FREQUENT_TERMS", 30)
