"""Fixtures that exercise large-table code paths with small inputs."""

from __future__ import annotations

import pytest

from wharfinger.llm import components, embedding_dedup, minhash_dedup, scratch


@pytest.fixture(params=["roomy", "cramped"])
def any_size(request, monkeypatch):
    """Run a test with the default limits, then again with a zero broadcast threshold and small block sizes."""
    if request.param == "cramped":
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
        monkeypatch.setattr(minhash_dedup, "BLOCK_TEXTS", 16)
        monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
