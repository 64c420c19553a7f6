import pytest

from tallyhouse.llm import neighbourhoods


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the block size limit so neighbourhoods with more than eight items are treated as oversized and split."""
    monkeypatch.setattr(neighbourhoods, "MAX_BLOCK_BYTES", 16 << 10)
    monkeypatch.setattr(neighbourhoods, "PORTION_GROWTH", 3)
