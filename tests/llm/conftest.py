import pytest

from lotledger.llm import batches


@pytest.fixture(autouse=True)
def sliced_batches(monkeypatch):
    """Lower the batch size limit so that small test batches are split like those of a real corpus."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 16_384)
