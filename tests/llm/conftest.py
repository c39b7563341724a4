import pytest

from pitchledger.operators import skew


@pytest.fixture
def without_broadcasts(monkeypatch, set_conf):
    """Disable broadcast joins and treat keys with 4 or more rows as hot keys."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 3)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
