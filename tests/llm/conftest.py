import pytest

from ordermart.llm import tables
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large lookup tables."""
    monkeypatch.setattr(tables, "BROADCAST_VALUES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
