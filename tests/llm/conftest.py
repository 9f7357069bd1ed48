import pytest

from puddlecast.llm import relations
from puddlecast.operators import frames


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that treats small tables as large: no broadcasts or coalescing, and hot keys are salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(relations, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 20)
    return session
