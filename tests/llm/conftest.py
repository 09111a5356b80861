import pytest

from lineloom.llm.joins import BROADCAST_ROWS_SETTING


@pytest.fixture
def as_if_large(settings, hot_keys):
    """Force the large-data code paths: no broadcast joins, no partition coalescing, many Arrow batches per task."""
    settings(
        {
            BROADCAST_ROWS_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
