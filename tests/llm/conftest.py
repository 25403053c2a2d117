from __future__ import annotations

import pytest


@pytest.fixture
def scattered(spark):
    """Configure Spark so that small inputs span multiple partitions and Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
