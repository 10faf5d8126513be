"""Fixtures for the corpus operators."""

import pytest

from earmark.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable auto-broadcast to force the shuffle and salted joins used for large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
