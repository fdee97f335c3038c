"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wardhouse.operators import joins


@pytest.fixture
def nothing_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins so that every join uses its large-table strategy."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
