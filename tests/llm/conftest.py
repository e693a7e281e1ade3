import pytest

from econlake.llm import frames, vectors


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that sums over a small table span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Yield a function that forces large-corpus query plans: no size-based broadcasts, and many small tiles."""

    def force_large_plans():
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(vectors, "TILE_BYTES", 8_000)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    yield force_large_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
