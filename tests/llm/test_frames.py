import pytest
from pyspark.sql.functions import array_repeat, col, floor, lit, nullif, struct

from econlake.llm import frames
from tests.support import rows


def test_broadcast_hint_requires_known_size_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1_000)
    small_df = spark.range(10)
    assert frames.broadcast_if_small(small_df) is not small_df
    wide_or_unknown_size_columns = (
        lit("x" * 100),
        array_repeat("id", 20),
        struct("id"),
    )
    for large_df in (
        spark.range(100),
        *(
            small_df.withColumn("more", column)
            for column in wide_or_unknown_size_columns
        ),
    ):
        assert frames.broadcast_if_small(large_df) is large_df


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_sparse_join_matches_regular_join_above_broadcast_threshold(
    spark, monkeypatch, how
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    left_df = spark.range(-50_000, 50_000).select(nullif("id", lit(0)).alias("key"))
    right_df = spark.range(-3_000, 3_000).withColumn(
        "key", nullif(floor(col("id") / 2) * 7, lit(0))
    )
    assert rows(frames.sparse_join(left_df, right_df, "key", how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_bloom_filter_has_low_false_positive_rate_at_five_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BLOOM_WORDS", 1_024)
    unmatched_df = spark.range(100_000, 200_000)
    assert (
        frames._apply_bloom_filter(unmatched_df, spark.range(5_000), "id").count()
        < 2_000
    )
