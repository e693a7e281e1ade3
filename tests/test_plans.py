"""Tests for physical plan properties that determine how jobs scale on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, when

from econlake.operators import fetches
from econlake.operators.joins import find_hot_keys, skew_join
from econlake.operators.star import Catalogs
from econlake.plans.warehouse import build_gold
from econlake.queries import corpus, ingestion, serving, warehouse
from tests.builders import make_bronze
from tests.support import make_catalogs, data_dir, physical_plan, rows, run_sql


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(300_000, numPartitions=8).withColumn("key", key)


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, large_cluster):
    joined_df = skew_join(
        make_skewed_df(spark),
        make_skewed_df(spark).groupBy("key").count(),
        ["key"],
        "left",
    )
    assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in physical_plan(joined_df)


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    assert rows(find_hot_keys(make_skewed_df(spark), ["key"], 10_000)) == [(-1,)]


def test_request_grid_is_complete_across_multiple_country_batches(spark):
    code_col = col("id").cast("string")
    grid_df = fetches.build_request_grid(
        Catalogs(
            spark.range(2_500).select(code_col.alias("country_code")),
            spark.range(3).select(code_col.alias("indicator_code")),
        )
    )
    assert grid_df.count() == grid_df.distinct().count() == 7_500


def test_facts_are_filtered_at_scan_and_deduplicated_before_shuffle(spark):
    plan = physical_plan(warehouse.latest_values(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(year,1950)" in plan
    assert "country_name" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("query", [serving.timeseries, serving.timeseries_range])
def test_bronze_is_filtered_to_requested_series_before_deduplication(spark, query):
    dataset_dir = data_dir("sf0.1")
    assert (
        run_sql(
            dataset_dir, "SELECT DISTINCT unnest(indicator_codes) FROM serving_requests"
        ).num_rows
        > 1_000
    )
    shuffle_pattern = r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial\n"
    assert re.search(
        shuffle_pattern + r"(.*(Sort|Project) .*\n)*.*Join.*LeftSemi",
        physical_plan(query(spark, dataset_dir)),
    )


def test_small_indicator_filter_is_pushed_down_to_fact_scan(spark, lake):
    catalogs = make_catalogs(spark, ["AAA"], ["GVO", "HPL"])
    gold = build_gold(lake, make_bronze(spark, {}, {"indicator_code": "HPL"}), catalogs)
    facts_df = gold.narrowed_for(
        catalogs.limited_to(indicators=["HPL"]).indicators
    ).facts()
    assert "EqualTo(indicator_key," in physical_plan(facts_df)
    assert rows(facts_df, "indicator_code") == [("HPL",)]


def test_chunking_udf_is_evaluated_once(spark):
    assert (
        physical_plan(corpus.chunk_documents(spark, data_dir("sf0.001"))).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.timeseries,
        ingestion.extract_observations,
        ingestion.extract_report_entries,
    ],
)
def test_serving_and_parsing_use_no_python_udfs(spark, query):
    assert not re.search(
        "Python|InArrow|InPandas", physical_plan(query(spark, data_dir("sf0.001")))
    )
