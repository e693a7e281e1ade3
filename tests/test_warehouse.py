import hashlib
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from econlake import schemas
from econlake.models.embedders import HashingEmbedder
from econlake.operators import quality, silver, star
from econlake.operators.inference import EmbeddingConfig
from econlake.plans import serving, warehouse
from econlake.plans.refresh import RefreshPipeline, StageFailedError
from econlake.retries import RetryPolicy
from econlake.sources.serving_stores import JdbcStore, cast_to_serving_types
from tests.builders import (
    make_bronze,
    page,
    record,
    make_source_pages,
    make_series_body,
)
from tests.support import at, make_catalogs, frame, make_jdbc_store, physical_plan, rows


@pytest.fixture
def catalogs(spark):
    return make_catalogs(spark, ["AAA"], ["GVO"])


class FailingStore:
    """Store wrapper that raises ConnectionError on the first `failures` writes to the fact table."""

    def __init__(self, store, failures: int):
        self.store = store
        self.failures = failures
        self.loaded = []
        self.create_schema = store.create_schema
        self.read = store.read

    def replace(self, name, df):
        if name.startswith("fact") and self.failures:
            self.failures -= 1
            raise ConnectionError("the store went away")
        self.store.replace(name, df)
        self.loaded.append(name)


def test_silver_cleans_before_deduplicating_and_breaks_ties_deterministically(spark):
    bronze_df = make_bronze(
        spark,
        {"year": 1, "country_code": " aaa ", "value": 9.0},
        {"year": 1, "value": None, "ingested_at": at(2)},
        *[{"year": 2, "value": value} for value in (None, -1.0, 3.0)],
        *[{"year": 3, "source": source} for source in (" b", "a")],
        *[{"year": 4, "country_name": name} for name in (None, "Zed", " Yon")],
        *[{"year": 5, "country_code": code} for code in (None, None, "", "\tAAA")],
    )
    assert rows(
        warehouse.create_silver_view(bronze_df),
        "year",
        "country_code",
        "value",
        "source",
        "country_name",
    ) == [
        (1, "AAA", None, "api", "Aland"),
        (2, "AAA", 3.0, "api", "Aland"),
        (3, "AAA", 1.0, "a", "Aland"),
        (4, "AAA", 1.0, "api", "Yon"),
        *[(5, code, 1.0, "api", "Aland") for code in (None, "", "\tAAA")],
    ]
    assert spark.table(warehouse.SILVER_VIEW).count() == 7


def test_star_schema_keeps_only_facts_with_matching_dimensions(spark, lake, catalogs):
    years = [{"year": year} for year in (1949, 1950, 2030, 2031)]
    gold = warehouse.build_gold(
        lake,
        make_bronze(spark, *years, {"country_code": "ZZZ"}, {"indicator_code": None}),
        catalogs,
    )
    assert rows(gold.facts()) == [
        ("AAA", "GVO", year, 1.0, "api") for year in (1950, 2030)
    ]
    century_boundary_df = gold.dim_dates.filter("year IN (1999, 2000)")
    assert rows(
        century_boundary_df, "year", "date_key", "decade", "century", "period_end"
    ) == [
        (1999, hashlib.md5(b"1999").hexdigest(), 1990, 20, date(1999, 12, 31)),
        (2000, hashlib.md5(b"2000").hexdigest(), 2000, 21, date(2000, 12, 31)),
    ]


def test_latest_values_are_selected_by_max_year(spark, catalogs):
    bronze_df = make_bronze(
        spark,
        {"year": 2019, "ingested_at": at(9)},
        {"year": 2023, "value": None},
        {"year": 2031},
    )
    assert rows(star.build_latest_facts(bronze_df, catalogs), "year", "value") == [
        (2023, None)
    ]
    assert rows(
        star.build(bronze_df, catalogs, at(1)).latest_values(), "year", "value"
    ) == [(2023, None)]


def test_source_filter_applies_before_total_count_and_pagination(spark, lake, catalogs):
    bronze_df = make_bronze(
        spark,
        {},
        {"source": " bank", "value": 2.0},
        {"source": "bank", "value": None},
        {"year": 2021},
    )
    source_facts_df = warehouse.build_source_facts(lake, bronze_df, catalogs)
    assert rows(source_facts_df, "source_system", "period_end", "in_star") == [
        ("api", date(2020, 12, 31), False),
        ("api", date(2021, 12, 31), True),
        ("bank", date(2020, 12, 31), True),
    ]
    request = {
        "request_id": 1,
        "endpoint": "range",
        "code": "all",
        "indicator_codes": ["GVO"],
    }
    request |= {"page": 2, "page_size": 1}
    args = (
        lake,
        frame(spark, schemas.SERVING_REQUESTS, [request]),
        star.build(bronze_df, catalogs, at(1)),
    )
    assert rows(serving.serve_ranges_by_source(*args), "total", "year", "source") == [
        (3, 2020, "bank")
    ]
    assert rows(
        serving.serve_ranges_by_source(*args, "api"), "total", "year", "source"
    ) == [(2, 2021, "api")]


def test_boolean_flags_parse_leniently_and_unrecognized_values_become_null(spark):
    expected = {
        " Yes ": True,
        "T": True,
        "0": False,
        "FALSE": False,
        "\ttrue": None,
        "maybe": None,
        None: None,
    }
    catalog_df = frame(
        spark,
        schemas.COUNTRY_CATALOG,
        [{"region": text, "is_asean": text} for text in expected],
    )
    assert dict(rows(star.dim_countries(catalog_df), "region", "is_asean")) == expected


def test_each_quality_check_type_detects_injected_violations(spark, catalogs):
    bronze_df = make_bronze(spark, {}, {"year": 2021, "country_name": None})
    valid_star = star.build(bronze_df, catalogs, at(1))
    facts_df = valid_star.fact_economic_indicators
    orphans_df = facts_df.withColumns(
        {"date_key": lit("no such year"), "indicator_key": lit(None).cast("string")}
    )
    invalid_star = valid_star._replace(
        dim_countries=valid_star.dim_countries.union(valid_star.dim_countries),
        fact_economic_indicators=facts_df.union(orphans_df),
    )
    report = rows(
        quality.run_warehouse_tests(
            bronze_df.union(make_bronze(spark, {})), invalid_star
        )
    )
    assert len(report) == 27
    assert [row[:4] for row in report if not row[4]] == [
        ("dim_countries", "unique", "country_code", 1),
        ("dim_countries", "unique", "country_key", 1),
        ("fact_economic_indicators", "not_null", "indicator_key", 2),
        ("fact_economic_indicators", "relationships", "date_key", 2),
        (
            "fact_economic_indicators",
            "unique_combination",
            "indicator_key,country_key,date_key,source",
            1,
        ),
        ("silver_observations", "not_null", "country_name", 1),
        (
            "silver_observations",
            "unique_combination",
            "country_code,indicator_code,year",
            1,
        ),
    ]


def test_failed_quality_check_leaves_serving_tables_unchanged(spark, lake, catalogs):
    def publish(*observations):
        return rows(
            warehouse.publish(
                lake, lake.serving_store(), make_bronze(spark, *observations), catalogs
            )
        )[-1]

    assert publish({}) == ("fact_economic_indicators", 1, 0, True, 1)
    assert publish({}, {"year": 2021, "country_name": None}) == (
        "fact_economic_indicators",
        2,
        1,
        False,
        1,
    )


def test_cast_to_serving_types(spark):
    schema = "a short, b int, c double, d float, e boolean, f date, g timestamp, h array<int>, i decimal(5,2)"
    dtypes = [
        dtype for _, dtype in cast_to_serving_types(frame(spark, schema, [])).dtypes
    ]
    assert dtypes == [
        "bigint",
        "bigint",
        "double",
        "string",
        "boolean",
        "date",
        "timestamp",
        "string",
        "string",
    ]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_export_overwrites_serving_tables_but_skips_empty_ones(
    spark, lake, catalogs, kind
):
    store = (
        make_jdbc_store(spark, "exported") if kind == "jdbc" else lake.serving_store()
    )

    def export(*years):
        warehouse.build_gold(
            lake, make_bronze(spark, *({"year": year} for year in years)), catalogs
        )
        return [row[1:] for row in rows(warehouse.export_gold(lake, store))]

    assert store.read("dim_dates") is None
    assert export(2019, 2020) == [(1, False), (81, False), (1, False), (2, False)]
    assert export(2021)[-1] == (1, False)
    assert export()[-1] == (0, True)
    assert rows(warehouse.served_star(spark, store).facts()) == [
        ("AAA", "GVO", 2021, 1.0, "api")
    ]


def test_interrupted_jdbc_table_swap_keeps_previous_table_readable(spark, monkeypatch):
    store = make_jdbc_store(spark, "swapped")
    original_rename = JdbcStore._rename
    store.create_schema()
    store.replace("numbers", spark.range(1))

    def failing_rename(self, table, new_name):
        if new_name == "numbers":
            raise ConnectionError("the store went away")
        original_rename(self, table, new_name)

    monkeypatch.setattr(JdbcStore, "_rename", failing_rename)
    for _ in range(2):
        with pytest.raises(ConnectionError):
            store.replace("numbers", spark.range(2))
        assert store.read("numbers").count() == 1
    monkeypatch.undo()
    store.replace("numbers", spark.range(3))
    assert store.read("numbers").count() == 3
    assert store.read("numbers_former") is None


def test_publish_deduplicates_bronze_once(spark, lake, catalogs, monkeypatch):
    calls, deduplicate = [], silver.newest_per_figure
    monkeypatch.setattr(
        silver,
        "newest_per_figure",
        lambda cleaned_df: calls.append(1) or deduplicate(cleaned_df),
    )
    warehouse.publish(lake, lake.serving_store(), make_bronze(spark, {}, {}), catalogs)
    assert len(calls) == 1
    assert all(
        "/silver/" in path for path in spark.table(warehouse.SILVER_VIEW).inputFiles()
    )
    assert "Window" not in physical_plan(spark.table(warehouse.SILVER_VIEW))


def test_merge_fetch_upserts_by_ingestion_time(spark, lake, catalogs):
    existing_df = make_bronze(
        spark,
        {"year": 2018, "ingested_at": at(9)},
        {"year": 2019},
        {},
        {"country_code": None},
    )
    lake.observations.replace(existing_df)
    batch = [
        record("2018", 5),
        record("2019", None),
        record("2020", 1),
        record("2021", 7, country="aaa"),
    ]
    pages_df = make_source_pages(
        spark, page(1, make_series_body(batch), fetched_at=at(5))
    )
    merged_rows = rows(
        warehouse.merge_fetch(lake, pages_df, catalogs),
        "country_code",
        "year",
        "value",
        "action",
    )
    assert merged_rows == [
        (None, 2020, 1.0, "unchanged"),
        ("AAA", 2018, 1.0, "unchanged"),
        ("AAA", 2019, None, "revised"),
        ("AAA", 2020, 1.0, "unchanged"),
        ("AAA", 2021, 7.0, "inserted"),
    ]
    rerun_rows = rows(
        warehouse.merge_fetch(lake, pages_df, catalogs),
        "country_code",
        "year",
        "value",
        "action",
    )
    assert rerun_rows == [(*row[:3], "unchanged") for row in merged_rows]
    assert rows(silver.observations(lake.observations.read())) == rows(
        lake.silver.read()
    )


@pytest.fixture
def refresh(spark, lake, catalogs):
    pages_df = make_source_pages(
        spark,
        page(
            1, make_series_body([record("2020", 1), record("2020", 2), record("1900")])
        ),
    )
    retry = RetryPolicy(attempts=3, first_wait=0, on=(Exception,))
    return RefreshPipeline(
        lake,
        lake.serving_store(),
        pages_df,
        catalogs,
        EmbeddingConfig(HashingEmbedder()),
        retry=retry,
    )


def test_refresh_reports_failed_stage_and_resumes_from_it(spark, refresh):
    store = FailingStore(refresh.store, failures=5)
    pipeline = replace(refresh, store=store)
    with pytest.raises(StageFailedError) as exc_info:
        pipeline.run()
    assert (exc_info.value.stage, store.failures) == ("export_facts", 2)
    assert store.read("fact_economic_indicators") is None

    assert pipeline.run()
    assert sorted(store.loaded) == sorted(schemas.GOLD)
    assert rows(warehouse.served_star(spark, store).facts()) == [
        ("AAA", "GVO", 2020, 2.0, "indicator_api")
    ]

    first_summary = rows(pipeline.summary())
    assert replace(pipeline, run_id="next-month").run()
    assert rows(pipeline.summary()) == first_summary
    assert first_summary[-1] == ("vector_store", 1, None, True)


def test_resumed_refresh_revalidates_rebuilt_gold_tables(spark, refresh):
    assert refresh.run(stop_before="export_dimensions")
    warehouse.build_gold(
        refresh.lake,
        make_bronze(spark, {}),
        make_catalogs(spark, ["AAA", "AAA"], ["GVO"]),
    )
    assert not refresh.run()
    assert refresh.store.read("dim_countries") is None


def test_failed_quality_check_blocks_export_and_embedding(spark, refresh):
    pipeline = replace(refresh, catalogs=make_catalogs(spark, ["AAA", "AAA"], ["GVO"]))
    assert not pipeline.run()
    assert not pipeline.run()
    assert not pipeline.lake.vectors.exists()
    assert {row[2:] for row in rows(pipeline.summary())} == {(None, False), (0, False)}
