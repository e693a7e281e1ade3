"""Tests for row and null counts collected at write time."""

from pyspark.sql.types import StructType

from econlake.operators import quality
from econlake.plans import warehouse
from econlake.plans.lake import Lake
from econlake.queries import warehouse_sql
from econlake.queries.warehouse import write_time_counts
from econlake.sources.counted_tables import CountedTable, TableCounts
from econlake.sources.tables import Table
from tests.builders import make_bronze
from tests.support import make_catalogs, data_dir, frame, physical_plan, rows, run_sql


def test_write_time_counts_match_not_null_checks_and_exported_row_counts(spark):
    input_dir = data_dir("sf0.01")
    counts_df = write_time_counts(spark, input_dir)
    not_null_checks = run_sql(
        input_dir,
        f"FROM ({warehouse_sql.QUALITY_REPORT}) WHERE check_name = 'not_null'",
    )
    required_null_counts = rows(
        counts_df.filter("required"),
        "table_name",
        "column_name",
        "null_count",
        "passed",
    )
    assert required_null_counts == rows(
        not_null_checks, "table_name", "column_names", "failures", "passed"
    )
    exported_row_counts = rows(
        run_sql(input_dir, warehouse_sql.EXPORTED_ROWS), "table_name", "row_count"
    )
    assert set(exported_row_counts) < set(rows(counts_df, "table_name", "row_count"))


def test_stored_counts_avoid_table_scan_and_produce_same_quality_report(
    spark, lake, monkeypatch
):
    bronze_df = make_bronze(
        spark,
        {"country_name": None},
        {"year": 2021, "source": None},
        {"country_code": None},
    )
    star_schema = warehouse.build_layers(
        lake, bronze_df, make_catalogs(spark, ["AAA"], ["GVO"])
    )
    silver_df = lake.built_silver.read()
    monkeypatch.delattr(Table, "read")
    counts_by_table = {
        name: table.counts()
        for name, table in warehouse.get_built_tables(Lake(spark, lake.root)).items()
    }
    assert [counts.rows for counts in counts_by_table.values()] == [3, 1, 1, 81, 2]

    report_df = quality.run_warehouse_tests(
        silver_df,
        star_schema,
        {name: counts.nulls for name, counts in counts_by_table.items()},
    )
    assert "country_name#" not in physical_plan(report_df)
    assert rows(report_df) == rows(quality.run_warehouse_tests(silver_df, star_schema))
    assert report_df.filter("NOT passed").count() == 4


def test_counts_are_zero_after_empty_write_and_include_appended_rows(spark, tmp_path):
    table = CountedTable(
        spark, str(tmp_path), StructType.fromDDL("amount int"), sort_by=("amount",)
    )
    amounts_df = frame(spark, "amount int", [(1,), (None,)])
    for empty_df in (
        amounts_df.limit(0),
        amounts_df.join(spark.range(5, 9).toDF("amount").distinct(), "amount"),
    ):
        table.replace(empty_df)
        assert table.counts() == TableCounts(0, {"amount": 0})
    table.append(amounts_df)
    assert table.counts() == TableCounts(2, {"amount": 1})
