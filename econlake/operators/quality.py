"""Data quality checks. Each `find_*` check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
    year,
)

from econlake import schemas
from econlake.functions.dates import to_utc_date
from econlake.functions.keys import chunk_id
from econlake.operators import silver
from econlake.operators.joins import KeyFilter
from econlake.operators.silver import FIGURE_KEY
from econlake.operators.star import Star
from econlake.operators.validation import all_not_null, null_columns

# Warehouse table constraints. Each dimension lists its hash key and its natural key.
SILVER_TABLE = "silver_observations"
SILVER_NOT_NULL = (*FIGURE_KEY, *silver.NAME_COLUMNS, "source")
FACT_GRAIN = ("indicator_key", "country_key", "date_key", "source")
DIMENSION_KEYS = {
    "dim_dates": ("date_key", "year"),
    "dim_countries": ("country_key", "country_code"),
    "dim_indicators": ("indicator_key", "indicator_code"),
}
NOT_NULL_COLUMNS = {
    SILVER_TABLE: SILVER_NOT_NULL,
    **DIMENSION_KEYS,
    schemas.FACT_TABLE: FACT_GRAIN,
}

# Null counts keyed by table name, then column name.
NullCounts = Mapping[str, Mapping[str, int]]


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in `null_columns`."""
    return df.filter(~all_not_null(required_columns)).withColumn(
        "null_columns", null_columns(required_columns)
    )


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], measure: str
) -> DataFrame:
    """Return duplicate keys with their row count and number of distinct `measure` values, counting null as a value."""
    return (
        df.groupBy(*key_columns, measure)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
        .filter("row_count > 1")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column` as `key_value`, with its `row_count`."""
    return _value_counts(df, column).filter("row_count > 1")


def find_orphan_values(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return each non-null foreign key missing from the parent table as `key_value`, with its `row_count`.

    The child table is aggregated first, so a hot key cannot skew the join.
    """
    return _value_counts(child_df, column).join(
        parent_df.select(col(column).alias("key_value")), "key_value", "anti"
    )


def union_check_results(checks: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Union the results of value checks, keyed by (table, column), into one DataFrame."""
    labelled_dfs = [
        violations.select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col("key_value").cast("string"),
            "row_count",
        )
        for (table, column), violations in checks.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def find_range_violations(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per fact and violated `rule`: a value out of range for its unit, or a year after ingestion."""
    value, unit = col("value"), col("unit")
    rules = {
        "percent_range": (unit == "%") & ~value.between(0, 100),
        "negative_count": (unit == "Count") & (value < 0),
        "future_year": col("year") > year(to_utc_date("ingested_at")),
    }
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    return (
        facts.join(indicators.select("indicator_code", "unit"), "indicator_code")
        .select(*FIGURE_KEY, explode(violated_rules).alias("rule"), value, unit)
        .filter(isnotnull("rule"))
    )


def chunk_integrity(chunks: DataFrame) -> DataFrame:
    """Check that each report's stored chunks are complete, unique and consistent.

    Chunk indexes are aggregated map-side into 64-bit bitmaps, which keeps the shuffle small even
    for reports with many chunks or duplicates.
    """
    index = col("chunk_index")
    has_valid_id = (index >= 0) & (col("chunk_id") == chunk_id("doc_id", index))
    has_valid_length = col("char_count") == length("text")
    bitmaps = (
        chunks.filter(isnotnull("doc_id"))
        .groupBy("doc_id", when(index >= 0, index - index % 64).alias("block_start"))
        .agg(
            F.count("*").alias("rows"),
            F.max("total_chunks").alias("declared"),
            bit_or(expr("shiftleft(1L, pmod(chunk_index, 64))")).alias("bits"),
            count_if(~has_valid_id.eqNullSafe(True)).alias("bad_ids"),
            count_if(~has_valid_length.eqNullSafe(True)).alias("bad_lengths"),
        )
        .withColumn(
            "expected",
            greatest(F.max("declared").over(Window.partitionBy("doc_id")), lit(0)),
        )
    )
    present_count = F.sum(
        _count_low_bits(col("bits"), col("expected") - col("block_start"))
    )
    doc_stats = bitmaps.groupBy("doc_id").agg(
        F.sum("rows").alias("stored_rows"),
        F.max("expected").alias("expected_chunks"),
        (F.max("expected") - present_count).alias("missing_chunks"),
        (F.sum("rows") - present_count).alias("surplus_rows"),
        F.sum("bad_ids").alias("bad_ids"),
        F.sum("bad_lengths").alias("bad_lengths"),
    )
    return doc_stats.withColumn(
        "intact",
        greatest("missing_chunks", "surplus_rows", "bad_ids", "bad_lengths") == 0,
    )


def run_warehouse_tests(
    silver_df: DataFrame, star: Star, nulls: NullCounts | None = None
) -> DataFrame:
    """Run the 27 constraint tests on Silver and Gold and return one row per test with its failure count.

    Silver and the fact table are each scanned once for all their tests. If `nulls` holds null counts
    collected when a table was written, only that table's key columns are read.
    """
    nulls = nulls or {}
    silver_results = _test_table(
        SILVER_TABLE, silver_df, FIGURE_KEY, SILVER_NOT_NULL, {}, nulls
    )
    fact_results = fact_report(
        schemas.FACT_TABLE, star.fact_economic_indicators, star, nulls=nulls
    )
    return silver_results.union(_test_dimensions(star, nulls)).union(fact_results)


def fact_report(
    table_name: str,
    facts: DataFrame,
    star: Star,
    grain: Sequence[str] = FACT_GRAIN,
    nulls: NullCounts | None = None,
) -> DataFrame:
    """Test that a fact table's grain is non-null and unique, and that its foreign keys exist in the dimensions."""
    parent_tables = {
        keys[0]: getattr(star, dimension) for dimension, keys in DIMENSION_KEYS.items()
    }
    return _test_table(table_name, facts, grain, grain, parent_tables, nulls or {})


def run_hashed_fact_tests(table_name: str, facts: DataFrame, star: Star) -> DataFrame:
    """Return the same results as `fact_report`, using three scans instead of one but shuffling only a hash per fact.

    Facts with the same hash are then compared on the full grain, and each distinct key is looked up once.
    """

    def to_name_value_struct(column: str) -> Column:
        return struct(
            lit(column).alias("column"), col(column).cast("string").alias("value")
        )

    duplicate_candidates = (
        KeyFilter.of_repeats(facts, FACT_GRAIN).near(facts).groupBy(*FACT_GRAIN).count()
    )
    uniqueness_failures = {
        (table_name, "unique_combination", ",".join(FACT_GRAIN)): when(
            col("count") > 1, 1
        )
    }

    parent_tables = {
        keys[0]: getattr(star, dimension) for dimension, keys in DIMENSION_KEYS.items()
    }
    parent_keys = reduce(
        DataFrame.union,
        [
            parent.select(inline(array(to_name_value_struct(key))))
            for key, parent in parent_tables.items()
        ],
    )
    key_counts = (
        facts.select(inline(array(*map(to_name_value_struct, FACT_GRAIN))))
        .groupBy("column", "value")
        .count()
    )
    key_counts = key_counts.join(
        parent_keys.distinct().withColumn("known", lit(True)),
        ["column", "value"],
        "left",
    )
    failures = {}
    for column in FACT_GRAIN:
        row_count = when(col("column") == column, col("count"))
        failures[table_name, "not_null", column] = when(isnull("value"), row_count)
        if column in parent_tables:
            failures[table_name, "relationships", column] = when(
                isnotnull("value") & isnull("known"), row_count
            )
    return _aggregate_test_results(duplicate_candidates, uniqueness_failures, {}).union(
        _aggregate_test_results(key_counts, failures, {})
    )


def _test_table(
    table_name: str,
    df: DataFrame,
    grain: Sequence[str],
    required_columns: Sequence[str],
    parent_tables: dict[str, DataFrame],
    nulls: NullCounts,
) -> DataFrame:
    """Test a table's grain for uniqueness, its required columns for nulls, and the foreign keys in its grain."""
    non_key_columns = [column for column in required_columns if column not in grain]
    key_counts = df.groupBy(*grain).agg(
        F.count("*").alias("rows"), *(F.count(c).alias(c) for c in non_key_columns)
    )
    row_count = col("rows")
    failures = {("unique_combination", ",".join(grain)): when(row_count > 1, 1)}
    for column in required_columns:
        failures["not_null", column] = (
            when(isnull(column), row_count)
            if column in grain
            else row_count - col(column)
        )
    for key, parent in parent_tables.items():
        key_counts = key_counts.join(
            parent.select(key, lit(True).alias(f"has_{key}")).distinct(), key, "left"
        )
        failures["relationships", key] = when(
            isnotnull(key) & isnull(f"has_{key}"), row_count
        )
    return _aggregate_test_results(
        key_counts,
        {(table_name, *test): count for test, count in failures.items()},
        nulls,
    )


def _test_dimensions(star: Star, nulls: NullCounts) -> DataFrame:
    """Test that every dimension key is non-null and unique."""
    keys = [
        (table, column)
        for table, columns in DIMENSION_KEYS.items()
        for column in columns
    ]
    key_dfs = [
        getattr(star, table).select(lit(column), col(column).cast("string"))
        for table, column in keys
    ]
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .toDF("column", "value")
        .groupBy("column", "value")
        .count()
    )
    failures = {}
    for table, column in keys:
        matches_column = col("column") == column
        failures[table, "not_null", column] = when(
            matches_column & isnull("value"), col("count")
        )
        failures[table, "unique", column] = when(
            matches_column & isnotnull("value") & (col("count") > 1), 1
        )
    return _aggregate_test_results(key_counts, failures, nulls)


def _aggregate_test_results(
    key_counts: DataFrame,
    failures: dict[tuple[str, str, str], Column],
    nulls: NullCounts,
) -> DataFrame:
    def count_failures(table: str, check: str, columns: str, count: Column) -> Column:
        if check == "not_null" and table in nulls:
            return lit(nulls[table][columns]).cast("long")
        return coalesce(F.sum(count), lit(0))

    result_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            lit(columns).alias("column_names"),
            count_failures(table, check, columns, count).alias("failures"),
        )
        for (table, check, columns), count in failures.items()
    ]
    results_df = key_counts.agg(array(*result_structs).alias("results")).select(
        inline("results")
    )
    return results_df.withColumn("passed", col("failures") == 0)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(isnotnull(column))
    return non_null_df.groupBy(col(column).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )


def _count_low_bits(bits: Column, width: Column) -> Column:
    """Count the set bits among the lowest `width` bits. Return 0 if `width` is null or non-positive."""
    shifted_bits = call_function("shiftleft", bits, 64 - least(width, lit(64)))
    return when(width > 0, bit_count(shifted_bits)).otherwise(0)
