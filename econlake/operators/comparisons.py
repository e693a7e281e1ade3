"""Cross-country comparisons of facts.

An indicator has at most one fact per catalog country and year, so window partitions and collected
arrays here are bounded by the curated country list rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_entries,
    percentile,
    rank,
    signum,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from econlake.operators.joins import prefilter_by_values
from econlake.operators.star import decade
from econlake.session import materialize

# Headline indicators used to summarize an economy.
HEADLINE_CODES = ("GVO", "HPL", "RSP", "JLR", "NTG", "PDS")


def pivot_by_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per indicator and year, with one entry in `cells` per given country, ordered by code."""
    country_codes = countries.agg(sort_array(collect_list("country_code"))).scalar()
    return (
        prefilter_by_values(facts, countries, "country_code")
        .join(countries, "country_code", "left_semi")
        .groupBy("indicator_code", "year")
        .agg(
            map_from_entries(collect_list(struct("country_code", "value"))).alias(
                "values"
            ),
            count("value").cast("int").alias("filled"),
        )
        .withColumn("country_codes", country_codes)
        .withColumn(
            "cells",
            transform("country_codes", lambda code: try_element_at("values", code)),
        )
        .select("indicator_code", "year", "country_codes", "cells", "filled")
    )


def build_economy_snapshot(
    facts: DataFrame, countries: DataFrame, codes: Sequence[str] = HEADLINE_CODES
) -> DataFrame:
    """Pivot facts to one row per country and year, with a column for each given indicator."""
    col_names = [code.lower().replace(".", "_") for code in codes]
    pivot_exprs = [
        F.max(when(col("indicator_code") == code, col("value"))) for code in codes
    ]
    return (
        facts.groupBy("country_code", "year")
        .agg(
            *(expr.alias(name) for expr, name in zip(pivot_exprs, col_names)),
            count("value").alias("indicators_reported")
        )
        .join(countries, "country_code")
        .select(
            "country_code",
            "year",
            "country_name",
            "region",
            "income_group",
            *col_names,
            "indicators_reported"
        )
    )


def rank_countries(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries per indicator and year, adding the median and the primary country's value."""
    primary_country = countries.filter("is_primary").agg(F.min("country_code")).scalar()
    rank_window = Window.partitionBy("indicator_code", "year").orderBy(desc("value"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        facts.filter(isnotnull("value"))
        .withColumn(
            "focus_value", when(col("country_code") == primary_country, col("value"))
        )
        .select(
            "indicator_code",
            "year",
            "country_code",
            "value",
            rank().over(rank_window).alias("rank"),
            count("*").over(unbounded_window).cast("int").alias("countries"),
            percentile("value", 0.5).over(unbounded_window).alias("median_value"),
            F.max("focus_value").over(unbounded_window).alias("primary_value"),
        )
    )


def rollup_by_region_and_income(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate each indicator and decade by region, by income group, by both and overall.

    Pre-aggregating to one row per country avoids a distinct count of countries and cuts the rows
    that the grouping sets expand to about a tenth.
    """
    per_country = (
        facts.filter(isnotnull("value"))
        .groupBy("indicator_code", decade(), "country_code")
        .agg(
            count("*").alias("facts"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .join(
            countries.select("country_code", "region", "income_group"), "country_code"
        )
    )
    base_cols = ["indicator_code", "decade"]
    grouping_sets = [
        [*base_cols, "region", "income_group"],
        [*base_cols, "region"],
        [*base_cols, "income_group"],
        base_cols,
    ]
    level = get(
        lit(["region_income", "region", "income", "all"]), grouping_id().cast("int")
    )
    measures = {
        "observations": F.sum("facts"),
        "countries": count("*"),
        "mean_value": F.sum("total") / F.sum("facts"),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
    }
    return (
        per_country.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select(*base_cols, "level", "region", "income_group", *measures)
    )


def compute_headline_correlations(
    facts: DataFrame, codes: Sequence[str] = HEADLINE_CODES, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each indicator with each headline over their shared countries and years.

    The coefficient is null if either side is constant. Each fact joins to at most one value per
    headline, and facts are repartitioned by indicator before the join. The headlines are materialized
    so that Spark has an accurate size estimate for this small side of the join.
    """
    non_null_facts = facts.filter(isnotnull("value"))
    headlines = non_null_facts.filter(col("indicator_code").isin(list(codes))).select(
        "country_code",
        "year",
        col("indicator_code").alias("headline_code"),
        col("value").alias("headline"),
    )
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("headline") < F.max("headline")
    )
    coefficient = try_divide(
        covar_pop("value", "headline"), stddev_pop("value") * stddev_pop("headline")
    )
    clipped_coefficient = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(
        coefficient
    )
    return (
        non_null_facts.repartition("indicator_code")
        .join(materialize(headlines, "headlines"), ["country_code", "year"])
        .filter(col("indicator_code") != col("headline_code"))
        .groupBy("headline_code", "indicator_code")
        .agg(
            count("*").alias("pair_count"),
            count_distinct("country_code").alias("countries"),
            when(both_vary, clipped_coefficient).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )
