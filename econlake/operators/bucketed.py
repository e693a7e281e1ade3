"""Serve queries from bucketed fact tables, shuffling the requests rather than the facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    format_string,
    length,
    lit,
    year,
)

from econlake.functions.keys import surrogate_key
from econlake.functions.text import null_to_empty
from econlake.operators import serving, star
from econlake.operators.joins import find_hot_keys, prefilter_by_values, skew_join
from econlake.operators.ranking import first_per_group
from econlake.operators.silver import FIGURE_KEY, SERIES_KEY
from econlake.session import materialize

# A bucketed join sends all requests for a series to one task. Above this many, skew-join its few facts instead.
HOT_KEY_REQUEST_THRESHOLD = 100_000


def series_key() -> Column:
    """Combine both series codes into one key, because Spark only supports bucket pruning on a single column."""
    return format_string("%d:%s%s", length("country_code"), *SERIES_KEY).alias(
        "series_key"
    )


def timeseries(
    requests: DataFrame,
    facts: DataFrame,
    hot_key_threshold: int = HOT_KEY_REQUEST_THRESHOLD,
) -> DataFrame:
    """Like `serving.timeseries`, for facts bucketed by `series_key`. Buckets are pruned when few series are requested."""
    requested_df = (
        serving.wanted_series(requests)
        .dropna(subset=SERIES_KEY)
        .select("request_id", "years", series_key())
    )
    facts = prefilter_by_values(facts, requested_df, "series_key")
    hot_keys_df = materialize(
        find_hot_keys(requested_df, ["series_key"], hot_key_threshold), "hot-series"
    )
    if hot_keys_df.isEmpty():
        return serving.with_result_position(
            serving.filter_by_years(requested_df.join(facts, "series_key"))
        )
    non_skewed_df = requested_df.join(hot_keys_df, "series_key", "left_anti").join(
        facts, "series_key"
    )
    skewed_df = skew_join(
        requested_df, facts.join(hot_keys_df, "series_key", "left_semi"), ["series_key"]
    )
    return serving.with_result_position(
        serving.filter_by_years(non_skewed_df.unionByName(skewed_df))
    )


def latest_values(facts: DataFrame) -> DataFrame:
    """Return each series' latest fact by year, with star schema surrogate keys, from facts bucketed by `series_key`."""
    return first_per_group(facts, ["series_key"], [desc("year")]).select(
        *star.surrogate_keys(), "year", "value", "source"
    )


def query_ranges_by_source(
    requests: DataFrame, source_facts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one page for each valid range request, from per-source facts bucketed by `indicator_key`.

    A request's `source_system` filter is applied before the total is counted; null or empty matches
    every source. An empty page returns one row at position 0 with the total. The requested facts are
    aggregated into series within their buckets, so only the aggregated series are shuffled.
    """
    codes_df = (
        requests.select(explode("indicator_codes").alias("indicator_code"))
        .dropna()
        .distinct()
    )
    requested_df = materialize(
        codes_df.withColumn("indicator_key", surrogate_key("indicator_code")),
        "asked-indicators",
    )
    observations_df = (
        prefilter_by_values(source_facts, requested_df, "indicator_key")
        .join(requested_df, "indicator_key")
        .withColumns({"year": year("period_start"), "source": col("source_system")})
        .withColumn(
            "scope", explode(array_distinct(array(null_to_empty("source"), lit(""))))
        )
    )
    series_df = serving.collect_series_points(
        observations_df, "indicator_key", "indicator_code", "country_key", "scope"
    )
    series_df = series_df.join(
        countries.select("country_key", "country_code"), "country_key"
    )
    scoped_requests_df = requests.withColumn("scope", null_to_empty("source_system"))
    pages_df = serving.pages(scoped_requests_df, series_df, ["scope"], keep_empty=True)
    return pages_df.select(
        "request_id",
        "position",
        "total",
        *FIGURE_KEY,
        col("source").alias("source_system"),
        "value",
    )
