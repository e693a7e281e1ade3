"""Batch processing of data requests: lookups, paginated listings and time series.

Every result comes from an equi-join, so the cost scales with the size of the output rather than
the number of requests times the size of a table.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from econlake.functions.text import normalize_code
from econlake.operators.joins import skew_join
from econlake.operators.ranking import with_row_number
from econlake.operators.silver import FIGURE_KEY, SERIES_KEY
from econlake.operators.star import FIRST_YEAR, LAST_YEAR
from econlake.operators.validation import ValidationResult, validate

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
ALL_COUNTRIES = "all"

COUNTRY_FIELDS = (
    "country_code",
    "country_name",
    "region",
    "income_group",
    "is_asean",
    "is_primary",
)
INDICATOR_FIELDS = (
    "indicator_code",
    "indicator_name",
    "category",
    "unit",
    "description",
)


def check_paging(requests: DataFrame) -> ValidationResult:
    """Fill in the default page and page size, and reject requests where either is out of range."""
    return validate(
        requests.fillna({"page": 1, "page_size": DEFAULT_PAGE_SIZE}),
        bad_page=col("page") >= 1,
        bad_page_size=col("page_size").between(1, MAX_PAGE_SIZE),
    )


def check_series_requests(requests: DataFrame) -> ValidationResult:
    """Reject time-series requests that lack a three-character country code or have no indicators."""
    return validate(
        requests,
        bad_country=length("code") == 3,
        no_indicators=size("indicator_codes") > 0,
    )


def lookup(requests: DataFrame, catalog: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Look up each request's `code` by exact match on the catalog's key column, the first of `fields`."""
    key_col = fields[0]
    joined = requests.select("request_id", "code").join(
        catalog, col("code") == col(key_col), "left"
    )
    return joined.select("request_id", isnotnull(key_col).alias("found"), *fields)


def listing(
    requests: DataFrame,
    catalog: DataFrame,
    fields: Sequence[str],
    filter_cols: Sequence[str],
) -> DataFrame:
    """Return paginated listings of a catalog, ordered by its key column, the first of `fields`.

    `filter_cols` exist in both the requests and the catalog; a null or empty filter matches every row.
    Row numbers are assigned once per filter combination, and each request joins only the positions
    on its page. An empty page returns a single row at position 0 that holds the total.
    """
    filter_values = [nullif(name, lit("")) for name in filter_cols]
    combinations = product(
        *((value, lit(None).cast("string")) for value in filter_values)
    )
    join_keys = array_distinct(array(*map(_filter_join_key, combinations)))
    numbered = with_row_number(
        catalog.select(explode(join_keys).alias("selection"), *fields),
        "selection",
        fields[0],
    )
    totals = numbered.groupBy("selection").agg(count("*").alias("total"))

    first = _page_offset() + 1
    last = least(_page_offset() + col("page_size"), col("total"))
    positions = when(first <= last, sequence(first, last)).otherwise(array(lit(0)))
    keyed_requests = requests.select(
        "request_id",
        "page",
        "page_size",
        _filter_join_key(filter_values).alias("selection"),
    )
    return (
        skew_join(keyed_requests, totals, ["selection"], "left")
        .fillna({"total": 0})
        .withColumn("position", explode(positions))
        .join(numbered, ["selection", "position"], "left")
        .select("request_id", "position", "total", *fields)
    )


def filter_requested_rows(
    bronze: DataFrame, requests: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the Bronze rows that match a request on all `key_cols`, to avoid deduplicating and shuffling the rest."""
    requested = requests.select(
        col("code").alias("country_code"),
        explode("indicator_codes").alias("indicator_code"),
    )
    return bronze.join(
        requested,
        [normalize_code(bronze[name]) == requested[name] for name in key_cols],
        "left_semi",
    )


def timeseries(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the facts for each request's country, indicators and `years`, defaulting to all years."""
    return with_result_position(join_facts(wanted_series(requests), facts))


def wanted_series(requests: DataFrame) -> DataFrame:
    """Explode each time-series request into one row per distinct series, with its `years`."""
    return normalize_years(requests).select(
        "request_id",
        "years",
        col("code").alias("country_code"),
        explode(array_distinct("indicator_codes")).alias("indicator_code"),
    )


def with_result_position(results: DataFrame) -> DataFrame:
    """Add each fact's `position` within its request, ordered by indicator and year."""
    position = row_number().over(
        Window.partitionBy("request_id").orderBy("indicator_code", "year")
    )
    return results.select(
        "request_id", position.alias("position"), *FIGURE_KEY, "value", "source"
    )


def normalize_years(requests: DataFrame) -> DataFrame:
    """Reduce `years` to distinct values in the supported range, or to null (all years) if none were given.

    The array is copied for every series in a request, so its size must be bounded.
    """
    supported_years = sequence(lit(FIRST_YEAR), lit(LAST_YEAR))
    return requests.withColumn(
        "years", when(size("years") > 0, array_intersect(supported_years, "years"))
    )


def join_facts(requested_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Join the requested series to their facts and filter by `years`; null means all years."""
    return filter_by_years(requested_series.join(facts, list(SERIES_KEY)))


def filter_by_years(df: DataFrame) -> DataFrame:
    """Keep the rows whose `year` is in `years`; null means all years."""
    return df.filter(isnull("years") | array_contains("years", col("year"))).drop(
        "years"
    )


def get_timeseries_range(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a page of facts for one or all countries within an optional year range, with the total count."""
    return pages(requests, collect_series_points(facts, *SERIES_KEY))


def collect_series_points(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's facts into a `points` array, sorted by year and source."""
    return facts.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("year", "source", "value"))).alias("points")
    )


def pages(
    requests: DataFrame,
    series: DataFrame,
    filter_cols: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Paginate range requests over the series that match on `filter_cols`; `keep_empty` adds a row per empty page.

    A request for all countries may match thousands of times more facts than fit on its page, so
    matches are counted per series and only the series that overlap the page are exploded.
    """
    requested_series = requests.select(
        "request_id",
        "code",
        *filter_cols,
        explode(array_distinct("indicator_codes")).alias("indicator_code"),
        "start_year",
        "end_year",
        _page_offset().alias("skipped"),
        "page_size",
    )
    available_series = series.select(
        *SERIES_KEY,
        *filter_cols,
        col("points.year").alias("years"),
        explode(array_distinct(array("country_code", lit(ALL_COUNTRIES)))).alias(
            "code"
        ),
    )
    num_before_start = size(F.filter("years", lambda year: year < col("start_year")))
    num_after_end = size(F.filter("years", lambda year: year > col("end_year")))
    running_window = Window.partitionBy("request_id").orderBy(*SERIES_KEY)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    match_counts = (
        requested_series.join(
            available_series, ["code", "indicator_code", *filter_cols]
        )
        .withColumn("too_early", num_before_start)
        .withColumn(
            "matches",
            greatest(size("years") - col("too_early") - num_after_end, lit(0)),
        )
        .withColumn("before", F.sum("matches").over(running_window) - col("matches"))
        .withColumn("total", F.sum("matches").over(full_window))
    )
    first = greatest("before", "skipped") + 1
    last = least(col("before") + col("matches"), col("skipped") + col("page_size"))
    point = element_at(
        "points", (col("position") - col("before") + col("too_early")).cast("int")
    )
    page_rows = (
        skew_join(
            match_counts.filter(first <= last), series, [*SERIES_KEY, *filter_cols]
        )
        .withColumn("position", explode(sequence(first, last)))
        .withColumn("point", point)
        .select(
            "request_id",
            "position",
            "total",
            *SERIES_KEY,
            "point.year",
            "point.value",
            "point.source",
        )
    )
    if not keep_empty:
        return page_rows
    totals = requests.join(
        match_counts.select("request_id", "total").distinct(), "request_id", "left"
    ).fillna({"total": 0})
    empty_pages = totals.filter(col("total") <= _page_offset()).select(
        "request_id", lit(0).alias("position"), "total"
    )
    return page_rows.unionByName(empty_pages, allowMissingColumns=True)


def _page_offset() -> Column:
    return (col("page").cast("long") - 1) * col("page_size")


def _filter_join_key(values: Sequence[Column]) -> Column:
    """Build a single join key from a combination of filter values; null means no filter."""
    return to_json(array(*values))
