"""Filter and paginate the indicator catalog by any combination of free text, category, source system and frequency."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    sort_array,
    struct,
)

from econlake.functions.text import null_to_empty
from econlake.operators import lexical
from econlake.operators.joins import skew_join
from econlake.operators.ranking import with_row_number
from econlake.operators.serving import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from econlake.session import materialize

FILTER_COLUMNS = ("category", "source_system", "frequency")


def get_page(
    indicators: DataFrame,
    text: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    **filters: str | None,
) -> tuple[DataFrame, int]:
    """Return one page of the indicators matching `text` and `filters`, ordered by code, and the total match count.

    Filters are equality checks on FILTER_COLUMNS. A text or filter that is None or empty is ignored.
    """
    _validate_paging(page, page_size)
    for name, value in filters.items():
        if name not in FILTER_COLUMNS:
            raise ValueError(
                f"the catalog can be filtered by {', '.join(FILTER_COLUMNS)}, not by {name}"
            )
        indicators = indicators.filter(col(name) == value) if value else indicators
    matches_df = lexical.filter_by_substring(indicators, text) if text else indicators
    total = matches_df.count()
    offset = (page - 1) * page_size
    return (
        matches_df.orderBy("indicator_code")
        .offset(min(offset, total))
        .limit(page_size),
        total,
    )


def build_all_pages(
    searches: DataFrame, indicators: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the `total` and every `page` of codes for each search and each filter combination that has matches.

    A filter value of '' means no filter. A null or empty `q` matches every indicator, and a search
    without matches gets one empty page. Duplicate search texts are matched and paginated once.
    """
    _validate_paging(1, page_size)
    queries_df = searches.select("query_id", lower(null_to_empty("q")).alias("pattern"))
    match_all_df = indicators.select(lit("").alias("pattern"), "indicator_code")
    matches_df = lexical.find_all_matches(
        queries_df.filter("pattern != ''"), indicators
    )
    matches_df = (
        matches_df
        if queries_df.filter("pattern = ''").isEmpty()
        else matches_df.union(match_all_df)
    )

    filter_combos = product(
        *(
            (null_to_empty(name).alias(name), lit("").alias(name))
            for name in FILTER_COLUMNS
        )
    )
    listing_keys = array_distinct(
        array(*(struct("pattern", *combo) for combo in filter_combos))
    )
    listings_df = matches_df.join(indicators, "indicator_code").select(
        explode(listing_keys).alias("listing"), "indicator_code"
    )
    numbered_df = with_row_number(
        materialize(listings_df, "listings"), "listing", "indicator_code"
    )
    totals_df = numbered_df.groupBy("listing").agg(count("*").alias("total"))
    pages = numbered_df.groupBy(
        "listing", ceil(col("position") / page_size).cast("int").alias("page")
    )
    pages = pages.agg(sort_array(collect_list("indicator_code")).alias("codes"))
    results_df = skew_join(pages, totals_df, ["listing"]).select(
        "listing.*", "page", "total", "codes"
    )
    return (
        queries_df.join(results_df, "pattern", "left")
        .fillna({"page": 1, "total": 0} | dict.fromkeys(FILTER_COLUMNS, ""))
        .select(
            "query_id",
            *FILTER_COLUMNS,
            "page",
            "total",
            coalesce("codes", array()).alias("indicator_codes"),
        )
    )


def _validate_paging(page: int, page_size: int) -> None:
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page must be at least 1, and its size from 1 to {MAX_PAGE_SIZE}"
        )
