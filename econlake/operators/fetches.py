"""Plan fetches and validate the pagination of saved responses.

A fetch is one paginated request. Its pages are read in order from page 1, using the latest attempt
of each, until a page reports that it is the last. An invalid or missing page fails only that fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    json_object_keys,
    least,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    substring_index,
    try_add,
    try_element_at,
    when,
)

from econlake.functions import json
from econlake.operators import silver
from econlake.operators.ranking import first_per_group
from econlake.operators.star import Catalogs
from econlake.operators.validation import (
    ValidationResult,
    first_failed_rule,
    split_by_reason,
)
from econlake.session import materialize

SERIES_ENDPOINT = "series"
REPORTS_ENDPOINT = "reports"
REPORTS_PER_PAGE = 100

PAGE_KEY = ["fetch_id", "page"]

_COUNTRIES_PER_LIST = 1_000
_MAX_BROADCAST_COUNTRIES = 100_000


def build_request_grid(
    catalogs: Catalogs, bronze: DataFrame | None = None
) -> DataFrame:
    """Build one request per catalog country and indicator, with its last ingestion time if `bronze` is given.

    Countries are joined to each indicator as arrays, in buckets of about a thousand (usually a single
    bucket). The arrays are exploded last, so the full cross product is never shuffled.
    """
    country_count = catalogs.countries.count()
    num_buckets = country_count // _COUNTRIES_PER_LIST + 1
    countries = catalogs.countries.select(
        "country_code", pmod(F.hash("country_code"), num_buckets).alias("list")
    )
    country_buckets = countries.groupBy("list").agg(
        collect_list("country_code").alias("countries")
    )
    indicator_buckets = catalogs.indicators.select(
        "indicator_code", explode(sequence(lit(0), lit(num_buckets - 1))).alias("list")
    )
    columns = [*silver.SERIES_KEY, _series_path()]
    if bronze is not None:
        latest_loads = (
            silver.clean(bronze)
            .groupBy(*silver.SERIES_KEY)
            .agg(F.max("ingested_at").alias("loaded_at"))
            .join(countries, "country_code")
            .groupBy("indicator_code", "list")
            .agg(
                map_from_entries(
                    collect_list(struct("country_code", "loaded_at"))
                ).alias("loads")
            )
        )
        indicator_buckets = indicator_buckets.join(
            latest_loads, ["indicator_code", "list"], "left"
        )
        columns.append(
            try_element_at("loads", col("country_code")).alias("last_ingested_at")
        )
    grid = indicator_buckets.join(
        (
            broadcast(country_buckets)
            if country_count <= _MAX_BROADCAST_COUNTRIES
            else country_buckets
        ),
        "list",
    )
    return grid.withColumn("country_code", explode("countries")).select(columns)


def build_refetch_plan(saved: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Build one request per catalog series whose latest fetch failed, with the `reason` and last attempt time."""
    fetch_times = (
        saved.filter(col("endpoint") == SERIES_ENDPOINT)
        .groupBy(*silver.SERIES_KEY, "fetch_id")
        .agg(F.max("fetched_at").alias("tried_at"))
    )
    latest_fetches = catalogs.keep_known(
        first_per_group(
            fetch_times, silver.SERIES_KEY, [desc("tried_at"), desc("fetch_id")]
        )
    )
    failed_fetches = latest_fetches.join(
        validate_pagination(series_pages(saved, catalogs)).rejected, "fetch_id"
    )
    return failed_fetches.select(
        *silver.SERIES_KEY,
        _series_path(),
        "fetch_id",
        "reason",
        "failed_page",
        "tried_at",
    )


def series_pages(saved: DataFrame, catalogs: Catalogs | None = None) -> DataFrame:
    """Validate the saved series responses, filtered to catalog codes if `catalogs` is given.

    Each body must be the JSON array `[meta, records]`, where `records` may be null. Adds `fault` (null
    for a valid page), `announced` (reported page count), `more` (has a next page) and `item_count`.
    """
    pages = saved.filter(col("endpoint") == SERIES_ENDPOINT)
    pages = catalogs.keep_known(pages) if catalogs else pages
    body, parts = col("body"), col("parts")
    # Parsing the two elements as strings loses their JSON types, so check the start and end of the raw body.
    starts_with_object = body.rlike(r"\A\s*\[\s*\{")
    ends_with_array_or_null = substring_index(body, "]", -3).rlike(
        r"(?:\]|null)\s*+\]\s*+\z"
    )
    return _validate_pages(
        pages.withColumn("parts", json.parse_json_strict(body, "array<string>")),
        well_formed=(size(parts) == 2) & starts_with_object & ends_with_array_or_null,
        announced=from_json(get(parts, 0), "pages string")["pages"].try_cast("double"),
        item_count=json_array_length(get(parts, 1)),
    )


def validate_listing_pages(
    saved: DataFrame, countries: DataFrame | None = None, max_pages: int | None = None
) -> DataFrame:
    """Validate the saved report listings like `series_pages`. A `max_pages` of None or 0 means no limit.

    Each body must be a JSON object whose `documents` field is an object or null.
    """
    pages = saved.filter(col("endpoint") == REPORTS_ENDPOINT)
    pages = (
        pages.join(countries, "country_code", "left_semi")
        if countries is not None
        else pages
    )
    listing = col("listing")
    has_documents = listing["documents"].isNotNull() | array_contains(
        json_object_keys("body"), "documents"
    )
    entry_count = array_size(array_distinct(map_keys(listing["documents"])))
    total_pages = coalesce(
        when(entry_count > 0, listing["total"].try_cast("double") / REPORTS_PER_PAGE),
        lit(0),
    )
    return _validate_pages(
        pages.withColumn(
            "listing",
            json.parse_json_strict(
                "body", "struct<total:string,documents:map<string,string>>"
            ),
        ),
        well_formed=listing.isNotNull() & has_documents,
        announced=least(total_pages, lit(max_pages)) if max_pages else total_pages,
        item_count=entry_count,
    )


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the latest attempt of each."""
    return first_per_group(pages, PAGE_KEY, [desc("attempt")])


def get_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Return the outcome of each fetch in the validated pages: 'ok', or the `fault` of its first failed page."""
    pages = materialize(pages.drop("body"), "inspected-pages")
    fetch_summaries = _summarize_fetches(pages)
    visited_pages = get_latest_attempts(pages).join(
        _explode_page_numbers(fetch_summaries), PAGE_KEY
    )
    totals = visited_pages.groupBy("fetch_id").agg(
        F.sum(col("attempt") - 1).alias("retries"), F.sum("item_count").alias("items")
    )
    is_failed = isnotnull("fault")
    return fetch_summaries.join(totals, "fetch_id", "left").select(
        "fetch_id",
        coalesce("fault", lit("ok")).alias("outcome"),
        when(is_failed, col("last_page")).alias("failed_page"),
        (col("last_page") - is_failed.cast("int")).alias("pages_read"),
        coalesce("retries", lit(0)).alias("retries"),
        coalesce(when(~is_failed, col("items")), lit(0)).alias("record_count"),
    )


def validate_pagination(pages: DataFrame) -> ValidationResult:
    """Return the validated pages of successful fetches, and one rejected row per failed fetch.

    Rejected rows include the `reason` and `failed_page` so that the fetch can be retried.
    """
    fetch_summaries = materialize(
        _summarize_fetches(pages), "fetch-ends"
    ).withColumnRenamed("fault", "reason")
    successful_fetches, failed_fetches = split_by_reason(fetch_summaries)
    return ValidationResult(
        get_latest_attempts(pages).join(
            _explode_page_numbers(successful_fetches), PAGE_KEY
        ),
        failed_fetches.select(
            "fetch_id", "reason", col("last_page").alias("failed_page")
        ),
    )


def get_valid_series_pages(saved: DataFrame) -> DataFrame:
    """Return the series pages whose latest attempt is valid, regardless of the fetch outcome."""
    return get_latest_attempts(series_pages(saved)).filter(isnull("fault"))


def explode_series_records(pages: DataFrame) -> DataFrame:
    """Explode valid series pages into one row per record, as a JSON string with its `record_index`."""
    return (
        pages.select(
            *PAGE_KEY, "fetched_at", get_json_object("body", "$[1]").alias("records")
        )
        .withColumn("records", json.elements(col("records")))
        # posexplode_outer stops Spark from parsing each page a second time just to filter out empty ones.
        .select(
            *PAGE_KEY,
            posexplode_outer("records").alias("record_index", "record"),
            "fetched_at",
        )
        .filter(isnotnull("record_index"))
    )


def explode_listing_entries(pages: DataFrame) -> DataFrame:
    """Explode valid listing pages into one row per key of `documents`, with the `entry` as a JSON string."""
    return (
        pages.select(
            *PAGE_KEY,
            "fetched_at",
            from_json("body", "documents string")["documents"].alias("documents"),
        )
        .select(
            *PAGE_KEY,
            inline(json.members(col("documents"))).alias("entry_key", "entry"),
            "fetched_at",
        )
        .withColumn("is_object", json.is_object("entry"))
    )


def _series_path() -> Column:
    return concat(
        lit("/country/"), "country_code", lit("/indicator/"), "indicator_code"
    ).alias("path")


def _validate_pages(
    pages: DataFrame, well_formed: Column, announced: Column, item_count: Column
) -> DataFrame:
    failure_reason = first_failed_rule(
        no_response=isnotnull("status"),
        http_error=col("status") == 200,
        bad_format=well_formed,
    )
    return pages.withColumns({"fault": failure_reason, "announced": announced}).select(
        *PAGE_KEY,
        "attempt",
        "fetched_at",
        "body",
        "fault",
        "announced",
        (isnull("fault") & (col("announced") > col("page")))
        .eqNullSafe(True)
        .alias("more"),
        item_count.alias("item_count"),
    )


def _summarize_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch's `last_page` and `fault`, without collecting its pages into one partition.

    Each saved page also emits 'missing_page' placeholders for page 1 and for the next page. Saved
    attempts take precedence over placeholders, so pagination stops at the first page where `more` is false.
    """

    def build_placeholder(page: Column) -> Column:
        return struct(
            page.alias("page"),
            lit(None).cast("int").alias("attempt"),
            lit("missing_page").alias("fault"),
            lit(False).alias("more"),
        )

    page_candidates = array(
        struct("page", "attempt", "fault", "more"),
        build_placeholder(lit(1)),
        build_placeholder(try_add("page", lit(1))),
    )
    return (
        get_latest_attempts(
            pages.select("fetch_id", inline(page_candidates)).filter("page >= 1")
        )
        .filter(~col("more"))
        .groupBy("fetch_id")
        .agg(F.min("page").alias("last_page"), min_by("fault", "page").alias("fault"))
    )


def _explode_page_numbers(fetch_summaries: DataFrame) -> DataFrame:
    """Generate one join key per page, so that long fetches are spread across tasks instead of causing skew."""
    return fetch_summaries.select(
        "fetch_id", explode(sequence(lit(1), "last_page")).alias("page")
    )
