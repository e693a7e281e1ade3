"""Serve batches of data requests and searches from a built warehouse.

Invalid requests get no response and are written to the side output `invalid_<endpoint>_requests`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit

from econlake.models.embedders import QUERY_MODE
from econlake.operators import bucketed, gram_lists, search, serving
from econlake.operators.inference import EmbeddingConfig
from econlake.operators.serving import COUNTRY_FIELDS, INDICATOR_FIELDS
from econlake.operators.star import Star
from econlake.operators.validation import ValidationResult
from econlake.plans.indexes import StoredVectorIndex
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import StoredTermIndex, TermLists
from econlake.session import materialize
from econlake.sources.tables import write_concurrently

ITEM_INDEX = "items"


def timeseries(lake: Lake, requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Serve requests to the `timeseries` endpoint."""
    return serving.timeseries(
        _validate_requests(lake, requests, "timeseries", serving.check_series_requests),
        facts,
    )


def serve_bucketed_timeseries(lake: Lake, requests: DataFrame) -> DataFrame:
    """Serve requests to the `timeseries` endpoint from the lake's bucketed facts."""
    valid_requests = _validate_requests(
        lake, requests, "timeseries", serving.check_series_requests
    )
    return bucketed.timeseries(valid_requests, lake.series_facts.read())


def serve_ranges(lake: Lake, requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Serve requests to the `range` endpoint."""
    return serving.get_timeseries_range(
        _validate_requests(lake, requests, "range", serving.check_paging), facts
    )


def serve_ranges_by_source(
    lake: Lake, requests: DataFrame, star: Star, source: str | None = None
) -> DataFrame:
    """Serve `range` requests from the per-source facts, optionally filtered to `source`; `star` supplies the dimensions."""
    source_facts = lake.source_facts.read().withColumnRenamed("source_system", "source")
    source_facts = (
        source_facts if source is None else source_facts.filter(col("source") == source)
    )
    return serve_ranges(
        lake, requests, star._replace(fact_economic_indicators=source_facts).facts()
    )


def source_ranges(
    lake: Lake, range_requests: DataFrame, countries: DataFrame
) -> DataFrame:
    """Serve range requests, each with an optional source filter, from the per-source facts and the country dimension."""
    valid_requests = lake.admit(
        serving.check_paging(range_requests), "invalid_source_range_requests"
    )
    return bucketed.query_ranges_by_source(
        valid_requests, lake.source_facts.read(), countries
    )


def serve_country_lookups(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Serve requests to the `country` endpoint."""
    return serving.lookup(
        _filter_by_endpoint("country", requests), countries, COUNTRY_FIELDS
    )


def serve_indicator_lookups(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Serve requests to the `indicator` endpoint."""
    return serving.lookup(
        _filter_by_endpoint("indicator", requests), indicators, INDICATOR_FIELDS
    )


def serve_country_listings(
    lake: Lake, requests: DataFrame, countries: DataFrame
) -> DataFrame:
    """Serve requests to the `countries` endpoint."""
    valid_requests = _validate_requests(
        lake, requests, "countries", serving.check_paging
    )
    return serving.listing(
        valid_requests, countries, COUNTRY_FIELDS, ["region", "income_group"]
    )


def serve_indicator_listings(
    lake: Lake, requests: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Serve requests to the `catalog` endpoint."""
    valid_requests = _validate_requests(lake, requests, "catalog", serving.check_paging)
    return serving.listing(valid_requests, indicators, INDICATOR_FIELDS, ["category"])


def serve_requests(
    lake: Lake, requests: DataFrame, star: Star, from_buckets: bool = False
) -> None:
    """Serve requests to every endpoint from a star schema, and write the responses to `responses/<endpoint>`.

    With `from_buckets`, time series are read from the lake's bucketed copy of the facts instead.
    """
    facts = star.narrowed_for(
        requests.select(explode("indicator_codes").alias("indicator_code"))
    ).facts()
    responses = {
        "timeseries": (
            serve_bucketed_timeseries(lake, requests)
            if from_buckets
            else timeseries(lake, requests, facts)
        ),
        "range": serve_ranges(lake, requests, facts),
        "country": serve_country_lookups(requests, star.dim_countries),
        "indicator": serve_indicator_lookups(requests, star.dim_indicators),
        "countries": serve_country_listings(lake, requests, star.dim_countries),
        "catalog": serve_indicator_listings(lake, requests, star.dim_indicators),
    }
    write_concurrently(
        [
            (lake.table(f"responses/{endpoint}"), df)
            for endpoint, df in responses.items()
        ]
    )


def prepare_searches(
    lake: Lake,
    searches: DataFrame,
    embedding: EmbeddingConfig | None = None,
    need_embedding: bool = True,
) -> DataFrame:
    """Return the valid searches, which by default need an embedding; write the rest to `invalid_searches`.

    If `embedding` is given, otherwise valid searches without a vector are embedded first, once per distinct query text.
    """
    if embedding:
        missing_embeddings = search.validate_searches(
            searches, need_embedding=False
        ).valid.filter(isnull("embedding"))
        query_embeddings = materialize(
            embedding.apply(missing_embeddings.select("q").distinct(), "q", QUERY_MODE),
            "search-vectors",
        )
        joined = searches.join(
            query_embeddings.select("q", col("embedding").alias("made")), "q", "left"
        )
        searches = joined.withColumn("embedding", coalesce("embedding", "made")).select(
            searches.columns
        )
    return lake.admit(
        search.validate_searches(searches, need_embedding), "invalid_searches"
    )


def run_hybrid_search(
    lake: Lake, searches: DataFrame, vectors: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Run valid searches with hybrid lexical and semantic ranking. The catalog's term index is built on first use."""
    term_index = StoredTermIndex(lake)
    return search.fused(
        searches,
        term_index.read() if term_index.exists() else term_index.build(indicators),
        vectors,
        indicators,
    )


def run_hybrid_chunk_search(
    lake: Lake, searches: DataFrame, vectors: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Run valid searches over report chunks with hybrid lexical and semantic ranking. The term index is built on first use."""
    term_index = TermLists.of_chunks(lake)
    if not term_index.exists():
        term_index.update(gram_lists.chunk_texts(chunks))
    return search.fused_chunks(searches, term_index.search(searches), vectors, chunks)


def find_similar_items(
    lake: Lake,
    item_vectors: DataFrame,
    item_type: str,
    items: DataFrame,
    k: int = search.SIMILAR_ITEMS,
) -> DataFrame:
    """Return the `k` items most similar to each `item_id`. The index is built from `item_vectors` on first use."""
    index = StoredVectorIndex(lake, ITEM_INDEX)
    if not index.exists():
        index.build(item_vectors, tune_for=search.ITEM_TYPES)
    return index.similar(item_type, items, k).select(
        lit(item_type).alias("item_type"), "*"
    )


def _filter_by_endpoint(endpoint: str, requests: DataFrame) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint)


def _validate_requests(
    lake: Lake,
    requests: DataFrame,
    endpoint: str,
    validator: Callable[[DataFrame], ValidationResult],
) -> DataFrame:
    return lake.admit(
        validator(_filter_by_endpoint(endpoint, requests)),
        f"invalid_{endpoint}_requests",
    )
