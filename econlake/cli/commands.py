"""CLI subcommands. Each is named after its handler function, which returns False if a data quality check failed."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from econlake import schemas
from econlake.cli.arguments import (
    CHUNKING_ARGS,
    LISTING_ARGS,
    MODEL_ARGS,
    RESUME_ARGS,
    SAVED_RESPONSE_ARGS,
    SCHEMA_ARGS,
    SERIES_ARGS,
    SERVING_ARGS,
    UPSTREAM_ARGS,
    Invocation,
)
from econlake.functions.vectors import is_usable
from econlake.operators import (
    browsing,
    gram_lists,
    passages,
    quantization,
    vector_table,
)
from econlake.operators.search import (
    ITEM_TYPES,
    SIMILAR_ITEMS,
    validate_searches,
    hybrid,
    find_nearest_chunks,
    unified,
)
from econlake.operators.serving import DEFAULT_PAGE_SIZE
from econlake.operators.star import dim_countries
from econlake.plans import (
    answers,
    increments,
    ingestion,
    serving,
    vectors,
    warehouse,
    withdrawals,
)
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import SEARCH_INDEX, StoredVectorIndex
from econlake.plans.refresh import RefreshPipeline, index_reports
from econlake.plans.text_indexes import GramIndex, StoredTermIndex, TermLists
from econlake.queries.registry import QUERIES
from econlake.streaming.feeds import read_file_stream
from econlake.streaming.jobs import StreamingJobs

log = logging.getLogger(__name__)


def load_catalogs(run: Invocation) -> None:
    """Overwrite the country and indicator catalogs from CSV files."""
    ingestion.load_catalogs(run.lake, run.args.countries_csv, run.args.indicators_csv)


def import_vectors(run: Invocation) -> None:
    """Initialize the vector table from the input vector store."""
    run.lake.import_vectors(run.table("vector_store"))


def fetch_series(run: Invocation) -> None:
    """Fetch series pages from the live API and save the responses."""
    ingestion.fetch_series(
        run.lake,
        run.args.url,
        run.catalogs(),
        run.series_scope(),
        failed_only=run.args.failed_only,
    )


def fetch_reports(run: Invocation) -> None:
    """Fetch report listings and texts from the live API and save the responses."""
    ingestion.fetch_reports(
        run.lake, run.args.url, run.table("country_catalog"), run.report_scope()
    )


def ingest_indicators(run: Invocation) -> None:
    """Ingest saved series responses as Bronze observations."""
    ingestion.ingest_indicators(
        run.lake, run.saved_pages(), run.catalogs(), run.series_scope(), run.args.append
    )


def ingest_reports(run: Invocation) -> None:
    """Ingest saved report listings as Bronze report metadata."""
    ingestion.ingest_reports(
        run.lake, run.saved_pages(), run.table("country_catalog"), run.report_scope()
    )


def ingest_texts(run: Invocation) -> None:
    """Replace the stored chunks of every downloaded report."""
    ingestion.ingest_texts(
        run.lake, run.current_reports(), run.table("report_texts"), run.chunking()
    )


def merge_fetch(run: Invocation) -> None:
    """Append saved series responses to Bronze and merge them into the Silver table."""
    run.adopt("bronze_observations", run.lake.observations)
    warehouse.merge_fetch(
        run.lake, run.saved_pages(), run.catalogs(), run.series_scope()
    )


def refresh_facts(run: Invocation) -> None:
    """Incrementally refresh the serving store from saved series responses, writing only changed facts."""
    run.adopt("bronze_observations", run.lake.observations)
    refresh_args = (run.store(), run.saved_pages(), run.catalogs(), run.series_scope())
    _show(
        increments.refresh_served_facts(run.lake, *refresh_args)
        .groupBy("action")
        .count()
    )


def build_source_facts(run: Invocation) -> None:
    """Rebuild the per-source fact table, which retains the values from every source."""
    warehouse.build_source_facts(
        run.lake, run.table("bronze_observations"), run.catalogs()
    )


def bucket_facts(run: Invocation) -> None:
    """Write a copy of the served facts bucketed by series, for use with serve --bucketed."""
    warehouse.write_bucketed_facts(run.lake, run.served_star().facts())


def build(run: Invocation) -> None:
    """Rebuild the Gold tables from Bronze."""
    warehouse.build_gold(run.lake, run.table("bronze_observations"), run.catalogs())


def check(run: Invocation) -> bool:
    """Run the data quality checks on Silver and Gold."""
    result = warehouse.check_quality(
        run.lake, warehouse.create_silver_view(run.table("bronze_observations"))
    )
    _show(result.report)
    return result.passed


def export(run: Invocation) -> None:
    """Export the Gold tables to the serving store without running data quality checks."""
    _show(warehouse.export_gold(run.lake, run.store()))


def publish(run: Invocation) -> bool:
    """Rebuild Gold and export it only if all data quality checks pass."""
    _show(
        warehouse.publish(
            run.lake, run.store(), run.table("bronze_observations"), run.catalogs()
        )
    )
    return warehouse.read_last_quality_result(run.lake).passed


def refresh(run: Invocation) -> bool:
    """Run the full refresh pipeline: ingest, model, test, export and embed."""
    run_id = run.args.run_id or uuid.uuid4().hex
    log.info("pass --run-id %s to take this run up again if it stops", run_id)
    pages = run.saved_pages()
    pipeline = RefreshPipeline(
        run.lake,
        run.store(),
        pages,
        run.catalogs(),
        run.embedding(),
        run.series_scope(),
        run_id,
    )
    passed = pipeline.run(run.args.stop_before)
    if not run.args.stop_before:
        _show(pipeline.summary())
    return passed


def index_corpus(run: Invocation) -> None:
    """Ingest, chunk and embed the listed reports."""
    pages = run.saved_pages()
    countries = run.table("country_catalog")
    report_texts = run.table("report_texts")
    index_reports(
        run.lake,
        pages,
        countries,
        report_texts,
        run.embedding(),
        run.report_scope(),
        run.chunking(),
    )


def refresh_corpus(run: Invocation) -> None:
    """Re-chunk downloaded reports, embed changed chunks and delete the vectors of removed chunks."""
    run.adopt("bronze_chunks", run.lake.chunks)
    refresh_args = (
        run.current_reports(),
        run.table("report_texts"),
        run.embedding(),
        run.chunking(),
    )
    _show(
        increments.refresh_report_corpus(run.lake, *refresh_args)
        .groupBy("action")
        .count()
    )


def withdraw(run: Invocation) -> None:
    """Delete the reports listed in --ids (default: those removed upstream), along with their chunks and vectors."""
    if run.args.ids:
        deleted_counts = withdrawals.withdraw(
            run.lake, run.lake.spark.read.text(run.args.ids).toDF("doc_id")
        )
    else:
        deleted_counts = withdrawals.withdraw_gone_reports(
            run.lake, run.table("report_texts")
        )
    _show(deleted_counts.groupBy().sum(*withdrawals.REPORT_TABLES))


def embed(run: Invocation) -> None:
    """Embed indicators or chunks whose vector is missing, or stale because the model or text changed."""
    if run.args.items == "indicators":
        items = vector_table.build_indicator_items(run.table("indicator_catalog"))
    else:
        items = vector_table.build_chunk_items(run.table("bronze_chunks"))
    EMBEDDING_JOBS[run.args.which](run.lake, items, run.embedding(), run.args.waves)


def upsert_vectors(run: Invocation) -> None:
    """Upsert the input vector writes into the vector table, and into its index and quantized store if they exist."""
    index = StoredVectorIndex(run.lake, SEARCH_INDEX)
    if index.exists():
        valid_writes = vectors.upsert_and_index(
            run.lake, index, run.table("vector_writes")
        )
    else:
        valid_writes = vectors.upsert(run.lake, run.table("vector_writes"))
    if (quantized_store := QuantizedVectorStore(run.lake, SEARCH_INDEX)).exists():
        quantized_store.update(
            run.lake.vectors.lookup(valid_writes.select(vector_table.VECTOR_KEY))
        )


def prune_vectors(run: Invocation) -> None:
    """Delete orphaned vectors whose indicator or chunk no longer exists."""
    vectors.prune_orphans(
        run.lake, run.table("indicator_catalog"), run.table("bronze_chunks")
    )


def sync_indexes(run: Invocation) -> None:
    """Sync the search index and quantized store, if they exist, with the vector table, writing only changes."""
    for index in (
        StoredVectorIndex(run.lake, SEARCH_INDEX),
        QuantizedVectorStore(run.lake, SEARCH_INDEX),
    ):
        if index.exists():
            _show(
                vectors.sync_index(index, run.table("vector_store"))
                .groupBy("change")
                .count()
            )


def build_index(run: Invocation) -> None:
    """Rebuild the approximate search index or the item similarity index from the vector table."""
    tuning_args = (run.args.target_recall, run.args.trials)
    if run.args.items:
        StoredVectorIndex(run.lake, serving.ITEM_INDEX, *tuning_args).build(
            run.item_vectors(), tune_for=ITEM_TYPES
        )
    else:
        valid_vectors = run.table("vector_store").filter(is_usable("embedding"))
        StoredVectorIndex(run.lake, SEARCH_INDEX, *tuning_args).build(
            valid_vectors,
            [vector_table.INDICATOR_REF_TYPE, vector_table.CHUNK_REF_TYPE],
        )


def compress_vectors(run: Invocation) -> None:
    """Train new codebooks and store a product quantization code for every vector."""
    QuantizedVectorStore(run.lake, SEARCH_INDEX).build(
        run.table("vector_store"), run.args.sample_rows
    )


def index_texts(run: Invocation) -> None:
    """Update the text indexes for the chunks or the catalog, tokenizing only new texts."""
    get_index, table_name, get_texts = TEXT_INDEXES[run.args.items]
    _show(
        get_index(run.lake)
        .update(get_texts(run.table(table_name)))
        .groupBy("change")
        .count()
    )
    if run.args.items == "indicators":
        StoredTermIndex(run.lake).build(run.table(table_name))
    else:
        TermLists.of_chunks(run.lake).update(get_texts(run.table(table_name)))


def find(run: Invocation) -> None:
    """Look the texts of the inputs' searches up in a text index, under responses/find."""
    index = TEXT_INDEXES[run.args.items][0](run.lake)
    if not index.exists():
        raise FileNotFoundError(f"run index-texts {run.args.items} first")
    searches = run.lake.admit(
        validate_searches(run.table("search_requests"), need_embedding=False),
        "invalid_searches",
    )
    run.lake.table("responses/find").replace(index.search(searches))


def similar(run: Invocation) -> None:
    """Find the most similar items for each id in a file (one per line) and write them to responses/similar."""
    item_ids = run.lake.spark.read.text(run.args.ids).toDF("item_id")
    similar_items = serving.find_similar_items(
        run.lake, run.item_vectors(), run.args.item_type, item_ids, run.args.k
    )
    run.lake.table("responses/similar").replace(similar_items)


def browse(run: Invocation) -> None:
    """Show one page of the catalog, filtered by text, category, source system and frequency."""
    args = run.args
    filters = {name: getattr(run.args, name) for name in browsing.FILTER_COLUMNS}
    page, total = browsing.get_page(
        run.table("indicator_catalog"), args.text, args.page, args.page_size, **filters
    )
    _show(page)
    print(f"{total} indicators match")


def serve_sources(run: Invocation) -> None:
    """Serve the input range requests from one or all sources and write the results to responses/range_by_source."""
    responses = serving.serve_ranges_by_source(
        run.lake, run.table("serving_requests"), run.served_star(), run.args.source
    )
    run.lake.table("responses/range_by_source").replace(responses)


def serve(run: Invocation) -> None:
    """Serve the input data requests from the lake's serving tables and write the results under responses/."""
    serving.serve_requests(
        run.lake, run.table("serving_requests"), run.served_star(), run.args.bucketed
    )


def serve_ranges(run: Invocation) -> None:
    """Serve the input range requests, each with an optional source, and write the results to responses/source_ranges."""
    responses = serving.source_ranges(
        run.lake,
        run.table("range_requests"),
        dim_countries(run.table("country_catalog")),
    )
    run.lake.table("responses/source_ranges").replace(responses)


def search(run: Invocation) -> None:
    """Answer the inputs' searches, embedding those without a vector, under responses/search."""
    needs_vector = run.args.kind not in ("fused", "fused-chunks")
    searches = serving.prepare_searches(
        run.lake, run.table("search_requests"), run.embedding(), needs_vector
    )
    run.lake.table("responses/search").replace(SEARCHES[run.args.kind](searches, run))


def answer(run: Invocation) -> None:
    """Generate answers for unanswered questions in the input chat log using the serving tables."""
    chat_log = run.table("chat_log")
    indicators = run.table("indicator_catalog")
    answers.answer_questions(
        run.lake, chat_log, indicators, run.served_star().facts(), run.answering()
    )


def answer_from_reports(run: Invocation) -> None:
    """Generate answers for unanswered input search requests using report passages and the served facts."""
    citable_passages = passages.get_citable_passages(
        run.table("bronze_chunks"), run.current_reports()
    )
    retrieval_inputs = (
        run.table("vector_store"),
        citable_passages,
        run.served_star().facts(),
        run.catalogs(),
    )
    answers.answer_from_reports(
        run.lake, run.table("search_requests"), *retrieval_inputs, run.answering()
    )


def stream(run: Invocation) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    table_name, start_query = STREAMS[run.args.job]
    stream_df = read_file_stream(
        run.lake.spark,
        run.args.folder,
        schemas.INPUTS[table_name],
        run.args.files_per_batch,
    )
    start_query(
        StreamingJobs(run.lake, run.args.interval), stream_df, run
    ).awaitTermination()


def compact(run: Invocation) -> None:
    """Compact each upserted table's deltas into a single snapshot."""
    run.lake.compact()
    for get_index in (GramIndex.of_catalog, GramIndex.of_chunks, TermLists.of_chunks):
        if get_index(run.lake).exists():
            get_index(run.lake).compact()


def query(run: Invocation) -> None:
    """Run a registered query on the input tables and write the result to the lake under results/."""
    if not run.args.inputs:
        raise ValueError("a query needs --inputs")
    result_table = run.lake.table(f"results/{run.args.name}")
    result_table.replace(QUERIES[run.args.name](run.lake.spark, run.args.inputs))
    result_table.read().show()


EMBEDDING_JOBS = {
    "missing": vectors.embed_missing,
    "outdated": vectors.embed_outdated,
    "changed": vectors.embed_changed,
    "all": vectors.embed_items,
}

SEARCHES = {
    "hybrid": lambda searches, run: hybrid(
        searches, run.table("vector_store"), run.table("indicator_catalog")
    ),
    "unified": lambda searches, run: unified(
        searches,
        *map(run.table, ("vector_store", "indicator_catalog", "bronze_chunks")),
        run.current_reports(),
    ),
    "chunks": lambda searches, run: find_nearest_chunks(
        searches, run.table("vector_store")
    ),
    "indexed-chunks": lambda searches, run: StoredVectorIndex(
        run.lake, SEARCH_INDEX
    ).search(vector_table.CHUNK_REF_TYPE, searches),
    "pruned-chunks": lambda searches, run: StoredVectorIndex(
        run.lake, SEARCH_INDEX
    ).search_exactly(vector_table.CHUNK_REF_TYPE, searches),
    "compressed-chunks": lambda searches, run: QuantizedVectorStore(
        run.lake, SEARCH_INDEX
    ).search(
        vector_table.CHUNK_REF_TYPE,
        searches,
        run.table("vector_store"),
        run.args.shortlist,
    ),
    "fused": lambda searches, run: serving.run_hybrid_search(
        run.lake, searches, run.table("vector_store"), run.table("indicator_catalog")
    ),
    "fused-chunks": lambda searches, run: serving.run_hybrid_chunk_search(
        run.lake, searches, run.table("vector_store"), run.table("bronze_chunks")
    ),
}

TEXT_INDEXES = {
    "indicators": (GramIndex.of_catalog, "indicator_catalog", gram_lists.catalog_texts),
    "chunks": (GramIndex.of_chunks, "bronze_chunks", gram_lists.chunk_texts),
}

STREAMS = {
    "indicators": (
        "source_pages",
        lambda jobs, df, run: jobs.ingest_indicators(df, run.catalogs()),
    ),
    "silver": ("bronze_observations", lambda jobs, df, run: jobs.upsert_silver(df)),
    "latest-values": (
        "bronze_observations",
        lambda jobs, df, run: jobs.track_latest_values(df, run.catalogs()),
    ),
    "loads": (
        "bronze_observations",
        lambda jobs, df, run: jobs.monitor_loads(df, run.catalogs()),
    ),
    "chunks": (
        "report_texts",
        lambda jobs, df, run: jobs.chunk_reports(
            df, run.current_reports(), run.chunking()
        ),
    ),
    "vectors": ("vector_writes", lambda jobs, df, run: jobs.upsert_vectors(df)),
    "citations": (
        "chat_log",
        lambda jobs, df, run: jobs.count_citations(df, run.table("indicator_catalog")),
    ),
    "answers": (
        "chat_log",
        lambda jobs, df, run: jobs.answer_questions(
            df,
            run.table("indicator_catalog"),
            run.served_star().facts(),
            run.answering(),
        ),
    ),
}

COMMANDS: dict[Callable[[Invocation], bool | None], dict] = {
    load_catalogs: {"countries_csv": {}, "indicators_csv": {}},
    import_vectors: {},
    fetch_series: UPSTREAM_ARGS
    | SERIES_ARGS
    | {"--failed-only": {"action": "store_true", "help": "repeat failed fetches only"}},
    fetch_reports: UPSTREAM_ARGS | LISTING_ARGS,
    ingest_indicators: SAVED_RESPONSE_ARGS
    | SERIES_ARGS
    | {"--append": {"action": "store_true", "help": "add to Bronze"}},
    ingest_reports: SAVED_RESPONSE_ARGS | LISTING_ARGS,
    ingest_texts: CHUNKING_ARGS,
    merge_fetch: SAVED_RESPONSE_ARGS | SERIES_ARGS,
    refresh_facts: SAVED_RESPONSE_ARGS | SERIES_ARGS | SERVING_ARGS,
    build: {},
    build_source_facts: {},
    bucket_facts: SCHEMA_ARGS,
    check: {},
    export: SERVING_ARGS,
    publish: SERVING_ARGS,
    refresh: SAVED_RESPONSE_ARGS
    | SERIES_ARGS
    | SERVING_ARGS
    | MODEL_ARGS
    | RESUME_ARGS,
    index_corpus: SAVED_RESPONSE_ARGS | LISTING_ARGS | CHUNKING_ARGS | MODEL_ARGS,
    refresh_corpus: CHUNKING_ARGS | MODEL_ARGS,
    withdraw: {"--ids": {"help": "a text file with one doc_id to a line"}},
    embed: {
        "items": {"choices": ["indicators", "chunks"]},
        "--which": {"choices": list(EMBEDDING_JOBS), "default": "missing"},
        "--waves": {
            "type": int,
            "help": "commit in this many parts (default: by the number of items)",
        },
        **MODEL_ARGS,
    },
    upsert_vectors: {},
    prune_vectors: {},
    sync_indexes: {},
    build_index: {
        "--items": {
            "action": "store_true",
            "help": "index indicators and whole reports, for the similar command",
        },
        "--target-recall": {"type": float, "default": StoredVectorIndex.target},
        "--trials": {
            "type": int,
            "default": StoredVectorIndex.trials,
            "help": "members to measure the recall on",
        },
    },
    compress_vectors: {
        "--sample-rows": {"type": int, "default": quantization.SAMPLE_ROWS}
    },
    index_texts: {"items": {"choices": list(TEXT_INDEXES)}},
    find: {"items": {"choices": list(TEXT_INDEXES)}},
    similar: {
        "item_type": {"choices": ITEM_TYPES},
        "ids": {},
        "--k": {"type": int, "default": SIMILAR_ITEMS},
    },
    browse: {
        **{
            f"--{name}".replace("_", "-"): {}
            for name in ("text", *browsing.FILTER_COLUMNS)
        },
        "--page": {"type": int, "default": 1},
        "--page-size": {"type": int, "default": DEFAULT_PAGE_SIZE},
    },
    serve: SCHEMA_ARGS
    | {
        "--bucketed": {
            "action": "store_true",
            "help": "take time series from the bucket-facts copy",
        }
    },
    serve_ranges: {},
    serve_sources: SCHEMA_ARGS
    | {"--source": {"help": "the one source to serve (default: all)"}},
    search: {
        "--kind": {"choices": list(SEARCHES), "default": "hybrid"},
        "--shortlist": {
            "type": int,
            "default": quantization.SHORTLIST_SIZE,
            "help": "for compressed-chunks",
        },
        **MODEL_ARGS,
    },
    answer: SCHEMA_ARGS | MODEL_ARGS,
    answer_from_reports: SCHEMA_ARGS | MODEL_ARGS,
    stream: {
        "job": {"choices": list(STREAMS)},
        "folder": {},
        "--interval": {"help": "such as '5 minutes' (default: stop once caught up)"},
        "--files-per-batch": {"type": int},
        **CHUNKING_ARGS,
        **SCHEMA_ARGS,
        **MODEL_ARGS,
    },
    compact: {},
    query: {"name": {"choices": list(QUERIES), "metavar": "name"}},
}


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)
