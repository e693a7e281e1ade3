"""Schemas of the input tables and the tables maintained by the jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
VECTOR = ArrayType(FloatType())


def _table(*base_schemas: StructType, **columns: DataType) -> StructType:
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNTRY_CATALOG = _table(
    country_code=STRING,
    country_name=STRING,
    region=STRING,
    income_group=STRING,
    is_asean=STRING,
    is_primary=STRING,
)
INDICATOR_CATALOG = _table(
    indicator_code=STRING,
    indicator_name=STRING,
    source_system=STRING,
    category=STRING,
    unit=STRING,
    frequency=STRING,
    description=STRING,
)
SOURCE_PAGES = _table(
    fetch_id=LONG,
    page=INT,
    attempt=INT,
    endpoint=STRING,
    country_code=STRING,
    indicator_code=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)
OBSERVATIONS = _table(
    country_code=STRING,
    country_name=STRING,
    indicator_code=STRING,
    indicator_name=STRING,
    year=INT,
    value=DOUBLE,
    ingested_at=TIMESTAMP,
    source=STRING,
)
REPORTS = _table(
    doc_id=STRING,
    title=STRING,
    abstract=STRING,
    display_date=STRING,
    doc_type=STRING,
    pdf_url=STRING,
    txt_url=STRING,
    countries=STRINGS,
    topics=STRINGS,
    language=STRING,
    ingested_at=TIMESTAMP,
    source=STRING,
)
DOWNLOADS = _table(txt_url=STRING, fetched_at=TIMESTAMP, status=INT, body=STRING)
CHUNKS = _table(
    chunk_id=STRING,
    doc_id=STRING,
    chunk_index=INT,
    total_chunks=INT,
    text=STRING,
    char_count=INT,
    source=STRING,
)
CORPUS = _table(doc_id=LONG, text=STRING)
VECTOR_STORE = _table(
    ref_type=STRING,
    ref_id=STRING,
    embedding=VECTOR,
    metadata=STRING,
    created_at=TIMESTAMP,
)
VECTOR_WRITES = _table(
    write_id=LONG,
    ref_type=STRING,
    ref_id=STRING,
    embedding=VECTOR,
    metadata=STRING,
    produced_at=TIMESTAMP,
)
SEARCH_REQUESTS = _table(
    query_id=LONG, q=STRING, max_hits=INT, search_type=STRING, embedding=VECTOR
)
CHAT_LOG = _table(
    query_id=LONG,
    asked_at=TIMESTAMP,
    channel=STRING,
    question=STRING,
    max_indicators=INT,
    reply=STRING,
)
SERVING_REQUESTS = _table(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    code=STRING,
    indicator_codes=STRINGS,
    years=ArrayType(INT),
    start_year=INT,
    end_year=INT,
    region=STRING,
    income_group=STRING,
    category=STRING,
    page=INT,
    page_size=INT,
)
RANGE_REQUESTS = _table(
    request_id=LONG,
    requested_at=TIMESTAMP,
    code=STRING,
    indicator_codes=STRINGS,
    source_system=STRING,
    start_year=INT,
    end_year=INT,
    page=INT,
    page_size=INT,
)

DIM_COUNTRIES = _table(
    country_key=STRING,
    country_code=STRING,
    country_name=STRING,
    region=STRING,
    income_group=STRING,
    is_asean=BOOLEAN,
    is_primary=BOOLEAN,
)
DIM_INDICATORS = _table(_table(indicator_key=STRING), INDICATOR_CATALOG)
DIM_DATES = _table(
    date_key=STRING,
    year=INT,
    decade=INT,
    century=INT,
    period_start=DATE,
    period_end=DATE,
)
FACTS = _table(
    indicator_key=STRING,
    country_key=STRING,
    date_key=STRING,
    value=DOUBLE,
    source=STRING,
    loaded_at=TIMESTAMP,
)
DIMENSIONS = {
    "dim_countries": DIM_COUNTRIES,
    "dim_indicators": DIM_INDICATORS,
    "dim_dates": DIM_DATES,
}
FACT_TABLE = "fact_economic_indicators"
GOLD = DIMENSIONS | {FACT_TABLE: FACTS}
LATEST_TABLE = "latest_values"
SERVING_KEYS = {
    FACT_TABLE: ("indicator_key", "country_key", "date_key"),
    LATEST_TABLE: ("indicator_key", "country_key"),
}
SOURCE_FACTS = _table(
    indicator_key=STRING,
    country_key=STRING,
    date_key=STRING,
    source_system=STRING,
    period_start=DATE,
    period_end=DATE,
    value=DOUBLE,
    ingested_at=TIMESTAMP,
    in_star=BOOLEAN,
)
SERIES_FACTS = _table(
    series_key=STRING,
    country_code=STRING,
    indicator_code=STRING,
    year=INT,
    value=DOUBLE,
    source=STRING,
)

ANSWERS = _table(
    query_id=LONG,
    asked_at=TIMESTAMP,
    evidence_rows=LONG,
    prompt=STRING,
    answer=STRING,
    sources=STRINGS,
)
REPORT_ANSWERS = _table(
    query_id=LONG, chunk_ids=STRINGS, context=STRING, answer=STRING, citations=STRINGS
)
HOURLY_LOADS = _table(
    window_start=TIMESTAMP,
    source=STRING,
    row_count=LONG,
    null_values=LONG,
    null_fields=LONG,
    unknown_codes=LONG,
    outside_years=LONG,
)
DAILY_CITATIONS = _table(
    asked_on=DATE,
    indicator_code=STRING,
    indicator_name=STRING,
    replies=LONG,
    last_asked_at=TIMESTAMP,
)

# A raw series record and its position in the fetch: a parsed observation, or the rejected JSON if `reason` is set.
SERIES_RECORDS = _table(
    _table(fetch_id=LONG, page=INT, record_index=INT),
    OBSERVATIONS,
    reason=STRING,
    record=STRING,
)

# The vector table also tracks which write produced each vector, and whether the key existed before any write.
VECTORS = _table(VECTOR_STORE, produced_at=TIMESTAMP, write_id=LONG, imported=BOOLEAN)
# Hash of a vector's assumed input text, used when its metadata does not identify the input.
VECTOR_INPUTS = _table(ref_type=STRING, ref_id=STRING, input_md5=STRING)

# An index stores its vectors as packed binary, partitioned by `kind` (a path-safe form of `ref_type`) and cell.
INDEX_CENTROIDS = _table(
    ref_type=STRING, cell=INT, members=LONG, embedding=ArrayType(DOUBLE)
)
STORED_CENTROIDS = _table(INDEX_CENTROIDS, least_similarity=DOUBLE)
INDEX_MEMBERS = _table(
    ref_type=STRING,
    ref_id=STRING,
    cell=INT,
    centre_similarity=DOUBLE,
    embedding=BINARY,
    kind=STRING,
)
CODEBOOKS = _table(
    ref_type=STRING, probes=INT, coarse=BINARY, fine=BINARY, words=BINARY
)
QUANTIZED_VECTORS = _table(
    ref_type=STRING, ref_id=STRING, cell=INT, code=BINARY, fingerprint=LONG
)

# A deleted item is stored as a single tombstone row with a null digest.
INDEXED_TEXTS = _table(
    item_id=STRING, digest=BINARY, text=STRING, segment=INT, slot=LONG
)
NGRAM_POSTINGS = _table(gram=LONG, segment=INT, block=LONG, bits=LONG)
TERM_POSTINGS = _table(term=STRING, item_id=STRING, length=INT, times=LONG)
TERM_STATISTICS = _table(term=STRING, holders=LONG, items=LONG, mean_length=DOUBLE)
# `kind` is 'posting', 'item' (with its length), 'text' (with its digest) or 'retired' (a tombstone).
TERM_ENTRIES = _table(
    kind=STRING,
    term=STRING,
    item_id=STRING,
    segment=INT,
    length=LONG,
    times=LONG,
    digest=BINARY,
)

# Parquet cannot enforce NOT NULL constraints, so the jobs validate these columns before writing.
REQUIRED_OBSERVATION_COLUMNS = (
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "ingested_at",
    "source",
)
REQUIRED_REPORT_COLUMNS = ("doc_id", "title", "ingested_at", "source")
REQUIRED_CHUNK_COLUMNS = tuple(CHUNKS.names)

INPUTS = {
    "country_catalog": COUNTRY_CATALOG,
    "indicator_catalog": INDICATOR_CATALOG,
    "source_pages": SOURCE_PAGES,
    "bronze_observations": OBSERVATIONS,
    "bronze_reports": REPORTS,
    "report_texts": DOWNLOADS,
    "bronze_chunks": CHUNKS,
    "documents": CORPUS,
    "vector_store": VECTOR_STORE,
    "vector_writes": VECTOR_WRITES,
    "search_requests": SEARCH_REQUESTS,
    "chat_log": CHAT_LOG,
    "serving_requests": SERVING_REQUESTS,
    "range_requests": RANGE_REQUESTS,
}
