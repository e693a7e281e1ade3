"""Vector table operators: build embedding inputs, detect missing or stale vectors, and merge writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    max_by,
    md5,
    nullif,
    regexp_extract,
    struct,
    to_json,
    when,
)

from econlake import schemas
from econlake.functions import json
from econlake.functions.text import default_if_empty, null_to_empty
from econlake.functions.vectors import is_usable, is_well_formed
from econlake.operators.validation import ValidationResult, validate

INDICATOR_REF_TYPE = "economic_indicator"
CHUNK_REF_TYPE = "report_chunk"
VECTOR_KEY = ["ref_type", "ref_id"]

# Input templates for the embedding model.
INDICATOR_TEMPLATE = "Indicator: %s\nCode: %s\nCategory: %s\nUnit: %s"
DESCRIPTION_PREFIX = "\nDescription: "
CHUNK_TEMPLATE = "Document ID: %s\nChunk: %d/%d\nContent: "


def build_indicator_items(indicators: DataFrame) -> DataFrame:
    """Build the vector key and `model_input` for each catalog indicator."""
    summary = format_string(
        INDICATOR_TEMPLATE,
        coalesce("indicator_name", lit("None")),
        "indicator_code",
        default_if_empty("category", "N/A"),
        default_if_empty("unit", "N/A"),
    )
    description = null_to_empty(
        concat(lit(DESCRIPTION_PREFIX), nullif("description", lit("")))
    )
    return indicators.select(
        lit(INDICATOR_REF_TYPE).alias("ref_type"),
        col("indicator_code").alias("ref_id"),
        concat(summary, description).alias("model_input"),
    )


def build_chunk_items(chunks: DataFrame) -> DataFrame:
    """Build the vector key and `model_input` for each non-empty chunk id, keeping the minimum input of duplicate ids."""
    header = format_string(
        CHUNK_TEMPLATE,
        coalesce("doc_id", lit("unknown")),
        coalesce(col("chunk_index").cast("long"), lit(0)) + 1,
        coalesce("total_chunks", lit(1)),
    )
    return (
        chunks.filter(col("chunk_id") != "")
        .groupBy(col("chunk_id").alias("ref_id"))
        .agg(F.min(concat(header, null_to_empty("text"))).alias("model_input"))
        .select(lit(CHUNK_REF_TYPE).alias("ref_type"), "*")
    )


def build_all_items(indicators: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return all indicator and chunk items that should have a vector."""
    return build_indicator_items(indicators).unionByName(build_chunk_items(chunks))


def find_pending_items(items: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return items with no stored vector. Zero vectors and vectors from older models count as stored."""
    return items.join(vectors, VECTOR_KEY, "left_anti")


def outdated(items: DataFrame, vectors: DataFrame, model_name: str) -> DataFrame:
    """Return items whose stored vector was produced by a different or unknown model."""
    return items.join(
        vectors.filter(~extract_model_name("metadata").eqNullSafe(model_name)),
        VECTOR_KEY,
        "left_semi",
    )


def changed(items: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return items whose input hash differs from the stored one, e.g. after a report revision. Null hashes are ignored."""
    with_stored_hash = items.join(
        vectors.select(*VECTOR_KEY, extract_input_hash("metadata").alias("embedded")),
        VECTOR_KEY,
    )
    return with_stored_hash.filter(md5("model_input") != col("embedded")).drop(
        "embedded"
    )


def differences(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Diff current and stored rows by `fingerprint`, labelling each differing key 'added', 'changed' or 'removed'."""
    new, old = (
        df.select(*VECTOR_KEY, struct("fingerprint")) for df in (current, stored)
    )
    joined = new.toDF(*VECTOR_KEY, "new").join(
        old.toDF(*VECTOR_KEY, "old"), VECTOR_KEY, "full"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return joined.filter(~col("new").eqNullSafe(col("old"))).select(
        *VECTOR_KEY, change_type.alias("change")
    )


def orphans(vectors: DataFrame, indicators: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the keys of indicator and chunk vectors whose source item no longer exists. Other types are ignored."""
    item_keys = indicators.select(lit(INDICATOR_REF_TYPE), "indicator_code").union(
        chunks.select(lit(CHUNK_REF_TYPE), "chunk_id")
    )
    return (
        vectors.select(VECTOR_KEY)
        .filter(col("ref_type").isin(INDICATOR_REF_TYPE, CHUNK_REF_TYPE))
        .join(item_keys.toDF(*VECTOR_KEY), VECTOR_KEY, "left_anti")
    )


def extract_doc_id() -> Column:
    """Parse the `doc_id` from a chunk vector's `ref_id`, whether or not the chunk is stored. Null for other ids."""
    chunk_id_pattern = r"(?s)\A(.*)_[0-9]{4,}\z"
    is_chunk = (col("ref_type") == CHUNK_REF_TYPE) & col("ref_id").rlike(
        chunk_id_pattern
    )
    return when(is_chunk, regexp_extract("ref_id", chunk_id_pattern, 1))


def build_metadata(model_name: str) -> Column:
    """Build the JSON metadata for a new vector: the model name and the MD5 hash of its input text."""
    return to_json(
        struct(lit(model_name).alias("source"), md5("model_input").alias("input_md5"))
    )


def extract_model_name(metadata_col: str) -> Column:
    """Extract the model name from vector metadata, or null if the metadata is missing or malformed."""
    return json.parse_json_strict(metadata_col, "struct<source:string>")["source"]


def extract_input_hash(metadata_col: str) -> Column:
    """Extract the input text hash from vector metadata, or null if it is not recorded."""
    return json.parse_json_strict(metadata_col, "struct<input_md5:string>")["input_md5"]


def filter_searchable(vectors: DataFrame, ref_type: str) -> DataFrame:
    """Return the usable (non-zero) vectors of the given `ref_type`."""
    return vectors.filter(
        (col("ref_type") == ref_type) & is_usable("embedding")
    ).select(*VECTOR_KEY, "embedding")


def validate_writes(writes: DataFrame) -> ValidationResult:
    """Reject writes with a missing id or a malformed vector. Zero vectors are valid."""
    return validate(
        writes,
        missing_id=col("ref_id") != "",
        bad_embedding=is_well_formed("embedding"),
    )


def from_store(store: DataFrame) -> DataFrame:
    """Convert vectors imported from another store to the vector table schema."""
    null_write_cols = {
        name: lit(None).cast(schemas.VECTORS[name].dataType)
        for name in ("produced_at", "write_id")
    }
    return store.withColumns({**null_write_cols, "imported": lit(True)}).select(
        schemas.VECTORS.names
    )


def from_writes(writes: DataFrame) -> DataFrame:
    """Convert valid writes to the vector table schema, without merging them."""
    with_audit_cols = writes.withColumns(
        {"created_at": col("produced_at"), "imported": lit(False)}
    )
    return with_audit_cols.select(schemas.VECTORS.names)


def merge(versions: DataFrame) -> DataFrame:
    """Merge all versions of each key into a single row.

    The vector and metadata come from the latest write. Imported keys keep their `created_at`; other
    keys take it from their earliest write. The merge is commutative, associative and idempotent,
    so late and replayed writes are safe.
    """
    latest = max_by(
        struct("embedding", "metadata", "produced_at", "write_id"),
        struct("produced_at", "write_id"),
    )
    first_version = F.min(struct(~col("imported"), "created_at"))
    return (
        versions.groupBy(VECTOR_KEY)
        .agg(
            latest.alias("latest"),
            first_version["created_at"].alias("created_at"),
            bool_or("imported").alias("imported"),
        )
        .select("*", "latest.*")
        .select(schemas.VECTORS.names)
    )


def with_action(after: DataFrame, before: DataFrame, writes: DataFrame) -> DataFrame:
    """Label each vector `after` an upsert with its `action`: 'inserted', 'updated' or 'kept'."""
    existing_keys = before.select(*VECTOR_KEY, lit("updated").alias("action"))
    actions = (
        writes.select(VECTOR_KEY)
        .distinct()
        .join(existing_keys, VECTOR_KEY, "left")
        .fillna({"action": "inserted"})
    )
    return (
        after.select(schemas.VECTOR_STORE.names)
        .join(actions, VECTOR_KEY, "left")
        .fillna({"action": "kept"})
    )
