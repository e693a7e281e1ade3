"""Jobs that backfill, refresh and prune the vector table."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, isnull, lit

from econlake.functions.vectors import is_usable
from econlake.models.embedders import DOCUMENT_MODE, QUERY_MODE
from econlake.operators import vector_table
from econlake.operators.inference import EmbeddingConfig, split_into_waves
from econlake.operators.joins import KeyFilter, null_safe_join
from econlake.operators.vector_table import VECTOR_KEY
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import StoredVectorIndex
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.tables import write_concurrently

log = logging.getLogger(__name__)


def embed_missing(
    lake: Lake, items: DataFrame, embedding: EmbeddingConfig, waves: int | None = None
) -> DataFrame:
    """Embed and return the items that have no vector yet. Rerunning after success is a no-op."""
    return embed_items(
        lake,
        vector_table.find_pending_items(items, lake.vectors.read()),
        embedding,
        waves,
    )


def embed_outdated(
    lake: Lake, items: DataFrame, embedding: EmbeddingConfig, waves: int | None = None
) -> DataFrame:
    """Re-embed and return the items whose vector came from a different model."""
    return embed_items(
        lake,
        vector_table.outdated(items, lake.vectors.read(), embedding.model.name),
        embedding,
        waves,
    )


def embed_changed(
    lake: Lake, items: DataFrame, embedding: EmbeddingConfig, waves: int | None = None
) -> DataFrame:
    """Re-embed and return the items whose text has changed since they were last embedded."""
    return embed_items(
        lake, vector_table.changed(items, lake.vectors.read()), embedding, waves
    )


def embed_items(
    lake: Lake, items: DataFrame, embedding: EmbeddingConfig, waves: int | None = None
) -> DataFrame:
    """Embed each item's `model_input`, upsert the vectors, and return the items that succeeded.

    Failed items are appended to `embedding_failures` and keep any existing vector, so the next run retries them.
    A long job commits in several batches (`waves`), so an interruption loses at most one batch of model calls.
    """
    batches = split_into_waves(items, VECTOR_KEY, embedding.rows_per_wave, waves)
    return reduce(
        DataFrame.unionByName,
        [_embed_wave(lake, batch, embedding) for batch in batches],
    )


def embed_questions(
    lake: Lake, questions: DataFrame, embedding: EmbeddingConfig
) -> DataFrame:
    """Write a query vector or an `error` for every question, and return the persisted rows.

    Questions are deduplicated so each distinct text is sent to the model once.
    """
    queries = questions.select("query_id", "question")
    vectors = materialize(
        embedding.apply(queries.select("question").distinct(), "question", QUERY_MODE),
        "question-vectors",
    )
    # Vectors can be far larger in memory than on disk, so use a sort-merge join to avoid broadcasting them.
    results = null_safe_join(queries, vectors.hint("merge"), ["question"], "inner")
    lake.question_vectors.replace(
        results.select(
            "query_id",
            isnull("error").alias("embedded"),
            array_size("embedding").alias("dimensions"),
            "embedding",
            "error",
        )
    )
    return lake.question_vectors.read()


def upsert(lake: Lake, writes: DataFrame, label: str | None = None) -> DataFrame:
    """Upsert vectors and return the valid writes; invalid writes are appended to `rejected_vector_writes`."""
    valid, rejected = vector_table.validate_writes(writes)
    merged = vector_table.merge(vector_table.from_writes(valid))
    outputs = [
        (lake.vectors, merged),
        (lake.side_output("rejected_vector_writes"), rejected),
    ]
    write_concurrently(outputs, append=True, label=label)
    return valid


def upsert_and_index(
    lake: Lake,
    index: StoredVectorIndex,
    writes: DataFrame,
    tune_for: Sequence[str] = (),
) -> DataFrame:
    """Run `upsert`, then update a stored index with the current vectors of the written keys."""
    valid = upsert(lake, writes)
    index.update(
        materialize(lake.vectors.lookup(valid.select(VECTOR_KEY)), "written-vectors"),
        tune_for,
    )
    return valid


def sync_index(
    index: StoredVectorIndex | QuantizedVectorStore, vectors: DataFrame
) -> DataFrame:
    """Sync an existing index with the usable `vectors`, whichever jobs changed them; return each key's `change`.

    Only keys and fingerprints are compared, and only changed vectors are indexed or encoded.
    The next run completes an interrupted one, and nothing is written if there are no changes.
    """
    changes = materialize(
        index.differences(vectors.filter(is_usable("embedding"))), "index-changes"
    )
    if not changes.isEmpty():
        is_removed = col("change") == "removed"
        candidates = KeyFilter.of(changes, VECTOR_KEY).near(
            vectors.select(*VECTOR_KEY, "embedding")
        )
        upserts = candidates.join(changes.filter(~is_removed), VECTOR_KEY, "left_semi")
        updates = upserts.unionByName(
            changes.filter(is_removed).select(VECTOR_KEY), allowMissingColumns=True
        )
        index.update(materialize(updates, "changed-vectors"))
    return changes


def prune_orphans(lake: Lake, indicators: DataFrame, chunks: DataFrame) -> DataFrame:
    """Delete vectors whose item no longer exists, and return a `removed` flag for every original vector."""
    before = lake.vectors.read()
    lake.vectors.remove(
        materialize(vector_table.orphans(before, indicators, chunks), "orphans")
    )
    remaining = lake.vectors.read().select(*VECTOR_KEY, lit(False).alias("removed"))
    return (
        before.select(*VECTOR_KEY, "created_at")
        .join(remaining, VECTOR_KEY, "left")
        .fillna({"removed": True})
    )


def _embed_wave(lake: Lake, items: DataFrame, embedding: EmbeddingConfig) -> DataFrame:
    results = materialize(
        embedding.apply(items, "model_input", DOCUMENT_MODE), "embeddings"
    )
    writes = results.withColumns(
        {
            "metadata": vector_table.build_metadata(embedding.model.name),
            "produced_at": lit(datetime.now(timezone.utc)),
            "write_id": lit(None).cast("long"),
        }
    )
    succeeded = isnull("error")
    outputs = [
        (lake.vectors, vector_table.from_writes(writes.filter(succeeded))),
        (
            lake.side_output("embedding_failures"),
            writes.filter(~succeeded).select(*VECTOR_KEY, "produced_at", "error"),
        ),
    ]
    write_concurrently(outputs, append=True)
    embedded = results.filter(succeeded).drop("error")
    log.info("wrote %d vectors from %s", embedded.count(), embedding.model.name)
    return embedded
