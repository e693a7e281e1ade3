"""Tests for incremental refreshes of served facts, the report corpus and vector indexes, including failures and reruns."""

import pytest
from pyspark.sql.functions import lit

from econlake import cli, schemas
from econlake.models.embedders import HashingEmbedder
from econlake.operators import search, vector_index
from econlake.operators.inference import EmbeddingConfig
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans import increments, vectors, warehouse
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import SEARCH_INDEX, StoredVectorIndex
from econlake.schemas import FACT_TABLE, LATEST_TABLE
from econlake.sources.serving_stores import ParquetStore
from econlake.sources.tables import MAX_APPENDS
from tests.builders import (
    make_bronze,
    page,
    record,
    make_source_pages,
    make_series_body,
)
from tests.support import at, make_catalogs, frame, make_jdbc_store, rows, vector
from tests.test_embeddings import make_flaky_embedding


def test_refresh_upserts_only_changed_facts_and_recovers_from_interrupted_run(
    spark, lake, monkeypatch
):
    catalogs = make_catalogs(spark, ["AAA"], ["GVO"])
    store = lake.serving_store()
    lake.observations.replace(
        make_bronze(spark, {"year": 2018, "ingested_at": at(9)}, {"year": 2019})
    )
    warehouse.publish(lake, store, lake.observations.read(), catalogs)
    warehouse.export_latest_values(spark, store)
    ((first_loaded_at,),) = set(rows(store.read(FACT_TABLE), "loaded_at"))
    batch = make_series_body(
        [record("2018", 5), record("2019", None), record("2021", 7)]
    )
    pages_df = make_source_pages(spark, page(1, batch, fetched_at=at(5)))
    original_upsert = ParquetStore.upsert

    def fail_on_latest_table(self, name, table):
        if name == LATEST_TABLE:
            raise ConnectionError("the store went away")
        original_upsert(self, name, table)

    monkeypatch.setattr(ParquetStore, "upsert", fail_on_latest_table)
    with pytest.raises(ConnectionError):
        increments.refresh_served_facts(lake, store, pages_df, catalogs)
    assert rows(store.read(LATEST_TABLE), "year") == [(2019,)]
    monkeypatch.undo()

    assert (
        rows(
            increments.refresh_served_facts(
                lake, store, pages_df.union(pages_df), catalogs
            )
        )
        == []
    )
    assert rows(store.read(LATEST_TABLE), "year", "value") == [(2021, 7.0)]
    fact_rows = rows(store.read(FACT_TABLE), "value", "loaded_at")
    assert [
        (value, loaded_at == first_loaded_at) for value, loaded_at in fact_rows
    ] == [(None, False), (1, True), (7, False)]
    assert rows(lake.gold[FACT_TABLE].read()) == rows(store.read(FACT_TABLE))
    assert lake.observations.read().count() == 5


def test_facts_without_served_dimensions_are_not_published(spark, lake):
    store = lake.serving_store()
    pages_df = make_source_pages(spark, page(1, make_series_body([record()])))
    with pytest.raises(warehouse.DataQualityError):
        increments.refresh_served_facts(
            lake, store, pages_df, make_catalogs(spark, ["AAA"], ["GVO"])
        )
    assert store.read(FACT_TABLE) is None


@pytest.mark.parametrize("fault", ["null_key", "repeat"])
def test_invalid_fact_outside_batch_blocks_publishing(spark, lake, fault):
    catalogs = make_catalogs(spark, ["AAA", "BBB"], ["GVO"])
    store = lake.serving_store()
    warehouse.build_gold(lake, make_bronze(spark, {"country_code": "BBB"}), catalogs)
    warehouse.export_gold(lake, store)
    valid_df = store.read(FACT_TABLE)
    store.replace(
        FACT_TABLE,
        valid_df.union(
            valid_df
            if fault == "repeat"
            else valid_df.withColumn("country_key", lit(None))
        ),
    )
    with pytest.raises(warehouse.DataQualityError):
        increments.refresh_served_facts(
            lake,
            store,
            make_source_pages(spark, page(1, make_series_body([record()]))),
            catalogs,
        )
    assert store.read(FACT_TABLE).count() == 2


def test_read_last_write_returns_only_current_rows_even_after_compaction(spark, lake):
    store = lake.serving_store()
    schema = "indicator_key string, country_key string, value double"
    store.replace(
        LATEST_TABLE, frame(spark, schema, [("i", "a", 1.0), ("i", None, None)])
    )
    for value in map(float, range(MAX_APPENDS)):
        store.upsert(LATEST_TABLE, frame(spark, schema, [("i", None, value)]))
        assert rows(store.read_last_write(LATEST_TABLE)) == [("i", None, value)]
    assert rows(store.read(LATEST_TABLE)) == [("i", None, value), ("i", "a", 1.0)]


def test_jdbc_upsert_preserves_unmatched_rows(spark):
    store = make_jdbc_store(spark, "upserted")
    schema = "indicator_key string, country_key string, value double"
    store.create_schema()
    store.upsert(LATEST_TABLE, frame(spark, schema, [("i", "a", 1.0), ("i", "b", 2.0)]))
    store.upsert(
        LATEST_TABLE, frame(spark, schema, [("i", "b", None), ("i", "c", 3.0)])
    )
    assert rows(store.read(LATEST_TABLE)) == [
        ("i", "a", 1.0),
        ("i", "b", None),
        ("i", "c", 3.0),
    ]
    assert rows(store.read_last_write(LATEST_TABLE)) == rows(store.read(LATEST_TABLE))


def test_rerun_after_embedding_failure_leaves_no_stale_vectors(spark, lake):
    chunks = [
        ("1_0000", "1", 0, 2, "old"),
        ("1_0001", "1", 1, 2, "gone"),
        ("2_0000", "2", 0, 1, "same"),
    ]
    lake.chunks.replace(
        frame(spark, schemas.CHUNKS, [(*chunk, None, None) for chunk in chunks])
    )
    keys = [(CHUNK_REF_TYPE, chunk[0]) for chunk in chunks] + [
        (INDICATOR_REF_TYPE, "1_0001")
    ]
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [(*key, vector(1), None, at(1)) for key in keys],
        )
    )
    text_by_doc_id = {"1": "BAD news", "2": "same", "3": "new"}
    reports_df = frame(
        spark,
        "doc_id string, txt_url string",
        [(doc_id, doc_id) for doc_id in text_by_doc_id],
    )
    downloads_df = frame(
        spark,
        schemas.DOWNLOADS,
        [(url, at(2), 200, text) for url, text in text_by_doc_id.items()],
    )

    def refresh(embedding_config):
        return dict(
            rows(
                increments.refresh_report_corpus(
                    lake, reports_df, downloads_df, embedding_config
                ),
                "ref_id",
                "action",
            )
        )

    assert refresh(make_flaky_embedding()) == {
        "1_0000": "failed",
        "1_0001": "removed",
        "2_0000": "kept",
        "3_0000": "added",
    }
    assert refresh(EmbeddingConfig(HashingEmbedder())) == {
        "1_0000": "replaced",
        "2_0000": "kept",
        "3_0000": "kept",
    }
    vector_rows = rows(lake.vectors.read(), "ref_id", "created_at", "embedding")
    assert [
        (ref_id, created_at == at(1), embedding == vector(1))
        for ref_id, created_at, embedding in vector_rows
    ] == [
        ("1_0000", True, False),
        ("1_0001", True, True),
        ("2_0000", True, True),
        ("3_0000", False, False),
    ]


def test_updated_index_contains_each_valid_vector_exactly_once(
    spark, lake, monkeypatch
):
    embeddings = {"kept": vector(1, 1), "moved": vector(1), "zeroed": vector(1, 0, 1)}
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [(CHUNK_REF_TYPE, *item, None, None) for item in embeddings.items()],
        )
    )
    index = StoredVectorIndex(lake, "vectors")
    index.build(lake.vectors.read())
    upserts = [
        (CHUNK_REF_TYPE, "moved", vector(-1)),
        (CHUNK_REF_TYPE, "zeroed", vector()),
        (CHUNK_REF_TYPE, "new", vector(3, 4)),
    ]
    upserts += [("picture", "first", vector(1)), (CHUNK_REF_TYPE, "kept", None)]
    writes_df = frame(
        spark,
        schemas.VECTOR_WRITES,
        [(n, *row, None, at(1)) for n, row in enumerate(upserts)],
    )
    searches_df = search.validate_searches(
        frame(spark, schemas.SEARCH_REQUESTS, [(1, "q", 5, None, vector(1))])
    ).valid

    monkeypatch.setattr(StoredVectorIndex, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        vectors.upsert_and_index(lake, index, writes_df)
    monkeypatch.undo()
    assert rows(index.read().members, "ref_id") == [("kept",), ("moved",), ("zeroed",)]

    for _ in range(2):
        vectors.upsert_and_index(lake, index, writes_df)
        assert rows(index.read().members, "ref_id") == [
            ("first",),
            ("kept",),
            ("moved",),
            ("new",),
        ]
        cell_counts_df = index.read().members.groupBy("ref_type", "cell").count()
        assert rows(index.read().centres, "ref_type", "cell", "members") == rows(
            cell_counts_df
        )
    hits = rows(
        index.search(CHUNK_REF_TYPE, searches_df, probes=1),
        "rank",
        "item_id",
        "similarity",
    )
    assert hits == [(1, "kept", 0.707107), (2, "new", 0.6), (3, "moved", -1.0)]


def test_update_retunes_probes_only_at_drift_threshold(spark, lake, monkeypatch):
    tuned_ref_types = []
    monkeypatch.setattr(
        vector_index,
        "probes_for_recall",
        lambda *args: tuned_ref_types.append(args[1]) or 2,
    )

    def make_vector_batch(ids: range):
        return frame(
            spark,
            schemas.VECTOR_STORE,
            [(CHUNK_REF_TYPE, str(n), vector(1, n % 2), None, None) for n in ids],
        )

    index = StoredVectorIndex(lake, "vectors", drift=0.25)
    index.build(make_vector_batch(range(8)), tune_for=[CHUNK_REF_TYPE])
    index.update(make_vector_batch(range(7, 9)))
    assert tuned_ref_types == [CHUNK_REF_TYPE]
    index.update(make_vector_batch(range(9, 10)))
    assert tuned_ref_types == [CHUNK_REF_TYPE, CHUNK_REF_TYPE]


@pytest.mark.parametrize("kind", [StoredVectorIndex, QuantizedVectorStore])
def test_sync_index_writes_only_changed_vectors(spark, lake, monkeypatch, kind):
    def table_of(**embeddings):
        return frame(
            spark,
            schemas.VECTOR_STORE,
            [(CHUNK_REF_TYPE, *item, None, None) for item in embeddings.items()],
        ).coalesce(1)

    index = kind(lake, SEARCH_INDEX)
    update_calls = []
    original_update = kind.update
    index.build(
        table_of(
            kept=vector(1, 1),
            moved=vector(1),
            zeroed=vector(1, 0, 1),
            gone=vector(0, 1),
        )
    )
    lake.import_vectors(
        table_of(
            kept=vector(1, 1),
            moved=vector(-1),
            zeroed=vector(),
            new=vector(3, 4),
            null=None,
        )
    )
    monkeypatch.setattr(
        kind,
        "update",
        lambda self, df: update_calls.append(rows(df, "ref_id"))
        or original_update(self, df),
    )

    changes = dict(
        rows(vectors.sync_index(index, lake.vectors.read()), "ref_id", "change")
    )
    assert changes == {
        "gone": "removed",
        "moved": "changed",
        "new": "added",
        "zeroed": "removed",
    }
    indexed_df = index.read().members if kind is StoredVectorIndex else index.restored()
    assert rows(indexed_df, "ref_id") == [("kept",), ("moved",), ("new",)]
    assert cli.main(["sync-indexes", "--lake", lake.root], spark) == 0
    assert update_calls == [list(zip(changes))]
