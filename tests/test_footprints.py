"""Tests of what jobs broadcast, shuffle and send to Python workers. All questions, texts and figures are synthetic."""

import inspect
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    format_string,
    length,
    lit,
    rand,
    repeat,
)

from econlake import schemas
from econlake.functions.batches import batch_udf
from econlake.functions.stemming import stems
from econlake.operators import (
    gram_lists,
    lexical,
    neighbors,
    quality,
    quantization,
    questions,
    relevance,
    search,
    silver,
    star,
    tiles,
    vector_index,
)
from econlake.operators.centres import Centroids
from econlake.operators.chunking import ChunkingConfig, chunk_texts
from econlake.operators.joins import KeyFilter
from econlake.operators.regions import RoutedCentroids
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans import increments, text_indexes, warehouse
from econlake.plans.ingestion import report_chunks
from econlake.queries.corpus import chunk_documents
from econlake.session import (
    ARROW_BATCH_BYTES_KEY,
    DEFAULT_SETTINGS,
    MAX_PARTITION_BYTES_KEY,
    materialize,
    apply_default_settings,
)
from econlake.sources import tables
from econlake.sources.inputs import read_input
from econlake.streaming.feeds import replay
from tests.builders import (
    make_bronze,
    make_facts,
    make_indicators,
    make_chat_log,
    make_named_indicators,
    page,
    record,
    make_source_pages,
    make_series_body,
)
from tests.support import at, make_catalogs, frame, physical_plan, rows, vector


@pytest.fixture
def written_plans(monkeypatch):
    """Record the path and physical plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        plans.append((path, physical_plan(writer._df)))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


def find_stages_under(operator: str, plan: str) -> list[str]:
    """For each matching operator in the plan, return the nodes that feed it with no shuffle or broadcast in between."""
    lines = plan.splitlines()
    depths = np.array([len(line) - len(line.lstrip(" :+-")) for line in lines] + [0])

    def get_descendants(root: int) -> set[int]:
        return set(
            range(root + 1, root + 1 + np.argmax(depths[root + 1 :] <= depths[root]))
        )

    def format_stage(root: int) -> str:
        stage_nodes = get_descendants(root).difference(
            *(
                get_descendants(n)
                for n in get_descendants(root)
                if "Exchange" in lines[n]
            )
        )
        return "\n".join(lines[n] for n in sorted(stage_nodes))

    return [format_stage(n) for n, line in enumerate(lines) if operator in line]


def find_broadcasts(operator: str, *plans: str) -> list[str]:
    return [
        stage
        for plan in plans
        for stage in find_stages_under("BroadcastExchange", plan)
        if operator in stage
    ]


def test_pattern_candidates_are_not_broadcast(spark, written_plans):
    indicators = make_named_indicators(
        spark, {f"I{n:04d}": f"grain {n}" for n in range(3_000)}
    )
    matches = lexical.match_patterns(
        frame(spark, "pattern string", [("grain",)]), indicators, 2
    )
    assert rows(matches, "rank", "indicator_code") == [(1, "I0000"), (2, "I0001")]
    assert not find_broadcasts("Generate", *(plan for _, plan in written_plans))


def make_matched_question(spark):
    valid = questions.validate_questions(
        make_chat_log(spark, {"question": "GVO for AAA"})
    ).valid
    return questions.match(valid, make_indicators(spark))


def test_hit_and_evidence_lists_are_not_broadcast(spark, written_plans):
    prompts = questions.with_prompt(
        make_matched_question(spark), make_facts(spark, 1.0, 2.0)
    )
    assert not find_broadcasts(
        "collect_list", physical_plan(prompts), *(plan for _, plan in written_plans)
    )
    assert rows(prompts, "evidence_rows") == [(2,)]


def test_short_pattern_literal_prunes_candidates(spark):
    indicators = make_named_indicators(
        spark, {f"I{n}": f"share in {n}" for n in range(100, 200)}
    )
    patterns = frame(
        spark,
        "pattern string",
        [("share in%xav",), ("share in%150",), ("share in%9_",)],
    )
    anchors, _ = lexical._select_anchor_grams(patterns, indicators)
    assert rows(anchors, "pattern", "candidates") == [
        ("share in%150", 1),
        ("share in%9_", 100),
    ]
    matches = lexical.match_patterns(patterns, indicators, 1)
    assert rows(matches, "pattern", "indicator_code") == [
        ("share in%150", "I150"),
        ("share in%9_", "I190"),
    ]


def test_series_requested_by_questions_are_not_broadcast(spark):
    evidence = questions.get_question_evidence(
        make_matched_question(spark), make_facts(spark, *[1.0] * 3_000)
    )
    assert not find_broadcasts("Generate", physical_plan(evidence))
    assert rows(evidence, "position", "year")[:2] == [(1, 2000), (2, 2001)]


def test_exploded_posting_lists_are_not_broadcast(spark):
    posting_lists = frame(
        spark, "gram long, segment int, block long, bits long", [(7, 1, 0, 0b101)]
    )
    texts = frame(
        spark,
        "item_id string, segment int, slot long",
        [(f"I{n}", 1, n) for n in range(1_000)],
    )
    postings = gram_lists.holders(
        frame(spark, "gram long", [(7,)]), posting_lists, texts
    )
    assert not find_broadcasts("Generate", physical_plan(postings))
    assert rows(postings) == [("I0", 7), ("I2", 7)]


def test_many_wide_grams_are_exploded_across_more_tasks_without_shuffle(
    spark, lake, written_plans, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    edge_case_rows = [
        ("I0", None),
        ("I1", ""),
        ("I2", "twice"),
        ("I2", "twice"),
        ("blank", None),
        (None, "no id"),
    ]
    regular_rows = [
        (f"I{n}", f"barley harvest of district {n}") for n in range(cores * 400)
    ]
    texts = frame(spark, "item_id string, text string", regular_rows + edge_case_rows)
    monkeypatch.setattr(text_indexes, "WIDE_GRAMS_PER_TASK", 15_000)
    index = text_indexes.GramIndex.of_catalog(lake)
    index.update(texts)

    ((lists_path, plan),) = [
        (path, plan) for path, plan in written_plans if "/lists/" in path
    ]
    assert "hashpartitioning(gram" not in plan
    assert len(spark.read.parquet(lists_path).inputFiles()) > 2 * cores
    grams = lexical.text_grams(texts.dropna(), index.widths).distinct()
    assert rows(index.holders(grams.select("gram")).distinct()) == rows(grams)


def find_unfiltered_shuffles(path: str, plan: str) -> list[str]:
    """Return the stages that shuffle the files under `path` without filtering them by key first."""
    stages = find_stages_under("Exchange hashpartitioning", plan)
    return [stage for stage in stages if path in stage and "_wanted_hash" not in stage]


@pytest.mark.parametrize(
    "limit, near, far", [(2, [1, 2, 3], [4]), (1, [1, 2, 3, 4], [])]
)
def test_key_filter_splits_all_rows_regardless_of_key_count(spark, limit, near, far):
    df = frame(spark, "key string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    key_filter = KeyFilter.of(
        frame(spark, "key string", [("a",), ("a",), (None,)]), ["key"], limit
    )
    assert [
        [n for (n,) in rows(apply_filter(df), "n")]
        for apply_filter in (key_filter.near, key_filter.far)
    ] == [near, far]


def test_large_table_read_shuffles_only_changed_series(
    spark, lake, large_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    lake.silver.replace(
        make_bronze(
            spark, {}, {"year": 2019}, {"country_code": None}, {"country_code": "BBB"}
        )
    )
    lake.silver.append(
        make_bronze(spark, {"value": 2.0}, {"country_code": None, "value": 3.0})
    )
    current = lake.silver.read()
    assert not find_unfiltered_shuffles(
        "observations/commit=000000001", physical_plan(current)
    )
    expected = [
        (None, 2020, 3.0),
        ("AAA", 2019, 1.0),
        ("AAA", 2020, 2.0),
        ("BBB", 2020, 1.0),
    ]
    assert rows(current, "country_code", "year", "value") == expected


def test_append_overrides_origin_rows_with_narrower_key_type(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    origin = materialize(
        frame(spark, "id int, text string", [(1, "old"), (2, "kept")]), "origin"
    )
    updates = frame(spark, "id long, text string", [(1, "new")])
    table = lake.table(
        "t",
        updates.schema,
        key=("id",),
        merge=partial(tables.last_written, key=["id"]),
        origin=origin,
    )
    table.append(updates)
    assert rows(table.read()) == [(1, "new"), (2, "kept")]


def test_hashed_fact_tests_match_fact_report(spark):
    star_schema = star.build(
        make_bronze(spark, {}, {"year": 2019}),
        make_catalogs(spark, ["AAA"], ["GVO"]),
        at(1),
    )
    unique_row, duplicate_row = rows(
        star_schema.fact_economic_indicators, *quality.FACT_GRAIN
    )
    fact_rows = [
        unique_row,
        duplicate_row,
        duplicate_row,
        ("x", None, "y", None),
        ("x", None, "y", None),
        (None, "x", "y", None),
    ]
    facts = frame(
        spark, ", ".join(f"{name} string" for name in quality.FACT_GRAIN), fact_rows
    )
    report = rows(quality.run_hashed_fact_tests("facts", facts, star_schema))
    assert report == rows(quality.fact_report("facts", facts, star_schema))
    assert report[-1][1:] == (
        "unique_combination",
        ",".join(quality.FACT_GRAIN),
        2,
        False,
    )


def test_refresh_scans_served_facts_once_excluding_data_tests(
    spark, lake, written_plans
):
    catalogs = make_catalogs(spark, ["AAA", "BBB"], ["GVO"])
    store = lake.serving_store()
    lake.observations.replace(
        make_bronze(
            spark,
            {},
            {},
            {"year": 2019},
            {"country_code": "BBB"},
            {"country_code": None},
        )
    )
    warehouse.build_gold(lake, lake.observations.read(), catalogs)
    warehouse.export_gold(lake, store)
    warehouse.export_latest_values(spark, store)
    fetched_page = page(
        1,
        make_series_body([record("2019", 1), record("2020", None), record("2021", 7)]),
        fetched_at=at(5),
    )
    written_plans.clear()
    changes = increments.refresh_served_facts(
        lake, store, make_source_pages(spark, fetched_page, fetched_page), catalogs
    )

    served_path = f"serving/gold/{schemas.FACT_TABLE}/commit=000000001"
    plans = [
        plan
        for path, plan in written_plans
        if "key-hashes" not in path and "fact_report" not in path
    ]
    assert (
        sum(plan.count(served_path) for plan in [*plans, physical_plan(changes)]) == 1
    )
    assert rows(changes.drop(*silver.SERIES_KEY)) == [
        (2019, "updated", 1.0, "api", 1.0, "indicator_api", False),
        (2020, "updated", 1.0, "api", None, "indicator_api", False),
        (2021, "inserted", None, None, 7.0, "indicator_api", True),
    ]
    assert (
        rows(
            increments.refresh_served_facts(
                lake, store, make_source_pages(spark), catalogs
            )
        )
        == []
    )


@pytest.fixture
def plain_session(spark):
    """Yield the session without the library's batch and partition size limits, as if the caller had built it."""
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    yield spark
    apply_default_settings(spark, *DEFAULT_SETTINGS)


def generate_vectors(spark, id_col: str, count: int):
    embedding = array_repeat((col("id") + 1).cast("double"), 768)
    return spark.range(count, numPartitions=1).select(
        col("id").alias(id_col), embedding.alias("embedding")
    )


def test_batch_udf_receives_vectors_in_small_batches(plain_session):
    @batch_udf(schemas.LONG)
    def batch_bytes(vectors: pa.Array) -> pa.Array:
        return pa.array([vectors.nbytes] * len(vectors))

    sizes = rows(
        generate_vectors(plain_session, "ref_id", 3_000).select(
            batch_bytes("embedding")
        )
    )
    assert len(sizes) == 3_000 and max(sizes) < (3 << 20,)


def test_queries_for_skewed_cell_are_split_into_small_blocks(spark, monkeypatch):
    def count_queries(_, queries, corpus):
        counts = {
            "query_id": [0],
            "k": pa.array([len(queries)], pa.int32()),
            "item_id": [0],
            "similarity": [0.0],
        }
        yield pa.record_batch(counts)

    monkeypatch.setattr(neighbors, "_best_matches", count_queries)
    queries = generate_vectors(spark, "query_id", 6_000).withColumns(
        {"k": lit(1), "cells": array(lit(0))}
    )
    corpus = generate_vectors(spark, "item_id", 3).withColumn(
        "cell", (col("item_id") % 2).cast("int")
    )
    block_sizes = [
        size
        for (size,) in rows(
            neighbors.candidates(queries, corpus, broadcast_limit=0), "k"
        )
    ]
    assert sum(block_sizes) == 6_000 and max(block_sizes) < 2_500


def test_corpus_is_scanned_in_small_batches(plain_session):
    def count_corpus_rows(_, corpus):
        yield pa.record_batch({"id": [corpus.num_rows]})

    inputs = tiles.assign_single_cell(
        generate_vectors(plain_session, "query_id", 1),
        generate_vectors(plain_session, "item_id", 3_000),
    )
    row_counts = tiles.compare_by_cell(
        *inputs, count_corpus_rows, plain_session.range(0).schema.toNullable(), 1, 1, 1
    )
    sizes = [size for (size,) in rows(row_counts)]
    assert sum(sizes) == 3_000 and max(sizes) < 500


def has_bounded_batches(df) -> bool:
    return (
        df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY)
        == DEFAULT_SETTINGS[ARROW_BATCH_BYTES_KEY]
    )


def test_stemming_uses_bounded_batches(plain_session):
    stemmed = frame(plain_session, "words array<string>", [(["prices"],)]).select(
        stems("words")
    )
    assert has_bounded_batches(stemmed) and rows(stemmed) == [(["price"],)]


def make_single_search(spark):
    return frame(spark, schemas.SEARCH_REQUESTS, [(1, "q", 5, None, vector(1))])


def make_single_vector(spark, ref_type: str, ref_id: str):
    return frame(
        spark, schemas.VECTOR_STORE, [(ref_type, ref_id, vector(1), None, None)]
    )


def test_chunk_search_uses_bounded_batches(plain_session):
    hits = search.find_nearest_chunks(
        make_single_search(plain_session),
        make_single_vector(plain_session, CHUNK_REF_TYPE, "1_0000"),
    )
    assert has_bounded_batches(hits) and rows(hits) == [(1, 1, "1_0000", 1.0)]


def test_long_texts_are_chunked_in_small_batches(plain_session):
    class BatchSizeSpyConfig(ChunkingConfig):
        def split(self, text):
            caller = inspect.currentframe()
            while "texts" not in caller.f_locals:
                caller = caller.f_back
            return [str(len(caller.f_locals["texts"]))]

    text = repeat(format_string("%04d ", "id"), 20_000)
    documents = plain_session.range(200, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    batch_sizes = [
        int(count)
        for (count,) in rows(chunk_texts(documents, BatchSizeSpyConfig()), "text")
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 30


def find_chained_python_stages(df) -> list[str]:
    return [
        stage
        for stage in find_stages_under("ArrowEvalPython", physical_plan(df))
        if "ArrowEvalPython" in stage
    ]


def make_two_cells(spark):
    schema = (
        "ref_type string, ref_id string, cell int, members long, embedding array<float>"
    )
    return frame(
        spark,
        schema,
        [("item", "a", 0, 1, vector(1)), ("item", "b", 1, 1, vector(0, 1))],
    )


def test_assignment_audit_uses_one_python_worker_per_task(spark):
    audit = vector_index._audit_assignments(
        RoutedCentroids(make_two_cells(spark)),
        make_two_cells(spark).withColumn("audited", lit(1.0)),
    )
    assert not find_chained_python_stages(audit)
    assert rows(audit, "is_settled") == [(True,)]


def test_cell_assignment_uses_one_python_worker_per_task(spark):
    new_rows = [
        ("item", "c", vector(3, 4)),
        ("item", "tied", vector(1, 1)),
        ("other", "d", vector(2)),
    ]
    vectors = frame(
        spark, "ref_type string, ref_id string, embedding array<float>", new_rows
    )
    members = vector_index.place(make_two_cells(spark), vectors).members
    assert not find_chained_python_stages(members)
    expected = [
        ("c", 1, pytest.approx(0.8)),
        ("d", 0, 1.0),
        ("tied", 0, pytest.approx(0.5**0.5)),
    ]
    assert rows(members, "ref_id", "cell", "centre_similarity") == expected


def test_classify_changes_shuffles_only_series_in_batch(
    spark, lake, large_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    lake.silver.replace(
        make_bronze(spark, {}, {"year": 2019}, {"country_code": "BBB", "year": 2018})
    )
    before = lake.silver.read()
    batch = make_bronze(spark, {"value": 2.0}, {"country_code": None, "year": 2021})
    lake.silver.append(batch)
    changes = silver.classify_changes(before, lake.silver.read(), batch)
    assert not find_unfiltered_shuffles(
        "observations/commit=000000001", physical_plan(changes)
    )
    expected = [
        (2018, "unchanged"),
        (2019, "unchanged"),
        (2020, "revised"),
        (2021, "inserted"),
    ]
    assert rows(changes, "year", "action") == expected


def make_single_chunk(spark):
    return frame(spark, schemas.CHUNKS, [{"chunk_id": "1_0000", "doc_id": "1"}])


def test_report_search_uses_bounded_batches(plain_session):
    spark = plain_session
    vectors = make_single_vector(spark, CHUNK_REF_TYPE, "1_0000")
    reports = frame(spark, "doc_id string, title string", [("1", "Rice")])
    hits = search.unified(
        make_single_search(spark),
        vectors,
        make_indicators(spark),
        make_single_chunk(spark),
        reports,
    )
    assert has_bounded_batches(hits) and rows(hits, "title") == [("Rice",)]


def test_report_chunking_uses_bounded_batches(plain_session):
    chunks = report_chunks(
        frame(plain_session, "doc_id string, text string", [("1", "Rice.")]),
        ChunkingConfig(),
    )
    assert has_bounded_batches(chunks) and rows(chunks, "chunk_id", "text") == [
        ("1_0000", "Rice.")
    ]


def test_indicator_search_uses_bounded_batches(plain_session):
    vectors = make_single_vector(plain_session, INDICATOR_REF_TYPE, "GVO")
    indicators = make_named_indicators(plain_session, {"GVO": "Rice"})
    hits = search.find_nearest_indicators(
        make_single_search(plain_session), vectors, indicators
    )
    assert has_bounded_batches(hits) and rows(hits, "indicator_code") == [("GVO",)]


def test_cell_probing_uses_bounded_batches(plain_session):
    probes = Centroids(make_two_cells(plain_session)).probe(
        make_two_cells(plain_session), 2
    )
    assert has_bounded_batches(probes) and rows(probes, "ref_id", "cells") == [
        ("a", [0, 1]),
        ("b", [1, 0]),
    ]


def test_chunking_preserves_configured_batch_size(plain_session):
    documents = frame(plain_session, "doc_id string, text string", [("1", "Rice.")])
    assert has_bounded_batches(chunk_texts(documents))
    plain_session.conf.set(ARROW_BATCH_BYTES_KEY, "9m")
    assert chunk_texts(documents).sparkSession.conf.get(ARROW_BATCH_BYTES_KEY) == "9m"


def test_reranking_uses_one_python_worker_per_task(spark):
    candidates = frame(spark, "query_id long, item_id long", [(0, 2), (0, 1)])
    queries = generate_vectors(spark, "query_id", 100).withColumn("k", lit(1))
    ranked = quantization.rerank(
        candidates, queries, generate_vectors(spark, "ref_id", 100), 1
    )
    assert not find_chained_python_stages(ranked)
    assert rows(ranked) == [(0, 1, 1, 1.0)]


def test_input_is_read_in_small_splits_regardless_of_core_count(
    plain_session, tmp_path
):
    values = plain_session.range(5_000_000, numPartitions=4).select(
        rand(0).alias("value")
    )
    values.write.parquet(str(tmp_path / "bronze_observations.parquet"))
    plain_session.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert (
            read_input(
                plain_session, str(tmp_path), "bronze_observations"
            ).rdd.getNumPartitions()
            >= 3
        )
    finally:
        plain_session.conf.unset("spark.sql.files.minPartitionNum")


def test_replay_splits_table_into_micro_batches_without_sort(
    spark, tmp_path, written_plans
):
    spark.range(100).write.parquet(str(tmp_path / "table"))
    replay(spark.read.parquet(str(tmp_path / "table")))
    paths, plans = zip(*written_plans[1:])
    assert rows(spark.read.parquet(*paths)) == [(n,) for n in range(100)]
    assert len(plans) == 3 and not any("Sort " in plan for plan in plans)


def test_removing_vectors_does_not_shuffle_remaining_rows(
    spark, lake, large_cluster, written_plans, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [("item", ref_id, vector(1), None, None) for ref_id in "abc"],
        )
    )
    lake.vectors.remove(
        frame(spark, "ref_type string, ref_id string", [("item", "b"), ("item", None)])
    )
    assert not find_unfiltered_shuffles(
        "current/commit=000000001", written_plans[-1][1]
    )
    assert rows(lake.vectors.read(), "ref_id") == [("a",), ("c",)]


def test_report_vector_averaging_uses_bounded_batches(plain_session):
    means = search.report_vectors(
        make_single_vector(plain_session, CHUNK_REF_TYPE, "1_0000"),
        make_single_chunk(plain_session),
    )
    assert has_bounded_batches(means) and rows(means) == [("1", vector(1))]


@pytest.fixture
def second_session(spark, monkeypatch):
    """Return a session other than the active one, with Arrow UDFs patched to fail on batches over 3 MB."""
    arrow_udf = F.arrow_udf

    def size_checked_udf(func, return_type):
        def wrapper(*columns: pa.Array) -> pa.Array:
            if (size := sum(column.nbytes for column in columns)) > 3 << 20:
                raise MemoryError(f"a batch of {size} bytes")
            return func(*columns)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_checked_udf)
    return spark.newSession()


def generate_texts(spark, count: int, num_words: int, *column_names: str):
    text = concat(
        repeat(lit("prices "), num_words), repeat(lit(" "), (col("id") % 2).cast("int"))
    )
    return spark.range(count, numPartitions=1).select("id", text).toDF(*column_names)


def test_text_stemming_uses_small_batches_in_any_session(second_session):
    postings = relevance.postings(
        generate_texts(second_session, 60, 10_000, "item_id", "text")
    )
    assert rows(postings) == [("price", n, 10_000, 10_000) for n in range(60)]


def test_query_stemming_uses_small_batches_in_any_session(second_session):
    query_terms = relevance._extract_query_terms(
        generate_texts(second_session, 8_000, 70, "query_id", "q")
    )
    assert rows(query_terms) == [(n, ["price"]) for n in range(8_000)]


def test_report_chunking_uses_small_batches_in_any_session(second_session):
    chunks = report_chunks(
        generate_texts(second_session, 80, 10_000, "doc_id", "text"), ChunkingConfig()
    )
    expected_chunks = list(enumerate(ChunkingConfig().split("prices " * 10_000)))
    assert rows(chunks, "doc_id", "chunk_index", "text") == sorted(
        (str(n), *chunk) for n in range(80) for chunk in expected_chunks
    )


def test_vector_packing_uses_small_batches_in_any_session(second_session):
    vectors = generate_vectors(second_session, "ref_id", 1_000).withColumn(
        "ref_type", lit("item")
    )
    packed = vector_index._materialize_vectors(vectors)
    assert rows(packed.select("ref_id", length("embedding"))) == [
        (n, 1 + 768 * 8) for n in range(1_000)
    ]


def test_cell_probing_uses_small_batches_in_any_session(spark, second_session):
    vectors = generate_vectors(second_session, "ref_id", 1_000).withColumn(
        "ref_type", lit("item")
    )
    probes = Centroids(make_two_cells(spark)).probe(vectors, 2)
    assert rows(probes, "ref_id", "cells") == [(n, [0, 1]) for n in range(1_000)]


def test_stored_corpus_chunking_uses_bounded_batches_in_any_session(
    second_session, tmp_path
):
    generate_texts(second_session, 2, 1, "doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks = chunk_documents(second_session, str(tmp_path))
    assert has_bounded_batches(chunks)
    assert rows(chunks, "chunk_id", "text") == [
        ("0_0000", "prices"),
        ("1_0000", "prices"),
    ]


def test_report_vector_indexing_uses_one_python_worker_per_task(spark, written_plans):
    items = search.item_vectors(
        make_single_vector(spark, CHUNK_REF_TYPE, "1_0000"),
        make_indicators(spark),
        make_single_chunk(spark),
    )
    assert rows(vector_index._materialize_vectors(items), "ref_type", "ref_id") == [
        ("document", "1")
    ]
    packing_stages = [
        stage
        for _, plan in written_plans
        for stage in find_stages_under("ArrowEvalPython", plan)
    ]
    assert packing_stages and not any("MapInArrow" in stage for stage in packing_stages)


def test_chunking_large_batch_keeps_peak_memory_close_to_output_size(
    plain_session, monkeypatch
):
    arrow_udf = F.arrow_udf

    def memory_traced_udf(func, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            # Warm up first: the initial call may import modules, which should not count towards peak memory.
            func(texts[:1])
            tracemalloc.start()
            chunks = func(texts)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 1.5 * chunks.nbytes:
                raise MemoryError(
                    f"{peak} bytes held for {chunks.nbytes} bytes of chunks"
                )
            return chunks

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", memory_traced_udf)
    plain_session.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    text = "Rice costs 2 € a sack. " * 500
    documents = (
        plain_session.range(400, numPartitions=1)
        .select("id", lit(text))
        .toDF("doc_id", "text")
    )
    chunk_counts = chunk_texts(documents).groupBy("chunk_index", "text").count()
    assert rows(chunk_counts) == [
        (index, chunk, 400) for index, chunk in enumerate(ChunkingConfig().split(text))
    ]
