import json
import math

import pytest

from econlake import schemas
from econlake.models.embedders import DOCUMENT_MODE, QUERY_MODE, HashingEmbedder
from econlake.models.hosted import Endpoint, HostedEmbedder
from econlake.operators import vector_table
from econlake.operators.inference import EmbeddingConfig
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans import learning, vectors
from econlake.plans.lake import Lake
from econlake.retries import RetryPolicy
from tests.support import at, make_catalogs, frame, rows, vector


def make_flaky_embedding(batch_size: int = 1) -> EmbeddingConfig:
    """Return a config whose model times out once per "!" in a batch's first text and rejects texts containing "BAD"."""

    class FlakyEmbedder:
        name, dimensions = "moody", 768

        def __init__(self):
            self.calls = {}

        def embed(self, texts, mode):
            self.calls[texts[0]] = self.calls.get(texts[0], 0) + 1
            if self.calls[texts[0]] <= texts[0].count("!"):
                raise TimeoutError("busy")
            if any("BAD" in text for text in texts):
                raise ValueError(f"refused on call {self.calls[texts[0]]}")
            return [
                [math.nan if text == "nan" else len(text), len(mode)] * 384
                for text in texts
            ]

    return EmbeddingConfig(
        FlakyEmbedder(), batch_size, RetryPolicy(attempts=5, first_wait=0), tasks=1
    )


def make_items(spark, *codes: str):
    return vector_table.build_indicator_items(
        make_catalogs(spark, [], list(codes)).indicators
    )


def test_retries_transient_errors_and_returns_permanent_failures_as_rows(spark, lake):
    # These questions are synthetic test data.
    texts = [None, "", " ", "!!!!", "!!!!!", "BAD", "nan"]
    questions = frame(spark, "query_id long, question string", list(enumerate(texts)))
    results = rows(vectors.embed_questions(lake, questions, make_flaky_embedding()))
    assert [row[1:3] for row in results] == [(False, None)] * 2 + [(True, 768)] * 2 + [
        (False, None)
    ] * 3
    assert results[3][3][:2] == [4, len(QUERY_MODE)]
    assert [error for *_, error in results[3:6]] == [
        None,
        "TimeoutError: busy",
        "ValueError: refused on call 1",
    ]


def test_embeddings_are_independent_of_batch_size(spark):
    texts = frame(
        spark,
        "text string",
        [(text,) for text in ("a", None, "b" * 100_000, "a", "", "𝛽")],
    ).coalesce(1)
    results = [
        rows(
            EmbeddingConfig(HashingEmbedder(), size).apply(texts, "text", DOCUMENT_MODE)
        )
        for size in (1, 3, 64)
    ]
    assert results[0] == results[1] == results[2]


def test_rerun_embeds_only_failed_items(spark, lake):
    items = make_items(spark, "GOOD", "BAD")
    assert rows(
        vectors.embed_missing(lake, items, make_flaky_embedding()), "ref_id"
    ) == [("GOOD",)]
    assert rows(lake.side_output("embedding_failures").read(), "ref_id") == [("BAD",)]
    assert rows(
        vectors.embed_missing(lake, items, EmbeddingConfig(HashingEmbedder("other"))),
        "ref_id",
    ) == [("BAD",)]
    assert rows(vectors.embed_missing(lake, items, make_flaky_embedding())) == []
    assert rows(
        lake.vectors.read().select(
            "ref_id", vector_table.extract_model_name("metadata")
        )
    ) == [("BAD", "other"), ("GOOD", "moody")]


def test_embeds_each_item_exactly_once_across_waves(spark, lake):
    items = make_items(spark, *"ABCDEFGH")
    assert rows(
        vectors.embed_missing(lake, items, make_flaky_embedding(), waves=3), "ref_id"
    ) == rows(items, "ref_id")
    assert rows(lake.vectors.read(), "ref_id") == rows(items, "ref_id")
    assert len(lake.vectors.folders()) == 3


def test_partition_and_wave_counts_scale_with_row_count(spark, lake):
    cores = spark.sparkContext.defaultParallelism
    items = make_items(spark, *map(str, range(4 * cores)))
    config = EmbeddingConfig(
        HashingEmbedder(), rows_per_task=2, rows_per_wave=3 * cores
    )
    assert (
        config.apply(items, "model_input", DOCUMENT_MODE).rdd.getNumPartitions()
        == 2 * cores
    )
    vectors.embed_missing(lake, items, config)
    assert len(lake.vectors.folders()) == 2


def test_writes_only_new_vectors_when_store_is_read_in_place(spark):
    store = frame(
        spark,
        schemas.VECTOR_STORE,
        [(INDICATOR_REF_TYPE, "OLD", vector(1), None, at(1))],
    )
    lake = Lake.scratch(spark, vectors=vector_table.from_store(store))
    vectors.embed_missing(lake, make_items(spark, "OLD", "NEW"), make_flaky_embedding())
    assert rows(spark.read.parquet(*lake.vectors.folders()), "ref_id") == [("NEW",)]
    assert rows(lake.vectors.read(), "ref_id") == [("NEW",), ("OLD",)]


def test_reembeds_chunks_whose_text_changed(spark, lake):
    def make_chunk_items(*texts):
        chunks = [{"chunk_id": str(n), "text": text} for n, text in enumerate(texts)]
        return vector_table.build_chunk_items(frame(spark, schemas.CHUNKS, chunks))

    vectors.embed_missing(lake, make_chunk_items("kept", "old"), make_flaky_embedding())
    assert rows(
        vectors.embed_changed(
            lake, make_chunk_items("kept", "new", "added"), make_flaky_embedding()
        ),
        "ref_id",
    ) == [("1",)]
    assert (
        rows(
            vectors.embed_changed(
                lake, make_chunk_items("kept", "new"), make_flaky_embedding()
            )
        )
        == []
    )


def test_outdated_vectors_are_replaced_in_place(spark, lake):
    # The malformed metadata is synthetic test data.
    metadata = {
        "NEW": '{"source": "moody"}',
        "NULL": None,
        "CUT": '{"source": "moody"',
        "LIST": '[{"source": "moody"}]',
    }
    metadata |= {"BAD": "{}", "GONE": "{}"}
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [
                (INDICATOR_REF_TYPE, code, vector(), text, None)
                for code, text in metadata.items()
            ],
        )
    )
    items = make_items(spark, "NEW", "NULL", "CUT", "LIST", "BAD", "UNSTORED")
    assert rows(
        vectors.embed_outdated(lake, items, make_flaky_embedding()), "ref_id"
    ) == [("CUT",), ("LIST",), ("NULL",)]
    assert rows(vectors.embed_outdated(lake, items, make_flaky_embedding())) == []
    stored = rows(lake.vectors.read(), "ref_id", "created_at", "embedding")
    assert [row[:2] for row in stored] == [(code, None) for code in sorted(metadata)]
    assert [code for code, _, embedding in stored if embedding == vector()] == [
        "BAD",
        "GONE",
        "NEW",
    ]


@pytest.mark.parametrize(
    "batches", [[(0, 1, 2, 3)], [(3, 2), (1,), (0, 2)]], ids=["at once", "backwards"]
)
def test_upserts_are_order_independent(spark, lake, batches):
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [(CHUNK_REF_TYPE, ref_id, vector(9), "{}", at(20)) for ref_id in "ab"],
        )
    )
    writes = [
        (7, CHUNK_REF_TYPE, "c", vector(1), "first", at(1)),
        (5, CHUNK_REF_TYPE, "c", vector(2), "tied", at(2)),
        (6, CHUNK_REF_TYPE, "c", vector(3), "won", at(2)),
        (8, CHUNK_REF_TYPE, "a", vector(), None, at(3)),
    ]
    for batch in batches:
        vectors.upsert(
            lake, frame(spark, schemas.VECTOR_WRITES, [writes[n] for n in batch])
        )
        lake.compact()
    assert rows(
        lake.vectors.read(), "ref_id", "embedding", "metadata", "created_at"
    ) == [
        ("a", vector(), None, at(20)),
        ("b", vector(9), "{}", at(20)),
        ("c", vector(3), "won", at(1)),
    ]


def test_malformed_writes_are_quarantined(spark, lake):
    invalid_embeddings = [
        None,
        [],
        vector(1)[1:],
        vector(1) + [1.0],
        *(vector(1, value) for value in (None, math.nan, math.inf, -math.inf)),
    ]
    writes = [
        {"ref_id": "a", "embedding": embedding} for embedding in invalid_embeddings
    ]
    writes += [{"ref_id": ref_id, "embedding": vector(1)} for ref_id in ("", None)]
    vectors.upsert(lake, frame(spark, schemas.VECTOR_WRITES, writes))
    assert lake.vectors.read().isEmpty()
    assert rows(
        lake.side_output("rejected_vector_writes").read().groupBy("reason").count()
    ) == [("bad_embedding", 8), ("missing_id", 2)]


def test_prune_orphans_preserves_other_ref_types(spark, lake):
    keys = [
        (INDICATOR_REF_TYPE, "A"),
        (INDICATOR_REF_TYPE, "a"),
        (CHUNK_REF_TYPE, "A"),
        (CHUNK_REF_TYPE, ""),
        ("picture", "B"),
    ]
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [(*key, vector(1), None, at(1)) for key in keys],
        )
    )
    sources = (
        make_catalogs(spark, [], ["A"]).indicators,
        frame(spark, schemas.CHUNKS, [{"chunk_id": ""}, {}]),
    )
    assert rows(
        vectors.prune_orphans(lake, *sources).filter("removed"), "ref_type", "ref_id"
    ) == [(INDICATOR_REF_TYPE, "a"), (CHUNK_REF_TYPE, "A")]
    assert rows(vectors.prune_orphans(lake, *sources), "removed") == [(False,)] * 3


def test_prediction_is_null_without_training_rows(spark, lake):
    store = frame(
        spark, schemas.VECTOR_STORE, [(INDICATOR_REF_TYPE, "A", vector(1), None, None)]
    )
    assert rows(
        learning.classify_indicators(
            lake, store, make_catalogs(spark, [], ["A"]).indicators
        )
    ) == [("A", "unlabelled", None, None)]


def test_hosted_embedder_sends_api_key_and_sorts_embeddings_by_index(monkeypatch):
    # The URL and API key are dummy values.
    monkeypatch.setenv("MODEL_KEY", "made-up")

    def transport(url, data, headers):
        assert (url, headers["Authorization"]) == (
            "https://models.example/v1/embeddings",
            "Bearer made-up",
        )
        assert json.loads(data) == {
            "model": "m",
            "input": ["a", "b"],
            "dimensions": 1,
            "task": QUERY_MODE,
        }
        return 200, json.dumps(
            {
                "data": [
                    {"index": 1, "embedding": [2.0]},
                    {"index": 0, "embedding": [1.0]},
                ]
            }
        )

    model = HostedEmbedder(
        Endpoint("https://models.example/v1/", "MODEL_KEY", transport),
        "m",
        1,
        mode_field="task",
    )
    assert model.embed(["a", "b"], QUERY_MODE) == [[1.0], [2.0]]


@pytest.mark.parametrize(
    "status, error",
    [
        (None, ConnectionError),
        (429, ConnectionError),
        (503, ConnectionError),
        (400, ValueError),
    ],
)
def test_endpoint_raises_retryable_error_only_for_transient_failures(status, error):
    with pytest.raises(error):
        Endpoint(
            "https://models.example", transport=lambda *request: (status, None)
        ).post("/embeddings", {})
