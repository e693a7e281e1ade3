"""End-to-end tests for every CLI command. All pages, URLs and vocabularies are synthetic."""

import base64

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from econlake.llm.cli import main
from tests.llm.corpora import generate_words
from tests.support import rows


@pytest.fixture
def store(tmp_path):
    return lambda name, **columns: pq.write_table(pa.table(columns), tmp_path / name)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@name` to a path under `tmp_path`."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_converts_pages_to_shards(store, run, tmp_path):
    texts = [" ".join(generate_words(60, seed)) for seed in range(5)]
    texts += [f"{texts[0]} again", "too short"]
    html = [
        f"<nav>Home</nav><article><p>{text}<p>Thanks for reading</article>"
        for text in texts
    ]
    store(
        "pages",
        doc_id=range(7),
        source=["web"] * 7,
        url=["https://site.example/"] * 7,
        html=html,
    )
    store("benchmark", item_id=[1], text=[" ".join(generate_words(20, 3))])
    store("schedules", source=["web"], weights=[[1.0, 2.0]])
    commands = [
        "extract @pages @articles",
        "drop-boilerplate @articles @trimmed --max-share 0.5",
        "drop-junk @trimmed @sound",
        "deduplicate @sound @distinct --min-percent 90",
        "decontaminate @distinct @clean --benchmark @benchmark",
        "mix @clean @mixed --schedules @schedules --budget-share 2",
        "shard @mixed @shards --shards 2",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    expected = [
        (shard, doc_id, texts[doc_id]) for shard in (0, 1) for doc_id in (0, 1, 2, 4)
    ]
    assert (
        rows(pq.read_table(tmp_path / "shards"), "shard", "doc_id", "text") == expected
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(commands[0])


def test_saved_model_scores_unseen_documents(store, run, tmp_path):
    store(
        "docs", doc_id=range(40), text=["$$ buy now $$", "a calm and plain report"] * 20
    )
    store("labels", doc_id=range(40), label=[0, 1] * 20)
    store("others", text=["a plain report", "buy now"])
    run("train @docs @model --labels @labels --epochs 1 --learners 2")
    run("score @others @scored --model @model")
    assert [score > 0.5 for _, score in rows(pq.read_table(tmp_path / "scored"))] == [
        True,
        False,
    ]


def test_edit_updates_stored_token_counts(store, run, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    (tmp_path / "ranks").write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    store("docs", doc_id=[1, 2], text=["axb", "abc"])
    store("edits", doc_id=[1], edits=[[{"offset": 1, "removed": 1, "inserted": ""}]])
    run("count-tokens @docs @counted --rank-file @ranks")
    run("edit @counted @edited --rank-file @ranks --edits @edits")
    assert rows(pq.read_table(tmp_path / "edited"), "text", "n_tokens") == [
        ("ab", 1),
        ("abc", 2),
    ]


def test_audit_fails_only_when_replicas_differ(store, run, tmp_path):
    store("pages", url=["https://site.example/"], html=["<p>text"])
    run("archive @pages @first --captured-at 2025-03-01T12:00+00:00")
    run("archive @pages @later --captured-at 2025-04-01T12:00+00:00")
    assert run("audit @first @none --replica @first") == 0
    assert run("audit @first @found --replica @later") == 1
    assert rows(pq.read_table(tmp_path / "found"), "url") == [
        ("https://site.example/",)
    ]


def test_drop_junk_keeps_non_english_text_with_custom_stop_words(store, run, tmp_path):
    store("docs", text=[" ".join(generate_words(60)).replace("the", "что")])
    (tmp_path / "words").write_text("и в не\nна что", encoding="utf-8")
    run("drop-junk @docs @default")
    run("drop-junk @docs @own --stop-words @words")
    assert [pq.read_table(tmp_path / name).num_rows for name in ("default", "own")] == [
        0,
        1,
    ]


def test_finds_nearest_neighbours_and_mines_triplets(store, run, tmp_path):
    store(
        "vectors",
        vec_id=[1, 2, 3],
        label=[0, 0, 1],
        embedding=[[1.0, 0.0], [1.0, 2.0], [0.75, 0.0]],
    )
    store("asked", vec_id=[1], label=[0], embedding=[[1.0, 0.0]])
    run("neighbours @vectors @nearest --queries @asked --k 1")
    run("mine-negatives @vectors @triplets --anchors @asked")
    assert rows(pq.read_table(tmp_path / "nearest")) == [(1, 1, 3, 0.25)]
    assert rows(pq.read_table(tmp_path / "triplets")) == [
        (1, 2, 1, 3, 256 * 256, 256 * 192)
    ]
