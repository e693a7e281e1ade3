"""Tests for the persisted n-gram index under inserts, updates, deletes and failed writes."""

import random
import re

import pytest

from econlake.models.text import CitationStubModel
from econlake.operators import gram_lists, lexical
from econlake.operators.inference import GenerationConfig
from econlake.plans.text_indexes import GramIndex
from econlake.sources.tables import Table
from econlake.streaming.feeds import replay
from econlake.streaming.jobs import StreamingJobs
from tests.builders import make_facts, make_indicators, make_chat_log
from tests.support import frame, rows

TEXT_SCHEMA = "item_id string, text string"


def make_searches(spark, *texts: str):
    return frame(spark, "query_id long, q string", list(enumerate(texts)))


def brute_force_hits(
    texts: list[tuple], patterns: list[str], limit: int
) -> list[tuple]:
    expected = []
    for query_id, pattern in enumerate(patterns):
        regex = "".join(
            {"%": ".*", "_": "."}.get(char) or re.escape(char)
            for char in pattern.lower()
        )
        items = sorted(
            {
                item
                for item, text in texts
                if text is not None and re.search(regex, text.lower(), re.S)
            }
        )
        hits = [
            (query_id, rank, len(items), item)
            for rank, item in enumerate(items[:limit], 1)
        ]
        expected += hits or [(query_id, 0, 0, None)]
    return expected


@pytest.fixture
def unfolded(monkeypatch):
    """Record the input texts of each call to the n-gram tokenizer, `lexical.text_grams`."""
    calls = []
    original_text_grams = lexical.text_grams

    def spy_text_grams(texts_df, *args):
        calls.append([text for (text,) in rows(texts_df, "text")])
        return original_text_grams(texts_df, *args)

    monkeypatch.setattr(lexical, "text_grams", spy_text_grams)
    return calls


def test_incremental_update_matches_brute_force_and_tokenizes_only_new_texts(
    spark, lake, unfolded
):
    rng = random.Random(4)
    unchanged = [
        (f"I{n % 700:03}", "".join(rng.choices("aaabbBc \n%_\\.é𝛽", k=n % 30)))
        for n in range(900)
    ]
    before = [
        ("gone", "old text"),
        ("edited", "old text"),
        ("edited", "stays"),
        ("recased", "Case"),
        ("mute", None),
    ]
    after = [
        ("new", "fresh text"),
        ("edited", "fresh"),
        ("edited", "stays"),
        ("recased", "CASE"),
        ("mute", "speaks"),
    ]
    after += [("I001", None), ("blank", None), (None, "nameless"), *unchanged[:5]]
    GramIndex(lake, "texts").update(frame(spark, TEXT_SCHEMA, unchanged + before))

    index = GramIndex(lake, "texts")
    updated_df = frame(spark, TEXT_SCHEMA, unchanged + after)
    edits = dict.fromkeys(("edited", "recased", "mute"), "edited")
    assert dict(rows(index.update(updated_df))) == edits | {
        "gone": "deleted",
        "new": "inserted",
        "blank": "inserted",
    }
    assert rows(index.update(updated_df)) == []

    patterns = [
        "old text",
        "FRESH",
        "stays",
        "case",
        "h%stay",
        "%",
        "a",
        "é",
        "𝛽",
        "_" * 29,
        "nameless",
        "\\",
    ]
    patterns += [
        text[2 : 2 + rng.randint(1, 14)]
        for _, text in rng.sample(unchanged, 90)
        if len(text) > 2
    ]
    expected = brute_force_hits(
        [row for row in unchanged + after if row[0]], patterns, 9
    )
    assert rows(index.search(make_searches(spark, *patterns), 9)) == expected
    assert unfolded[1:] == [["case", "fresh", "fresh text", "speaks"]]


def test_failed_update_preserves_index_and_orphaned_postings_are_ignored(
    spark, lake, monkeypatch
):
    index = GramIndex(lake, "texts")
    original_append = Table.append
    index.update(frame(spark, TEXT_SCHEMA, [("a", "wool"), ("b", "barley")]))
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, *args: 1 / 0 if table.key else original_append(table, *args),
    )
    with pytest.raises(ZeroDivisionError):
        index.update(frame(spark, TEXT_SCHEMA, [("a", "timber")]))
    monkeypatch.undo()
    index.update(
        frame(spark, TEXT_SCHEMA, [("c", "wool again")]),
        items=frame(spark, "item_id string", [("b",), ("c",)]),
    )
    hits_df = index.search(make_searches(spark, "wool", "timber", "barley"))
    assert rows(hits_df, "query_id", "item_id") == [
        (0, "a"),
        (0, "c"),
        (1, None),
        (2, None),
    ]


def test_postings_distinguish_slots_at_64_bit_block_boundaries(spark):
    slots = [
        (f"I{slot}", 1, slot, f"<{slot}>") for slot in (0, 1, 62, 63, 64, 2**33 + 63)
    ]
    texts_df = frame(
        spark, "item_id string, segment int, slot long, text string", slots
    )
    ngrams_df = lexical.text_grams(texts_df.select("item_id", "text"), [3])
    assert rows(
        gram_lists.holders(
            ngrams_df.select("gram"), gram_lists.postings(texts_df, [3]), texts_df
        )
    ) == rows(ngrams_df)


def test_question_stream_tokenizes_catalog_once(spark, lake, unfolded, tmp_path):
    make_chat_log(spark, *[{"question": "output"}] * 24).write.parquet(
        str(tmp_path / "log")
    )
    stream_df = replay(spark.read.parquet(str(tmp_path / "log")))
    config = GenerationConfig(CitationStubModel())
    StreamingJobs(lake).answer_questions(
        stream_df, make_indicators(spark), make_facts(spark), config
    ).awaitTermination()
    assert rows(lake.answers.read(), "sources") == [(["GVO"],)] * 24
    assert len(lake.answers.folders()) > 1 == len(unfolded)
