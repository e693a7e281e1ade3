import base64
import random
from itertools import product

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from econlake.llm import queries
from econlake.llm.token_counts import (
    PRETOKENIZER_PATTERN,
    TokenIndex,
    _apply_edit,
    _build_leaves,
    _Tree,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.support import frame, rows

EDITED_DOCUMENT_SCHEMA = "doc_id long, text string, edits array<struct<offset: long, removed: long, inserted: string>>"
TEXT_FRAGMENTS = [
    *"aabs1 ,.'_\n\t",
    "  ",
    "'ll",
    "\r\n",
    "é",
    "語",
    "。",
    "𝛽",
    "\xa0",
    "\x1c",
    "\x85",
    "́",
    "<|endoftext|>",
]

# Synthetic BPE vocabulary in which any two adjacent bytes merge, so an incorrect segment boundary changes the token count.
_BYTES = sorted(set("".join(TEXT_FRAGMENTS).encode()))
RANKS = {
    token: rank
    for rank, token in enumerate(
        map(bytes, [*zip(range(256)), *product(_BYTES, repeat=2)])
    )
}
ENCODING = tiktoken.Encoding(
    "pairs", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.fixture
def rank_file(tmp_path):
    path = tmp_path / "pairs.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in RANKS.items()
        )
    )
    return str(path)


def reference_token_count(doc_id: int, text: str, edits: list[tuple]) -> tuple:
    for offset, removed, inserted in edits:
        text = text[:offset] + inserted + text[offset + removed :]
    return doc_id, text, len(ENCODING.encode_ordinary(text))


@pytest.mark.parametrize("segment_chars", [1, 12])
def test_incremental_counts_match_full_retokenization(
    spark, rank_file, tmp_path, segment_chars
):
    rng = random.Random(segment_chars)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    def random_edit() -> tuple:
        return (
            rng.randrange(120),
            rng.choice([0, 0, 1, 2, 30, 500]),
            random_text(rng.choice([0, 2, 40])),
        )

    input_rows = [
        (doc_id, random_text(80), [random_edit() for _ in range(rng.randrange(9))])
        for doc_id in range(1_200)
    ]
    index = TokenIndex(rank_file, segment_chars)
    index.build(frame(spark, EDITED_DOCUMENT_SCHEMA, input_rows)).write.parquet(
        str(tmp_path / "indexed")
    )
    stored_df = spark.read.parquet(str(tmp_path / "indexed"))
    assert rows(stored_df, "doc_id", "text", "n_tokens") == [
        reference_token_count(doc_id, text, []) for doc_id, text, _ in input_rows
    ]

    edited = index.apply_edits(stored_df).toArrow()
    assert rows(edited, "doc_id", "text", "n_tokens") == [
        reference_token_count(*row) for row in input_rows
    ]
    for sums in (sums for tree in edited["tree"].to_pylist() for sums in tree.values()):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_editing_long_text_retokenizes_only_nearby_segments(spark, rank_file):
    index = TokenIndex(rank_file)
    input_row = (
        0,
        " ".join(generate_words(150_000)),
        [(500_000, 3, "new"), (0, 0, "a"), (10**7, 0, "s")],
    )
    edited = index.apply_edits(
        index.build(frame(spark, EDITED_DOCUMENT_SCHEMA, [input_row]))
    ).toArrow()
    assert rows(edited, "doc_id", "text", "n_tokens") == [
        reference_token_count(*input_row)
    ]
    assert edited["encoded_chars"][0].as_py() < 6 * index.segment_chars


@pytest.mark.parametrize("stride", [0, 700], ids=["at one place", "all over"])
def test_insertions_use_free_leaves_and_rewrite_small_fraction_of_tree(
    monkeypatch, stride
):
    text = "ab " * 100_000
    rewrite_sizes = []
    original_spread = _Tree._spread
    tree = _Tree.over(_build_leaves(text, 256, len))
    monkeypatch.setattr(
        _Tree,
        "_spread",
        lambda *args: rewrite_sizes.append(args[2] - args[1] + 1)
        or original_spread(*args),
    )
    for n in range(500):
        text, _ = _apply_edit(
            text,
            tree,
            {"offset": 7_000 + stride * n, "removed": 0, "inserted": "ba " * 150},
            256,
            len,
        )
    num_leaves = len(tree.chars) // 2
    assert tree.chars[1] == sum(tree.chars[num_leaves:]) == len(text)
    assert sum(rewrite_sizes) / 500 < num_leaves / 20


def test_counts_tokens_in_very_long_words_and_whitespace_runs(spark, rank_file):
    texts = [
        "a" * 300_000,
        *("a" + "\n " * 2_000 + suffix for suffix in ("", "b", " b", "\x1c")),
    ]
    input_rows = [(doc_id, text, []) for doc_id, text in enumerate(texts)]
    indexed_df = TokenIndex(rank_file).build(
        frame(
            spark, EDITED_DOCUMENT_SCHEMA, [*input_rows, (9, " " * 1_500_001 + "a", [])]
        )
    )
    assert rows(indexed_df, "doc_id", "n_tokens") == [
        *(reference_token_count(*row)[::2] for row in input_rows),
        (9, 750_001),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, rank_file):
    malformed_edits = [None, (None, None, None), (-5, -5, "a"), (99, 99, "b")]
    input_rows = [
        (None, None, None),
        (1, "", malformed_edits),
        *[(2, "ab ab", [(0, 99, None)])] * 2,
    ]
    index = TokenIndex(rank_file)
    docs = with_conflicting_columns(
        frame(spark, EDITED_DOCUMENT_SCHEMA, input_rows), "tree", "n_tokens", "edited"
    )
    edited = index.apply_edits(index.build(docs)).toArrow()
    assert rows(edited, "doc_id", "text", "n_tokens") == [
        (None, "", 0),
        (1, "ab", 1),
        (2, "", 0),
        (2, "", 0),
    ]
    assert_conflicting_columns_preserved(edited)
    assert rows(index.apply_edits(index.build(docs.limit(0)))) == []


def test_rejects_stale_index(spark, rank_file):
    index = TokenIndex(rank_file)
    stale_df = index.build(
        frame(spark, EDITED_DOCUMENT_SCHEMA, [(1, "ab", [])])
    ).withColumn("text", lit("changed behind its back"))
    with pytest.raises(PySparkException, match="another text"):
        index.apply_edits(stale_df).collect()


def test_query_returns_token_counts_before_and_after_edits(spark, rank_file, tmp_path):
    (tmp_path / queries.TOKEN_COUNT_VOCABULARY).symlink_to(rank_file)
    docs = frame(
        spark, EDITED_DOCUMENT_SCHEMA, [(1, "azb", [(1, 1, "")]), (2, None, None)]
    )
    counts_df = queries.count_tokens_after_edits(docs, col("edits"), str(tmp_path))
    assert rows(counts_df, "doc_id", "n_tokens", "edited_tokens", "edited_chars") == [
        (1, 3, 1, 2),
        (2, 0, 0, 0),
    ]
