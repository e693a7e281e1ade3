"""Check token alignments against a reference built on full-text encodings and offset sets. Edge cases are synthetic."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from econlake.llm import alignment, galloping, queries
from econlake.llm.vocabularies import VocabularyFile, vocabulary_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import data_dir, frame, rows

TEXT_FRAGMENTS = [
    *"aeths1 ,.'\n\t\0",
    " ",
    " ",
    "  ",
    "'ll",
    "the",
    "\r\n",
    "é",
    "語",
    "𝛽",
    "\xa0",
    "\x1c",
    "\x85",
    "᠎",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>", "<unk>", "�"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  a  b  ",
    "a▁b",
    "same",
    "same",
    " " * 3_000,
    "x" * 5_000,
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = map(vocabulary_path, queries.ALIGNMENT_VOCABULARIES)
    byte_level = Tokenizer.from_file(a_path)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=b_path)


def get_token_spans(text: str | None) -> list[list[tuple]]:
    """Return the (token ID, start byte, end byte) spans from each of the two tokenizers."""
    if not text or "▁" in text:
        return [[], []]
    byte_level, sp_model = tokenizers()
    a_encoding = byte_level.encode(" " + text, add_special_tokens=False)
    b_ids = sp_model.encode(text)
    b_sizes = [
        (
            1
            if sp_model.is_byte(token_id)
            else len(sp_model.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    ]
    encodings = (a_encoding.ids, [len(token) for token in a_encoding.tokens]), (
        b_ids,
        b_sizes,
    )
    return [
        list(zip(ids, accumulate(sizes, initial=0), accumulate(sizes)))
        for ids, sizes in encodings
    ]


def get_aligned_groups(text: str | None) -> list[tuple[list, list]]:
    a_spans, b_spans = get_token_spans(text)
    shared_ends = {end for _, _, end in a_spans} & {end for _, _, end in b_spans}
    groups_by_side = ([[]], [[]])
    for groups, spans in zip(groups_by_side, (a_spans, b_spans)):
        for token_id, _, end in spans:
            groups[-1].append(token_id)
            groups += [[]] if end in shared_ends else []
    return list(zip(*groups_by_side))[:-1]


def brute_force_digests(documents: list[tuple]) -> list[tuple]:
    doc_groups = [(doc_id, get_aligned_groups(text)) for doc_id, text in documents]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = []
    for doc_id, groups in doc_groups:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(link_counts[a[-1], b[-1]] for a, b in groups)
        checksum = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(groups),
                n_best,
                count_sum,
                checksum,
            )
        )
    return expected


@settings(deadline=None, database=None)
@given(
    st.integers(0, 400),
    st.integers(0, 400),
    st.integers(400, 5_000),
    st.integers(0, 99),
)
def test_galloping_ranks_and_intersection_match_numpy(
    left_size, right_size, upper_bound, seed
):
    rng = np.random.default_rng(seed)
    left, right = (
        np.sort(rng.choice(upper_bound, size, replace=False))
        for size in (left_size, right_size)
    )
    ranks = np.searchsorted(right, left), np.searchsorted(left, right)
    expected = [*ranks, *np.intersect1d(left, right, return_indices=True)[1:]]
    assert [part.tolist() for part in galloping.intersect_sorted(left, right)] == [
        part.tolist() for part in expected
    ]


def test_ids_cuts_and_overlaps_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", 500)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS[:-2]
    aligner = alignment.TokenizerAligner(
        *map(vocabulary_path, queries.ALIGNMENT_VOCABULARIES)
    )
    result = aligner.align(
        with_conflicting_columns(
            make_documents(spark, texts).coalesce(2), "aligned", "a_ids", "links"
        )
    ).toArrow()
    assert_conflicting_columns_preserved(result)
    assert result.num_rows == len(texts)
    for row in result.to_pylist():
        a_spans, b_spans = get_token_spans(row["text"])
        for side, spans, other_spans in (
            ("a", a_spans, b_spans),
            ("b", b_spans, a_spans),
        ):
            assert row[f"{side}_ids"] == [token_id for token_id, _, _ in spans]
            assert row[f"{side}_cuts"] == [
                i + 1
                for i, span in enumerate(spans)
                for other in other_spans
                if span[2] == other[2]
            ]
            ranges = zip(row[f"{side}_overlap_starts"], row[f"{side}_overlap_ends"])
            overlaps = [
                [
                    i
                    for i, other in enumerate(other_spans)
                    if other[1] < end and start < other[2]
                ]
                for _, start, end in spans
            ]
            assert [list(range(*bounds)) for bounds in ranges] == overlaps


def test_digests_match_brute_force_on_sample_documents(spark):
    documents = rows(
        pq.read_table(f"{data_dir('sf0.01')}/documents.parquet"), "doc_id", "text"
    )
    assert rows(
        queries.token_alignments(spark, data_dir("sf0.01"))
    ) == brute_force_digests(documents)


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, " ".join(generate_words(2_000) * 15)]],
    ids=["none", "null", "odd"],
)
def test_digests_match_brute_force_on_edge_cases(spark, tmp_path, texts):
    records = [
        *enumerate(texts),
        *((None, text) for text in texts[6:8]),
        *list(enumerate(texts))[3:5],
    ]
    frame(spark, DOCUMENT_SCHEMA, records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert Counter(rows(queries.token_alignments(spark, str(tmp_path)))) == Counter(
        brute_force_digests(records)
    )


def test_score_links_counts_all_ties_for_best_and_ignores_unknown_links(spark):
    counts_df = frame(
        spark, "a_id int, b_id int, count long", [(1, 7, 4), (2, 7, 4), (3, 7, 1)]
    )
    links_df = frame(
        spark,
        "links array<long>",
        [([a_id << 32 | 7 for a_id in (1, 2, 3, 3, 9)],), (None,)],
    )
    assert rows(alignment.score_links(links_df, counts_df), "n_best", "count_sum") == [
        (0, 0),
        (2, 10),
    ]


def test_detects_tokenizer_whose_tokens_can_cross_word_boundaries():
    vocab_files = [
        VocabularyFile.read(vocabulary_path(name))
        for name in queries.ALIGNMENT_VOCABULARIES
    ]
    assert all(vocab_file.load().stops_at_words for vocab_file in vocab_files)
    no_split_config = json.loads(vocab_files[0].content)
    no_split_config["pre_tokenizer"]["use_regex"] = False
    assert (
        not VocabularyFile(json.dumps(no_split_config).encode(), is_json=True)
        .load()
        .stops_at_words
    )


def test_missing_vocabulary_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert Path(vocabulary_path("ranks", "/vocabularies")) == Path(
        "/vocabularies/ranks"
    )
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("ranks")
