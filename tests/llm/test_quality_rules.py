import random
import re
from collections import Counter

import pytest

from econlake.llm import quality_rules
from econlake.llm.quality_rules import QualityRule
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    PYTHON_NODES,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, physical_plan, rows


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A ",
        "𝛽",
        "#",
        "|\t",
        "\r\n",
        "\n",
        "\x0b",
        "\xa0",
        "\x85",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 14)], k=rng.randrange(90)))
        for _ in range(600)
    ]
    texts += [None, "", "\n\n", "a a a a", "a a a a a", "a a a a a a"]
    assessed = quality_rules.assess_quality(make_documents(spark, texts))
    actual = rows(
        assessed,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    def format_lines(template: str) -> str:
        return "\n".join(
            template.format(" ".join(generate_words(8, seed))) for seed in range(10)
        )

    texts_by_rule = {
        "": generate_words(10),
        "length": generate_words(9),
        "repeated_words": generate_words(44) + generate_words(5),
        "word_length": [word * 3 for word in generate_words(20)],
        "symbols": [*generate_words(19), "###"],
        "stop_words": [word for word in generate_words(80) if word != "the"],
        "repeated_lines": "\n".join([" ".join(generate_words(60)), *["menu"] * 4]),
        "bullet_lines": format_lines(" - {}"),
        "ellipsis_lines": format_lines("{}... \r"),
        "line_length": "\n".join(["the", *(f"word{n}" for n in range(49))]),
    }
    assessed = quality_rules.assess_quality(
        make_documents(
            spark, [*texts_by_rule.values(), generate_words(45) + generate_words(5)]
        )
    )
    expected = [(name.split(), not name) for name in [*texts_by_rule, ""]]
    assert [
        row[1:] for row in rows(assessed, "doc_id", "broken_rules", "kept")
    ] == expected


def test_custom_rules_override_defaults(spark):
    docs = make_documents(spark, ["ja nein", "nein nein", None])
    rules = [QualityRule("agreeable", "n_stop_words", per="n_words", low=0.5)]
    assert rows(
        quality_rules.filter_by_quality(docs, rules, stop_words=["ja"]), "doc_id"
    ) == [(0,), (2,)]
    assert quality_rules.filter_by_quality(docs, [], stop_words=[]).count() == 3
    with pytest.raises(ValueError, match="n_words"):
        QualityRule("unknown", "n_vowels")


def test_long_text_is_fully_processed_without_python_udfs_or_shuffles(spark, tmp_path):
    words = generate_words(150_000)
    make_documents(spark, [words + words[-20:], words + words[-40_000:]]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    passing_df = quality_rules.assess_quality(docs).filter("kept")
    assert rows(passing_df, "doc_id", "n_repeat_words") == [(0, 40)]
    assert not PYTHON_NODES.search(physical_plan(passing_df))
    assert "Exchange" not in physical_plan(passing_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean_text = " ".join(generate_words(30))
    docs = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)],
        ),
        "KEPT",
        "verdict",
    )
    assessed = quality_rules.assess_quality(docs).toArrow()
    assert rows(assessed, "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert "KEPT" not in assessed.column_names
    assert_conflicting_columns_preserved(assessed)
    assert quality_rules.filter_by_quality(docs).columns == docs.columns
    assert rows(quality_rules.assess_quality(docs.limit(0))) == []
