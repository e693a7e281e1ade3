"""Heuristic quality rules: a table of thresholds, compiled into a single projection of built-in expressions.

The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from econlake.functions.text import null_to_empty
from econlake.llm.frames import pack_rows, unpack_rows
from econlake.llm.text import WORD_PATTERN, let, split_words, map_sliding_windows

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Metrics that a rule can reference.
QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that match SYMBOL",
    "n_stop_words": "stop words, in lower case or capitalised",
    "n_repeat_words": "words inside a five-word window that the text holds twice or more, the first time included",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end with an ellipsis",
}


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that a text violates if `count`, divided by `per` if given, is outside `low` to `high`.

    Bounds are inclusive. Texts with fewer than `from_words` words always pass, since ratios are
    unreliable on short texts, as do texts whose `per` metric is zero.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.count not in QUALITY_METRICS or self.per not in (
            None,
            *QUALITY_METRICS,
        ):
            raise ValueError(
                f"rule {self.name} can only measure {', '.join(QUALITY_METRICS)}"
            )

    def is_broken(self, metrics: Column) -> Column:
        """Return a condition that is true where the `metrics` struct violates this rule."""
        value = (
            try_divide(metrics[self.count], metrics[self.per])
            if self.per
            else metrics[self.count]
        )
        return (metrics["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


BASE_RULES = (
    QualityRule("length", "n_words", low=10),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.5, from_words=50
    ),
    QualityRule("line_length", "n_words", per="n_lines", low=2, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `QUALITY_METRICS` of each full `text`, the names of its `broken_rules`, and `kept` (true if there are none).

    Rows are evaluated independently, without a shuffle: duplicate rows get identical results, and
    no other column is read. A null text is treated as empty, so all its metrics are zero. Runtime is
    O(n log n) in the text length. Empty input gives empty output, and output columns overwrite
    input columns of the same name. For corpora in other languages, pass the matching `stop_words`.
    """
    evaluated = pack_rows(docs, verdict=_evaluate_rules(rules, stop_words))
    fields = {name: col("verdict")[name] for name in (*QUALITY_METRICS, "broken_rules")}
    return unpack_rows(evaluated, **fields, kept=size(fields["broken_rules"]) == 0)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` would keep, with the input schema."""
    return docs.filter(size(_evaluate_rules(rules, stop_words)["broken_rules"]) == 0)


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def add_broken_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return metrics.withField("broken_rules", array_compact(rule_names))

    text = null_to_empty("text")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        split_words(text),
        lambda words: let(
            non_blank_lines, lambda lines: _counts(text, words, lines, stop_words)
        ),
    )
    return let(metrics, add_broken_rules)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": let(
            map_sliding_windows(words, REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(phrases: Column) -> Column:
    """Count the words in repeated n-grams: sort so that duplicates are adjacent, then measure the union of their spans."""

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["phrase"].isin(
                get(sorted_phrases, index - 1)["phrase"],
                get(sorted_phrases, index + 1)["phrase"],
            )

        return sort_array(F.filter(sorted_phrases, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    indexed_phrases = transform(
        phrases,
        lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
    )
    all_distinct = size(array_distinct(phrases)) == size(phrases)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_phrases), find_duplicate_starts), count_covered_words
        )
    )
