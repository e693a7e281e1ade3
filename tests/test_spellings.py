"""Tests for fuzzy country name matching and natural-language questions. All questions are synthetic."""

import random

from econlake.operators import plain_questions, questions, spellings
from econlake.operators.star import Catalogs
from tests.builders import FACT_SCHEMA, make_chat_log, make_named_indicators
from tests.support import frame, rows

COUNTRY_NAMES = {
    "CIV": "Côte d'Ivoire",
    "GIN": "Guinea",
    "GNQ": "Equatorial Guinea",
    "NER": "Niger",
    "NGA": "Nigeria",
    "TCD": "Chad",
    "NIL": None,
    "DOT": "...",
}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def make_countries(spark):
    return frame(
        spark, "country_code string, country_name string", list(COUNTRY_NAMES.items())
    )


def make_questions(spark, *texts: str | None):
    return make_chat_log(spark, *({"question": text} for text in texts))


def test_fuzzy_join_matches_brute_force_and_prunes_candidates(spark):
    rng, alphabet = random.Random(5), "abcdeø𝛽"
    names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(60)}
    )

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "", "", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    spans = sorted({add_typos(name) for name in names * 15} - {""})
    distances = (
        (span, name, edit_distance(span, name)) for span in spans for name in names
    )
    expected = [
        (span, name, edits)
        for span, name, edits in distances
        if edits <= min(len(name) // 5, 2)
    ]
    input_dfs = frame(spark, "span string", list(zip(spans))), frame(
        spark, "spelling string", list(zip(names))
    )
    assert {edits for _, _, edits in expected} == {0, 1, 2}
    assert rows(spellings.fuzzy_join(*input_dfs).distinct()) == expected
    assert spellings.candidates(*input_dfs).count() < len(spans) * len(names) / 15


def test_match_countries_handles_accents_spacing_typos_ties_and_nested_names(spark):
    expected = {
        "COTE DIVOIRE or côte-d’ivoïre?": [("CIV", 0)],
        "Equatoral Guinea": [("GNQ", 1)],
        "Equatorial Guinea and Gui nea": [("GIN", 0), ("GNQ", 0)],
        "nigeri": [("NER", 1), ("NGA", 1)],
        "Nigeria, not Nigerria": [("NGA", 0)],
        "a chat on TCD": [],
        "so " * 5_000 + "Ch-ad": [("TCD", 0)],
        "...": [],
        None: [],
    }
    matches_df = spellings.match_countries(
        plain_questions.parse_questions(make_questions(spark, *expected)),
        make_countries(spark),
    )
    assert rows(matches_df) == [
        (n, *match) for n, matches in enumerate(expected.values()) for match in matches
    ]


def test_fact_lookup_filters_by_period_and_skips_indicators_without_data(spark):
    names = {
        "GVO": "Output, total",
        "W1": "Wool prices (raw)",
        "W2": "Wool Prices, washed",
        "W3": "Wool prices",
    }
    catalog_df = make_named_indicators(spark, names | {"N": "(unnamed)"})
    years = {
        "GVO": (2018, 2019, 2020),
        "W1": (2001,),
        "W2": (2020,),
        "W3": (2020,),
        "N": (2020,),
    }
    facts_df = frame(
        spark,
        FACT_SCHEMA,
        [("NGA", code, year, None, "api") for code in years for year in years[code]],
    )
    texts = [
        "GVO of Nigerya since 2019",
        "NGA output in 2019",
        "wool-prices of NGA after 2020, or 2010",
        "wool in NGA",
    ]
    result_df = plain_questions.figures(
        make_questions(spark, *texts),
        facts_df,
        Catalogs(make_countries(spark), catalog_df),
        breadth=1,
    )
    assert rows(
        result_df,
        "query_id",
        "position",
        "start_year",
        "end_year",
        "indicator_code",
        "year",
    ) == [
        (0, 1, 2019, None, "GVO", 2020),
        (0, 2, 2019, None, "GVO", 2019),
        (1, 1, 2019, 2019, "GVO", 2019),
        (2, 1, 2010, 2020, "W2", 2020),
    ]


def test_code_and_year_extraction_respects_unicode_word_boundaries(spark):
    tagged_df = questions.tag(
        make_questions(spark, "2020² ½2021 𝛽2022 𝛽AAA BBB𝛽 😀CCC 2019-2023")
    )
    assert rows(tagged_df, "country_codes", "years") == [(["CCC"], [2019, 2023])]
