"""Tests for question parsing, prompt contexts and citations. All questions and replies are synthetic."""

import json

import pytest

from econlake import schemas
from econlake.models.hosted import Endpoint, HostedTextModel
from econlake.models.text import CitationStubModel
from econlake.operators import citations, questions
from econlake.operators.inference import GenerationConfig
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans import answers
from econlake.retries import RetryPolicy
from tests.builders import make_facts, make_indicators, make_chat_log
from tests.support import make_catalogs, frame, rows, vector


def test_entity_extraction_matches_whole_words_only(spark):
    question_texts = [
        "\x1c GDP of BBB, AAA and BBB in 2021-2019?\n",
        "FY2020 2100 1899 AAA_X éUSA ABCD 20201 2020²",
        None,
    ]
    tagged_df = questions.tag(
        make_chat_log(spark, *({"question": text} for text in question_texts))
    )
    assert rows(tagged_df, "query_id", "country_codes", "years") == [
        (0, ["GDP", "BBB", "AAA"], [2019, 2021]),
        (1, [], []),
        (2, [], []),
    ]
    assert rows(tagged_df, "query_id", "normalized")[0] == (
        0,
        "gdp of bbb, aaa and bbb in 2021-2019?",
    )


def test_country_name_nested_in_longer_match_is_ignored(spark):
    country_names = {
        "AAA": "Élan",
        "BBB": "North Élan",
        "CCC": "North",
        "DDD": 'Vale ("Old")',
        "EEE": "élan",
        "FFF": "",
        "GGG": "Élan Isles",
    }
    question_texts = [
        "NORTH ÉLAN",
        "north élan and élan, AAA",
        "élans or _élan or elan",
        'vale ("old").',
        'vale ("old")x FFF',
        "north élan isles",
        None,
    ]
    countries_df = frame(
        spark, "country_code string, country_name string", list(country_names.items())
    )
    assert rows(
        questions.resolve_countries(
            make_chat_log(spark, *({"question": text} for text in question_texts)),
            countries_df,
        )
    ) == [
        (0, "BBB", True, False),
        (1, "AAA", True, True),
        (1, "BBB", True, False),
        (1, "EEE", True, False),
        (3, "DDD", True, False),
        (4, "FFF", False, True),
        (5, "BBB", True, False),
        (5, "GGG", True, False),
    ]


def test_falls_back_to_code_lookup_without_text_match_except_on_socket_channel(spark):
    turns = [
        {"question": "AAA HPL GVO"},
        {"question": "AAA BBB CCC GVO"},
        {"question": "AAA GVO", "channel": "socket"},
        {"question": "", "max_indicators": 1},
        {"question": " OUT%T ", "channel": "socket", "max_indicators": 0},
        {"question": "", "channel": "socket"},
        {"question": "output", "max_indicators": 21},
    ]
    valid_df, invalid_df = questions.validate_questions(make_chat_log(spark, *turns))
    assert rows(invalid_df, "query_id", "reason") == [
        (5, "no_question"),
        (6, "bad_max_indicators"),
    ]
    listed_df = questions.explode_listed_indicators(
        questions.match(valid_df, make_indicators(spark))
    )
    assert rows(listed_df, "query_id", "rank", "indicator_code", "via") == [
        (0, 1, "HPL", "code"),
        (0, 2, "GVO", "code"),
        (3, 1, "GVO", "text"),
        (4, 1, "GVO", "text"),
    ]


def test_context_includes_series_for_unlisted_matches_and_uses_shortest_float_repr(
    spark,
):
    expected_reprs = {
        3.4e11: "340000000000.0",
        None: "None",
        5e-5: "5e-05",
        2e23: "2e+23",
        0.0: "0.0",
        -0.1: "-0.1",
    }
    valid_df = questions.validate_questions(
        make_chat_log(
            spark, {"question": "HPL GVO AAA", "max_indicators": 1}, {"question": "?"}
        )
    ).valid
    contexts_df = questions.with_prompt(
        questions.match(valid_df, make_indicators(spark)),
        make_facts(spark, *expected_reprs),
    )
    assert [
        context.split("\n") for _, context in rows(contexts_df, "query_id", "context")
    ] == [
        [
            "### Available Indicators",
            "- **HPL** (None): No description",
            "",
            "### Economic Data",
            "| country_code | indicator_code | year | value | source |",
            "| --- | --- | --- | --- | --- |",
            *(
                f"| AAA | GVO | {2000 + n} | {text} | api |"
                for n, text in enumerate(expected_reprs.values())
            ),
        ],
        ["No data available."],
    ]


def test_failed_question_is_recorded_and_retried_on_next_run(spark, lake):
    def fake_transport(url, data, headers):
        instructions, prompt = (
            message["content"] for message in json.loads(data)["messages"]
        )
        if prompt.endswith("User Question: hard\n"):
            return 503, None
        assert (
            instructions.endswith("You may cite: [IND:GVO]")
            and "| AAA | GVO | 2000 | 1.0 | api |" in prompt
        )
        return 200, json.dumps(
            {
                "choices": [
                    {"message": {"content": "One [IND:GVO], and again [IND:GVO]."}}
                ]
            }
        )

    chat_log_df = make_chat_log(
        spark, {"question": "GVO in AAA"}, {"question": "hard"}, {"question": None}
    )
    hosted_config = GenerationConfig(
        HostedTextModel(
            Endpoint("https://models.example", transport=fake_transport), "m"
        ),
        RetryPolicy(3, first_wait=0),
    )

    def run_pipeline(config):
        new_answers_df = answers.answer_questions(
            lake,
            chat_log_df.union(chat_log_df),
            make_indicators(spark),
            make_facts(spark, 1.0),
            config,
        )
        return rows(new_answers_df, "query_id", "sources")

    assert run_pipeline(hosted_config) == [(0, ["GVO"])]
    assert rows(lake.side_output("failed_questions").read(), "query_id") == [(1,)]
    assert rows(lake.side_output("invalid_questions").read(), "query_id") == [(2,)]
    assert run_pipeline(GenerationConfig(CitationStubModel())) == [(1, [])]
    assert lake.answers.read().count() == 2
    assert rows(lake.side_output("invalid_questions").read(), "query_id") == [(2,)]


def test_interrupted_run_resumes_without_repeating_committed_calls(spark, lake):
    class InterruptingConfig(GenerationConfig):
        def apply(self, prompts, instructions):
            if lake.answers.exists():
                raise KeyboardInterrupt
            return GenerationConfig(self.model).apply(prompts, instructions)

    args = (
        lake,
        make_chat_log(spark, *[{"question": "output"}] * 20),
        make_indicators(spark),
        make_facts(spark),
    )
    with pytest.raises(KeyboardInterrupt):
        answers.answer_questions(
            *args, InterruptingConfig(CitationStubModel(), rows_per_wave=10)
        )
    committed_ids = rows(lake.answers.read(), "query_id")
    resumed_ids = rows(
        answers.answer_questions(*args, GenerationConfig(CitationStubModel())),
        "query_id",
    )
    assert committed_ids and resumed_ids
    assert sorted(committed_ids + resumed_ids) == [(n,) for n in range(20)]


def test_unclosed_citation_marker_extends_to_next_closing_bracket(spark):
    replies = [
        "[IND:HPL] [IND:] [ind:GVO] [IND: GVO] [IND:HPL] [IND:a\n[IND:GVO]",
        "[IND:GVO]" + "[IND:" * 50_000,
        None,
    ]
    assert rows(
        citations.extract(
            make_chat_log(spark, *({"reply": text} for text in replies)),
            make_indicators(spark),
        )
    ) == [
        (0, 1, "HPL", None, True),
        (0, 2, " GVO", " GVO", False),
        (0, 3, "a\n[IND:GVO", "a\n[IND:GVO", False),
        (1, 1, "GVO", "Output", True),
    ]


def test_citation_audit_assigns_each_status(spark):
    expected_statuses = {
        "DOC:1:2": "ok",
        "DOC:GVO": "unknown",
        "IND:::": "unknown",
        "IND:GVO": "ok",
        "IND:GVO:": "malformed",
        "IND:GVO:AAA:02000": "unknown",
        "IND:GVO:AAA:2000": "ok",
        "IND:GVO:AAA:2001": "no_value",
    }
    chat_log_df = make_chat_log(
        spark, {"reply": "".join(f"[{marker}]" for marker in expected_statuses) * 2}
    )
    reports_df = frame(spark, "doc_id string", [("1:2",), ("1:2",), (None,)])
    audit_rows = rows(
        citations.audit(
            chat_log_df,
            make_indicators(spark),
            make_facts(spark, 1.0, None),
            reports_df,
        )
    )
    assert [
        (f"{kind}:{ref}", mentions, status)
        for _, kind, ref, mentions, status in audit_rows
    ] == [(marker, 2, status) for marker, status in expected_statuses.items()]


def test_report_context_includes_all_facts_and_untruncated_passages(spark, lake):
    vector_rows = [
        (CHUNK_REF_TYPE, "1_0000", vector(1, 1)),
        (CHUNK_REF_TYPE, "stray", vector(1)),
        (INDICATOR_REF_TYPE, "GVO", vector(1)),
    ]
    vectors_df = frame(
        spark, schemas.VECTOR_STORE, [(*row, None, None) for row in vector_rows]
    )
    chunks = [
        ("1_0000", "1", "Wool", "a long text " * 500),
        ("1_0000", "2", "Zinc", "a"),
    ]
    searches_df = frame(
        spark,
        schemas.SEARCH_REQUESTS,
        [(1, "AAA?", 3, None, vector(1)), (2, "?", 3, None, None)],
    )
    passages_df = frame(
        spark, "chunk_id string, doc_id string, title string, text string", chunks
    )
    evidence_dfs = (passages_df, make_facts(spark, 2e23, None, 3.0))
    args = (
        lake,
        searches_df,
        vectors_df,
        *evidence_dfs,
        make_catalogs(spark, ["AAA"], ["GVO"]),
        GenerationConfig(CitationStubModel()),
    )
    ((_, chunk_ids, context, _, cited_refs),) = rows(answers.answer_from_reports(*args))
    assert (chunk_ids, cited_refs) == (
        ["1_0000"],
        ["IND:GVO:AAA:2002", "IND:GVO:AAA:2000", "DOC:1"],
    )
    assert (
        "AAA, GVO, 2000: 2e+23" in context
        and f"[DOC:1] Wool\n{chunks[0][3]}" in context
    )
    assert rows(lake.side_output("invalid_searches").read(), "query_id", "reason") == [
        (2, "no_embedding")
    ]
