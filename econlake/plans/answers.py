"""Question answering over warehouse data with a text generation model."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from econlake.models.text import SYSTEM_PROMPT, REPORT_SYSTEM_PROMPT
from econlake.operators import passages, questions, search
from econlake.operators.citations import extract_cited_codes, markers
from econlake.operators.inference import GenerationConfig, split_into_waves
from econlake.operators.star import Catalogs
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import GramIndex
from econlake.session import materialize, run_concurrently
from econlake.sources.tables import Table, write_concurrently


def answer_questions(
    lake: Lake,
    chat_log: DataFrame,
    indicators: DataFrame,
    facts: DataFrame,
    generation_config: GenerationConfig,
    index: GramIndex | None = None,
) -> DataFrame:
    """Generate, store and return answers for logged questions that have no stored answer.

    Invalid questions are appended to `invalid_questions` without duplicates. Model failures are appended
    to `failed_questions` and retried when the question is next submitted. Passing an up-to-date `index`
    of the indicators avoids expanding the catalog text into n-grams.
    """
    logged_questions = chat_log.select(
        "query_id", "asked_at", "channel", "question", "max_indicators"
    )
    unanswered = questions.deduplicate_questions(
        _exclude_stored_queries(lake.answers, logged_questions)
    )
    valid, invalid = questions.validate_questions(
        materialize(unanswered, "open-questions")
    )
    invalid_table = lake.side_output("invalid_questions")
    match_questions = partial(
        questions.match, valid, indicators, index and index.holders
    )
    matched, _ = run_concurrently(
        lake.spark,
        match_questions,
        lambda: invalid_table.append(_exclude_stored_queries(invalid_table, invalid)),
    )
    prompts = questions.with_prompt(matched, facts).select(
        "query_id", "asked_at", "evidence_rows", "prompt", "citable"
    )
    sources_col = extract_cited_codes("answer").alias("sources")
    return _generate_answers(
        prompts,
        generation_config,
        SYSTEM_PROMPT,
        sources_col,
        lake.answers,
        lake.side_output("failed_questions"),
    )


def answer_from_reports(
    lake: Lake,
    searches: DataFrame,
    vectors: DataFrame,
    citable_passages: DataFrame,
    facts: DataFrame,
    catalogs: Catalogs,
    generation_config: GenerationConfig,
) -> DataFrame:
    """Generate, store and return answers for unanswered searches, using report passages and facts as context.

    Invalid searches are written to `invalid_searches`. Model failures are appended to `failed_searches`.
    """
    valid = lake.admit(
        search.validate_searches(
            _exclude_stored_queries(lake.report_answers, searches)
        ),
        "invalid_searches",
    )
    prompts = passages.with_prompt(valid, vectors, citable_passages, facts, catalogs)
    citations_col = markers("answer").alias("citations")
    failures_table = lake.side_output("failed_searches")
    return _generate_answers(
        prompts,
        generation_config,
        REPORT_SYSTEM_PROMPT,
        citations_col,
        lake.report_answers,
        failures_table,
    )


def _generate_answers(
    prompts: DataFrame,
    generation_config: GenerationConfig,
    system_prompt: str,
    citations_col: Column,
    answers_table: Table,
    failures_table: Table,
) -> DataFrame:
    """Run inference in waves and commit after each, so an interruption loses at most one wave of model calls."""
    answer_dfs = []
    for wave in split_into_waves(
        prompts, ["query_id"], generation_config.rows_per_wave
    ):
        results = materialize(generation_config.apply(wave, system_prompt), "answers")
        answer_dfs.append(
            results.filter(isnull("error"))
            .select("*", citations_col)
            .select(answers_table.schema.names)
        )
        failed = results.filter(isnotnull("error")).select("query_id", "error")
        write_concurrently(
            [(answers_table, answer_dfs[-1]), (failures_table, failed)], append=True
        )
    return reduce(DataFrame.union, answer_dfs)


def _exclude_stored_queries(table: Table, queries: DataFrame) -> DataFrame:
    if not table.exists():
        return queries
    # Ids mostly increase over time, so a range filter lets the scan skip nearly all older rows.
    min_id, max_id = queries.agg(F.min("query_id"), F.max("query_id")).first()
    return queries.join(
        table.read().filter(col("query_id").between(min_id, max_id)),
        "query_id",
        "left_anti",
    )
