"""Queries for question answering: entity extraction, evidence retrieval, answer generation and citations."""

from pyspark.sql import DataFrame, SparkSession

from econlake.operators import (
    citations,
    passages,
    plain_questions,
    questions,
    search,
    spellings,
)
from econlake.plans import answers
from econlake.plans.lake import Lake
from econlake.queries.common import OFFLINE_GENERATION, read_facts, read_reports
from econlake.sources.inputs import read_catalogs, read_input


def question_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each question's normalized text, candidate country codes and years."""
    return questions.tag(_load_distinct_questions(spark, data_dir)).select(
        "query_id", "normalized", "country_codes", "years"
    )


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the country names and codes in each question to catalog countries."""
    return questions.resolve_countries(
        _load_distinct_questions(spark, data_dir),
        read_input(spark, data_dir, "country_catalog"),
    )


def match_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match country names in each question to the catalog, tolerating typos and spacing or accent differences."""
    countries = read_input(spark, data_dir, "country_catalog")
    return spellings.match_countries(
        plain_questions.parse_questions(_load_distinct_questions(spark, data_dir)),
        countries,
    )


def question_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the figures each question asks for by fuzzy-matched country, indicator code or name, and year."""
    return plain_questions.figures(
        _load_distinct_questions(spark, data_dir),
        read_facts(spark, data_dir),
        read_catalogs(spark, data_dir),
    )


def match_question_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators listed in each valid question's context."""
    return questions.explode_listed_indicators(_load_matched_questions(spark, data_dir))


def retrieve_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the series for each valid question's indicators, filtered to the countries and years it mentions."""
    return questions.get_question_evidence(
        _load_matched_questions(spark, data_dir), read_facts(spark, data_dir)
    )


def hybrid_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve series for natural-language search requests, selecting indicators with hybrid search."""
    searches = search.validate_searches(
        read_input(spark, data_dir, "search_requests")
    ).valid
    catalogs = read_catalogs(spark, data_dir)
    hits = search.hybrid(
        searches, read_input(spark, data_dir, "vector_store"), catalogs.indicators
    )
    return questions.get_search_evidence(
        searches, hits, read_facts(spark, data_dir), catalogs
    )


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each valid question's indicators and series as Markdown context for the model."""
    return questions.with_prompt(
        _load_matched_questions(spark, data_dir), read_facts(spark, data_dir)
    ).select("query_id", "context")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid question from its context and return the stored prompts, answers and cited codes."""
    lake = Lake.scratch(spark)
    chat_log = read_input(spark, data_dir, "chat_log")
    indicators = read_input(spark, data_dir, "indicator_catalog")
    answers.answer_questions(
        lake, chat_log, indicators, read_facts(spark, data_dir), OFFLINE_GENERATION
    )
    return lake.answers.read().select("query_id", "prompt", "answer", "sources")


def answer_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid search request from its nearest report passages and matching figures, citing each source."""
    searches = read_input(spark, data_dir, "search_requests")
    vectors = read_input(spark, data_dir, "vector_store")
    citable_passages = passages.get_citable_passages(
        read_input(spark, data_dir, "bronze_chunks"), read_reports(spark, data_dir)
    )
    lake = Lake.scratch(spark)
    facts = read_facts(spark, data_dir)
    catalogs = read_catalogs(spark, data_dir)
    answers.answer_from_reports(
        lake, searches, vectors, citable_passages, facts, catalogs, OFFLINE_GENERATION
    )
    return lake.report_answers.read()


def extract_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the indicators cited in each logged reply, with their names."""
    return citations.extract(
        _load_distinct_questions(spark, data_dir),
        read_input(spark, data_dir, "indicator_catalog"),
    )


def audit_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each indicator, figure and report cited in a logged reply exists in the warehouse."""
    indicators = read_input(spark, data_dir, "indicator_catalog")
    reports = read_input(spark, data_dir, "bronze_reports")
    return citations.audit(
        _load_distinct_questions(spark, data_dir),
        indicators,
        read_facts(spark, data_dir),
        reports,
    )


def _load_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.deduplicate_questions(read_input(spark, data_dir, "chat_log"))


def _load_matched_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_questions = questions.validate_questions(
        _load_distinct_questions(spark, data_dir)
    ).valid
    return questions.match(
        valid_questions, read_input(spark, data_dir, "indicator_catalog")
    )
