"""Build grounded prompts from questions: tag entities, match indicators, retrieve evidence and format the context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from econlake.functions.text import (
    WORD_CHARACTER,
    default_if_empty,
    shortest_decimal,
    strip,
    extract_matching_words,
)
from econlake.operators import lexical
from econlake.operators.joins import (
    prefilter_by_values,
    force_sort_merge_join,
    skew_join,
)
from econlake.operators.serving import join_facts, normalize_years
from econlake.operators.star import Catalogs
from econlake.operators.validation import ValidationResult, validate
from econlake.session import materialize

SOCKET_CHANNEL = "socket"
DEFAULT_INDICATORS = 5
MAX_INDICATORS = 20
# Per-question limits on the countries and indicators to retrieve evidence for, and on the
# extracted codes to try as indicator codes when the text has no match.
EVIDENCE_LIMIT = 5
SOCKET_EVIDENCE_LIMIT = 3
FALLBACK_CODES = 3

# Context and prompt templates.
NO_DATA_MESSAGE = "No data available."
INDICATORS_HEADING = "### Available Indicators"
INDICATOR_LINE_TEMPLATE = "- **%s** (%s): %s"
NO_DESCRIPTION = "No description"
DATA_HEADING = "### Economic Data"
EVIDENCE_COLUMNS = ("country_code", "indicator_code", "year", "value", "source")
PROMPT_TEMPLATE = "\nContext Data:\n%s\n\nUser Question: %s\n"


def deduplicate_questions(chat_log: DataFrame) -> DataFrame:
    """Return one row per `query_id`. Log rows with the same ID are assumed to be duplicates."""
    return chat_log.dropDuplicates(["query_id"])


def validate_questions(questions: DataFrame) -> ValidationResult:
    """Reject invalid questions and add `listed`, the maximum number of indicators to list for each question."""
    indicator_limit = when(_is_socket_channel(), DEFAULT_INDICATORS).otherwise(
        coalesce("max_indicators", lit(DEFAULT_INDICATORS))
    )
    return validate(
        questions.withColumn("listed", indicator_limit),
        no_question=when(_is_socket_channel(), col("question") != "").otherwise(
            isnotnull("question")
        ),
        bad_max_indicators=col("listed").between(1, MAX_INDICATORS),
    )


def tag(questions: DataFrame, column: str = "question") -> DataFrame:
    """Add the `normalized` text, the candidate `country_codes` in order of appearance, and the `years`."""
    return questions.withColumns(
        {
            "normalized": lower(strip(column)),
            "country_codes": extract_matching_words(column, "[A-Z]{3}"),
            "years": sort_array(
                extract_matching_words(column, "(?:19|20)[0-9]{2}").cast("array<int>")
            ),
        }
    )


def match(
    questions: DataFrame,
    indicators: DataFrame,
    holders: lexical.PostingsLookup | None = None,
) -> DataFrame:
    """Tag valid questions and add `hits` (up to 20 ranked indicators) and `via` (matched by text or code).

    The full question is used as a single substring pattern. If it has no match, the first extracted
    codes are tried as indicator codes, except on the socket channel. The result is materialized
    because every downstream step reads it more than once.
    """
    tagged = tag(questions)
    hit = struct("rank", "indicator_code", "indicator_name", "description")
    patterns = tagged.select(col("normalized").alias("pattern"))
    text_matches = (
        lexical.match_patterns(patterns, indicators, MAX_INDICATORS, holders)
        .join(indicators, "indicator_code")
        .groupBy(col("pattern").alias("normalized"))
        .agg(sort_array(collect_list(hit)).alias("by_text"))
    )
    code_matches = (
        tagged.filter(~_is_socket_channel())
        .select(
            "query_id",
            posexplode(F.slice("country_codes", 1, FALLBACK_CODES)).alias(
                "rank", "indicator_code"
            ),
        )
        .join(indicators, "indicator_code")
        .groupBy("query_id")
        .agg(sort_array(collect_list(hit)).alias("by_code"))
    )
    with_code_matches = tagged.join(
        force_sort_merge_join(code_matches), "query_id", "left"
    )
    matched = skew_join(
        with_code_matches, force_sort_merge_join(text_matches), ["normalized"], "left"
    ).select(
        *tagged.columns,
        coalesce("by_text", "by_code", array()).alias("hits"),
        when(isnotnull("by_text"), "text").otherwise("code").alias("via"),
    )
    return materialize(matched, "matches")


def explode_listed_indicators(matched: DataFrame) -> DataFrame:
    """Return one row per matched question and indicator listed in its context."""
    return matched.select(
        "query_id", "via", posexplode(_listed_hits()).alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.indicator_code",
        "hit.indicator_name",
        "via",
    )


def get_question_evidence(matched: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the facts for each matched question's top hits, first country codes and mentioned years.

    Each question yields at most 5 countries x 5 indicators x the number of years in the calendar.
    """
    limit = when(_is_socket_channel(), SOCKET_EVIDENCE_LIMIT).otherwise(EVIDENCE_LIMIT)
    top_indicator_codes = explode(F.slice("hits.indicator_code", 1, limit))
    exploded_hits = normalize_years(matched).withColumn(
        "indicator_code", top_indicator_codes
    )
    requested_series = exploded_hits.select(
        "query_id",
        "indicator_code",
        "years",
        posexplode(F.slice("country_codes", 1, limit)).alias("place", "country_code"),
    )
    position = row_number().over(
        Window.partitionBy("query_id").orderBy("place", "indicator_code", "year")
    )
    return _join_series_facts(requested_series, facts).select(
        "query_id", position.alias("position"), *EVIDENCE_COLUMNS
    )


def get_search_evidence(
    searches: DataFrame, hits: DataFrame, facts: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Return the facts for each search's top hits, filtered to the country codes and years in its text.

    `hits` may come from any indicator search method.
    """
    search_filters = normalize_years(tag(searches, "q")).select(
        "query_id",
        "years",
        explode(F.slice("country_codes", 1, EVIDENCE_LIMIT)).alias("country_code"),
    )
    top_hits = hits.filter(col("rank") <= EVIDENCE_LIMIT).select(
        "query_id", col("rank").alias("hit_rank"), "indicator_code"
    )
    return (
        _join_series_facts(
            materialize(search_filters.join(top_hits, "query_id"), "wanted-series"),
            facts,
        )
        .join(catalogs.countries, "country_code")
        .join(catalogs.indicators, "indicator_code")
        .select(
            "query_id",
            "hit_rank",
            "country_code",
            "country_name",
            "indicator_code",
            "indicator_name",
            "year",
            "value",
            "unit",
        )
    )


def with_prompt(matched: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the Markdown `context`, `prompt`, `citable` IDs and `evidence_rows` count to each matched question."""
    cells = [
        shortest_decimal(name) if name == "value" else col(name).cast("string")
        for name in EVIDENCE_COLUMNS
    ]
    evidence_tables = (
        get_question_evidence(matched, facts)
        .select(
            "query_id",
            struct("position", _format_table_row(cells).alias("line")).alias("row"),
        )
        .groupBy("query_id")
        .agg(
            sort_array(collect_list("row"))["line"].alias("lines"),
            count("*").alias("evidence_rows"),
        )
    )
    indicator_lines = transform(
        _listed_hits(),
        lambda hit: format_string(
            INDICATOR_LINE_TEMPLATE,
            hit["indicator_code"],
            coalesce(hit["indicator_name"], lit("None")),
            default_if_empty(hit["description"], NO_DESCRIPTION),
        ),
    )
    header = [
        _format_table_row([lit(cell) for cell in row])
        for row in (EVIDENCE_COLUMNS, ["---"] * len(EVIDENCE_COLUMNS))
    ]
    table_lines = concat(array(lit(""), lit(DATA_HEADING), *header), "lines")
    context = when(size("hits") == 0, NO_DATA_MESSAGE).otherwise(
        concat_ws("\n", lit(INDICATORS_HEADING), indicator_lines, table_lines)
    )
    return (
        matched.join(force_sort_merge_join(evidence_tables), "query_id", "left")
        .fillna({"evidence_rows": 0})
        .withColumn("context", context)
        .withColumn(
            "citable",
            transform(
                _listed_hits()["indicator_code"], lambda code: concat(lit("IND:"), code)
            ),
        )
        .withColumn("prompt", format_string(PROMPT_TEMPLATE, "context", "question"))
        .drop("lines")
    )


def resolve_countries(questions: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per question and catalog country it mentions, with `by_name` and `by_code` flags."""
    code_mentions = (
        tag(questions)
        .select("query_id", explode("country_codes").alias("country_code"))
        .join(countries, "country_code", "left_semi")
    )
    name_mentions = _match_country_names(questions, countries)
    mentions = name_mentions.withColumn("named", lit(True)).unionByName(
        code_mentions.withColumn("named", lit(False))
    )
    return mentions.groupBy("query_id", "country_code").agg(
        bool_or("named").alias("by_name"), bool_or(~col("named")).alias("by_code")
    )


def _match_country_names(questions: DataFrame, countries: DataFrame) -> DataFrame:
    """Match full country names by joining each question token to the names that start with it.

    A token is a word or a single non-word character. Matches contained in a longer match are dropped.
    """

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(f"(?s){WORD_CHARACTER}+|."), 0)

    tokenized_names = (
        countries.filter(col("country_name") != "")
        .select("country_code", tokenize(col("country_name")).alias("name"))
        .withColumns({"token": get("name", 0), "length": size("name")})
    )
    # Pad the text so every token has a predecessor. Each row keeps only enough tokens for the longest name
    # plus one on either side.
    token_spans = (
        questions.select(
            "query_id", tokenize(concat(lit(" "), "question", lit(" "))).alias("tokens")
        )
        .withColumn("reach", tokenized_names.agg(F.max("length") + 2).scalar())
        .select("*", posexplode_outer("tokens").alias("start", "token"))
        .filter("start > 0")
        .select(
            "query_id",
            "start",
            "token",
            F.slice("tokens", "start", "reach").alias("around"),
        )
    )
    prev_token = get("around", 0)
    next_token = get("around", col("length") + 1)
    has_word_boundaries = ~prev_token.rlike(WORD_CHARACTER) & ~next_token.rlike(
        WORD_CHARACTER
    )
    matches = token_spans.join(tokenized_names, "token").filter(
        (F.slice("around", 2, "length") == col("name")) & has_word_boundaries
    )

    end = col("start") + col("length")
    window = Window.partitionBy("query_id").orderBy("start")
    is_within_earlier_match = (
        F.max(end).over(window.rangeBetween(Window.unboundedPreceding, -1)) >= end
    )
    is_nested = (F.max(end).over(window) > end) | is_within_earlier_match.eqNullSafe(
        True
    )
    return (
        matches.withColumn("covered", is_nested)
        .filter(~col("covered"))
        .select("query_id", "country_code")
    )


def _join_series_facts(requested_series: DataFrame, facts: DataFrame) -> DataFrame:
    return join_facts(
        force_sort_merge_join(requested_series),
        prefilter_by_values(facts, requested_series, "indicator_code"),
    )


def _is_socket_channel() -> Column:
    return col("channel") == SOCKET_CHANNEL


def _listed_hits() -> Column:
    return F.slice("hits", 1, "listed")


def _format_table_row(cells: Sequence[Column]) -> Column:
    return concat(lit("| "), concat_ws(" | ", *cells), lit(" |"))
