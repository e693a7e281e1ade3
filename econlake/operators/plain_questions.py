"""Extract countries, indicators and year ranges from natural-language questions, and look up the matching figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    exists,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    rlike,
    row_number,
    size,
    split,
    struct,
    when,
)

from econlake.functions.text import extract_unaccented_terms
from econlake.operators import questions, spellings
from econlake.operators.joins import prefilter_by_values, skew_join
from econlake.operators.ranking import top_n_per_group
from econlake.operators.silver import FIGURE_KEY, SERIES_KEY
from econlake.operators.star import Catalogs
from econlake.session import materialize

# A single year after one of these words starts an open-ended range.
PERIOD_START_WORDS = ("since", "after")


def parse_questions(questions_df: DataFrame) -> DataFrame:
    """Parse each question into normalized `words`, candidate `codes`, and a `period` from `start_year` to `end_year`.

    The period spans the earliest to the latest year mentioned, and a null bound is open-ended. The
    result is materialized because every downstream step reads it.
    """
    tagged = questions.tag(questions_df).withColumn(
        "words", extract_unaccented_terms("question")
    )
    start_year = array_min("years")
    padded_text = concat_ws(" ", lit(""), "words", lit(""))
    is_open_ended = (size("years") == 1) & rlike(
        padded_text,
        format_string(f" (?:{'|'.join(PERIOD_START_WORDS)}) %s ", start_year),
    )
    period = struct(
        start_year.alias("start_year"),
        when(~is_open_ended, array_max("years")).alias("end_year"),
    )
    parsed = tagged.select(
        "query_id", "words", col("country_codes").alias("codes"), period.alias("period")
    )
    return materialize(parsed, "parsed-questions")


def figures(
    questions_df: DataFrame,
    facts: DataFrame,
    catalogs: Catalogs,
    breadth: int = questions.EVIDENCE_LIMIT,
) -> DataFrame:
    """Return the facts each question asks for, latest year first, for its first `breadth` indicators with data.

    Countries match by code or by fuzzy name match. Indicators match by an alias: a code of three uppercase
    letters, or the name up to the first comma or parenthesis. Many indicators share an alias, so the
    first ones with data are computed once per alias, country and period rather than per question.
    """
    parsed = parse_questions(questions_df)
    aliases = materialize(
        _build_indicator_aliases(catalogs.indicators), "indicator-aliases"
    )
    fuzzy_matches = spellings.match_countries(parsed, catalogs.countries).drop(
        "distance"
    )
    countries = fuzzy_matches.union(
        parsed.select("query_id", explode("codes"))
    ).distinct()
    countries = countries.join(catalogs.countries, "country_code", "left_semi")
    country_periods = materialize(
        countries.join(parsed.select("query_id", "period"), "query_id"),
        "asked-countries",
    )

    topic_key = ["alias", "country_code", "period"]
    topics = materialize(
        _match_aliases(parsed, aliases).join(country_periods, "query_id"),
        "asked-topics",
    )
    matched_aliases = aliases.join(topics, "alias", "left_semi")
    series = matched_aliases.join(
        topics.select("alias", "country_code").distinct(), "alias"
    )
    relevant_facts = prefilter_by_values(facts, matched_aliases, "indicator_code").join(
        series, list(SERIES_KEY), "left_semi"
    )
    relevant_facts = materialize(
        relevant_facts.select(*FIGURE_KEY, "value"), "asked-facts"
    )

    series_years = (
        relevant_facts.groupBy(*SERIES_KEY)
        .agg(collect_list("year").alias("years"))
        .join(matched_aliases, "indicator_code")
    )
    topic_series = (
        topics.select(topic_key)
        .distinct()
        .join(series_years, ["alias", "country_code"])
    )
    top_per_topic = top_n_per_group(
        topic_series.filter(exists("years", _is_in_period)),
        topic_key,
        ["indicator_code"],
        breadth,
    )
    candidates = (
        skew_join(topics, top_per_topic, topic_key)
        .select("query_id", "indicator_code")
        .distinct()
    )
    selected_series = top_n_per_group(
        candidates, ["query_id"], ["indicator_code"], breadth
    ).join(country_periods, "query_id")

    window = Window.partitionBy("query_id").orderBy(
        desc("year"), "indicator_code", "country_code"
    )
    return (
        selected_series.join(relevant_facts, list(SERIES_KEY))
        .filter(_is_in_period(col("year")))
        .join(catalogs.indicators.select("indicator_code", "unit"), "indicator_code")
        .select(
            "query_id",
            row_number().over(window).alias("position"),
            "period.*",
            *FIGURE_KEY,
            "value",
            "unit",
        )
    )


def _build_indicator_aliases(indicators: DataFrame) -> DataFrame:
    """Return one row per indicator and alias. Codes are uppercase and names are lowercased, so they never collide."""
    name = concat_ws(
        " ", extract_unaccented_terms(regexp_extract("indicator_name", r"\A[^,(]*", 0))
    )
    code = regexp_extract("indicator_code", r"\A[A-Z]{3}\z", 0)
    alias_arrays = indicators.select(
        "indicator_code", array(name, code).alias("aliases")
    )
    return alias_arrays.select(
        "indicator_code", explode_outer("aliases").alias("alias")
    ).filter(col("alias") != "")


def _match_aliases(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find the aliases in each question. At each word, only the lengths of aliases starting with it are tried."""
    tokens = split("alias", " ")
    first_words = aliases.select(
        get(tokens, 0).alias("word"), size(tokens).alias("length")
    ).distinct()
    max_length = first_words.agg(F.max("length")).first()[0] or 1
    phrases = (
        parsed.select("query_id", "words", posexplode("words").alias("place", "word"))
        .select(
            "query_id",
            "word",
            F.slice("words", col("place") + 1, max_length).alias("following"),
        )
        .join(first_words, "word")
        .select(
            "query_id", concat_ws(" ", F.slice("following", 1, "length")).alias("alias")
        )
    )
    return (
        phrases.union(parsed.select("query_id", explode("codes")))
        .join(aliases, "alias", "left_semi")
        .distinct()
    )


def _is_in_period(year: Column) -> Column:
    return year.between(
        coalesce("period.start_year", year), coalesce("period.end_year", year)
    )
