"""Build prompts that ground a question in report passages and warehouse figures retrieved by semantic search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from econlake.functions.text import default_if_empty, shortest_decimal
from econlake.operators import questions, reports, search
from econlake.operators.ranking import first_per_group
from econlake.operators.star import Catalogs

# Each figure and passage is prefixed with its citation marker.
FIGURES_HEADING, FIGURE_LINE = "### Figures", "- [%s] %s, %s, %d: %s (unit: %s)"
PASSAGES_HEADING, PASSAGE = "### Report Passages", "#### [%s] %s\n%s\n"


def get_citable_passages(chunks: DataFrame, current_reports: DataFrame) -> DataFrame:
    """Return the non-empty chunks of known reports, with the report title. Chunk ids are not deduplicated."""
    return reports.enrich_chunks(chunks, current_reports).filter(
        col("has_report") & (col("text") != "")
    )


def with_prompt(
    searches: DataFrame,
    vectors: DataFrame,
    passages: DataFrame,
    facts: DataFrame,
    catalogs: Catalogs,
) -> DataFrame:
    """Return each valid search's nearest `chunk_ids`, `context`, `prompt` and `citable` citation markers.

    The collected arrays are bounded: a search has at most 50 passages, and figures for at most
    five indicators and five countries per calendar year.
    """
    context_figures, context_passages = (
        coalesce(name, array()) for name in ("figures", "quoted")
    )
    context = concat_ws(
        "\n",
        concat(array(lit(FIGURES_HEADING)), "figures.shown"),
        concat(array(lit(PASSAGES_HEADING)), "quoted.shown"),
    )
    return (
        searches.join(
            _collect_context_figures(searches, vectors, facts, catalogs),
            "query_id",
            "left",
        )
        .join(
            _retrieve_nearest_passages(searches, vectors, passages), "query_id", "left"
        )
        .withColumn("context", default_if_empty(context, questions.NO_DATA_MESSAGE))
        .select(
            "query_id",
            context_passages["chunk_id"].alias("chunk_ids"),
            "context",
            format_string(questions.PROMPT_TEMPLATE, "context", "q").alias("prompt"),
            concat(context_figures["marker"], context_passages["marker"]).alias(
                "citable"
            ),
        )
    )


def _collect_context_figures(
    searches: DataFrame, vectors: DataFrame, facts: DataFrame, catalogs: Catalogs
) -> DataFrame:
    hits = search.hybrid(searches, vectors, catalogs.indicators)
    evidence = questions.get_search_evidence(searches, hits, facts, catalogs).filter(
        isnotnull("value")
    )
    marker = concat_ws(":", lit("IND"), "indicator_code", "country_code", "year")
    names = (
        coalesce(f"{dimension}_name", f"{dimension}_code")
        for dimension in ("country", "indicator")
    )
    formatted = format_string(
        FIGURE_LINE,
        marker,
        *names,
        "year",
        shortest_decimal("value"),
        default_if_empty("unit", "N/A"),
    )
    figure = struct(
        -col("year"),
        "indicator_code",
        "country_code",
        marker.alias("marker"),
        formatted.alias("shown"),
    )
    query_figures = evidence.select("query_id", figure.alias("figure"))
    return query_figures.groupBy("query_id").agg(
        sort_array(collect_list("figure")).alias("figures")
    )


def _retrieve_nearest_passages(
    searches: DataFrame, vectors: DataFrame, passages: DataFrame
) -> DataFrame:
    """Retrieve the nearest passages by id first, so only the hits' texts are shuffled and deduplicated."""
    hits = search.find_nearest_chunks(
        searches, vectors.join(passages, col("ref_id") == col("chunk_id"), "left_semi")
    )
    hits_with_text = hits.withColumnRenamed("rank", "place").join(passages, "chunk_id")
    deduplicated = first_per_group(
        hits_with_text, ["query_id", "place"], ["doc_id", "text"]
    )
    marker = concat(lit("DOC:"), "doc_id")
    formatted = format_string(
        PASSAGE, marker, default_if_empty("title", "Untitled"), "text"
    )
    passage = struct(
        "place", "chunk_id", marker.alias("marker"), formatted.alias("shown")
    )
    return deduplicated.groupBy("query_id").agg(
        sort_array(collect_list(passage)).alias("quoted")
    )
