"""Deduplicate reports, attach their downloaded text and compute topic trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
    year,
)

from econlake import schemas
from econlake.functions.dates import parse_date_prefix
from econlake.functions.text import is_not_blank, null_to_empty
from econlake.operators.joins import skew_join
from econlake.operators.ranking import first_per_group

CITATION_FIELDS = ("title", "doc_type", "display_date", "countries", "pdf_url")
# The HTTP statuses Not Found and Gone.
GONE_STATUSES = (404, 410)


def current(bronze: DataFrame) -> DataFrame:
    """Return the latest Bronze row per non-empty `doc_id`, with `published_on` and its count of `bronze_rows`.

    Ties are broken by the remaining columns in ascending order, so the result does not depend on row order.
    """
    value_columns = [
        name for name in schemas.REPORTS.names if name not in ("doc_id", "source")
    ]
    sort_key = struct((-unix_micros("ingested_at")).alias("age"), *value_columns)
    return (
        bronze.filter(col("doc_id") != "")
        .groupBy("doc_id")
        .agg(F.min(sort_key).alias("newest"), count("*").alias("bronze_rows"))
        .select("doc_id", "newest.*", "bronze_rows")
        .select(
            "doc_id",
            "title",
            "abstract",
            "display_date",
            parse_date_prefix("display_date").alias("published_on"),
            "doc_type",
            "pdf_url",
            "txt_url",
            "countries",
            "topics",
            "language",
            "ingested_at",
            "bronze_rows",
        )
    )


def is_valid_download() -> Column:
    """Return whether a download succeeded and has a non-blank body."""
    return col("status").eqNullSafe(200) & is_not_blank("body")


def newest_editions(downloads: DataFrame) -> DataFrame:
    """Return the latest valid download per URL, breaking ties by `body` in descending order."""
    return first_per_group(
        downloads.filter(is_valid_download()),
        ["txt_url"],
        [desc("fetched_at"), desc("body")],
    )


def with_text(reports: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each report's latest valid download as `text`, with the reason in `outcome` if there is none.

    A later failure never overrides an earlier valid download.
    """
    valid_download = when(is_valid_download(), struct("fetched_at", "body"))
    per_url = (
        downloads.filter(col("txt_url") != "")
        .groupBy("txt_url")
        .agg(
            F.max(valid_download)["body"].alias("text"),
            bool_or(is_valid_download()).alias("downloaded"),
            bool_or(col("status").eqNullSafe(200)).alias("answered"),
        )
    )
    outcome = (
        when(null_to_empty("txt_url") == "", "no_url")
        .when(col("downloaded"), "ok")
        .when(isnull("answered"), "not_fetched")
        .when(col("answered"), "blank")
        .otherwise("failed")
    )
    return skew_join(reports, per_url, ["txt_url"], "left").select(
        "doc_id",
        "txt_url",
        outcome.alias("outcome"),
        "text",
        length("text").alias("char_count"),
    )


def find_gone_reports(reports: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the `doc_id` of reports whose latest downloads all returned 404 or 410, regardless of earlier ones."""
    may_exist = ~col("status").isin(*GONE_STATUSES).eqNullSafe(True)
    latest = F.max(struct("fetched_at", may_exist.alias("may_exist"))).alias("newest")
    gone_urls = (
        downloads.filter(col("txt_url") != "")
        .groupBy("txt_url")
        .agg(latest)
        .filter("NOT newest.may_exist")
    )
    return skew_join(reports, gone_urls, ["txt_url"], "left_semi").select("doc_id")


def enrich_chunks(chunks: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the report fields needed to filter and cite each chunk; `has_report` is false for orphaned chunks."""
    report_metadata = reports.select(
        "doc_id", lit(True).alias("has_report"), *CITATION_FIELDS
    )
    joined = skew_join(chunks, report_metadata, ["doc_id"], "left").fillna(
        {"has_report": False}
    )
    return joined.select(
        "chunk_id", "doc_id", "chunk_index", "text", "has_report", *CITATION_FIELDS
    )


def compute_topic_trends(reports: DataFrame) -> DataFrame:
    """Count dated reports by country, year and topic, with each topic's share of the country-year total."""
    # Every report also counts under a null topic, which gives the totals in the same aggregation.
    topics_and_total = array_append(_clean_labels("topics"), lit(None).cast("string"))
    counts = (
        reports.filter(isnotnull("published_on"))
        .withColumn("country", explode(_clean_labels("countries")))
        .withColumn("topic", explode(topics_and_total))
        .groupBy("country", year("published_on").alias("year"), "topic")
        .agg(count("*").alias("reports"))
    )
    totals = counts.filter(isnull("topic")).select(
        "country", "year", col("reports").alias("total")
    )
    return (
        counts.filter(isnotnull("topic"))
        .join(totals, ["country", "year"])
        .select(
            "country",
            "year",
            "topic",
            "reports",
            (col("reports") / col("total")).alias("share"),
        )
    )


def _clean_labels(column: str) -> Column:
    return array_distinct(
        F.filter(coalesce(column, array()), lambda label: label != "")
    )
