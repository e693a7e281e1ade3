"""Parse raw API records into Bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from econlake import schemas
from econlake.functions import json
from econlake.functions.text import null_to_empty, strip
from econlake.operators.validation import first_failed_rule, all_not_null

SERIES_SOURCE = "indicator_api"
REPORTS_SOURCE = "documents_api"

# Record schemas of the two upstream APIs. Scalars are read as strings so a malformed value affects only its field.
SERIES_KEYS = ("countryiso3code", "country", "indicator", "date", "value")
SERIES_RECORD = (
    "countryiso3code string, country struct<value:string>, indicator struct<id:string,value:string>, "
    "date string, value string"
)
LISTING_ENTRY = (
    "id string, docna string, display_title string, abstract string, docdt string, docty string, "
    "pdfurl string, txturl string, count string, theme string, lang string"
)

_YEAR_PATTERN = r"\A[0-9]{1,4}\z"
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def observations(records: DataFrame) -> DataFrame:
    """Parse series records into observations.

    Invalid records get a rejection `reason` and keep their raw JSON in `record`. Both columns are
    null for valid records.
    """
    raw = col("raw")
    value = when(raw["value"].rlike(_NUMBER_PATTERN), raw["value"].try_cast("double"))
    rejection_reason = first_failed_rule(
        not_object=json.is_object("record"),
        bad_date=isnotnull("year"),
        bad_value=raw["value"].isNull() | (F.abs("value") < float("inf")),
        missing_field=all_not_null(schemas.REQUIRED_OBSERVATION_COLUMNS),
    )
    fields = {
        "country_code": null_to_empty(raw["countryiso3code"]),
        "country_name": null_to_empty(raw["country"]["value"]),
        "indicator_code": null_to_empty(raw["indicator"]["id"]),
        "indicator_name": null_to_empty(raw["indicator"]["value"]),
        "year": when(raw["date"].rlike(_YEAR_PATTERN), raw["date"].try_cast("int")),
        "value": value,
        "ingested_at": col("fetched_at"),
        "source": lit(SERIES_SOURCE),
    }
    return (
        records.withColumn("raw", json.parse_json_once("record", SERIES_RECORD))
        .withColumns(fields)
        .withColumn("reason", rejection_reason)
        .withColumn("record", when(isnotnull("reason"), col("record")))
        .select(schemas.SERIES_RECORDS.names)
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `observations`, with their source position, rejection reason and raw record."""
    return parsed_df.filter(isnotnull("reason")).select(
        "fetch_id", "page", "record_index", "reason", "record"
    )


def reports(entries: DataFrame) -> DataFrame:
    """Parse listing entries into report metadata. Invalid entries get a `reason` and keep their raw `entry`."""
    raw = col("raw")
    has_titles = from_json("entry", "docna map<string,string>")["docna"].isNotNull()
    fields = {
        "doc_id": null_to_empty(raw["id"]),
        "title": coalesce(
            when(has_titles, _extract_first_title(raw["docna"])),
            null_to_empty(raw["display_title"]),
        ),
        "abstract": null_to_empty(raw["abstract"]),
        "display_date": raw["docdt"],
        "doc_type": null_to_empty(raw["docty"]),
        "pdf_url": null_to_empty(raw["pdfurl"]),
        "txt_url": null_to_empty(raw["txturl"]),
        "countries": array_remove(array(null_to_empty(raw["count"])), ""),
        "topics": array_remove(
            transform(split(null_to_empty(raw["theme"]), ","), strip), ""
        ),
        "language": null_to_empty(raw["lang"]),
        "ingested_at": col("fetched_at"),
        "source": lit(REPORTS_SOURCE),
    }
    rejection_reason = first_failed_rule(
        not_object=col("is_object"),
        missing_field=all_not_null(schemas.REQUIRED_REPORT_COLUMNS),
    )
    return (
        entries.withColumn("raw", json.parse_json_once("entry", LISTING_ENTRY))
        .withColumns(fields)
        .withColumn("reason", rejection_reason)
        .withColumn("entry", when(isnotnull("reason"), col("entry")))
        .select("fetch_id", "page", "entry_key", *fields, "reason", "entry")
    )


def extract_report_id() -> Column:
    """Return a listing entry's report ID, or null if it is missing or the entry is not a JSON object."""
    return when(col("is_object"), from_json("entry", "id string")["id"])


def _extract_first_title(titles: Column) -> Column:
    """Return the first non-empty title in a JSON object, in numeric key order. Non-numeric keys sort as 0."""

    def to_sortable_title(member: Column, index: Column) -> Column:
        digits = regexp_extract(member["key"], r"\A0*+([0-9]*+)\z", 1)
        nested_title = when(
            json.is_object(member["value"]),
            from_json(member["value"], "docna string")["docna"],
        )
        title = coalesce(json.unquote(member["value"]), nested_title)
        return struct(
            length(digits).alias("width"),
            digits.alias("digits"),
            index.alias("place"),
            title.alias("title"),
        )

    candidates = transform(json.members(titles), to_sortable_title)
    return array_min(F.filter(candidates, lambda x: x["title"] != ""))["title"]
