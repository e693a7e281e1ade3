"""Extract and validate citation markers in replies: `[IND:code]`, `[IND:code:country:year]` and `[DOC:doc_id]`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    regexp_count,
    regexp_extract_all,
    split,
    split_part,
    when,
)

from econlake.functions.dates import to_utc_date
from econlake.operators.joins import prefilter_by_values

# The second alternative consumes the rest of the text after an unclosed marker, without capturing it.
# Otherwise, matching a text with many unclosed markers would take quadratic time.
_INDICATOR_MARKER_PATTERN = r"\[IND:([^\]]++)\]|\[IND:[^\]]*+\z"
_ANY_MARKER_PATTERN = r"\[((?:IND|DOC):[^\]]++)\]|\[(?:IND|DOC):[^\]]*+\z"


def extract_cited_codes(text: Column | str) -> Column:
    """Return the distinct contents of a text's `[IND:...]` markers, in order of first appearance."""
    return array_distinct(_extract_matches(text, _INDICATOR_MARKER_PATTERN))


def markers(text: Column | str) -> Column:
    """Return a text's distinct IND and DOC markers, without brackets, in order of first appearance."""
    return array_distinct(_extract_matches(text, _ANY_MARKER_PATTERN))


def extract_cited_reports(replies: DataFrame) -> DataFrame:
    """Return the `doc_id` of each distinct `[DOC:...]` marker in each reply."""
    doc_markers = replies.select(explode(markers("reply")).alias("marker")).filter(
        col("marker").startswith("DOC:")
    )
    return doc_markers.select(split("marker", ":", 2)[1].alias("doc_id"))


def extract(replies: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per reply and cited code with the indicator name, falling back to the code if it is unknown."""
    indicator_names = indicators.select(
        "indicator_code", "indicator_name", lit(True).alias("known")
    )
    return (
        replies.select(
            "query_id",
            posexplode(extract_cited_codes("reply")).alias("place", "indicator_code"),
        )
        .join(indicator_names, "indicator_code", "left")
        .select(
            "query_id",
            (col("place") + 1).alias("position"),
            "indicator_code",
            nvl2("known", "indicator_name", "indicator_code").alias("indicator_name"),
            isnotnull("known").alias("known"),
        )
    )


def count_daily_citations(chat_log: DataFrame) -> DataFrame:
    """Count the replies citing each code per UTC day. The log may be streaming and may contain duplicates."""
    return (
        chat_log.select(
            "query_id", "asked_at", extract_cited_codes("reply").alias("codes")
        )
        .dropDuplicates(["query_id"])
        .select("asked_at", explode("codes").alias("indicator_code"))
        .groupBy(to_utc_date("asked_at").alias("asked_on"), "indicator_code")
        .agg(count("*").alias("replies"), F.max("asked_at").alias("last_asked_at"))
    )


def audit(
    replies: DataFrame, indicators: DataFrame, facts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Assign each distinct marker in a reply a `status`: 'ok', 'no_value', 'malformed' or 'unknown'.

    Reports, indicators and facts are all keyed in marker format, so a single join validates all three.
    """
    marker = col("marker")
    mentions = (
        replies.select(
            "query_id",
            explode(_extract_matches("reply", _ANY_MARKER_PATTERN)).alias("marker"),
        )
        .groupBy("query_id", marker)
        .agg(count("*").cast("int").alias("mentions"))
    )

    def build_markers(
        df: DataFrame, prefix: str, key_cols: list[str], has_value: Column = lit(True)
    ) -> DataFrame:
        return df.select(
            concat_ws(":", lit(prefix), *key_cols).alias("marker"),
            has_value.alias("has_value"),
        )

    colon_count = regexp_count(marker, lit(":"))
    cited_codes = mentions.filter(colon_count == 3).select(
        split_part(marker, lit(":"), lit(2)).alias("indicator_code")
    )
    cited_facts = prefilter_by_values(facts, cited_codes, "indicator_code")
    fact_markers = build_markers(
        cited_facts,
        "IND",
        ["indicator_code", "country_code", "year"],
        isnotnull("value"),
    )
    known_markers = (
        build_markers(
            reports.filter(isnotnull("doc_id")).select("doc_id").distinct(),
            "DOC",
            ["doc_id"],
        )
        .unionByName(
            build_markers(indicators, "IND", ["indicator_code"]).filter(
                colon_count == 1
            )
        )
        .unionByName(fact_markers.filter(colon_count == 3))
    )
    status = (
        when(col("has_value"), "ok")
        .when(isnotnull("has_value"), "no_value")
        .when(marker.startswith("IND") & ~colon_count.isin(1, 3), "malformed")
        .otherwise("unknown")
    )
    kind_and_ref = split(marker, ":", 2)
    return mentions.join(known_markers, "marker", "left").select(
        "query_id",
        kind_and_ref[0].alias("kind"),
        kind_and_ref[1].alias("ref"),
        "mentions",
        status.alias("status"),
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")
