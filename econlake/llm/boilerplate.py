"""Remove boilerplate lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from econlake.functions.text import strip
from econlake.llm.frames import broadcast_if_small, pack_rows, unpack_rows
from econlake.llm.text import digest, let
from econlake.operators.joins import skew_join
from econlake.session import materialize

# Captures the URL host (RFC 3986): after the scheme and any userinfo, before any port, path, query or fragment.
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without a leading `www.` or trailing dot. Returns null if the URL has no host."""
    return nullif(
        regexp_replace(lower(regexp_extract(url, HOST_PATTERN, 1)), r"^www\.|\.$", ""),
        lit(""),
    )


def drop_boilerplate(
    pages: DataFrame, max_share: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove from each page (`url`, `text`) the lines found on more than `max_share` of its host's pages.

    Adds `host`, `n_lines` and `n_dropped`, and replaces `text`. Lines are counted once per page and
    compared ignoring surrounding whitespace. A line must also appear on at least `min_pages` pages, so
    that small sites do not lose all their content. Other lines, including blank ones, are unchanged.

    Every row counts as a page, including duplicates and rows with null text, which stays null. Pages
    without a host are left unchanged. Texts are never truncated, empty input gives empty output,
    and an output column replaces an input column of the same name. The input is read three times,
    so materialize it first if it is expensive to compute.
    """
    if not 0 <= max_share <= 1:
        raise ValueError("max_share must be from 0 to 1")
    keyed_pages = pack_rows(
        pages, host=extract_host("url"), text=col("text")
    ).withColumn("page", digest("host", "text"))
    pages_with_host = keyed_pages.filter(col("host").isNotNull())
    lines = pages_with_host.select(
        "host", "page", posexplode_outer(_hash_lines()).alias("place", "line")
    )
    boilerplate_lines = lines.join(
        broadcast_if_small(_find_frequent_lines(pages_with_host, max_share, min_pages)),
        ["host", "line"],
        "left_semi",
    )
    positions_by_page = materialize(
        boilerplate_lines.groupBy("page").agg(collect_set("place").alias("places")),
        "boilerplate-places",
    )

    drop_positions = coalesce("places", array())

    def remove_boilerplate_lines(all_lines: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), drop_positions
        )
        return array_join(
            transform(keep_positions, lambda position: all_lines[position]), "\n"
        )

    return unpack_rows(
        keyed_pages.join(broadcast_if_small(positions_by_page), "page", "left"),
        "host",
        text=when(
            size(drop_positions) > 0, let(split("text", "\n"), remove_boilerplate_lines)
        ).otherwise(col("text")),
        n_lines=when(col("text") != "", size(split("text", "\n")))
        .otherwise(0)
        .cast("long"),
        n_dropped=size(drop_positions).cast("long"),
    )


def _find_frequent_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the (`host`, `line`) pairs that are frequent enough to count as boilerplate.

    Both counts use map-side aggregation, so a hot host or line shuffles only one row per task.
    """
    page_counts = pages.groupBy("host").agg(count("*").alias("host_pages"))
    lines = pages.select(
        "host", explode_outer(array_distinct(_hash_lines())).alias("line")
    ).dropna()
    line_counts = (
        lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    frequent_lines = skew_join(line_counts, page_counts, ["host"]).filter(
        col("count") / col("host_pages") > max_share
    )
    return materialize(frequent_lines.select("host", "line"), "boilerplate-lines")


def _hash_lines() -> Column:
    """Hash each stripped line of `text`, using null for blank lines."""
    stripped = transform(split("text", "\n"), lambda line: strip(line))
    return transform(stripped, lambda line: when(line != "", xxhash64(line)))
