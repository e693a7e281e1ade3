"""Gold star schema: one fact table with country, indicator and date dimensions."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, make_date, pmod, when

from econlake.functions.keys import surrogate_key
from econlake.functions.text import parse_boolean
from econlake.operators import silver
from econlake.operators.joins import prefilter_by_values
from econlake.operators.ranking import first_per_group

FIRST_YEAR = 1950
LAST_YEAR = 2030


class Catalogs(NamedTuple):
    """Curated country and indicator reference tables, each with one row per code."""

    countries: DataFrame
    indicators: DataFrame

    def limited_to(
        self,
        countries: Sequence[str] | None = None,
        indicators: Sequence[str] | None = None,
    ) -> "Catalogs":
        """Filter the catalogs by code. None keeps all rows, an empty list keeps none, and unknown codes are ignored."""
        return Catalogs(
            filter_by_codes(self.countries, "country_code", countries),
            filter_by_codes(self.indicators, "indicator_code", indicators),
        )

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Keep rows whose country and indicator codes both match the catalogs exactly."""
        return (
            df.join(self.countries.select("country_code"), "country_code")
            .join(self.indicators.select("indicator_code"), "indicator_code")
            .select(df.columns)
        )

    def mark_known(self, df: DataFrame) -> DataFrame:
        """Add the `known_country` and `known_indicator` flags. A null code counts as unknown."""
        countries = self.countries.select(
            "country_code", lit(True).alias("known_country")
        )
        indicators = self.indicators.select(
            "indicator_code", lit(True).alias("known_indicator")
        )
        flagged = df.join(countries, "country_code", "left").join(
            indicators, "indicator_code", "left"
        )
        return flagged.fillna(False, ["known_country", "known_indicator"])


class Star(NamedTuple):
    """The four Gold tables, named as in the serving layer, with dimensions first."""

    dim_countries: DataFrame
    dim_indicators: DataFrame
    dim_dates: DataFrame
    fact_economic_indicators: DataFrame

    def facts(self) -> DataFrame:
        """Return the facts with surrogate keys resolved to codes and years, as the serving operators expect."""
        return self.resolved(self.fact_economic_indicators).select(
            *silver.FIGURE_KEY, "value", "source"
        )

    def resolved(self, df: DataFrame) -> DataFrame:
        """Join the dimensions on their surrogate keys to add `year`, `country_code` and `indicator_code`."""
        return (
            df.join(
                self.dim_dates.select("date_key", col("year").cast("int")), "date_key"
            )
            .join(
                self.dim_countries.select("country_key", "country_code"), "country_key"
            )
            .join(
                self.dim_indicators.select("indicator_key", "indicator_code"),
                "indicator_key",
            )
        )

    def narrowed_for(self, requested: DataFrame) -> "Star":
        """Prefilter the fact table by the requested `indicator_code` values, skipping most but not all other facts."""
        keys = requested.select(surrogate_key("indicator_code").alias("indicator_key"))
        return self._replace(
            fact_economic_indicators=prefilter_by_values(
                self.fact_economic_indicators, keys, "indicator_key"
            )
        )

    def latest_values(self) -> DataFrame:
        """Return the latest year's fact for each indicator and country, even if its value is null."""
        facts_with_year = self.fact_economic_indicators.join(self.dim_dates, "date_key")
        latest = first_per_group(
            facts_with_year, ["indicator_key", "country_key"], [desc("year"), "source"]
        )
        return latest.select(
            "indicator_key", "country_key", "date_key", "year", "value", "source"
        )


def filter_by_codes(
    catalog: DataFrame, column: str, codes: Sequence[str] | None
) -> DataFrame:
    """Return the catalog rows matching `codes`, or all rows if `codes` is None."""
    return catalog if codes is None else catalog.filter(col(column).isin(list(codes)))


def is_in_calendar() -> Column:
    """Check whether `year` is within the range of the date dimension."""
    return col("year").between(FIRST_YEAR, LAST_YEAR)


def decade() -> Column:
    """Round `year` down to the start of its decade."""
    return (col("year") - pmod("year", lit(10))).alias("decade")


def surrogate_keys() -> list[Column]:
    """Return a fact's three surrogate keys. They are hashes of the natural keys, so no dimension join is needed."""
    return [
        surrogate_key("indicator_code").alias("indicator_key"),
        surrogate_key("country_code").alias("country_key"),
        surrogate_key("year").alias("date_key"),
    ]


def dim_countries(catalog: DataFrame) -> DataFrame:
    """Build the country dimension by adding a surrogate key to the catalog and parsing its boolean flags."""
    flags = {name: parse_boolean(name) for name in ("is_asean", "is_primary")}
    return catalog.withColumns(flags).select(
        surrogate_key("country_code").alias("country_key"), "*"
    )


def dim_indicators(catalog: DataFrame) -> DataFrame:
    """Build the indicator dimension by adding a surrogate key to the catalog."""
    return catalog.select(surrogate_key("indicator_code").alias("indicator_key"), "*")


def dim_dates(spark: SparkSession) -> DataFrame:
    """Build the date dimension, with one row per year from FIRST_YEAR to LAST_YEAR."""
    years = spark.range(FIRST_YEAR, LAST_YEAR + 1, numPartitions=1).select(
        col("id").cast("int").alias("year")
    )
    return years.select(
        surrogate_key("year").alias("date_key"),
        "year",
        decade(),
        when(col("year") < 2000, 20).otherwise(21).alias("century"),
        *_period_bounds(),
    )


def build_current_facts(bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return the current observation for each catalogued series and calendar year, keyed by codes and year.

    Repeated loads are deduplicated map-side before the catalog joins. This leaves at most one row
    per series and calendar year, regardless of how many duplicates Bronze contains.
    """
    return catalogs.keep_known(silver.newest_per_figure(_get_fact_candidates(bronze)))


def build_latest_facts(bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return the latest year's fact for each catalogued series, directly from Bronze in a single shuffle."""
    return catalogs.keep_known(silver.latest_per_series(_get_fact_candidates(bronze)))


def build(bronze: DataFrame, catalogs: Catalogs, loaded_at: datetime) -> Star:
    """Build the star schema from Bronze, dropping rows with an unknown country, indicator or year."""
    return build_from_silver(
        silver.newest_per_figure(_get_fact_candidates(bronze)), catalogs, loaded_at
    )


def build_from_silver(
    silver_rows: DataFrame, catalogs: Catalogs, loaded_at: datetime
) -> Star:
    """Like `build`, for observations that are already cleaned and deduplicated."""
    facts = catalogs.keep_known(silver_rows.filter(is_in_calendar()))
    return Star(
        dim_countries(catalogs.countries),
        dim_indicators(catalogs.indicators),
        dim_dates(silver_rows.sparkSession),
        facts.select(
            *surrogate_keys(), "value", "source", lit(loaded_at).alias("loaded_at")
        ),
    )


def source_facts(bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return each source's current observations with period bounds. `in_star` flags the rows that `build` keeps."""
    return catalogs.keep_known(
        silver.get_latest_per_source(_get_fact_candidates(bronze))
    ).select(
        *surrogate_keys(),
        col("source").alias("source_system"),
        *_period_bounds(),
        "value",
        "ingested_at",
        col("is_current").alias("in_star"),
    )


def count_facts_per_year(facts: DataFrame) -> DataFrame:
    """Return the date dimension with each year's fact count as `fact_rows`."""
    dates = dim_dates(facts.sparkSession)
    yearly_counts = dates.join(facts.groupBy("year").count(), "year", "left")
    return yearly_counts.select(
        *dates.columns, coalesce("count", lit(0)).alias("fact_rows")
    )


def _get_fact_candidates(bronze: DataFrame) -> DataFrame:
    return silver.clean(bronze.filter(is_in_calendar())).drop(*silver.NAME_COLUMNS)


def _period_bounds() -> list[Column]:
    return [
        make_date("year", lit(1), lit(1)).alias("period_start"),
        make_date("year", lit(12), lit(31)).alias("period_end"),
    ]
