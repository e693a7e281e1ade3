import math
import random

import pytest

from econlake import schemas
from econlake.operators import comparisons, forecast, series
from tests.support import frame, rows

FACT_SCHEMA = "country_code string, indicator_code string, year int, value double"


def make_facts(spark, **values_by_code: dict):
    records = [
        ("AAA", code, *point)
        for code, values in values_by_code.items()
        for point in values.items()
    ]
    return frame(spark, FACT_SCHEMA, records)


def test_growth_is_null_across_gaps_and_for_zero_denominator(spark):
    facts = make_facts(
        spark, A={2000: 0.0, 2001: -2.0, 2002: -1.0, 2003: None, 2005: 6.0, 2010: None}
    )
    assert rows(
        series.compute_yearly_growth(facts),
        "year",
        "yearly_change",
        "growth_pct",
        "mean_5y",
    ) == [
        (2000, None, None, 0.0),
        (2001, -2.0, None, -1.0),
        (2002, 1.0, 50.0, -1.0),
        (2003, None, None, -1.0),
        (2005, None, None, 1.0),
        (2010, None, None, None),
    ]


def test_null_values_and_missing_years_both_count_as_gaps(spark):
    facts = make_facts(
        spark,
        A={1999: None, 2000: 1.0, 2001: None, 2003: 7.0, 2009: None},
        B={2000: None},
        C={2000: 5.0},
    )
    assert [row[1:] for row in rows(series.compute_coverage(facts))] == [
        ("A", 5, 2, 2000, 2003, 7.0, 2, 2),
        ("B", 1, 0, None, None, None, None, None),
        ("C", 1, 1, 2000, 2000, 5.0, 0, 0),
    ]
    assert [row[1:] for row in rows(series.interpolate_gaps(facts))] == [
        ("A", 2000, 1.0, False),
        ("A", 2001, 3.0, True),
        ("A", 2002, 5.0, True),
        ("A", 2003, 7.0, False),
        ("C", 2000, 5.0, False),
    ]


def test_correlation_is_null_for_constant_series(spark):
    rising = {2000: 1.0, 2001: 2.0, 2002: 4.0}
    falling = {year: -3 * value for year, value in rising.items()}
    facts = make_facts(
        spark,
        GVO=rising,
        DOWN=falling,
        FLAT=dict.fromkeys(rising, 0.1),
        SHORT=rising | {2002: None},
    )
    assert rows(comparisons.compute_headline_correlations(facts)) == [
        ("GVO", "DOWN", 3, 1, pytest.approx(-1)),
        ("GVO", "FLAT", 3, 1, None),
    ]


def test_ties_share_rank_and_pivot_fills_missing_countries_with_null(spark):
    values = {"AAA": 1.0, "BBB": 4.0, "CCC": 4.0, "DDD": 2.0, "EEE": None}
    facts = frame(
        spark, FACT_SCHEMA, [(code, "A", 2000, value) for code, value in values.items()]
    )
    countries = frame(
        spark,
        schemas.DIM_COUNTRIES,
        [{"country_code": code, "is_primary": True} for code in ("FFF", "EEE", "DDD")],
    )
    ranked = rows(
        comparisons.rank_countries(facts, countries),
        "country_code",
        "rank",
        "median_value",
        "primary_value",
    )
    assert ranked == [
        ("AAA", 4, 3.0, 2.0),
        ("BBB", 1, 3.0, 2.0),
        ("CCC", 1, 3.0, 2.0),
        ("DDD", 3, 3.0, 2.0),
    ]
    assert rows(comparisons.pivot_by_country(facts, countries)) == [
        ("A", 2000, ["DDD", "EEE", "FFF"], [2.0, None, None], 1)
    ]


def test_holdout_values_do_not_leak_into_predictions(spark):
    rng = random.Random(1)
    original = {
        f"I{n}": {
            year: 1.05 ** (year - 2000) * rng.gauss(100, 1)
            for year in range(2000, 2012)
        }
        for n in range(60)
    }
    altered = {code: values | {2011: -1e6} for code, values in original.items()}
    original_predictions, altered_predictions = (
        rows(
            forecast.forecast(make_facts(spark, **data)), "indicator_code", "predicted"
        )
        for data in (original, altered)
    )
    assert original_predictions == altered_predictions


def test_forecasts_are_finite_and_robust_to_outliers(spark):
    years = range(2000, 2012)
    steady = {year: 1.1 ** (year - 2000) for year in years}
    facts = make_facts(
        spark,
        SPIKED=steady | {2010: steady[2010] * 1000},
        ZERO=dict.fromkeys(years, 0.0),
        HUGE={year: (-1) ** year * 1.7e308 for year in years},
        SOARING={year: 10.0 ** (28 * (year - 2000)) for year in years},
        SHORT={year: 1.0 if year < 2007 else None for year in years},
    )
    results = {
        code: estimates
        for code, *estimates in rows(
            forecast.forecast(facts), "indicator_code", "predicted", "forecast"
        )
    }
    assert set(results) == {"SPIKED", "ZERO", "HUGE", "SOARING"}
    assert all(
        math.isfinite(value) for estimates in results.values() for value in estimates
    )
    assert results["SPIKED"][0] == pytest.approx(steady[2011], rel=0.2)
    assert rows(forecast.forecast(facts.filter("indicator_code = 'SHORT'"))) == []


def test_forecast_uses_oldest_values_of_long_series(spark):
    def run_forecast(early_growth: float):
        values = {
            year: (1.02 if year >= 2000 else early_growth) ** (year - 2000)
            for year in range(1950, 2024)
        }
        return rows(
            forecast.forecast(make_facts(spark, LONG=values)), "predicted", "forecast"
        )[0]

    assert run_forecast(1.02) == pytest.approx((1.02**23, 1.02**24))
    assert run_forecast(1.3) != pytest.approx((1.02**23, 1.02**24), rel=0.01)
