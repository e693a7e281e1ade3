"""Forecast the next value of each series with one global model trained on all series.

Each series provides several robust estimates of its next value: its extrapolated recent trend, its
last value, and its long-run level. Medians limit the influence of outliers. A ridge regression over
all series learns how far to adjust the trend towards the other estimates, with separate weights for
stable and volatile series. It trains on every observation with enough history to estimate growth,
except the last of each series, which is held out for testing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from econlake import schemas
from econlake.functions.batches import batch_udf
from econlake.functions.vectors import matrix_to_vectors
from econlake.operators.silver import SERIES_KEY
from econlake.session import materialize

MIN_OBSERVATIONS = 8
# The trend uses the latest three observations; the two long-run levels use the latest seven and the full history.
LEVEL_WINDOWS = (3, 7, None)
GROWTH_LAG = 3
MIN_HISTORY = GROWTH_LAG + 1
# A series is volatile (`erratic`) if its median absolute change exceeds this fraction of its median absolute value.
VOLATILITY_THRESHOLD = 0.25
# Features and residuals are scaled by the median absolute change and clipped so that outliers cannot dominate the fit.
CLIP_LIMIT = 3.0
RIDGE_PENALTY = 1.0

_NUM_FEATURES = 4
_TEST, _FUTURE = 1, 0
_SUMMARY_SCHEMA = (
    StructType()
    .add("erratic", schemas.BOOLEAN)
    .add("trend", schemas.DOUBLE)
    .add("step", schemas.DOUBLE)
    .add("features", ArrayType(schemas.DOUBLE))
)


def forecast(facts: DataFrame) -> DataFrame:
    """Predict the held-out last value (`predicted`) and next value (`forecast`) of series with at least eight values."""
    cases = materialize(_build_holdout_cases(facts), "forecast-cases")
    weights = _fit_weights(cases.filter(col("hidden") > _TEST))
    stable_offset, volatile_offset = (
        sum(col("features")[i] * weight for i, weight in enumerate(row))
        for row in weights
    )
    prediction = col("trend") + col("step") * when(
        col("erratic"), volatile_offset
    ).otherwise(stable_offset)
    prediction = when(F.abs(prediction) < float("inf"), prediction).otherwise(
        col("last")
    )

    def get_case_value(holdout_size: int, column: Column) -> Column:
        return F.max(when(col("hidden") == holdout_size, column))

    return (
        cases.filter(col("hidden") <= _TEST)
        .groupBy(*SERIES_KEY)
        .agg(
            get_case_value(_TEST, col("target_year")).alias("test_year"),
            get_case_value(_TEST, col("target")).alias("actual"),
            get_case_value(_TEST, col("last")).alias("baseline"),
            get_case_value(_TEST, prediction).alias("predicted"),
            get_case_value(_FUTURE, prediction).alias("forecast"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the model and of the naive last-value baseline."""

    def median_relative_error(prediction_col: str) -> Column:
        return percentile_approx(
            F.abs((col(prediction_col) - col("actual")) / col("actual")), 0.5
        )

    return forecasts.filter("actual != 0").agg(
        count("*").alias("test_rows"),
        median_relative_error("predicted").alias("model_error"),
        median_relative_error("baseline").alias("baseline_error"),
    )


def _build_holdout_cases(facts: DataFrame) -> DataFrame:
    """Build one row per series and holdout size (`hidden`), with features from the history before the holdout."""
    holdout_size = col("hidden")
    series_length = size("newest_first")
    history = F.slice("newest_first", holdout_size + 1, series_length)
    target = get("newest_first", holdout_size - 1)
    return (
        facts.filter(isnotnull("value"))
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("year", "value")), asc=False).alias(
                "newest_first"
            )
        )
        .filter(series_length >= MIN_OBSERVATIONS)
        .withColumn(
            "hidden", explode(sequence(lit(_FUTURE), series_length - MIN_HISTORY))
        )
        .withColumn("target_year", coalesce(target["year"], history[0]["year"] + 1))
        .withColumns(
            {
                "target": target["value"],
                "last": history[0]["value"],
                "summary": _extract_features(
                    history["year"], history["value"], "target_year"
                ),
            }
        )
        .select(*SERIES_KEY, "hidden", "target_year", "target", "last", "summary.*")
    )


def _fit_weights(training_df: DataFrame) -> list[list[float]]:
    """Fit ridge weights for stable and volatile series from normal equations aggregated in a single pass."""
    residual = try_divide(col("target") - col("trend"), col("step"))
    terms = [col("features")[i] for i in range(_NUM_FEATURES)] + [
        greatest(least(residual, lit(CLIP_LIMIT)), lit(-CLIP_LIMIT))
    ]
    cross_products = array(
        *(F.sum(left * right) for left in terms[:-1] for right in terms)
    )
    weights = np.zeros((2, _NUM_FEATURES))
    for is_volatile, sums in (
        training_df.filter(F.abs(residual) < float("inf"))
        .groupBy("erratic")
        .agg(cross_products)
        .collect()
    ):
        equations = np.reshape(sums, (_NUM_FEATURES, -1))
        weights[int(is_volatile)] = np.linalg.solve(
            equations[:, :-1] + RIDGE_PENALTY * np.eye(_NUM_FEATURES), equations[:, -1]
        )
    # Floating-point sums depend on task completion order, so round the weights to keep predictions reproducible.
    return weights.round(6).tolist()


@batch_udf(_SUMMARY_SCHEMA)
def _extract_features(
    years: pa.Array, values: pa.Array, target_years: pa.Array
) -> pa.Array:
    """Compute each history's trend, median absolute change (`step`) and other estimates' scaled offsets from the trend."""
    year_matrix = _to_padded_matrix(years)
    value_matrix = _to_padded_matrix(values)
    with np.errstate(all="ignore"):
        median_change = _row_medians(np.abs(np.diff(value_matrix)))
        is_volatile = median_change > VOLATILITY_THRESHOLD * _row_medians(
            np.abs(value_matrix)
        )
        later = np.s_[:, :-GROWTH_LAG]
        earlier = np.s_[:, GROWTH_LAG:]
        growth_rate = (
            _row_medians(
                np.log(value_matrix[later] / value_matrix[earlier])
                / (year_matrix[later] - year_matrix[earlier])
            )
            * ~is_volatile
        )
        extrapolated = value_matrix * np.exp(
            growth_rate[:, None] * (target_years.to_numpy()[:, None] - year_matrix)
        )
        trend, *levels = (
            _row_medians(extrapolated[:, :window_size]) for window_size in LEVEL_WINDOWS
        )
        scaled_offsets = (
            np.array([extrapolated[:, 0], value_matrix[:, 0], *levels]) - trend
        ) / median_change
    features = matrix_to_vectors(
        np.nan_to_num(scaled_offsets.T).clip(-CLIP_LIMIT, CLIP_LIMIT)
    )
    return pa.StructArray.from_arrays(
        [is_volatile, trend, median_change, features], _SUMMARY_SCHEMA.names
    )


def _to_padded_matrix(histories: pa.Array) -> np.ndarray:
    lengths = histories.value_lengths().to_numpy()
    matrix = np.full((len(histories), lengths.max(initial=MIN_HISTORY)), np.nan)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        histories.flatten().to_numpy()
    )
    return matrix


def _row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the median of each row's finite values, or 0 if it has none."""
    return np.ma.median(np.ma.masked_invalid(matrix), axis=1).filled(0.0)
