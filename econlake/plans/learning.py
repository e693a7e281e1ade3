"""Machine learning jobs that train on warehouse data and store evaluation metrics alongside their predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from econlake.operators import categories, forecast
from econlake.plans.lake import Lake


def classify_indicators(
    lake: Lake, vectors: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Train and store the category model, and predict a category for every indicator with a vector.

    Accuracy on held-out indicators is written to `category_accuracy`.
    """
    examples = categories.build_examples(vectors, indicators)
    lake.category_model.replace(categories.fit(examples))
    predictions = categories.predict(examples, lake.category_model.read())
    lake.proposed_categories.replace(
        predictions.select(
            col("ref_id").alias("indicator_code"), "split", "category", "predicted"
        )
    )
    proposed_categories = lake.proposed_categories.read()
    lake.side_output("category_accuracy").replace(
        categories.evaluate(proposed_categories)
    )
    return proposed_categories


def forecast_series(lake: Lake, facts: DataFrame) -> DataFrame:
    """Store a forecast for every series with enough history, and write holdout errors to `forecast_errors`."""
    lake.forecasts.replace(forecast.forecast(facts))
    forecasts = lake.forecasts.read()
    lake.side_output("forecast_errors").replace(forecast.evaluate_forecasts(forecasts))
    return forecasts
