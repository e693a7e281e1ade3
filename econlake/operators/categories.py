"""Predict indicator categories from embeddings with a nearest-centroid classifier.

Centroids are robust to a few mislabelled rows, can be computed in one pass, and keep the model a small table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, equal_null, md5, substring, when

from econlake.functions.text import null_to_empty
from econlake.operators.centres import Centroids, compute_centroids
from econlake.operators.vector_table import INDICATOR_REF_TYPE, filter_searchable


def build_examples(vectors: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join indicators to their vectors and add a `split`: 'unlabelled', 'train', or 'test' (a deterministic 25%)."""
    is_holdout = substring(md5("ref_id"), 1, 1).isin("0", "1", "2", "3")
    split = (
        when(null_to_empty("category") == "", "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    labels_df = indicators.select(col("indicator_code").alias("ref_id"), "category")
    return (
        filter_searchable(vectors, INDICATOR_REF_TYPE)
        .join(labels_df, "ref_id")
        .withColumn("split", split)
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit the model by computing each category's centroid (mean direction) over the training split."""
    return compute_centroids(
        examples.filter(col("split") == "train"), ["ref_type", "category"]
    )


def predict(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `predicted` category to indicator vectors; null if the model had no training data."""
    return Centroids(model.withColumnRenamed("category", "cell")).assign(
        vectors, "predicted"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the row count and accuracy of the test split."""
    is_correct = equal_null("predicted", "category").cast("int")
    test_df = predictions.filter(col("split") == "test")
    return test_df.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))
