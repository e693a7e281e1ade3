"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from econlake.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in the edge list (`left`, `right`) with its `component`, a representative member.

    Each iteration merges every node into the lowest-hash node among itself and its neighbors. Cliques
    converge in one iteration, stars in two and chains in O(log n). Map-side aggregation reduces a
    high-degree node's neighbors before the shuffle, and each iteration is materialized to shared storage.
    """
    merge_maps = []
    edges = _normalize_edges(input_edges)
    while not edges.isEmpty():
        endpoints = edges.select(
            when(xxhash64("left") < xxhash64("right"), col("left"))
            .otherwise(col("right"))
            .alias("first"),
            explode(array("left", "right")).alias("node"),
        )
        merge_map = materialize(
            endpoints.groupBy("node").agg(
                min_by("first", xxhash64("first")).alias("into")
            ),
            "merges",
        )
        merge_maps.append(merge_map)
        for endpoint_col in ("left", "right"):
            edges = (
                edges.join(merge_map.toDF(endpoint_col, "into"), endpoint_col)
                .drop(endpoint_col)
                .withColumnRenamed("into", endpoint_col)
            )
        edges = _normalize_edges(edges)

    labels = (merge_maps.pop() if merge_maps else edges).toDF("node", "component")
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(labels.toDF("into", "component"), "into", "left")
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return materialize(labels, "components") if merge_maps else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize(
        canonical_edges.filter(col("left") != col("right")).distinct(), "edges"
    )
