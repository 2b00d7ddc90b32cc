"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from txnrisk.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `vertex` in the (`first`, `second`) edges, labelled by one of its vertices.

    Each iteration contracts vertices with the same minimum neighbour, counting themselves (Łącki, Mirrokni and
    Włodarczyk, 2018). With hashes as vertex ids, this converges in a logarithmic number of iterations. High-degree
    vertices only pass through partial aggregations and joins in which Spark splits skewed partitions.
    """
    edges = materialize(edges.select("first", "second"))
    labels = None
    while labels is None or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(first, second)) AS vertex", "least(first, second) AS least"
        )
        mapping = materialize(
            endpoints.groupBy("vertex").agg(F.min("least").alias("component"))
        )
        labels = (
            mapping
            if labels is None
            else map_to_components(labels, "component", mapping)
        )
        edges = map_to_components(
            map_to_components(edges, "first", mapping), "second", mapping
        ).filter("first <> second")
        edges = materialize(
            edges.selectExpr(
                "least(first, second) AS first", "greatest(first, second) AS second"
            ).distinct()
        )
    return materialize(labels)


def map_to_components(df: DataFrame, col_name: str, components: DataFrame) -> DataFrame:
    """Replace each vertex in `col_name` with its component label, leaving unmatched vertices unchanged."""
    mapping = components.select(
        col("vertex").alias(col_name), col("component").alias("new_label")
    )
    return (
        df.join(mapping, col_name, "left")
        .withColumn(col_name, coalesce("new_label", col_name))
        .drop("new_label")
    )
