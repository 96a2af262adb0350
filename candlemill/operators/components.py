"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is roughly logarithmic in the longest path, and the edge count never grows. Each
step is an aggregation and a join, so a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from candlemill.operators.relational import sort_aggregate
from candlemill.runtime import create_scratch_folder, store_in


def with_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, component_column: str
) -> DataFrame:
    """Add ``component_column``: the smallest node ID in each node's component, or its own ID if isolated.

    ``edges`` has two columns of node IDs. Edge direction, duplicates and self-loops are ignored.
    """
    roots = _contract_to_stars(edges).toDF(node_column, component_column)
    return nodes.join(roots, node_column, "left").withColumn(
        component_column, coalesce(component_column, node_column)
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every edge connects a node (``high``) to the smallest node in its component (``low``)."""
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    folder = create_scratch_folder(edges.sparkSession)
    edges = store_in(folder, _drop_loops_and_duplicates(oriented_edges))
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        edges = store_in(folder, _small_star(_large_star(edges)))
        previous_folder.discard()
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _drop_loops_and_duplicates(
        edges.join(min_neighbours, "high").select(
            new_high.alias("high"), col("least").alias("low")
        )
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return sort_aggregate(edges, ["high"], F.min("low").alias("least"))


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return node_degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
