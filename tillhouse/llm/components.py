"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (``node``, ``root``) to its component's minimum node, the ``root``.

    Edges are directed from the higher to the lower node. Each iteration redirects a node's edge to its minimum
    neighbour to that neighbour's own minimum (pointer jumping), and connects its other neighbours to its minimum
    neighbour. Path lengths halve each time, until every component is a star. The joins use a plain shuffle on both
    sides so that adaptive query execution can split the skewed partitions caused by a large star.
    """
    node, root = col("node"), col("root")
    edges = edges.filter(node != root).select(
        greatest(node, root).alias("node"), least(node, root).alias("root")
    )
    edges = checkpoint(edges.distinct().withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        min_neighbours = checkpoint(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        is_min_neighbour = root == col("lowest")
        updated_edges = joined.select(
            when(is_min_neighbour, node).otherwise(root).alias("node"),
            coalesce(when(is_min_neighbour, col("beyond")), "lowest").alias("root"),
            (~is_min_neighbour | col("beyond").isNotNull()).alias("moved"),
        )
        edges = checkpoint(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
    return edges.drop("moved")
