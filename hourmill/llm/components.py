"""Distributed connected components by alternating large-star and small-star (Kiveris et al.)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, greatest, least, when

from hourmill.llm.frames import materialise_and_count, store
from hourmill.operators.joins import salted_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, omitting that node's own row.

    ``pairs`` is an edge list with columns ``a`` and ``b``. The number of iterations is logarithmic
    in component size, and no step collects all of a node's neighbours in one task.
    """
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("smaller")
    )
    edges = store(edges.filter(col("node") != col("smaller")).distinct())
    while True:
        # Large-star: redirect each edge to the minimum neighbour of its smaller endpoint.
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "smaller")
        large_star = salted_join(edges, min_neighbours, ["smaller"], "left").select(
            "node", coalesce("lowest", "smaller").alias("smaller"), "lowest"
        )
        edges, n_large_star_updates = materialise_and_count(
            store, large_star, col("lowest").isNotNull()
        )
        # Small-star: reconnect each node's other smaller neighbours to its minimum neighbour.
        is_unchanged = col("smaller") == col("lowest")
        small_star = (
            salted_join(edges.drop("lowest"), _get_min_neighbours(edges), ["node"])
            .groupBy(
                when(is_unchanged, col("node")).otherwise(col("smaller")).alias("node"),
                col("lowest").alias("smaller"),
            )
            .agg(bool_and(is_unchanged).alias("stayed"))
        )
        edges, n_small_star_updates = materialise_and_count(
            store, small_star, ~col("stayed")
        )
        edges = edges.drop("stayed")
        if not n_large_star_updates and not n_small_star_updates:
            return edges.withColumnRenamed("smaller", "component_id")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("lowest"))
