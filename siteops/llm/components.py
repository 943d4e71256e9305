"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., *Connected Components in MapReduce and Beyond* (2014). Each node's
minimum neighbour is computed with a partial aggregation and joined back, so no task has to collect
all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from siteops.llm.frames import salted_left_join, materialize_and_cleanup


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration is materialized, and the loop runs to convergence.
    """
    endpoint_cols = edges.columns
    directed = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = directed.filter(col("node") != col("root"))
    while True:
        edges = materialize_and_cleanup(_small_star(_large_star(edges)), work_dir)
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_left_join(edges, min_neighbours, "root", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    non_min_edges = salted_left_join(
        edges, min_neighbours, "node", spread_by="root"
    ).filter("root != lowest")
    return (
        min_neighbours.union(non_min_edges.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    as_child = struct("node", lit(True).alias("is_child"))
    as_root = struct(col("root").alias("node"), lit(False).alias("is_child"))
    roles = edges.select(inline(array(as_child, as_root)))
    is_unconverged = bool_or("is_child") & (count("*") > 1)
    return (
        roles.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
