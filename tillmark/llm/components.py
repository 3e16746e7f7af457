"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import checkpoint_and_release_shuffles, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, given edges to a smaller ``parent``.

    The result has one row per node, excluding each component's smallest. Iteration stops once the
    graph is a star forest, in a number of rounds roughly logarithmic in the longest path. No
    neighbourhood is collected into a single task.
    """
    edges = checkpoint_and_release_shuffles(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release_shuffles(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("parent").alias("node"), F.col("node").alias("parent")
    )
    return edges.select(F.inline(F.array(F.struct("node", "parent"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.min("parent").alias("least"))
        .where((F.col("least") < F.col("node")) & (F.col("neighbours") > 1))
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"least": F.min("parent")}, ["parent"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_neighbour(edges)
        .select(source.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
