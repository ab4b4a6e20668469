"""Connected components by alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of steps
is logarithmic in the path length, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for the nodes of the two-column `edges`.

    The root is the smallest node in its component and has no row of its own.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(directed_edges), "edges")
        directed_edges = materialize(_large_star(directed_edges), "edges")
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed(edges, _min_neighbours(edges), "node")
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed(
        edges, _min_neighbours(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()
