"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.joins import prepare_skew_join
from tastemap.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's smallest id.

    ``pairs`` is an edge list with two id columns. The iteration count grows logarithmically with
    component size. Edges of high-degree nodes are only aggregated or joined, never collected.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_larger", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_larger") == 1) & (F.col("n") > 1)).count() == 0


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy(F.col("node").alias("id")).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbors(edges), F.col("root") == F.col("id"), "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbors(edges), F.col("node") == F.col("id"))
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(src.alias("node"), F.col("lowest").alias("root")).distinct()
