"""Online k-means: update centres incrementally without reprocessing earlier vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.joins import broadcast_cluster_table
from tastemap.operators.kmeans.training import assign
from tastemap.sources.workspace import materialize


def absorb(
    vectors: DataFrame, centers: DataFrame, counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update each centre to the running mean of its assigned vectors, including this batch.

    ``counts`` holds each centre's ``n_vectors`` so far. Returns the updated centres and counts.
    """
    assignments = materialize(assign(vectors, centers))
    batch_counts = assignments.groupBy("cluster_id").agg(F.count("*").alias("n_new"))
    n_total = F.col("n_vectors") + F.coalesce("n_new", F.lit(0))
    sizes = broadcast_cluster_table(
        counts.join(batch_counts, "cluster_id", "left").withColumn("n_total", n_total)
    )

    old_weight = F.coalesce(F.try_divide("n_vectors", "n_total"), F.lit(1.0))
    weighted_centers = centers.join(sizes, "cluster_id").withColumn(
        "coord", F.col("coord") * old_weight
    )
    weighted_vectors = (
        vectors.join(assignments, "id")
        .join(sizes, "cluster_id")
        .withColumn("coord", F.col("value") / F.col("n_total"))
    )
    updated_centers = (
        weighted_centers.select(centers.columns)
        .unionByName(weighted_vectors.select(centers.columns))
        .groupBy("cluster_id", "dim")
        .agg(F.sum("coord").alias("coord"))
    )
    return updated_centers, sizes.select(
        "cluster_id", F.col("n_total").alias("n_vectors")
    )
