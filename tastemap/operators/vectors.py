"""Convert users, items and their centroids to and from the common clustering schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def user_vectors(ratings: DataFrame) -> DataFrame:
    """Represent each user as a sparse vector over all items. Unrated items are implicitly 0."""
    return ratings.select(
        F.col("user_id").alias("id"),
        F.col("item_id").alias("dim"),
        F.col("rating").alias("value"),
    )


def from_stored_centers(centers: DataFrame) -> DataFrame:
    """Convert the ``item_id`` or ``feature_no`` column of stored centroids to ``dim``."""
    dim_col = "item_id" if "item_id" in centers.columns else "feature_no"
    return centers.select(
        "cluster_id", F.col(dim_col).cast("long").alias("dim"), "coord"
    )


def as_user_centers(centers: DataFrame) -> DataFrame:
    return centers.select("cluster_id", F.col("dim").alias("item_id"), "coord")


def as_item_centers(centers: DataFrame) -> DataFrame:
    return centers.select(
        "cluster_id", F.col("dim").cast("int").alias("feature_no"), "coord"
    )


def fingerprint(dim_col: str = "dim", value_col: str = "value") -> Column:
    """Return an aggregate hash of a vector's non-zero entries, identical for equal vectors."""
    entry_hash = F.when(
        F.col(value_col) != 0, F.xxhash64(dim_col, value_col)
    ).otherwise(0)
    return F.bit_xor(entry_hash).alias("fingerprint")
