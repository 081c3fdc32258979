"""Content-based model: recommend items from the cluster of an item that the user liked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.joins import broadcast_cluster_table
from tastemap.operators import features
from tastemap.operators.ordering import top_n_unrated
from tastemap.operators.ratings import USER_ITEM_KEY
from tastemap.sources.workspace import materialize


def liked_items(
    ratings: DataFrame, liked_rating: float = defaults.LIKED_RATING
) -> DataFrame:
    return ratings.filter(F.col("rating") == liked_rating).select("user_id", "item_id")


def seed_items(
    ratings: DataFrame, liked_rating: float = defaults.LIKED_RATING
) -> DataFrame:
    """Return ``user_id, seed_item_id, n_liked`` for users with at least one liked item.

    The seed is the liked item with the lowest id.
    """
    likes = liked_items(ratings, liked_rating).groupBy("user_id")
    return likes.agg(
        F.min("item_id").alias("seed_item_id"), F.count("*").alias("n_liked")
    )


def seed_clusters(
    ratings: DataFrame,
    item_clusters: DataFrame,
    liked_rating: float = defaults.LIKED_RATING,
) -> DataFrame:
    """Return ``user_id, seed_item_id, cluster_id`` for users whose seed item is in a cluster."""
    clusters = item_clusters.select(
        F.col("item_id").alias("seed_item_id"), "cluster_id"
    )
    seeds = seed_items(ratings, liked_rating).join(clusters, "seed_item_id")
    return seeds.select("user_id", "seed_item_id", "cluster_id")


def cluster_members(
    seeds: DataFrame, item_clusters: DataFrame, exclude: DataFrame | None = None
) -> DataFrame:
    """Return every item in each seed's cluster, except the user-item pairs in ``exclude``.

    Each cluster covers a large part of the catalogue, so use this only for a few users.
    """
    members = seeds.join(item_clusters, "cluster_id").select(
        *USER_ITEM_KEY, "seed_item_id", "cluster_id"
    )
    return (
        members
        if exclude is None
        else members.join(exclude, USER_ITEM_KEY, "left_anti")
    )


def recommend(
    histories: DataFrame,
    item_clusters: DataFrame,
    ratings: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
    liked_rating: float = defaults.LIKED_RATING,
) -> DataFrame:
    """Return the top ``n`` unrated items in the seed cluster of each user in ``histories``.

    Items are ranked by ``n_liked``, the number of users in ``ratings`` who like them.
    """
    like_counts = (
        liked_items(ratings, liked_rating)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_liked"))
    )
    items = (
        item_clusters.select("item_id", "cluster_id")
        .join(like_counts, "item_id", "left")
        .fillna(0)
    )
    seeds = seed_clusters(histories, item_clusters, liked_rating)
    return top_n_unrated(seeds, items, [F.desc("n_liked"), "item_id"], histories, n)


def cold_start_ratings(ratings: DataFrame, item_clusters: DataFrame) -> DataFrame:
    """Return the cluster's rating count and mean rating for each item that has no ratings."""
    item_stats = ratings.groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    items = materialize(item_clusters.join(item_stats, "item_id", "left"))
    cluster_stats = items.groupBy("cluster_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("predicted"),
    )
    unrated = items.filter(F.col("n").isNull()).join(
        broadcast_cluster_table(cluster_stats), "cluster_id"
    )
    return unrated.select("item_id", "cluster_id", "n_ratings", "predicted")


def cluster_costs(item_clusters: DataFrame, item_centers: DataFrame) -> DataFrame:
    """Return ``cluster_id, n_items, cost`` for every cluster, including empty ones."""
    cluster_ids = item_centers.select("cluster_id").distinct()
    return (
        item_clusters.unionByName(cluster_ids, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.count("sq_distance").alias("n_items"),
            F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"),
        )
    )


def densify_centers(
    item_centers: DataFrame, center_stats: DataFrame, n_features: int
) -> DataFrame:
    """Expand each row of ``center_stats`` to all ``n_features`` coordinates, including zeros."""
    stat_columns = [name for name in center_stats.columns if name != "cluster_id"]
    return (
        features.expand_feature_numbers(center_stats, n_features)
        .join(item_centers, ["cluster_id", "feature_no"], "left")
        .select(
            "cluster_id",
            "feature_no",
            F.coalesce("coord", F.lit(0.0)).alias("coord"),
            *stat_columns
        )
    )
