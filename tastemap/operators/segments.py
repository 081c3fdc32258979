"""The segment model: cluster users by their ratings and predict ratings from the centroids.

A centroid treats its members' missing ratings as 0, so on sparse data its values are far below one
star. They rank items well, but are not estimates on the rating scale.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.joins import broadcast_cluster_table
from tastemap.operators import kmeans
from tastemap.operators.ordering import top_n_unrated
from tastemap.operators.ratings import USER_ITEM_KEY, latest_rating_aggregates
from tastemap.operators.vectors import from_stored_centers, user_vectors
from tastemap.sources.workspace import materialize


def assign_segments(ratings: DataFrame, user_centers: DataFrame) -> DataFrame:
    """Assign each user to the nearest centroid, returning ``user_id, cluster_id, sq_distance``.

    ``user_centers`` has the columns ``cluster_id, item_id, coord``.
    """
    assignments = kmeans.assign(
        user_vectors(ratings), from_stored_centers(user_centers)
    )
    return assignments.withColumnRenamed("id", "user_id")


def predict_centroid_ratings(
    pairs: DataFrame, segments: DataFrame, user_centers: DataFrame
) -> DataFrame:
    """Add ``cluster_id, predicted`` to user-item pairs. Both are null for unassigned users."""
    predicted = F.when(F.col("cluster_id").isNotNull(), F.coalesce("coord", F.lit(0.0)))
    return (
        pairs.join(segments.select("user_id", "cluster_id"), "user_id", "left")
        .join(user_centers, ["cluster_id", "item_id"], "left")
        .select(*pairs.columns, "cluster_id", predicted.alias("predicted"))
    )


def item_ratings(ratings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the mean rating per segment and item, over all members and over raters only."""
    segment_sizes = segments.groupBy("cluster_id").agg(F.count("*").alias("n_members"))
    return (
        ratings.join(segments, "user_id")
        .groupBy("cluster_id", "item_id")
        .agg(F.count("*").alias("n_raters"), F.sum("rating").alias("total"))
        .join(broadcast_cluster_table(segment_sizes), "cluster_id")
        .select(
            "cluster_id",
            "item_id",
            "n_members",
            "n_raters",
            (F.col("total") / F.col("n_members")).alias("centroid_rating"),
            (F.col("total") / F.col("n_raters")).alias("rater_mean"),
        )
    )


def recommend(
    ratings: DataFrame,
    segments: DataFrame,
    user_centers: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's ``n`` unrated items with the highest positive centroid coordinates."""
    candidates = user_centers.filter(F.col("coord") > 0).withColumnRenamed(
        "coord", "predicted"
    )
    users = segments.select("user_id", "cluster_id")
    return top_n_unrated(
        users, candidates, [F.desc("predicted"), "item_id"], ratings, n
    )


def answer_requests(
    requests: DataFrame,
    ratings: DataFrame,
    user_centers: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return a 'rating' row for each user-item request and 'list' rows for user-only requests."""
    segments = materialize(assign_segments(ratings, user_centers))
    requests = requests.select("request_id", *USER_ITEM_KEY)
    predictions = predict_centroid_ratings(
        requests.dropna(subset=USER_ITEM_KEY), segments, user_centers
    )
    list_requests = requests.filter(F.col("item_id").isNull()).drop("item_id")
    recommendations = list_requests.join(
        recommend(ratings, segments, user_centers, n), "user_id"
    )
    responses = recommendations.withColumn("kind", F.lit("list")).unionByName(
        predictions.withColumn("kind", F.lit("rating")), allowMissingColumns=True
    )
    columns = [
        "kind",
        "request_id",
        "user_id",
        "cluster_id",
        "item_id",
        "rank",
        "predicted",
    ]
    return responses.select(columns)


def compute_daily_costs(ratings: DataFrame, user_centers: DataFrame) -> DataFrame:
    """Compute the end-of-day ``cost`` per user and ``received_day``, plus the user's ``base_cost``.

    Cost is the squared distance to the nearest centroid. Ratings with a null ``received_day`` are
    treated as pre-existing, and ``base_cost`` uses only those.
    """
    days = ratings.select(
        "user_id", F.explode(F.array("received_day", F.lit(None))).alias("day")
    )
    snapshots = materialize(
        days.distinct().withColumn("id", F.monotonically_increasing_id())
    )
    is_received = F.col("received_day").isNull() | (
        F.col("received_day") <= F.col("day")
    )
    snapshot_ratings = (
        snapshots.join(ratings, "user_id")
        .filter(is_received)
        .groupBy("id", "item_id")
        .agg(*latest_rating_aggregates())
    )
    vectors = (
        snapshots.join(snapshot_ratings, "id", "left")
        .select("id", "item_id", "rating")
        .fillna(0)
    )
    assignments = kmeans.assign(
        vectors.toDF("id", "dim", "value"), from_stored_centers(user_centers)
    )
    user_window = Window.partitionBy("user_id")
    base_cost = F.max(F.when(F.col("day").isNull(), F.col("sq_distance"))).over(
        user_window
    )
    costs = snapshots.join(assignments, "id").select(
        "user_id", "day", "sq_distance", base_cost
    )
    return costs.toDF("user_id", "received_day", "cost", "base_cost").dropna(
        subset="received_day"
    )


def join_user_segments(ratings: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the user's ``segment`` to each rating, restricting neighbour searches to that segment."""
    return ratings.join(
        segments.selectExpr("user_id", "cluster_id AS segment"), "user_id"
    )


def count_segment_transitions(before: DataFrame, reassigned: DataFrame) -> DataFrame:
    """Count users per old and new segment after applying ``reassigned``, which may add users."""
    old_segments = before.select("user_id", F.col("cluster_id").alias("old_cluster_id"))
    return (
        old_segments.join(reassigned, "user_id", "full")
        .groupBy(
            "old_cluster_id",
            F.coalesce("cluster_id", "old_cluster_id").alias("new_cluster_id"),
        )
        .agg(F.count("*").alias("n_users"))
    )


def compute_cluster_affinity(
    ratings: DataFrame,
    segments: DataFrame,
    item_clusters: DataFrame,
    liked_rating: float = defaults.LIKED_RATING,
) -> DataFrame:
    """Aggregate rating statistics and like counts per user segment and item cluster."""
    users = segments.select("user_id", F.col("cluster_id").alias("user_cluster_id"))
    items = item_clusters.select(
        "item_id", F.col("cluster_id").alias("item_cluster_id")
    )
    return (
        ratings.join(items, "item_id")
        .join(users, "user_id")
        .groupBy("user_cluster_id", "item_cluster_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(F.col("rating") == liked_rating).alias("n_liked"),
        )
    )
