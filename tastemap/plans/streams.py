"""Streaming jobs over a data directory. Each processes all available input and returns its table.

When rerun with the same ``out_dir``, a job processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.scoring import NeighborRecommender
from tastemap.plans.dataset import Dataset
from tastemap.sources.store import Store
from tastemap.sources.workspace import materialize
from tastemap.streaming import items, ratings, users


def stream_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest rating lines into a typed table, writing each positive rating exactly once."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    return ratings.load_ratings(data.stream("rating_lines"), store).catch_up()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and item from the rating feed."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    return ratings.upsert_latest_ratings(data.stream("rating_feed"), store).catch_up()


def stream_daily_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the feed's event, user, item and late-event counts and mean rating per event date."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    return ratings.upsert_daily_profile(data.stream("rating_feed"), store).catch_up()


def stream_assign_new_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign incoming items to clusters using the catalogue's scaler and the stored centres."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    lines = data.stream("feature_lines")
    return items.assign_new_items(
        lines, data.scaler, data["item_centers"], store
    ).catch_up()


def stream_update_item_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the item centres incrementally from incoming items, without full retraining."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    lines = data.stream("feature_lines")
    return items.update_item_centers(
        lines, data.scaler, data["item_centers"], store
    ).catch_up()


def stream_user_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the segment assignment of each user with ratings in the feed."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    feed = data.stream("rating_feed")
    return users.upsert_segments(
        feed, data.current_ratings(), data["user_centers"], store
    ).catch_up()


def stream_nearest_neighbors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the test users' nearest neighbours as any user's ratings change."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    feed = data.stream("rating_feed")
    job = users.upsert_neighbors(
        feed, data.current_ratings(), data["test_users"], store
    )
    return job.catch_up().drop("mse")


def stream_serve_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the user's top 8 unrated items for each incoming top-N request."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    model = NeighborRecommender(data.ratings)
    return users.serve_recommendations(
        data.stream("rec_requests"), model, store
    ).catch_up()


def stream_prediction_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the stored segment model's daily RMSE on incoming ratings."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    feed = data.stream("rating_feed")
    segments = materialize(data.segments(data.current_ratings()))
    return users.monitor_prediction_error(
        feed, segments, data["user_centers"], store
    ).catch_up()


def stream_segment_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: float = 1.2
) -> DataFrame:
    """Monitor the stored segments' daily cost on users with new ratings as a retraining signal."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    feed = data.stream("rating_feed")
    initial_ratings = data.current_ratings()
    return users.monitor_drift(
        feed, initial_ratings, data["user_centers"], store, limit
    ).catch_up()
