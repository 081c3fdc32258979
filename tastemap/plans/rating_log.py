"""Cleaning, profiling and reshaping the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.errors import NotEnoughDataError
from tastemap.functions import times
from tastemap.operators import ratings
from tastemap.plans.dataset import Dataset
from tastemap.sources.store import Store
from tastemap.sources.workspace import materialize
from tastemap.streaming.upserts import merge_daily_batches


def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with a finite, positive rating, including duplicate and superseded rows."""
    return ratings.filter_valid_ratings(Dataset(spark, data_dir)["ratings"])


def latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log to the latest rating per user and item, and write the result."""
    data = Dataset(spark, data_dir)
    if ratings.filter_valid_ratings(data["ratings"]).isEmpty():
        raise NotEnoughDataError(f"The log in {data_dir} holds no positive rating.")
    return Store(spark, out_dir).publish("latest_ratings", data.current_ratings())


def rating_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows used by the recommenders, and the excluded rows by reason."""
    return ratings.audit_rows(Dataset(spark, data_dir)["ratings"])


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored current ratings in daily batches, resuming on rerun."""
    data = Dataset(spark, data_dir)
    return merge_daily_batches(
        data.current_ratings(), data["rating_feed"], Store(spark, out_dir)
    )


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, shape and density of the rating matrix."""
    return ratings.profile(Dataset(spark, data_dir)["ratings"])


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the rating matrix in a single scan of the log."""
    return ratings.approximate_profile(Dataset(spark, data_dir)["ratings"])


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate history length and item popularity quantiles, to choose k and the hold-out size."""
    return ratings.compute_history_quantiles(Dataset(spark, data_dir)["ratings"])


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the current ratings to matrix entries with 0-based row and column indices."""
    return ratings.to_matrix_entries(Dataset(spark, data_dir).current_ratings())


def timestamp_bucket(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full log in ten partitions keyed by the last digit of the timestamp."""
    rating_log = Dataset(spark, data_dir)["ratings"]
    bucketed = rating_log.select(
        times.timestamp_bucket(F.col("ts")).alias("bucket"), "*"
    )
    return Store(spark, out_dir).publish(
        "bucketed_ratings", bucketed, partition_by=["bucket"]
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's rating history into a single row."""
    return ratings.histories(Dataset(spark, data_dir).current_ratings())


def user_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each user's sparse rating vector, quarantining ratings with an item ID below 1."""
    store = Store(spark, out_dir)
    current = Dataset(spark, data_dir).ratings
    store.set_aside(
        "ratings_without_index", current.filter(F.col("item_id") < 1), strict
    )
    return store.publish(
        "user_vectors", ratings.to_sparse_vectors(current.filter(F.col("item_id") >= 1))
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the first rating and all ratings of the fifth user."""
    data = Dataset(spark, data_dir)
    user_ids = ratings.get_lowest_user_ids(
        ratings.filter_valid_ratings(data["ratings"]), 5
    )
    sample = data["ratings"].filter(F.col("user_id").isin(user_ids[::4]))
    current = materialize(ratings.current_ratings(sample))
    first = ratings.first_rating(current)
    fifth = current.filter(F.col("user_id").isin(user_ids[4:]))
    labelled = first.select(F.lit("first_rating").alias("kind"), "*")
    return labelled.union(fifth.select(F.lit("fifth_user"), "*")).drop("ts")
