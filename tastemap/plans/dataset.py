"""Access to a data directory and the prepared tables that most jobs use as input."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.joins import is_broadcastable
from tastemap.operators import features, kmeans
from tastemap.operators.ratings import (
    USER_ITEM_KEY,
    current_ratings,
    filter_ratings_by_users,
)
from tastemap.operators.segments import assign_segments
from tastemap.operators.vectors import from_stored_centers
from tastemap.sources.tables import read_table, read_table_stream
from tastemap.sources.workspace import repartition_for_sort, materialize, spread

# Broadcast up to this many user ids to avoid shuffling all ratings when filtering by user.
BROADCAST_USERS = 1_000_000


class Dataset:
    """Methods return lazy DataFrames. Properties are materialized once as scratch tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return read_table_stream(self.spark, self.data_dir, name)

    def current_ratings(self, users: DataFrame | None = None) -> DataFrame:
        """Return the current ratings and their timestamps for ``users`` (default: all)."""
        log = self["ratings"]
        return current_ratings(
            repartition_for_sort(log, *USER_ITEM_KEY)
            if users is None
            else filter_ratings_by_users(log, users)
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return materialize(self.current_ratings().drop("ts"))

    def requester_ratings(self) -> DataFrame:
        """Return the current ratings of every user in ``rec_requests``."""
        requesters = self["rec_requests"].select("user_id").distinct()
        if is_broadcastable(requesters) or requesters.count() <= BROADCAST_USERS:
            return self.ratings.join(F.broadcast(requesters), "user_id", "left_semi")
        return filter_ratings_by_users(self.ratings, requesters)

    def questions(self) -> DataFrame:
        """Return the rating prediction requests, which specify both a user and an item."""
        return (
            self["rec_requests"]
            .select("request_id", *USER_ITEM_KEY)
            .dropna(subset=USER_ITEM_KEY)
        )

    def segments(self, ratings: DataFrame) -> DataFrame:
        """Assign each user in ``ratings`` to the nearest stored segment."""
        return assign_segments(ratings, self["user_centers"])

    def valid_features(self) -> DataFrame:
        return spread(self["item_features"]).filter(features.is_valid_vector())

    @cached_property
    def feature_entries(self) -> DataFrame:
        return materialize(features.feature_entries(self.valid_features()))

    @cached_property
    def scaler(self) -> DataFrame:
        return materialize(features.fit_scaler(self.feature_entries))

    def item_vectors(self) -> DataFrame:
        return features.scale(self.feature_entries, self.scaler)

    def item_ids(self) -> DataFrame:
        """Return the ``id`` of each item with a valid feature vector."""
        return self.valid_features().select(F.col("item_id").alias("id"))

    def item_centers(self) -> DataFrame:
        return from_stored_centers(self["item_centers"])

    def item_clusters(self) -> DataFrame:
        """Assign each item with a valid feature vector to the nearest stored centroid."""
        assignments = kmeans.assign(self.item_vectors(), self.item_centers())
        return assignments.withColumnRenamed("id", "item_id")
