"""Streaming jobs that update, serve and monitor the collaborative filtering models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.numbers import squared
from tastemap.operators.neighbors import edges
from tastemap.operators.ratings import (
    USER_ITEM_KEY,
    current_ratings,
    latest_rating_aggregates,
    filter_valid_ratings,
)
from tastemap.operators.scoring import NeighborRecommender
from tastemap.operators.segments import (
    assign_segments,
    predict_centroid_ratings,
    compute_daily_costs,
)
from tastemap.sources.store import Store, merge_latest_by, merge_sum_by
from tastemap.sources.workspace import materialize
from tastemap.streaming.ratings import get_valid_events
from tastemap.streaming.runner import StreamJob
from tastemap.streaming.upserts import StoredNeighbors


def upsert_segments(
    feed: DataFrame, initial_ratings: DataFrame, user_centers: DataFrame, store: Store
) -> StreamJob:
    """Upsert the segment of each user with new ratings into ``live_segments``.

    Rating histories are stored in ``live_histories``, initialized from ``initial_ratings``. Upserts
    to that table are idempotent, so the stream needs no state to deduplicate redelivered events.
    """
    ratings = store.table("live_histories", current_ratings, "user_id")
    assignments = store.table("live_segments", merge_latest_by("user_id"), "user_id")
    ratings.start_with(initial_ratings)

    def commit(events: DataFrame, batch_id: int) -> None:
        ratings.add(current_ratings(events), batch_id)
        histories = materialize(ratings.read(only=events.select("user_id")))
        item_counts = histories.groupBy("user_id").agg(F.count("*").alias("n_items"))
        assignments.add(
            item_counts.join(assign_segments(histories, user_centers), "user_id"),
            batch_id,
        )

    return StreamJob(
        "live_segments", filter_valid_ratings(feed), store, commit, assignments.read
    )


def upsert_neighbors(
    feed: DataFrame,
    initial_ratings: DataFrame,
    users: DataFrame,
    store: Store,
    k: int = defaults.N_NEIGHBORS,
) -> StreamJob:
    """Upsert the neighbour lists of ``users`` into ``live_neighbor_lists``.

    The job's result is the corresponding edge list.
    """
    neighbors = StoredNeighbors(store, "live_neighbor", initial_ratings, users, k)
    return StreamJob(
        "neighbors", feed, store, neighbors.apply, lambda: edges(neighbors.lists())
    )


def serve_recommendations(
    requests: DataFrame,
    model: NeighborRecommender,
    store: Store,
    n: int = defaults.N_RECOMMENDATIONS,
) -> StreamJob:
    """Append the user's top ``n`` unrated items to ``answers`` for each request without an item."""
    responses = store.table("answers")

    def commit(batch: DataFrame, batch_id: int) -> None:
        recommendations = batch.join(
            model.recommend(batch, n, exclude_seen=True), "user_id"
        )
        responses.add(
            recommendations.select("request_id", "rank", "user_id", "item_id", "score"),
            batch_id,
        )

    is_top_n_request = F.col("item_id").isNull() & F.col("user_id").isNotNull()
    top_n_requests = requests.filter(is_top_n_request).select("request_id", "user_id")
    return StreamJob("answers", top_n_requests, store, commit, responses.read)


def monitor_prediction_error(
    feed: DataFrame,
    segments: DataFrame,
    user_centers: DataFrame,
    store: Store,
    horizon: str | None = None,
) -> StreamJob:
    """Evaluate the segment model on incoming ratings. The job's result is the daily ``rmse``.

    Each batch adds its partial sums to ``daily_errors``. Events from users without a segment are
    counted but not scored.
    """
    sum_columns = ["n_events", "n_scored", "squared_error"]
    sum_by_day = merge_sum_by("received_day", *sum_columns)
    daily_errors = store.table("daily_errors", sum_by_day)

    def commit(events: DataFrame, batch_id: int) -> None:
        scored = predict_centroid_ratings(events, segments, user_centers).select(
            F.col("received_at").cast("date"),
            F.lit(1),
            F.col("predicted").isNotNull().cast("int"),
            squared(F.col("predicted") - F.col("rating")),
        )
        daily_errors.add(
            sum_by_day(scored.toDF("received_day", *sum_columns)), batch_id
        )

    def compute_daily_rmse() -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        return daily_errors.read().withColumn("rmse", rmse).drop("squared_error")

    return StreamJob(
        "prediction_error",
        get_valid_events(feed, horizon),
        store,
        commit,
        compute_daily_rmse,
    )


def monitor_drift(
    feed: DataFrame,
    initial_ratings: DataFrame,
    user_centers: DataFrame,
    store: Store,
    threshold: float,
) -> StreamJob:
    """Track the clustering cost of each day's active users relative to their cost before the feed.

    ``drift_ratings`` is initialized from ``initial_ratings`` and keeps each day's latest ratings,
    because an out-of-order event also affects its user's later days. Each batch recomputes only its
    own users in ``drift_users``, adds the delta to ``drift_days``, and publishes the days whose
    drift exceeds ``threshold`` as ``drifting_days``.
    """

    def get_latest_per_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_ITEM_KEY, "received_day").agg(
            *latest_rating_aggregates()
        )

    sum_by_day = merge_sum_by("received_day", "n_users", "cost", "base_cost")
    ratings = store.table("drift_ratings", get_latest_per_day, "user_id")
    user_costs = store.table(
        "drift_users", merge_latest_by("user_id", "received_day"), "user_id"
    )
    daily_totals = store.table("drift_days", sum_by_day)
    ratings.start_with(
        initial_ratings.withColumn("received_day", F.lit(None).cast("date"))
    )

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        signed_costs = (
            (sign * F.col(name)).alias(name) for name in ("cost", "base_cost")
        )
        return df.select("received_day", F.lit(sign).alias("n_users"), *signed_costs)

    def commit(events: DataFrame, batch_id: int) -> None:
        dated_events = events.withColumn(
            "received_day", F.col("received_at").cast("date")
        )
        ratings.add(get_latest_per_day(dated_events), batch_id)
        users = events.select("user_id")
        new_costs = materialize(
            compute_daily_costs(materialize(ratings.read(only=users)), user_centers)
        )
        old_costs = (
            user_costs.read(only=users) if user_costs.exists() else new_costs.limit(0)
        )
        daily_totals.add(
            sum_by_day(to_deltas(new_costs, 1).union(to_deltas(old_costs, -1))),
            batch_id,
        )
        user_costs.add(new_costs, batch_id)
        store.publish(
            "drifting_days", compute_drift().filter(F.col("drift") > threshold)
        )

    def compute_drift() -> DataFrame:
        mean_cost = (F.col("cost") / F.col("n_users")).alias("mean_cost")
        drift = F.try_divide("cost", "base_cost").alias("drift")
        return daily_totals.read().select(
            "received_day", "n_users", "cost", mean_cost, "base_cost", drift
        )

    return StreamJob(
        "segment_drift", filter_valid_ratings(feed), store, commit, compute_drift
    )
