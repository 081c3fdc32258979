"""Streaming jobs that ingest ratings, upsert the latest ones and monitor the feed.

By default late events are never dropped, so there is no watermark and the deduplication state
grows without bound. The state is stored off-heap in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import times
from tastemap.operators.ratings import (
    USER_ITEM_KEY,
    latest_rating_aggregates,
    filter_valid_ratings,
)
from tastemap.sources import formats
from tastemap.sources.store import Store, merge_latest_by
from tastemap.streaming.runner import StreamJob

LATE_AFTER_SECONDS = 3600


def get_valid_events(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Return the events with a user id, an item id and a valid rating, deduplicating redeliveries.

    If all duplicates arrive within a known delay of ``received_at``, such as "7 days", pass it as
    ``horizon`` to set a watermark that evicts older ids from state. Later arrivals are dropped.
    """
    events = filter_valid_ratings(feed)
    if horizon is None:
        return events.dropDuplicates(["event_id"])
    received_ts = F.timestamp_seconds(times.epoch_seconds(F.col("received_at")))
    watermarked = events.withColumn("received", received_ts).withWatermark(
        "received", horizon
    )
    return watermarked.dropDuplicates(["event_id", "received"]).drop("received")


def load_ratings(lines: DataFrame, store: Store) -> StreamJob:
    """Append positive ratings to ``loaded_ratings`` and malformed lines to ``unloaded_lines``."""
    table = store.table("loaded_ratings")
    quarantine = store.table("unloaded_lines")

    def commit(parsed: DataFrame, batch_id: int) -> None:
        bucket = times.timestamp_bucket(F.col("ts")).alias("bucket")
        valid_ratings = filter_valid_ratings(formats.get_valid_records(parsed))
        quarantine.add(formats.get_rejected_lines(parsed), batch_id)
        table.add(
            valid_ratings.select(*USER_ITEM_KEY, "rating", "ts", bucket), batch_id
        )

    return StreamJob(
        "load_ratings", formats.parse_ratings(lines), store, commit, table.read
    )


def merge_latest(rows: DataFrame) -> DataFrame:
    """Merge ``live_ratings`` rows per user-item pair: keep the latest rating, sum event counts."""
    return rows.groupBy(USER_ITEM_KEY).agg(
        *latest_rating_aggregates(), F.sum("n_events").alias("n_events")
    )


def upsert_latest_ratings(
    feed: DataFrame, store: Store, horizon: str | None = None
) -> StreamJob:
    """Upsert the latest rating and event count of each user-item pair into ``live_ratings``.

    The pairs are stored only in the table. The streaming state holds only event ids.
    """
    table = store.table("live_ratings", merge_latest)

    def commit(events: DataFrame, batch_id: int) -> None:
        table.add(merge_latest(events.withColumn("n_events", F.lit(1))), batch_id)

    return StreamJob(
        "live_ratings", get_valid_events(feed, horizon), store, commit, table.read
    )


def upsert_daily_profile(feed: DataFrame, store: Store) -> StreamJob:
    """Upsert daily event, user, item and late-event counts and mean rating into ``daily_profile``.

    Streaming does not support distinct counts, and a day's users do not fit in one state row. Each
    event is therefore exploded into its event, user and item ids, which are deduplicated per day
    and counted.
    """
    ids_by_kind = F.create_map(
        *(F.lit("event"), "event_id"),
        *(F.lit("user"), "user_id"),
        *(F.lit("item"), "item_id")
    )
    is_late = times.epoch_seconds(F.col("received_at")) - LATE_AFTER_SECONDS > F.col(
        "ts"
    )
    is_event = F.col("kind") == "event"
    daily_stats = (
        filter_valid_ratings(feed)
        .filter(F.col("ts").isNotNull())
        .select(
            times.epoch_day(F.col("ts")).alias("epoch_day"),
            F.explode(ids_by_kind).alias("kind", "id"),
            "rating",
            is_late.alias("is_late"),
        )
        .dropDuplicates(["epoch_day", "kind", "id"])
        .groupBy("epoch_day")
        .agg(
            F.count_if(is_event).alias("n_events"),
            F.count_if(F.col("kind") == "user").alias("n_users"),
            F.count_if(F.col("kind") == "item").alias("n_items"),
            F.avg(F.when(is_event, F.col("rating"))).alias("mean_rating"),
            F.count_if(is_event & F.col("is_late")).alias("n_late"),
        )
    )
    table = store.table("daily_profile", merge_latest_by("epoch_day"))
    return StreamJob(
        "daily_profile", daily_stats, store, table.add, table.read, "update"
    )
