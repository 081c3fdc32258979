"""Incremental upserts of new ratings into stored tables, for scheduled and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.joins import is_broadcastable, semi_join_keys
from tastemap.operators import ratings
from tastemap.operators.neighbors import NeighborSearch, update_neighbor_lists
from tastemap.session import run_concurrently
from tastemap.sources.store import Store, merge_latest_by
from tastemap.sources.workspace import materialize


def batch_fingerprint() -> Column:
    """Return an aggregate fingerprint of a batch's event ids, which changes when more arrive."""
    checksum = F.sum(F.xxhash64("event_id").cast("decimal(38, 0)"))
    return F.concat_ws("_", F.count("*"), F.abs(checksum))


def merge_daily_batches(start: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Upsert a feed into the stored current ratings, with one batch per received date.

    The table is initialized from ``start``. An event replaces a stored rating only if it is newer,
    so the batches are order-independent and are written concurrently. Batches that are already
    committed are skipped. Writes ``current_ratings``, ``daily_batches`` and ``unusable_events``.
    """
    table = store.table("current_ratings", ratings.merge_tracking_changes, "user_id")
    valid_events = ratings.filter_valid_ratings(feed).withColumn(
        "day", F.col("received_at").cast("date")
    )
    updates = valid_events.groupBy("day", *ratings.USER_ITEM_KEY).agg(
        *ratings.latest_rating_aggregates()
    )
    updates = updates.withColumn("change", F.lit("inserted")).hint("rebalance", "day")
    fingerprints, daily, *_ = run_concurrently(
        lambda: valid_events.groupBy("day").agg(batch_fingerprint()).collect(),
        lambda: store.publish("daily_batches", updates, partition_by=["day"]),
        lambda: store.set_aside(
            "unusable_events", feed.filter(~ratings.is_valid_rating())
        ),
        lambda: table.start_with(start.withColumn("change", F.lit("kept"))),
    )
    batches = {
        f"{day}_{fingerprint}": daily.filter(daily.day == day).drop("day")
        for day, fingerprint in fingerprints
    }
    table.add_all(dict(sorted(batches.items())))
    return table.read()


def _materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize distinct keys for repeated lookups. They are often small enough to broadcast."""
    return materialize(df.select(key).distinct())


class StoredNeighbors:
    """Neighbour lists for ``users``, updated incrementally as any user's ratings change.

    Ratings are initialized from ``start`` and stored by user in ``<name>_ratings`` and by item in
    ``<name>_raters``. Each list is one row of ``<name>_lists``, so an upsert also removes stale
    neighbours. Lists are computed on construction for users who do not have one yet.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        start: DataFrame,
        users: DataFrame,
        k: int = defaults.N_NEIGHBORS,
    ):
        self._users = _materialize_distinct_keys(users, "user_id")
        self._k = k
        self._by_user = store.table(
            f"{name}_ratings", ratings.current_ratings, "user_id"
        )
        self._by_item = store.table(
            f"{name}_raters", ratings.current_ratings, "item_id"
        )
        self._lists = store.table(
            f"{name}_lists", merge_latest_by("user_id"), "user_id"
        )
        self._by_user.start_with(start)
        self._by_item.start_with(self._by_user.read())
        if not self._lists.exists():
            self._lists.start_with(self._first_lists())
            return
        new_user_histories = self._histories(
            self._users.join(self.lists(), "user_id", "left_anti")
        )
        if not new_user_histories.isEmpty():
            self._lists.add(self._search(new_user_histories))

    def lists(self) -> DataFrame:
        return self._lists.read()

    def apply(self, events: DataFrame, batch_id: object) -> None:
        """Upsert new ratings and update the lists of users who rated any of the affected items.

        Only distances to users with new ratings are recomputed. A full search over all raters runs
        only for those users and for lists that the incremental update leaves incomplete.
        """
        if self._lists.has(batch_id):
            return
        updates = materialize(ratings.current_ratings(events))
        changed_users, *_ = run_concurrently(
            lambda: _materialize_distinct_keys(updates, "user_id"),
            lambda: self._by_user.add(updates, batch_id),
            lambda: self._by_item.add(updates, batch_id),
        )
        (affected_users, histories), changed_histories = run_concurrently(
            lambda: self._raters_of(updates.select("item_id")),
            lambda: self._histories(changed_users),
        )

        unchanged_histories = histories.join(changed_users, "user_id", "left_anti")
        candidates = NeighborSearch(changed_histories, self._k).nearest(
            unchanged_histories
        )
        old_lists = self._lists.read(only=affected_users)
        lists = materialize(
            update_neighbor_lists(old_lists, changed_users, candidates, self._k)
        )
        to_recompute = materialize(histories.join(lists, "user_id", "left_anti"))
        self._lists.add(
            (
                lists
                if to_recompute.isEmpty()
                else lists.union(self._search(to_recompute))
            ),
            batch_id,
        )

    def _first_lists(self) -> DataFrame:
        histories = self._histories(self._users)
        if is_broadcastable(histories.select("item_id")):
            return self._search(histories)
        # Filtering by many items would shuffle and copy a table that has no updates to merge yet.
        return NeighborSearch(self._by_item.read(), self._k).nearest(histories)

    def _raters_of(self, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the tracked users who rated any of ``items``, and their rating histories."""
        if is_broadcastable(items):
            item_ratings = ratings.filter_ratings_by_users(
                self._by_item.read(only=items), self._users
            )
            raters = materialize(item_ratings.select("user_id").distinct())
            return raters, self._histories(raters)
        # Looking up many items would merge most of the table, so read only the tracked users' rows.
        histories = self._histories(self._users)
        raters = materialize(
            semi_join_keys(histories, items).select("user_id").distinct()
        )
        return raters, materialize(ratings.filter_ratings_by_users(histories, raters))

    def _histories(self, users: DataFrame) -> DataFrame:
        return materialize(self._by_user.read(only=users.select("user_id")).drop("ts"))

    def _search(self, histories: DataFrame) -> DataFrame:
        item_ratings = materialize(
            self._by_item.read(only=histories.select("item_id")).drop("ts")
        )
        return NeighborSearch(item_ratings, self._k).nearest(histories)
