"""Tests that guard against redundant table scans and recomputation."""

import random

import pytest
from pyspark.sql import functions as F

from tastemap.operators import matching
from tastemap.operators.matching import SearchLimits
from tastemap.operators.neighbors import NeighborSearch, edges
from tastemap.sources.store import Store
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize
from tastemap.streaming.upserts import StoredNeighbors
from tests import brute_force
from tests.support import RATING_SCHEMA, day, rows, session_settings, write_table
from tests.test_bounded_work import spy_on


def count_scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


@pytest.mark.parametrize(
    "limits",
    [SearchLimits(), SearchLimits(hot_size=20, task_meetings=45, broadcast_rows=0)],
)
def test_penalty_sweep_scans_requests_once_and_matches_brute_force(
    spark, monkeypatch, limits
):
    """Most users rate items 1 to 3, and user 99 has no items in common with any other user."""
    rng = random.Random(1)
    penalties = [25, 0, 1.5]
    histories = {99: {99: 3.0}}
    for user in range(40):
        items = [*rng.sample(range(1, 4), 2), *rng.sample(range(4, 14), user % 4)]
        histories[user] = {item: rng.choice([1.0, 2.5, 3.3, 5.0]) for item in items}
    data = [
        (user, *item_rating)
        for user in histories
        for item_rating in histories[user].items()
    ]
    ratings = materialize(create_small_table(spark, data, RATING_SCHEMA))
    calls = spy_on(monkeypatch, matching.Matcher, "_askers")
    search = NeighborSearch(ratings, 2, limits)
    neighbors = search.nearest_for_variants(
        [(ratings.select("*"), p) for p in penalties], pad=True
    )

    assert rows(edges(neighbors), "variant", "user_id", "rank", "neighbor_id") == [
        (variant, user, rank, neighbor)
        for variant, p in enumerate(penalties)
        for user in sorted(histories)
        for rank, (_, neighbor, _) in enumerate(
            brute_force.nearest(histories, user, 2, p, True), 1
        )
    ]
    (_, requests, *_), _ = calls[0]
    assert count_scans(requests) == 1 and requests.count() == len(data)


def test_sweep_retries_all_variants_for_user_with_exhausted_candidate_queue(
    spark, monkeypatch
):
    """Users 1 to 8 are nearest to user 0 on hot item 1 alone, but disagree on item 2."""
    data = [(0, 1, 5.0), (0, 2, 5.0), *((user, 1, 4.0) for user in range(9, 14))]
    data += [(user, item, 9.0 - 4 * item) for user in range(1, 9) for item in (1, 2)]
    ratings = materialize(create_small_table(spark, data, RATING_SCHEMA))
    search = NeighborSearch(ratings, 1, SearchLimits(10))
    history = ratings.filter("user_id = 0")
    queue_calls = spy_on(monkeypatch, search.matcher.crowd, "queues")
    neighbors = search.nearest_for_variants([(history, 25), (history, 0)])
    assert rows(edges(neighbors), "variant", "neighbor_id", "distance") == [
        (0, 1, 20.5),
        (1, 9, 1.0),
    ]
    assert len(queue_calls) == 2


def test_sweep_matches_individual_searches_on_null_and_duplicate_rows(
    spark, hand_ratings
):
    data = [
        (1, 1, 5.0),
        (1, 1, 5.0),
        (1, 3, None),
        (2, None, 1.0),
        (None, 1, 2.0),
        (8, 9, 1.0),
    ]
    histories = create_small_table(spark, data, RATING_SCHEMA)
    search = NeighborSearch(hand_ratings, 2)
    neighbors = search.nearest_for_variants([(histories, 0), (histories, 7)])
    for variant, penalty in enumerate([0, 7]):
        variant_neighbors = neighbors.filter(neighbors.variant == variant).drop(
            "variant"
        )
        assert rows(variant_neighbors) == rows(search.nearest(histories, penalty))


def test_initial_neighbor_lists_for_many_users_read_stored_raters_directly(
    spark, hand_ratings, tmp_path, monkeypatch
):
    """User 1 is duplicated, user 5 has no co-rated items, user 9 has no ratings, one ID is null."""
    users = create_small_table(spark, [(1,), (1,), (5,), (9,), (None,)], "user_id long")
    initial_ratings = hand_ratings.withColumn("ts", F.lit(0))
    search_calls = spy_on(monkeypatch, StoredNeighbors, "_search")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stored = StoredNeighbors(
            Store(spark, tmp_path), "watched", initial_ratings, users, k=1
        )
    assert rows(stored.lists(), "user_id", "neighbors.neighbor_id") == [
        (1, [2]),
        (5, []),
    ]
    assert not search_calls
