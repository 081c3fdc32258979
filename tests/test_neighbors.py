"""Tests for the neighbor model against hand-computed results and brute force on skewed data."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tastemap.operators import holdout
from tastemap.operators.holdout import Holdout, HoldoutVariant
from tastemap.operators.matching import SearchLimits
from tastemap.operators.neighbors import NeighborSearch, edges, mutual_edges
from tastemap.operators.scoring import ItemScorer, NeighborRecommender
from tastemap.sources.tables import create_small_table
from tests import brute_force
from tests.support import RATING_SCHEMA, rows

# Low limits force small inputs through the code paths for large, skewed data.
STRESS_CASES = {
    "two hot items and a hot user": (2, SearchLimits(hot_size=30)),
    "four hot items in small tiles": (4, SearchLimits(hot_size=30, tile_size=30)),
    "ten hot items": (10, SearchLimits(hot_size=30, tile_size=100)),
    "many hot users": (2, SearchLimits(hot_size=5, tile_size=40)),
    "heavy users, shuffled": (
        2,
        SearchLimits(hot_size=30, task_meetings=400, broadcast_rows=0),
    ),
}


def test_recommendations_match_hand_computed_values(hand_ratings):
    model = NeighborRecommender(hand_ratings, k=3)
    history = hand_ratings.filter("user_id = 1")
    assert rows(model.recommend(history), "rank", "item_id", "support", "score") == [
        (1, 1, 2, 5.166667),
        (2, 3, 2, 5.166667),
        (3, 5, 2, 3.666667),
        (4, 2, 1, 3.333333),
        (5, 4, 1, 2.333333),
    ]
    assert rows(model.recommend(history, exclude_seen=True), "rank", "item_id") == [
        (1, 5),
        (2, 4),
    ]


def test_holdout_errors_match_hand_computed_values(hand_ratings):
    split = Holdout(hand_ratings.filter("user_id = 1"), 1)
    errors = split.neighbor_errors(
        hand_ratings, [2, 3], [HoldoutVariant("zero"), HoldoutVariant("drop")]
    )
    assert rows(errors, "mask", "k", "n_predicted", "mse", "carry_mse") == [
        ("drop", 2, 1, 0.25, 0.25),
        ("drop", 3, 1, 0.444444, 0.444444),
        ("zero", 2, 0, None, 25.0),
        ("zero", 3, 1, 0.444444, 0.444444),
    ]


def test_missing_predictions_are_forward_filled(spark):
    predictions = [(1, 1, None), (1, 2, 4.5), (1, 3, None), (2, 4, None)]
    df = create_small_table(
        spark, predictions, "user_id long, item_id long, predicted double"
    )
    filled = df.select("item_id", holdout.carried(["user_id"]).alias("carried"))
    assert rows(filled) == [(1, 0.0), (2, 4.5), (3, 4.5), (4, 0.0)]


@pytest.fixture(scope="module")
def strained_runs(request, spark):
    """Run the selected cases concurrently, since each is too small to use most of the cores."""

    def run_case(strain, penalty, pad, step):
        n_hot, limits = STRESS_CASES[strain]
        histories = brute_force.random_histories(
            step, 150, n_items=120, n_hot=n_hot, step=step
        )
        ratings = create_small_table(
            spark, brute_force.as_rows(histories), RATING_SCHEMA
        )
        neighbors = NeighborSearch(ratings, 9, limits).nearest(ratings, penalty, pad)
        scores = ItemScorer(ratings, limits).score(neighbors, 3, exclude=ratings)
        graph = rows(mutual_edges(neighbors, 9).drop("mse"))
        return histories, graph, rows(scores, "user_id", "rank", "item_id", "score")

    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_case, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("penalty", "pad", "step"), [(5, True, 2), (0, False, 10)])
@pytest.mark.parametrize("strain", STRESS_CASES)
def test_search_limits_do_not_affect_results(
    request, strained_runs, strain, penalty, pad, step
):
    histories, graph, top_items = strained_runs[request.node].result()
    reference = {
        user: brute_force.nearest(histories, user, 9, penalty, pad)
        for user in histories
    }
    neighbor_ids = {
        user: [id_ for _, id_, _ in nearest] for user, nearest in reference.items()
    }
    assert graph == [
        (
            user,
            rank,
            neighbor,
            n_common,
            round(float(distance), 6),
            user in neighbor_ids[neighbor],
        )
        for user in sorted(reference)
        for rank, (distance, neighbor, n_common) in enumerate(reference[user], 1)
    ]
    expected = []
    for user, neighbors in sorted(neighbor_ids.items()):
        unseen = [
            s
            for s in brute_force.rank_items(histories, neighbors)
            if s[0] not in histories[user]
        ]
        expected += [
            (user, r, i, round(float(s), 6)) for r, (i, s) in enumerate(unseen[:3], 1)
        ]
    assert top_items == expected


def test_identical_users_are_deduplicated_into_one_profile(spark):
    histories = brute_force.random_histories(5, n_users=60, n_items=40, n_hot=1)
    histories |= dict.fromkeys(range(-20, 900, 10), {item: 3.5 for item in range(12)})
    ratings = create_small_table(spark, brute_force.as_rows(histories), RATING_SCHEMA)
    search = NeighborSearch(ratings, 4, SearchLimits(hot_size=30))
    assert search.matcher.crowd.profiles.filter("size = 92").count() == 1
    assert rows(
        edges(search.nearest(ratings, pad=True)), "user_id", "rank", "neighbor_id"
    ) == [
        (user, rank, neighbor)
        for user in sorted(histories)
        for rank, (_, neighbor, _) in enumerate(
            brute_force.nearest(histories, user, 4, 5, True), 1
        )
    ]


def test_candidate_queue_is_extended_when_exhausted_by_direct_matches(spark):
    """Users 1 to 20 agree with user 0 on the hot item but disagree on their other co-rated item."""
    histories = {0: {0: 5, 1: 5}} | {user: {0: 5, 1: 1} for user in range(1, 21)}
    histories |= {user: {0: 5} for user in range(21, 40)}
    ratings = create_small_table(spark, brute_force.as_rows(histories), RATING_SCHEMA)
    neighbors = NeighborSearch(ratings, 2, SearchLimits(hot_size=30)).nearest(ratings)
    assert rows(edges(neighbors).filter("user_id = 0"), "neighbor_id") == [(21,), (22,)]


def test_hot_items_are_detected_by_total_count_across_segments(spark):
    histories = brute_force.random_histories(7, n_users=600, n_items=30, n_hot=1)
    ratings = create_small_table(spark, brute_force.as_rows(histories), RATING_SCHEMA)
    segmented = ratings.withColumn("segment", F.col("user_id") % 120)
    search = NeighborSearch(segmented, 2, SearchLimits(hot_size=300))
    assert search.matcher.crowd.members.count() == sum(
        0 in rated for rated in histories.values()
    )

    def get_expected_neighbors(user):
        segment = {
            other: rated
            for other, rated in histories.items()
            if (other - user) % 120 == 0
        }
        return [
            neighbor
            for _, neighbor, _ in brute_force.nearest(segment, user, 2, 5, True)
        ]

    actual = search.nearest(segmented, pad=True).select(
        "user_id", "neighbors.neighbor_id"
    )
    assert rows(actual) == [
        (user, get_expected_neighbors(user)) for user in sorted(histories)
    ]


def test_item_rated_by_all_users_avoids_pairwise_join(spark):
    """A self-join of these raters would produce 900 million rows."""
    rating_col = (F.col("id") % 5 + 1.0).alias("rating")
    ratings = spark.range(30_000).select(
        F.col("id").alias("user_id"), F.lit(55).alias("item_id"), rating_col
    )
    graph = edges(NeighborSearch(ratings, 3).nearest(ratings))
    assert graph.count() == 90_000
    assert rows(graph.filter("user_id = 7"), "neighbor_id", "distance") == [
        (2, 5),
        (12, 5),
        (17, 5),
    ]
