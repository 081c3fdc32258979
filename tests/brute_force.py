"""Brute-force Python reference implementations used to verify the Spark models."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np

Histories = dict[int, dict[int, Fraction]]


def random_histories(
    seed: int, n_users: int, n_items: int, n_hot: int, step: int = 2
) -> Histories:
    """Generate skewed rating histories.

    Most users rate each of the first ``n_hot`` items, and one user rates all the remaining items.
    """
    rng = random.Random(seed)
    histories = {}
    for user in rng.sample(range(1, 10 * n_users), n_users):
        hot_items = [item for item in range(n_hot) if rng.random() < 0.7]
        n_tail_items = rng.choice([0, 1, 1, 2, 4, 9]) if histories else n_items - n_hot
        items = hot_items + rng.sample(range(n_hot, n_items), n_tail_items) or [
            n_items + user
        ]
        histories[user] = {
            item: Fraction(rng.randint(3 * step, 4 * step), step) for item in items
        }
    return histories


def as_rows(histories: Histories) -> list[tuple]:
    return [
        (user, item, float(r))
        for user, history in histories.items()
        for item, r in history.items()
    ]


def nearest(
    histories: Histories, user: int, k: int, penalty: int, pad: bool
) -> list[tuple]:
    """Return ``(distance, neighbor, n_common)`` for the nearest users, using exact arithmetic."""
    history, candidates = histories[user], []
    for other_user, other_history in histories.items():
        common_items = history.keys() & other_history.keys()
        if other_user != user and (common_items or pad):
            sq_distance = sum(
                (history[item] - other_history[item]) ** 2 for item in common_items
            )
            candidates.append(
                (
                    (
                        (sq_distance + penalty) / len(common_items)
                        if common_items
                        else math.inf
                    ),
                    other_user,
                    len(common_items),
                )
            )
    return sorted(candidates)[:k]


def rank_items(histories: Histories, neighbors: list[int]) -> list[tuple]:
    """Return ``(item, score)`` for every item rated by the neighbours, highest score first."""
    ratings_by_item = defaultdict(list)
    for neighbor in neighbors:
        for item, rating in histories[neighbor].items():
            ratings_by_item[item].append(rating)
    scores = {
        i: sum(r) / len(r) + Fraction(len(r), len(neighbors))
        for i, r in ratings_by_item.items()
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))


def sq_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - center) ** 2).sum(axis=1) for center in centers], axis=1
    )


def cost(points: np.ndarray, centers: np.ndarray) -> float:
    return sq_distances(points, centers).min(axis=1).sum()


def lloyd(points: np.ndarray, centers: np.ndarray, iterations: int = 10) -> np.ndarray:
    centers = centers.copy()
    for _ in range(iterations):
        labels = sq_distances(points, centers).argmin(axis=1)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers
