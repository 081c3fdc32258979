"""Matrix products between a small batch of queries and one bounded cell of candidates.

Each factory preprocesses a cell and returns a handler that scores query batches against it.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tastemap.kernels.arrays import columns, flatten_list_columns, stable_divide

BatchHandler = Callable[[pa.RecordBatch], dict[str, np.ndarray]]

KEY_BATCH_SIZE = 1024
# Round distances so that equal ones still tie when computed in different cells.
DISTANCE_DECIMALS = 11


def n_smallest_per_row(costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``n`` lowest finite costs per row. Ties go to the first column."""
    kth = min(n, costs.shape[1]) - 1
    cutoffs = np.minimum(
        np.partition(costs, kth, axis=1)[:, [kth]], np.finfo(float).max
    )
    below, tied = costs < cutoffs, costs == cutoffs
    n_remaining = n - below.sum(axis=1, keepdims=True)
    return np.nonzero(
        below | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def _dense(n_rows: int, entries: list[np.ndarray], keys: np.ndarray) -> tuple:
    """Convert sparse rows to dense indicator and value matrices over the sorted ``keys``."""
    rows, cols, values = (array[np.isin(entries[1], keys)] for array in entries)
    present, matrix = np.zeros((2, n_rows, len(keys)))
    present[rows, keys.searchsorted(cols)], matrix[rows, keys.searchsorted(cols)] = (
        1,
        values,
    )
    return present, matrix


def closest_vectors(cell: pa.Table, n: int) -> BatchHandler:
    """Build a handler that finds the ``n`` nearest neighbours of each ``id, dims, values`` row."""
    cell = cell.sort_by("id")
    entries = flatten_list_columns(cell, "dims", "values")
    dims = np.unique(entries[1])
    _, candidates = _dense(len(cell), entries, dims)
    half_sq_norms = (candidates**2).sum(axis=1) / 2

    def handle_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        rows, query_dims, values = query_entries = flatten_list_columns(
            batch, "dims", "values"
        )
        _, queries = _dense(len(batch), query_entries, dims)
        sq_residuals = np.bincount(
            rows, ~np.isin(query_dims, dims) * values**2, len(batch)
        )
        row, best = n_smallest_per_row(half_sq_norms - queries @ candidates.T, n)
        distance = np.sqrt(
            ((queries[row] - candidates[best]) ** 2).sum(axis=1) + sq_residuals[row]
        )
        return {
            "id": batch["id"].to_numpy()[row],
            "match_id": cell["id"].to_numpy()[best],
            "distance": distance.round(DISTANCE_DECIMALS),
        }

    return handle_batch


def make_top_n_predictor(cell: pa.Table, n: int) -> BatchHandler:
    """Build a handler that finds the top ``n`` unrated items for each user.

    Query batches have the columns ``user_id, bias, factors, rated``.
    """
    cell = cell.sort_by("item_id")
    item_ids, item_bias = columns(cell, "item_id", "bias")
    item_factors = flatten_list_columns(cell, "factors")[1].reshape(len(cell), -1)

    def handle_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        user_ids, user_bias = columns(batch, "user_id", "bias")
        user_factors = flatten_list_columns(batch, "factors")[1].reshape(len(batch), -1)
        scores = user_factors @ item_factors.T + item_bias + user_bias[:, None]
        row, rated = flatten_list_columns(batch, "rated")
        scores[row, item_ids.searchsorted(rated)] = -np.inf
        row, best = n_smallest_per_row(-scores, n)
        return {
            "user_id": user_ids[row],
            "item_id": item_ids[best],
            "score": scores[row, best],
        }

    return handle_batch


def cheapest_profiles(
    cell: pa.Table, n: int, power: int, cost: Callable
) -> BatchHandler:
    """Build a handler that finds the ``n`` lowest-cost profiles for each query.

    Query batches have ``asked, keys, values, setting, bar``, where ``bar`` is the maximum cost.
    ``cost`` takes the number of shared keys, the sum of ``difference ** power`` over those keys,
    and the setting, and returns a numerator and denominator. Binomial expansion turns that sum
    into a matrix product.
    """
    cell = cell.sort_by("lowest")
    entries = flatten_list_columns(cell, "keys", "values")

    def handle_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        query_entries = flatten_list_columns(batch, "keys", "values")
        shared_keys = np.intersect1d(query_entries[1], entries[1])
        counts, totals = np.zeros((2, len(batch), len(cell)))
        for keys in np.split(
            shared_keys, range(KEY_BATCH_SIZE, len(shared_keys), KEY_BATCH_SIZE)
        ):
            has_a, a = _dense(len(batch), query_entries, keys)
            has_b, b = _dense(len(cell), entries, keys)
            left = [
                math.comb(power, j) * has_a * (-a) ** (power - j)
                for j in range(power + 1)
            ]
            totals += (
                np.hstack(left) @ np.hstack([has_b * b**j for j in range(power + 1)]).T
            )
            counts += has_a @ has_b.T
        setting, max_cost = (
            column[:, None] for column in columns(batch, "setting", "bar")
        )
        costs = stable_divide(*cost(np.maximum(counts, 1), totals, setting))
        row, best = n_smallest_per_row(
            np.where((counts > 0) & (costs <= max_cost), costs, np.inf), n
        )
        return {
            "asked": batch["asked"].to_numpy()[row],
            "profile": cell["profile"].to_numpy()[best],
            "size": cell["size"].to_numpy()[best],
            "cost": costs[row, best],
        }

    return handle_batch
