"""Plan sequence packing using only the histogram of piece lengths.

Implements non-negative least-squares histogram packing from Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on the sequence length, not on the
number of pieces.
"""

import bisect
import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded into this many buckets, which gives about 5,600 patterns.
LENGTH_CLASSES = 256


class Run(NamedTuple):
    """Slots for ``count`` equal-length pieces in consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def enumerate_packing_patterns(capacity: int) -> np.ndarray:
    """Return all combinations of up to three sizes summing to ``capacity``, descending, 0-padded."""
    return np.array(
        [
            (capacity - small - middle, middle, small)
            for small in range(capacity // 3 + 1)
            for middle in range(small, (capacity - small) // 2 + 1)
        ]
    )


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the pattern repeat counts to ``histogram`` using non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are sizes, so
    rounding the counts introduces little error.
    """
    one_hot = np.eye(len(histogram))
    one_hot[0] = 0
    scale = max(histogram.max(), 1)
    target = histogram / scale
    active = np.zeros(0, int)
    weights = np.zeros(0)
    residual = target
    for _ in range(8 * len(histogram)):
        gains = residual[patterns].sum(axis=1)
        if gains.max() < 1e-8:
            break
        active = np.append(active, gains.argmax())
        weights = np.append(weights, 0.0)
        while True:
            packing_matrix = one_hot[patterns[active]].sum(axis=1)
            solution = np.linalg.solve(
                packing_matrix @ packing_matrix.T, packing_matrix @ target
            )
            is_negative = solution < 0
            if not is_negative.any():
                break
            step = (
                weights[is_negative] / (weights[is_negative] - solution[is_negative])
            ).min()
            weights = weights + step * (solution - weights)
            active = active[weights > 1e-12]
            weights = weights[weights > 1e-12]
        weights = solution
        residual = target - solution @ packing_matrix
    repeats = np.zeros(len(patterns))
    repeats[active] = weights * scale
    return repeats


class _PackingPlan:
    """Bin-packing state. Identical open sequences are grouped as (free space, first id, count)."""

    def __init__(self, histogram: Mapping[int, int], max_length: int):
        self.runs: list[Run] = []
        self._left = dict(histogram)
        self._histogram = histogram
        self._max_length = max_length
        self._open: list[tuple[int, int, int]] = []
        self._n_sequences = 0

    def _add_sequences(self, lengths: list[int], count: int) -> None:
        free_space = self._max_length
        first_id = self._n_sequences
        self._n_sequences += count
        for length in lengths:
            free_space = self._place(length, free_space, first_id, count, 1)
        self._keep_open(free_space, first_id, count)

    def repeat(self, buckets: list[list[int]], repeats: int) -> None:
        """Fill sequences exactly from a pattern, choosing the last length to offset rounding error."""
        for leading_lengths in itertools.product(*buckets[:-1]):
            lengths = [*leading_lengths, self._max_length - sum(leading_lengths)]
            if count := min(
                repeats, *(self._left.get(n, 0) // lengths.count(n) for n in lengths)
            ):
                self._add_sequences(lengths, count)
                repeats -= count

    def best_fit(self, length: int) -> None:
        """Assign each remaining piece of this length to the sequence with the tightest fit."""
        while remaining := self._left[length]:
            index = bisect.bisect_left(self._open, (length,))
            if index == len(self._open):
                self._add_sequences(
                    [], max(remaining // (self._max_length // length), 1)
                )
            free_space, first_id, count = self._open.pop(index)
            per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // per_sequence)
            self._keep_open(
                self._place(length, free_space, first_id, n_used, per_sequence),
                first_id,
                n_used,
            )
            self._keep_open(free_space, first_id + n_used, count - n_used)

    def _place(
        self, length: int, free_space: int, first_id: int, count: int, per_sequence: int
    ) -> int:
        rank = self._histogram[length] - self._left[length]
        self.runs.append(
            Run(
                length,
                rank,
                count * per_sequence,
                first_id,
                per_sequence,
                self._max_length - free_space,
            )
        )
        self._left[length] -= count * per_sequence
        return free_space - per_sequence * length

    def _keep_open(self, free_space: int, first_id: int, count: int) -> None:
        if free_space and count:
            bisect.insort(self._open, (free_space, first_id, count))


def plan_runs(histogram: Mapping[int, int], max_length: int) -> list[Run]:
    """Build a packing plan with a slot for every piece, given the piece count for each length."""
    if any(length is None or not 1 <= length <= max_length for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {max_length}.")
    capacity = min(max_length, LENGTH_CLASSES)
    buckets: list[list[int]] = [[] for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        buckets[max(round(length * capacity / max_length), 1)].append(length)
    bucket_counts = np.array(
        [sum(histogram[length] for length in bucket) for bucket in buckets]
    )

    patterns = enumerate_packing_patterns(capacity)
    repeats = np.rint(fit_pattern_counts(patterns, bucket_counts)).astype(np.int64)
    plan = _PackingPlan(histogram, max_length)
    for index in np.flatnonzero(repeats):
        plan.repeat(
            [buckets[size] for size in patterns[index] if size], int(repeats[index])
        )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.runs
