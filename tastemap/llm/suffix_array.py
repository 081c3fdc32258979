"""Single-task suffix array construction using DC3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemap.llm.arrays import lengths_to_offsets

COMPARE_BATCH_SIZE = 1 << 14


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least the first ``depth`` symbols.

    Suffixes that start at 1 or 2 modulo 3 form the sample. Their leading triples are sorted and
    ranked, and the string of ranks is sorted recursively to a third of the depth. Every other
    suffix is within two symbols of a sample suffix, so the merge compares at most two symbols
    before using sample ranks.
    """
    n = len(symbols)
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    # The mod-1 half always ends in padding, so comparisons never cross into the mod-2 half.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _composite_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    is_new_triple = np.diff(triples[order]) != 0
    if depth > 3 and not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = lengths_to_offsets(is_new_triple)
        order = build_suffix_array(triple_ranks, -(-depth // 3))
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    one_symbol_keys = _composite_sort_keys(text[:n], rank[1 : n + 1])
    two_symbol_keys = _composite_sort_keys(text[:n], text[1 : n + 1], rank[2 : n + 2])
    mod0_order = np.argsort(one_symbol_keys[::3])
    merge_positions = (
        np.arange(len(mod0_order))
        + np.searchsorted(
            np.sort(one_symbol_keys[1::3]), one_symbol_keys[::3][mod0_order]
        )
        + np.searchsorted(np.sort(two_symbol_keys[2::3]), np.sort(two_symbol_keys[::3]))
    )
    merged = np.full(n, -1)
    merged[merge_positions] = 3 * mod0_order
    merged[merged < 0] = sample
    return merged


def _composite_sort_keys(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> np.ndarray:
    """Combine the columns into one integer key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def sorted_substrings(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings of ``length``, returning their starts and whether each equals the previous.

    ``symbols`` holds concatenated texts delimited by ``offsets``. No substring crosses a boundary.
    """
    remaining_length = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(symbols)
    )
    starts = build_suffix_array(symbols, length)
    starts = starts[remaining_length[starts] >= length]
    equals_previous = np.zeros(len(starts), bool)
    for batch_start in range(1, len(starts), COMPARE_BATCH_SIZE):
        batch_end = batch_start + COMPARE_BATCH_SIZE
        prefixes = sliding_window_view(symbols, length)[
            starts[batch_start - 1 : batch_end]
        ]
        equals_previous[batch_start:batch_end] = (prefixes[1:] == prefixes[:-1]).all(
            axis=1
        )
    return starts, equals_previous
