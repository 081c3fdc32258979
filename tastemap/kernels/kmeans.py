"""The two phases of a k-means iteration: computing partial sums per block, and merging them.

Centroids and sums are stored as rows of ``stack, kind, dim, slots, values``, each holding the
values of several centroids in one dimension. Any subset of the dimensions can be processed
independently.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.kernels.arrays import columns, flatten_list_columns, spans, sum_by_key

ROW_LAYOUT = pa.schema(
    {
        "stack": pa.int32(),
        "kind": pa.int32(),
        "dim": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)

# Row kinds. Per dimension: previous centroid coordinates, cluster sums, and one block's partial
# sums. Per slot: cluster sizes, squared norms of the sums, and dot products of the sums with the
# previous coordinates (the last two over a subset of the dimensions).
BEFORE, TOTAL, PART, COUNT, SQUARE, OVERLAP = range(6)

# Squared distances within this relative tolerance are tied, to absorb floating-point error.
TIE_TOLERANCE = 1e-12
# Minimum fraction of non-zeros for using dense matrix multiplication.
DENSE_FILL = 1 / 12
# A centroid that overlaps this fraction of the sparse entries is multiplied with all at once.
WIDE_REACH = 1 / 4
# Number of distances computed per batch, sized to fit in the CPU cache.
SLAB = 24_000
# Number of centroid rows expanded to coordinates per batch.
CENTER_ROWS = 4096
# Buffered partial sums are merged once they exceed this many bytes.
FOLD_AFTER = 1 << 26


class Stack(NamedTuple):
    """A batch of models with the same ``k``. Centroid j of model m has slot ``m * k + j``."""

    number: int
    k: int
    held_out: int | None
    """The fold excluded from training."""
    moving: np.ndarray
    """Whether each model has yet to converge."""
    counts: np.ndarray
    """Cluster sizes. A centroid is sum / count, or keeps its previous position if count is 0."""
    sq_norms: np.ndarray
    first_slot: int = 0
    """Slot offset in the stored rows, if this stack was sliced from a larger one."""

    @classmethod
    def at_start(
        cls, number: int, k: int, held_out: int | None, sq_norms: np.ndarray
    ) -> "Stack":
        is_active = np.ones(len(sq_norms) // k, bool)
        return cls(number, k, held_out, is_active, np.zeros(len(sq_norms)), sq_norms)

    @property
    def n_slots(self) -> int:
        return len(self.counts)

    def alone(self, model: int) -> "Stack":
        slots = slice(model * self.k, (model + 1) * self.k)
        stats = {"counts": self.counts[slots], "sq_norms": self.sq_norms[slots]}
        return self._replace(
            moving=self.moving[[model]], first_slot=slots.start, **stats
        )

    def by_model(
        self, rows: pa.Table, models: Iterable[int]
    ) -> Iterator[tuple[int, pa.Table]]:
        """Split the rows by model, keeping only cells that define current centroid coordinates."""
        row, slots, values = flatten_list_columns(rows, "slots", "values")
        is_current = (
            np.where(self.counts > 0, TOTAL, BEFORE)[slots]
            == rows["kind"].to_numpy()[row]
        )
        model_ids = np.where(is_current, slots // self.k, -1)
        for model in models:
            idx = np.flatnonzero(model_ids == model)
            offsets = np.flatnonzero(np.diff(row[idx], prepend=-1, append=-2)).astype(
                np.int32
            )
            keys = rows.select(["stack", "kind", "dim"]).take(row[idx[offsets[:-1]]])
            lists = (
                pa.ListArray.from_arrays(offsets, cells[idx])
                for cells in (slots, values)
            )
            yield model, pa.table([*keys.columns, *lists], ROW_LAYOUT)

    def coordinates(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, slot and value of each non-zero centroid coordinate."""
        divisors = np.full((OVERLAP + 1, self.n_slots), np.inf)
        divisors[BEFORE, self.counts == 0] = 1
        divisors[TOTAL, self.counts > 0] = self.counts[self.counts > 0]
        row, slots, values = flatten_list_columns(rows, "slots", "values")
        slots = slots - self.first_slot
        coords = values / divisors[rows["kind"].to_numpy()[row], slots]
        nonzero = coords.nonzero()[0]
        return row[nonzero], slots[nonzero], coords[nonzero]

    def as_rows(
        self, kind: int, dims: np.ndarray, cells: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Build rows from ``cells``, the sorted flat indices ``index in dims * n_slots + slot``."""
        dim_idx, slots = np.divmod(cells, self.n_slots)
        slots += self.first_slot
        offsets = np.flatnonzero(np.diff(dim_idx, prepend=-1, append=-2)).astype(
            np.int32
        )
        return pa.table(
            {
                "stack": np.full(len(offsets) - 1, self.number, np.int32),
                "kind": np.full(len(offsets) - 1, kind, np.int32),
                "dim": dims[dim_idx[offsets[:-1]]],
                "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values.astype(float)),
            }
        )

    def per_slot(
        self, kind: int, slots: np.ndarray, weights: np.ndarray | None = None
    ) -> pa.Table:
        sums = np.bincount(slots, weights, self.n_slots)
        return self.as_rows(kind, np.zeros(1, np.int64), np.arange(self.n_slots), sums)

    def moved(
        self,
        counts: np.ndarray,
        sq_sums: np.ndarray,
        dot_products: np.ndarray,
        tolerance: float,
    ) -> "Stack":
        """Return the updated stack. A model converges once no centroid shift exceeds tolerance."""
        divisors = np.maximum(counts, 1)
        sq_norms = np.where(counts > 0, sq_sums / divisors**2, self.sq_norms)
        sq_shifts = (1 + 1e-15) * (
            sq_norms + self.sq_norms
        ) - 2 * dot_products / divisors
        has_moved = (counts > 0) & (sq_shifts > tolerance**2)
        is_active = has_moved.reshape(-1, self.k).any(axis=1)
        return self._replace(moving=is_active, counts=counts, sq_norms=sq_norms)


def start(
    number: int, k: int, held_out: int | None, seeds: pa.Table
) -> tuple[Stack, pa.Table]:
    """Initialize a stack and its centroid rows from seed vectors, ``k`` per model."""
    slots, entry_dims, values = flatten_list_columns(seeds, "dims", "values")
    stack = Stack.at_start(
        number, k, held_out, np.bincount(slots, values**2, len(seeds))
    )
    dims, dim_idx = _dictionary_encode(entry_dims)
    return stack, stack.as_rows(
        BEFORE, dims, *sum_by_key(dim_idx * len(seeds) + slots, values)
    )


def _dictionary_encode(dims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(dims).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def encode_rows(rows: pa.Table) -> pa.Table:
    """Pack rows into one row of small ints, which compress far better than offsets and doubles."""
    slots, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("slots", "values")
    )
    distinct, codes = _dictionary_encode(values)
    lengths = pc.list_value_length(rows["slots"]).to_numpy()
    int_arrays = *columns(rows, "stack", "kind"), lengths, slots, codes
    arrays = [
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in int_arrays
    ]
    arrays += [np.diff(rows["dim"].to_numpy(), prepend=0), distinct]
    lists = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
    return pa.table(
        lists, ["stacks", "kinds", "lengths", "slots", "codes", "steps", "values"]
    )


def decode_rows(encoded: pa.Table) -> pa.Table:
    """Losslessly restore the rows encoded by :func:`encode_rows`."""
    arrays = (pc.list_flatten(column).to_numpy() for column in encoded.columns)
    stacks, kinds, lengths, slots, codes, dim_deltas, values = arrays
    offsets = np.append(0, lengths.cumsum(dtype=np.int32)).astype(np.int32)
    cells = slots.astype(np.int32), values.take(codes)
    keys = stacks.astype(np.int32), kinds.astype(np.int32), dim_deltas.cumsum()
    return pa.table(
        [*keys, *(pa.ListArray.from_arrays(offsets, c) for c in cells)], ROW_LAYOUT
    )


class VectorBlock:
    """A block of sparse vectors, given as lists of ``dims`` and ``values``.

    Frequent dimensions are multiplied as a dense matrix. In the rest, each non-zero is multiplied
    only with the centroids that have its dimension, plus the few *wide* centroids that overlap a
    large fraction of the sparse entries.
    """

    def __init__(self, vectors: pa.Table):
        rows, entry_dims, values = flatten_list_columns(vectors, "dims", "values")
        self._vectors = vectors
        distinct, codes = _dictionary_encode(entry_dims)
        self._dims, ranks = np.unique(distinct, return_inverse=True)
        dims = ranks.take(codes)
        self._entries = rows, dims, values
        self._lengths = np.bincount(rows, minlength=len(vectors))
        self._sq_norms = np.bincount(rows, values**2, len(vectors))

        dim_counts = np.maximum(np.bincount(dims), len(dims) / max(len(self._dims), 1))
        self._is_dense = dim_counts >= DENSE_FILL * len(vectors)
        self._dense_column = self._is_dense.cumsum() - 1
        is_dense = self._is_dense[dims]
        self._dense = np.zeros((len(vectors), self._is_dense.sum()))
        self._dense[rows[is_dense], self._dense_column[dims[is_dense]]] = values[
            is_dense
        ]
        self._sparse = rows[~is_dense], dims[~is_dense], values[~is_dense]
        self._sparse_usage = np.bincount(self._sparse[1], minlength=len(self._dims))
        self._sparse_starts = np.flatnonzero(np.diff(self._sparse[0], prepend=-1))

    def sq_distances(self, stack: Stack, centroids: pa.Table) -> np.ndarray:
        """Return the squared distance from every centroid to every vector."""
        scores = np.hstack([scores for _, scores in self._scores(stack, centroids)])
        return np.maximum(scores + self._sq_norms, 0)

    def nearest(self, stack: Stack, centroids: pa.Table) -> pa.Table:
        """Return the nearest centroid's ``label`` and squared distance, per model and vector.

        Ties go to the lowest label.
        """
        labels, min_scores = self._labels(stack, centroids)
        model, row = np.divmod(np.arange(labels.size), labels.shape[1])
        return pa.table(
            {
                "stack": np.full(labels.size, stack.number, np.int32),
                "model": model + stack.first_slot // stack.k,
                "id": self._vectors["id"].take(row),
                "fold": self._vectors["fold"].take(row),
                "label": labels.ravel(),
                "sq_distance": np.maximum(min_scores + self._sq_norms, 0).ravel(),
            }
        )

    def own_and_next(self, stack: Stack, centroids: pa.Table) -> pa.Table:
        """Return each vector's squared distance to its assigned and nearest other centroid.

        The assigned slot is read from the ``fold`` column.
        """
        slots = self._vectors["fold"].to_numpy()
        pairs = np.empty((2, len(slots)))
        for rows, scores in self._scores(stack, centroids):
            assigned = slots[rows], np.arange(scores.shape[1])
            pairs[0, rows], scores[assigned] = scores[assigned], np.inf
            pairs[1, rows] = scores.min(axis=0)
        return pa.table(
            [slots, *np.maximum(pairs + self._sq_norms, 0)], ["label", "own", "next"]
        )

    def sums(self, stack: Stack, centroids: pa.Table) -> pa.Table:
        """Compute partial sums and counts, skipping converged models to freeze their centroids."""
        first_slots = np.arange(0, stack.n_slots, stack.k)[:, None]
        slots = (self._labels(stack, centroids)[0] + first_slots)[stack.moving]
        if self._is_dense.all():
            totals = np.zeros((len(self._dims), stack.n_slots))
            for rows in self._slabs(stack.n_slots):
                membership = np.zeros((rows.stop - rows.start, stack.n_slots))
                np.put_along_axis(membership, slots[:, rows].T, 1, axis=1)
                totals += self._dense[rows].T @ membership
            cells = np.flatnonzero(totals)
            partial_sums = cells, totals.ravel()[cells]
        else:
            partial_sums = self._sparse_sums(slots, stack.n_slots)
        counts = stack.per_slot(COUNT, slots.ravel())
        return pa.concat_tables(
            [stack.as_rows(PART, self._dims, *partial_sums), counts]
        )

    def _sparse_sums(
        self, slots: np.ndarray, n_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted cell indices and their sums, given each vector's slot in each model.

        Slots with at least as many non-zeros as dimensions use a dense row to avoid sorting.
        """
        (rows, dims, values), n_dims = self._entries, len(self._dims)
        slot_nnz = np.bincount(
            slots.ravel(), np.tile(self._lengths, len(slots)), n_slots
        )
        is_large = slot_nnz >= n_dims
        large = np.flatnonzero(is_large)
        values = np.tile(values, len(slots))
        # All other slots map to row 0, which is discarded.
        flat_idx = (is_large * is_large.cumsum() * n_dims)[slots].repeat(
            self._lengths, axis=1
        )
        small = np.flatnonzero(flat_idx == 0)
        flat_idx += dims
        totals = np.bincount(flat_idx.ravel(), values)[n_dims:]
        nonzero = np.flatnonzero(totals)
        (large_idx, dim), (model, entry) = np.divmod(nonzero, n_dims), np.divmod(
            small, len(dims)
        )
        cells = (
            dim * n_slots + large[large_idx],
            dims[entry] * n_slots + slots[model, rows[entry]],
        )
        return sum_by_key(
            np.concatenate(cells), np.concatenate([totals[nonzero], values[small]])
        )

    def _labels(
        self, stack: Stack, centroids: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first nearest centroid and ``distance^2 - norm^2``, per model and vector."""
        k, n_models = stack.k, len(stack.moving)
        priority = np.arange(k, 0, -1, dtype=np.min_scalar_type(k))[:, None]
        labels = np.empty((n_models, len(self._dense)), np.intp)
        min_scores = np.empty(labels.shape)
        for rows, scores in self._scores(stack, centroids):
            scores = scores.reshape(n_models, k, -1)
            min_scores[:, rows] = best = scores.min(axis=1)
            best += TIE_TOLERANCE * (self._sq_norms[rows] + np.abs(best))
            labels[:, rows] = k - ((scores <= best[:, None]) * priority).max(axis=1)
        return labels, min_scores

    def _scores(
        self, stack: Stack, centroids: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``|centroid|^2 - 2 * dot(centroid, vector)`` in batches, as slots by vectors."""
        dense_weights = np.zeros((stack.n_slots, self._dense.shape[1]))
        dim_idx = (
            pc.index_in(centroids["dim"], pa.array(self._dims)).fill_null(-1).to_numpy()
        )
        used = np.flatnonzero(dim_idx >= 0)
        used = used[np.argsort(dim_idx[used])]
        centroids = centroids.take(used)
        dim_idx = dim_idx[used]
        dim_nnz = np.zeros(len(self._dims), np.intp)
        slots = [np.zeros(0, np.min_scalar_type(stack.n_slots))]
        weights = [np.zeros(0)]
        for offset in range(0, len(used), CENTER_ROWS):
            row, coord_slots, coords = stack.coordinates(
                centroids.slice(offset, CENTER_ROWS)
            )
            dims = dim_idx[offset:].take(row)
            dense = np.flatnonzero(self._is_dense.take(dims))
            dense_weights[coord_slots[dense], self._dense_column[dims[dense]]] = (
                -2 * coords[dense]
            )
            np.add.at(dim_nnz, dims, 1)
            slots.append(coord_slots.astype(slots[0].dtype))
            weights.append(-2 * coords)
        del centroids

        slots = np.concatenate(slots)
        weights = np.concatenate(weights)
        dims = np.arange(len(dim_nnz), dtype=np.int32).repeat(dim_nnz)
        wide_slots, products = self._wide_products(slots, dims, weights)
        is_sparse = ~(np.isin(slots, wide_slots) | self._is_dense.take(dims))
        slots = slots[is_sparse]
        weights = weights[is_sparse]
        dim_nnz = np.bincount(dims[is_sparse], minlength=len(dim_nnz))

        matched_entries = np.flatnonzero((dim_nnz > 0).take(self._sparse[1]))
        entry_rows, entry_dims, values = (
            array.take(matched_entries) for array in self._sparse
        )
        sizes = dim_nnz.take(entry_dims)
        ends = dim_nnz.cumsum().take(entry_dims)
        for rows in self._slabs(stack.n_slots):
            scores = dense_weights @ self._dense[rows].T
            scores += stack.sq_norms[:, None]
            scores[wide_slots] += products[:, rows]
            batch = slice(*entry_rows.searchsorted([rows.start, rows.stop]))
            idx = spans(ends[batch], sizes[batch])
            cells = slots.take(idx) * np.intp(scores.shape[1])
            cells += (entry_rows[batch] - rows.start).repeat(sizes[batch])
            np.add.at(
                scores.ravel(),
                cells,
                values[batch].repeat(sizes[batch]) * weights.take(idx),
            )
            yield rows, scores

    def _wide_products(
        self, slots: np.ndarray, dims: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the wide slots and their dot products with each vector's sparse entries."""
        rows, entry_dims, values = self._sparse
        coverage = np.bincount(slots, self._sparse_usage.take(dims))
        # Cap the number of wide slots so the product matrix stays smaller than the block.
        candidates = np.argsort(-coverage)[
            : 3 * len(values) // max(len(self._dense), 1)
        ]
        wide_slots = candidates[coverage[candidates] >= WIDE_REACH * len(values)]
        products = np.zeros((len(wide_slots), len(self._dense)))
        starts = self._sparse_starts
        for slot, product in zip(wide_slots, products):
            idx = np.flatnonzero(slots == slot)
            terms = np.bincount(dims[idx], weights[idx], len(self._dims)).take(
                entry_dims
            )
            terms *= values
            product[rows[starts]] = np.add.reduceat(terms, starts)
        return wide_slots, products

    def _slabs(self, n_slots: int) -> Iterator[slice]:
        n_rows = len(self._dense)
        starts = [*range(0, n_rows, max(SLAB // n_slots, 64)), n_rows]
        return map(slice, starts, starts[1:])


def merge_partial_sums(stack: Stack, tables: Iterable[pa.Table]) -> pa.Table:
    """Merge a stack's previous rows with the blocks' partial sums, for a subset of dimensions.

    Previous coordinates are kept only for empty clusters, whose centroids do not change.
    """
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table.cast(ROW_LAYOUT))
        buffered_bytes += table.nbytes
        if buffered_bytes > FOLD_AFTER:
            buffer = _aggregate_rows(stack, pa.concat_tables(buffer), PART)
            buffered_bytes = 0
    return pa.concat_tables(_aggregate_rows(stack, pa.concat_tables(buffer), TOTAL))


def _aggregate_rows(stack: Stack, rows: pa.Table, kind: int) -> list[pa.Table]:
    row_dims, kinds = columns(rows, "dim", "kind")
    dims, dim_idx = _dictionary_encode(row_dims)

    def sum_cells(
        mask: np.ndarray, row: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> tuple:
        return sum_by_key(dim_idx[mask][row] * stack.n_slots + slots, values)

    cells, totals = sum_cells(
        kinds == PART,
        *flatten_list_columns(rows.filter(kinds == PART), "slots", "values"),
    )
    old_cells, coords = sum_cells(
        kinds <= TOTAL, *stack.coordinates(rows.filter(kinds <= TOTAL))
    )
    old_idx = old_cells.searchsorted(cells)
    aligned_coords = np.append(coords, 0)[old_idx] * (
        np.append(old_cells, -1)[old_idx] == cells
    )
    slots = cells % stack.n_slots
    slot_counts = flatten_list_columns(rows.filter(kinds == COUNT), "slots", "values")[
        1:
    ]
    if kind == TOTAL:
        is_empty = (
            np.bincount(*slot_counts, stack.n_slots)[old_cells % stack.n_slots] == 0
        )
        old_cells = old_cells[is_empty]
        coords = coords[is_empty]
    return [
        stack.as_rows(BEFORE, dims, old_cells, coords),
        stack.as_rows(kind, dims, cells, totals),
        stack.per_slot(COUNT, *slot_counts),
        stack.per_slot(SQUARE, slots, totals**2),
        stack.per_slot(OVERLAP, slots, totals * aligned_coords),
    ]
