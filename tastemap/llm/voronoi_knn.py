"""An exact top-k inner-product join using Voronoi partitioning.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Its
pruning bounds require a metric, so vectors are first lifted onto a sphere where a higher inner
product means a smaller distance. The bounds only affect routing; scores are exact integers.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.arrays import build_list_array
from tastemap.llm.tables import deduplicate_by_key
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize

MAX_PIVOTS = 1024
BATCH_ROWS = 512
# Added to every bound to allow for floating-point error in distances on the unit sphere.
TOLERANCE = 1e-6

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sq_distances = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(sq_distances, 0))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, BATCH_ROWS)
            for offset in range(0, len(batch), BATCH_ROWS)
        )


class _SphericalTransform(NamedTuple):
    """Maps data onto the unit sphere by adding a coordinate, and queries by normalising them."""

    width: int
    longest: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / max(self.longest, 1.0)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1.0)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector`` (see :func:`quantize`). Ties are broken by
    the smaller id, and ``exclude_self`` drops matches with the query's own id. Each task processes
    about ``block_rows`` rows per side, regardless of cell skew. On unclustered data the bounds
    prune little, and the join degrades to a blocked scan.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Short vectors are zero-padded, and scores are clamped to the range of a long.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_best = k + exclude_self
    routed = route_to_groups(
        _clean_vectors(queries), _clean_vectors(data), n_best, block_rows
    )
    if routed is None:
        return create_small_table(data.sparkSession, [], RESULT_SCHEMA)
    queries, data, width = routed

    def score_tile(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _top_scores_in_tile(query_block, data_block, width, n_best)

    tile_key = ("group", "query_block", "data_block")
    query_tiles, data_tiles = _build_tiles(queries, data, block_rows)
    scores = query_tiles.groupBy(*tile_key).cogroup(data_tiles.groupBy(*tile_key))
    scores = scores.applyInArrow(score_tile, "query_id long, vec_id long, score long")
    if exclude_self:
        scores = scores.filter(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vectors = vectors.filter(F.forall("vector", lambda x: x.isNotNull()))
    return deduplicate_by_key(materialize(valid_vectors), "vec_id", "vector")


def route_to_groups(
    queries: DataFrame, data: DataFrame, n_best: int, group_rows: int
) -> tuple[DataFrame, DataFrame, int] | None:
    """Assign each query a ``group`` and replicate data rows to every group that needs them.

    Returns the routed queries, routed data and vector width, or None if either input is empty.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    n_data, data_width, max_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_data or not n_queries:
        return None
    transform = _SphericalTransform(max(data_width, query_width), max_norm)
    sample = data.orderBy(F.xxhash64("vec_id")).limit(
        min(math.isqrt(n_data), MAX_PIVOTS)
    )
    pivots = np.unique(
        transform.lift_data(sample.toArrow()["vector"].combine_chunks()), axis=0
    )
    pivot_dists = _pairwise_distances(pivots, pivots)

    queries = materialize(_assign_cells(queries, pivots, transform.lift_queries))
    cell_radii = sorted(queries.groupBy("cell").agg(F.max("distance")).collect())
    cells, radii = (np.array(column) for column in zip(*cell_radii))
    data_cells = _assign_cells(data, pivots, transform.lift_data)
    upper_bounds = (
        radii + _nth_neighbor_bound(data_cells, pivot_dists[cells], n_best) + TOLERANCE
    )
    groups = _group_cells(
        pivot_dists[np.ix_(cells, cells)], math.ceil(n_queries / group_rows)
    )
    membership = np.eye(groups.max() + 1, dtype=np.float32)[groups]

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            dists = _pairwise_distances(transform.lift_data(batch["vector"]), pivots)
            cell_dists = dists[:, cells]
            min_dists = dists.min(axis=1, keepdims=True)
            # Lower-bound the distance to any query in a cell: the query lies within the cell's
            # radius, and beyond the hyperplane that bisects the two pivots.
            separation = np.maximum(
                pivot_dists[np.ix_(dists.argmin(axis=1), cells)], 0.01
            )
            lower_bounds = np.maximum(
                cell_dists - radii, (cell_dists**2 - min_dists**2) / (2 * separation)
            )
            group_mask = (lower_bounds <= upper_bounds).astype(
                np.float32
            ) @ membership > 0
            target_groups = build_list_array(
                group_mask.sum(axis=1), np.nonzero(group_mask)[1]
            )
            yield batch.append_column("groups", target_groups)

    routed_data = materialize(
        data.mapInArrow(
            assign_groups, "vec_id long, vector array<long>, groups array<long>"
        )
    )
    cell_groups = create_small_table(
        data.sparkSession, zip(cells.tolist(), groups.tolist()), "cell long, group long"
    )
    return (
        queries.join(F.broadcast(cell_groups), "cell").select(
            "vec_id", "vector", "group"
        ),
        routed_data.select("vec_id", "vector", F.explode("groups").alias("group")),
        transform.width,
    )


def _assign_cells(df: DataFrame, pivots: np.ndarray, lift) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            distances = _pairwise_distances(lift(batch["vector"]), pivots)
            assigned = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield assigned.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign, "vec_id long, vector array<long>, cell long, distance double"
    )


def _nth_neighbor_bound(
    data_cells: DataFrame, pivot_dists: np.ndarray, n: int
) -> np.ndarray:
    """Upper-bound the distance to the ``n``-th nearest data row for each ``pivot_dists`` row."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    ranked = data_cells.select("cell", "distance", rank.alias("rank"))
    nearest = ranked.filter(F.col("rank") <= n).toArrow()
    if len(nearest) < n:
        return np.full(len(pivot_dists), np.inf)
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return np.array(
        [np.partition(row[cells] + distances, n - 1)[n - 1] for row in pivot_dists]
    )


def _group_cells(pivot_dists: np.ndarray, n_groups: int) -> np.ndarray:
    """Pick up to ``n_groups`` seeds by farthest-first traversal and group cells by nearest seed."""
    seeds, seed_dists = [0], pivot_dists[0]
    while len(seeds) < min(n_groups, len(pivot_dists)):
        seeds.append(seed_dists.argmax())
        seed_dists = np.minimum(seed_dists, pivot_dists[seeds[-1]])
    return pivot_dists[seeds].argmin(axis=0)


def _build_tiles(
    queries: DataFrame, data: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each group into blocks, with one tile per (query block, data block) pair."""

    def count_blocks(df: DataFrame) -> dict[int, int]:
        return dict(
            df.groupBy("group").agg(F.ceil(F.count("*") / block_rows)).collect()
        )

    query_blocks = count_blocks(queries)
    data_blocks = count_blocks(data)
    block_counts = create_small_table(
        data.sparkSession,
        ((group, query_blocks[group], n) for group, n in data_blocks.items()),
        "group long, query_blocks long, data_blocks long",
    )

    def assign_tiles(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        return df.join(F.broadcast(block_counts), "group").select(
            F.col("group").alias("group"),
            F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_column}s")).alias(hash_column),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)).alias(
                replica_column
            ),
            "vec_id",
            "vector",
        )

    return assign_tiles(queries, "query_block", "data_block"), assign_tiles(
        data, "data_block", "query_block"
    )


def _top_scores_in_tile(
    queries: pa.Table, data: pa.Table, width: int, n_best: int
) -> pa.Table:
    """Return each query's top ``n_best`` scores in one tile, breaking ties by the smaller id."""
    results = [np.zeros((3, 0), np.int64)]
    if len(data):
        data = data.sort_by("vec_id")
        ids = data["vec_id"].to_numpy()
        vectors = _to_matrix(data["vector"].combine_chunks(), width)
        n_best = min(n_best, len(ids))
        for batch in _slice_batches(queries.to_batches()):
            scores = _exact_inner_products(_to_matrix(batch["vector"], width), vectors)
            cutoff = np.partition(scores, -n_best, axis=1)[:, [-n_best]]
            above, tied = scores > cutoff, scores == cutoff
            max_ties = n_best - above.sum(axis=1, keepdims=True)
            query, row = np.nonzero(
                above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
            )
            query_ids = batch["vec_id"].to_numpy()
            results.append(np.stack([query_ids[query], ids[row], scores[query, row]]))
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _exact_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using big integers if doubles could lose precision."""
    left, right = a.astype(float), b.astype(float)
    if np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max() < 2**53:
        return (left @ right.T).astype(np.int64)
    return (
        (a.astype(object) @ b.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )
