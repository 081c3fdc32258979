"""Lloyd's algorithm for many models at once, partitioned by vector block and dimension range.

In each iteration, every block receives the centers for the dimensions it uses and sums its vectors
by nearest center. The partial sums are shuffled by model stack and dimension range, merged, and
written as the next table of centers. Only three statistics per center are collected to the driver.

The cached vectors are never reshuffled. Centers and partial sums are sent as payloads (the
``parcel`` column): compressed Arrow tables holding all rows for one destination. A block
deserializes the payloads of one model at a time.

Two optimizations, each guarded by a size threshold, change the plan but not the arithmetic: small
center tables are broadcast instead of shuffled, and small partial sums are merged on the driver
when there is at most one chunk of vectors per core.
"""

import contextlib
import itertools
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemap.kernels import kmeans as kernels
from tastemap.kernels.arrays import (
    columns,
    flatten_list_columns,
    serialize_table,
    spans,
    deserialize_table,
)
from tastemap.kernels.kmeans import ROW_LAYOUT, VectorBlock, Stack
from tastemap.operators.kmeans.settings import KMeansSettings
from tastemap.sources.workspace import materialize, relay, short_lived_shuffles

# Non-zero entries per vector block, and per chunk of a block evaluated on several models at once.
BLOCK_ENTRIES = 3_000_000
PIECE_ENTRIES = 500_000
# A single pass sends the centers only once, so it can use more, smaller blocks to save memory.
ONE_PASS_ENTRIES = 300_000
# Coordinates or partial sums per dimension range.
RANGE_CELLS = 8_000_000
MAX_PARTITIONS = 200_000
# Prime modulus and multiplier for hashing dimensions.
DIM_MODULUS, DIM_FACTOR = 2**31 - 1, 1_327_217_885

# ``to`` is the payload's destination: a block or a dimension range.
PARCEL_LAYOUT = pa.schema(
    {"stack": pa.int32(), "model": pa.int32(), "to": pa.int32(), "parcel": pa.binary()}
)
PARCEL_SCHEMA = from_arrow_schema(PARCEL_LAYOUT)
ROW_SCHEMA = from_arrow_schema(ROW_LAYOUT)
# The ``VectorBlock`` methods that a pass can call, mapped to their output schemas.
MEASURES = {
    "sums": PARCEL_SCHEMA,
    "nearest": "stack int, model long, id long, fold long, label long, sq_distance double",
    "own_and_next": "label long, own double, next double",
}


class Models(NamedTuple):
    stacks: list[Stack]
    """Each stack's number is its index in this list."""
    rows: pa.Table | DataFrame


def assemble_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    """Group ``id, fold, dim, value`` rows into one row per vector."""
    array_columns = F.collect_list("dim").alias("dims"), F.collect_list("value").alias(
        "values"
    )
    return vectors.groupBy(*keys, "id", "fold").agg(*array_columns)


def _dim_to_range(dims: np.ndarray | Column, n_ranges: int) -> np.ndarray | Column:
    """Hash dimensions to ranges identically in NumPy and in Spark, where ``%`` can be negative."""
    dims = dims.cast("long") if isinstance(dims, Column) else dims.astype(np.int64)
    return (dims % DIM_MODULUS + DIM_MODULUS) * DIM_FACTOR % DIM_MODULUS % n_ranges


def _split_by_range(rows: pa.Table, n_ranges: int) -> Iterator[tuple[int, pa.Table]]:
    """Split a block's sums by range. Every range gets the counts, to detect empty clusters."""
    ranges = _dim_to_range(rows["dim"].to_numpy(), n_ranges).astype(
        np.min_scalar_type(n_ranges)
    )
    ranges[rows["kind"].to_numpy() == kernels.COUNT] = n_ranges
    rows = rows.take(np.argsort(ranges, kind="stable"))
    sizes = np.bincount(ranges, minlength=n_ranges + 1)
    *parts, counts = map(rows.slice, sizes.cumsum() - sizes, sizes)
    return enumerate(
        pa.concat_tables([part, counts]).combine_chunks() for part in parts
    )


def _split_by_block(rows: pa.Table, uses: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each ``block`` with the rows for its ``dims``. ``rows`` must be sorted by dimension."""
    sorted_dims = rows["dim"].to_numpy()
    for block, dims in zip(uses["block"].to_pylist(), uses["dims"]):
        starts, ends = (
            sorted_dims.searchsorted(dims.values, side) for side in ("left", "right")
        )
        yield block, rows.take(spans(ends, ends - starts))


def _serialize_payloads(
    stack: Stack, model: int | None, tables: Iterable[tuple[int, pa.Table]]
) -> pa.Table:
    payloads = [
        {
            "stack": stack.number,
            "model": model,
            "to": dest,
            "parcel": serialize_table(kernels.encode_rows(rows)),
        }
        for dest, rows in tables
    ]
    return pa.Table.from_pylist(payloads, PARCEL_LAYOUT)


def _deserialize_payload(parcel: pa.BinaryScalar) -> pa.Table:
    return kernels.decode_rows(deserialize_table(parcel))


def _evaluate_block(
    vectors: pa.Table,
    stacks: Iterable[tuple[Stack, pa.Table]],
    method: str,
    n_ranges: int,
) -> Iterator[pa.Table]:
    """Call a ``VectorBlock`` method for each stack. Sums exclude the stack's held-out fold."""

    def get_excluded_fold(entry: tuple[Stack, pa.Table]) -> int | None:
        return entry[0].held_out if method == "sums" else None

    for fold, fold_stacks in itertools.groupby(stacks, get_excluded_fold):
        block = VectorBlock(vectors.filter(vectors["fold"].to_numpy() != fold))
        for stack, centers in fold_stacks:
            rows = getattr(block, method)(stack, centers)
            yield (
                _serialize_payloads(stack, None, _split_by_range(rows, n_ranges))
                if method == "sums"
                else rows
            )


def evaluate_with_broadcast_centers(
    vectors: DataFrame,
    stacks: Sequence[Stack],
    rows: pa.Table,
    method: str,
    n_ranges: int = 1,
) -> tuple[DataFrame, Callable[[], None]]:
    """Return one of ``MEASURES`` for assembled vectors, and a callback to destroy the broadcast."""
    filter_by_stack = _make_stack_filter(rows.filter(pc.field("kind") <= kernels.TOTAL))
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast(
        [
            (tuple(stack), filter_by_stack(stack, _min_required_kind(stack)))
            for stack in stacks
        ]
    )

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stacks = [(Stack(*stack), rows) for stack, rows in broadcast_centers.value]
        # Larger chunks yield fewer partial sums. Other methods emit a row per vector regardless.
        for block in (
            _coalesce_batches(batches) if method == "sums" else _slice_batches(batches)
        ):
            for table in _evaluate_block(block, stacks, method, n_ranges):
                yield from table.to_batches()

    return (
        vectors.mapInArrow(evaluate_partition, MEASURES[method]),
        broadcast_centers.destroy,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches up to twice the target chunk size, so that a small block is not split."""
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(batch["dims"].flatten())
        if n_entries > 2 * PIECE_ENTRIES:
            yield pa.Table.from_batches(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches of long vectors, since memory scales with non-zero entries, not row count."""
    for batch in batches:
        lengths = pc.list_value_length(batch["dims"]).to_numpy()
        chunk_ids = (lengths.cumsum() - lengths) // ONE_PASS_ENTRIES
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(pa.table(batch).slice, starts, sizes)


def _min_required_kind(stack: Stack) -> int:
    """Return the lowest row kind a block needs. Only empty clusters need previous coordinates."""
    return kernels.TOTAL if stack.counts.all() else kernels.BEFORE


def _make_stack_filter(rows: pa.Table) -> Callable[..., pa.Table]:
    rows = rows.combine_chunks()
    stack_ids = rows["stack"].to_numpy()
    kinds = rows["kind"].to_numpy()
    return lambda stack, min_kind=0: rows.filter(
        (stack_ids == stack.number) & (kinds >= min_kind)
    )


class Trainer(contextlib.AbstractContextManager):
    """Trains k-means on ``id, fold, dim, value``, cached as blocks of whole vectors until exit.

    Every model has to be sent to every block. With many models to fit, it is therefore cheaper to
    saturate the cores with ``n_jobs`` concurrent jobs than with more, smaller blocks.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: KMeansSettings,
        n_jobs: int = 1,
        one_pass: bool = False,
    ):
        self.spark = vectors.sparkSession
        self.settings = settings
        dim_stats = (
            vectors.groupBy("dim")
            .count()
            .agg(F.sum("count"), F.count("*"), F.min("dim"))
        )
        self.n_entries, self._n_dims, self._any_dim = (
            value or 0 for value in dim_stats.first()
        )
        self._cores = math.ceil(self.spark.sparkContext.defaultParallelism / n_jobs)
        block_entries = ONE_PASS_ENTRIES if one_pass else BLOCK_ENTRIES
        self._n_blocks = self._cores * max(
            round(self.n_entries / block_entries / self._cores), 1
        )
        self._n_pieces = max(self._n_blocks, math.ceil(self.n_entries / PIECE_ENTRIES))
        self._used_dims, self._lock = {}, threading.Lock()
        with_block = vectors.withColumn(
            "block", F.pmod(F.hash("id"), F.lit(self._n_blocks))
        )
        self.blocks = assemble_vectors(
            with_block.repartitionById(self._n_blocks, "block"), "block"
        ).persist()

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.unpersist()

    def cells(self, k: int, n_blocks: int = 1) -> int:
        """Return the maximum coordinate count of k centers, or of their sums over ``n_blocks``."""
        return min(self.n_entries, k * self._n_dims * n_blocks)

    def measure(self, models: Models, method: str = "nearest") -> DataFrame:
        """Compute one of ``MEASURES`` for every vector under every model."""
        return self._on_blocks(models.stacks, models.rows, method)[0]

    def costs(self, models: Models) -> list[np.ndarray]:
        """Return the training cost and held-out cost of each model, as one array per stack."""
        costs = [np.zeros((len(stack.moving), 2)) for stack in models.stacks]
        fold_costs = (
            self.measure(models).groupBy("stack", "model", "fold").sum("sq_distance")
        )
        for stack_id, model, fold, cost in fold_costs.collect():
            is_held_out = fold is not None and fold == models.stacks[stack_id].held_out
            costs[stack_id][model, int(is_held_out)] += cost
        return costs

    @contextlib.contextmanager
    def converged(self, models: Models) -> Iterator[Models]:
        """Train the models and yield the result. Its rows are only valid inside the context."""
        with relay(self.spark) as checkpoint, short_lived_shuffles(self.spark):
            for _ in range(self.settings.iterations if self.n_entries else 0):
                if any(stack.moving.any() for stack in models.stacks):
                    models = self._step(models, checkpoint)
            yield models

    def centers(
        self, models: Models, stack_id: int, model: int, cluster_ids: Sequence[int]
    ) -> DataFrame:
        """Return one model's centers as a standalone ``cluster_id, dim, coord`` DataFrame."""
        stack = models.stacks[stack_id]
        model_slots = slice(model * stack.k, (model + 1) * stack.k)
        ids = np.array(cluster_ids, np.int64)

        def extract_coords(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
            row, slots, coords = stack.coordinates(rows)
            mask = slots // stack.k == model
            arrays = [
                ids[slots[mask] % stack.k],
                rows["dim"].to_numpy()[row[mask]],
                coords[mask],
            ]
            return pa.record_batch(arrays, ["cluster_id", "dim", "coord"])

        zero_ids = ids[stack.sq_norms[model_slots] == 0]
        any_dim = np.full(len(zero_ids), self._any_dim)
        zero_centers = pa.table(
            {"cluster_id": zero_ids, "dim": any_dim, "coord": np.zeros(len(zero_ids))}
        )
        if isinstance(models.rows, pa.Table):
            center_rows = pa.table(
                extract_coords(_make_stack_filter(models.rows)(stack))
            )
            return self.spark.createDataFrame(
                pa.concat_tables([center_rows, zero_centers])
            )
        center_rows = models.rows.where(F.col("stack") == stack_id).mapInArrow(
            lambda batches: map(extract_coords, batches),
            "cluster_id long, dim long, coord double",
        )
        return materialize(center_rows.union(self.spark.createDataFrame(zero_centers)))

    def _step(
        self, models: Models, checkpoint: Callable[[DataFrame], DataFrame]
    ) -> Models:
        stacks, rows = models
        has_few_chunks = self._n_pieces <= self._cores
        merge_on_driver = (
            has_few_chunks
            and self._is_small(rows)
            and self._stay_small(stacks, self._n_pieces)
        )
        n_ranges = 1 if merge_on_driver else self._n_ranges(stacks, self._n_pieces)
        active_stacks = [stack for stack in stacks if stack.moving.any()]
        partial_sums, cleanup = self._on_blocks(active_stacks, rows, "sums", n_ranges)
        if merge_on_driver:
            tables = rows, *map(_deserialize_payload, partial_sums.toArrow()["parcel"])
            filter_by_stack = _make_stack_filter(
                pa.concat_tables(table.cast(ROW_LAYOUT) for table in tables)
            )
            rows = pa.concat_tables(
                kernels.merge_partial_sums(stack, [filter_by_stack(stack)])
                for stack in stacks
            )
        elif self._is_small(rows) and self._stay_small(stacks, 1):
            rows = self.added_by_range(stacks, rows, partial_sums, n_ranges).toArrow()
        else:
            rows = checkpoint(self.added_by_range(stacks, rows, partial_sums, n_ranges))
        cleanup()

        if isinstance(rows, pa.Table):
            is_summary = pc.field("kind") >= kernels.COUNT
            rows, summary = rows.filter(~is_summary), rows.filter(is_summary)
        else:
            is_summary = F.col("kind") >= kernels.COUNT
            rows, summary = rows.where(~is_summary), _merge_range_summaries(
                rows.where(is_summary)
            )
        get_summary = _make_stack_filter(summary)
        return Models(
            [self._moved(stack, get_summary(stack)) for stack in stacks], rows
        )

    def _moved(self, stack: Stack, summary: pa.Table) -> Stack:
        row, slots, values = flatten_list_columns(summary, "slots", "values")
        center_stats = np.zeros((3, stack.n_slots))
        np.add.at(
            center_stats,
            (summary["kind"].to_numpy()[row] - kernels.COUNT, slots),
            values,
        )
        return stack.moved(*center_stats, self.settings.tolerance)

    def added_by_range(
        self,
        stacks: list[Stack],
        rows: pa.Table | DataFrame,
        sums: DataFrame,
        n_ranges: int,
    ) -> DataFrame:
        """Merge partial sums into the next iteration's rows, with one task per stack and range."""

        def merge_range(
            key: tuple[pa.Scalar], previous: pa.Table, payloads: pa.Table
        ) -> pa.Table:
            tables = itertools.chain(
                [previous.drop_columns("task")],
                map(_deserialize_payload, payloads["parcel"]),
            )
            stack_index, range_id = divmod(key[0].as_py(), n_ranges)
            rows = kernels.merge_partial_sums(stacks[stack_index], tables)
            # Every range has the counts. Only the first emits them, to avoid double counting.
            return (
                rows.filter(rows["kind"].to_numpy() != kernels.COUNT)
                if range_id
                else rows
            )

        return self._by_range(stacks, rows, sums, n_ranges).applyInArrow(
            merge_range, ROW_SCHEMA
        )

    def _n_ranges(self, stacks: list[Stack], n_chunks: int) -> int:
        max_cells = max(
            len(stack.moving) * self.cells(stack.k, n_chunks) for stack in stacks
        )
        return math.ceil(max(self._cores / len(stacks), max_cells / RANGE_CELLS))

    def _by_range(
        self,
        stacks: list[Stack],
        rows: pa.Table | DataFrame,
        incoming: DataFrame,
        n_ranges: int,
    ) -> PandasCogroupedOps:
        """Cogroup ``rows`` by stack and dimension range with the ``incoming`` rows routed there."""
        stack_ids = F.lit([stack.number for stack in stacks])
        stack_index = F.array_position(stack_ids, F.col("stack")).cast("int") - 1
        min_kind = F.get(
            F.lit([_min_required_kind(stack) for stack in stacks]), stack_index
        )
        required_rows = self._as_table(rows).where(F.col("kind") >= min_kind)
        task_offset = stack_index * n_ranges
        n_tasks = len(stacks) * n_ranges
        ranges = _partition_by_task(
            required_rows,
            task_offset + _dim_to_range(F.col("dim"), n_ranges).cast("int"),
            n_tasks,
        )
        return ranges.cogroup(
            _partition_by_task(incoming, task_offset + F.col("to"), n_tasks)
        )

    def _on_blocks(
        self,
        stacks: list[Stack],
        rows: pa.Table | DataFrame,
        method: str,
        n_ranges: int = 1,
    ) -> tuple[DataFrame, Callable[[], None]]:
        if self._is_small(rows):
            return evaluate_with_broadcast_centers(
                self.blocks, stacks, rows, method, n_ranges
            )
        n_center_ranges = self._n_ranges(stacks, 1)

        def select_models(stack: Stack) -> list[int]:
            return np.flatnonzero(stack.moving | (method != "sums")).tolist()

        def route_centers(
            key: tuple[pa.Scalar], centers: pa.Table, uses: pa.Table
        ) -> pa.Table:
            stack = stacks[key[0].as_py() // n_center_ranges]
            rows_by_model = stack.by_model(centers.sort_by("dim"), select_models(stack))
            return pa.concat_tables(
                _serialize_payloads(stack, model, _split_by_block(model_rows, uses))
                for model, model_rows in rows_by_model
            )

        def evaluate_group(vectors: pa.Table, payloads: pa.Table) -> pa.Table:
            def load_model(stack: Stack, model: int) -> tuple[Stack, pa.Table]:
                indices = np.flatnonzero(
                    (stack_ids == stack.number) & (model_ids == model)
                )
                tables = (_deserialize_payload(payloads["parcel"][i]) for i in indices)
                return stack.alone(model), pa.concat_tables(
                    [ROW_LAYOUT.empty_table(), *tables]
                )

            stack_ids, model_ids = columns(payloads, "stack", "model")
            models = (
                load_model(stack, model)
                for stack in stacks
                for model in select_models(stack)
            )
            return pa.concat_tables(_evaluate_block(vectors, models, method, n_ranges))

        exploded_stack_ids = F.explode(F.lit([stack.number for stack in stacks]))
        block_dims = self._uses(n_center_ranges).withColumn("stack", exploded_stack_ids)
        center_payloads = self._by_range(
            stacks, rows, block_dims, n_center_ranges
        ).applyInArrow(route_centers, PARCEL_SCHEMA)
        payloads_by_block = _partition_by_task(
            center_payloads, F.col("to"), self._n_blocks
        )
        cogrouped = self.blocks.groupBy("block").cogroup(payloads_by_block)
        return cogrouped.applyInArrow(evaluate_group, MEASURES[method]), lambda: None

    def _uses(self, n_ranges: int) -> DataFrame:
        """Return the sorted ``dims`` used by each ``block``, per dimension range (``to``)."""
        with self._lock:
            if n_ranges not in self._used_dims:
                block_dims = self.blocks.select(
                    "block", F.explode("dims").alias("dim")
                ).distinct()
                range_id = _dim_to_range(F.col("dim"), n_ranges).cast("int").alias("to")
                dims = F.sort_array(F.collect_list("dim")).alias("dims")
                self._used_dims[n_ranges] = materialize(
                    block_dims.groupBy("block", range_id).agg(dims)
                )
            return self._used_dims[n_ranges]

    def _is_small(self, rows: pa.Table | DataFrame) -> bool:
        """Check the broadcast limit at 12 bytes per cell, doubled for short rows' overhead."""
        return (
            isinstance(rows, pa.Table)
            and rows.nbytes <= 24 * self.settings.broadcast_cells
        )

    def _stay_small(self, stacks: list[Stack], n_blocks: int) -> bool:
        n_cells = sum(
            len(stack.moving) * self.cells(stack.k, n_blocks) for stack in stacks
        )
        return n_cells <= self.settings.broadcast_cells

    def _as_table(self, rows: pa.Table | DataFrame) -> DataFrame:
        return self.spark.createDataFrame(rows) if isinstance(rows, pa.Table) else rows


def _partition_by_task(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    with_task = df.toDF(*df.columns).withColumn("task", task_id)
    return with_task.repartitionById(min(n_tasks, MAX_PARTITIONS), "task").groupBy(
        "task"
    )


def _merge_range_summaries(summaries: DataFrame) -> pa.Table:
    cells = summaries.select(
        "stack", "kind", F.posexplode("values").alias("slot", "value")
    )
    sums = cells.groupBy("stack", "kind", "slot").agg(
        F.array(F.sum("value")).alias("values")
    )
    return sums.withColumn("slots", F.array("slot")).toArrow()
