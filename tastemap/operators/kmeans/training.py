"""K-means cluster assignment, fitting and cross-validation."""

import contextlib
import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.errors import NotEnoughDataError
from tastemap.functions.joins import broadcast_cluster_table
from tastemap.functions.numbers import squared
from tastemap.kernels import kmeans as kernels
from tastemap.operators.kmeans.seeding import FixedStarts, RandomStarts
from tastemap.operators.kmeans.settings import KMeansSettings
from tastemap.operators.kmeans.trainer import (
    Models,
    Trainer,
    assemble_vectors,
    evaluate_with_broadcast_centers,
)
from tastemap.operators.splits import Folds
from tastemap.session import run_concurrently
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize

# Cross-validation fits enough models to keep this many Spark jobs running concurrently.
VALIDATION_PARALLELISM = 4


def assign(
    vectors: DataFrame, centers: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return each vector's nearest center as ``id, cluster_id, sq_distance``; lower ids win ties."""
    cluster_ids, models = _centers_to_model(centers, settings)
    nearest = _evaluate_vectors(
        _with_null_fold(vectors), cluster_ids, models, settings, "nearest"
    )
    return nearest.select("id", "cluster_id", "sq_distance")


def own_and_next(
    vectors: DataFrame,
    centers: DataFrame,
    sq_coords: Column,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Return each vector's squared distance to its ``own`` center and the ``next`` nearest one.

    Vectors must have a ``cluster_id``. ``sq_coords`` replaces the squared center coordinates. Pass
    the cluster members' mean squares to get the mean squared distances to all members.
    """
    if centers.isEmpty():
        return create_small_table(
            centers.sparkSession, [], "cluster_id long, own double, next double"
        )
    cluster_ids, models = _centers_to_model(centers, settings, sq_coords)
    slot = F.array_position(F.lit(np.array(cluster_ids)), F.col("cluster_id")) - 1
    with_slot = vectors.withColumn("fold", slot)
    return _evaluate_vectors(
        with_slot, cluster_ids, models, settings, "own_and_next"
    ).drop("label")


def _evaluate_vectors(
    vectors: DataFrame,
    cluster_ids: list[int],
    models: Models,
    settings: KMeansSettings,
    method: str,
) -> DataFrame:
    if isinstance(models.rows, pa.Table):
        result, _ = evaluate_with_broadcast_centers(
            assemble_vectors(vectors), *models, method
        )
    else:
        with Trainer(vectors, settings, one_pass=True) as trainer:
            result = materialize(trainer.measure(models, method))
    return result.withColumn("cluster_id", F.lit(np.array(cluster_ids))[F.col("label")])


def refine(
    vectors: DataFrame, centers: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Warm-start from the given centers, preserving their ids. Empty clusters keep their center."""
    cluster_ids, initial_models = _centers_to_model(centers, settings)
    with Trainer(_with_null_fold(vectors), settings) as trainer, trainer.converged(
        initial_models
    ) as models:
        return trainer.centers(models, 0, 0, cluster_ids)


def fit(
    vectors: DataFrame, k: int, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Fit centers 0 to ``k - 1``, keeping the lowest-cost run of several random initializations."""
    with Trainer(_with_null_fold(vectors), settings) as trainer:
        with trainer.converged(
            _initialize_models(RandomStarts(trainer, k), [(None, k)])
        ) as models:
            return trainer.centers(
                models, 0, _select_best_start(trainer.costs(models)[0]), range(k)
            )


class Validation(contextlib.AbstractContextManager):
    """Cross-validates k-means with up to ``max_k`` centers on the vectors whose id is in ``folds``.

    Each fit keeps the lowest-cost run of several random initializations. With ``fixed_start`` it
    runs once instead, initialized from its first k training vectors in fold order.
    """

    def __init__(
        self,
        vectors: DataFrame,
        folds: Folds,
        max_k: int,
        settings: KMeansSettings = KMeansSettings(),
        fixed_start: bool = False,
    ):
        vectors = vectors.join(folds.rows.select("id", "fold"), "id")
        trainer = self._trainer = Trainer(vectors, settings, VALIDATION_PARALLELISM)
        self._starts = (
            FixedStarts(trainer, folds, max_k)
            if fixed_start
            else RandomStarts(trainer, max_k)
        )
        cells_per_fit = settings.starts * trainer.cells(max_k)
        self._wave_size = max(settings.broadcast_cells // cells_per_fit, 1)

    def __exit__(self, *exc_info: object) -> None:
        self._trainer.__exit__(*exc_info)

    def costs(self, grid: Sequence[tuple[int, int]]) -> DataFrame:
        """Return ``fold, k, cost``: each held-out fold's cost under k centers fitted without it.

        All initializations of a fit share their passes over the data. Small fits are batched to
        share passes too, up to the broadcast limit. Batches run concurrently.
        """
        batch_size = min(self._wave_size, math.ceil(len(grid) / VALIDATION_PARALLELISM))
        batches = itertools.batched(grid, batch_size)
        costs = run_concurrently(
            *(functools.partial(self._wave_costs, batch) for batch in batches)
        )
        return create_small_table(
            self._trainer.spark,
            itertools.chain(*costs),
            "fold long, k long, cost double",
        )

    def _wave_costs(self, batch: Sequence[tuple[int, int]]) -> list[tuple]:
        with self._trainer.converged(_initialize_models(self._starts, batch)) as models:
            costs = self._trainer.costs(models)
        return [
            (*params, run_costs[_select_best_start(run_costs), 1])
            for params, run_costs in zip(batch, costs)
        ]


def _select_best_start(costs: np.ndarray) -> int:
    """Return the index of the first run with the lowest training cost, within rounding error."""
    return int(
        np.argmax(costs[:, 0] <= costs[:, 0].min() * (1 + kernels.TIE_TOLERANCE))
    )


def _with_null_fold(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("fold", F.lit(None).cast("long"))


def _initialize_models(
    initializer: FixedStarts | RandomStarts, grid: Sequence[tuple[int | None, int]]
) -> Models:
    """Build one stack per held-out fold and k, holding all of its initializations."""
    initialized = [
        kernels.start(stack_id, k, fold, pa.concat_tables(initializer.seeds(fold, k)))
        for stack_id, (fold, k) in enumerate(grid)
    ]
    return Models(
        [stack for stack, _ in initialized],
        pa.concat_tables(rows for _, rows in initialized),
    )


def _centers_to_model(
    centers: DataFrame, settings: KMeansSettings, sq_coords: Column | None = None
) -> tuple[list[int], Models]:
    """Return the sorted cluster ids and the centers as one model, collected only if it is small."""
    sq_coords = squared(F.col("coord")) if sq_coords is None else sq_coords
    summary = centers.groupBy("cluster_id").agg(F.sum(sq_coords), F.count("*"))
    if not (clusters := sorted(summary.collect())):
        raise NotEnoughDataError("There is no centre to assign to.")
    cluster_ids, sq_norms, sizes = zip(*clusters)
    slots = create_small_table(
        centers.sparkSession, enumerate(cluster_ids), "slot int, cluster_id long"
    )
    rows = (
        centers.join(broadcast_cluster_table(slots), "cluster_id")
        .groupBy(F.lit(0).alias("stack"), F.lit(kernels.BEFORE).alias("kind"), "dim")
        .agg(
            F.collect_list("slot").alias("slots"),
            F.collect_list("coord").alias("values"),
        )
    )
    stack = kernels.Stack.at_start(0, len(clusters), None, np.array(sq_norms))
    can_broadcast = sum(sizes) <= settings.broadcast_cells
    return list(cluster_ids), Models([stack], rows.toArrow() if can_broadcast else rows)
