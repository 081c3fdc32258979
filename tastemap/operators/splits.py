"""Deterministic train, test and validation splits by user or item id."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.errors import NotEnoughDataError
from tastemap.operators.ordering import with_position
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize


def split_hash(id_column: str, seed: int = defaults.SEED) -> Column:
    """Return a deterministic 32-bit hash of the id and seed, reproducible in any SQL engine."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_train(
    id_column: str,
    test_fraction: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> Column:
    return split_hash(id_column, seed) / 2**32 < 1 - test_fraction


def split_name(
    id_column: str,
    test_fraction: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> Column:
    """Label each id 'train' or 'test'. Adding or removing other rows never changes the label."""
    in_train = is_train(id_column, test_fraction, seed)
    return F.when(in_train, "train").otherwise("test").alias("split")


class Folds(NamedTuple):
    rows: DataFrame
    """Each id with its ``position`` and ``fold``."""
    n_folds: int
    n_rows: int

    @property
    def fold_size(self) -> int:
        return self.n_rows // self.n_folds

    def training_rows(self) -> DataFrame:
        """Return one row per id for every ``fold`` whose training set includes it."""
        all_folds = F.sequence(F.lit(0), F.lit(self.n_folds - 1)).cast("array<long>")
        return self.rows.withColumn(
            "fold", F.explode(F.array_except(all_folds, F.array("fold")))
        )


def build_cv_folds(ids: DataFrame, n_folds: int, seed: int = defaults.SEED) -> Folds:
    """Divide the training split of single-column ``ids`` into equal validation folds, in hash order.

    Remainder rows get a null fold, so they are always used for training and never for validation.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation takes at least 2 folds.")
    (id_column,) = ids.columns
    hashed = materialize(ids.distinct().withColumn("hash", split_hash(id_column, seed)))
    ordered = with_position(
        hashed.filter(is_train(id_column, seed=seed)), "hash", id_column
    )
    n_rows = ordered.count()
    if n_rows < n_folds:
        raise NotEnoughDataError(f"{n_rows} training rows cannot fill {n_folds} folds.")
    fold = F.expr(f"position div {n_rows // n_folds}")
    assignments = ordered.select(
        id_column, "position", F.when(fold < n_folds, fold).alias("fold")
    )
    return Folds(assignments, n_folds, n_rows)


def cost_by_split(assignments: DataFrame, count_col: str) -> DataFrame:
    """Count rows and sum ``sq_distance`` for the train and test splits, including empty splits."""
    splits = create_small_table(
        assignments.sparkSession, [("train",), ("test",)], "split string"
    )
    cost = F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost")
    with_all_splits = assignments.unionByName(splits, allowMissingColumns=True)
    return with_all_splits.groupBy("split").agg(
        F.count("sq_distance").alias(count_col), cost
    )
