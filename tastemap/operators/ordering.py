"""Skew-safe ranking and row numbering that never shuffles a whole large group to one task."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.joins import broadcast_cluster_table
from tastemap.session import run_concurrently
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize

# Spark applies a window group limit before the shuffle only up to this n. Larger limits use salting.
GROUP_LIMIT_THRESHOLD = 1000
N_SALT_BUCKETS = 256


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank.

    Spark limits every group to ``n`` rows before the shuffle, so a skewed group costs no more than
    a small one.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(N_SALT_BUCKETS))
    for partition_keys in (
        ([*group_cols, salt], group_cols)
        if n > GROUP_LIMIT_THRESHOLD
        else (group_cols,)
    ):
        rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        rows = rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
    return rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def with_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add each row's contiguous, 0-based ``position`` in a total order.

    Rows are range-partitioned, then sorted and numbered in parallel. Only partition statistics are
    collected to the driver, one row per shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("range_no").agg(F.min("serial"), F.count("*")).collect()
    )
    starts = itertools.accumulate((size for *_, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets = F.broadcast(
        create_small_table(rows.sparkSession, offsets, "range_no int, shift long")
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return partitioned.join(offsets, "range_no").select(*rows.columns, position)


def explode_range(
    first: Column | int, last: Column | int, rows: DataFrame, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, in chunks to avoid large arrays."""
    chunk_size = 4096
    first, last = F.lit(first), F.lit(last)
    chunk_starts = F.when(
        first <= last,
        F.sequence(first.cast("long"), last.cast("long"), F.lit(chunk_size)),
    )
    chunk = F.sequence(
        "stretch_start", F.least(F.col("stretch_start") + chunk_size - 1, last)
    )
    return (
        rows.withColumn("stretch_start", F.explode(chunk_starts))
        .withColumn(output_col, F.explode(chunk))
        .drop("stretch_start")
    )


def top_n_unrated(
    users: DataFrame,
    candidates: DataFrame,
    order: Sequence[Column | str],
    ratings: DataFrame,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` unrated candidates within their ``cluster_id``.

    One cluster may contain most users and items, so this avoids a cross join within the cluster.
    For a user who rated m of the cluster's items, only its first m + n candidates are needed.
    """
    users, ranked_candidates = run_concurrently(
        functools.partial(materialize, users),
        functools.partial(with_position, candidates, "cluster_id", *order),
    )
    cluster_bounds = ranked_candidates.groupBy("cluster_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    rated = materialize(
        ratings.join(users.select("user_id", "cluster_id"), "user_id")
        .join(ranked_candidates, ["cluster_id", "item_id"])
        .select("user_id", "position")
    )
    rated_counts = rated.groupBy("user_id").agg(F.count("*").alias("n_rated"))
    max_position = F.least(
        "last", F.col("first") + F.coalesce("n_rated", F.lit(0)) + n - 1
    )
    user_bounds = users.join(
        broadcast_cluster_table(cluster_bounds), "cluster_id"
    ).join(rated_counts, "user_id", "left")
    unrated = (
        explode_range(F.col("first"), max_position, user_bounds, "position")
        .select(*users.columns, "position")
        .join(rated, ["user_id", "position"], "left_anti")
    )
    top_unrated = top_n_per_group(unrated, ["user_id"], ["position"], n)
    return top_unrated.join(ranked_candidates.drop("cluster_id"), "position").drop(
        "position"
    )
