"""Helpers for joins whose large side may have a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate to enable skew handling in a join on its grouping key.

    Spark splits a skewed join partition only when both sides come directly from a shuffle. The
    join would otherwise reuse the aggregate's partitioning and process a hot key in a single task.
    """
    return aggregated_df.hint("rebalance")


def multiplying_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_counts: DataFrame,
    n_partitions: int,
) -> DataFrame:
    """Run a salted inner join in ``n_partitions`` partitions, for joins with high fan-out.

    Spark sizes join tasks by their input, so a high fan-out would produce oversized partitions.
    Keys with ``n_shares`` above 1 in ``salt_counts`` are salted into that many buckets. These hot
    keys are safe to broadcast, as there are only about as many of them as partitions.
    """
    hot_keys = F.broadcast(salt_counts.filter("n_shares > 1").select(*on, "n_shares"))
    n_salts = F.coalesce("n_shares", F.lit(1)).cast("long")
    row_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    # Use a single struct key: Spark would prune a constant column from the join keys and reshuffle.
    # It would also reshuffle to cast a key whose fields differ in type or nullability.
    key_schema = (
        df.select(*on)
        .union(lookup_df.select(*on))
        .schema.toNullable()
        .add("share", "long")
    )
    left, right = (
        side.join(hot_keys, list(on), "left")
        .select(*side.columns, salt.alias("share"))
        .withColumn("share", F.struct(*on, "share").cast(key_schema))
        .repartition(n_partitions, "share")
        for side, salt in (
            (df.dropna(subset=list(on)), row_salt),
            (lookup_df, all_salts),
        )
    )
    return left.join(right.drop(*on), "share").drop("share")


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], n_partitions: int
) -> DataFrame:
    """Left join a lookup table, using a shuffle hash join if it is too large to broadcast.

    The shuffle creates ``n_partitions`` partitions on the last column of ``on``. Each task builds
    a hash table from its lookup partition and probes it without sorting ``df``.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), "left")
    *other_keys, partition_key = on
    aliases = {name: f"looked_up_{name}" for name in on}
    build_side = (
        lookup_df.withColumnsRenamed(aliases)
        .repartition(n_partitions, aliases[partition_key])
        .hint("shuffle_hash")
    )
    # Use between(): extra equality conditions would become join keys and reshuffle both sides.
    conditions = [
        F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
        for name in other_keys
    ]
    conditions.append(F.col(partition_key) == F.col(aliases[partition_key]))
    return (
        df.repartition(n_partitions, partition_key)
        .join(build_side, conditions, "left")
        .drop(*aliases.values())
    )


def broadcast_cluster_table(df: DataFrame) -> DataFrame:
    """Broadcast a table with one row per cluster. It has k rows regardless of data volume."""
    return F.broadcast(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, which has a subset of its columns and may contain duplicates.

    Broadcastable keys use a plain semi-join. Larger key sets are joined on a struct, so that no
    upstream or downstream aggregate shares the join's partitioning and Spark can split skewed
    partitions. Each task then builds a hash table of its keys and probes it without sorting ``df``.
    """
    if is_broadcastable(keys):
        return df.join(keys, keys.columns, "left_semi").select(df.columns)
    distinct_keys = keys.distinct().select(F.struct(*keys.columns).alias("wanted"))
    join_condition = F.struct(*keys.columns) == F.col("wanted")
    return df.join(distinct_keys.hint("shuffle_hash"), join_condition).drop("wanted")
