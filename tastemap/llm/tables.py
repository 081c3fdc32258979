"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.sources.tables import table_path

# About 50 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each ``key``, dropping null keys.

    Keys are normally unique, so the key column is checked first to avoid shuffling the payload.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(*order_by))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough.

    Size is the row count, or ``n_entries`` if given (for rows that hold arrays). Larger DataFrames
    fall back to a shuffle join.
    """
    size = df.count() if n_entries is None else n_entries
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_cumulative_offset(
    df: DataFrame, group_col: str, amount: Column, *tiebreakers: str
) -> DataFrame:
    """Add ``before``, the exclusive cumulative sum of ``amount`` per group, ordered by ``draw``.

    ``draw`` is a column of :func:`uniform` values. Each group is bucketed by ``draw`` range and the
    buckets are summed separately, so a skewed group is still distributed across all tasks. ``df``
    is read twice.
    """
    n_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("range_no", F.floor(F.col("draw") * n_buckets))
    totals = bucketed.groupBy(group_col, "range_no").agg(F.sum(amount).alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range_no")
    )
    offsets = totals.select(
        group_col, "range_no", (running_total - F.col("total")).alias("base")
    )

    window = Window.partitionBy(group_col, "range_no").orderBy("draw", *tiebreakers)
    offset_in_bucket = (
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount
    )
    joined = bucketed.join(offsets, [group_col, "range_no"])
    return joined.withColumn("before", F.col("base") + offset_in_bucket).drop(
        "range_no", "base"
    )
