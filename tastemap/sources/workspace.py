"""Shared storage for intermediate tables and for results without an explicit output path."""

import contextlib
import contextvars
import functools
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tastemap.sources.files import TempDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target number of narrow rows per sort task, which takes roughly 100 MB.
ROWS_PER_SORT_TASK = 1_000_000

_application_scratch: dict[str, TempDirectory] = {}
_scoped_scratch = contextvars.ContextVar("scratch", default=None)
# Per-session stack of values to restore, one per open context. The first is the original value.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemap-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/tastemap-output-{uuid.uuid4().hex}"


def _get_scratch_dir(spark: SparkSession) -> TempDirectory:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_scratch:
        _application_scratch[shared_dir] = TempDirectory(spark, shared_dir)
    return _scoped_scratch.get() or _application_scratch[shared_dir]


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized in this scope on exit. Needed for streams and long loops.

    Yields a variant of :func:`materialize` for results that must outlive the scope.
    """
    materialize_in_outer_scope = functools.partial(
        contextvars.copy_context().run, materialize
    )
    scratch_dir = TempDirectory(spark, get_shared_dir(spark))
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.discard()


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection.

    The setting applies to the whole session until its last thread exits the context.
    """
    with _cleanup_lock:
        saved_values = _saved_cleanup_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, saved_values.pop())
            if not saved_values:
                del _saved_cleanup_settings[spark]


@contextlib.contextmanager
def relay(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for loops. Each call deletes the previous table."""
    scratch_dirs: list[TempDirectory] = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        scratch_dirs.append(TempDirectory(spark, get_shared_dir(spark)))
        materialized = _written(rows, spark, scratch_dirs[-1], compression="zstd")
        while len(scratch_dirs) > 1:
            scratch_dirs.pop(0).discard()
        return materialized

    try:
        yield checkpoint
    finally:
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def _written(
    rows: DataFrame, spark: SparkSession, scratch_dir: TempDirectory, **options: str
) -> DataFrame:
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` (default: the same session).

    This truncates the lineage in a way that survives executor loss, holds no executor memory, and
    gives the planner the table's actual size. The table is kept until the application ends.
    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    return _written(rows, spark, _get_scratch_dir(spark), **options)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, by ``keys`` if given.

    Use this before expensive transformations.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_for_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Split a scan into enough partitions to sort it by ``keys`` in bounded memory.

    Range partitioning co-locates rows with the same leading key, which compresses well, while
    still splitting a skewed key.
    """
    n_partitions = math.ceil(df.count() / ROWS_PER_SORT_TASK)
    if n_partitions <= 1:
        return spread(df, *keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(n_partitions, parallelism), *keys)
