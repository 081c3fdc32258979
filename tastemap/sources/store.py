"""Result storage: plain Parquet tables overwritten on rerun, and incremental commit-based tables.

Data is written to a staging directory and then renamed into place, so an interrupted job leaves
the table unchanged. Superseded data is deleted if the same run wrote it. Data from earlier runs is
never deleted, but archived under ``_superseded``. A table supports one writer at a time.
"""

import functools
import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemap.errors import MalformedInputError
from tastemap.functions.joins import is_broadcastable, semi_join_keys
from tastemap.session import run_concurrently
from tastemap.sources import files
from tastemap.sources.workspace import new_output_dir

log = logging.getLogger(__name__)

# Compact the most recent commits when a table has more than this many active commits.
COMPACTION_THRESHOLD = 16
MIN_BUCKETS = 8

MergeFunction = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A commit directory covering batches ``first`` through ``last``."""

    first: int
    last: int
    n_buckets: int = 0
    label: str = ""

    def covers(self, other: "Commit") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class Table:
    """An incremental table that commits each batch at most once, at a cost linear in batch size.

    Without ``merge``, batches are appended as ordinary partitioned Parquet. With it they are
    upserted (merge-on-read): ``merge`` takes rows with their ``commit_no`` and returns one per key.
    Keys must be unique within a batch. If ``bucket_by`` names a key column, base and compacted data
    is hash-partitioned by it, so key lookups read only the matching buckets.
    """

    def __init__(
        self,
        store: "Store",
        name: str,
        merge: MergeFunction | None,
        bucket_by: str | None,
    ):
        self.spark = store.spark
        self.path = store.path(name)
        self._store = store
        self._merge = merge
        self._bucket_by = bucket_by

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, label: object) -> bool:
        """Return whether a write with this label was committed."""
        has_commit = any(commit.label == str(label) for commit in self._commits())
        return has_commit or files.exists(self.spark, f"{self.path}/_labels/{label}")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, valid until the next write, optionally filtered to keys in ``only``."""
        if not (commits := self._live()):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self._read(commits, only)

    def replace(self, df: DataFrame, label: object = "") -> None:
        """Overwrite the table with ``df``."""
        self._write(df, Commit(0, self._next_number(), self._n_buckets(), str(label)))
        self._expire()

    def start_with(self, df: DataFrame) -> None:
        """Initialise the table with ``df`` unless it already exists."""
        if not self.exists():
            self.replace(df)

    def add(self, df: DataFrame, label: object = "") -> None:
        """Append or upsert one batch, skipping it if its ``label`` is already committed."""
        self.add_all({label: df})

    def add_all(self, batches: Mapping[object, DataFrame]) -> None:
        """Commit labelled batches concurrently. The batches must be order-independent."""
        pending = [label for label in batches if label == "" or not self.has(label)]
        writes = (
            functools.partial(
                self._write, batches[label], Commit(seq_no, seq_no, 0, str(label))
            )
            for seq_no, label in enumerate(pending, self._next_number())
        )
        run_concurrently(*writes)
        if len(commits := self._live()) > COMPACTION_THRESHOLD:
            self._compact(commits)

    def _compact(self, commits: list[Commit]) -> None:
        """Compact recent commits, stopping at a much larger one to limit write amplification."""
        selected, total_size = [], 0
        for commit in reversed(commits):
            commit_size = files.size(self.spark, self._folder(commit))
            if (
                len(selected) >= COMPACTION_THRESHOLD // 2
                and commit_size > 2 * total_size
            ):
                break
            selected = [commit, *selected]
            total_size = total_size + commit_size
        self._write(
            self._read(selected),
            Commit(selected[0].first, selected[-1].last, self._n_buckets()),
        )
        self._expire()

    def _read(self, commits: list[Commit], only: DataFrame | None = None) -> DataFrame:
        schema_json = files.read_text(
            self.spark, f"{self._folder(commits[-1])}/_schema.json"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        commit_no = F.regexp_extract(
            "_metadata.file_path", r".*/upserts-\d+-(\d+)", 1
        ).cast("long")

        def scan(*scan_commits: Commit) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(
                *map(self._folder, scan_commits)
            )
            has_bucket_key = only is not None and self._bucket_by in only.columns
            if has_bucket_key and "key_bucket" in df.columns:
                buckets = (
                    only.select(self._bucket(scan_commits[0])).distinct().collect()
                )
                df = df.filter(
                    F.col("key_bucket").isin([bucket for (bucket,) in buckets])
                )
            return df.select(*schema.names, commit_no.alias("commit_no"))

        def filter_and_merge(df: DataFrame) -> DataFrame:
            df = df if only is None else semi_join_keys(df, only)
            return (self._merge(df) if self._merge and commits[1:] else df).select(
                schema.names
            )

        base = scan(commits[0])
        unbucketed = [c for c in commits[1:] if not c.n_buckets]
        deltas = [scan(c) for c in commits[1:] if c.n_buckets] + (
            [scan(*unbucketed)] if unbucketed else []
        )
        if not deltas:
            return filter_and_merge(base)
        changes = functools.reduce(DataFrame.union, deltas)
        if self._bucket_by is None or only is not None or not is_broadcastable(changes):
            return filter_and_merge(base.union(changes))
        # Merge only the changed keys to avoid shuffling unchanged rows.
        keys = changes.select(self._bucket_by)
        unchanged = base.join(keys, self._bucket_by, "left_anti").select(schema.names)
        return unchanged.union(
            filter_and_merge(semi_join_keys(base, keys).unionByName(changes))
        )

    def _write(self, df: DataFrame, commit: Commit) -> None:
        sidecars = {"_schema.json": df.schema.json()}
        partition_by = []
        if commit.n_buckets:
            df = df.withColumn("key_bucket", self._bucket(commit))
            df = df.hint("rebalance", "key_bucket")
            partition_by = ["key_bucket"]
        self._store.put(self._folder(commit), df, partition_by, sidecars)

    def _expire(self) -> None:
        for commit in set(self._commits()).difference(self._live()):
            if commit.label:
                files.write_text(self.spark, f"{self.path}/_labels/{commit.label}", "")
            self._store.retire(self._folder(commit))

    def _bucket(self, commit: Commit) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self._bucket_by).cast("long")), F.lit(commit.n_buckets)
        )

    def _n_buckets(self) -> int:
        n_buckets = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), MIN_BUCKETS
        )
        return n_buckets if self._bucket_by else 0

    def _folder(self, commit: Commit) -> str:
        prefix = "upserts-" if self._merge else "commit="
        first, last, n_buckets, label = commit
        return f"{self.path}/{prefix}{first:08d}-{last:08d}-{n_buckets}-{label}"

    def _commits(self) -> list[Commit]:
        dir_names = files.list_parent_names(self.spark, f"{self.path}/*/_schema.json")
        if self._merge is None and any(
            name.startswith("upserts") for name in dir_names
        ):
            raise ValueError(
                f"{self.path} holds upserts, so open it with their merge rule."
            )
        fields = (
            re.search(r"(\d+)-(\d+)-(\d+)-(.*)", name).groups() for name in dir_names
        )
        return sorted(Commit(*map(int, numbers), label) for *numbers, label in fields)

    def _live(self) -> list[Commit]:
        commits = self._commits()
        return [
            commit
            for commit in commits
            if not any(other.covers(commit) for other in commits)
        ]

    def _next_number(self) -> int:
        return max((commit.last for commit in self._commits()), default=0) + 1


def merge_latest_by(*key_cols: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest commit for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in key_cols))
        latest_df = df.groupBy(*key_cols).agg(
            F.max_by(values, "commit_no").alias("newest")
        )
        return latest_df.select(*key_cols, "newest.*")

    return merge


def merge_sum_by(key_col: str, *sum_cols: str) -> MergeFunction:
    """Return a merge function that sums per-batch increments into running totals for each key."""
    return lambda df: df.groupBy(key_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


class Store:
    """A job's output tables, stored in ``out_dir`` or a new directory under the shared root."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(out_dir).rstrip("/") if out_dir else new_output_dir(spark)
        self._written: set[str] = set()
        log.info("Tables are stored in %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        merge: MergeFunction | None = None,
        bucket_by: str | None = None,
    ) -> Table:
        return Table(self, name, merge, bucket_by)

    def has(self, name: str) -> bool:
        """Return whether a table with this name was published."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        if self.has(name):
            return self.spark.read.parquet(self.path(name))
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a plain Parquet table with ``df`` and return the stored table."""
        self.put(self.path(name), df, partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def set_aside(
        self, name: str, rejected_df: DataFrame, strict: bool = False
    ) -> None:
        """Write rejected rows to a quarantine table. If ``strict``, raise when there are any."""
        stored_df = self.publish(name, rejected_df)
        if strict and (example := stored_df.first()):
            raise MalformedInputError(
                f"Unusable input such as {example}; see {self.path(name)}."
            )

    def put(
        self,
        path: str,
        df: DataFrame,
        partition_by: Sequence[str],
        sidecars: Mapping | None = None,
    ) -> None:
        """Stage Parquet data and sidecar text files, then move them to ``path`` in one rename."""
        staging_dir = self.path(f"_staging/{uuid.uuid4().hex}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(staging_dir, partitionBy=list(partition_by) or None)
        for name, text in (sidecars or {}).items():
            files.write_text(self.spark, f"{staging_dir}/{name}", text)
        if files.exists(self.spark, path):
            self.retire(path)
        files.move(self.spark, staging_dir, path)
        self._written.add(path)

    def retire(self, path: str) -> None:
        """Delete a superseded directory if this instance wrote it; otherwise archive it."""
        if path in self._written:
            self._written.remove(path)
            files.delete(self.spark, path)
        else:
            rel_path = path.removeprefix(self.folder)
            files.move(
                self.spark, path, self.path(f"_superseded{rel_path}-{uuid.uuid4().hex}")
            )
