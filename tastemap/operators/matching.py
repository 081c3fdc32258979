"""Top-N entries per row of a sparse matrix product, using joins, aggregations and windows.

Finding neighbours and scoring items are the same computation on the rating matrix and on its
transpose. A *query* (identified by the ``ASKER`` columns) looks up some *keys* (a user's items or
neighbours), joins to the *members* of those keys (the raters or the rated items), sums one term per
*match* (counted as ``meetings``), and keeps the members whose count and sum give the lowest cost.

Matches outnumber ratings a hundredfold, so they are not shuffled as individual rows. Each key's
members are sent to the query's partition as a few flat arrays, then exploded, aggregated and ranked
there. A user with several query *variants* receives the arrays once for all of them, and variants
that differ only in their setting also share the aggregation.
Large workloads run in batches (``waves``), with only one batch's arrays on disk at a time.

A *hot* key, such as an item that most users rated, is excluded from the join. Its terms are
computed from the profiles of both sides, and members that share only hot keys come from a short
candidate queue (:mod:`.crowd`). If a top-N list extends past the end of its queue, the query is
retried with a longer queue, so all results are exact.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.joins import (
    is_broadcastable,
    multiplying_join,
    left_join_lookup,
)
from tastemap.functions.numbers import stable_divide
from tastemap.operators.crowd import HotKeyIndex, Objective, collect_hot_key_terms
from tastemap.operators.ordering import top_n_per_group
from tastemap.sources.workspace import materialize, short_lived_shuffles

ASKER = ["user_id", "variant"]
KEY = ["segment", "key"]
# Parallel arrays take half the space of an array of structs. Shorter ones are padded with nulls.
# Member ids are split in three, since the high bytes mostly match and only compress separately.
ENTRIES = {
    "high": "long",
    "middle": "byte",
    "low": "short",
    "value": "double",
    "profile": "long",
}
ID_PARTS = {
    "high": lambda member: F.shiftright(member, 24),
    "middle": lambda member: (F.shiftright(member, 16).bitwiseAND(0xFF) - 0x80).cast(
        "byte"
    ),
    "low": lambda member: (member.bitwiseAND(0xFFFF) - 0x8000).cast("short"),
}

QUEUE_GROWTH = 5
MAX_PARTITIONS = 200_000
# Every batch rescans the table, so past this limit batches grow in size instead of in number.
MAX_WAVES = 16
# A lookup task only forwards matches, so it can handle this multiple of an aggregation task's load.
LOOKUP_LOADS = 4
# Hot-key terms per pair that are unrolled for Spark codegen. The rest run in an interpreted loop.
COMPILED_TERMS = 6


class SearchLimits(NamedTuple):
    """Thresholds that control how the work is partitioned. None of them affects exact results."""

    hot_size: int = 2048
    """Keys with more members than this are hot, which bounds the array size of all other keys."""
    tile_size: int = 4096
    """Number of profiles compared with each other at once."""
    task_meetings: int = 1_000_000
    """Target matches per task. A user who exceeds this is distributed across all tasks."""
    broadcast_rows: int = 1_000_000
    """Maximum row count of a table whose members are broadcast, about 50 MB."""
    wave_meetings: int = 500_000_000
    """Target matches per batch, which limits the arrays on disk at once."""

    def n_tasks(self, spark: SparkSession, meetings: float) -> int:
        """Return the number of tasks to use for the given number of matches."""
        # With fewer partitions than the session's setting, a join would reshuffle the pairs.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        required_tasks = min(math.ceil(meetings / self.task_meetings), MAX_PARTITIONS)
        return max(
            shuffle_partitions, spark.sparkContext.defaultParallelism, required_tasks
        )

    def waves(self, meetings: int) -> list[Column]:
        """Return predicates that hash users into disjoint batches, given the total match count."""
        n_batches = min(math.ceil(meetings / self.wave_meetings), MAX_WAVES)
        batch_id = F.pmod(F.xxhash64("user_id"), F.lit(n_batches))
        return (
            [batch_id == i for i in range(n_batches)]
            if n_batches > 1
            else [F.lit(True)]
        )


def materialize_sequentially(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> DataFrame:
    """Union the parts, materializing each and deleting its shuffle files before the next starts."""
    with short_lived_shuffles(spark):
        return functools.reduce(DataFrame.union, map(materialize, parts))


class Matcher:
    """Runs top-N queries against a ``segment, key, member, value`` table, which is read repeatedly.

    Queries only match members in the same segment.
    """

    def __init__(self, table: DataFrame, objective: Objective, limits: SearchLimits):
        self._table = table
        self._objective = objective
        self._limits = limits
        key_sizes = table.groupBy(KEY).agg(F.count("*").alias("size"))
        is_hot = F.sum("size").over(Window.partitionBy("key")) > limits.hot_size
        self._keys = materialize(key_sizes.withColumn("is_hot", is_hot))
        self._n_rows, n_hot = self._keys.agg(
            F.sum("size"), F.count_if("is_hot")
        ).first()
        self._n_tasks = limits.n_tasks(table.sparkSession, self._n_rows or 0)
        hot_keys = self._shared(self._keys.filter("is_hot"), n_hot)
        hot_rows = table.join(hot_keys, KEY, "left_semi")
        self._ordinary_rows = table.join(hot_keys, KEY, "left_anti") if n_hot else table
        self.crowd = (
            HotKeyIndex(hot_rows, objective, limits.tile_size) if n_hot else None
        )

    @property
    def n_rows(self) -> int:
        """The table's row count, cached to avoid another scan."""
        return self._n_rows or 0

    def best(
        self,
        requests: DataFrame,
        n: int,
        allowed: Column | None = None,
        bans: DataFrame | None = None,
        fillers: DataFrame | None = None,
        exact: bool = True,
        sweep: Sequence[float] = (),
    ) -> DataFrame:
        """Return one row per query, with its top ``n`` members in the ``best`` column.

        ``best`` is a sorted array of ``cost, member, count, mean``. ``requests`` has the columns
        ``user_id, variant, segment, setting, key, own``. Pairs that fail the ``allowed`` predicate
        or appear in ``bans`` (``user_id, variant, member``) are excluded. ``fillers`` holds a few
        fallback ``segment, member`` rows that qualify at infinite cost even with no shared keys.
        If ``exact`` is false, some members that share only hot keys may be missed.

        With a ``sweep`` of settings, requests must use variant 0, and the result has one variant
        per setting. Members with equal counts must rank in the same order under every setting.
        """
        with short_lived_shuffles(requests.sparkSession):
            queries, hot_index = self._askers(requests, sweep), self.crowd
        completed = []
        queue_depth = (n + 1) * (2 if exact else 1)
        while True:
            queues = (
                hot_index.queues(queries, queue_depth, exact) if hot_index else None
            )
            explicit_requests = list(self._offers(queries, n, queues, bans, fillers))
            batches = self._lists(
                queries, requests, explicit_requests, n, allowed, sweep
            )
            results = materialize_sequentially(queries.sparkSession, batches)
            unmatched = queries.join(results, ASKER, "left_anti").select(
                *ASKER, F.array()
            )
            results = results.union(unmatched)
            if not (hot_index and exact):
                return results

            nth_best = (
                F.get("best", n - 1)[name].alias(name) for name in ("cost", "member")
            )
            cutoffs = queries.join(queues.dropna(), "asked").join(
                results.select(*ASKER, *nth_best), ASKER
            )
            to_retry = cutoffs.filter("cost IS NULL OR struct(cost, member) > `end`")
            if not to_retry.count():
                return functools.reduce(DataFrame.union, completed, results)
            if sweep:
                # A user's variants share one aggregation, so retry all of them.
                to_retry = queries.join(to_retry, "user_id", "left_semi")
            queries = materialize(to_retry.select(queries.columns))
            completed.append(results.join(queries, ASKER, "left_anti"))
            requests = materialize(requests.join(queries, ASKER, "left_semi"))
            queue_depth *= QUEUE_GROWTH

    def _askers(self, requests: DataFrame, sweep: Sequence[float]) -> DataFrame:
        """Compute each query's match count (``meetings``), ``largest`` key size and profile."""
        match_count = F.sum(F.when(~F.col("is_hot"), F.col("size")).otherwise(0)).alias(
            "meetings"
        )
        profile = [collect_hot_key_terms("own", F.col("is_hot"))] if self.crowd else []
        queries = (
            left_join_lookup(requests, self._keys, KEY, self._n_tasks)
            .groupBy(*ASKER, "segment", "setting")
            .agg(match_count, F.max("size").alias("largest"), *profile)
        )
        if sweep:
            queries = _expand_settings(queries, sweep)
        if self.crowd:
            queries = queries.withColumn("asked", F.xxhash64("terms", "setting"))
        return materialize(queries.fillna(0, ["largest"]))

    def _shared(self, df: DataFrame, size: int) -> DataFrame:
        return F.broadcast(df) if size <= self._limits.broadcast_rows else df

    def _with_profile(self, members: DataFrame) -> DataFrame:
        if self.crowd:
            return left_join_lookup(
                members, self.crowd.members, ["segment", "member"], self._n_tasks
            )
        return members.withColumn("profile", F.lit(None).cast("long"))

    def _offers(
        self,
        queries: DataFrame,
        n: int,
        queues: DataFrame | None,
        bans: DataFrame | None,
        fillers: DataFrame | None,
    ) -> Iterator[DataFrame]:
        if queues is not None:
            queue = _entries(
                member=F.col("queue.member"), profile=F.col("queue.profile")
            )
            yield _build_explicit_requests(
                queries.join(queues.select("asked", queue), "asked")
            )
        if bans is not None:
            bans = bans.select(*ASKER, _entries(member=F.array("member")))
            yield _build_explicit_requests(
                bans.join(queries, ASKER, "left_semi"), is_ban=True
            )
        if fillers is not None:
            entries = F.collect_list(F.struct("member", "profile"))
            entries = _entries(member=entries["member"], profile=entries["profile"])
            fallbacks = self._with_profile(fillers).groupBy("segment").agg(entries)
            yield _build_explicit_requests(
                queries.filter(F.col("largest") <= n).join(fallbacks, "segment")
            )

    def _lists(
        self,
        queries: DataFrame,
        requests: DataFrame,
        explicit_requests: list[DataFrame],
        n: int,
        allowed: Column | None,
        sweep: Sequence[float],
    ) -> Iterator[DataFrame]:
        """Rank the candidates from non-hot keys and explicit requests, one batch at a time."""
        limits, spark = self._limits, queries.sparkSession
        is_skewed = F.col("meetings") > limits.task_meetings
        user_stats = queries.groupBy("user_id").agg(
            F.sum("meetings").alias("meetings"),
            F.count("*").alias("n_variants"),
            F.max(F.size("terms") if self.crowd else F.lit(0)).alias("n_terms"),
        )
        n_matches, n_skewed, n_terms, has_variants = user_stats.agg(
            F.coalesce(
                F.sum(F.col("meetings") + 3 * n * F.col("n_variants")), F.lit(0)
            ),
            F.count_if(is_skewed),
            F.coalesce(F.max("n_terms"), F.lit(0)),
            F.max("n_variants") > 1,
        ).first()
        batch_filters = limits.waves(n_matches)
        n_tasks = limits.n_tasks(spark, n_matches / len(batch_filters))
        n_lookup_tasks = limits.n_tasks(
            spark, n_matches / len(batch_filters) / LOOKUP_LOADS
        )
        can_broadcast = (self._n_rows or 0) <= limits.broadcast_rows

        if has_variants and not sweep:
            variants = F.collect_list("variant").alias("variants")
            lookups = requests.groupBy("user_id", *KEY, "own").agg(variants)
        else:
            lookups = requests.select(
                "user_id", *KEY, "own", F.array("variant").alias("variants")
            )
        lookups = lookups.withColumn("is_ban", F.lit(False))

        n_splits = F.ceil(F.col("count") * F.col("size") / limits.task_meetings).alias(
            "n_shares"
        )
        requested_keys = self._keys.filter("NOT is_hot").join(
            requests.groupBy(KEY).count(), KEY
        )
        requested_keys = (
            requested_keys
            if can_broadcast
            else materialize(requested_keys.select(*KEY, n_splits))
        )
        members = self._members(requested_keys, with_profile=n_terms > 0)
        members = materialize(members) if batch_filters[1:] else members

        def partition_by_user(df: DataFrame) -> DataFrame:
            # Sort by user to improve memory locality during aggregation.
            return df.repartition(n_tasks, "user_id").sortWithinPartitions("user_id")

        def join_members(parts: list[DataFrame], by_user: bool) -> DataFrame:
            lookups, *explicit_parts = parts
            if not can_broadcast:
                n_join_tasks = n_lookup_tasks if by_user else n_tasks
                df = multiplying_join(
                    lookups, members, KEY, requested_keys, n_join_tasks
                )
                df = functools.reduce(DataFrame.unionByName, explicit_parts, df)
                return partition_by_user(df) if by_user else df
            df = lookups.select("*", _entries())
            df = functools.reduce(DataFrame.unionByName, explicit_parts, df)
            df = partition_by_user(df) if by_user else df.repartition(n_tasks, *KEY)
            df = df.join(F.broadcast(members.toDF(*KEY, "found")), KEY, "left")
            return df.withColumn("entries", F.coalesce("found", "entries"))

        skewed_users = self._shared(
            user_stats.filter(is_skewed).select("user_id"), n_skewed
        )
        for in_batch in batch_filters:
            parts, batch = [
                df.filter(in_batch) for df in (lookups, *explicit_requests)
            ], queries.filter(in_batch)
            if n_skewed:
                skewed_parts = [
                    df.join(skewed_users, "user_id", "left_semi") for df in parts
                ]
                yield self._ranked(
                    join_members(skewed_parts, by_user=False),
                    batch,
                    n,
                    allowed,
                    n_terms,
                    sweep,
                )
                parts = [df.join(skewed_users, "user_id", "left_anti") for df in parts]
            yield self._ranked(
                join_members(parts, by_user=True), batch, n, allowed, n_terms, sweep
            )

    def _rows_under(self, keys: DataFrame, with_profile: bool) -> DataFrame:
        """Return the rows for distinct non-hot keys, partitioned by key into bounded-size tasks."""
        keys, n_tasks = keys.select(KEY), self._n_tasks

        def partition_by_key(df: DataFrame) -> DataFrame:
            return (self._with_profile(df) if with_profile else df).repartition(
                n_tasks, "key"
            )

        if is_broadcastable(keys):
            return partition_by_key(self._table.join(keys, KEY, "left_semi"))
        # A large key set is joined after the shuffle, which must exclude hot keys to avoid skew.
        requested_keys = keys.toDF("wanted_in", "key").hint("shuffle_hash")
        # An equality predicate would become a join key and trigger another shuffle.
        is_same_segment = F.col("segment").between(
            F.col("wanted_in"), F.col("wanted_in")
        )
        return (
            partition_by_key(self._ordinary_rows)
            .join(requested_keys, "key")
            .filter(is_same_segment)
        )

    def _members(self, keys: DataFrame, with_profile: bool) -> DataFrame:
        """Collect the ``entries`` of each key, sorted so that equal values compress well."""
        df, fields = self._rows_under(keys, with_profile), ["value", *ID_PARTS]
        member = F.col("member").cast("long")
        df = df.withColumns(
            {name: extract(member) for name, extract in ID_PARTS.items()}
        )
        if with_profile:
            fields = ["profile", *fields]
        grouped = df.groupBy(KEY).agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("all")
        )
        return grouped.select(
            *KEY, _entries(**{name: F.col("all")[name] for name in fields})
        )

    def _ranked(
        self,
        df: DataFrame,
        queries: DataFrame,
        n: int,
        allowed: Column | None,
        n_terms: int,
        sweep: Sequence[float],
    ) -> DataFrame:
        power, cost_fn, _ = self._objective
        if sweep:
            # Aggregate once as variant 0, including the queue candidates of all other variants.
            df = df.withColumn("variants", F.lit([0]))
            queries = queries.filter("variant = 0")

        def compute_term(value: Column, query_value: Column) -> Column:
            return functools.reduce(lambda a, b: a * b, [value - query_value] * power)

        terms = compute_term(F.col("value"), F.col("own"))
        pairs = (
            df.withColumn("variant", F.explode("variants"))
            .select(*ASKER, "own", "is_ban", "entries.*")
            .select(*ASKER, "own", "is_ban", F.inline(F.arrays_zip(*ENTRIES)))
            .withColumn("member", _reassemble_id())
            .groupBy(*ASKER, "member")
            .agg(
                F.count(terms).alias("count"),
                F.coalesce(F.sum(terms), F.lit(0.0)).alias("total"),
                F.max("profile").alias("profile"),
                F.max("is_ban").alias("is_ban"),
            )
            .filter(~F.col("is_ban") & (F.lit(True) if allowed is None else allowed))
        )
        # Each task has few queries, so use a hash join to avoid sorting all of its pairs.
        terms = F.map_from_entries("terms") if n_terms else F.lit(None)
        queries = queries.select(
            "user_id",
            F.col("variant").alias("asked_as"),
            "setting",
            terms.alias("ours"),
        )
        # An equality predicate would become a join key and reshuffle the pairs.
        is_same_variant = F.col("variant").between(F.col("asked_as"), F.col("asked_as"))
        pairs = pairs.join(queries.hint("shuffle_hash"), "user_id").filter(
            is_same_variant
        )
        if n_terms:
            profiles = self.crowd.profiles.select("profile", terms.alias("theirs"))
            pairs = pairs.join(
                self._shared(profiles, self.crowd.n_terms), "profile", "left"
            )
            pairs = pairs.withColumns(_add_hot_key_terms(compute_term, n_terms))
        ratio = stable_divide(
            *cost_fn(F.col("count"), F.col("total"), F.col("setting"))
        )
        cost = F.when(F.col("count") > 0, ratio).otherwise(float("inf"))
        if sweep:
            # Members with equal counts rank the same under every setting, so keep only the top n.
            candidates = top_n_per_group(
                pairs, ["user_id", "count"], [cost, "member"], n
            )
            pairs = _expand_settings(candidates, sweep)
        mean = (F.col("total") / F.greatest("count", F.lit(1))).alias("mean")
        scored = pairs.select(*ASKER, cost.alias("cost"), "member", "count", mean)
        best = F.sort_array(F.collect_list(F.struct("cost", "member", "count", "mean")))
        top_n = top_n_per_group(scored, ASKER, ["cost", "member"], n)
        return top_n.groupBy(ASKER).agg(best.alias("best"))


def _expand_settings(df: DataFrame, settings: Sequence[float]) -> DataFrame:
    variants = F.posexplode(F.lit(list(settings))).alias("variant", "setting")
    return df.drop("variant", "setting").select("*", variants)


def _add_hot_key_terms(
    term: Callable[[Column, Column], Column], n_terms: int
) -> dict[str, Column]:
    """Add the terms of hot keys in both ``ours`` and ``theirs`` to ``count`` and ``total``."""

    def get_term_at(index: Column | int) -> Column:
        key = F.get(F.map_keys("ours"), index)
        query_value = F.get(F.map_values("ours"), index)
        return term(F.col("theirs")[key], query_value)

    count, total = F.col("count"), F.col("total")
    for value in map(get_term_at, range(min(n_terms, COMPILED_TERMS))):
        count = count + value.isNotNull().cast("long")
        total = total + F.coalesce(value, F.lit(0.0))
    if n_terms > COMPILED_TERMS:
        indices = F.sequence(F.lit(COMPILED_TERMS), F.size("ours") - 1)
        tail_indices = F.when(F.size("ours") > COMPILED_TERMS, indices).otherwise(
            F.array()
        )
        tail_terms = F.array_compact(F.transform(tail_indices, get_term_at))
        count = count + F.size(tail_terms)
        total = F.aggregate(tail_terms, total, lambda a, b: a + b)
    return {"count": count, "total": total}


def _entries(**arrays: Column) -> Column:
    """Build the ``entries`` struct. Members not matched on a non-hot key have no ``value``."""
    if "member" in arrays:
        members = arrays.pop("member").cast("array<long>")
        arrays |= {
            name: F.transform(members, extract) for name, extract in ID_PARTS.items()
        }
    fields = (
        arrays.get(name, F.array()).cast(f"array<{dtype}>").alias(name)
        for name, dtype in ENTRIES.items()
    )
    return F.struct(*fields).alias("entries")


def _reassemble_id() -> Column:
    """Reassemble a member id from its ``ID_PARTS`` columns."""
    middle = F.col("middle") + 0x80
    low = F.col("low") + 0x8000
    return F.shiftleft("high", 24).bitwiseOR(F.shiftleft(middle, 16)).bitwiseOR(low)


def _build_explicit_requests(queries: DataFrame, is_ban: bool = False) -> DataFrame:
    """Build request rows with precomputed ``entries`` and a join key that never matches."""
    salted_key = F.col("user_id").alias("segment"), F.lit(None).cast("long").alias(
        "key"
    )
    constants = F.lit(0.0).alias("own"), F.lit(is_ban).alias("is_ban")
    variants = F.array("variant").alias("variants")
    return queries.select("user_id", variants, *salted_key, *constants, "entries")
