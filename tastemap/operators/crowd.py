"""Find the best-matching members on hot keys alone, without an all-pairs join on those keys.

A member's *profile* is its values for the hot keys. Members with identical profiles have the same
cost and ties are broken by the lower id, so only the lowest ids per profile are needed. Profiles
are sorted to co-locate similar ones, then partitioned into tiles. Each query gets a cost threshold
from its own tile, and probes other tiles only if their value ranges could meet that threshold.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.kernels.vectors import cheapest_profiles
from tastemap.operators.blocks import apply_kernel_by_cell
from tastemap.operators.ordering import top_n_per_group, with_position
from tastemap.sources.workspace import materialize

# Bucket widths, in rating stars, for sorting profiles by value from coarse to fine.
BUCKET_WIDTHS = (3.0, 1.5, 0.75)


class Objective(NamedTuple):
    """The cost function for ranking members. Each shared key adds ``(value - own) ** power``."""

    power: int
    cost: Callable
    """Maps the count, the sum and the query's setting to the numerator and denominator of the cost
    to minimise. Must accept both columns and NumPy arrays."""
    best_total: Callable[[Column, Column], Column]
    """Aggregates each key's ``low, high, in_all`` for a query tile and a candidate tile, in that
    order. With all these keys counted, the sum gives a lower bound on the cost of any pair."""


def collect_hot_key_terms(value_column: str, is_hot: Column) -> Column:
    """Aggregate a profile's terms into a sorted array, with keys scoped to their segment."""
    term = F.struct(
        F.xxhash64("segment", "key").alias("key"), F.col(value_column).alias("value")
    )
    return F.sort_array(F.collect_list(F.when(is_hot, term))).alias("terms")


class HotKeyIndex:
    """A profile index over a table's hot-key rows, given as ``segment, key, member, value``."""

    def __init__(self, hot_rows: DataFrame, objective: Objective, tile_size: int):
        self._objective = objective
        self._tile_size = tile_size
        members = hot_rows.groupBy("segment", "member").agg(
            collect_hot_key_terms("value", F.lit(True))
        )
        members = materialize(members.withColumn("profile", F.xxhash64("terms")))
        self.members = members.drop("terms")
        self.profiles = materialize(
            members.groupBy("profile", "terms").agg(
                F.min("member").alias("lowest"), F.count("*").alias("size")
            )
        )
        self.n_terms = self.profiles.agg(F.sum(F.size("terms"))).first()[0] or 0

    def queues(self, requests: DataFrame, depth: int, exact: bool) -> DataFrame:
        """Return the top ``depth`` members for each ``asked, terms, setting`` as ``queue``.

        ``end`` holds the last member's cost and id. It is null if the queue is not full, meaning
        that it has every member that shares a key. Unless ``exact``, each query searches only its
        own tile.
        """
        queries = (
            requests.filter(F.size("terms") > 0)
            .select("asked", "terms", "setting")
            .distinct()
        )
        combined = queries.unionByName(self.profiles, allowMissingColumns=True)
        is_one_tile = combined.count() <= self._tile_size
        tiled = (
            combined.withColumn("cell", F.lit(0))
            if is_one_tile
            else self._in_tiles(combined)
        )
        queries = tiled.filter("asked IS NOT NULL")
        candidates = tiled.filter("asked IS NULL")

        matches = self._compare(
            queries.withColumn("bar", F.lit(float("inf"))), candidates, depth
        )
        if exact and not is_one_tile:
            matches = materialize(_prune_profiles(matches, depth))
            probes = self._further_visits(queries, candidates, matches, depth)
            matches = matches.union(self._compare(probes, candidates, depth))

        top_members = top_n_per_group(
            self.members, ["profile"], ["member"], depth
        ).drop("rank")
        matched_members = _prune_profiles(matches, depth).join(top_members, "profile")
        cutoff = F.when(F.count("*") == depth, F.max(F.struct("cost", "member")))
        return materialize(
            top_n_per_group(matched_members, ["asked"], ["cost", "member"], depth)
            .groupBy("asked")
            .agg(
                F.collect_list(F.struct("member", "profile")).alias("queue"),
                cutoff.alias("end"),
            )
        )

    def _in_tiles(self, profiles: DataFrame) -> DataFrame:
        def bucketize(width: float) -> Column:
            return F.transform("terms.value", lambda value: F.floor(value / width))

        sort_keys = F.col("terms.key"), *map(bucketize, BUCKET_WIDTHS), "terms", "asked"
        numbered = with_position(profiles, *sort_keys)
        return materialize(
            numbered.withColumn("cell", F.expr(f"position div {self._tile_size}"))
        )

    def _compare(
        self, queries: DataFrame, candidates: DataFrame, depth: int
    ) -> DataFrame:
        terms = F.col("terms.key").alias("keys"), F.col("terms.value").alias("values")
        power, cost, _ = self._objective
        return apply_kernel_by_cell(
            queries.select("asked", "cell", "setting", "bar", *terms),
            candidates.select("cell", "profile", "lowest", "size", *terms),
            functools.partial(cheapest_profiles, n=depth, power=power, cost=cost),
            "asked long, profile long, size long, cost double",
        )

    def _further_visits(
        self, queries: DataFrame, candidates: DataFrame, matches: DataFrame, depth: int
    ) -> DataFrame:
        """Replicate each query to the other tiles that could meet its cost threshold, ``bar``."""
        thresholds = matches.groupBy("asked").agg(
            F.when(F.sum("size") >= depth, F.max("cost")).alias("bar")
        )
        with_threshold = queries.join(thresholds, "asked", "left").fillna(
            float("inf"), ["bar"]
        )
        bounds = (
            _tile_value_ranges(queries)
            .join(
                _tile_value_ranges(candidates).toDF("visited", "key", "theirs"), "key"
            )
            .filter(F.col("cell") != F.col("visited"))
            .groupBy("cell", "visited")
            .agg(
                F.count("*").alias("count"),
                self._objective.best_total(F.col("range"), F.col("theirs")).alias(
                    "total"
                ),
            )
        )
        numerator, denominator = self._objective.cost(
            F.col("count"), F.col("total"), F.col("setting")
        )
        probes = with_threshold.join(bounds, "cell").filter(
            numerator / denominator <= F.col("bar") + 1e-9
        )
        return materialize(probes.withColumn("cell", F.col("visited")))


def _tile_value_ranges(tiled: DataFrame) -> DataFrame:
    """Return ``cell, key, range``: a key's min and max per tile, and if all profiles have it."""
    with_counts = tiled.withColumn(
        "n_profiles", F.count("*").over(Window.partitionBy("cell"))
    )
    terms = with_counts.select("cell", "n_profiles", F.inline("terms"))
    in_all = (F.count("*") == F.max("n_profiles")).alias("in_all")
    value_range = F.struct(
        F.min("value").alias("low"), F.max("value").alias("high"), in_all
    )
    return terms.groupBy("cell", "key").agg(value_range.alias("range"))


def _prune_profiles(matches: DataFrame, depth: int) -> DataFrame:
    """Drop a profile if the query's lower-cost profiles already supply ``depth`` members."""
    by_cost = Window.partitionBy("asked").orderBy("cost")
    n_cheaper = F.sum("size").over(by_cost) - F.sum("size").over(
        by_cost.rangeBetween(0, 0)
    )
    return (
        matches.withColumn("cheaper", n_cheaper)
        .filter(F.col("cheaper") < depth)
        .drop("cheaper")
    )
