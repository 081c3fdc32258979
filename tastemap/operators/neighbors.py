"""Exact k-nearest-neighbour search over users.

The distance between two users is ``(sum of squared rating differences + penalty) / n`` over their
n co-rated items. It is infinite if they have no items in common.

Searches return *neighbour lists*: one row per user, with an array of at most k ``neighbors``.
:func:`edges` explodes them. See :mod:`.matching` for how quadratic work on hot items is avoided.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.numbers import stable_divide, squared
from tastemap.operators.crowd import Objective
from tastemap.operators.matching import Matcher, SearchLimits
from tastemap.operators.ordering import top_n_per_group
from tastemap.sources.workspace import materialize

NEIGHBOR_LIST_TYPE = (
    "array<struct<neighbor_id: long, n_common: long, mse: double, distance: double>>"
)


def _squared_error_lower_bound(ours: Column, theirs: Column) -> Column:
    min_diff = F.greatest(
        ours["low"] - theirs["high"], theirs["low"] - ours["high"], F.lit(0.0)
    )
    return F.sum(
        F.when(ours["in_all"] & theirs["in_all"], squared(min_diff)).otherwise(0.0)
    )


DISTANCE_OBJECTIVE = Objective(
    2,
    lambda n_common, sse, penalty: (sse + penalty, n_common),
    _squared_error_lower_bound,
)


def neighbor_list_key(df: DataFrame) -> list[str]:
    """Return the key columns of a neighbour list: ``user_id``, plus ``variant`` if present."""
    return [name for name in ("user_id", "variant") if name in df.columns]


def as_neighbors(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.col("user_id").alias("neighbor_id"),
        "item_id",
        F.col("rating").alias("neighbor_rating"),
    )


def co_ratings(histories: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rating in ``histories`` to every other user's rating of the same item.

    The join fans out to all raters of a hot item for each history, so use it only for a few users.
    """
    return (
        histories.join(as_neighbors(ratings), "item_id")
        .filter(F.col("user_id") != F.col("neighbor_id"))
        .select(
            *neighbor_list_key(histories),
            "neighbor_id",
            "item_id",
            "rating",
            "neighbor_rating"
        )
    )


def user_distances(
    histories: DataFrame,
    ratings: DataFrame,
    penalty: float | Column = defaults.OVERLAP_PENALTY,
) -> DataFrame:
    """Compute ``n_common, mse, distance`` from a few users to every user with a co-rated item."""
    sse = F.sum(squared(F.col("rating") - F.col("neighbor_rating")))
    n_common = F.count("*")
    return (
        co_ratings(histories, ratings)
        .groupBy(*neighbor_list_key(histories), "neighbor_id")
        .agg(
            n_common.alias("n_common"),
            (sse / n_common).alias("mse"),
            stable_divide(sse + penalty, n_common).alias("distance"),
        )
    )


def edges(neighbor_lists: DataFrame) -> DataFrame:
    """Explode lists to one row per neighbour: ``rank, neighbor_id, n_common, mse, distance``."""
    other_cols = [name for name in neighbor_lists.columns if name != "neighbors"]
    return neighbor_lists.select(
        *other_cols, F.posexplode("neighbors").alias("at", "neighbor")
    ).select(*other_cols, (F.col("at") + 1).cast("long").alias("rank"), "neighbor.*")


def mutual_edges(neighbor_lists: DataFrame, k: int = defaults.N_NEIGHBORS) -> DataFrame:
    """Return the edges of all users' ``k``-nearest-neighbour lists, with an ``is_mutual`` flag.

    Distance is symmetric, so a user is on a neighbour's list unless that list is full and its last
    entry sorts before them. This needs one row per list instead of a join to the reversed graph.
    """
    last_neighbors = neighbor_lists.select(
        F.col("user_id").alias("neighbor_id"),
        F.get("neighbors.distance", k - 1).alias("last_distance"),
        F.get("neighbors.neighbor_id", k - 1).alias("last_id"),
    )
    distance = F.col("distance")
    cutoff = F.col("last_distance")
    is_mutual = (distance < cutoff) | (
        (distance == cutoff) & (F.col("user_id") <= F.col("last_id"))
    )
    graph = edges(neighbor_lists)
    # Use a shuffle hash join: with k edges per list, sorting the edges would spill the graph again.
    return graph.join(
        materialize(last_neighbors).hint("shuffle_hash"), "neighbor_id"
    ).select(*graph.columns, F.coalesce(is_mutual, F.lit(True)).alias("is_mutual"))


def diff_neighbor_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``old_rank, new_rank, new_distance`` per neighbour on either list, null if absent."""
    join_keys = ["user_id", "neighbor_id"]
    old_edges = edges(before).select(*join_keys, "rank").toDF(*join_keys, "old_rank")
    new_edges = (
        edges(after)
        .select(*join_keys, "rank", "distance")
        .toDF(*join_keys, "new_rank", "new_distance")
    )
    return old_edges.join(new_edges, join_keys, "full")


def update_neighbor_lists(
    neighbor_lists: DataFrame,
    changed_users: DataFrame,
    nearest_changed: DataFrame,
    k: int,
) -> DataFrame:
    """Remove ``changed_users`` from existing lists and merge the nearest changed users back in.

    Users past the last entry of a full list are unknown, so such a list is returned only if it is
    still full and its new last entry does not sort after the old one.
    """
    stale_neighbors = changed_users.select(F.col("user_id").alias("neighbor_id"))
    candidates = (
        edges(neighbor_lists)
        .join(stale_neighbors, "neighbor_id", "left_anti")
        .unionByName(edges(nearest_changed))
    )
    neighbor = F.struct("neighbor_id", "n_common", "mse", "distance").alias("neighbor")
    sorted_edges = F.sort_array(F.collect_list(F.struct("distance", neighbor)))
    updated_lists = candidates.groupBy("user_id").agg(
        F.slice(sorted_edges["neighbor"], 1, k).alias("neighbors")
    )

    def kth_sort_key(col_name: str) -> Column:
        last = F.get(col_name, k - 1)
        return F.struct(
            last["distance"].alias("distance"), last["neighbor_id"].alias("id")
        )

    old_lists = neighbor_lists.join(
        nearest_changed, "user_id", "left_semi"
    ).withColumnRenamed("neighbors", "old")
    is_exact = (F.size("old") < k) | (
        (F.size("neighbors") == k) & (kth_sort_key("neighbors") <= kth_sort_key("old"))
    )
    return updated_lists.join(old_lists, "user_id").filter(is_exact).drop("old")


def _segment_column(ratings: DataFrame) -> Column:
    return F.lit(ratings.segment if "segment" in ratings.columns else 0).cast("long")


class NeighborSearch:
    """Reusable search for the ``k`` nearest users in ``ratings``.

    ``ratings`` has one ``user_id, item_id, rating`` row per user and item. It is read repeatedly,
    so it should be materialized. If it and the histories have a ``segment`` column, the search is
    restricted to the user's segment. With ``exact=False``, some neighbours who share only hot
    items may be missed.
    """

    def __init__(
        self,
        ratings: DataFrame,
        k: int = defaults.N_NEIGHBORS,
        limits: SearchLimits = SearchLimits(),
        exact: bool = True,
    ):
        if k < 1:
            raise ValueError("k must be at least 1.")
        self.ratings = ratings
        self.k = k
        self._exact = exact
        id_cols = (F.col(name).cast("long") for name in ("item_id", "user_id"))
        self._raters = ratings.select(
            _segment_column(ratings), *id_cols, "rating"
        ).toDF("segment", "key", "member", "value")
        self.matcher = Matcher(self._raters, DISTANCE_OBJECTIVE, limits)

    def nearest(
        self,
        histories: DataFrame,
        penalty: float = defaults.OVERLAP_PENALTY,
        pad: bool = False,
    ) -> DataFrame:
        """Return one row per user in ``histories``, with ``neighbors`` sorted nearest first.

        A history need not match the user's stored ratings. A row with a null ``item_id`` requests
        a list without supplying a rating. With ``pad``, short lists are padded with users who have
        no co-rated items.
        """
        return self.nearest_for_variants([(histories, penalty)], pad).drop("variant")

    def nearest_for_variants(
        self, variants: Sequence[tuple[DataFrame, float]], pad: bool = False
    ) -> DataFrame:
        """Run one search for several ``(histories, penalty)`` pairs, indexed by ``variant``.

        If only the penalties differ, the histories are read and compared only once.
        """
        (first, _), *others = variants
        is_sweep = bool(others) and all(
            first.sameSemantics(other) for other, _ in others
        )
        variant_requests = (
            histories.select(
                F.col("user_id").cast("long"),
                F.lit(index).alias("variant"),
                _segment_column(histories).alias("segment"),
                F.lit(float(penalty)).alias("setting"),
                F.col("item_id").cast("long").alias("key"),
                F.col("rating").alias("own"),
            )
            for index, (histories, penalty) in enumerate(
                variants[:1] if is_sweep else variants
            )
        )
        # The k + 1 lowest ids suffice for padding, even without the user and existing neighbours.
        users = self._raters.select("segment", "member").distinct()
        matches = self.matcher.best(
            functools.reduce(DataFrame.union, variant_requests),
            self.k,
            allowed=F.col("member") != F.col("user_id"),
            fillers=(
                top_n_per_group(users, ["segment"], ["member"], self.k + 1)
                if pad
                else None
            ),
            exact=self._exact,
            sweep=[float(penalty) for _, penalty in variants] if is_sweep else (),
        )
        neighbors = F.arrays_zip("best.member", "best.count", "best.mean", "best.cost")
        return matches.select(
            "user_id", "variant", neighbors.cast(NEIGHBOR_LIST_TYPE).alias("neighbors")
        )
