"""Item scores from neighbour lists.

The score of an item rated by m of a user's neighbours is their mean rating plus
``m / list length``. Neighbours are weighted equally. Scores are not clipped, so they can exceed
the maximum rating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.joins import is_broadcastable, multiplying_join
from tastemap.functions.numbers import stable_divide
from tastemap.operators.crowd import Objective
from tastemap.operators.matching import (
    LOOKUP_LOADS,
    Matcher,
    SearchLimits,
    materialize_sequentially,
)
from tastemap.operators.neighbors import (
    NeighborSearch,
    as_neighbors,
    edges,
    neighbor_list_key,
)
from tastemap.operators.ratings import USER_ITEM_KEY, filter_ratings_by_users
from tastemap.session import run_concurrently
from tastemap.sources.workspace import materialize

# Size of one neighbour-rating lookup row, relative to one row of the matcher's join output.
VOTE_SIZE = 3

NEGATED_SCORE = Objective(
    power=1,
    cost=lambda support, total, length: (
        -(total * length + support * support),
        support * length,
    ),
    best_total=lambda _, candidate: F.count("*") * F.max(candidate["high"]),
)


def _score(total: Column, support: Column, n_neighbors: Column) -> Column:
    return -stable_divide(*NEGATED_SCORE.cost(support, total, n_neighbors))


def _with_neighbor_count(neighbor_lists: DataFrame) -> DataFrame:
    return neighbor_lists.withColumn("n_neighbors", F.size("neighbors"))


def join_neighbor_ratings(neighbor_lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each edge to all of its neighbour's ``item_id, neighbor_rating`` rows."""
    return edges(neighbor_lists).join(as_neighbors(ratings), "neighbor_id")


def _join_neighbor_edges(
    pairs: DataFrame, neighbor_lists: DataFrame, limits: SearchLimits
) -> DataFrame:
    """Join each pair to its user's neighbour edges, scaling the task count to the output size."""
    join_keys = neighbor_list_key(pairs)
    max_neighbors = (
        neighbor_lists.agg(F.max(F.size("neighbors.neighbor_id"))).first()[0] or 0
    )
    n_splits = F.ceil(F.count("*") * max_neighbors / limits.task_meetings).alias(
        "n_shares"
    )
    n_tasks = limits.n_tasks(pairs.sparkSession, pairs.count() * max_neighbors)
    return edges(
        multiplying_join(
            pairs,
            neighbor_lists,
            join_keys,
            pairs.groupBy(join_keys).agg(n_splits),
            n_tasks,
        )
    )


def get_neighbor_votes(
    pairs: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    limits: SearchLimits = SearchLimits(),
    n_ratings: int | None = None,
) -> DataFrame:
    """For each user-item pair, return the edges to neighbours who rated the item.

    Pass ``n_ratings``, if known, to skip counting ``ratings``.
    """
    lookups = _join_neighbor_edges(pairs, neighbor_lists, limits)
    n_ratings = ratings.count() if n_ratings is None else n_ratings
    # Use a shuffle hash join: lookups far outnumber ratings, and sorting them would spill again.
    # The per-task hash table of ratings cannot spill, so the task count scales with the ratings.
    join_keys = ["neighbor_id", "item_id"]
    n_tasks = limits.n_tasks(ratings.sparkSession, n_ratings)
    items = pairs.select("item_id").distinct()
    if not is_broadcastable(ratings) and items.count() <= limits.broadcast_rows:
        ratings = ratings.join(F.broadcast(items), "item_id", "left_semi")
    neighbor_ratings = (
        as_neighbors(ratings).repartition(n_tasks, *join_keys).hint("shuffle_hash")
    )
    return lookups.repartition(n_tasks, *join_keys).join(neighbor_ratings, join_keys)


def score_candidate_items(
    neighbor_lists: DataFrame, ratings: DataFrame, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return ``user_id, item_id, support, mean_rating, score`` for all neighbour-rated items."""
    spark = neighbor_lists.sparkSession
    neighbor_ratings = as_neighbors(ratings)
    neighbor_edges = edges(_with_neighbor_count(neighbor_lists)).select(
        "user_id", "n_neighbors", "neighbor_id"
    )
    rating_counts = neighbor_ratings.groupBy("neighbor_id").agg(
        F.count("*").alias("length")
    )
    key_counts = materialize(
        neighbor_edges.groupBy("neighbor_id").count().join(rating_counts, "neighbor_id")
    )
    join_size = F.col("count") * F.col("length")
    n_votes = key_counts.agg(F.sum(join_size)).first()[0] or 0
    split_counts = key_counts.withColumn(
        "n_shares", F.ceil(join_size / limits.task_meetings)
    )
    n_lookup_tasks = limits.n_tasks(spark, n_votes / LOOKUP_LOADS)

    total = F.sum("neighbor_rating")
    support = F.count("*")
    return (
        multiplying_join(
            neighbor_edges,
            neighbor_ratings,
            ["neighbor_id"],
            split_counts,
            n_lookup_tasks,
        )
        .repartition(limits.n_tasks(spark, n_votes), *USER_ITEM_KEY)
        .groupBy(USER_ITEM_KEY)
        .agg(
            support.alias("support"),
            (total / support).alias("mean_rating"),
            _score(total, support, F.max("n_neighbors")).alias("score"),
        )
    )


class ItemScorer:
    """Finds the top items rated by a user's neighbours. ``ratings`` should be materialized."""

    def __init__(self, ratings: DataFrame, limits: SearchLimits = SearchLimits()):
        histories = ratings.selectExpr(
            "0L AS segment", "user_id AS key", "item_id AS member", "rating AS value"
        )
        self._matcher = Matcher(histories, NEGATED_SCORE, limits)

    def score(
        self, neighbor_lists: DataFrame, n: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``n`` rows of :func:`score_candidate_items`, with their ``rank``.

        Ties are broken by lowest item id. User-item pairs in ``exclude`` are omitted.
        """
        requests = neighbor_lists.selectExpr(
            "user_id",
            "0 AS variant",
            "0L AS segment",
            "double(size(neighbors)) AS setting",
            "explode(neighbors.neighbor_id) AS key",
            "0D AS own",
        )
        if exclude is not None:
            exclude = exclude.selectExpr("user_id", "0 AS variant", "item_id AS member")
        top_items = self._matcher.best(materialize(requests), n, bans=exclude)
        return top_items.select("user_id", F.posexplode("best")).select(
            "user_id",
            (F.col("pos") + 1).cast("long").alias("rank"),
            F.col("col.member").alias("item_id"),
            F.col("col.count").alias("support"),
            F.col("col.mean").alias("mean_rating"),
            (-F.col("col.cost")).alias("score"),
        )


class NeighborRecommender:
    """User-based kNN recommender over materialized ``ratings`` with one row per user and item."""

    def __init__(
        self,
        ratings: DataFrame,
        k: int = defaults.N_NEIGHBORS,
        limits: SearchLimits = SearchLimits(),
    ):
        self._limits = limits
        self.search, self.scorer = run_concurrently(
            lambda: NeighborSearch(ratings, k, limits),
            lambda: ItemScorer(ratings, limits),
        )

    def recommend(
        self,
        users: DataFrame | None = None,
        n: int | None = defaults.N_RECOMMENDATIONS,
        penalty: float = defaults.OVERLAP_PENALTY,
        pad: bool = False,
        exclude_seen: bool = False,
    ) -> DataFrame:
        """Return the top ``n`` items for ``users`` (default: all), scored by their neighbours.

        With ``n=None``, return unranked scores for every item their neighbours rated.
        """
        histories = self.search.ratings
        if users is not None:
            histories = materialize(filter_ratings_by_users(histories, users))
        neighbor_lists = self.search.nearest(histories, penalty, pad)
        if n is not None:
            return self.scorer.score(
                neighbor_lists, n, histories if exclude_seen else None
            )
        scores = score_candidate_items(
            neighbor_lists, self.search.ratings, self._limits
        )
        return (
            scores.join(histories, USER_ITEM_KEY, "left_anti")
            if exclude_seen
            else scores
        )


def predict(
    pairs: DataFrame,
    neighbor_lists: DataFrame,
    ratings: DataFrame,
    ks: Sequence[int],
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Score the given user-item pairs using the k nearest neighbours, for every k in ``ks``.

    Adds ``k, support, predicted`` to the pairs; ``predicted`` is null when ``support`` is 0. All
    values of k share the same neighbour lists and a single pass over the neighbours' ratings, which
    are looked up for one batch of users at a time.
    """
    key_cols = [*neighbor_list_key(pairs), "item_id"]

    def score_at_k(k: int) -> Column:
        vote = F.when(F.col("rank") <= k, F.col("neighbor_rating"))
        score = _score(
            F.sum(vote), F.count(vote), F.least(F.lit(k), F.max("n_neighbors"))
        )
        return F.struct(F.count(vote).alias("support"), score.alias("score"))

    def score_batch(batch_filter: Column) -> DataFrame:
        votes = get_neighbor_votes(
            distinct_pairs.filter(batch_filter),
            _with_neighbor_count(neighbor_lists.filter(batch_filter)),
            ratings,
            limits,
        )
        return votes.groupBy(key_cols).agg(
            F.array(*map(score_at_k, ks)).alias("answers")
        )

    distinct_pairs = materialize(pairs.select(key_cols).distinct())
    batch_filters = limits.waves(distinct_pairs.count() * max(ks) * VOTE_SIZE)
    predictions = materialize_sequentially(
        pairs.sparkSession, map(score_batch, batch_filters)
    )
    prediction = F.col("answers")[F.col("k_no")]
    return (
        pairs.join(predictions, key_cols, "left")
        .select("*", F.posexplode(F.lit(list(ks))).alias("k_no", "k"))
        .select(
            *pairs.columns,
            F.col("k").cast("long"),
            F.coalesce(prediction["support"], F.lit(0)).alias("support"),
            prediction["score"].alias("predicted"),
        )
    )
