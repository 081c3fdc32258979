"""Holdout evaluation: hide some ratings per user and measure how well a model predicts them."""

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.functions.joins import prepare_skew_join, left_join_lookup
from tastemap.functions.numbers import squared
from tastemap.operators import scoring
from tastemap.operators.matching import SearchLimits
from tastemap.operators.neighbors import NeighborSearch
from tastemap.operators.ordering import top_n_per_group
from tastemap.operators.ratings import USER_ITEM_KEY
from tastemap.session import run_concurrently
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize

MASKS = ("zero", "drop")


class HoldoutVariant(NamedTuple):
    """Neighbour search settings. Held-out ratings are set to 0 ('zero') or excluded ('drop')."""

    mask: str = "zero"
    penalty: float = defaults.OVERLAP_PENALTY


def mask_holdout_ratings(
    ratings: DataFrame,
    n_hidden: int = defaults.HOLDOUT_PER_USER,
    keep_others: bool = True,
) -> DataFrame:
    """Zero the ratings of each user's ``n_hidden`` lowest item ids, saving them as ``actual``.

    Users with fewer ratings are left unmasked if ``keep_others`` is set, and dropped otherwise.
    """
    ranked = top_n_per_group(
        ratings.select(USER_ITEM_KEY), ["user_id"], ["item_id"], n_hidden
    )
    cutoffs = ranked.filter(F.col("rank") == n_hidden).select(
        "user_id", F.col("item_id").alias("last")
    )
    is_hidden = F.coalesce(F.col("item_id") <= F.col("last"), F.lit(False))
    return ratings.join(
        prepare_skew_join(cutoffs), "user_id", "left" if keep_others else "inner"
    ).select(
        *USER_ITEM_KEY,
        is_hidden.alias("is_hidden"),
        F.when(is_hidden, 0.0).otherwise(F.col("rating")).alias("rating"),
        F.when(is_hidden, F.col("rating")).alias("actual"),
    )


def eligible_users(
    ratings: DataFrame, n_hidden: int = defaults.HOLDOUT_PER_USER
) -> DataFrame:
    return (
        ratings.groupBy("user_id")
        .count()
        .filter(F.col("count") >= n_hidden)
        .select("user_id")
    )


class Holdout:
    """A holdout split of the users in ``histories`` who have at least ``n_hidden`` ratings."""

    def __init__(
        self,
        histories: DataFrame,
        n_hidden: int = defaults.HOLDOUT_PER_USER,
        limits: SearchLimits = SearchLimits(),
    ):
        self._histories = histories
        self._n_hidden = n_hidden
        self._limits = limits

    @functools.cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            mask_holdout_ratings(self._histories, self._n_hidden, keep_others=False)
        )

    @property
    def hidden(self) -> DataFrame:
        return self._rows.filter("is_hidden").select(*USER_ITEM_KEY, "actual")

    @property
    def visible(self) -> DataFrame:
        return self._rows.filter("NOT is_hidden").select(*USER_ITEM_KEY, "rating")

    def training(self, ratings: DataFrame) -> DataFrame:
        """Return ``ratings`` without the held-out rows.

        ``ratings`` should be a materialised table. The result can be read repeatedly.
        """
        hidden_items = self.hidden.groupBy("user_id").agg(
            F.collect_list("item_id").alias("hidden")
        )
        hidden_items = materialize(hidden_items)
        is_training = ~F.coalesce(
            F.array_contains("hidden", F.col("item_id")), F.lit(False)
        )
        if hidden_items.count() <= self._limits.broadcast_rows:
            return (
                ratings.join(F.broadcast(hidden_items), "user_id", "left")
                .filter(is_training)
                .drop("hidden")
            )
        n_tasks = self._limits.n_tasks(ratings.sparkSession, ratings.count())
        joined = left_join_lookup(ratings, hidden_items, ["user_id"], n_tasks)
        return materialize(joined.filter(is_training).drop("hidden"))

    def histories(self, mask: str = "zero") -> DataFrame:
        """Return the masked rating histories to use as search queries.

        Dropped ratings remain as rows with a null ``item_id`` so that every user is retained.
        """
        if mask not in MASKS:
            raise ValueError(f"The mask must be one of {MASKS}, not {mask!r}.")
        item_id = F.when(F.lit(mask == "zero") | ~F.col("is_hidden"), F.col("item_id"))
        return self._rows.select("user_id", item_id.alias("item_id"), "rating")

    def neighbor_predictions(
        self,
        ratings: DataFrame,
        ks: Sequence[int] = defaults.NEIGHBOR_GRID,
        variants: Sequence[HoldoutVariant] = (HoldoutVariant(),),
    ) -> DataFrame:
        """Return held-out ratings with ``variant, k, support, predicted``, from one shared search.

        Ratings are masked only on the query side: candidate neighbours keep all their ratings.
        """
        hidden, search = run_concurrently(
            lambda: self.hidden, lambda: NeighborSearch(ratings, max(ks), self._limits)
        )
        queries = [(self.histories(mask), penalty) for mask, penalty in variants]
        neighbors = search.nearest_for_variants(queries, pad=True)
        pairs = hidden.withColumn(
            "variant", F.explode(F.lit(list(range(len(variants)))))
        )
        return scoring.predict(pairs, neighbors, ratings, ks, self._limits)

    def neighbor_errors(
        self,
        ratings: DataFrame,
        ks: Sequence[int] = defaults.NEIGHBOR_GRID,
        variants: Sequence[HoldoutVariant] = (HoldoutVariant(),),
    ) -> DataFrame:
        """Return ``mask, penalty, k, n_hidden, n_predicted, mse, rmse, carry_mse`` per setting.

        ``mse`` ignores ratings with no prediction, while ``carry_mse`` forward-fills the missing
        predictions using :func:`carried`.
        """
        settings = [
            (i, mask, float(p), k) for i, (mask, p) in enumerate(variants) for k in ks
        ]
        schema = "variant int, mask string, penalty double, k long"
        errors = (
            self.neighbor_predictions(ratings, ks, variants)
            .withColumn("carried", carried(["user_id", "variant", "k"]))
            .groupBy("variant", "k")
            .agg(*error_summary(), mean_squared_error("carried").alias("carry_mse"))
        )
        grid = create_small_table(ratings.sparkSession, settings, schema)
        metrics = grid.join(errors, ["variant", "k"], "left").fillna(
            0, ["n_hidden", "n_predicted"]
        )
        return metrics.drop("variant")

    def hit_rate(self, recommendations: DataFrame) -> DataFrame:
        """Return each evaluated user's recommendation count, holdout hits and first hit rank."""
        hit_rank = F.when(F.col("actual").isNotNull(), F.col("rank"))
        return (
            self.hidden.join(recommendations, USER_ITEM_KEY, "full")
            .groupBy("user_id")
            .agg(
                F.count("rank").alias("n_recommended"),
                F.count(hit_rank).alias("n_hits"),
                F.min(hit_rank).alias("first_hit_rank"),
            )
        )


def summarize_hits(hit_rates: DataFrame) -> DataFrame:
    """Aggregate per-user hits into one row of totals, hit rate and mean reciprocal rank."""
    return hit_rates.agg(
        F.count("*").alias("n_users"),
        F.coalesce(F.sum("n_recommended"), F.lit(0)).alias("n_recommended"),
        F.coalesce(F.sum("n_hits"), F.lit(0)).alias("n_hits"),
        F.avg(F.signum("n_hits")).alias("hit_rate"),
        F.avg(F.coalesce(1 / F.col("first_hit_rank"), F.lit(0.0))).alias(
            "mean_reciprocal_rank"
        ),
    )


def carried(by: Sequence[str]) -> Column:
    """Forward-fill ``predicted`` in item order within each ``by`` group, defaulting to 0."""
    window = (
        Window.partitionBy(*by)
        .orderBy("item_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce(F.last("predicted", ignorenulls=True).over(window), F.lit(0.0))


def mean_squared_error(predicted: str = "predicted", actual: str = "actual") -> Column:
    return F.avg(squared(F.col(predicted) - F.col(actual)))


def error_summary() -> list[Column]:
    """Aggregate ``actual`` and ``predicted`` into ``n_hidden, n_predicted, mse, rmse``."""
    return [
        F.count("actual").alias("n_hidden"),
        F.count("predicted").alias("n_predicted"),
        mean_squared_error().alias("mse"),
        F.sqrt(mean_squared_error()).alias("rmse"),
    ]


def compare_models(hidden: DataFrame, predictions: dict[str, DataFrame]) -> DataFrame:
    """Return each model's coverage, and its ``rmse`` on held-out ratings all models predict."""
    for model, predicted in predictions.items():
        hidden = hidden.join(
            predicted.select(*USER_ITEM_KEY, F.col("predicted").alias(model)),
            USER_ITEM_KEY,
            "left",
        )
    is_common = F.forall(F.array(*predictions), lambda value: value.isNotNull())
    summaries = (
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("n_hidden"),
            F.count(model).alias("n_predicted"),
            F.count("common").alias("n_common"),
            F.sqrt(mean_squared_error(model, "common")).alias("rmse"),
        )
        for model in predictions
    )
    scored = hidden.withColumn("common", F.when(is_common, F.col("actual")))
    return scored.agg(F.array(*summaries).alias("models")).select(F.inline("models"))
