"""Deduplicate the raw rating log by user and item, then profile and reshape the rating matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.joins import semi_join_keys
from tastemap.functions.numbers import is_finite, squared

USER_ITEM_KEY = ["user_id", "item_id"]
ROW_STATUSES = ["not_a_number", "not_positive", "repeat", "superseded", "current"]


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null ids and a finite, positive rating."""
    rating = F.col("rating")
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return has_ids & rating.isNotNull() & (rating > 0) & (rating < float("inf"))


def filter_valid_ratings(log: DataFrame) -> DataFrame:
    return log.filter(is_valid_rating())


def latest_rating_aggregates() -> list[Column]:
    """Return aggregates that select the latest ``ts`` (null is oldest), then highest ``rating``."""
    latest = F.max(F.struct("ts", "rating"))
    return [latest["rating"].alias("rating"), latest["ts"].alias("ts")]


def current_ratings(log: DataFrame) -> DataFrame:
    """Return the latest positive rating per user and item. A later 0 does not delete a rating."""
    return (
        filter_valid_ratings(log)
        .groupBy(USER_ITEM_KEY)
        .agg(*latest_rating_aggregates())
    )


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """Filter ratings to ``users``, which may contain duplicates. ``None`` keeps all users."""
    return (
        ratings if users is None else semi_join_keys(ratings, users.select("user_id"))
    )


def merge_tracking_changes(rows: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`current_ratings`, tracking each ``change`` from the base table.

    Existing rows must be marked 'kept' and incoming rows 'inserted'. A pair becomes 'updated' when
    an incoming row supersedes an existing one. The merge is order-independent and idempotent.
    """
    is_kept = (F.col("change") == "kept").alias("is_kept")
    latest = F.max(F.struct("ts", "rating", is_kept))
    change = (
        F.when(latest["is_kept"], "kept")
        .when(F.every(F.col("change") == "inserted"), "inserted")
        .otherwise("updated")
    )
    return rows.groupBy(USER_ITEM_KEY).agg(
        latest["rating"].alias("rating"),
        latest["ts"].alias("ts"),
        change.alias("change"),
    )


def audit_rows(log: DataFrame) -> DataFrame:
    """Return ``status, n_rows, n_users`` for current log rows and for each reason for exclusion.

    Counts are enough, so no ranking is needed: of a user-item pair's d distinct valid rows, one is
    current and d - 1 are superseded.
    """
    invalid_reason = F.when(~is_finite(F.col("rating")), "not_a_number").when(
        F.col("rating") <= 0, "not_positive"
    )
    row_counts = log.groupBy(*USER_ITEM_KEY, "rating", "ts").count()
    user_counts = row_counts.groupBy("user_id", invalid_reason.alias("fault")).agg(
        F.sum("count").alias("n_all"),
        F.count("*").alias("n_distinct"),
        F.count_distinct("item_id").alias("n_items"),
    )
    valid_counts = F.create_map(
        *(F.lit("repeat"), F.col("n_all") - F.col("n_distinct")),
        *(F.lit("superseded"), F.col("n_distinct") - F.col("n_items")),
        *(F.lit("current"), F.col("n_items")),
    )
    status_counts = F.when(F.col("fault").isNull(), valid_counts).otherwise(
        F.create_map("fault", "n_all")
    )
    all_statuses = log.sparkSession.range(1).select(
        F.explode(F.lit(ROW_STATUSES)), F.lit(0)
    )
    return (
        user_counts.select(F.explode(status_counts).alias("status", "n"))
        .union(all_statuses)
        .groupBy("status")
        .agg(F.sum("n").alias("n_rows"), F.count_if(F.col("n") > 0).alias("n_users"))
    )


def profile(log: DataFrame) -> DataFrame:
    """Return the rating matrix's size, shape and density in one row. The shape includes id gaps."""
    valid_ids = {name: F.when(is_valid_rating(), F.col(name)) for name in USER_ITEM_KEY}
    pair_counts = log.withColumns(valid_ids).groupBy(USER_ITEM_KEY).count()
    stats = pair_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.count("user_id").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.max("user_id").alias("matrix_rows"),
        F.max("item_id").alias("matrix_cols"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_items")
    return stats.withColumn("density", F.try_divide("n_ratings", n_cells))


def approximate_profile(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct users, items and pairs to within about 1%, with one scan and no shuffle."""

    def estimate_distinct(value: Column) -> Column:
        # Union the HLL sketch with itself, or its estimate would depend on the input order.
        sketch = F.hll_sketch_agg(value, sketch_bits)
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return filter_valid_ratings(log).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct(F.col("user_id")).alias("n_users"),
        estimate_distinct(F.col("item_id")).alias("n_items"),
        estimate_distinct(F.xxhash64(*USER_ITEM_KEY)).alias("n_pairs"),
    )


def compute_history_quantiles(
    log: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of items per user and of users per item."""
    pairs = (
        filter_valid_ratings(log).select(USER_ITEM_KEY).distinct().toDF("user", "item")
    )
    counts = (
        pairs.unpivot([], ["user", "item"], "side", "id").groupBy("side", "id").count()
    )
    quantiles = F.percentile_approx("count", [p / 100 for p in percentiles], accuracy)
    by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<long>"), quantiles
    )
    return (
        counts.groupBy("side")
        .agg(F.count("*").alias("n_ids"), by_percentile.alias("quantiles"))
        .select(
            "side", "n_ids", F.explode("quantiles").alias("percentile", "n_ratings")
        )
        .select("side", "percentile", "n_ids", "n_ratings")
    )


def to_matrix_entries(ratings: DataFrame) -> DataFrame:
    """Return ratings with 0-based ``user_idx`` and ``item_idx``, dropping ids below 1."""
    return ratings.filter((F.col("user_id") >= 1) & (F.col("item_id") >= 1)).select(
        *USER_ITEM_KEY,
        (F.col("user_id") - 1).alias("user_idx"),
        (F.col("item_id") - 1).alias("item_idx"),
        "rating",
    )


def histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user with parallel arrays of item ids (ascending) and ratings.

    This is an export format. All models use the long format, where a user's history does not have
    to fit in one row.
    """
    history = F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias(
        "history"
    )
    return (
        ratings.groupBy("user_id")
        .agg(history)
        .select(
            "user_id",
            F.size("history").cast("long").alias("n_items"),
            F.col("history.item_id").alias("item_ids"),
            F.col("history.rating").alias("item_ratings"),
        )
    )


def to_sparse_vectors(ratings: DataFrame) -> DataFrame:
    """Return one sparse vector per user, sized to the largest item id. Item ids must be 1-based."""
    sq_norm = F.aggregate(
        "item_ratings", F.lit(0.0), lambda acc, rating: acc + squared(rating)
    )
    return histories(ratings).select(
        "user_id",
        ratings.agg(F.max("item_id")).scalar().alias("width"),
        F.transform("item_ids", lambda item_id: item_id - 1).alias("indices"),
        F.col("item_ratings").alias("weights"),
        sq_norm.alias("sq_norm"),
    )


def first_rating(ratings: DataFrame) -> DataFrame:
    return ratings.orderBy(USER_ITEM_KEY).limit(1)


def get_lowest_user_ids(ratings: DataFrame, n: int) -> list[int]:
    return [
        user_id
        for (user_id,) in ratings.select("user_id")
        .distinct()
        .orderBy("user_id")
        .take(n)
    ]
