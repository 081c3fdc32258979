"""Recommender evaluation on held-out ratings."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.operators import content, holdout, segments
from tastemap.operators.factorization import FactorizationTrainer
from tastemap.operators.holdout import Holdout, HoldoutVariant
from tastemap.operators.ratings import USER_ITEM_KEY, filter_ratings_by_users
from tastemap.operators.scoring import NeighborRecommender
from tastemap.operators.selection import mark_best
from tastemap.operators.splits import split_hash
from tastemap.plans.dataset import Dataset
from tastemap.session import run_concurrently
from tastemap.sources.workspace import materialize

# With six held-out ratings per user, this sample size gives a standard error near 1.5% of the MSE.
SAMPLE_USERS = 3000


def hide_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current ratings, masking six per user and keeping their values in ``actual``."""
    return holdout.mask_holdout_ratings(Dataset(spark, data_dir).ratings)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's held-out ratings with their k-NN predictions."""
    data = Dataset(spark, data_dir)
    predictions = Holdout(data.requester_ratings()).neighbor_predictions(
        data.ratings, [defaults.N_NEIGHBORS]
    )
    return predictions.select(*USER_ITEM_KEY, "actual", "support", "predicted")


def carry_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating for each k, forward-filling missing predictions."""
    data = Dataset(spark, data_dir)
    predictions = Holdout(data.requester_ratings()).neighbor_predictions(data.ratings)
    filled = holdout.carried(["user_id", "k"]).alias("predicted")
    is_filled = F.col("predicted").isNull().alias("is_carried")
    return predictions.select("user_id", "k", "item_id", "actual", filled, is_filled)


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requesting users' hold-out error and coverage for each neighbour count."""
    data = Dataset(spark, data_dir)
    errors = Holdout(data.requester_ratings()).neighbor_errors(data.ratings)
    return mark_best(
        errors.select("k", "n_hidden", "n_predicted", "mse", "rmse"), "mse", decimals=9
    )


def holdout_error_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hold-out error per requesting user and k, flagging each user's best k."""
    data = Dataset(spark, data_dir)
    predictions = Holdout(data.requester_ratings()).neighbor_predictions(data.ratings)
    errors = (
        predictions.groupBy("user_id", "k")
        .agg(*holdout.error_summary())
        .drop("n_hidden", "rmse")
    )
    return mark_best(errors, "mse", by=["user_id"], within=1e-9)


def holdout_mask_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MSE by mask (zero or drop), with missing predictions skipped or forward-filled."""
    data = Dataset(spark, data_dir)
    variants = [HoldoutVariant(mask) for mask in holdout.MASKS]
    errors = Holdout(data.requester_ratings()).neighbor_errors(
        data.ratings, variants=variants
    )
    skip_mse = F.col("mse").alias("skip_mse")
    return errors.select("mask", "k", "n_hidden", "n_predicted", skip_mse, "carry_mse")


def holdout_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hold-out error for each value of the penalty for few co-rated items."""
    data = Dataset(spark, data_dir)
    variants = [HoldoutVariant(penalty=penalty) for penalty in defaults.PENALTY_GRID]
    split = Holdout(materialize(data.requester_ratings()))
    errors = split.neighbor_errors(data.ratings, [defaults.N_NEIGHBORS], variants)
    errors = errors.select(
        F.col("penalty").cast("long"), "n_hidden", "n_predicted", "mse"
    )
    return mark_best(errors, "mse", ["penalty"], decimals=9)


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out items in each requesting user's top 8 recommendations."""
    data = Dataset(spark, data_dir)
    split = Holdout(data.requester_ratings())
    return split.hit_rate(_neighbor_recommendations(data, split))


def compare_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommenders' top-8 hit rates on the requesting users' held-out items.

    The three models report errors in different units, so hit rate provides a common metric.
    """
    data = Dataset(spark, data_dir)
    split = Holdout(data.requester_ratings())
    visible = split.visible

    def recommend_by_segment() -> DataFrame:
        assignments = data.segments(split.histories("zero"))
        return segments.recommend(visible, assignments, data["user_centers"])

    def recommend_by_content() -> DataFrame:
        training = split.training(data.ratings)
        return content.recommend(visible, materialize(data.item_clusters()), training)

    model_recommendations = run_concurrently(
        lambda: _neighbor_recommendations(data, split),
        recommend_by_segment,
        recommend_by_content,
    )
    summaries = (
        holdout.summarize_hits(split.hit_rate(top_items)).select(
            F.lit(model).alias("model"), "*"
        )
        for model, top_items in zip(
            ("knn", "segment", "content"), model_recommendations
        )
    )
    return functools.reduce(DataFrame.unionByName, summaries)


def _neighbor_recommendations(data: Dataset, split: Holdout) -> DataFrame:
    model = NeighborRecommender(data.ratings)
    neighbors = model.search.nearest(split.histories("drop"))
    return model.scorer.score(neighbors, defaults.N_RECOMMENDATIONS, split.visible)


def approx_holdout_error(
    spark: SparkSession, data_dir: str, sample_users: int = SAMPLE_USERS
) -> DataFrame:
    """Estimate the k-NN hold-out error over all users from a random sample."""
    ratings = Dataset(spark, data_dir).ratings
    eligible = materialize(holdout.eligible_users(ratings))
    n_eligible = eligible.count()
    sample = eligible.filter(split_hash("user_id") / 2**32 * n_eligible < sample_users)
    predictions = Holdout(
        filter_ratings_by_users(ratings, sample)
    ).neighbor_predictions(ratings, [defaults.N_NEIGHBORS])
    return predictions.agg(
        F.lit(n_eligible).cast("long").alias("n_eligible"),
        F.count_distinct("user_id").alias("n_sampled"),
        holdout.mean_squared_error().alias("mse"),
    )


def _centroid_predictions(data: Dataset, split: Holdout) -> DataFrame:
    assignments = data.segments(split.histories("zero"))
    return segments.predict_centroid_ratings(
        split.hidden, assignments, data["user_centers"]
    )


def centroid_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment model's rating error per segment on all users' held-out ratings."""
    data = Dataset(spark, data_dir)
    predictions = _centroid_predictions(data, Holdout(data.ratings))
    n_users = (
        (F.col("n_hidden") / defaults.HOLDOUT_PER_USER).cast("long").alias("n_users")
    )
    errors = predictions.groupBy("cluster_id").agg(*holdout.error_summary())
    return errors.select("cluster_id", n_users, "mse", "rmse")


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the k-NN, segment and ALS models and a mean baseline on the same hold-out set."""
    data = Dataset(spark, data_dir)
    split = Holdout(data.requester_ratings())
    held_out = split.hidden

    def fit_and_predict() -> dict[str, DataFrame]:
        trainer = FactorizationTrainer(split.training(data.ratings))
        baseline = held_out.withColumn("predicted", F.lit(trainer.mean).cast("double"))
        return {"mean": baseline, "als": trainer.fit().predict(held_out)}

    knn, centroid, mean_and_als = run_concurrently(
        lambda: materialize(
            split.neighbor_predictions(data.ratings, [defaults.N_NEIGHBORS])
        ),
        lambda: materialize(_centroid_predictions(data, split)),
        fit_and_predict,
    )
    return holdout.compare_models(
        held_out, {"knn": knn, "centroid": centroid, **mean_and_als}
    )
