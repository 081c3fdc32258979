"""End-to-end recommender jobs that read raw files and publish tables.

Every job takes the paths of its input files (see :func:`tastemap.sources.lines.read_lines`) and
writes its tables to ``out_dir``. Rerunning a batch job overwrites them. Malformed lines are
quarantined there in ``rejected_*_lines`` tables, or fail the job in ``strict`` mode.
"""

import functools
import itertools
import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.operators import (
    catalog,
    content,
    features,
    holdout,
    kmeans,
    segments,
    selection,
    splits,
)
from tastemap.operators.factorization import FactorizationTrainer
from tastemap.operators.kmeans import KMeansSettings
from tastemap.operators.ratings import (
    USER_ITEM_KEY,
    current_ratings,
    profile,
    filter_ratings_by_users,
)
from tastemap.operators.scoring import NeighborRecommender
from tastemap.operators.vectors import (
    as_item_centers,
    as_user_centers,
    from_stored_centers,
    user_vectors,
)
from tastemap.session import run_concurrently
from tastemap.sources.lines import stream_lines
from tastemap.sources.loaders import Loader
from tastemap.sources.store import Store
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize, scratch_scope, short_lived_shuffles
from tastemap.streaming.ratings import load_ratings

log = logging.getLogger(__name__)


def load_ratings_file(
    spark: SparkSession, path: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the well-formed lines of a ratings file as ``ratings``, without deduplicating."""
    store = Store(spark, out_dir)
    return store.publish(
        "ratings", Loader(store, strict).rating_log(path).drop("line_no")
    )


def load_titles_file(
    spark: SparkSession, path: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish a titles file as the ``item_titles`` lookup, keeping the last title per item."""
    store = Store(spark, out_dir)
    return store.publish("item_titles", Loader(store, strict).titles(path))


def load_features_file(
    spark: SparkSession, path: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish a LibSVM file as ``item_features``, keeping the first sparse vector per item."""
    store = Store(spark, out_dir)
    return store.publish("item_features", Loader(store, strict).features(path))


def load_arriving_ratings(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Append positive ratings from new files in ``inbox`` to ``loaded_ratings`` exactly once."""
    return load_ratings(stream_lines(spark, inbox), Store(spark, out_dir)).catch_up()


def recommend_from_neighbors(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    out_dir: str | None = None,
    k: int = defaults.N_NEIGHBORS,
    n: int = defaults.N_RECOMMENDATIONS,
    users: DataFrame | Iterable[int] | None = None,
    penalty: float = defaults.OVERLAP_PENALTY,
    pad: bool = True,
    exclude_seen: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish each user's top ``n`` items, with titles, scored by their ``k`` nearest neighbours.

    With ``pad``, short neighbour lists are padded with users who have no co-rated items, and they
    contribute to scores like any other neighbour. Writes ``recommendations``.
    """
    store = Store(spark, out_dir)
    loader = Loader(store, strict)
    ratings, titles = run_concurrently(
        lambda: loader.ratings(ratings_path), lambda: loader.titles(titles_path)
    )
    users = _create_users_df(spark, users)
    top_items = NeighborRecommender(ratings, k).recommend(
        users, n, penalty, pad, exclude_seen
    )
    recommendations = catalog.with_titles(top_items, titles)
    columns = ["user_id", "rank", "item_id", "title", "support", "score"]
    return store.publish("recommendations", recommendations.select(columns))


def tune_neighbors(
    spark: SparkSession,
    ratings_path: str,
    out_dir: str | None = None,
    ks: Sequence[int] = defaults.NEIGHBOR_GRID,
    n_hidden: int = defaults.HOLDOUT_PER_USER,
    users: DataFrame | Iterable[int] | None = None,
    mask: str = "zero",
    carry: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish the holdout error for each neighbour count, evaluated on ``users`` (default: all).

    The neighbour search treats held-out ratings as 0, or excludes them with ``mask="drop"``.
    Ratings with no prediction are skipped, unless ``carry`` forward-fills the previous prediction.
    Writes ``neighbor_errors``, with the best count flagged.
    """
    store = Store(spark, out_dir)
    ratings = Loader(store, strict).ratings(ratings_path)
    split = holdout.Holdout(
        filter_ratings_by_users(ratings, _create_users_df(spark, users)), n_hidden
    )
    mse = F.col("carry_mse" if carry else "mse")
    errors = split.neighbor_errors(ratings, ks, [holdout.HoldoutVariant(mask)]).select(
        "k", "n_hidden", "n_predicted", mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )
    return store.publish(
        "neighbor_errors", selection.mark_best(errors, "mse", decimals=9)
    )


def segment_users(
    spark: SparkSession,
    ratings_path: str,
    out_dir: str | None = None,
    ks: Sequence[int] = defaults.USER_SEGMENT_GRID,
    n_folds: int = defaults.USER_FOLDS,
    settings: KMeansSettings = KMeansSettings(),
    strict: bool = False,
) -> DataFrame:
    """Select the number of user segments by cross-validation, refit, and assign every user.

    Writes ``ratings_profile``, ``user_validation_costs``, ``user_split_costs``, ``user_clusters``,
    and the centroids as ``predicted_ratings``.
    """
    store = Store(spark, out_dir)
    ratings = Loader(store, strict).ratings(ratings_path)
    log.info(
        "Rating matrix: %s", store.publish("ratings_profile", profile(ratings)).first()
    )
    model = _select_and_refit(
        store, "user", user_vectors(ratings), ks, n_folds, settings
    )
    predictions = as_user_centers(model.centers).withColumnRenamed("coord", "predicted")
    store.publish("predicted_ratings", predictions)
    return model.members


def cluster_catalog(
    spark: SparkSession,
    features_path: str,
    out_dir: str | None = None,
    ks: Sequence[int] = defaults.ITEM_CLUSTER_GRID,
    n_folds: int = defaults.ITEM_FOLDS,
    center: bool = False,
    settings: KMeansSettings = KMeansSettings(),
    strict: bool = False,
) -> DataFrame:
    """Scale features, select the number of clusters by cross-validation, and assign every item.

    With ``center`` the features are also mean-centred, which makes them dense. Writes
    ``feature_statistics``, ``item_validation_costs``, ``item_split_costs``, ``item_clusters`` and
    ``item_centers``.
    """
    store = Store(spark, out_dir)
    vectors = _load_item_vectors(Loader(store, strict), features_path, center)
    model = _select_and_refit(store, "item", vectors, ks, n_folds, settings)
    store.publish("item_centers", as_item_centers(model.centers))
    return model.members


def recommend_from_content(
    spark: SparkSession,
    features_path: str,
    ratings_path: str,
    out_dir: str | None = None,
    k: int = defaults.ITEM_CLUSTERS,
    liked: float = defaults.LIKED_RATING,
    settings: KMeansSettings = KMeansSettings(),
    strict: bool = False,
    users: DataFrame | Iterable[int] | None = None,
) -> DataFrame:
    """Cluster the items and map each user to the cluster of an item they liked.

    A user's recommendations are all items in that cluster. Materializing them would produce a large
    fraction of the user-item cross join, so ``item_clusters`` and ``user_seeds`` are published
    instead. Returns their union, distinguished by ``kind``. For a small set of ``users``, full
    lists are written to ``content_recommendations``. The model is saved for :func:`serve_content`.
    """
    store = Store(spark, out_dir)
    loader = Loader(store, strict)

    def publish_clusters() -> DataFrame:
        vectors = _load_item_vectors(loader, features_path)
        centers = store.publish(
            "item_centers", as_item_centers(kmeans.fit(vectors, k, settings))
        )
        assignments = kmeans.assign(vectors, from_stored_centers(centers), settings)
        return store.publish(
            "item_clusters", assignments.withColumnRenamed("id", "item_id")
        )

    clusters, ratings = run_concurrently(
        publish_clusters, lambda: loader.ratings(ratings_path, required=False)
    )
    seeds = store.publish("user_seeds", content.seed_clusters(ratings, clusters, liked))
    if users is not None:
        selected_seeds = filter_ratings_by_users(seeds, _create_users_df(spark, users))
        store.publish(
            "content_recommendations", content.cluster_members(selected_seeds, clusters)
        )
    user_rows = seeds.select(F.lit("user"), "user_id", "seed_item_id", "cluster_id")
    item_rows = clusters.select(F.lit("item"), "item_id", F.lit(None), "cluster_id")
    return user_rows.union(item_rows).toDF("kind", "id", "seed_item_id", "cluster_id")


def serve_segments(
    spark: SparkSession,
    model_dir: str,
    ratings: DataFrame | str,
    requests: DataFrame | str,
    out_dir: str | None = None,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Serve rating predictions and top-N lists from saved user segments, without refitting.

    ``model_dir`` is the output of :func:`segment_users` or of a job that wrote ``user_centers``.
    The rating log and the requests are DataFrames or Parquet paths. Writes ``segment_answers``.
    """
    model_store = Store(spark, model_dir)
    requests = _table(spark, requests)
    centers = model_store.read(
        "user_centers" if model_store.has("user_centers") else "predicted_ratings"
    )
    centers = centers.withColumnRenamed("predicted", "coord")
    histories = materialize(
        current_ratings(filter_ratings_by_users(_table(spark, ratings), requests))
    )
    responses = segments.answer_requests(requests, histories, centers, n)
    return Store(spark, out_dir).publish("segment_answers", responses)


def serve_content(
    spark: SparkSession,
    model_dir: str,
    item_features: DataFrame | str,
    ratings: DataFrame | str,
    users: DataFrame | str,
    out_dir: str | None = None,
    liked: float = defaults.LIKED_RATING,
) -> DataFrame:
    """Use a saved model to recommend all items in a liked item's cluster to a small set of users.

    ``model_dir`` is the output of a job that wrote ``feature_statistics`` and ``item_centers``. The
    other inputs are DataFrames or Parquet paths. Writes ``served_item_clusters`` and
    ``content_recommendations``.
    """
    model_store = Store(spark, model_dir)
    store = Store(spark, out_dir)
    valid_features = _table(spark, item_features).filter(features.is_valid_vector())
    vectors = _scale_features(
        features.feature_entries(valid_features), model_store.read("feature_statistics")
    )
    centers = from_stored_centers(model_store.read("item_centers"))
    assignments = kmeans.assign(vectors, centers).withColumnRenamed("id", "item_id")
    clusters = store.publish("served_item_clusters", assignments)
    histories = current_ratings(
        filter_ratings_by_users(_table(spark, ratings), _table(spark, users))
    )
    seeds = content.seed_clusters(histories, clusters, liked)
    return store.publish(
        "content_recommendations", content.cluster_members(seeds, clusters)
    )


def measure_factorization(
    spark: SparkSession,
    ratings_path: str,
    out_dir: str | None = None,
    n_hidden: int = defaults.HOLDOUT_PER_USER,
    strict: bool = False,
) -> DataFrame:
    """Train and evaluate a matrix factorization on the same holdout split as neighbour tuning.

    Writes ``factorization_predictions``, with the overall ``rmse`` on every row.
    """
    store = Store(spark, out_dir)
    ratings = materialize(
        holdout.mask_holdout_ratings(
            Loader(store, strict).ratings(ratings_path), n_hidden
        )
    )
    model = FactorizationTrainer(ratings.filter("NOT is_hidden")).fit()
    predictions = materialize(
        model.predict(ratings.filter("is_hidden").select(*USER_ITEM_KEY, "actual"))
    )
    rmse = predictions.agg(F.sqrt(holdout.mean_squared_error())).scalar()
    return store.publish(
        "factorization_predictions", predictions.withColumn("rmse", rmse)
    )


def trace_error_curves(
    spark: SparkSession,
    ratings_path: str,
    features_path: str,
    out_dir: str | None = None,
    neighbor_ks: Sequence[int] = defaults.NEIGHBOR_GRID,
    user_ks: Sequence[int] = defaults.USER_SEGMENT_GRID,
    item_ks: Sequence[int] = defaults.ITEM_CLUSTER_GRID,
    settings: KMeansSettings = KMeansSettings(),
    strict: bool = False,
) -> DataFrame:
    """Publish error versus k for all three recommenders, flagging the best k for each.

    The neighbour model reports squared rating error and the others report squared distance, so the
    curves are not comparable. Writes ``error_curve``.
    """
    store = Store(spark, out_dir)
    loader = Loader(store, strict)
    ratings, item_vectors = run_concurrently(
        lambda: loader.ratings(ratings_path),
        lambda: _load_item_vectors(loader, features_path),
    )

    def compute_neighbor_curve() -> DataFrame:
        # Release intermediate neighbour data early: the longer-running k-means fits need the space.
        with scratch_scope(spark) as retain, short_lived_shuffles(spark):
            errors = holdout.Holdout(ratings).neighbor_errors(ratings, neighbor_ks)
            return retain(
                errors.select(F.lit("knn"), "k", "mse").toDF("model", "k", "error")
            )

    def compute_cluster_curve(
        model_name: str, vectors: DataFrame, ks: Sequence[int], n_folds: int
    ) -> DataFrame:
        _, costs = _cross_validate(vectors, ks, n_folds, settings)
        return costs.groupBy(F.lit(model_name).alias("model"), "k").agg(
            F.avg("cost").alias("error")
        )

    curves = run_concurrently(
        compute_neighbor_curve,
        lambda: compute_cluster_curve(
            "user_clusters", user_vectors(ratings), user_ks, defaults.USER_FOLDS
        ),
        lambda: compute_cluster_curve(
            "item_clusters", item_vectors, item_ks, defaults.ITEM_FOLDS
        ),
    )
    errors = functools.reduce(DataFrame.unionByName, curves)
    return store.publish(
        "error_curve", selection.mark_best(errors, "error", by=["model"], decimals=9)
    )


def _table(spark: SparkSession, given: DataFrame | str) -> DataFrame:
    return given if isinstance(given, DataFrame) else spark.read.parquet(str(given))


def _create_users_df(
    spark: SparkSession, users: DataFrame | Iterable[int] | None
) -> DataFrame | None:
    if users is None or isinstance(users, DataFrame):
        return users
    return create_small_table(spark, [(user_id,) for user_id in users], "user_id long")


def _load_item_vectors(loader: Loader, path: str, center: bool = False) -> DataFrame:
    entries = materialize(features.feature_entries(loader.features(path)))
    scaler = features.fit_scaler(entries)
    if center:
        scaler = scaler.withColumn("is_centered", F.lit(True))
    return materialize(
        _scale_features(entries, loader.store.publish("feature_statistics", scaler))
    )


def _scale_features(entries: DataFrame, scaler: DataFrame) -> DataFrame:
    transform = (
        features.standardize if "is_centered" in scaler.columns else features.scale
    )
    return transform(entries, scaler)


def _cross_validate(
    vectors: DataFrame, ks: Sequence[int], n_folds: int, settings: KMeansSettings
) -> tuple[splits.Folds, DataFrame]:
    folds = splits.build_cv_folds(vectors.select("id"), n_folds, settings.seed)
    with kmeans.Validation(vectors, folds, max(ks), settings) as validation:
        return folds, validation.costs(list(itertools.product(range(n_folds), ks)))


class _ClusteringResult(NamedTuple):
    centers: DataFrame
    members: DataFrame


def _select_and_refit(
    store: Store,
    kind: str,
    vectors: DataFrame,
    ks: Sequence[int],
    n_folds: int,
    settings: KMeansSettings,
) -> _ClusteringResult:
    folds, costs = _cross_validate(vectors, ks, n_folds, settings)
    costs = store.publish(f"{kind}_validation_costs", costs)
    best_k = selection.cv_error(costs).filter("is_best").first().k
    centers = kmeans.fit(vectors.join(folds.rows.select("id"), "id"), best_k, settings)

    assignments = kmeans.assign(vectors, centers, settings).join(
        folds.rows, "id", "left"
    )
    members = assignments.select(
        F.col("id").alias(f"{kind}_id"),
        splits.split_name("id", seed=settings.seed),
        "fold",
        F.lit(best_k).cast("long").alias("best_k"),
        "cluster_id",
        "sq_distance",
    )
    members = store.publish(f"{kind}_clusters", members)
    split_costs = store.publish(
        f"{kind}_split_costs", splits.cost_by_split(members, f"n_{kind}s")
    )
    log.info("Refitted %d %s clusters: %s", best_k, kind, split_costs.collect())
    return _ClusteringResult(centers, members)
