"""Feature-based item clustering and content-based recommendations."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap import defaults, jobs
from tastemap.operators import (
    cluster_reports,
    content,
    features,
    kmeans,
    selection,
    splits,
)
from tastemap.operators.vectors import as_item_centers, from_stored_centers
from tastemap.plans.dataset import Dataset
from tastemap.session import run_concurrently
from tastemap.sources.store import Store
from tastemap.sources.workspace import materialize


def liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's items with a current rating of exactly 5."""
    return content.liked_items(Dataset(spark, data_dir).current_ratings())


def seed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the liked item that seeds each user's content-based recommendations."""
    return content.seed_items(Dataset(spark, data_dir).current_ratings())


def seed_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored cluster of each user's seed item."""
    data = Dataset(spark, data_dir)
    return content.seed_clusters(data.current_ratings(), data.item_clusters())


def assign_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to its nearest stored centroid."""
    return Dataset(spark, data_dir).item_clusters()


def item_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squared distances for each stored centroid."""
    data = Dataset(spark, data_dir)
    costs = content.cluster_costs(data.item_clusters(), data["item_centers"])
    return costs.withColumn("total_cost", F.sum("cost").over(Window.partitionBy()))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend all items in each test user's seed cluster."""
    data = Dataset(spark, data_dir)
    clusters = materialize(data.item_clusters())
    seeds = content.seed_clusters(data.current_ratings(data["test_users"]), clusters)
    return content.cluster_members(seeds, clusters)


def content_recommend_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 8 most liked items in each user's seed cluster that they have not rated."""
    data = Dataset(spark, data_dir)
    ratings, clusters = run_concurrently(
        lambda: data.ratings, lambda: materialize(data.item_clusters())
    )
    top_items = content.recommend(ratings, clusters, ratings)
    return top_items.select(
        "user_id", "rank", "item_id", "seed_item_id", "cluster_id", "n_liked"
    )


def cold_start_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for each unrated item from the ratings in its cluster."""
    data = Dataset(spark, data_dir)
    return content.cold_start_ratings(data.current_ratings(), data.item_clusters())


def describe_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored item cluster's most distinctive features and representative titles."""
    data = Dataset(spark, data_dir)
    assignments = data.item_clusters().withColumnRenamed("item_id", "id")
    top_features, top_items = cluster_reports.describe(data.item_vectors(), assignments)
    titled = top_items.join(
        data["item_titles"].withColumnRenamed("item_id", "id"), "id", "left"
    )
    report = titled.withColumn("kind", F.lit("item")).unionByName(
        top_features.withColumn("kind", F.lit("feature")), allowMissingColumns=True
    )
    return report.select("cluster_id", "kind", "rank", "id", "title", "value")


def _save_centers(
    data: Dataset, store: Store, centers: DataFrame, n_features: int
) -> DataFrame:
    """Write the centroids, read them back and return them in dense form with cluster sizes."""
    stored = store.publish("item_centers", as_item_centers(centers))
    assignments = kmeans.assign(data.item_vectors(), from_stored_centers(stored))
    return content.densify_centers(
        stored, content.cluster_costs(assignments, stored).drop("cost"), n_features
    )


def fit_item_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit seven item centroids from scratch and save them with their scaler."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    centers = kmeans.fit(data.item_vectors(), defaults.ITEM_CLUSTERS)
    store.publish("feature_statistics", data.scaler)
    return _save_centers(data, store, centers, features.width(data.scaler))


def serve_content_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the model; return item clusters and all test user recommendations."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    centers = kmeans.fit(data.item_vectors(), defaults.ITEM_CLUSTERS)
    store.publish("feature_statistics", data.scaler)
    store.publish("item_centers", as_item_centers(centers))
    inputs = data["item_features"], data["ratings"], data["test_users"]
    recommendations = jobs.serve_content(spark, store.folder, *inputs, store.folder)
    items = (
        store.read("served_item_clusters")
        .drop("sq_distance")
        .withColumn("kind", F.lit("item"))
    )
    labelled = recommendations.select(F.lit("recommendation").alias("kind"), "*")
    return labelled.unionByName(items, allowMissingColumns=True)


def refine_item_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Warm-start k-means from the stored item centroids and save the result in the same schema."""
    data = Dataset(spark, data_dir)
    centers = kmeans.refine(data.item_vectors(), data.item_centers())
    n_features = features.width(data.scaler, data["item_centers"])
    return _save_centers(data, Store(spark, out_dir), centers, n_features)


def item_cv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation cost on each of ten folds for k = 2..10, with fixed initialisation."""
    data = Dataset(spark, data_dir)
    vectors, folds = run_concurrently(
        data.item_vectors,
        lambda: splits.build_cv_folds(data.item_ids(), defaults.ITEM_FOLDS),
    )
    k_values = defaults.ITEM_CLUSTER_GRID
    with kmeans.Validation(
        vectors, folds, max(k_values), fixed_start=True
    ) as validation:
        return validation.costs(list(itertools.product(range(folds.n_folds), k_values)))


def item_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validation costs across folds to select the number of item clusters."""
    return selection.cv_error(item_cv_grid(spark, data_dir))


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best number of item clusters per fold, to show how stable the selection is."""
    return selection.best_k(item_cv_grid(spark, data_dir), "cost", by=["fold"])


def kmeans_test_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the centroids on training items only and return the training and test costs."""
    data = Dataset(spark, data_dir)
    vectors = data.item_vectors()
    centers = kmeans.refine(vectors.filter(splits.is_train("id")), data.item_centers())
    assignments = kmeans.assign(vectors, centers).select("*", splits.split_name("id"))
    return splits.cost_by_split(assignments, "n_items")
