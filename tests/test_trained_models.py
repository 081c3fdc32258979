"""Test randomly initialized and approximate jobs against invariants and brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap import jobs
from tastemap.__main__ import main
from tastemap.operators.kmeans import KMeansSettings
from tastemap.operators.ratings import approximate_profile
from tastemap.operators.similar import find_similar_vectors
from tastemap.operators.vectors import user_vectors
from tastemap.plans import (
    end_to_end_sql,
    holdout,
    item_clusters,
    rating_log,
)
from tastemap.plans.dataset import Dataset
from tastemap.sources.store import Store
from tastemap.sources.tables import table_path
from tests import brute_force
from tests.support import connect_duckdb, dense, rows, run_sql, sample_data, write_table

FAST_KMEANS_SETTINGS = KMeansSettings(iterations=4, starts=2)


def assert_converged(points, centers):
    cost = brute_force.cost(points, centers)
    assert cost < brute_force.cost(points, [points.mean(axis=0)])
    assert brute_force.cost(points, brute_force.lloyd(points, centers, 1)) > 0.98 * cost


def test_fit_item_centers_converges_and_publishes_centers(spark, tmp_path):
    dataset = Dataset(spark, sample_data("sf0.01"))
    result = item_clusters.fit_item_centers(spark, dataset.data_dir, tmp_path)
    points = dense(dataset.item_vectors(), range(1, 97))
    centers = dense(result, range(1, 97))
    assert_converged(points, centers)
    cluster_sizes = np.bincount(
        brute_force.sq_distances(points, centers).argmin(axis=1), minlength=7
    )
    assert rows(result.select("cluster_id", "n_items").distinct()) == list(
        enumerate(cluster_sizes)
    )
    assert (
        dense(Store(spark, tmp_path).read("item_centers"), range(1, 97)) == centers
    ).all()


def test_segment_users_publishes_consistent_model(spark, odd_dir, tmp_path):
    ratings_path = table_path(odd_dir, "rating_lines")
    assignments = jobs.segment_users(
        spark, ratings_path, tmp_path, [2, 5], 3, FAST_KMEANS_SETTINGS
    ).toPandas()
    store = Store(spark, tmp_path)
    validation_costs = store.read("user_validation_costs").toPandas()
    assert len(validation_costs) == 6
    assert set(assignments.best_k) == {
        validation_costs.groupby("k").cost.sum().idxmin()
    }
    assert assignments.user_id.is_unique
    assert len(assignments) == store.read("ratings_profile").first().n_users
    assert assignments[assignments.split == "test"].fold.isna().all()
    assert set(assignments.fold.value_counts()) == {
        (assignments.split == "train").sum() // 3
    }
    assert set(assignments.cluster_id) <= {
        cluster_id
        for (cluster_id,) in rows(store.read("predicted_ratings"), "cluster_id")
    }
    split_costs = dict(rows(store.read("user_split_costs"), "split", "cost"))
    assert split_costs == pytest.approx(
        assignments.groupby("split").sq_distance.sum().to_dict()
    )


def test_cluster_catalog_recovers_synthetic_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    lines = [
        f"{item} {item % 3 + 1}:{100 + rng.normal():.3f} 9:1" for item in range(90)
    ]
    (tmp_path / "features").write_text("\n".join(lines))
    assignments = jobs.cluster_catalog(
        spark, tmp_path / "features", ks=[2, 3], n_folds=3, center=True
    )
    groups = assignments.select(F.col("item_id") % 3, "cluster_id", "best_k").distinct()
    assert rows(groups, "cluster_id", "best_k") == [(0, 3), (1, 3), (2, 3)]


def test_error_curves_flag_best_k_per_model(spark, odd_dir):
    paths = table_path(odd_dir, "rating_lines"), table_path(odd_dir, "feature_lines")
    curves = jobs.trace_error_curves(
        spark, *paths, user_ks=[2, 3], item_ks=[2, 3, 4], settings=FAST_KMEANS_SETTINGS
    )
    curves = curves.toPandas().sort_values("k").groupby("model")
    assert curves.size().to_dict() == {
        "knn": 11,
        "user_clusters": 2,
        "item_clusters": 3,
    }
    expected_knn_errors = run_sql(odd_dir, end_to_end_sql.KNN_TUNE).sort_by("k")
    np.testing.assert_allclose(
        curves.get_group("knn").error, expected_knn_errors["mse"]
    )
    for _, curve in curves:
        assert list(curve.index[curve.is_best]) == [curve.error.idxmin()]


def test_all_models_are_compared_on_the_same_ratings(spark):
    comparison = holdout.compare_recommenders(spark, sample_data("sf0.01"))
    metrics = comparison.toPandas().set_index("model")
    assert metrics.n_common.nunique() == metrics.n_hidden.nunique() == 1
    assert (
        metrics.n_predicted["mean"]
        == metrics.n_predicted["centroid"]
        == metrics.n_hidden["knn"]
    )
    assert metrics.rmse["als"] < metrics.rmse["mean"] < metrics.rmse["centroid"]


@pytest.mark.parametrize("fan_out", [128, 5], ids=["two levels", "five levels"])
def test_similar_items_approximate_exact_nearest_neighbors(spark, fan_out):
    vectors = Dataset(spark, sample_data("sf0.01")).item_vectors()
    duplicates = vectors.where("id = 1").withColumn(
        "id", F.explode(F.sequence(F.lit(5000), F.lit(5400)))
    )
    vectors = vectors.unionByName(duplicates)
    ids = np.array(rows(vectors.select("id").distinct())).ravel()
    points = dense(vectors, range(1, 97))
    distance_matrix = np.sqrt(brute_force.sq_distances(points, points))
    np.fill_diagonal(distance_matrix, np.inf)

    matches = (
        find_similar_vectors(vectors, fan_out=fan_out)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    assert list(matches["rank"]) == list(range(1, 9)) * len(ids)
    assert not matches.duplicated(["id", "match_id"]).any()
    exact_distances = distance_matrix[
        ids.searchsorted(matches.id), ids.searchsorted(matches.match_id)
    ]
    np.testing.assert_allclose(matches.distance, exact_distances, atol=1e-9)
    assert (
        exact_distances <= 1.1 * np.sort(distance_matrix, axis=1)[:, :8].ravel()
    ).mean() >= 0.9


def test_approximate_rating_statistics_are_within_tolerance(spark):
    data_dir = sample_data("sf0.1")
    ratings_df = (
        connect_duckdb(data_dir)
        .sql("FROM ratings WHERE isfinite(rating) AND rating > 0")
        .df()
    )
    pairs = ratings_df[["user_id", "item_id"]].drop_duplicates()
    n_rows, *estimates = rating_log.approx_ratings_profile(spark, data_dir).first()
    assert n_rows == len(ratings_df)
    assert estimates == pytest.approx([*pairs.nunique(), len(pairs)], rel=0.03)

    quantiles = rows(rating_log.approx_history_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for entity, percentile, n_ids, n_ratings in quantiles:
        counts = pairs[f"{entity}_id"].value_counts()
        low, high = np.percentile(
            counts, [percentile - 0.5, percentile + 0.5], method="nearest"
        )
        assert n_ids == len(counts)
        assert low <= n_ratings <= high


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    ratings_df = Dataset(spark, sample_data("sf0.01"))["ratings"]
    shuffled_df = ratings_df.union(ratings_df).repartition(3).sortWithinPartitions("ts")
    assert (
        approximate_profile(shuffled_df).first()[1:]
        == approximate_profile(ratings_df).first()[1:]
    )


def test_sampled_holdout_error_approximates_full_error(spark):
    full = holdout.approx_holdout_error(spark, sample_data("sf0.01")).first()
    sampled = holdout.approx_holdout_error(
        spark, sample_data("sf0.01"), sample_users=600
    ).first()
    assert full.n_sampled == full.n_eligible == sampled.n_eligible
    assert sampled.n_sampled == pytest.approx(600, rel=0.15)
    assert sampled.mse == pytest.approx(full.mse, rel=0.1)


def test_single_user_tuning_handles_missing_predictions_with_carry(
    spark, hand_ratings, tmp_path
):
    _write_ratings_file(hand_ratings, tmp_path)
    errors = jobs.tune_neighbors(
        spark, tmp_path, ks=[2, 3], n_hidden=1, users=[1], carry=True
    )
    assert rows(errors, "k", "rmse", "is_best") == [
        (2, 5.0, False),
        (3, 0.666667, True),
    ]


def _write_ratings_file(ratings_df, directory):
    (directory / "ratings.dat").write_text(
        "".join(f"{u}::{i}::{r}\n" for u, i, r in rows(ratings_df))
    )


def test_cli_runs_recommender_on_text_files(spark, hand_ratings, tmp_path, monkeypatch):
    monkeypatch.setattr("tastemap.__main__.start_session", lambda: spark)
    _write_ratings_file(hand_ratings, tmp_path)
    (tmp_path / "movies.dat").write_text("5::Harbour (2001)::Drama\n")
    cli_args = [
        "--k",
        "3",
        "--users",
        "[1]",
        "--exclude-seen",
        "True",
        "--out-dir",
        f"{tmp_path}/out",
    ]
    main(["recommend_from_neighbors", str(tmp_path), str(tmp_path), *cli_args])
    recommendations = Store(spark, tmp_path / "out").read("recommendations")
    assert rows(recommendations) == [
        (1, 1, 5, "Harbour (2001)", 2, 3.666667),
        (1, 2, 4, None, 1, 2.333333),
    ]
