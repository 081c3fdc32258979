"""Tests for broadcast and routed k-means against NumPy, cross-validation folds and scaling."""

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastemap.errors import NotEnoughDataError
from tastemap.operators import features, kmeans, segments, splits
from tastemap.operators.kmeans import KMeansSettings
from tastemap.operators.kmeans.trainer import Trainer
from tastemap.operators.vectors import as_user_centers, user_vectors
from tastemap.sources.tables import SCHEMAS, create_small_table
from tests import brute_force
from tests.support import dense, rows

CENTER_SCHEMA = "cluster_id long, dim long, coord double"

parametrize_plans = pytest.mark.parametrize(
    "settings",
    [KMeansSettings(iterations=3), KMeansSettings(iterations=3, broadcast_cells=0)],
    ids=["broadcast", "routed"],
)


def to_long_format(spark, points, schema="id long, dim long, value double"):
    entries = [(i, d, v) for (i, d), v in np.ndenumerate(points) if v or d == 0]
    return create_small_table(spark, entries, schema)


def random_sparse_points(seed, n_rows, n_dims, density):
    """Generate random vectors with negative values, a mostly nonzero column and a zero vector."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, n_dims)) * (
        rng.random((n_rows, n_dims)) < density
    )
    points[:, 1] = rng.integers(0, 4, n_rows)
    points[-1] = 0
    return points


@parametrize_plans
@pytest.mark.parametrize(
    ("width", "fill"), [(6, 0.8), (300, 0.01)], ids=["dense", "sparse"]
)
def test_refine_and_assign_match_numpy(spark, settings, width, fill):
    points = random_sparse_points(1, 200, width, fill)
    init_centers = np.vstack([points[:4], points[:1], np.full(width, 50.0)])
    vectors = to_long_format(spark, points)
    centers = kmeans.refine(
        vectors, to_long_format(spark, init_centers, CENTER_SCHEMA), settings
    )

    expected = brute_force.lloyd(points, init_centers, settings.iterations)
    np.testing.assert_allclose(dense(centers, range(width)), expected, atol=1e-12)
    distances = brute_force.sq_distances(points, expected)
    _, labels, min_distances = zip(*rows(kmeans.assign(vectors, centers, settings)))
    assert list(labels) == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(min_distances, distances.min(axis=1), atol=1e-6)


@parametrize_plans
def test_ties_resolve_to_lowest_cluster_id_despite_floating_point_error(
    spark, settings
):
    vectors = to_long_format(spark, np.array([[0.3, 0.7, x / 10] for x in range(20)]))
    centers = to_long_format(
        spark, np.array([[0.1, 0.7, 0], [0.5, 0.7, 0], [0.3, 0.9, 0]]), CENTER_SCHEMA
    )
    assert set(rows(kmeans.assign(vectors, centers, settings), "cluster_id")) == {(0,)}


@parametrize_plans
def test_validation_excludes_held_out_fold_from_training(spark, settings):
    points = random_sparse_points(2, 90, 40, 0.05)
    vectors = to_long_format(spark, points)
    folds = splits.build_cv_folds(vectors.select("id"), 4)
    with kmeans.Validation(vectors, folds, 3, settings, fixed_start=True) as validation:
        costs = rows(validation.costs([(0, 3), (2, 2)]))

    fold_rows = rows(folds.rows, "position", "id", "fold")
    for held_out, k, cost in costs:
        train = points[[id_ for _, id_, fold in fold_rows if fold != held_out]]
        valid = points[[id_ for _, id_, fold in fold_rows if fold == held_out]]
        centers = brute_force.lloyd(train, train[:k], settings.iterations)
        assert cost == pytest.approx(brute_force.cost(valid, centers))


def test_costs_are_independent_of_partitioning_and_batch_size(spark):
    vectors = to_long_format(spark, random_sparse_points(3, 120, 30, 0.1))
    folds = splits.build_cv_folds(vectors.select("id"), 2)
    base_settings = KMeansSettings(iterations=2, starts=3)
    small_batch_settings = base_settings._replace(broadcast_cells=400)
    results = []
    for df, settings in (
        (vectors, base_settings),
        (vectors.repartition(5), small_batch_settings),
    ):
        with kmeans.Validation(df, folds, 4, settings) as validation:
            results.append(rows(validation.costs([(0, 3), (0, 4), (1, 4)])))
    assert results[0] == results[1]


def test_fit_recovers_true_centers_when_a_third_of_rows_are_duplicates(spark):
    rng = np.random.default_rng(4)
    expected = 20 * rng.normal(size=(7, 5))
    points = np.vstack(
        [expected.repeat(30, axis=0) + rng.normal(size=(210, 5)), expected[[0] * 105]]
    )
    centers = dense(kmeans.fit(to_long_format(spark, points), 7), range(5))
    assert brute_force.sq_distances(expected, centers).min(axis=1).max() < 1


def test_fit_handles_more_centers_than_distinct_vectors(spark):
    points = np.array([[1.0, 0], [1, 0], [0, 2]])
    centers = dense(kmeans.fit(to_long_format(spark, points), 4), range(2))
    assert len(centers) == 4
    assert brute_force.cost(points, centers) == 0


def test_centers_treat_missing_ratings_as_zero(spark, hand_ratings):
    ratings = hand_ratings.filter("user_id <= 2")
    centers = as_user_centers(kmeans.fit(user_vectors(ratings), 1))
    assignments = segments.assign_segments(ratings, centers)
    pairs = create_small_table(
        spark, [(1, 4), (1, 7), (9, 4)], "user_id long, item_id long"
    )
    assert rows(assignments) == [(1, 0, 1.5), (2, 0, 1.5)]
    assert rows(segments.predict_centroid_ratings(pairs, assignments, centers)) == [
        (1, 4, 0, 1.0),
        (1, 7, 0, 0.0),
        (9, 4, None, None),
    ]


def test_initial_centers_are_sampled_from_the_full_dataset(spark):
    """Three of the 30,000 vectors are outliers, so a small sample would not contain them all."""
    value = F.when(F.col("id") % 10_000 == 77, 1000.0 * F.col("id")).otherwise(
        F.col("id") / 1e5
    )
    vectors = spark.range(30_000).select(
        "id", F.lit(0).cast("long").alias("dim"), value.alias("value")
    )
    centers = kmeans.fit(vectors, 4, KMeansSettings(iterations=0, starts=1))
    assert rows(centers, "coord")[1:] == [(77e3,), (10_077e3,), (20_077e3,)]


def test_large_model_is_aggregated_across_multiple_tasks(spark, monkeypatch):
    dim_counts = []
    added_by_range = Trainer.added_by_range

    def record_dims_per_partition(*args):
        df = added_by_range(*args)
        dim_counts.append(
            df.groupBy(F.spark_partition_id()).agg(F.count_distinct("dim")).collect()
        )
        return df

    monkeypatch.setattr(Trainer, "added_by_range", record_dims_per_partition)
    monkeypatch.setattr("tastemap.operators.kmeans.trainer.RANGE_CELLS", 200)
    monkeypatch.setattr("tastemap.kernels.kmeans.FOLD_AFTER", 0)
    points = random_sparse_points(1, 200, 300, 0.01)
    init_centers = to_long_format(spark, points[:4], CENTER_SCHEMA)
    settings = KMeansSettings(iterations=1, broadcast_cells=0)
    centers = kmeans.refine(to_long_format(spark, points), init_centers, settings)
    np.testing.assert_allclose(
        dense(centers, range(300)), brute_force.lloyd(points, points[:4], 1)
    )
    assert len(dim_counts[0]) >= 4 and all(n_dims < 100 for _, n_dims in dim_counts[0])


@pytest.mark.parametrize("center", [False, True])
def test_scaling_matches_spark_ml(spark, center):
    points = random_sparse_points(5, 30, 6, 0.5)
    points[:, 3], points[:, 4] = 0.1, 0
    items = [
        (i, [(d + 1, v) for d, v in enumerate(row) if v])
        for i, row in enumerate(points)
    ]
    entries = features.feature_entries(
        create_small_table(spark, items, SCHEMAS["item_features"])
    )
    transform = features.standardize if center else features.scale
    scaled = transform(entries, features.fit_scaler(entries))

    df = spark.createDataFrame([(Vectors.dense(row),) for row in points], ["raw"])
    scaler = StandardScaler(withMean=center, inputCol="raw", outputCol="scaled").fit(df)
    expected = [row.scaled.toArray() for row in scaler.transform(df).collect()]
    np.testing.assert_allclose(dense(scaled, range(1, 7)), expected, atol=1e-12)


def test_folds_are_equal_sized_and_remainder_is_always_in_training_set(spark):
    train_ids = spark.range(100).filter(splits.is_train("id")).orderBy("id").limit(11)
    folds = splits.build_cv_folds(train_ids, 5)
    fold_ids = [fold for _, fold in rows(folds.rows, "position", "fold")]
    assert fold_ids == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]
    assert rows(folds.training_rows().groupBy("fold").count()) == [
        (fold, 9) for fold in range(5)
    ]
    with pytest.raises(NotEnoughDataError):
        splits.build_cv_folds(train_ids, 12)
