"""Tests that partitioning and batching bound disk usage, task memory and driver result size."""

import contextlib
import pathlib
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemap import jobs
from tastemap.functions.joins import multiplying_join
from tastemap.kernels import kmeans as kernels
from tastemap.operators import holdout, kmeans, matching, scoring
from tastemap.operators.kmeans import KMeansSettings, trainer
from tastemap.operators.matching import SearchLimits
from tastemap.operators.neighbors import (
    NEIGHBOR_LIST_TYPE,
    NeighborSearch,
    edges,
    mutual_edges,
)
from tastemap.plans.dataset import Dataset
from tastemap.sources import workspace
from tests import brute_force
from tests.support import RATING_SCHEMA, dense, rows, session_settings
from tests.test_kmeans import CENTER_SCHEMA, to_long_format, random_sparse_points
from tests.test_query_plans import get_executed_plan


def spy_on(monkeypatch, target, name):
    """Patch a callable and return a list that records ``(args, result)`` for each call."""
    calls, original = [], getattr(target, name)

    def wrapper(*args):
        calls.append((args, original(*args)))
        return calls[-1][1]

    monkeypatch.setattr(target, name, wrapper)
    return calls


def test_batched_search_finds_all_neighbors_without_shuffling_pairs(
    hand_ratings, monkeypatch
):
    search = NeighborSearch(
        hand_ratings, 2, SearchLimits(3, broadcast_rows=5, wave_meetings=40)
    )
    materialize_calls = spy_on(monkeypatch, matching, "materialize")
    actual = rows(
        edges(search.nearest(hand_ratings, pad=True)), "user_id", "rank", "neighbor_id"
    )

    histories = {}
    for user, item, rating in rows(hand_ratings):
        histories.setdefault(user, {})[item] = rating
    assert actual == [
        (user, rank, neighbor)
        for user in sorted(histories)
        for rank, (_, neighbor, _) in enumerate(
            brute_force.nearest(histories, user, 2, 5, True), 1
        )
    ]
    batches = [df for (df,), _ in materialize_calls if "best" in df.columns]
    assert len(batches) == 2
    plan = get_executed_plan(batches[0])
    assert "Exchange" not in plan[: plan.index("Generate")], plan


def test_materializing_a_batch_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        pathlib.Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    assert (
        len(
            matching.materialize_sequentially(
                spark, [spark.range(9).repartition(2, "id")]
            ).collect()
        )
        == 9
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - before
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def make_shared_neighbor_lists(spark):
    """Build neighbor lists in which users 1 to 6 all have users 2 and 3 as neighbors."""
    neighbors = F.array(
        *(F.struct(F.lit(n).cast("long").alias("neighbor_id")) for n in (2, 3))
    )
    return spark.range(1, 7).select(
        F.col("id").alias("user_id"), neighbors.alias("neighbors")
    )


def test_votes_are_aggregated_in_batches(spark, hand_ratings, monkeypatch):
    materialize_calls = spy_on(monkeypatch, matching, "materialize")
    neighbors = make_shared_neighbor_lists(spark)
    pairs = neighbors.selectExpr("user_id", "1L AS item_id")
    predicted = scoring.predict(
        pairs, neighbors, hand_ratings, [2], SearchLimits(wave_meetings=18)
    )
    assert rows(predicted, "user_id", "support", "predicted") == [
        (u, 2, 5.5) for u in range(1, 7)
    ]
    assert len(materialize_calls) == 2


def test_large_centers_are_routed_without_shuffling_vector_blocks(spark, monkeypatch):
    vectors = to_long_format(spark, random_sparse_points(1, 200, 300, 0.01))
    vectors = vectors.withColumn("dim", (F.col("dim") - 150) * 10**15)
    settings = KMeansSettings(iterations=2, starts=2)
    expected = rows(kmeans.fit(vectors, 3, settings))
    passes = spy_on(monkeypatch, trainer.Trainer, "_on_blocks")
    assert (
        rows(kmeans.fit(vectors, 3, settings._replace(broadcast_cells=0))) == expected
    )

    _, (last_pass, _) = passes[-1]
    with session_settings(spark, {"spark.sql.maxPlanStringLength": 1_000_000}):
        plan = last_pass._jdf.queryExecution().executedPlan().toString()
    assert "parcel" in plan and "hashpartitioning(block" not in plan, plan


def test_each_task_ranks_one_bounded_partition(hand_ratings, monkeypatch):
    materialize_calls = spy_on(monkeypatch, matching, "materialize")
    NeighborSearch(hand_ratings, 2, SearchLimits(task_meetings=16)).nearest(
        hand_ratings
    )
    (neighbors,), _ = materialize_calls[-1]
    assert "Coalesce" not in get_executed_plan(neighbors)
    assert neighbors.rdd.getNumPartitions() == 5


def test_many_partial_sums_are_merged_before_collect(spark, monkeypatch):
    merge_calls = spy_on(monkeypatch, trainer.Trainer, "added_by_range")
    monkeypatch.setattr(trainer, "PIECE_ENTRIES", 50)
    points = random_sparse_points(1, 200, 6, 0.8)
    init_centers = to_long_format(spark, points[:4], CENTER_SCHEMA)
    centers = kmeans.refine(
        to_long_format(spark, points), init_centers, KMeansSettings(iterations=1)
    )
    np.testing.assert_allclose(
        dense(centers, range(6)), brute_force.lloyd(points, points[:4], 1)
    )
    assert len(merge_calls) == 1


def test_score_partitions_scale_with_vote_count(spark, hand_ratings):
    neighbors = make_shared_neighbor_lists(spark)
    scores = scoring.score_candidate_items(
        neighbors, hand_ratings, SearchLimits(task_meetings=6)
    )
    expected = [(1, 2, 5.5), (2, 1, 3.5), (3, 1, 5.5), (4, 1, 2.5), (5, 1, 4.5)]
    assert rows(scores, "user_id", "item_id", "support", "score") == [
        (user, *score) for user in range(1, 7) for score in expected
    ]
    assert scores.rdd.getNumPartitions() == 6


def test_single_pass_with_large_centers_uses_small_blocks(spark, monkeypatch):
    measure_calls = spy_on(monkeypatch, trainer.Trainer, "measure")
    monkeypatch.setattr(trainer, "ONE_PASS_ENTRIES", 50)
    points = random_sparse_points(1, 100, 3, 1.0)
    centers = to_long_format(spark, points[:4], CENTER_SCHEMA)
    assignments = kmeans.assign(
        to_long_format(spark, points), centers, KMeansSettings(broadcast_cells=0)
    )
    expected_labels = brute_force.sq_distances(points, points[:4]).argmin(axis=1)
    assert rows(assignments, "id", "cluster_id") == list(enumerate(expected_labels))
    (trainer_instance, *_), _ = measure_calls[0]
    assert trainer_instance.blocks.select("block").distinct().count() == 6


def test_assign_consumes_arrow_batches_lazily(spark, monkeypatch):
    points = random_sparse_points(1, 20, 3, 1.0)
    vectors = to_long_format(spark, points)
    map_calls = spy_on(monkeypatch, type(vectors), "mapInArrow")
    kmeans.assign(vectors, to_long_format(spark, points[:4], CENTER_SCHEMA))
    (input_df, map_func, _), _ = map_calls[0]
    batches = iter(input_df.toArrow().combine_chunks().to_batches(5))
    assert len(next(map_func(batches))) == 5
    assert len(list(batches)) == 3


def shuffle_sizes(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirs():
        for path in pathlib.Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_member_ids_in_the_millions_shuffle_in_under_four_bytes_each(spark):
    ids = F.expr("transform(sequence(1, 500), at -> pmod(xxhash64(id, at), 4000000))")
    shuffled = (
        spark.range(200)
        .select("id", matching._entries(member=ids))
        .repartition(2, "id")
    )
    before = shuffle_sizes(spark)
    shuffled.collect()
    bytes_written = sum(
        size for path, size in shuffle_sizes(spark).items() if path not in before
    )
    assert 0 < bytes_written < 4 * 200 * 500


def test_search_preserves_ids_across_the_int64_range(spark):
    users = [-(2**63), -(2**24) - 1, -1, 0, 2**15, 2**16 - 1, 2**23, 2**24, 2**63 - 1]
    ratings = spark.createDataFrame([(user, 1, 3.0) for user in users], RATING_SCHEMA)
    neighbors = NeighborSearch(ratings, 8, SearchLimits(broadcast_rows=0)).nearest(
        ratings
    )
    expected = [
        (user, neighbor) for user in users for neighbor in users if neighbor != user
    ]
    assert rows(edges(neighbors), "user_id", "neighbor_id") == expected


def test_mutual_edges_are_found_without_sorting_the_graph(spark):
    data = [
        (user, [(neighbor, 1, 0.0, 5.0)]) for user, neighbor in [(1, 2), (2, 1), (3, 1)]
    ]
    neighbors = spark.createDataFrame(
        data, f"user_id long, neighbors {NEIGHBOR_LIST_TYPE}"
    )
    graph = mutual_edges(neighbors, 1)
    assert "Sort" not in get_executed_plan(graph)
    assert rows(graph, "user_id", "is_mutual") == [(1, True), (2, True), (3, False)]


def to_sparse_arrow_table(points):
    dims = [np.flatnonzero(point) for point in points]
    return pa.table(
        {"dims": dims, "values": [point[idx] for point, idx in zip(points, dims)]}
    )


def test_dense_centers_skip_the_sparse_distance_path(monkeypatch):
    points = random_sparse_points(1, 400, 300, 0.01)
    centers = np.vstack(
        [points[:200].mean(axis=0), points[0], points[200:].mean(axis=0)]
    )
    spans_calls = spy_on(monkeypatch, kernels, "spans")
    model = kernels.start(0, 3, None, to_sparse_arrow_table(centers))
    actual = kernels.VectorBlock(to_sparse_arrow_table(points)).sq_distances(*model)
    np.testing.assert_allclose(
        actual.T, brute_force.sq_distances(points, centers), atol=1e-9
    )
    assert sum(len(idx) for _, idx in spans_calls) <= np.count_nonzero(
        points[:, points[0] != 0]
    )


def test_error_curve_job_cleans_up_materialized_neighbor_lists(
    spark, tmp_path, monkeypatch
):
    ratings = tmp_path / "ratings.dat"
    features = tmp_path / "features.txt"
    ratings.write_text(
        "".join(f"{user}::{item}::4\n" for user in (1, 2) for item in range(1, 8))
    )
    features.write_text("1 1:1\n2 1:2\n")
    costs = spark.createDataFrame([(2, 3.0)], "k long, cost double")
    monkeypatch.setattr(jobs, "_cross_validate", lambda *_: (None, costs))
    materialize_calls = spy_on(monkeypatch, matching, "materialize")
    curve = jobs.trace_error_curves(spark, str(ratings), str(features), neighbor_ks=[1])
    assert rows(curve.filter("model = 'knn'"), "k", "error") == [(1, 1.0)]
    files = [
        file.removeprefix("file:")
        for _, df in materialize_calls
        for file in df.inputFiles()
    ]
    assert files and not any(pathlib.Path(file).exists() for file in files)


def test_large_clusters_are_aggregated_before_sorting(monkeypatch):
    points = random_sparse_points(1, 2000, 100, 0.03)
    centers = np.vstack(
        [points.mean(axis=0), points[0], points[1], points[:900].mean(axis=0)]
    )
    stack, init_centers = kernels.start(0, 2, None, to_sparse_arrow_table(centers))
    sum_by_key_calls = spy_on(monkeypatch, kernels, "sum_by_key")
    sums = np.zeros(centers.shape)
    for row in (
        kernels.VectorBlock(to_sparse_arrow_table(points))
        .sums(stack, init_centers)
        .to_pylist()
    ):
        if row["kind"] == kernels.PART:
            sums[row["slots"], row["dim"]] = row["values"]
    model_labels = (
        brute_force.sq_distances(points, centers).reshape(-1, 2, 2).argmin(axis=2).T
    )
    expected = [
        points[labels == label].sum(axis=0)
        for labels in model_labels
        for label in (0, 1)
    ]
    np.testing.assert_allclose(sums, expected)
    assert (
        sum(len(keys) for (keys, _), _ in sum_by_key_calls)
        < np.count_nonzero(points) / 2
    )


def test_iteration_stores_previous_coordinates_only_for_empty_clusters(
    spark, monkeypatch
):
    merge_calls = spy_on(monkeypatch, trainer.Trainer, "added_by_range")
    points = random_sparse_points(1, 60, 6, 0.8)
    init_centers = np.vstack([points[:3], np.full(6, 99.0)])
    settings = KMeansSettings(iterations=1, broadcast_cells=0)
    vectors = to_long_format(spark, points)
    centers = to_long_format(spark, init_centers, CENTER_SCHEMA)
    refined = kmeans.refine(vectors, centers, settings)
    np.testing.assert_allclose(
        dense(refined, range(6)), brute_force.lloyd(points, init_centers, 1)
    )
    previous_coords = merge_calls[0][1].filter(F.col("kind") == kernels.BEFORE)
    assert rows(
        previous_coords.select(F.explode("slots").alias("slot")).distinct()
    ) == [(3,)]


def test_payload_round_trips_in_under_two_and_a_half_bytes_per_nonzero():
    rng = np.random.default_rng(1)
    centers = (
        rng.integers(1, 11, (120, 20_000)) / 7 * (rng.random((120, 20_000)) < 0.04)
    )
    stack, init_centers = kernels.start(0, 120, None, to_sparse_arrow_table(centers))
    tables = [init_centers.sort_by("dim"), init_centers, init_centers.slice(0, 0)]
    payloads = trainer._serialize_payloads(stack, 0, enumerate(tables))["parcel"]
    assert len(payloads[0].as_py()) < 2.5 * np.count_nonzero(centers)
    assert list(map(trainer._deserialize_payload, payloads)) == tables


def test_raters_are_joined_once_for_all_search_variants(hand_ratings, monkeypatch):
    join_calls = spy_on(monkeypatch, matching, "multiplying_join")
    search = NeighborSearch(hand_ratings, 2, SearchLimits(broadcast_rows=0))
    penalties = [0, 5, 25]
    neighbors = search.nearest_for_variants(
        [(hand_ratings, p) for p in penalties], pad=True
    )

    histories = {}
    for user, item, rating in rows(hand_ratings):
        histories.setdefault(user, {})[item] = rating
    assert rows(edges(neighbors), "variant", "user_id", "rank", "neighbor_id") == [
        (variant, user, rank, neighbor)
        for variant, p in enumerate(penalties)
        for user in sorted(histories)
        for rank, (_, neighbor, _) in enumerate(
            brute_force.nearest(histories, user, 2, p, True), 1
        )
    ]
    assert [joined.count() for _, joined in join_calls] == [hand_ratings.count()]


def test_multiplying_join_keeps_partition_count_with_a_constant_key_column(spark):
    requests = spark.range(12).selectExpr(
        "0L AS segment", "nullif(id % 4, 3) AS key", "id"
    )
    lookups = spark.range(4).selectExpr(
        "0L AS segment", "nullif(id, 3) AS key", "-id AS found"
    )
    salt_counts = lookups.selectExpr("segment", "key", "key + 1 AS n_shares")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = multiplying_join(requests, lookups, ["segment", "key"], salt_counts, 7)
        assert joined.rdd.getNumPartitions() == 7
        assert rows(joined, "id", "found") == [
            (n, -(n % 4)) for n in range(12) if n % 4 < 3
        ]


def test_vote_lookup_partitions_scale_with_rating_count(spark, hand_ratings):
    neighbors = make_shared_neighbor_lists(spark)
    pairs = spark.createDataFrame(
        [(user, 1) for user in range(1, 7)], "user_id long, item_id long"
    )
    votes = scoring.get_neighbor_votes(
        pairs, neighbors, hand_ratings, SearchLimits(task_meetings=3)
    )
    expected = [(user, *vote) for user in range(1, 7) for vote in [(2, 4.0), (3, 5.0)]]
    assert rows(votes, "user_id", "neighbor_id", "neighbor_rating") == expected
    assert votes.rdd.getNumPartitions() == 5


def test_multiplying_join_shuffles_each_side_once_regardless_of_key_nullability(spark):
    requests = spark.range(12).selectExpr(
        "0L AS segment", "nullif(id % 4, 3) AS key", "id"
    )
    lookups = spark.range(4).selectExpr(
        "nullif(0L, id - 9) AS segment", "int(id) AS key", "-id v"
    )
    salt_counts = requests.filter("id = 1").selectExpr(
        "segment", "key", "2 AS n_shares"
    )
    joined = multiplying_join(requests, lookups, ["segment", "key"], salt_counts, 9)
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(joined)
    assert rows(joined, "id", "v") == [(n, -(n % 4)) for n in range(12) if n % 4 < 3]


def test_deduplication_partitions_scale_with_rating_log_size(spark, tmp_path):
    columns = (
        "id % 2 AS user_id",
        "id % 1000 AS item_id",
        "1D + id div 1000000 AS rating",
        "id ts",
    )
    spark.range(2_001_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    current = Dataset(spark, str(tmp_path)).current_ratings()
    assert rows(current) == sorted((n % 2, n, 3.0, 2_000_000 + n) for n in range(1000))
    assert current.rdd.getNumPartitions() == 3


def test_raters_are_joined_to_profiles_without_a_sort(hand_ratings, monkeypatch):
    search = NeighborSearch(hand_ratings, 2, SearchLimits(3, task_meetings=1))
    join_calls = spy_on(monkeypatch, matching.Matcher, "_with_profile")
    with session_settings(
        hand_ratings.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        search.nearest(hand_ratings)
    _, raters = join_calls[0]
    joined = raters.select("key", "member", F.col("profile").isNotNull())
    plan = get_executed_plan(joined)
    assert "Sort" not in plan and "ENSURE_REQUIREMENTS" not in plan, plan
    assert joined.rdd.getNumPartitions() == hand_ratings.count()
    rated = rows(hand_ratings, "item_id", "user_id")
    assert rows(joined) == [
        (item, user, (3, user) in rated) for item, user in rated if item != 3
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_holdout_ratings_are_excluded_without_a_sort(
    hand_ratings, monkeypatch, broadcast_rows
):
    split = holdout.Holdout(
        hand_ratings, 3, SearchLimits(broadcast_rows=broadcast_rows)
    )
    materialize_calls = spy_on(monkeypatch, holdout, "materialize")
    with session_settings(
        hand_ratings.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        training = split.training(hand_ratings)
    (last_materialized,), _ = materialize_calls[-1]
    plan = get_executed_plan(training if broadcast_rows else last_materialized)
    assert "HashJoin" in plan and "Sort" not in plan, plan
    assert rows(training) == [
        (2, 4, 2),
        (3, 1, 5),
        (3, 5, 4),
        (5, 7, 3.5),
        (6, 3, 4),
        (6, 5, 2),
    ]


def test_per_user_workload_is_counted_without_sorting_requests(
    hand_ratings, monkeypatch
):
    spark = hand_ratings.sparkSession
    scorer = scoring.ItemScorer(hand_ratings)
    materialize_calls = spy_on(monkeypatch, matching, "materialize")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scorer.score(make_shared_neighbor_lists(spark), 2)
    (workload,), _ = materialize_calls[0]
    assert "Sort" not in get_executed_plan(workload)
    assert rows(workload, "user_id", "meetings", "largest") == [
        (user, 6, 4) for user in range(1, 7)
    ]


def test_vote_lookup_shuffles_only_ratings_of_requested_items(
    hand_ratings, monkeypatch
):
    spark = hand_ratings.sparkSession
    calls = spy_on(monkeypatch, scoring, "as_neighbors")
    pairs = spark.createDataFrame([(6, 1)], "user_id long, item_id long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        votes = scoring.get_neighbor_votes(
            pairs, make_shared_neighbor_lists(spark), hand_ratings
        )
    assert rows(votes, "user_id", "neighbor_id", "neighbor_rating") == [
        (6, 2, 4.0),
        (6, 3, 5.0),
    ]
    assert rows(calls[0][1], "neighbor_id", "item_id") == [(1, 1), (2, 1), (3, 1)]


def test_requester_ratings_uses_broadcast_join_for_few_requesters(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        requester_ratings = data.requester_ratings()
    assert "BroadcastHashJoin" in get_executed_plan(requester_ratings)
    requester_ids = {
        user for (user,) in data["rec_requests"].select("user_id").collect()
    }
    assert rows(requester_ratings) == [
        row for row in rows(data.ratings) if row[0] in requester_ids
    ]
