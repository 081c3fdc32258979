"""Tests that streaming and upsert results are unaffected by batching, crashes and restarts."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap import jobs
from tastemap.operators import features
from tastemap.operators.neighbors import edges
from tastemap.plans import rating_log, rating_log_sql, streams, streams_sql
from tastemap.plans.dataset import Dataset
from tastemap.sources import formats
from tastemap.sources.store import Store, Table
from tastemap.sources.tables import SCHEMAS, create_small_table
from tastemap.streaming.ratings import upsert_latest_ratings
from tastemap.streaming.upserts import StoredNeighbors
from tests import odd_data
from tests.support import (
    assert_same_rows,
    dense,
    rows,
    run_sql,
    session_settings,
    write_table,
)

STREAM_SOURCE_TABLES = {
    "stream_load_ratings": "rating_lines",
    "stream_latest_ratings": "rating_feed",
    "stream_daily_profile": "rating_feed",
    "stream_assign_new_items": "feature_lines",
    "stream_user_clusters": "rating_feed",
    "stream_nearest_neighbors": "rating_feed",
    "stream_serve_recommendations": "rec_requests",
    "stream_prediction_error": "rating_feed",
    "stream_segment_drift": "rating_feed",
}


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Run a job on half of a table, inject a crash after its next write, then restart it."""

    def run(job, source_table):
        data_dir = tmp_path / "data"
        out_dir = tmp_path / "out"
        tables = odd_data.generate_tables()
        for name in tables.keys() - {source_table}:
            write_table(data_dir / f"{name}.parquet", name, tables[name])
        write_table(
            data_dir / f"{source_table}.parquet" / "a.parquet",
            source_table,
            tables[source_table][40::2],
        )
        job(spark, str(data_dir), out_dir)

        remaining_rows = tables[source_table][:40] + tables[source_table][41::2]
        write_table(
            data_dir / f"{source_table}.parquet" / "b.parquet",
            source_table,
            remaining_rows,
        )
        original_write = Table._write

        def write_and_crash(table, batch, commit):
            original_write(table, batch, commit)
            if commit.label:
                raise InterruptedError("crash after a labelled write")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_crash)
            with pytest.raises(Exception, match="crash after"):
                job(spark, str(data_dir), out_dir)
        return job(spark, str(data_dir), out_dir)

    return run


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_streams_resume_without_data_loss_or_duplicates(
    run_with_a_crash, odd_dir, name
):
    result = run_with_a_crash(getattr(streams, name), STREAM_SOURCE_TABLES[name])
    assert_same_rows(
        result.toArrow(), run_sql(odd_dir, getattr(streams_sql, name.upper()))
    )


def test_daily_upserts_resume_and_include_late_data(run_with_a_crash, odd_dir):
    result = run_with_a_crash(rating_log.merge_rating_feed, "rating_feed")
    assert_same_rows(
        result.toArrow(), run_sql(odd_dir, rating_log_sql.MERGE_RATING_FEED)
    )


def test_streaming_center_updates_count_each_vector_once(
    spark, run_with_a_crash, odd_dir
):
    centers = run_with_a_crash(streams.stream_update_item_centers, "feature_lines")
    dataset = Dataset(spark, odd_dir)
    valid_df = formats.get_valid_records(
        formats.parse_features(dataset["feature_lines"])
    )
    dims = range(1, features.width(dataset.scaler) + 1)
    points = dense(
        features.scale(features.feature_entries(valid_df, "line_no"), dataset.scaler),
        dims,
    )
    _, counts = zip(*rows(centers.select("cluster_id", "n_vectors").distinct()))
    assert centers.count() == len(counts) * len(dims)
    assert sum(counts) == len(points)
    np.testing.assert_allclose(counts @ dense(centers, dims), points.sum(axis=0))
    assert rows(centers.filter("cluster_id = 30 AND coord <> 0")) == [(30, 1, 99.0, 0)]


def test_text_files_are_loaded_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "out")
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    files = {"a.dat": "1::2::3::-3\n1::2\n", "b.dat": "1::2::3::-3\n4::5::0\n4::6::1"}
    for name, text in files.items():
        (input_dir / name).write_text(text)
        loaded_df = jobs.load_arriving_ratings(spark, input_dir, store.folder)
    assert rows(loaded_df) == [
        (1, 2, 3.0, -3, 7),
        (1, 2, 3.0, -3, 7),
        (4, 6, 1.0, None, None),
    ]
    assert rows(store.read("unloaded_lines")) == [("a.dat", "1::2", "too_few_fields")]


def test_deduplication_horizon_bounds_state_size(spark, tmp_path):
    events = [(day, 1, 1, 4.0, day, datetime(2025, 1, day)) for day in range(1, 21)]
    feed_dir = tmp_path / "rating_feed.parquet"
    for name, batch in (("a.parquet", events[:10]), ("b.parquet", events[8:])):
        write_table(feed_dir / name, "rating_feed", batch)
        stream = Dataset(spark, str(tmp_path)).stream("rating_feed")
        job = upsert_latest_ratings(
            stream, Store(spark, tmp_path / "out"), horizon="3 days"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert rows(job.result()) == [(1, 1, 4.0, 20, 20)]
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_neighbor_lists_are_backfilled_for_added_users(spark, hand_ratings, tmp_path):
    store = Store(spark, tmp_path)
    initial_df = hand_ratings.withColumn("ts", F.lit(0))
    StoredNeighbors(
        store, "watched", initial_df, hand_ratings.filter("user_id = 1"), k=1
    )
    reopened = StoredNeighbors(
        store, "watched", initial_df, hand_ratings.filter("user_id < 3"), k=1
    )
    assert rows(edges(reopened.lists()), "user_id", "neighbor_id") == [(1, 2), (2, 1)]


def test_popular_item_rating_recomputes_only_invalidated_neighbor_lists(
    spark, tmp_path, monkeypatch
):
    """All users rated item 55, and users 2n and 2n + 1 are mutual nearest neighbors."""
    rating_rows = [
        (user, item, 4.0, 0) for user in range(40) for item in (55, 100 + user // 2)
    ]
    initial_df = create_small_table(spark, rating_rows, SCHEMAS["ratings"])
    stored_neighbors = StoredNeighbors(
        Store(spark, tmp_path), "watched", initial_df, initial_df, k=1
    )
    searched_users = []
    original_search = stored_neighbors._search

    def spy_on_search(histories):
        searched_users.extend(rows(histories.select("user_id").distinct()))
        return original_search(histories)

    monkeypatch.setattr(stored_neighbors, "_search", spy_on_search)
    stored_neighbors.apply(
        create_small_table(spark, [(10, 55, 0.5, 1)], SCHEMAS["ratings"]), "one"
    )
    assert searched_users == [(10,), (11,)]
    neighbor_by_user = dict(
        rows(edges(stored_neighbors.lists()), "user_id", "neighbor_id")
    )
    assert neighbor_by_user == {user: user ^ 1 for user in range(40)} | {11: 0}


def test_large_batch_skips_rater_lookup_by_item(spark, tmp_path, monkeypatch):
    """Users 0 and 2 have neighbor lists. User 9 becomes nearest to user 0; user 2 is unaffected."""
    rating_rows = [(user, 100 + user // 2, 4.0 - user % 2, 0) for user in range(10)]
    initial_df = create_small_table(spark, rating_rows, SCHEMAS["ratings"])
    users_df = initial_df.filter("user_id IN (0, 2)")
    stored_neighbors = StoredNeighbors(
        Store(spark, tmp_path), "watched", initial_df, users_df, k=1
    )
    monkeypatch.setattr(
        stored_neighbors._by_item,
        "read",
        lambda only: pytest.fail("Raters were looked up."),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stored_neighbors.apply(
            create_small_table(spark, [(9, 100, 4.0, 1)], SCHEMAS["ratings"]), "one"
        )
    assert rows(edges(stored_neighbors.lists()), "user_id", "neighbor_id") == [
        (0, 9),
        (2, 3),
    ]
