"""Tests for text file ingestion and table commit semantics."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemap.errors import MalformedInputError
from tastemap.plans.features import scale_features
from tastemap.plans.rating_log import user_vectors
from tastemap.sources.store import COMPACTION_THRESHOLD, Store, merge_latest_by
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize, scratch_scope, get_shared_dir
from tests.support import rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [(user_vectors, "ratings_without_index"), (scale_features, "invalid_vectors")],
)
def test_strict_job_fails_and_quarantines_invalid_rows(
    spark, odd_dir, store, job, quarantine
):
    with pytest.raises(MalformedInputError):
        job(spark, odd_dir, store.folder, strict=True)
    assert store.read(quarantine).count() > 0


def test_publish_overwrites_table_only_on_success(spark, store):
    Store(spark, store.folder).publish("numbers", spark.range(5))
    store.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
        )
    assert rows(spark.read.parquet(store.path("numbers"))) == [(0,), (1,)]
    assert rows(store.publish("numbers", spark.range(1))) == [(0,)]
    (previous_run_dir,) = Path(store.path("_superseded")).iterdir()
    assert spark.read.parquet(str(previous_run_dir)).count() == 5


def test_upserts_are_idempotent_after_compaction(spark, store):
    def make_batch(batch_id):
        return create_small_table(
            spark, [(batch_id % 3, batch_id)], "key long, value long"
        )

    table = store.table("values", merge_latest_by("key"))
    for batch_id in range(COMPACTION_THRESHOLD + 2):
        table.add(make_batch(batch_id), batch_id)
    reopened = store.table("values", merge_latest_by("key"))
    reopened.add(make_batch(0), 0)
    assert rows(reopened.read()) == sorted(
        (n % 3, n) for n in range(COMPACTION_THRESHOLD + 2)[-3:]
    )
    assert (
        len({Path(file_path).parent for file_path in reopened.read().inputFiles()}) == 2
    )
    with pytest.raises(ValueError, match="merge rule"):
        store.read("values")


def test_append_only_table_compacts_to_plain_parquet(spark, store):
    table = store.table("log")
    table.add_all(
        {
            batch_id: spark.range(batch_id, batch_id + 1)
            for batch_id in range(COMPACTION_THRESHOLD + 1)
        }
    )
    table.add(spark.range(99), label=3)
    assert rows(spark.read.parquet(table.path), "id") == rows(
        spark.range(COMPACTION_THRESHOLD + 1)
    )
    assert len(list(Path(table.path).glob("commit=*"))) == 1


def test_small_batches_prune_buckets_and_do_not_rewrite_base_commit(spark, store):
    def make_batch(start, end, seed):
        return spark.range(start, end).withColumn(
            "value", F.xxhash64("id", F.lit(seed))
        )

    table = store.table("values", merge_latest_by("id"), bucket_by="id")
    table.start_with(make_batch(0, 20_000, seed=0))
    (base_dir,) = Path(table.path).iterdir()
    table.add_all(
        {n: make_batch(n, n + 1, seed=1) for n in range(COMPACTION_THRESHOLD)}
    )
    assert base_dir.exists() and len(list(Path(table.path).glob("upserts-*"))) == 2
    expected_df = make_batch(0, COMPACTION_THRESHOLD, seed=1).union(
        make_batch(COMPACTION_THRESHOLD, 20_000, seed=0)
    )
    assert rows(table.read()) == rows(expected_df)

    # Corrupt all other buckets to verify that only the target bucket is read.
    (target_bucket,) = (
        spark.read.parquet(str(base_dir)).filter("id = 77").select("key_bucket").first()
    )
    for part_file in base_dir.glob(f"key_bucket=[!{target_bucket}]/*.parquet"):
        part_file.write_text("not Parquet")
    assert rows(table.read(only=spark.range(77, 78))) == rows(
        make_batch(77, 78, seed=0)
    )


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(get_shared_dir(spark).removeprefix("file:"))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
