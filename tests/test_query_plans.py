"""Tests for physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from tastemap.operators.holdout import mask_holdout_ratings
from tastemap.operators.matching import SearchLimits
from tastemap.operators.neighbors import NeighborSearch
from tastemap.operators.ratings import current_ratings, filter_ratings_by_users
from tastemap.plans import rating_log
from tastemap.sources.workspace import materialize
from tests.support import sample_data, session_settings

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.maxPlanStringLength": 1_000_000,
}


def get_executed_plan(df) -> str:
    buffer = io.StringIO()
    with session_settings(
        df.sparkSession, LARGE_DATA_SETTINGS
    ), contextlib.redirect_stdout(buffer):
        df.collect()
        df.explain("formatted")
    return buffer.getvalue()


def make_skewed_ratings(spark):
    row_id = F.col("id")
    return spark.range(60_000, numPartitions=6).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000).alias("user_id"),
        row_id.alias("item_id"),
        F.lit(4.0).alias("rating"),
        row_id.alias("ts"),
    )


def test_holdout_masking_uses_skew_join_for_hot_user(spark):
    plan = get_executed_plan(mask_holdout_ratings(make_skewed_ratings(spark)))
    assert "skew=true" in plan
    assert "6, Partial" in plan


def test_user_filter_uses_skew_join_even_before_an_aggregate(spark):
    users = spark.range(500).select((F.col("id") % 100).alias("user_id"))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        filtered = filter_ratings_by_users(make_skewed_ratings(spark), users)
    assert "skew=true" in get_executed_plan(current_ratings(filtered))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_executed_plan(
        rating_log.approx_ratings_profile(spark, sample_data("sf0.001"))
    )
    assert "GreaterThan(rating,0.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_pairs_are_aggregated_and_ranked_without_a_shuffle(hand_ratings, monkeypatch):
    """No shuffle or Python UDF runs between exploding the raters and the final neighbor lists."""
    plans = []

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    search = NeighborSearch(
        hand_ratings, 2, SearchLimits(broadcast_rows=0, task_meetings=200)
    )
    monkeypatch.setattr("tastemap.operators.matching.materialize", record_plan)
    search.nearest(hand_ratings)
    after_explode = plans[-1][: plans[-1].index("Generate")]
    assert (
        "WindowGroupLimit" in after_explode and "Exchange" not in after_explode
    ), plans[-1]
    assert "InArrow" not in plans[-1]


def test_sample_rows_does_not_rescan_the_ratings_table(spark):
    plan = get_executed_plan(rating_log.sample_rows(spark, sample_data("sf0.001")))
    assert "ratings.parquet" not in plan


def test_rater_lists_are_partitioned_by_size_and_exclude_hot_items(hand_ratings):
    """Item 3 is hot, and 15 ratings at three per task give five partitions."""
    spark = hand_ratings.sparkSession
    limits = SearchLimits(hot_size=3, task_meetings=3)
    ratings = materialize(hand_ratings.withColumn("segment", F.col("user_id") % 2))
    matcher = NeighborSearch(ratings, 2, limits).matcher
    keys = spark.createDataFrame([(1, 1), (0, 2), (0, 4)], "segment long, key long")
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 2}
    ):
        raters = matcher._members(keys, with_profile=True)
        plan = raters._jdf.queryExecution().executedPlan().toString()
        assert raters.rdd.getNumPartitions() == 5
    actual = sorted(
        (row.segment, row.key, sorted(row.entries.value)) for row in raters.collect()
    )
    assert actual == [(0, 2, [1, 3]), (0, 4, [2, 5]), (1, 1, [5, 5])]
    assert re.search("BroadcastHashJoin.*LeftAnti", plan), plan
