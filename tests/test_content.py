"""Tests for hand-computed content recommendations and ranking within heavily skewed clusters."""

from pyspark.sql import functions as F

from tastemap.operators import content
from tastemap.operators.ordering import top_n_unrated, with_position
from tastemap.sources.tables import create_small_table
from tests.support import rows, session_settings


def test_seed_cluster_comes_from_liked_item_with_lowest_id(spark, hand_ratings):
    clusters = create_small_table(
        spark, [(1, 0), (2, 0), (3, 1), (4, 1)], "item_id long, cluster_id long"
    )
    seeds = content.seed_clusters(hand_ratings, clusters)
    assert rows(seeds) == [(1, 1, 0), (2, 3, 1), (3, 1, 0), (4, 4, 1)]
    assert content.cluster_members(seeds, clusters).count() == 8
    assert rows(content.cluster_members(seeds, clusters, exclude=hand_ratings)) == [
        (3, 2, 1, 0)
    ]


def test_positions_are_consecutive_across_partitions(spark):
    multi_partition_settings = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, multi_partition_settings):
        numbered = with_position(spark.range(1000), F.desc("id"))
    assert rows(numbered) == [(id_, 999 - id_) for id_ in range(1000)]


def test_top_n_unrated_finds_low_ranked_items(spark):
    items = spark.range(10_000).select(
        F.lit(0).alias("cluster_id"), F.col("id").alias("item_id")
    )
    users = create_small_table(
        spark, [(1, 0), (2, 0), (3, 9)], "user_id long, cluster_id long"
    )
    rated = items.filter("item_id NOT IN (4096, 9999)").select(
        F.lit(1).alias("user_id"), "item_id"
    )
    top_items = top_n_unrated(users, items, ["item_id"], rated, 3)
    expected = [(1, 1, 4096), (1, 2, 9999), (2, 1, 0), (2, 2, 1), (2, 3, 2)]
    assert rows(top_items, "user_id", "rank", "item_id") == expected
