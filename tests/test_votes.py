"""Tests for neighbor rating lookups."""

from pyspark.sql import functions as F

from tastemap.operators import scoring
from tastemap.operators.matching import SearchLimits
from tests.support import rows
from tests.test_bounded_work import make_shared_neighbor_lists, spy_on


def test_skewed_user_lookups_are_spread_across_partitions(
    spark, hand_ratings, monkeypatch
):
    edges_calls = spy_on(monkeypatch, scoring, "edges")
    pairs_df = spark.range(400, numPartitions=1).selectExpr(
        "1L AS user_id", "id AS item_id"
    )
    neighbor_lists = make_shared_neighbor_lists(spark)
    votes_df = scoring.get_neighbor_votes(
        pairs_df, neighbor_lists, hand_ratings, SearchLimits(task_meetings=50)
    )
    expected = rows(hand_ratings.filter("user_id IN (2, 3)"))
    assert rows(votes_df, "neighbor_id", "item_id", "neighbor_rating") == expected

    _, lookups_df = edges_calls[0]
    partition_sizes = [
        size for _, size in lookups_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 300
