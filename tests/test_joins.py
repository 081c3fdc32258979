"""Tests for filtering rows by key with a semi join."""

from tastemap.functions.joins import semi_join_keys
from tests.support import rows, session_settings
from tests.test_query_plans import LARGE_DATA_SETTINGS, get_executed_plan


def test_semi_join_avoids_sort_when_keys_cannot_be_broadcast(spark):
    df = spark.range(40).selectExpr("id % 10 AS user_id", "id")
    keys = spark.range(12).selectExpr("id % 3 + 1 AS user_id")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        filtered = semi_join_keys(df, keys)
    assert "Sort" not in get_executed_plan(filtered)
    assert rows(filtered, "id") == [(n,) for n in range(40) if n % 10 in (1, 2, 3)]
