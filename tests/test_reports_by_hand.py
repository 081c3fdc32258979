"""Report tests on a small dataset with hand-calculated expected results."""

import pytest

from tastemap.plans import item_clusters, rating_log, streams
from tastemap.sources.store import Store
from tests.support import day, rows, write_table

# Users 1 and 2 like items 1 to 8 and form segment 0. Users 3 and 4 like item 9 and form segment 1.
HISTORIES = {
    1: dict.fromkeys(range(1, 8), 5.0),
    2: {1: 4.0, 2: 5.0, 7: 5.0, 8: 3.0},
    3: {7: 1.0, 9: 5.0},
    4: {9: 4.0},
}
# A duplicate, a superseded rating, a zero rating and a null rating.
DIRTY_RATINGS = [(4, 9, 4.0, 5), (4, 9, 2.0, 1), (3, 1, 0.0, 5), (3, 2, None, 5)]

TABLES = {
    "ratings": [(u, i, r, 5) for u, own in HISTORIES.items() for i, r in own.items()]
    + DIRTY_RATINGS,
    "user_centers": [(0, 1, 5.0), (1, 9, 5.0)],
    # Items 1, 2, 7 and 20 form cluster 0, and items 9 and 21 cluster 1. Item 8 has no valid vector.
    "item_features": [
        *((item, []) for item in (1, 2, 7, 20)),
        *((item, [(1, 3.0)]) for item in (9, 21)),
        (8, None),
    ],
    "item_centers": [(0, 1, 0.0), (1, 1, 2.0)],
    "item_titles": [(1, "One"), (2, " "), (7, "Seven"), (9, "Nine"), (20, "Twenty")],
    "rec_requests": [(1, 1, None, day(1)), (2, 4, None, day(1))],
    "rating_feed": [
        (1, 4, 1, 5.0, 9, day(1)),
        (2, 5, 9, 3.0, 9, day(1)),
        (3, 4, 9, 1.0, 9, day(2)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, table in TABLES.items():
        write_table(data_dir / f"{name}.parquet", name, table)
    return str(data_dir)


def test_segment_drift_flags_days_above_limit(spark, folder, tmp_path):
    """User 4's cost goes from 1 to 16 and back to 1. New user 5 has a cost of 4 instead of 25."""
    daily_drift = rows(streams.stream_segment_drift(spark, folder, tmp_path, limit=0.9))
    assert [row[1:] for row in daily_drift] == [
        (2, 20.0, 10.0, 26.0, 0.769231),
        (1, 1.0, 1.0, 1.0, 1.0),
    ]
    assert rows(Store(spark, tmp_path).read("drifting_days")) == daily_drift[1:]
