"""Test that assigning vectors to fixed cluster centers uses bounded memory."""

from tastemap.operators import kmeans
from tastemap.operators.kmeans import trainer
from tests import brute_force
from tests.test_bounded_work import spy_on
from tests.test_kmeans import CENTER_SCHEMA, to_long_format, random_sparse_points


def test_assigns_long_vectors_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(trainer, "ONE_PASS_ENTRIES", 100)
    points = abs(random_sparse_points(1, 10, 25, 1.0)) + 1
    vectors = to_long_format(spark, points)
    map_calls = spy_on(monkeypatch, type(vectors), "mapInArrow")
    kmeans.assign(vectors, to_long_format(spark, points[:4], CENTER_SCHEMA))
    (input_df, assign_batches, _), _ = map_calls[0]
    batches = list(
        assign_batches(input_df.toArrow().sort_by("id").combine_chunks().to_batches())
    )
    assert list(map(len, batches)) == [4, 4, 2]
    nearest = brute_force.sq_distances(points, points[:4]).argmin(axis=1)
    assert [label for batch in batches for label in batch["label"].to_pylist()] == list(
        nearest
    )
