"""Streaming jobs for new items in LibSVM format, scaled with the catalogue's fixed scaler."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators import content, features, kmeans
from tastemap.operators.vectors import as_item_centers, from_stored_centers
from tastemap.sources import formats
from tastemap.sources.store import Store, Table
from tastemap.sources.workspace import materialize
from tastemap.streaming.runner import StreamJob


def _quarantine_invalid_lines(
    parsed: DataFrame, batch_id: int, quarantine: Table
) -> DataFrame:
    """Quarantine invalid lines and return the rest with a surrogate ``id``, as items may repeat."""
    quarantine.add(formats.get_rejected_lines(parsed), batch_id)
    return materialize(
        formats.get_valid_records(parsed).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )


def assign_new_items(
    lines: DataFrame, scaler: DataFrame, item_centers: DataFrame, store: Store
) -> StreamJob:
    """Assign each item to its nearest centre and append the result to ``item_assignments``.

    Malformed lines are quarantined in ``unassigned_lines``.
    """
    table = store.table("item_assignments")
    quarantine = store.table("unassigned_lines")

    def commit(parsed: DataFrame, batch_id: int) -> None:
        items = _quarantine_invalid_lines(parsed, batch_id, quarantine)
        vectors = features.scale(features.feature_entries(items, "id"), scaler)
        assignments = kmeans.assign(vectors, from_stored_centers(item_centers))
        table.add(items.join(assignments, "id").drop("id", "features"), batch_id)

    return StreamJob(
        "item_assignments", formats.parse_features(lines), store, commit, table.read
    )


def update_item_centers(
    lines: DataFrame, scaler: DataFrame, item_centers: DataFrame, store: Store
) -> StreamJob:
    """Update each centre to the running mean of all vectors assigned to it.

    Each batch overwrites ``moving_item_centers``, which stores ``n_vectors`` with each coordinate.
    Malformed lines are quarantined in ``unabsorbed_lines``.
    """
    table = store.table("moving_item_centers")
    quarantine = store.table("unabsorbed_lines")
    table.start_with(item_centers.withColumn("n_vectors", F.lit(0).cast("long")))

    def commit(parsed: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        items = _quarantine_invalid_lines(parsed, batch_id, quarantine)
        stored = table.read()
        vectors = features.scale(features.feature_entries(items, "id"), scaler)
        centers, counts = kmeans.absorb(
            vectors, from_stored_centers(stored), _get_cluster_sizes(stored)
        )
        table.replace(as_item_centers(centers).join(counts, "cluster_id"), batch_id)

    def read_dense_centers() -> DataFrame:
        stored = table.read()
        return content.densify_centers(
            stored.drop("n_vectors"), _get_cluster_sizes(stored), features.width(scaler)
        )

    return StreamJob(
        "item_centers", formats.parse_features(lines), store, commit, read_dense_centers
    )


def _get_cluster_sizes(centers: DataFrame) -> DataFrame:
    return centers.select("cluster_id", "n_vectors").distinct()
