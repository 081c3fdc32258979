"""Pack tokenized document pieces into training sequences with little padding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.packing_plan import Run, plan_runs
from tastemap.llm.tables import uniform, with_cumulative_offset
from tastemap.sources.tables import create_small_table
from tastemap.sources.workspace import materialize


def pack_pieces(pieces: DataFrame, max_length: int = 2048, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Only the length histogram is
    collected to the driver. The resulting plan assigns a slot to the n-th piece of each length,
    and Spark ranks the pieces in a seeded random order. The plan contains a few runs per length,
    regardless of corpus size.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through.
    Duplicate rows and rows with null ids each get their own slot. Empty input returns an empty
    DataFrame. Raises ``ValueError`` if a length is null or outside 1 to ``max_length``.
    """
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            uniform(F.lit(seed), "doc_id", "piece").alias("draw"),
        ),
        compression="zstd",
    )
    histogram = dict(keyed_pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in Run._fields)
    runs = create_small_table(
        keyed_pieces.sparkSession, plan_runs(histogram, max_length), schema
    )

    rank_in_run = F.col("before") - F.col("first_rank")
    ranked = with_cumulative_offset(keyed_pieces, "length", F.lit(1))
    assigned = ranked.join(F.broadcast(runs), "length").filter(
        (rank_in_run >= 0) & (rank_in_run < F.col("count"))
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (before - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("offset") + rank_in_run % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
