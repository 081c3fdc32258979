"""Approximate nearest-neighbour search over a hierarchy of increasingly large random samples.

The top level has a few leader vectors, each lower level has up to ``fan_out`` times as many, and
the bottom level has all vectors. Each leader is assigned to the cell of its nearest leader one
level up. A query probes the cells of its ``probes`` nearest leaders at each level, so the cost is
``n log n``, with no training or broadcast. This is cluster pruning (Chierichetti et al., PODS 2007).
"""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.kernels.vectors import closest_vectors
from tastemap.operators.blocks import apply_kernel_by_cell
from tastemap.operators.ordering import explode_range, top_n_per_group
from tastemap.operators.vectors import fingerprint
from tastemap.sources.workspace import materialize

# Cells with more vectors than this are searched in chunks.
CHUNK_SIZE = 8192


def find_similar_vectors(
    vectors: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
    probes: int = 10,
    fan_out: int = 256,
) -> DataFrame:
    """Return ``id, rank, match_id, distance`` for each vector's approximate ``n`` nearest matches.

    Distances are exact and self-matches are excluded. Duplicate vectors count as separate matches.
    """
    packed_vectors = materialize(
        vectors.groupBy("id").agg(
            F.collect_list("dim").alias("dims"),
            F.collect_list("value").alias("values"),
            fingerprint(),
        )
    )
    # Among duplicate vectors, only the n + 1 lowest ids can be matches, and only one can be a leader.
    candidates = materialize(
        top_n_per_group(packed_vectors, ["fingerprint"], ["id"], n + 1, "copy_no")
    )
    distinct_vectors = candidates.filter(F.col("copy_no") == 1)
    sample_key = F.shiftrightunsigned("fingerprint", 11) / 2**53
    n_distinct, min_sample_key = distinct_vectors.agg(
        F.count("*"), F.min(sample_key)
    ).first()
    n_levels = max(math.ceil(math.log(max(n_distinct, 1), fan_out)), 2)

    cell_probes = packed_vectors.select(
        "id", F.lit(0).cast("long").alias("match_id"), F.lit(1).alias("rank")
    )
    for level in range(1, n_levels):
        sample_fraction = max(n_distinct, 1) ** (level / n_levels - 1)
        leaders = distinct_vectors.filter(
            sample_key <= max(sample_fraction, min_sample_key or 0)
        )
        # Every cell contains at least its leader, so probing more than n cells yields n matches.
        beam_width = max(probes, n + 1)
        cell_probes = materialize(
            _top_n_matches(
                _search(packed_vectors, cell_probes, leaders, beam_width), beam_width
            )
        )
    matches = _search(packed_vectors, cell_probes, candidates, n + 1)
    return _top_n_matches(
        _symmetrize_matches(
            _top_n_matches(matches.filter(F.col("id") != F.col("match_id")), n)
        ),
        n,
    )


def _symmetrize_matches(matches: DataFrame) -> DataFrame:
    """Add the reverse of each match, which the approximate search may have missed."""
    both_directions = F.create_map("id", "match_id", "match_id", "id")
    symmetric_matches = matches.select(
        F.explode(both_directions).alias("id", "match_id"), "distance"
    )
    return symmetric_matches.groupBy("id", "match_id").agg(
        F.min("distance").alias("distance")
    )


def _top_n_matches(matches: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(matches, ["id"], ["distance", "match_id"], n)


def _search(
    queries: DataFrame, cell_probes: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Find each query vector's ``n`` nearest candidates in every cell it probes."""
    cell_assignments = cell_probes.filter(F.col("rank") == 1).select("id", "match_id")
    members = candidates.join(cell_assignments, "id")
    n_chunks = F.ceil(F.count("*") / CHUNK_SIZE).alias("n_pieces")
    chunk_counts = materialize(members.groupBy("match_id").agg(n_chunks))
    kernel_cols = "id", F.xxhash64("match_id", "piece").alias("cell"), "dims", "values"

    chunk_id = F.pmod(F.xxhash64("fingerprint"), F.col("n_pieces"))
    chunk_probes = explode_range(
        0, F.col("n_pieces") - 1, cell_probes.join(chunk_counts, "match_id"), "piece"
    )
    return apply_kernel_by_cell(
        chunk_probes.join(queries, "id").select(*kernel_cols),
        members.join(chunk_counts, "match_id")
        .withColumn("piece", chunk_id)
        .select(*kernel_cols),
        functools.partial(closest_vectors, n=n),
        "id long, match_id long, distance double",
    )
