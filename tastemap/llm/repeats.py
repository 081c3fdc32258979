"""Exact substring deduplication of a corpus using a partitioned suffix array.

Two suffixes match only if their first 200 bytes are equal, so the suffix array can be built in
independent partitions:

1. A suffix's *anchor* (minimizer) is the substring with the lowest hash in those bytes. Matching
   suffixes have the same anchor. Consecutive suffixes usually share one too, so they are shuffled
   as a single *segment* of text rather than individually.
2. A segment whose anchor occurs only once has no repeats and is filtered out. Identical segments,
   detected by a 128-bit fingerprint, are marked as repeats and deduplicated before sorting.
3. Spark partitions the segments by anchor. Each task sorts their suffixes with the
   difference-cover algorithm and compares adjacent prefixes, byte for byte.
4. A skewed anchor with too much text for one task is split again using longer anchors, up to the
   full substring length.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.joins import prepare_skew_join
from tastemap.llm.arrays import (
    XXHASH_PRIMES,
    rebatch_by_bytes,
    flatten_bytes,
    sliding_uint64,
    find_run_starts,
)
from tastemap.llm.suffix_array import sorted_substrings
from tastemap.llm.tables import broadcast_if_small, deduplicate_by_key
from tastemap.sources.workspace import materialize, scratch_scope, spread

# Anchors are selected in batches that fit the CPU cache. Sorting uses somewhat larger batches.
ANCHOR_BATCH_SIZE = 1 << 15
SORT_BATCH_SIZE = 1 << 16
POSITION_BITS = 24

SEGMENT_SCHEMA = (
    "doc_id long, start long, end long, anchor long, digest long, n_anchors long"
)


def find_repeated_spans(
    docs: DataFrame, length: int = 200, group_bytes: int = 1 << 21
) -> DataFrame:
    """Return ``doc_id, start, end`` for the maximal byte ranges covered by repeated substrings.

    A substring of ``length`` UTF-8 bytes is repeated if it also starts at any other position in
    any document, including overlapping occurrences. No task sorts more than ``group_bytes`` for
    a single anchor.
    """
    return _compute_spans(_texts_as_binary(docs), length, group_bytes)


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, group_bytes: int = 1 << 21
) -> DataFrame:
    """Remove the spans identified by :func:`find_repeated_spans` from each document.

    Returns ``doc_id``, the original size ``n_bytes``, the removed ``spans`` and the remaining bytes
    ``kept``. Every occurrence is removed, including the first, so exact duplicates become empty.
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with a null
    id are dropped, and duplicate ids keep the lexicographically greatest text. Texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    binary_docs = _texts_as_binary(docs)
    spans = materialize(_compute_spans(binary_docs, length, group_bytes))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "body"):
            cleaned = []
            for body, doc_spans in zip(
                batch["body"].to_pylist(), batch["spans"].to_pylist()
            ):
                starts = [0, *(span["end"] for span in doc_spans)]
                ends = [*(span["start"] for span in doc_spans), len(body)]
                cleaned.append(
                    b"".join(body[start:end] for start, end in zip(starts, ends))
                )
            yield batch.drop_columns("body").append_column(
                "kept", pa.array(cleaned, pa.binary())
            )

    docs_with_spans = binary_docs.join(
        _group_spans_by_document(spans), "doc_id", "left"
    ).select(
        "doc_id",
        F.length("body").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        "body",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return docs_with_spans.mapInArrow(remove_spans, schema)


def _texts_as_binary(docs: DataFrame) -> DataFrame:
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    return texts.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect materialized spans into a sorted array per document, for joining to the texts."""
    span_struct = F.struct(*(name for name in spans.columns if name != "doc_id"))
    grouped = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    )
    return broadcast_if_small(grouped, spans.count())


def _compute_spans(binary_docs: DataFrame, length: int, group_bytes: int) -> DataFrame:
    if length < 1:
        raise ValueError("The length must be at least 1.")
    span_dfs = []
    texts = spread(binary_docs).withColumn("start", F.lit(0).cast("long"))
    anchor_bytes = 1 << (max(length // 3, 1).bit_length() - 1)
    while True:
        segments = _filter_shared_anchors(
            _split_into_segments(texts, length, anchor_bytes)
        )
        distinct_segments = materialize(
            segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("n_copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("doc_id", "start", "end", "n_anchors")
                ),
            )
        )
        duplicates = distinct_segments.filter(F.col("n_copies") > 1)
        span_dfs.append(segments.join(duplicates, ["anchor", "digest"], "left_semi"))

        unresolved = materialize(
            _select_unresolved_segments(distinct_segments, group_bytes)
        )
        skewed = unresolved.filter("is_crowded")
        span_dfs.append(
            _sort_and_compare(
                _extract_segment_bytes(
                    binary_docs, unresolved.filter("NOT is_crowded")
                ),
                length,
            )
        )
        if skewed.isEmpty():
            break
        texts = _extract_segment_bytes(binary_docs, skewed)
        anchor_bytes = length - (length - anchor_bytes) // 8
    span_bounds = (df.select("doc_id", "start", "end") for df in span_dfs)
    return _merge_spans(functools.reduce(DataFrame.union, span_bounds))


def _anchor_hashes(data: np.ndarray, anchor_bytes: int) -> np.ndarray:
    """Hash every sliding window of ``anchor_bytes`` bytes by repeatedly doubling its width."""
    width = min(anchor_bytes, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] << (64 - 8 * width)
    while True:
        hashes *= XXHASH_PRIMES[0]
        hashes ^= hashes >> 32
        if width == anchor_bytes:
            return hashes * XXHASH_PRIMES[1]
        step = min(width, anchor_bytes - width)
        hashes = hashes[:-step] * XXHASH_PRIMES[2] + hashes[step:]
        width += step


def _select_anchors(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate hashes and the anchor position of each sufficiently long suffix."""
    hashes = _anchor_hashes(data, anchor_bytes)
    minima = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width, n_candidates = 1, length - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return hashes.view(np.int64), (minima & (1 << POSITION_BITS) - 1).view(np.int64)


def _split_into_segments(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Split texts into runs of suffixes that share an anchor, found at ``n_anchors`` positions."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        data, offsets = flatten_bytes(batch["body"])
        n_suffixes = len(data) - length + 1
        if np.diff(offsets).max() < length:
            return None
        # Runs also end at text boundaries and where fewer than `length` bytes remain.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.maximum(offsets - length + 1, 0)] = True
        runs = []
        for base in range(0, n_suffixes, ANCHOR_BATCH_SIZE):
            hashes, positions = _select_anchors(
                data[base : base + ANCHOR_BATCH_SIZE + length], *sizes
            )
            is_run_start = np.append(base == 0, positions[1:] != positions[:-1])
            is_run_start[1:] |= is_boundary[base + 1 : base + len(positions)]
            runs.append(
                (base + np.flatnonzero(is_run_start), hashes[positions[is_run_start]])
            )
        starts, anchors = map(np.concatenate, zip(*runs))

        rows = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + length <= offsets[rows + 1]
        # Periodic text repeats the same anchor. Merge those runs, up to a bounded size.
        merge_keys = (
            (starts - offsets[rows]) // ANCHOR_BATCH_SIZE
            if anchor_bytes < length
            else starts
        )
        run_starts = find_run_starts(anchors, rows, in_bounds, merge_keys)
        ends = np.append(starts[run_starts[1:]], n_suffixes) + length - 1
        n_anchors = np.diff(run_starts, append=len(starts))
        ends, n_anchors, run_starts = (
            column[in_bounds[run_starts]] for column in (ends, n_anchors, run_starts)
        )
        starts = starts[run_starts]
        rows = rows[run_starts]

        raw = data.tobytes()
        segment_bytes = map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64, len(starts)
        )
        shift = batch["start"].to_numpy()[rows] - offsets[rows]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts + shift,
                "end": ends + shift,
                "anchor": anchors[run_starts],
                "digest": digests.view(np.int64),
                "n_anchors": n_anchors,
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for batch in map(split_batch, rebatch_by_bytes(batches, "body"))
            if batch is not None
        )

    sizes = length, anchor_bytes
    return texts.select("doc_id", "start", "body").mapInArrow(
        split_partition, SEGMENT_SCHEMA
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    with scratch_scope(segments.sparkSession) as persist_result:
        segments = materialize(segments)
        anchor_counts = segments.groupBy("anchor").agg(F.sum("n_anchors").alias("n"))
        shared = prepare_skew_join(
            anchor_counts.filter(F.col("n") > 1).select("anchor")
        )
        return persist_result(
            segments.join(shared.hint("shuffle_hash"), "anchor", "left_semi")
        )


def _select_unresolved_segments(
    distinct_segments: DataFrame, group_bytes: int
) -> DataFrame:
    """Return the distinct segments of anchors that still need suffix sorting to find repeats."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        ((F.sum("n_anchors") > 1) & (F.min("n_copies") == 1)).alias("is_open"),
        (F.sum(F.col("end") - F.col("start")) > group_bytes).alias("is_crowded"),
    )
    joined = distinct_segments.join(
        prepare_skew_join(anchor_stats.filter("is_open")), "anchor"
    )
    return joined.select("doc_id", "start", "end", "anchor", "is_crowded")


def _extract_segment_bytes(binary_docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return ``doc_id, start, anchor, body``, where ``body`` holds each segment's bytes."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "body"):
            texts = batch["body"].to_pylist()
            rows = np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
            )
            starts, ends, anchors = batch["spans"].flatten().flatten()
            spans = zip(
                rows.tolist(), starts.to_numpy().tolist(), ends.to_numpy().tolist()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "anchor": anchors,
                    "body": pa.array(
                        [texts[row][a:b] for row, a, b in spans], pa.binary()
                    ),
                }
            )

    joined = binary_docs.join(
        _group_spans_by_document(segments.drop("is_crowded")), "doc_id"
    )
    return joined.mapInArrow(
        slice_segments, "doc_id long, start long, anchor long, body binary"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_bytes(batches, "body", SORT_BATCH_SIZE):
        last_run_start = find_run_starts(batch["anchor"].to_numpy())[-1]
        if last_run_start or (
            pending and pending[-1]["anchor"][-1] != batch["anchor"][0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def _sort_and_compare(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans by comparing adjacent entries in each partition of the suffix array."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            data, offsets = flatten_bytes(batch["body"])
            suffixes, equals_previous = sorted_substrings(data, offsets, length)
            is_repeated = np.zeros(len(data), bool)
            is_repeated[suffixes[equals_previous | np.roll(equals_previous, -1)]] = True
            positions = np.flatnonzero(is_repeated)
            rows = np.searchsorted(offsets, positions, side="right") - 1
            run_starts = find_run_starts(positions - np.arange(len(positions)), rows)
            run_lengths = np.diff(run_starts, append=len(positions))
            rows = rows[run_starts]
            starts = (
                positions[run_starts] - offsets[rows] + batch["start"].to_numpy()[rows]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "end": starts + run_lengths + length - 1,
                }
            )

    # Sorting costs far more per byte than Spark assumes when it coalesces partitions.
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return partitioned.mapInArrow(find_repeats, "doc_id long, start long, end long")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("span_no", F.count_if("opens").over(doc_window))
    grouped = numbered.groupBy("doc_id", "span_no")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "span_no"
    )
