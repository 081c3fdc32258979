"""An interpolated modified Kneser-Ney language model per language (Chen and Goodman, 1998).

Tokens are UTF-8 bytes. This needs no word segmentation, so every script is treated alike, and a
byte-level model does not memorise its training documents, so a corpus can be scored by a model
trained on it. Each n-gram is packed into a long, with its last byte in the lowest bits.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.joins import prepare_skew_join
from tastemap.llm.arrays import (
    rebatch_by_bytes,
    flatten_with_markers,
    sliding_uint64,
    release_memory,
    find_run_starts,
    xxhash64,
)
from tastemap.sources.workspace import materialize, spread

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
N_SYMBOLS = 256
# An n-gram and its row index within the batch are packed into the same long.
MAX_ORDER, ROW_BITS = 6, 16
BLOCK_BYTES = 1 << 21
MAX_PENDING_COUNTS = 1_000_000

ENTRIES_PER_ARRAY = 1 << 14
# 12 bytes each, so 48 MB per Python worker. Larger models look up their rarer entries with a join.
MAX_BROADCAST_ENTRIES = 4_000_000

# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each row covers n_tokens of a document and holds either their log loss or an unresolved n-gram.
PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, log_loss double, language long, gram long"
)


class KneserNeyModel:
    """A Kneser-Ney model stored as ``shard, keys, values, tiers``, with arrays sorted by hash key.

    An n-gram's value is its discounted probability given its context, and a context's value is its
    backoff weight. An entry's tier is the integer log2 of its frequency. The model is not pruned.
    ``arrays`` can be saved as Parquet and passed back to the constructor.
    """

    def __init__(self, arrays: DataFrame, order: int):
        self.arrays = arrays
        self.order = order

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> "KneserNeyModel":
        """Fit a model per ``lang`` on all n-grams in ``text``. Null counts as its own language."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        counts = materialize(
            _with_lower_orders(materialize(_count_ngrams(docs, order)), order)
        )
        # There are no more contexts than n-grams, so twice the n-gram count bounds the model size.
        shard_bits = max(2 * counts.count() // ENTRIES_PER_ARRAY, 1).bit_length()
        entries = _entries(counts).withColumn(
            "shard", F.shiftright("key", 64 - shard_bits)
        )
        return cls(materialize(_pack_model_entries(entries)), order)

    def score(
        self, docs: DataFrame, broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, log_loss`` (in nats) per full text, including its end token.

        Up to ``broadcast_entries`` of the most frequent entries are broadcast and looked up by
        binary search. Only n-grams that need a rarer entry go through a join, so most of the text
        is never shuffled, regardless of model size. The limit does not affect the results.

        Document ids must be unique. Unseen languages get a uniform distribution over bytes.
        """
        frequent_arrays, is_full_model = self._most_frequent(broadcast_entries)
        partial_scores = self._looked_up(
            _key_by_language(docs, F.col("doc_id").cast("long")),
            frequent_arrays,
            is_full_model,
        )
        scores = (
            partial_scores
            if is_full_model
            else self._completed(materialize(partial_scores))
        )
        return scores.select(
            "doc_id", "n_tokens", F.round("log_loss", 4).alias("log_loss")
        )

    def _listed(self) -> DataFrame:
        entries = F.inline(F.arrays_zip("keys", "values", "tiers"))
        return self.arrays.select("shard", entries).toDF(
            "shard", "key", "value", "tier"
        )

    def _most_frequent(self, limit: int) -> tuple[DataFrame, bool]:
        """Return the arrays of the top tiers within ``limit``, and whether the full model fits."""
        if (self.arrays.agg(F.sum(F.size("tiers"))).first()[0] or 0) <= limit:
            return self.arrays, True
        tiers, sizes = zip(
            *sorted(self._listed().groupBy("tier").count().collect(), reverse=True)
        )
        cutoff_tier = tiers[np.cumsum(sizes).searchsorted(limit, side="right")]
        return (
            _pack_model_entries(self._listed().filter(F.col("tier") > cutoff_tier)),
            False,
        )

    def _looked_up(
        self, texts: DataFrame, frequent_arrays: DataFrame, is_full_model: bool
    ) -> DataFrame:
        """Score by broadcast lookup, emitting a row per document and per unresolved n-gram."""
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            _concatenate_shards(frequent_arrays)
        )
        release_memory()
        order = self.order

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            n_tokens = np.zeros(len(batch), np.int64)
            loss = np.zeros(len(batch))
            for language, ngrams, row_indices in _iter_sorted_ngrams(batch, order):
                run_starts = find_run_starts(ngrams)
                probs = _compute_probabilities(
                    *broadcast_model.value,
                    is_full_model,
                    language,
                    ngrams[run_starts],
                    order,
                )
                token_losses = np.repeat(
                    -np.log(probs), np.diff(run_starts, append=len(ngrams))
                )
                if np.isnan(probs).any():
                    unresolved = np.isnan(token_losses)
                    yield _build_unresolved_scores(
                        batch["doc_id"],
                        language,
                        ngrams[unresolved],
                        row_indices[unresolved],
                    )
                    row_indices = row_indices[~unresolved]
                    token_losses = token_losses[~unresolved]
                loss += np.bincount(row_indices, token_losses, len(batch))
                n_tokens += np.bincount(row_indices, minlength=len(batch))
            yield _build_partial_scores(
                batch["doc_id"], n_tokens, loss, *[pa.nulls(len(batch), pa.int64())] * 2
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, size=BLOCK_BYTES):
                yield from score_batch(batch)

        return texts.mapInArrow(score_partition, PARTIAL_SCORE_SCHEMA)

    def _completed(self, partial_scores: DataFrame) -> DataFrame:
        """Join distinct unresolved n-grams to the model and sum the partial scores per document."""
        keys = []
        for n in range(1, self.order + 1):
            ngram = _last_bytes(F.col("gram"), n)
            keys += [
                _ngram_key(F.lit(n), ngram),
                _ngram_key(F.lit(-n), F.shiftright(ngram, 8)),
            ]
        unresolved = partial_scores.filter(F.col("gram").isNotNull())
        distinct_ngrams = unresolved.select("language", "gram").distinct()
        join_keys = distinct_ngrams.select(
            "*", F.posexplode(F.array(*keys)).alias("place", "key")
        )

        def get_value(position: int, default: float) -> Column:
            value = F.max(
                F.when(F.col("place") == position, F.col("value").cast("double"))
            )
            return F.coalesce(value, F.lit(default))

        prob = F.lit(1 / N_SYMBOLS)
        for position in range(0, 2 * self.order, 2):
            prob = get_value(position, 0.0) + get_value(position + 1, 1.0) * prob
        joined = join_keys.join(self._listed(), "key", "left")
        losses = joined.groupBy("language", "gram").agg((-F.log(prob)).alias("loss"))
        return (
            unresolved.join(prepare_skew_join(losses), ["language", "gram"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") * F.col("loss")).alias("log_loss"),
            )
            .union(
                partial_scores.filter(F.col("gram").isNull()).select(
                    "doc_id", "n_tokens", "log_loss"
                )
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"), F.sum("log_loss").alias("log_loss")
            )
        )


def _pack_model_entries(entries: DataFrame) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list(F.struct("key", "value", "tier")))
    shards = entries.groupBy("shard").agg(sorted_entries.alias("entries"))
    arrays = shards.select("shard", "entries.key", "entries.value", "entries.tier")
    return arrays.toDF("shard", "keys", "values", "tiers")


def _build_partial_scores(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*columns], ["doc_id", "n_tokens", "log_loss", "language", "gram"]
    )


def _build_unresolved_scores(
    doc_ids: pa.Array, language: int, ngrams: np.ndarray, row_indices: np.ndarray
) -> pa.RecordBatch:
    run_starts = find_run_starts(ngrams, row_indices)
    *key_columns, n_tokens = _build_count_batch(language, ngrams, run_starts).columns
    return _build_partial_scores(
        doc_ids.take(row_indices[run_starts]),
        n_tokens,
        pa.nulls(len(run_starts), pa.float64()),
        *key_columns,
    )


def _concatenate_shards(arrays: DataFrame) -> list[np.ndarray]:
    shards = arrays.drop("tiers").toArrow()
    shard_order = np.argsort(shards["shard"].to_numpy())
    return [
        np.concatenate(
            [shards[name][row].values.to_numpy() for row in shard_order] or [[]]
        )
        for name in ("keys", "values")
    ]


def _key_by_language(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return spread(
        docs.select(F.xxhash64("lang").alias("language"), "text", *extra_columns)
    )


def _iter_sorted_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[tuple]:
    """Yield ``(language, sorted n-grams, row indices)`` for each language and block of text."""
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages == language)
        padding = bytes([START] * (order - 1))
        data, offsets = flatten_with_markers(
            batch["text"].take(row_indices), padding, bytes([END])
        )
        windows = sliding_uint64(data, ">")[: len(data) - order + 1]
        for start in range(0, len(windows), BLOCK_BYTES):
            end = min(start + BLOCK_BYTES, len(windows))
            packed = windows[start:end] >> (64 - 8 * order)
            packed <<= ROW_BITS
            packed |= np.repeat(
                row_indices.astype(np.uint16), np.diff(offsets.clip(start, end))
            )
            packed = packed[data[start + order - 1 : end + order - 1] != START]
            packed.sort()
            yield language, (packed >> ROW_BITS).view(np.int64), packed.astype(
                np.uint16
            )


def _build_count_batch(
    language: int, ngrams: np.ndarray, run_starts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "language": np.full(len(run_starts), language),
            "gram": ngrams[run_starts],
            "n": np.diff(run_starts, append=len(ngrams)),
        }
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, pre-aggregating within each partition."""

    def merge_counts(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(pending).group_by(
            ["language", "gram"], use_threads=False
        )
        return (
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in rebatch_by_bytes(batches, size=BLOCK_BYTES):
            for language, ngrams, _ in _iter_sorted_ngrams(batch, order):
                if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
                pending.append(
                    _build_count_batch(language, ngrams, find_run_starts(ngrams))
                )
        if pending:
            yield from merge_counts(pending)
        pending.clear()
        release_memory()

    partial_counts = _key_by_language(docs).mapInArrow(
        count_partition, "language long, gram long, n long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation count ``n`` and raw frequency ``uses``."""
    counts_by_order = [counts.withColumns({"uses": F.col("n"), "order": F.lit(order)})]
    for n in range(order - 1, 0, -1):
        higher_order = counts.groupBy(
            "language", _last_bytes(F.col("gram"), n + 1).alias("gram")
        )
        counts_by_order.append(
            higher_order.agg(F.sum("n").alias("uses"))
            .groupBy("language", _last_bytes(F.col("gram"), n).alias("gram"))
            .agg(
                F.count("*").alias("n"),
                F.sum("uses").alias("uses"),
                F.lit(n).alias("order"),
            )
        )
    return functools.reduce(DataFrame.unionByName, counts_by_order)


def _entries(counts: DataFrame) -> DataFrame:
    """Compute the ``key, value, tier`` model entry for every n-gram and context."""
    count_of_counts = {n: F.count_if(F.col("n") == n) for n in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(n: int, fallback: float) -> Column:
        value = n - (n + 1) * ratio * F.try_divide(
            count_of_counts[n + 1], count_of_counts[n]
        )
        return F.when((value > 0) & (value < n), value).otherwise(fallback)

    estimates = F.array(
        *(estimate_discount(n, value) for n, value in enumerate(FALLBACK_DISCOUNTS, 1))
    )
    discounts = counts.groupBy("language", "order").agg(estimates.alias("discounts"))
    discount = F.get("discounts", F.least(F.col("n"), F.lit(3)).cast("int") - 1)
    ngram_stats = counts.join(materialize(discounts), ["language", "order"]).select(
        *counts.columns,
        F.shiftright("gram", 8).alias("context"),
        discount.alias("discount"),
    )
    # Window partitions stay small: a context has at most 256 n-grams, however frequent it is.
    context_window = Window.partitionBy("language", "order", "context").orderBy("gram")
    full_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ngram_stats = ngram_stats.withColumns(
        {
            "total": F.sum("n").over(full_window),
            "freed": F.sum("discount").over(full_window),
            "all_uses": F.sum("uses").over(full_window),
            "is_first": F.row_number().over(context_window) == 1,
        }
    )

    def build_entry(key: Column, mass: Column, frequency_col: str) -> Column:
        value = (mass / F.col("total")).cast("float")
        tier = F.log2(frequency_col).cast("byte")
        return F.struct(key.alias("key"), value.alias("value"), tier.alias("tier"))

    ngram_entry = build_entry(
        _ngram_key(F.col("order"), F.col("gram")),
        F.col("n") - F.col("discount"),
        "uses",
    )
    backoff_entry = build_entry(
        _ngram_key(-F.col("order"), F.col("context")), F.col("freed"), "all_uses"
    )
    entries = F.array(ngram_entry, F.when(F.col("is_first"), backoff_entry))
    return ngram_stats.select(F.inline(F.array_compact(entries)))


def _last_bytes(ngram: Column, n: int) -> Column:
    return ngram.bitwiseAND(N_SYMBOLS**n - 1)


def _ngram_key(signed_order: Column, ngram: Column) -> Column:
    """Build the hash key. ``signed_order`` is the order for an n-gram, negated for a context."""
    return F.xxhash64("language", signed_order.cast("long"), ngram)


def _compute_probabilities(
    keys: np.ndarray,
    values: np.ndarray,
    is_full_model: bool,
    language: int,
    ngrams: np.ndarray,
    order: int,
) -> np.ndarray:
    """Return the probability of each n-gram's last byte given the preceding bytes.

    If the arrays hold only part of the model, the result is NaN where an entry is missing.
    """

    def lookup(
        signed_order: int, query_ngrams: np.ndarray, default: float
    ) -> np.ndarray:
        default = default if is_full_model else np.nan
        if not len(keys):
            return np.full(len(query_ngrams), default)
        query_keys = xxhash64(
            np.array([language]), np.array([signed_order]), query_ngrams
        )
        # Search in ascending key order to traverse the array once and avoid cache misses.
        sort_order = np.argsort(query_keys)
        indices = np.empty(len(query_keys), np.intp)
        indices[sort_order] = np.searchsorted(keys, query_keys[sort_order]).clip(
            max=len(keys) - 1
        )
        return np.where(keys[indices] == query_keys, values[indices], default).astype(
            float
        )

    lower_order_probs = 1 / N_SYMBOLS
    if order > 1:
        suffixes, inverse = np.unique(
            ngrams & (N_SYMBOLS ** (order - 1) - 1), return_inverse=True
        )
        lower_order_probs = _compute_probabilities(
            keys, values, is_full_model, language, suffixes, order - 1
        )[inverse]
    return (
        lookup(order, ngrams, 0.0)
        + lookup(-order, ngrams >> 8, 1.0) * lower_order_probs
    )
