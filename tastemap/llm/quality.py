"""Filter out documents that are too short, repetitive, or perplexity outliers for their language."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.arrays import (
    XXHASH_PRIMES,
    Words,
    rebatch_by_bytes,
    is_alphanumeric,
    hash_word_windows,
    hash_words,
)
from tastemap.llm.kneser_ney import KneserNeyModel
from tastemap.llm.tables import broadcast_if_small, deduplicate_by_key
from tastemap.sources.workspace import materialize, scratch_scope, spread

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MARKUP_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

# Log perplexity quartiles are estimated from a histogram with this many bins per nat.
BINS_PER_NAT = 100
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Prevents the accepted range from collapsing when most documents in a language are identical.
MIN_DEVIATION = 0.2
# Perplexity has higher variance below this word count, so shorter documents get wider bounds.
STABLE_WORD_COUNT = 200

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_terms",
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Count each row's words, word code points, markup symbols, duplicate lines and repeated words.

    A line is a duplicate if it is non-blank and equals an earlier line. A word is repeated if it is
    part of an 8-gram that occurs more than once in the text. ``n_terms`` counts alphanumeric runs,
    so padding a text with separators does not inflate it.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            rows, word_hashes = hash_words(batch["text"])
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            columns = [
                np.bincount(rows, minlength=len(batch)),
                *np.array([_compute_byte_metrics(text) for text in texts], np.int64).T,
                np.bincount(
                    rows[_flag_repeated_words(rows, word_hashes)], minlength=len(batch)
                ),
                np.bincount(
                    Words.of(batch["text"], is_alphanumeric).rows, minlength=len(batch)
                ),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], names=["doc_id", *METRIC_COLUMNS]
            )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRIC_COLUMNS))
    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        compute_batch_metrics, schema
    )


def _compute_byte_metrics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, NON_WORD_BYTES)),
        len(text) - len(text.translate(None, MARKUP_SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _flag_repeated_words(rows: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    starts, ngram_hashes = hash_word_windows(rows, word_hashes, REPEAT_WINDOW)
    ngram_hashes += rows[starts].astype(np.uint64) * XXHASH_PRIMES[1]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    ]
    is_repeated = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def compute_language_stats(scored: DataFrame) -> DataFrame:
    """Compute the ``median`` and robust standard ``deviation`` of ``log_perplexity`` per ``lang``.

    The deviation is estimated from the interquartile range, so outliers barely widen the resulting
    bounds, and a clean corpus does not lose a fixed fraction of its documents.
    """
    bin_no = F.round(F.col("log_perplexity") * BINS_PER_NAT).alias("bin_no")
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("bin_no")) / F.sum("count").over(
        lang_window
    )
    histogram = scored.groupBy("lang", bin_no).count().withColumn("share", cdf)

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("share") >= q, F.col("bin_no"))) / BINS_PER_NAT

    stddev = (quantile(0.75) - quantile(0.25)) / NORMAL_IQR
    return histogram.groupBy("lang").agg(
        quantile(0.5).alias("median"),
        F.greatest(stddev, F.lit(MIN_DEVIATION)).alias("deviation"),
    )


def evaluate_quality(
    docs: DataFrame, model: KneserNeyModel | None = None, max_deviations: float = 3.5
) -> DataFrame:
    """Compute text metrics, perplexity, bounds and quality flags for ``doc_id, text, lang`` rows.

    ``base_failed`` flags documents with fewer than 20 words or over 30% repeated words. The rest
    determine their language's bounds and are marked ``kept`` if their per-term perplexity falls
    within them. Gibberish and menus score above the bounds, and formulaic text below. If no
    ``model`` is given, one is fitted on all ``docs``.

    Null texts are treated as empty and fail. Null languages form their own group. Rows with a null
    id are dropped, and duplicate ids resolve to the text that sorts last. Texts are not truncated,
    identical documents get identical results, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    texts = deduplicate_by_key(
        docs.select("doc_id", "text", "lang"), "doc_id", "text", "lang"
    )
    return _apply_quality_rules(texts, model, max_deviations)


def drop_low_quality(
    docs: DataFrame, model: KneserNeyModel | None = None, max_deviations: float = 3.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text", "lang")
    with scratch_scope(docs.sparkSession) as persist:
        rejected = persist(
            _apply_quality_rules(docs, model, max_deviations)
            .filter("NOT kept")
            .select("doc_id")
        )
    return docs.join(
        broadcast_if_small(rejected), docs.doc_id == rejected.doc_id, "left_anti"
    )


def _apply_quality_rules(
    texts: DataFrame, model: KneserNeyModel | None, max_deviations: float
) -> DataFrame:
    model = model or KneserNeyModel.fit(texts)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored = materialize(
        compute_text_metrics(texts)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .join(model.score(texts), "doc_id")
        .join(texts.select("doc_id", "lang"), "doc_id")
        .withColumn("log_perplexity", F.col("log_loss") / (F.col("n_terms") + 1))
    )
    lang_stats = materialize(
        compute_language_stats(scored.filter(~F.col("base_failed")))
    )
    joined = scored.join(
        broadcast_if_small(lang_stats), scored.lang.eqNullSafe(lang_stats.lang), "left"
    )
    length_factor = F.sqrt(
        F.greatest(STABLE_WORD_COUNT / (F.col("n_words") + 1), F.lit(1.0))
    )
    tolerance = max_deviations * F.col("deviation") * length_factor
    within_bounds = F.abs(F.col("log_perplexity") - F.col("median")) <= tolerance
    return joined.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & within_bounds).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(F.col("median") - tolerance).alias("lower"),
        F.exp(F.col("median") + tolerance).alias("upper"),
    )
