"""Toxicity scoring with a classifier trained on positive and unlabelled examples (PU learning).

No negative labels are required. The risk on non-toxic text is estimated as the risk on unlabelled
text minus the contribution of its toxic fraction, and is constrained to be non-negative, as in
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.arrays import (
    Words,
    rebatch_by_bytes,
    is_alphanumeric,
    build_list_array,
    find_run_starts,
)
from tastemap.llm.tables import deduplicate_by_key
from tastemap.sources.workspace import materialize, spread

# Word prefixes of these lengths are also terms, so inflections and compounds share features.
STEM_BYTES = (5, 7)
# A feature is a term's count per DENSITY_WORDS words, capped at 1. The text length is smoothed by
# adding PADDING_WORDS.
DENSITY_WORDS, PADDING_WORDS = 50, 100

# Minimum log-likelihood ratio for selecting a term that is overrepresented in toxic text.
MIN_EVIDENCE = 6.0

TRAINING_STEPS = 400
LEARNING_RATE = 0.1
# Standard deviation of the Gaussian prior on each weight.
WEIGHT_SCALE = 10.0


class Classifier(NamedTuple):
    """A logistic regression model over selected term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class FeatureMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def chances(self, weights: np.ndarray, bias: float) -> np.ndarray:
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
            + bias
        )
        return 1 / (1 + np.exp(-margins.clip(-30, 30)))


def fit_classifier(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    seed: int = 0,
) -> Classifier:
    """Fit a classifier on ``docs`` (``doc_id, text``), given known toxic ids in ``positive_ids``.

    Documents are deduplicated by text, and a text is positive if any of its copies is. ``prior`` is
    the toxic fraction of distinct texts (see :func:`estimate_toxic_fraction`). Training uses a
    seeded sample of at most ``max_positives`` positive texts and ``max_unlabelled`` texts from the
    whole corpus. Feature selection runs in Spark, and only the sample's values for the selected
    terms are collected to the driver.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text. If
    there are no positive documents or no informative terms, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1.")
    sample = materialize(
        _sample_training_docs(docs, positive_ids, max_positives, max_unlabelled, seed)
    )
    counts = dict(sample.groupBy("is_positive").count().collect())
    terms = (
        _select_informative_terms(sample, counts[True], counts[False])
        if True in counts
        else np.zeros(0, int)
    )
    if not len(terms):
        prob = np.clip(prior, 1e-9, 1 - 1e-9)
        return Classifier(terms, np.zeros(0), float(np.log(prob / (1 - prob))))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            matrix = extract_features(batch["text"], terms)
            lengths = np.bincount(matrix.rows, minlength=matrix.n_rows)
            rows = batch.drop_columns("text")
            rows = rows.append_column(
                "columns", build_list_array(lengths, matrix.columns.astype("i4"))
            )
            yield rows.append_column(
                "values", build_list_array(lengths, matrix.values.astype("f4"))
            )

    schema = "doc_id long, is_positive boolean, columns array<int>, values array<float>"
    table = sample.mapInArrow(featurize, schema).toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    features = FeatureMatrix(
        len(table),
        np.repeat(np.arange(len(table)), pc.list_value_length(table["columns"])),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
    )
    return Classifier(
        terms, *train(features, table["is_positive"].to_numpy(), prior, len(terms))
    )


def estimate_toxic_fraction(docs: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of distinct texts with ``labels`` (``doc_id, toxic``), or 0."""
    labelled = _hash_texts(_texts(docs)).join(
        labels.select("doc_id", "toxic"), "doc_id"
    )
    text_labels = labelled.groupBy("digest").agg(F.max("toxic").alias("toxic"))
    return text_labels.agg(F.avg("toxic")).first()[0] or 0.0


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``doc_id, score`` per row, where ``score`` is the probability its full text is toxic.

    Scores depend only on the text. Null text is treated as empty and scores like text with no
    informative terms. Rows with null or duplicate ids are scored normally, other columns are
    ignored, and empty input produces empty output.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = extract_features(batch["text"], classifier.terms)
            scores = features.chances(classifier.weights, classifier.bias)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(score_partition, "doc_id long, score double")


def train(
    features: FeatureMatrix, is_positive: np.ndarray, prior: float, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam, minimising the non-negative PU risk under logistic loss."""
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    weight_decay = prior / is_positive.sum() / WEIGHT_SCALE**2
    params, first_moment, second_moment = np.zeros((3, n_terms + 1))
    for step in range(1, TRAINING_STEPS + 1):
        probs = features.chances(params[:-1], params[-1])
        if negative_weights @ -np.log1p(-probs) >= 0:
            margin_grads = positive_weights * (probs - 1) + negative_weights * probs
        else:
            # True risk cannot be negative, so the model is overfitting. Use gradient ascent.
            margin_grads = -negative_weights * probs
        term_grads = np.bincount(
            features.columns, features.values * margin_grads[features.rows], n_terms
        )
        gradient = np.append(
            term_grads + weight_decay * params[:-1], margin_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return params[:-1], float(params[-1])


def extract_features(texts: pa.Array, terms: np.ndarray) -> FeatureMatrix:
    rows, hashes = _hash_terms(texts)
    n_words = np.bincount(rows, minlength=len(texts)) / (1 + len(STEM_BYTES))
    columns = pc.index_in(hashes, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
    in_vocab = columns >= 0
    n_cols = max(len(terms), 1)
    cells, counts = np.unique(
        rows[in_vocab] * n_cols + columns[in_vocab], return_counts=True
    )
    density = counts * DENSITY_WORDS / (n_words[cells // n_cols] + PADDING_WORDS)
    return FeatureMatrix(
        len(texts), cells // n_cols, cells % n_cols, density.clip(max=1.0)
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and hash of each lowercased word and each of its stems."""
    words = Words.of(pc.utf8_lower(texts), is_alphanumeric)
    hashes = [words.hashes(), *(words.hashes(n) + n for n in STEM_BYTES)]
    return np.tile(words.rows, len(hashes)), pa.array(
        np.concatenate(hashes).view(np.int64)
    )


def _texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def _hash_texts(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", F.xxhash64("text").alias("digest"))


def _sample_training_docs(
    docs: DataFrame,
    positive_ids: DataFrame,
    max_positives: int,
    max_unlabelled: int,
    seed: int,
) -> DataFrame:
    """Sample ``doc_id, is_positive, text`` rows. A positive may also be sampled as unlabelled."""
    texts = _texts(docs)
    labels = (
        positive_ids.select("doc_id").distinct().withColumn("is_confirmed", F.lit(True))
    )
    grouped = _hash_texts(texts).join(labels, "doc_id", "left").groupBy("digest")
    deduped = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.count("is_confirmed").alias("n_marks")
    )
    ids = materialize(deduped.drop("digest"))

    def sample_ids(df: DataFrame, n: int, is_positive: bool) -> DataFrame:
        shuffled = df.select("doc_id").orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        return shuffled.limit(n).withColumn("is_positive", F.lit(is_positive))

    positives = ids.filter(F.col("n_marks") > 0)
    sampled = sample_ids(positives, max_positives, True).union(
        sample_ids(ids, max_unlabelled, False)
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = texts.join(F.broadcast(materialize(sampled)), "doc_id").repartition(
        n_partitions, "doc_id"
    )
    return examples.select("doc_id", "is_positive", "text")


def _select_informative_terms(
    sample: DataFrame, n_positives: int, n_unlabelled: int
) -> np.ndarray:
    """Select terms that are significantly more common in positive than in unlabelled documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, size=1 << 21):
            rows, hashes = _hash_terms(batch["text"])
            encoded = hashes.dictionary_encode()
            cells = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
            )
            terms, rows = np.divmod(cells[find_run_starts(cells)], len(batch))
            positive = batch["is_positive"].to_numpy(zero_copy_only=False)[rows]
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "positive": np.bincount(
                        terms[positive], minlength=len(encoded.dictionary)
                    ),
                    "unlabelled": np.bincount(
                        terms[~positive], minlength=len(encoded.dictionary)
                    ),
                }
            )

    def compute_llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    observed = F.sum("positive")
    expected = n_positives * (F.sum("unlabelled") + 0.5) / (n_unlabelled + 1)
    llr = compute_llr_term(observed, expected) + compute_llr_term(
        n_positives - observed, n_positives - expected
    )
    counts = sample.mapInArrow(
        count_doc_frequencies, "term long, positive long, unlabelled long"
    )
    scored = counts.groupBy("term").agg(
        F.when(observed > expected, llr).alias("evidence")
    )
    selected_terms = scored.filter(F.col("evidence") >= MIN_EVIDENCE).select("term")
    return np.sort(selected_terms.toArrow()["term"].to_numpy())
