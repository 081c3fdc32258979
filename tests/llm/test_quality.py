import math
import random
from collections import Counter, defaultdict

import pytest

from tastemap.llm import quality
from tastemap.llm.kneser_ney import KneserNeyModel
from tests.llm.corpus import (
    SYLLABLES,
    deduplicate_by_id,
    documents,
    odd_rows,
    generate_text,
    words,
)
from tests.support import rows


def ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(counts):
    """Build a reference interpolated modified Kneser-Ney probability function from n-gram counts."""
    if not counts or b"" in counts:
        return lambda ngram: 1 / 256
    lower_order = reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
    count_of_counts = Counter(counts.values())
    discounts = [0]
    contexts = defaultdict(list)
    for n in (1, 2, 3):
        ratio = count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1)
        d = (
            count_of_counts[n]
            and n - (n + 1) * ratio * count_of_counts[n + 1] / count_of_counts[n]
        )
        discounts.append(d if 0 < d < n else n / 2)
    for ngram, n in counts.items():
        contexts[ngram[:-1]].append(n)

    def compute_probability(ngram):
        if not (context_counts := contexts[ngram[:-1]]):
            return lower_order(ngram[1:])
        backoff_mass = sum(discounts[min(n, 3)] for n in context_counts)
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted_count + backoff_mass * lower_order(ngram[1:])) / sum(
            context_counts
        )

    return compute_probability


def test_lookup_and_join_scoring_match_reference_log_loss(spark):
    train_rows = [
        (i, generate_text(i, 5 + i), ["xx", None][i % 2]) for i in range(24)
    ] + [(30, None, "xx")]
    eval_rows = [
        *train_rows,
        (40, "quite unseen bytes €", "xx"),
        (41, "ka lo", "unseen"),
    ]
    reference_models = {
        lang: reference_kneser_ney(
            Counter(g for _, t, l in train_rows if l == lang for g in ngrams(t, 4))
        )
        for lang in ("xx", None, "unseen")
    }
    assert sum(
        reference_models["xx"](b" ka" + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    expected = [
        -sum(math.log(reference_models[l](g)) for g in ngrams(t, 4))
        for _, t, l in eval_rows
    ]

    model = KneserNeyModel.fit(documents(spark, train_rows), order=4)
    keys = [key for _, keys in rows(model.arrays, "shard", "keys") for key in keys]
    assert keys == sorted(set(keys))
    for limit in (len(keys), len(keys) // 2, 0):
        losses = rows(
            model.score(documents(spark, eval_rows), limit), "doc_id", "log_loss"
        )
        assert [loss for _, loss in losses] == pytest.approx(expected, abs=1e-3)


def test_large_model_joins_only_rare_ngrams(spark, monkeypatch):
    docs = documents(spark, [(i, generate_text(i, 200)) for i in range(40)])
    model = KneserNeyModel.fit(docs)
    n_entries = sum(len(keys) for (keys,) in rows(model.arrays, "keys"))
    joined_counts = []

    def record_joined_ngram_count(df):
        joined_counts.append(df.filter("gram IS NOT NULL").count())
        return df

    monkeypatch.setattr(
        "tastemap.llm.kneser_ney.materialize", record_joined_ngram_count
    )
    for limit in (0, n_entries * 3 // 4, n_entries):
        model.score(docs, limit)
    n_total, n_rare = joined_counts
    assert 0 < n_rare < n_total / 4


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \nx\r",
        "𝄞\xa0é #<|> $",
        generate_text(1, 9),
        generate_text(1, 9),
    ]
    texts.append(
        f"{generate_text(2, 12)} {generate_text(3, 30)}\n{generate_text(2, 12)}"
    )
    input_rows = [*enumerate(texts), *deduplicate_by_id(odd_rows(100)).values()]
    expected = sorted((row[0], *compute_quality_metrics(row[1])) for row in input_rows)
    metrics = quality.compute_text_metrics(documents(spark, input_rows))
    assert rows(metrics.drop("n_terms")) == expected
    assert rows(metrics.filter("doc_id = 3"), "n_words", "n_terms") == [(3, 1)]


def test_applies_upper_and_lower_perplexity_bounds_per_language(spark):
    rng = random.Random(0)

    def generate_gibberish():
        return " ".join(
            "".join(rng.choices("bcdfghjqwxy0123", k=9)) for _ in range(250)
        )

    menu_text = " | ".join(
        word for word in words(generate_text(900, 500)) if len(word) > 4
    )
    low_perplexity_text = " ".join(rng.choices(SYLLABLES, k=250))
    input_rows = [(i, generate_text(i, 150 + 2 * i)) for i in range(80)]
    input_rows += [(200 + i, generate_gibberish(), "noisy") for i in range(9)]
    input_rows += [
        (300, generate_gibberish()),
        (301, low_perplexity_text),
        (302, generate_text(5, 19)),
        (303, generate_text(6, 30) * 3),
    ]
    input_rows += [(304, menu_text)]
    docs = documents(spark, input_rows + odd_rows(1000))
    model = KneserNeyModel.fit(docs)

    results = {
        row.doc_id: row for row in quality.evaluate_quality(docs, model).collect()
    }
    assert results.keys() == deduplicate_by_id(input_rows + odd_rows(1000)).keys()
    assert {i for i, row in results.items() if row.base_failed} == {
        302,
        303,
        1000,
        1001,
        1002,
    }
    outlier_ids = {i for i, row in results.items() if not (row.kept or row.base_failed)}
    assert outlier_ids == {300, 301, 304}
    assert results[300].perplexity > results[300].upper
    assert results[301].perplexity < results[301].lower

    filtered = quality.drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id") == sorted(
        (i,) for i, row in results.items() if row.kept
    )


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()
