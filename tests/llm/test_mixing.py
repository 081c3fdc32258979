import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.llm import mixing, queries, splitting_tree
from tastemap.sources.tables import create_small_table
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    odd_rows,
    generate_text,
    words,
)
from tests.support import rows


def allocate_budget(sizes, weights, budget):
    """Split the budget by weight, cap each source at twice its size and redistribute the excess."""
    targets, uncapped = {}, set(sizes)
    while True:
        share = (budget - sum(targets.values())) / sum(weights[s] for s in uncapped)
        capped = {s for s in uncapped if share * weights[s] > 2 * sizes[s]}
        if not capped:
            return targets | {s: share * weights[s] for s in uncapped}
        targets |= {s: 2 * sizes[s] for s in capped}
        uncapped -= capped


def test_hypergeometric_samples_match_pmf(spark):
    n_good, n_bad, n_draws = (F.lit(n).cast("long") for n in (7, 13, 9))
    samples = spark.range(20_000).select(
        splitting_tree.sample_hypergeometric(n_good, n_bad, n_draws, F.col("id"))
    )
    counts = Counter(row[0] for row in samples.collect())
    for x in range(8):
        probability = math.comb(7, x) * math.comb(13, 9 - x) / math.comb(20, 9)
        assert counts[x] / 20_000 == pytest.approx(probability, abs=0.01)


def test_assigns_each_slot_once_to_balanced_well_mixed_shards(spark):
    quotas = [(0, 3000), (1, 0), (2, 700), (3, 1)]
    table = create_small_table(spark, quotas, "source_no int, quota long")
    assignments = rows(
        splitting_tree.assign_slots_to_shards(table, n_shards=37, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (s, slot) for s, n in quotas for slot in range(n)
    ]
    assert sorted(Counter(shard for *_, shard in assignments).values()) == [
        100
    ] * 36 + [101]
    small_source_counts = Counter(
        shard for source, _, shard in assignments if source == 2
    )
    variance = (
        sum((small_source_counts[shard] - 700 / 37) ** 2 for shard in range(37)) / 36
    )
    assert 7 < variance < 28


def test_mixture_meets_source_targets_and_matches_report(spark):
    sources = ["web"] * 6 + ["Books", "zines", "éditions"]
    data = [
        (i, generate_text(i, 20 + i % 50), "xx", sources[i % 9]) for i in range(400)
    ]
    data += [*odd_rows(1000), (2000, "", "xx", "wordless")]
    docs = documents(spark, data)

    def build_mixture(df):
        return mixing.Mixture(df, mixing.cyclic_weights([3, 1, 2]), 1.5, 2, 200, 16)

    mixture = build_mixture(docs)
    report = {row.doc_id: row for row in mixture.report().collect()}
    assert {i: r.size for i, r in report.items()} == {
        i: len(words(row[1])) for i, row in deduplicate_by_id(data).items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in report.values():
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = dict(
        zip(["Books", "web", "wordless", "zines", "éditions", None], [3, 1, 2] * 2)
    )
    targets = allocate_budget(sizes, weights, 1.5 * sizes.total())
    for row in report.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 2 * row.size
    for source, target in targets.items():
        max_doc_size = max(row.size for row in report.values() if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2

    placements = [
        tuple(placement) for row in report.values() for placement in row.places
    ]
    shard_sizes = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (s, n) for s in sorted(shard_sizes) for n in range(shard_sizes[s])
    ]
    mixed_docs = mixture.documents()
    assert mixed_docs.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixed_docs.select("doc_id").collect())
    assert copy_counts == Counter({i: len(row.places) for i, row in report.items()})
    assert rows(build_mixture(docs.repartition(5)).placements) == rows(
        mixture.placements
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(
        spark, [(i, "one two", "xx", ["a", "b", None][i % 3]) for i in range(30)]
    )
    mixture = mixing.Mixture(docs, mixing.weights_by_name({"a": 1, None: 2}))
    assert rows(mixture.report().groupBy("source").sum("taken")) == [
        (None, 40),
        ("a", 20),
        ("b", 0),
    ]


def test_empty_input(spark):
    mixture = queries.standard_mixture(documents(spark, []))
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()
