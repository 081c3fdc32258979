import itertools
import random

import pyarrow.parquet as pq

from tastemap.llm import near_duplicates, queries
from tastemap.llm.components import connected_components
from tastemap.sources.tables import create_small_table, table_path
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    odd_rows,
    generate_text,
    words,
)
from tests.support import rows, sample_data


def brute_force(input_rows, shingle_size):
    shingles = {}
    for doc_id, row in deduplicate_by_id(input_rows).items():
        tokens = [word.encode().lower() for word in words(row[1])]
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted((i, len(shingles[i]), root, i == root) for i, root in roots.items())


def edited(text, n_edits, seed):
    tokens, rng = words(text), random.Random(seed)
    for edit in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


def test_clusters_match_brute_force_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 2)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    texts = [
        edited(generate_text(n, n), i * n // 150, i)
        for n in (15, 80, 300, 1500)
        for i in range(12)
    ]
    texts += [
        generate_text(7, 100) + " " + generate_text(100 + i, i) for i in range(50)
    ]
    texts += [
        edited(edited(generate_text(9, 100), 3, i // 3), 2 + i % 4, 50 + i)
        for i in range(45)
    ]
    base_words = words(generate_text(8, 500))
    texts += [" ".join(base_words[start : start + 200]) for start in range(0, 300, 20)]
    texts += [
        "One",
        "ONE",
        "É",
        "é",
        "a b c d e f",
        "a b c d e",
        "a b c d",
        "one two",
        "two one",
    ]
    random.Random(0).shuffle(texts)
    input_rows = [*enumerate(texts), *odd_rows(1000)]
    clusters = near_duplicates.cluster_near_duplicates(
        documents(spark, input_rows), shingle_words=2
    )
    assert rows(clusters) == brute_force(input_rows, 2)


def test_clusters_match_brute_force_on_sample_documents(spark):
    data_dir = sample_data("sf0.001")
    table = pq.read_table(table_path(data_dir, "documents"))
    input_rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert rows(queries.near_duplicate_groups(spark, data_dir)) == brute_force(
        input_rows, 2
    )


def test_deduplicates_large_cluster_and_preserves_columns(spark):
    input_rows = [(i, edited(generate_text(1, 200), 1, i)) for i in range(600)]
    input_rows += [
        (700, "few words"),
        (701, "Few  words"),
        (702, "few words more"),
        (702, "few"),
    ]
    docs = documents(spark, input_rows)
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [(0,), (700,), (702,)]


def test_drops_truncated_copies_when_only_original_exceeds_sketch_size(spark):
    lengths = [(164, 132)] * 60 + [(162, 131), (162, 132), (169, 136), (165, 132)] * 10
    texts = [generate_text(seed, n) for seed, pair in enumerate(lengths) for n in pair]
    input_rows = list(enumerate(texts))
    expected = [
        (doc_id,)
        for doc_id, *_, is_canonical in brute_force(input_rows, 5)
        if is_canonical
    ]
    actual = rows(
        near_duplicates.drop_near_duplicates(documents(spark, input_rows)), "doc_id"
    )
    assert len(actual) == 110
    assert actual == expected


def test_truncated_copy_links_to_large_cluster_via_non_leader_member(spark):
    texts = []
    for seed in range(20):
        texts += [f"{generate_text(seed, 254)} ending{i}" for i in range(12)]
        texts += [generate_text(seed, 254), generate_text(seed, 204)]
    input_rows = list(enumerate(texts))
    clusters = rows(
        near_duplicates.cluster_near_duplicates(documents(spark, input_rows))
    )
    assert sum(is_canonical for *_, is_canonical in clusters) == 20
    assert clusters == brute_force(input_rows, 5)


def test_handles_empty_input(spark):
    assert near_duplicates.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = create_small_table(
        spark, [*zip(chain, chain[1:]), (51, 50), (60, 60)], "a long, b long"
    )
    assert rows(connected_components(edges)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
