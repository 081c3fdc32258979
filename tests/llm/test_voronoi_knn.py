import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tastemap.llm import queries, voronoi_knn
from tastemap.sources.tables import create_small_table, table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows, sample_data


def table(spark, vectors):
    return create_small_table(spark, vectors, "vec_id long, vector array<long>")


def brute_force(query_vectors, vectors, k):
    matches = []
    for query_id, q in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query_id
        ]
        matches += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def make_clustered_vectors(n):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8)[rng.integers(8, size=n)] + rng.normal(0, 8, (n, 8))
    return list(enumerate(points.astype(int).tolist()))


def test_search_on_clustered_data_is_exact_with_limited_replication(spark):
    vectors = make_clustered_vectors(1600)
    vectors_df = table(spark, vectors)
    queries_df = table(spark, vectors[::10])
    matches = voronoi_knn.top_k_inner_products(
        queries_df, vectors_df, k=3, block_rows=40
    )
    assert rows(matches) == brute_force(vectors[::10], vectors, 3)

    grouped, replicas, _ = voronoi_knn.route_to_groups(
        queries_df, vectors_df, n_best=4, group_rows=20
    )
    assert grouped.select("group").distinct().count() == 8
    assert replicas.count() < 1.5 * len(vectors)


def test_handles_ties_zero_vectors_mixed_lengths_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.integers(-2, 3, 4) * (1 + i % 7)).tolist()) for i in range(60)]
    vectors += [(i, [1, 1, 0, 0]) for i in range(60, 100)]
    vectors += [
        (100, [0, 0, 0, 0]),
        (101, []),
        (102, [5]),
        (103, [2**30 + 1, 2**30, 0, 0, 9]),
    ]
    vectors += [(104, [2**30 + 1, 3, 0, 0])]
    edge_case_rows = [
        (None, [9, 9, 9, 9]),
        (200, None),
        (201, [1, None]),
        (102, [5]),
        (102, [4]),
    ]
    vectors_df = with_conflicting_columns(table(spark, vectors + edge_case_rows))
    matches = voronoi_knn.top_k_inner_products(
        vectors_df, vectors_df, k=4, block_rows=32
    )
    assert rows(matches) == brute_force(vectors, vectors, 4)


def test_handles_small_and_empty_inputs(spark):
    df = table(spark, [(1, [1, 2]), (2, [3, -4])])
    assert rows(voronoi_knn.top_k_inner_products(df, df)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert rows(voronoi_knn.top_k_inner_products(df, df.limit(0))) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = create_small_table(spark, zip(vectors), "x array<float>")
    quantized = df.select(voronoi_knn.quantize(F.col("x"))).collect()
    assert [row[0] for row in quantized] == [[128, -1], None, None, None, None]


def test_best_matches_agree_with_reference_sql(spark):
    data_dir = sample_data("sf0.001")
    embeddings = duckdb.read_parquet(table_path(data_dir, "embeddings"))
    expected = pa.table(embeddings.query("embeddings", queries.BEST_MATCHES_SQL))
    assert_same_rows(queries.best_matches(spark, data_dir).toArrow(), expected)
