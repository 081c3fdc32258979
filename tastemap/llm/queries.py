"""Queries that run the corpus operators on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    main_text,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeats,
    tokenizing,
    toxicity,
    voronoi_knn,
)
from tastemap.llm.tables import read_corpus_table

SECRET_CONFIG_KEY = "spark.tastemap.pseudonym.secret"
# Public placeholder. Pseudonyms offer no protection until a real secret is configured.
DEMO_SECRET = "demonstration only"

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def get_pseudonym_secret(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def standard_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a 1.5-epoch mixture with cyclic source weights 3, 1, 2 and at most 2 epochs each."""
    return mixing.Mixture(
        docs, mixing.cyclic_weights([3, 1, 2]), total_epochs=1.5, max_epochs=2
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", voronoi_knn.quantize(F.col("embedding")).alias("vector")
    )
    return voronoi_knn.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards in the standard mixture."""
    return standard_mixture(read_corpus_table(spark, data_dir, "documents")).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and whether it passes the filter."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates with 80% word-bigram overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs, shingle_words=2)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII pseudonymized, along with the PII types replaced."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(
        docs, get_pseudonym_secret(spark), kinds_column="kinds"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenizing.tokenize_and_split(
        docs, tokenizer_file(tokenizer_dir), SEQUENCE_LENGTH
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with a 25% holdout, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    prior = toxicity.estimate_toxic_fraction(docs, labels)
    model = toxicity.fit_classifier(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document counts and output checksums."""
    cleaned = repeats.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), length=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
