"""Turn raw documents into packed training sequences in five materialized stages."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    queries,
    tokenizing,
)
from tastemap.llm.tables import read_corpus_table
from tastemap.session import start_session
from tastemap.sources.store import Store
from tastemap.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their perplexity band."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``, as replacing a month can change text length."""
    pseudonymized = pseudonyms.pseudonymize(docs, queries.get_pseudonym_secret(spark))
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their id."""
    return queries.standard_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a training sequence."""
    chunks = tokenizing.tokenize_and_split(
        docs, queries.tokenizer_file(), queries.SEQUENCE_LENGTH
    )
    return packing.pack_pieces(chunks, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents`` in ``sf_dir``, materializing each to Parquet.

    The first stage drops rows with null or empty text or a null id, and deduplicates by id. Null
    languages and sources are treated as separate groups. Extra columns pass through all stages
    but the last, texts are not truncated, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="where the table of sequences is published")
    args, spark = parser.parse_args(), start_session()
    sequences = packing.assemble_sequences(run(spark, args.data_dir))
    Store(spark, args.out_dir).publish("sequences", sequences)


if __name__ == "__main__":
    main()
