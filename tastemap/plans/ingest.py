"""Text file ingestion into typed tables, and item catalogue maintenance."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import jobs
from tastemap.operators import catalog
from tastemap.plans.dataset import Dataset
from tastemap.sources import formats
from tastemap.sources.loaders import Loader
from tastemap.sources.store import Store, merge_latest_by
from tastemap.sources.tables import table_path
from tastemap.sources.workspace import spread

PARSERS = {
    "rating_lines": formats.parse_ratings,
    "title_lines": formats.parse_titles,
    "feature_lines": formats.parse_features,
}


def read_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the well-formed lines of the ratings file into a typed table without deduplicating."""
    return jobs.load_ratings_file(
        spark, table_path(data_dir, "rating_lines"), out_dir, strict
    )


def read_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the titles file into a lookup table, keeping the last title for each item."""
    return jobs.load_titles_file(
        spark, table_path(data_dir, "title_lines"), out_dir, strict
    )


def read_item_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the LibSVM feature file as one row per sparse entry, with the vector size."""
    vectors = jobs.load_features_file(
        spark, table_path(data_dir, "feature_lines"), out_dir, strict
    )
    entries = vectors.select("item_id", F.inline_outer("features"))
    width = entries.agg(F.coalesce(F.max("feature_no"), F.lit(0)))
    return entries.withColumn("width", width.scalar())


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the three files' rejected lines with reasons. Only the stored table has raw text."""
    data = Dataset(spark, data_dir)
    rejected_by_file = (
        formats.get_rejected_lines(parse(spread(data[name]))).select(
            F.lit(name).alias("source"), "*"
        )
        for name, parse in PARSERS.items()
    )
    rejected = functools.reduce(DataFrame.unionByName, rejected_by_file)
    return Store(spark, out_dir).publish("rejected_lines", rejected).drop("raw_line")


def merge_item_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the titles file and return the stored catalogue with each item's last change type."""
    store = Store(spark, out_dir)
    target = store.table("catalog", merge_latest_by("item_id"))
    target.start_with(
        Dataset(spark, data_dir)["item_titles"].withColumn("change", F.lit("kept"))
    )
    titles = Loader(store).titles(table_path(data_dir, "title_lines"))
    target.add(catalog.title_changes(target.read(), titles))
    return target.read()


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items missing the ratings, title or features that a recommender requires."""
    data = Dataset(spark, data_dir)
    return catalog.gaps(data["ratings"], data["item_titles"], data["item_features"])
