"""Item feature scaling and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import features
from tastemap.operators.similar import find_similar_vectors
from tastemap.operators.splits import is_train
from tastemap.plans.dataset import Dataset
from tastemap.sources.store import Store


def _as_scaled_features(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", F.col("dim").cast("int"), "value").toDF(
        "item_id", "feature_no", "scaled"
    )


def feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the fitted scaler's mean and standard deviation for each feature."""
    scaler = features.with_unused_features(Dataset(spark, data_dir).scaler)
    return Store(spark, out_dir).publish("feature_statistics", scaler)


def scale_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the non-zero features scaled to unit variance, quarantining invalid vectors."""
    data = Dataset(spark, data_dir)
    invalid = data["item_features"].filter(~features.is_valid_vector())
    Store(spark, out_dir).set_aside("invalid_vectors", invalid, strict)
    return _as_scaled_features(data.item_vectors().filter(F.col("value") != 0))


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all item features to zero mean and unit variance."""
    data = Dataset(spark, data_dir)
    return _as_scaled_features(features.standardize(data.feature_entries, data.scaler))


def scale_held_out_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale test item features, fitting the scaler on training items only to avoid leakage."""
    valid = Dataset(spark, data_dir).valid_features()
    scaler = features.fit_scaler(
        features.feature_entries(valid.filter(is_train("item_id")))
    )
    scaled = features.scale(
        features.feature_entries(valid.filter(~is_train("item_id"))), scaler
    )
    return _as_scaled_features(scaled.filter(F.col("value") != 0))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 8 approximate nearest neighbours by scaled features."""
    matches = find_similar_vectors(Dataset(spark, data_dir).item_vectors())
    renamed = matches.withColumnsRenamed(
        {"id": "item_id", "match_id": "similar_item_id"}
    )
    return renamed.select("item_id", "rank", "similar_item_id", "distance")
