"""Training, validation and test splits for users and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import defaults
from tastemap.operators import splits
from tastemap.operators.ratings import filter_valid_ratings
from tastemap.plans.dataset import Dataset


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users with ratings and items with features into about 90% train and 10% test."""
    dataset = Dataset(spark, data_dir)
    users = (
        filter_valid_ratings(dataset["ratings"])
        .select(F.lit("user"), "user_id")
        .distinct()
    )
    entities = users.union(dataset.item_ids().select(F.lit("item"), "id")).toDF(
        "kind", "id"
    )
    return entities.select("*", splits.split_name("id"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training users to five equal-sized cross-validation folds."""
    users = filter_valid_ratings(Dataset(spark, data_dir)["ratings"]).select("user_id")
    return splits.build_cv_folds(users, defaults.USER_FOLDS).rows


def fold_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training items for each of the ten cross-validation folds."""
    items = Dataset(spark, data_dir).valid_features().select("item_id")
    folds = splits.build_cv_folds(items, defaults.ITEM_FOLDS)
    return folds.training_rows().select("fold", "item_id")
