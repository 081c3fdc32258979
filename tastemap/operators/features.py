"""Validation and scaling of sparse item features. Missing features are implicitly 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.numbers import is_finite, squared
from tastemap.operators.ordering import explode_range


def is_valid_vector() -> Column:
    """Check that weights are finite and feature numbers are positive and strictly increasing.

    An empty vector is valid.
    """
    indices = F.col("features.feature_no")
    entries_valid = F.forall(
        "features",
        lambda entry: (entry["feature_no"] >= 1) & is_finite(entry["weight"]),
    )
    return F.coalesce(
        entries_valid & (indices == F.sort_array(F.array_distinct(indices))),
        F.lit(False),
    )


def feature_entries(features: DataFrame, id_column: str = "item_id") -> DataFrame:
    """Explode valid vectors into ``id, feature_no, weight, is_first``.

    An empty vector produces one null entry.
    """
    entries = features.select(
        id_column, F.posexplode_outer("features").alias("at", "entry")
    )
    is_first = F.coalesce(F.col("at"), F.lit(0)) == 0
    return entries.select(
        F.col(id_column).alias("id"), "entry.*", is_first.alias("is_first")
    )


def fit_scaler(entries: DataFrame) -> DataFrame:
    """Compute ``feature_no, n_items, n_nonzero, mean, std`` for each feature in any vector.

    Implicit zeros are never materialised: they are merged into the explicit weights' moments as one
    group. ``std`` is the sample standard deviation, and is exactly 0 for a constant feature or a
    single item.
    """
    variance = F.when(F.min("weight") < F.max("weight"), F.var_pop("weight")).otherwise(
        0
    )
    explicit_stats = (
        entries.filter(F.col("feature_no").isNotNull())
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("weight") != 0).alias("n_nonzero"),
            F.avg("weight").alias("listed_mean"),
            variance.alias("spread"),
        )
        .withColumn("n_items", entries.agg(F.count_if("is_first")).scalar())
    )
    n = F.col("n_items")
    n_listed = F.col("n_listed")
    listed_mean = F.col("listed_mean")
    sum_of_squares = n_listed * (
        F.col("spread") + squared(listed_mean) * (n - n_listed) / n
    )
    return explicit_stats.select(
        "feature_no",
        "n_items",
        "n_nonzero",
        (listed_mean * (n_listed / n)).alias("mean"),
        F.coalesce(F.sqrt(F.try_divide(sum_of_squares, n - 1)), F.lit(0.0)).alias(
            "std"
        ),
    )


def width(*tables: DataFrame) -> int:
    """Return the largest ``feature_no`` across the tables, or 0 if there is none."""
    return max(table.agg(F.max("feature_no")).first()[0] or 0 for table in tables)


def expand_feature_numbers(df: DataFrame, n_features: Column | int) -> DataFrame:
    """Repeat each row for ``feature_no`` 1 to ``n_features``."""
    exploded = explode_range(1, n_features, df, "feature_no")
    return exploded.withColumn("feature_no", F.col("feature_no").cast("int"))


def with_unused_features(scaler: DataFrame) -> DataFrame:
    """Fill the gaps in a scaler's feature numbers with all-zero features."""
    shape = scaler.agg(
        F.max("feature_no").alias("width"), F.max("n_items").alias("n_items")
    )
    all_features = expand_feature_numbers(shape, F.col("width")).select(
        "feature_no", "n_items"
    )
    return all_features.join(scaler.drop("n_items"), "feature_no", "left").fillna(0)


def scale(entries: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scale to unit variance without centring, returning sparse ``id, dim, value`` vectors.

    A feature that is constant, or unknown to the scaler, becomes 0.
    """
    return entries.join(
        scaler.select("feature_no", "std"), "feature_no", "left"
    ).select(
        "id",
        F.coalesce("feature_no", F.lit(1)).cast("long").alias("dim"),
        F.coalesce(F.try_divide("weight", "std"), F.lit(0.0)).alias("value"),
    )


def standardize(entries: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scale to zero mean and unit variance, returning dense ``id, dim, value`` vectors."""
    entry = F.when(F.col("feature_no").isNotNull(), F.struct("feature_no", "weight"))
    vectors = entries.groupBy("id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("weights")
    )
    centered = F.coalesce(
        F.try_element_at("weights", "feature_no"), F.lit(0.0)
    ) - F.col("mean")
    return (
        expand_feature_numbers(vectors, width(scaler))
        .join(scaler, "feature_no", "left")
        .select(
            "id",
            F.col("feature_no").cast("long").alias("dim"),
            F.coalesce(F.try_divide(centered, "std"), F.lit(0.0)).alias("value"),
        )
    )
