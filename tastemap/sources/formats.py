"""Parsers for rating, title and feature lines, using column expressions for batch and streaming.

Each parser adds typed columns and a ``reason`` column, which is null for a well-formed line and
otherwise identifies the first validation error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import text

FIELD_SEPARATOR = "::"
MAX_FEATURE_NO = 2**31 - 1


def _with_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Add the leading fields as string columns, with null for missing fields.

    The split is wrapped in ``explode`` because Spark would otherwise re-evaluate it in every
    filter that references one of the fields.
    """
    parts = F.split("raw_line", FIELD_SEPARATOR, len(field_names) + 1)
    split_df = lines.withColumn("fields", F.explode(F.array(parts)))
    fields = {name: F.get("fields", index) for index, name in enumerate(field_names)}
    return split_df.withColumns(fields).drop("fields")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user::item::rating[::timestamp]``, ignoring extra fields."""
    user_id, item_id, ts = (
        text.to_integer(F.col(name)) for name in ("user_id", "item_id", "ts")
    )
    rating = text.to_number(F.col("rating"))
    reason = (
        F.when(text.is_blank(F.col("raw_line")), "blank")
        .when(F.col("rating").isNull(), "too_few_fields")
        .when(user_id.isNull() | item_id.isNull(), "bad_id")
        .when(rating.isNull(), "bad_rating")
        .when(F.col("ts").isNotNull() & ts.isNull(), "bad_ts")
    )
    return _with_fields(lines, "user_id", "item_id", "rating", "ts").withColumns(
        {
            "user_id": user_id,
            "item_id": item_id,
            "rating": rating,
            "ts": ts,
            "reason": reason,
        }
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """Parse ``item::title``, keeping the title verbatim and ignoring extra fields."""
    item_id = text.to_integer(F.col("item_id"))
    reason = (
        F.when(text.is_blank(F.col("raw_line")), "blank")
        .when(F.col("title").isNull(), "too_few_fields")
        .when(item_id.isNull(), "bad_id")
    )
    fields_df = _with_fields(lines, "item_id", "title")
    return fields_df.withColumns({"item_id": item_id, "reason": reason})


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse LibSVM lines, ``item feature_no:weight ...``, whose label is the item id.

    Spark's built-in LibSVM source fails on the first malformed line and reads labels as doubles,
    which loses precision for large ids.
    """
    tokens = F.col("words")
    pairs = F.transform(
        F.slice(tokens, 2, F.size(tokens)), lambda token: F.split(token, ":", 2)
    )
    entries = F.transform(
        pairs,
        lambda pair: F.struct(
            text.to_integer(F.get(pair, 0)).alias("feature_no"),
            text.to_number(F.get(pair, 1)).alias("weight"),
        ),
    )
    item_id = text.to_integer(F.regexp_replace(F.get(tokens, 0), r"\.0\z", ""))
    parsed_df = (
        lines.withColumn("words", text.split_tokens(F.col("raw_line")))
        .select(
            "*",
            F.inline(F.array(F.struct(item_id, entries))).alias("item_id", "features"),
        )
        .drop("words")
    )

    indices = F.col("features.feature_no")
    has_bad_entry = F.exists(
        "features", lambda e: e["feature_no"].isNull() | e["weight"].isNull()
    )
    out_of_range = (F.array_min(indices) < 1) | (F.array_max(indices) > MAX_FEATURE_NO)
    reason = (
        F.when(text.is_blank(F.col("raw_line")), "blank")
        .when(F.col("item_id").isNull(), "bad_id")
        .when(has_bad_entry, "bad_entry")
        .when(
            out_of_range | (indices != F.sort_array(F.array_distinct(indices))),
            "bad_index",
        )
    )
    features = F.col("features").try_cast(
        "array<struct<feature_no: int, weight: double>>"
    )
    return parsed_df.withColumns({"features": features, "reason": reason})


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop("raw_line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their source location, raw text and rejection reason."""
    source_cols = [name for name in ("file", "line_no") if name in parsed_df.columns]
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *source_cols, "raw_line", "reason"
    )
