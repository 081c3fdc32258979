"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemap.sources import files

LINE_SCHEMA = "line_no long, raw_line string"

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, ts long",
    "rating_feed": (
        "event_id long, user_id long, item_id long, rating double, ts long, "
        "received_at timestamp_ntz"
    ),
    "item_titles": "item_id long, title string",
    "item_features": "item_id long, features array<struct<feature_no: int, weight: double>>",
    "rec_requests": "request_id long, user_id long, item_id long, requested_at timestamp_ntz",
    "test_users": "user_id long",
    "item_centers": "cluster_id long, feature_no int, coord double",
    "user_centers": "cluster_id long, item_id long, coord double",
    "rating_lines": LINE_SCHEMA,
    "title_lines": LINE_SCHEMA,
    "feature_lines": LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that processes new files as they arrive."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if not files.is_directory(spark, path):
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
