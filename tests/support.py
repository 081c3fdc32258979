"""Helpers for building small inputs and comparing results."""

import contextlib
import os
from collections.abc import Iterable, Iterator
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemap.sources.tables import SCHEMAS, table_path

RATING_SCHEMA = "user_id long, item_id long, rating double"


def sample_data(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month, 23)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in data_dir registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return pa.table(connect_duckdb(data_dir).sql(sql))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, rounding doubles to six decimal places."""
    selected = df.select(*(columns or df.columns))
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in sorted(
            selected.collect(), key=lambda row: [(v is not None, v) for v in row]
        )
    ]


def dense(df: DataFrame, dims: Iterable[int]) -> np.ndarray:
    """Pivot a long-format (id, dimension, value) DataFrame into a dense matrix ordered by id."""
    id_col, dim_col, value_col = df.columns[:3]
    wide = (
        df.toArrow().to_pandas().pivot(index=id_col, columns=dim_col, values=value_col)
    )
    return wide.reindex(columns=dims).fillna(0).to_numpy()


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a 1e-9 float tolerance."""

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            n_mismatches = sum(
                a != b for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
            )
            assert n_mismatches == 0, f"{n_mismatches} rows differ in {field.name}"
