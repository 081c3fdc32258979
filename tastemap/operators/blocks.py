"""Blocked matrix-product comparisons between requests and size-bounded cells of candidates."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemap.functions.joins import prepare_skew_join
from tastemap.kernels.vectors import BatchHandler
from tastemap.operators.ordering import explode_range

# Cells with more requests are salted into shards of about this size, with candidates replicated.
REQUESTS_PER_SHARD = 4096
REQUEST_BATCH_SIZE = 256


def apply_kernel_by_cell(
    requests: DataFrame,
    candidates: DataFrame,
    kernel: Callable[[pa.Table], BatchHandler],
    schema: str,
) -> DataFrame:
    """Cogroup requests and candidates by ``cell`` and apply ``kernel`` to each group.

    The first column of ``requests`` is used as the request id.
    """
    n_shards = F.ceil(F.count("*") / REQUESTS_PER_SHARD).alias("n_shares")
    shard_counts = prepare_skew_join(requests.groupBy("cell").agg(n_shards))
    salt = F.pmod(F.xxhash64(requests.columns[0]), F.col("n_shares"))
    salted = requests.join(shard_counts, "cell").withColumn("share", salt)
    replicated = explode_range(
        0, F.col("n_shares") - 1, candidates.join(shard_counts, "cell"), "share"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_shard(shard_requests: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        if not len(shard_requests) or not len(shard_candidates):
            return arrow_schema.empty_table()
        results = map(
            kernel(shard_candidates), shard_requests.to_batches(REQUEST_BATCH_SIZE)
        )
        return pa.concat_tables(pa.table(result, arrow_schema) for result in results)

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Both sides share the requests' lineage, so re-alias columns to avoid self-join ambiguity.
        return df.toDF(*df.columns).groupBy("cell", "share")

    return (
        group_by_shard(salted)
        .cogroup(group_by_shard(replicated))
        .applyInArrow(process_shard, schema)
    )
