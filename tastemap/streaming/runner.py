"""Runner for streaming queries that commit their micro-batches to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemap.sources.store import Store
from tastemap.sources.workspace import materialize, scratch_scope

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a reader for the current result.

    Spark replays an interrupted batch with the same batch id. ``commit`` labels its writes with
    that id, which makes replays idempotent: writes that already succeeded are skipped.
    """

    name: str
    stream: DataFrame
    store: Store
    commit: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query without blocking. Keyword arguments are passed to Spark's ``trigger``."""
        conf = self.stream.sparkSession.conf
        for key, value in STATE_SETTINGS.items():
            conf.set(key, conf.get(key, value))
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        writer = writer.option(
            "checkpointLocation", self.store.path(f"_checkpoints/{self.name}")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it is computed only once. Read it in the store's session,
        # because a stateful stream's own session does not apply skew join optimization.
        spark = self.store.spark
        with scratch_scope(spark):
            self.commit(materialize(batch, spark), batch_id)
