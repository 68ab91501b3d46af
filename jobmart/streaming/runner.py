"""Write a stream to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmart.sources.store import Change, Snapshot, open_store

# State grows with the number of postings, so use RocksDB to keep it on disk instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TableStream:
    """A streaming query and the changes that each of its micro-batches applies to stored tables.

    Aggregations emit only updated groups. No query uses a watermark, because late data must
    never be dropped. `initial` holds the table contents before the first batch.
    """

    rows: DataFrame
    changes: Callable[[DataFrame, Snapshot], Mapping[str, Change]]
    initial: Mapping[str, DataFrame] = field(default_factory=dict)

    def tables(self, root: str) -> Snapshot:
        """Return the latest snapshot of the tables under `root`."""
        return open_store(self.rows.sparkSession, root, self.initial)

    def start(self, root: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a `trigger_interval`, it stops after processing all available data."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/stream_checkpoint")
            .trigger(**trigger)
            .foreachBatch(lambda batch, epoch_id: self._commit(root, batch, epoch_id))
        )
        with _apply_default_settings(self.rows.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, root: str) -> Snapshot:
        """Process all data that has arrived since the last run, then stop and return the latest snapshot."""
        self.start(root).awaitTermination()
        return self.tables(root)

    def _commit(self, root: str, batch: DataFrame, epoch_id: int) -> None:
        """Commit a micro-batch idempotently, using the epoch recorded in the commit metadata.

        Spark replays a batch if the query stopped between our commit and its own. The replay changes no
        table, but it must still be evaluated so that Spark saves its aggregation state.
        """
        tables = self.tables(root)
        if epoch_id > tables.notes.get("epoch", -1):
            tables.commit(self.changes(batch, tables), epoch=epoch_id)
        else:
            batch.write.format("noop").mode("append").save()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set in the session. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
