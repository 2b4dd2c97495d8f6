"""Read file streams and run streaming queries that share a state folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from linkloom.plans.lineage import Snapshot, materialize, scratch_scope
from linkloom.plans.pruning import READ_SETTINGS
from linkloom.session import temporary_settings
from linkloom.sources.lines import LINE_COLUMN
from linkloom.sources.warehouse import SCHEMAS

# Use RocksDB: the jobs retain every event id, which is too much state to keep on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job. ``state`` holds its checkpoints and tables, and must be on shared storage.

    Without ``poll_seconds``, the job processes all available files and then stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first run.
    """

    spark: SparkSession
    state: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def lines(self, folder: str) -> DataFrame:
        """Stream lines from the text files in ``folder``."""
        return self._reader().text(folder).withColumnRenamed("value", LINE_COLUMN)

    def events(self, folder: str) -> DataFrame:
        """Stream raw follow events from the Parquet files in ``folder``."""
        return self._reader().schema(SCHEMAS["follow_events"]).parquet(folder)

    def appending(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the Parquet table ``name``."""
        return self._writer(name, df).format("parquet").option("path", self.path(name))

    def handling(
        self, name: str, df: DataFrame, handler: Callable[[str, Snapshot], None]
    ) -> DataStreamWriter:
        """Return a writer that passes each batch's label and new or updated rows to ``handler``.

        After a restart, a batch may be replayed with the same label. Snapshots created by
        ``handler`` are deleted when it returns.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark), temporary_settings(
                self.spark, READ_SETTINGS
            ):
                # Read through the job's session because AQE is disabled in the stream's session.
                handler(f"batch-{batch_id}", materialize(batch).read_by(self.spark))

        return self._writer(name, df).outputMode("update").foreachBatch(process_batch)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate or one fails."""
        queries = []
        try:
            with temporary_settings(self.spark, self._state_settings()):
                for writer in writers:
                    queries.append(writer.start())
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _state_settings(self) -> dict[str, str]:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_DEFAULTS.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds")
