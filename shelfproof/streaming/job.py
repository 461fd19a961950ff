"""Shared source, checkpoint and startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfproof.operators.lineage import one_batch
from shelfproof.session import configure_skew_handling, with_defaults
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import SCHEMAS

# State is never evicted, so keep it off-heap in RocksDB. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder or glob, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoint and tables in one folder.

    All writes of a micro-batch are committed under its batch ID, so a batch that Spark replays
    after a restart is applied exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, lookup_keys
        )

    def start(
        self, *streams: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``; if None, process only available data."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        configure_skew_handling(self.spark)
        with with_defaults(self.spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*streams, every=None).awaitTermination()
        return self.result()


def write_idempotent_batches(
    stream: DataFrame, commit: Callable[[str, DataFrame], bool]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``commit``, labelled by its batch ID.

    ``commit`` returns False if the label is already committed. The replayed batch is then still
    fully evaluated, because upstream streaming state would not advance otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with one_batch():
            if not commit(f"batch_{batch_id:010d}", batch_df):
                batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(process_batch)
