"""Base class for streaming jobs, each with an input schema, a checkpoint and a result table."""

import threading
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.session import is_local_mode, scoped_settings
from tillwise.sources.folders import temporary_tables

# State may exceed the heap, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Spark's default checkpoint file manager spawns several processes per file on a local disk.
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A query copies the session settings on startup, so only one may override them at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``location``, a shared folder.

    On restart, Spark replays the uncommitted micro-batch with the same batch number. Each job
    writes the table parts with that number and reads only earlier parts, which gives
    exactly-once semantics.
    """

    input_schema: ClassVar[StructType]
    arrival_column: ClassVar[str]
    """The timestamp column used to order a stored table when replaying it into this job."""
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed micro-batch."""

    def read_inbox(
        self, inbox: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files arriving in ``inbox`` as a stream."""
        reader = self.spark.readStream.schema(self.input_schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(inbox)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        If ``every`` is set to a trigger interval, such as ``"1 minute"``, the query keeps running.
        Otherwise it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, scoped_settings(
            self.spark, _query_settings(self.spark)
        ):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(temporary_tables()(self.write_batch))
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.location}/checkpoint")
            )


def _query_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults that the session doesn't override.

    In local mode, also cap shuffle partitions so there is at most one state store per core.
    """
    defaults, overrides = dict(STATE_DEFAULTS), {}
    if is_local_mode(spark):
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
        cores = spark.sparkContext.defaultParallelism
        overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores)
        )
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset_defaults | overrides
