"""A streaming Parquet reader and a checkpointed, restartable streaming job."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termwise.session import get_shuffle_partitions
from termwise.sources import storage
from termwise.sources.keyed_table import KeyedTable

_BYTES_PER_PARTITION = 128 * 1024 * 1024


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` with an explicit schema.

    Micro-batches are limited to ``files_per_batch`` files if given, and otherwise to a byte size
    proportional to the session's shuffle partition count.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BYTES_PER_PARTITION
        )
    # The file source requires a directory or glob, so convert a single file's path to a glob that matches it.
    is_single_file = storage.is_file(spark, storage.require_path(spark, path))
    return reader.parquet(re.sub(r".\Z", r"[\g<0>]", path) if is_single_file else path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame of changed rows, its ``foreachBatch`` handler, and a reader for the result.

    Offsets and state are checkpointed under ``folder``. After a failure, Spark replays the incomplete
    micro-batch to ``on_batch`` with the same batch ID. Table writes are versioned by batch ID and
    therefore idempotent, which gives exactly-once results.
    """

    changes: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    folder: str

    @classmethod
    def keeping(
        cls, aggregate_df: DataFrame, keys: Sequence[str], folder: str
    ) -> "StreamJob":
        """Create a job that persists a streaming aggregate, upserting only the rows each micro-batch changes."""
        table = KeyedTable(
            aggregate_df.sparkSession, f"{folder}/table", aggregate_df.schema, keys
        )
        return cls(aggregate_df, table.write, table.read, folder)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or else process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.on_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process the input that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()
