"""Shared streaming helpers: micro-batch processing and tables partitioned by batch."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import Columns, to_ddl
from jobmart.session import set_defaults
from jobmart.sources import folders
from jobmart.sources.scratch import scratch_scope
from jobmart.sources.tables import empty_table, read_parquet, overwrite_table

# Late messages must not be dropped, so no watermark bounds the state. RocksDB keeps it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch of the stream, then stop.

    The checkpoint in ``<folder>/progress`` advances only after ``handler`` returns. After a crash the batch is
    replayed with the same batch number, so ``handler`` must be idempotent.
    Data materialized during a batch is released when the batch ends.
    """
    set_defaults(stream.sparkSession, STATE_STORE_SETTINGS)
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.foreachBatch(scratch_scope()(handler)).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per batch. Rewriting a batch overwrites its partition, so replays are idempotent."""

    spark: SparkSession
    path: str
    columns: Columns

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch to its partition and return the written rows."""
        written = overwrite_table(df.select(*self.columns), self._partition(batch_no))
        folders.mark(self.spark, f"{self._partition(batch_no)}/_WRITTEN")
        return written

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_no`` partition column."""
        columns = {**self.columns, "batch_no": "bigint"}
        if not folders.has_data_files(self.spark, self.path):
            return empty_table(self.spark, columns)
        return read_parquet(self.spark, self.path, columns)

    def read_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches, which must exist, without listing the other partitions."""
        paths = list(map(self._partition, batch_numbers))
        reader = self.spark.read.schema(to_ddl(self.columns))
        return (
            reader.parquet(*paths) if paths else empty_table(self.spark, self.columns)
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest fully written batch. Intended for tables whose batches are snapshots."""
        end = (
            (folders.max_partition_number(self.spark, self.path, "batch_no") or 0) + 1
            if before is None
            else before
        )
        for batch_no in reversed(range(end)):
            if folders.exists(self.spark, f"{self._partition(batch_no)}/_WRITTEN"):
                return read_parquet(self.spark, self._partition(batch_no), self.columns)
        return empty_table(self.spark, self.columns)

    def _partition(self, batch_no: int) -> str:
        return folders.numbered_partition_path(self.path, "batch_no", batch_no)
