"""Shared streaming components: the inbox file source and exactly-once micro-batch commits.

Payments arrive up to forty days late and must still be counted, so no stream sets a watermark. Most
streams keep their state in their output tables and filter it to each batch's keys on read. The
others aggregate in Spark's state store, which holds at most one row per customer and month.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.batches import Batch, measured
from reelmart.sources import folders
from reelmart.sources.tables import FILE_SCHEMAS
from reelmart.sources.versioned import Transaction, VersionedFolder

# By default, Spark ignores files more than a week older than the newest one it has seen.
# Archives often set modification times to 1970, so this effectively disables the limit.
_MAX_FILE_AGE = "4000000d"


def read_inbox(
    spark: SparkSession, inbox_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `<inbox_dir>/<name>` with their declared schema."""
    folders.create_folder(spark, f"{inbox_dir}/{name}")
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(FILE_SCHEMAS[name]).parquet(f"{inbox_dir}/{name}")


class TableFeed(ABC):
    """Applies a stream to the tables in a versioned directory. It must be the only active writer.

    A batch's writes and its batch ID are committed atomically. On restart, Spark replays the
    in-progress batch, and the stored ID shows whether it was already applied.
    """

    output_mode = "append"

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        start: DataFrame | StructType,
        part: Column | None = None,
    ):
        """Create the target table `name` if absent, using `start` as its initial rows or schema."""
        self.folder = folder
        self.name = name
        self.part = part
        self._last_batch = f"{name}_last_batch"
        folder.create_if_absent(name, start, part)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    def month(self) -> Column | None:
        """Return the month partition a batch row affects, or None if not partitioned by month."""
        return None

    @abstractmethod
    def apply(self, batch: Batch, txn: Transaction) -> None:
        """Write a batch's changes to `txn`. `self.folder` still shows the pre-batch snapshot."""

    def start(
        self, stream: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without `every_seconds`, process available files and stop."""
        checkpoint_dir = f"{self.folder.root}/_progress/{self.name}"
        has_run = self._last_batch in self.folder.notes
        if has_run and not folders.exists(self.folder.spark, checkpoint_dir):
            raise RuntimeError(
                f"{checkpoint_dir} is gone, so new batches can't be told from old ones"
            )
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        return writer.foreachBatch(self._commit).start(
            checkpointLocation=checkpoint_dir
        )

    def run(self, stream: DataFrame, every_seconds: int | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the target table."""
        self.start(stream, every_seconds).awaitTermination()
        return self.folder.read(self.name)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Measure replayed batches too: Spark only commits aggregation state on a full read.
        with measured(batch_df, self.month()) as batch:
            if batch.size and batch_id > self.folder.notes.get(self._last_batch, -1):
                with self.folder.revise() as txn:
                    self.apply(batch, txn)
                    txn.notes[self._last_batch] = batch_id
