"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradebook.sources.day_table import DayTable
from tradebook.sources.keyed_table import KeyedTable


class StreamingJob(ABC):
    """Applies each micro-batch to stored tables. The tables and the checkpoint must stay together under ``root``.

    Spark retries interrupted batches. Writes are idempotent: each table records the batches it has
    committed, so a retry updates only the remaining tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for ``streams`` from any source. The caller sets a trigger and starts the query."""
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.outputMode("update").foreachBatch(
            lambda batch, batch_id: self.apply(batch, str(batch_id))
        )

    def table(self, name: str, schema: StructType, **options: str) -> DayTable:
        """Open a day-partitioned table under the job's root."""
        return DayTable(self.spark, f"{self.root}/{name}", schema, **options)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Open a table under the job's root that supports upserts by ``keys``."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load: str) -> None:
        """Process one micro-batch of the prepared stream. ``load`` is the batch ID as a string."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams. Each output row has ``trade_date`` and the input row in a struct named for its stream."""
    combined, *others = (
        df.select("trade_date", struct("*").alias(name)) for name, df in streams.items()
    )
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined


def select_stream_rows(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one input stream's rows from a batch of :func:`union_streams` output."""
    return batch.filter(col(stream_name).isNotNull()).select(f"{stream_name}.*")
