"""The firm's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradebook.sources.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class InputTables:
    """Reads ``<folder>/<table>.parquet``, which may be a file or a folder, with its declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by its name in ``INPUT_SCHEMAS``."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def quotes(self) -> DataFrame:
        """Market mid prices."""
        return self.table("mid_quotes")

    @property
    def orders(self) -> DataFrame:
        """Client orders as received by the desks."""
        return self.table("client_orders")

    @property
    def trades(self) -> DataFrame:
        """Executions reported by venues. May contain duplicates."""
        return self.table("desk_trades")

    @property
    def accounts(self) -> DataFrame:
        """Client accounts, one row per client."""
        return self.table("client_accounts")

    @property
    def segments(self) -> DataFrame:
        """Assumed behaviour parameters for each client segment."""
        return self.table("segment_params")

    @property
    def day_files(self) -> DataFrame:
        """The archive of the branch books' daily runs, one row per file."""
        return self.table("day_files")
