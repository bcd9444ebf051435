"""File formats for lossless round trips of datasets partitioned by ``trade_date``."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tradebook.days import Day, filter_by_day_range


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with matching read and write options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    has_null_text: bool = True

    def write(
        self,
        df: DataFrame,
        path: str,
        compact: bool = False,
        day_column: str = "trade_date",
    ) -> None:
        """Write ``df`` partitioned by ``day_column``. The path must not already exist.

        Set ``compact`` after a shuffle to avoid small files. It rebalances rows into a few files per
        day while still splitting large days across tasks.
        """
        if compact:
            df = df.hint("rebalance", day_column)
        df.write.format(self.name).options(**self.write_options).partitionBy(
            day_column
        ).save(path)

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        start: Day | None = None,
        end: Day | None = None,
    ) -> DataFrame:
        """Read the days from ``start`` to ``end`` as a typed DataFrame, pruning all other partitions."""
        return filter_by_day_range(
            self.read_folders(spark, path, [path], schema), start, end
        )

    def read_folders(
        self,
        spark: SparkSession,
        base_path: str,
        folders: list[str],
        schema: StructType,
    ) -> DataFrame:
        """Read the given partition folders under ``base_path`` as a typed DataFrame."""
        if not folders:
            return empty_table(spark, schema)
        reader = spark.read.format(self.name).options(
            basePath=base_path, **self.read_options
        )
        df = reader.schema(schema).load(folders).select(*schema.names)
        return df if self.has_null_text else df.fillna("")

    def store(self, df: DataFrame, path: str, compact: bool = False) -> DataFrame:
        """Write ``df`` to ``path`` and read it back."""
        self.write(df, path, compact)
        return self.read(df.sparkSession, path, df.schema)


PARQUET = FileFormat("parquet")
PLAIN_TEXT = FileFormat("text")

# Orders and trades: compact UTF-8 lines with explicit nulls and ISO 8601 timestamps without a time zone.
JSON_LINES = FileFormat(
    "json",
    {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
)

# Positions and P&L. Their string columns are keys, so empty fields are read as empty strings, never null.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV = FileFormat(
    "csv", _CSV_DIALECT, {**_CSV_DIALECT, "multiLine": "true"}, has_null_text=False
)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )
