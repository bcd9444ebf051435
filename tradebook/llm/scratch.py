"""Intermediate tables written to shared storage so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradebook.session import resolve_output_folder, settings

# A table's upstream shuffle files are never read once it is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """Context manager for a temporary folder. Materialize any result needed after the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = resolve_output_folder(spark, None, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        root = self._spark._jvm.org.apache.hadoop.fs.Path(self._root)
        root.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(root, True)

    def new_path(self) -> str:
        """Return a unique path in the scratch folder."""
        return f"{self._root}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate its lineage."""
        path = self.new_path()
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
