"""Split a log table into nightly loads by arrival date."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradebook.session import resolve_output_folder
from tradebook.sources.folder import Folder


def iter_nightly_loads(
    log_df: DataFrame, skip: Collection[str] = ()
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (date string, DataFrame) pair for each ``received_at`` date not in ``skip``, in ascending order.

    The log is scanned once and staged in the shared folder by date, so each load reads only its own partition.
    """
    spark = log_df.sparkSession
    staging_folder = Folder(spark, resolve_output_folder(spark, None, "loads"))
    dated_df = log_df.withColumn("load", col("received_at").cast("date").cast("string"))
    dated_df.filter(~col("load").isin(list(skip))).write.partitionBy("load").parquet(
        staging_folder.path
    )
    for load in staging_folder.partition_values():
        yield load, spark.read.schema(log_df.schema).parquet(
            f"{staging_folder.path}/load={load}"
        )
