"""Reports stored alongside a job's output: rows that need review and data quality metrics."""

import logging
import uuid

from pyspark.sql import DataFrame

from tradebook.sources.folder import Folder

log = logging.getLogger("tradebook")


def report_rows(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` as the Parquet table ``<folder>/<name>`` and log its path."""
    rows.write.parquet(f"{folder}/{name}")
    log.info("%s: see %s/%s", name, folder, name)


def report_metrics(metrics_df: DataFrame, folder: str, name: str) -> dict:
    """Log the single row of ``metrics_df``, write it as JSON to ``folder`` and return it as a dict."""
    metrics = metrics_df.first().asDict()
    Folder(metrics_df.sparkSession, folder).write_json(
        f"{name}-{uuid.uuid4().hex}.json", metrics
    )
    log.info("%s: %s", name, metrics)
    return metrics
