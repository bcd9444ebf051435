"""Jobs for client statements, segmentation and behaviour analytics."""

from pyspark.sql import DataFrame, SparkSession

from tradebook.days import Day
from tradebook.models import anomalies, forecasts, segments
from tradebook.models.evaluation import compute_error_metrics
from tradebook.operators import clients, reconciliation, sketches
from tradebook.session import resolve_output_folder
from tradebook.sources.formats import PARQUET
from tradebook.sources.inputs import InputTables
from tradebook.sources.reports import report_metrics
from tradebook.sources.schemas import CLIENT_SKETCHES_SCHEMA


def enrich_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each account with its segment's expected order rate and sizes."""
    inputs = InputTables(spark, data_dir)
    return clients.enrich_clients(inputs.accounts, inputs.segments)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's observed order rate and sizes, in the same format as the segment settings."""
    inputs = InputTables(spark, data_dir)
    return clients.segment_profile(inputs.accounts, inputs.orders)


def client_outliers(
    spark: SparkSession, data_dir: str, z_limit: float = 4.0
) -> DataFrame:
    """Find the days on which a client's order count or size is an outlier for its segment."""
    inputs = InputTables(spark, data_dir)
    return clients.client_outliers(
        inputs.orders, inputs.accounts, inputs.segments, z_limit
    )


def client_statements(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each client's daily statement of shares traded, fees and cash."""
    inputs = InputTables(spark, data_dir)
    statements = reconciliation.client_statements(
        inputs.trades, inputs.orders, inputs.accounts
    )
    return PARQUET.store(
        statements,
        f"{resolve_output_folder(spark, out, 'clients')}/statements",
        compact=True,
    )


def approx_active_clients(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Write a cardinality sketch per desk and day, then estimate distinct clients from ``start`` to ``end``."""
    path = f"{resolve_output_folder(spark, out, 'clients')}/sketches"
    PARQUET.write(
        sketches.build_client_sketches(InputTables(spark, data_dir).orders),
        path,
        compact=True,
    )
    return sketches.estimate_active_clients(
        PARQUET.read(spark, path, CLIENT_SKETCHES_SCHEMA, start, end)
    )


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order size per segment."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_order_size_quantiles(inputs.orders, inputs.accounts)


def fit_segment_mixture(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Refit the segment settings with a mixture model of order behaviour, without relying on account labels."""
    inputs = InputTables(spark, data_dir)
    return segments.fit_segment_mixture(
        inputs.accounts, inputs.orders, inputs.segments, iterations
    )


def predict_client_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each account's segment from its orders and report test accuracy under ``out``."""
    inputs = InputTables(spark, data_dir)
    predictions = segments.predict_client_segments(
        inputs.accounts, inputs.orders, inputs.segments
    )
    report_metrics(
        segments.compute_accuracy_metrics(predictions),
        resolve_output_folder(spark, out, "segments"),
        "accuracy",
    )
    return predictions


def cluster_clients(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster clients by order behaviour to suggest new segments."""
    return segments.cluster_clients(InputTables(spark, data_dir).orders, n_clusters)


def forecast_client_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each client's orders for the last two days and report test errors under ``out``."""
    inputs = InputTables(spark, data_dir)
    predictions = forecasts.forecast_client_orders(
        inputs.accounts, inputs.orders, inputs.segments
    )
    metrics = compute_error_metrics(
        predictions, "actual_orders", "forecast_orders", "baseline_orders"
    )
    report_metrics(
        metrics,
        resolve_output_folder(spark, out, "client-orders"),
        "mean_absolute_error",
    )
    return predictions


def score_unusual_orders(
    spark: SparkSession, data_dir: str, review_score: float = anomalies.REVIEW_THRESHOLD
) -> DataFrame:
    """Compute each order's anomaly score relative to its client's usual symbols, sizes, times and limit prices."""
    inputs = InputTables(spark, data_dir)
    return anomalies.score_unusual_orders(
        inputs.orders, inputs.accounts, inputs.quotes, review_score
    )
