"""Jobs that evaluate executions against market prices, orders and the commission schedule."""

from pyspark.sql import DataFrame, SparkSession

from tradebook.functions.trading import COMMISSION_PER_SHARE, MINIMUM_COMMISSION
from tradebook.models import forecasts, slippage
from tradebook.models.evaluation import compute_error_metrics
from tradebook.operators import execution, reconciliation, resting, sketches
from tradebook.operators.marks import opening_marks
from tradebook.session import resolve_output_folder
from tradebook.sources.inputs import InputTables
from tradebook.sources.reports import report_metrics, report_rows


def slippage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slippage against the prevailing mid by day, desk and side."""
    inputs = InputTables(spark, data_dir)
    return execution.slippage_stats(inputs.trades, inputs.quotes)


def approx_slippage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each desk's daily execution cost."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_execution_cost_quantiles(inputs.trades, inputs.quotes)


def fit_slippage_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each desk's slippage mean and standard deviation, excluding trades with erroneous prices."""
    inputs = InputTables(spark, data_dir)
    return slippage.fit_slippage_robust(inputs.trades, inputs.quotes)


def slippage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of execution cost on trade size for each desk."""
    inputs = InputTables(spark, data_dir)
    return slippage.fit_slippage_regression(inputs.trades, inputs.quotes)


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's markouts (signed post-trade price moves) at 1, 5 and 30 minutes."""
    inputs = InputTables(spark, data_dir)
    return execution.trade_markouts(inputs.trades, inputs.quotes)


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each desk's daily P&L to execution, subsequent market moves and fees."""
    inputs = InputTables(spark, data_dir)
    return execution.pnl_attribution(inputs.trades, inputs.quotes)


def limit_offset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise limit price offsets from the opening price by desk and side."""
    inputs = InputTables(spark, data_dir)
    return execution.limit_offset_stats(inputs.orders, opening_marks(inputs.quotes))


def resting_limit_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate when limit orders that were not marketable on arrival would have filled if left open."""
    inputs = InputTables(spark, data_dir)
    return resting.resting_limit_fills(inputs.orders, inputs.quotes)


def limit_fill_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict limit order fill probabilities for the last two days and report test errors under ``out``."""
    inputs = InputTables(spark, data_dir)
    predictions = forecasts.predict_limit_fills(
        inputs.orders, inputs.trades, inputs.quotes
    )
    metrics = compute_error_metrics(
        predictions, "filled", "fill_probability", "baseline_rate", power=2
    )
    report_metrics(
        metrics, resolve_output_folder(spark, out, "limit-fills"), "mean_squared_error"
    )
    return predictions.drop("baseline_rate")


def reconcile_orders_trades(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reconcile orders with reported trades. Rows in either table with no order ID are reported under ``out``."""
    inputs = InputTables(spark, data_dir)
    missing_id_rows = reconciliation.find_rows_without_order_id(
        inputs.orders, inputs.trades
    )
    report_rows(
        missing_id_rows,
        resolve_output_folder(spark, out, "reconciliation"),
        "without_order_id",
    )
    return reconciliation.reconcile_orders_trades(inputs.orders, inputs.trades)


def commission_audit(
    spark: SparkSession,
    data_dir: str,
    per_share: float = COMMISSION_PER_SHARE,
    minimum: float = MINIMUM_COMMISSION,
) -> DataFrame:
    """Find trades whose fee does not match the commission schedule."""
    return reconciliation.commission_audit(
        InputTables(spark, data_dir).trades, per_share, minimum
    )
