"""Back-office reconciliation of trades against orders, clients and the commission schedule.

Trades are pre-aggregated by order ID to avoid join skew, even if one ID accounts for a third of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tradebook.functions.trading import (
    COMMISSION_PER_SHARE,
    MINIMUM_COMMISSION,
    cash_flow,
    commission,
    is_buy,
)
from tradebook.operators.fills import normalize_orders
from tradebook.operators.orders import latest_versions

# Fees are charged in whole cents, so differences of up to about half a cent are rounding error.
FEE_TOLERANCE = 0.006


def reconcile_orders_trades(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile trades against the latest order versions, returning a ``status`` per order ID in either table."""
    terms = struct("trade_date", "desk_id", "symbol", "side").alias("terms")
    latest_orders = latest_versions(
        normalize_orders(orders).select(
            "order_id", "seq", terms, col("qty").alias("ordered_qty")
        )
    )
    trade_totals = (
        trades.filter(col("order_id").isNotNull())
        .select("order_id", "seq", terms, "qty_exec")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.sum("qty_exec").alias("filled_qty"),
            count("*").alias("n_trades"),
            F.min("terms").alias("lowest_terms"),
            F.max("terms").alias("highest_terms"),
        )
    )
    ordered_qty = col("ordered_qty")
    filled_qty = col("filled_qty")
    status = (
        when(ordered_qty.isNull(), "NO_ORDER")
        .when(filled_qty.isNull(), "NO_TRADE")
        .when(
            (col("lowest_terms") != col("terms"))
            | (col("highest_terms") != col("terms")),
            "MISMATCH",
        )
        .when(filled_qty > ordered_qty, "OVERFILLED")
        .when(filled_qty < ordered_qty, "UNDERFILLED")
        .otherwise("FILLED")
    )
    return (
        latest_orders.join(trade_totals, "order_id", "full")
        .select(
            "order_id", status.alias("status"), "ordered_qty", "filled_qty", "n_trades"
        )
        .fillna(0, ["filled_qty", "n_trades"])
    )


def find_rows_without_order_id(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Return orders and trades that cannot be reconciled because ``order_id`` is null."""

    def filter_null_order_ids(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(col("order_id").isNull()).select(
            lit(kind).alias("kind"), "seq", "trade_date", "desk_id", "symbol"
        )

    return filter_null_order_ids(orders, "ORDER").unionByName(
        filter_null_order_ids(trades, "TRADE").distinct()
    )


def client_statements(
    trades: DataFrame, orders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate shares, fees and cash per client and day. Unmatched trades are grouped under a null ``client_id``."""
    metrics = {
        "n_trades": lit(1),
        "shares_bought": when(is_buy(), col("qty_exec")).otherwise(0),
        "shares_sold": when(is_buy(), 0).otherwise(col("qty_exec")),
        "fees": col("fee"),
        "net_cash": cash_flow(),
    }
    order_totals = (
        trades.select(
            "seq", "trade_date", "order_id", "side", "qty_exec", "px_exec", "fee"
        )
        .distinct()
        .groupBy("trade_date", "order_id")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    return (
        order_totals.join(
            latest_versions(orders.select("order_id", "seq", "client_id")),
            "order_id",
            "left",
        )
        .groupBy("trade_date", "client_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .join(accounts, "client_id", "left")
        .select("trade_date", "client_id", "segment", *metrics)
    )


def commission_audit(
    trades: DataFrame,
    per_share: float = COMMISSION_PER_SHARE,
    minimum: float = MINIMUM_COMMISSION,
    tolerance: float = FEE_TOLERANCE,
) -> DataFrame:
    """Return trades whose fee differs from the commission schedule by more than ``tolerance``.

    ``overcharge`` holds the difference and is negative for undercharged trades.
    """
    return (
        trades.select("seq", "trade_date", "desk_id", "trade_id", "qty_exec", "fee")
        .withColumn("scheduled_fee", commission(col("qty_exec"), per_share, minimum))
        .withColumn("overcharge", col("fee") - col("scheduled_fee"))
        .filter(F.abs("overcharge") > tolerance)
        .distinct()
    )
