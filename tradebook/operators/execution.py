"""Execution quality metrics that compare trade and limit prices with market prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    stddev_samp,
    when,
)

from tradebook.functions.clock import minutes
from tradebook.functions.literals import typed_literal
from tradebook.functions.prices import BASIS_POINTS
from tradebook.functions.trading import (
    is_buy,
    is_marketable,
    limit_offset,
    signed_quantity,
    trade_slippage,
)
from tradebook.operators.fills import filter_valid_limit_orders
from tradebook.operators.marks import attach_current_mid, attach_mark, closing_marks
from tradebook.operators.valuation import DESK_DAY


def trades_at_mid(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each distinct trade with the ``mid`` as of its execution time, or null if unavailable."""
    return attach_current_mid(trades, quotes, "ts_exec")


def slippage_stats(
    trades: DataFrame, quotes: DataFrame, by: Sequence[str] = (*DESK_DAY, "side")
) -> DataFrame:
    """Compute the mean and sample standard deviation of slippage from the prevailing mid, including outliers."""
    return (
        trades_at_mid(trades, quotes)
        .withColumn("side", when(is_buy(), "BUY").otherwise("SELL"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_trades"),
            count("mid").alias("n_priced"),
            avg(trade_slippage()).alias("mean_slippage"),
            stddev_samp(trade_slippage()).alias("std_slippage"),
        )
    )


def trade_markouts(
    trades: DataFrame, quotes: DataFrame, horizons: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Compute markouts per desk and day at ``horizons`` minutes after execution, in basis points of notional."""
    trade_horizons = (
        trades.filter((col("qty_exec") > 0) & (col("px_exec") > 0))
        .withColumn(
            "horizon_minutes", explode(typed_literal(list(horizons), "array<bigint>"))
        )
        .withColumn("due", col("ts_exec") + minutes(col("horizon_minutes")))
    )
    notional = F.sum(col("px_exec") * col("qty_exec"))
    markout_pnl = F.sum(signed_quantity() * (col("mid") - col("px_exec")))
    return (
        attach_current_mid(trade_horizons, quotes, "due")
        .filter(col("mid").isNotNull())
        .groupBy(*DESK_DAY, "horizon_minutes")
        .agg(
            count("*").alias("n_trades"),
            notional.alias("notional"),
            (markout_pnl * BASIS_POINTS / notional).alias("markout_bps"),
        )
    )


def pnl_attribution(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Attribute each desk's daily P&L to execution relative to the mid, market movement to the close, and fees.

    Falls back to the execution price when the mid or closing price is missing.
    """
    execution_mid = coalesce("mid", "px_exec")
    closing_price = coalesce("mark", "px_exec")
    return (
        attach_mark(trades_at_mid(trades, quotes), closing_marks(quotes))
        .groupBy(*DESK_DAY)
        .agg(
            count("*").alias("n_trades"),
            F.sum(signed_quantity() * (execution_mid - col("px_exec"))).alias(
                "execution_pnl"
            ),
            F.sum(signed_quantity() * (closing_price - execution_mid)).alias(
                "market_pnl"
            ),
            F.sum("fee").alias("fees"),
        )
        .withColumn("net_pnl", col("execution_pnl") + col("market_pnl") - col("fees"))
    )


def limit_offset_stats(
    orders: DataFrame, marks: DataFrame, by: Sequence[str] = ("desk_id", "side")
) -> DataFrame:
    """Summarise limit price offsets from the mark and count the orders that are marketable at the mark."""
    offset = limit_offset(col("mark"))
    return (
        attach_mark(filter_valid_limit_orders(orders), marks, "inner")
        .groupBy(*by)
        .agg(
            count("*").alias("n_orders"),
            count_if(is_marketable(col("mark"))).alias("n_marketable"),
            avg(offset).alias("mean_offset"),
            stddev_samp(offset).alias("std_offset"),
        )
    )
