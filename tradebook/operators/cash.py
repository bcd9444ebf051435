"""Desk cash balances, which reset to zero each day. A desk-day is nearly always a hot key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tradebook.functions.trading import cash_flow, is_buy
from tradebook.operators.ordered import OrderedGroups, total
from tradebook.operators.valuation import DESK_DAY


def running_cash(trades: DataFrame) -> DataFrame:
    """Return each distinct trade's ``cash_flow`` and the desk's running ``cash`` balance, in booking order."""
    flows = trades.select("seq", *DESK_DAY, "trade_id", cash_flow().alias("cash_flow"))
    groups = OrderedGroups.of(flows, DESK_DAY, ["seq"])
    return groups.running(groups.distinct(flows), cash=total(col("cash_flow"))).select(
        *flows.columns, "cash"
    )


def desk_cash(trades: DataFrame) -> DataFrame:
    """Aggregate purchases, sales, fees, closing cash and ``peak_funding`` per desk and day.

    Peak funding is the largest overdraft in execution order. Trades with the same timestamp are netted.
    """
    notional = col("px_exec") * col("qty_exec")
    amounts = trades.select(
        *DESK_DAY,
        "ts_exec",
        "seq",
        lit(1).alias("n_trades"),
        when(is_buy(), notional).otherwise(0.0).alias("bought"),
        when(is_buy(), 0.0).otherwise(notional).alias("sold"),
        col("fee").alias("fees"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_trades", "bought", "sold", "fees")
    ]
    net_flow = col("sold") - col("bought") - col("fees")

    groups = OrderedGroups.of(amounts, DESK_DAY, ["ts_exec"])
    totals_by_timestamp = (
        groups.distinct(amounts).groupBy(*groups.parts, "ts_exec").agg(*sum_exprs)
    )
    return (
        groups.running(totals_by_timestamp, balance=total(net_flow))
        .groupBy(*DESK_DAY)
        .agg(
            *sum_exprs,
            F.sum(net_flow).alias("cash"),
            greatest(lit(0.0), -F.min("balance")).alias("peak_funding"),
        )
    )
