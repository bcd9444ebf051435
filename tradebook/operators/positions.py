"""Position analytics: multi-day carry-forward, booking order and accounting rule comparisons, and short periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lead, lit, when

from tradebook.days import day_array, collect_trading_days
from tradebook.functions.trading import signed_quantity
from tradebook.operators.ledger import (
    BOOKING_ORDER,
    POSITION_KEYS,
    TIME_ORDER,
    compute_period_end_positions,
    book_positions,
)
from tradebook.operators.ordered import OrderedGroups, latest, total


def net_shares(trades: DataFrame) -> DataFrame:
    """Compute closing ``shares`` per position. Booking order does not affect the result, so a sum is enough."""
    changes = trades.select(
        *POSITION_KEYS, "seq", signed_quantity().alias("change")
    ).distinct()
    return changes.groupBy(*POSITION_KEYS).agg(F.sum("change").alias("shares"))


def carry_positions(trades: DataFrame, accounting: str = "signed") -> DataFrame:
    """Carry positions forward across days, returning a closing snapshot for each day they are traded or held.

    ``realised_pnl`` and ``n_trades`` are daily values, not cumulative.
    """
    holding_keys = ("symbol", "desk_id")
    groups = OrderedGroups.of(trades, holding_keys, ("trade_date", "seq"))
    daily_positions = compute_period_end_positions(
        trades.withColumn("n_trades", lit(1)),
        groups,
        "trade_date",
        accounting,
        {"n_trades": F.sum},
    )

    trade_date = col("trade_date")
    next_trade_date = col("next_traded")
    days_held = F.filter(
        day_array(collect_trading_days(trades)),
        lambda day: (day >= trade_date)
        & (next_trade_date.isNull() | (day < next_trade_date)),
    )
    is_trade_date = col("day") == trade_date
    return (
        daily_positions.withColumn(
            "next_traded",
            lead(trade_date).over(
                Window.partitionBy(*holding_keys).orderBy(trade_date)
            ),
        )
        .withColumn(
            "day",
            explode(when(col("shares") != 0, days_held).otherwise(array(trade_date))),
        )
        .select(
            col("day").alias("trade_date"),
            "desk_id",
            "symbol",
            "shares",
            "cost_basis",
            when(is_trade_date, col("realised_pnl"))
            .otherwise(0.0)
            .alias("realised_pnl"),
            when(is_trade_date, col("n_trades")).otherwise(0).alias("n_trades"),
        )
    )


def booking_order_impact(trades: DataFrame) -> DataFrame:
    """Return positions booked out of execution time order, with cost basis and realized P&L under each ordering."""
    booking_groups = OrderedGroups.of(trades, POSITION_KEYS, BOOKING_ORDER)
    time_groups = OrderedGroups.of(trades, POSITION_KEYS, TIME_ORDER)

    ranked_trades = booking_groups.running(
        booking_groups.distinct(trades.select(*POSITION_KEYS, *TIME_ORDER)),
        booked_rank=total(lit(1)),
    )
    out_of_order = (
        time_groups.running(ranked_trades, timed_rank=total(lit(1)))
        .groupBy(*POSITION_KEYS)
        .agg(
            count("*").alias("n_trades"),
            count_if(col("booked_rank") != col("timed_rank")).alias("n_moved"),
        )
        .filter(col("n_moved") > 0)
    )
    for label, groups in (("booked", booking_groups), ("timed", time_groups)):
        positions = book_positions(trades, groups).select(
            *POSITION_KEYS,
            col("cost_basis").alias(f"basis_{label}"),
            col("realised_pnl").alias(f"realised_{label}"),
        )
        out_of_order = out_of_order.join(positions, list(POSITION_KEYS))
    return out_of_order.select(
        "trade_date", "desk_id", "symbol", *out_of_order.columns[len(POSITION_KEYS) :]
    )


def accounting_gap(trades: DataFrame) -> DataFrame:
    """Compare realized P&L per desk and day under both accounting rules, which diverge once a position is short."""
    groups = OrderedGroups.of(trades, POSITION_KEYS, BOOKING_ORDER)
    long_biased_pnl, signed_pnl = (
        book_positions(trades, groups, rule).select(
            *POSITION_KEYS, col("realised_pnl").alias(rule)
        )
        for rule in ("long_biased", "signed")
    )
    return (
        long_biased_pnl.join(signed_pnl, list(POSITION_KEYS))
        .groupBy("trade_date", "desk_id")
        .agg(
            count("*").alias("num_positions"),
            F.sum("long_biased").alias("realised_long_biased"),
            F.sum("signed").alias("realised_signed"),
            F.sum(col("long_biased") - col("signed")).alias("overstatement"),
        )
    )


def short_spells(trades: DataFrame) -> DataFrame:
    """Return one row per run of consecutive trades that leave a position short, with the covering trade, if any."""
    changes = trades.select(
        *POSITION_KEYS, "seq", "ts_exec", signed_quantity().alias("change")
    )
    groups = OrderedGroups.of(changes, POSITION_KEYS, BOOKING_ORDER)
    is_short = col("shares") < 0
    was_short = col("shares") - col("change") < 0
    short_period_trades = groups.running(
        groups.distinct(changes), shares=total(col("change"))
    ).filter(is_short | was_short)
    return (
        groups.running(
            short_period_trades, start_seq=latest(when(~was_short, col("seq")))
        )
        .groupBy("trade_date", "desk_id", "symbol", "start_seq")
        .agg(
            F.max(when(~was_short, col("ts_exec"))).alias("start_ts"),
            count_if(is_short).alias("n_trades"),
            F.min("shares").alias("deepest_shares"),
            F.max(when(~is_short, col("seq"))).alias("cover_seq"),
            F.max(when(~is_short, col("ts_exec"))).alias("cover_ts"),
        )
    )
