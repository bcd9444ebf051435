"""Mark-to-market valuation of positions and desks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from tradebook.functions.clock import SESSION_MINUTES, next_bar_index, session_time
from tradebook.functions.sums import ascending_sum, money_sum
from tradebook.functions.trading import cash_flow
from tradebook.operators.bars import build_session_bars
from tradebook.operators.ledger import (
    POSITION_KEYS,
    TIME_ORDER,
    compute_period_end_positions,
    book_positions,
)
from tradebook.operators.marks import SYMBOL_DAY
from tradebook.operators.ordered import OrderedGroups

DESK_DAY = ("trade_date", "desk_id")


def compute_positions_with_cash(
    trades: DataFrame,
    groups: OrderedGroups | None = None,
    accounting: str = "long_biased",
) -> DataFrame:
    """Compute positions with their ``cash`` and ``n_trades`` totals in a single pass over the trades."""
    cash_flows = trades.withColumns({"cash": cash_flow(), "n_trades": lit(1)})
    return book_positions(
        cash_flows, groups, accounting, {"cash": ascending_sum, "n_trades": F.sum}
    )


def mark_positions(
    positions: DataFrame, marks: DataFrame, join_keys: Sequence[str] = SYMBOL_DAY
) -> DataFrame:
    """Add ``mark``, ``unreal_pnl`` and ``exposure``. Positions without a mark are valued at cost.

    A symbol has one position per desk and day, so this join has no hot key.
    """
    mark, shares = col("mark"), col("shares")
    return (
        positions.join(marks, list(join_keys), "left")
        .withColumns(
            {"has_mark": mark.isNotNull(), "mark": coalesce(mark, "cost_basis")}
        )
        .withColumns(
            {
                "unreal_pnl": when(
                    col("has_mark"), (mark - col("cost_basis")) * shares
                ).otherwise(0.0),
                "exposure": F.abs(mark * shares),
            }
        )
    )


def value_books(
    positions: DataFrame,
    keys: Sequence[str] = DESK_DAY,
    expected: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate cash, P&L and exposure by ``keys`` from marked positions that include a ``cash`` column.

    ``total_pnl`` follows the desks' convention of cash plus unrealised plus realised P&L, under which
    a purchase appears as a loss. ``net_pnl`` is the economic P&L: cash plus the positions' market value.
    Every key in ``expected`` gets a row, zero-filled if it has no positions. ``also`` lists
    additional aggregates to include.
    """
    if expected is not None:
        positions = positions.unionByName(
            expected.select(*keys).distinct(), allowMissingColumns=True
        )
    cash, unrealised, realised = (
        money_sum(col(name)) for name in ("cash", "unreal_pnl", "realised_pnl")
    )
    return positions.groupBy(*keys).agg(
        cash.alias("cash"),
        unrealised.alias("unreal_pnl"),
        realised.alias("realised_pnl"),
        (cash + unrealised + realised).alias("total_pnl"),
        money_sum(col("exposure")).alias("gross_exposure"),
        count("shares").alias("num_positions"),
        money_sum(col("cash") + col("mark") * col("shares")).alias("net_pnl"),
        *also,
    )


def desk_snapshot(
    trades: DataFrame, marks: DataFrame, accounting: str = "long_biased"
) -> DataFrame:
    """Book the trades and value every desk on every day it traded."""
    return value_books(
        mark_positions(
            compute_positions_with_cash(trades, accounting=accounting), marks
        )
    )


def day_summary(orders: DataFrame, trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Return firm-wide order and trade counts, P&L and cash for each day with an order or a trade."""
    order_counts = orders.groupBy("trade_date").agg(count("*").alias("n_orders"))
    count_aggs = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_orders", "n_trades")
    )
    amount_aggs = (
        money_sum(col(name)).alias(name)
        for name in ("realised_pnl", "unreal_pnl", "cash")
    )
    return (
        mark_positions(compute_positions_with_cash(trades), marks)
        .unionByName(order_counts, allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(*count_aggs, *amount_aggs)
    )


def intraday_pnl(
    trades: DataFrame, quotes: DataFrame, interval_minutes: int = 30
) -> DataFrame:
    """Value each desk at regular intervals, using only the trades and prices up to each ``as_of`` time.

    Trades are booked once, in time order. Each position's state is then forward-filled until its next trade.
    """
    last_bar = SESSION_MINUTES // interval_minutes
    cash_flows = trades.withColumns(
        {
            "bar": greatest(next_bar_index("ts_exec", interval_minutes), lit(1)),
            "cash": cash_flow(),
        }
    ).filter(col("bar") <= last_bar)
    period_positions = compute_period_end_positions(
        cash_flows,
        OrderedGroups.of(trades, POSITION_KEYS, TIME_ORDER),
        "bar",
        totals={"cash": F.sum},
    )

    bar_window = Window.partitionBy(*POSITION_KEYS).orderBy("bar")
    positions = period_positions.withColumns(
        {
            "cash": F.sum("cash").over(bar_window),
            "realised_pnl": F.sum("realised_pnl").over(bar_window),
            "held_until": lead("bar", default=last_bar + 1).over(bar_window) - 1,
        }
    ).withColumn("bar", explode(sequence("bar", "held_until")))

    marks = build_session_bars(quotes, interval_minutes, last_bar + 1).select(
        *SYMBOL_DAY, "bar", col("mid").alias("mark")
    )
    schedule = (
        trades.select(*DESK_DAY)
        .distinct()
        .withColumn("bar", explode(sequence(lit(1), lit(last_bar))))
    )
    valuations = value_books(
        mark_positions(positions, marks, [*SYMBOL_DAY, "bar"]),
        [*DESK_DAY, "bar"],
        schedule,
    )
    return valuations.withColumn(
        "as_of", session_time(col("bar") * interval_minutes)
    ).drop("bar")
