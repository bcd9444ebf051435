"""Jobs that replay stored tables through the streaming jobs and return the final results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradebook.days import collect_trading_days
from tradebook.functions.clock import SESSION_MINUTES, get_wall_time
from tradebook.operators.marks import opening_marks
from tradebook.session import resolve_output_folder
from tradebook.sources.inputs import InputTables
from tradebook.streaming.books import (
    LiveDailyCash,
    LiveDeskSnapshot,
    LivePnl,
    LivePositions,
)
from tradebook.streaming.fills import LiveFills, LiveFillsAtCurrentMid
from tradebook.streaming.monitors import (
    LateTradeAlerts,
    LiveMarks,
    LiveOrderFeed,
    LiveOrderFlow,
)
from tradebook.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    at_times,
    at_times_in_order,
    replay,
)


def stream_fills(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Fill orders at opening prices as they arrive, appending each trade exactly once."""
    inputs = InputTables(spark, data_dir)
    job = LiveFills(
        spark, resolve_output_folder(spark, out, "live"), opening_marks(inputs.quotes)
    )
    return replay(job, inputs.orders, batches=batches)


def stream_fills_current_mid(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Fill an order stream against a quote stream, updating fills when quotes arrive late."""
    inputs = InputTables(spark, data_dir)
    job = LiveFillsAtCurrentMid(spark, resolve_output_folder(spark, out, "live"))
    return replay(job, inputs.orders, inputs.quotes, batches=batches).drop("trade_id")


def stream_positions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain positions from a trade stream with at-least-once delivery."""
    job = LivePositions(spark, resolve_output_folder(spark, out, "live"))
    return replay(job, InputTables(spark, data_dir).trades, batches=batches)


def stream_daily_cash(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    lateness_days: int = 2,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate daily cash per desk from a trade stream, then backfill trades that arrived after their day was finalised."""
    trades = InputTables(spark, data_dir).trades
    job = LiveDailyCash(spark, resolve_output_folder(spark, out, "live"), lateness_days)
    replay(job, trades, batches=batches, state_partitions=state_partitions)
    job.catch_up(trades)
    return job.result()


def stream_desk_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run the daily pipeline as a stream: fill orders, book the trades and update desk valuations."""
    inputs = InputTables(spark, data_dir)
    job = LiveDeskSnapshot(
        spark, resolve_output_folder(spark, out, "live"), opening_marks(inputs.quotes)
    )
    return replay(job, inputs.orders, batches=batches)


def stream_live_pnl(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every_minutes: int | None = None,
) -> DataFrame:
    """Build a time series of each desk's P&L and exposure, revalued whenever trades or quotes arrive.

    Both tables share micro-batch boundaries: trades are split by arrival time and quotes by event time. Batches end
    every ``every_minutes`` within each session or, if it is not set, mid-session on evenly spaced days.
    """
    inputs = InputTables(spark, data_dir)
    days = collect_trading_days(inputs.trades)
    if every_minutes:
        cutoffs = [
            get_wall_time(day, minute)
            for day in days
            for minute in range(every_minutes, SESSION_MINUTES + 1, every_minutes)
        ]
    else:
        cutoffs = [
            get_wall_time(days[len(days) * i // batches], SESSION_MINUTES // 2)
            for i in range(1, batches)
            if days
        ]
    splitters = [
        partial(at_times_in_order, cutoffs, "received_at"),
        partial(at_times, cutoffs, "ts"),
    ]
    return replay(
        LivePnl(spark, resolve_output_folder(spark, out, "live")),
        inputs.trades,
        inputs.quotes,
        batches=splitters,
    )


def stream_latest_marks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the latest mid per symbol, handling late, duplicate and corrected quotes."""
    job = LiveMarks(spark, resolve_output_folder(spark, out, "live"))
    return replay(
        job,
        InputTables(spark, data_dir).quotes,
        batches=batches,
        state_partitions=state_partitions,
    )


def stream_order_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest the raw order feed as a stream, quarantining invalid lines and deduplicating by order ID."""
    job = LiveOrderFeed(spark, resolve_output_folder(spark, out, "live"))
    return replay(
        job, InputTables(spark, data_dir).table("order_feed"), batches=batches
    )


def stream_order_flow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Aggregate each desk's order count, volume and mix in one-minute windows."""
    job = LiveOrderFlow(spark, resolve_output_folder(spark, out, "live"))
    return replay(job, InputTables(spark, data_dir).orders, batches=batches)


def stream_late_trades(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    limit_minutes: int = 15,
) -> DataFrame:
    """Flag out-of-order trades that arrive too late for the desk's streaming ledger to sequence them."""
    job = LateTradeAlerts(
        spark, resolve_output_folder(spark, out, "live"), limit_minutes
    )
    return replay(job, InputTables(spark, data_dir).trades, batches=batches)
