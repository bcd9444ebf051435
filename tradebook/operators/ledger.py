"""The position ledger: shares, average cost and realized P&L.

Trades are booked sequentially in the JVM using the selected accounting rule. A position with more than
``spark.tradebook.stretchTrades`` trades is split into chunks of that size, which are booked in parallel
once the ``stretches`` module has computed each chunk's opening state. Chunk boundaries are counted from
a position's first trade, so its result is independent of other rows, file layout and the cluster.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tradebook.functions.scans import build_exclusive_scan_sql
from tradebook.functions.trading import is_buy, signed_quantity
from tradebook.operators.accounting import Accounting, position_state_sql
from tradebook.operators.ordered import OrderedGroups, total
from tradebook.operators.stretches import with_opening_position

TRADES_PER_CHUNK_CONF = "spark.tradebook.stretchTrades"

POSITION_KEYS = ("symbol", "trade_date", "desk_id")
BOOKING_ORDER = ("seq",)
TIME_ORDER = ("ts_exec", "seq")

# Extra columns to aggregate alongside the ledger, mapped to their aggregate functions. Each function
# must be able to re-aggregate its own partial results, such as ``F.sum`` or ``F.max``.
Totals = Mapping[str, Callable[[str], Column]]

_STATE_COLUMNS = ("book.shares", "book.basis AS cost_basis")


def book_positions(
    trades: DataFrame,
    groups: OrderedGroups | None = None,
    accounting: str = "long_biased",
    totals: Totals | None = None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Compute the final ``shares``, ``cost_basis`` and ``realised_pnl`` of every position, including flat ones.

    ``groups`` defines the position keys and booking order, defaulting to day, desk and symbol in
    ``seq`` order. Trades are deduplicated and fees are ignored. ``opening`` is a previous result
    of this function to use as the initial state.
    """
    rule = Accounting.named(accounting)
    totals = totals or {}
    groups = groups or OrderedGroups.of(trades, POSITION_KEYS, BOOKING_ORDER)
    closing_states = _build_trade_chunks(
        _entries(trades, groups, list(totals), opening), groups, rule, [], totals
    ).withColumn(
        "book", expr(f"aggregate(trades, opening, (book, trade) -> {rule.booked})")
    )
    if "stretch" in closing_states.columns:
        closing_states = closing_states.groupBy(*groups.keys).agg(
            max_by("book", "stretch").alias("book"), *_build_aggregates(totals)
        )
    return closing_states.selectExpr(
        *groups.keys, *_STATE_COLUMNS, "book.realised AS realised_pnl", *totals
    )


def compute_period_end_positions(
    trades: DataFrame,
    groups: OrderedGroups,
    period_col: str,
    accounting: str = "long_biased",
    totals: Totals | None = None,
) -> DataFrame:
    """Compute each position's state at the end of every period in which it trades.

    ``period_col`` is a calendar column, such as the day, that must be non-decreasing in booking order.
    ``shares`` and ``cost_basis`` are period-end values; ``realised_pnl`` and the totals cover
    that period only.
    """
    totals = totals or {}
    closing_state = max_by("book", struct(*groups.order)).alias("book")
    return (
        _compute_running_positions(
            trades, groups, Accounting.named(accounting), [period_col, *totals]
        )
        .groupBy(*groups.keys, period_col)
        .agg(
            closing_state,
            F.sum("gain").alias("realised_pnl"),
            *_build_aggregates(totals),
        )
        .selectExpr(*groups.keys, period_col, *_STATE_COLUMNS, "realised_pnl", *totals)
    )


def position_history(
    trades: DataFrame,
    groups: OrderedGroups | None = None,
    accounting: str = "long_biased",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``shares``, ``cost_basis`` and ``realised_pnl`` after each trade, along with the ``keep`` columns."""
    rule = Accounting.named(accounting)
    groups = groups or OrderedGroups.of(trades, POSITION_KEYS, BOOKING_ORDER)
    passthrough_cols = _deduplicate_names(*groups.keys, *groups.order, *keep)
    return _compute_running_positions(trades, groups, rule, keep).selectExpr(
        *passthrough_cols, *_STATE_COLUMNS, "book.realised AS realised_pnl"
    )


def _compute_running_positions(
    trades: DataFrame, groups: OrderedGroups, rule: Accounting, keep: Sequence[str]
) -> DataFrame:
    """Return each distinct trade with its post-trade position state (``book``) and realized ``gain``."""
    prior_states = expr(
        build_exclusive_scan_sql("trades", "opening", f"(book, trade) -> {rule.booked}")
    )
    trade_fields = (
        f"trade.{name}"
        for name in _deduplicate_names(*groups.order, *keep)
        if name not in groups.keys
    )
    return (
        _build_trade_chunks(_entries(trades, groups, keep), groups, rule, keep, {})
        .select(
            *groups.keys,
            inline(
                arrays_zip(col("trades").alias("trade"), prior_states.alias("book"))
            ),
        )
        .selectExpr(
            *groups.keys,
            *trade_fields,
            f"{rule.sql('gain')} AS gain",
            f"{rule.booked} AS book",
        )
    )


def _entries(
    trades: DataFrame,
    groups: OrderedGroups,
    keep: Sequence[str],
    opening: DataFrame | None = None,
) -> DataFrame:
    """Convert trades and any opening positions into deduplicated ledger entries for the accounting rules."""
    entries = trades.select(
        *_deduplicate_names(*groups.keys, *groups.order, *keep, "px_exec"),
        is_buy().alias("is_buy"),
        signed_quantity().alias("change"),
        lit(None).cast("double").alias("brought"),
    )
    if opening is not None:
        # Opening positions have null ordering columns, so they sort first.
        opening_exprs = (
            "shares AS change",
            "cost_basis AS px_exec",
            "realised_pnl AS brought",
        )
        entries = entries.unionByName(
            opening.selectExpr(*groups.keys, *keep, *opening_exprs),
            allowMissingColumns=True,
        )
    return groups.distinct(entries)


def _build_trade_chunks(
    entries: DataFrame,
    groups: OrderedGroups,
    rule: Accounting,
    keep: Sequence[str],
    totals: Totals,
) -> DataFrame:
    """Return one row per chunk, with its sorted ``trades`` and ``opening`` position state.

    The chunk index column, ``stretch``, is omitted if every position is known to fit in a single chunk.
    """
    chunk_size = int(entries.sparkSession.conf.get(TRADES_PER_CHUNK_CONF, "100000"))
    trade = struct(
        *_deduplicate_names(
            *groups.order, *keep, "px_exec", "is_buy", "change", "brought"
        )
    )
    agg_exprs = [
        sort_array(collect_list(trade)).alias("trades"),
        *_build_aggregates(totals),
    ]
    if groups.longest <= chunk_size:
        return (
            entries.groupBy(*groups.keys)
            .agg(*agg_exprs)
            .withColumn("opening", expr(position_state_sql()))
        )

    numbered_entries = groups.running(
        entries,
        nth=total(col("brought").isNull().cast("int")),
        shares=total(col("change")),
    )
    chunk_index = expr(f"greatest(nth - 1, 0) div {chunk_size}").alias("stretch")
    opening_shares = min_by(col("shares") - col("change"), "nth").alias("held")
    return with_opening_position(
        numbered_entries.groupBy(*groups.keys, chunk_index).agg(
            *agg_exprs, opening_shares
        ),
        groups.keys,
        chunk_size,
        rule,
    )


def _build_aggregates(totals: Totals) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in totals.items()]


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
