"""Convert orders into trades. Orders are all-or-none: there are no partial fills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, upper, when

from tradebook.functions.ids import stable_id
from tradebook.functions.prices import DEFAULT_PRICE, is_finite, is_valid_price
from tradebook.functions.trading import (
    COMMISSION_PER_SHARE,
    FILLED_STATUSES,
    MINIMUM_COMMISSION,
    SIDES,
    sign_by_side,
    commission,
    execution_price,
    fill_status,
)
from tradebook.operators.marks import SYMBOL_DAY, attach_current_mid, attach_mark
from tradebook.operators.skew import KeyStats, LookupTable

PEG_OFFSET = 0.001


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Uppercase ``side`` and ``order_type``, and default a null side, type or quantity to BUY, MKT or 0."""
    return orders.withColumns(
        {
            "side": coalesce(upper("side"), lit("BUY")),
            "order_type": coalesce(upper("order_type"), lit("MKT")),
            "qty": coalesce("qty", lit(0)),
        }
    )


def filter_valid_limit_orders(orders: DataFrame) -> DataFrame:
    """Return normalized limit orders with a valid side and a finite limit price."""
    return normalize_orders(orders).filter(
        (col("order_type") == "LMT") & col("side").isin(*SIDES) & is_finite("limit_px")
    )


def classify_orders(orders: DataFrame, marks: DataFrame | LookupTable) -> DataFrame:
    """Normalize orders and add each order's ``mark`` and its ``fill_status`` at that price."""
    return attach_mark(normalize_orders(orders), marks).withColumn(
        "fill_status", fill_status(col("mark"))
    )


def execute(
    orders: DataFrame,
    mid: Column,
    per_share: Column | float = COMMISSION_PER_SHARE,
    minimum: Column | float = MINIMUM_COMMISSION,
) -> DataFrame:
    """Generate one trade for each order that is marketable at ``mid``.

    Market fills are adjusted by the ``slippage`` column, if present. The trade ID is derived from
    the order's ``trade_date`` and ``seq``, so it is deterministic across reruns and task retries.
    """
    slippage = coalesce("slippage", lit(0.0)) if "slippage" in orders.columns else 0.0
    status = col("fill_status")
    return (
        normalize_orders(orders)
        .withColumn("fill_status", fill_status(mid))
        .filter(status.isin(*FILLED_STATUSES))
        .select(
            "seq",
            "trade_date",
            stable_id("trade", "trade_date", "seq").alias("trade_id"),
            "order_id",
            "desk_id",
            "symbol",
            "side",
            col("qty").alias("qty_exec"),
            execution_price(status, mid, slippage).alias("px_exec"),
            commission(col("qty"), per_share, minimum).alias("fee"),
            col("ts_created").alias("ts_exec"),
        )
    )


def fill_orders(
    orders: DataFrame,
    marks: DataFrame | LookupTable,
    per_share: Column | float = COMMISSION_PER_SHARE,
    minimum: Column | float = MINIMUM_COMMISSION,
) -> DataFrame:
    """Fill orders at one mark per symbol and day. ``LiveFills`` is the streaming equivalent."""
    return execute(attach_mark(orders, marks, "inner"), col("mark"), per_share, minimum)


def fill_at_current_mid(
    orders: DataFrame, quotes: DataFrame, key_stats: KeyStats | None = None
) -> DataFrame:
    """Fill each order at the mid price as of its creation time. See ``attach_current_mid`` for ``key_stats``."""
    return execute(
        attach_current_mid(orders, quotes, "ts_created", key_stats), col("mid")
    )


def unpriced_orders(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return orders whose symbol has no valid price on the trade date, with a ``reason`` column."""
    has_valid_price = bool_or(coalesce(is_valid_price(), lit(False)))
    quoted_days = LookupTable(
        quotes.groupBy(*SYMBOL_DAY).agg(has_valid_price.alias("priced")), SYMBOL_DAY
    )
    known_symbols = LookupTable(
        quoted_days.table.select("symbol", lit(True).alias("known")).distinct(),
        ["symbol"],
    )
    unpriced = quoted_days.attach(orders).filter(~col("priced").eqNullSafe(True))
    reason = (
        when(col("symbol").isNull(), "NO_SYMBOL")
        .when(col("known").isNull(), "UNKNOWN_SYMBOL")
        .when(col("priced").isNull(), "NO_QUOTES")
        .otherwise("NO_USABLE_MID")
    )
    return known_symbols.attach(unpriced).select(
        *orders.columns, reason.alias("reason")
    )


def peg_limit_prices(
    orders: DataFrame,
    offset: Column | float = PEG_OFFSET,
    reference_px: Column | float = DEFAULT_PRICE,
) -> DataFrame:
    """Add ``pegged_px`` for limit orders: ``reference_px`` moved by the fraction ``offset`` to the marketable side."""
    pegged_px = col("reference_px") * (1 + sign_by_side(F.abs(lit(offset))))
    return (
        normalize_orders(orders)
        .withColumn("reference_px", lit(reference_px))
        .withColumn("pegged_px", when(col("order_type") == "LMT", pegged_px))
    )
