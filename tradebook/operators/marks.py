"""Execution and valuation prices: daily opening and closing marks, and point-in-time mid prices."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, ln, max_by, min_by, struct, when

from tradebook.days import filter_by_days
from tradebook.functions.prices import is_valid_price
from tradebook.operators.ordered import OrderedGroups, latest
from tradebook.operators.skew import KeyStats, LookupTable
from tradebook.session import materialize

# The symbol comes first because sorts compare the leading column fastest and it has the higher cardinality.
SYMBOL_DAY = ("symbol", "trade_date")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a finite, positive mid price."""
    return quotes.filter(is_valid_price())


def opening_marks(quotes: DataFrame) -> DataFrame:
    """Return the first valid mid per symbol and day as ``mark``, ordered by ``ts`` and then ``seq``."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*SYMBOL_DAY)
        .agg(min_by("mid", struct("ts", "seq")).alias("mark"))
    )


class QuotesWithCachedMarks:
    """Quotes with the opening marks for ``days`` materialized once for reuse across steps."""

    def __init__(self, quotes: DataFrame, days: Iterable[date]):
        self._quotes, self._days = quotes, set(days)
        self._marks = materialize(opening_marks(filter_by_days(quotes, self._days)))

    def opening_marks(self, days: Iterable[date]) -> DataFrame:
        """Return the opening marks for ``days``, reading quotes only for days that are not cached."""
        days = set(days)
        return filter_by_days(self._marks, days).unionByName(
            opening_marks(filter_by_days(self._quotes, days - self._days))
        )


def closing_marks(quotes: DataFrame) -> DataFrame:
    """Return the last valid mid per symbol and day as ``mark``, ordered by ``ts`` and then ``seq``."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*SYMBOL_DAY)
        .agg(max_by("mid", struct("ts", "seq")).alias("mark"))
    )


def attach_mark(
    df: DataFrame, marks: DataFrame | LookupTable, how: str = "left"
) -> DataFrame:
    """Join ``mark`` onto ``df`` by symbol and day. ``marks`` must be unique on that join key."""
    return (
        marks if isinstance(marks, LookupTable) else LookupTable(marks, SYMBOL_DAY)
    ).attach(df, how)


def compute_daily_marks(quotes: DataFrame) -> DataFrame:
    """Compute the open and close per symbol and day, and the log return from the previous close to the open."""
    quote = struct("ts", "seq", "mid")
    open_close = (
        filter_valid_quotes(quotes)
        .groupBy(*SYMBOL_DAY)
        .agg(F.min(quote).alias("open"), F.max(quote).alias("close"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return open_close.select(
        "trade_date",
        "symbol",
        col("open.ts").alias("open_ts"),
        col("open.mid").alias("open_mid"),
        col("close.ts").alias("close_ts"),
        col("close.mid").alias("close_mid"),
        lag("trade_date").over(symbol_window).alias("prev_date"),
        ln(col("open.mid") / lag("close.mid").over(symbol_window)).alias(
            "overnight_return"
        ),
    )


def attach_current_mid(
    events: DataFrame,
    quotes: DataFrame,
    time_col: str,
    key_stats: KeyStats | None = None,
) -> DataFrame:
    """As-of join events to quotes on ``time_col``, adding ``mid`` and ``quote_ts``.

    Each event matches the latest valid quote for its symbol and day at or before the event time, with
    corrections superseding the original quote. Both columns are null if there is no match. Events must
    have a ``seq`` column and are deduplicated on time and ``seq`` within each symbol and day.

    Events and quotes are unioned into one timeline and the price is forward-filled, which needs
    only a sort instead of comparing every event with every quote. ``key_stats`` optionally supplies
    precomputed row counts per symbol and day for events and quotes combined.
    """
    prices = filter_valid_quotes(quotes).select(
        *SYMBOL_DAY,
        col("ts").alias("moment"),
        lit(False).alias("is_event"),
        "seq",
        col("mid").alias("quoted")
    )
    timeline = events.withColumns(
        {"moment": col(time_col), "is_event": lit(True)}
    ).unionByName(prices, allowMissingColumns=True)
    groups = OrderedGroups.of(
        timeline, SYMBOL_DAY, ("moment", "is_event", "seq"), key_stats
    )
    if groups.has_heavy_ties:
        timeline = timeline.distinct()
    forward_filled = groups.running(
        timeline,
        quote_ts=latest(when(~col("is_event"), col("moment"))),
        mid=latest(col("quoted")),
    )
    deduplicated_events = forward_filled.withColumn(
        "is_copy", groups.ties_with_previous
    ).filter("is_event AND NOT is_copy")
    return deduplicated_events.select(*events.columns, "quote_ts", "mid")
