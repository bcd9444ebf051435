"""Resample irregular quotes to regular session bars. Each bar uses the latest valid quote at or before it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lead,
    left,
    length,
    lit,
    ln,
    lpad,
    posexplode,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from tradebook.days import day_array, collect_trading_days
from tradebook.functions.clock import (
    SESSION_MINUTES,
    SessionCalendar,
    minutes_since_open,
    next_bar_index,
    session_time,
)
from tradebook.functions.prices import is_valid_price
from tradebook.operators.marks import SYMBOL_DAY
from tradebook.operators.skew import compute_key_stats


def build_quote_spans(
    quotes: DataFrame, bar_minutes: int = 1, n_bars: Column | int = SESSION_MINUTES
) -> DataFrame:
    """Return each quote that prices a bar, with the range it covers: ``first_bar`` to ``last_bar``.

    This is a run-length encoding of the bars. Invalid quotes and those after the last bar collapse into
    one span starting at bar -1 with a null ``mid``, so every symbol and day in the input is preserved.
    """
    first_bar = when(is_valid_price() & (col("bar") < n_bars), col("bar")).otherwise(-1)
    binned_quotes = quotes.withColumn("bar", next_bar_index("ts", bar_minutes)).select(
        *SYMBOL_DAY, first_bar.alias("first_bar"), "ts", "seq", "mid"
    )

    # Pre-aggregate bars with many quotes before the window shuffles each symbol-day to a single task.
    if bar_minutes > 1:
        binned_quotes = _get_last_quote_per_bar(binned_quotes)
    elif (is_hot := compute_key_stats(quotes, SYMBOL_DAY).is_hot) is not None:
        binned_quotes = binned_quotes.filter(~is_hot).unionByName(
            _get_last_quote_per_bar(binned_quotes.filter(is_hot))
        )

    window = Window.partitionBy(*SYMBOL_DAY).orderBy("first_bar", "ts", "seq")
    has_price = col("first_bar") >= 0
    return binned_quotes.select(
        *SYMBOL_DAY,
        "first_bar",
        (coalesce(lead("first_bar").over(window), lit(n_bars)) - 1).alias("last_bar"),
        when(has_price, col("mid")).alias("mid"),
        when(has_price, col("ts")).alias("quote_ts"),
    ).filter(col("last_bar") >= col("first_bar"))


def compute_span_returns(
    quotes: DataFrame, bar_minutes: int = 1, n_bars: Column | int = SESSION_MINUTES
) -> DataFrame:
    """Return :func:`build_quote_spans` with the ``log_return`` of each span's first bar.

    The return is null if the previous bar has no price. The span's other bars have a return of 0.
    """
    previous_mid = lag("mid").over(Window.partitionBy(*SYMBOL_DAY).orderBy("first_bar"))
    return build_quote_spans(quotes, bar_minutes, n_bars).withColumn(
        "log_return", ln(col("mid") / previous_mid)
    )


def build_session_bars(
    quotes: DataFrame, bar_minutes: int = 1, n_bars: Column | int = SESSION_MINUTES
) -> DataFrame:
    """Build every ``bar`` for each quoted symbol and day, with ``bar_ts`` and forward-filled ``mid`` and ``quote_ts``.

    The filled columns are null until the day's first valid quote; values are never filled across days.
    """
    is_first_span = (
        row_number().over(Window.partitionBy(*SYMBOL_DAY).orderBy("first_bar")) == 1
    )
    bar = col("bar")
    has_price = bar >= col("first_bar")
    return (
        build_quote_spans(quotes, bar_minutes, n_bars)
        .filter(col("last_bar") >= 0)
        .withColumn("from_bar", when(is_first_span, 0).otherwise(col("first_bar")))
        .withColumn("bar", explode(sequence("from_bar", "last_bar")))
        .select(
            "trade_date",
            "symbol",
            "bar",
            session_time(bar * bar_minutes).alias("bar_ts"),
            when(has_price, col("mid")).alias("mid"),
            when(has_price, col("quote_ts")).alias("quote_ts"),
        )
    )


def quote_coverage(
    quotes: DataFrame, calendar: SessionCalendar = SessionCalendar()
) -> DataFrame:
    """Return quote counts, covered session minutes and the longest gap for every symbol on every day."""
    quote_minutes = quotes.select(*SYMBOL_DAY, "seq", _usable_minute()).distinct()
    coverage = quote_minutes.groupBy(*SYMBOL_DAY).agg(
        count("*").alias("n_quotes"),
        count_if(col("minute").isNull()).alias("n_unusable"),
        *_build_coverage_aggregates(calendar),
    )
    expected_keys = (
        quotes.select("symbol")
        .distinct()
        .withColumn("trade_date", explode(day_array(collect_trading_days(quotes))))
    )
    return (
        expected_keys.join(coverage, ["trade_date", "symbol"], "left")
        .withColumn("longest_gap", coalesce("longest_gap", calendar.minutes()))
        .fillna(0)
    )


def covered_minutes(
    quotes: DataFrame, calendar: SessionCalendar = SessionCalendar()
) -> DataFrame:
    """Return the session's ``covered_minutes`` and ``longest_gap`` for each symbol-day in the input."""
    return (
        quotes.select(*SYMBOL_DAY, _usable_minute())
        .groupBy(*SYMBOL_DAY)
        .agg(*_build_coverage_aggregates(calendar))
    )


def build_price_matrix(quotes: DataFrame) -> DataFrame:
    """Return one row per day and minute, with the day's ``symbols`` in byte order and their ``mids``.

    Each row holds one price per symbol, regardless of the number of quotes.
    """
    cells = sort_array(collect_list(struct("symbol", "mid")))
    return (
        build_session_bars(quotes)
        .groupBy("bar_ts", "trade_date")
        .agg(cells.alias("cells"))
        .select(
            "trade_date",
            "bar_ts",
            col("cells.symbol").alias("symbols"),
            col("cells.mid").alias("mids"),
        )
    )


def pivot_prices_by_symbol(quotes: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot to one column per symbol and one row per minute, for days on which any of ``symbols`` is quoted."""
    bars = build_session_bars(quotes.filter(col("symbol").isin(*symbols)))
    return (
        bars.groupBy("trade_date", "bar_ts")
        .pivot("symbol", list(dict.fromkeys(symbols)))
        .agg(F.max("mid"))
    )


def price_rows(sheets: DataFrame) -> DataFrame:
    """Unpivot wide price sheets to one row per valid cell, pairing ``symbols`` and ``mids`` by position."""
    return (
        sheets.dropDuplicates(["sheet_id", "ts"])
        .select(
            "sheet_id",
            "ts",
            posexplode(arrays_zip("symbols", "mids")).alias("position", "cell"),
        )
        .select(
            "sheet_id",
            "ts",
            (col("position") + 1).cast("long").alias("column_no"),
            col("ts").cast("date").alias("trade_date"),
            col("cell.symbols").alias("symbol"),
            col("cell.mids").alias("mid"),
        )
        .filter(col("symbol").isNotNull() & is_valid_price())
    )


def find_ragged_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Return sheet rows whose ``symbols`` and ``mids`` differ in length. ``n_mids`` is null if ``mids`` is null."""
    return (
        sheets.select(
            "sheet_id",
            "ts",
            array_size("symbols").alias("n_symbols"),
            array_size("mids").alias("n_mids"),
        )
        .filter(~col("n_symbols").eqNullSafe(col("n_mids")))
        .distinct()
    )


def _get_last_quote_per_bar(binned_quotes: DataFrame) -> DataFrame:
    latest = binned_quotes.groupBy("first_bar", *SYMBOL_DAY).agg(
        F.max(struct("ts", "seq", "mid")).alias("quote")
    )
    return latest.select(*SYMBOL_DAY, "first_bar", "quote.*")


def _usable_minute() -> Column:
    return when(is_valid_price(), floor(minutes_since_open("ts"))).alias("minute")


def _build_coverage_aggregates(calendar: SessionCalendar) -> list[Column]:
    """Build coverage aggregates from hourly bitmasks of ``minute``, allowing partial aggregation before the shuffle."""
    hourly_masks = (
        expr(
            f"bit_or(if(minute BETWEEN {start} AND {start + 59}, shiftleft(1L, int({start + 59} - minute)), 0))"
        )
        for start in range(0, calendar.longest, 60)
    )
    bitmap = left(
        concat(*(lpad(F.bin(mask), 60, "0") for mask in hourly_masks)),
        calendar.minutes().cast("int"),
    )
    return [
        length(replace(bitmap, lit("0"))).cast("long").alias("covered_minutes"),
        length(array_max(split(bitmap, "1+"))).cast("long").alias("longest_gap"),
    ]
