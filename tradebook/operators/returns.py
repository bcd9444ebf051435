"""Conversions between prices and returns, and realised volatility measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    ln,
    max_by,
    posexplode,
    row_number,
    sequence,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from tradebook.functions.clock import (
    SESSION_MINUTES,
    SessionCalendar,
    annualisation_factor,
    session_time,
)
from tradebook.functions.prices import (
    DEFAULT_PRICE,
    DEFAULT_VOLATILITY,
    is_finite,
    scale_return,
)
from tradebook.operators.bars import covered_minutes, compute_span_returns
from tradebook.operators.marks import SYMBOL_DAY, filter_valid_quotes
from tradebook.operators.ordered import OrderedGroups, latest, total


def apply_corrections(
    df: DataFrame, groups: OrderedGroups, value_column: str
) -> DataFrame:
    """Deduplicate by symbol, day and ``ts``, keeping ``value_column`` from the row with the highest ``seq``."""
    return (
        groups.gather(df)
        .groupBy(*groups.parts, "ts")
        .agg(max_by(value_column, "seq").alias(value_column))
    )


def log_returns(quotes: DataFrame) -> DataFrame:
    """Compute log returns between consecutive valid, corrected quotes. The first return of each day is null."""
    valid_quotes = filter_valid_quotes(quotes)
    groups = OrderedGroups.of(valid_quotes, SYMBOL_DAY, ["ts"])
    lagged = groups.running(
        apply_corrections(valid_quotes, groups, "mid"),
        previous=latest(col("mid"), inclusive=False),
    )
    log_return = ln(col("mid") / col("previous"))
    return lagged.select(
        "trade_date", "symbol", "ts", "mid", log_return.alias("log_return")
    )


def compound_returns(
    returns: DataFrame, start_price: float = DEFAULT_PRICE
) -> DataFrame:
    """Compound corrected log returns into a ``price`` index for each symbol and day.

    The first bar is set to ``start_price`` regardless of its return. Null and non-finite returns are treated as 0.
    """
    groups = OrderedGroups.of(returns, SYMBOL_DAY, ["ts"])
    bars = groups.running(
        apply_corrections(returns, groups, "log_return"),
        previous_ts=latest(col("ts"), inclusive=False),
    )
    clean_return = when(
        col("previous_ts").isNotNull() & is_finite("log_return"), col("log_return")
    ).otherwise(0.0)
    return groups.running(bars, growth=total(clean_return)).select(
        "trade_date", "symbol", "ts", (exp("growth") * start_price).alias("price")
    )


def scale_returns(
    shocks: DataFrame,
    annual_vol: Column | float = DEFAULT_VOLATILITY,
    start_price: float = DEFAULT_PRICE,
    bars_per_day: int = SESSION_MINUTES,
) -> DataFrame:
    """Return one row per standardised shock, with its ``log_return`` at ``annual_vol`` and the compounded ``price``.

    Paths are shuffled before they are exploded, and each window covers a single path.
    """
    path_groups = OrderedGroups(("symbol", "scenario_id"), ["position"])
    bars = (
        path_groups.gather(shocks)
        .select("*", posexplode("shocks").alias("position", "shock"))
        .withColumn("log_return", scale_return(col("shock"), annual_vol, bars_per_day))
    )
    return path_groups.running(
        bars, growth=total(coalesce("log_return", lit(0.0)))
    ).select(
        "scenario_id",
        "symbol",
        (col("position") + 1).cast("long").alias("bar_no"),
        "log_return",
        (exp("growth") * start_price).alias("price"),
    )


def realised_volatility(
    quotes: DataFrame, calendar: SessionCalendar = SessionCalendar()
) -> DataFrame:
    """Compute the annualised sample standard deviation of one-minute returns per symbol and day.

    The result is null if there are fewer than two returns. Minutes without a new quote count as
    zero returns, but no rows are generated for them.
    """
    return _compute_daily_volatility(
        compute_span_returns(quotes, 1, calendar.minutes()), calendar
    )


def build_session_report(
    quotes: DataFrame,
    calendar: SessionCalendar = SessionCalendar(),
    window_minutes: int = 30,
) -> DataFrame:
    """Report volatility and coverage for each quoted symbol and day, using that day's session length.

    ``peak_rolling_vol`` is the maximum of :func:`rolling_volatility`. Rolling volatility can only increase
    at a bar with a new quote, so only windows ending at those bars are evaluated.
    """
    session_minutes = calendar.minutes()
    trailing_window = (
        Window.partitionBy(*SYMBOL_DAY)
        .orderBy("first_bar")
        .rangeBetween(1 - window_minutes, 0)
    )
    spans = compute_span_returns(quotes, 1, session_minutes).withColumn(
        "squares", F.sum(col("log_return") ** 2).over(trailing_window)
    )
    peak_vol = sqrt(zeroifnull("peak_squares") / window_minutes) * annualisation_factor(
        session_minutes
    )
    volatility = _compute_daily_volatility(
        spans, calendar, peak_squares=F.max("squares")
    ).select(
        *SYMBOL_DAY,
        session_minutes.alias("session_minutes"),
        "n_returns",
        "annual_vol",
        when(col("n_returns") >= window_minutes, peak_vol).alias("peak_rolling_vol"),
    )
    report = volatility.join(covered_minutes(quotes, calendar), list(SYMBOL_DAY))
    return report.select("trade_date", "symbol", *report.columns[len(SYMBOL_DAY) :])


def _compute_daily_volatility(
    spans: DataFrame, calendar: SessionCalendar, **extra_aggs: Column
) -> DataFrame:
    first_priced_bar = F.min(when(col("mid").isNotNull(), col("first_bar")))
    daily_stats = spans.groupBy(*SYMBOL_DAY).agg(
        coalesce(calendar.minutes() - 1 - first_priced_bar, lit(0)).alias("n_returns"),
        count("log_return").alias("n_moves"),
        avg("log_return").alias("mean_move"),
        var_pop("log_return").alias("move_variance"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    n_returns = col("n_returns")
    n_moves = col("n_moves")
    squared_deviations = n_moves * (
        col("move_variance") + col("mean_move") ** 2 * (1 - n_moves / n_returns)
    )
    stddev = sqrt(coalesce(squared_deviations, lit(0.0)) / (n_returns - 1))
    annual_vol = when(n_returns >= 2, stddev * annualisation_factor(calendar.minutes()))
    return daily_stats.select(
        "trade_date", "symbol", "n_returns", annual_vol.alias("annual_vol"), *extra_aggs
    )


def rolling_volatility(
    quotes: DataFrame,
    window_minutes: int = 30,
    calendar: SessionCalendar = SessionCalendar(),
) -> DataFrame:
    """Compute the annualised root mean square of the last ``window_minutes`` returns, for full windows only."""
    bar = col("bar")
    squared_returns = (
        compute_span_returns(quotes, 1, calendar.minutes())
        .filter(col("mid").isNotNull())
        .withColumn("bar", explode(sequence("first_bar", "last_bar")))
        .withColumn(
            "square",
            when(bar == col("first_bar"), col("log_return") ** 2).otherwise(0.0),
        )
    )
    bar_window = Window.partitionBy(*SYMBOL_DAY).orderBy("bar")
    mean_square = (
        F.sum("square").over(bar_window.rowsBetween(1 - window_minutes, 0))
        / window_minutes
    )
    return (
        squared_returns.select(
            "trade_date",
            "symbol",
            session_time(bar).alias("bar_ts"),
            (sqrt(mean_square) * annualisation_factor(calendar.minutes())).alias(
                "rolling_vol"
            ),
            row_number().over(bar_window).alias("n_prices"),
        )
        .filter(col("n_prices") > window_minutes)
        .drop("n_prices")
    )
