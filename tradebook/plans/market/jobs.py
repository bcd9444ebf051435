"""Market data jobs: marks, bars, returns, volatility and co-movement.

``sessions`` overrides the regular 390-minute session length by weekday or date, e.g. ``Fri=210`` or ``2025-07-03=210``.
"""

from pyspark.sql import DataFrame, SparkSession

from tradebook.functions.clock import SessionCalendar
from tradebook.functions.prices import DEFAULT_PRICE, DEFAULT_VOLATILITY
from tradebook.models import forecasts
from tradebook.models.evaluation import compute_error_metrics
from tradebook.operators import bars, comovement, marks, returns
from tradebook.session import materialize, resolve_output_folder
from tradebook.sources.formats import PARQUET
from tradebook.sources.inputs import InputTables
from tradebook.sources.reports import report_metrics, report_rows

HALF_DAY_FRIDAYS = ("Fri=210",)


def opening_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's first valid mid of the day, which the daily run uses for fills and valuation."""
    return marks.opening_marks(InputTables(spark, data_dir).quotes).select(
        "trade_date", "symbol", "mark"
    )


def daily_marks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each symbol's daily open, close and overnight return."""
    marks_df = marks.compute_daily_marks(InputTables(spark, data_dir).quotes)
    return PARQUET.store(
        marks_df, f"{resolve_output_folder(spark, out, 'marks')}/marks", compact=True
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars for each symbol and session."""
    return bars.build_session_bars(InputTables(spark, data_dir).quotes).drop("bar")


def quote_coverage(
    spark: SparkSession, data_dir: str, sessions: list[str] | None = None
) -> DataFrame:
    """Compute valid quote coverage per symbol and day, as a data quality check before the daily jobs."""
    return bars.quote_coverage(
        InputTables(spark, data_dir).quotes, SessionCalendar.parse(sessions)
    )


def price_matrix(
    spark: SparkSession, data_dir: str, symbols: list[str] | None = None
) -> DataFrame:
    """Build a daily minute-by-symbol price matrix, as arrays over all symbols or one column for each of ``symbols``."""
    quotes = InputTables(spark, data_dir).quotes
    return (
        bars.build_price_matrix(quotes)
        if symbols is None
        else bars.pivot_prices_by_symbol(quotes, symbols)
    )


def price_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Explode wide price sheets into one row per price. Rows with mismatched array lengths are reported under ``out``."""
    sheets = InputTables(spark, data_dir).table("price_sheets")
    report_rows(
        bars.find_ragged_sheet_rows(sheets),
        resolve_output_folder(spark, out, "sheets"),
        "ragged_rows",
    )
    return bars.price_rows(sheets)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday log returns between consecutive quotes."""
    return returns.log_returns(InputTables(spark, data_dir).quotes)


def compound_returns(
    spark: SparkSession, data_dir: str, start_price: float = DEFAULT_PRICE
) -> DataFrame:
    """Compound the supplied one-minute returns into a daily price index."""
    return returns.compound_returns(
        InputTables(spark, data_dir).table("bar_returns"), start_price
    )


def scale_returns(
    spark: SparkSession,
    data_dir: str,
    annual_vol: float = DEFAULT_VOLATILITY,
    start_price: float = DEFAULT_PRICE,
) -> DataFrame:
    """Scale each scenario's standardised shocks to ``annual_vol`` to produce returns and price paths."""
    return returns.scale_returns(
        InputTables(spark, data_dir).table("stress_shocks"), annual_vol, start_price
    )


def realised_volatility(
    spark: SparkSession, data_dir: str, sessions: list[str] | None = None
) -> DataFrame:
    """Compute annualised volatility per symbol and day from one-minute returns."""
    return returns.realised_volatility(
        InputTables(spark, data_dir).quotes, SessionCalendar.parse(sessions)
    )


def rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 30,
    sessions: list[str] | None = None,
) -> DataFrame:
    """Compute each symbol's intraday volatility over a trailing window."""
    return returns.rolling_volatility(
        InputTables(spark, data_dir).quotes,
        window_minutes,
        SessionCalendar.parse(sessions),
    )


def calendar_session_report(
    spark: SparkSession, data_dir: str, sessions: list[str] | None = None
) -> DataFrame:
    """Report each symbol's coverage and volatility for a session calendar, which defaults to half-day Fridays."""
    calendar = SessionCalendar.parse(HALF_DAY_FRIDAYS if sessions is None else sessions)
    return returns.build_session_report(InputTables(spark, data_dir).quotes, calendar)


def forecast_volatility(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each symbol's volatility for the last two days and report test errors under ``out``."""
    predictions = materialize(
        forecasts.forecast_volatility(InputTables(spark, data_dir).quotes)
    )
    metrics = compute_error_metrics(
        predictions, "actual_vol", "forecast_vol", "baseline_vol"
    )
    report_metrics(
        metrics, resolve_output_folder(spark, out, "volatility"), "mean_absolute_error"
    )
    return predictions.drop("baseline_vol")


def correlated_symbols(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find each symbol's most correlated symbols, for use as hedges or proxies for a missing price."""
    return comovement.correlated_symbols(
        comovement.build_return_vectors(InputTables(spark, data_dir).quotes), top
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the common market factor in symbol returns to measure their co-movement."""
    return comovement.compute_market_factor(
        comovement.build_return_vectors(InputTables(spark, data_dir).quotes)
    )
