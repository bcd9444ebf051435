"""Helpers for parsing, filtering and collecting trading days."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tradebook.functions.literals import typed_literal

Day = date | str


def parse_day(day: Day) -> date:
    """Parse ``day`` as a date, raising ``ValueError`` unless it is a valid YYYY-MM-DD date."""
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        try:
            return date.fromisoformat(str(day))
        except ValueError:
            pass
    raise ValueError(f"{day!r} is not a real date written YYYY-MM-DD")


def parse_day_range(start: Day | None, end: Day | None) -> tuple[date, date]:
    """Parse an inclusive date range. Missing bounds default to ``date.min`` and ``date.max``."""
    return date.min if start is None else parse_day(start), (
        date.max if end is None else parse_day(end)
    )


def filter_by_day_range(
    df: DataFrame, start: Day | None, end: Day | None, column: str = "trade_date"
) -> DataFrame:
    """Filter to rows from ``start`` to ``end`` inclusive. ``column`` may hold dates or YYYY-MM-DD strings."""
    if start is not None:
        df = df.filter(col(column) >= parse_day(start).isoformat())
    if end is not None:
        df = df.filter(col(column) <= parse_day(end).isoformat())
    return df


def filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to rows whose ``trade_date`` is in ``days``."""
    return df.filter(col("trade_date").isin(list(days)))


def collect_trading_days(df: DataFrame, column: str = "trade_date") -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the calendar, not the row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def day_array(days: Iterable[date]) -> Column:
    """Return ``days`` as an ``array<date>`` literal."""
    return typed_literal(list(days), "array<date>")
