"""The trading session's clock.

Times are exchange wall time (``timestamp_ntz``). Nothing here converts them to instants, so no
result depends on the session's time zone or on daylight saving.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    expr,
    greatest,
    hour,
    lit,
    sqrt,
    unix_date,
    weekday,
    when,
)

from tradebook.days import parse_day

# The regular US session: it opens at 09:30 and lasts 390 minutes, on 252 days a year.
OPENING_MINUTE = 9 * 60 + 30
SESSION_MINUTES = 390
TRADING_DAYS_PER_YEAR = 252

MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


@dataclass(frozen=True)
class SessionCalendar:
    """How many minutes each day's session lasts: by its date, else by its weekday (0 is Monday), else ``regular``."""

    by_date: Mapping[date, int] = field(default_factory=dict)
    by_weekday: Mapping[int, int] = field(default_factory=dict)
    regular: int = SESSION_MINUTES

    @classmethod
    def parse(cls, sessions: Iterable[str] | None) -> "SessionCalendar":
        """From entries such as ``Fri=210`` and ``2025-07-03=210``."""
        by_date, by_weekday = {}, {}
        for day, _, length in (entry.partition("=") for entry in sessions or ()):
            if not length.isdecimal() or int(length) == 0:
                raise ValueError(
                    f"the session of {day} needs a positive number of minutes, not {length!r}"
                )
            if day in WEEKDAYS:
                by_weekday[WEEKDAYS.index(day)] = int(length)
            else:
                by_date[parse_day(day)] = int(length)
        return cls(by_date, by_weekday)

    @property
    def longest(self) -> int:
        """No session lasts longer than this."""
        return max([self.regular, *self.by_date.values(), *self.by_weekday.values()])

    def minutes(self) -> Column:
        """The length of the session of the row's ``trade_date``."""
        length = lit(self.regular)
        for day, lengths in (
            (weekday("trade_date"), self.by_weekday),
            (col("trade_date"), self.by_date),
        ):
            for special in set(lengths.values()):
                days = [each for each, own in lengths.items() if own == special]
                length = when(day.isin(days), special).otherwise(length)
        return length.cast("long")


def get_wall_time(day: date, minute: int) -> datetime:
    """The time ``minute`` minutes after the open of ``day``."""
    return datetime.combine(day, time()) + timedelta(minutes=OPENING_MINUTE + minute)


def minutes(count: Column | int) -> Column:
    """An interval of ``count`` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def session_time(minute: Column | int = 0) -> Column:
    """The wall time ``minute`` minutes after the open of the row's ``trade_date``."""
    return col("trade_date").cast("timestamp_ntz") + minutes(minute + OPENING_MINUTE)


def minutes_since_open(ts: str) -> Column:
    """Fractional minutes from the open of the row's ``trade_date`` to ``ts``; negative before it."""
    since_epoch = col(ts) - expr("TIMESTAMP_NTZ '1970-01-01'")
    micros = call_function("div", since_epoch, expr("INTERVAL 1 MICROSECOND"))
    opening_minute = (
        unix_date("trade_date").cast("long") * MINUTES_PER_DAY + OPENING_MINUTE
    )
    return (micros - opening_minute * MICROS_PER_MINUTE) / MICROS_PER_MINUTE


def next_bar_index(ts: str, bar_minutes: int = 1) -> Column:
    """The number of the first bar at or after ``ts``. Bar 0 is the open."""
    return greatest(ceil(minutes_since_open(ts) / bar_minutes), lit(0))


def session_minute(ts: str) -> Column:
    """The clock minute of ``ts`` counted from 09:30 of its own date: 0 to 389 in the session."""
    return hour(ts) * 60 + F.minute(ts) - OPENING_MINUTE


def truncate_to_minute(ts: str) -> Column:
    """``ts`` cut down to the whole minute."""
    return col(ts).cast("date").cast("timestamp_ntz") + minutes(
        hour(ts) * 60 + F.minute(ts)
    )


def annualisation_factor(
    bars_per_day: Column | int = SESSION_MINUTES,
) -> Column | float:
    """What turns the deviation of one bar's return into a yearly volatility."""
    bars_per_year = TRADING_DAYS_PER_YEAR * bars_per_day
    return (
        sqrt(bars_per_year)
        if isinstance(bars_per_year, Column)
        else math.sqrt(bars_per_year)
    )
