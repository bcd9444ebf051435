"""Column expressions for validating prices and scaling returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradebook.functions.clock import SESSION_MINUTES, annualisation_factor

# Default price level and annualised volatility.
DEFAULT_PRICE = 100.0
DEFAULT_VOLATILITY = 0.18

BASIS_POINTS = 10_000


def is_finite(column: str) -> Column:
    """Check that ``column`` is finite. NaN is false because Spark orders it above infinity; null stays null."""
    return F.abs(column) < math.inf


def is_valid_price(column: str = "mid") -> Column:
    """Check that a price is finite and positive, so valid for trading or marking. Supports Parquet filter pushdown."""
    return (col(column) > 0) & (col(column) < math.inf)


def scale_return(
    standardised_return: Column,
    annual_vol: Column | float = DEFAULT_VOLATILITY,
    bars_per_day: int = SESSION_MINUTES,
) -> Column:
    """Scale a unit-variance return to a per-bar log return at ``annual_vol``."""
    return standardised_return * annual_vol / annualisation_factor(bars_per_day)
