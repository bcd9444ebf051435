"""Column expressions for orders and trades: fill status, execution price and costs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnan, lit, when

from tradebook.functions.prices import BASIS_POINTS

# The commission schedule, in dollars.
COMMISSION_PER_SHARE = 0.0025
MINIMUM_COMMISSION = 1.0

SIDES = ("BUY", "SELL")
ORDER_TYPES = ("MKT", "LMT")
FILLED_STATUSES = ("MARKET", "LIMIT_AS_MARKET", "LIMIT")


def is_buy() -> Column:
    """Check whether ``side`` is exactly ``BUY``. Any other side is booked as a sell."""
    return col("side") == "BUY"


def sign_by_side(value: Column) -> Column:
    """Return ``value`` for buys and ``-value`` for sells."""
    return when(is_buy(), value).otherwise(-value)


def signed_quantity() -> Column:
    """Return the trade's position change in shares."""
    return sign_by_side(col("qty_exec"))


def cash_flow() -> Column:
    """Return the trade's cash flow net of fees; negative for buys."""
    return -signed_quantity() * col("px_exec") - col("fee")


def commission(
    qty: Column,
    per_share: Column | float = COMMISSION_PER_SHARE,
    minimum: Column | float = MINIMUM_COMMISSION,
) -> Column:
    """Return the unrounded commission for ``qty`` shares."""
    return greatest(qty * per_share, lit(minimum)).cast("double")


def is_marketable(mid: Column) -> Column:
    """Check whether a normalised order's limit allows a fill at ``mid``; false for a NaN limit or unknown side."""
    side, limit = col("side"), col("limit_px")
    return ~isnan(limit) & (
        ((side == "BUY") & (limit >= mid)) | ((side == "SELL") & (limit <= mid))
    )


def limit_offset(mid: Column) -> Column:
    """Return the limit price's fractional offset from ``mid``, signed so that zero or more is marketable."""
    return sign_by_side(col("limit_px") / mid - 1)


def fill_status(mid: Column) -> Column:
    """Return a normalised order's fill status at ``mid``. Statuses in ``FILLED_STATUSES`` indicate a fill."""
    order_type = col("order_type")
    return (
        when(mid.isNull(), "NO_PRICE")
        .when(order_type == "MKT", "MARKET")
        .when(order_type != "LMT", "BAD_TYPE")
        .when(col("limit_px").isNull(), "LIMIT_AS_MARKET")
        .when(is_marketable(mid), "LIMIT")
        .otherwise("NOT_MET")
    )


def execution_price(
    status: Column, mid: Column, slippage: Column | float = 0.0
) -> Column:
    """Return ``mid`` for limit fills. Market fills also apply ``slippage``, in the same direction for both sides."""
    return when(status == "LIMIT", mid).when(
        status.isin(*FILLED_STATUSES), mid * (slippage + 1)
    )


def trade_slippage() -> Column:
    """Return the execution price's fractional deviation from ``mid``."""
    return col("px_exec") / col("mid") - 1


def execution_cost() -> Column:
    """Return slippage in basis points, signed so that positive is a cost to the desk on either side."""
    return sign_by_side(trade_slippage() * BASIS_POINTS)
