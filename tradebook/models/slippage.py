"""Calibration of the slippage assumed for fills, using trades reported by venues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    when,
)

from tradebook.functions.trading import execution_cost, trade_slippage
from tradebook.operators.execution import trades_at_mid
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize

# Avoids clipping values that differ from the mean only by rounding error when the standard deviation is zero.
_ROUNDING_TOLERANCE = 1e-12


def fit_slippage_robust(
    trades: DataFrame, quotes: DataFrame, n_stddevs: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Estimate each desk's slippage mean and standard deviation, removing bad prints by sigma clipping.

    Each pass permanently drops values more than ``n_stddevs`` standard deviations from the mean of the
    remaining values, until none are dropped. A desk's inliers always form an interval, so each pass is
    one aggregation over the same materialized values and only the bounds change.
    """
    trades_with_mid = trades_at_mid(trades, quotes).filter(col("mid").isNotNull())
    slippages = materialize(
        trades_with_mid.select("desk_id", trade_slippage().alias("slippage"))
    )

    def run_clipping_pass(with_bounds: DataFrame) -> DataFrame:
        inliers = when(
            col("low").isNull() | col("slippage").between(col("low"), col("high")),
            col("slippage"),
        )
        desk_stats = with_bounds.groupBy("desk_id", "low", "high").agg(
            count("*").alias("n_trades"),
            count(inliers).alias("n_kept"),
            avg(inliers).alias("mean_slippage"),
            stddev_samp(inliers).alias("std_slippage"),
            F.min(inliers).alias("lowest"),
            F.max(inliers).alias("highest"),
        )
        half_width = n_stddevs * col("std_slippage") + _ROUNDING_TOLERANCE
        low = greatest("low", col("mean_slippage") - half_width)
        high = least("high", col("mean_slippage") + half_width)
        return desk_stats.withColumns({"low": low, "high": high})

    desk_lookup = LookupTable(
        run_clipping_pass(
            slippages.withColumns(
                {bound: lit(None).cast("double") for bound in ("low", "high")}
            )
        ),
        ["desk_id"],
    )
    for _ in range(max_passes):
        if desk_lookup.table.filter("lowest < low OR highest > high").isEmpty():
            break
        desk_lookup = LookupTable(
            run_clipping_pass(desk_lookup.attach(slippages)), ["desk_id"]
        )
    return desk_lookup.table.select(
        "desk_id", "n_trades", "n_kept", "mean_slippage", "std_slippage"
    )


def fit_slippage_regression(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Fit a least-squares regression of execution cost on log size for each desk.

    Estimates are null for desks with fewer than three trades or fewer than two distinct sizes.
    """
    cost = col("cost")
    log_size = col("size")
    n_trades = count("*")
    slope = regr_slope(cost, log_size)
    squared_error = greatest(
        regr_syy(cost, log_size) - slope * regr_sxy(cost, log_size), lit(0.0)
    )
    has_enough_data = (n_trades >= 3) & (F.min("qty_exec") < F.max("qty_exec"))
    return (
        trades_at_mid(trades.filter(col("qty_exec") > 0), quotes)
        .filter(col("mid").isNotNull())
        .withColumns({"cost": execution_cost(), "size": ln("qty_exec")})
        .groupBy("desk_id")
        .agg(
            n_trades.alias("n_trades"),
            when(has_enough_data, regr_intercept(cost, log_size)).alias("intercept"),
            when(has_enough_data, slope).alias("size_slope"),
            when(has_enough_data, sqrt(squared_error / n_trades)).alias("rmse"),
        )
    )
