"""Exposure, drawdown and stress results at closing marks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expm1,
    greatest,
    lit,
    min_by,
    row_number,
    when,
)

from tradebook.days import day_array, collect_trading_days
from tradebook.functions.prices import DEFAULT_VOLATILITY, scale_return
from tradebook.functions.trading import signed_quantity
from tradebook.operators.marks import SYMBOL_DAY, attach_mark
from tradebook.operators.positions import net_shares
from tradebook.operators.valuation import DESK_DAY


def compute_market_values(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute the signed ``market_value`` of every open position that has a mark."""
    open_positions = net_shares(trades).filter(col("shares") != 0)
    return open_positions.join(marks, list(SYMBOL_DAY)).withColumn(
        "market_value", col("mark") * col("shares")
    )


def top_exposures(trades: DataFrame, marks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each desk's ``top_n`` largest positions per day, with each one's share of the desk's total exposure."""
    exposures = compute_market_values(trades, marks).withColumn(
        "exposure", F.abs("market_value")
    )
    # Aggregate totals outside the window so Spark can apply the rank limit within each task before the shuffle.
    totals = exposures.groupBy(*DESK_DAY).agg(F.sum("exposure").alias("desk_exposure"))
    rank = row_number().over(
        Window.partitionBy(*DESK_DAY).orderBy(desc("exposure"), "symbol")
    )
    return (
        exposures.withColumn("exposure_rank", rank)
        .filter(col("exposure_rank") <= top_n)
        .join(totals, list(DESK_DAY))
        .select(
            *DESK_DAY,
            col("exposure_rank").cast("long"),
            "symbol",
            "shares",
            "exposure",
            (col("exposure") / col("desk_exposure")).alias("exposure_share"),
        )
    )


def firm_exposure(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Aggregate long and short positions across desks per symbol and day, with gross and net exposure."""
    shares = col("shares")
    long_shares = col("long_shares")
    short_shares = col("short_shares")
    return (
        net_shares(trades)
        .groupBy(*SYMBOL_DAY)
        .agg(
            count_if(shares != 0).alias("n_desks"),
            F.sum(greatest(shares, lit(0))).alias("long_shares"),
            F.sum(greatest(-shares, lit(0))).alias("short_shares"),
        )
        .join(marks, ["trade_date", "symbol"], "left")
        .withColumns(
            {
                "gross_exposure": col("mark") * (long_shares + short_shares),
                "net_exposure": col("mark") * (long_shares - short_shares),
            }
        )
        .drop("mark")
    )


def desk_drawdown(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute each desk's daily P&L, cumulative P&L and drawdown for every trading day.

    Trades are valued at their trade date's mark, falling back to the execution price if there is none.
    """
    unique_trades = trades.select(
        "seq", *DESK_DAY, "symbol", "side", "qty_exec", "px_exec", "fee"
    ).distinct()
    trade_pnl = signed_quantity() * (
        coalesce("mark", "px_exec") - col("px_exec")
    ) - col("fee")
    date_spine = (
        trades.select("desk_id")
        .distinct()
        .select(
            "desk_id",
            explode(day_array(collect_trading_days(trades))).alias("trade_date"),
            lit(0.0).alias("net_pnl"),
        )
    )
    cumulative_window = Window.partitionBy("desk_id").orderBy("trade_date")
    peak_pnl = greatest(F.max("cumulative_pnl").over(cumulative_window), lit(0.0))
    return (
        attach_mark(unique_trades, marks)
        .select(*DESK_DAY, trade_pnl.alias("net_pnl"))
        .unionByName(date_spine)
        .groupBy("desk_id", "trade_date")
        .agg(F.sum("net_pnl").alias("net_pnl"))
        .withColumn("cumulative_pnl", F.sum("net_pnl").over(cumulative_window))
        .withColumn("drawdown", peak_pnl - col("cumulative_pnl"))
        .withColumn("max_drawdown", F.max("drawdown").over(cumulative_window))
    )


def scenario_pnl(
    trades: DataFrame,
    marks: DataFrame,
    shocks: DataFrame,
    annual_vol: float = DEFAULT_VOLATILITY,
) -> DataFrame:
    """Compute the ``pnl`` of each desk's closing positions under each scenario.

    Trades are first netted to positions and each shock path is reduced to one return, so the join is
    a sparse matrix product that is not skewed by heavily traded symbols.
    """
    total_shock = aggregate(
        array_compact("shocks"), lit(0.0), lambda acc, shock: acc + shock
    )
    scenario_returns = shocks.select(
        "scenario_id",
        "symbol",
        expm1(scale_return(total_shock, annual_vol)).alias("move"),
    )
    position_pnl = (
        compute_market_values(trades, marks)
        .join(scenario_returns, "symbol")
        .select(
            *DESK_DAY, "scenario_id", (col("market_value") * col("move")).alias("pnl")
        )
    )
    # A desk has zero P&L in scenarios that shock none of its symbols. Replicate the scenario list for
    # each day so that this grid, which has one row per output row, is built by a join on trade date.
    desks = trades.select(*DESK_DAY).distinct()
    scenarios = shocks.select("scenario_id").distinct()
    scenario_grid = desks.join(
        scenarios.withColumn(
            "trade_date", explode(day_array(collect_trading_days(trades)))
        ),
        "trade_date",
    )
    return (
        position_pnl.unionByName(scenario_grid.withColumn("pnl", lit(0.0)))
        .groupBy(*DESK_DAY, "scenario_id")
        .agg(F.sum("pnl").alias("pnl"))
    )


def stress_pnl(
    trades: DataFrame,
    marks: DataFrame,
    shocks: DataFrame,
    annual_vol: float = DEFAULT_VOLATILITY,
) -> DataFrame:
    """Return the worst scenario and the 95% value at risk (``var_95``) across scenarios for each desk and day."""
    desk_day_window = Window.partitionBy(*DESK_DAY)
    rank = col("rank")
    tail_risk = (
        scenario_pnl(trades, marks, shocks, annual_vol)
        .withColumn(
            "rank", row_number().over(desk_day_window.orderBy("pnl", "scenario_id"))
        )
        .withColumn("tail_rank", ceil(count("*").over(desk_day_window) / 20))
        .groupBy(*DESK_DAY)
        .agg(
            count("*").alias("n_scenarios"),
            min_by("scenario_id", rank).alias("worst_scenario"),
            F.min("pnl").alias("worst_pnl"),
            (0.0 - F.max(when(rank == col("tail_rank"), col("pnl")))).alias("var_95"),
        )
    )
    return (
        trades.select(*DESK_DAY)
        .distinct()
        .join(tail_risk, list(DESK_DAY), "left")
        .fillna({"n_scenarios": 0})
    )
