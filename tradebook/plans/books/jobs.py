"""Jobs that compute positions, cash and P&L from venue-reported trades."""

from pyspark.sql import DataFrame, SparkSession

from tradebook.operators import cash, ledger, positions, valuation
from tradebook.operators.marks import opening_marks
from tradebook.operators.merges import LOADED_POSITIONS_SCHEMA, merge_trades
from tradebook.session import resolve_output_folder
from tradebook.sources.day_table import DayTable
from tradebook.sources.formats import CSV
from tradebook.sources.inputs import InputTables
from tradebook.sources.loads import iter_nightly_loads
from tradebook.sources.schemas import POSITIONS_SCHEMA


def book_positions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute daily positions per desk and write them as CSV, partitioned by date."""
    positions_df = ledger.book_positions(InputTables(spark, data_dir).trades).select(
        *POSITIONS_SCHEMA.names
    )
    return CSV.store(
        positions_df,
        f"{resolve_output_folder(spark, out, 'books')}/positions",
        compact=True,
    )


def signed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily positions using standard average cost, which treats longs and shorts symmetrically."""
    return ledger.book_positions(
        InputTables(spark, data_dir).trades, accounting="signed"
    ).select(*POSITIONS_SCHEMA.names)


def book_incrementally(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all unprocessed nightly loads into the positions table under ``out``."""
    table = DayTable(
        spark,
        f"{resolve_output_folder(spark, out, 'books')}/positions",
        LOADED_POSITIONS_SCHEMA,
    )
    for load, trades in iter_nightly_loads(
        InputTables(spark, data_dir).trades, skip=table.loads
    ):
        merge_trades(table, load, trades)
    return table.read()


def position_history(
    spark: SparkSession, data_dir: str, accounting: str = "long_biased"
) -> DataFrame:
    """Return each position's shares, cost basis and realised P&L after every trade."""
    history = ledger.position_history(
        InputTables(spark, data_dir).trades, accounting=accounting, keep=["trade_id"]
    )
    return history.select("seq", "trade_id", *POSITIONS_SCHEMA.names)


def carry_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day positions carried forward across days using standard average cost."""
    return positions.carry_positions(InputTables(spark, data_dir).trades)


def booking_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positions booked out of order with the result of booking them chronologically."""
    return positions.booking_order_impact(InputTables(spark, data_dir).trades)


def accounting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the default ledger overstates each desk's realised P&L versus standard average cost."""
    return positions.accounting_gap(InputTables(spark, data_dir).trades)


def short_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a desk was short a symbol, for which the default ledger's P&L needs review."""
    return positions.short_spells(InputTables(spark, data_dir).trades)


def mark_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each position at its opening mark, falling back to cost if there is no price that day."""
    inputs = InputTables(spark, data_dir)
    return valuation.mark_positions(
        ledger.book_positions(inputs.trades), opening_marks(inputs.quotes)
    ).select(
        "trade_date",
        "desk_id",
        "symbol",
        "shares",
        "cost_basis",
        "has_mark",
        "mark",
        "unreal_pnl",
        "exposure",
    )


def desk_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute daily desk valuations at opening marks and write them as CSV, partitioned by date."""
    inputs = InputTables(spark, data_dir)
    snapshot = valuation.desk_snapshot(inputs.trades, opening_marks(inputs.quotes))
    return CSV.store(
        snapshot, f"{resolve_output_folder(spark, out, 'books')}/pnl", compact=True
    )


def intraday_pnl(
    spark: SparkSession, data_dir: str, every_minutes: int = 30
) -> DataFrame:
    """Value each desk at regular intraday intervals using point-in-time trades and prices."""
    inputs = InputTables(spark, data_dir)
    return valuation.intraday_pnl(inputs.trades, inputs.quotes, every_minutes).select(
        "trade_date",
        "desk_id",
        "as_of",
        "cash",
        "unreal_pnl",
        "realised_pnl",
        "gross_exposure",
        "net_pnl",
    )


def running_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's cash flow and the desk's running balance."""
    return cash.running_cash(InputTables(spark, data_dir).trades)


def desk_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's daily purchases, sales, fees, closing cash and peak funding requirement."""
    return cash.desk_cash(InputTables(spark, data_dir).trades)
