"""Incremental, idempotent merges into stored tables. Reapplying a load is a no-op."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tradebook.days import collect_trading_days
from tradebook.functions.parsing import parse_date
from tradebook.operators.ledger import book_positions
from tradebook.operators.orders import latest_versions
from tradebook.session import materialize
from tradebook.sources.archive import (
    DATA_FILES,
    FOLDER_KEYS,
    MANIFEST_FILE,
    parse_lines,
)
from tradebook.sources.day_table import DayTable
from tradebook.sources.json_text import with_parsed_json
from tradebook.sources.keyed_table import KeyedTable
from tradebook.sources.schemas import (
    DATE,
    LONG,
    ORDERS_SCHEMA,
    PNL_LINE_SCHEMA,
    POSITIONS_SCHEMA,
    record,
)

LOADED_POSITIONS_SCHEMA = record(POSITIONS_SCHEMA, n_trades=LONG, last_load=DATE)
CURRENT_ORDERS_SCHEMA = record(ORDERS_SCHEMA, first_seq=LONG, n_versions=LONG)
PNL_HISTORY_SCHEMA = record(
    record(book_id=LONG, trade_date=DATE, run_no=LONG), PNL_LINE_SCHEMA
)


def merge_trades(table: DayTable, load: str, trades: DataFrame) -> None:
    """Merge a nightly trade load into a ``LOADED_POSITIONS_SCHEMA`` table. Late-arriving trades update earlier days."""
    if load in table.loads:
        return
    affected_days = collect_trading_days(trades)
    enriched_trades = trades.withColumns(
        {"n_trades": lit(1), "last_load": col("received_at").cast("date")}
    )
    positions = book_positions(
        enriched_trades,
        totals={"n_trades": F.sum, "last_load": F.max},
        opening=table.read(affected_days),
    )
    table.replace(load, positions, affected_days)


def merge_orders(table: KeyedTable, load: str, orders: DataFrame) -> None:
    """Upsert orders into a ``CURRENT_ORDERS_SCHEMA`` table, reading and writing only the incoming order IDs.

    The row with the highest ``seq`` is kept for each ID, regardless of load order.
    """
    if load in table.loads:
        return
    incoming_orders = orders.filter(col("order_id").isNotNull()).select(
        *ORDERS_SCHEMA.names, col("seq").alias("first_seq"), lit(1).alias("n_versions")
    )
    versions = table.find(incoming_orders.select("order_id")).unionByName(
        incoming_orders
    )
    history_aggs = (
        F.min("first_seq").alias("first_seq"),
        F.sum("n_versions").alias("n_versions"),
    )
    table.put(load, latest_versions(versions, *history_aggs))


def merge_runs(table: DayTable, load: str, files: DataFrame) -> None:
    """Merge archived runs into a ``PNL_HISTORY_SCHEMA`` table, keeping the latest completed run per book and day."""
    merge_keys = ["book_id", "trade_date"]

    def filter_latest_runs(df: DataFrame) -> DataFrame:
        latest_runs = df.groupBy(*merge_keys).agg(F.max("run_no").alias("run_no"))
        return df.join(latest_runs, [*merge_keys, "run_no"], "left_semi").distinct()

    if load not in table.loads:
        table.merge(
            load,
            materialize(read_completed_run_pnl(files)),
            merge_keys,
            filter_latest_runs,
        )


def read_completed_run_pnl(files: DataFrame) -> DataFrame:
    """Read per-desk P&L from each folder that has a valid date as its name, a P&L file and a parseable manifest.

    A run with no desks yields one row with a null ``desk_id``, so it still supersedes earlier runs.
    """
    file_name = col("file_name")
    completed_runs = (
        with_parsed_json(
            files.filter(file_name == MANIFEST_FILE), col("file_text"), record()
        )
        .filter(col("document").isNotNull())
        .select(*FOLDER_KEYS, parse_date("folder_name").alias("trade_date"))
        .filter(col("trade_date").isNotNull())
        .join(
            files.filter(file_name == DATA_FILES["pnl"]), list(FOLDER_KEYS), "left_semi"
        )
    )
    metric_cols = [name for name in PNL_LINE_SCHEMA.names if name != "desk_id"]
    desk_pnl = (
        parse_lines(files, "pnl")
        .filter(col("is_whole") & col("desk_id").isNotNull())
        .groupBy(*FOLDER_KEYS, "desk_id")
        .agg(*(max_by(name, "line_no").alias(name) for name in metric_cols))
    )
    return completed_runs.join(desk_pnl, list(FOLDER_KEYS), "left").select(
        *PNL_HISTORY_SCHEMA.names
    )
