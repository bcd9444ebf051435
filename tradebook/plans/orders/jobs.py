"""Jobs for order ingestion, validation, pricing and analytics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, explode, lit, when

from tradebook.days import Day
from tradebook.functions.prices import DEFAULT_PRICE
from tradebook.operators import fills, sketches
from tradebook.operators import orders as order_log
from tradebook.operators.marks import attach_current_mid, attach_mark, opening_marks
from tradebook.operators.merges import CURRENT_ORDERS_SCHEMA, merge_orders
from tradebook.session import materialize, resolve_output_folder, run_concurrently
from tradebook.sources.day_table import DayTable
from tradebook.sources.formats import JSON_LINES, PARQUET
from tradebook.sources.inputs import InputTables
from tradebook.sources.keyed_table import KeyedTable
from tradebook.sources.loads import iter_nightly_loads
from tradebook.sources.order_feed import (
    select_accepted_orders,
    parse_order_feed,
    select_rejected_lines,
)
from tradebook.sources.reports import report_rows
from tradebook.sources.schemas import ORDERS_SCHEMA


def export_orders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Export the order log losslessly as date-partitioned JSON Lines and read back ``start`` to ``end``."""
    path = f"{resolve_output_folder(spark, out, 'export')}/orders"
    JSON_LINES.write(
        InputTables(spark, data_dir).orders.select(*ORDERS_SCHEMA.names), path
    )
    return JSON_LINES.read(spark, path, ORDERS_SCHEMA, start, end)


def ingest_order_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the raw order feed by date, quarantine rejected lines, and return each line's status and fields."""
    folder = resolve_output_folder(spark, out, "feed")
    parsed = materialize(
        parse_order_feed(InputTables(spark, data_dir).table("order_feed"))
    )
    accepted = select_accepted_orders(parsed)
    rejected = select_rejected_lines(parsed)
    run_concurrently(
        spark,
        partial(PARQUET.write, accepted, f"{folder}/orders"),
        partial(report_rows, rejected, folder, "quarantine"),
    )
    fields = (
        when(col("status") == "OK", col(name)).alias(name)
        for name in ORDERS_SCHEMA.names
        if name != "seq"
    )
    return parsed.select("seq", "status", *fields)


def upsert_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert nightly loads by ``order_id`` and quarantine rows with a null ID."""
    folder = resolve_output_folder(spark, out, "orders")
    current = KeyedTable(spark, f"{folder}/orders", CURRENT_ORDERS_SCHEMA, ["order_id"])
    quarantine = DayTable(spark, f"{folder}/quarantine", ORDERS_SCHEMA)
    for load_id, orders in iter_nightly_loads(
        InputTables(spark, data_dir).orders,
        skip=set(current.loads) & set(quarantine.loads),
    ):
        run_concurrently(
            spark,
            partial(merge_orders, current, load_id, orders),
            partial(
                quarantine.append, load_id, orders.filter(col("order_id").isNull())
            ),
        )
    return current.read()


def validate_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid orders, quarantine invalid ones, and return one row per order and violated rule."""
    folder = resolve_output_folder(spark, out, "validated")
    checked = order_log.check_orders(InputTables(spark, data_dir).orders)
    is_valid = array_size("rules") == 0
    quarantined, _ = run_concurrently(
        spark,
        partial(PARQUET.store, checked.filter(~is_valid), f"{folder}/quarantine"),
        partial(
            PARQUET.write, checked.filter(is_valid).drop("rules"), f"{folder}/clean"
        ),
    )
    return quarantined.select(
        "seq", explode("rules").alias("rule"), "trade_date", "order_id"
    )


def classify_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each order and assign its fill status at the opening price."""
    inputs = InputTables(spark, data_dir)
    return fills.classify_orders(inputs.orders, opening_marks(inputs.quotes)).select(
        "seq",
        "trade_date",
        "order_id",
        "symbol",
        "side",
        "order_type",
        "qty",
        "mark",
        "fill_status",
    )


def unpriced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that cannot fill because of a missing price, with the reason it is missing."""
    inputs = InputTables(spark, data_dir)
    return fills.unpriced_orders(inputs.orders, inputs.quotes).select(
        "seq", "trade_date", "order_id", "desk_id", "symbol", "qty", "reason"
    )


def peg_limit_prices(
    spark: SparkSession, data_dir: str, offset: float = fills.PEG_OFFSET
) -> DataFrame:
    """Reprice limit orders to be marketable at the opening price, falling back to the default price."""
    inputs = InputTables(spark, data_dir)
    priced = attach_mark(inputs.orders, opening_marks(inputs.quotes))
    return fills.peg_limit_prices(
        priced, offset, coalesce("mark", lit(DEFAULT_PRICE))
    ).select(
        "seq", "order_id", "symbol", "side", "order_type", "reference_px", "pegged_px"
    )


def attach_mid_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the mid price as of its creation time."""
    inputs = InputTables(spark, data_dir)
    orders = inputs.orders.select(
        "seq", "trade_date", "order_id", "symbol", "ts_created"
    )
    return attach_current_mid(orders, inputs.quotes, "ts_created")


def order_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order flow by symbol, by desk and by session minute, with buy and market order ratios."""
    return order_log.order_mix(InputTables(spark, data_dir).orders)


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find clients, symbols and client-symbol pairs that reach 0.1% of all orders."""
    return sketches.find_heavy_hitters(InputTables(spark, data_dir).orders)
