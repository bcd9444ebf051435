"""Explicit schemas for all input and output tables. Schema inference is never used.

``seq`` is a table's arrival sequence number: rows with the same ``seq`` are duplicates. ``trade_date`` is the
business date, which may differ from the date of a row's timestamp. Timestamps are in exchange local time
and monetary amounts are in dollars.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    return StructType(
        [field for base in base_schemas for field in base]
        + [StructField(*field) for field in fields.items()]
    )


_ARRIVAL_SCHEMA = record(seq=LONG, trade_date=DATE)

# Record schemas for the four daily datasets.
ORDER_LINE_SCHEMA = record(
    order_id=TEXT,
    client_id=TEXT,
    desk_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    order_type=TEXT,
    qty=LONG,
    limit_px=DOUBLE,
    ts_created=TIME,
)
TRADE_LINE_SCHEMA = record(
    trade_id=TEXT,
    order_id=TEXT,
    desk_id=TEXT,
    symbol=TEXT,
    side=TEXT,
    qty_exec=LONG,
    px_exec=DOUBLE,
    fee=DOUBLE,
    ts_exec=TIME,
)
POSITION_LINE_SCHEMA = record(
    symbol=TEXT, shares=LONG, cost_basis=DOUBLE, realised_pnl=DOUBLE
)
PNL_LINE_SCHEMA = record(
    desk_id=TEXT,
    cash=DOUBLE,
    unreal_pnl=DOUBLE,
    realised_pnl=DOUBLE,
    total_pnl=DOUBLE,
    gross_exposure=DOUBLE,
    num_positions=LONG,
)

# Output schemas.
ORDERS_SCHEMA = record(_ARRIVAL_SCHEMA, ORDER_LINE_SCHEMA)
TRADES_SCHEMA = record(_ARRIVAL_SCHEMA, TRADE_LINE_SCHEMA)
POSITIONS_SCHEMA = record(record(trade_date=DATE, desk_id=TEXT), POSITION_LINE_SCHEMA)
PNL_SCHEMA = record(record(trade_date=DATE), PNL_LINE_SCHEMA, net_pnl=DOUBLE)
DAY_COUNTS_SCHEMA = record(
    trade_date=DATE, rows=record(orders=LONG, trades=LONG, positions=LONG, pnl=LONG)
)
MANIFEST_SCHEMA = record(
    DAY_COUNTS_SCHEMA,
    run_tag=LONG,
    engine_version=TEXT,
    written_at=TimestampType(),
    edition=TEXT,
)
CLIENT_SKETCHES_SCHEMA = record(
    trade_date=DATE, desk_id=TEXT, n_orders=LONG, clients=BinaryType()
)

# Input schemas.
INPUT_SCHEMAS = {
    "mid_quotes": record(_ARRIVAL_SCHEMA, symbol=TEXT, ts=TIME, mid=DOUBLE),
    "client_orders": record(ORDERS_SCHEMA, slippage=DOUBLE, received_at=TIME),
    "desk_trades": record(TRADES_SCHEMA, received_at=TIME),
    "client_accounts": record(client_id=TEXT, segment=TEXT),
    "segment_params": record(
        segment=TEXT,
        planned_clients=LONG,
        mean_orders_per_day=DOUBLE,
        size_mu=DOUBLE,
        size_sigma=DOUBLE,
    ),
    "order_feed": record(seq=LONG, batch_date=TEXT, raw_line=TEXT),
    "day_files": record(
        book_id=LONG, run_no=LONG, folder_name=TEXT, file_name=TEXT, file_text=TEXT
    ),
    "price_sheets": record(
        sheet_id=LONG, ts=TIME, symbols=ArrayType(TEXT), mids=ArrayType(DOUBLE)
    ),
    "bar_returns": record(_ARRIVAL_SCHEMA, symbol=TEXT, ts=TIME, log_return=DOUBLE),
    "stress_shocks": record(scenario_id=LONG, symbol=TEXT, shocks=ArrayType(DOUBLE)),
}
