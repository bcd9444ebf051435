"""Streaming jobs for positions, cash and valuations.

Positions are stored in a table instead of per-key streaming state, which would send all trades for a
hot key to one task, whereas the batch ledger distributes them across tasks. Each micro-batch reads,
updates and writes only the positions affected by its trades.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_date,
)

from tradebook.days import filter_by_days, collect_trading_days
from tradebook.functions.trading import cash_flow
from tradebook.operators.fills import fill_orders
from tradebook.operators.ledger import BOOKING_ORDER, POSITION_KEYS, book_positions
from tradebook.operators.marks import SYMBOL_DAY, filter_valid_quotes
from tradebook.operators.ordered import OrderedGroups
from tradebook.operators.skew import LookupTable
from tradebook.operators.valuation import DESK_DAY, mark_positions, value_books
from tradebook.session import materialize, run_concurrently
from tradebook.sources.keyed_table import KeyedTable
from tradebook.sources.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    LONG,
    PNL_SCHEMA,
    POSITIONS_SCHEMA,
    TEXT,
    TIME,
    record,
)
from tradebook.streaming.deliveries import DeliveryLog
from tradebook.streaming.fills import build_marks_lookup
from tradebook.streaming.job import StreamingJob, union_streams, select_stream_rows

LIVE_POSITIONS_SCHEMA = record(
    POSITIONS_SCHEMA,
    n_trades=LONG,
    cash=DOUBLE,
    last_seq=LONG,
    last_ts=TIME,
    batch_no=LONG,
)
DAILY_CASH_SCHEMA = record(trade_date=DATE, desk_id=TEXT, n_trades=LONG, cash=DOUBLE)
PNL_SERIES_SCHEMA = record(record(batch_no=LONG, as_of=TIME), PNL_SCHEMA)

_POSITION_AGGREGATES = {
    "n_trades": F.sum,
    "cash": F.sum,
    "last_seq": F.max,
    "last_ts": F.max,
    "batch_no": F.max,
}


class LivePositions(StreamingJob):
    """Maintains positions from a trade stream that arrives in ``seq`` order, except for redeliveries.

    After each batch, the updated positions are also appended to a change feed. A new trade that arrives
    after a higher ``seq`` for its position cannot be booked in order and is recorded in ``deliveries`` instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._positions = self.keyed_table(
            "positions", LIVE_POSITIONS_SCHEMA, POSITION_KEYS
        )
        self._changes = self.table("changes", LIVE_POSITIONS_SCHEMA)
        self.deliveries = DeliveryLog(spark, f"{self.root}/deliveries")

    def apply(self, batch: DataFrame, load: str) -> None:
        days = collect_trading_days(batch)
        _book_new_trades(self._positions, self.deliveries, load, batch, days)
        self._changes.append(load, self._positions.written(load, days))

    def changes(self) -> DataFrame:
        """Return the change feed: each position's state after every batch that updated it, with the ``batch_no``."""
        return self._changes.read().select(
            "batch_no", *POSITIONS_SCHEMA.names, "n_trades"
        )

    def result(self) -> DataFrame:
        return self._positions.read().select(*POSITIONS_SCHEMA.names, "n_trades")


class LiveDeskSnapshot(StreamingJob):
    """Runs the daily pipeline intraday: fills orders at fixed marks, books the trades and revalues the desks."""

    def __init__(self, spark: SparkSession, root: str, marks: DataFrame):
        super().__init__(spark, root)
        self._marks = LookupTable(marks, SYMBOL_DAY)
        self._positions = self.keyed_table(
            "positions", LIVE_POSITIONS_SCHEMA, POSITION_KEYS
        )
        self._pnl = self.table("pnl", PNL_SCHEMA)

    def apply(self, batch: DataFrame, load: str) -> None:
        days = collect_trading_days(batch)
        trades = fill_orders(batch, build_marks_lookup(batch, self._marks))
        opening = self._positions.find(trades.select(*POSITION_KEYS), days, before=load)
        _upsert_positions(
            self._positions,
            load,
            trades,
            opening,
            OrderedGroups.of(batch, POSITION_KEYS, BOOKING_ORDER),
        )
        desks = batch.select(*DESK_DAY)
        marked_positions = mark_positions(
            self._positions.find(desks, days), filter_by_days(self._marks.table, days)
        )
        unchanged_pnl = self._pnl.read(days).join(
            desks.distinct(), list(DESK_DAY), "left_anti"
        )
        self._pnl.replace(
            load,
            value_books(marked_positions, expected=desks).unionByName(unchanged_pnl),
            days,
        )

    def result(self) -> DataFrame:
        return self._pnl.read()


class LivePnl(StreamingJob):
    """Appends a valuation of every desk for each trading day with a new trade or quote in the batch.

    Positions are marked at the latest mid of their day. ``as_of`` is the timestamp of the latest trade
    or quote used in a valuation, and a desk's row with the highest ``batch_no`` is current.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._positions = self.keyed_table(
            "positions", LIVE_POSITIONS_SCHEMA, POSITION_KEYS
        )
        self._marks = self.keyed_table("marks", INPUT_SCHEMAS["mid_quotes"], SYMBOL_DAY)
        self._series = self.table("series", PNL_SERIES_SCHEMA)
        self.deliveries = DeliveryLog(spark, f"{self.root}/deliveries")

    def prepare(self, trades: DataFrame, quotes: DataFrame) -> DataFrame:
        return union_streams(trade=trades, quote=filter_valid_quotes(quotes))

    def apply(self, batch: DataFrame, load: str) -> None:
        days = collect_trading_days(batch)
        quotes = select_stream_rows(batch, "quote")
        latest_quotes = (
            self._marks.find(quotes.select(*SYMBOL_DAY), days)
            .unionByName(quotes)
            .groupBy(*SYMBOL_DAY)
            .agg(F.max(struct("ts", "seq", "mid")).alias("quote"))
            .select(*SYMBOL_DAY, "quote.*")
        )
        run_concurrently(
            self.spark,
            partial(
                _book_new_trades,
                self._positions,
                self.deliveries,
                load,
                select_stream_rows(batch, "trade"),
                days,
            ),
            partial(self._marks.put, load, latest_quotes),
        )
        marked_positions = mark_positions(
            self._positions.read(days),
            self._marks.read(days).withColumnRenamed("mid", "mark"),
        )
        valuations = value_books(
            marked_positions, also=[F.max(greatest("last_ts", "ts")).alias("as_of")]
        )
        self._series.append(load, valuations.withColumn("batch_no", lit(int(load))))

    def result(self) -> DataFrame:
        return self._series.read()


class LiveDailyCash(StreamingJob):
    """Maintains each desk's daily trade count and cash total from an unordered trade stream.

    The watermark closes a day and evicts its state once trades dated ``lateness_days`` days later have been
    seen. Trades that arrive for a closed day are dropped; use :meth:`catch_up` to backfill them.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = 2):
        if lateness_days < 1:
            raise ValueError(
                "lateness_days must be at least 1, or a day would close on its own trades"
            )
        super().__init__(spark, root)
        self.lateness_days = lateness_days
        self._cash = self.table("cash", DAILY_CASH_SCHEMA)

    def prepare(self, trades: DataFrame) -> DataFrame:
        # Watermarks require a timestamp. Deriving it from epoch days makes it independent of the time zone.
        event_time = timestamp_seconds(unix_date("trade_date").cast("long") * 86_400)
        cash_flows = _select_cash_flows(trades)
        deduplicated_flows = (
            cash_flows.mapInArrow(_deduplicate_locally, cash_flows.schema)
            .withColumn("day", event_time)
            .withWatermark("day", f"{self.lateness_days} days")
            .dropDuplicates(["day", "seq"])
        )
        return _aggregate_cash(deduplicated_flows, "day").drop("day")

    def apply(self, batch: DataFrame, load: str) -> None:
        # Materialize the batch even on a retry, because evaluating it is what updates Spark's state store.
        self._cash.merge(
            load, materialize(batch), DESK_DAY, _select_most_complete_totals
        )

    def catch_up(self, trade_log: DataFrame) -> None:
        """Backfill daily totals that are missing trades from ``trade_log``, a batch table of complete days.

        Run this only while the stream is stopped.
        """
        totals = _aggregate_cash(_select_cash_flows(trade_log).distinct())
        corrections = materialize(
            totals.join(self._cash.read(), [*DESK_DAY, "n_trades"], "left_anti")
        )
        if not corrections.isEmpty():
            self._cash.merge(
                f"catch-up-{len(self._cash.loads)}",
                corrections,
                DESK_DAY,
                _select_most_complete_totals,
            )

    def result(self) -> DataFrame:
        return self._cash.read()


def _upsert_positions(
    table: KeyedTable,
    load: str,
    trades: DataFrame,
    opening: DataFrame,
    groups: OrderedGroups,
) -> None:
    entries = trades.withColumns(
        {
            "n_trades": lit(1),
            "cash": cash_flow(),
            "last_seq": col("seq"),
            "last_ts": col("ts_exec"),
            "batch_no": lit(int(load)),
        }
    )
    table.put(
        load,
        book_positions(
            entries, groups, totals=_POSITION_AGGREGATES, opening=opening
        ).filter(f"batch_no = {load}"),
    )


def _book_new_trades(
    table: KeyedTable,
    deliveries: DeliveryLog,
    load: str,
    trades: DataFrame,
    days: list[date],
) -> None:
    """Book trades with a ``seq`` above their position's ``last_seq``, and record the batch in ``deliveries``."""

    def build_positions_lookup() -> LookupTable:
        positions = table.find(trades.select(*POSITION_KEYS), days, before=load)
        return LookupTable(
            positions.withColumnsRenamed(
                {name: f"old_{name}" for name in _POSITION_AGGREGATES}
            ),
            POSITION_KEYS,
        )

    positions_lookup, groups = run_concurrently(
        trades.sparkSession,
        build_positions_lookup,
        partial(OrderedGroups.of, trades, POSITION_KEYS, BOOKING_ORDER),
    )
    enriched_trades = positions_lookup.attach(trades)
    in_order = expr("old_last_seq IS NULL OR seq > old_last_seq")
    opening = positions_lookup.table.withColumnsRenamed(
        {f"old_{name}": name for name in _POSITION_AGGREGATES}
    )
    run_concurrently(
        trades.sparkSession,
        partial(deliveries.note, load, enriched_trades, in_order, days),
        partial(
            _upsert_positions,
            table,
            load,
            enriched_trades.filter(in_order),
            opening,
            groups,
        ),
    )


def _select_cash_flows(trades: DataFrame) -> DataFrame:
    return trades.select("seq", *DESK_DAY, cash_flow().alias("cash"))


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``seq``. Streaming deduplication alone would shuffle all copies to one task."""
    for batch in batches:
        _, first_indices = np.unique(batch["seq"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _aggregate_cash(cash_flows: DataFrame, *extra_keys: str) -> DataFrame:
    return cash_flows.groupBy(*extra_keys, *DESK_DAY).agg(
        count("*").alias("n_trades"), F.sum("cash").alias("cash")
    )


def _select_most_complete_totals(totals: DataFrame) -> DataFrame:
    """Keep the total with the highest trade count per desk and day, so the stream never reverts a backfill."""
    return totals.groupBy(*DESK_DAY).agg(
        F.max("n_trades").alias("n_trades"), max_by("cash", "n_trades").alias("cash")
    )
