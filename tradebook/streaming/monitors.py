"""Streaming jobs that monitor current prices, order flow, late trades and the raw order feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, struct

from tradebook.functions.clock import minutes, truncate_to_minute
from tradebook.functions.trading import is_buy
from tradebook.operators.fills import normalize_orders
from tradebook.operators.marks import filter_valid_quotes
from tradebook.operators.ordered import OrderedGroups, highest
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize, run_concurrently
from tradebook.sources.order_feed import (
    REJECTED_LINES_SCHEMA,
    select_accepted_orders,
    parse_order_feed,
    select_rejected_lines,
)
from tradebook.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    ORDERS_SCHEMA,
    TEXT,
    TIME,
    record,
)
from tradebook.streaming.deliveries import DeliveryLog
from tradebook.streaming.job import StreamingJob

LATEST_MARKS_SCHEMA = record(
    symbol=TEXT, trade_date=DATE, ts=TIME, seq=LONG, mid=DOUBLE
)
ORDER_FLOW_SCHEMA = record(
    day=DATE,
    desk_id=TEXT,
    minute_start=TIME,
    n_orders=LONG,
    n_buys=LONG,
    n_market=LONG,
    total_qty=LONG,
)
LATE_TRADES_SCHEMA = record(
    seq=LONG,
    trade_date=DATE,
    desk_id=TEXT,
    trade_id=TEXT,
    ts_exec=TIME,
    high_water=TIME,
)
DESK_PROGRESS_SCHEMA = record(
    desk_id=TEXT, last_day=DATE, last_seq=LONG, last_time=TIME
)


class LiveMarks(StreamingJob):
    """Maintains each symbol's latest valid quote, regardless of arrival order. State is one row per symbol."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._marks = self.table("marks", LATEST_MARKS_SCHEMA)

    def prepare(self, quotes: DataFrame) -> DataFrame:
        latest = F.max(struct("trade_date", "ts", "seq", "mid"))
        return (
            filter_valid_quotes(quotes)
            .groupBy("symbol")
            .agg(latest.alias("quote"))
            .select("symbol", "quote.*")
        )

    def apply(self, batch: DataFrame, load: str) -> None:
        # Materialize the batch even on a retry, because evaluating it is what updates Spark's state store.
        self._marks.merge(load, materialize(batch), ["symbol"])

    def result(self) -> DataFrame:
        return self._marks.read()


class LiveOrderFlow(StreamingJob):
    """Counts each desk's orders per minute.

    Orders are counted however late they arrive, so streaming state could never be evicted. Instead, each
    batch's counts are added to the stored totals, reading only the affected day partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._flow = self.table("flow", ORDER_FLOW_SCHEMA, day_column="day")

    def prepare(self, orders: DataFrame) -> DataFrame:
        return normalize_orders(orders.filter(col("ts_created").isNotNull())).select(
            col("ts_created").cast("date").alias("day"),
            "desk_id",
            truncate_to_minute("ts_created").alias("minute_start"),
            lit(1).alias("n_orders"),
            is_buy().cast("int").alias("n_buys"),
            (col("order_type") == "MKT").cast("int").alias("n_market"),
            col("qty").alias("total_qty"),
        )

    def apply(self, batch: DataFrame, load: str) -> None:
        keys = ["day", "desk_id", "minute_start"]
        sums = [
            F.sum(name).alias(name)
            for name in ORDER_FLOW_SCHEMA.names
            if name not in keys
        ]
        self._flow.merge(
            load, batch, keys, lambda counts: counts.groupBy(*keys).agg(*sums)
        )

    def result(self) -> DataFrame:
        return self._flow.read().drop("day")


class LateTradeAlerts(StreamingJob):
    """Flags trades more than ``limit_minutes`` behind the latest event time already seen for their desk.

    The stream must arrive in ``seq`` order, except for redeliveries. Event time is capped at arrival time,
    so a future-dated timestamp does not make all other trades appear late. A new trade that arrives after
    a higher ``seq`` for its desk is not checked and is recorded in ``deliveries`` instead.
    """

    def __init__(self, spark: SparkSession, root: str, limit_minutes: int = 15):
        super().__init__(spark, root)
        self.limit_minutes = limit_minutes
        self._alerts = self.table("alerts", LATE_TRADES_SCHEMA)
        self._progress = self.table(
            "progress", DESK_PROGRESS_SCHEMA, day_column="last_day"
        )
        self.deliveries = DeliveryLog(spark, f"{self.root}/deliveries")

    def prepare(self, trades: DataFrame) -> DataFrame:
        event_time = least("ts_exec", "received_at").alias("time")
        return trades.select(
            "seq", "trade_date", "desk_id", "trade_id", "ts_exec", event_time
        )

    def apply(self, batch: DataFrame, load: str) -> None:
        progress = self._progress.read()
        is_new = col("last_seq").isNull() | (col("seq") > col("last_seq"))
        enriched_trades = LookupTable(progress, ["desk_id"]).attach(batch)
        new_trades = enriched_trades.filter(is_new)
        groups = OrderedGroups.of(batch, ["desk_id"], ["seq"])
        alerts = (
            groups.running(
                groups.distinct(new_trades),
                newest_in_batch=highest(col("time"), inclusive=False),
            )
            .withColumn("high_water", greatest("last_time", "newest_in_batch"))
            .filter(col("time") < col("high_water") - minutes(self.limit_minutes))
        )
        # Commit progress last, so that a retry after an earlier failure starts from the same progress.
        run_concurrently(
            self.spark,
            partial(self._alerts.append, load, alerts),
            partial(self.deliveries.note, load, enriched_trades, is_new),
        )

        combined = progress.union(batch.select("desk_id", "trade_date", "seq", "time"))
        new_progress = combined.groupBy("desk_id").agg(
            *(F.max(name).alias(name) for name in DESK_PROGRESS_SCHEMA.names[1:])
        )
        self._progress.replace(load, new_progress)

    def result(self) -> DataFrame:
        return self._alerts.read()


class LiveOrderFeed(StreamingJob):
    """Ingests the raw feed, which arrives in ``seq`` order, keeping the first valid line for each order ID."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._orders = self.table("orders", ORDERS_SCHEMA, indexed="order_id")
        self._quarantine = self.table("quarantine", REJECTED_LINES_SCHEMA)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_order_feed(feed, require_id=True)

    def apply(self, batch: DataFrame, load: str) -> None:
        parsed_df = materialize(batch)
        accepted = select_accepted_orders(parsed_df)
        deduplicated = accepted.groupBy("order_id").agg(
            min_by(struct(*ORDERS_SCHEMA.names), "seq").alias("first")
        )
        existing = self._orders.find(accepted.select("order_id"))
        run_concurrently(
            self.spark,
            partial(
                self._orders.append,
                load,
                deduplicated.join(existing, "order_id", "left_anti").select("first.*"),
            ),
            partial(self._quarantine.append, load, select_rejected_lines(parsed_df)),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their error status."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        return self._orders.read()
