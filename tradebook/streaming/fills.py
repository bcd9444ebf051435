"""Streaming jobs that fill orders as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tradebook.days import filter_by_days, collect_trading_days
from tradebook.operators.fills import fill_at_current_mid, fill_orders
from tradebook.operators.marks import SYMBOL_DAY, filter_valid_quotes
from tradebook.operators.skew import LookupTable, compute_key_stats
from tradebook.session import materialize, run_concurrently
from tradebook.sources.schemas import INPUT_SCHEMAS, TRADES_SCHEMA
from tradebook.streaming.job import StreamingJob, union_streams, select_stream_rows


def build_marks_lookup(batch: DataFrame, marks: LookupTable) -> LookupTable:
    """Return all marks if broadcastable, otherwise those for the batch's days. Hot symbols are split either way."""
    return (
        marks
        if marks.fits
        else LookupTable(
            filter_by_days(marks.table, collect_trading_days(batch)), SYMBOL_DAY
        )
    )


class LiveFills(StreamingJob):
    """Fills an order stream at fixed marks and appends each trade exactly once."""

    def __init__(self, spark: SparkSession, root: str, marks: DataFrame):
        super().__init__(spark, root)
        self._marks = LookupTable(marks, SYMBOL_DAY)
        self._trades = self.table("trades", TRADES_SCHEMA)

    def apply(self, batch: DataFrame, load: str) -> None:
        self._trades.append(
            load, fill_orders(batch, build_marks_lookup(batch, self._marks))
        )

    def result(self) -> DataFrame:
        return self._trades.read()


class LiveFillsAtCurrentMid(StreamingJob):
    """Fills an order stream against a quote stream, using the mid as of each order's creation time.

    A quote can arrive arbitrarily long after the orders it prices, so no watermark can bound the delay.
    Both streams are therefore stored in tables. Each batch recomputes a symbol's fills from its earliest
    event time in that batch, using the quotes from then on and the last preceding quote. Only inserted,
    updated or deleted fills are written.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._orders = self.table("orders", INPUT_SCHEMAS["client_orders"])
        self._quotes = self.table("quotes", INPUT_SCHEMAS["mid_quotes"])
        self._trades = self.keyed_table(
            "trades", TRADES_SCHEMA, [*SYMBOL_DAY, "ts_exec", "seq"]
        )

    def prepare(self, orders: DataFrame, quotes: DataFrame) -> DataFrame:
        return union_streams(
            order=orders.dropna(subset=["symbol", "ts_created"]),
            quote=filter_valid_quotes(quotes),
        )

    def apply(self, batch: DataFrame, load: str) -> None:
        updates = LookupTable(_summarise_batch_updates(batch), SYMBOL_DAY)
        days = collect_trading_days(updates.table)
        # This can run before the batch is stored, because none of its quotes can precede the recompute window.
        stored_summary = materialize(
            _summarise_stored(self._orders.read(days), self._quotes.read(days), updates)
        )
        run_concurrently(
            self.spark,
            partial(self._orders.append, load, select_stream_rows(batch, "order")),
            partial(self._quotes.append, load, select_stream_rows(batch, "quote")),
        )

        def filter_affected_rows(time_col: str, df: DataFrame) -> DataFrame:
            return (
                updates.attach(df, "inner")
                .filter(col(time_col) >= col("since"))
                .drop("since", "n_rows")
            )

        # A retried batch may be counted on both sides of the union, which only overestimates the key sizes.
        counts = updates.table.select(*SYMBOL_DAY, "n_rows").union(
            stored_summary.select(*SYMBOL_DAY, "n_rows")
        )
        key_stats = compute_key_stats(counts, SYMBOL_DAY, weight="n_rows")
        prior_quotes = stored_summary.filter(col("carried").isNotNull()).select(
            *SYMBOL_DAY, "carried.*"
        )
        prices = filter_affected_rows("ts", self._quotes.read(days)).unionByName(
            prior_quotes
        )
        recomputed_fills = fill_at_current_mid(
            filter_affected_rows("ts_created", self._orders.read(days)),
            prices,
            key_stats,
        )
        stored_fills = self._trades.read(days, partial(filter_affected_rows, "ts_exec"))
        changes = materialize(
            recomputed_fills.withColumn("sign", lit(1))
            .unionByName(stored_fills.withColumn("sign", lit(-1)))
            .groupBy(*TRADES_SCHEMA.names)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        self._trades.put(
            load, changes.filter("sign > 0"), removed=changes.filter("sign < 0")
        )

    def result(self) -> DataFrame:
        return self._trades.read()


def _summarise_batch_updates(batch: DataFrame) -> DataFrame:
    """Return the order and quote count (``n_rows``) and earliest event time (``since``) per symbol and day."""
    symbol = coalesce("order.symbol", "quote.symbol")
    event_time = coalesce("order.ts_created", "quote.ts")
    return (
        batch.withColumn("symbol", symbol)
        .groupBy(*SYMBOL_DAY)
        .agg(F.min(event_time).alias("since"), count(event_time).alias("n_rows"))
    )


def _summarise_stored(
    orders: DataFrame, quotes: DataFrame, updates: LookupTable
) -> DataFrame:
    """Summarise the stored orders and quotes for each symbol and day in ``updates``.

    ``carried`` is the last quote before ``since``. ``n_rows`` counts the rows to reprocess: that quote plus
    the orders and quotes at or after ``since``.
    """
    order_times = orders.select(*SYMBOL_DAY, col("ts_created").alias("ts"))
    is_before = col("ts") < col("since")
    prior_quote = F.max(
        when(is_before & col("mid").isNotNull(), struct("ts", "seq", "mid"))
    )
    return (
        updates.attach(
            quotes.unionByName(order_times, allowMissingColumns=True), "inner"
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            prior_quote.alias("carried"),
            (count_if(~is_before) + prior_quote.isNotNull().cast("long")).alias(
                "n_rows"
            ),
        )
    )
