"""Jobs that run the end-of-day pipeline and publish its daily datasets."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tradebook.days import (
    Day,
    filter_by_days,
    parse_day,
    collect_trading_days,
    filter_by_day_range,
)
from tradebook.functions.trading import COMMISSION_PER_SHARE, MINIMUM_COMMISSION
from tradebook.operators import fills, valuation
from tradebook.operators.audits import compare_datasets
from tradebook.operators.editions import audit_store, diff_store_versions
from tradebook.operators.ledger import (
    BOOKING_ORDER,
    POSITION_KEYS,
    TIME_ORDER,
    book_positions,
)
from tradebook.operators.marks import (
    SYMBOL_DAY,
    QuotesWithCachedMarks,
    closing_marks,
    opening_marks,
)
from tradebook.operators.ordered import OrderedGroups
from tradebook.operators.orders import latest_versions
from tradebook.operators.repeats import merge_duplicates, recurring_keys
from tradebook.operators.skew import LookupTable
from tradebook.operators.valuation import (
    DESK_DAY,
    compute_positions_with_cash,
    mark_positions,
    value_books,
)
from tradebook.session import materialize, resolve_output_folder, run_concurrently
from tradebook.sources.day_store import DATASETS, DayStore, count_rows_by_day
from tradebook.sources.formats import JSON_LINES, PARQUET
from tradebook.sources.inputs import InputTables

_FIRST_RUN, _SECOND_RUN = 1, 2


def run_days(
    orders: DataFrame, quotes: DataFrame, days: list[date]
) -> dict[str, DataFrame]:
    """Build the orders, trades, positions and P&L datasets for ``days``, filled and valued at opening marks."""
    orders = filter_by_days(orders, days)
    marks = LookupTable(opening_marks(filter_by_days(quotes, days)), SYMBOL_DAY)
    trades = materialize(fills.fill_orders(orders, marks))
    return {
        "orders": orders,
        "trades": trades,
        **_compute_positions_and_pnl(trades, marks.table, orders),
    }


def end_of_day(
    spark: SparkSession,
    data_dir: str,
    dates: Iterable[Day] | None = None,
    out: str | None = None,
    run_tag: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Fill orders at opening prices, book the trades, value each desk and publish the results.

    ``dates`` defaults to every day with orders. Raises before writing anything if a date is malformed,
    or if a day is already published and ``overwrite`` is False. Returns the published P&L.
    """
    inputs = InputTables(spark, data_dir)
    days = (
        collect_trading_days(inputs.orders)
        if dates is None
        else [parse_day(day) for day in dates]
    )
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    if not overwrite:
        store.require_unpublished(days)
    if days:
        store.publish(
            days, run_days(inputs.orders, inputs.quotes, days), run_tag, overwrite
        )
    return filter_by_days(
        store.read("pnl", min(days, default=None), max(days, default=None)), days
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    out: str,
    start: Day | None = None,
    end: Day | None = None,
    run_tag: int | None = None,
    days_per_step: int = 10,
) -> list[date]:
    """Backfill the days from ``start`` to ``end`` that have no manifest under ``out``, and return them.

    Days are published in batches of ``days_per_step``, so an interruption loses at most one batch. Progress
    is tracked only through the output files, and calling this again resumes an interrupted run.
    """
    requested_days = collect_trading_days(
        filter_by_day_range(InputTables(spark, data_dir).orders, start, end)
    )
    pending_days = _find_unpublished_days(DayStore(spark, out), requested_days)
    for offset in range(0, len(pending_days), days_per_step):
        end_of_day(
            spark, data_dir, pending_days[offset : offset + days_per_step], out, run_tag
        )
    return pending_days


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    out: str | None = None,
) -> DataFrame:
    """Simulate a backfill that fails partway through writing a day, resume it and return daily row counts.

    The first run completes the first half of the range and writes only the next day's orders.
    """
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    orders = InputTables(spark, data_dir).orders
    days = collect_trading_days(filter_by_day_range(orders, start, end))
    completed_days = days[: len(days) // 2]
    interrupted_days = days[len(days) // 2 :][:1]
    if completed_days:
        backfill(spark, data_dir, store.root, start, completed_days[-1], _FIRST_RUN)
    for day in set(interrupted_days) - set(store.days()):
        store.install(store.write_edition([day], {"orders": orders}), day, "orders")

    resumed_days = backfill(spark, data_dir, store.root, start, end, _SECOND_RUN)
    completed_by = when(col("trade_date").isin(resumed_days), "RESTART").otherwise(
        "FIRST"
    )
    counts = count_rows_by_day(
        {name: store.read(name, start, end) for name in DATASETS}
    )
    return counts.select(
        "trade_date",
        completed_by.alias("completed_by"),
        *(f"n_{name}" for name in DATASETS),
    )


def verify_rerun(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check, per day and dataset, whether a rerun exactly reproduces the rows stored under ``out``.

    Missing days are published first. Rows are compared using an order-independent checksum.
    """
    inputs = InputTables(spark, data_dir)
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    backfill(spark, data_dir, store.root)
    rerun_datasets = run_days(inputs.orders, inputs.quotes, store.days())
    return compare_datasets(
        {name: store.read(name) for name in DATASETS}, rerun_datasets
    )


def publish_days(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_tag: int | None = 42,
    overwrite: bool = False,
) -> DataFrame:
    """Publish the order log, venue-reported trades, positions and P&L by day, and return the manifests."""
    inputs = InputTables(spark, data_dir)
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    days = _collect_trade_dates(inputs.orders, inputs.trades)
    publish_reported(
        store, inputs.orders, inputs.trades, inputs.quotes, days, run_tag, overwrite
    )
    count_columns = (col("rows")[name].alias(f"n_{name}") for name in DATASETS)
    return store.manifests().select("trade_date", *count_columns, "run_tag")


def publish_reported(
    store: DayStore,
    orders: DataFrame,
    trades: DataFrame,
    quotes: DataFrame | QuotesWithCachedMarks,
    days: list[date],
    run_tag: int | None = None,
    overwrite: bool = False,
    groups: OrderedGroups | None = None,
    recurring: LookupTable | None = None,
) -> None:
    """Publish ``days`` from the order log and venue-reported trades, reading only the rows for those days.

    Calls on the same trades table can reuse ``groups`` (position groups) and ``recurring`` (duplicate ``seq`` keys).
    """
    if not overwrite:
        store.require_unpublished(days)
    orders = filter_by_days(orders, days)
    trades = filter_by_days(trades, days)
    derived_datasets = _compute_positions_and_pnl(
        trades, _get_opening_marks(quotes, days), orders, groups
    )
    distinct_trades = merge_duplicates(
        trades, ["seq"], lambda duplicates: duplicates.distinct(), recurring
    )
    store.publish(
        days,
        {"orders": orders, "trades": distinct_trades, **derived_datasets},
        run_tag,
        overwrite,
    )


def repair_days(
    store: DayStore,
    late_trades: DataFrame,
    quotes: DataFrame | QuotesWithCachedMarks | None,
    run_tag: int | None = None,
    groups: OrderedGroups | None = None,
) -> None:
    """Merge late trades into their date partitions, creating missing ones and leaving the others unchanged.

    Orders are preserved, while trades, positions, P&L and manifests are rewritten. Trades are deduplicated,
    so the repair is idempotent. ``quotes`` may be None only for days published without P&L.
    Passing ``groups`` avoids recomputing position group sizes; it must cover both stored and late trades.
    """
    store.finish_pending()
    late_trades = materialize(late_trades)
    days = collect_trading_days(late_trades)
    if not days:
        return
    orders, stored_trades = (
        filter_by_days(store.read(name, days[0], days[-1]), days)
        for name in ("orders", "trades")
    )
    trades = materialize(
        stored_trades.union(late_trades.select(*stored_trades.columns)).distinct()
    )
    if quotes is None:
        derived_datasets = {"positions": book_positions(trades, groups)}
    else:
        derived_datasets = _compute_positions_and_pnl(
            trades, _get_opening_marks(quotes, days), orders, groups
        )
    store.publish(
        days,
        {"trades": trades, **derived_datasets},
        run_tag,
        overwrite=True,
        keep=["orders"],
    )


def repair_published_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge late trades into the published days under ``out`` and return the stored results per desk and day.

    Missing days are first published from the orders and on-time trades.
    """
    inputs = InputTables(spark, data_dir)
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    on_time_trades = inputs.trades.filter(~_is_late())
    unpublished_days = _find_unpublished_days(
        store, _collect_trade_dates(inputs.orders, on_time_trades)
    )
    quotes = QuotesWithCachedMarks(inputs.quotes, unpublished_days)
    # Earlier runs may have stored trades missing from the input, so only share groups if the store is empty.
    groups = (
        None
        if store.days()
        else OrderedGroups.of(inputs.trades, POSITION_KEYS, BOOKING_ORDER)
    )
    publish_reported(
        store,
        inputs.orders,
        on_time_trades,
        quotes,
        unpublished_days,
        _FIRST_RUN,
        groups=groups,
    )
    repair_days(store, inputs.trades.filter(_is_late()), quotes, _SECOND_RUN, groups)

    pnl = store.read("pnl").join(_flag_rewritten_days(store), "trade_date")
    for name in ("orders", "trades"):
        counts = store.read(name).groupBy(*DESK_DAY).agg(count("*").alias(f"n_{name}"))
        pnl = pnl.join(counts, list(DESK_DAY), "left").fillna({f"n_{name}": 0})
    metric_columns = (
        "num_positions",
        "cash",
        "unreal_pnl",
        "realised_pnl",
        "total_pnl",
        "gross_exposure",
        "net_pnl",
    )
    return pnl.select(*DESK_DAY, "rewritten", "n_orders", "n_trades", *metric_columns)


def diff_published_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Diff the original output against a restatement that includes late rows and the latest version of each order.

    The two versions are written to ``<out>/first`` and ``<out>/second``, and the changed rows with their old
    and new values to ``<out>/differences``.
    """
    inputs = InputTables(spark, data_dir)
    root = resolve_output_folder(spark, out, "editions")
    orders, trades = inputs.orders, inputs.trades
    old_store = DayStore(spark, f"{root}/first")
    new_store = DayStore(spark, f"{root}/second")
    days = _collect_trade_dates(orders, trades)
    has_id = col("order_id").isNotNull()
    latest_orders = merge_duplicates(
        orders.filter(has_id), ["order_id"], latest_versions
    ).unionByName(orders.filter(~has_id))
    quotes, groups, duplicate_keys = run_concurrently(
        spark,
        partial(QuotesWithCachedMarks, inputs.quotes, days),
        partial(OrderedGroups.of, trades, POSITION_KEYS, BOOKING_ORDER),
        partial(recurring_keys, trades, ["seq"]),
    )
    publish = partial(publish_reported, groups=groups, recurring=duplicate_keys)
    run_concurrently(
        spark,
        partial(
            publish,
            old_store,
            orders.filter(~_is_late()),
            trades.filter(~_is_late()),
            quotes,
            days,
        ),
        partial(publish, new_store, latest_orders, trades, quotes, days),
    )
    differences = PARQUET.store(
        diff_store_versions(old_store, new_store), f"{root}/differences", compact=True
    )
    return differences.drop("old_values", "new_values")


def audit_days(spark: SparkSession, data_dir: str) -> list[str]:
    """Validate the published days in ``data_dir`` against their manifests and return one message per failure."""
    failures = (
        audit_store(DayStore(spark, data_dir))
        .filter("status != 'OK'")
        .orderBy("trade_date", "dataset")
    )
    return [
        "{} {}: {}; manifest {}, stored {}".format(*failure)
        for failure in failures.collect()
    ]


def overwrite_late_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish on-time trades and their positions, then overwrite the date partitions that have late trades.

    Existing days under ``out`` are unchanged unless they have a late trade, in which case any published P&L
    is also recomputed. Returns the final trade count, position count and realised P&L per day.
    """
    inputs = InputTables(spark, data_dir)
    store = DayStore(spark, resolve_output_folder(spark, out, "days"))
    unpublished_days = _find_unpublished_days(
        store, collect_trading_days(inputs.trades.filter(~_is_late()))
    )
    has_pnl = any(store.manifest(day)["rows"]["pnl"] for day in store.days())
    on_time_trades = filter_by_days(inputs.trades.filter(~_is_late()), unpublished_days)
    store.publish(
        unpublished_days,
        {
            "trades": on_time_trades.distinct(),
            "positions": book_positions(on_time_trades),
        },
        _FIRST_RUN,
    )
    repair_days(
        store,
        inputs.trades.filter(_is_late()),
        inputs.quotes if has_pnl else None,
        _SECOND_RUN,
    )

    trade_counts = (
        store.read("trades").groupBy("trade_date").agg(count("*").alias("n_trades"))
    )
    position_totals = (
        store.read("positions")
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_positions"), F.sum("realised_pnl").alias("realised_pnl")
        )
    )
    return (
        _flag_rewritten_days(store)
        .join(trade_counts, "trade_date")
        .join(position_totals, "trade_date")
    )


def fill_orders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    per_share: float = COMMISSION_PER_SHARE,
    minimum: float = MINIMUM_COMMISSION,
) -> DataFrame:
    """Fill orders at opening prices and write the trades as JSON Lines, partitioned by date."""
    inputs = InputTables(spark, data_dir)
    trades = fills.fill_orders(
        inputs.orders, opening_marks(inputs.quotes), per_share, minimum
    )
    return JSON_LINES.store(
        trades, f"{resolve_output_folder(spark, out, 'fills')}/trades"
    )


def day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the firm-wide end-of-day summary of orders, trades, realised and unrealised P&L, and cash."""
    inputs = InputTables(spark, data_dir)
    return valuation.day_summary(
        inputs.orders, inputs.trades, opening_marks(inputs.quotes)
    )


def end_of_day_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill orders at the prevailing mid, book the trades chronologically and value each desk at closing marks."""
    inputs = InputTables(spark, data_dir)
    orders, quotes = inputs.orders, inputs.quotes
    trades = fills.fill_at_current_mid(orders, quotes).drop("trade_id", "order_id")
    groups = OrderedGroups.of(
        orders.withColumnRenamed("ts_created", "ts_exec"), POSITION_KEYS, TIME_ORDER
    )
    # Booking skewed position keys scans the trades twice, so materialize them to avoid repricing the orders.
    positions = compute_positions_with_cash(
        materialize(trades) if groups.is_split else trades, groups
    )
    n_trades = coalesce(F.sum("n_trades"), lit(0)).alias("n_trades")
    return value_books(
        mark_positions(positions, closing_marks(quotes)),
        expected=orders,
        also=[n_trades],
    ).select(
        "trade_date",
        "desk_id",
        "n_trades",
        "cash",
        "unreal_pnl",
        "realised_pnl",
        "gross_exposure",
        "net_pnl",
    )


def _compute_positions_and_pnl(
    trades: DataFrame,
    marks: DataFrame,
    orders: DataFrame,
    groups: OrderedGroups | None = None,
) -> dict[str, DataFrame]:
    """Compute positions and P&L from trades. Desks with orders but no trades get a zero-filled P&L row."""
    positions = materialize(compute_positions_with_cash(trades, groups))
    return {
        "positions": positions,
        "pnl": value_books(mark_positions(positions, marks), expected=orders),
    }


def _get_opening_marks(
    quotes: DataFrame | QuotesWithCachedMarks, days: list[date]
) -> DataFrame:
    return (
        quotes.opening_marks(days)
        if isinstance(quotes, QuotesWithCachedMarks)
        else opening_marks(filter_by_days(quotes, days))
    )


def _is_late() -> Column:
    return col("received_at").cast("date") > col("trade_date")


def _collect_trade_dates(orders: DataFrame, trades: DataFrame) -> list[date]:
    return collect_trading_days(
        orders.select("trade_date").union(trades.select("trade_date"))
    )


def _find_unpublished_days(store: DayStore, days: list[date]) -> list[date]:
    store.finish_pending()
    return sorted(set(days) - set(store.days()))


def _flag_rewritten_days(store: DayStore) -> DataFrame:
    return store.manifests().select(
        "trade_date", col("run_tag").eqNullSafe(_SECOND_RUN).alias("rewritten")
    )
