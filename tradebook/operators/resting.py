"""Simulate fills for limit orders that were not marketable on arrival, assuming they stayed open for the day.

Joining orders to all later quotes would be quadratic. Instead, each task indexes the quotes for one
symbol and day, or for one slice of a hot key, and runs a vectorised search for all of its orders.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pandas_udf,
    struct,
    when,
)

from tradebook.functions.trading import is_marketable
from tradebook.operators.fills import filter_valid_limit_orders
from tradebook.operators.marks import SYMBOL_DAY, filter_valid_quotes
from tradebook.operators.ordered import OrderedGroups
from tradebook.operators.returns import apply_corrections
from tradebook.sources.schemas import DOUBLE, LONG, TEXT, TIME, record

_ORDER_COLUMNS = ["seq", "order_id", "side", "limit_px"]
_FILL_RESULT_SCHEMA = record(
    seq=LONG,
    order_id=TEXT,
    side=TEXT,
    limit_px=DOUBLE,
    mid=DOUBLE,
    fill_ts=TIME,
    fill_px=DOUBLE,
)


def resting_limit_fills(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each limit order not marketable at its arrival mid, with the first later quote that reaches its limit.

    ``fill_ts`` and ``fill_px`` are null if there is no such quote. Orders do not compete for liquidity.
    """
    # ``order_seq`` allows orders with the same timestamp to span slices, while a quote stays with its corrections.
    limit_orders = filter_valid_limit_orders(
        orders.dropna(subset=["symbol", "ts_created"])
    ).select(
        *_ORDER_COLUMNS,
        *SYMBOL_DAY,
        col("ts_created").alias("ts"),
        col("seq").alias("order_seq"),
    )
    prices = filter_valid_quotes(quotes).withColumn("order_seq", lit(None).cast("long"))
    groups = OrderedGroups.of(
        limit_orders.unionByName(prices, allowMissingColumns=True),
        SYMBOL_DAY,
        ("ts", "order_seq"),
    )
    prices = apply_corrections(prices, groups, "mid")

    sliced_orders = groups.with_slice(limit_orders).withColumn(
        "earlier_mid", lit(None).cast("double")
    )
    if groups.is_split:
        sliced_orders = _propagate_orders_across_slices(sliced_orders, prices, groups)
    sliced_orders = groups.spread(sliced_orders)
    prices = groups.spread(prices)
    fills = (
        sliced_orders.groupBy(*groups.parts)
        .cogroup(prices.groupBy(*groups.parts))
        .applyInArrow(_find_fills, _FILL_RESULT_SCHEMA)
    )
    if groups.is_split:
        fills = groups.spread(fills, by=["seq"])
        fills = fills.groupBy(*_ORDER_COLUMNS).agg(
            F.max("mid").alias("mid"),
            F.min("fill_ts").alias("fill_ts"),
            min_by("fill_px", "fill_ts").alias("fill_px"),
        )
    return fills.where(col("mid").isNotNull() & ~is_marketable(col("mid"))).drop("mid")


def _propagate_orders_across_slices(
    sliced_orders: DataFrame, prices: DataFrame, groups: OrderedGroups
) -> DataFrame:
    """Attach the last mid before each order's slice, and copy the order to the first later slice that can fill it.

    Both lookups use one summary row per slice, so the number of collected rows is bounded.
    """
    summaries = (
        prices.where(groups.is_hot)
        .groupBy(*SYMBOL_DAY, col(groups.slice_column).alias("number"))
        .agg(
            F.min("mid").alias("low"),
            F.max("mid").alias("high"),
            max_by("mid", "ts").alias("last"),
        )
        .toPandas()
        .sort_values("number")
    )
    summaries_bc = sliced_orders.sparkSession.sparkContext.broadcast(
        {
            key: rows[["number", "low", "high", "last"]].to_numpy().T
            for key, rows in summaries.groupby(list(SYMBOL_DAY))
        }
    )

    @pandas_udf("earlier_mid double, later_slice double")
    def get_slice_context(orders: pd.DataFrame) -> pd.DataFrame:
        earlier_mid, later_slice = np.full((2, len(orders)), np.nan)
        for key, row_indices in orders.groupby(list(SYMBOL_DAY)).indices.items():
            if key in summaries_bc.value:
                (slice_ids, lows, highs, last_mids), group = (
                    summaries_bc.value[key],
                    orders.iloc[row_indices],
                )
                starts = np.searchsorted(slice_ids, group["number"], side="right")
                fill_indices = _find_first_fill_indices(
                    lows,
                    highs,
                    starts,
                    group["side"].to_numpy(),
                    group["limit_px"].to_numpy(),
                )
                later_slice[row_indices] = np.append(slice_ids, np.nan)[fill_indices]
                earlier_mid[row_indices] = np.append(np.nan, last_mids)[
                    np.searchsorted(slice_ids, group["number"])
                ]
        return pd.DataFrame({"earlier_mid": earlier_mid, "later_slice": later_slice})

    source_slice = col(groups.slice_column)
    context = col("around")
    target_slice = col("visited")
    order = struct(*SYMBOL_DAY, source_slice.alias("number"), "side", "limit_px")
    return (
        sliced_orders.withColumn("around", get_slice_context(order))
        .withColumn(
            "visited",
            explode(
                array_compact(array(source_slice, context["later_slice"].cast("int")))
            ),
        )
        .withColumns(
            {
                "earlier_mid": when(
                    target_slice == source_slice, context["earlier_mid"]
                ),
                groups.slice_column: target_slice,
            }
        )
        .select(*sliced_orders.columns)
    )


def _find_fills(orders: pa.Table, prices: pa.Table) -> pa.Table:
    """Return each order with its arrival ``mid`` and the first later quote in ``prices`` that reaches its limit."""
    prices = prices.select(["ts", "mid"]).sort_by("ts")
    mids = prices["mid"].to_numpy()
    starts = np.searchsorted(
        prices["ts"].to_numpy(), orders["ts"].to_numpy(), side="right"
    )
    fill_indices = _find_first_fill_indices(
        mids, mids, starts, orders["side"].to_numpy(), orders["limit_px"].to_numpy()
    )
    arrival_mids = (
        prices["mid"]
        .take(pa.array(starts - 1, mask=starts == 0))
        .fill_null(orders["earlier_mid"])
    )
    fills = prices.take(pa.array(fill_indices, mask=fill_indices == len(mids)))
    return pa.table(
        [*orders.select(_ORDER_COLUMNS).columns, arrival_mids, *fills.columns],
        names=_FILL_RESULT_SCHEMA.names,
    )


def _find_first_fill_indices(
    lows: np.ndarray,
    highs: np.ndarray,
    starts: np.ndarray,
    sides: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Find the first index at or after each order's start where low <= limit (buys) or high >= limit (sells)."""
    is_buy = sides == "BUY"
    fill_indices = np.empty_like(starts)
    fill_indices[is_buy] = find_first_at_or_below(lows, starts[is_buy], limits[is_buy])
    fill_indices[~is_buy] = find_first_at_or_below(
        -highs, starts[~is_buy], -limits[~is_buy]
    )
    return fill_indices


def find_first_at_or_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each start and limit, find the first index at or after the start whose value is at most the limit.

    Returns ``len(values)`` where there is no match. Searches a range-minimum segment tree by moving right
    to the first subtree whose minimum is at most the limit, then descending into it.
    """
    if not len(starts):
        return starts
    n_leaves = 1 << len(values).bit_length()
    tree = np.full(2 * n_leaves, -np.inf)
    tree[n_leaves : n_leaves + len(values)] = values
    width = n_leaves
    while width := width // 2:
        tree[width : 2 * width] = np.minimum(
            tree[2 * width : 4 * width : 2], tree[2 * width + 1 : 4 * width : 2]
        )

    nodes = starts + n_leaves
    while (above_limit := tree[nodes] > limits).any():
        next_nodes = nodes[above_limit] + 1
        nodes[above_limit] = next_nodes // (next_nodes & -next_nodes)
    while (is_internal := nodes < n_leaves).any():
        left_children = 2 * nodes[is_internal]
        nodes[is_internal] = left_children + (tree[left_children] > limits[is_internal])
    return nodes - n_leaves
