"""Approximate aggregations. Shuffling fixed-size sketches instead of rows avoids skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_json,
    when,
    xxhash64,
)

from tradebook.functions.trading import execution_cost
from tradebook.operators.clients import attach_segment
from tradebook.operators.execution import trades_at_mid
from tradebook.operators.valuation import DESK_DAY

# 2**14 registers give distinct counts a relative standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def build_client_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate orders per day and desk into ``n_orders`` and ``clients``, a mergeable HyperLogLog sketch."""
    # Hash the ids first because the sketch ignores empty strings, which are valid client ids.
    client_hash = when(col("client_id").isNotNull(), xxhash64("client_id"))
    return orders.groupBy(*DESK_DAY).agg(
        count("*").alias("n_orders"),
        hll_sketch_agg(client_hash, _HLL_LG_CONFIG_K).alias("clients"),
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per day and desk, per day, per desk and overall from :func:`build_client_sketches`."""
    grains = lit(["DAY_DESK", "DAY", "DESK", "ALL"])
    return (
        sketches.cube(*DESK_DAY)
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("n_orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("n_clients"),
        )
        .select("grain", *DESK_DAY, "n_orders", "n_clients")
    )


def estimate_order_size_quantiles(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order size per segment. Unknown clients are grouped under the null segment."""
    segmented_orders = attach_segment(orders.filter(col("qty") > 0), accounts)
    quantiles = {"qty_p50": 0.5, "qty_p90": 0.9, "qty_p99": 0.99}
    return _estimate_quantiles(
        segmented_orders, ["segment"], "n_orders", col("qty").cast("double"), quantiles
    )


def estimate_execution_cost_quantiles(
    trades: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Estimate p1, p50 and p99 execution cost, in basis points, per day and desk."""
    priced_trades = trades_at_mid(trades, quotes).filter(col("mid").isNotNull())
    quantiles = {"cost_p01": 0.01, "cost_p50": 0.5, "cost_p99": 0.99}
    return _estimate_quantiles(
        priced_trades, DESK_DAY, "n_trades", execution_cost(), quantiles
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find clients, symbols and client-symbol pairs with at least ``min_share`` of the orders where both are non-null.

    Items below half that share are never reported. A frequent-items sketch of ``10 / min_share`` items
    overcounts by less than 0.27 of the share and never undercounts, so there are no false negatives.
    """
    keys_by_kind = {
        "CLIENT": ["client_id"],
        "SYMBOL": ["symbol"],
        "PAIR": ["client_id", "symbol"],
    }
    top_k = lit(int(2 / min_share))
    max_items_tracked = lit(int(10 / min_share))

    def build_top_k(kind: str) -> Column:
        sketch = call_function(
            "approx_top_k",
            to_json(struct(*keys_by_kind[kind])),
            top_k,
            max_items_tracked,
        )
        return struct(lit(kind).alias("kind"), sketch.alias("leaders"))

    return (
        orders.dropna(subset=keys_by_kind["PAIR"])
        .agg(
            count("*").alias("n_all"),
            array(*map(build_top_k, keys_by_kind)).alias("kinds"),
        )
        .select("n_all", inline("kinds"))
        .select("n_all", "kind", inline("leaders"))
        .filter(col("count") >= col("n_all") * (0.9 * min_share))
        .withColumn("item", from_json("item", "client_id string, symbol string"))
        .select("kind", "item.*", col("count").alias("n_orders"))
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    count_alias: str,
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    estimates = percentile_approx(value, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_alias), estimates.alias("estimates"))
        .select(
            *keys,
            count_alias,
            *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
