"""Validation, deduplication and summary statistics for the order log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from tradebook.functions.clock import SESSION_MINUTES, session_minute, session_time
from tradebook.functions.trading import ORDER_TYPES, SIDES, is_buy
from tradebook.operators.fills import normalize_orders
from tradebook.operators.skew import LookupTable

REQUIRED_FIELDS = (
    "order_id",
    "client_id",
    "symbol",
    "side",
    "order_type",
    "qty",
    "ts_created",
)


def latest_versions(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row by ``seq`` for each order ID, with any ``aggregates`` computed over all its versions."""
    payload = struct(*(name for name in orders.columns if name != "order_id"))
    latest_orders = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(max_by(payload, "seq").alias("latest"), *aggregates)
    )
    top_level_cols = [name for name in latest_orders.columns if name != "latest"]
    return latest_orders.select(
        *top_level_cols,
        *(
            col("latest")[name].alias(name)
            for name in orders.columns
            if name not in top_level_cols
        ),
    )


def check_orders(orders: DataFrame) -> DataFrame:
    """Add a ``rules`` array listing the validation rules each order violates. It is empty for valid orders."""
    duplicate_ids = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .drop("n_rows")
    )
    side = upper("side")
    order_type = upper("order_type")
    limit_px = col("limit_px")
    violation_conditions = {
        f"MISSING_{name.upper()}": col(name).isNull() for name in REQUIRED_FIELDS
    } | {
        "BAD_SIDE": ~side.isin(*SIDES),
        "BAD_TYPE": ~order_type.isin(*ORDER_TYPES),
        "LMT_WITHOUT_LIMIT": (order_type == "LMT") & limit_px.isNull(),
        "MKT_WITH_LIMIT": (order_type == "MKT") & limit_px.isNotNull(),
        "OUTSIDE_SESSION": ~col("ts_created").between(
            session_time(0), session_time(SESSION_MINUTES)
        ),
        "REPEATED_ORDER_ID": col("seq") > col("first_seq"),
    }
    violations = array_compact(
        array(
            *(when(condition, rule) for rule, condition in violation_conditions.items())
        )
    )
    return (
        LookupTable(duplicate_ids, ["order_id"])
        .attach(orders)
        .select(*orders.columns, violations.alias("rules"))
    )


def order_mix(orders: DataFrame) -> DataFrame:
    """Compute order counts and the proportions of buy and market orders by symbol, by desk and by session minute."""
    dimensions = {
        "SYMBOL": col("symbol"),
        "DESK": col("desk_id"),
        "MINUTE": session_minute("ts_created").cast("string"),
    }
    grouping_keys = (
        struct(lit(name).alias("dimension"), bucket.alias("bucket"))
        for name, bucket in dimensions.items()
    )
    n_orders = col("n_orders")
    return (
        normalize_orders(orders)
        .select(
            is_buy().alias("is_buy"),
            (col("order_type") == "MKT").alias("is_market"),
            inline(array(*grouping_keys)),
        )
        .groupBy("dimension", "bucket")
        .agg(
            count("*").alias("n_orders"),
            count_if("is_buy").alias("n_buys"),
            count_if("is_market").alias("n_market"),
        )
        .select(
            "dimension",
            "bucket",
            "n_orders",
            (n_orders / orders.agg(count("*")).scalar()).alias("order_share"),
            (col("n_buys") / n_orders).alias("buy_share"),
            (col("n_market") / n_orders).alias("market_share"),
        )
    )
