"""Client and segment analytics. Segments model order counts as Poisson and order sizes as log-normal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    lit,
    ln,
    size,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tradebook.operators.skew import LookupTable


def log_size() -> Column:
    """Return the natural log of the order quantity, or null if the quantity is not positive."""
    return when(col("qty") > 0, ln("qty"))


def enrich_clients(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the segment's order rate and size parameters to each account, or nulls if the segment is unknown."""
    params = segments.select(
        "segment",
        col("mean_orders_per_day").alias("orders_per_day"),
        "size_mu",
        "size_sigma",
    )
    enriched = LookupTable(params, ["segment"]).attach(accounts)
    return enriched.select(*accounts.columns, "orders_per_day", "size_mu", "size_sigma")


def attach_segment(
    orders: DataFrame, accounts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``segment`` to each order by joining to accounts on ``client_id``."""
    return LookupTable(accounts.select("client_id", "segment"), ["client_id"]).attach(
        orders, how
    )


def aggregate_order_features(orders: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_orders`` and the count, mean and population variance of log sizes per client and ``by``."""
    return (
        orders.filter(col("client_id").isNotNull())
        .groupBy("client_id", *by)
        .agg(
            count("*").alias("n_orders"),
            count(log_size()).alias("n_sized"),
            avg(log_size()).alias("mean_log_qty"),
            var_pop(log_size()).alias("log_qty_variance"),
        )
    )


def segment_profile(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each segment's observed order rate and size parameters, including accounts with no orders."""
    clients_and_orders = accounts.select(
        "segment", lit(True).alias("is_client")
    ).unionByName(
        attach_segment(orders, accounts, "inner").select(
            "segment", lit(False).alias("is_client"), "qty"
        ),
        allowMissingColumns=True,
    )
    n_days = orders.agg(size(collect_set("trade_date"))).scalar()
    rate = try_divide("n_orders", col("n_clients") * n_days)
    return (
        clients_and_orders.groupBy("segment")
        .agg(
            count_if("is_client").alias("n_clients"),
            count_if(~col("is_client")).alias("n_orders"),
            avg(log_size()).alias("size_mu"),
            stddev_samp(log_size()).alias("size_sigma"),
        )
        .select(
            "segment",
            "n_clients",
            "n_orders",
            rate.alias("mean_orders_per_day"),
            "size_mu",
            "size_sigma",
        )
    )


def client_outliers(
    orders: DataFrame,
    accounts: DataFrame,
    segments: DataFrame,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return client-days whose order count z-score or absolute order size z-score exceeds ``z_threshold``."""
    rate = col("orders_per_day")
    sigma = col("size_sigma")
    count_z = when(rate > 0, (col("n_orders") - rate) / sqrt(rate))
    size_z = when(
        sigma > 0, (col("mean_log_qty") - col("size_mu")) * sqrt("n_sized") / sigma
    )
    return (
        aggregate_order_features(orders, "trade_date")
        .join(enrich_clients(accounts, segments), "client_id")
        .select(
            "trade_date",
            "client_id",
            "segment",
            "n_orders",
            count_z.alias("count_z"),
            size_z.alias("size_z"),
        )
        .filter((col("count_z") > z_threshold) | (F.abs("size_z") > z_threshold))
    )
