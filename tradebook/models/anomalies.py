"""Anomaly scoring of orders against client baselines, to flag unusual orders before they fill.

Baselines use prior days only, so each order is scored exactly as it would have been on arrival.
Baselines for clients with little history are shrunk towards their segment's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from tradebook.functions.clock import minutes_since_open
from tradebook.functions.prices import BASIS_POINTS, is_finite
from tradebook.functions.trading import limit_offset
from tradebook.operators.clients import log_size
from tradebook.operators.fills import normalize_orders
from tradebook.operators.marks import attach_current_mid
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize

REVIEW_THRESHOLD = 6.0

# Minimum standard deviation for each feature, applied however consistent a client has been.
# Units are log shares, minutes and basis points respectively.
_MIN_STDDEVS = {"size": 0.25, "time": 15.0, "limit": 5.0}
_MOMENTS = ("count", "sum", "squares")
_MOMENT_COLUMNS = [
    f"{feature}_{moment}" for feature in _MIN_STDDEVS for moment in _MOMENTS
]
# The segment prior has the same weight as this many of the client's own orders.
_SEGMENT_PRIOR_ORDERS = 5
_DEGREES_OF_FREEDOM = 5
_MAX_LIMIT_OFFSET = 1.0


def score_unusual_orders(
    orders: DataFrame,
    accounts: DataFrame,
    quotes: DataFrame,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return every order with its anomaly ``score``, ``main_reason`` and ``needs_review`` flag.

    ``size_z``, ``time_z`` and ``limit_z`` are z-scores against the client's baseline, null where the
    order or the history lacks that feature. ``symbol_surprise`` is 0 for a symbol that the client has
    ordered before, and is otherwise higher for clients that rarely order new symbols. The score sums
    the four as negative log-likelihoods. An order without a client scores 0.
    """
    features = materialize(_extract_order_features(orders, quotes))
    client_orders = features.filter(col("client_id").isNotNull())
    first_orders = LookupTable(
        client_orders.dropna(subset="symbol")
        .groupBy("client_id", "symbol")
        .agg(F.min("trade_date").alias("first_day")),
        ["client_id", "symbol"],
    )
    baselines = LookupTable(
        _build_client_baselines(client_orders, first_orders.table, accounts),
        ["client_id", "trade_date"],
    )

    is_new_symbol = col("trade_date") == col("first_day")
    new_symbol_probability = (col("n_symbols") + 1) / (col("n_orders") + 1)
    feature_scores = baselines.attach(first_orders.attach(features)).select(
        "seq",
        "trade_date",
        "order_id",
        "client_id",
        *(
            ((col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")).alias(
                f"{name}_z"
            )
            for name in _MIN_STDDEVS
        ),
        when(is_new_symbol, ln(1 / new_symbol_probability))
        .otherwise(0.0)
        .alias("symbol_surprise"),
    )
    surprisals = {
        feature.upper(): _surprisal(col(f"{feature}_z")) for feature in _MIN_STDDEVS
    }
    surprisals["SYMBOL"] = col("symbol_surprise")
    top_contributor = greatest(
        *(
            struct(value.alias("value"), lit(name).alias("name"))
            for name, value in surprisals.items()
        )
    )
    score = col("score")
    return feature_scores.withColumn("score", sum(surprisals.values())).withColumns(
        {
            "main_reason": when(score > 0, top_contributor["name"]),
            "needs_review": score > review_threshold,
        }
    )


def _extract_order_features(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    id_cols = ("seq", "trade_date", "order_id", "client_id", "symbol")
    normalized = normalize_orders(orders)
    has_limit = ((col("order_type") == "LMT") & is_finite("limit_px")).eqNullSafe(True)
    orders_with_mid = attach_current_mid(
        normalized.filter(has_limit), quotes, "ts_created"
    )
    offset = least(
        greatest(limit_offset(col("mid")), lit(-_MAX_LIMIT_OFFSET)),
        lit(_MAX_LIMIT_OFFSET),
    )
    return orders_with_mid.unionByName(
        normalized.filter(~has_limit), allowMissingColumns=True
    ).select(
        *id_cols,
        log_size().alias("size"),
        minutes_since_open("ts_created").alias("time"),
        when(col("mid").isNotNull(), offset * BASIS_POINTS).alias("limit"),
    )


def _build_client_baselines(
    features: DataFrame, first_orders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute a baseline per client and day from prior days only.

    Each baseline has every feature's mean and standard deviation, ``n_orders`` and ``n_symbols``.
    """
    moment_aggs = [
        F.sum(col(feature) ** power).alias(f"{feature}_{moment}")
        for feature in _MIN_STDDEVS
        for power, moment in enumerate(_MOMENTS)
    ]
    new_symbols = first_orders.groupBy(
        "client_id", col("first_day").alias("trade_date")
    )
    client_daily = (
        features.groupBy("client_id", "trade_date")
        .agg(count("*").alias("n_orders"), *moment_aggs)
        .join(
            new_symbols.agg(count("*").alias("n_symbols")),
            ["client_id", "trade_date"],
            "left",
        )
        .join(accounts, "client_id", "left")
        .fillna("", "segment")
    )
    segment_daily = client_daily.groupBy("segment", "trade_date").agg(
        *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS)
    )
    segment_history = _sum_over_prior_days(
        segment_daily, "segment", _MOMENT_COLUMNS
    ).select("segment", "trade_date", struct(*_MOMENT_COLUMNS).alias("peers"))

    def smoothed_moment(feature: str, moment: str) -> Column:
        segment_prior = try_divide(
            col("peers")[f"{feature}_{moment}"], col("peers")[f"{feature}_count"]
        )
        return (col(f"{feature}_{moment}") + _SEGMENT_PRIOR_ORDERS * segment_prior) / (
            col(f"{feature}_count") + _SEGMENT_PRIOR_ORDERS
        )

    baseline_cols = {}
    for feature, min_stddev in _MIN_STDDEVS.items():
        mean = baseline_cols[f"{feature}_mean"] = smoothed_moment(feature, "sum")
        baseline_cols[f"{feature}_deviation"] = sqrt(
            greatest(
                smoothed_moment(feature, "squares") - mean * mean,
                lit(min_stddev * min_stddev),
            )
        )
    client_history = _sum_over_prior_days(
        client_daily, "client_id", ["n_orders", "n_symbols", *_MOMENT_COLUMNS]
    )
    joined = LookupTable(segment_history, ["segment", "trade_date"]).attach(
        client_history
    )
    return joined.withColumns(baseline_cols).select(
        "client_id", "trade_date", "n_orders", "n_symbols", *baseline_cols
    )


def _sum_over_prior_days(
    daily: DataFrame, partition_key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Replace daily sums with running totals per key, excluding the current day."""
    prior_days_window = (
        Window.partitionBy(partition_key)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.withColumns(
        {
            name: coalesce(F.sum(name).over(prior_days_window), lit(0))
            for name in sum_cols
        }
    )


def _surprisal(z: Column) -> Column:
    """Return the negative log density of Student's t relative to its peak.

    The heavy tails prevent any single feature from dominating the score.
    """
    return coalesce(
        log1p(z * z / _DEGREES_OF_FREEDOM) * ((_DEGREES_OF_FREEDOM + 1) / 2), lit(0.0)
    )
