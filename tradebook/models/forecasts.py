"""Forecasts for the most recent days, trained on earlier days only. Each includes a baseline for comparison."""

import statistics

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    tanh,
    try_divide,
    var_pop,
)

from tradebook.days import day_array, collect_trading_days
from tradebook.functions.clock import SESSION_MINUTES
from tradebook.functions.prices import BASIS_POINTS, DEFAULT_VOLATILITY
from tradebook.functions.trading import limit_offset
from tradebook.models.evaluation import TEST_DAYS, is_test_day
from tradebook.operators.clients import enrich_clients
from tradebook.operators.fills import filter_valid_limit_orders
from tradebook.operators.marks import attach_current_mid
from tradebook.operators.orders import latest_versions
from tradebook.operators.returns import realised_volatility
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize


def forecast_volatility(
    quotes: DataFrame, decay: float = 0.9, prior_weight: float = 0.1
) -> DataFrame:
    """Return ``actual_vol``, ``forecast_vol`` and the market-wide ``baseline_vol`` per test day and symbol.

    The forecast is an exponentially weighted average of the symbol's earlier volatilities, with a daily
    factor of ``decay`` and less weight for partial days. The market mean is included as a prior worth
    ``prior_weight`` days, so it is also the forecast for a symbol without history.
    """
    days = collect_trading_days(quotes)
    vols = materialize(
        realised_volatility(quotes).filter(col("annual_vol").isNotNull())
    )
    history = vols.filter(~is_test_day(days))
    age = len(days) - TEST_DAYS - array_position(day_array(days), col("trade_date"))
    weight = F.pow(decay, age) * col("n_returns") / (SESSION_MINUTES - 1)
    symbol_totals = history.groupBy("symbol").agg(
        F.sum(weight).alias("weight"), F.sum(weight * col("annual_vol")).alias("total")
    )
    forecast = (col("total") + prior_weight * col("baseline_vol")) / (
        col("weight") + prior_weight
    )
    return (
        vols.filter(is_test_day(days))
        .join(symbol_totals, "symbol", "left")
        .fillna(0.0, ["weight", "total"])
        .withColumn(
            "baseline_vol",
            coalesce(history.agg(avg("annual_vol")).scalar(), lit(DEFAULT_VOLATILITY)),
        )
        .select(
            "trade_date",
            "symbol",
            col("annual_vol").alias("actual_vol"),
            forecast.alias("forecast_vol"),
            "baseline_vol",
        )
    )


def forecast_client_orders(
    accounts: DataFrame, orders: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each account's test-period ``actual_orders``, ``forecast_orders`` and segment-level ``baseline_orders``.

    A client's historical count is shrunk towards its segment's mean by the fraction of the segment's
    variance that Poisson noise explains. The rate is then scaled to the median daily volume, and the
    forecast is the median count at that rate, which minimises absolute error.
    """
    daily_volumes = dict(orders.groupBy("trade_date").count().collect())
    days = sorted(daily_volumes)
    train_volumes = [daily_volumes[day] for day in days[:-TEST_DAYS]]
    order_counts = orders.groupBy("client_id").agg(
        count_if(is_test_day(days)).alias("actual_orders"),
        count_if(~is_test_day(days)).alias("earlier_orders"),
    )
    clients = materialize(
        enrich_clients(accounts, segments)
        .join(order_counts, "client_id", "left")
        .fillna(0, ["actual_orders", "earlier_orders"])
        .withColumns(
            {
                "baseline_orders": col("orders_per_day") * TEST_DAYS,
                "peers": coalesce("segment", lit("")),
            }
        )
    )
    segment_stats = clients.groupBy("peers").agg(
        avg("earlier_orders").alias("mean"), var_pop("earlier_orders").alias("variance")
    )

    if train_volumes:
        shrinkage = least(try_divide("mean", "variance"), lit(1.0))
        smoothed_count = shrinkage * col("mean") + (1 - shrinkage) * col(
            "earlier_orders"
        )
        expected_orders = smoothed_count * (
            TEST_DAYS * statistics.median(train_volumes) / sum(train_volumes)
        )
    else:
        expected_orders = coalesce("baseline_orders", lit(0.0))
    # The median of a Poisson distribution is approximately floor(mean + 0.3).
    poisson_median = floor(expected_orders + 0.3).cast("double")
    joined = LookupTable(segment_stats, ["peers"]).attach(clients)
    return joined.select(
        "client_id",
        "actual_orders",
        "baseline_orders",
        poisson_median.alias("forecast_orders"),
    )


def predict_limit_fills(
    orders: DataFrame, trades: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return ``filled``, ``fill_probability`` and ``baseline_rate`` for each limit order on the test days.

    A logistic regression trained on earlier orders predicts the fill probability from the limit price's
    distance to the mid at creation and from the order size.
    """
    order_cols = (
        "order_id",
        "seq",
        "trade_date",
        "symbol",
        "side",
        "order_type",
        "qty",
        "limit_px",
        "ts_created",
    )
    limit_orders = materialize(
        filter_valid_limit_orders(latest_versions(orders.select(*order_cols)))
    )
    orders_with_mid = attach_current_mid(limit_orders, quotes, "ts_created")
    filled_orders = trades.select("order_id", lit(True).alias("filled")).distinct()
    # Use saturating features, since fill probability is sensitive to the offset only near the mid.
    offset_bps = limit_offset(col("mid")) * BASIS_POINTS
    features = array(
        tanh(offset_bps / 10), tanh(offset_bps / 50), log1p(greatest("qty", lit(0)))
    )
    examples = materialize(
        orders_with_mid.filter(col("mid").isNotNull())
        .join(filled_orders, "order_id", "left")
        .select(
            "order_id",
            "trade_date",
            col("filled").isNotNull().alias("filled"),
            features.alias("features"),
        )
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("filled").cast("double"),
        }
    )

    is_test = is_test_day(collect_trading_days(orders))
    train = examples.filter(~is_test)
    test = examples.filter(is_test)
    (fill_rate,) = train.agg(avg("label")).first()
    if fill_rate in (None, 0.0, 1.0):
        scored = test.withColumn(
            "fill_probability", lit(0.5 if fill_rate is None else fill_rate)
        )
    else:
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train)
        scored = model.transform(test).withColumn(
            "fill_probability", vector_to_array(col("probability"))[1]
        )
    baseline = lit(fill_rate).cast("double").alias("baseline_rate")
    return scored.select(
        "order_id", "trade_date", "filled", "fill_probability", baseline
    )
