"""Test that fits match a brute-force reference and forecasts beat their baselines on held-out data without leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    DAY,
    NEXT_DAY,
    assert_close,
    assert_same_table,
    at,
    run_sql,
    table,
    values,
)
from tradebook.days import collect_trading_days
from tradebook.models import anomalies, forecasts, segments, slippage
from tradebook.models.evaluation import is_test_day
from tradebook.plans.clients import jobs as clients
from tradebook.plans.definitions import load_sql_definition
from tradebook.plans.execution.jobs import limit_fill_model
from tradebook.plans.market.jobs import forecast_volatility
from tradebook.sources.inputs import InputTables


@pytest.fixture(
    params=["small_data", pytest.param("large_data", marks=pytest.mark.thorough)]
)
def data(request) -> str:
    return request.getfixturevalue(request.param)


def read_report(folder: Path) -> dict:
    (path,) = folder.glob("*.json")
    return json.loads(path.read_text())


def fit_reference_mixture(data_dir: str) -> list[tuple]:
    accounts, orders, params = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("client_accounts", "client_orders", "segment_params")
    )
    n_days = orders.trade_date.nunique()
    params = params.sort_values("segment")
    client_idx = pd.Index(accounts.client_id).get_indexer(orders.client_id)
    counts = np.bincount(client_idx[client_idx >= 0], minlength=len(accounts))[:, None]
    is_valid = (client_idx >= 0) & (orders.qty > 0).to_numpy()
    client_idx = client_idx[is_valid]
    log_qty = np.log(orders.qty[is_valid].to_numpy(float))[:, None]

    weight = np.full(len(params), 1 / len(params))
    rate, mu, sigma = (
        params[["mean_orders_per_day", "size_mu", "size_sigma"]].to_numpy().T
    )
    rate, sigma = rate.clip(0.01), sigma.clip(0.01)
    with np.errstate(all="ignore"):
        for _ in range(10):
            log_probs = np.log(weight) + counts * np.log(n_days * rate) - n_days * rate
            np.add.at(
                log_probs,
                client_idx,
                -np.log(sigma) - (log_qty - mu) ** 2 / (2 * sigma**2),
            )
            posterior = np.exp(log_probs - log_probs.max(1, keepdims=True))
            posterior /= posterior.sum(1, keepdims=True)
            weight, exposure, weighted_count = (
                posterior.mean(0),
                n_days * posterior.sum(0),
                posterior[client_idx].sum(0),
            )
            rate = np.where(
                exposure < 1e-9, rate, (posterior * counts).sum(0) / exposure
            ).clip(0.01)
            mu = np.where(
                weighted_count < 1e-9,
                mu,
                (posterior[client_idx] * log_qty).sum(0) / weighted_count,
            )
            std = np.sqrt(
                (posterior[client_idx] * (log_qty - mu) ** 2).sum(0) / weighted_count
            )
            sigma = np.where(weighted_count < 1e-9, sigma, std).clip(0.01)
    return list(zip(params.segment, weight, rate, mu, sigma))


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_segment_mixture_matches_per_order_reference_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_close(
        sorted(clients.fit_segment_mixture(spark, data_dir).collect()),
        fit_reference_mixture(data_dir),
    )


def test_clipping_removes_one_outlier_per_pass_up_to_max_passes(spark):
    prices = [100.0] * 30 + [100.0 + 10.0**power for power in range(-3, 3)]
    trades = table(
        spark,
        "desk_trades",
        [{"px_exec": price} for price in prices] + [{"desk_id": "LONE"}],
    )
    quotes = table(spark, "mid_quotes", [{}])
    assert values(
        slippage.fit_slippage_robust(trades, quotes, max_passes=2),
        "n_kept",
        by="desk_id",
    ) == [34, 1]
    converged = slippage.fit_slippage_robust(trades, quotes)
    assert values(converged, "n_trades", "n_kept", "std_slippage", by="desk_id") == [
        (36, 30, 0.0),
        (1, 1, None),
    ]


def test_segment_classifier_uses_only_training_labels(spark, data, tmp_path):
    predictions = clients.predict_client_segments(spark, data, str(tmp_path))
    result_pdf = predictions.toPandas()
    train = result_pdf[result_pdf.data_split == "TRAIN"]
    test = result_pdf[result_pdf.data_split == "TEST"]
    accuracy = (test.segment == test.predicted_segment).mean()
    baseline = (test.segment == train.segment.mode()[0]).mean()
    assert accuracy >= baseline + 0.3
    assert set(result_pdf.predicted_segment) <= set(train.segment)
    assert_close(list(read_report(tmp_path).values()), [len(test), accuracy, baseline])

    inputs = InputTables(spark, data)
    relabelled = when(
        col("client_id").isin(list(test.client_id)), "endowment"
    ).otherwise(col("segment"))
    rerun = segments.predict_client_segments(
        inputs.accounts.withColumn("segment", relabelled),
        inputs.orders,
        inputs.segments,
    )
    assert_same_table(rerun.drop("segment"), predictions.drop("segment"))


def test_predictions_are_null_without_training_labels(spark, awkward_data):
    accounts = table(
        spark,
        "client_accounts",
        [{"client_id": "a0", "segment": "calm"}, {"client_id": "b"}],
    )
    predictions = segments.predict_client_segments(
        accounts,
        table(spark, "client_orders", []),
        InputTables(spark, awkward_data).segments,
    )
    actual = values(predictions, "data_split", "predicted_segment", by="client_id")
    assert actual == [("TEST", None), ("UNLABELLED", None)]


def test_clustering_converges_with_low_inertia(spark, data):
    clusters = clients.cluster_clients(spark, data)
    features = """SELECT client_id, ln(1 + count(*)) AS activity,
                         avg(ln(CASE WHEN qty > 0 THEN qty END)) AS mean_log_qty
                  FROM client_orders WHERE client_id IS NOT NULL GROUP BY 1 HAVING mean_log_qty IS NOT NULL"""
    assert_same_table(clusters.drop("cluster_id"), run_sql(data, features))

    points = clusters.toPandas().set_index("cluster_id")[["activity", "mean_log_qty"]]
    centroids = points.groupby("cluster_id").mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(1) == points.index).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), points.index].sum()
        <= 0.25 * ((points - points.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("n_points", [1, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, n_points):
    sizes = [100] * 40 + [100, 101, 102, 103, 10**9][:n_points]
    orders = table(
        spark,
        "client_orders",
        [{"client_id": str(i), "qty": qty} for i, qty in enumerate(sizes)],
    )
    assignments = set(
        values(segments.cluster_clients(orders), "mean_log_qty", "cluster_id")
    )
    assert len(assignments) == n_points
    assert {cluster for _, cluster in assignments} == set(range(min(n_points, 4)))


def test_volatility_forecast(spark, data, tmp_path):
    predictions = forecast_volatility(spark, data, str(tmp_path))
    result_pdf = predictions.toPandas()
    vols = (
        run_sql(data, load_sql_definition("realised_volatility")).to_pandas().dropna()
    )
    held_out = vols.trade_date >= result_pdf.trade_date.min()
    mae = (result_pdf.forecast_vol - result_pdf.actual_vol).abs().mean()
    baseline = (
        (vols.annual_vol[held_out] - vols.annual_vol[~held_out].mean()).abs().mean()
    )
    assert result_pdf.trade_date.nunique() == 2 and mae <= 0.75 * baseline
    assert_close(list(read_report(tmp_path).values()), [held_out.sum(), mae, baseline])

    quotes = InputTables(spark, data).quotes
    is_test = is_test_day(collect_trading_days(quotes))
    perturbed = quotes.withColumn(
        "mid", when(is_test, col("mid") ** 3).otherwise(col("mid"))
    )
    rerun = forecasts.forecast_volatility(
        perturbed.union(quotes.where(is_test).withColumn("symbol", lit("NEW")))
    )
    assert_same_table(
        rerun.where("symbol != 'NEW'").drop("actual_vol", "baseline_vol"),
        predictions.drop("actual_vol"),
    )
    assert_close(
        values(rerun.where("symbol = 'NEW'"), "forecast_vol"),
        [vols.annual_vol[~held_out].mean()] * 2,
    )


def test_order_forecast(spark, data, tmp_path):
    predictions = clients.forecast_client_orders(spark, data, str(tmp_path))
    inputs = InputTables(spark, data)
    result_pdf = predictions.toPandas()
    assert (
        len(result_pdf) == inputs.accounts.count()
        and (result_pdf.forecast_orders >= 0).all()
    )
    eval_pdf = result_pdf.dropna()
    mae, baseline = (
        (eval_pdf[name] - eval_pdf.actual_orders).abs().mean()
        for name in ("forecast_orders", "baseline_orders")
    )
    assert mae <= 0.9 * baseline
    assert_close(list(read_report(tmp_path).values()), [len(eval_pdf), mae, baseline])

    doubled = inputs.orders.union(
        inputs.orders.where(is_test_day(collect_trading_days(inputs.orders)))
    )
    rerun = forecasts.forecast_client_orders(inputs.accounts, doubled, inputs.segments)
    assert_same_table(
        rerun, predictions.withColumn("actual_orders", col("actual_orders") * 2)
    )


def test_fill_probabilities(spark, data, tmp_path):
    predictions = limit_fill_model(spark, data, str(tmp_path))
    inputs = InputTables(spark, data)
    labels_sql = f"""SELECT order_id, trade_date, EXISTS (SELECT 1 FROM desk_trades t WHERE t.order_id = o.order_id) AS filled
               FROM ({load_sql_definition("orders_at_mid")}) o SEMI JOIN ({load_sql_definition("upsert_orders")}) USING (seq)
               WHERE order_type = 'LMT' AND side IN ('BUY', 'SELL') AND isfinite(limit_px) AND mark IS NOT NULL"""
    first_test_day = collect_trading_days(inputs.orders)[-2]
    assert_same_table(
        predictions.drop("fill_probability"),
        run_sql(data, f"{labels_sql} AND trade_date >= '{first_test_day}'"),
    )

    result_pdf = predictions.toPandas()
    train_fill_rate = (
        run_sql(data, f"{labels_sql} AND trade_date < '{first_test_day}'")
        .to_pandas()
        .filled.mean()
    )
    brier_score, baseline = (
        ((prob - result_pdf.filled) ** 2).mean()
        for prob in (result_pdf.fill_probability, train_fill_rate)
    )
    assert (
        result_pdf.fill_probability.between(0, 1).all()
        and brier_score <= 0.85 * baseline
    )
    assert_close(
        list(read_report(tmp_path).values()), [len(result_pdf), brier_score, baseline]
    )

    non_test_trades = inputs.trades.join(predictions, "order_id", "left_anti")
    rerun = forecasts.predict_limit_fills(inputs.orders, non_test_trades, inputs.quotes)
    assert_same_table(
        rerun.select("order_id", "fill_probability"),
        predictions.select("order_id", "fill_probability"),
    )


def test_forecasts_fall_back_to_defaults_without_history(spark):
    quotes = table(spark, "mid_quotes", [{}])
    orders = table(spark, "client_orders", [{"order_type": "LMT", "limit_px": 1e308}])
    accounts = table(spark, "client_accounts", [{"client_id": "c"}])
    empty_params = table(spark, "segment_params", [])
    assert_close(values(forecasts.forecast_volatility(quotes), "forecast_vol"), [0.18])
    assert values(
        forecasts.forecast_client_orders(accounts, orders, empty_params),
        "forecast_orders",
    ) == [0.0]
    fill_predictions = forecasts.predict_limit_fills(
        orders, table(spark, "desk_trades", []), quotes
    )
    assert values(fill_predictions, "fill_probability") == [0.5]


def test_anomalous_orders_are_flagged_with_main_reason(spark):
    base_order = {"order_type": "LMT", "limit_px": 100.02}
    afternoon = at("15:50", NEXT_DAY)
    overrides = [
        {},
        {"qty": 50_000},
        {"ts_created": afternoon},
        {"limit_px": 108.0},
        {"symbol": "B"},
        {"client_id": None},
    ]
    new_orders = [
        {
            **base_order,
            "trade_date": NEXT_DAY,
            "ts_created": at("10:00", NEXT_DAY),
            **override,
        }
        for override in overrides
    ]
    history = [{**base_order, "qty": 90 + i % 21} for i in range(1000)]
    scored = anomalies.score_unusual_orders(
        table(spark, "client_orders", history + new_orders),
        table(spark, "client_accounts", []),
        table(spark, "mid_quotes", [{}, {"trade_date": NEXT_DAY}]),
    )
    results = values(
        scored.where(col("trade_date") == NEXT_DAY),
        "needs_review",
        "main_reason",
        by="seq",
    )
    reasons = [reason if flagged else None for flagged, reason in results]
    assert reasons == [None, "SIZE", "TIME", "LIMIT", "SYMBOL", None]
    assert set(values(scored.where(col("trade_date") == DAY), "score")) == {0.0}


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_every_order_is_scored_and_few_need_review(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = clients.score_unusual_orders(spark, data_dir).toPandas()
    assert sorted(scored.seq) == values(
        InputTables(spark, data_dir).orders, "seq", by="seq"
    )
    assert np.isfinite(scored.score).all() and (scored.score >= 0).all()
    assert 0 < scored.needs_review.mean() < 0.1
