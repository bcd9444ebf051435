"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import DAY, NEXT_DAY, run_sql, values, write_tables
from tradebook.operators.sketches import find_heavy_hitters
from tradebook.plans.clients.jobs import (
    approx_active_clients,
    approx_order_size_quantiles,
)
from tradebook.plans.definitions import load_sql_definition
from tradebook.plans.execution.jobs import approx_slippage_quantiles
from tradebook.sources.inputs import InputTables


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return list(zip(*run_sql(data_dir, query).to_pydict().values()))


def assert_quantiles(
    estimated: list[tuple], exact: list[tuple], probabilities: list[float]
) -> None:
    samples_by_key = {tuple(key): samples for *key, samples in exact}
    assert len(estimated) == len(samples_by_key)
    for *key, count, low, middle, high in estimated:
        samples = samples_by_key[tuple(key)]
        assert count == len(samples)
        for probability, estimate in zip(probabilities, (low, middle, high)):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count) + 1
            assert (
                samples[max(min_rank, 1) - 1] - 1e-6
                <= estimate
                <= samples[min(max_rank, count) - 1] + 1e-6
            )


def assert_heavy_hitters(orders) -> None:
    pairs = values(orders.dropna(subset=["client_id", "symbol"]), "client_id", "symbol")
    exact = Counter(
        item
        for c, s in pairs
        for item in (("CLIENT", c, None), ("SYMBOL", None, s), ("PAIR", c, s))
    )
    estimated = {
        tuple(item): count for *item, count in find_heavy_hitters(orders).collect()
    }
    tolerance = 0.0005 * len(pairs)
    assert {item for item, count in exact.items() if count >= 2 * tolerance} <= set(
        estimated
    )
    assert all(
        exact[item] >= tolerance and abs(count - exact[item]) <= tolerance
        for item, count in estimated.items()
    )


def test_approx_active_clients_within_tolerance(spark, data):
    query = """SELECT trade_date, desk_id, count(*), count(DISTINCT client_id)
                   FROM client_orders GROUP BY CUBE (1, 2)"""
    exact = {
        (day, desk): counts for day, desk, *counts in fetch_exact_rows(data, query)
    }
    estimated = approx_active_clients(spark, data).collect()
    assert len(estimated) == len(exact)
    for grain, day, desk, n_orders, n_clients in estimated:
        assert grain == (
            "_".join(
                name for name, key in (("DAY", day), ("DESK", desk)) if key is not None
            )
            or "ALL"
        )
        assert [n_orders, n_clients] == [
            exact[day, desk][0],
            pytest.approx(exact[day, desk][1], rel=0.05, abs=2),
        ]


def test_approx_active_clients_filters_by_date_and_counts_empty_string_but_not_null(
    spark, tmp_path
):
    rows = [
        {"client_id": ""},
        {"client_id": None, "desk_id": "E"},
        {"trade_date": NEXT_DAY},
    ]
    estimated = approx_active_clients(
        spark, write_tables(tmp_path / "data", client_orders=rows), end=DAY
    )
    assert values(
        estimated.filter("grain = 'DESK'"), "n_orders", "n_clients", by="desk_id"
    ) == [(1, 1), (1, 0)]


def test_order_size_quantiles(spark, data):
    query = """SELECT segment, list(qty ORDER BY qty)
                   FROM client_orders LEFT JOIN client_accounts USING (client_id) WHERE qty > 0 GROUP BY 1"""
    assert_quantiles(
        approx_order_size_quantiles(spark, data).collect(),
        fetch_exact_rows(data, query),
        [0.5, 0.9, 0.99],
    )


def test_execution_cost_quantiles(spark, data):
    query = f"""SELECT trade_date, desk_id, list(cost_bps ORDER BY cost_bps)
                    FROM ({load_sql_definition("trades_at_mid")}) WHERE mid IS NOT NULL GROUP BY 1, 2"""
    assert_quantiles(
        approx_slippage_quantiles(spark, data).collect(),
        fetch_exact_rows(data, query),
        [0.01, 0.5, 0.99],
    )


def test_heavy_hitters(spark, data):
    assert_heavy_hitters(InputTables(spark, data).orders)


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    client = (
        when(row_id < 200, "just heavy")
        .when(row_id < 299, "just light")
        .otherwise(row_id.cast("string"))
    )
    assert_heavy_hitters(
        spark.range(200_000, numPartitions=2).select(
            client.alias("client_id"), lit("A").alias("symbol")
        )
    )
