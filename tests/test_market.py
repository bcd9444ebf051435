import math

import numpy as np
import pytest

from tests.support import assert_close, assert_same_table, at, run_sql, table, values
from tradebook.operators.bars import (
    pivot_prices_by_symbol,
    find_ragged_sheet_rows,
    build_session_bars,
)
from tradebook.operators.comovement import (
    correlated_symbols,
    compute_market_factor,
    build_return_vectors,
)
from tradebook.operators.returns import compound_returns, log_returns
from tradebook.plans.definitions import load_sql_definition
from tradebook.sources.inputs import InputTables


def test_bars_forward_fill_quotes_without_backfilling(spark):
    rows = [
        ("A", "09:00", 1.0),
        ("A", "09:31:00.000001", 2.0),
        ("A", "15:59:01", 3.0),
        ("B", "15:59", 4.0),
    ]
    quotes = table(
        spark,
        "mid_quotes",
        [{"symbol": symbol, "ts": at(ts), "mid": mid} for symbol, ts, mid in rows],
    )
    assert values(build_session_bars(quotes), "mid", by=["symbol", "bar"]) == [
        1.0
    ] * 2 + [2.0] * 388 + [None] * 389 + [4.0]


def test_requested_symbols_are_pivoted_to_columns(spark):
    quotes = table(
        spark,
        "mid_quotes",
        [{"symbol": "B.X", "mid": 2.0}, {"symbol": "A", "mid": 1.0}, {"symbol": "C"}],
    )
    matrix = pivot_prices_by_symbol(quotes, ["B.X", "A", "MISSING"])
    assert matrix.columns == ["trade_date", "bar_ts", "B.X", "A", "MISSING"]
    assert [row[2:] for row in matrix.collect()] == [(2.0, 1.0, None)] * 390


def test_ragged_sheet_rows_are_reported_once(spark):
    sheet_mids = [(1, [1.0]), (2, []), (2, []), (3, None), (4, [1.0, 2.0])]
    sheets = [
        {"sheet_id": sheet_id, "ts": at("10:00"), "symbols": ["A"], "mids": mids}
        for sheet_id, mids in sheet_mids
    ]
    ragged_df = find_ragged_sheet_rows(table(spark, "price_sheets", sheets))
    assert values(ragged_df, "sheet_id", "n_mids", by="sheet_id") == [
        (2, 0),
        (3, None),
        (4, 2),
    ]


def test_compounding_log_returns_recovers_prices(spark):
    mids = [50.0, 51.0, 49.5, 49.5, 60.0]
    quotes = table(
        spark,
        "mid_quotes",
        [{"ts": at(f"10:0{i}"), "mid": mid} for i, mid in enumerate(mids)],
    )
    returns = log_returns(quotes).selectExpr("*", "0 AS seq")
    assert_close(
        values(compound_returns(returns, start_price=50.0), "price", by="ts"), mids
    )


def test_tiled_correlations_match_sql_definition(spark, small_data):
    return_vectors = build_return_vectors(InputTables(spark, small_data).quotes)
    expected = run_sql(small_data, load_sql_definition("correlated_symbols"))
    assert_same_table(correlated_symbols(return_vectors, symbols_per_band=3), expected)


def test_tied_peers_rank_in_byte_order_and_constant_price_symbols_are_excluded(spark):
    tied_symbols = ["b", "a", "𝔸", "Ａ"]
    rows = [
        {"symbol": symbol, "ts": at(ts), "mid": mid}
        for symbol in tied_symbols
        for ts, mid in (("09:30", 1.0), ("11:00", 2.0))
    ]
    return_vectors = build_return_vectors(
        table(spark, "mid_quotes", [*rows, {"symbol": "FLAT"}])
    )
    assert values(
        correlated_symbols(return_vectors).where("symbol = 'b'"), "peer", by="peer_rank"
    ) == ["a", "Ａ", "𝔸"]
    assert_close(
        values(compute_market_factor(return_vectors), "loading", "explained_share"),
        [(0.5, 1.0)] * 4,
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_market_factor_matches_leading_eigenvector(spark, request, data):
    data_dir = request.getfixturevalue(data)
    returns = run_sql(data_dir, load_sql_definition("half_hour_returns")).to_pandas()
    correlations = returns.pivot(
        index="bar_ts", columns="symbol", values="log_return"
    ).corr()
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    loadings = eigenvectors[:, -1] * math.copysign(1, eigenvectors[:, -1].sum())

    factor = compute_market_factor(
        build_return_vectors(InputTables(spark, data_dir).quotes)
    )
    expected = [
        (symbol, loading, eigenvalues[-1] / len(loadings))
        for symbol, loading in zip(correlations, loadings)
    ]
    assert_close(
        values(factor, "symbol", "loading", "explained_share", by="symbol"), expected
    )
