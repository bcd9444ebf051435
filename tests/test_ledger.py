import math
import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import (
    DAY,
    NEXT_DAY,
    assert_close,
    at,
    is_close,
    table,
    values,
    write_tables,
)
from tradebook.functions.sums import money_sum
from tradebook.operators.ledger import (
    TRADES_PER_CHUNK_CONF,
    book_positions,
    position_history,
)
from tradebook.operators.marks import opening_marks
from tradebook.operators.skew import HOT_KEY_ROWS_CONF
from tradebook.operators.valuation import desk_snapshot, intraday_pnl
from tradebook.plans.daily.jobs import end_of_day, verify_rerun
from tradebook.session import settings

STATE_COLUMNS = ("shares", "cost_basis", "realised_pnl")

# B100@10 buys 100 at 10. Each scenario maps to its hand-calculated final states: (long-biased, signed).
TRADE_SCENARIOS = {
    "B50@20": ((50, 20, 0), (50, 20, 0)),
    "B100@10 S60@12": ((40, 10, 120), (40, 10, 120)),
    "B100@10 B100@12": ((200, 11, 0), (200, 11, 0)),
    "B100@10 S100@12": ((0, 0, 200), (0, 0, 200)),
    "S100@10": ((-100, 0, 1000), (-100, 10, 0)),
    "S100@10 B100@8": ((0, 0, 1000), (0, 0, 200)),
    "S100@10 B40@8": ((-60, -16 / 3, 1000), (-60, 10, 80)),
    "S100@10 B150@8": ((50, 24, 1000), (50, 8, 200)),
    "B100@10 S150@12": ((-50, 10, 300), (-50, 12, 200)),
    "B100@10 S150@12 B50@11": ((0, 10, 300), (0, 0, 250)),
    "S60@12 B100@10": ((40, 25, 720), (40, 10, 120)),
    "B0@10": ((0, 0, 0), (0, 0, 0)),
}


def parse_trade_scenario(scenario: str, **fields) -> list[dict]:
    return [
        {
            "side": "BUY" if side == "B" else "SELL",
            "qty_exec": int(qty),
            "px_exec": float(price),
            **fields,
        }
        for side, qty, price in re.findall(r"([BS])(\d+)@(\d+)", scenario)
    ]


def generate_position_trades(n_trades: int = 600) -> list[dict]:
    """Generate trades for a single position that repeatedly moves between long, flat and short."""
    rng, shares, trades = random.Random(3), 0, []
    for _ in range(n_trades):
        side = "BUY" if rng.random() > 0.5 + shares / 2000 else "SELL"
        qty = rng.choice([0, 100, 100, 200, 300])
        shares += qty if side == "BUY" else -qty
        trades.append({"side": side, "qty_exec": qty, "px_exec": rng.uniform(90, 110)})
    return trades


def replay_trades_sequentially(trades: list[dict]) -> list[tuple]:
    states = [(0, 0.0, 0.0)]
    for trade in trades:
        (shares, basis, pnl), qty, price = (
            states[-1],
            trade["qty_exec"],
            trade["px_exec"],
        )
        buy_state = (
            shares + qty,
            (basis * shares + price * qty) / (shares + qty) if shares + qty else basis,
            pnl,
        )
        sell_state = (
            shares - qty,
            basis if shares != qty else 0.0,
            pnl + (price - basis) * qty,
        )
        states.append(buy_state if trade["side"] == "BUY" else sell_state)
    return states[1:]


@pytest.mark.parametrize("rule, accounting", [(0, "long_biased"), (1, "signed")])
def test_trade_scenarios_match_expected_states(spark, rule, accounting):
    trades = table(
        spark,
        "desk_trades",
        [
            trade
            for scenario in TRADE_SCENARIOS
            for trade in parse_trade_scenario(scenario, symbol=scenario)
        ],
    )
    positions = values(
        book_positions(trades, accounting=accounting), *STATE_COLUMNS, by="symbol"
    )
    assert_close(
        positions,
        [TRADE_SCENARIOS[scenario][rule] for scenario in sorted(TRADE_SCENARIOS)],
    )


def test_positions_are_keyed_by_day_and_desk_and_side_is_case_sensitive(spark):
    rows = [
        {},
        {"trade_date": NEXT_DAY, "side": "buy"},
        {"desk_id": "E", "qty_exec": 5},
        {"seq": 1},
    ]
    positions = book_positions(table(spark, "desk_trades", rows))
    assert values(positions, "trade_date", "desk_id", "shares", by="shares") == [
        (NEXT_DAY, "D", -100),
        (DAY, "E", 5),
        (DAY, "D", 100),
    ]


def test_high_volume_position_matches_sequential_replay(spark, either_way):
    rows = generate_position_trades()
    trades = table(spark, "desk_trades", rows).repartition(5)
    expected = replay_trades_sequentially(rows)
    assert_close(values(position_history(trades), *STATE_COLUMNS, by="seq"), expected)
    assert_close(values(book_positions(trades), *STATE_COLUMNS), expected[-1:])

    opening_positions = book_positions(trades.filter("seq <= 250"))
    assert_close(
        values(
            book_positions(trades.filter("seq > 250"), opening=opening_positions),
            *STATE_COLUMNS
        ),
        expected[-1:],
    )


def make_short_round_trips(
    n_trades: int, opening_scenario: str = "B100@100 S300@100"
) -> list[dict]:
    """Build trades that repeatedly reduce and rebuild a short at its cost basis. Each buy doubles any basis error."""
    return parse_trade_scenario(
        opening_scenario + " B100@100 S100@100" * (n_trades // 2 - 1)
    )


@pytest.mark.parametrize(
    "changed",
    [
        {},
        {HOT_KEY_ROWS_CONF: 1000},
        {HOT_KEY_ROWS_CONF: 1000, TRADES_PER_CHUNK_CONF: 4096},
    ],
)
def test_short_round_trips_preserve_exact_cost_basis(spark, tmp_path, changed):
    rows = make_short_round_trips(9000)
    trades = [
        *rows,
        *({**trade, "desk_id": "E"} for trade in make_short_round_trips(4400)),
    ]
    orders = [
        {
            "desk_id": trade.get("desk_id", "D"),
            "side": trade["side"],
            "qty": trade["qty_exec"],
        }
        for trade in trades
    ]
    with settings(spark, changed):
        positions = book_positions(table(spark, "desk_trades", trades))
        assert values(positions, *STATE_COLUMNS) == [(-200, 100.0, 0.0)] * 2
        history = position_history(table(spark, "desk_trades", rows))
        assert values(history, *STATE_COLUMNS, by="seq") == replay_trades_sequentially(
            rows
        )
        assert not re.search(
            "Python|InArrow", history._jdf.queryExecution().executedPlan().toString()
        )
        pnl = end_of_day(
            spark,
            write_tables(tmp_path / "data", client_orders=orders, mid_quotes=[{}]),
        )
        assert values(pnl, "unreal_pnl", "realised_pnl") == [(0.0, 0.0)] * 2


def test_short_round_trips_preserve_cost_basis_across_periods(spark):
    rows = [
        {**trade, "ts_exec": at("09:45" if i < 2 else "10:15")}
        for i, trade in enumerate(make_short_round_trips(122))
    ]
    pnl = intraday_pnl(
        table(spark, "desk_trades", rows), table(spark, "mid_quotes", [{}])
    )
    assert values(pnl, "unreal_pnl", "realised_pnl") == [(0.0, 0.0)] * 13


def test_numerically_unstable_chunks_are_booked_from_exact_opening_state(spark):
    trades_by_symbol = {
        "misleading first price": make_short_round_trips(
            5000, "B50@90 " + "S0@1 " * 1200 + "B50@110 S300@100"
        ),
        "overflowing": make_short_round_trips(5000, "B100@101 S300@100")
        + parse_trade_scenario("B200@1 B10@7 S10@7 B10@5"),
        "reset in between": make_short_round_trips(1500, "B100@101 S300@100")
        + parse_trade_scenario("B300@1 S100@1")
        + make_short_round_trips(1500),
    }
    rows = [
        {**trade, "symbol": symbol}
        for symbol, trades in trades_by_symbol.items()
        for trade in trades
    ]
    with settings(spark, {TRADES_PER_CHUNK_CONF: 1000}):
        history = values(
            position_history(table(spark, "desk_trades", rows)),
            *STATE_COLUMNS,
            by="seq"
        )
    for trades in trades_by_symbol.values():
        expected, actual, history = (
            replay_trades_sequentially(trades),
            history[: len(trades)],
            history[len(trades) :],
        )
        assert_close([state[:2] for state in actual], [state[:2] for state in expected])
        # Realised P&L is a running sum, so its rounding error scales with the largest magnitude reached so far.
        peaks = accumulate((abs(state[2]) for state in expected), max)
        for (*_, actual_pnl), (*_, expected_pnl), peak in zip(actual, expected, peaks):
            assert (
                is_close(actual_pnl, expected_pnl)
                or abs(actual_pnl - expected_pnl) < 1e-12 * peak
            )


def test_split_position_rerun_is_bit_identical_across_cluster_configs(spark, tmp_path):
    orders = [
        {
            "side": trade["side"],
            "qty": trade["qty_exec"],
            "slippage": trade["px_exec"] / 1e4,
        }
        for trade in generate_position_trades()
    ]
    data_dir = write_tables(tmp_path / "data", client_orders=orders, mid_quotes=[{}])
    output_dir = str(tmp_path / "out")
    with settings(
        spark,
        {
            TRADES_PER_CHUNK_CONF: 50,
            HOT_KEY_ROWS_CONF: 40,
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        end_of_day(spark, data_dir, out=output_dir)
    with settings(
        spark,
        {
            TRADES_PER_CHUNK_CONF: 50,
            HOT_KEY_ROWS_CONF: 90,
            "spark.sql.shuffle.partitions": 5,
        },
    ):
        assert (
            values(verify_rerun(spark, data_dir, output_dir), "identical") == [True] * 4
        )


def test_signed_accounting_reconciles_with_net_pnl(spark, split):
    marks = opening_marks(table(spark, "mid_quotes", [{"mid": 103.0}]))
    desk = desk_snapshot(
        table(spark, "desk_trades", generate_position_trades(300)), marks, "signed"
    ).first()
    assert desk.net_pnl == pytest.approx(desk.realised_pnl + desk.unreal_pnl - 300)


def test_closing_position_resets_overflowed_cost_basis(spark):
    rows = [{"px_exec": 1e308}, {"side": "SELL"}, {"px_exec": 7.0}]
    assert values(
        book_positions(table(spark, "desk_trades", rows)), *STATE_COLUMNS
    ) == [(100, 7.0, -math.inf)]


def test_unknown_accounting_method_is_rejected(spark):
    with pytest.raises(ValueError, match="accounting"):
        book_positions(table(spark, "desk_trades", []), accounting="fifo")


def test_snapshot_computes_valuation_per_desk(spark):
    trades = [
        *parse_trade_scenario("B50@20", desk_id="1 marked"),
        *parse_trade_scenario("B50@20", desk_id="2 unmarked", symbol="B"),
        *parse_trade_scenario("B100@10 S100@12", desk_id="3 flat"),
        *parse_trade_scenario("S100@21", desk_id="4 short"),
        *parse_trade_scenario("B100@10 S60@12", desk_id="5 reduced"),
    ]
    marks = opening_marks(table(spark, "mid_quotes", [{"mid": 21.0}]))
    snapshot = desk_snapshot(table(spark, "desk_trades", trades), marks)
    metric_columns = (
        "cash",
        "unreal_pnl",
        "total_pnl",
        "gross_exposure",
        "num_positions",
        "net_pnl",
    )
    assert values(snapshot, *metric_columns, by="desk_id") == [
        (-1001, 50, -951, 1050, 1, 49),
        (-1001, 0, -1001, 1000, 1, -1),
        (198, 0, 398, 0, 1, 198),
        (2099, -2100, 2099, 2100, 1, -1),
        (-282, 440, 278, 840, 1, 558),
    ]


def test_money_sum_preserves_precision_and_handles_large_amounts(spark):
    rows = [
        (1, 1e17),
        (1, 0.25),
        (1, -1e17),
        (2, 1e300),
        (2, 1.0),
        (3, None),
        (4, 9e25),
        (4, 9e25),
    ]
    sums = (
        spark.createDataFrame(rows, "book int, amount double")
        .groupBy("book")
        .agg(money_sum(col("amount")).alias("sum"))
    )
    assert values(sums, "sum", by="book") == [0.25, 1e300, 0.0, 1.8e26]


def test_money_sum_is_independent_of_row_order(spark):
    rng = random.Random(5)
    amounts = [rng.gauss(0, 10 ** rng.randint(-3, 9)) for _ in range(5000)]
    df = spark.createDataFrame(pa.table({"amount": amounts}))
    sums = {
        df.repartition(n_partitions, "amount").agg(money_sum(col("amount"))).first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert sums == {math.fsum(amounts)}
