"""Job tests on a small two-day dataset, with results calculated by hand independently of the SQL definitions."""

import math
from datetime import timedelta
from statistics import stdev

import pytest

from tests.support import DAY, NEXT_DAY, assert_close, at, table, values, write_tables
from tradebook.functions.clock import SessionCalendar
from tradebook.models.slippage import fit_slippage_robust
from tradebook.plans.catalog import get_table_jobs

JOBS = get_table_jobs()
# The sum of standardised shocks that doubles a price.
STANDARDISED_DOUBLING_RETURN = math.log(2) / 0.18 * math.sqrt(252 * 390)


def trade(
    order_id: str | None, side: str, qty: int, price: float, exec_time: str, **fields
) -> dict:
    ts_exec = at(exec_time, fields.get("trade_date", DAY))
    return {
        "order_id": order_id,
        "side": side,
        "qty_exec": qty,
        "px_exec": price,
        "ts_exec": ts_exec,
        **fields,
    }


def make_archive_rows(
    run_no: int, trades: str, positions: str, cash: int
) -> list[dict]:
    files = {
        "trades.jsonl": trades,
        "positions.csv": f"symbol,shares,cost_basis,realised_pnl\n{positions}",
    }
    files["pnl.csv"] = (
        f"desk_id,cash,unreal_pnl,realised_pnl,total_pnl,num_positions\nD,{cash},0,0,{cash},1"
    )
    return [
        {"run_no": run_no, "file_name": name, "file_text": text}
        for name, text in files.items()
    ]


ARCHIVED_TRADE = '{"symbol":"A","side":"BUY","qty_exec":2,"px_exec":5.0,"fee":1.0}'
TABLES = {
    "mid_quotes": [
        {"mid": 100.0},
        {"ts": at("10:30"), "mid": 102.0},
        {"ts": at("15:00"), "mid": 110.0},
        {"symbol": "B", "mid": 50.0},
        {"symbol": "Z", "mid": math.nan},
        {"trade_date": NEXT_DAY, "ts": at("09:30", NEXT_DAY), "mid": 121.0},
    ],
    "desk_trades": [
        trade("o1", "BUY", 100, 101.0, "10:00"),
        trade("o2", "SELL", 300, 103.0, "11:00", fee=5.0),
        trade("o3", "BUY", 10, 50.0, "09:45", symbol="B"),
        trade("o9", "BUY", 50, 100.0, "10:00", desk_id="E"),
        trade(None, "BUY", 100, 131.0, "10:00", trade_date=NEXT_DAY),
        trade("o4", "BUY", 100, 102.0, "10:45"),
        trade("o1", "BUY", 100, 101.0, "10:00", seq=1),
    ],
    "client_orders": [
        {"order_id": "o1", "client_id": "c1"},
        {
            "order_id": "o2",
            "client_id": "c1",
            "side": "sell",
            "order_type": "LMT",
            "limit_px": 99.0,
            "qty": 200,
        },
        {"order_id": "o3", "client_id": "c2", "symbol": "Z", "qty": 10},
        {
            "order_id": "o4",
            "client_id": "c2",
            "order_type": "LMT",
            "limit_px": 98.0,
            "qty": 1000,
        },
        {
            "order_id": "o5",
            "client_id": "c9",
            "desk_id": "E",
            "symbol": "Q",
            "ts_created": at("09:29"),
        },
    ],
    "client_accounts": [
        {"client_id": "c1", "segment": "S"},
        {"client_id": "c2", "segment": "S"},
        {"client_id": "c3"},
    ],
    "segment_params": [
        {
            "segment": "S",
            "mean_orders_per_day": 0.01,
            "size_mu": math.log(100),
            "size_sigma": 1.0,
        }
    ],
    "stress_shocks": [
        {
            "scenario_id": 1,
            "symbol": "A",
            "shocks": [
                STANDARDISED_DOUBLING_RETURN,
                None,
                -2 * STANDARDISED_DOUBLING_RETURN,
            ],
        },
        {"scenario_id": 2, "symbol": "B", "shocks": [STANDARDISED_DOUBLING_RETURN]},
    ],
    "price_sheets": [
        {
            "sheet_id": 1,
            "ts": at("09:30"),
            "symbols": ["A", "B", "A", "C"],
            "mids": [1.0, 0.0, 3.0],
        }
    ]
    * 2,
    "day_files": [
        *make_archive_rows(1, ARCHIVED_TRADE, "A,2,5,0", -11),
        *make_archive_rows(
            2, f"{ARCHIVED_TRADE}\r\n{ARCHIVED_TRADE}", "A,2,5,0\r\n\r\n", -11
        ),
    ],
}

# Job name -> (sort columns, columns to compare, expected rows).
EXPECTED = {
    "running_cash": ("seq", "cash", [-10101, 20794, 20293, -5001, -13101, 10092]),
    "desk_cash": (
        "trade_date desk_id",
        "n_trades bought sold fees cash peak_funding",
        [
            (4, 20800, 30900, 8, 10092, 20803),
            (1, 5000, 0, 1, -5001, 5001),
            (1, 13100, 0, 1, -13101, 13101),
        ],
    ),
    "day_summary": (
        "trade_date",
        "n_orders n_trades realised_pnl unreal_pnl cash",
        [(5, 5, 600, 0, 5091), (0, 1, 0, -1000, -13101)],
    ),
    "booking_order_impact": (
        "symbol",
        "n_trades n_moved basis_booked realised_booked basis_timed realised_timed",
        [(3, 2, 100, 600, 101.5, 450)],
    ),
    "accounting_gap": (
        "trade_date desk_id",
        "realised_long_biased overstatement",
        [(600, 300), (0, 0), (0, 0)],
    ),
    "short_spells": (
        "start_seq",
        "start_seq n_trades deepest_shares cover_seq",
        [(2, 2, -200, None)],
    ),
    "carry_positions": (
        "desk_id symbol trade_date",
        "shares cost_basis realised_pnl n_trades",
        [
            (-100, 103, 300, 3),
            (0, 0, -2800, 1),
            (10, 50, 0, 1),
            (10, 50, 0, 0),
            (50, 100, 0, 1),
            (50, 100, 0, 0),
        ],
    ),
    "top_exposures": (
        "trade_date desk_id exposure_rank",
        "symbol exposure exposure_share",
        [("A", 11000, 110 / 115), ("B", 500, 5 / 115), ("A", 5500, 1), ("A", 12100, 1)],
    ),
    "firm_exposure": (
        "trade_date symbol",
        "n_desks long_shares short_shares gross_exposure net_exposure",
        [(2, 50, 100, 16500, -5500), (1, 10, 0, 500, 500), (1, 100, 0, 12100, 12100)],
    ),
    "desk_drawdown": (
        "desk_id trade_date",
        "net_pnl cumulative_pnl max_drawdown",
        [(-408, -408, 408), (-1001, -1409, 1409), (499, 499, 0), (0, 499, 0)],
    ),
    "scenario_pnl": (
        "trade_date desk_id scenario_id",
        "pnl",
        [5500, 500, -2750, 0, -6050, 0],
    ),
    "stress_pnl": (
        "trade_date desk_id",
        "n_scenarios worst_scenario worst_pnl var_95",
        [(2, 2, 500, -500), (2, 1, -2750, 2750), (2, 1, -6050, 6050)],
    ),
    "pnl_attribution": (
        "trade_date desk_id",
        "execution_pnl market_pnl fees net_pnl",
        [(200, -600, 8, -408), (0, 500, 1, 499), (-1000, 0, 1, -1001)],
    ),
    "slippage_stats": (
        "trade_date desk_id side",
        "n_priced mean_slippage std_slippage",
        [
            (3, 0.01 / 3, 0.01 / math.sqrt(3)),
            (1, 1 / 102, None),
            (1, 0, None),
            (1, 10 / 121, None),
        ],
    ),
    "trade_markouts": (
        "trade_date desk_id horizon_minutes",
        "markout_bps",
        [2e6 / 51700, 2e6 / 51700, 4e6 / 51700, 0, 0, 200, *[-1e5 / 131] * 3],
    ),
    "commission_audit": ("seq", "seq scheduled_fee overcharge", [(2, 1, 4)]),
    "limit_offset_stats": (
        "side",
        "n_orders n_marketable mean_offset",
        [(1, 0, -0.02), (1, 1, 0.01)],
    ),
    "reconcile_orders_trades": (
        "order_id",
        "status",
        ["FILLED", "OVERFILLED", "MISMATCH", "UNDERFILLED", "NO_TRADE", "NO_ORDER"],
    ),
    "unpriced_orders": (
        "seq",
        "order_id reason",
        [("o3", "NO_USABLE_MID"), ("o5", "UNKNOWN_SYMBOL")],
    ),
    "order_mix": (
        "dimension bucket",
        "bucket order_share buy_share market_share",
        [
            ("D", 0.8, 0.75, 0.5),
            ("E", 0.2, 1, 1),
            ("-1", 0.2, 1, 1),
            ("30", 0.8, 0.75, 0.5),
        ]
        + [("A", 0.6, 2 / 3, 1 / 3), ("Q", 0.2, 1, 1), ("Z", 0.2, 1, 1)],
    ),
    "enrich_clients": (
        "client_id",
        "orders_per_day size_sigma",
        [(0.01, 1), (0.01, 1), (None, None)],
    ),
    "segment_profile": (
        "segment",
        "n_clients n_orders mean_orders_per_day size_mu size_sigma",
        [
            (1, 0, 0, None, None),
            (2, 4, 2, math.log(2e8) / 4, stdev(map(math.log, [100, 200, 10, 1000]))),
        ],
    ),
    "client_outliers": (
        "client_id",
        "count_z size_z",
        [(19.9, math.log(2) / math.sqrt(2)), (19.9, 0)],
    ),
    "client_statements": (
        "trade_date client_id",
        "segment shares_bought shares_sold fees net_cash",
        [
            (None, 50, 0, 1, -5001),
            ("S", 100, 300, 6, 20794),
            ("S", 110, 0, 2, -10702),
            (None, 100, 0, 1, -13101),
        ],
    ),
    "scale_returns": ("scenario_id bar_no", "price", [200, 200, 50, 200]),
    "price_rows": ("column_no", "column_no symbol mid", [(1, "A", 1), (3, "A", 3)]),
    "diff_runs": (
        "file_name",
        "run_no line_text n_first n_rerun",
        [(2, ARCHIVED_TRADE, 1, 2)],
    ),
    "dataset_fingerprint": ("run_no file_name", "same_as_first", [True] * 5 + [False]),
    "replay_day_folders": ("run_no", "run_no symbol problem", [(2, "A", "SHARES")]),
    "audit_day_pnl": (
        "run_no",
        "run_no figure stated implied",
        [(2, "cash", -11, -22)],
    ),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked") / "tables", **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_results(spark, data, name):
    sort_columns, columns, expected = EXPECTED[name]
    assert_close(
        values(JOBS[name](spark, data), *columns.split(), by=sort_columns.split()),
        expected,
    )


def test_validate_orders_reports_each_rule_violation(spark, tmp_path):
    required_fields = (
        "order_id",
        "client_id",
        "symbol",
        "side",
        "order_type",
        "qty",
        "ts_created",
    )
    cases = {
        None: {
            "order_id": "first",
            "side": "sell",
            "order_type": "lmt",
            "limit_px": math.nan,
            "symbol": "",
        },
        **{f"MISSING_{field.upper()}": {field: None} for field in required_fields},
        "BAD_SIDE": {"side": "BUY "},
        "BAD_TYPE": {"order_type": ""},
        "LMT_WITHOUT_LIMIT": {"order_type": "LMT"},
        "MKT_WITH_LIMIT": {"limit_px": 1.0},
        "OUTSIDE_SESSION": {"ts_created": at("10:00", NEXT_DAY)},
        "REPEATED_ORDER_ID": {"order_id": "first"},
    }
    data_dir = write_tables(
        tmp_path / "data",
        client_orders=[{"order_id": rule, **row} for rule, row in cases.items()],
    )
    assert (
        values(JOBS["validate_orders"](spark, data_dir), "seq", "rule", by="seq")
        == list(enumerate(cases, 1))[1:]
    )


@pytest.mark.parametrize(
    "sessions, length, moves, gap",
    [([], 390, [1.02, 110 / 102], 269), (["Thu=210"], 210, [1.02], 149)],
)
def test_returns_and_quote_gaps_respect_session_length(
    spark, data, sessions, length, moves, gap
):
    def first_day_values(job_name: str, *columns: str) -> list:
        result = JOBS[job_name](spark, data, sessions=sessions)
        return values(result.filter(f"symbol = 'A' AND trade_date = '{DAY}'"), *columns)

    returns = [*map(math.log, moves), *[0.0] * (length - 1 - len(moves))]
    annualisation = math.sqrt(252 * length)
    volatility = (length - 1, stdev(returns) * annualisation)
    peak = max(returns) / math.sqrt(30) * annualisation
    assert_close(
        first_day_values("realised_volatility", "n_returns", "annual_vol"), [volatility]
    )
    assert first_day_values("quote_coverage", "covered_minutes", "longest_gap") == [
        (len(moves) + 1, gap)
    ]
    rolling = first_day_values("rolling_volatility", "rolling_vol")
    assert_close((len(rolling), max(rolling)), (length - 30, peak))
    report = first_day_values(
        "calendar_session_report",
        "n_returns",
        "annual_vol",
        "peak_rolling_vol",
        "longest_gap",
    )
    assert_close(report, [(*volatility, peak, gap)])


def test_calendar_date_overrides_weekday(spark):
    days = table(
        spark,
        "mid_quotes",
        [{"trade_date": DAY + timedelta(offset)} for offset in (0, 1, 7)],
    )
    lengths = days.select(
        "seq",
        SessionCalendar.parse(["Thu=210", f"{DAY}=60"]).minutes().alias("minutes"),
    )
    assert values(lengths, "minutes", by="seq") == [60, 390, 210]
    for entry in ("Thu", "Thu=0", "someday=5"):
        with pytest.raises(ValueError):
            SessionCalendar.parse([entry])


def test_price_outliers_are_excluded_with_more_than_ten_thousand_desks(spark):
    prices = [100.0, 101.0] * 10 + [150.0]
    rows = [{"px_exec": price} for price in prices] + [
        {"desk_id": f"desk{i}"} for i in range(10_000)
    ]
    fit = fit_slippage_robust(
        table(spark, "desk_trades", rows), table(spark, "mid_quotes", [{}])
    )
    assert fit.count() == 10_001
    assert_close(
        values(fit.filter("desk_id = 'D'"), "n_trades", "n_kept", "mean_slippage"),
        [(21, 20, 0.005)],
    )
