"""Synthetic tables that cover the edge cases their schemas allow.

One position key holds a third of the rows and one row is duplicated a hundred times. Timestamps include
ties, values around the session boundaries and values in the daylight saving gap. Strings contain
delimiters and whitespace, and the archive files are deliberately corrupted.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import at

DAYS = [date(2025, 3, 6), date(2025, 3, 7), date(2025, 3, 9), date(2025, 3, 12)]
DESK_IDS = ["MAIN", "main ", "", 'a,"b"\r\n#c']
SYMBOLS = ["HOT", "hot", " A", "", "null", "É", "É", "𝔸\\,", "Ａ"]
_BOUNDARY_TIMES = [
    "02:30:20",
    "09:29:59.999999",
    "09:30",
    "09:30:00.000001",
    "10:00",
    "15:59",
    "15:59:00.5",
    "16:00",
    "16:00:01",
]
_INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    clients = [f"client-{i:x}" for i in range(24)] + [""]

    def perturb(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.15 else default

    def random_position_key() -> dict:
        if rng.random() < 1 / 3:
            return {"trade_date": DAYS[2], "desk_id": "MAIN", "symbol": "HOT"}
        return {
            "trade_date": rng.choice(DAYS),
            "desk_id": rng.choice(DESK_IDS),
            "symbol": rng.choice(SYMBOLS),
        }

    def random_event_time(day: date) -> datetime:
        in_session = at("09:30", day) + timedelta(seconds=150 * rng.randrange(156))
        return perturb(
            perturb(in_session, *(at(boundary, day) for boundary in _BOUNDARY_TIMES)),
            in_session,
            in_session - timedelta(1),
        )

    def random_received_at(day: date) -> datetime:
        return at("15:00", perturb(day, DAYS[1], DAYS[3]))

    def random_price() -> float:
        return round(rng.gauss(100, 1), 1)

    def random_order_id() -> str | None:
        return perturb(f"order-{rng.randrange(400)}", None, "", "busy")

    def generate_events(make_row, count: int, n_hot_duplicates: int = 0) -> list[dict]:
        seq_numbers = sorted(rng.sample(range(-count, 5 * count), count))
        rows = [
            {"seq": seq, **key, **make_row(key["trade_date"])}
            for seq in seq_numbers
            for key in [random_position_key()]
        ]
        if n_hot_duplicates:
            rows += (
                rng.sample(rows, 20)
                + [next(row for row in rows if row["symbol"] == "HOT")]
                * n_hot_duplicates
            )
        rng.shuffle(rows)
        return rows

    def make_order(day: date) -> dict:
        return {
            **perturb(
                {},
                {"symbol": None},
                {"symbol": "UNQUOTED"},
                {"desk_id": "IDLE", "symbol": "DARK"},
            ),
            "order_id": random_order_id(),
            "client_id": perturb(
                rng.choice(clients[: rng.randint(1, 22)]), None, "stranger", ""
            ),
            "side": perturb(
                rng.choice(["BUY", "BUY", "SELL"]), None, "buy", "Sell", " BUY", "köp"
            ),
            "order_type": perturb(
                rng.choice(["MKT", "LMT"]), None, "lmt", "MKT ", "STP"
            ),
            "qty": perturb(100 * rng.randint(1, 5), None, 0, -100, 401),
            "limit_px": perturb(random_price(), *_INVALID_PRICES),
            "ts_created": perturb(random_event_time(day), random_event_time(day), None),
            "slippage": perturb(round(rng.gauss(0, 0.001), 5), None),
            "received_at": random_received_at(day),
        }

    def make_trade(day: date) -> dict:
        return {
            **perturb(
                {},
                {},
                {"symbol": "UNQUOTED"},
                {"desk_id": "UNPRICED", "symbol": "DARK"},
            ),
            "trade_id": f"trade-{rng.randrange(500)}",
            "order_id": random_order_id(),
            "side": perturb(rng.choice(["BUY", "BUY", "SELL"]), "buy", "SHORT", ""),
            "qty_exec": perturb(100 * rng.randint(1, 3), 0, -100, 450),
            "px_exec": perturb(
                random_price(), random_price(), random_price(), 0.0, 130.0
            ),
            "fee": perturb(1.0, 0.0, -0.2, 1.006, 1.13),
            "ts_exec": random_event_time(day),
            "received_at": random_received_at(day),
        }

    def make_quote(day: date) -> dict:
        return {
            "ts": random_event_time(day),
            "mid": perturb(random_price(), *_INVALID_PRICES),
            **perturb({}, {}, {}, {"symbol": "DARK", "mid": 0.0}),
        }

    def make_json_line(fields: dict) -> str:
        finite_fields = {
            key: value
            for key, value in fields.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        text = json.dumps(
            dict(rng.sample(list(finite_fields.items()), len(finite_fields))),
            default=lambda value: value.isoformat(),
        )
        return perturb(
            text, f" {text}\t", text[:-7], text + "}", text + text, "", "[]", "null"
        )

    def make_feed_record(day: date) -> dict:
        invalid_fields = perturb(
            {},
            {"qty": 1.0},
            {"qty": "5"},
            {"qty": 2**63},
            {"limit_px": "1"},
            {"ts_created": "2025-02-30T10:00:00"},
        )
        batch_date = perturb(
            day.isoformat(), None, "2025-3-7", "2025-02-30", "2025-03-07\n"
        )
        return {
            "batch_date": batch_date,
            "raw_line": make_json_line({**make_order(day), **invalid_fields}),
        }

    def make_csv_lines(rows: list[dict]) -> list[str]:
        header = (
            perturb(list(rows[0]), list(rows[0])[::-1], list(rows[0])[1:])
            if rows
            else []
        )
        records = (
            [
                str(perturb(row[name], row[name], row[name], "", "n/a", "1,2"))
                for name in header
            ]
            for row in rows
        )
        return [",".join(fields) for fields in (header, *records)]

    def make_archive_files(folder_name: str) -> dict[str, list[str]]:
        trades = [
            {**make_trade(DAYS[0]), "symbol": rng.choice("ABC")}
            for _ in range(rng.randrange(4))
        ]
        positions = [
            {
                "symbol": trade["symbol"],
                "shares": trade["qty_exec"],
                "cost_basis": trade["px_exec"],
                "realised_pnl": 0,
            }
            for trade in trades
        ]
        pnl_metrics = {
            "cash": -1.5,
            "unreal_pnl": 2,
            "realised_pnl": 0,
            "total_pnl": 0.5,
            "num_positions": 2,
        }
        pnl = [
            {
                "desk_id": rng.choice("XY"),
                **pnl_metrics,
                "gross_exposure": random_price(),
            }
            for _ in range(rng.randrange(4))
        ]
        row_counts = {
            "orders": 2,
            "trades": len(trades),
            "positions": len(positions),
            "pnl": perturb(len(pnl), "1", 1.5),
        }
        return {
            "orders.jsonl": [make_json_line(make_order(DAYS[0])) for _ in range(2)],
            "trades.jsonl": [make_json_line(trade) for trade in trades],
            "positions.csv": make_csv_lines(positions),
            "pnl.csv": make_csv_lines(pnl),
            "meta.json": [
                make_json_line(
                    {
                        "trade_date": perturb(
                            folder_name, folder_name, None, "2025-01-01"
                        ),
                        "rows": row_counts,
                    }
                )
            ],
            **perturb({}, {"Trades.jsonl": ["{}"]}, {"é.txt": ["note"]}),
        }

    day_files = []
    for book_id in range(6):
        for folder_name in [*map(str, DAYS), "2025-02-30", "latest"]:
            base_files = make_archive_files(folder_name)
            for run_no in rng.sample(range(1, 5), rng.randint(1, 3)):
                for file_name, lines in rng.choice(
                    [base_files, base_files, make_archive_files(folder_name)]
                ).items():
                    newline = perturb("\n", "\r\n")
                    text = newline.join(
                        perturb(lines, lines[::-1], lines + lines[-1:])
                    ) + perturb(newline, "")
                    if rng.random() < 0.95:
                        folder_key = {
                            "book_id": book_id,
                            "run_no": run_no,
                            "folder_name": folder_name,
                        }
                        day_files.append(
                            {**folder_key, "file_name": file_name, "file_text": text}
                        )

    def random_array(make_value, lengths: range) -> list | None:
        return perturb([make_value() for _ in range(rng.choice(lengths))], None, [])

    sheets = [
        {
            "sheet_id": sheet_id,
            "ts": at(boundary, DAYS[2]),
            "symbols": ["A", None, "A", ""],
            "mids": random_array(
                lambda: perturb(random_price(), *_INVALID_PRICES), range(2, 7)
            ),
        }
        for sheet_id in (1, 2)
        for boundary in _BOUNDARY_TIMES
    ]
    segments = [
        ("calm", 0.5, 5.0, 0.2),
        ("busy", 6.0, 5.6, 0.6),
        ("flat", 0.0, 3.0, 0.0),
        ("unused", 1e4, 30.0, 0.1),
    ]
    return {
        "mid_quotes": generate_events(make_quote, 900, n_hot_duplicates=100),
        "client_orders": generate_events(make_order, 600),
        "desk_trades": generate_events(make_trade, 500, n_hot_duplicates=100),
        "bar_returns": generate_events(
            lambda day: {
                "ts": random_event_time(day),
                "log_return": perturb(rng.gauss(0, 0.01), *_INVALID_PRICES[:4]),
            },
            300,
            n_hot_duplicates=100,
        ),
        "order_feed": generate_events(make_feed_record, 300),
        "day_files": day_files,
        "price_sheets": sheets + sheets[:3],
        "client_accounts": [
            {
                "client_id": client,
                "segment": perturb(
                    rng.choice(["calm", "busy", "flat"]), None, "Calm", ""
                ),
            }
            for client in clients
        ],
        "segment_params": [
            {
                "segment": name,
                "planned_clients": 1,
                "mean_orders_per_day": rate,
                "size_mu": mu,
                "size_sigma": sigma,
            }
            for name, rate, mu, sigma in segments
        ],
        "stress_shocks": [
            {
                "scenario_id": scenario,
                "symbol": symbol,
                "shocks": random_array(
                    lambda: perturb(rng.gauss(0, 1), None), range(1, 6)
                ),
            }
            for scenario in range(-3, 20)
            for symbol in rng.sample(SYMBOLS, 3)
        ],
    }
