import math
import re

import pytest
from pyspark.sql.functions import lit

from tests.support import DAY, NEXT_DAY, assert_close, at, table, values
from tradebook.functions.ids import stable_id
from tradebook.operators.fills import classify_orders, fill_orders, peg_limit_prices
from tradebook.operators.marks import attach_current_mid, closing_marks, opening_marks

# Inputs: side, order type, limit price, quantity. Expected: status, price, fee at a mid of 100 with 0.1% slippage.
CASES = [
    ("BUY", "MKT", None, 100, "MARKET", 100.1, 1.0),
    ("sell", "mkt", None, 400, "MARKET", 100.1, 1.0),
    ("BUY", "MKT", 1.0, 401, "MARKET", 100.1, 1.0025),
    (None, None, None, None, "MARKET", 100.1, 1.0),
    ("HOLD", "MKT", None, 3_000_000_000, "MARKET", 100.1, 7_500_000.0),
    ("BUY", "LMT", 101.0, 50, "LIMIT", 100.0, 1.0),
    ("BUY", "LMT", 100.0, 50, "LIMIT", 100.0, 1.0),
    ("BUY", "LMT", math.inf, 50, "LIMIT", 100.0, 1.0),
    ("SELL", "LMT", 99.0, 75, "LIMIT", 100.0, 1.0),
    ("SELL", "LMT", 100.0, 75, "LIMIT", 100.0, 1.0),
    ("HOLD", "LMT", None, 100, "LIMIT_AS_MARKET", 100.1, 1.0),
    ("BUY", "LMT", 99.0, 50, "NOT_MET", None, None),
    ("SELL", "LMT", 101.0, 75, "NOT_MET", None, None),
    ("BUY", "LMT", math.nan, 100, "NOT_MET", None, None),
    ("HOLD", "LMT", 100.0, 100, "NOT_MET", None, None),
    ("BUY", "STP", None, 100, "BAD_TYPE", None, None),
    ("BUY", "MKT ", None, 100, "BAD_TYPE", None, None),
]


@pytest.fixture
def orders(spark):
    rows = [
        dict(zip(("side", "order_type", "limit_px", "qty"), case), slippage=0.001)
        for case in CASES
    ]
    return table(
        spark, "client_orders", [*rows, {"symbol": "a"}, {"trade_date": NEXT_DAY}]
    )


@pytest.fixture
def marks(spark):
    return opening_marks(table(spark, "mid_quotes", [{"mid": 100.0}]))


def test_every_order_gets_one_status(orders, marks):
    expected = [case[4] for case in CASES] + ["NO_PRICE", "NO_PRICE"]
    assert values(classify_orders(orders, marks), "fill_status", by="seq") == expected


def test_marketable_orders_are_fully_filled(orders, marks):
    expected = [(qty or 0, price, fee) for *_, qty, _, price, fee in CASES if price]
    assert_close(
        values(fill_orders(orders, marks), "qty_exec", "px_exec", "fee", by="seq"),
        expected,
    )


def test_commission_is_configurable_and_slippage_is_optional(spark, marks):
    orders = table(spark, "client_orders", [{"qty": 10}, {"qty": 1000}]).drop(
        "slippage"
    )
    trades = fill_orders(orders, marks, per_share=0.01, minimum=2)
    assert values(trades, "px_exec", "fee", by="seq") == [(100.0, 2.0), (100.0, 10.0)]


def test_trade_ids_are_unique_and_independent_of_other_orders(orders, marks):
    ids = dict(values(fill_orders(orders, marks), "seq", "trade_id"))
    assert len(set(ids.values())) == len(ids)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", trade_id)
        for trade_id in ids.values()
    )
    assert values(
        fill_orders(orders.filter("seq = 3").repartition(5), marks), "trade_id"
    ) == [ids[3]]


def test_stable_ids_do_not_collide_on_delimiters_or_nulls(spark):
    keys = [("a|", "b"), ("a", "|b"), (None, ""), ("", None), ("-", ""), (None, None)]
    ids = spark.createDataFrame(keys, "x string, y string").select(
        stable_id("test", "x", "y")
    )
    assert ids.distinct().count() == len(keys)


def test_pegged_limits_are_marketable_regardless_of_offset_sign(spark):
    orders = table(
        spark,
        "client_orders",
        [{"order_type": "lmt"}, {"order_type": "LMT", "side": "SELL"}, {}],
    )
    assert_close(
        values(peg_limit_prices(orders, lit(-0.01)), "pegged_px", by="seq"),
        [101.0, 99.0, None],
    )


def test_quote_correction_changes_closing_mark_but_not_opening_mark(spark):
    quotes = table(
        spark,
        "mid_quotes",
        [{"mid": math.nan}, {"mid": 10.0}, {"mid": 11.0}, {"mid": 0.0}],
    )
    assert values(opening_marks(quotes), "trade_date", "mark") == [(DAY, 10.0)]
    assert values(closing_marks(quotes), "mark") == [11.0]


def test_current_mid_ignores_future_quotes_and_other_days(spark):
    quotes = table(
        spark,
        "mid_quotes",
        [
            {"ts": at("10:00"), "mid": 10.0},
            {"ts": at("10:00"), "mid": 11.0},
            {"ts": at("11:00"), "mid": None},
        ],
    )
    times = [at("09:59:59.999999"), at("10:00"), at("12:00"), None]
    orders = table(
        spark,
        "client_orders",
        [*({"ts_created": time} for time in times), {"trade_date": NEXT_DAY}],
    )
    assert values(
        attach_current_mid(orders, quotes, "ts_created"), "mid", by="seq"
    ) == [None, 11.0, 11.0, None, None]
