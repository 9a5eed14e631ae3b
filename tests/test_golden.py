"""A hand-worked account: ledger and summary values computed on paper.

The trades, rates and prices below are made up for the test.
"""

import math
from datetime import datetime

import pytest

from tradebook.operators.ledger import running_ledger
from tradebook.operators.legs import TRADE_COLS, build_legs, redenominate

TRADE_SCHEMA = (
    "account_id bigint, seq bigint, ts timestamp_ntz, pair string, side string, qty double, price double, "
    "filled double, total double, coin string, quote string"
)


def d(m, day, h=10, mi=0, s=0):
    return datetime(2021, m, day, h, mi, s)


TRADES = [
    (1, 1, d(3, 1), "ETHUSDT", "BUY", 2.0, 1500.0, 2.0, 3000.0, "ETH", "USDT"),
    (1, 2, d(3, 10), "ETHUSDT", "BUY", 2.0, 1700.0, 2.0, 3400.0, "ETH", "USDT"),
    (1, 3, d(3, 26, 1, 20, 9), "ADAETH", "BUY", 1000.0, 0.0005, 1000.0, 0.5, "ADA", "ETH"),
    (1, 4, d(3, 29), "ADAUSDT", "SELL", 400.0, 1.25, 400.0, 500.0, "ADA", "USDT"),
    (1, 5, d(3, 30), "ETHUSDT", "BUY", 1.0, 2100.0, 1.0, 2100.0, "ETH", "USDT"),
    (1, 6, d(3, 31), "ETHUSDT", "SELL", 1.0, 2000.0, 1.0, 2000.0, "ETH", "USDT"),
    (1, 7, d(4, 1), "NPXSUSDT", "BUY", 5000.0, 0.002, 5000.0, 10.0, "NPXS", "USDT"),
    (1, 10, d(4, 3, 20, 5, 31), "CHZBNB", "SELL", 100.0, None, 100.0, 0.1, "CHZ", "BNB"),
]
RATES = [(d(3, 26, 1, 20, 9), "ETH", 1760.0), (d(3, 26, 1, 20, 8), "ETH", 1720.0), (d(4, 3, 20, 5, 30), "BNB", 330.0)]
MARKET = [("ETHUSDT", 2000.0), ("ADAUSDT", 1.0), ("BNBUSDT", 5.0), ("CHZUSDT", 0.5)]


@pytest.fixture(scope="module")
def ledger(spark):
    trades = spark.createDataFrame(TRADES, TRADE_SCHEMA)
    rules = spark.createDataFrame([("NPXS", "PUNDIX", 1000.0)], "old_coin string, new_coin string, ratio double")
    rates = spark.createDataFrame(RATES, "ts timestamp_ntz, quote string, usd_rate double")
    legs = build_legs(redenominate(trades.select(*TRADE_COLS), rules), rates)
    return running_ledger(legs)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_golden_ledger(ledger):
    rows = ledger.orderBy("ts", "coin").collect()
    expected = [
        # coin, side, qty, usd_price, avg_buy, avg_sell, held, realized, n_buys, n_sells
        ("ETH", "BUY", 2, 1500, 1500, None, 2, 0, 1, 0),
        ("ETH", "BUY", 2, 1700, 1600, None, 4, 0, 2, 0),
        ("ETH", "SELL", 0.5, 1720, 1600, 1720, 3.5, 60, 2, 1),
        ("ADA", "BUY", 1000, 0.88, 0.88, None, 1000, 0, 1, 0),
        ("ADA", "SELL", 400, 1.25, 0.88, 1.25, 600, 148, 1, 1),
        ("ETH", "BUY", 1, 2100, 1700, 1720, 4.5, 60, 3, 1),
        ("ETH", "SELL", 1, 2000, 1700, 5720 / 3, 3.5, 360, 3, 2),
        ("PUNDIX", "BUY", 5, 2, 2, None, 5, 0, 1, 0),
        ("BNB", "BUY", 0.1, 330, 330, None, 0.1, 0, 1, 0),
        ("CHZ", "SELL", 100, None, None, 0, None, 0, 0, 1),
    ]
    assert len(rows) == len(expected)
    for r, e in zip(rows, expected):
        got = (r.coin, r.side, r.qty, r.usd_price, r.avg_buy_price, r.avg_sell_price, r.held_qty, r.realized_pnl, r.n_buys, r.n_sells)
        assert got[:2] == e[:2]
        for g, x in zip(got[2:], e[2:]):
            assert _close(g, x), (got, e)
