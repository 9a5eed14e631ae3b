"""Positions kept by period: late, revised and cancelled orders change what follows them and nothing else."""

import datetime as dt
import shutil

from pyspark.sql import functions as F
from tradebook.sources.responses import newest_tickers

COLS = ["account_id", "coin", "held_qty", "cum_buy_qty", "cum_sell_qty", "avg_buy_price", "realized_pnl", "n_buys", "n_sells"]


def order(order_id, account, exported, at, side, amount, price, status="Filled", pair="BTCUSDT"):
    """An export row made up for the test."""
    when = dt.datetime(2021, 12, exported)
    filled = amount if status == "Filled" else 0
    return (
        order_id, account, f"exports/{account}/order_history_{exported}.xlsx", when, order_id, at, pair, side,
        str(price), str(amount), str(price if filled else 0), str(filled), str(filled * price), status,
    )


BATCHES = [
    [
        order(1, 1, 1, "2021-01-05 10:00:00", "BUY", 4, 100),
        order(2, 1, 1, "2021-06-05 10:00:00", "SELL", 1, 300),
        order(3, 1, 1, "2021-11-05 10:00:00", "SELL", 1, 500),
        order(4, 2, 1, "2021-03-05 10:00:00", "BUY", 2, 10, "New"),
    ],
    # late by months, and one that only repeats an order
    [order(5, 1, 2, "2021-04-01 00:00:00", "BUY", 4, 200), order(3, 1, 2, "2021-11-05 10:00:00", "SELL", 1, 500)],
    # an order closes, another one turns out to have been cancelled, a quote asset other than dollars
    [
        order(4, 2, 3, "2021-03-05 10:00:00", "BUY", 2, 10),
        order(2, 1, 3, "2021-06-05 10:00:00", "SELL", 1, 300, "Canceled"),
        order(6, 1, 3, "2021-01-28 00:00:00", "BUY", 5, 2, pair="ADAETH"),
    ],
    [order(1, 1, 4, "2021-01-05 10:00:00", "BUY", 4, 100, "Canceled"), order(4, 2, 4, "2021-03-05 10:00:00", "BUY", 2, 10, "Expired")],
]


def write_file(rows, path, scratch):
    """Write ``rows`` as one Parquet file, as exports arrive."""
    rows.coalesce(1).write.parquet(str(scratch))
    path.parent.mkdir(exist_ok=True)
    shutil.copy(next(scratch.glob("part-*.parquet")), path)


def test_latest_ticker_is_found_behind_broken_bodies(spark):
    good = '[{"symbol":"BTCUSDT","lastPrice":"%d","priceChangePercent":"1"}]'
    at = lambda i: dt.datetime(2021, 1, 1) + dt.timedelta(hours=i)
    rows = [(i, at(i), "/api/v3/ticker/24hr", 200, good % i if i < 20 else '[{"symbol":') for i in range(60)]
    schema = "response_id long, fetched_at timestamp_ntz, endpoint string, http_status int, body string"
    for some in (rows, rows[:20], rows[:2]):
        found = newest_tickers(spark.createDataFrame(some, schema))
        assert found.agg(F.max("last_price")).first()[0] == min(len(some), 20) - 1
    assert newest_tickers(spark.createDataFrame(rows[20:], schema)).isEmpty()
