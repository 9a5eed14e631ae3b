"""Operators on small inputs built here, including odd rows (ties, nulls, gaps).

All trades, rates and prices in this module are made up for the test.
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tradebook.operators.ledger import running_ledger
from tradebook.operators.legs import build_legs
from tradebook.operators.market import derive_cross_rates
from tradebook.operators.rolling import trailing_aggregates
from tradebook.operators.scan import running_aggregates, running_last, time_slice
from tradebook.sinks.files import resolve_formats, write_table

T0 = datetime(2021, 1, 1)


def _rows(n, keys=3, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = 0 if rnd.random() < 0.6 else rnd.randrange(1, keys)  # key 0 is hot
        ts = T0 + timedelta(seconds=rnd.randrange(0, 86400 * 400))
        if rnd.random() < 0.05 and out:  # repeated timestamps
            ts = out[-1][2]
        v = None if rnd.random() < 0.1 else float(rnd.randrange(-50, 100))
        out.append((k, i, ts, v))
    return out


@pytest.fixture(scope="module")
def stream(spark):
    return spark.createDataFrame(_rows(600), "k long, seq long, ts timestamp_ntz, v double")


def test_running_aggregates_equal_plain_windows(stream):
    value, order = F.col("v"), ["ts", "seq"]
    specs = {"s": ("sum", value), "n": ("count", value), "lo": ("min", value), "hi": ("max", value)}
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = stream.select("seq", F.sum("v").over(w), F.count("v").over(w), F.min("v").over(w), F.max("v").over(w))
    for seconds in (3600, 7 * 86_400, 1 << 40):
        split = running_aggregates(stream, ["k"], order, specs, time_slice("ts", seconds)).select("seq", *specs)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def test_running_last_equals_plain_window(stream):
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = {r.seq: r.v for r in stream.withColumn("v", F.last("v", ignorenulls=True).over(w)).collect()}
    for seconds in (3600, 7 * 86_400):
        split = running_last(stream, ["k"], ["ts", "seq"], ["v"], time_slice("ts", seconds))
        assert {r.seq: r.v for r in split.collect()} == plain


def test_ledger_of_a_busy_account_equals_a_plain_loop(spark):
    rnd = random.Random(3)
    trades = []
    for i in range(400):
        acct = 1 if rnd.random() < 0.7 else 2
        trades.append(
            (acct, i, T0 + timedelta(hours=rnd.randrange(0, 5000)), "BTCUSDT", rnd.choice(["BUY", "SELL"]),
             float(rnd.randrange(1, 5)), float(rnd.randrange(10, 20)), 1.0, 1.0, "BTC", "USDT")
        )
    df = spark.createDataFrame(
        trades,
        "account_id long, seq long, ts timestamp_ntz, pair string, side string, qty double, price double, "
        "filled double, total double, coin string, quote string",
    )
    rates = spark.createDataFrame([], "ts timestamp_ntz, quote string, usd_rate double")
    legs = build_legs(df, rates)
    got = {r.seq: (r.held_qty, r.realized_pnl, r.avg_buy_price) for r in running_ledger(legs).collect()}
    state = {}
    for acct, seq, _, _, side, qty, price, *_ in sorted(trades, key=lambda t: (t[0], t[2], t[1])):
        bought, paid, sold, gain = state.get(acct, (0.0, 0.0, 0.0, 0.0))
        if side == "BUY":
            bought, paid = bought + qty, paid + qty * price
        else:
            sold += qty
            gain += (price - paid / bought) * qty if bought else 0.0
        state[acct] = bought, paid, sold, gain
        expected = (bought - sold if bought else None, gain, paid / bought if bought else None)
        assert got[seq] == pytest.approx(expected)


def test_rolling_example_excludes_left_edge(spark):
    rows = [(1, 1, T0, 1.0), (1, 2, T0 + timedelta(days=10), 2.0), (1, 3, T0 + timedelta(days=10), 4.0),
            (1, 4, T0 + timedelta(days=360), 8.0), (1, 5, T0 + timedelta(days=370), 16.0)]
    df = spark.createDataFrame(rows, "k long, seq long, ts timestamp_ntz, v double")
    out = trailing_aggregates(df, ["k"], "ts", ["seq"], timedelta(days=360), {"s": ("sum", F.col("v")), "lo": ("min", F.col("v"))})
    got = [(r.s, r.lo) for r in out.orderBy("seq").collect()]
    assert got == [(1.0, 1.0), (3.0, 1.0), (7.0, 1.0), (14.0, 2.0), (24.0, 8.0)]


@pytest.mark.parametrize("duration", [timedelta(days=30), timedelta(days=3, hours=7), timedelta(seconds=4000)])
def test_rolling_matches_brute_force(stream, duration):
    out = trailing_aggregates(
        stream, ["k"], "ts", ["seq"], duration,
        {"s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v")), "n": ("count", F.col("v"))},
    )
    rows = stream.collect()
    got = {r.seq: (r.s, r.lo, r.hi, r.n) for r in out.collect()}
    for r in rows:
        window = [x.v for x in rows if x.k == r.k and (x.ts, x.seq) <= (r.ts, r.seq) and x.ts > r.ts - duration]
        vals = [v for v in window if v is not None]
        expect = (sum(vals) if vals else None, min(vals) if vals else None, max(vals) if vals else None, len(vals))
        g = got[r.seq]
        assert (g[0] is None and expect[0] is None) or abs(g[0] - expect[0]) < 1e-9
        assert g[1:] == expect[1:]


def test_cross_rates_product_and_compound(spark):
    snap = spark.createDataFrame(
        [("OSTBTC", 0.5, 10.0), ("BTCUSDT", 100.0, 20.0)], "pair string, last_price double, change_24h_pct double"
    )
    routes = spark.createDataFrame([("OST", "BTC"), ("RAMP", "ETH")], "coin string, via string")
    p = derive_cross_rates(snap, routes, "product").collect()
    c = derive_cross_rates(snap, routes, "compound").collect()
    assert [(r.pair, r.last_price, r.change_24h_pct) for r in p] == [("OSTUSDT", 50.0, 200.0)]
    assert abs(c[0].change_24h_pct - 32.0) < 1e-9


def test_synthetic_leg_for_usd_quoted_trade(spark):
    df = spark.createDataFrame(
        [(1, 1, T0, "BTCUSD", "BUY", 1.0, 100.0, 1.0, 100.0, "BTC", "USD")],
        "account_id long, seq long, ts timestamp_ntz, pair string, side string, qty double, price double, "
        "filled double, total double, coin string, quote string",
    )
    rates = spark.createDataFrame([], "ts timestamp_ntz, quote string, usd_rate double")
    legs = {r.is_synthetic: r for r in build_legs(df, rates).collect()}
    syn = legs[True]
    assert (syn.coin, syn.pair, syn.side, syn.qty, syn.ts) == ("USD", "USDUSDT", "SELL", 100.0, T0 - timedelta(seconds=1))
    assert legs[False].usd_price == 100.0


def test_export_formats(spark, tmp_path):
    assert resolve_formats("a.CSV", ["parquet"]) == ("a", ["csv"])
    with pytest.raises(ValueError):
        resolve_formats("a", [])
    with pytest.raises(ValueError):
        resolve_formats("a", ["csv", "xlsx"])
    df = spark.createDataFrame([(1, "x")], "id long, name string")
    paths = write_table(df, str(tmp_path), "t", ["TXT", "parquet"])
    back = spark.read.option("sep", ";").option("header", True).csv(paths["txt"]).collect()
    assert [(r.id, r.name) for r in back] == [("1", "x")]
    assert spark.read.parquet(paths["parquet"]).count() == 1


def test_window_position_within_account(spark):
    from tradebook.operators.ledger import number_ledger_rows

    rows = [(1, i, T0 + timedelta(days=i // 2), "C" if i % 2 else "A", 0) for i in range(50)]
    df = spark.createDataFrame(rows, "account_id long, seq long, ts timestamp_ntz, coin string, leg_rank int")
    a = {r.seq: r.position for r in number_ledger_rows(df).collect()}
    w = Window.partitionBy("account_id").orderBy("ts", "coin", "leg_rank", "seq")
    c = {r.seq: r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert a == c


def test_rolling_with_hot_days_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        day = rnd.choice([0, 1, 360, 361])  # dense days, some exactly one window apart
        ts = T0 + timedelta(days=day, seconds=rnd.randrange(0, 86400))
        rows.append((0, i, ts, None if rnd.random() < 0.1 else float(rnd.randrange(-20, 50))))
    df = spark.createDataFrame(rows, "k long, seq long, ts timestamp_ntz, v double")
    out = trailing_aggregates(
        df, ["k"], "ts", ["seq"], timedelta(days=360),
        {"s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v"))},
    )
    got = {r.seq: (r.s, r.lo, r.hi) for r in out.collect()}
    for k, seq, ts, _ in rows:
        vals = [v for (_, s2, t2, v) in rows if (t2, s2) <= (ts, seq) and t2 > ts - timedelta(days=360) and v is not None]
        g = got[seq]
        assert (g[0] is None and not vals) or abs(g[0] - sum(vals)) < 1e-9
        assert g[1:] == ((min(vals), max(vals)) if vals else (None, None))


def test_rolling_aggregate_names_and_forward_fill_default(spark):
    from tradebook.operators.rolling import rolling_aggregate
    from tradebook.operators.scan import forward_fill

    rows = [(1, 1, T0, None), (1, 2, T0 + timedelta(days=1), 5.0), (1, 3, T0 + timedelta(days=2), None)]
    df = spark.createDataFrame(rows, "k long, seq long, ts timestamp_ntz, v double")
    out = rolling_aggregate(df, ["k"], "ts", "v", "max", timedelta(days=360), ["seq"])
    assert [r.v_roll_max for r in out.orderBy("seq").collect()] == [None, 5.0, 5.0]
    filled = forward_fill(df, ["k"], ["ts", "seq"], ["v"], default=0.0)
    assert [r.v for r in filled.orderBy("seq").collect()] == [0.0, 5.0, 5.0]


def test_busy_accounts_are_scanned_in_slices_with_the_same_result(spark, monkeypatch):
    from tradebook.operators import scan
    from tradebook.plans.trailing import trailing_ledger_rows

    rnd = random.Random(8)
    legs = [
        (rnd.choice([1, 1, 1, 2, 3]), i, rnd.randrange(3), False, T0 + timedelta(hours=rnd.randrange(0, 12_000)), rnd.choice("AB"),
         "USDT", "P", rnd.choice(["BUY", "SELL"]), float(rnd.randrange(1, 9)), None, 2.0, float(rnd.randrange(9)))
        for i in range(300)
    ]
    df = spark.createDataFrame(
        legs,
        "account_id long, seq long, leg_rank int, is_synthetic boolean, ts timestamp_ntz, coin string, quote string, pair string, "
        "side string, qty double, price double, usd_price double, usd_amount double",
    )

    def rounded(rows):
        # Sums differ in their last digits, as they are added up in another order.
        return sorted(repr([(n, round(v, 9) if isinstance(v, float) else v) for n, v in sorted(r.asDict().items())]) for r in rows)

    def results():
        return rounded(running_ledger(df, numbered=True).collect()), rounded(trailing_ledger_rows(df).collect())

    whole = results()
    monkeypatch.setattr(scan, "MOST_ROWS", 100)
    assert results() == whole


@pytest.mark.parametrize("job", ["ledger", "trailing"])
def test_accounts_with_few_rows_move_once(spark, job):
    from tradebook.plans.trailing import trailing_ledger_rows

    rows = [(1, i, 0, T0 + timedelta(days=i), "A", "BUY", 1.0, 1.0, 1.0) for i in range(5)]
    legs = spark.createDataFrame(
        rows, "account_id long, seq long, leg_rank int, ts timestamp_ntz, coin string, side string, qty double, usd_price double, usd_amount double"
    )
    unset = {"price": F.lit(1.0), "is_synthetic": F.lit(False), "pair": F.lit("P"), "quote": F.lit("Q")}
    moved = running_ledger(legs, numbered=True) if job == "ledger" else trailing_ledger_rows(legs.withColumns(unset))
    assert moved._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_tasks_of_a_scan_follow_the_number_of_rows(spark, monkeypatch):
    from tradebook.operators import scan

    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    rows = spark.range(2_000).select((F.col("id") % 500).alias("account_id"), F.current_timestamp().alias("ts"))
    parts = []
    scan.scan_by_load(rows, "account_id", lambda part, slices: parts.append(part.rdd.getNumPartitions()) or part)
    assert parts == [20]
    assert [scan.task_count(n, 8) for n in (0, 99, 1_000)] == [1, 1, 10]
