"""Drawdowns and values at risk against plain loops over days."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from math import ceil

import pytest

from tradebook.plans import report, risk

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def closes(spark, sf_root):
    """Per pair and day the last price above 0."""
    found = defaultdict(dict)
    rows = spark.read.parquet(f"{sf_root}/daily_tickers.parquet").filter("last_price > 0").collect()
    for t in sorted(rows, key=lambda t: (t.snapshot_at, t.snapshot_id)):
        found[t.pair][t.snapshot_at.date()] = t.last_price
    return found


def test_drawdown_equals_a_loop_over_days(spark, sf_root, closes):
    ledger = defaultdict(list)
    rank = {(r.account_id, r.seq, r.is_synthetic): r.leg_rank for r in report.valued_legs(spark, sf_root).collect()}
    rows = report.transaction_ledger(spark, sf_root).collect()
    for row in sorted(rows, key=lambda r: (r.ts, rank[r.account_id, r.seq, r.is_synthetic], r.seq)):
        ledger[row.account_id].append(row)
    last = max(max(r.ts.date() for r in rows), max(max(days) for days in closes.values()))
    found = {r.account_id: r for r in risk.account_gain_drawdown(spark, sf_root).collect()}
    assert found.keys() == ledger.keys()
    checked = 0
    for account in sorted(ledger, key=lambda a: -len(ledger[a]))[:25]:
        own, state, traded, market, at = ledger[account], {}, {}, {}, 0
        first = own[0].ts.date()
        for coin in {r.coin for r in own}:
            earlier = [d for d in closes[coin + "USDT"] if d < first]
            market[coin] = closes[coin + "USDT"][max(earlier)] if earlier else None
        gains, day = [(first - DAY, 0.0)], first
        while day <= last:
            while at < len(own) and own[at].ts.date() == day:
                row = own[at]
                price = row.buy_price if row.side == "BUY" else row.sell_price
                state[row.coin], traded[row.coin] = row, traded.get(row.coin) if price is None else price
                at += 1
            total = 0.0
            for coin in market:
                market[coin] = closes[coin + "USDT"].get(day, market[coin])
                if coin in state:
                    price = traded[coin] if market[coin] is None else market[coin]
                    parts = price, state[coin].held_qty, state[coin].avg_buy_price
                    total += state[coin].realized_pnl + (0 if None in parts else parts[1] * (parts[0] - parts[2]))
            gains.append((day, round(total, 2)))
            day += DAY
        peak, worst = gains[0], (0.0, None, None, None)
        for day, gain in gains:
            if gain >= peak[1]:
                peak = day, gain
            if round(peak[1] - gain, 2) > worst[0]:
                worst = round(peak[1] - gain, 2), peak[0], peak[1], day
        recovered = [d for d, g in gains if worst[3] and d > worst[3] and g >= worst[2]]
        row = found[account]
        assert row.max_drawdown == pytest.approx(worst[0], abs=0.02)
        assert (row.peak_day, row.trough_day, row.recovered_day) == (worst[1], worst[3], min(recovered, default=None))
        checked += row.recovered_day is not None
    assert checked


def test_value_at_risk_equals_a_replay_of_all_days(spark, sf_root, closes):
    days = sorted({d for own in closes.values() for d in own if d - DAY in own})
    holdings = defaultdict(dict)
    for row in report.portfolio_summary(spark, sf_root).filter("market_value > 0").collect():
        holdings[row.account_id][row.coin] = row.market_value
    found = {r.account_id: r for r in risk.account_value_at_risk(spark, sf_root).collect()}
    assert found.keys() == holdings.keys() and found
    for account, held in holdings.items():
        losses = []
        for day in days:
            own = {c: closes[c + "USDT"] for c in held}
            moves = {c: p[day] / p[day - DAY] - 1 if day in p and day - DAY in p else 0 for c, p in own.items()}
            losses.append((-sum(v * moves[c] for c, v in held.items()), day))
        losses.sort(key=lambda x: (-x[0], x[1]))
        k, row = ceil(len(losses) / 20), found[account]
        unknown = sum(v for c, v in held.items() if not any(d - DAY in closes[c + "USDT"] for d in closes[c + "USDT"]))
        assert (row.total_value, row.unmodelled_value) == pytest.approx((sum(held.values()), unknown))
        figures = losses[k - 1][0], sum(x for x, _ in losses[:k]) / k, losses[0][0]
        assert (row.var_95, row.expected_shortfall, row.worst_loss) == pytest.approx(figures, rel=1e-9, abs=1e-9)
        assert row.worst_day == losses[0][1]


def test_small_cases_of_daily_gains(spark):
    """The trades and prices are made up for the test."""
    ledger = spark.createDataFrame(
        [
            (1, "A", datetime(2021, 1, 2, 5), 0, 1, 10.0, None, 2.0, 10.0, 0.0),
            (1, "B", datetime(2021, 1, 4, 5), 0, 2, 5.0, None, 1.0, 5.0, 0.0),
            (2, "C", datetime(2021, 1, 5, 5), 0, 1, None, None, None, None, 0.0),
        ],
        "account_id long, coin string, ts timestamp_ntz, leg_rank int, seq long, buy_price double, sell_price double, "
        "held_qty double, avg_buy_price double, realized_pnl double",
    )
    schema = "snapshot_id long, snapshot_at timestamp_ntz, pair string, last_price double"
    tickers = spark.createDataFrame(
        [(1, datetime(2021, 1, 3), "AUSDT", 12.0), (2, datetime(2021, 1, 5), "AUSDT", 9.0), (3, datetime(2021, 1, 6), "AUSDT", 0.0)],
        schema,
    )
    gains = {(r.account_id, r.day.day): r.gain for r in risk.daily_gains(ledger, tickers).collect()}
    assert gains == {(1, 1): 0, (1, 2): 0, (1, 3): 4, (1, 4): 4, (1, 5): -2, (1, 6): -2, (2, 4): 0, (2, 5): 0, (2, 6): 0}
    unpriced = risk.daily_gains(ledger, spark.createDataFrame([], schema)).collect()
    assert {r.gain for r in unpriced} == {0} and max(r.day for r in unpriced) == date(2021, 1, 5)


@pytest.mark.parametrize("job", [risk.account_gain_drawdown, risk.account_value_at_risk])
def test_days_of_accounts_are_not_shuffled(spark, sf_root, job):
    plan = job(spark, sf_root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" in plan
    assert not re.search(r"hashpartitioning\(account_id#\w+, day#", plan)
