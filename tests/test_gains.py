"""Lots and fees against plain loops. All trades are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tradebook.operators import lots, scan
from tradebook.plans import gains, report

LEGS = (
    "account_id bigint, seq bigint, leg_rank int, is_synthetic boolean, ts timestamp_ntz, coin string, side string, "
    "qty double, usd_price double"
)


def plain_lots(legs):
    """Oldest lots first: (account, coin, lot seq or None, sale seq or None) -> quantity."""
    result, open_lots = defaultdict(Decimal), defaultdict(list)
    for account, seq, _, _, _, coin, side, qty, _ in sorted(legs, key=lambda leg: (leg[4], leg[2], leg[1])):
        if qty is None or qty <= 0:
            continue
        left, queue = Decimal(str(qty)), open_lots[account, coin]
        if side == "BUY":
            queue.append([seq, left])
            continue
        while left and queue:
            taken = min(left, queue[0][1])
            result[account, coin, queue[0][0], seq] += taken
            left -= taken
            queue[0][1] -= taken
            if not queue[0][1]:
                queue.pop(0)
        if left:
            result[account, coin, None, seq] += left
    for (account, coin), queue in open_lots.items():
        for seq, left in queue:
            result[account, coin, seq, None] += left
    return dict(result)


@pytest.mark.parametrize("slice_ends", [100_000, 7])
def test_lots_equal_a_plain_loop(spark, monkeypatch, slice_ends):
    monkeypatch.setattr(lots, "SLICE_ENDS", slice_ends)
    rnd = random.Random(12)
    legs = []
    for seq in range(500):
        ts = datetime(2021, 1, 1) + timedelta(hours=rnd.randrange(3000))
        qty = rnd.choice([None, 0.0, 0.1, 0.2, 0.3, 1.5, 2.0, rnd.randrange(1, 10**8) / 10**8])
        legs.append((rnd.choice([1, 1, 2]), seq, rnd.randrange(3), False, ts, "ABC", rnd.choice(["BUY", "SELL"]), qty, 5.0))
    found = lots.match_lots(spark, spark.createDataFrame(legs, LEGS)).collect()
    got = {(r.account_id, r.coin, r.lot and r.lot.seq, r.sale and r.sale.seq): r.qty for r in found}
    assert len(got) == len(found)
    assert got == plain_lots(legs)


@pytest.mark.parametrize("most_rows", [200_000, 3])
def test_parts_of_a_sale_are_numbered_with_the_uncovered_rest_last(spark, monkeypatch, most_rows):
    monkeypatch.setattr(scan, "MOST_ROWS", most_rows)
    day = [datetime(2021, 1, 1) + timedelta(days=n) for n in range(6)]
    legs = [
        (1, 1, 0, False, day[0], "ABC", "BUY", 2.0, 5.0),
        (1, 2, 0, False, day[1], "ABC", "BUY", 1.0, 6.0),
        (1, 3, 0, False, day[2], "ABC", "SELL", 4.0, 7.0),
        (1, 4, 0, False, day[3], "ABC", "SELL", 0.5, 7.0),
        (1, 5, 0, False, day[4], "XYZ", "SELL", 3.0, 8.0),  # never bought
    ]
    pieces = lots.match_lots(spark, spark.createDataFrame(legs, LEGS)).collect()
    assert sorted((p.sale.seq, p.part, p.lot and p.lot.seq, float(p.qty)) for p in pieces) == [
        (3, 1, 1, 2.0), (3, 2, 2, 1.0), (3, 3, None, 1.0), (4, 1, None, 0.5), (5, 1, None, 3.0),
    ]


def test_reports_by_lots(spark, sf_root):
    legs = [tuple(r) for r in report.valued_legs(spark, sf_root).select(
        "account_id", "seq", "leg_rank", "is_synthetic", "ts", "coin", "side", "qty", "usd_price").collect()]
    price = {(leg[0], leg[1], leg[5], leg[6]): leg[8] for leg in legs}
    gain, cost, unmatched = defaultdict(float), defaultdict(float), defaultdict(float)
    for (account, coin, lot, sale), qty in plain_lots(legs).items():
        bought, sold = price.get((account, lot, coin, "BUY")), price.get((account, sale, coin, "SELL"))
        if lot is None:
            unmatched[account, coin] += float(qty)
        elif sale is None:
            cost[account, coin] += float(qty) * (bought or 0.0)
        elif bought is not None and sold is not None:
            gain[account, coin] += float(qty) * (sold - bought)
    rows = gains.account_cost_basis_fifo(spark, sf_root).collect()
    assert {(r.account_id, r.coin) for r in rows} == {(leg[0], leg[5]) for leg in legs} and rows
    for r in rows:
        key = r.account_id, r.coin
        assert r.fifo_realized_pnl == pytest.approx(gain[key], rel=1e-7, abs=2e-5)
        assert r.fifo_cost_basis == pytest.approx(cost[key], rel=1e-7, abs=2e-5)
        assert r.unmatched_sell_qty == pytest.approx(unmatched[key], abs=2e-8)

    sold = defaultdict(float)
    parts = defaultdict(list)
    for r in gains.capital_gains_report(spark, sf_root).collect():
        sold[r.account_id, r.coin, r.sell_seq, r.is_synthetic] += r.qty
        parts[r.account_id, r.coin, r.sell_seq, r.is_synthetic].append((r.part, r.acquired_ts))
        assert (r.acquired_ts is None) == (r.cost_usd is None and r.held_days is None) or r.cost_usd is None
        if r.acquired_ts:
            assert r.acquired_ts <= r.sold_ts and r.held_days == (r.sold_ts - r.acquired_ts).days
    expected = {(a, c, s, syn): q for a, s, _, syn, _, c, side, q, _ in legs if side == "SELL" and q and round(q, 8) > 0}
    assert sold.keys() == expected.keys()
    assert all(sold[k] == pytest.approx(expected[k], abs=1e-8) for k in sold)
    for numbered in parts.values():
        numbered.sort()
        assert [p for p, _ in numbered] == list(range(1, len(numbered) + 1))
        dates = [d for _, d in numbered]
        assert dates == sorted(dates, key=lambda d: (d is None, d))


def test_fees(spark, sf_root):
    rows = gains.fee_adjusted_ledger(spark, sf_root).collect()
    plain = {(r.account_id, r.seq, r.is_synthetic, r.coin): r for r in report.transaction_ledger(spark, sf_root).collect()}
    assert sum(r.side != "FEE" for r in rows) == len(plain) < len(rows)
    state = defaultdict(lambda: [0.0, 0.0])
    for r in sorted(rows, key=lambda r: (r.ts, r.leg_rank, r.seq)):
        fees = state[r.account_id, r.coin]
        if r.side == "FEE":
            fees[0] += r.qty
            fees[1] += r.qty * (1.0 if r.coin in ("USDT", "USD") else r.avg_buy_price or 0.0)
        else:
            same = plain[r.account_id, r.seq, r.leg_rank == 2, r.coin]
            assert r.avg_buy_price == same.avg_buy_price
            assert (r.held_qty is None) == (same.held_qty is None)
            if r.held_qty is not None:
                assert r.held_qty == pytest.approx(same.held_qty - fees[0], rel=1e-6, abs=1e-6)
            assert r.realized_pnl == pytest.approx(same.realized_pnl - fees[1], rel=1e-6, abs=1e-6)
        assert r.cum_fee_qty == pytest.approx(fees[0])
