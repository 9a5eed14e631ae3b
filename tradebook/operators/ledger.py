"""The running ledger: per account and coin, state after every leg.

Legs of a key are ordered by (ts, leg_rank, seq). Cost basis is the volume-weighted
average of all buys ever; sales never reduce or reset it. Realized gain accrues
``(sell_price - average buy price at that row) * sell_qty``. An account's legs are brought
together once for all running stages; those of a dominant account are cut into slices of
time (``tradebook.operators.scan``), so that it does not serialize into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.operators.scan import running_aggregates, scan_by_load

KEY = ("account_id", "coin")
ORDER = ("ts", "leg_rank", "seq")

#: What the next row of an account and coin needs to know of all rows before it.
STATE_COLS = (
    "n_buys", "n_sells", "cum_buy_qty", "cum_buy_amount", "cum_sell_qty", "cum_sell_amount", "realized_pnl",
)

LEDGER_COLS = (
    "account_id",
    "seq",
    "is_synthetic",
    "position",
    "ts",
    "coin",
    "side",
    "pair",
    "quote",
    "buy_qty",
    "buy_price",
    "buy_amount",
    "sell_qty",
    "sell_price",
    "sell_amount",
    "cum_buy_qty",
    "cum_buy_amount",
    "avg_buy_price",
    "n_buys",
    "cum_sell_qty",
    "cum_sell_amount",
    "avg_sell_price",
    "n_sells",
    "held_qty",
    "realized_pnl",
)


def split_by_side(legs: DataFrame) -> DataFrame:
    """Quantity, USD price and USD amount (their product) spread into buy and sell columns."""
    amount = F.col("qty") * F.col("usd_price")
    is_buy = F.col("side") == "BUY"
    is_sell = F.col("side") == "SELL"
    return legs.withColumns(
        {
            "buy_qty": F.when(is_buy, F.col("qty")),
            "buy_price": F.when(is_buy, F.col("usd_price")),
            "buy_amount": F.when(is_buy, amount),
            "sell_qty": F.when(is_sell, F.col("qty")),
            "sell_price": F.when(is_sell, F.col("usd_price")),
            "sell_amount": F.when(is_sell, amount),
        }
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Average prices and held quantity from the running totals."""
    return totals.withColumns(
        {
            "avg_buy_price": F.try_divide("cum_buy_amount", "cum_buy_qty"),
            "avg_sell_price": F.try_divide("cum_sell_amount", "cum_sell_qty"),
            "held_qty": F.col("cum_buy_qty") - F.col("cum_sell_qty"),
        }
    )


def sorted_ledger(ledger: DataFrame, order: Sequence[str], tasks: int) -> DataFrame:
    """All ledger rows in ``order``, from one of the ``tasks`` to the next. Columns that follow from others
    of their row are computed again after the sort, so that it doesn't have to move them."""
    ordered = ledger.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return with_averages(split_by_side(ordered))


def _with_opening(rows: DataFrame, opening: DataFrame | None, names: tuple[str, ...]) -> DataFrame:
    """Running totals continued from those of ``opening``; a total is null while both are."""
    if opening is None:
        return rows
    before = opening.select(*KEY, *[F.col(n).alias(f"_o_{n}") for n in names])
    joined = rows.join(before, list(KEY), "left")
    return joined.withColumns({n: F.coalesce(F.col(f"_o_{n}") + F.col(n), f"_o_{n}", n) for n in names}).drop(
        *[f"_o_{n}" for n in names]
    )


def running_ledger(legs: DataFrame, opening: DataFrame | None = None, numbered: bool = False) -> DataFrame:
    """Ledger rows with running counts, totals, average prices, held quantity and realized gain.

    ``opening`` holds ``STATE_COLS`` per account and coin from legs before all of ``legs``.

    Keeps ``leg_rank`` so later jobs can reuse the ledger order. ``numbered`` adds ``position``.
    ``legs`` are read several times.
    """

    def scan(rows: DataFrame, slices: Column | None) -> DataFrame:
        ledger = ledger_scan(rows, slices, opening)
        return number_ledger_rows(ledger, rows, slices) if numbered else ledger

    return scan_by_load(legs, "account_id", scan)


def ledger_scan(legs: DataFrame, slices: Column | None, opening: DataFrame | None = None) -> DataFrame:
    """The running ledger as one step of ``scan_by_load``."""
    sided = split_by_side(legs)
    totals = running_aggregates(
        sided,
        KEY,
        ORDER,
        {
            "n_buys": ("count", F.when(F.col("side") == "BUY", 1)),
            "n_sells": ("count", F.when(F.col("side") == "SELL", 1)),
            "cum_buy_qty": ("sum", F.col("buy_qty")),
            "cum_buy_amount": ("sum", F.col("buy_amount")),
            "cum_sell_qty": ("sum", F.col("sell_qty")),
            "cum_sell_amount": ("sum", F.col("sell_amount")),
        },
        slices,
    )
    stage1 = _with_opening(totals, opening, STATE_COLS[:-1]).withColumns(
        {
            "cum_buy_amount": F.coalesce(F.col("cum_buy_amount"), F.lit(0.0)),
            "cum_sell_qty": F.coalesce(F.col("cum_sell_qty"), F.lit(0.0)),
            "cum_sell_amount": F.coalesce(F.col("cum_sell_amount"), F.lit(0.0)),
        }
    )
    stage1 = with_averages(stage1)
    term = (F.col("sell_price") - F.col("avg_buy_price")) * F.col("sell_qty")
    stage2 = running_aggregates(stage1, KEY, ORDER, {"realized_pnl": ("sum", term)}, slices)
    stage2 = _with_opening(stage2, opening, STATE_COLS[-1:])
    return stage2.withColumn("realized_pnl", F.coalesce(F.col("realized_pnl"), F.lit(0.0)))


def number_ledger_rows(ledger: DataFrame, legs: DataFrame | None = None, slices: Column | None = None) -> DataFrame:
    """``position``: row number within the account by (ts, coin, leg_rank, seq), from 1.

    ``legs``, the rows that the ledger was computed from, are quicker to count than the ledger.
    """
    order = ["ts", "coin", "leg_rank", "seq"]
    return running_aggregates(ledger, ["account_id"], order, {"position": ("count", F.lit(1))}, slices, totals_of=legs)
