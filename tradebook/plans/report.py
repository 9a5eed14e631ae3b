"""The daily report: valued legs, running ledger, portfolio summaries and their publication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators.ledger import LEDGER_COLS, running_ledger, sorted_ledger
from tradebook.operators.legs import TRADE_COLS, build_legs, write_legs
from tradebook.operators.scan import tasks_for
from tradebook.operators.summary import (
    SUMMARY_COLS,
    attach_quotes,
    closing_positions,
    filter_dust,
    mark_to_market,
    portfolio_summary as summarize,
    rank_within_account,
)
from tradebook.plans.inputs import Inputs
from tradebook.session import run_dir
from tradebook.sinks.files import count_published, publish_table, write_table
from tradebook.sinks.versioned import VersionedTable
from tradebook.sources.orders import exclude_coins, executed_orders
from tradebook.sources.responses import latest_snapshot

VALUED_LEG_COLS = (
    "account_id", "seq", "leg_rank", "is_synthetic", "ts", "coin", "quote", "pair", "side", "qty", "usd_price", "usd_amount",
)
NON_DUST_COLS = tuple(c for c in SUMMARY_COLS if c != "cost_basis")
INTERIM_COLS = (
    "account_id", "coin", "rank", "unrealized_pnl", "unrealized_pct", "realized_pnl", "last_price", "change_24h_pct",
    "avg_buy_price", "avg_sell_price", "held_qty", "n_buys", "n_sells", "market_value",
)


def valued_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every real and synthetic coin movement of the current report, valued in USD."""
    return Inputs(spark, root).legs.select(*VALUED_LEG_COLS)


def save_report(spark: SparkSession, df: DataFrame, folder: str, name: str, order: list[str]) -> DataFrame:
    """Write a report table in ``order``, file after file, and return it; it replaces the one before when complete."""
    return VersionedTable(spark, f"{folder}/{name}").replace(df.orderBy(*order))


def save_ledger(spark: SparkSession, ledger: DataFrame, legs: DataFrame, folder: str, cols: Sequence[str] = ("*",)) -> DataFrame:
    """``save_report`` for ``cols`` of the running ledger of ``legs``, in the order of time and coin."""
    ordered = sorted_ledger(ledger, ["ts", "coin"], tasks_for(legs))
    return VersionedTable(spark, f"{folder}/ledger").replace(ordered.select(*cols))


def ledger_table(inputs: Inputs) -> DataFrame:
    return inputs.numbered_ledger.select(*LEDGER_COLS)


def transaction_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running position, average prices, counts and realized gain after every leg, written by date and coin."""
    folder = out_dir or run_dir(spark, "transaction_ledger")
    inputs = Inputs(spark, root)
    return save_ledger(spark, inputs.numbered_ledger, inputs.legs, folder, LEDGER_COLS)


def summary_table(inputs: Inputs) -> DataFrame:
    return summarize(inputs.ledger, inputs.market)


def portfolio_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Closing position per account and coin, marked to market, written in the order of each account's values."""
    folder = out_dir or run_dir(spark, "portfolio_summary")
    return save_report(spark, summary_table(Inputs(spark, root)), folder, "summary", ["account_id", "rank"])


def non_dust_summary(spark: SparkSession, root: str, min_value: float = 1.0) -> DataFrame:
    """Holdings worth at least ``min_value`` USD, ranked by value."""
    return filter_dust(summary_table(Inputs(spark, root)), min_value).select(*NON_DUST_COLS)


def interim_legs(inputs: Inputs) -> DataFrame:
    """Interim variant legs: any status with a fill, no manual trades or token rules,
    sell-only synthetic legs, OST and ONT dropped after the legs exist."""
    trades = exclude_coins(executed_orders(inputs.orders, "nonzero")).select(*TRADE_COLS)
    legs = build_legs(trades, inputs.rates, synthetic_side="sell")
    return write_legs(inputs.spark, legs.filter(~F.col("coin").isin("OST", "ONT")), "interim_legs")


def interim_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Interim report: listed USDT pairs only, ranked by unrealized gain. Writes its ledger and summary."""
    inputs = Inputs(spark, root)
    folder = out_dir or run_dir(spark, "interim_report")
    legs = interim_legs(inputs)
    ledger = save_ledger(spark, running_ledger(legs), legs, folder)
    closing = closing_positions(ledger, with_span=False)
    snapshot = latest_snapshot(inputs.newest_ticker)
    quoted = attach_quotes(closing, snapshot, "inner").drop("_quoted")
    summary = rank_within_account(mark_to_market(quoted), "unrealized_pnl").select(*INTERIM_COLS)
    return save_report(spark, summary, folder, "summary", ["account_id", "rank"])


def publish_daily_report(spark: SparkSession, root: str, report_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build and publish market, deposits, ledger, summary and summary_non_dust under a
    ``yyyyMMdd`` stamp; a rerun of the same day replaces only that day's tables.

    ``report_date`` defaults to the day of the latest saved ticker snapshot, so the
    result does not depend on the clock.
    """
    inputs = Inputs(spark, root)
    if report_date is None:
        stamp_col = F.date_format(F.max("fetched_at"), "yyyyMMdd")
        stamp = inputs.ticker.agg(stamp_col.alias("s")).first()["s"] or "19700101"
    else:
        stamp = report_date.replace("-", "")[:8]
    target = out_dir or run_dir(spark, "daily_report")
    by_rank = ["account_id", "rank"]
    market = publish_table(inputs.market, target, "market", stamp)
    deposits = publish_table(inputs.converted_deposits, target, "deposits", stamp)
    ledger = publish_table(ledger_table(inputs), target, "ledger", stamp, ["ts", "coin", "seq"])
    # The summaries are made from the tables published before, so that the ledger is computed once.
    summary = publish_table(summarize(ledger, market, order=["position"]), target, "summary", stamp, by_rank)
    non_dust = publish_table(filter_dust(summary).select(*NON_DUST_COLS), target, "summary_non_dust", stamp, by_rank)
    tables = {"market": market, "deposits": deposits, "ledger": ledger, "summary": summary, "summary_non_dust": non_dust}
    return count_published(tables, stamp)


def valued_trade_history(spark: SparkSession, root: str, formats=("parquet",), name: str = "valued_trade_history", out_dir: str | None = None) -> DataFrame:
    """Every dated current order valued in USD, written in the requested formats."""
    from tradebook.plans.history import valued_history

    inputs = Inputs(spark, root)
    history = valued_history(inputs.orders, inputs.rates)
    target = out_dir or run_dir(spark, "valued_trade_history")
    paths = write_table(history, target, name, formats)
    return spark.read.parquet(paths["parquet"]) if "parquet" in paths else history
