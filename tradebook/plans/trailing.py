"""The trailing report variant on 360-day windows, and rolling USD volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators.legs import TRADE_COLS, build_legs
from tradebook.operators.rolling import trailing_aggregates
from tradebook.operators.scan import running_last, scan_by_load
from tradebook.operators.summary import attach_quotes
from tradebook.plans.inputs import Inputs
from tradebook.plans.report import save_report
from tradebook.session import materialize, run_dir
from tradebook.sources.orders import exclude_coins, executed_orders
from tradebook.sources.responses import latest_snapshot

#: The report looks back 360 days.
YEAR = timedelta(days=360)

TRAILING_COLS = (
    "account_id", "seq", "is_synthetic", "ts", "pair", "side", "coin", "qty", "price", "quote", "usd_price", "usd_amount",
    "roll_buy_price", "roll_buy_qty", "first_buy_ts", "last_buy_ts",
    "roll_sell_price", "roll_sell_qty", "first_sell_ts", "last_sell_ts",
)
FILLED_COLS = tuple(c for c in TRAILING_COLS if c not in ("account_id", "seq", "is_synthetic", "ts"))
REPORT_COLS = (
    "account_id", "coin", "balance", "invested", "gross_value", "last_price", "change_24h_pct",
    "roll_buy_price", "roll_buy_qty", "usd_bought", "first_buy_ts", "last_buy_ts",
    "roll_sell_price", "roll_sell_qty", "usd_sold", "first_sell_ts", "last_sell_ts",
)


def trailing_legs(inputs: Inputs) -> DataFrame:
    """Legs of the trailing variant: orders with a fill (any status), no manual trades or
    token rules, unpriced SELL legs for the quote asset; leg classes ordered
    USD-quoted, synthetic, cross-quoted at equal times."""
    trades = exclude_coins(executed_orders(inputs.orders, "nonzero")).select(*TRADE_COLS)
    legs = build_legs(
        trades, inputs.rates, synthetic_side="sell", price_synthetic=False, rank_real_cross=2, rank_synthetic=1
    )
    return materialize(inputs.spark, legs, "trailing_legs")


def trailing_ledger_rows(legs: DataFrame, duration: timedelta = YEAR) -> DataFrame:
    """Per leg, trailing same-side statistics, then every column carried forward."""
    return scan_by_load(legs, "account_id", lambda rows, slices: _trailing_scan(rows, slices, duration))


def _trailing_scan(legs: DataFrame, slices: Column | None, duration: timedelta) -> DataFrame:
    stats = trailing_aggregates(
        legs,
        ["account_id", "coin", "side"],
        "ts",
        ["leg_rank", "seq"],
        duration,
        {
            "_amt": ("sum", F.col("usd_amount")),
            "_qty": ("sum", F.col("qty")),
            "_first": ("min", F.col("ts")),
            "_last": ("max", F.col("ts")),
        },
        sliced=slices is not None,
    )
    price = F.try_divide(F.col("_amt"), F.col("_qty"))
    buy = F.col("side") == "BUY"
    sell = F.col("side") == "SELL"
    sided = stats.select(
        "account_id", "seq", "is_synthetic", "ts", "pair", "side", "coin", "qty", "price", "quote", "usd_price",
        "usd_amount", "leg_rank",
        F.when(buy, price).alias("roll_buy_price"),
        F.when(buy, F.col("_qty")).alias("roll_buy_qty"),
        F.when(buy, F.col("_first")).alias("first_buy_ts"),
        F.when(buy, F.col("_last")).alias("last_buy_ts"),
        F.when(sell, price).alias("roll_sell_price"),
        F.when(sell, F.col("_qty")).alias("roll_sell_qty"),
        F.when(sell, F.col("_first")).alias("first_sell_ts"),
        F.when(sell, F.col("_last")).alias("last_sell_ts"),
        F.when(buy, F.lit(0)).otherwise(F.lit(1)).alias("side_rank"),
    )
    order = ["ts", "side_rank", "leg_rank", "seq"]
    return running_last(sided, ["account_id", "coin"], order, list(FILLED_COLS), slices)


def trailing_ledger(spark: SparkSession, root: str, duration: timedelta = YEAR) -> DataFrame:
    inputs = Inputs(spark, root)
    return trailing_ledger_rows(trailing_legs(inputs), duration).select(*TRAILING_COLS)


def trailing_report(
    spark: SparkSession, root: str, duration: timedelta = YEAR, out_dir: str | None = None
) -> DataFrame:
    """Last trailing row per account and coin with a listed USDT pair, with balance,
    invested amount and gross value (gross purchases times the last price). Writes the ledger and the report."""
    inputs = Inputs(spark, root)
    folder = out_dir or run_dir(spark, "trailing_report")
    rows = save_report(spark, trailing_ledger_rows(trailing_legs(inputs), duration), folder, "ledger", ["ts", "coin"])
    roll_cols = [c for c in REPORT_COLS if c.startswith(("roll_", "first_", "last_")) and c != "last_price"]
    last = rows.groupBy("account_id", "coin").agg(
        F.max_by(F.struct(*roll_cols), F.struct("ts", "side_rank", "leg_rank", "seq")).alias("l")
    ).select("account_id", "coin", "l.*")
    quoted = attach_quotes(last, latest_snapshot(inputs.newest_ticker), "inner").drop("_quoted")
    balance = F.when(F.col("roll_sell_qty").isNotNull(), F.col("roll_buy_qty") - F.col("roll_sell_qty")).otherwise(
        F.col("roll_buy_qty")
    )
    bought = F.col("roll_buy_price") * F.col("roll_buy_qty")
    out = quoted.withColumns(
        {
            "balance": balance,
            "usd_bought": bought,
            "invested": bought,
            "usd_sold": F.col("roll_sell_price") * F.col("roll_sell_qty"),
            "gross_value": F.col("roll_buy_qty") * F.col("last_price"),
        }
    )
    return save_report(spark, out.select(*REPORT_COLS), folder, "report", ["account_id", "coin"])


def rolling_usd_volume_360d(spark: SparkSession, root: str, duration: timedelta = YEAR) -> DataFrame:
    """Trailing sum, min and max of leg USD amounts per account and coin."""
    kinds = {f"usd_amount_roll_{kind}": (kind, F.col("usd_amount")) for kind in ("sum", "min", "max")}

    def scan(legs: DataFrame, slices: Column | None) -> DataFrame:
        order = ["leg_rank", "seq"]
        return trailing_aggregates(legs, ["account_id", "coin"], "ts", order, duration, kinds, sliced=slices is not None)

    return scan_by_load(Inputs(spark, root).legs, "account_id", scan).select(
        "account_id", "seq", "is_synthetic", "ts", "coin", "usd_amount_roll_sum", "usd_amount_roll_min", "usd_amount_roll_max"
    )
