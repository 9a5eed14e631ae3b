"""Other ways to count gains than the report's average of all buys: by lots, for taxes, after fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions import epoch_seconds
from tradebook.operators.ledger import KEY, ORDER, ledger_scan
from tradebook.operators.lots import match_lots
from tradebook.operators.scan import running_aggregates, scan_by_load
from tradebook.plans.inputs import Inputs
from tradebook.session import materialize

FEE_LEDGER_COLS = (
    "account_id", "seq", "leg_rank", "coin", "ts", "side", "qty", "cum_fee_qty", "avg_buy_price", "held_qty", "realized_pnl",
)


def account_cost_basis_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Realized gain and remaining cost by lots, oldest first, beside the gain from the average of all buys.

    A piece whose purchase or sale has no price gains nothing, and one held without a price costs
    nothing. Sales that no lot covers only count in ``unmatched_sell_qty``.
    """
    inputs = Inputs(spark, root)
    pieces = match_lots(spark, inputs.legs).withColumn("q", F.col("qty").cast("double"))
    gain = (F.col("sale.usd_price") - F.col("lot.usd_price")) * F.col("q")
    by_lots = pieces.groupBy(*KEY).agg(
        F.sum(gain).alias("gain"),
        F.sum(F.when(F.col("sale").isNull(), F.col("q") * F.col("lot.usd_price"))).alias("cost"),
        F.sum(F.when(F.col("lot").isNull(), F.col("qty"))).cast("double").alias("unmatched"),
    )
    by_average = inputs.ledger.groupBy(*KEY).agg(F.max_by("realized_pnl", F.struct(*ORDER)).alias("average"))

    def rounded(name: str, places: int, alias: str):
        return F.round(F.coalesce(F.col(name), F.lit(0.0)), places).alias(alias)

    return by_average.join(by_lots, list(KEY), "left").select(
        *KEY,
        rounded("gain", 6, "fifo_realized_pnl"),
        F.round("average", 6).alias("average_realized_pnl"),
        rounded("cost", 6, "fifo_cost_basis"),
        rounded("unmatched", 8, "unmatched_sell_qty"),
    )


def capital_gains_report(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the purchases it used up, oldest first, for a tax return.

    Quantities are rounded to 8 decimal places beforehand. What was sold without an open lot comes last
    of a sale's parts, without purchase date, cost and gain.
    """
    legs = Inputs(spark, root).legs.withColumn("qty", F.col("qty").cast("decimal(30,8)"))
    quantity = F.col("qty").cast("double")
    proceeds, cost = quantity * F.col("sale.usd_price"), quantity * F.col("lot.usd_price")
    held_seconds = epoch_seconds("sale.ts") - epoch_seconds("lot.ts")
    return (
        match_lots(spark, legs)
        .filter("sale IS NOT NULL")
        .select(
            *KEY,
            F.col("sale.seq").alias("sell_seq"),
            F.col("sale.is_synthetic").alias("is_synthetic"),
            "part",
            F.col("sale.ts").alias("sold_ts"),
            F.col("lot.ts").alias("acquired_ts"),
            F.floor(held_seconds / 86_400).alias("held_days"),
            quantity.alias("qty"),
            proceeds.alias("proceeds_usd"),
            cost.alias("cost_usd"),
            (proceeds - cost).alias("gain_usd"),
        )
    )


def fee_legs(inputs: Inputs) -> DataFrame:
    """One row per exported order and fee coin, dated like the order, in today's coins."""
    rules = inputs.rules.select(F.col("old_coin").alias("fee_coin"), "new_coin", "ratio")
    fees = (
        inputs.raw("trade_fees")
        .dropDuplicates(["fill_id"])
        .join(rules, "fee_coin", "left")
        .groupBy(F.col("order_id").alias("seq"), F.coalesce("new_coin", "fee_coin").alias("coin"))
        .agg(F.sum(F.col("fee") / F.coalesce("ratio", F.lit(1.0))).alias("qty"))
    )
    exported = inputs.orders.select("account_id", "seq")
    orders = inputs.legs.filter("NOT is_synthetic").select("account_id", "seq", "ts").join(exported, ["account_id", "seq"], "left_semi")
    return fees.join(orders, "seq").withColumns({"side": F.lit("FEE"), "leg_rank": F.lit(3), "is_synthetic": F.lit(False)})


def fee_adjusted_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The running ledger with fees taken out of the coin that paid them and out of the realized gain.

    A fee costs what the coin cost on average when it was paid, and its amount if paid in dollars. Fees
    don't change the average; before a coin's first buy a fee has no cost.
    """
    inputs = Inputs(spark, root)
    legs = inputs.legs.unionByName(materialize(spark, fee_legs(inputs), "fee_legs"), allowMissingColumns=True)
    fee = F.when(F.col("side") == "FEE", F.col("qty"))
    unit_cost = F.when(F.col("coin").isin("USDT", "USD"), F.lit(1.0)).otherwise(F.col("avg_buy_price"))
    sums = {"cum_fee_qty": ("sum", fee), "fee_cost": ("sum", fee * unit_cost)}

    def scan(rows: DataFrame, slices: Column | None) -> DataFrame:
        return running_aggregates(ledger_scan(rows, slices), KEY, ORDER, sums, slices)

    paid = F.coalesce("cum_fee_qty", F.lit(0.0))
    return scan_by_load(legs, "account_id", scan).withColumns(
        {
            "cum_fee_qty": paid,
            "held_qty": F.col("held_qty") - paid,
            "realized_pnl": F.col("realized_pnl") - F.coalesce("fee_cost", F.lit(0.0)),
        }
    ).select(*FEE_LEDGER_COLS)
