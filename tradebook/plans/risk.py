"""How far accounts fell behind their best day, and what one more bad day could cost them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.plans.inputs import Inputs
from tradebook.plans.report import summary_table
from tradebook.session import gather


def pair_closes(tickers: DataFrame) -> DataFrame:
    """The last price above 0 of every pair and day."""
    last = F.max_by("last_price", F.struct("snapshot_at", "snapshot_id")).alias("close")
    return tickers.filter("last_price > 0").groupBy("pair", F.to_date("snapshot_at").alias("day")).agg(last)


def daily_prices(closes: DataFrame) -> DataFrame:
    """Per pair its first day and its price on every day from then to its last close, gaps filled by the close before."""
    following = F.lead("day").over(Window.partitionBy("pair").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), "day")
    prices = F.flatten(F.sort_array(F.collect_list(F.struct("day", "prices")))["prices"]).alias("prices")
    return (
        closes.withColumn("prices", F.array_repeat("close", F.date_diff(until, "day") + 1))
        .groupBy("pair")
        .agg(F.min("day").alias("first_day"), prices)
    )


def daily_gains(ledger: DataFrame, tickers: DataFrame) -> DataFrame:
    """``gain`` of each account, realized or not, at the end of every day since the day before its first trade.

    A coin without a price on the market counts at the price of the account's last valued trade in it.
    """
    order, price = F.struct("ts", "leg_rank", "seq"), F.coalesce("buy_price", "sell_price")
    states = ledger.groupBy("account_id", "coin", F.to_date("ts").alias("day")).agg(
        F.max_by(F.struct("realized_pnl", "held_qty", "avg_buy_price"), order).alias("state"),
        F.max_by(price, F.when(price.isNotNull(), order)).alias("traded_at"),
    )
    by_day = Window.partitionBy("account_id", "coin").orderBy("day")
    last_day = ledger.agg(F.max(F.to_date("ts")).alias("traded")).crossJoin(
        tickers.agg(F.max(F.to_date("snapshot_at")).alias("listed"))
    )
    # An account's days, far more than its trades, are then made and summed up where its trades are.
    spans = (
        gather(states.filter("day IS NOT NULL"), "account_id")
        .withColumns({"traded_at": F.last("traded_at", ignorenulls=True).over(by_day), "next_day": F.lead("day").over(by_day)})
        .crossJoin(F.broadcast(last_day.select(F.greatest("traded", "listed").alias("last_day"))))
        .withColumn("until", F.coalesce(F.date_sub("next_day", 1), "last_day"))
        .withColumn("pair", F.concat("coin", F.lit("USDT")))
        .join(F.broadcast(daily_prices(pair_closes(tickers))), "pair", "left")
    )

    def gain_on(day):
        place = F.least(F.date_diff(day, F.col("first_day")), F.size("prices") - 1)
        open_gain = F.col("state.held_qty") * (F.coalesce(F.get("prices", place), "traded_at") - F.col("state.avg_buy_price"))
        return F.struct(day.alias("day"), (F.col("state.realized_pnl") + F.coalesce(open_gain, F.lit(0.0))).alias("gain"))

    # The day before a span adds nothing, but gives every account a day without gain to start from.
    before = F.array(F.struct(F.date_sub("day", 1).alias("day"), F.lit(0.0).alias("gain")))
    gains = F.concat(before, F.transform(F.sequence("day", "until"), gain_on))
    return spans.select("account_id", F.inline(gains)).groupBy("account_id", "day").agg(F.sum("gain").alias("gain"))


def account_gain_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """The deepest fall of each account's total gain from an earlier peak, and the day that made up for it.

    Gains are compared in whole cents. An account that never fell has 0 and no days.
    """
    inputs = Inputs(spark, root)
    gains = daily_gains(inputs.ledger, inputs.raw("daily_tickers"))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every day on which the gain is the highest so far starts an episode, which lasts until the next such day.
    episodes = (
        gains.withColumn("gain", F.col("gain").cast("decimal(38,2)"))
        .withColumn("peak_gain", F.max("gain").over(so_far))
        .withColumn("peak_day", F.max(F.when(F.col("gain") == F.col("peak_gain"), F.col("day"))).over(so_far))
        .groupBy("account_id", "peak_day", "peak_gain")
        .agg(F.min(F.struct("gain", "day")).alias("low"))
        .withColumn("recovered_day", F.lead("peak_day").over(Window.partitionBy("account_id").orderBy("peak_day")))
    )
    change = (F.col("low.gain") - F.col("peak_gain")).alias("change")
    deepest = F.min(F.struct(change, "low.day", "peak_day", "peak_gain", "recovered_day")).alias("worst")
    fell = F.col("worst.change") < 0
    return episodes.groupBy("account_id").agg(deepest).select(
        "account_id",
        F.abs("worst.change").cast("double").alias("max_drawdown"),
        F.when(fell, F.col("worst.peak_day")).alias("peak_day"),
        F.when(fell, F.col("worst.peak_gain").cast("double")).alias("peak_gain"),
        F.when(fell, F.col("worst.day")).alias("trough_day"),
        F.when(fell, F.col("worst.recovered_day")).alias("recovered_day"),
    )


def account_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each account would lose on its present holdings if a past day's price moves came again.

    ``var_95`` is exceeded on one day in twenty, ``expected_shortfall`` is the mean loss of those days.
    A coin without a close on the day or the one before doesn't move.
    """
    inputs = Inputs(spark, root)
    by_day = Window.partitionBy("pair").orderBy("day")
    moves = (
        pair_closes(inputs.raw("daily_tickers"))
        .withColumns({"close_before": F.lag("close").over(by_day), "day_before": F.lag("day").over(by_day)})
        .filter(F.date_diff("day", "day_before") == 1)
        .select("pair", "day", (F.col("close") / F.col("close_before") - 1).alias("move"))
    )
    scenarios = moves.select("day").distinct()
    # Every pair has every scenario, also those in which it doesn't move.
    moves_of = (
        moves.select("pair").distinct().crossJoin(F.broadcast(scenarios)).join(moves, ["pair", "day"], "left")
        .groupBy("pair").agg(F.collect_list(F.struct("day", F.coalesce("move", F.lit(0.0)).alias("move"))).alias("moves"))
    )
    still = scenarios.agg(F.collect_list(F.struct("day", F.lit(0.0).alias("move"))).alias("still"))
    # An account's losses, far more than its holdings, are then made and summed up where its holdings are.
    holdings = (
        gather(summary_table(inputs).filter("market_value > 0").select("account_id", "coin", "market_value"), "account_id")
        .withColumn("pair", F.concat("coin", F.lit("USDT")))
        .join(F.broadcast(moves_of), "pair", "left")
    )
    values = holdings.groupBy("account_id").agg(
        F.sum("market_value").alias("total_value"),
        F.sum(F.when(F.col("moves").isNull(), F.col("market_value")).otherwise(0.0)).alias("unmodelled_value"),
    )
    loss = (-F.col("market_value") * F.col("scenario.move")).alias("loss")
    losses = (
        holdings.crossJoin(F.broadcast(still))
        .select("account_id", "market_value", F.explode(F.coalesce("moves", "still")).alias("scenario"))
        .select("account_id", "scenario.day", loss)
        .groupBy("account_id", "day")
        .agg(F.sum("loss").alias("loss"))
    )
    # One entry a day, the least gain first.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("loss")).alias("gain"), "day"))).alias("ranked")
    tail = F.slice("ranked", 1, F.ceil(F.size("ranked") / 20).cast("int"))
    worst = losses.groupBy("account_id").agg(ranked).select(
        "account_id",
        (0 - F.element_at(tail, -1)["gain"]).alias("var_95"),
        (F.aggregate(tail, F.lit(0.0), lambda total, s: total - s["gain"]) / F.size(tail)).alias("expected_shortfall"),
        (0 - F.col("ranked")[0]["gain"]).alias("worst_loss"),
        F.col("ranked")[0]["day"].alias("worst_day"),
    )
    return values.join(worst, "account_id", "left")
