"""Positions that are kept with their history, so that a late trade recomputes only what follows it.

For every account and coin the running state is stored as of the end of each period in which it
traded. A change at some time leaves the earlier periods alone: the ledger goes on from the last
state before the changed period, over the trades from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.operators.ledger import KEY, ORDER, STATE_COLS, running_ledger
from tradebook.operators.legs import build_legs
from tradebook.operators.scan import time_slice
from tradebook.plans.inputs import Inputs
from tradebook.session import materialize
from tradebook.sinks.bucketed import BucketedTable
from tradebook.sources.orders import executed_orders

PERIOD_SECONDS = 28 * 86_400
#: A period before all others, from which an account is computed for the first time.
FIRST_PERIOD = -(1 << 40)
POSITION_COLS = (
    "account_id", "coin", "held_qty", "cum_buy_qty", "cum_sell_qty", "avg_buy_price", "avg_sell_price",
    "realized_pnl", "n_buys", "n_sells",
)
_TRADE = ("account_id", "seq", "ts", "pair", "side", "qty", "price", "filled", "total", "coin", "quote")


def period_of(ts: str | Column) -> Column:
    return time_slice(ts, PERIOD_SECONDS)


def changed_since(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per account the first period in which trades differ between two states of some orders."""
    old, new = (executed_orders(orders, "filled").select(*_TRADE) for orders in (before, after))
    changed = new.subtract(old).unionByName(old.subtract(new))
    # The leg in the quote asset stands one second before its trade.
    first = period_of(F.col("ts") - F.expr("INTERVAL 1 SECOND"))
    return changed.groupBy("account_id").agg(F.min(first).alias("start"))


def period_ends(inputs: Inputs, starts: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """The state of every account and coin at the end of each period from the account's ``start`` on."""
    reached = period_of("ts") >= F.col("start")
    trades = inputs.report_trades.join(starts, "account_id").filter(reached).drop("start")
    legs = build_legs(trades, inputs.rates).join(starts, "account_id").filter(reached).drop("start")
    ledger = running_ledger(materialize(inputs.spark, legs, "legs"), opening)
    state = F.max_by(F.struct(*STATE_COLS), F.struct(*ORDER)).alias("state")
    return ledger.groupBy(*KEY, period_of("ts").alias("period")).agg(state).select(*KEY, "period", "state.*")


def closing_positions(states: DataFrame) -> DataFrame:
    """The position after the last period of each account and coin."""
    last = states.groupBy(*KEY).agg(F.max_by(F.struct(*STATE_COLS), "period").alias("state")).select(*KEY, "state.*")
    return last.withColumns(
        {
            "held_qty": F.col("cum_buy_qty") - F.col("cum_sell_qty"),
            "avg_buy_price": F.try_divide("cum_buy_amount", "cum_buy_qty"),
            "avg_sell_price": F.try_divide("cum_sell_amount", "cum_sell_qty"),
        }
    ).select(*POSITION_COLS)


def _replace_from_start(rows: DataFrame) -> DataFrame:
    """Stored states before an account's new ``start``, and the new ones; stored rows have no ``start``."""
    start = F.min("start").over(Window.partitionBy("account_id"))
    kept = F.col("_start").isNull() | F.col("start").isNotNull() | (F.col("coin").isNotNull() & (F.col("period") < F.col("_start")))
    return rows.withColumn("_start", start).filter(kept).drop("_start").withColumn("start", F.lit(None).cast("long"))


class PositionHistory:
    """A stored table of period ends; an account that was computed has a row without coin as well."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.table = BucketedTable(spark, path, lambda: F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int"))

    def states(self) -> DataFrame | None:
        stored = self.table.read()
        return None if stored is None else stored.filter("coin IS NOT NULL")

    def update(self, batch_id: int, inputs: Inputs, changed: DataFrame, seen: DataFrame) -> None:
        """Recompute accounts from their ``changed`` period on, and those of ``seen`` that are new as a whole.

        ``inputs`` must give the trades as they are now. Repeating a batch changes nothing.
        """
        stored = self.table.read()
        new = seen.select("account_id").distinct()
        if stored is not None:
            new = new.join(stored.select("account_id").distinct(), "account_id", "left_anti")
        starts = changed.unionByName(new.withColumn("start", F.lit(FIRST_PERIOD).cast("long")))
        starts = materialize(self.spark, starts.groupBy("account_id").agg(F.min("start").alias("start")), "starts")
        opening = None
        if stored is not None:
            earlier = stored.join(starts.withColumnRenamed("start", "_start"), "account_id").filter(
                F.col("coin").isNotNull() & (F.col("period") < F.col("_start"))
            )
            opening = earlier.groupBy(*KEY).agg(F.max_by(F.struct(*STATE_COLS), "period").alias("state")).select(*KEY, "state.*")
        states = period_ends(inputs, starts, opening).join(starts, "account_id")
        rows = materialize(self.spark, states.unionByName(starts, allowMissingColumns=True), "period_ends")
        self.table.merge(batch_id, rows, _replace_from_start)
