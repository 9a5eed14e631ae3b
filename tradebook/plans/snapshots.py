"""Portfolio value at month-end ticker snapshots, and incremental ledger refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.functions import month_start
from tradebook.plans.inputs import Inputs
from tradebook.session import materialize, run_dir
from tradebook.sinks.bucketed import BucketedTable, account_order_bucket
from tradebook.sinks.tables import read_if_written
from tradebook.sources.orders import CURRENT_COLS, latest_versions, order_versions

REFRESH_COLS = (
    "account_id", "seq", "is_synthetic", "position", "ts", "coin", "side", "held_qty", "avg_buy_price", "realized_pnl",
)


def month_end_snapshots(ticker: DataFrame) -> DataFrame:
    """(month, snapshot_at, response_id): the latest ticker response of each month."""
    best = F.max(F.struct("fetched_at", "response_id")).alias("b")
    return (
        ticker.select("response_id", "fetched_at")
        .groupBy(month_start("fetched_at").alias("month"))
        .agg(best)
        .select("month", F.col("b.fetched_at").alias("snapshot_at"), F.col("b.response_id").alias("response_id"))
    )


def portfolio_value_at_snapshots(ledger: DataFrame, ticker: DataFrame) -> DataFrame:
    """Each account's portfolio value at every month-end snapshot after its first leg.

    The snapshot list has one entry per month, so it travels as one sorted array in a
    single broadcast row. Each leg is mapped to the first snapshot at or after it, the
    last leg per (account, coin, snapshot) carries the position, and positions are
    carried forward to later snapshots over one row per key and snapshot.
    """
    snaps = month_end_snapshots(ticker)
    arr = F.broadcast(
        snaps.agg(F.array_sort(F.collect_list(F.struct("snapshot_at", "month", "response_id"))).alias("_snaps"))
    )
    with_idx = ledger.crossJoin(arr).withColumn(
        "_i", F.size(F.filter("_snaps", lambda s: s["snapshot_at"] < F.col("ts")))
    ).withColumn("_n", F.size("_snaps"))
    last = (
        with_idx.filter(F.col("_i") < F.col("_n"))
        .groupBy("account_id", "coin", "_i")
        .agg(F.max_by("held_qty", F.struct("ts", "leg_rank", "seq")).alias("held_qty"), F.first("_n").alias("_n"))
    )
    w = Window.partitionBy("account_id", "coin").orderBy("_i")
    spans = last.withColumn("_next", F.coalesce(F.lead("_i").over(w), F.col("_n")))
    expanded = spans.select(
        "account_id", "coin", "held_qty", F.explode(F.sequence(F.col("_i"), F.col("_next") - 1)).alias("_j")
    ).crossJoin(arr)
    expanded = expanded.withColumn("_s", F.element_at("_snaps", F.col("_j") + 1)).select(
        "account_id",
        "coin",
        "held_qty",
        F.col("_s.month").alias("month"),
        F.col("_s.snapshot_at").alias("snapshot_at"),
        F.col("_s.response_id").alias("response_id"),
    )
    prices = ticker.join(F.broadcast(snaps.select("response_id")), "response_id", "left_semi").select(
        "response_id", F.col("pair").alias("_pair"), "last_price"
    )
    valued = expanded.join(
        prices,
        (expanded["response_id"] == prices["response_id"]) & (F.concat(F.col("coin"), F.lit("USDT")) == F.col("_pair")),
        "left",
    ).select("account_id", "month", "snapshot_at", (F.col("held_qty") * F.col("last_price")).alias("_term"))
    return valued.groupBy("account_id", "month", "snapshot_at").agg(
        F.sum("_term").alias("portfolio_value"),
        F.count("_term").alias("n_priced"),
        (F.count(F.lit(1)) - F.count("_term")).alias("n_unpriced"),
    )


def monthly_portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return portfolio_value_at_snapshots(inputs.ledger, inputs.ticker)


# Incremental refresh -------------------------------------------------------------

def _ledger_rows(inputs: Inputs) -> DataFrame:
    return inputs.numbered_ledger.select(*REFRESH_COLS)


def _commit(spark: SparkSession, store: str, version: int, ledger: DataFrame, mark) -> None:
    """Write ledger version ``version``, then record it in the marks table.

    The marks row is appended last, so a run stopped before it leaves the previous
    version current and a rerun simply rewrites the unfinished version.
    """
    path = f"{store}/ledger/v={version:06d}"
    ledger.write.mode("overwrite").option("compression", "zstd").parquet(path)
    row = spark.range(1).select(
        F.lit(version).alias("version"), F.lit(str(mark)).cast("timestamp_ntz").alias("mark"), F.lit(path).alias("path")
    )
    row.write.mode("append").parquet(f"{store}/marks")


def current_version(spark: SparkSession, store: str):
    """(version, mark, path) of the latest committed ledger, or None."""
    marks = read_if_written(spark, f"{store}/marks")
    return None if marks is None else marks.orderBy(F.col("version").desc()).first()


def _merged_orders(spark: SparkSession, store: str, exports: DataFrame) -> DataFrame:
    """The store's current orders after merging rows of ``exports``."""
    orders = BucketedTable(spark, f"{store}/orders", account_order_bucket(16, spread=1), gather=False)
    batch = order_versions(exports)  # the merge picks the latest ones
    orders.merge(orders.next_batch(), batch, latest_versions)
    stored = orders.read()
    return (batch if stored is None else stored).select(*CURRENT_COLS)


def load_ledger_store(spark: SparkSession, root: str, store: str, exported_until: str | None = None) -> None:
    """Full build of the stored orders and ledger from exports made up to ``exported_until``."""
    exports = Inputs(spark, root, exported_until=exported_until).raw("order_history")
    mark = exported_until or exports.agg(F.max("exported_at")).first()[0]
    orders = _merged_orders(spark, store, exports)
    _commit(spark, store, 1, _ledger_rows(Inputs(spark, root, orders=orders)), mark)


def refresh_ledger_store(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Replace the stored ledger rows of accounts that received export rows after the
    stored mark with their recomputed ledger; other accounts' rows are kept as stored.
    Returns the new current ledger and advances the mark to the newest export seen.

    Of the exports only the newer rows are read; older orders come from the store. Merging rows
    again, after a stop, changes nothing."""
    state = current_version(spark, store)
    if state is None:
        load_ledger_store(spark, root, store)
        return spark.read.parquet(current_version(spark, store)["path"])
    exports = Inputs(spark, root).raw("order_history")
    newer = exports.filter(F.col("exported_at") > F.lit(str(state["mark"])).cast("timestamp_ntz"))
    new_mark = newer.agg(F.max("exported_at")).first()[0]
    if new_mark is None:
        return spark.read.parquet(state["path"])
    touched = materialize(spark, newer.select("account_id").distinct(), "touched_accounts")
    orders = _merged_orders(spark, store, newer)
    stored = spark.read.parquet(state["path"])
    kept = stored.join(touched, "account_id", "left_anti")
    recomputed = _ledger_rows(Inputs(spark, root, accounts=touched, orders=orders))
    _commit(spark, store, state["version"] + 1, kept.unionByName(recomputed), new_mark)
    return spark.read.parquet(current_version(spark, store)["path"])


def incremental_ledger_refresh(spark: SparkSession, root: str, since: str = "2021-10-01 00:00:00") -> DataFrame:
    """Start from the ledger as of the ``since`` mark, then refresh it with newer exports."""
    store = run_dir(spark, "ledger_store")
    load_ledger_store(spark, root, store, exported_until=since)
    return refresh_ledger_store(spark, root, store)
