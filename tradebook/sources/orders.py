"""Order-history export rows: typing, quarantine, and the current version of each order.

Exports repeat orders: a file can be loaded twice (identical rows) and an order comes
back in later exports with a new status. The current order table keeps, per order id,
the version with the greatest (exported_at, source_file, row_number). Taking a maximum
is associative, commutative and idempotent, so merging exports in any order or
grouping, or merging one twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions import parse_decimal, parse_ts, split_pair

# Version order of an order's rows: later export wins.
VERSION_COLS = ("exported_at", "source_file", "row_number")

TYPED_COLS = (
    "source_file",
    "row_number",
    "account_id",
    "seq",
    "exported_at",
    "ts",
    "pair",
    "side",
    "qty",
    "price",
    "limit_price",
    "filled",
    "total",
    "status",
    "coin",
    "quote",
)

CURRENT_COLS = (
    "seq",
    "account_id",
    "source_file",
    "exported_at",
    "ts",
    "pair",
    "side",
    "qty",
    "price",
    "filled",
    "total",
    "status",
    "coin",
    "quote",
)


def type_order_rows(raw: DataFrame) -> DataFrame:
    """Typed columns for raw export rows. Unreadable dates and numbers become null.

    ``qty`` is the ordered amount, ``price`` the average fill price, ``seq`` the order id.
    """
    return with_split_pair(type_order_texts(raw))


def type_order_texts(raw: DataFrame) -> DataFrame:
    """``type_order_rows`` without the coin and quote, which follow from the pair."""
    return raw.select(
        "source_file",
        "row_number",
        "account_id",
        F.col("order_id").alias("seq"),
        "exported_at",
        parse_ts("date_utc").alias("ts"),
        "pair",
        "side",
        parse_decimal("order_amount").alias("qty"),
        parse_decimal("avg_trading_price").alias("price"),
        parse_decimal("order_price").alias("limit_price"),
        parse_decimal("filled").alias("filled"),
        parse_decimal("total").alias("total"),
        "status",
    )


def with_split_pair(typed: DataFrame) -> DataFrame:
    coin, quote = split_pair("pair")
    return typed.select("*", coin.alias("coin"), quote.alias("quote"))


def distinct_export_rows(raw: DataFrame) -> DataFrame:
    """One row per (source_file, row_number); rows sharing that key are copies."""
    return raw.dropDuplicates(["source_file", "row_number"])


def split_valid_rows(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): a row is valid when its date and its pair could be read."""
    reason = F.concat_ws(
        ",",
        F.when(F.col("ts").isNull(), F.lit("unreadable_date")),
        F.when(F.col("coin").isNull(), F.lit("unknown_pair")),
    )
    valid = typed.filter(F.col("ts").isNotNull() & F.col("coin").isNotNull())
    quarantine = typed.filter(F.col("ts").isNull() | F.col("coin").isNull()).withColumn("reason", reason)
    return valid, quarantine


def ingest_order_exports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid export rows (all statuses) and the quarantined rest with a reason."""
    typed = type_order_rows(distinct_export_rows(raw))
    valid, quarantine = split_valid_rows(typed)
    return valid.select(*TYPED_COLS), quarantine


def latest_versions(typed: DataFrame) -> DataFrame:
    """Per order id, the typed row with the greatest (exported_at, source_file, row_number).

    A row number over each order's rows: after a shuffle on the order id (as in
    ``current_orders_with_version``) it needs no further exchange, and every partition
    holds only a handful of rows per order.
    """
    w = Window.partitionBy("seq").orderBy(*[F.col(c).desc() for c in VERSION_COLS])
    return typed.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def order_versions(raw: DataFrame) -> DataFrame:
    """Every export row as a version of its order, with what ``latest_versions`` needs."""
    return type_order_rows(raw).select(*CURRENT_COLS, "row_number")


def current_orders_with_version(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Current orders, keeping ``row_number`` so the table can absorb later exports.

    Repeats are few, so a map-side partial aggregate would not shrink the data: the rows
    are hash-partitioned by order id (the one shuffle the merge needs), and the version
    pick runs after it, with no second exchange. Dates and numbers are parsed before,
    because they take a third less room than their texts; the pair is split afterwards.
    ``tasks`` that follow the number of rows can sort them in memory.
    """
    versions = with_split_pair(type_order_texts(raw).repartition(*([tasks] if tasks else []), "seq"))
    return latest_versions(versions).select(*CURRENT_COLS, "row_number")


def current_orders(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """The current order table: one row per order id, latest export wins.

    Rows whose date or pair cannot be read are kept here; later jobs filter them.
    """
    return current_orders_with_version(raw, tasks).select(*CURRENT_COLS)


def merge_order_batch(current: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Merge one batch of raw export rows into a stored current-order table.

    ``current`` must carry ``row_number`` (see ``current_orders_with_version``).
    """
    versions = current.select(*CURRENT_COLS, "row_number").unionByName(order_versions(batch_raw))
    return latest_versions(versions).select(*CURRENT_COLS, "row_number")


def executed_orders(orders: DataFrame, level: str = "filled") -> DataFrame:
    """Orders that count as trades.

    ``dated``: date known. ``nonzero``: also ``filled`` is not 0 (null passes).
    ``filled``: also status ``Filled``.
    """
    cond = F.col("ts").isNotNull()
    if level in ("nonzero", "filled"):
        cond = cond & ~F.col("filled").eqNullSafe(0)
    if level == "filled":
        cond = cond & (F.col("status") == "Filled")
    if level not in ("dated", "nonzero", "filled"):
        raise ValueError(f"unknown level {level!r}")
    return orders.filter(cond)


def exclude_coins(df: DataFrame, coins=("EUR",)) -> DataFrame:
    """Drop rows whose base coin is listed; rows with a null coin stay."""
    return df.filter(F.col("coin").isNull() | ~F.col("coin").isin(*coins))
