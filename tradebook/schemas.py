"""Fixed schemas of the raw input tables. Reads never infer types."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_HISTORY = _schema(
    ("order_id", LongType()),
    ("account_id", LongType()),
    ("source_file", StringType()),
    ("exported_at", TimestampNTZType()),
    ("row_number", LongType()),
    ("date_utc", StringType()),
    ("pair", StringType()),
    ("side", StringType()),
    ("order_price", StringType()),
    ("order_amount", StringType()),
    ("avg_trading_price", StringType()),
    ("filled", StringType()),
    ("total", StringType()),
    ("status", StringType()),
)

MANUAL_TRADES = _schema(
    ("entry_id", LongType()),
    ("account_id", LongType()),
    ("entered_at", TimestampNTZType()),
    ("date_text", StringType()),
    ("pair", StringType()),
    ("side", StringType()),
    ("qty", DoubleType()),
    ("price", DoubleType()),
    ("total", DoubleType()),
    ("coin", StringType()),
    ("quote", StringType()),
)

DEPOSIT_HISTORY = _schema(
    ("deposit_id", LongType()),
    ("account_id", LongType()),
    ("date_utc", StringType()),
    ("amount", DoubleType()),
    ("fee", DoubleType()),
    ("method", StringType()),
    ("status", StringType()),
    ("txid", StringType()),
)

USD_RATES = _schema(
    ("rate_date", StringType()),
    ("quote", StringType()),
    ("usd_price", StringType()),
)

API_RESPONSES = _schema(
    ("response_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("endpoint", StringType()),
    ("query", StringType()),
    ("requested_ts", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

LISTING_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

TOKEN_RULES = _schema(
    ("old_coin", StringType()),
    ("new_coin", StringType()),
    ("ratio", DoubleType()),
)

BRIDGE_ROUTES = _schema(
    ("coin", StringType()),
    ("via", StringType()),
)

TRADE_FEES = _schema(
    ("fill_id", LongType()),
    ("order_id", LongType()),
    ("fee", DoubleType()),
    ("fee_coin", StringType()),
)

DAILY_TICKERS = _schema(
    ("snapshot_id", LongType()),
    ("snapshot_at", TimestampNTZType()),
    ("pair", StringType()),
    ("last_price", DoubleType()),
    ("change_24h_pct", DoubleType()),
)

RAW_TABLES = {
    "order_history": ORDER_HISTORY,
    "manual_trades": MANUAL_TRADES,
    "deposit_history": DEPOSIT_HISTORY,
    "usd_rates": USD_RATES,
    "api_responses": API_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "token_rules": TOKEN_RULES,
    "bridge_routes": BRIDGE_ROUTES,
    "trade_fees": TRADE_FEES,
    "daily_tickers": DAILY_TICKERS,
}

__all__ = ["RAW_TABLES"]
