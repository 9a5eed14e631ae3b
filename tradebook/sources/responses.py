"""Saved exchange and price-service responses: 24-hour tickers, spot quotes, historical rates.

Only responses with status 200 and a complete JSON body of the expected shape give
rows; error bodies, truncated JSON and empty bodies give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import parse_decimal, split_pair

TICKER_ENDPOINT = "/api/v3/ticker/24hr"
SPOT_ENDPOINT = "/api/v3/ticker/price"
HISTORICAL_ENDPOINT = "/data/pricehistorical"

_TICKER_SCHEMA = "array<struct<symbol:string,lastPrice:string,priceChangePercent:string>>"
_SPOT_SCHEMA = "struct<symbol:string,price:string>"
_HISTORICAL_SCHEMA = "map<string,map<string,string>>"


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))


def _with_json(responses: DataFrame, columns: list[str], opening: str, schema: str) -> DataFrame:
    """``columns`` and the parsed body as ``value``, for bodies that are one complete JSON value.

    The body is read as the only item of a list with a field behind it: text after the value breaks either.
    """
    framed = F.concat(F.lit('{"items":['), F.col("body"), F.lit('],"end":true}'))
    parsed = F.from_json(framed, f"struct<items:array<{schema}>,end:boolean>")
    begun = responses.filter(F.col("body").rlike(rf"^\s*\{opening}")).select(*columns, parsed.alias("json"))
    whole = begun.filter(F.col("json.end") & (F.size("json.items") == 1))
    return whole.select(*columns, F.get("json.items", F.lit(0)).alias("value")).filter("value IS NOT NULL")


def parse_ticker_snapshots(responses: DataFrame) -> DataFrame:
    """One row per (response, pair) of every valid 24-hour ticker response.

    Only the three needed keys are parsed out of each body; the rest are skipped.
    """
    parsed = _with_json(_ok(responses, TICKER_ENDPOINT), ["response_id", "fetched_at"], "[", _TICKER_SCHEMA)
    rows = parsed.select("response_id", "fetched_at", F.explode("value").alias("t"))
    coin, quote = split_pair("t.symbol")
    return rows.select(
        "response_id",
        "fetched_at",
        F.col("t.symbol").alias("pair"),
        parse_decimal("t.lastPrice").alias("last_price"),
        parse_decimal("t.priceChangePercent").alias("change_24h_pct"),
        coin.alias("coin"),
        quote.alias("quote"),
    )


def parse_spot_quotes(responses: DataFrame) -> DataFrame:
    """One row per valid single-symbol price response."""
    parsed = _with_json(_ok(responses, SPOT_ENDPOINT), ["response_id", "fetched_at"], "{", _SPOT_SCHEMA)
    return parsed.filter(F.col("value.symbol").isNotNull() & F.col("value.price").isNotNull()).select(
        "response_id",
        "fetched_at",
        F.col("value.symbol").alias("symbol"),
        parse_decimal("value.price").alias("price"),
    )


def parse_historical_rates(responses: DataFrame) -> DataFrame:
    """Dollars per coin at the requested time, from bodies giving coins per dollar.

    The rate is null where the body has no number, or one in quotes.
    """
    columns = ["response_id", "requested_ts", "fetched_at", "body"]
    parsed = _with_json(_ok(responses, HISTORICAL_ENDPOINT), columns, "{", _HISTORICAL_SCHEMA)
    rows = parsed.select(*columns, F.explode(F.col("value")["USD"]).alias("quote", "per_usd"))
    quoted = F.regexp_like("body", F.concat(F.lit('"\\Q'), F.col("quote"), F.lit('\\E"\\s*:\\s*"')))
    per_usd = F.when(~quoted, parse_decimal("per_usd"))
    return rows.select(
        "response_id",
        "requested_ts",
        "fetched_at",
        "quote",
        F.when(per_usd != 0, F.lit(1.0) / per_usd).alias("usd_rate"),
    )


def newest_tickers(responses: DataFrame, at_first: int = 4) -> DataFrame:
    """Ticker rows of the newest responses, with the latest valid one among them if there is any.

    Looks at the times of all responses but parses only the newest ``at_first`` bodies, then eight
    times as many whenever none was valid.
    """
    times = _ok(responses, TICKER_ENDPOINT).select("fetched_at").filter("fetched_at IS NOT NULL")
    while True:
        newest = times.orderBy(F.col("fetched_at").desc()).limit(at_first)
        since, n = newest.agg(F.min("fetched_at").cast("string"), F.count("*")).first()
        if n < at_first:
            return parse_ticker_snapshots(responses)
        recent = responses.filter(F.col("fetched_at") >= F.lit(since).cast(responses.schema["fetched_at"].dataType))
        rows = parse_ticker_snapshots(recent)
        if not rows.isEmpty():
            return rows
        at_first *= 8


def latest_response(rows: DataFrame) -> DataFrame:
    """One row (response_id, fetched_at) for the latest response among ``rows``.

    A grouping-free aggregate, so the result is a single row by construction (null
    fields when ``rows`` is empty) and safe to broadcast.
    """
    best = F.max(F.struct("fetched_at", "response_id")).alias("b")
    return rows.agg(best).select(
        F.col("b.response_id").alias("response_id"), F.col("b.fetched_at").alias("fetched_at")
    )


def latest_snapshot(ticker: DataFrame) -> DataFrame:
    """Rows of the latest ticker snapshot (greatest fetched_at, then response_id)."""
    latest = latest_response(ticker.select("response_id", "fetched_at"))
    return ticker.join(F.broadcast(latest.select("response_id")), "response_id", "left_semi")
