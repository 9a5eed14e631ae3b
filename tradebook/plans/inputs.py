"""Shared building blocks of the jobs, built lazily from one data folder.

Each attribute is a lazy DataFrame plan; only ``legs`` are written when first read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators.legs import TRADE_COLS, build_legs, redenominate, write_legs
from tradebook.operators.ledger import running_ledger
from tradebook.operators.market import build_market_table
from tradebook.operators.scan import tasks_for
from tradebook.sources.deposits import convert_deposits, read_deposits
from tradebook.sources.manual import ingest_manual_trades
from tradebook.sources.orders import current_orders, exclude_coins, executed_orders
from tradebook.sources.rates import ingest_rate_file
from tradebook.sources.responses import newest_tickers, parse_historical_rates, parse_spot_quotes, parse_ticker_snapshots
from tradebook.sources.tables import read_raw


class Inputs:
    """Lazily built tables of one data folder (``<root>/<table>.parquet``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accounts: DataFrame | None = None,
        exported_until: str | None = None,
        entered_until: str | None = None,
        orders: DataFrame | None = None,
        traded_until: str | None = None,
    ):
        """``accounts`` (a DataFrame with ``account_id``) restricts the account-owned
        tables to those accounts; ``exported_until`` keeps only export rows made at or
        before that time (the state of an earlier run), ``entered_until`` manual entries alike.
        ``orders`` replaces the current
        order table (for example one maintained by a stream). ``traded_until`` leaves out trades that
        have no leg at or before that time."""
        self.spark = spark
        self.root = root
        self.accounts = accounts
        self.known_until = {"order_history": ("exported_at", exported_until), "manual_trades": ("entered_at", entered_until)}
        self._orders = orders
        self.traded_until = traded_until
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """A raw table, read once per bundle (file listing and schema are reused)."""
        if name not in self._raw:
            self._raw[name] = self._read(name)
        return self._raw[name]

    def _read(self, name: str) -> DataFrame:
        df = read_raw(self.spark, self.root, name)
        known_at, until = self.known_until.get(name, (None, None))
        if until is not None:
            df = df.filter(F.col(known_at) <= F.lit(until).cast("timestamp_ntz"))
        if self.accounts is not None and name in ("order_history", "manual_trades", "deposit_history"):
            df = df.join(self.accounts.select("account_id").distinct(), "account_id", "left_semi")
        return df

    # Orders -------------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Current orders: latest export version per order id."""
        if self._orders is not None:
            if self.accounts is None:
                return self._orders
            return self._orders.join(self.accounts.select("account_id").distinct(), "account_id", "left_semi")
        return current_orders(self.raw("order_history"), self.order_tasks)

    @cached_property
    def order_tasks(self) -> int:
        """Tasks for all export rows; their number stands in the files' footers."""
        return tasks_for(read_raw(self.spark, self.root, "order_history"))

    @cached_property
    def manual(self) -> DataFrame:
        return ingest_manual_trades(self.raw("manual_trades"))[0]

    @cached_property
    def rates(self) -> DataFrame:
        return ingest_rate_file(self.raw("usd_rates"))[0]

    @cached_property
    def rules(self) -> DataFrame:
        return self.raw("token_rules")

    @cached_property
    def routes(self) -> DataFrame:
        return self.raw("bridge_routes")

    # Responses ----------------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        return self.raw("api_responses")

    @cached_property
    def ticker(self) -> DataFrame:
        return parse_ticker_snapshots(self.responses)

    @cached_property
    def newest_ticker(self) -> DataFrame:
        """Enough of ``ticker`` to find its latest snapshot."""
        return newest_tickers(self.responses)

    @cached_property
    def spot(self) -> DataFrame:
        return parse_spot_quotes(self.responses)

    @cached_property
    def historical(self) -> DataFrame:
        return parse_historical_rates(self.responses)

    @cached_property
    def market(self) -> DataFrame:
        return build_market_table(self.newest_ticker, self.routes)

    # Deposits -----------------------------------------------------------------
    @cached_property
    def deposits(self) -> DataFrame:
        return read_deposits(self.raw("deposit_history"))

    @cached_property
    def converted_deposits(self) -> DataFrame:
        return convert_deposits(self.deposits, self.spot)

    # Current report chain -----------------------------------------------------
    @cached_property
    def report_trades(self) -> DataFrame:
        """Executed, non-EUR current orders plus manual trades, redenominated."""
        exported = exclude_coins(executed_orders(self.orders, "filled"))
        trades = exported.select(*TRADE_COLS).unionByName(self.manual.select(*TRADE_COLS))
        if self.traded_until is not None:
            # The implied leg is dated one second before its trade.
            trades = trades.filter(F.col("ts") - F.expr("INTERVAL 1 SECOND") <= F.lit(self.traded_until).cast("timestamp_ntz"))
        return redenominate(trades, self.rules)

    @cached_property
    def legs(self) -> DataFrame:
        """Valued legs, written once to the shared folder. Most jobs read them in several
        branches (running scans, slice totals, as-of streams), which
        then scan compact files instead of recomputing the order versions and rates."""
        return write_legs(self.spark, build_legs(self.report_trades, self.rates), "legs")

    @cached_property
    def ledger(self) -> DataFrame:
        """Running ledger with ``leg_rank`` kept (no ``position``)."""
        return running_ledger(self.legs)

    @cached_property
    def numbered_ledger(self) -> DataFrame:
        return running_ledger(self.legs, numbered=True)

    def cross_quoted_keys(self) -> DataFrame:
        """Distinct (ts, quote) of executed non-EUR current orders quoted in neither USD nor USDT."""
        trades = exclude_coins(executed_orders(self.orders, "filled"))
        return (
            trades.filter(F.col("quote").isNotNull() & ~F.col("quote").isin("USD", "USDT"))
            .select("ts", "quote")
            .distinct()
        )
