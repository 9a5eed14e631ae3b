"""Splitting an exchange symbol such as ``BTCUSDT`` into its base coin and quote asset."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote assets recognised at the end of a symbol, as the exchange exports list them.
DEFAULT_QUOTES = ("EUR", "USD", "USDT", "BTC", "ETH", "BNB", "USDC")


def _pattern(quotes) -> str:
    # The lazy prefix makes the first successful match the one with the longest suffix.
    alternatives = "|".join(re.escape(q) for q in sorted(quotes, key=len, reverse=True))
    return f"(?s)^(.*?)({alternatives})\\z"


def split_pair(col: Column | str, quotes=DEFAULT_QUOTES) -> tuple[Column, Column]:
    """(coin, quote) of a symbol, matching the longest listed quote suffix.

    Case-sensitive and without trimming; a symbol that ends in no listed quote gives
    (null, null), and a symbol equal to a quote gives ('', quote).
    """
    c = F.col(col) if isinstance(col, str) else col
    # One regex evaluation: the matched quote ('' when nothing matches), and the coin
    # is the rest of the symbol.
    quote = F.regexp_extract(c, _pattern(quotes), 2)
    matched = quote != ""
    coin = F.when(matched, c.substr(F.lit(1), F.length(c) - F.length(quote)))
    return coin, F.when(matched, quote)


def pair_coin(col: Column | str, quotes=DEFAULT_QUOTES) -> Column:
    return split_pair(col, quotes)[0]


def pair_quote(col: Column | str, quotes=DEFAULT_QUOTES) -> Column:
    return split_pair(col, quotes)[1]
