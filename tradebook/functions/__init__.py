"""Column expressions shared by the jobs (all JVM-side except the HTML entity decoder)."""

from tradebook.functions.pairs import DEFAULT_QUOTES, split_pair, pair_coin, pair_quote
from tradebook.functions.parsing import (
    epoch_seconds,
    epoch_micros,
    hour_start,
    parse_decimal,
    parse_day_first_ts,
    parse_locale_price,
    parse_ts,
    month_start,
)

__all__ = [
    "DEFAULT_QUOTES",
    "split_pair",
    "pair_coin",
    "pair_quote",
    "epoch_seconds",
    "epoch_micros",
    "hour_start",
    "parse_decimal",
    "parse_day_first_ts",
    "parse_locale_price",
    "parse_ts",
    "month_start",
]
