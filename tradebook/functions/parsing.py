"""Strict text-to-value parsing for exported numbers, dates and scraped prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_TS_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Double from plain decimal text; blanks, 'Market', '1,234.50', 'NaN' give null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def parse_ts(c: Column | str) -> Column:
    """timestamp_ntz from text in exactly ``yyyy-MM-dd HH:mm:ss``; anything else is null.

    The cast is zone-free, so results do not depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TS_RE), c.try_cast("timestamp_ntz"))


def parse_day_first_ts(c: Column | str) -> Column:
    """timestamp_ntz from day-first ``dd/MM/yyyy HH:mm:ss`` text; anything else is null."""
    c = _col(c)
    iso = F.regexp_replace(c, DAY_FIRST_TS_RE, "$3-$2-$1 $4")
    return F.when(c.rlike(DAY_FIRST_TS_RE), iso.try_cast("timestamp_ntz"))


def parse_locale_price(c: Column | str) -> Column:
    """Price written the French way ('1 234,56 $', '0,00042 $') as a double, else null."""
    cleaned = F.translate(F.regexp_replace(_col(c), r"[\r\n $]", ""), ",", ".")
    return parse_decimal(cleaned)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz, ignoring time zones."""
    c = _col(c)
    return F.unix_date(F.to_date(c)) * F.lit(86_400).cast("long") + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_micros(c: Column | str) -> Column:
    fraction = F.date_part(F.lit("SECOND"), _col(c)) % 1
    return epoch_seconds(c) * 1_000_000 + (fraction * 1_000_000).cast("long")


def hour_start(c: Column | str) -> Column:
    """A timestamp_ntz cut down to its hour, ignoring time zones."""
    return F.to_date(_col(c)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(_col(c)))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
