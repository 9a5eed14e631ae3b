"""Scalar parsing: pair split, strict numbers and dates, French-formatted prices."""

from datetime import datetime

from tradebook.functions import hour_start, parse_day_first_ts, parse_decimal, parse_locale_price, parse_ts, split_pair


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_split_pair_longest_suffix_and_misses(spark):
    values = ["ETHUSDT", "USDCUSDT", "BTCBUSD", "BTC", "ETHGBP", "ethusdt", "BTCUSDT ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    coin, quote = split_pair("v")
    got = [(r[0], r[1]) for r in df.select(coin, quote).collect()]
    assert got == [
        ("ETH", "USDT"),
        ("USDC", "USDT"),
        ("BTCB", "USD"),
        ("", "BTC"),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_parse_decimal_is_strict(spark):
    got = _one_col(spark, ["1.5", "-2", "3e-5", "+4.25E2", "", "Market", "1,234.50", "NaN", " 1", "1.", None], parse_decimal)
    assert got == [1.5, -2.0, 3e-5, 425.0, None, None, None, None, None, None, None]


def test_parse_ts_strict_layout(spark):
    got = _one_col(
        spark, ["2021-03-26 01:20:09", "2021/03/26 01:20:09", "2021-02-30 10:00:00", "2021-03-27", "", None], parse_ts
    )
    assert got == [datetime(2021, 3, 26, 1, 20, 9), None, None, None, None, None]


def test_parse_day_first(spark):
    got = _one_col(spark, ["03/04/2021 20:05:31", "2021-04-03 20:05:31", "31/02/2021 10:00:00"], parse_day_first_ts)
    assert got == [datetime(2021, 4, 3, 20, 5, 31), None, None]


def test_parse_locale_price(spark):
    got = _one_col(spark, ["\n1 234,5 $\n", "0,25 $", "?", "0,00042 $", None], parse_locale_price)
    assert got == [1234.5, 0.25, None, 0.00042, None]


def test_epoch_ignores_the_session_time_zone(spark):
    from tradebook.functions.parsing import epoch_micros, epoch_seconds

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-28 02:30:00.25' AS t")
        assert tuple(rows.select(epoch_seconds("t"), epoch_micros("t")).first()) == (1616898600, 1616898600250000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hours_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:  # this hour doesn't exist there
        row = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-28 02:30:15' AS ts").select(hour_start("ts").cast("string").alias("hour"))
        assert row.first().hour == "2021-03-28 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
