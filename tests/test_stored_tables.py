"""Stored tables after a stop, failed reads, empty reports and odd JSON bodies; all rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradebook.operators.ledger import running_ledger
from tradebook.plans import inputs, report
from tradebook.sinks.files import publish_report_tables
from tradebook.sinks.tables import read_if_written
from tradebook.sources.responses import (
    HISTORICAL_ENDPOINT,
    SPOT_ENDPOINT,
    TICKER_ENDPOINT,
    parse_historical_rates,
    parse_spot_quotes,
    parse_ticker_snapshots,
)


def newest(rows):
    return rows.groupBy("seq").agg(F.max("version").alias("version"))


def test_the_daily_report_computes_its_ledger_once(spark, sf_root, tmp_path, monkeypatch):
    scans = []
    monkeypatch.setattr(inputs, "running_ledger", lambda *a, **k: scans.append(1) or running_ledger(*a, **k))
    report.publish_daily_report(spark, sf_root, "2022-01-05", str(tmp_path))
    assert len(scans) == 1
    published = spark.read.parquet(f"{tmp_path}/summary/report_date=20220105").toPandas()
    assert_same(report.portfolio_summary(spark, sf_root), published, ["account_id", "coin"])


def test_positions_at_a_date_value_no_later_trades(spark, sf_root):
    cutoff = "2020-06-30 23:59:59"
    everything, early = inputs.Inputs(spark, sf_root).legs, inputs.Inputs(spark, sf_root, traded_until=cutoff).legs
    is_early = F.col("ts") <= F.lit(cutoff).cast("timestamp_ntz")
    assert early.filter(is_early).count() == everything.filter(is_early).count() > 0
    assert early.filter(~is_early).count() <= 2


def test_quoted_historical_rates_are_no_numbers(spark):
    bodies = ['{"USD":{"ETH":0.0005}}', '{"USD":{"ETH":"0.0005"}}', '{"USD":{"ETH": "x", "BTC": 0.5}}']
    rows = [(i, None, None, HISTORICAL_ENDPOINT, 200, body) for i, body in enumerate(bodies)]
    kind = "response_id long, requested_ts timestamp_ntz, fetched_at timestamp_ntz, endpoint string, http_status int, body string"
    found = parse_historical_rates(spark.createDataFrame(rows, kind)).collect()
    assert {(r.response_id, r.quote): r.usd_rate for r in found} == {(0, "ETH"): 2000.0, (1, "ETH"): None, (2, "ETH"): None, (2, "BTC"): 2.0}


def test_failed_reads_are_no_missing_tables(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/part-0.parquet").write_bytes(b"made up, no parquet")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken"))


def test_an_empty_table_replaces_its_day(spark, tmp_path):
    out = str(tmp_path)
    rows = spark.range(3)
    counts = lambda df, day: publish_report_tables(spark, {"ledger": df}, out, day).first()["row_count"]
    assert [counts(rows.limit(0), "20210101"), counts(rows, "20210102"), counts(rows, "20210103")] == [0, 3, 3]
    assert counts(rows.limit(0), "20210102") == 0
    assert spark.read.parquet(f"{out}/ledger").groupBy("report_date").count().collect() == [(20210103, 3)]


def test_only_complete_json_bodies_count(spark):
    item = '[{"symbol":"ADAUSDT","lastPrice":"2","priceChangePercent":"1"}]'
    quote = '{"symbol":"EURUSDT","price":"1.5"}'
    odd = lambda body: [body, "\n " + body + "\n", body + " more", body + "}", body + "]", body + ',"end":1', body + ', 3', body[:-2], "", None]
    for endpoint, body, parse in [(TICKER_ENDPOINT, item, parse_ticker_snapshots), (SPOT_ENDPOINT, quote, parse_spot_quotes)]:
        rows = [(i, endpoint, 200, b) for i, b in enumerate(odd(body))]
        df = spark.createDataFrame(rows, "response_id long, endpoint string, http_status int, body string")
        got = parse(df.withColumn("fetched_at", F.lit("2021-01-01").cast("timestamp_ntz")))
        assert sorted(r.response_id for r in got.collect()) == [0, 1]
