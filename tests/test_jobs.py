"""Jobs without a SQL formulation, checked against brute force or exact round trips."""

import json
import math
from collections import Counter
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradebook.plans import approx, market, report, snapshots
from tradebook.sources.tables import read_raw


def _key_rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


# Streams ---------------------------------------------------------------------------


# Sketches --------------------------------------------------------------------------

def test_heavy_pairs_bounds(spark, sf_root):
    raw = read_raw(spark, sf_root, "order_history").select("pair").collect()
    n = len(raw)
    exact = Counter(r.pair for r in raw if r.pair is not None)
    got = {r.pair: r.n_rows_est for r in approx.approx_heavy_pairs(spark, sf_root).collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
        if c < 0.005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert exact[pair] - 0.005 * n <= est <= exact[pair]


# Parsers ---------------------------------------------------------------------------

class _Lists(HTMLParser):
    WANT = {("a", "cl-name fw-bold d-flex"): "names", ("span", "cl-sym text-muted small"): "tokens",
            ("td", "cl-price num"): "prices"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out = {"names": [], "tokens": [], "prices": []}
        self.stack = []

    def handle_starttag(self, tag, attrs):
        key = self.WANT.get((tag, dict(attrs).get("class")))
        self.stack.append((tag, key))
        if key:
            self.out[key].append("")

    def handle_endtag(self, tag):
        while self.stack:
            t, _ = self.stack.pop()
            if t == tag:
                break

    def handle_data(self, data):
        for _, key in reversed(self.stack):
            if key:
                self.out[key][-1] += data.replace("\n", "").replace("\r", "")
                break


def _price(text):
    t = text.replace("\n", "").replace(" ", "").replace("$", "").replace(",", ".")
    try:
        return float(t) if t and t.lstrip("+-").replace(".", "", 1).isdigit() else None
    except ValueError:
        return None


# Stateful jobs ------------------------------------------------------------------------

def test_incremental_refresh_equals_full_ledger(spark, sf_root):
    full = report.transaction_ledger(spark, sf_root).select(
        "account_id", "seq", "is_synthetic", "position", "ts", "coin", "side", "held_qty", "avg_buy_price", "realized_pnl"
    )
    refreshed = snapshots.incremental_ledger_refresh(spark, sf_root, since="2021-06-01 00:00:00")
    assert_same(refreshed, full.toPandas(), ["account_id", "seq", "is_synthetic"])


def test_ingest_exports_split_all_distinct_rows(spark, sf_root, tmp_path):
    from tradebook.sources.orders import ingest_order_exports

    raw = read_raw(spark, sf_root, "order_history")
    valid, quarantine = ingest_order_exports(raw)
    distinct = raw.dropDuplicates(["source_file", "row_number"]).count()
    assert valid.count() + quarantine.count() == distinct
    assert quarantine.filter(F.col("reason") == "").count() == 0
    assert valid.filter(F.col("ts").isNull() | F.col("coin").isNull()).count() == 0


def test_publish_same_day_rerun_replaces_only_that_day(spark, sf_root, tmp_path):
    out = str(tmp_path / "report")
    first = {r.table_name: r.row_count for r in report.publish_daily_report(spark, sf_root, "2022-01-05", out).collect()}
    report.publish_daily_report(spark, sf_root, "2022-01-06", out).collect()
    again = {r.table_name: r.row_count for r in report.publish_daily_report(spark, sf_root, "2022-01-05", out).collect()}
    assert first == again
    assert set(first) == {"market", "deposits", "ledger", "summary", "summary_non_dust"}
    ledger = spark.read.parquet(out + "/ledger")
    assert ledger.filter(F.col("report_date") == "20220105").count() == first["ledger"]
    assert ledger.filter(F.col("report_date") == "20220106").count() == first["ledger"]
    assert first["summary"] == report.portfolio_summary(spark, sf_root).count()
