"""First-in-first-out lot matching without a loop over trades.

Lay all purchases of a coin end to end on one line. Each is an interval, a lot; and because the oldest
lots go first, the sales cover the same line from its start. What was sold while no lot was open is the
running maximum of sold minus bought, and covers nothing. Every end of an interval then closes one
piece that belongs to exactly one lot and to one sale at most, and both are the next to end there.
Quantities are exact decimals, so that a sold-out coin leaves no remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.operators.ledger import KEY, ORDER
from tradebook.operators.scan import running_aggregates, running_last, scan_by_load
from tradebook.session import materialize

QUANTITY = "decimal(38,14)"
#: Interval ends in one slice of a busy coin's line, if trades have about the same size.
SLICE_ENDS = 100_000


def match_lots(spark: SparkSession, legs: DataFrame) -> DataFrame:
    """Pieces of quantity, each with its ``lot`` and ``sale`` (seq, is_synthetic, ts, usd_price, start).

    A piece without ``sale`` is still held; one without ``lot`` was sold while none was open. Legs
    without a quantity above 0 are left out. ``start`` is where the interval begins on the coin's line,
    and ``part`` numbers the pieces of a sale from 1, oldest lot first and what no lot covers last.
    """
    traded = legs.select(*KEY, *ORDER, "side", "is_synthetic", "usd_price", F.col("qty").cast(QUANTITY).alias("q")).filter("q > 0")

    def scan(rows: DataFrame, slices: Column | None) -> DataFrame:
        intervals = line_intervals(rows, slices)
        if slices is not None:  # read by several branches
            intervals = materialize(spark, intervals, "lot_intervals")
        sale = Window.partitionBy(*KEY, "sale.seq", "sale.is_synthetic").orderBy(F.col("lot.start").asc_nulls_last())
        return match_intervals(intervals, slices is not None).withColumn("part", F.row_number().over(sale))

    return scan_by_load(traded, "account_id", scan)


def line_intervals(rows: DataFrame, slices: Column | None) -> DataFrame:
    """Every leg as a ``lot`` or ``sale`` with the ``end`` of its interval and the quantity that no lot covers."""
    zero = F.lit(0).cast(QUANTITY)
    is_buy = F.col("side") == "BUY"
    sums = {"bought": ("sum", F.when(is_buy, F.col("q"))), "sold": ("sum", F.when(~is_buy, F.col("q")))}
    short = F.col("sold") - F.col("bought")
    short_before = F.when(is_buy, short + F.col("q")).otherwise(short - F.col("q"))
    shorts = {"uncovered": ("max", short), "uncovered_before": ("max", short_before)}

    summed = running_aggregates(rows, KEY, ORDER, sums, slices)
    summed = summed.withColumns({n: F.coalesce(F.col(n), zero) for n in sums})
    scanned = running_aggregates(summed, KEY, ORDER, shorts, slices)
    scanned = scanned.withColumns({n: F.greatest(F.col(n), zero) for n in shorts})
    start = F.when(is_buy, F.col("bought") - F.col("q")).otherwise(F.col("sold") - F.col("q") - F.col("uncovered_before"))
    end = F.when(is_buy, F.col("bought")).otherwise(F.col("sold") - F.col("uncovered"))
    leg = F.struct("seq", "is_synthetic", "ts", "usd_price", start.cast(QUANTITY).alias("start"))
    return scanned.select(
        *KEY,
        F.when(is_buy, leg).alias("lot"),
        F.when(~is_buy, leg).alias("sale"),
        end.cast(QUANTITY).alias("end"),
        F.when(~is_buy, F.col("uncovered") - F.col("uncovered_before")).cast(QUANTITY).alias("uncovered"),
    )


def match_intervals(intervals: DataFrame, sliced: bool) -> DataFrame:
    """The pieces that the intervals of each coin's line cut out of each other, and what no lot covers."""
    last_sold = F.max(F.when(F.col("sale").isNotNull(), F.col("end")))
    back_slice = None
    if not sliced:
        lined = intervals.withColumn("covered", last_sold.over(Window.partitionBy(*KEY)))
    else:
        lines = intervals.groupBy(*KEY).agg(
            F.max("end").cast("double").alias("length"), F.ceil(F.count("*") / SLICE_ENDS).alias("slices"), last_sold.alias("covered")
        )
        lined = intervals.join(lines, list(KEY))
        # A line without purchases has no length.
        place = F.coalesce(F.try_divide(F.col("end").cast("double"), F.col("length")), F.lit(0.0))
        back_slice = -F.floor(place * F.col("slices"))
    # Sales that no lot covers at all have an empty interval, which must not cut others.
    cuts = F.col("end") > F.coalesce("lot.start", "sale.start")
    ends = lined.withColumns({"cuts": cuts, "back": -F.col("end"), "is_sale": F.col("sale").isNotNull(), "seller": F.col("sale")})
    ends = ends.filter("cuts OR uncovered > 0").withColumns({n: F.when(F.col("cuts"), F.col(n)) for n in ("lot", "sale")})
    # Backwards, so that each end sees the lot and the sale that end there or next.
    matched = running_last(ends, KEY, ["back", "is_sale"], ["lot", "sale"], back_slice)
    begin = F.greatest("lot.start", F.coalesce("sale.start", "covered", F.lit(0).cast(QUANTITY)))
    piece = F.struct("lot", "sale", F.when(F.col("cuts"), F.col("end") - begin).cast(QUANTITY).alias("qty"))
    no_lot = F.when(F.lit(False), F.col("lot")).alias("lot")
    rest = F.struct(no_lot, F.col("seller").alias("sale"), F.col("uncovered").alias("qty"))
    return matched.select(*KEY, F.inline(F.array(piece, rest))).filter("qty > 0")
