"""Trailing time windows of any duration without sliding frames.

Time is cut into tiles as long as the window. For a row at time ``t`` the window then consists of

* the rows of its own tile up to the current row: a running scan forwards;
* the rows of the tile before that are later than ``t - duration``: a running scan backwards, read at
  the first such row, which an as-of scan finds.

Spark's sliding RANGE frame re-aggregates its whole frame for every row, quadratic in the trades per
window; here the work grows as n log n, and all three scans split a busy key into slices of time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions import epoch_micros
from tradebook.operators.scan import WEEK_SECONDS, running_aggregates, running_last, time_slice


def trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_order: Sequence[str],
    duration: timedelta,
    aggs: dict[str, tuple[str, Column]],
    sliced: bool = True,
) -> DataFrame:
    """Add one column per ``aggs`` entry ``name -> (kind, value)``, kind one of sum, count, min, max,
    over the rows of the key later than ``duration`` ago, up to and including the current one.

    Rows at the same time count when they come earlier in ``tie_order``, whose columns are numbers.
    Nulls are skipped; sum, min and max are null when no value is present. Without ``sliced`` each key
    is scanned in one piece, and rows that already lie together by some of ``keys`` are not moved.
    """
    width = duration // timedelta(microseconds=1)
    if width < 1:
        raise ValueError("the window needs a duration")
    keys, input_cols = list(keys), list(df.columns)
    other_cols = [c for c in input_cols if c not in keys]
    micros = epoch_micros(ts_col)
    tiled = df.withColumn("_tile", micros - F.pmod(micros, F.lit(width)))
    tile_keys = [*keys, "_tile"]
    week, back_week, back_slice = None, None, None
    if sliced:
        week = time_slice(ts_col)
        back_week, back_slice = -week, F.floor(F.col("_back") / F.lit(WEEK_SECONDS * 1_000_000))
    ascending = [F.col(c).asc() for c in (ts_col, *tie_order)]
    descending = [F.col(c).desc() for c in (ts_col, *tie_order)]
    so_far = {f"_f_{n}": spec for n, spec in aggs.items()}
    from_here = {f"_b_{n}": spec for n, spec in aggs.items()}

    def stream(rows: DataFrame, payload: Column) -> DataFrame:
        """Every row twice: as a fact of its own tile, and as a probe into the tile before."""
        tie, rest = F.struct(*[(-F.col(c)).alias(c) for c in tie_order]), F.struct(*from_here)

        def event(tile: Column, back: Column, is_fact: bool) -> Column:
            # A probe comes before the facts of its own time: the left edge isn't in the window.
            fact = F.lit(is_fact)
            return F.struct(
                tile.alias("_tile"),
                back.alias("_back"),
                fact.alias("_is_fact"),
                F.when(fact, tie).alias("_tie"),
                F.when(fact, rest).alias("_rest"),
                F.when(~fact, payload).alias("_row"),
            )

        probe, own = event(F.col("_tile") - width, width - micros, False), event(F.col("_tile"), -micros, True)
        return rows.select(*keys, F.inline(F.array(probe, own)))

    scanned = running_aggregates(tiled, tile_keys, ascending, so_far, week)
    scanned = running_aggregates(scanned, tile_keys, descending, from_here, back_week, tiled)
    without_rows = stream(running_aggregates(tiled, tile_keys, descending, from_here, back_week), F.lit(0)) if sliced else None
    answered = running_last(
        stream(scanned, F.struct(*other_cols, *so_far)),
        tile_keys,
        ["_back", "_is_fact", "_tie"],
        ["_rest"],
        back_slice,
        without_rows,
    )
    answered = answered.filter("NOT _is_fact").select(*keys, "_row.*", "_rest")

    def merged(name: str, kind: str) -> Column:
        now, earlier = F.col(f"_f_{name}"), F.col(f"_rest._b_{name}")
        if kind in ("min", "max"):
            return (F.least if kind == "min" else F.greatest)(now, earlier)
        return F.coalesce(earlier + now, now, earlier)

    return answered.select(*input_cols, *[merged(n, kind).alias(n) for n, (kind, _) in aggs.items()])


def rolling_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    col: str,
    agg: str,
    duration: timedelta,
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """One trailing aggregate of ``col`` per key, named ``<col>_roll_<agg>``; ``agg`` is sum, count, min or max."""
    return trailing_aggregates(df, keys, ts_col, tie_order, duration, {f"{col}_roll_{agg}": (agg, F.col(col))})
