"""Running (prefix) aggregates that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task. Here a key's
rows are cut into slices of fixed length along the order, a week by default. The window runs within
each slice, every slice is summed up once, and the totals of a key's earlier slices are added by a
join on key and slice. A busy key thus spreads over as many tasks as it has active slices, and the
window over the totals sees one row per slice. Keys must not be null.

Few keys need that. ``scan_by_load`` slices only those with many rows; the others are brought together
once, and any number of scans then follow without moving a row again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions import epoch_seconds

WEEK_SECONDS = 7 * 86_400
#: Keys with more rows are sliced.
MOST_ROWS = 200_000
#: Rows that a task brings together, few enough to be sorted in memory, and the least that are worth a task.
TASK_ROWS, LEAST_TASK_ROWS = 100_000, 10_000
#: The same where rows are only sorted; fewer tasks then leave larger files.
SORT_ROWS = 500_000
#: Rows are counted by groups of keys, so that the counts stay few however many keys there are.
KEY_GROUPS = 1 << 16

_LOCAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_MERGED = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _combined(kind: str, carried: Column, local: Column) -> Column:
    if kind == "min":
        return F.least(carried, local)
    if kind == "max":
        return F.greatest(carried, local)
    return F.coalesce(carried + local, carried, local)


def time_slice(ts: str | Column, seconds: int = WEEK_SECONDS) -> Column:
    """The slice of a time; it grows with the time, and nulls come first as in an ascending order."""
    return F.coalesce(F.floor(epoch_seconds(ts) / seconds), F.lit(-(1 << 40)))


def task_count(n_rows: int, parallelism: int, task_rows: int | None = None) -> int:
    """Tasks for ``n_rows``: all that run at once if there are rows enough, and more if these have too many."""
    return max(1, -(-n_rows // (task_rows or TASK_ROWS)), min(parallelism, n_rows // LEAST_TASK_ROWS))


def tasks_for(stored: DataFrame) -> int:
    """Tasks that sort the rows of a stored table in memory."""
    return task_count(stored.count(), stored.sparkSession.sparkContext.defaultParallelism, SORT_ROWS)


def scan_by_load(rows: DataFrame, key: str, scan: Callable[[DataFrame, Column | None], DataFrame]) -> DataFrame:
    """``scan(rows, slices)`` of all ``rows``, whose time is ``ts``, done apart for busy keys and for the others.

    ``slices`` is None where the rows of each key lie in one task: windows by ``key`` and any further
    columns need no other shuffle there. The number of tasks follows the number of rows, so that none
    has to spill its rows to disk. ``rows`` are read several times.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")
    counted = rows.groupBy(group.alias("key_group")).agg(F.count("*").alias("n"))
    is_busy = F.col("n") > MOST_ROWS
    n_rows, busy = counted.agg(
        F.sum(F.when(~is_busy, F.col("n"))), F.collect_list(F.when(is_busy, F.col("key_group")))
    ).first()
    tasks = task_count(n_rows or 0, rows.sparkSession.sparkContext.defaultParallelism)
    if not busy:
        return scan(rows.repartition(tasks, key), None)
    others = scan(rows.filter(~group.isin(busy)).repartition(tasks, key), None)
    return others.unionByName(scan(rows.filter(group.isin(busy)), time_slice("ts")))


def _so_far(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _within(keys: Sequence[str], order: Sequence[str | Column]):
    return _so_far([*keys, "_slice"], order)


def _carried(totals: DataFrame, keys: Sequence[str], aggregates: list[Column]) -> DataFrame:
    """Aggregates over the earlier slices of each key, for every slice that has any."""
    return totals.select(*keys, "_slice", *aggregates, F.lag("_slice").over(_by_slice(keys)).alias("_earlier")).filter(
        F.col("_earlier").isNotNull()
    ).drop("_earlier")


def _by_slice(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("_slice")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    specs: dict[str, tuple[str, Column]],
    slices: Column | None,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Add the running ``sum``, ``count`` (of non-null values), ``min`` or ``max`` of each key, up to and
    including the current row in ``order``; ``specs`` maps a name to (kind, value).

    Sum, min and max are null while no value was seen. ``slices`` must not fall along ``order``; without
    them each key is scanned in one piece.
    ``totals_of``, a table with the same rows, can spare computing ``df`` twice.
    """
    keys = list(keys)
    unknown = {kind for kind, _ in specs.values()} - set(_LOCAL)
    if unknown:
        raise ValueError(f"unknown running aggregates {sorted(unknown)}")
    if slices is None:
        return df.withColumns({n: _LOCAL[k](value).over(_so_far(keys, order)) for n, (k, value) in specs.items()})
    values = {"_slice": slices, **{f"_v_{n}": value for n, (_, value) in specs.items()}}
    sliced = df.withColumns(values)
    local = sliced.withColumns({f"_l_{n}": _LOCAL[k](f"_v_{n}").over(_within(keys, order)) for n, (k, _) in specs.items()})
    totals = (sliced if totals_of is None else totals_of.withColumns(values)).groupBy(*keys, "_slice").agg(
        *[_LOCAL[k](f"_v_{n}").alias(f"_t_{n}") for n, (k, _) in specs.items()]
    )
    before = _by_slice(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = _carried(totals, keys, [_MERGED[k](f"_t_{n}").over(before).alias(f"_c_{n}") for n, (k, _) in specs.items()])
    return (
        local.join(carried, [*keys, "_slice"], "left")
        .withColumns({n: _combined(k, F.col(f"_c_{n}"), F.col(f"_l_{n}")) for n, (k, _) in specs.items()})
        .drop("_slice", *[f"_{part}_{n}" for part in "vlc" for n in specs])
    )


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    slices: Column | None,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Replace each of ``cols`` by its last non-null value up to and including the current row in ``order``.

    Without ``slices`` each key is scanned in one piece. ``totals_of``, a table with the same rows as far as
    used here, can spare computing ``df`` twice.
    """
    keys, cols = list(keys), list(cols)
    if slices is None:
        return df.withColumns({c: F.last(c, ignorenulls=True).over(_so_far(keys, order)) for c in cols})

    def locally(rows: DataFrame) -> DataFrame:
        last = {f"_l_{c}": F.last(c, ignorenulls=True).over(_within(keys, order)) for c in cols}
        return rows.withColumn("_slice", slices).withColumns(last)

    follower = F.lead(F.lit(1)).over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    ends = locally(df if totals_of is None else totals_of).withColumn("_follower", follower).filter("_follower IS NULL")
    before = _by_slice(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = _carried(ends, keys, [F.last(f"_l_{c}", ignorenulls=True).over(before).alias(f"_c_{c}") for c in cols])
    return (
        locally(df)
        .join(carried, [*keys, "_slice"], "left")
        .withColumns({c: F.coalesce(f"_l_{c}", f"_c_{c}") for c in cols})
        .drop("_slice", *[f"_{part}_{c}" for part in "lc" for c in cols])
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], default=None
) -> DataFrame:
    """Carry each column's last non-null value forward within each key; the first of ``order`` is a time.
    ``default`` takes the place of leading nulls."""
    out = running_last(df, keys, order, cols, time_slice(order[0]))
    if default is not None:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(default)) for c in cols})
    return out
