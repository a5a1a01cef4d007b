"""Sigma clipping across a group (a pixel's visits, a visit's pixels).

Two forms:

* :func:`sigma_clip` -- a fixed number of passes, each an aggregate of the
  group's mean and standard deviation joined back to the rows and filtered.
  When the input is already hash-partitioned on ``by`` (see
  ``redimension(cluster_by=...)``) neither the aggregate nor the join adds an
  exchange, so the whole clip costs the single shuffle that placed the rows.
  The aggregates are partial (map-side combine), and the join keeps one stats
  row per key, so a group with very many rows only makes a longer stream.
* :func:`sigma_clip_converge` -- repeat until a pass rejects nothing.  The
  loop is data dependent per group, so the rows are sorted by group and
  clipped in Arrow batches, many groups at a time.  Groups are pixels (one
  value per visit), so a group is bounded by the visit count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def group_stats(df: DataFrame, by: Sequence[str], value: str, ddof: int = 1) -> DataFrame:
    """Per-group count, mean and standard deviation (``ddof`` 1 sample, 0 population)."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    v = F.col(value).cast("double")
    return df.groupBy(*by).agg(F.count(v).alias("_n"), F.avg(v).alias("_m"), sd(v).alias("_s"))


def clip_pass(df: DataFrame, by: Sequence[str], value: str, k: float, ddof: int = 1, inclusive: bool = False) -> DataFrame:
    """One clipping pass: keep rows within ``k`` standard deviations of their group mean.

    Strict bounds (the default) drop a group whose sd is 0 and, with the
    sample sd, a group of one row (its sd is null).
    """
    stats = group_stats(df, by, value, ddof).drop("_n")
    v = F.col(value).cast("double")
    lo = F.col("_m") - F.lit(k) * F.col("_s")
    hi = F.col("_m") + F.lit(k) * F.col("_s")
    keep = (v >= lo) & (v <= hi) if inclusive else (v > lo) & (v < hi)
    return df.join(stats, list(by)).where(keep).drop("_m", "_s")


def clip_flags(
    df: DataFrame, by: Sequence[str], value: str, k: float = 5.0, passes: int = 2, ddof: int = 1, inclusive: bool = False,
    prefix: str = "_keep",
) -> DataFrame:
    """Add boolean columns ``{prefix}1 .. {prefix}N``: kept after each clipping pass.

    Every pass's mean and sd are window aggregates over the group, restricted
    to the rows the previous pass kept (``avg`` / ``stddev`` skip nulls).  All
    windows share one partitioning and order, so the whole clip is one sort
    of the input -- no self-join, no second scan -- and when the input is
    already clustered by ``by`` it adds no exchange either.
    """
    w = Window.partitionBy(*by)
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    v = F.col(value).cast("double")
    prev: Column = F.lit(True)
    out = df
    for i in range(1, passes + 1):
        vv = F.when(prev, v)
        m, s = F.avg(vv).over(w), sd(vv).over(w)
        lo, hi = m - F.lit(k) * s, m + F.lit(k) * s
        keep = (v >= lo) & (v <= hi) if inclusive else (v > lo) & (v < hi)
        name = f"{prefix}{i}"
        out = out.withColumn(name, F.coalesce(prev & keep, F.lit(False)))
        prev = F.col(name)
    return out


def sigma_clip(
    df: DataFrame, by: Sequence[str], value: str, k: float = 5.0, passes: int = 2, ddof: int = 1, inclusive: bool = False
) -> list[DataFrame]:
    """Clip ``passes`` times; returns the survivors after each pass (last = result)."""
    out = []
    cur = df
    for _ in range(passes):
        cur = clip_pass(cur, by, value, k, ddof, inclusive)
        out.append(cur)
    return out


def _group_starts(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Rows of a table sorted by ``by`` at which a new group starts."""
    new = np.zeros(max(0, table.num_rows - 1), bool)
    for name in by:
        column = table.column(name).combine_chunks()
        before, after = column.slice(0, len(new)), column.slice(1)
        new |= pc.fill_null(pc.not_equal(before, after), False).to_numpy(zero_copy_only=False)
        new |= pc.xor(pc.is_null(before), pc.is_null(after)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _converge(values: np.ndarray, group: np.ndarray, groups: int, k: float, ddof: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and sum of the values left in each group, and its passes that removed some."""
    n_kept, total, passes = np.zeros(groups, np.int64), np.zeros(groups), np.zeros(groups, np.int32)
    while len(values):
        n = np.bincount(group, minlength=groups)
        sums = np.bincount(group, values, groups)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = sums / n
            sd = np.sqrt(np.bincount(group, (values - mean[group]) ** 2, groups) / (n - ddof))
        keep = (values >= (mean - k * sd)[group]) & (values <= (mean + k * sd)[group])
        left = np.bincount(group[keep], minlength=groups)
        # Inclusive bounds always keep a value in exact arithmetic; if rounding of
        # the mean rejects every value (a constant group), the group is kept whole.
        done = (n > 0) & ((left == n) | (left == 0))
        n_kept[done], total[done] = n[done], sums[done]
        passes += (n > 0) & ~done
        keep &= ~done[group]
        values, group = values[keep], group[keep]
    return n_kept, total, passes


def sigma_clip_converge(df: DataFrame, by: Sequence[str], value: str, k: float = 5.0, ddof: int = 0) -> DataFrame:
    """Clip with inclusive bounds until a pass removes nothing, per group.

    Returns one row per group with ``n_kept``, ``total`` (sum of kept values,
    double) and ``passes`` (passes that removed at least one value).  A value
    rejected in one pass is removed, never replaced.

    A pass handles all groups of a batch at once and goes on with those that
    it changed, so its cost is in proportion to the values still at stake.
    """
    by = list(by)

    def clipped(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        group = np.repeat(np.arange(len(starts)), np.diff([*starts, table.num_rows]))
        column = table.column("_v").combine_chunks()
        known = column.is_valid().to_numpy(zero_copy_only=False)
        found = _converge(column.drop_null().to_numpy(), group[known], len(starts), k, ddof)
        keys = table.select(by).take(pa.array(starts)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(keys.column(c).combine_chunks() for c in by), *map(pa.array, found)], [*by, "n_kept", "total", "passes"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            starts = _group_starts(table, by)
            # The last group may go on in the next batch.
            if len(starts) > 1:
                yield clipped(table.slice(0, starts[-1]), starts[:-1])
            held = table.slice(starts[-1])
        if held is not None:
            yield clipped(held, np.zeros(1, np.int64))

    rows = df.select(*by, F.col(value).cast("double").alias("_v")).repartition(*by).sortWithinPartitions(*by)
    shape = T.StructType([*(df.schema[c] for c in by), T.StructField("n_kept", T.LongType()), T.StructField("total", T.DoubleType()),
                          T.StructField("passes", T.IntegerType())])
    return rows.mapInArrow(fn, shape)
