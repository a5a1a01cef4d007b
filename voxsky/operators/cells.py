"""Cell-table operators: bounded redimension with an explicit duplicate policy,
partition-friendly de-duplication and grid generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest.

    Implemented as ``min(struct(order..., payload...))`` so it is an ordinary
    partial aggregate: duplicates collapse map-side before the shuffle and a
    hot key never has to be held in one buffer.  Identical rows trivially
    count once.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in payload])
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def in_box(bounds: dict[str, tuple[int, int]]) -> Column:
    """Inclusive bounds test on several integer columns."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).between(lo, hi)
    return cond


def redimension(
    df: DataFrame,
    keys: Sequence[str],
    bounds: dict[str, tuple[int, int]],
    valid: Column,
    order: Sequence[Column],
    payload: Sequence[str],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Promote columns to bounded coordinates with one value per cell.

    Rows outside ``bounds`` or failing ``valid`` are dropped; among the rows
    left for one cell the smallest by ``order`` wins.  ``cluster_by`` (a
    prefix-free subset of ``keys``) hash-partitions the result so later
    per-pixel aggregates and joins on it need no further exchange.
    """
    kept = df.where(in_box(bounds) & valid)
    if cluster_by:
        kept = kept.repartition(*cluster_by)
    return keep_first_by_order(kept, keys, order, payload)


def redimension_report(df: DataFrame, keys: Sequence[str], bounds: dict[str, tuple[int, int]], valid: Column) -> DataFrame:
    """Counts of rows dropped for bounds, invalid value and collision (one row).

    ``dropped_collision`` counts rows removed by the duplicate policy, exact
    repeats included.
    """
    inb = in_box(bounds)
    flagged = df.select(
        *keys,
        F.when(~inb | inb.isNull(), 1).otherwise(0).alias("_oob"),
        F.when(inb & ~F.coalesce(valid, F.lit(False)), 1).otherwise(0).alias("_bad"),
        F.when(inb & F.coalesce(valid, F.lit(False)), 1).otherwise(0).alias("_ok"),
    )
    per_cell = (
        flagged.where("_ok = 1").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("dropped_collision"), F.count(F.lit(1)).alias("n_cells"))
    )
    totals = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_oob").alias("dropped_bounds"),
        F.sum("_bad").alias("dropped_missing"),
    )
    return totals.select(
        "n_rows", "dropped_bounds", "dropped_missing",
        per_cell.select(F.coalesce(F.first("dropped_collision"), F.lit(0))).scalar().alias("dropped_collision"),
        per_cell.select(F.coalesce(F.first("n_cells"), F.lit(0))).scalar().alias("n_cells"),
    )


def square_grid(keys_df: DataFrame, lo: int, hi: int, names: tuple[str, str] = ("x", "y")) -> DataFrame:
    """Every (x, y) in ``[lo, hi]^2`` for each row of ``keys_df`` (a generator, not a join)."""
    return keys_df.withColumn(names[0], F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint")))).withColumn(
        names[1], F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint")))
    )
