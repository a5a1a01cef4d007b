"""Correlating the volumes of scans that are held as dense blocks of all volumes.

Each block gives one row of sums for every two volumes, from a few matrix products, and
Spark adds the blocks up.  No row per voxel or per product is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMS = ["mean_a", "mean_b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b"]


def pair_sums(values: np.ndarray) -> list[np.ndarray]:
    """Sums for every two columns of ``values``, over the rows where both are finite.

    Returns the numbers of both columns, the count of rows, and what ``SUMS`` names:
    means, squares and products of the differences from them, least and largest values.
    """
    known = np.isfinite(values)
    # Differences from a value nearby keep the sums exact where a volume hardly varies.
    near = np.where(known.any(axis=0), values[known.argmax(axis=0), np.arange(values.shape[1])], 0.0)
    off = np.where(known, values - near, 0.0)
    near = near + off.sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    off = np.where(known, values - near, 0.0)
    weight = known.astype(np.float64)
    n = weight.T @ weight
    total, square, product = off.T @ weight, (off**2).T @ weight, off.T @ off
    mean = total / np.maximum(n, 1)
    square = np.maximum(square - total * mean, 0)
    product = product - total * mean.T
    # Volumes that lack the same voxels share their extremes.
    patterns, pattern = np.unique(known, axis=1, return_inverse=True)
    ends = [
        np.stack([pick(np.where(known & p[:, None], values, empty), axis=0) for p in patterns.T], axis=1)[:, pattern.ravel()]
        for pick, empty in ((np.min, np.inf), (np.max, -np.inf))
    ]
    a, b = np.triu_indices(values.shape[1], 1)
    mean = mean + near[:, None]
    both = [m[i, j] for m in (mean, square) for i, j in ((a, b), (b, a))]
    return [a.astype(np.int32), b.astype(np.int32), n[a, b].astype(np.int64), *both, product[a, b], ends[0][a, b], ends[1][a, b], ends[0][b, a], ends[1][b, a]]


def correlate_volumes(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson correlation of every two volumes of a scan over all voxels where both are finite.

    ``blocks`` comes from :func:`voxsky.operators.blocks.retile`.  Returns the ``keys``,
    ``vol_a`` < ``vol_b``, ``n_voxels`` and ``correlation``, null where fewer than two voxels
    are shared or a volume has a single value on them.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("values"))
            for row, n_vols in enumerate(batch.column(batch.schema.get_field_index("n_vols")).to_pylist()):
                block = values[row].values.to_numpy(zero_copy_only=False).reshape(-1, n_vols).astype(np.float64)
                found = pair_sums(block)
                same = batch.select(list(keys)).take(pa.array(np.full(len(found[0]), row)))
                yield pa.RecordBatch.from_arrays([*same.columns, *map(pa.array, found)], [*keys, "vol_a", "vol_b", "n", *SUMS])

    named = ", ".join(f"{k} {blocks.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{named}, vol_a int, vol_b int, n bigint, {', '.join(f'{c} double' for c in SUMS)}"
    pair = [*keys, "vol_a", "vol_b"]
    parts = blocks.select(*keys, "n_vols", "values").mapInArrow(sums, schema)
    # Means over all blocks first, then what each block's own mean is away from them.
    whole = Window.partitionBy(*pair)
    for c in ("a", "b"):
        mean = F.try_divide(F.sum(F.col("n") * F.col(f"mean_{c}")).over(whole), F.sum("n").over(whole))
        parts = parts.withColumn(f"off_{c}", F.when(F.col("n") > 0, F.col(f"mean_{c}") - mean).otherwise(0.0))
    moment = lambda a, b: F.sum(F.col(a + b) + F.col("n") * F.col(f"off_{a}") * F.col(f"off_{b}"))
    varies = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = F.try_divide(moment("a", "b"), F.sqrt(moment("a", "a")) * F.sqrt(moment("b", "b")))
    return parts.groupBy(*pair).agg(F.sum("n").alias("n_voxels"), F.when(varies, correlation).alias("correlation"))
