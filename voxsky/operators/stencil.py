"""Neighbourhood operators on volumes held as dense tiles.

:func:`map_overlap` runs a NumPy kernel on every block of a volume together with a
halo of its neighbours.  Tiles stay dense all the way: each sends a block the slab
that the block or its halo needs, so what moves is the volume plus its borders.  A
task holds one block, whatever the size of the volume or the data set.

What a block's halo reads beyond the grid:

* ``"symmetric"`` -- mirror with the edge repeated: -1 reads 0, n reads n-1
* ``"reflect"``   -- mirror without repeating the edge: -1 reads 1, n reads n-2
* ``"outside"``   -- NaN
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.operators.blocks import BLOCK, GRID, ORIGIN, SHAPE, assembled, send_pieces, source_index

Kernel = Callable[[np.ndarray, int, dict], np.ndarray]


def map_overlap(
    tiles: DataFrame, keys: Sequence[str], r: int, side: int, mode: str, kernel: Kernel, params: Sequence[str] = (), volumes: DataFrame | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Run ``kernel`` on cubes of ``side`` voxels with a halo of ``r``; returns dense tiles of float64.

    ``tiles`` has the ``keys`` of a volume, its grid (``nx ny nz``), tile columns and
    optional ``params``, numbers that are constant within a volume.  Voxels that no tile
    covers, and NaNs, read 0.  ``kernel(block, r, params)`` gets the block with its halo
    as float64 and returns the block's own part, or null to leave it out.  ``volumes``
    (keys, grid and params) names volumes of which every block counts; without it, blocks
    that have no value in reach are left out.  ``blocks`` (some of the keys and ``bx by bz``)
    names the only ones to compute.
    """
    kept = [*keys, *GRID, *params]
    sparse = volumes is None
    pieces = send_pieces(tiles, kept, side, r, mode)
    if volumes is not None:
        every = volumes.select(*kept)
        for block, n in zip(BLOCK, GRID, strict=True):
            every = every.withColumn(block, F.explode(F.sequence(F.lit(0), F.col(n) - 1, F.lit(side))))
        pieces = pieces.unionByName(every, allowMissingColumns=True)
    if blocks is not None:
        pieces = pieces.join(blocks, blocks.columns, "left_semi")

    def nothing(group: pa.Table) -> pa.Table:
        return group.slice(0, 0).select([*keys, *GRID, *ORIGIN, *SHAPE, "values"])

    def run(group: pa.Table) -> pa.Table:
        first = group.select([*kept, *BLOCK]).slice(0, 1).to_pylist()[0]
        grid, origin = [first[n] for n in GRID], [first[b] for b in BLOCK]
        core = [min(side, n - o) for n, o in zip(grid, origin, strict=True)]
        source, low = assembled(group, grid, origin, side, r, mode)
        if sparse and np.isnan(source).all():
            return nothing(group)
        at = [source_index(np.arange(o - r, o + c + r), n, mode) for o, c, n in zip(origin, core, grid, strict=True)]
        block = np.nan_to_num(source)[np.ix_(*(np.maximum(i - a, 0) for i, a in zip(at, low, strict=True)))]
        if mode == "outside":
            for axis, i in enumerate(at):
                block[(slice(None),) * axis + (i < 0,)] = np.nan
        result = kernel(block, r, {p: first[p] for p in params})
        if result is None:
            return nothing(group)
        row = {k: group.column(k).slice(0, 1) for k in (*keys, *GRID)}
        row |= {c: pa.array([int(v)], pa.int32()) for c, v in zip(ORIGIN + SHAPE, (*origin, *core), strict=True)}
        return pa.table(row | {"values": pa.array([result.astype("<f8").tobytes()], pa.binary())})

    named = ", ".join(f"{k} {tiles.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{named}, {', '.join(f'{c} int' for c in (*GRID, *ORIGIN, *SHAPE))}, values binary"
    return pieces.groupBy(*keys, *BLOCK).applyInArrow(run, schema)


def summarize_tiles(tiles: DataFrame, keep: Sequence[str], schema: str, summary: Callable[..., dict[str, np.ndarray]]) -> DataFrame:
    """A few rows for each float64 tile: ``keep`` beside the columns that ``summary(values, *keep)`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values in enumerate(batch.column(len(keep))):
                kept = [batch.column(k)[row] for k in range(len(keep))]
                found = summary(np.frombuffer(values.as_buffer(), "<f8"), *(k.as_py() for k in kept))
                n = len(next(iter(found.values())))
                same = [pa.repeat(k, n) for k in kept]
                yield pa.RecordBatch.from_arrays([*same, *map(pa.array, found.values())], [*keep, *found])

    named = ", ".join(f"{k} {tiles.schema[k].dataType.simpleString()}" for k in keep)
    return tiles.select(*keep, "values").mapInArrow(run, f"{named}, {schema}")


# --------------------------------------------------------------------------
# Kernels
# --------------------------------------------------------------------------


def median_kernel(block: np.ndarray, r: int, params: dict) -> np.ndarray:
    """Exact median over the cube of side 2r+1 (the middle order statistic)."""
    side = 2 * r + 1
    k = side**3 // 2
    core = [s - 2 * r for s in block.shape]
    out = np.empty(core, dtype=np.float64)
    win = sliding_window_view(block, (side, side, side))
    step = max(1, 4096 // max(1, core[1] * core[2]))
    for x0 in range(0, core[0], step):
        w = win[x0:x0 + step].reshape(-1, side**3)
        out[x0:x0 + step] = np.partition(w, k, axis=1)[:, k].reshape(-1, core[1], core[2])
    return out


def _faces(block: np.ndarray) -> list[np.ndarray]:
    """The six face neighbours of every inner voxel of a block with a halo of 1."""
    inner = slice(1, -1)
    return [block[tuple(at if a == axis else inner for a in range(3))] for axis in range(3) for at in (slice(None, -2), slice(2, None))]


def noise_kernel(block: np.ndarray, r: int, params: dict) -> np.ndarray:
    """Difference of every voxel to the mean of its six face neighbours, those outside the grid being 0."""
    block = np.nan_to_num(block)
    return block[1:-1, 1:-1, 1:-1] - sum(_faces(block)) / 6


def dilated_kernel(block: np.ndarray, r: int, params: dict) -> np.ndarray | None:
    """2 where a voxel exceeds ``threshold``, 1 where only a face neighbour does, else 0; null if all are 0."""
    core = block > params["threshold"]
    grown = np.logical_or.reduce(_faces(core))
    core = core[1:-1, 1:-1, 1:-1]
    return np.where(core, 2.0, np.where(grown, 1.0, 0.0)) if (core | grown).any() else None


def _box_sum(a: np.ndarray, side: int) -> np.ndarray:
    """Sum over every cube of ``side`` (valid region), as three separable passes."""
    for axis in range(3):
        n = a.shape[axis] - side + 1
        sl = [slice(None)] * 3
        sl[axis] = slice(0, n)
        acc = a[tuple(sl)].copy()
        for k in range(1, side):
            sl[axis] = slice(k, k + n)
            acc += a[tuple(sl)]
        a = acc
    return a


def nlmeans_kernel(block: np.ndarray, r: int, params: dict, patch: int = 1, search: int = 4) -> np.ndarray:
    """Non-local means with Rician bias correction for one padded block.

    For core voxel i and offset j in [-search, search]^3: d is the mean over
    the (2 patch + 1)^3 patch of squared differences, w = exp(-d / (sqrt(2)
    sigma^2)), and the result is sqrt(max(sum(w v_j^2) / sum(w) - 2 sigma^2, 0)).
    sigma = 0 returns the input.
    """
    sigma = params.get("sigma")
    core = [s - 2 * r for s in block.shape]
    centre = block[r:r + core[0], r:r + core[1], r:r + core[2]]
    if sigma is None or not np.isfinite(sigma) or sigma == 0:
        return centre.copy()
    h = np.sqrt(2.0) * sigma * sigma
    ps = 2 * patch + 1
    ext = [c + 2 * patch for c in core]
    base = block[r - patch:r - patch + ext[0], r - patch:r - patch + ext[1], r - patch:r - patch + ext[2]]
    sw = np.zeros(core)
    swv = np.zeros(core)
    for dx in range(-search, search + 1):
        for dy in range(-search, search + 1):
            for dz in range(-search, search + 1):
                sh = block[r - patch + dx:r - patch + dx + ext[0], r - patch + dy:r - patch + dy + ext[1], r - patch + dz:r - patch + dz + ext[2]]
                box = _box_sum((base - sh) ** 2, ps) / ps**3
                w = np.exp(-box / h)
                vj = block[r + dx:r + dx + core[0], r + dy:r + dy + core[1], r + dz:r + dz + core[2]]
                sw += w
                swv += w * vj * vj
    with np.errstate(invalid="ignore", divide="ignore"):
        est = np.where(sw > 0, swv / sw - 2 * sigma * sigma, 0.0)
    return np.sqrt(np.maximum(est, 0.0))
