"""Operators on arrays held as dense blocks: cutting them anew and overlaying arrays.

A volume tile row has an origin (``x0 y0 z0``), a shape (``sx sy sz``) and
``values``, little-endian float32 or float64 in C order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN, SHAPE = ("x0", "y0", "z0"), ("sx", "sy", "sz")
GRID, BLOCK = ("nx", "ny", "nz"), ("bx", "by", "bz")
# Tiles that are cut together.
TILES = 256


def volume_tiles(volume: np.ndarray, side: Sequence[int]) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Origin and values of every tile of a volume."""
    for origin in product(*(range(0, n, s) for n, s in zip(volume.shape, side, strict=True))):
        yield origin, volume[tuple(slice(o, o + s) for o, s in zip(origin, side, strict=True))]


def source_index(at: np.ndarray, n: int, mode: str) -> np.ndarray:
    """Grid positions that ``at`` reads on an axis of ``n``; -1 for none.  For modes see :mod:`voxsky.operators.stencil`."""
    if mode == "outside":
        return np.where((at >= 0) & (at < n), at, -1)
    if mode == "symmetric":
        m = at % (2 * n)
        return np.where(m < n, m, 2 * n - 1 - m)
    if mode == "reflect":
        m = at % max(2 * n - 2, 1)
        return np.where(m < n, m, 2 * n - 2 - m)
    raise ValueError(mode)


@lru_cache(maxsize=10_000)
def needed(block: int, side: int, n: int, r: int, mode: str) -> tuple[int, int]:
    """The stretch of an axis that the block from ``block`` on reads with its halo."""
    read = source_index(np.arange(block - r, min(block + side, n) + r), n, mode)
    read = read[read >= 0]
    return int(read.min()), int(read.max()) + 1


@lru_cache(maxsize=100_000)
def _readers(origin: int, size: int, side: int, n: int, r: int, mode: str) -> list[tuple[int, int, int]]:
    """Blocks that read part of a tile on one axis, each with the part's ends."""
    found = []
    for block in range(0, n, side):
        low, high = needed(block, side, n, r, mode)
        low, high = max(low, origin), min(high, origin + size)
        if low < high:
            found.append((block, low, high))
    return found


def _dense(values: pa.Scalar, shape: Sequence[int]) -> np.ndarray:
    """Values of a tile, float32 or float64 by their length."""
    raw = values.as_buffer()
    return np.frombuffer(raw, "<f8" if raw.size == 8 * math.prod(shape) else "<f4").reshape(shape)


def send_pieces(tiles: DataFrame, kept: Sequence[str], side: int, r: int = 0, mode: str = "outside") -> DataFrame:
    """Cut tiles into what each cube of ``side`` voxels reads of them with a halo of ``r``.

    Returns ``kept`` (among them the grid, ``nx ny nz``), the cube's origin
    ``bx by bz``, and the piece as a tile.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, TILES) for b in batches for start in range(0, b.num_rows, TILES)):
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            box = np.array([column(c).to_numpy() for c in (*GRID, *ORIGIN, *SHAPE)]).T.tolist()
            rows, out = [], {c: [] for c in (*BLOCK, *ORIGIN, *SHAPE, "values")}
            for row, (place, values) in enumerate(zip(box, column("values"), strict=True)):
                grid, origin, shape = place[:3], place[3:6], place[6:]
                tile = _dense(values, shape)
                for parts in product(*(_readers(o, s, side, n, r, mode) for o, s, n in zip(origin, shape, grid, strict=True))):
                    piece = tile[tuple(slice(a - o, b - o) for (_, a, b), o in zip(parts, origin, strict=True))]
                    rows.append(row)
                    for name, value in zip(out, (*(p[0] for p in parts), *(p[1] for p in parts), *piece.shape, piece.tobytes()), strict=True):
                        out[name].append(value)
            same = batch.select(list(kept)).take(pa.array(rows, pa.int64()))
            new = [pa.array(v, pa.binary() if c == "values" else pa.int32()) for c, v in out.items()]
            yield pa.RecordBatch.from_arrays([*same.columns, *new], [*kept, *out])

    tiles = tiles.select(*kept, *ORIGIN, *SHAPE, "values").filter("values is not null")
    named = ", ".join(f"{c} {tiles.schema[c].dataType.simpleString()}" for c in kept)
    return tiles.mapInArrow(cut, f"{named}, {', '.join(f'{c} int' for c in (*BLOCK, *ORIGIN, *SHAPE))}, values binary")


def assembled(group: pa.Table, grid: Sequence[int], block: Sequence[int], side: int, r: int = 0, mode: str = "outside") -> tuple[np.ndarray, list[int]]:
    """The part of the grid that a block reads, put together from its pieces, and that part's origin; NaN where there is none."""
    reach = [needed(b, side, n, r, mode) for b, n in zip(block, grid, strict=True)]
    low = [a for a, _ in reach]
    out = np.full([b - a for a, b in reach], np.nan)
    for at, piece in placed_pieces(group, low):
        out[at] = piece
    return out, low


def placed_pieces(group: pa.Table, low: Sequence[int]) -> Iterator[tuple[tuple[slice, ...], np.ndarray]]:
    """Every piece of a group with its place in an array that begins at ``low``."""
    group = group.filter(pc.is_valid(group.column("values")))
    box = np.array([group.column(c).to_numpy() for c in ORIGIN + SHAPE]).T.tolist()
    for place, values in zip(box, group.column("values"), strict=True):
        yield tuple(slice(o - a, o - a + s) for o, s, a in zip(place[:3], place[3:], low, strict=True)), _dense(values, place[3:])


def retile(tiles: DataFrame, keys: Sequence[str], side: int) -> DataFrame:
    """Re-cut single volumes into blocks that hold every volume, with one shuffle.

    ``tiles`` has the ``keys`` of a scan, its grid (``nx ny nz n_vols``), the volume
    number ``vol`` and the columns of a tile, which may be of any size.  Blocks are
    cubes of ``side`` voxels from the grid's origin, smaller at its far edges.
    Their ``values`` are floats, volume fastest, then z, then y, x slowest; voxels
    that no tile covers are NaN.  A task holds one block of all volumes.
    """
    pieces = send_pieces(tiles, [*keys, *GRID, "n_vols", "vol"], side)

    def assemble(group: pa.Table) -> pa.Table:
        first = group.select([*GRID, *BLOCK, "n_vols"]).slice(0, 1).to_pylist()[0]
        origin = [first[b] for b in BLOCK]
        shape = [min(side, first[n] - o) for n, o in zip(GRID, origin, strict=True)]
        block = np.full((*shape, first["n_vols"]), np.nan, np.float32)
        for vol, (at, piece) in zip(group.column("vol").to_pylist(), placed_pieces(group, origin), strict=True):
            block[(*at, vol)] = piece
        flat = pa.array(block.ravel())
        row = {k: group.column(k).slice(0, 1) for k in keys}
        row |= {c: pa.array([int(v)], pa.int32()) for c, v in zip((*ORIGIN, *SHAPE, "n_vols"), (*origin, *shape, first["n_vols"]), strict=True)}
        return pa.table(row | {"values": pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)})

    named = ", ".join(f"{k} {tiles.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{named}, {', '.join(f'{c} int' for c in (*ORIGIN, *SHAPE, 'n_vols'))}, values array<float>"
    return pieces.groupBy(*keys, *BLOCK).applyInArrow(assemble, schema)


def mean_tiles(tiles: DataFrame, keys: Sequence[str], side: int) -> DataFrame:
    """Mean over volumes of every voxel, as dense tiles: ``values`` (float64, NaN without any value) and ``counts`` (int32)."""
    pieces = send_pieces(tiles, [*keys, *GRID], side)

    def mean(group: pa.Table) -> pa.Table:
        first = group.select([*GRID, *BLOCK]).slice(0, 1).to_pylist()[0]
        origin = [first[b] for b in BLOCK]
        shape = [min(side, first[n] - o) for n, o in zip(GRID, origin, strict=True)]
        total, count = np.zeros(shape), np.zeros(shape, np.int32)
        for at, piece in placed_pieces(group, origin):
            known = ~np.isnan(piece)
            total[at] += np.where(known, piece, 0)
            count[at] += known
        values = np.divide(total, count, out=np.full(shape, np.nan), where=count > 0)
        row = {k: group.column(k).slice(0, 1) for k in (*keys, *GRID)}
        row |= {c: pa.array([int(v)], pa.int32()) for c, v in zip(ORIGIN + SHAPE, (*origin, *shape), strict=True)}
        return pa.table(row | {"values": pa.array([values.tobytes()], pa.binary()), "counts": pa.array([count.tobytes()], pa.binary())})

    named = ", ".join(f"{k} {tiles.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{named}, {', '.join(f'{c} int' for c in (*GRID, *ORIGIN, *SHAPE))}, values binary, counts binary"
    return pieces.groupBy(*keys, *BLOCK).applyInArrow(mean, schema)


def overlay(arrays: dict[str, DataFrame], keys: Sequence[str], present: Column) -> DataFrame:
    """One array from several, each cell whole from the first that has it.

    ``arrays`` names cell tables, best first, with the same columns and at most one
    row for each of ``keys``.  A cell counts where ``present`` holds.  ``source`` names
    the array that a cell comes from.
    """
    values = [c for c in next(iter(arrays.values())).columns if c not in keys]
    cells = None
    for n, cell in enumerate(arrays.values()):
        cell = cell.filter(present).select(*keys, *values, F.lit(n).alias("_rank"))
        cells = cell if cells is None else cells.unionByName(cell)
    # Plain numbers a source, not structs: these aggregate in place, without sorting.
    best = F.min("_rank").alias("_best")
    parts = [F.max(F.when(F.col("_rank") == n, F.col(v))).alias(f"_{v}{n}") for n in range(len(arrays)) for v in values]
    joined = cells.groupBy(*keys).agg(best, *parts)
    pick = lambda v: F.element_at(F.array(*(F.col(f"_{v}{n}") for n in range(len(arrays)))), F.col("_best") + 1).alias(v)
    source = F.element_at(F.array(*map(F.lit, arrays)), F.col("_best") + 1).alias("source")
    return joined.select(*keys, *map(pick, values), source)
