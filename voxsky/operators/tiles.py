"""Tile operators: dense little-endian planes <-> cell rows.

A tile row carries an origin, a shape and one or more binary planes (C order,
last axis fastest).  Decoding runs in Arrow batches with NumPy inside the
tasks (``mapInArrow``); nothing is collected.  Tiles whose planes are null or
do not hold exactly prod(shape) values are skipped here -- validation jobs
report them separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Cells decoded before they are handed on.
MAX_CELLS = 500_000

_NP = {"f4": np.dtype("<f4"), "i4": np.dtype("<i4"), "f8": np.dtype("<f8")}
_SPARK = {"f4": T.FloatType(), "i4": T.IntegerType(), "f8": T.DoubleType()}
_ARROW = {"f4": pa.float32(), "i4": pa.int32(), "f8": pa.float64()}


def tiles_to_cells(
    df: DataFrame,
    keys: Sequence[str],
    origin: Sequence[str],
    shape: Sequence[str],
    coords: Sequence[str],
    planes: dict[str, str],
    drop_nan: str | None = None,
) -> DataFrame:
    """Explode tiles into one row per element.

    ``origin`` / ``shape`` name the per-axis origin and extent columns and
    ``coords`` the output coordinate names, all in C-order axis order.
    ``planes`` maps binary column -> dtype code ('f4', 'i4', 'f8').  With
    ``drop_nan`` set to a float plane, elements where it is NaN are dropped
    (empty cells).
    """
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, f.nullable) for f in key_fields]
        + [T.StructField(c, T.IntegerType(), False) for c in coords]
        + [T.StructField(p, _SPARK[code], True) for p, code in planes.items()]
    )
    ndim = len(shape)

    def cells(batch: pa.RecordBatch, rows: list[int], tiles: list[tuple[list[int], list[int], dict[str, np.ndarray]]]) -> pa.RecordBatch:
        sizes, places = [], [[] for _ in range(ndim)]
        arrays: dict[str, list[np.ndarray]] = {p: [] for p in planes}
        for org, dims, values in tiles:
            idx = np.arange(math.prod(dims))
            if drop_nan is not None:
                idx = idx[~np.isnan(values[drop_nan])]
            sizes.append(len(idx))
            for axis, at in enumerate(np.unravel_index(idx, dims)):
                places[axis].append((at + org[axis]).astype(np.int32))
            for p in planes:
                arrays[p].append(values[p][idx])
        owner = pa.array(np.repeat(rows, sizes))
        out = [batch.column(batch.schema.get_field_index(k)).take(owner) for k in keys]
        out += [pa.array(np.concatenate(p)) for p in places]
        out += [pa.array(np.concatenate(arrays[p]), type=_ARROW[code]) for p, code in planes.items()]
        return pa.RecordBatch.from_arrays(out, names=[*keys, *coords, *planes])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boxes = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (*origin, *shape)]
            blobs = {p: batch.column(batch.schema.get_field_index(p)) for p in planes}
            rows, tiles, held = [], [], 0
            for row, box in enumerate(zip(*boxes, strict=True)):
                org, dims = list(box[:ndim]), list(box[ndim:])
                if None in box or min(dims) <= 0:
                    continue
                size = math.prod(dims)
                raw = {p: blobs[p][row].as_buffer() for p in planes}
                if any(raw[p] is None or raw[p].size != size * _NP[code].itemsize for p, code in planes.items()):
                    continue
                rows.append(row)
                tiles.append((org, dims, {p: np.frombuffer(raw[p], _NP[code]) for p, code in planes.items()}))
                held += size
                if held >= MAX_CELLS:
                    yield cells(batch, rows, tiles)
                    rows, tiles, held = [], [], 0
            if rows:
                yield cells(batch, rows, tiles)

    return df.select(*keys, *origin, *shape, *planes.keys()).mapInArrow(fn, out_schema)
