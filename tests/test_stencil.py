"""Neighbourhood windows on tiles give what NumPy gives on the padded grid."""

from __future__ import annotations

import numpy as np
import pytest

from voxsky.operators.blocks import volume_tiles
from voxsky.operators.stencil import map_overlap


def kernel():
    def window_sum(block, r, params):
        """Weighted sum along x, y and z, with other weights at each distance, so that a misplaced value shows."""
        core = [s - 2 * r for s in block.shape]
        out = np.zeros(core)
        for axis in range(3):
            for k in range(2 * r + 1):
                at = [slice(r, r + c) for c in core]
                at[axis] = slice(k, k + core[axis])
                out += (k + 1) * (axis + 1) * block[tuple(at)]
        return out

    return window_sum


@pytest.mark.parametrize(("mode", "shape", "r", "tile"), [
    ("symmetric", (24, 3, 2), 5, 6), ("symmetric", (24, 3, 2), 5, 8), ("symmetric", (17, 1, 2), 4, 3), ("reflect", (24, 2, 1), 5, 9), ("reflect", (9, 12, 3), 4, 24),
])
def tiles_of(spark, volumes: dict[str, np.ndarray], side: tuple[int, int, int], **more: float):
    """Volumes cut into float32 tiles, with their grid and more columns."""
    rows = [
        (name, *v.shape, *o, *t.shape, bytearray(t.astype("<f4").tobytes()), *more.values())
        for name, v in volumes.items() for o, t in volume_tiles(v, side)
    ]
    ints = ", ".join(f"{c} int" for c in ("nx", "ny", "nz", "x0", "y0", "z0", "sx", "sy", "sz"))
    return spark.createDataFrame(rows, f"s string, {ints}, values binary" + "".join(f", {c} double" for c in more))


def whole(rows) -> dict[str, np.ndarray]:
    """Volumes put together from float64 tiles."""
    out = {}
    for r in rows:
        volume = out.setdefault(r.s, np.full((r.nx, r.ny, r.nz), np.nan))
        volume[r.x0:r.x0 + r.sx, r.y0:r.y0 + r.sy, r.z0:r.z0 + r.sz] = np.frombuffer(r["values"], "<f8").reshape(r.sx, r.sy, r.sz)
    return out


@pytest.mark.parametrize(("mode", "shape", "r", "tile"), [
    ("symmetric", (24, 3, 2), 5, 6), ("symmetric", (24, 3, 2), 5, 8), ("symmetric", (17, 1, 2), 4, 3), ("reflect", (24, 2, 1), 5, 9), ("reflect", (9, 12, 3), 4, 24),
    ("outside", (9, 12, 3), 2, 4),
])
def test_tiles_of_any_size_see_their_whole_halo(spark, mode, shape, r, tile):
    grid = np.random.default_rng(0).normal(size=shape).astype(np.float32).astype(float)
    padded = np.pad(grid, r, constant_values=np.nan) if mode == "outside" else np.pad(grid, r, mode=mode)
    expected = kernel()(padded, r, {})
    for side in [(7, 2, 2), (100, 100, 100)]:
        found = whole(map_overlap(tiles_of(spark, {"a": grid}, side), ["s"], r, tile, mode, kernel()).collect())
        assert np.allclose(found["a"], expected, equal_nan=True)


def test_volumes_without_tiles_and_named_blocks(spark):
    grid = np.ones((5, 5, 5))
    tiles = tiles_of(spark, {"a": grid}, (5, 5, 5), p=3.0)
    times = lambda block, r, params: block * params["p"]
    volumes = spark.createDataFrame([("a", 5, 5, 5, 3.0), ("b", 2, 2, 2, 4.0)], "s string, nx int, ny int, nz int, p double")
    found = whole(map_overlap(tiles, ["s"], 0, 3, "outside", times, ["p"], volumes).collect())
    assert (found["a"] == 3).all() and (found["b"] == 0).all()
    blocks = spark.createDataFrame([("a", 3, 0, 0)], "s string, bx int, by int, bz int")
    one = map_overlap(tiles, ["s"], 0, 3, "outside", times, ["p"], volumes, blocks).collect()
    assert [(r.s, r.x0, r.sx) for r in one] == [("a", 3, 2)]
