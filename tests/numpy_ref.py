"""Independent NumPy versions of the pixel and voxel jobs, for tests.

They read the Parquet tables with pandas and compute each result directly
from the definitions, with no Spark involved.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

BAD = 287


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def current_meta(root: str) -> pd.DataFrame:
    m = table(root, "exposure_meta").drop_duplicates()
    return m.sort_values("received_at").groupby(["visit", "ccd"], as_index=False).tail(1)


def exposure_status(root: str) -> dict:
    """(visit, ccd) -> (status, n_good) by the validation rules."""
    tiles = table(root, "exposure_tiles")
    tiles = tiles.drop_duplicates()
    meta = current_meta(root).set_index(["visit", "ccd"])
    out = {}
    keys = set(map(tuple, tiles[["visit", "ccd"]].drop_duplicates().values)) | set(meta.index)
    for key in keys:
        t = tiles[(tiles.visit == key[0]) & (tiles.ccd == key[1])]
        if key not in meta.index:
            out[key] = ("no_metadata", None)
            continue
        if len(t) == 0:
            out[key] = ("missing_tiles", None)
            continue
        readable = all(
            all(getattr(r, p) is not None and len(getattr(r, p)) == r.h * r.w * 4 for p in ("image", "mask", "variance")) for r in t.itertuples()
        )
        if not readable:
            out[key] = ("unreadable", None)
            continue
        cover = np.zeros((32, 64), dtype=int)
        inside = True
        for r in t.itertuples():
            if r.y0 < 0 or r.x0 < 0 or r.y0 + r.h > 32 or r.x0 + r.w > 64:
                inside = False
                continue
            cover[r.y0:r.y0 + r.h, r.x0:r.x0 + r.w] += 1
        if not inside or not (cover == 1).all():
            out[key] = ("incomplete", None)
            continue
        m = meta.loc[key]
        cols = ["flux_mag0", "crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22"]
        if any(pd.isna(m[c]) for c in cols):
            out[key] = ("no_calibration", None)
            continue
        n_good = 0
        for r in t.itertuples():
            img = np.frombuffer(r.image, "<f4")
            msk = np.frombuffer(r.mask, "<i4")
            n_good += int((np.isfinite(img) & ((msk & BAD) == 0)).sum())
        out[key] = ("ok", n_good)
    return out


def exposure_pixels(root: str) -> pd.DataFrame:
    """Pixels of the 'ok' exposures: visit, ccd, x, y, image, mask, variance."""
    st = exposure_status(root)
    tiles = table(root, "exposure_tiles").drop_duplicates()
    rows = []
    for r in tiles.itertuples():
        if st.get((r.visit, r.ccd), ("",))[0] != "ok":
            continue
        img = np.frombuffer(r.image, "<f4").reshape(r.h, r.w)
        msk = np.frombuffer(r.mask, "<i4").reshape(r.h, r.w)
        var = np.frombuffer(r.variance, "<f4").reshape(r.h, r.w)
        yy, xx = np.mgrid[0:r.h, 0:r.w]
        rows.append(pd.DataFrame({"visit": r.visit, "ccd": r.ccd, "x": (xx + r.x0).ravel(), "y": (yy + r.y0).ravel(),
                                  "image": img.ravel(), "mask": msk.ravel(), "variance": var.ravel()}))
    return pd.concat(rows, ignore_index=True)


def current_headers(root: str) -> pd.DataFrame:
    h = table(root, "dwi_headers").drop_duplicates()
    return h.sort_values("revision").groupby("subject", as_index=False).tail(1).set_index("subject")


def dwi_volumes(root: str) -> dict:
    """subject -> float array [vol, x, y, z] of clean cells (NaN where absent)."""
    h = current_headers(root)
    tiles = table(root, "dwi_tiles").drop_duplicates()
    out = {}
    for r in tiles.itertuples():
        if r.subject not in h.index:
            continue
        hd = h.loc[r.subject]
        n = r.sx * r.sy * r.sz
        if r.values is None or len(r.values) != n * 4 or not (0 <= r.vol < hd.n_vols):
            continue
        if r.x0 < 0 or r.y0 < 0 or r.z0 < 0 or r.x0 + r.sx > hd.nx or r.y0 + r.sy > hd.ny or r.z0 + r.sz > hd.nz:
            continue
        arr = out.setdefault(r.subject, np.full((hd.n_vols, hd.nx, hd.ny, hd.nz), np.nan))
        arr[r.vol, r.x0:r.x0 + r.sx, r.y0:r.y0 + r.sy, r.z0:r.z0 + r.sz] = np.frombuffer(r.values, "<f4").reshape(r.sx, r.sy, r.sz)
    return out


def median_filter(vol: np.ndarray, radius: int = 4) -> np.ndarray:
    side = 2 * radius + 1
    p = np.pad(vol, radius, mode="symmetric")
    win = np.lib.stride_tricks.sliding_window_view(p, (side, side, side))
    return np.median(win.reshape(vol.shape + (-1,)), axis=-1)


def otsu(values: np.ndarray, bins: int = 256) -> float:
    """First bin centre with the largest between-class score.

    Running sums keep scores across empty bins exactly equal, so ties are
    resolved by position as the definition says.
    """
    lo, hi = values.min(), values.max()
    if lo == hi:
        return float(lo)
    width = (hi - lo) / bins
    b = np.minimum(np.floor((values - lo) / width), bins - 1).astype(int)
    c = np.bincount(b, minlength=bins).astype(float)
    centres = lo + (np.arange(bins) + 0.5) * (hi - lo) / bins
    w0 = np.cumsum(c)[:-1]
    s0 = np.cumsum(c * centres)[:-1]
    wt, st = c.sum(), (c * centres).sum()
    w1 = wt - w0
    with np.errstate(invalid="ignore", divide="ignore"):
        score = np.where((w0 > 0) & (w1 > 0), w0 * w1 * (s0 / w0 - (st - s0) / w1) ** 2, 0.0)
    return float(centres[int(np.argmax(score))])


def noise_sigma(vol: np.ndarray) -> float:
    v = np.nan_to_num(vol, nan=0.0)
    p = np.pad(v, 1)
    m6 = (p[2:, 1:-1, 1:-1] + p[:-2, 1:-1, 1:-1] + p[1:-1, 2:, 1:-1] + p[1:-1, :-2, 1:-1] + p[1:-1, 1:-1, 2:] + p[1:-1, 1:-1, :-2]) / 6
    return float(np.sqrt(np.mean(6 / 7 * (v - m6) ** 2)))


def nlmeans_at(vol: np.ndarray, sigma: float, points: list[tuple[int, int, int]]) -> list[float]:
    """Direct NLM at a few voxels (reflect padding without edge repeat)."""
    v = np.nan_to_num(vol, nan=0.0)
    p = np.pad(v, 5, mode="reflect")
    out = []
    for (x, y, z) in points:
        i = np.array([x, y, z]) + 5
        pi = p[i[0] - 1:i[0] + 2, i[1] - 1:i[1] + 2, i[2] - 1:i[2] + 2]
        sw = swv = 0.0
        for dx in range(-4, 5):
            for dy in range(-4, 5):
                for dz in range(-4, 5):
                    j = i + [dx, dy, dz]
                    pj = p[j[0] - 1:j[0] + 2, j[1] - 1:j[1] + 2, j[2] - 1:j[2] + 2]
                    d = np.mean((pi - pj) ** 2)
                    w = np.exp(-d / (np.sqrt(2) * sigma * sigma))
                    sw += w
                    swv += w * p[j[0], j[1], j[2]] ** 2
        out.append(float(np.sqrt(max(swv / sw - 2 * sigma * sigma, 0.0))))
    return out
