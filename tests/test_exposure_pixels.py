"""Pixel-decoding exposure jobs against a NumPy decode of the same tiles."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest

import numpy_ref as ref
from voxsky.functions.scalar import c_format
from voxsky.plans import exposures
from voxsky.sources.tables import SCHEMAS


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_exposure_ingest_status_and_good_pixels(spark, root):
    expected = ref.exposure_status(root)
    got = {(r.visit, r.ccd): (r.status, r.n_good) for r in exposures.exposure_ingest(spark, root).collect()}
    assert got == expected


def test_exposure_cells(spark, root):
    exp = ref.exposure_pixels(root)
    got = exposures.exposure_cells(spark, root).toPandas()
    assert len(got) == len(exp)
    key = ["visit", "ccd", "x", "y"]
    m = exp.merge(got, on=key, suffixes=("_e", "_g"))
    assert len(m) == len(exp)
    assert np.array_equal(m.mask_e.values, m.mask_g.values)
    assert np.allclose(m.image_e.values, m.image_g.values, equal_nan=True)
    assert np.allclose(m.variance_e.values, m.variance_g.values, equal_nan=True)


def test_ccd_pixel_stats_and_census(spark, root):
    px = ref.exposure_pixels(root)
    good = px[np.isfinite(px.image) & ((px["mask"] & ref.BAD) == 0)]
    stats = {(r.visit, r.ccd): r for r in exposures.ccd_pixel_stats(spark, root).collect()}
    for (visit, ccd), g in good.groupby(["visit", "ccd"]):
        r = stats[(visit, ccd)]
        assert r.n_good == len(g)
        assert math.isclose(r.sum_v, g.image.astype(float).sum(), rel_tol=1e-9)
        assert r.min_v == float(g.image.min()) and r.max_v == float(g.image.max())
    census = {(r.visit, r.ccd, r.plane): r.n_pixels for r in exposures.mask_plane_census(spark, root).collect()}
    assert len(census) == 7 * len(stats)
    for (visit, ccd), g in px.groupby(["visit", "ccd"]):
        assert census[(visit, ccd, "SAT")] == int(((g["mask"] & 2) != 0).sum())
        assert census[(visit, ccd, "NO_DATA")] == int(((g["mask"] & 256) != 0).sum())


def test_background_median_rank_bound(spark, root):
    px = ref.exposure_pixels(root)
    good = px[np.isfinite(px.image) & ((px["mask"] & ref.BAD) == 0)]
    for r in exposures.ccd_background_median_approx(spark, root).collect():
        vals = np.sort(good[(good.visit == r.visit) & (good.ccd == r.ccd)].image.astype(float).values)
        n = len(vals)
        assert r.n_good == n
        lo, hi = np.searchsorted(vals, r.median_approx, "left") + 1, np.searchsorted(vals, r.median_approx, "right")
        assert hi >= lo and min(abs(k - n / 2) for k in range(lo, hi + 1)) <= 0.01 * n


def test_export_flux_csv_lines(spark, sf01):
    rows = exposures.export_flux_csv(spark, sf01).limit(50).collect()
    for r in rows:
        parts = r.line.split(",")
        assert len(parts) == 5 and int(parts[0]) == r.visit_no and int(parts[2]) == r.row and int(parts[3]) == r.col
        assert parts[4] == "nan" or len(parts[4].split(".")[1]) == 3
    # 0.0625 and 257.625 lie halfway between two printed values; C takes the even one.
    one = spark.createDataFrame([([0.0625, float("nan"), 1.5],), ([257.625],)], "v array<double>")
    assert [r[0] for r in one.select(c_format("v", "%.3f")).collect()] == ["0.062,nan,1.500", "257.625"]
    assert one.select(c_format("v", "%1.4e")).collect()[1][0] == "2.5762e+02"


def test_contradicting_tiles_make_an_exposure_incomplete(spark):
    plane = lambda value: bytearray(np.full(32 * 64, value, "<f4").tobytes())
    tile = lambda ccd, value: ("v", ccd, 0, 0, 32, 64, plane(value), plane(0), plane(1))
    tiles = spark.createDataFrame([tile(1, 5), tile(1, 5), tile(2, 5), tile(2, 6)], SCHEMAS["exposure_tiles"])
    now = datetime(2025, 1, 1)
    meta = spark.createDataFrame([("v", ccd, "r", now, *[1.0] * 12, now) for ccd in (1, 2)], SCHEMAS["exposure_meta"])
    found = {r.ccd: (r.status, r.n_good) for r in exposures.exposure_ingest_of(tiles, meta).collect()}
    assert found == {1: ("ok", 32 * 64), 2: ("incomplete", None)}
