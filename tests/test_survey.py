"""Flux scaling across CCDs, light curves, smoothed detection and denoised text."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voxsky.plans import dwi, sources
from voxsky.plans.stack import coadd_footprints, coadd_provenance, stack_cells_redimension, stack_weighted_coadd
from voxsky.sources.tables import SCHEMAS


def _meta(spark, flux):
    names = SCHEMAS["exposure_meta"].names
    rows = [tuple({"visit": v, "ccd": c, "flux_mag0": f}.get(n) for n in names) for (v, c), f in flux.items()]
    return spark.createDataFrame(rows, SCHEMAS["exposure_meta"])


def test_smoothed_significance_matches_loops():
    rng = np.random.default_rng(3)
    v, variance, sigma = rng.normal(size=(12, 12)), rng.uniform(0.5, 2, (12, 12)), 1.3
    v[4, 5] = variance[4, 5] = 0
    got = sources.smoothed_snr(v, variance, sigma)
    reach = math.ceil(3 * sigma)
    for x, y in [(0, 0), (4, 6), (11, 3)]:
        num = den = 0.0
        for i in range(max(0, x - reach), min(12, x + reach + 1)):
            for j in range(max(0, y - reach), min(12, y + reach + 1)):
                k = math.exp(-((i - x) ** 2 + (j - y) ** 2) / (2 * sigma**2))
                num, den = num + k * v[i, j], den + k * k * variance[i, j]
        assert got[x, y] == pytest.approx(num / math.sqrt(den))
    assert np.isnan(sources.smoothed_snr(v, np.zeros((12, 12)), sigma)).all()


def test_smoothing_finds_a_faint_point(spark):
    # A point of total flux 30 spread by its PSF: no single pixel reaches 5 sigma.
    grid = [(x, y) for x in range(1, 21) for y in range(1, 21)]
    light = {(x, y): 30 * math.exp(-((x - 10) ** 2 + (y - 8) ** 2) / (2 * 1.5**2)) / (2 * math.pi * 1.5**2) for x, y in grid}
    assert max(light.values()) < 5
    rows = [(p, x, y, light[x, y], 1.0, False) for p in (1, 2) for x, y in grid] + [(3, 1, 1, float("nan"), float("inf"), True)]
    coadd = spark.createDataFrame(rows, "patch_id bigint, x bigint, y bigint, v double, variance double, no_data boolean")
    psf = spark.createDataFrame([(1, 1.5), (2, None), (3, 1.5)], "patch_id bigint, psf_sigma double")
    found = sources.smoothed_sources_of(coadd, psf).collect()
    assert [(r.patch_id, r.peak_x, r.peak_y, r.inner) for r in found] == [(1, 10, 8, True)]
    assert found[0].snr > 5 and found[0].area > 1


def test_denoised_text_keeps_every_line_in_place(spark):
    # Deliberately damaged text, made up for this test.
    body = "1.5\r\n\n nan \nx1\n-2e1\n.5\n7\n8\n"
    rows = [("s", 1, 1, 2, 2, body), ("s", 1, 1, 2, 2, body), ("s", 0, 1, 1, 1, "\n" * 9 + "5"), ("s", 2, 0, 2, 2, "1"),
            ("e", 0, 1, 1, 1, ""), ("n", 0, 1, 1, 1, None), ("l", 0, 1, 1, 2, "3\n4")]
    cells = dwi.parse_denoised(spark.createDataFrame(rows, SCHEMAS["denoised_text"])).collect()
    got = {(r.subject, r.t, r.x, r.y, r.z): r.value for r in cells}
    assert len(got) == len(cells)
    assert math.isnan(got.pop(("s", 9, 0, 1, 0)))
    first = {("s", 9, 0, 0, 0): 1.5, ("s", 9, 0, 0, 1): None, ("s", 9, 0, 1, 1): None}
    second = {("s", 10, 0, 0, 0): -20.0, ("s", 10, 0, 0, 1): 0.5, ("s", 10, 0, 1, 0): 7.0, ("s", 10, 0, 1, 1): 8.0}
    blank = {("s", t, 0, 0, 0): None for t in range(9)}
    assert got == first | second | blank | {("l", 0, 0, 0, 0): 3.0, ("l", 0, 0, 0, 1): 4.0}
