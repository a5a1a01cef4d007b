"""Small inputs with answers that follow from the definitions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxsky.functions.scalar import patch_id, patch_xy
from voxsky.operators.clip import clip_pass, sigma_clip_converge
from voxsky.operators.stencil import nlmeans_kernel
from voxsky.plans import stack
from voxsky.plans.dwi import valid_tiles_of
from voxsky.plans.dwi_mask import mask_cells, mask_tiles_of, noise_sigma_of, otsu_of
from voxsky.plans.stack import clipped_passes, weighted_coadd_of
from voxsky.sources.tables import SCHEMAS


def _pixels(spark, values):
    return spark.createDataFrame([(1, i + 1, 1, 1, float(v), 1.0, 0) for i, v in enumerate(values)],
                                 "patch_id bigint, t bigint, x bigint, y bigint, v float, variance float, mask int")


def _clipped(spark, values):
    out = clipped_passes(_pixels(spark, values), 5.0, 2)[-1]
    return out.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("double"))).first()


def _converged(spark, values):
    return sigma_clip_converge(_pixels(spark, values), ["patch_id", "x", "y"], "v", 5.0, 0).collect()


def test_clip_nothing_below_27_values(spark):
    n, s = _clipped(spark, [10] * 23 + [1000])
    assert n == 24 and s == 1230
    r = _converged(spark, [10] * 23 + [1000])[0]
    assert r.n_kept == 24 and r.total == 1230


def test_clip_outlier_then_constant_pixel(spark):
    # Strict bounds: pass 1 removes 1000, pass 2 has sd 0 and drops everything.
    n, _ = _clipped(spark, [10] * 26 + [1000])
    assert n == 0
    r = _converged(spark, [10] * 26 + [1000])[0]
    assert r.n_kept == 26 and r.total == 260 and r.passes == 1


def test_single_value_pixel(spark):
    n, _ = _clipped(spark, [7])
    assert n == 0
    r = _converged(spark, [7])[0]
    assert r.n_kept == 1 and r.total == 7 and r.passes == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e3, 1e3, allow_nan=False, width=32), min_size=1, max_size=40), st.floats(0.5, 3.0))
def test_converge_matches_python_loop(spark, values, k):
    vals = [float(np.float32(v)) for v in values]
    a = list(vals)
    passes = 0
    while True:
        m = sum(a) / len(a)
        s = math.sqrt(sum((x - m) ** 2 for x in a) / len(a))
        b = [x for x in a if m - k * s <= x <= m + k * s] or a
        if len(b) == len(a):
            break
        a, passes = b, passes + 1
    r = sigma_clip_converge(_pixels(spark, vals), ["patch_id", "x", "y"], "v", k, 0).first()
    assert r.n_kept == len(a) and r.passes == passes and math.isclose(r.total, sum(a), rel_tol=1e-9, abs_tol=1e-6)


def test_converging_a_pixel_of_very_many_visits(spark):
    # Longer than an Arrow batch, with outliers that come to light one after the other.
    n = 150_000
    cells = spark.range(n).select(F.lit(1).alias("patch_id"), (F.col("id") % 2).alias("x"), F.when(F.col("id") < 12, F.pow(F.lit(40.0), F.col("id") / 2)).otherwise(F.col("id") % 3).alias("v"))
    got = {r.x: r for r in sigma_clip_converge(cells, ["patch_id", "x"], "v", 5.0, 0).collect()}
    for x in (0, 1):
        a, passes = np.array([40.0 ** (i / 2) if i < 12 else i % 3 for i in range(x, n, 2)]), 0
        while not (keep := abs(a - a.mean()) <= 5 * a.std()).all():
            a, passes = a[keep], passes + 1
        assert (got[x].n_kept, got[x].passes) == (len(a), passes) and passes > 2 and math.isclose(got[x].total, a.sum())


def test_weighted_mean_and_variance(spark):
    cells = spark.createDataFrame([(1, 1, 1, 1, 10.0, 1.0, 0), (1, 2, 1, 1, 20.0, 4.0, 0)],
                                  "patch_id bigint, t bigint, x bigint, y bigint, v float, variance float, mask int")
    w = spark.createDataFrame([(1, 1, 1.0), (1, 2, 0.25)], "patch_id bigint, t bigint, weight double")
    co = {(r.x, r.y): r for r in weighted_coadd_of(cells, w).collect()}
    assert len(co) == 400
    assert math.isclose(co[(1, 1)].v, 12.0) and math.isclose(co[(1, 1)].variance, 0.8)
    empty = co[(2, 2)]
    assert math.isnan(empty.v) and empty.variance == float("inf") and empty.no_data and empty.n_inputs == 0


def test_patch_id_packing(spark):
    r = spark.range(1).select(patch_id(F.lit(13), F.lit(10)).alias("p")).select("p", *patch_xy(F.col("p"))).first()
    assert tuple(r) == (1310, 13, 10)


def volume_rows(spark, volumes: dict[tuple[str, int], np.ndarray], kind: str):
    """One dense tile per (subject, vol) with its grid."""
    rows = [(*k, *v.shape, 0, 0, 0, *v.shape, bytearray(v.astype(kind).tobytes())) for k, v in volumes.items()]
    return spark.createDataFrame(rows, f"subject string, vol int, {', '.join(f'{c} int' for c in ('nx', 'ny', 'nz', 'x0', 'y0', 'z0', 'sx', 'sy', 'sz'))}, values binary")


def test_dilation_counts(spark):
    inner, corner = np.zeros((5, 5, 5)), np.zeros((5, 5, 5))
    inner[2, 2, 2] = corner[0, 0, 0] = 1.0
    threshold = spark.createDataFrame([("inner", 0.5), ("corner", 0.5), ("none", 0.5)], "subject string, threshold double")
    tiles = volume_rows(spark, {("inner", 0): inner, ("corner", 0): corner, ("none", 0): np.zeros((2, 2, 2))}, "<f8").drop("vol")
    cells = mask_cells(mask_tiles_of(tiles, threshold)).collect()
    assert Counter((r.subject, r.core) for r in cells) == {("inner", True): 1, ("inner", False): 6, ("corner", True): 1, ("corner", False): 3}


def test_noise_sigma_of_delta(spark):
    # Absent voxels (NaN) count as 0; a volume without any value has no noise level.
    volume = np.full((3, 3, 3), np.nan)
    volume[1, 1, 1] = 1.0
    rows = noise_sigma_of(volume_rows(spark, {("s", 0): volume, ("s", 1): volume * np.nan}, "<f4")).collect()
    assert [r.vol for r in rows] == [0]
    assert math.isclose(rows[0].sigma, math.sqrt(1 / 27), rel_tol=1e-12)


def test_nlmeans_constant_volume():
    block = np.full((13, 13, 13), 10.0)
    out = nlmeans_kernel(block, 5, {"sigma": 2.0})
    assert np.allclose(out, 9.59166, atol=1e-5)


def test_otsu_two_levels(spark):
    levels = np.array([1.0] * 50 + [9.0] * 50).reshape(10, 5, 2)
    tiles = volume_rows(spark, {("a", 0): levels, ("b", 0): np.full((2, 1, 1), 3.0)}, "<f8")
    thr = {r.subject: r.threshold for r in otsu_of(tiles).collect()}
    assert 1.0 < thr["a"] < 9.0 and thr["a"] < 1.1
    assert thr["b"] == 3.0


def test_contradicting_tiles_are_rejected(spark):
    header = spark.createDataFrame([("s", 4, 2, 2, 3)], "subject string, nx int, ny int, nz int, n_vols int")
    one, two = (bytearray(np.full(8, v, "<f4").tobytes()) for v in (1, 2))
    # Volume 0: a repeated tile beside another; volume 1: two tiles with one origin; volume 2: two that overlap.
    boxes = [(0, 0, one), (0, 0, one), (0, 2, two), (1, 0, one), (1, 0, two), (1, 2, one), (2, 0, one), (2, 1, one)]
    tiles = spark.createDataFrame([("s", v, x, 0, 0, 2, 2, 2, b) for v, x, b in boxes], SCHEMAS["dwi_tiles"])
    assert Counter((r.vol, r.x0) for r in valid_tiles_of(tiles, header).collect()) == {(0, 0): 1, (0, 2): 1, (1, 2): 1}


def _rotation(seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(3, 3)))
    return q


def _gradients():
    dirs = np.array([(1, 1, 0), (1, -1, 0), (1, 0, 1), (1, 0, -1), (0, 1, 1), (0, 1, -1)], dtype=float) / np.sqrt(2)
    b = np.array([0.0] + [1000.0] * 6 + [5.0] + [2000.0] * 6)
    g = np.vstack([[0, 0, 0], dirs, [1, 0, 0], dirs])
    return b, g


def test_clip_pass_keeps_strict_bounds(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3]], "g string, v double")
    assert clip_pass(df, ["g"], "v", 1.0, ddof=1).count() == 1


def test_detection_ignores_pixels_without_a_positive_variance(spark):
    rows = [(1, 5, 5, 9.0, 0.0, False), (1, 8, 8, 9.0, -1.0, False), (1, 11, 11, 9.0, 1.0, False), (1, 14, 14, 9.0, float("nan"), False), (1, 3, 3, 9.0, None, False)]
    coadd = spark.createDataFrame(rows, "patch_id bigint, x bigint, y bigint, v double, variance double, no_data boolean")
    found = stack.footprints_of(coadd).collect()
    assert [(r.peak_x, r.peak_y) for r in found] == [(11, 11)]


def test_many_patches_never_hold_a_full_sketch_each(spark, sf001):
    visits = stack.patch_distinct_visits_approx(spark, sf001)
    exact = stack.stack_cells_redimension(spark, sf001).groupBy("patch_id").agg(F.count("*").alias("n"), F.count_distinct("t").alias("visits"))
    rows = visits.join(exact, "patch_id", "full").collect()
    assert rows and all(r.n_cells == r.n and abs(r.n_visits_approx - r.visits) <= 0.05 * r.visits for r in rows)
    # Hash tables of fixed-size sketches don't spill; object aggregates fall back to sorting.
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan
