"""Diffusion-MRI jobs against direct NumPy computations on the decoded volumes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

import numpy_ref as ref
from voxsky.plans import dwi, dwi_mask


@pytest.fixture(scope="module")
def vols(sf01):
    return ref.dwi_volumes(sf01)


@pytest.fixture(scope="module")
def b0_mean(spark, sf01, vols):
    g = {(r.subject, r.vol): r.is_b0 for r in dwi.gradient_ingest(spark, sf01).collect()}
    out = {}
    for s, arr in vols.items():
        b0 = [v for v in range(arr.shape[0]) if g.get((s, v))]
        if b0:
            out[s] = np.nanmean(arr[b0], axis=0)
    return out


def test_tile_ingest_cells(spark, sf01, vols):
    got = dwi.dwi_tile_ingest(spark, sf01).toPandas()
    n_expected = sum(int(np.isfinite(a).sum()) for a in vols.values())
    assert len(got) == n_expected
    a = vols[got.subject.iloc[0]]
    sample = got.sample(200, random_state=1)
    for r in sample.itertuples():
        assert a[r.vol, r.x, r.y, r.z] == np.float32(r.value)


def test_volume_stats(spark, sf01, vols):
    for r in dwi.dwi_volume_stats(spark, sf01).collect():
        v = vols[r.subject][r.vol]
        v = v[np.isfinite(v)]
        assert r.n == v.size and math.isclose(r.sum_v, v.sum(), rel_tol=1e-9)


def test_median_otsu_mask(spark, sf01, b0_mean):
    filt = dwi_mask.dwi_median_filter(spark, sf01).toPandas()
    thr = {r.subject: r.threshold for r in dwi_mask.dwi_otsu_threshold(spark, sf01).collect()}
    mask = dwi_mask.dwi_brain_mask(spark, sf01).toPandas()
    for s, mean in b0_mean.items():
        expected = ref.median_filter(ref.median_filter(np.nan_to_num(mean, nan=0.0)))
        f = filt[filt.subject == s]
        got = np.zeros_like(expected)
        got[f.x, f.y, f.z] = f.filtered
        assert len(f) == expected.size
        assert np.allclose(got, expected, rtol=1e-12, atol=1e-9)
        t = ref.otsu(expected.ravel())
        assert math.isclose(thr[s], t, rel_tol=1e-9)
        core = expected > t
        dil = core.copy()
        for ax in range(3):
            for sh in (1, -1):
                moved = np.roll(core, sh, axis=ax)
                idx = [slice(None)] * 3
                idx[ax] = 0 if sh == 1 else -1
                moved[tuple(idx)] = False
                dil |= moved
        m = mask[mask.subject == s]
        assert len(m) == int(dil.sum())
        assert bool(np.all(dil[m.x, m.y, m.z]))
        assert np.array_equal(m.core.values, core[m.x, m.y, m.z])


def test_noise_sigma(spark, sf01, vols):
    for r in dwi_mask.dwi_noise_sigma(spark, sf01).collect():
        assert math.isclose(r.sigma, ref.noise_sigma(vols[r.subject][r.vol]), rel_tol=1e-9)


def test_nlmeans_at_sample_voxels(spark, sf01, vols):
    den = dwi_mask.dwi_nlmeans_denoise(spark, sf01).where("vol IN (0, 5)").toPandas()
    sig = {(r.subject, r.vol): r.sigma for r in dwi_mask.dwi_noise_sigma(spark, sf01).collect()}
    sample = den.sample(6, random_state=3)
    for r in sample.itertuples():
        exp = ref.nlmeans_at(vols[r.subject][r.vol], sig[(r.subject, r.vol)], [(r.x, r.y, r.z)])[0]
        assert math.isclose(r.value, exp, rel_tol=1e-9, abs_tol=1e-9)


def test_voxel_series_and_subvolume(spark, sf01, vols):
    s = dwi.dwi_voxel_series(spark, sf01).limit(100).collect()
    for r in s:
        a = vols[r.subject][:, r.x, r.y, r.z]
        assert np.allclose(np.array(r.signal, dtype=float), a, equal_nan=True)
    sub = dwi.dwi_subvolume_extract(spark, sf01).toPandas()
    h = ref.current_headers(sf01)
    for subj, g in sub.groupby("subject"):
        hd = h.loc[subj]
        assert g.vol.max() < 36
        for c, n in (("x", hd.nx), ("y", hd.ny), ("z", hd.nz)):
            assert g[c].min() >= n // 4 and g[c].max() < n // 4 + n // 2


def test_denoised_checksums_add_up(spark, sf001):
    den = dwi_mask.dwi_nlmeans_denoise(spark, sf001).toPandas()
    n_mask = len(den[["subject", "x", "y", "z"]].drop_duplicates())
    sums = dwi_mask.dwi_denoised_checksums(spark, sf001).toPandas().set_index(["subject", "vol"])
    expected = den.groupby(["subject", "vol"]).value.sum()
    assert len(sums) == len(expected) and den.subject.nunique() == 1
    assert (sums.n_voxels == n_mask).all()
    assert np.allclose(sums.sum_value.sort_index(), expected.sort_index(), rtol=1e-6)
    assert np.allclose(sums.subject_sum, expected.sum(), rtol=1e-6)
