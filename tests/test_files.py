"""FITS and NIfTI writers and readers: hand-built bytes and round trips."""

from __future__ import annotations

import glob
import os
import struct
import tempfile

import numpy as np

from voxsky.plans import deliveries, files, stack
from voxsky.sources import fits, nifti


def test_fits_header_cards_by_the_standard():
    raw = fits.hdu_bytes(np.arange(6, dtype=">f4").reshape(2, 3), True, [("FLUXMAG0", 1.5e11), ("FILTER", "r")])
    assert len(raw) % 2880 == 0
    cards = [raw[i:i + 80].decode() for i in range(0, 2880, 80)]
    assert cards[0].startswith("SIMPLE  =                    T")
    assert cards[1].startswith("BITPIX  =                  -32")
    assert cards[3].startswith("NAXIS1  =                    3")
    assert any(c.startswith("END") for c in cards)
    data = raw[2880:2880 + 24]
    assert struct.unpack(">6f", data) == (0.0, 1.0, 2.0, 3.0, 4.0, 5.0)


def test_fits_exposure_round_trip_and_bands():
    d = tempfile.mkdtemp(prefix="fits-rt-")
    img = np.random.default_rng(0).normal(size=(32, 64)).astype(np.float32)
    img[3, 4] = np.nan
    msk = np.arange(32 * 64, dtype=np.int32).reshape(32, 64) % 300
    var = np.full((32, 64), np.inf, dtype=np.float32)
    path = os.path.join(d, "instcal0001.7.fits")
    with fits.open_output(path) as f:
        f.write(fits.encode_exposure(img, msk, var, [("FLUXMAG0", 2.5e11), ("CRVAL1", 213.6)]))
    header, planes = fits.read_planes(path)
    assert header["FLUXMAG0"] == 2.5e11 and header["CRVAL1"] == 213.6
    assert np.array_equal(planes["image"], img, equal_nan=True)
    assert np.array_equal(planes["mask"], msk) and np.array_equal(planes["variance"], var)
    with fits.open_random(path) as f:
        bands = list(fits.read_exposure_bands(f, 10))
    assert [b[1] for b in bands] == [0, 10, 20, 30]
    assert np.array_equal(np.vstack([b[3] for b in bands]), img, equal_nan=True)


def test_nifti_header_layout_and_round_trip():
    d = tempfile.mkdtemp(prefix="nii-rt-")
    arr = np.random.default_rng(1).normal(size=(4, 5, 6, 3)).astype(np.float32)
    aff = np.array([[-1.25, 0, 0, 12.96], [0, 1.25, 0, -10.835], [0, 0, 1.25, -14.991], [0, 0, 0, 1]])
    path = os.path.join(d, "s1", "dwi.nii.gz")
    nifti.write_volume(path, arr, aff)
    import gzip

    raw = gzip.open(path).read()
    assert struct.unpack_from("<i", raw, 0)[0] == 348 and raw[344:348] == b"n+1\0"
    assert struct.unpack_from("<8h", raw, 40)[:5] == (4, 4, 5, 6, 3)
    assert struct.unpack_from("<h", raw, 70)[0] == 16
    hdr, back = nifti.read_volume(path)
    assert np.array_equal(back, arr)
    assert np.allclose(hdr["affine"], aff, atol=1e-5)
    vols = list(nifti.iter_volumes(path))
    assert len(vols) == 3 and np.array_equal(vols[1][2], arr[..., 1])


def test_coadd_fits_export_reads_back(spark, sf01):
    out = tempfile.mkdtemp(prefix="coadd-fits-")
    manifest = files.export_coadd_fits(spark, sf01, out).collect()
    co = stack.stack_weighted_coadd(spark, sf01).toPandas()
    mask = stack.coadd_mask_union(spark, sf01).toPandas()
    assert len(manifest) == co.patch_id.nunique() and all(r.n_pixels == 400 for r in manifest)
    for r in manifest[:3]:
        _, planes = fits.read_planes(r.path)
        c = co[co.patch_id == r.patch_id]
        m = mask[mask.patch_id == r.patch_id]
        assert np.array_equal(planes["image"][c.y - 1, c.x - 1], c.v.values, equal_nan=True)
        assert np.array_equal(planes["variance"][c.y - 1, c.x - 1], c.variance.values)
        assert np.array_equal(planes["mask"][m.y - 1, m.x - 1], m["mask"].values)
    again = files.export_coadd_fits(spark, sf01, out).collect()
    assert sorted(r.path for r in again) == sorted(r.path for r in manifest)
    assert len(glob.glob(os.path.join(out, "*.fits"))) == len(manifest)


def test_fits_ingest_from_written_exposures(spark, sf01):
    from voxsky.plans import exposures
    from voxsky.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="instcal-")
    tiles = read_table(spark, sf01, "exposure_tiles").dropDuplicates(["visit", "ccd", "y0", "x0"])
    meta = exposures.current_meta_of(read_table(spark, sf01, "exposure_meta"))
    files.write_exposure_fits(tiles, meta, out).collect()
    found = deliveries.decode_exposures(deliveries.folder_files(spark, out, "*.fits"))
    assert found.filter("error is not null").count() == 0
    back = found.select(tiles.columns)
    ok = exposures.ok_exposures(tiles, meta)
    orig = exposures.exposure_cells_of(tiles, ok)
    cells = exposures.exposure_cells_of(back, ok)
    assert cells.exceptAll(orig).count() == 0 and orig.exceptAll(cells).count() == 0
    m = found.select("visit", "ccd", "flux_mag0").distinct()
    assert m.exceptAll(meta.select("visit", "ccd", "flux_mag0").join(m.select("visit", "ccd"), ["visit", "ccd"])).count() == 0


def test_files_cut_short_are_named_and_give_no_tiles(spark):
    d = tempfile.mkdtemp(prefix="cut-")
    whole = np.ones((4, 5, 6, 3), dtype=np.float32)
    for subject in ("0001", "0002"):
        nifti.write_volume(os.path.join(d, subject, "dwi.nii.gz"), whole, np.eye(4))
    with open(os.path.join(d, "0002", "dwi.nii.gz"), "r+b") as f:
        f.truncate(os.path.getsize(f.name) // 2)
    parts, tiles = deliveries.decode_scans(deliveries.folder_files(spark, d, "*.nii*"))
    assert {(r.subject, r.vol) for r in tiles.collect()} == {("0001", 0), ("0001", 1), ("0001", 2)}
    found = {r.subject: r for r in parts.collect()}
    assert found["0001"].error is None and found["0001"].part_vols == 3
    assert found["0002"].error
