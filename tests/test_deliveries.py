"""Delivered files: every form of stored number, broken files, and scans in parts."""

from __future__ import annotations

import gzip
import os
import re
import struct
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxsky.operators.blocks import overlay, retile, volume_tiles
from voxsky.operators.correlation import correlate_volumes
from voxsky.plans import deliveries
from voxsky.sources import fits


def hdu(cards: list[tuple], data: np.ndarray | None = None) -> bytes:
    raw = b"" if data is None else data.tobytes()
    return fits.header_bytes(cards) + raw + b"\0" * (-len(raw) % 2880)


def exposure(order: str = "ivm", cut: int | None = None) -> bytes:
    """A made-up exposure of 3 x 40 pixels: scaled image with a blank pixel, mask shifted to unsigned, variance."""
    shape = [("NAXIS", 2), ("NAXIS1", 40), ("NAXIS2", 3)]
    image = np.arange(120, dtype=">i2").reshape(3, 40)
    planes = {
        "i": hdu([("XTENSION", "IMAGE"), ("BITPIX", 16), *shape, ("EXTNAME", "IMAGE"), ("BSCALE", 0.5), ("BZERO", 100.0), ("BLANK", 7), ("CRVAL1", 12.5)], image),
        "m": hdu([("XTENSION", "IMAGE"), ("BITPIX", 16), *shape, ("EXTNAME", "MASK"), ("BZERO", 32768)], np.full((3, 40), -32768 + 5, ">i2")),
        "v": hdu([("XTENSION", "IMAGE"), ("BITPIX", -32), *shape, ("EXTNAME", "VARIANCE")], np.full((3, 40), 2.5, ">f4")),
    }
    first = hdu([("SIMPLE", True), ("BITPIX", 8), ("NAXIS", 0), ("FILTER", "r"), ("DATE-OBS", "2025-06-18T19:23:24.5")])
    first = first.replace(b"END" + b" " * 77, b"FLUXMAG0=              2.5D+11".ljust(80) + b"END" + b" " * 77, 1)[:2880]
    return (first + b"".join(planes[k] for k in order))[:cut]


def test_exposures_are_decoded_by_their_headers(spark):
    files = {"a/instcal0001.2.fits": exposure(), "a/instcal0001.3.fits": exposure("mvi"), "a/instcal0001.4.fits": exposure("im"), "a/instcal0001.5.fits": exposure(cut=9000),
             "a/instcal0001.6.fits": b"no FITS", "a/instcal0001.7.fits": b"", "a/other.fits": exposure()}
    found = deliveries.decode_exposures(spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")).collect()
    good = [r for r in found if r.error is None]
    assert sorted((r.ccd, r.x0, r.w) for r in good) == [(2, 0, 32), (2, 32, 8), (3, 0, 32), (3, 32, 8)]
    assert {r.path: r.error for r in found if r.error} == {
        "a/instcal0001.4.fits": "no variance plane", "a/instcal0001.5.fits": "the file is cut short", "a/instcal0001.6.fits": "not a FITS file",
        "a/instcal0001.7.fits": "not a FITS file", "a/other.fits": "the name tells no visit and CCD",
    }
    image = 100 + 0.5 * np.arange(120, dtype=np.float32).reshape(3, 40)
    image[0, 7] = np.nan
    for r in good:
        assert (r.visit, r.band, r.flux_mag0, r.crval1, r.obs_start.microsecond) == ("0001", "r", 2.5e11, 12.5, 500_000)
        assert np.array_equal(np.frombuffer(r.image, "<f4").reshape(3, r.w), image[:, r.x0 : r.x0 + r.w], equal_nan=True)
        assert set(np.frombuffer(r["mask"], "<i4")) == {5} and set(np.frombuffer(r.variance, "<f4")) == {2.5}


def test_newest_delivery_of_a_path_counts_once(spark, tmp_path):
    t = "timestamp'2025-01-01'"
    rows = spark.sql(f"select * from values ('a', {t}, binary('old')), ('a', {t} + interval 1 day, binary('new')), ('a', {t} + interval 1 day, binary('new')), ('b', {t}, binary('b')) v(path, modified_at, content)")
    rows.repartition(3).write.parquet(str(tmp_path / "exposure_fits.parquet"))
    found = deliveries.delivered_files(spark, str(tmp_path), "exposure_fits").collect()
    assert sorted((r.path, bytes(r.content)) for r in found) == [("a", b"new"), ("b", b"b")]


def scan_of(content: bytes) -> np.ndarray:
    """A NIfTI file read with NumPy alone."""
    raw = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    order = "<" if raw[:4] == struct.pack("<i", 348) else ">"
    nd, *dim = struct.unpack_from(f"{order}8h", raw, 40)
    kind = {4: "i2", 16: "f4"}[struct.unpack_from(f"{order}h", raw, 70)[0]]
    offset, slope, inter = struct.unpack_from(f"{order}3f", raw, 108)
    values = np.frombuffer(raw, order + kind, int(np.prod(dim[:nd])), int(offset)).reshape(dim[:nd], order="F")
    return (values * float(slope) + float(inter) if slope else values).astype(np.float32)


def joined(files: dict[str, bytes]) -> dict[str, np.ndarray]:
    """Whole scans by subject, straight from the rule."""
    parts = defaultdict(list)
    for path, content in files.items():
        subject, first, total = re.search(r"([^/]+)/dwi\.(\d+)\.of\.(\d+)", path).groups()
        try:
            parts[subject].append((int(first), path, int(total), scan_of(content)))
        except (ValueError, EOFError, OSError):
            continue
    out = {}
    for subject, found in parts.items():
        if len({(n, v.shape[:3]) for _, _, n, v in found}) > 1:
            continue
        volumes = {}
        for first, _, total, v in sorted(found, key=lambda p: p[:2], reverse=True):
            volumes |= {first + k: v[..., k] for k in range(v.shape[3])}
        if set(range(total)) <= set(volumes):
            out[subject] = np.stack([volumes[k] for k in range(total)], axis=-1)
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scans_in_parts_become_whole(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{root}/scan_nifti.parquet").collect()}
    expected = joined(files)
    blocks = deliveries.scan_parts_concat(spark, root).collect()
    assert {r.subject for r in blocks} == set(expected) and len(expected) > 1
    covered = defaultdict(int)
    for r in blocks:
        box = expected[r.subject][r.x0 : r.x0 + 29, r.y0 : r.y0 + 29, r.z0 : r.z0 + 29]
        assert box.shape == (r.sx, r.sy, r.sz, r.n_vols)
        assert np.array_equal(np.array(r["values"], np.float32), box.ravel(), equal_nan=True)
        covered[r.subject] += box.size
    assert covered == {s: v.size for s, v in expected.items()}
    report = {r.subject: r.status for r in deliveries.scan_parts_report(spark, root).collect()}
    assert {s for s, status in report.items() if status == "ok"} == set(expected)
    assert set(report) == {p.split("/")[-2] for p in files}


def pearson(a: np.ndarray, b: np.ndarray) -> tuple[int, float | None]:
    both = np.isfinite(a) & np.isfinite(b)
    a, b = a[both].astype(np.float64), b[both].astype(np.float64)
    if len(a) < 2 or a.min() == a.max() or b.min() == b.max():
        return len(a), None
    return len(a), pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)


def test_volumes_of_delivered_scans_are_correlated(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scans = joined({r.path: bytes(r.content) for r in spark.read.parquet(f"{root}/scan_nifti.parquet").collect()})
    found = {(r.subject, r.vol_a, r.vol_b): (r.n_voxels, r.correlation) for r in deliveries.scan_volume_correlation(spark, root).collect()}
    assert found == {(s, a, b): pearson(v[..., a], v[..., b]) for s, v in scans.items() for b in range(v.shape[3]) for a in range(b)}


def test_correlation_of_volumes_with_missing_and_constant_values(spark):
    rng = np.random.default_rng(8)
    volume = rng.normal(size=(60, 7)).astype(np.float32)
    volume[:, 1] = 3 * volume[:, 0] + 1e4  # scaled and shifted
    volume[:, 2] = 0.1  # constant
    volume[rng.random((60, 7)) < 0.2] = np.nan
    volume[:, 4] = np.where(np.isfinite(volume[:, 3]), 0.3, rng.normal(size=60))  # constant where the volume before it is known
    volume[1:, 5], volume[:, 6] = np.inf, np.nan  # one value; none
    rows = [("s", 7, volume[i : i + n].ravel().tolist()) for i, n in ((0, 25), (25, 30), (55, 5))]
    blocks = spark.createDataFrame(rows, "subject string, n_vols int, values array<float>").repartition(3)
    found = {(r.vol_a, r.vol_b): (r.n_voxels, r.correlation) for r in correlate_volumes(blocks, ["subject"]).collect()}
    expected = {(a, b): pearson(volume[:, a], volume[:, b]) for b in range(7) for a in range(b)}
    assert found == expected and found[3, 4][1] is None and found[0, 1][1] > 0.999


def test_volumes_from_any_tiles_give_the_same_blocks(spark):
    volume = np.random.default_rng(3).normal(size=(7, 5, 6, 3)).astype(np.float32)

    def blocks(side: tuple[int, int, int]) -> set[tuple]:
        rows = [
            ("s", 7, 5, 6, 3, v, *o, *t.shape, bytearray(t.tobytes()))
            for v in range(3)
            for o, t in volume_tiles(volume[..., v], side)
        ]
        tiles = spark.createDataFrame(rows, "subject string, nx int, ny int, nz int, n_vols int, vol int, x0 int, y0 int, z0 int, sx int, sy int, sz int, values binary")
        return {(r.x0, r.y0, r.z0, r.sx, r.sy, r.sz, tuple(r["values"])) for r in retile(tiles, ["subject"], 4).collect()}

    whole = blocks((7, 5, 6))
    assert whole == blocks((2, 3, 5)) == blocks((4, 4, 4)) and len(whole) == 8
    assert next(b for b in whole if b[:3] == (4, 4, 4))[6] == tuple(volume[4:, 4:, 4:].ravel())


def test_overlay_takes_whole_cells_from_the_first_array(spark):
    schema = "k int, a double, b int"
    left, right = spark.createDataFrame([(1, 1.0, None), (2, None, 5)], schema), spark.createDataFrame([(1, 9.0, 9), (2, 2.0, 2), (3, 3.0, None), (4, None, 1)], schema)
    out = overlay({"left": left, "right": right}, ["k"], F.col("a").isNotNull())
    assert {tuple(r) for r in out.collect()} == {(1, 1.0, None, "left"), (2, 2.0, 2, "right"), (3, 3.0, None, "right")}


def test_archive_holds_every_delivery(spark, sf01):
    archive = deliveries.exposure_archive_merge(spark, sf01)
    by = {r.source: r["count"] for r in archive.groupBy("source").count().collect()}
    assert set(by) == {"tiles", "fits", "csv"} and archive.count() == archive.select("visit", "ccd", "x", "y").distinct().count()
    row = archive.filter("source = 'csv'").orderBy("visit", "ccd", "x", "y").first()
    line = spark.read.parquet(f"{sf01}/flux_csv.parquet").filter(f"line like '{row.visit},{row.ccd},{row.y},{row.x},%'").first().line
    assert float(line.split(",")[-1]) == pytest.approx(row.image, rel=1e-6) and row["mask"] is None


def test_written_archive_names_unusable_files(spark, sf01, tmp_path):
    bad = deliveries.write_archive(spark, sf01, str(tmp_path / "a"))
    every = deliveries.fits_exposure_ingest(spark, sf01)
    assert bad.count() == every.filter("error is not null").count()
    assert spark.read.parquet(str(tmp_path / "a" / "archive")).count() > 0
