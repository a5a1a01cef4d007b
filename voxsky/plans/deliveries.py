"""Exposures and scans delivered as whole files.

Files come as rows of ``path``, ``modified_at`` and ``content``.  Each is decoded once,
by what its own header says, into tiles; a file that can't be used gives one row
with the reason instead, and the others go on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.functions.scalar import is_finite
from voxsky.operators.blocks import ORIGIN, SHAPE, overlay, retile, volume_tiles
from voxsky.operators.correlation import correlate_volumes
from voxsky.operators.tiles import tiles_to_cells
from voxsky.plans.exposures import exposure_cells
from voxsky.plans.flux import flux_cells_redimension
from voxsky.plans.stages import saved
from voxsky.sources import fits, nifti
from voxsky.sources.tables import read_table

EXPOSURE_PATH = re.compile(r"(?:^|/)instcal(\d+)\.(\d+)\.fits$")
SCAN_PATH = re.compile(r"([^/]+)/[^/]*?(?:\.(\d+)\.of\.(\d+))?\.nii(?:\.gz)?$")

# Column of the metadata and the header card that holds it.
CARDS = {
    "exp_time": "EXPTIME", "flux_mag0": "FLUXMAG0", "psf_sigma": "PSFSIGMA", "crval1": "CRVAL1", "crval2": "CRVAL2",
    "crpix1": "CRPIX1", "crpix2": "CRPIX2", "cd11": "CD1_1", "cd12": "CD1_2", "cd21": "CD2_1", "cd22": "CD2_2",
}

EXPOSURE = pa.schema(
    [("path", pa.string()), ("visit", pa.string()), ("ccd", pa.int32()), ("band", pa.string()), ("obs_start", pa.timestamp("us", "UTC"))]
    + [(c, pa.float64()) for c in CARDS]
    + [(c, pa.int32()) for c in ("y0", "x0", "h", "w")]
    + [(c, pa.binary()) for c in fits.PLANES]
    + [("error", pa.string())]
)
SCAN = pa.schema(
    [("path", pa.string()), ("subject", pa.string())]
    + [(c, pa.int32()) for c in ("first", "total", "nx", "ny", "nz", "part_vols")]
    + [("affine", pa.list_(pa.float64())), ("vol", pa.int32())]
    + [(c, pa.int32()) for c in ORIGIN + SHAPE]
    + [("values", pa.binary()), ("error", pa.string())]
)
_DDL = {pa.string(): "string", pa.int32(): "int", pa.float64(): "double", pa.binary(): "binary", pa.timestamp("us", "UTC"): "timestamp", pa.list_(pa.float64()): "array<double>"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)


def delivered_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest delivery of every path, as ``path`` and ``content``.

    Only paths, times and row numbers are compared; contents move only if too many
    files were delivered again to broadcast their list.
    """
    row = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("row")
    files = read_table(spark, root, name).select("path", "modified_at", "content", row)
    again = files.groupBy("path").agg(F.max(F.struct("modified_at", "row")).alias("newest"), F.count("*").alias("n")).filter("n > 1")
    return files.join(again.select("path", "newest"), "path", "left").filter("newest is null or newest.row = row").select("path", "content")


def folder_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """All files below ``folder`` whose names match ``pattern``, as ``path`` and ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return files.load(folder).select("path", "content")


def _number(value: Any) -> float | None:
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _time(value: Any) -> datetime | None:
    try:
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    except (TypeError, ValueError):
        return None


def _exposure_tiles(path: str, content: pa.Buffer, tile: tuple[int, int]) -> Iterator[dict[str, Any]]:
    name = EXPOSURE_PATH.search(path)
    row: dict[str, Any] = {"path": path}
    if name:
        row |= {"visit": name[1], "ccd": int(name[2])}
    try:
        if not name:
            raise ValueError("the name tells no visit and CCD")
        for h, y0, rows, *planes in fits.read_exposure_bands(pa.BufferReader(content), tile[0]):
            band = h.get("FILTER")
            meta = row | {"band": None if band is None else str(band), "obs_start": _time(h.get("DATE-OBS"))} | {c: _number(h.get(k)) for c, k in CARDS.items()}
            for x0 in range(0, planes[0].shape[1], tile[1]):
                cut = [p[:, x0 : x0 + tile[1]].astype(t).tobytes() for p, t in zip(planes, ("<f4", "<i4", "<f4"), strict=True)]
                yield meta | {"y0": y0, "x0": x0, "h": rows, "w": min(tile[1], planes[0].shape[1] - x0)} | dict(zip(fits.PLANES, cut, strict=True))
    except (ValueError, KeyError, TypeError, OverflowError) as e:
        yield row | {"error": str(e) or type(e).__name__}


def decode_exposures(files: DataFrame, tile: tuple[int, int] = (32, 32)) -> DataFrame:
    """Tiles of exposure files, each with the metadata of its header.

    Planes are little-endian float32, int32 and float32, x fastest.  Unusable files
    have one row with ``error`` and no tile.  Planes are checked before the first tile
    is given out, so no file gives only some of its tiles.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = _exposure_tiles(path, content.as_buffer() or pa.py_buffer(b""), tile)
                while some := list(islice(rows, 256)):
                    yield pa.RecordBatch.from_pylist(some, EXPOSURE)

    return files.select("path", "content").mapInArrow(decode, _ddl(EXPOSURE))


def fits_exposure_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Pixel tiles and metadata of every delivered exposure file, and why others can't be used."""
    return decode_exposures(delivered_files(spark, root, "exposure_fits"))


def write_exposures(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write tiles by visit, metadata and rejected files below ``out``; returns the rejected ones."""
    found = saved(fits_exposure_ingest(spark, root), "exposure-files")
    good, meta = found.filter("error is null"), ["visit", "ccd", "band", "obs_start", *CARDS]
    good.select("visit", "ccd", "y0", "x0", "h", "w", *fits.PLANES).repartition("visit", "ccd").write.partitionBy("visit").parquet(f"{out}/tiles")
    good.filter("y0 = 0 and x0 = 0").select(meta).write.parquet(f"{out}/meta")
    found.filter("error is not null").select("path", "visit", "ccd", "error").write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def _scan_rows(path: str, content: pa.Buffer, side: int) -> Iterator[dict[str, Any]]:
    name = SCAN_PATH.search(path)
    row: dict[str, Any] = {"path": path}
    if name:
        row |= {"subject": name[1], "first": int(name[2] or 0)}
    try:
        if not name:
            raise ValueError("the name tells no subject")
        for h, t, volume in nifti.volumes_of(pa.BufferReader(content)):
            if t == 0:
                n = h["shape"][3] if len(h["shape"]) > 3 else 1
                row |= dict(zip(("nx", "ny", "nz"), volume.shape, strict=True)) | {"total": int(name[3] or n), "part_vols": n, "affine": h["affine"].ravel().tolist()}
            for origin, values in volume_tiles(volume, (side,) * 3):
                box = dict(zip(ORIGIN + SHAPE, (*origin, *values.shape), strict=True))
                yield {"path": path, "vol": row["first"] + t, "values": values.astype("<f4").tobytes()} | box
        yield row
    except (ValueError, OSError, EOFError, zlib.error) as e:
        yield row | {"error": str(e) or type(e).__name__}


def decode_scans(files: DataFrame, side: int = 29) -> tuple[DataFrame, DataFrame]:
    """Scan files as (parts, tiles), from one pass that holds one volume at a time.

    ``parts`` has a row a file: its subject, first volume and the scan's number of
    volumes (from its name), grid, volumes, affine and, if it can't be read to its
    end, the ``error``.  ``tiles`` has the volumes of all sound files, cut into tiles.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = _scan_rows(path, content.as_buffer() or pa.py_buffer(b""), side)
                while some := list(islice(rows, 64)):
                    yield pa.RecordBatch.from_pylist(some, SCAN)

    found = saved(files.select("path", "content").mapInArrow(decode, _ddl(SCAN)), "scan-files")
    parts = found.filter("values is null").drop("vol", *ORIGIN, *SHAPE, "values")
    tiles = found.filter("values is not null").select("path", "vol", *ORIGIN, *SHAPE, "values")
    return parts, tiles.join(parts.filter("error is null").drop("error"), "path")


def nifti_volume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Volume tiles with grid and affine of every delivered scan file, and why others can't be read."""
    parts, tiles = decode_scans(delivered_files(spark, root, "scan_nifti"))
    return tiles.unionByName(parts.filter("error is not null"), allowMissingColumns=True)


def scan_status(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which subjects have a whole scan, and which part each volume comes from.

    Returns a row per subject (``status`` is ``ok``, ``missing volumes`` or ``unlike
    parts``, with counts) and, for the whole ones, ``subject``, ``vol`` and ``path``.
    Of parts that overlap, the one that begins first gives the volume.
    """
    sound = parts.filter("error is null")
    last = F.least(F.col("first") + F.col("part_vols"), F.col("total")) - 1
    volumes = sound.filter(F.col("first") <= last).select("subject", "first", "path", F.explode(F.sequence("first", last)).alias("vol"))
    source = volumes.groupBy("subject", "vol").agg(F.min(F.struct("first", "path"))["path"].alias("path"))
    have = source.groupBy("subject").agg(F.count("*").alias("n_found"))
    # A part that can't be read says nothing of its scan but who was scanned.
    of = parts.groupBy("subject").agg(
        F.count("*").alias("n_parts"), F.count("error").alias("n_unreadable"),
        F.max(F.when(F.col("error").isNull(), F.col("total"))).alias("n_vols"),
        F.count_distinct(F.when(F.col("error").isNull(), F.struct("nx", "ny", "nz", "total"))).alias("kinds"),
    )
    status = F.when(F.col("kinds") > 1, "unlike parts").when(F.coalesce("n_found", F.lit(0)) < F.coalesce("n_vols", F.lit(1)), "missing volumes")
    subjects = of.join(have, "subject", "left").select(
        "subject", F.coalesce(status, F.lit("ok")).alias("status"), "n_parts", "n_unreadable", F.coalesce("n_found", F.lit(0)).alias("n_found"), "n_vols"
    )
    return subjects, source.join(subjects.filter("status = 'ok'").select("subject"), "subject")


def concat_scans(parts: DataFrame, tiles: DataFrame, side: int = 29) -> DataFrame:
    """Whole scans from scans in parts, re-cut into blocks that hold every volume."""
    _, source = scan_status(parts)
    chosen = tiles.join(source.select("path", "vol"), ["path", "vol"]).withColumn("n_vols", F.col("total"))
    return retile(chosen, ["subject"], side)


def scan_parts_concat(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of 29 x 29 x 29 voxels with all volumes, of every subject whose parts make a whole scan."""
    return concat_scans(*decode_scans(delivered_files(spark, root, "scan_nifti")))


def scan_volume_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two volumes of each whole scan; moved or spoiled volumes stand out by low values."""
    return correlate_volumes(scan_parts_concat(spark, root), ["subject"])


def scan_parts_report(spark: SparkSession, root: str) -> DataFrame:
    """Which delivered scans are whole, miss volumes, or have parts that don't fit together."""
    parts, _ = decode_scans(delivered_files(spark, root, "scan_nifti"))
    return scan_status(parts)[0]


def write_scans(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the joined scans by subject, and the report on all subjects, which is returned."""
    parts, tiles = decode_scans(delivered_files(spark, root, "scan_nifti"))
    concat_scans(parts, tiles).write.partitionBy("subject").parquet(f"{out}/scans")
    scan_status(parts)[0].write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def merge_archive(tiles: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Pixels of CCDs (``visit ccd x y``) from ``tiles``, else decoded ``files``, else the CSV array ``lines``, wherever finite."""
    sound = files.filter("error is null")
    planes = {"image": "f4", "mask": "i4", "variance": "f4"}
    decoded = tiles_to_cells(sound, ["visit", "ccd"], ["y0", "x0"], ["h", "w"], ["y", "x"], planes)
    # The CSV array counts rows in x and columns in y.
    fluxes = lines.select(
        "visit", F.col("ccd").cast("int").alias("ccd"), F.col("y").cast("int").alias("x"), F.col("x").cast("int").alias("y"),
        F.col("flux").alias("image"), F.lit(None).cast("int").alias("mask"), F.lit(None).cast("float").alias("variance"),
    )
    return overlay({"tiles": tiles, "fits": decoded, "csv": fluxes}, ["visit", "ccd", "x", "y"], is_finite(F.col("image")))


def exposure_archive_merge(spark: SparkSession, root: str) -> DataFrame:
    """One archive of CCD pixels, each from the best delivery that has a finite value there."""
    return merge_archive(exposure_cells(spark, root), fits_exposure_ingest(spark, root), flux_cells_redimension(spark, root))


def write_archive(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the pixel archive by visit, and the files that can't be used with the reason; returns the latter."""
    files = saved(fits_exposure_ingest(spark, root), "exposure-files")
    archive = merge_archive(exposure_cells(spark, root), files, flux_cells_redimension(spark, root))
    archive.write.partitionBy("visit").parquet(f"{out}/archive")
    files.filter("error is not null").select("path", "error").write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")
