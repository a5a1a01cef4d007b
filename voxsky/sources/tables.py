"""Explicit schemas and readers for the raw input tables.

Every job reads its inputs through :func:`read_table`, so the scan carries a
declared schema (no inference), and Catalyst can push filters and column
pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voxsky.session import bound_batches

_S, _I, _L, _D, _F, _B, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.FloatType(),
    T.BinaryType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Diffusion volumes cut into tiles; values are little-endian float32, C order.
    "dwi_tiles": _schema(
        ("subject", _S), ("vol", _I), ("x0", _I), ("y0", _I), ("z0", _I),
        ("sx", _I), ("sy", _I), ("sz", _I), ("values", _B),
    ),
    # One row per subject and header revision.
    "dwi_headers": _schema(
        ("subject", _S), ("revision", _I), ("site", _S), ("scanner", _S),
        ("data_form", _S), ("nx", _I), ("ny", _I), ("nz", _I), ("n_vols", _I),
        ("voxel_x_mm", _D), ("voxel_y_mm", _D), ("voxel_z_mm", _D),
        ("affine", _S), ("scanned_at", _TS), ("received_at", _TS), ("notes", _S),
    ),
    # Whole sidecar text files (bval / bvec / notes).
    "gradient_files": _schema(("path", _S), ("modified_at", _TS), ("body", _S)),
    # Text printed by an external denoising step, one value a line.
    "denoised_text": _schema(
        ("subject", _S), ("instance_id", _L), ("nx", _I), ("ny", _I), ("nz", _I), ("body", _S),
    ),
    # Wide CSV exports, one line per row.
    "series_csv": _schema(("path", _S), ("line_no", _L), ("line", _S)),
    # CCD exposure tiles with image, mask and variance planes.
    "exposure_tiles": _schema(
        ("visit", _S), ("ccd", _I), ("y0", _I), ("x0", _I), ("h", _I), ("w", _I),
        ("image", _B), ("mask", _B), ("variance", _B),
    ),
    # Per-CCD metadata deliveries.
    "exposure_meta": _schema(
        ("visit", _S), ("ccd", _I), ("band", _S), ("obs_start", _TS),
        ("exp_time", _D), ("airmass", _D), ("psf_sigma", _D), ("flux_mag0", _D),
        ("crval1", _D), ("crval2", _D), ("crpix1", _D), ("crpix2", _D),
        ("cd11", _D), ("cd12", _D), ("cd21", _D), ("cd22", _D),
        ("received_at", _TS),
    ),
    # CCD pixel CSV exports as text lines.
    "flux_csv": _schema(("path", _S), ("line", _S)),
    # Warped patch pixels across visits: the pixel stack.
    "stack_cells": _schema(
        ("patch_id", _L), ("t", _L), ("x", _L), ("y", _L),
        ("v", _F), ("variance", _F), ("mask", _I),
    ),
    # Observing log of the visits in the pixel stack.
    "stack_visits": _schema(
        ("t", _L), ("visit", _S), ("obs_start", _TS), ("psf_sigma", _D), ("received_at", _TS),
    ),
    # Exposures and scans as whole files.
    "exposure_fits": _schema(("path", _S), ("modified_at", _TS), ("content", _B)),
    "scan_nifti": _schema(("path", _S), ("modified_at", _TS), ("content", _B)),
    # Sky-map configuration.
    "tracts": _schema(
        ("tract_id", _I), ("ra", _D), ("dec", _D), ("radius_deg", _D),
        ("pixel_scale_arcsec", _D), ("patch_inner", _I), ("patch_border", _I),
        ("projection", _S),
    ),
}


# Files that one micro-batch reads, so that many small files don't make as many batches.
BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return bound_batches(spark).read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open ``path`` (a folder of Parquet files, or one file) as a streaming source.

    A single file is addressed by a glob that matches only itself, since the
    file stream source watches folders.  New files in the folder are picked
    up by later triggers.  A micro-batch takes ``max_files_per_trigger`` files,
    or as many as hold ``BATCH_BYTES`` when that is None.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
