"""File export jobs: FITS exposures and co-adds, NIfTI maps.

Writers run inside ``groupBy(key).applyInArrow``: each group writes one file
through ``pyarrow.fs`` and returns a manifest row, so Spark's driver only sees
the manifest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxsky.plans.deliveries import CARDS
from voxsky.sources import fits, nifti

# --------------------------------------------------------------------------
# FITS co-add export
# --------------------------------------------------------------------------

MANIFEST_PATCH = T.StructType([
    T.StructField("patch_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("n_pixels", T.LongType()),
])


def write_patch_fits(coadd: DataFrame, mask: DataFrame, out_dir: str, side: int = 20) -> DataFrame:
    """One FITS file per patch (image v, MASK, VARIANCE; rows y, columns x, one-based coordinates).

    Returns the manifest.  Writing the same patch again overwrites its file.
    """
    px = coadd.join(mask, ["patch_id", "x", "y"]).select("patch_id", "x", "y", "v", "variance", "mask")

    def fn(table: pa.Table) -> pa.Table:
        pid = int(table.column("patch_id")[0].as_py())
        x = table.column("x").to_numpy() - 1
        y = table.column("y").to_numpy() - 1
        img = np.full((side, side), np.nan)
        var = np.full((side, side), np.inf)
        msk = np.zeros((side, side), dtype=np.int32)
        img[y, x] = table.column("v").to_numpy(zero_copy_only=False)
        var[y, x] = table.column("variance").to_numpy(zero_copy_only=False)
        msk[y, x] = table.column("mask").to_numpy(zero_copy_only=False)
        path = f"{out_dir.rstrip('/')}/patch_{pid}.fits"
        with fits.open_output(path) as f:
            f.write(fits.encode_exposure(img, msk, var, [("PATCHID", pid), ("CRPIX1", 1.0), ("CRPIX2", 1.0)]))
        return pa.table({"patch_id": [pid], "path": [path], "n_pixels": [int(img.size)]}, schema=pa.schema([
            ("patch_id", pa.int64()), ("path", pa.string()), ("n_pixels", pa.int64())]))

    return px.groupBy("patch_id").applyInArrow(fn, MANIFEST_PATCH)


def export_coadd_fits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every patch of the weighted co-add as a FITS file; returns the manifest."""
    from voxsky.plans.stack import clean_stack, coadd_mask_of, visit_weights_of, weighted_coadd_of
    from voxsky.plans.stages import materialize
    from voxsky.session import output_root

    cells = clean_stack(spark, root)
    w = visit_weights_of(cells)
    out = out_dir or output_root(spark, "coadd-fits")
    return materialize(write_patch_fits(weighted_coadd_of(cells, w), coadd_mask_of(cells, w), out))


# --------------------------------------------------------------------------
# FITS exposures
# --------------------------------------------------------------------------


def write_exposure_fits(tiles: DataFrame, meta: DataFrame, out_dir: str) -> DataFrame:
    """Write one ``instcal<visit>.<ccd>.fits`` per exposure from tiles and metadata; returns a manifest."""
    from voxsky.plans.exposures import CCD_COLS, CCD_ROWS

    cols = ["visit", "ccd", "y0", "x0", "h", "w", "image", "mask", "variance"]
    m = meta.select("visit", "ccd", "band", "flux_mag0", "crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22", "exp_time", "psf_sigma")
    j = tiles.select(*cols).join(m, ["visit", "ccd"])
    schema = T.StructType([T.StructField("visit", T.StringType()), T.StructField("ccd", T.IntegerType()), T.StructField("path", T.StringType())])

    def fn(table: pa.Table) -> pa.Table:
        d = table.to_pydict()
        img = np.full((CCD_ROWS, CCD_COLS), np.nan, dtype=np.float32)
        msk = np.zeros((CCD_ROWS, CCD_COLS), dtype=np.int32)
        var = np.full((CCD_ROWS, CCD_COLS), np.nan, dtype=np.float32)
        for i in range(table.num_rows):
            y0, x0, h, w = d["y0"][i], d["x0"][i], d["h"][i], d["w"][i]
            for arr, key, dt in ((img, "image", "<f4"), (msk, "mask", "<i4"), (var, "variance", "<f4")):
                blob = d[key][i]
                if blob is not None and len(blob) == h * w * 4:
                    arr[y0:y0 + h, x0:x0 + w] = np.frombuffer(blob, dtype=dt).reshape(h, w)
        visit, ccd = d["visit"][0], d["ccd"][0]
        header = [("FILTER", d["band"][0] or "")]
        for col, key in CARDS.items():
            if d[col][0] is not None:
                header.append((key, float(d[col][0])))
        path = f"{out_dir.rstrip('/')}/instcal{visit}.{ccd}.fits"
        with fits.open_output(path) as f:
            f.write(fits.encode_exposure(img, msk, var, header))
        return pa.table({"visit": [visit], "ccd": [ccd], "path": [path]}, schema=pa.schema([("visit", pa.string()), ("ccd", pa.int32()), ("path", pa.string())]))

    return j.groupBy("visit", "ccd").applyInArrow(fn, schema)


# --------------------------------------------------------------------------
# NIfTI
# --------------------------------------------------------------------------

MANIFEST_MAPS = T.StructType([
    T.StructField("subject", T.StringType()), T.StructField("map", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("n_voxels", T.LongType()),
])


def write_subject_maps(maps: DataFrame, headers: DataFrame, out_dir: str) -> DataFrame:
    """Mask, FA and MD of each subject as gzip NIfTI files carrying the header affine.

    ``maps`` has one row per grid voxel (subject, x, y, z, in_mask, fa, md).
    A subject's group is one grid's worth of voxels -- bounded by the scanner
    grid -- because a NIfTI file is written sequentially by one task.
    """
    h = headers.select("subject", "nx", "ny", "nz", "affine")
    j = maps.join(h, "subject")

    def fn(table: pa.Table) -> pa.Table:
        d = {c: table.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y", "z", "fa", "md", "in_mask")}
        subj = table.column("subject")[0].as_py()
        shape = tuple(int(table.column(c)[0].as_py()) for c in ("nx", "ny", "nz"))
        aff = np.array([float(v) for v in table.column("affine")[0].as_py().split()], dtype=np.float64).reshape(4, 4)
        out = {"subject": [], "map": [], "path": [], "n_voxels": []}
        for name in ("mask", "fa", "md"):
            arr = np.zeros(shape, dtype=np.float32)
            vals = d["in_mask"].astype(np.float32) if name == "mask" else np.nan_to_num(d[name].astype(np.float64), nan=0.0)
            arr[d["x"], d["y"], d["z"]] = vals
            path = f"{out_dir.rstrip('/')}/{subj}/{name}.nii.gz"
            nifti.write_volume(path, arr, aff)
            for k, v in zip(out, (subj, name, path, int(arr.size))):
                out[k].append(v)
        return pa.table(out, schema=pa.schema([("subject", pa.string()), ("map", pa.string()), ("path", pa.string()), ("n_voxels", pa.int64())]))

    return j.groupBy("subject").applyInArrow(fn, MANIFEST_MAPS)


def export_dti_maps_nifti(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each subject's mask, FA and MD maps (whole grid) as NIfTI; returns the manifest."""
    from voxsky.plans.dwi_pipeline import dti_end_to_end
    from voxsky.plans.dwi import current_headers
    from voxsky.plans.stages import materialize
    from voxsky.session import output_root

    out = out_dir or output_root(spark, "dti-maps")
    return materialize(write_subject_maps(dti_end_to_end(spark, root), current_headers(spark, root), out))
