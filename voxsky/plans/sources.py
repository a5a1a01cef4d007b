"""Sources on the co-adds of the pixel stack: faint ones found by smoothing, and
the brightness of each over time."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.operators.components import label_grid
from voxsky.plans.stack import (
    INNER_HI,
    INNER_LO,
    PATCH_SIDE,
    clean_stack,
    footprints_of,
    good_cell,
    provenance_of,
    stack_weighted_coadd,
    visit_weights_of,
    weighted_coadd_of,
)
from voxsky.plans.stages import saved
from voxsky.plans.survey import coadd_psf_model, observing_log


def smoothed_snr(v: np.ndarray, variance: np.ndarray, sigma: float) -> np.ndarray:
    """Significance of an image smoothed by a Gaussian of ``sigma`` pixels; NaN without a positive variance.

    The Gaussian is a product of one factor per axis, so smoothing is a matrix
    product from either side.  Pixels without data are 0 in both planes.
    """

    def smooth(image: np.ndarray, power: int) -> np.ndarray:
        factors = []
        for side in image.shape:
            apart = np.subtract.outer(np.arange(side), np.arange(side))
            near = np.abs(apart) <= math.ceil(3 * sigma)
            factors.append(np.where(near, np.exp(-power * apart**2 / (2 * sigma**2)), 0.0))
        return factors[0] @ image @ factors[1]

    noise = smooth(variance, 2)
    return smooth(v, 1) / np.sqrt(np.where(noise > 0, noise, np.nan))


def _detections(nsigma: float):
    def find(patch: pa.Table) -> pa.Table:
        x, y = (patch.column(c).to_numpy() for c in ("x", "y"))
        v, variance = np.zeros((2, PATCH_SIDE + 1, PATCH_SIDE + 1))
        v[x, y], variance[x, y] = patch.column("v").to_numpy(), patch.column("variance").to_numpy()
        snr = smoothed_snr(v, variance, patch.column("psf_sigma")[0].as_py())[x, y]
        found = np.flatnonzero(snr >= nsigma)
        out = patch.select(["patch_id", "x", "y", "v"]).take(pa.array(found))
        return out.append_column("snr", pa.array(snr[found])).append_column("label", pa.array(label_grid(x[found], y[found])))

    return find


def smoothed_sources_of(coadd: DataFrame, psf: DataFrame, nsigma: float = 5.0) -> DataFrame:
    """8-connected footprints of co-add pixels that reach ``nsigma`` after smoothing with the patch's PSF.

    A group is one patch, an image of fixed size.
    """
    pixels = coadd.where(~F.col("no_data")).join(psf.where("psf_sigma > 0").select("patch_id", "psf_sigma"), "patch_id")
    schema = "patch_id bigint, x bigint, y bigint, v double, snr double, label bigint"
    found = pixels.groupBy("patch_id").applyInArrow(_detections(nsigma), schema)
    peak = F.max(F.struct("snr", -F.col("y"), -F.col("x")))
    sources = found.groupBy("patch_id", "label").agg(peak.alias("_p"), F.count("*").alias("area"), F.sum("v").alias("flux"))
    sources = sources.select("patch_id", (-F.col("_p.col3")).alias("peak_x"), (-F.col("_p.col2")).alias("peak_y"), "_p.snr", "area", "flux")
    inner = F.col("peak_x").between(INNER_LO, INNER_HI) & F.col("peak_y").between(INNER_LO, INNER_HI)
    return sources.withColumn("inner", inner)


def coadd_smoothed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources of each co-add smoothed with its own PSF, which brings out faint points."""
    return smoothed_sources_of(stack_weighted_coadd(spark, root), coadd_psf_model(spark, root))


def write_smoothed_sources(spark: SparkSession, root: str, out: str) -> None:
    coadd_smoothed_sources(spark, root).write.mode("overwrite").partitionBy("patch_id").parquet(out)


def light_curves_of(sources: DataFrame, cells: DataFrame, visits: DataFrame) -> DataFrame:
    """PSF-weighted flux of every source in every visit of its patch.

    ``visits`` has patch_id, t, obs_start and psf_sigma.  Each source lists the
    pixels within three of the patch's widest PSF and meets the cells by pixel,
    so a patch's sources and cells are never paired as a whole.
    """
    visits = visits.where("psf_sigma > 0")
    reach = visits.groupBy("patch_id").agg((3 * F.max("psf_sigma")).alias("_r"))
    stamps = sources.select("patch_id", "peak_x", "peak_y", "cx", "cy").join(reach, "patch_id")
    for axis in ("x", "y"):
        low = F.greatest(F.ceil(F.col(f"c{axis}") - F.col("_r")), F.lit(1))
        high = F.least(F.floor(F.col(f"c{axis}") + F.col("_r")), F.lit(PATCH_SIDE))
        stamps = stamps.withColumn(axis, F.explode(F.when(low <= high, F.sequence(low, high))))
    measured = good_cell(cells).where("variance > 0").join(visits, ["patch_id", "t"]).join(stamps, ["patch_id", "x", "y"])
    r2 = F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2)
    s2, variance = F.col("psf_sigma") * F.col("psf_sigma"), F.col("variance").cast("double")
    measured = measured.where(F.sqrt(r2) <= 3 * F.col("psf_sigma")).withColumn("_p", F.exp(-r2 / (2 * s2)) / (2 * math.pi * s2))
    sums = measured.groupBy("patch_id", "peak_x", "peak_y", "t", "obs_start").agg(
        F.count("*").alias("n_cells"),
        F.sum(F.col("_p") * F.col("v") / variance).alias("_pv"),
        F.sum(F.col("_p") * F.col("_p") / variance).alias("_pp"),
    )
    return sums.select(
        "patch_id", "peak_x", "peak_y", "t", "obs_start", "n_cells",
        (F.col("_pv") / F.col("_pp")).alias("flux"), (1 / F.sqrt("_pp")).alias("flux_err"),
    )


def source_light_curves(spark: SparkSession, root: str) -> DataFrame:
    """Brightness of every co-add source over time, to find variable and vanishing objects."""
    # The weights, the co-add and the measurement all read the cells.
    cells = saved(clean_stack(spark, root), "cells")
    weights = saved(visit_weights_of(cells), "weights")
    used = provenance_of(cells, weights).where("used").select("patch_id", "t")
    sources = footprints_of(weighted_coadd_of(cells, weights)).where("inner")
    return light_curves_of(sources, cells, used.join(observing_log(spark, root), "t"))
