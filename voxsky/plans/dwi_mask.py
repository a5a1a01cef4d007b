"""Diffusion-MRI masking and denoising: mean b0, median filter, Otsu
threshold, brain mask, noise level and non-local means.

Volumes stay dense tiles from the scanner's tiles to the last step, which gives one
row a voxel.  Whole-volume quantities (sigma, the Otsu threshold) are small
aggregates joined back to the tiles; neighbourhood filters run per tile with a
halo (:mod:`voxsky.operators.stencil`), so no task ever holds a full volume.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxsky.operators.blocks import BLOCK, GRID, ORIGIN, SHAPE, mean_tiles
from voxsky.operators.stencil import dilated_kernel, map_overlap, median_kernel, nlmeans_kernel, noise_kernel, summarize_tiles
from voxsky.operators.tiles import tiles_to_cells
from voxsky.plans.dwi import VOXEL, clean_cells, gradient_ingest, grid_tiles, grids
from voxsky.plans.stages import saved

SIDE = 24
MEDIAN_RADIUS, MEDIAN_PASSES = 4, 2
OTSU_BINS = 256
NLM_PATCH, NLM_SEARCH = 1, 4


def mean_b0_tiles(spark: SparkSession, root: str, gtab: DataFrame) -> DataFrame:
    """Mean of every voxel over its subject's b0 volumes, as dense tiles.  Only tiles of b0 volumes are read on."""
    return mean_tiles(grid_tiles(spark, root, gtab.where("is_b0").select("subject", "vol")), ["subject"], SIDE)


def dwi_mean_b0(spark: SparkSession, root: str) -> DataFrame:
    """Per voxel with a value in a b0 volume: the mean of these values and their number."""
    means = mean_b0_tiles(spark, root, gradient_ingest(spark, root))
    cells = tiles_to_cells(means, ["subject"], ORIGIN, SHAPE, ["x", "y", "z"], {"values": "f8", "counts": "i4"}, drop_nan="values")
    return cells.withColumnsRenamed({"values": "mean_b0", "counts": "n_b0"})


def median_tiles(mean_b0: DataFrame, volumes: DataFrame, radius: int = MEDIAN_RADIUS, passes: int = MEDIAN_PASSES) -> DataFrame:
    """Repeated cube median (edge-repeating mirror) over the whole grid of every subject in ``volumes``.

    Voxels without a mean read 0, so subjects without any have a grid of zeros.
    """
    out = mean_b0
    for _ in range(passes):
        out = map_overlap(out, ["subject"], radius, SIDE, "symmetric", median_kernel, volumes=volumes)
    return out


def filtered_tiles(spark: SparkSession, root: str, subjects: DataFrame | None = None) -> DataFrame:
    """Twice filtered mean b0 of every subject with gradients, or of those among ``subjects``."""
    gtab = gradient_ingest(spark, root)
    if subjects is not None:
        gtab = gtab.join(subjects, "subject", "left_semi")
    gtab = saved(gtab.select("subject", "vol", "is_b0"), "b0-volumes")
    volumes = grids(spark, root).join(gtab.select("subject").distinct(), "subject")
    return saved(median_tiles(mean_b0_tiles(spark, root, gtab), volumes), "median-tiles")


def dwi_median_filter(spark: SparkSession, root: str) -> DataFrame:
    """The twice filtered mean b0 of every grid voxel."""
    return tiles_to_cells(filtered_tiles(spark, root), ["subject"], ORIGIN, SHAPE, ["x", "y", "z"], {"values": "f8"}).withColumnRenamed("values", "filtered")


def otsu_of(tiles: DataFrame, by: str = "subject", bins: int = OTSU_BINS) -> DataFrame:
    """Otsu threshold per group of dense tiles, from a histogram of ``bins`` equal-width bins.

    Only ranges and per-bin counts leave a tile; the between-class scores come
    from running sums over bins in a window.
    """
    ends = summarize_tiles(tiles, [by], "_lo double, _hi double", lambda v, _: {"_lo": v.min(keepdims=True), "_hi": v.max(keepdims=True)})
    rng = ends.groupBy(by).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))

    def count(v: np.ndarray, _: str, lo: float, hi: float) -> dict[str, np.ndarray]:
        at = np.minimum(np.floor((v - lo) / ((hi - lo) / bins)), bins - 1).astype(np.int32)
        found, c = np.unique(at, return_counts=True)
        return {"bin": found, "c": c}

    uneven = tiles.join(rng, by).where(F.col("_hi") > F.col("_lo"))
    counts = summarize_tiles(uneven, [by, "_lo", "_hi"], "bin int, c bigint", count).groupBy(by, "bin").agg(F.sum("c").alias("c"))
    allb = rng.where(F.col("_hi") > F.col("_lo")).select(by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    h = allb.join(counts, [by, "bin"], "left").withColumn("c", F.coalesce("c", F.lit(0)).cast("double"))
    h = h.withColumn("centre", F.col("_lo") + (F.col("bin") + 0.5) * (F.col("_hi") - F.col("_lo")) / bins)
    w = Window.partitionBy(by).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(by)
    h = (
        h.withColumn("w0", F.sum("c").over(w)).withColumn("s0", F.sum(F.col("c") * F.col("centre")).over(w))
        .withColumn("wt", F.sum("c").over(tot)).withColumn("st", F.sum(F.col("c") * F.col("centre")).over(tot))
    )
    w1 = F.col("wt") - F.col("w0")
    m0 = F.col("s0") / F.col("w0")
    m1 = (F.col("st") - F.col("s0")) / w1
    score = F.when((F.col("w0") > 0) & (w1 > 0), F.col("w0") * w1 * (m0 - m1) * (m0 - m1)).otherwise(F.lit(0.0))
    scored = h.where(F.col("bin") < bins - 1).withColumn("score", score)
    best = scored.groupBy(by).agg(F.max_by("centre", F.struct(F.col("score"), -F.col("bin"))).alias("threshold"))
    flat = rng.where(F.col("_hi") == F.col("_lo")).select(by, F.col("_lo").cast("double").alias("threshold"))
    return best.unionByName(flat)


def dwi_otsu_threshold(spark: SparkSession, root: str) -> DataFrame:
    return otsu_of(filtered_tiles(spark, root))


def mask_tiles_of(filtered: DataFrame, threshold: DataFrame) -> DataFrame:
    """Brain mask as dense tiles: 2 above the threshold, 1 next to such a voxel; blocks without either have no tile."""
    return map_overlap(filtered.join(threshold, "subject"), ["subject"], 1, SIDE, "outside", dilated_kernel, ["threshold"])


def mask_tiles(spark: SparkSession, root: str, subjects: DataFrame | None = None) -> DataFrame:
    """The brain mask of every subject with gradients, or of those among ``subjects``, stored once for its several consumers."""
    filtered = filtered_tiles(spark, root, subjects)
    return saved(mask_tiles_of(filtered, otsu_of(filtered)), "mask-tiles")


def mask_cells(mask: DataFrame) -> DataFrame:
    """Mask voxels of mask tiles; ``core`` flags those above the threshold."""
    cells = tiles_to_cells(mask, ["subject"], ORIGIN, SHAPE, ["x", "y", "z"], {"values": "f8"})
    return cells.where("values > 0").select(*VOXEL, (F.col("values") == 2).alias("core"))


def brain_mask(spark: SparkSession, root: str) -> DataFrame:
    return mask_cells(mask_tiles(spark, root))


def dwi_brain_mask(spark: SparkSession, root: str) -> DataFrame:
    return brain_mask(spark, root)


def write_brain_mask(spark: SparkSession, root: str, out: str) -> None:
    brain_mask(spark, root).write.mode("overwrite").partitionBy("subject").parquet(out)


def noise_sigma_of(tiles: DataFrame) -> DataFrame:
    """Per volume: sqrt(mean over the grid of 6/7 (v - mean of 6 face neighbours)^2).

    ``tiles`` carries the grid; absent cells and those outside it read 0.
    """
    residual = map_overlap(tiles, ["subject", "vol"], 1, SIDE, "outside", noise_kernel)
    n = (F.col("nx").cast("double") * F.col("ny") * F.col("nz")).alias("n")
    squares = summarize_tiles(residual.select("subject", "vol", n, "values"), ["subject", "vol", "n"], "ss double", lambda v, *_: {"ss": np.array([v @ v])})
    return squares.groupBy("subject", "vol").agg(F.sqrt(F.lit(6.0 / 7.0) * F.sum("ss") / F.first("n")).alias("sigma"))


def dwi_noise_sigma(spark: SparkSession, root: str) -> DataFrame:
    return noise_sigma_of(grid_tiles(spark, root))


def denoised_tiles_of(tiles: DataFrame, sigma: DataFrame, mask: DataFrame) -> DataFrame:
    """Non-local means of every volume of the masked subjects, as dense tiles of the blocks that hold mask voxels."""
    blocks = mask.select("subject", *(F.col(o).alias(b) for o, b in zip(ORIGIN, BLOCK, strict=True)))
    volumes = sigma.join(mask.select("subject", *GRID).distinct(), "subject")
    kern = partial(nlmeans_kernel, patch=NLM_PATCH, search=NLM_SEARCH)
    return map_overlap(tiles.join(sigma, ["subject", "vol"]), ["subject", "vol"], NLM_PATCH + NLM_SEARCH, SIDE, "reflect", kern, ["sigma"], volumes, blocks)


def masked_values(tiles: DataFrame, mask: DataFrame) -> DataFrame:
    """Rows ``subject, vol, x, y, z, value`` for the mask voxels of dense volume tiles cut like the mask."""
    both = tiles.join(mask.select("subject", *ORIGIN, F.col("values").alias("mask")), ["subject", *ORIGIN])
    cells = tiles_to_cells(both, ["subject", "vol"], ORIGIN, SHAPE, ["x", "y", "z"], {"values": "f8", "mask": "f8"})
    return cells.where("mask > 0").select("subject", "vol", "x", "y", "z", F.col("values").alias("value"))


def denoised(spark: SparkSession, root: str) -> DataFrame:
    tiles, mask = grid_tiles(spark, root), mask_tiles(spark, root)
    return masked_values(denoised_tiles_of(tiles, saved(noise_sigma_of(tiles), "noise"), mask), mask)


def dwi_nlmeans_denoise(spark: SparkSession, root: str) -> DataFrame:
    """Every volume denoised by non-local means, at the mask voxels."""
    return denoised(spark, root)


def dwi_denoised_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Voxel count and signal sum of every denoised volume, with the subject's total, to compare runs."""
    volumes = denoised(spark, root).groupBy("subject", "vol").agg(
        F.count(F.lit(1)).alias("n_voxels"), F.sum(F.col("value").cast("double")).alias("sum_value")
    )
    # One row per volume is left, so the window holds a subject's few volumes.
    return volumes.withColumn("subject_sum", F.sum("sum_value").over(Window.partitionBy("subject")))


def write_denoised(spark: SparkSession, root: str, out: str) -> None:
    denoised(spark, root).write.mode("overwrite").partitionBy("subject").parquet(out)


def dwi_intensity_quantiles_approx(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.02, 0.98)) -> DataFrame:
    """Approximate low / high percentiles of each subject's mean b0 values."""
    mb = dwi_mean_b0(spark, root)
    arr = mb.groupBy("subject").agg(F.percentile_approx("mean_b0", list(qs), 10000).alias("_v"))
    return arr.select("subject", F.posexplode("_v").alias("_i", "value")).select(
        "subject", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), F.col("value").cast("double")
    )


def dwi_voxel_world_coords(spark: SparkSession, root: str) -> DataFrame:
    """Mask voxels in scanner millimetres through each subject's current affine."""
    from voxsky.plans.dwi import current_headers

    a = current_headers(spark, root).select("subject", F.split(F.trim("affine"), r"\s+").alias("_a"))
    a = a.select("subject", *[F.col("_a")[i].cast("double").alias(f"a{i}") for i in range(12)])
    m = brain_mask(spark, root).join(a, "subject")
    x, y, z = (F.col(c).cast("double") for c in ("x", "y", "z"))

    def row(i: int):
        return F.col(f"a{4 * i}") * x + F.col(f"a{4 * i + 1}") * y + F.col(f"a{4 * i + 2}") * z + F.col(f"a{4 * i + 3}")

    return m.select(*VOXEL, row(0).alias("wx"), row(1).alias("wy"), row(2).alias("wz"))


def dwi_block_partition(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Each subject's grid cut into parts^3 blocks (last block takes the rest), with mask counts."""
    cells = clean_cells(spark, root)
    g = grids(spark, root).join(cells.select("subject").distinct(), "subject")
    b = g
    for a, n in (("bx", "nx"), ("by", "ny"), ("bz", "nz")):
        b = b.withColumn(a, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    def extent(bc: str, n: str):
        size = F.floor(F.col(n) / parts)
        start = F.col(bc) * size
        length = F.when(F.col(bc) == parts - 1, F.col(n) - (parts - 1) * size).otherwise(size)
        return start.cast("int"), length.cast("int")
    (x0, sx), (y0, sy), (z0, sz) = extent("bx", "nx"), extent("by", "ny"), extent("bz", "nz")
    blocks = b.select("subject", ((F.col("bx") * parts + F.col("by")) * parts + F.col("bz")).cast("int").alias("block_id"),
                      x0.alias("x0"), y0.alias("y0"), z0.alias("z0"), sx.alias("sx"), sy.alias("sy"), sz.alias("sz"))
    m = brain_mask(spark, root).join(g.select("subject", "nx", "ny", "nz"), "subject")

    def bidx(c: str, n: str):
        size = F.floor(F.col(n) / parts)
        return F.least(F.floor(F.col(c) / size), F.lit(parts - 1))

    counts = m.select("subject", ((bidx("x", "nx") * parts + bidx("y", "ny")) * parts + bidx("z", "nz")).cast("int").alias("block_id")).groupBy(
        "subject", "block_id").agg(F.count(F.lit(1)).alias("n_mask"))
    j = blocks.join(counts, ["subject", "block_id"], "left")
    return j.select("subject", "block_id", "x0", "y0", "z0", "sx", "sy", "sz", F.coalesce("n_mask", F.lit(0)).cast("bigint").alias("n_mask"))
