"""Pixel-stack jobs: cleaning, co-adds (plain, clipped, weighted), visit
weights, mask propagation, provenance, depth, stitching and detection.

The stack is a cell table ``(patch_id, t, x, y, v, variance, mask)``: one
row per warped patch pixel per visit.  A *pixel* is ``(patch_id, x, y)``.

Partitioning plan.  :func:`clean_stack` hash-partitions the cells once by
pixel.  Every per-pixel aggregate, window and join downstream reuses that
partitioning, so the clipped co-add costs exactly one exchange of the cells.
Skew lives at patch level (a deep field holds many more visits than other
patches); hashing on the full pixel key spreads a hot patch over all
partitions, and a pixel holds at most one cell per visit.  Per-visit
aggregates (weights) shuffle only the small good-variance projection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.functions.masks import BAD_BITS, has_any_bits, has_no_bits, plane_bit
from voxsky.functions.scalar import is_finite, patch_xy
from voxsky.operators.cells import in_box, keep_first_by_order, redimension_report, square_grid
from voxsky.operators.clip import clip_flags, sigma_clip_converge
from voxsky.operators.components import label_components
from voxsky.sources.tables import read_table

PIXEL = ["patch_id", "x", "y"]
CELL = ["patch_id", "t", "x", "y"]
STACK_COLS = ["patch_id", "t", "x", "y", "v", "variance", "mask"]

# Patch geometry of the stack: 16 inner pixels and a 2-pixel border, one-based.
PATCH_SIDE = 20
INNER_LO, INNER_HI = 3, 18
INNER_SIZE = 16


def _stack_bounds() -> dict[str, tuple[int, int]]:
    return {"x": (1, PATCH_SIDE), "y": (1, PATCH_SIDE)}


def clean_stack_of(raw: DataFrame) -> DataFrame:
    """Bounded, de-duplicated stack: one row per (patch_id, t, x, y).

    Keeps 1 <= x, y <= 20 and finite v.  Among different rows for a cell the
    smallest v wins, then the smallest variance (nulls last), then the
    smallest mask.  Output is hash-partitioned by pixel.
    """
    kept = raw.where(in_box(_stack_bounds()) & is_finite("v")).repartition(*PIXEL)
    order = [F.col("v"), F.col("variance").isNull(), F.col("variance"), F.col("mask")]
    # Grouping keys lead with the pixel so the de-duplication's sort order also
    # serves the per-pixel windows that follow.
    return keep_first_by_order(kept, PIXEL + ["t"], order, ["v", "variance", "mask"]).select(*STACK_COLS)


def clean_stack(spark: SparkSession, root: str) -> DataFrame:
    return clean_stack_of(read_table(spark, root, "stack_cells"))


def stack_redimension_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped for bounds, missing value and collision while cleaning the stack."""
    return redimension_report(read_table(spark, root, "stack_cells"), CELL, _stack_bounds(), is_finite("v"))


def write_clean_stack(spark: SparkSession, root: str, out: str) -> None:
    """Write the clean stack partitioned by patch."""
    clean_stack(spark, root).write.mode("overwrite").partitionBy("patch_id").parquet(out)


# --------------------------------------------------------------------------
# Plain, clipped and converging co-adds
# --------------------------------------------------------------------------


def stack_cells_redimension(spark: SparkSession, root: str) -> DataFrame:
    """The clean cell array every other stack job starts from."""
    return clean_stack(spark, root)


def stack_pixel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pixel: n, mean, sample and population sd of v across visits."""
    v = F.col("v").cast("double")
    return clean_stack(spark, root).groupBy(*PIXEL).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean_v"), F.stddev_samp(v).alias("sd_samp"), F.stddev_pop(v).alias("sd_pop")
    )


def stack_plain_coadd(spark: SparkSession, root: str) -> DataFrame:
    """Per pixel: number of cells and sum of v (no clipping)."""
    return plain_coadd_of(clean_stack(spark, root))


def plain_coadd_of(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*PIXEL).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("v").cast("double")).alias("total"))


def clipped_passes(cells: DataFrame, k: float = 5.0, passes: int = 2) -> list[DataFrame]:
    """Strict sample-sd clipping per pixel; survivors after each pass."""
    flagged = clip_flags(cells, PIXEL, "v", k, passes, ddof=1, inclusive=False)
    return [flagged.where(F.col(f"_keep{i}")).drop(*[f"_keep{j}" for j in range(1, passes + 1)]) for i in range(1, passes + 1)]


def stack_clipped_coadd(spark: SparkSession, root: str, k: float = 5.0, passes: int = 2) -> DataFrame:
    """Declarative co-add: clip each pixel twice at k sigma (strict, sample sd), sum survivors.

    Plan: one scan, one exchange (cells hashed by pixel), one sort; the
    de-duplication, both clipping windows and the final sum all reuse it.
    """
    flagged = clip_flags(clean_stack(spark, root), PIXEL, "v", k, passes, ddof=1, inclusive=False)
    last = F.col(f"_keep{passes}")
    return flagged.where(last).groupBy(*PIXEL).agg(
        F.count(F.lit(1)).alias("n_kept"), F.sum(F.col("v").cast("double")).alias("total")
    )


def stack_clip_survivors(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Cells per patch before clipping and after each of the two passes (one pass over the cells)."""
    flagged = clip_flags(clean_stack(spark, root), PIXEL, "v", k, 2, ddof=1, inclusive=False)
    return flagged.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if("_keep1").cast("bigint").alias("n_pass1"),
        F.count_if("_keep2").cast("bigint").alias("n_pass2"),
    )


def write_clipped_coadd(spark: SparkSession, root: str, out: str, k: float = 5.0) -> DataFrame:
    """Write the clipped co-add partitioned by patch; returns the per-pass survivor report."""
    stack_clipped_coadd(spark, root, k).write.mode("overwrite").partitionBy("patch_id").parquet(out)
    return stack_clip_survivors(spark, root, k)


def stack_clip_converge_coadd(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Clip to convergence (population sd, inclusive bounds), then sum per pixel."""
    return sigma_clip_converge(clean_stack(spark, root), PIXEL, "v", k=k, ddof=0)


# --------------------------------------------------------------------------
# Visit weights and the inverse-variance weighted co-add
# --------------------------------------------------------------------------


def good_cell(cells: DataFrame) -> DataFrame:
    """Cells usable in a weighted co-add: no bad mask bit and a finite variance."""
    return cells.where(has_no_bits("mask", BAD_BITS) & is_finite("variance"))


def visit_weights_of(cells: DataFrame, k: float = 3.0, passes: int = 2) -> DataFrame:
    """Weight per (patch_id, t): 1 / clipped mean of the good cells' variances.

    Two inclusive population-sd passes at ``k`` sigma, as the co-add's
    background statistics use.  Rows with non-finite or non-positive weight
    are dropped.  The result has one row per patch and visit, a small table.
    """
    var = good_cell(cells).select("patch_id", "t", F.col("variance").cast("double").alias("var"))
    flagged = clip_flags(var, ["patch_id", "t"], "var", k, passes, ddof=0, inclusive=True)
    kept = F.col(f"_keep{passes}")
    per = flagged.groupBy("patch_id", "t").agg(
        F.count(F.lit(1)).alias("n_good"), F.avg(F.when(kept, F.col("var"))).alias("mean_var")
    )
    w = per.withColumn("weight", F.try_divide(F.lit(1.0), F.col("mean_var")))
    return w.where(is_finite("weight") & (F.col("weight") > 0)).select("patch_id", "t", "n_good", "mean_var", "weight")


def stack_visit_weights(spark: SparkSession, root: str) -> DataFrame:
    return visit_weights_of(clean_stack(spark, root))


def weighted_inputs(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """Good cells of visits that have a weight, with that weight attached.

    ``weights`` has one row per (patch, visit); Spark broadcasts it when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    return good_cell(cells).join(weights.select("patch_id", "t", F.col("weight").alias("w")), ["patch_id", "t"])


def weighted_coadd_of(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """Inverse-variance weighted co-add on the full 20x20 grid of every patch."""
    inp = weighted_inputs(cells, weights)
    v, var, w = F.col("v").cast("double"), F.col("variance").cast("double"), F.col("w")
    agg = inp.groupBy(*PIXEL).agg(
        F.sum(w * v).alias("_swv"),
        F.sum(w * w * var).alias("_swwvar"),
        F.sum(w).alias("_sw"),
        F.count(F.lit(1)).alias("n_inputs"),
    )
    grid = square_grid(cells.select("patch_id").distinct(), 1, PATCH_SIDE)
    j = grid.join(agg, PIXEL, "left")
    has = F.coalesce(F.col("n_inputs"), F.lit(0)) > 0
    return j.select(
        *PIXEL,
        F.when(has, F.col("_swv") / F.col("_sw")).otherwise(F.lit(float("nan"))).alias("v"),
        F.when(has, F.col("_swwvar") / (F.col("_sw") * F.col("_sw"))).otherwise(F.lit(float("inf"))).alias("variance"),
        F.coalesce(F.col("n_inputs"), F.lit(0)).cast("bigint").alias("n_inputs"),
        (~has).alias("no_data"),
    )


def stack_weighted_coadd(spark: SparkSession, root: str) -> DataFrame:
    cells = clean_stack(spark, root)
    return weighted_coadd_of(cells, visit_weights_of(cells))


def write_weighted_coadd(spark: SparkSession, root: str, out: str) -> None:
    stack_weighted_coadd(spark, root).write.mode("overwrite").partitionBy("patch_id").parquet(out)


def coadd_mask_of(cells: DataFrame, weights: DataFrame, sat_fraction: float = 0.1) -> DataFrame:
    """Mask plane of the weighted co-add.

    OR of the used inputs' masks; SAT when the weight share of SAT-flagged
    clean cells (from weighted visits) exceeds ``sat_fraction``; NO_DATA when
    the pixel has no input.
    """
    sat = plane_bit("SAT")
    w = weights.select("patch_id", "t", F.col("weight").alias("w"))
    clean_w = cells.join(w, ["patch_id", "t"])
    used = good_cell(clean_w)
    used_or = used.groupBy(*PIXEL).agg(F.bit_or("mask").alias("_or"), F.count(F.lit(1)).alias("_n"))
    share = clean_w.groupBy(*PIXEL).agg(
        (F.sum(F.when(has_any_bits("mask", sat), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("_sat")
    )
    grid = square_grid(cells.select("patch_id").distinct(), 1, PATCH_SIDE)
    j = grid.join(used_or, PIXEL, "left").join(share, PIXEL, "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    m = F.coalesce(F.col("_or"), F.lit(0))
    m = F.when(F.coalesce(F.col("_sat"), F.lit(0.0)) > sat_fraction, m.bitwiseOR(F.lit(sat))).otherwise(m)
    m = F.when(n == 0, m.bitwiseOR(F.lit(plane_bit("NO_DATA")))).otherwise(m)
    return j.select(*PIXEL, m.cast("int").alias("mask"))


def coadd_mask_union(spark: SparkSession, root: str) -> DataFrame:
    cells = clean_stack(spark, root)
    return coadd_mask_of(cells, visit_weights_of(cells))


def provenance_of(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (patch_id, t): clean and good cell counts, weight, and whether it was used."""
    counts = cells.groupBy("patch_id", "t").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(has_no_bits("mask", BAD_BITS) & is_finite("variance")).cast("bigint").alias("n_good"),
    )
    j = counts.join(weights.select("patch_id", "t", "weight"), ["patch_id", "t"], "left")
    return j.select(
        "patch_id", "t", "n_cells", "n_good", "weight",
        (F.col("weight").isNotNull() & (F.col("n_good") > 0)).alias("used"),
    )


def coadd_provenance(spark: SparkSession, root: str) -> DataFrame:
    cells = clean_stack(spark, root)
    return provenance_of(cells, visit_weights_of(cells))


def coadd_depth_map(spark: SparkSession, root: str) -> DataFrame:
    """Per patch: visits used, and min / max / mean input count over the inner pixels."""
    cells = clean_stack(spark, root)
    weights = visit_weights_of(cells)
    co = weighted_coadd_of(cells, weights)
    depth = co.where(F.col("x").between(INNER_LO, INNER_HI) & F.col("y").between(INNER_LO, INNER_HI)).groupBy("patch_id").agg(
        F.min("n_inputs").alias("min_depth"), F.max("n_inputs").alias("max_depth"), F.avg(F.col("n_inputs").cast("double")).alias("mean_depth")
    )
    used = provenance_of(cells, weights).where("used").groupBy("patch_id").agg(F.countDistinct("t").alias("n_visits"))
    j = depth.join(used, "patch_id", "left")
    return j.select(
        "patch_id", F.coalesce(F.col("n_visits"), F.lit(0)).cast("bigint").alias("n_visits"),
        F.col("min_depth").cast("bigint"), F.col("max_depth").cast("bigint"), "mean_depth",
    )


# --------------------------------------------------------------------------
# Stitching, approximate summaries
# --------------------------------------------------------------------------


def stitch_of(cells: DataFrame) -> DataFrame:
    """Drop patch borders and place inner cells at one-based global pixels.

    The first patch indices are scalar subqueries (one small aggregate each),
    so no join or Cartesian product is planned.
    """
    px, py = patch_xy(F.col("patch_id"))
    with_xy = cells.withColumn("_px", px).withColumn("_py", py)
    fx = with_xy.select(F.min("_px")).scalar()
    fy = with_xy.select(F.min("_py")).scalar()
    inner = with_xy.where(F.col("x").between(INNER_LO, INNER_HI) & F.col("y").between(INNER_LO, INNER_HI))
    return inner.select(
        ((F.col("x") - INNER_LO) + 1 + (F.col("_px") - fx) * INNER_SIZE).cast("bigint").alias("gx"),
        ((F.col("y") - INNER_LO) + 1 + (F.col("_py") - fy) * INNER_SIZE).cast("bigint").alias("gy"),
        "t", "v", "patch_id",
    )


def stitch_stack_patches(spark: SparkSession, root: str) -> DataFrame:
    return stitch_of(clean_stack(spark, root))


def patch_distinct_visits_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Cells per patch (exact) and distinct visits per patch (HyperLogLog, mergeable).

    A sketch grows with what it has seen, and a task holds few of them at a
    time, so memory doesn't grow with the number of patches.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    visits = clean_stack(spark, root).groupBy("patch_id", "t").agg(F.count(F.lit(1)).alias("n"))
    return visits.groupBy("patch_id").agg(
        F.sum("n").alias("n_cells"), F.hll_sketch_estimate(F.hll_sketch_agg("t", registers)).alias("n_visits_approx")
    )


def coadd_value_quantiles_approx(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.01, 0.5, 0.99)) -> DataFrame:
    """Survey-wide approximate quantiles of co-added pixel values (rank error <= n / 10000)."""
    co = stack_weighted_coadd(spark, root).where(~F.col("no_data"))
    arr = co.agg(F.percentile_approx("v", list(qs), 10000).alias("vals"))
    return arr.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("double")
    )


# --------------------------------------------------------------------------
# Detection on the weighted co-add
# --------------------------------------------------------------------------


def footprints_of(coadd: DataFrame, nsigma: float = 5.0) -> DataFrame:
    """8-connected footprints of pixels with v / sqrt(variance) >= ``nsigma``.

    Detection pixels are labelled per patch (a bounded image) by vectorised
    label propagation in Arrow batches; the footprint measurements are plain
    Spark aggregates over the labelled pixels.
    """
    # Without a positive variance nothing can be significant.
    significant = F.when((F.col("variance") > 0) & ~F.isnan("variance"), F.col("v") / F.sqrt("variance") >= nsigma)
    det = coadd.where(~F.col("no_data") & significant).select(*PIXEL, "v")
    labelled = label_components(det, ["patch_id"], "x", "y")
    peak = F.max_by(F.struct("x", "y"), F.struct(F.col("v"), -F.col("y"), -F.col("x")))
    fp = labelled.groupBy("patch_id", "label").agg(
        peak.alias("_pk"),
        F.max("v").alias("peak_v"),
        F.count(F.lit(1)).alias("area"),
        F.sum("v").alias("flux"),
        (F.sum(F.col("v") * F.col("x")) / F.sum("v")).alias("cx"),
        (F.sum(F.col("v") * F.col("y")) / F.sum("v")).alias("cy"),
    )
    px, py = F.col("_pk.x"), F.col("_pk.y")
    return fp.select(
        "patch_id", px.cast("bigint").alias("peak_x"), py.cast("bigint").alias("peak_y"), "peak_v",
        F.col("area").cast("bigint"), "flux", "cx", "cy",
        (px.between(INNER_LO, INNER_HI) & py.between(INNER_LO, INNER_HI)).alias("inner"),
    )


def coadd_footprints(spark: SparkSession, root: str) -> DataFrame:
    return footprints_of(stack_weighted_coadd(spark, root))


def write_footprints(spark: SparkSession, root: str, out: str) -> None:
    coadd_footprints(spark, root).write.mode("overwrite").partitionBy("patch_id").parquet(out)


def patch_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inner-peak sources per patch of the weighted co-add, 0 where none was found."""
    co = stack_weighted_coadd(spark, root)
    patches = co.select("patch_id").distinct()
    counts = footprints_of(co).where("inner").groupBy("patch_id").agg(F.count(F.lit(1)).alias("n"))
    return patches.join(counts, "patch_id", "left").select(
        "patch_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_sources")
    )
