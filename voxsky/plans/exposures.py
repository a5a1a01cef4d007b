"""CCD exposure jobs: metadata upsert, validation and quarantine, pixel
unpacking, per-CCD statistics, flux scaling, visit QC and delivery latency.

An exposure is identified by ``(visit, ccd)``; a CCD is 32 rows x 64 columns
delivered as tiles with image, mask and variance planes.  Validation works
on tile *summaries* (byte lengths, boxes) so the pixel planes are decoded
only for CCDs that passed, in Arrow batches inside the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxsky.functions.masks import BAD_BITS, PLANES, has_any_bits, has_no_bits
from voxsky.functions.scalar import c_format, is_finite
from voxsky.functions.wcs import WCS_COLS
from voxsky.operators.tiles import tiles_to_cells
from voxsky.operators.upsert import latest_by, upsert_snapshot
from voxsky.sources.tables import read_table

CCD_ROWS, CCD_COLS = 32, 64
CCD_PIXELS = CCD_ROWS * CCD_COLS
N_CCDS = 60
EXPOSURE = ["visit", "ccd"]
TILE_KEY = ["visit", "ccd", "y0", "x0"]


# --------------------------------------------------------------------------
# Metadata
# --------------------------------------------------------------------------


def current_meta_of(meta: DataFrame) -> DataFrame:
    """Latest delivery per (visit, ccd); exact repeats count once."""
    return latest_by(meta, EXPOSURE, ["received_at"])


def exposure_meta_upsert(spark: SparkSession, root: str) -> DataFrame:
    return current_meta_of(read_table(spark, root, "exposure_meta"))


def merge_meta_delivery(spark: SparkSession, delivery: DataFrame, table: str) -> DataFrame:
    """Upsert a metadata delivery into the versioned table at ``table``."""
    return upsert_snapshot(delivery, table, EXPOSURE, ["received_at"])


# --------------------------------------------------------------------------
# Validation and quarantine
# --------------------------------------------------------------------------


def tile_summary(tiles: DataFrame) -> DataFrame:
    """One row per distinct tile with its box and whether its planes are readable.

    Identical deliveries count once.  Tiles with one origin but other contents stay
    apart, so their CCD is not covered exactly once.
    """
    size = F.col("h") * F.col("w") * 4
    readable = F.lit(True)
    for p in ("image", "mask", "variance"):
        readable = readable & F.col(p).isNotNull() & (F.length(p) == size)
    content = F.xxhash64("image", "mask", "variance").alias("content")
    return tiles.select(*TILE_KEY, "h", "w", F.coalesce(readable, F.lit(False)).alias("readable"), content).distinct()


def tile_coverage(summary: DataFrame) -> DataFrame:
    """Per (visit, ccd): whether the tiles cover the 32 x 64 CCD exactly once.

    Tiles are cut into row intervals; within each CCD row, intervals sorted by
    start must chain end-to-start from 0 to 64.  No tile pairs are formed.
    """
    rows = summary.where((F.col("h") > 0) & (F.col("w") > 0)).select(
        *EXPOSURE,
        F.explode(F.sequence(F.col("y0"), F.col("y0") + F.col("h") - 1)).alias("row"),
        F.col("x0").alias("a"),
        (F.col("x0") + F.col("w")).alias("b"),
    )
    w = Window.partitionBy(*EXPOSURE, "row").orderBy("a", "b")
    chained = rows.withColumn("_prev", F.lag("b").over(w))
    per_row = chained.groupBy(*EXPOSURE, "row").agg(
        F.min("a").alias("a0"), F.max("b").alias("b1"),
        F.sum(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("a")), 1).otherwise(0)).alias("breaks"),
    )
    ok_row = (F.col("a0") == 0) & (F.col("b1") == CCD_COLS) & (F.col("breaks") == 0) & F.col("row").between(0, CCD_ROWS - 1)
    per_ccd = per_row.groupBy(*EXPOSURE).agg(
        F.count_if(ok_row).alias("_good_rows"), F.count(F.lit(1)).alias("_rows")
    )
    covers = (F.col("_good_rows") == CCD_ROWS) & (F.col("_rows") == CCD_ROWS)
    return per_ccd.select(*EXPOSURE, covers.alias("covers"))


def exposure_status_of(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    """Status of every (visit, ccd) found in either table (no pixel counts)."""
    summ = tile_summary(tiles)
    per_ccd = summ.groupBy(*EXPOSURE).agg(F.min("readable").alias("readable"))
    cover = tile_coverage(summ)
    cur = current_meta_of(meta)
    calibrated = F.col("flux_mag0").isNotNull()
    for c in WCS_COLS:
        calibrated = calibrated & F.col(c).isNotNull()
    m = cur.select(*EXPOSURE, F.lit(True).alias("has_meta"), calibrated.alias("calibrated"))
    j = m.join(per_ccd.withColumn("has_tiles", F.lit(True)), EXPOSURE, "full").join(cover, EXPOSURE, "left")
    status = (
        F.when(F.col("has_meta").isNull(), "no_metadata")
        .when(F.col("has_tiles").isNull(), "missing_tiles")
        .when(~F.col("readable"), "unreadable")
        .when(~F.coalesce(F.col("covers"), F.lit(False)), "incomplete")
        .when(~F.col("calibrated"), "no_calibration")
        .otherwise("ok")
    )
    return j.select(*EXPOSURE, status.alias("status"))


def ok_exposures(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    return exposure_status_of(tiles, meta).where(F.col("status") == "ok").select(*EXPOSURE)


def exposure_cells_of(tiles: DataFrame, ok: DataFrame) -> DataFrame:
    """Pixels of the usable CCDs: one row per (visit, ccd, x, y) with its three planes.

    Tiles are restricted to usable CCDs first (a semi-join on the small list
    of exposure keys), clustered by exposure, de-duplicated by tile key, and
    decoded in Arrow batches.  x is the column, y the row.
    """
    usable = tiles.join(ok, EXPOSURE, "left_semi").repartition(*EXPOSURE)
    distinct_tiles = usable.dropDuplicates(TILE_KEY)
    return tiles_to_cells(
        distinct_tiles, EXPOSURE, ["y0", "x0"], ["h", "w"], ["y", "x"], {"image": "f4", "mask": "i4", "variance": "f4"}
    ).select("visit", "ccd", "x", "y", "image", "mask", "variance")


def good_pixel() -> F.Column:
    return is_finite("image") & has_no_bits("mask", BAD_BITS)


def exposure_cells(spark: SparkSession, root: str) -> DataFrame:
    tiles, meta = read_table(spark, root, "exposure_tiles"), read_table(spark, root, "exposure_meta")
    return exposure_cells_of(tiles, ok_exposures(tiles, meta))


def exposure_ingest_of(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    st = exposure_status_of(tiles, meta)
    ok = st.where(F.col("status") == "ok").select(*EXPOSURE)
    n_good = exposure_cells_of(tiles, ok).groupBy(*EXPOSURE).agg(F.count_if(good_pixel()).cast("bigint").alias("n_good"))
    j = st.join(n_good, EXPOSURE, "left")
    return j.select(
        *EXPOSURE, "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("n_good"), F.lit(0))).cast("bigint").alias("n_good"),
    )


def exposure_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Status and good-pixel count of every (visit, ccd) seen in tiles or metadata."""
    return exposure_ingest_of(read_table(spark, root, "exposure_tiles"), read_table(spark, root, "exposure_meta"))


def write_exposure_ingest(spark: SparkSession, root: str, good_out: str, quarantine_out: str) -> DataFrame:
    """Write usable exposure pixels partitioned by visit and quarantined CCDs with their status."""
    tiles, meta = read_table(spark, root, "exposure_tiles"), read_table(spark, root, "exposure_meta")
    ingest = exposure_ingest_of(tiles, meta)
    ok = ingest.where(F.col("status") == "ok").select(*EXPOSURE)
    exposure_cells_of(tiles, ok).write.mode("overwrite").partitionBy("visit").parquet(good_out)
    ingest.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_out)
    return ingest


# --------------------------------------------------------------------------
# Per-CCD statistics
# --------------------------------------------------------------------------


def ccd_pixel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sum of the good pixels of every usable CCD."""
    cells = exposure_cells(spark, root)
    img = F.when(good_pixel(), F.col("image").cast("double"))
    return cells.groupBy(*EXPOSURE).agg(
        F.count(img).alias("n_good"), F.min(img).alias("min_v"), F.max(img).alias("max_v"),
        F.avg(img).alias("mean_v"), F.sum(img).alias("sum_v"),
    )


def mask_plane_census(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per named mask plane for every usable CCD, zero counts included.

    One aggregate with a conditional count per plane, then an unpivot, so no
    per-plane join or pixel explode is needed.
    """
    cells = exposure_cells(spark, root)
    counts = cells.groupBy(*EXPOSURE).agg(
        *[F.count_if(has_any_bits("mask", bit)).cast("bigint").alias(name) for name, bit in PLANES.items()]
    )
    return counts.unpivot(EXPOSURE, list(PLANES), "plane", "n_pixels")


def ccd_background_median_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the good image values per usable CCD (rank error <= n / accuracy)."""
    cells = exposure_cells(spark, root).where(good_pixel())
    return cells.groupBy(*EXPOSURE).agg(
        F.count(F.lit(1)).alias("n_good"),
        F.percentile_approx(F.col("image").cast("double"), 0.5, accuracy).alias("median_approx"),
    )


# --------------------------------------------------------------------------
# Photometric scaling
# --------------------------------------------------------------------------


def ccd_flux_scale(spark: SparkSession, root: str) -> DataFrame:
    """Scale of each usable CCD to its visit's first usable CCD's zero-point flux."""
    tiles, meta = read_table(spark, root, "exposure_tiles"), read_table(spark, root, "exposure_meta")
    ok = ok_exposures(tiles, meta)
    cur = current_meta_of(meta).select(*EXPOSURE, "flux_mag0")
    okm = ok.join(cur, EXPOSURE)
    ref = okm.groupBy("visit").agg(F.min_by(F.struct("ccd", "flux_mag0"), "ccd").alias("_r"))
    j = okm.join(ref, "visit")
    return j.select(
        "visit", "ccd", F.col("_r.ccd").alias("ref_ccd"), (F.col("_r.flux_mag0") / F.col("flux_mag0")).alias("scale")
    )


def zero_point_scale_of(meta: DataFrame, zp: float = 27.0) -> DataFrame:
    """Factor 10^(0.4 zp) / flux_mag0 per CCD of the current metadata; null where flux_mag0 is 0."""
    cur = current_meta_of(meta).where(F.col("flux_mag0").isNotNull())
    return cur.select(*EXPOSURE, F.try_divide(F.pow(F.lit(10.0), F.lit(0.4 * zp)), F.col("flux_mag0")).alias("scale"))


def visit_zero_point_scale(spark: SparkSession, root: str, zp: float = 27.0) -> DataFrame:
    """Factor that brings each CCD to a common zero point."""
    return zero_point_scale_of(read_table(spark, root, "exposure_meta"), zp)


# --------------------------------------------------------------------------
# Monitoring
# --------------------------------------------------------------------------


def survey_visit_qc(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit: CCD outcomes, band and start of its first CCD, seeing, bad-pixel fraction."""
    tiles, meta = read_table(spark, root, "exposure_tiles"), read_table(spark, root, "exposure_meta")
    ing = exposure_ingest_of(tiles, meta)
    cur = current_meta_of(meta)
    first = cur.groupBy("visit").agg(
        F.min_by(F.struct("band", "obs_start"), "ccd").alias("_f"), F.avg("psf_sigma").alias("mean_psf_sigma")
    )
    st = F.col("status")
    per = ing.groupBy("visit").agg(
        F.count_if(st == "ok").cast("int").alias("n_ok"),
        F.count_if(st == "unreadable").cast("int").alias("n_unreadable"),
        F.count_if(st == "missing_tiles").cast("int").alias("n_missing_tiles"),
        F.count_if(st == "no_calibration").cast("int").alias("n_no_calibration"),
        F.count_if(st.isin("no_metadata", "incomplete")).cast("int").alias("n_other"),
        F.sum(F.when(st == "ok", F.col("n_good"))).alias("_sum_good"),
    )
    j = per.join(first, "visit", "left")
    return j.select(
        "visit", F.col("_f.band").alias("band"), F.col("_f.obs_start").alias("obs_start"),
        "n_ok", "n_unreadable", "n_missing_tiles", "n_no_calibration", "n_other", "mean_psf_sigma",
        F.when(F.col("n_ok") > 0, 1 - F.coalesce(F.col("_sum_good"), F.lit(0)) / (F.lit(float(CCD_PIXELS)) * F.col("n_ok"))).alias(
            "bad_fraction"
        ),
    )


def meta_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per visit: deliveries, re-deliveries, first/last arrival, worst latency, late CCDs."""
    meta = read_table(spark, root, "exposure_meta").dropDuplicates()
    per_ccd = meta.groupBy("visit", "ccd").agg(F.min("received_at").alias("_first_ccd"))
    visit = meta.groupBy("visit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ccd").alias("n_ccds"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("obs_start").alias("_obs"),
    )
    late = per_ccd.join(visit.select("visit", "_obs"), "visit").groupBy("visit").agg(
        F.count_if(F.col("_first_ccd") > F.col("_obs") + F.expr("INTERVAL 24 HOURS")).cast("bigint").alias("n_late")
    )
    secs = F.unix_micros("last_received") - F.unix_micros("_obs")
    return visit.join(late, "visit").select(
        "visit", "n_rows", "n_ccds", (F.col("n_rows") - F.col("n_ccds")).alias("n_redelivered"),
        "first_received", "last_received", (secs / F.lit(3600.0 * 1e6)).alias("max_latency_h"), "n_late",
    )


def exposure_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected CCD files (1..60) of every known visit and which have metadata / pixels."""
    meta = read_table(spark, root, "exposure_meta").select(*EXPOSURE).distinct().withColumn("has_meta", F.lit(True))
    tiles = read_table(spark, root, "exposure_tiles").select(*EXPOSURE).distinct().withColumn("has_tiles", F.lit(True))
    visits = meta.select("visit").union(tiles.select("visit")).distinct()
    grid = visits.withColumn("ccd", F.explode(F.sequence(F.lit(1), F.lit(N_CCDS))))
    j = grid.join(meta, EXPOSURE, "left").join(tiles, EXPOSURE, "left")
    return j.select(
        "visit", "ccd",
        F.concat(F.lit("instcal"), F.col("visit"), F.lit("."), F.col("ccd").cast("string"), F.lit(".fits")).alias("path"),
        F.coalesce(F.col("has_meta"), F.lit(False)).alias("has_meta"),
        F.coalesce(F.col("has_tiles"), F.lit(False)).alias("has_tiles"),
    )


# --------------------------------------------------------------------------
# CSV export of pixels
# --------------------------------------------------------------------------


def export_flux_csv(spark: SparkSession, root: str) -> DataFrame:
    """Usable pixels as ``visit_no,ccd,row,col,flux`` lines, visits numbered from 1.

    Visit numbers come from a window over the distinct visit ids only (one
    row per visit, a small table); the pixel rows get theirs by join.
    """
    cells = exposure_cells(spark, root)
    visits = cells.select("visit").distinct()
    numbered = visits.withColumn("visit_no", F.row_number().over(Window.orderBy("visit")).cast("int"))
    j = cells.join(numbered, "visit")
    img = F.col("image").cast("double")
    flux = c_format(F.array(img), "%.3f")
    line = F.concat_ws(",", F.col("visit_no").cast("string"), F.col("ccd").cast("string"), F.col("y").cast("string"), F.col("x").cast("string"), flux)
    return j.select("visit_no", "ccd", F.col("y").alias("row"), F.col("x").alias("col"), line.alias("line"))


def write_flux_csv(spark: SparkSession, root: str, out: str) -> None:
    """Write one text folder per visit number, lines in (ccd, row, col) order."""
    lines = export_flux_csv(spark, root)
    lines.repartition("visit_no").sortWithinPartitions("ccd", "row", "col").select("visit_no", "line").write.mode(
        "overwrite"
    ).partitionBy("visit_no").text(out)
