"""Diffusion-MRI ingest jobs: current headers, tile validation and quarantine,
voxel cells, gradient tables, per-volume statistics, voxel series, CSV series
ingest and export.

Partitioning plan.  Valid tiles are clustered once by ``(subject, vol)``;
decoding keeps that partitioning, so every per-volume job (statistics, noise,
denoising) runs without another exchange.  A volume is bounded by the
scanner grid, not by the number of scans.  The volume-to-voxel regrouping
(series for model fitting) is the one full shuffle, keyed by voxel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxsky.functions.scalar import c_format
from voxsky.operators.tiles import tiles_to_cells
from voxsky.operators.upsert import latest_by, upsert_snapshot
from voxsky.plans.stages import SubjectStages
from voxsky.sources.tables import read_table

VOXEL = ["subject", "x", "y", "z"]
TILE_KEY = ["subject", "vol", "x0", "y0", "z0"]
B0_THRESHOLD = 10.0
# Decimal or exponent notation; anything else is not a number.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# --------------------------------------------------------------------------
# Headers
# --------------------------------------------------------------------------


def current_headers_of(headers: DataFrame) -> DataFrame:
    """Highest revision per subject; exact repeats count once."""
    return latest_by(headers, ["subject"], ["revision"])


def current_headers(spark: SparkSession, root: str) -> DataFrame:
    return current_headers_of(read_table(spark, root, "dwi_headers"))


def dwi_header_upsert(spark: SparkSession, root: str) -> DataFrame:
    return current_headers(spark, root)


def merge_header_delivery(delivery: DataFrame, table: str) -> DataFrame:
    """Upsert header deliveries into a subject-keyed versioned table.

    An older revision arriving later never replaces a newer one, because the
    merge keeps the highest revision whatever the arrival order.
    """
    return upsert_snapshot(delivery, table, ["subject"], ["revision"])


def grids(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: grid shape and volume count of the current header."""
    return current_headers(spark, root).select("subject", "data_form", "nx", "ny", "nz", "n_vols")


# --------------------------------------------------------------------------
# Tiles
# --------------------------------------------------------------------------


def classify_tiles(tiles: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct tile rows with a rejection ``reason`` (null when the tile is valid).

    ``headers`` is one row per subject; the join is broadcast when it is
    small (it grows with subjects, never with voxels).
    """
    g = headers.select("subject", "nx", "ny", "nz", "n_vols", F.lit(True).alias("_h"))
    t = tiles.join(g, "subject", "left")
    size = F.col("sx") * F.col("sy") * F.col("sz")
    inside = (
        (F.col("sx") > 0) & (F.col("sy") > 0) & (F.col("sz") > 0)
        & (F.col("vol") >= 0) & (F.col("vol") < F.col("n_vols"))
        & (F.col("x0") >= 0) & (F.col("y0") >= 0) & (F.col("z0") >= 0)
        & (F.col("x0") + F.col("sx") <= F.col("nx")) & (F.col("y0") + F.col("sy") <= F.col("ny"))
        & (F.col("z0") + F.col("sz") <= F.col("nz"))
    )
    reason = (
        F.when(F.col("_h").isNull(), "no_header")
        .when(F.col("values").isNull(), "null")
        .when((size <= 0) | (F.length("values") != size * 4), "truncated")
        .when(~inside, "out_of_bounds")
    )
    return t.select(*TILE_KEY, "sx", "sy", "sz", "values", reason.alias("reason"))


def _overlapping_tiles(valid: DataFrame) -> DataFrame:
    """Keys of valid tiles that share a voxel with another valid tile.

    Each tile is cut into z-intervals per (x, y) column; within a column,
    intervals sorted by start must not overlap.  No tile pairs are formed.
    """
    cols = valid.select(
        *TILE_KEY,
        F.explode(F.sequence(F.col("x0"), F.col("x0") + F.col("sx") - 1)).alias("cx"),
        "y0", "sy", "sz",
    ).select(
        *TILE_KEY, "cx",
        F.explode(F.sequence(F.col("y0"), F.col("y0") + F.col("sy") - 1)).alias("cy"),
        F.col("z0").alias("a"), (F.col("z0") + F.col("sz")).alias("b"),
    )
    w = Window.partitionBy("subject", "vol", "cx", "cy").orderBy("a", "b", "x0", "y0")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # An interval overlaps an earlier one when the furthest earlier end passes
    # its start, and a later one when the next start comes before its end.
    c = cols.withColumn("_pe", F.max("b").over(before)).withColumn("_na", F.lead("a").over(w))
    hit = c.where((F.col("_pe") > F.col("a")) | (F.col("_na") < F.col("b")))
    return hit.select(*TILE_KEY).distinct()


def _distinct_tiles(classified: DataFrame) -> DataFrame:
    """Tiles without identical repeats, clustered by (subject, vol); tiles that differ in shape or content stay apart."""
    rows = classified.repartition("subject", "vol").withColumn("_content", F.md5("values"))
    return rows.dropDuplicates([*TILE_KEY, "sx", "sy", "sz", "_content"]).drop("_content")


def valid_tiles_of(tiles: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct valid tiles, clustered by (subject, vol); tiles that share a voxel are all left out."""
    distinct = _distinct_tiles(classify_tiles(tiles, headers).where(F.col("reason").isNull()).drop("reason"))
    return distinct.join(_overlapping_tiles(distinct.drop("values")), TILE_KEY, "left_anti")


def valid_tiles(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Valid tiles of the diffusion table, or only those of the subjects, or subjects and volumes, in ``only``."""
    tiles = read_table(spark, root, "dwi_tiles")
    if only is not None:
        tiles = tiles.join(only, only.columns, "left_semi")
    return valid_tiles_of(tiles, current_headers(spark, root))


def grid_tiles(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Valid tiles with the grid and number of volumes of their subject."""
    grid = grids(spark, root).select("subject", "nx", "ny", "nz", "n_vols")
    return valid_tiles(spark, root, only).join(grid, "subject")


def tile_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rejected tiles with their reason (null, truncated, out_of_bounds, no_header, overlap)."""
    tiles = _distinct_tiles(classify_tiles(read_table(spark, root, "dwi_tiles"), current_headers(spark, root)))
    valid = tiles.where(F.col("reason").isNull())
    overlap = valid.join(_overlapping_tiles(valid.drop("values")), TILE_KEY, "left_semi").withColumn("reason", F.lit("overlap"))
    return tiles.where(F.col("reason").isNotNull()).select(*TILE_KEY, "reason").unionByName(overlap.select(*TILE_KEY, "reason"))


def clean_cells_of_tiles(tiles: DataFrame) -> DataFrame:
    """Voxel cells of valid tiles (C order, z fastest); NaN values are empty cells."""
    return tiles_to_cells(
        tiles, ["subject", "vol"], ["x0", "y0", "z0"], ["sx", "sy", "sz"], ["x", "y", "z"], {"values": "f4"}, drop_nan="values"
    ).withColumnRenamed("values", "value")


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per (subject, vol, x, y, z) with a stored value, partitioned by volume."""
    return clean_cells_of_tiles(valid_tiles(spark, root))


def dwi_tile_ingest(spark: SparkSession, root: str) -> DataFrame:
    return clean_cells(spark, root)


def write_clean_cells(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write clean cells by subject below ``out``, but for subjects that are already complete there, and read all of them."""
    stages = SubjectStages(spark, out, {"cells": "vol int, x int, y int, z int, value float"})
    subjects = read_table(spark, root, "dwi_tiles").select("subject").where("subject is not null").distinct()
    stages.run("cells", sorted(r.subject for r in subjects.collect()), lambda only: clean_cells_of_tiles(valid_tiles(spark, root, only)))
    return stages.read("cells")


# --------------------------------------------------------------------------
# Gradients
# --------------------------------------------------------------------------


def _lines(body: Column) -> Column:
    """Non-blank lines of a text body, carriage returns removed."""
    ls = F.split(F.regexp_replace(body, "\r", ""), "\n")
    return F.filter(ls, lambda s: F.length(F.trim(F.regexp_replace(s, "\t", " "))) > 0)


def _numbers(line: Column) -> Column:
    """Tokens of a line split on runs of spaces or tabs."""
    return F.split(F.regexp_replace(line, r"^[ \t]+|[ \t]+$", ""), r"[ \t]+")


def _all_numeric(tokens: Column) -> Column:
    return F.forall(tokens, lambda t: t.rlike(NUMBER_RE))


def gradient_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(gradient table, rejected subjects with reason) from the sidecar files."""
    files = read_table(spark, root, "gradient_files").dropDuplicates(["path"])
    side = files.where(F.col("path").endswith("/dwi.bval") | F.col("path").endswith("/dwi.bvec"))
    parts = F.split("path", "/")
    side = side.select(
        F.element_at(parts, -2).alias("subject"),
        F.when(F.col("path").endswith(".bval"), "bval").otherwise("bvec").alias("kind"),
        _lines(F.col("body")).alias("lines"),
    )
    per = side.groupBy("subject").agg(
        F.count_if(F.col("kind") == "bval").alias("_nbval"),
        F.count_if(F.col("kind") == "bvec").alias("_nbvec"),
        F.first(F.when(F.col("kind") == "bval", F.col("lines")), ignorenulls=True).alias("bval_lines"),
        F.first(F.when(F.col("kind") == "bvec", F.col("lines")), ignorenulls=True).alias("bvec_lines"),
    )
    bvals = F.flatten(F.transform("bval_lines", _numbers))
    vec_rows = F.transform("bvec_lines", _numbers)
    n = F.size(bvals)
    ok_bval = (F.col("_nbval") == 1) & _all_numeric(bvals) & (n >= 7)
    ok_bvec = (
        (F.col("_nbvec") == 1) & (F.size("bvec_lines") == 3)
        & F.forall(vec_rows, lambda r: (F.size(r) == n) & _all_numeric(r))
    )
    reason = (
        F.when(F.col("_nbval") == 0, "missing_bval")
        .when(F.col("_nbvec") == 0, "missing_bvec")
        .when((F.col("_nbval") > 1) | (F.col("_nbvec") > 1), "ambiguous")
        .when(~ok_bval, "malformed_bval")
        .when(~ok_bvec, "malformed_bvec")
    )
    checked = per.select("subject", reason.alias("reason"), bvals.alias("_b"), vec_rows.alias("_g"))
    rejected = checked.where(F.col("reason").isNotNull()).select("subject", "reason")
    good = checked.where(F.col("reason").isNull())
    table = good.select("subject", "_g", F.posexplode("_b").alias("vol", "_bv")).select(
        "subject", F.col("vol").cast("int").alias("vol"),
        F.col("_bv").cast("double").alias("bval"),
        *[F.element_at(F.element_at("_g", i + 1), F.col("vol") + 1).cast("double").alias(c) for i, c in enumerate(("gx", "gy", "gz"))],
    ).withColumn("is_b0", F.col("bval") <= B0_THRESHOLD)
    return table, rejected


def gradient_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per-volume gradient table (bval, unit vector, b0 flag) of every accepted subject."""
    return gradient_tables(spark, root)[0]


def write_gradient_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    table, rejected = gradient_tables(spark, root)
    table.write.mode("overwrite").parquet(out)
    return rejected


# --------------------------------------------------------------------------
# Volumes and series
# --------------------------------------------------------------------------


def dwi_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sum of the cells of every volume."""
    v = F.col("value").cast("double")
    return clean_cells(spark, root).groupBy("subject", "vol").agg(
        F.count(v).alias("n"), F.min(v).alias("min_v"), F.max(v).alias("max_v"), F.avg(v).alias("mean_v"), F.sum(v).alias("sum_v")
    )


def first_n_subjects(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The N smallest subject ids (text order) with clean cells, with volume and cell counts."""
    per = clean_cells(spark, root).groupBy("subject").agg(
        F.countDistinct("vol").cast("int").alias("n_vols"), F.count(F.lit(1)).alias("n_cells")
    )
    return per.orderBy("subject").limit(n)


def dwi_subvolume_extract(spark: SparkSession, root: str, n_vols: int = 36) -> DataFrame:
    """Central half of each spatial axis and the first volumes, coordinates unshifted."""
    cells = clean_cells(spark, root)
    g = grids(spark, root)
    j = cells.join(g.select("subject", "nx", "ny", "nz"), "subject")

    def central(c: str, n: str) -> Column:
        lo = F.floor(F.col(n) / 4)
        return (F.col(c) >= lo) & (F.col(c) < lo + F.floor(F.col(n) / 2))

    keep = (F.col("vol") < n_vols) & central("x", "nx") & central("y", "ny") & central("z", "nz")
    return j.where(keep).select("subject", "vol", "x", "y", "z", "value")


def series_of(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """One signal vector per voxel: element k is volume k's value, NaN when absent."""
    per = cells.groupBy(*VOXEL).agg(F.map_from_entries(F.collect_list(F.struct("vol", "value"))).alias("_m"))
    j = per.join(grid.select("subject", "n_vols"), "subject")
    signal = F.transform(
        F.sequence(F.lit(0), F.col("n_vols") - 1),
        lambda k: F.coalesce(F.element_at(F.col("_m"), k), F.lit(float("nan")).cast("float")),
    )
    return j.select(*VOXEL, signal.alias("signal"))


def dwi_voxel_series(spark: SparkSession, root: str) -> DataFrame:
    return series_of(clean_cells(spark, root), grids(spark, root))


# --------------------------------------------------------------------------
# Wide CSV series
# --------------------------------------------------------------------------


def series_csv_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV line with its voxel, parsed values and rejection reason (null when accepted)."""
    lines = read_table(spark, root, "series_csv").dropDuplicates(["path", "line_no"])
    name = F.element_at(F.split("path", "/"), -1)
    subj = F.regexp_replace(name, r"\.csv$", "")
    g = grids(spark, root)
    j = lines.withColumn("subject", subj).join(g, "subject")
    toks = F.transform(F.split("line", ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    k = F.col("line_no")
    nvox = F.col("nx").cast("bigint") * F.col("ny") * F.col("nz")
    numeric = F.forall(toks, lambda t: t.rlike(NUMBER_RE) | (F.lower(t) == "nan"))
    reason = (
        F.when(F.size(toks) != F.col("n_vols"), "width")
        .when(~numeric, "not_a_number")
        .when((k < 0) | (k >= nvox), "beyond_grid")
    )
    vals = F.transform(toks, lambda t: F.when(F.lower(t) == "nan", F.lit(float("nan"))).otherwise(t.try_cast("double")).cast("float"))
    nyz = F.col("ny").cast("bigint") * F.col("nz")
    return j.select(
        "path", "line_no", "subject",
        F.floor(k / nyz).cast("int").alias("x"),
        F.pmod(F.floor(k / F.col("nz")), F.col("ny").cast("bigint")).cast("int").alias("y"),
        F.pmod(k, F.col("nz").cast("bigint")).cast("int").alias("z"),
        F.when(reason.isNull(), vals).alias("signal"),
        reason.alias("reason"),
    )


def series_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted CSV lines as voxel series (NaN kept)."""
    p = series_csv_parsed(spark, root)
    return p.where(F.col("reason").isNull()).select(*VOXEL, "signal")


def series_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return series_csv_parsed(spark, root).where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def export_series_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's voxel series as wide CSV lines in C order, values in %1.4e."""
    cells = clean_cells(spark, root)
    g = grids(spark, root)
    series = series_of(cells, g)
    subjects = cells.select("subject").distinct().join(g, "subject")
    vox = subjects.select(
        "subject", "nx", "ny", "nz", "n_vols",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("nx").cast("bigint") * F.col("ny") * F.col("nz") - 1)).alias("line_no"),
    )
    nyz = F.col("ny").cast("bigint") * F.col("nz")
    vox = vox.select(
        "subject", "line_no", "n_vols",
        F.floor(F.col("line_no") / nyz).cast("int").alias("x"),
        F.pmod(F.floor(F.col("line_no") / F.col("nz")), F.col("ny").cast("bigint")).cast("int").alias("y"),
        F.pmod(F.col("line_no"), F.col("nz").cast("bigint")).cast("int").alias("z"),
    )
    j = vox.join(series, VOXEL, "left")
    fmt = F.transform(
        F.coalesce(F.col("signal"), F.array_repeat(F.lit(float("nan")).cast("float"), F.col("n_vols"))),
        lambda v: v.cast("double"),
    )
    return j.select("subject", "line_no", c_format(fmt, "%1.4e").alias("line"))


def write_series_csv(spark: SparkSession, root: str, out: str) -> None:
    """One text folder per subject, lines in line_no order."""
    lines = export_series_csv(spark, root)
    lines.repartition("subject").sortWithinPartitions("line_no").select("subject", "line").write.mode("overwrite").partitionBy(
        "subject"
    ).text(out)


def write_series(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write accepted series partitioned by subject; returns the quarantined lines."""
    series_csv_ingest(spark, root).write.mode("overwrite").partitionBy("subject").parquet(out)
    return series_csv_quarantine(spark, root)


# --------------------------------------------------------------------------
# Text of an external denoising step
# --------------------------------------------------------------------------


def parse_denoised(chunks: DataFrame, vols: int = 9) -> DataFrame:
    """Cells of text chunks that hold ``vols`` volumes each, one value a line, z fastest.

    A line's number alone places its value, so blank and unreadable lines keep
    their cell, with a null value.  Lines beyond the last volume are left out,
    and a chunk cut short gives the cells it has.
    """
    n = F.col("nx").cast("bigint") * F.col("ny") * F.col("nz")
    sized = chunks.where((F.col("nx") > 0) & (F.col("ny") > 0) & (F.col("nz") > 0)).dropDuplicates(["subject", "instance_id"])
    # A final line feed ends the last line and starts no further one.
    lines = F.split(F.regexp_replace("body", r"\n\z", ""), "\n", -1)
    rows = sized.where(F.length("body") > 0).select(
        "subject", "instance_id", "ny", "nz", n.alias("_n"), F.posexplode(lines).alias("_k", "_line")
    ).where(F.col("_k") < vols * F.col("_n"))
    token = F.regexp_replace("_line", r"^\s+|\s+$", "")
    value = F.when(F.lower(token) == "nan", F.lit(float("nan"))).when(token.rlike(NUMBER_RE), token.try_cast("float"))
    return rows.select(
        "subject",
        (F.expr("_k div _n") + vols * F.col("instance_id")).alias("t"),
        F.expr("(_k % _n) div (ny * nz)").alias("x"),
        F.expr("(_k div nz) % ny").alias("y"),
        (F.col("_k") % F.col("nz")).cast("bigint").alias("z"),
        value.cast("float").alias("value"),
    )


def denoised_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Volume cells from the text that an external denoising step returned."""
    return parse_denoised(read_table(spark, root, "denoised_text"))


def write_denoised_text(spark: SparkSession, root: str, out: str) -> None:
    denoised_text_parse(spark, root).write.mode("overwrite").partitionBy("subject").parquet(out)
