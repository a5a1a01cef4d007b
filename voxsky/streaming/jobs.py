"""Incremental jobs on Structured Streaming: per-pixel co-add sums, exposure
quarantine, tiles joined with late metadata, and scan completeness.

Each job reads its table(s) as a file stream and appends what a micro-batch
brings to fact tables under its working folder (:mod:`voxsky.streaming.state`).
Results are derived from the facts when they are read, by rules that ignore
repeats, so a restart after a stop or a lost executor neither loses nor
double-counts rows.  ``run_*`` functions run until the available input is
consumed (``availableNow``) and return the result table; the same jobs run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxsky.functions.masks import BAD_BITS
from voxsky.functions.scalar import is_finite
from voxsky.functions.wcs import WCS_COLS
from voxsky.operators.cells import in_box, keep_first_by_order
from voxsky.operators.upsert import latest_by
from voxsky.plans.exposures import EXPOSURE, tile_coverage
from voxsky.plans.stack import plain_coadd_of
from voxsky.plans.stages import materialize
from voxsky.session import output_root
from voxsky.sources.tables import SCHEMAS, stream_table, table_path
from voxsky.streaming.state import append_facts, read_facts

# --------------------------------------------------------------------------
# Plumbing
# --------------------------------------------------------------------------

# Rows of different streams travel as JSON text in one union; timestamps keep microseconds.
JSON_OPTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

PACKED = T.StructType([T.StructField(c, T.StringType()) for c in ("row", "visit", "kind")])


def _pack(df: DataFrame, kind: str, names: list[str]) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*names), JSON_OPTS).alias("row"), "visit")


def _unpack(batch: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(F.from_json("row", schema, JSON_OPTS).alias("r")).select("r.*")


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True, max_batches: int | None = None):
    """Start a foreachBatch query; with ``trigger_once`` process what is available and stop."""
    seen = {"n": 0}

    def body(df: DataFrame, batch_id: int) -> None:
        handler(df, batch_id)
        seen["n"] += 1

    w = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if trigger_once else w.trigger(processingTime="10 seconds").start()
    if trigger_once:
        if max_batches is None:
            q.awaitTermination()
        else:
            while q.isActive and seen["n"] < max_batches:
                q.awaitTermination(0.5)
            q.stop()
    return q


def work_dir(spark: SparkSession, name: str, folder: str | None) -> str:
    return folder or output_root(spark, name)


# --------------------------------------------------------------------------
# Per-pixel sums of the pixel stack
# --------------------------------------------------------------------------

CELLS_SCHEMA = SCHEMAS["stack_cells"]


def _clean_cells_rule(df: DataFrame) -> DataFrame:
    """The stack cleaning rule, idempotent: bounded, finite v, smallest row per cell."""
    kept = df.where(in_box({"x": (1, 20), "y": (1, 20)}) & is_finite("v"))
    order = [F.col("v"), F.col("variance").isNull(), F.col("variance"), F.col("mask")]
    return keep_first_by_order(kept, ["patch_id", "t", "x", "y"], order, ["v", "variance", "mask"])


def coadd_batch(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_facts(_clean_cells_rule(batch), f"{folder}/cells")

    return handle


def run_streaming_coadd(spark: SparkSession, source: str, folder: str | None = None, max_files_per_trigger: int | None = 1,
                        max_batches: int | None = None) -> DataFrame:
    """Per-pixel (n, total) of the clean stack as files of cells arrive."""
    folder = work_dir(spark, "stream-coadd", folder)
    stream = stream_table(spark, source, "stack_cells", max_files_per_trigger)
    _run(stream, coadd_batch(folder), f"{folder}/_checkpoint", max_batches=max_batches)
    return plain_coadd_of(_clean_cells_rule(read_facts(spark, f"{folder}/cells", CELLS_SCHEMA)))


def streaming_plain_coadd(spark: SparkSession, root: str) -> DataFrame:
    return run_streaming_coadd(spark, table_path(root, "stack_cells"), max_files_per_trigger=None)


# --------------------------------------------------------------------------
# Exposure quarantine
# --------------------------------------------------------------------------

TILE_FACTS = T.StructType([
    T.StructField("visit", T.StringType()), T.StructField("ccd", T.IntegerType()),
    T.StructField("y0", T.IntegerType()), T.StructField("x0", T.IntegerType()),
    T.StructField("h", T.IntegerType()), T.StructField("w", T.IntegerType()),
    T.StructField("readable", T.BooleanType()), T.StructField("n_good", T.LongType()),
])
META_SCHEMA = SCHEMAS["exposure_meta"]


def tile_facts(tiles: DataFrame) -> DataFrame:
    """Per tile row: its box, whether its planes are readable, and its good-pixel count."""
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            d = b.to_pydict()
            readable, n_good = [], []
            for i in range(b.num_rows):
                h, w = d["h"][i], d["w"][i]
                size = (h or 0) * (w or 0) * 4
                blobs = [d[k][i] for k in ("image", "mask", "variance")]
                ok = all(x is not None and len(x) == size for x in blobs)
                readable.append(ok)
                if ok:
                    img = np.frombuffer(blobs[0], "<f4")
                    msk = np.frombuffer(blobs[1], "<i4")
                    n_good.append(int((np.isfinite(img) & ((msk & BAD_BITS) == 0)).sum()))
                else:
                    n_good.append(None)
            yield pa.RecordBatch.from_arrays(
                [b.column(k) for k in ("visit", "ccd", "y0", "x0", "h", "w")] + [pa.array(readable), pa.array(n_good, pa.int64())],
                names=TILE_FACTS.names)

    return tiles.select("visit", "ccd", "y0", "x0", "h", "w", "image", "mask", "variance").mapInArrow(fn, TILE_FACTS)


def status_from_state(facts: DataFrame, meta: DataFrame) -> DataFrame:
    """Exposure status and good-pixel count from distinct tile facts and current metadata."""
    per = facts.groupBy(*EXPOSURE).agg(F.min("readable").alias("readable"), F.sum("n_good").alias("_ng"))
    cover = tile_coverage(facts)
    calibrated = F.col("flux_mag0").isNotNull()
    for c in WCS_COLS:
        calibrated = calibrated & F.col(c).isNotNull()
    m = meta.select(*EXPOSURE, F.lit(True).alias("has_meta"), calibrated.alias("calibrated"))
    j = m.join(per.withColumn("has_tiles", F.lit(True)), EXPOSURE, "full").join(cover, EXPOSURE, "left")
    status = (
        F.when(F.col("has_meta").isNull(), "no_metadata")
        .when(F.col("has_tiles").isNull(), "missing_tiles")
        .when(~F.col("readable"), "unreadable")
        .when(~F.coalesce(F.col("covers"), F.lit(False)), "incomplete")
        .when(~F.col("calibrated"), "no_calibration")
        .otherwise("ok")
    )
    return j.select(*EXPOSURE, status.alias("status"), F.when(status == "ok", F.col("_ng")).cast("bigint").alias("n_good"))


def _distinct_facts(df: DataFrame) -> DataFrame:
    return df.groupBy("visit", "ccd", "y0", "x0").agg(
        F.min("h").alias("h"), F.min("w").alias("w"), F.min("readable").alias("readable"), F.min("n_good").alias("n_good"))


def _union_kinds(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    """One stream of both deliveries: tile facts and metadata rows, tagged by kind."""
    return _pack(tile_facts(tiles), "tile", TILE_FACTS.names).unionByName(_pack(meta, "meta", META_SCHEMA.names))


def deliveries_batch(folder: str):
    """Keep the tiles and metadata of a micro-batch, each kind in its own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_facts(batch, f"{folder}/deliveries", "kind")

    return handle


def newest_meta(deliveries: DataFrame) -> DataFrame:
    return latest_by(_unpack(deliveries, "meta", META_SCHEMA), EXPOSURE, ["received_at"])


def run_exposure_quarantine(spark: SparkSession, tiles_source: str, meta_source: str, folder: str | None = None,
                            max_files_per_trigger: int | None = 1, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify exposures as tiles and metadata stream in; returns (good, quarantined) tables."""
    folder = work_dir(spark, "stream-quarantine", folder)
    s = _union_kinds(stream_table(spark, tiles_source, "exposure_tiles", max_files_per_trigger),
                     stream_table(spark, meta_source, "exposure_meta", max_files_per_trigger))
    _run(s, deliveries_batch(folder), f"{folder}/_checkpoint", max_batches=max_batches)
    seen = read_facts(spark, f"{folder}/deliveries", PACKED)
    status = materialize(status_from_state(_distinct_facts(_unpack(seen, "tile", TILE_FACTS)), newest_meta(seen)))
    return status.where("status = 'ok'"), status.where("status != 'ok'")


def exposure_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    good, bad = run_exposure_quarantine(spark, table_path(root, "exposure_tiles"), table_path(root, "exposure_meta"), max_files_per_trigger=None)
    return good.unionByName(bad).select("visit", "ccd", "status", "n_good")


# --------------------------------------------------------------------------
# Tiles joined with late, re-delivered metadata
# --------------------------------------------------------------------------

TILE_KEYS = T.StructType([
    T.StructField("visit", T.StringType()), T.StructField("ccd", T.IntegerType()),
    T.StructField("x0", T.IntegerType()), T.StructField("y0", T.IntegerType()),
])


def run_late_meta_join(spark: SparkSession, tiles_source: str, meta_source: str, folder: str | None = None,
                       max_files_per_trigger: int | None = 1, max_batches: int | None = None) -> DataFrame:
    folder = work_dir(spark, "stream-late-join", folder)
    tiles = stream_table(spark, tiles_source, "exposure_tiles", max_files_per_trigger)
    meta = stream_table(spark, meta_source, "exposure_meta", max_files_per_trigger)
    both = _pack(tiles, "tile", TILE_KEYS.names).unionByName(_pack(meta, "meta", META_SCHEMA.names))
    _run(both, deliveries_batch(folder), f"{folder}/_checkpoint", max_batches=max_batches)
    seen = read_facts(spark, f"{folder}/deliveries", PACKED)
    newest = newest_meta(seen).select(*EXPOSURE, "band", "flux_mag0", F.col("received_at").alias("meta_received_at"))
    return _unpack(seen, "tile", TILE_KEYS).distinct().join(newest, EXPOSURE, "left")


def late_meta_tile_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct tile with its exposure's newest metadata (or nulls), as streams settle."""
    return run_late_meta_join(spark, table_path(root, "exposure_tiles"), table_path(root, "exposure_meta"), max_files_per_trigger=None).select(
        "visit", "ccd", "x0", "y0", "band", "flux_mag0", "meta_received_at")


# --------------------------------------------------------------------------
# Diffusion scan completeness
# --------------------------------------------------------------------------

DWI_BOXES = T.StructType([
    T.StructField("subject", T.StringType()), T.StructField("vol", T.IntegerType()),
    T.StructField("x0", T.IntegerType()), T.StructField("y0", T.IntegerType()), T.StructField("z0", T.IntegerType()),
    T.StructField("sx", T.IntegerType()), T.StructField("sy", T.IntegerType()), T.StructField("sz", T.IntegerType()),
    T.StructField("n_bytes", T.IntegerType()),
])
EVENTS = T.StructType([
    T.StructField("subject", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("n_complete", T.IntegerType()),
])


def completeness_of(boxes: DataFrame, headers: DataFrame) -> DataFrame:
    """Per subject: volumes whose valid, non-overlapping distinct tiles cover the grid exactly once."""
    from voxsky.plans.dwi import _overlapping_tiles

    key = ["subject", "vol", "x0", "y0", "z0"]
    valid = boxes.where("valid")
    bad = _overlapping_tiles(valid)
    kept = valid.join(bad, key, "left_anti")
    g = headers.select("subject", "nx", "ny", "nz", "n_vols")
    per_vol = kept.groupBy("subject", "vol").agg(F.sum(F.col("sx").cast("bigint") * F.col("sy") * F.col("sz")).alias("_cells"))
    done = per_vol.join(g, "subject").where(F.col("_cells") == F.col("nx").cast("bigint") * F.col("ny") * F.col("nz"))
    n = done.groupBy("subject").agg(F.count(F.lit(1)).cast("int").alias("n_complete"))
    subjects = boxes.select("subject").distinct().join(g, "subject")
    j = subjects.join(n, "subject", "left")
    nc = F.coalesce("n_complete", F.lit(0)).cast("int")
    return j.select("subject", nc.alias("n_complete"), (nc == F.col("n_vols")).alias("complete"))


def judged_boxes(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct tile boxes of subjects with a header, and whether one of their deliveries is valid."""
    t = facts.join(headers.select("subject", "nx", "ny", "nz", "n_vols"), "subject")
    valid = (F.col("sx") > 0) & (F.col("sy") > 0) & (F.col("sz") > 0) & (F.col("n_bytes") == 4 * F.col("sx") * F.col("sy") * F.col("sz"))
    valid = valid & (F.col("vol") >= 0) & (F.col("vol") < F.col("n_vols"))
    for start, size, end in (("x0", "sx", "nx"), ("y0", "sy", "ny"), ("z0", "sz", "nz")):
        valid = valid & (F.col(start) >= 0) & (F.col(start) + F.col(size) <= F.col(end))
    return t.groupBy(*DWI_BOXES.names[:-1]).agg(F.max(F.coalesce(valid, F.lit(False))).alias("valid"))


def completeness_batch(spark: SparkSession, folder: str, headers: DataFrame):
    """Keep the tile boxes of a micro-batch, and log each of its subjects that is now complete for the first time.

    Tiles may arrive before their header: they count once it is there, and the
    event follows with the subject's next tile.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        boxes = batch.select(*DWI_BOXES.names[:-1], F.length("values").alias("n_bytes"))
        append_facts(boxes.repartition("subject"), f"{folder}/boxes", "subject")
        seen = read_facts(spark, f"{folder}/boxes", DWI_BOXES).join(batch.select("subject").distinct(), "subject", "left_semi")
        known = read_facts(spark, f"{folder}/events", EVENTS)
        newly = completeness_of(judged_boxes(seen, headers), headers).where("complete").join(known, "subject", "left_anti")
        append_facts(newly.select("subject", F.lit(batch_id).cast("bigint").alias("batch_id"), "n_complete"), f"{folder}/events")

    return handle


def run_scan_completeness(spark: SparkSession, tiles_source: str, headers: DataFrame, folder: str | None = None,
                          max_files_per_trigger: int | None = 1, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Track complete volumes per subject as tiles stream in; returns (readiness, readiness events)."""
    folder = work_dir(spark, "stream-completeness", folder)
    s = stream_table(spark, tiles_source, "dwi_tiles", max_files_per_trigger)
    _run(s, completeness_batch(spark, folder, headers), f"{folder}/_checkpoint", max_batches=max_batches)
    readiness = completeness_of(judged_boxes(read_facts(spark, f"{folder}/boxes", DWI_BOXES), headers), headers)
    return readiness, read_facts(spark, f"{folder}/events", EVENTS)


def dwi_scan_completeness_stream(spark: SparkSession, root: str) -> DataFrame:
    from voxsky.plans.dwi import current_headers

    readiness, _ = run_scan_completeness(spark, table_path(root, "dwi_tiles"), current_headers(spark, root), max_files_per_trigger=None)
    return readiness.select("subject", "n_complete", "complete")

