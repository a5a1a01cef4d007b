"""Incremental jobs: stop and restart mid-stream, late repeats and corrections."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from voxsky.plans import dwi, exposures, stack
from voxsky.streaming import jobs


def _split(src: str, n: int, extra=None) -> str:
    """Copy a table into ``n`` files (and optional extra tables) in a new folder."""
    t = pq.read_table(src)
    d = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-t.num_rows // n)
    for i in range(n):
        pq.write_table(t.slice(i * step, step), os.path.join(d, f"part-{i:03d}.parquet"))
    for j, e in enumerate(extra or []):
        pq.write_table(e, os.path.join(d, f"part-{n + j:03d}.parquet"))
    return d


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_coadd_restart_neither_loses_nor_double_counts(spark, odd):
    src = os.path.join(odd, "stack_cells.parquet")
    t = pq.read_table(src)
    repeat = t.slice(0, 500)
    # Made up for the test: a later delivery of existing cells with a smaller
    # value, which must replace them, and exact repeats, which must not count.
    import pyarrow as pa
    import pyarrow.compute as pc

    part = t.slice(500, 200)
    corrected = part.set_column(4, "v", pc.subtract(part.column("v"), pa.scalar(1.0, pa.float32())).cast(pa.float32()))
    folder = _split(src, 4, [repeat, corrected])
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_streaming_coadd(spark, folder, work, max_batches=2)
    final = jobs.run_streaming_coadd(spark, folder, work)
    batch = stack.plain_coadd_of(stack.clean_stack_of(spark.read.schema(jobs.CELLS_SCHEMA).parquet(folder)))
    got, exp = _rows(final), _rows(batch)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[:4] == e[:4] and abs(g[4] - e[4]) <= 1e-9 * max(1.0, abs(e[4]))


def test_exposure_quarantine_stream_equals_batch(spark, odd):
    tiles = _split(os.path.join(odd, "exposure_tiles.parquet"), 3)
    meta = _split(os.path.join(odd, "exposure_meta.parquet"), 3)
    work = tempfile.mkdtemp(prefix="stream-q-")
    jobs.run_exposure_quarantine(spark, tiles, meta, work, max_batches=1)
    good, bad = jobs.run_exposure_quarantine(spark, tiles, meta, work)
    batch = exposures.exposure_ingest(spark, odd)
    assert _rows(good.unionByName(bad)) == _rows(batch)
    assert good.where(F.col("status") != "ok").count() == 0 and bad.where(F.col("status") == "ok").count() == 0


def test_scan_completeness_and_events(spark, odd):
    tiles = _split(os.path.join(odd, "dwi_tiles.parquet"), 3)
    work = tempfile.mkdtemp(prefix="stream-c-")
    headers = dwi.current_headers(spark, odd)
    readiness, events = jobs.run_scan_completeness(spark, tiles, headers, work)
    r = {x.subject: (x.n_complete, x.complete) for x in readiness.collect()}
    cells = dwi.clean_cells(spark, odd)
    full = cells.groupBy("subject", "vol").count().join(dwi.grids(spark, odd), "subject")
    assert set(r) >= {x.subject for x in cells.select("subject").distinct().collect()}
    for s, (n, complete) in r.items():
        assert n <= full.where(F.col("subject") == s).count() or n == 0
        if complete:
            assert events.where(F.col("subject") == s).count() == 1


def test_replayed_batches_and_late_headers(spark, odd):
    tiles = spark.read.schema(jobs.SCHEMAS["dwi_tiles"]).parquet(os.path.join(odd, "dwi_tiles.parquet"))
    headers = dwi.current_headers(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-r-")
    early = jobs.completeness_batch(spark, work, headers.limit(0))
    early(tiles.where("vol % 2 = 0"), 0)
    assert jobs.read_facts(spark, f"{work}/events", jobs.EVENTS).count() == 0
    late = jobs.completeness_batch(spark, work, headers)
    for _ in range(2):
        late(tiles.where("vol % 2 = 1"), 1)
    seen = jobs.read_facts(spark, f"{work}/boxes", jobs.DWI_BOXES)
    got = jobs.completeness_of(jobs.judged_boxes(seen, headers), headers)
    once = tiles.where("vol is not null").withColumn("n_bytes", F.length("values"))
    assert _rows(got) == _rows(jobs.completeness_of(jobs.judged_boxes(once, headers), headers))
    complete = {r.subject for r in got.where("complete").collect()}
    events = [r.subject for r in jobs.read_facts(spark, f"{work}/events", jobs.EVENTS).collect()]
    assert sorted(events) == sorted(complete)


def test_replayed_cells_count_once(spark, odd):
    cells = spark.read.schema(jobs.CELLS_SCHEMA).parquet(os.path.join(odd, "stack_cells.parquet"))
    work = tempfile.mkdtemp(prefix="stream-p-")
    for part in (0, 0, 1):
        jobs.coadd_batch(work)(cells.where(F.pmod("t", F.lit(2)) == part), part)
    got = stack.plain_coadd_of(jobs._clean_cells_rule(jobs.read_facts(spark, f"{work}/cells", jobs.CELLS_SCHEMA)))
    expected = stack.plain_coadd_of(stack.clean_stack_of(cells))
    assert _rows(got.select("patch_id", "x", "y", "n")) == _rows(expected.select("patch_id", "x", "y", "n"))


def _batches(work: str) -> int:
    return sum(name.isdigit() for name in os.listdir(os.path.join(work, "_checkpoint", "commits")))


def test_small_files_of_cells_share_a_batch(spark, odd):
    folder, work = _split(os.path.join(odd, "stack_cells.parquet"), 5), tempfile.mkdtemp(prefix="stream-f-")
    got = jobs.run_streaming_coadd(spark, folder, work, max_files_per_trigger=None)
    assert _batches(work) == 1 and got.count() == stack.stack_plain_coadd(spark, odd).count()


def test_small_files_of_tiles_share_a_batch(spark, odd):
    folder, work = _split(os.path.join(odd, "dwi_tiles.parquet"), 5), tempfile.mkdtemp(prefix="stream-t-")
    jobs.run_scan_completeness(spark, folder, dwi.current_headers(spark, odd), work, max_files_per_trigger=None)
    files = [len([f for f in names if f.endswith(".parquet")]) for path, _, names in os.walk(f"{work}/boxes") if "subject=" in path]
    assert _batches(work) == 1 and set(files) == {1}
