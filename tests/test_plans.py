"""Physical plans: shuffles, pushed filters and the absence of nested loops."""

from __future__ import annotations

import pytest

from voxsky.plans import dwi, exposures, sources, stack


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()



def test_clipped_coadd_has_one_exchange_and_pushed_filters(spark, sf01):
    df = stack.stack_clipped_coadd(spark, sf01)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,1)" in plan


@pytest.mark.parametrize("job", [
    stack.stack_weighted_coadd, stack.coadd_footprints, stack.stitch_stack_patches, exposures.exposure_ingest,
     dwi.dwi_tile_ingest,
])
def test_no_cartesian_or_nested_loop(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(exposures.visit_zero_point_scale(spark, sf01))
    assert "ReadSchema: struct<visit:string,ccd:int" in plan
    assert "image" not in plan


def test_light_curves_clean_the_stack_once(spark, sf01):
    files = sources.source_light_curves(spark, sf01).inputFiles()
    assert files and not any("stack_cells" in f for f in files)
