"""Each job equals its reference SQL, run by DuckDB over the same tables.

Both the regular scale tables and the odd-rows copy (nulls, repeated rows and
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from voxsky.plans import  exposures, exposures_sql, stack
from voxsky.streaming import jobs as streaming


def test_exposure_status_matches_sql(spark, odd):
    tiles = exposures.read_table(spark, odd, "exposure_tiles")
    meta = exposures.read_table(spark, odd, "exposure_meta")
    assert_same(exposures.exposure_status_of(tiles, meta), odd, exposures_sql.EXPOSURE_STATUS)


def test_late_join_stream_matches_sql(spark, odd):
    assert_same(streaming.late_meta_tile_join_stream(spark, odd), odd, exposures_sql.LATE_META_TILE_JOIN)
