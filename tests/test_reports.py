"""Drop reports add up, and their cell counts equal the cleaned tables."""

from __future__ import annotations

from compare import duck
from voxsky.plans import dwi, flux, stack, stack_sql


def test_stack_report_adds_up(spark, odd):
    r = stack.stack_redimension_report(spark, odd).first()
    assert r.n_rows == r.dropped_bounds + r.dropped_missing + r.dropped_collision + r.n_cells
    _, rows = duck(odd, f"SELECT count(*) FROM ({stack_sql.STACK_CELLS_REDIMENSION})")
    assert r.n_cells == rows[0][0]


def test_flux_report_adds_up(spark, odd):
    r = flux.flux_redimension_report(spark, odd).first()
    assert r.n_rows == r.dropped_bounds + r.dropped_missing + r.dropped_collision + r.n_cells
    assert r.n_cells == flux.flux_cells_redimension(spark, odd).count()


def test_quarantines_have_reasons(spark, odd):
    q = dwi.tile_quarantine(spark, odd).collect()
    assert all(x.reason in {"null", "truncated", "out_of_bounds", "no_header", "overlap"} for x in q)
    lines = dwi.series_csv_quarantine(spark, odd).collect()
    assert all(x.reason in {"width", "not_a_number", "beyond_grid"} for x in lines)
