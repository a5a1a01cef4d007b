"""CCD pixel CSV ingest (``visit,ccd_id,x,y,flux`` lines) with the array
loaders' lenient casts, and its bounded redimension into a cell array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.operators.cells import in_box, keep_first_by_order, redimension_report
from voxsky.sources.tables import read_table

HEADER = "visit,ccd_id,x,y,flux"
CELL = ["visit", "ccd", "x", "y"]
BOUNDS = {"ccd": (1, 60), "x": (0, 31), "y": (0, 63)}


# Decimal or exponent notation; anything else is not a number.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INFINITIES = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def _whole_or_zero(tok: Column) -> Column:
    """A whole number, or 0 when the field does not parse as one."""
    return F.coalesce(F.when(tok.rlike(r"^[+-]?[0-9]+$"), tok.try_cast("bigint")), F.lit(0).cast("bigint"))


def _float_or_null(tok: Column) -> Column:
    """A float; 'nan' (any case) is NaN, anything that is not a number is null."""
    low = F.lower(tok)
    return (
        F.when(low == "nan", F.lit(float("nan")).cast("float"))
        .when(tok.rlike(NUMBER_RE) | low.isin(*INFINITIES), tok.try_cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def _fields(line: Column) -> Column:
    """Comma-separated fields, each trimmed of surrounding white space."""
    return F.transform(F.split(line, ","), lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))


def parse_flux_lines(lines: DataFrame) -> DataFrame:
    """Typed cells from CSV lines; blank, header and wrong-width lines give no row."""
    s = lines.select("path", _fields(F.col("line")).alias("_f"))
    s = s.where((F.size("_f") == 5) & (F.array_join("_f", ",") != HEADER))
    # try_element_at: safe even if the optimizer evaluates a field before the width test.
    f = [F.try_element_at(F.col("_f"), F.lit(i + 1)) for i in range(5)]
    return s.select(
        f[0].alias("visit"),
        _whole_or_zero(f[1]).alias("ccd"),
        _whole_or_zero(f[2]).alias("x"),
        _whole_or_zero(f[3]).alias("y"),
        _float_or_null(f[4]).alias("flux"),
    )


def flux_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per data line, repeats kept."""
    return parse_flux_lines(read_table(spark, root, "flux_csv"))


def skipped_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines per file that produced no row (blank, header or wrong width)."""
    raw = read_table(spark, root, "flux_csv")
    fields = _fields(F.col("line"))
    ok = (F.size(fields) == 5) & (F.array_join(fields, ",") != HEADER)
    return raw.groupBy("path").agg(F.count_if(~ok).alias("n_skipped"), F.count(F.lit(1)).alias("n_lines"))


def write_flux_cells(spark: SparkSession, root: str, out: str) -> None:
    flux_csv_ingest(spark, root).write.mode("overwrite").parquet(out)


def _valid_flux() -> Column:
    return F.col("flux").isNotNull() & ~F.isnan("flux")


def flux_cells_redimension_of(cells: DataFrame) -> DataFrame:
    """Bounded (visit, ccd, x, y) array, one value per cell (smallest flux wins)."""
    kept = cells.where(in_box(BOUNDS) & _valid_flux())
    return keep_first_by_order(kept, CELL, [F.col("flux")], ["flux"])


def flux_cells_redimension(spark: SparkSession, root: str) -> DataFrame:
    return flux_cells_redimension_of(flux_csv_ingest(spark, root))


def flux_redimension_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped for bounds, missing flux and collision."""
    return redimension_report(flux_csv_ingest(spark, root), CELL, BOUNDS, _valid_flux())


def write_flux_array(spark: SparkSession, root: str, out: str) -> None:
    flux_cells_redimension(spark, root).write.mode("overwrite").partitionBy("visit").parquet(out)
