"""Element-wise Column helpers: finiteness tests, lenient casts, coordinates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """Not null, not NaN and not +/- infinity."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def cast_or(c: Column | str, to: str, default=None) -> Column:
    """``try_cast`` that maps unparseable values to ``default`` (null by default)."""
    x = F.expr(f"try_cast({c} as {to})") if isinstance(c, str) else col(c).try_cast(to)
    return x if default is None else F.coalesce(x, F.lit(default).cast(to))


def lenient_long(c: Column) -> Column:
    """Whole number parse where anything unparseable becomes 0 (array-loader style)."""
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_float_token(tok: Column) -> Column:
    """Parse a trimmed text token as double; 'nan' in any case gives NaN, junk gives null."""
    t = F.trim(tok)
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).otherwise(t.try_cast("double"))


def patch_id(patch_x: Column, patch_y: Column) -> Column:
    """Pack patch indices as ``100 * x + y`` (y must stay below 100)."""
    return patch_x.cast("bigint") * 100 + patch_y.cast("bigint")


def patch_xy(pid: Column) -> tuple[Column, Column]:
    """Unpack a packed patch id into (patch_x, patch_y)."""
    return F.floor(pid / 100).cast("bigint"), F.pmod(pid, F.lit(100)).cast("bigint")


def unravel(index: Column, shape: tuple[Column | int, ...]) -> list[Column]:
    """C-order (last axis fastest) coordinates of a flat index."""
    dims = [F.lit(d) if isinstance(d, int) else d for d in shape]
    coords = []
    for axis in range(len(dims)):
        stride = F.lit(1)
        for d in dims[axis + 1:]:
            stride = stride * d
        c = F.floor(index / stride)
        if axis > 0:
            c = F.pmod(c, dims[axis])
        coords.append(c.cast("int"))
    return coords


def ravel(coords: list[Column], shape: tuple[Column | int, ...]) -> Column:
    """Flat C-order index of coordinates."""
    dims = [F.lit(d) if isinstance(d, int) else d for d in shape]
    idx = coords[0].cast("bigint")
    for c, d in zip(coords[1:], dims[1:]):
        idx = idx * d + c
    return idx


def c_format(values: Column, form: str) -> Column:
    """Numbers of an array of doubles in a C format such as ``%1.4e``, joined by commas.

    C rounds the exact binary value, where Spark's ``format_string`` rounds its
    shortest decimal form, so the last digit can differ.  NaN reads ``nan``; a
    null number is empty and a null array null.
    """

    @F.pandas_udf("string")
    def lines(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: None if row is None else ",".join("" if v is None else form % v for v in row))

    return lines(values)
