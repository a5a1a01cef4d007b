"""Named mask planes and bit tests as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask plane bits of the calibrated exposures and warps.
PLANES = {
    "BAD": 1,
    "SAT": 2,
    "INTRP": 4,
    "CR": 8,
    "EDGE": 16,
    "DETECTED": 32,
    "NO_DATA": 256,
}

# Bits that make a pixel unusable: BAD | SAT | INTRP | CR | EDGE | NO_DATA.
BAD_BITS = 1 | 2 | 4 | 8 | 16 | 256  # 287


def plane_bit(name: str) -> int:
    """Bit value of a named mask plane."""
    return PLANES[name.upper()]


def has_any_bits(mask: Column | str, bits: int) -> Column:
    """True where ``mask`` has any of ``bits`` set."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return (m.bitwiseAND(F.lit(bits))) != 0


def has_no_bits(mask: Column | str, bits: int) -> Column:
    """True where ``mask`` has none of ``bits`` set."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return (m.bitwiseAND(F.lit(bits))) == 0


def plane_table_sql() -> str:
    """The plane names and bits as an inline SQL VALUES list (name, bit)."""
    return ", ".join(f"('{n}', {b})" for n, b in PLANES.items())
