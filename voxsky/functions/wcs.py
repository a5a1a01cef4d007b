"""Sky coordinates as Column expressions: FITS TAN (gnomonic) pixel-to-sky and
the stereographic projection of a tract, plus the tract patch geometry.

All angles in the tables are degrees; intermediate trigonometry is radians.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WCS_COLS = ["crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22"]


def tan_pixel_to_sky(x: Column, y: Column, prefix: str = "") -> tuple[Column, Column]:
    """(ra, dec) in degrees of zero-based pixel (x, y) under a TAN WCS.

    Uses the row's ``crval1/2`` (degrees), one-based ``crpix1/2`` and the CD
    matrix (degrees per pixel).  RA is wrapped into [0, 360).
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    u = x + 1 - c("crpix1")
    v = y + 1 - c("crpix2")
    xi = F.radians(c("cd11") * u + c("cd12") * v)
    eta = F.radians(c("cd21") * u + c("cd22") * v)
    a0, d0 = F.radians(c("crval1")), F.radians(c("crval2"))
    denom = F.cos(d0) - eta * F.sin(d0)
    dec = F.atan2(F.sin(d0) + eta * F.cos(d0), F.sqrt(xi * xi + denom * denom))
    ra = a0 + F.atan2(xi, denom)
    ra_deg = F.pmod(F.degrees(ra), F.lit(360.0))
    return ra_deg, F.degrees(dec)


def stg_sky_to_tract(ra: Column, dec: Column, ra0: Column, dec0: Column) -> tuple[Column, Column]:
    """Stereographic (xi, eta) in degrees of (ra, dec) about a tract centre (degrees)."""
    a, d = F.radians(ra), F.radians(dec)
    a0, d0 = F.radians(ra0), F.radians(dec0)
    cosc = F.sin(d0) * F.sin(d) + F.cos(d0) * F.cos(d) * F.cos(a - a0)
    k = F.lit(2.0) / (F.lit(1.0) + cosc)
    xi = k * F.cos(d) * F.sin(a - a0)
    eta = k * (F.cos(d0) * F.sin(d) - F.sin(d0) * F.cos(d) * F.cos(a - a0))
    return F.degrees(xi), F.degrees(eta)


def great_circle_deg(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Angular distance in degrees (haversine form, stable for small angles)."""
    p1, p2 = F.radians(dec1), F.radians(dec2)
    dp = p2 - p1
    dl = F.radians(ra2 - ra1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.degrees(2 * F.asin(F.least(F.lit(1.0), F.sqrt(h))))


def tract_geometry(scale_arcsec: Column, radius_deg: Column, patch_inner: Column) -> tuple[Column, Column, Column]:
    """(s, R, n): degrees per pixel, tract half-width in pixels, patches per side."""
    s = scale_arcsec / 3600.0
    r = F.ceil(radius_deg / s)
    n = F.ceil((2 * r) / patch_inner)
    return s, r, n


def py_tract_geometry(scale_arcsec: float, radius_deg: float, patch_inner: int) -> tuple[float, int, int]:
    s = scale_arcsec / 3600.0
    r = math.ceil(radius_deg / s)
    return s, r, math.ceil(2 * r / patch_inner)


def stg_tract_to_sky(px: Column, py: Column, ra0: Column, dec0: Column, scale: Column, r: Column) -> tuple[Column, Column]:
    """(ra, dec) in degrees of tract pixel (px, py), inverting x = R - xi / s, y = R + eta / s."""
    xi = F.radians((r - px) * scale)
    eta = F.radians((py - r) * scale)
    d0 = F.radians(dec0)
    rho = F.sqrt(xi * xi + eta * eta)
    c = 2 * F.atan(rho / 2)
    safe = F.when(rho == 0, F.lit(1.0)).otherwise(rho)
    dec = F.when(rho == 0, d0).otherwise(F.asin(F.cos(c) * F.sin(d0) + eta * F.sin(c) * F.cos(d0) / safe))
    ra = F.radians(ra0) + F.atan2(xi * F.sin(c), rho * F.cos(d0) * F.cos(c) - eta * F.sin(d0) * F.sin(c))
    return F.pmod(F.degrees(ra), F.lit(360.0)), F.degrees(dec)


def tan_sky_to_pixel(ra: Column, dec: Column, prefix: str = "") -> tuple[Column, Column]:
    """Zero-based pixel (x, y) of (ra, dec) degrees under the row's TAN WCS (inverse of :func:`tan_pixel_to_sky`)."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    a, d = F.radians(ra), F.radians(dec)
    a0, d0 = F.radians(c("crval1")), F.radians(c("crval2"))
    cosc = F.sin(d0) * F.sin(d) + F.cos(d0) * F.cos(d) * F.cos(a - a0)
    xi = F.degrees(F.cos(d) * F.sin(a - a0) / cosc)
    eta = F.degrees((F.cos(d0) * F.sin(d) - F.sin(d0) * F.cos(d) * F.cos(a - a0)) / cosc)
    det = c("cd11") * c("cd22") - c("cd12") * c("cd21")
    u = (c("cd22") * xi - c("cd12") * eta) / det
    v = (-c("cd21") * xi + c("cd11") * eta) / det
    return u + c("crpix1") - 1, v + c("crpix2") - 1
