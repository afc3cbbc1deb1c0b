"""WGS84 longitude/latitude to UTM metres as Column arithmetic.

Transverse Mercator by Krüger's series in the third flattening ``n``, carried to ``n**6``, which is
accurate to well under a millimetre across a UTM zone (Karney, "Transverse Mercator with an
accuracy of a few nanometers", J. Geodesy 2011). Runs as plain JVM expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM grid constants
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def _series():
    f = 1.0 / WGS84_INV_F
    n = f / (2.0 - f)
    e = math.sqrt(f * (2.0 - f))
    a_rect = WGS84_A / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)
    # Krüger's alpha coefficients, series in n to sixth order
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288
        + 7891 * n**6 / 37800,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630
        - 1983433 * n**6 / 1935360,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
        49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
        34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
        212378941 * n**6 / 319334400,
    ]
    return e, a_rect, alpha


def utm_zone_srid(zone: int, north: bool = True) -> int:
    return (32600 if north else 32700) + zone


def utm_xy(lon, lat, zone: int = 33, north: bool = True) -> tuple[Column, Column]:
    """(easting, northing) Columns for WGS84 ``lon``/``lat`` degree Columns in a UTM zone."""
    e, a_rect, alpha = _series()
    lon0 = math.radians(-183.0 + 6.0 * zone)
    lam = F.radians(lon) - F.lit(lon0)
    phi = F.radians(lat)
    sin_phi = F.sin(phi)
    # conformal latitude
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east = eta
    north_ = xi
    for j, a_j in enumerate(alpha, start=1):
        east = east + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north_ = north_ + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    x = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * a_rect) * east
    y = F.lit(UTM_K0 * a_rect) * north_
    if not north:
        y = y + F.lit(UTM_FALSE_NORTHING_SOUTH)
    return x, y
