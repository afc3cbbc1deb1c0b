import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapforge.functions.projection import utm_xy


def inverse_utm(x, y, zone=33):
    """Independent inverse transverse Mercator (Krüger's beta series, to n**4)."""
    a = 6378137.0
    f = 1 / 298.257223563
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    ]
    delta = [
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    ]
    xi = y / (0.9996 * big_a)
    eta = (x - 500000) / (0.9996 * big_a)
    xi_p = xi - sum(b * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, b in enumerate(beta, 1))
    eta_p = eta - sum(b * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, b in enumerate(beta, 1))
    chi = np.arcsin(np.sin(xi_p) / np.cosh(eta_p))
    phi = chi + sum(d * np.sin(2 * j * chi) for j, d in enumerate(delta, 1))
    lam = np.arctan2(np.sinh(eta_p), np.cos(xi_p))
    return np.degrees(lam) + (-183 + 6 * zone), np.degrees(phi)


def test_central_meridian_and_equator(spark):
    df = spark.createDataFrame([(15.0, 0.0)], "lon double, lat double")
    x, y = utm_xy(F.col("lon"), F.col("lat"))
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert r["x"] == pytest.approx(500000.0, abs=1e-6)
    assert r["y"] == pytest.approx(0.0, abs=1e-6)


def test_round_trip_within_a_millimetre(spark):
    pts = [(lon, lat) for lon in (12.1, 13.25, 14.0, 15.0, 16.7, 17.9) for lat in (47.5, 50.765, 51.0, 54.9)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = utm_xy(F.col("lon"), F.col("lat"))
    for r in df.select("lon", "lat", x.alias("x"), y.alias("y")).collect():
        lon, lat = inverse_utm(r["x"], r["y"])
        # a millimetre is about 1.3e-8 degrees of longitude here
        dx = (lon - r["lon"]) * 111320 * math.cos(math.radians(r["lat"]))
        dy = (lat - r["lat"]) * 110570
        assert abs(dx) < 1e-3 and abs(dy) < 1e-3
