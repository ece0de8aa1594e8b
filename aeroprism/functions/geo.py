"""Geodesic distance on the WGS-84 ellipsoid (Vincenty's inverse formula, 1975).

``add_geodesic_km`` is meant for tables of distinct routes, not for every fact
row: compute once per route and join the result back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

ITERATIONS = 20


def _vincenty_km(lat1, lon1, lat2, lon2, iterations: int = ITERATIONS):
    """Vectorised Vincenty inverse solution over NumPy arrays (degrees -> km)."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(iterations + 1):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new_lam = big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm ** 2)))
            if _ < iterations:
                lam = new_lam
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        delta = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                                   - big_b / 6 * c2sm * (-3 + 4 * ss ** 2)
                                                   * (-3 + 4 * c2sm ** 2)))
        km = np.where(ss == 0, 0.0, b * big_a * (sig - delta) / 1000.0)
        # Almost opposite points: the iteration doesn't settle.
        return km, (np.abs(new_lam - lam) > 1e-9) | (cs < -0.9999)


def _half_way_km(lat1, lon1, lat2, lon2):
    """Distance between almost opposite points, as the shortest detour.

    Every way leads over the circle a quarter of the globe from the first
    point, so the best crossing of it is searched, ever more finely.
    """
    phi, size, best = np.radians(lat1), np.pi, np.zeros(len(lat1))
    steps = np.linspace(-1, 1, 181)
    for _ in range(5):
        bearing = best[:, None] + size * steps
        lat = np.degrees(np.arcsin(np.clip(np.cos(phi)[:, None] * np.cos(bearing), -1, 1)))
        lon = lon1[:, None] + np.degrees(np.arctan2(np.sin(bearing), -np.sin(phi)[:, None] * np.cos(bearing)))
        ends = [np.broadcast_to(x[:, None], lat.shape) for x in (lat1, lon1, lat2, lon2)]
        km = _vincenty_km(ends[0], ends[1], lat, lon)[0] + _vincenty_km(lat, lon, ends[2], ends[3])[0]
        at = km.argmin(1)
        best, size = np.take_along_axis(bearing, at[:, None], 1)[:, 0], size / 45
    return km.min(1)


def geodesic_km(lat1, lon1, lat2, lon2):
    """WGS-84 distance in km between points in degrees, opposite ones included."""
    km, opposite = _vincenty_km(lat1, lon1, lat2, lon2)
    if opposite.any():
        km[opposite] = _half_way_km(*(x[opposite] for x in (lat1, lon1, lat2, lon2)))
    return km


@F.pandas_udf(T.DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    km = geodesic_km(lat1.to_numpy(float), lon1.to_numpy(float),
                      lat2.to_numpy(float), lon2.to_numpy(float))
    out = pd.Series(km)
    return out.where(~(lat1.isna() | lon1.isna() | lat2.isna() | lon2.isna()), None)


def add_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                    iterations: int = ITERATIONS) -> DataFrame:
    """Add ``out``: the WGS-84 distance in km between two points in degrees.

    Runs as an Arrow-batched pandas UDF with NumPy over whole batches: the
    plan stays one small projection, and the table it is meant for (distinct
    routes) is far smaller than the fact table. Identical points give 0; null
    coordinates give null.
    """
    return df.withColumn(out, _vincenty_udf(F.col(lat1).cast("double"), F.col(lon1).cast("double"),
                                            F.col(lat2).cast("double"), F.col(lon2).cast("double")))
