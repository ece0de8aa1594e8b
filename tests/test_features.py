"""Feature jobs: SQL restatements where exact, properties and brute force elsewhere."""

import math

import pytest

from aeroprism.plans import features as fe
from tests.oracle import assert_same

CASES = [
    (fe.airport_traffic, fe.AIRPORT_TRAFFIC_SQL),
    (fe.airport_importance, fe.AIRPORT_IMPORTANCE_SQL),
    (fe.distinct_airport_points, fe.DISTINCT_AIRPORT_POINTS_SQL),
    (fe.airline_stats, fe.AIRLINE_STATS_SQL),
    (fe.date_features, fe.DATE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


def vincenty_km(lat1, lon1, lat2, lon2):
    """Plain-Python Vincenty inverse solution, the brute-force reference."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    big_l = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (
            sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    ba = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    bb = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = bb * ss * (c2sm + bb / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                     - bb / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * ba * (sig - ds) / 1000


def test_route_distances_match_brute_force(spark, small_dir):
    from aeroprism.operators.airports import route_table
    from aeroprism.plans.features import _imputed
    _, _, imputed = _imputed(spark, small_dir)
    rows = route_table(imputed).collect()
    total = imputed.count()
    assert sum(r.flights for r in rows) == total
    for r in rows:
        assert r.distance_km == pytest.approx(vincenty_km(r.o_lat, r.o_lon, r.d_lat, r.d_lon),
                                              abs=1e-6)


def test_clusters_are_a_fixed_point(spark, small_dir):
    centres, points = fe.fit_clusters(spark, small_dir)
    pts = [(r.latitude, r.longitude) for r in points.collect()]
    assert [c[0] for c in centres] == list(range(100))
    assert [(a, b) for _, a, b in centres] == sorted((a, b) for _, a, b in centres)
    members = {i: [] for i, _, _ in centres}
    for la, lo in pts:
        best = min(centres, key=lambda c: ((la - c[1]) ** 2 + (lo - c[2]) ** 2, c[0]))
        members[best[0]].append((la, lo))
    for i, a, b in centres:
        assert members[i], f"cluster {i} is empty"
        assert a == pytest.approx(sum(p[0] for p in members[i]) / len(members[i]), abs=1e-6)
        assert b == pytest.approx(sum(p[1] for p in members[i]) / len(members[i]), abs=1e-6)
