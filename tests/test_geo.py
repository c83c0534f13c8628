"""Grid-cell distance and polygon joins against brute force over made-up points."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from strata.operators.geo import EARTH_RADIUS_KM, points_in_polygons, within_radius


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _inside(ring, lat, lon):
    hit = False
    for (y1, x1), (y2, x2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
            hit = not hit
    return hit


def _points(spark, n=3000, seed=7):
    # made-up points: a dense cluster, a spread, and some far north where longitude cells stretch
    rnd = random.Random(seed)
    pts = [(i, 48 + rnd.random() * 6, -3 + rnd.random() * 6) for i in range(n)]
    pts += [(n + i, 51.5 + rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)) for i in range(500)]
    pts += [(2 * n + i, 84 + rnd.random() * 5, rnd.uniform(-179, 179)) for i in range(200)]
    return pts, spark.createDataFrame(pts, "point_id long, lat double, lon double")


def test_within_radius_equals_brute_force(spark):
    pts, df = _points(spark)
    centres = [("a", 51.5, 0.0), ("b", 50.0, 2.9), ("c", 86.0, 10.0)]
    cdf = spark.createDataFrame(centres, "centre_id string, lat double, lon double")
    for km in (2.0, 25.0):
        got = {(r.centre_id, r.point_id) for r in within_radius(df, cdf, km).collect()}
        want = {(c, p) for c, clat, clon in centres for p, lat, lon in pts if _km((clat, clon), (lat, lon)) <= km}
        assert got == want and want


def test_points_in_polygons_equals_brute_force(spark):
    pts, df = _points(spark)
    rings = {"box": [(49.0, -2.0), (49.0, 1.0), (52.0, 1.0), (52.0, -2.0)],
             "concave": [(50.0, -1.0), (50.0, 2.0), (51.0, 2.0), (51.0, 0.0), (53.0, 0.0), (53.0, -1.0)]}
    poly = spark.createDataFrame([(k, [{"lat": a, "lon": b} for a, b in v]) for k, v in rings.items()],
                                 "region_id string, ring array<struct<lat:double,lon:double>>")
    got = {(r.region_id, r.point_id) for r in points_in_polygons(df, poly, cell_deg=0.5).collect()}
    want = {(k, p) for k, ring in rings.items() for p, lat, lon in pts if _inside(ring, lat, lon)}
    assert got == want and want


def test_radius_join_has_no_nested_loop(spark):
    _, df = _points(spark, n=50)
    cdf = spark.createDataFrame([("a", 51.5, 0.0)], "centre_id string, lat double, lon double")
    plan = within_radius(df, cdf, 5.0).select(F.count(F.lit(1)))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_radius_reaches_over_the_180th_meridian_and_the_poles(spark):
    rnd = random.Random(9)  # made-up points around the meridian, the poles, and positions that don't exist
    pts = [(i, rnd.choice([60, -17, 0]) + rnd.uniform(-6, 6), rnd.choice([-180, 170]) + rnd.uniform(0, 10)) for i in range(2000)]
    pts += [(3000 + i, 90 - rnd.random() * 6, rnd.uniform(-180, 180)) for i in range(300)]
    bad = [(9000, 999.0, 0.0), (9001, None, 0.0), (9002, 60.0, 999.0)]
    df = spark.createDataFrame(pts + bad, "point_id long, lat double, lon double")
    centres = [("a", 60.0, 180.0), ("b", -17.0, -179.5), ("c", 88.0, 10.0), ("d", 60.0, 171.0)]
    cdf = spark.createDataFrame(centres, "centre_id string, lat double, lon double")
    got = {(r.centre_id, r.point_id) for r in within_radius(df, cdf, 500.0).collect()}
    assert got == {(c, p) for c, clat, clon in centres for p, lat, lon in pts if _km((clat, clon), (lat, lon)) <= 500.0}


def test_polygon_over_the_180th_meridian_and_its_edges(spark):
    ring = [{"lat": a, "lon": b} for a, b in [(0.0, 179.0), (0.0, 182.0), (2.0, 182.0), (2.0, 179.0)]]
    poly = spark.createDataFrame([("z", ring), ("few", ring[:2] + ring[:1])], "region_id string, ring array<struct<lat:double,lon:double>>")
    pts = [(1, 1.0, 179.5), (2, 1.0, -179.0), (3, 1.0, -177.9), (4, 0.0, -180.0), (5, 2.0, 180.0), (6, 1.0, -178.0)]
    df = spark.createDataFrame(pts, "point_id long, lat double, lon double")
    assert {tuple(r) for r in points_in_polygons(df, poly, 0.5).collect()} == {("z", i) for i in (1, 2, 4, 5, 6)}


def test_delivery_coverage_equals_brute_force(spark, tiny):
    from strata.plans.places import delivery_coverage

    places = spark.read.parquet(f"{tiny}/places.parquet").collect()
    real = [p for p in places if p.lat is not None and p.lon is not None and abs(p.lat) <= 90 and abs(p.lon) <= 180]
    shops = [(p.lat, p.lon) for p in real if p.kind == "pickup"]
    homes = [(p, any(_km(s, (p.lat, p.lon)) * 6371 / EARTH_RADIUS_KM <= 5 for s in shops)) for p in real if p.kind == "home"]
    want = set()
    for z in spark.read.parquet(f"{tiny}/zones.parquet").collect():
        ring = [(c.lat, c.lon) for c in z.ring]
        good = len(set(ring)) >= 3 and all(None not in c for c in ring)
        own = [near for p, near in homes if good and any(_inside(ring, p.lat, p.lon + t) for t in (0, 360, -360))]
        want.add((z.zone_id, len(own), sum(own)))
    assert {tuple(r) for r in delivery_coverage(spark, tiny).collect()} == want
