"""Distance and containment joins on latitude / longitude points, without a nested loop.

Both joins cut the plane into a grid of cells.  Each point lands in exactly
one cell; each centre (or polygon) is copied to the cells its bounding box
touches.  Points and shapes then meet on an equi-join of the cell id, and
only those candidates get the exact test: great-circle distance for radius
search, ray casting for polygons.  The shape side is small and bounded by
its own count times the cells per shape, so Spark broadcasts it when it fits
under the broadcast threshold; a city holding a third of all points then
costs no shuffle at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(lat: Column, lon: Column, deg: float) -> Column:
    return F.struct(F.floor(lat / deg).alias("y"), F.floor(lon / deg).alias("x"))


def _cells(low: Column, high: Column, deg: float) -> Column:
    return F.when(low <= high, F.sequence(F.floor(low / deg), F.floor(high / deg))).otherwise(F.array().cast("array<bigint>"))


def _cover(lat_lo: Column, lat_hi: Column, xs: Column, deg: float) -> Column:
    """Every cell of the columns ``xs`` between two latitudes."""
    return F.flatten(F.transform(_cells(lat_lo, lat_hi, deg), lambda y: F.transform(xs, lambda x: F.struct(y.alias("y"), x.alias("x")))))


def on_earth(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether a position exists: latitude and longitude in degrees within their ranges, not null."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def within_radius(points: DataFrame, centres: DataFrame, km: float, point_id: str = "point_id",
                  centre_id: str = "centre_id", radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """``(centre_id, point_id, distance_km)`` for every point within ``km`` of a centre.

    Both inputs carry ``lat`` and ``lon`` in degrees; positions that don't exist are left
    out. Cells are ``km`` wide in latitude, so a centre touches a 3-cell band of rows.
    Its longitudes reach ``asin(sin(d) / cos(lat))`` to either side, all around where a
    pole is within reach, and go on beyond the 180th meridian from the other end.
    """
    deg = math.degrees(km / radius_km)
    lat, lon, edge = F.col("lat"), F.col("lon"), 180.0
    ratio = F.lit(math.sin(math.radians(min(deg, 90.0)))) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    reach = F.when(F.abs(lat) + deg >= 90, 360.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), ratio)))) + 1e-9
    west, east = lon - reach, lon + reach
    xs = F.array_distinct(F.concat(
        _cells(F.greatest(F.lit(-edge), west), F.least(F.lit(edge), east), deg),
        _cells(F.greatest(F.lit(-edge), west + 360), F.lit(edge), deg), _cells(F.lit(-edge), F.least(F.lit(edge), east - 360), deg)))
    c = centres.filter(on_earth()).select(F.col(centre_id), lat.alias("c_lat"), lon.alias("c_lon"),
                                          F.explode(_cover(lat - deg, lat + deg, xs, deg)).alias("cell"))
    p = points.filter(on_earth()).select(F.col(point_id), "lat", "lon", _cell(lat, lon, deg).alias("cell"))
    dist = haversine_km(F.col("c_lat"), F.col("c_lon"), lat, lon, radius_km)
    return (p.join(c, "cell").select(centre_id, point_id, dist.alias("distance_km"))
            .filter(F.col("distance_km") <= km))


def contains(ring: Column, lat: Column, lon: Column) -> Column:
    """True when the point lies inside the polygon ``ring`` (array of (lat, lon) vertices, not closed).

    Even-odd ray casting in the longitude direction, evaluated on the JVM with
    ``aggregate`` over the ring's edges; an edge counts when it straddles the
    point's latitude (half-open, so a vertex is counted once). A point on an
    edge is inside.
    """
    n = F.size(ring)
    edges = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        ring[i]["lat"].alias("y1"), ring[i]["lon"].alias("x1"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)["lat"].alias("y2"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)["lon"].alias("x2")))

    def crosses(e):
        straddles = (e["y1"] > lat) != (e["y2"] > lat)
        x_at = e["x1"] + (lat - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return straddles & (lon < x_at)

    def touches(e):
        beside = (e["x2"] - e["x1"]) * (lat - e["y1"]) == (e["y2"] - e["y1"]) * (lon - e["x1"])
        return beside & lat.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])) & lon.between(
            F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))

    hits = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (F.pmod(hits, F.lit(2)) == 1) | F.exists(edges, touches)


def points_in_polygons(points: DataFrame, polygons: DataFrame, cell_deg: float = 0.05,
                       point_id: str = "point_id", region_id: str = "region_id") -> DataFrame:
    """``(region_id, point_id)`` for every point inside a polygon (column ``ring``).

    A polygon across the 180th meridian has longitudes beyond it, so each point is also
    looked for one turn to the east and to the west. Rings with a null or of fewer than
    three different corners hold nothing.
    """
    lats = F.transform("ring", lambda v: v["lat"])
    lons = F.transform("ring", lambda v: v["lon"])
    g = polygons.filter((F.size(F.array_distinct("ring")) >= 3) & F.forall("ring", lambda v: v["lat"].isNotNull() & v["lon"].isNotNull())).select(F.col(region_id), "ring", F.explode(_cover(
        F.array_min(lats), F.array_max(lats), _cells(F.array_min(lons), F.array_max(lons), cell_deg), cell_deg)).alias("cell"))
    turns = F.explode(F.array(*(F.col("lon") + t for t in (0.0, 360.0, -360.0)))).alias("lon")
    p = points.filter(on_earth()).select(F.col(point_id), "lat", turns)
    p = p.withColumn("cell", _cell(F.col("lat"), F.col("lon"), cell_deg))
    return (p.join(g, "cell").filter(contains(F.col("ring"), F.col("lat"), F.col("lon")))
            .select(region_id, point_id).distinct())
