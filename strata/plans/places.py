"""Distances and delivery zones over homes and pickup points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.geo import points_in_polygons, within_radius
from strata.sources.tables import read_table

PICKUP_KM = 5.0


def _kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "places", ["place_id", "kind", "user_id", "lat", "lon"]).filter(F.col("kind") == kind)


def users_near_point(spark: SparkSession, root: str, km: float = PICKUP_KM) -> DataFrame:
    """Every home within ``km`` of a pickup point, with the distance."""
    homes = _kind(spark, root, "home").withColumnRenamed("place_id", "home_id")
    pickups = _kind(spark, root, "pickup").withColumnRenamed("place_id", "pickup_id")
    return within_radius(homes, pickups, km, "home_id", "pickup_id")


def points_in_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every place with the delivery zones that it lies in."""
    zones = read_table(spark, root, "zones", ["zone_id", "ring"])
    return points_in_polygons(read_table(spark, root, "places", ["place_id", "lat", "lon"]), zones, 0.05, "place_id", "zone_id")


def delivery_coverage(spark: SparkSession, root: str, km: float = PICKUP_KM) -> DataFrame:
    """Per delivery zone, the homes inside it and those of them with a pickup point within ``km``.

    Each home's cover is worked out once, however many zones it lies in. Distances are on a sphere of 6371 km.
    """
    zones = read_table(spark, root, "zones", ["zone_id", "ring"])
    homes = _kind(spark, root, "home").select("place_id", "lat", "lon")
    pickups = _kind(spark, root, "pickup").select(F.col("place_id").alias("pickup_id"), "lat", "lon")
    covered = within_radius(homes, pickups, km, "place_id", "pickup_id", 6371.0).select("place_id", F.lit(1).alias("near")).distinct()
    inside = points_in_polygons(homes, zones, 0.05, "place_id", "zone_id").join(covered, "place_id", "left")
    counts = inside.groupBy("zone_id").agg(F.count("*").alias("n_homes"), F.count("near").alias("n_covered"))
    return zones.select("zone_id").join(counts, "zone_id", "left").fillna(0, ["n_homes", "n_covered"])
