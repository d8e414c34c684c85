"""Geofences around points of interest: which devices were seen within a distance of them.

Places are compared by equality joins: the globe is dealt into cubes as wide as the fence's radius, so whatever is
within the radius of a place lies in its cube or one of the 26 around it. That holds at the poles and the date line, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import month_id, visit_days
from wayfarer.operators.audience import filter_pois
from wayfarer.operators.journeys import EARTH_KM, distance_km

_VALID = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"  # false for NaN, which is above all numbers


def _cube(km: float) -> list[Column]:
    """The cube of ``lat`` and ``lng`` along three axes; cubes are a little wider than ``km``, to be safe from rounding."""
    lat, lng = F.radians("lat"), F.radians("lng")
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(along * (EARTH_KM / (km * 1.001))) for along in place]


def places_near(centres: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Distinct (``poiid``, ``lat``, ``lng``) of ``places`` at most ``km`` from any centre (``lat``, ``lng``) of that ``poiid``.

    Distances are great-circle distances. Places and centres without valid coordinates are left out.
    """
    axes = ("x", "y", "z")
    own = places.where(_VALID).select("lat", "lng").dropDuplicates().select("lat", "lng", *[c.alias(a) for c, a in zip(_cube(km), axes)])
    around = centres.where(_VALID).select("poiid", "lat", "lng").dropDuplicates()
    around = around.select("poiid", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"), *[c.alias(a) for c, a in zip(_cube(km), axes)])
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = own.join(around, list(axes)).where(distance_km(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng")) <= km)
    return near.select("poiid", "lat", "lng").dropDuplicates()


def fence_devices(hubs: DataFrame, hotels: DataFrame, hotel_places: DataFrame, targets: DataFrame, km: float = 50.0) -> DataFrame:
    """Devices of each month (``poiid``, ``month_id``, ``tdid``) seen within ``km`` of a listed POI.

    A POI's fence surrounds every position that ``hubs`` (sightings at airports and stations) give for it. Devices count
    wherever they were seen, at hubs or at ``hotels``, which are at all positions that ``hotel_places`` has for them.
    Sightings are reduced to one row for each device, place and month before they meet the fences.
    """
    months = F.explode(F.array_distinct(F.transform(visit_days("sentTime"), lambda day: month_id(day)))).alias("month_id")
    at_hubs = hubs.where(_VALID).select("tdid", "lat", "lng", months).dropDuplicates()
    at_hotels = hotels.select("tdid", "poiid", months).dropDuplicates().join(hotel_places.where(_VALID).select("poiid", "lat", "lng").dropDuplicates(), "poiid")
    seen = at_hubs.unionByName(at_hotels.drop("poiid")).where("tdid IS NOT NULL")
    places = hubs.select("lat", "lng").unionByName(hotel_places.select("lat", "lng"))
    near = places_near(filter_pois(hubs.select("poiid", "lat", "lng"), targets), places, km)
    return seen.join(near, ["lat", "lng"]).select("poiid", "month_id", "tdid").dropDuplicates()


def write_fence_lists(devices: DataFrame, path: str) -> None:
    """Writes the devices of each fence and month as text, one a line, to ``path/poiid=.../month_id=...``.

    Lists are dealt out by fence and month, so that most are one file; very long ones are split.
    """
    lists = devices.hint("rebalance", "poiid", "month_id")
    lists.select("poiid", "month_id", F.col("tdid").alias("value")).write.partitionBy("poiid", "month_id").text(path)
