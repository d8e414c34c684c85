"""Activity counts over raw sightings: devices per hub, hotel city and source month.

All of these expand a sighting's instants to distinct days inside the row,
deduplicate (group, device, day) hashed on every key - which spreads a busy hub,
hotel or device over many tasks - and only then count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import month_id, visit_days
from wayfarer.operators.visits import devices_and_days


def hub_daily_devices(airports: DataFrame, stations: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices per (travel_type, hub id, day); airports are type 0, stations 1."""
    days = airports.select(F.lit(0).alias("travel_type"), "id", "tdid", F.explode(visit_days("sentTime", tz)).alias("date_id")).unionByName(
        stations.select(F.lit(1).alias("travel_type"), "id", "tdid", F.explode(visit_days("sentTime", tz)).alias("date_id"))
    )
    return days.groupBy(F.col("travel_type").cast("int").alias("travel_type"), "id", "date_id").agg(
        F.count_distinct("tdid").cast("bigint").alias("devices")
    )


def hotel_city_occupancy(hotels: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices per (province, city, day) of hotel sightings; NULL names form their own groups."""
    days = hotels.select("province", "city", "tdid", F.explode(visit_days("sentTime", tz)).alias("date_id"))
    return days.groupBy("province", "city", "date_id").agg(F.count_distinct("tdid").cast("bigint").alias("devices"))


def sighting_month_profile(sources: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    """Per (source, month): distinct devices and distinct device-days.

    ``sources`` maps a source label to its sighting table. Late or out-of-span
    instants show up as extra months.
    """
    frames = [
        df.select(F.lit(label).alias("source"), "tdid", F.explode(visit_days("sentTime", tz)).alias("date_id"))
        for label, df in sources.items()
    ]
    days = frames[0]
    for more in frames[1:]:
        days = days.unionByName(more)
    days = days.withColumn("month_id", month_id("date_id"))
    return devices_and_days(days, ["source", "month_id"])
