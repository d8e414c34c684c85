"""Reports that relate a month's attraction visitors to how they travelled, stayed and live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.calendar import in_month
from wayfarer.functions.calendar import instant_day
from wayfarer.operators.visits import devices_and_days


def travelled_in_month(sightings: DataFrame, month: int, tz: str = "UTC") -> DataFrame:
    """Distinct devices with a sighting instant on a day of the ``yyyyMM`` month."""
    hit = F.exists("sentTime", lambda t: F.coalesce(in_month(instant_day(t, tz), month), F.lit(False)))
    return sightings.where(hit).select("tdid").dropDuplicates()


def scenery_travel_mode_mix(cohort: DataFrame, airports: DataFrame, stations: DataFrame, month: int, tz: str = "UTC") -> DataFrame:
    """Per cohort attraction: its devices, and those that flew, took the train, or both, in the month.

    The two travel sets are merged into one (device, flew, railed) table, so
    the cohort is joined once.
    """
    modes = (
        travelled_in_month(airports, month, tz)
        .select("tdid", F.lit(True).alias("air"), F.lit(False).alias("rail"))
        .unionByName(travelled_in_month(stations, month, tz).select("tdid", F.lit(False).alias("air"), F.lit(True).alias("rail")))
        .groupBy("tdid")
        .agg(F.bool_or("air").alias("air"), F.bool_or("rail").alias("rail"))
    )
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    joined = pairs.join(modes, "tdid", "left")
    air = F.coalesce(F.col("air"), F.lit(False))
    rail = F.coalesce(F.col("rail"), F.lit(False))
    return joined.groupBy("scenery_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_cnt"),
        F.count_if(air).cast("bigint").alias("air_cnt"),
        F.count_if(rail).cast("bigint").alias("rail_cnt"),
        F.count_if(air & rail).cast("bigint").alias("both_cnt"),
    )


def scenery_top_hubs(cohort: DataFrame, airports: DataFrame, top: int = 5) -> DataFrame:
    """Per cohort attraction, its ``top`` airports by distinct cohort devices (ties by lower id).

    The ranking window is partitioned by attraction over at most one row per
    airport, a bounded partition whatever the data volume.
    """
    used = airports.where(F.size("sentTime") > 0).select("tdid", "id").dropDuplicates()
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    counts = pairs.join(used, "tdid").groupBy("scenery_id", "id").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    order = Window.partitionBy("scenery_id").orderBy(F.desc("cnt"), F.asc("id"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("scenery_id", F.col("rank").cast("int"), "id", "cnt")


def visitor_home_city(cohort: DataFrame, top_rows: DataFrame) -> DataFrame:
    """Per (attraction, city): cohort devices that have the city among their top residency cities."""
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    homes = top_rows.select("tdid", "city")
    return pairs.join(homes, "tdid").groupBy("scenery_id", "city").agg(F.count(F.lit(1)).cast("bigint").alias("tdid_cnt"))


def scenery_airport_monthly(facts: DataFrame) -> DataFrame:
    """Per (attraction, month, airport) of travel facts: distinct devices and device-days."""
    return devices_and_days(facts, ["scenery_id", "month_id", "id"])


def hotel_brand_share(stays: DataFrame) -> DataFrame:
    """Per (attraction, canonical brand, tier) of hotel facts: devices and stay-days."""
    out = devices_and_days(stays, ["scenery_id", "brand", "type_name"])
    return out.select("scenery_id", "brand", "type_name", "devices", F.col("device_days").alias("stay_days"))


def scenery_stay_cities(stays: DataFrame) -> DataFrame:
    """Per (attraction, hotel province, hotel city) of hotel facts: devices and stay-days."""
    out = devices_and_days(stays, ["scenery_id", "province", "city"])
    return out.select("scenery_id", "province", "city", "devices", F.col("device_days").alias("stay_days"))


def stay_length_distribution(stays: DataFrame) -> DataFrame:
    """Per attraction, devices by their number of distinct hotel-stay days."""
    per_device = stays.select("scenery_id", "tdid", "date_id").dropDuplicates().groupBy("scenery_id", "tdid").agg(
        F.count(F.lit(1)).alias("days")
    )
    return per_device.groupBy("scenery_id", F.col("days").cast("bigint").alias("days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("tdid_cnt")
    )
