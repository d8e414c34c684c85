"""Activity and cohort report jobs: hubs, sources, travel modes, home cities and hotel stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import activity, cohort_reports as ops, residency, visits
from wayfarer.operators.travel import of_cohort
from wayfarer.plans import hotels, travel
from wayfarer.plans.hotels import HOTEL_STAYS_SQL
from wayfarer.plans.residency import TOP_ROWS_SQL
from wayfarer.plans.tables import (
    AIRPORT_SIGHTINGS,
    DEFAULT_MONTH,
    HOTEL_SIGHTINGS,
    MARCH_COHORT_SQL,
    RESIDENCY,
    SCENIC_VISITS,
    STATION_SIGHTINGS,
    sighting_instants_sql,
    table,
)
from wayfarer.plans.travel import AIRPORT_VISITS_SQL

_DAY = "CAST(epoch_ms(t) AS DATE)"
_MONTH = f"CAST(year({_DAY}) * 100 + month({_DAY}) AS INTEGER)"

HUB_DAILY_DEVICES_SQL = f"""
SELECT 0 AS travel_type, id, {_DAY} AS date_id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM ({sighting_instants_sql(AIRPORT_SIGHTINGS, "tdid, id")}) GROUP BY 2, 3
UNION ALL
SELECT 1 AS travel_type, id, {_DAY} AS date_id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM ({sighting_instants_sql(STATION_SIGHTINGS, "tdid, id")}) GROUP BY 2, 3
"""
SIGHTING_MONTH_PROFILE_SQL = f"""
WITH d AS (
  SELECT 'airport' AS source, tdid, {_DAY} AS day FROM ({sighting_instants_sql(AIRPORT_SIGHTINGS, "tdid")})
  UNION ALL SELECT 'station', tdid, {_DAY} FROM ({sighting_instants_sql(STATION_SIGHTINGS, "tdid")})
  UNION ALL SELECT 'hotel', tdid, {_DAY} FROM ({sighting_instants_sql(HOTEL_SIGHTINGS, "tdid")})
)
SELECT source, CAST(year(day) * 100 + month(day) AS INTEGER) AS month_id,
       CAST(count(DISTINCT tdid) AS BIGINT) AS devices, CAST(count(DISTINCT (tdid, day)) AS BIGINT) AS device_days
FROM d GROUP BY 1, 2
"""
SCENERY_TRAVEL_MODE_MIX_SQL = f"""
WITH cohort AS ({MARCH_COHORT_SQL}),
air AS (SELECT DISTINCT tdid FROM ({sighting_instants_sql(AIRPORT_SIGHTINGS, "tdid")}) WHERE {_MONTH} = 202403),
rail AS (SELECT DISTINCT tdid FROM ({sighting_instants_sql(STATION_SIGHTINGS, "tdid")}) WHERE {_MONTH} = 202403)
SELECT c.scenery_id, CAST(count(*) AS BIGINT) AS cohort_cnt,
  CAST(count(*) FILTER (WHERE a.tdid IS NOT NULL) AS BIGINT) AS air_cnt,
  CAST(count(*) FILTER (WHERE r.tdid IS NOT NULL) AS BIGINT) AS rail_cnt,
  CAST(count(*) FILTER (WHERE a.tdid IS NOT NULL AND r.tdid IS NOT NULL) AS BIGINT) AS both_cnt
FROM cohort c LEFT JOIN air a ON a.tdid = c.tdid LEFT JOIN rail r ON r.tdid = c.tdid
GROUP BY c.scenery_id
"""
SCENERY_TOP_HUBS_SQL = f"""
WITH cohort AS ({MARCH_COHORT_SQL}),
counts AS (
  SELECT c.scenery_id, s.id, CAST(count(DISTINCT c.tdid) AS BIGINT) AS cnt
  FROM cohort c JOIN airport_sightings s ON s.tdid = c.tdid WHERE len(s.sentTime) > 0
  GROUP BY c.scenery_id, s.id
)
SELECT scenery_id, CAST(rank AS INTEGER) AS rank, id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY scenery_id ORDER BY cnt DESC, id) AS rank FROM counts
) WHERE rank <= 5
"""
VISITOR_HOME_CITY_SQL = f"""
WITH cohort AS ({MARCH_COHORT_SQL}), tops AS ({TOP_ROWS_SQL})
SELECT c.scenery_id, t.city, CAST(count(DISTINCT c.tdid) AS BIGINT) AS tdid_cnt
FROM cohort c JOIN tops t ON t.tdid = c.tdid GROUP BY 1, 2
"""
SCENERY_AIRPORT_MONTHLY_SQL = f"""
SELECT scenery_id, month_id, id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices,
       CAST(count(DISTINCT (tdid, date_id)) AS BIGINT) AS device_days
FROM ({AIRPORT_VISITS_SQL}) GROUP BY 1, 2, 3
"""
HOTEL_BRAND_SHARE_SQL = f"""
SELECT scenery_id, brand, type_name, CAST(count(DISTINCT tdid) AS BIGINT) AS devices,
       CAST(count(DISTINCT (tdid, date_id)) AS BIGINT) AS stay_days
FROM ({HOTEL_STAYS_SQL}) GROUP BY 1, 2, 3
"""
SCENERY_STAY_CITIES_SQL = f"""
SELECT scenery_id, province, city, CAST(count(DISTINCT tdid) AS BIGINT) AS devices,
       CAST(count(DISTINCT (tdid, date_id)) AS BIGINT) AS stay_days
FROM ({HOTEL_STAYS_SQL}) GROUP BY 1, 2, 3
"""
STAY_LENGTH_DISTRIBUTION_SQL = f"""
SELECT scenery_id, CAST(days AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS tdid_cnt
FROM (SELECT scenery_id, tdid, count(DISTINCT date_id) AS days FROM ({HOTEL_STAYS_SQL}) GROUP BY 1, 2)
GROUP BY 1, 2
"""


def hub_daily_devices(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Distinct devices per transport hub and day, airports and stations together."""
    return activity.hub_daily_devices(table(spark, folder, AIRPORT_SIGHTINGS), table(spark, folder, STATION_SIGHTINGS), tz)


def sighting_month_profile(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Devices and device-days per sighting source and month, exposing late data."""
    sources = {
        "airport": table(spark, folder, AIRPORT_SIGHTINGS),
        "station": table(spark, folder, STATION_SIGHTINGS),
        "hotel": table(spark, folder, HOTEL_SIGHTINGS),
    }
    return activity.sighting_month_profile(sources, tz)


def _month_cohort(spark: SparkSession, folder: str, month: int) -> DataFrame:
    return visits.monthly_cohort(table(spark, folder, SCENIC_VISITS), month)


def scenery_travel_mode_mix(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per attraction, how many of the month's visitors flew, took the train or both that month."""
    return ops.scenery_travel_mode_mix(
        _month_cohort(spark, folder, month), table(spark, folder, AIRPORT_SIGHTINGS), table(spark, folder, STATION_SIGHTINGS), month
    )


def scenery_top_hubs(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per attraction, the five airports most used by the month's visitors."""
    return ops.scenery_top_hubs(_month_cohort(spark, folder, month), table(spark, folder, AIRPORT_SIGHTINGS))


def visitor_home_city(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per attraction, the month's visitors by their top residency city."""
    cohort = _month_cohort(spark, folder, month)
    tops = residency.top_cities(of_cohort(table(spark, folder, RESIDENCY), cohort))
    return ops.visitor_home_city(cohort, tops)


def scenery_airport_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Attraction visitors per airport and month, from the airport facts."""
    return ops.scenery_airport_monthly(travel.airport_visits(spark, folder))


def hotel_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Attraction visitors' hotel stays per canonical brand and tier."""
    return ops.hotel_brand_share(hotels.hotel_stays(spark, folder))


def scenery_stay_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Per attraction, the cities where its visitors stayed in hotels."""
    return ops.scenery_stay_cities(hotels.hotel_stays(spark, folder))


def stay_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per attraction, visitors by number of distinct days with a hotel stay."""
    return ops.stay_length_distribution(hotels.hotel_stays(spark, folder))
