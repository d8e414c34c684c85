"""Audience jobs: POI reach and geofence overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import audience as ops
from wayfarer.operators import fences
from wayfarer.plans.tables import (
    AIRPORT_SIGHTINGS,
    COHORT_LINES,
    COHORT_PAIRS_SQL,
    FENCE_LINES,
    HOTEL_SIGHTINGS,
    POI_POINTS,
    POI_TARGETS,
    STATION_SIGHTINGS,
    sighting_instants_sql,
    table,
)
from wayfarer.session import new_work_dir
from wayfarer.sources.cohort import cohort_pairs
from wayfarer.sources.files import scan_lines
from wayfarer.sources.writers import write_delimited

_SIGHTINGS = "SELECT tdid, poiid FROM airport_sightings UNION ALL SELECT tdid, poiid FROM station_sightings"

SCENERY_POI_MATCHES_SQL = f"""
WITH cohort AS ({COHORT_PAIRS_SQL})
SELECT c.scenery_id, CAST(count(DISTINCT c.tdid) AS BIGINT) AS cnt
FROM cohort c
JOIN ({_SIGHTINGS}) s ON s.tdid = c.tdid
JOIN poi_targets p ON p.poiid = s.poiid AND p.scenery_id = c.scenery_id
GROUP BY c.scenery_id
"""
POI_DEVICES_SQL = f"""
SELECT poiid, CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM ({_SIGHTINGS})
WHERE poiid IN (SELECT poiid FROM poi_targets) GROUP BY poiid
"""
POI_REACH_BY_MONTH_SQL = f"""
SELECT poiid, CAST(year(CAST(epoch_ms(t) AS DATE)) * 100 + month(CAST(epoch_ms(t) AS DATE)) AS INTEGER) AS month_id,
       CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM ({sighting_instants_sql("(SELECT tdid, poiid, sentTime FROM airport_sightings UNION ALL SELECT tdid, poiid, sentTime FROM station_sightings)", "tdid, poiid")})
WHERE poiid IN (SELECT poiid FROM poi_targets)
GROUP BY 1, 2
"""
_FENCES = "SELECT DISTINCT fence, line FROM fence_lines WHERE length(line) > 0"
FENCE_OVERLAP_SQL = f"""
WITH f AS ({_FENCES}),
months AS (
  SELECT substr(fence, 5) AS month FROM fence_lines WHERE starts_with(fence, 'map-')
  INTERSECT SELECT substr(fence, 7) FROM fence_lines WHERE starts_with(fence, 'drawn-')
)
SELECT m.month,
  CAST((SELECT count(*) FROM f WHERE fence = 'map-' || m.month) AS BIGINT) AS a_cnt,
  CAST((SELECT count(*) FROM f WHERE fence = 'drawn-' || m.month) AS BIGINT) AS b_cnt,
  CAST((SELECT count(*) FROM f a JOIN f b ON a.line = b.line
        WHERE a.fence = 'map-' || m.month AND b.fence = 'drawn-' || m.month) AS BIGINT) AS overlap_cnt
FROM months m
"""
_MONTHS = "CAST(year(CAST(epoch_ms(t) AS DATE)) * 100 + month(CAST(epoch_ms(t) AS DATE)) AS INTEGER) AS month_id"
_HUBS = "(SELECT tdid, poiid, lat, lng, sentTime FROM airport_sightings UNION ALL SELECT tdid, poiid, lat, lng, sentTime FROM station_sightings)"
#: Devices within 50 km of a listed POI, by comparing all places with all centres.
POI_FENCE_DEVICES_SQL = f"""
WITH centres AS (SELECT DISTINCT poiid, lat, lng FROM {_HUBS} WHERE poiid IN (SELECT poiid FROM poi_targets)),
seen AS (
  SELECT DISTINCT tdid, lat, lng, {_MONTHS} FROM ({sighting_instants_sql(_HUBS, "tdid, lat, lng")})
  UNION SELECT DISTINCT tdid, p.lat, p.lng, {_MONTHS} FROM ({sighting_instants_sql("hotel_sightings", "tdid, poiid")}) h JOIN poi_points p USING (poiid)
),
valid AS (SELECT DISTINCT lat, lng FROM seen WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
near AS (
  SELECT DISTINCT c.poiid, v.lat, v.lng FROM centres c JOIN valid v
  ON c.lat BETWEEN -90 AND 90 AND c.lng BETWEEN -180 AND 180 AND 6371 * 2 * asin(sqrt(least(1,
    sin(radians(v.lat - c.lat) / 2) ** 2 + cos(radians(v.lat)) * cos(radians(c.lat)) * sin(radians(v.lng - c.lng) / 2) ** 2))) <= 50
)
SELECT DISTINCT poiid, month_id, tdid FROM seen JOIN near USING (lat, lng)
"""
FENCE_OVERLAP_MATRIX_SQL = f"""
WITH f AS ({_FENCES}),
names AS (SELECT DISTINCT fence FROM fence_lines),
sizes AS (SELECT fence, count(*) AS cnt FROM f GROUP BY fence)
SELECT a.fence AS fence_a, b.fence AS fence_b,
  CAST(coalesce((SELECT cnt FROM sizes WHERE fence = a.fence), 0) AS BIGINT) AS a_cnt,
  CAST(coalesce((SELECT cnt FROM sizes WHERE fence = b.fence), 0) AS BIGINT) AS b_cnt,
  CAST((SELECT count(*) FROM f x JOIN f y ON x.line = y.line WHERE x.fence = a.fence AND y.fence = b.fence) AS BIGINT) AS overlap_cnt
FROM names a JOIN names b ON a.fence < b.fence
"""


def _sightings(spark: SparkSession, folder: str, columns=("tdid", "poiid")) -> DataFrame:
    return ops.union_sightings(
        table(spark, folder, AIRPORT_SIGHTINGS), table(spark, folder, STATION_SIGHTINGS), columns=columns
    )


def scenery_poi_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per attraction, cohort devices also sighted at a POI paired with that attraction."""
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    return ops.scenery_poi_matches(_sightings(spark, folder), cohort, table(spark, folder, POI_TARGETS))


def poi_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices sighted at each audited POI, in the cohort or not."""
    return ops.poi_devices(_sightings(spark, folder), table(spark, folder, POI_TARGETS))


def poi_reach_by_month(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Distinct devices per audited POI and month of sighting."""
    sightings = _sightings(spark, folder, ("tdid", "poiid", "sentTime"))
    return ops.poi_reach_by_month(sightings, table(spark, folder, POI_TARGETS), tz)


def poi_fence_devices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly lists of the devices seen within 50 km of each audited POI.

    The lists are written as text below ``output``, or a new folder in the session's work folder.
    """
    hubs = _sightings(spark, folder, ("tdid", "poiid", "lat", "lng", "sentTime"))
    devices = fences.fence_devices(hubs, table(spark, folder, HOTEL_SIGHTINGS), table(spark, folder, POI_POINTS), table(spark, folder, POI_TARGETS))
    rows = new_work_dir(spark, "fence-devices")
    devices.write.parquet(rows)
    devices = spark.read.schema(devices.schema).parquet(rows)
    fences.write_fence_lists(devices, output or new_work_dir(spark, "fence-lists"))
    return devices


def fence_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and overlap of the map and drawn geofence device lists of each month."""
    return ops.monthly_fence_overlap(table(spark, folder, FENCE_LINES))


def fence_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and overlap for every pair of geofence device lists."""
    return ops.fence_overlap_matrix(table(spark, folder, FENCE_LINES))


def fence_files_overlap(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Sizes and overlap of two geofence device-list exports (text, one device per line)."""
    return ops.fence_overlap(scan_lines(spark, path_a), scan_lines(spark, path_b))


def run_scenery_poi_matches(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write attraction and matched-device count as comma-separated text."""
    result = scenery_poi_matches(spark, folder)
    write_delimited(result, output, sep=",")
    return result
