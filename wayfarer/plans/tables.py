"""Names of the input tables in a data folder, and the shared SQL text for checking jobs.

The SQL fragments here restate, in plain SQL, how the cohort export and the
sighting days are derived; the per-job SQL constants build on them so every
job can be compared with an independent formulation in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.files import read_table

SCENIC_VISITS = "scenic_visits"
COHORT_LINES = "cohort_lines"
AIRPORT_SIGHTINGS = "airport_sightings"
STATION_SIGHTINGS = "station_sightings"
HOTEL_SIGHTINGS = "hotel_sightings"
POI_POINTS = "poi_points"
BRAND_ENTRIES = "brand_entries"
POI_TARGETS = "poi_targets"
RESIDENCY = "residency"
FENCE_LINES = "fence_lines"
REPORT_LINES = "report_lines"
LOAD_LINES = "load_lines"

#: The month the monthly jobs report on by default.
DEFAULT_MONTH = 202403


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


#: Distinct (tdid, scenery_id) pairs of the cohort export.
COHORT_PAIRS_SQL = r"""
SELECT DISTINCT
  regexp_replace(string_split(line, '|')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tdid,
  CAST(regexp_replace(string_split(line, '|')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS scenery_id
FROM cohort_lines
WHERE length(line) > 0
"""

#: Distinct (tdid, scenery_id) of March 2024 visits.
MARCH_COHORT_SQL = """
SELECT DISTINCT tdid, scenery_id FROM scenic_visits
WHERE date_id BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def sighting_instants_sql(table_name: str, columns: str) -> str:
    """Rows of ``columns`` with one ``t`` per non-NULL instant of ``sentTime``."""
    return f"SELECT {columns}, t FROM (SELECT {columns}, unnest(sentTime) AS t FROM {table_name}) WHERE t IS NOT NULL"
