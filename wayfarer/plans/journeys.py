"""Journey jobs: arrival hubs, trips, flows between hubs, crowds at hubs, and devices that travel too fast to be real."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import crowds, journeys
from wayfarer.plans.tables import AIRPORT_SIGHTINGS, HOTEL_SIGHTINGS, SCENIC_VISITS, STATION_SIGHTINGS, sighting_instants_sql, table

_PLACINGS_SQL = " UNION ALL ".join(
    f"SELECT tdid, {kind} AS travel_type, id, lat, lng, t FROM ({sighting_instants_sql(name, 'tdid, id, lat, lng')})"
    for kind, name in enumerate((AIRPORT_SIGHTINGS, STATION_SIGHTINGS))
)
_VISITS_SQL = "SELECT DISTINCT tdid, scenery_id, date_id FROM scenic_visits WHERE date_id IS NOT NULL"

#: For each visit, the hub of the latest sighting before the end of its day.
VISIT_ARRIVAL_HUBS_SQL = f"""
SELECT v.tdid, v.scenery_id, v.date_id, p.travel_type, p.id, CAST(epoch_ms(p.t) AS DATE) AS arrival_date
FROM ({_VISITS_SQL}) v LEFT JOIN ({_PLACINGS_SQL}) p ON p.tdid = v.tdid AND CAST(epoch_ms(p.t) AS DATE) <= v.date_id
QUALIFY row_number() OVER (PARTITION BY v.tdid, v.scenery_id, v.date_id ORDER BY p.t DESC NULLS LAST, p.travel_type, p.id) = 1
"""

#: Journeys between neighbouring sightings at different hubs, at most a day apart.
HUB_JOURNEY_FLOWS_SQL = f"""
SELECT from_type, from_id, travel_type AS to_type, id AS to_id, count(*) AS journeys, count(DISTINCT tdid) AS devices
FROM (
  SELECT *, lag(travel_type) OVER w AS from_type, lag(id) OVER w AS from_id, lag(t) OVER w AS from_t
  FROM (SELECT DISTINCT tdid, travel_type, id, t FROM ({_PLACINGS_SQL}))
  WINDOW w AS (PARTITION BY tdid ORDER BY t, travel_type, id)
) WHERE t - from_t <= 86400000 AND (from_type, from_id) <> (travel_type, id)
GROUP BY ALL
"""

#: Devices with neighbouring sightings over 100 km and 1000 km/h apart.
IMPLAUSIBLE_DEVICES_SQL = f"""
WITH moves AS (
  SELECT *, lag(lat) OVER w AS lat_a, lag(lng) OVER w AS lng_a, lag(t) OVER w AS t_a
  FROM (SELECT DISTINCT tdid, lat, lng, t FROM ({_PLACINGS_SQL}) WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
  WINDOW w AS (PARTITION BY tdid ORDER BY t, lat, lng)
),
ways AS (
  SELECT tdid, t - t_a AS ms, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat_a) / 2), 2)
    + cos(radians(lat)) * cos(radians(lat_a)) * pow(sin(radians(lng - lng_a) / 2), 2)))) AS km
  FROM moves WHERE t_a IS NOT NULL
)
SELECT tdid, count(*) AS jumps, max(km) AS max_km FROM ways WHERE km > 100 AND km * 3600000 > 1000.0 * ms GROUP BY tdid
"""

#: Devices present when one arrives or a day begins, by comparing all stays of a hub's day.
HUB_PEAK_CROWDS_SQL = f"""
WITH gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY travel_type, id, tdid ORDER BY t) AS gap FROM (SELECT DISTINCT tdid, travel_type, id, t FROM ({_PLACINGS_SQL}))
),
runs AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 7200000) OVER (PARTITION BY travel_type, id, tdid ORDER BY t) AS run FROM gaps),
stays AS (SELECT travel_type, id, min(t) AS first, max(t) AS last FROM runs GROUP BY travel_type, id, tdid, run),
days AS (SELECT *, unnest(range(CAST(floor(first / 86400000) AS BIGINT), CAST(floor(last / 86400000) AS BIGINT) + 1)) AS day FROM stays),
parts AS (SELECT travel_type, id, day, greatest(first, day * 86400000) AS first, last FROM days)
SELECT a.travel_type, a.id, DATE '1970-01-01' + CAST(a.day AS INTEGER) AS date_id, count(*) AS peak, a.first AS peak_at
FROM (SELECT DISTINCT travel_type, id, day, first FROM parts) a
JOIN parts b ON a.travel_type = b.travel_type AND a.id = b.id AND a.day = b.day AND a.first BETWEEN b.first AND b.last
GROUP BY a.travel_type, a.id, a.day, a.first
QUALIFY row_number() OVER (PARTITION BY a.travel_type, a.id, a.day ORDER BY count(*) DESC, a.first) = 1
"""

_ACTIVE_SQL = f"SELECT tdid, date_id, 0 AS kind FROM ({_VISITS_SQL})" + "".join(
    f" UNION SELECT tdid, CAST(epoch_ms(t) AS DATE), {kind} FROM ({sighting_instants_sql(name, 'tdid')})"
    for kind, name in enumerate((AIRPORT_SIGHTINGS, STATION_SIGHTINGS, HOTEL_SIGHTINGS), 1)
)
#: Runs of consecutive active days with a visit.
VISITOR_TRIPS_SQL = f"""
WITH active AS ({_ACTIVE_SQL}),
days AS (SELECT tdid, date_id, date_id - CAST(row_number() OVER (PARTITION BY tdid ORDER BY date_id) AS INTEGER) AS run FROM (SELECT DISTINCT tdid, date_id FROM active)),
stops AS (SELECT tdid, run, scenery_id, min(date_id) AS first FROM ({_VISITS_SQL}) JOIN days USING (tdid, date_id) GROUP BY ALL),
routes AS (SELECT tdid, run, string_agg(scenery_id, ',' ORDER BY first, scenery_id) AS route FROM stops GROUP BY ALL)
SELECT tdid, min(date_id) AS start_date, max(date_id) AS end_date, count(*) FILTER (kind = 0) AS visit_days,
  count(*) FILTER (kind = 1) AS airport_days, count(*) FILTER (kind = 2) AS station_days, count(*) FILTER (kind = 3) AS hotel_days, any_value(route) AS route
FROM active JOIN days USING (tdid, date_id) JOIN routes USING (tdid, run) GROUP BY tdid, run
"""


def _placings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return journeys.hub_placings(table(spark, folder, AIRPORT_SIGHTINGS), table(spark, folder, STATION_SIGHTINGS), *columns)


def visit_arrival_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """For every attraction visit, the airport or station where the visitor was last seen before or on that day."""
    return journeys.arrival_hubs(table(spark, folder, SCENIC_VISITS), _placings(spark, folder))


def hub_journey_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How many journeys devices made from each airport or station to each other one."""
    return journeys.hub_journey_flows(_placings(spark, folder))


def hub_peak_crowds(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport or station and day, the largest number of devices there at the same time, and when."""
    return crowds.peak_crowds(_placings(spark, folder))


def implausible_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose hub sightings imply impossible travel, such as cloned ids."""
    return journeys.implausible_devices(_placings(spark, folder, "lat", "lng"))


def visitor_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's trips, from attraction visits and hub and hotel sightings."""
    sightings = [table(spark, folder, name) for name in (AIRPORT_SIGHTINGS, STATION_SIGHTINGS, HOTEL_SIGHTINGS)]
    return journeys.visitor_trips(table(spark, folder, SCENIC_VISITS), *sightings)
