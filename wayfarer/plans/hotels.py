"""Hotel jobs: daily hotel facts, brand normalisation, hotel choice and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import activity
from wayfarer.operators import hotels as ops
from wayfarer.operators.travel import of_cohort
from wayfarer.plans.tables import (
    BRAND_ENTRIES,
    COHORT_LINES,
    COHORT_PAIRS_SQL,
    HOTEL_SIGHTINGS,
    POI_POINTS,
    sighting_instants_sql,
    table,
)
from wayfarer.sources.cohort import cohort_pairs, read_cohort
from wayfarer.sources.files import scan_parquet
from wayfarer.sources.writers import replace_output


def _normalized_sql(source: str, columns: str) -> str:
    """``columns`` of ``source`` plus ``nbrand``/``ntype`` under the brand rule."""
    return f"""
SELECT {columns},
  CASE WHEN NOT has_tier THEN brand WHEN m_brand IS NULL THEN '' ELSE m_brand END AS nbrand,
  CASE WHEN has_tier AND m_brand IS NOT NULL THEN m_tier ELSE type_small END AS ntype
FROM (
  SELECT s.*,
    coalesce((SELECT bool_or(contains(s.type_small, e.tier)) FROM brand_entries e), false) AS has_tier,
    (SELECT arg_min(e.brand, e.priority) FROM brand_entries e WHERE length(e.brand) > 0 AND contains(s.brand, e.brand)) AS m_brand,
    (SELECT arg_min(e.tier, e.priority) FROM brand_entries e WHERE length(e.brand) > 0 AND contains(s.brand, e.brand)) AS m_tier
  FROM ({source}) s
)
"""


#: Distinct (poiid, brand, type_small) of hotel sightings with their canonical brand and type.
NORMALIZE_BRANDS_SQL = f"""
SELECT poiid, brand, type_small, nbrand AS norm_brand, ntype AS norm_type
FROM ({_normalized_sql("SELECT DISTINCT poiid, brand, type_small FROM hotel_sightings", "poiid, brand, type_small")})
"""

#: Hotel facts of cohort devices: one row per device, UTC day, attraction, hotel and coordinates row.
HOTEL_STAYS_SQL = f"""
WITH cohort AS ({COHORT_PAIRS_SQL}),
norm AS ({_normalized_sql("SELECT * FROM hotel_sightings", "tdid, sentTime, poiid, name, price, province, city, district")}),
days AS (
  SELECT DISTINCT tdid, poiid, coalesce(name, '') AS name, coalesce(nbrand, '') AS brand, coalesce(price, '') AS price,
         coalesce(ntype, '') AS type_name, coalesce(province, '') AS province, coalesce(city, '') AS city,
         coalesce(district, '') AS district, CAST(epoch_ms(t) AS DATE) AS date_id
  FROM ({sighting_instants_sql("norm", "tdid, poiid, name, nbrand, price, ntype, province, city, district")})
),
points AS (SELECT DISTINCT poiid, lat, lng FROM poi_points)
SELECT d.tdid, d.date_id, c.scenery_id, d.poiid, p.lat, p.lng, d.name, d.brand, d.price, d.type_name,
       d.province, d.city, d.district
FROM days d JOIN points p ON p.poiid = d.poiid JOIN cohort c ON c.tdid = d.tdid
"""

#: One hotel per device and UTC day by the star class in its brand, brand then normalised.
PICK_HOTEL_SQL = f"""
WITH cand AS (
  SELECT tdid, CAST(epoch_ms(t) AS DATE) AS date_id, poiid, brand, type_small, min(t) AS position
  FROM ({sighting_instants_sql(HOTEL_SIGHTINGS, "tdid, poiid, brand, type_small")})
  GROUP BY tdid, CAST(epoch_ms(t) AS DATE), poiid, brand, type_small
),
classed AS (
  SELECT *, CASE WHEN contains(brand, '五星级宾馆') THEN 5 WHEN contains(brand, '四星级宾馆') THEN 4
                 WHEN contains(brand, '三星级宾馆') THEN 3 ELSE 0 END AS stars
  FROM cand
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY tdid, date_id ORDER BY stars DESC, position DESC, poiid DESC NULLS LAST,
                       brand DESC NULLS LAST, type_small DESC NULLS LAST) AS r_best,
    row_number() OVER (PARTITION BY tdid, date_id ORDER BY position, poiid NULLS FIRST, brand NULLS FIRST,
                       type_small NULLS FIRST) AS r_first,
    max(stars) OVER (PARTITION BY tdid, date_id) AS top
  FROM classed
),
chosen AS (
  SELECT tdid, date_id, poiid, brand, type_small FROM ranked
  WHERE (top > 0 AND r_best = 1) OR (top = 0 AND r_first = 1)
)
SELECT tdid, date_id, poiid, nbrand AS brand, ntype AS type_name
FROM ({_normalized_sql("SELECT * FROM chosen", "tdid, date_id, poiid")})
"""

#: The chosen hotel of each cohort visitor and UTC day, with the visitor's attractions.
HOTEL_CHOICE_BY_SCENERY_SQL = f"""
WITH cohort AS ({COHORT_PAIRS_SQL}), picked AS ({PICK_HOTEL_SQL})
SELECT c.scenery_id, p.tdid, p.date_id, p.poiid, p.brand, p.type_name
FROM picked p JOIN cohort c ON c.tdid = p.tdid
"""

#: Shares of each attraction's hotel guests by the canonical tier of the hotels they chose.
HOTEL_CHOICE_TIER_SHARE_SQL = f"""
WITH choices AS (SELECT DISTINCT scenery_id, tdid, CASE WHEN type_name IN (SELECT tier FROM brand_entries) THEN type_name ELSE '' END AS tier FROM ({HOTEL_CHOICE_BY_SCENERY_SQL})),
guests AS (SELECT scenery_id, count(DISTINCT tdid) AS guests FROM choices GROUP BY scenery_id)
SELECT scenery_id, tier, count(*) AS devices, guests, count(*) / guests AS share FROM choices JOIN guests USING (scenery_id) GROUP BY scenery_id, tier, guests
"""

#: Hotels sighted but missing from the coordinates export, with their rows and devices.
HOTEL_COVERAGE_GAPS_SQL = """
SELECT poiid, CAST(count(*) AS BIGINT) AS sighting_rows, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM hotel_sightings h
WHERE NOT EXISTS (SELECT 1 FROM poi_points p WHERE p.poiid = h.poiid)
GROUP BY poiid
"""

#: Distinct devices per hotel province, city and UTC day.
HOTEL_CITY_OCCUPANCY_SQL = f"""
SELECT province, city, CAST(epoch_ms(t) AS DATE) AS date_id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM ({sighting_instants_sql(HOTEL_SIGHTINGS, "tdid, province, city")})
GROUP BY province, city, CAST(epoch_ms(t) AS DATE)
"""


def _dictionary(spark: SparkSession, folder: str):
    return table(spark, folder, BRAND_ENTRIES)


def hotel_stays(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Daily hotel facts for the cohort export's devices."""
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    return ops.hotel_stays(
        table(spark, folder, HOTEL_SIGHTINGS), cohort, table(spark, folder, POI_POINTS), _dictionary(spark, folder), tz
    )


def normalize_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical brand and type of every distinct hotel brand text."""
    return ops.normalize_brands(table(spark, folder, HOTEL_SIGHTINGS), _dictionary(spark, folder))


def pick_hotel(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The hotel chosen for each device and day."""
    return ops.pick_hotel(table(spark, folder, HOTEL_SIGHTINGS), _dictionary(spark, folder), tz)


def hotel_choice_by_scenery(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The hotel chosen for each cohort visitor and day, once per attraction of the visitor."""
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    guests = of_cohort(table(spark, folder, HOTEL_SIGHTINGS), cohort).repartition("tdid", "poiid")  # not by device alone, which may be hot
    picked = ops.pick_hotel(guests, _dictionary(spark, folder), tz)
    return picked.join(cohort, "tdid").select("scenery_id", "tdid", "date_id", "poiid", "brand", "type_name")


def hotel_choice_tier_share(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Per attraction, the share of its hotel guests who chose a hotel of each canonical tier."""
    return ops.choice_tier_share(hotel_choice_by_scenery(spark, folder, tz), _dictionary(spark, folder))


def hotel_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels without coordinates, with their traffic."""
    return ops.hotel_coverage_gaps(table(spark, folder, HOTEL_SIGHTINGS), table(spark, folder, POI_POINTS))


def hotel_city_occupancy(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Distinct hotel guests per city and day, all devices."""
    return activity.hotel_city_occupancy(table(spark, folder, HOTEL_SIGHTINGS), tz)


def run_hotel_stays(
    spark: SparkSession,
    sightings_path: str,
    cohort_path: str,
    coords: DataFrame,
    dictionary_table: DataFrame,
    output: str,
    tz: str = "UTC",
    sep: str = ",",
) -> DataFrame:
    """Build hotel facts and replace the output of any earlier run with headerless delimited text."""
    facts = ops.hotel_stays(
        scan_parquet(spark, sightings_path), read_cohort(spark, cohort_path), coords, dictionary_table, tz
    )
    replace_output(facts, output, fmt="text", sep=sep)
    return facts
