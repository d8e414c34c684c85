"""Travel-fact jobs: airport and railway facts for attraction visitors.

Each job reads a folder of tables and returns the fact rows; the ``run_*``
functions write them where the downstream loader expects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import travel as ops
from wayfarer.plans.tables import (
    AIRPORT_SIGHTINGS,
    COHORT_LINES,
    COHORT_PAIRS_SQL,
    STATION_SIGHTINGS,
    sighting_instants_sql,
    table,
)
from wayfarer.sources.cohort import cohort_pairs, read_cohort
from wayfarer.sources.files import scan_parquet
from wayfarer.sources.writers import write_delimited

_HUB = "tdid, id, poiid, name, address, lat, lng, province, city, district"


def _facts_sql(sightings: str, travel_type: int, where: str = "") -> str:
    return f"""
WITH cohort AS ({COHORT_PAIRS_SQL}),
days AS (
  SELECT DISTINCT tdid, id, poiid, name, address, lat, lng, province, city, district,
         CAST(epoch_ms(t) AS DATE) AS date_id
  FROM ({sighting_instants_sql(sightings, _HUB)}) {where}
)
SELECT d.tdid, c.scenery_id, {travel_type} AS travel_type,
       CAST(year(d.date_id) * 100 + month(d.date_id) AS INTEGER) AS month_id,
       d.id, d.poiid, d.name, d.address, d.lat, d.lng, d.province, d.city, d.district, d.date_id
FROM days d JOIN cohort c ON c.tdid = d.tdid
"""


#: Airport facts of cohort devices, one row per device, attraction, hub row and UTC day.
AIRPORT_VISITS_SQL = _facts_sql(AIRPORT_SIGHTINGS, 0)
#: Railway facts of cohort devices; sightings without a POI id are dropped.
TRAIN_VISITS_SQL = _facts_sql(STATION_SIGHTINGS, 1, "WHERE length(poiid) > 0")

#: Distinct days (UTC+8, without daylight saving) each device was seen at each airport.
SIGHTING_DAYS_SQL = f"""
SELECT DISTINCT tdid, id, CAST(epoch_ms(t + 28800000) AS DATE) AS date_id,
       CAST(year(CAST(epoch_ms(t + 28800000) AS DATE)) * 100 + month(CAST(epoch_ms(t + 28800000) AS DATE)) AS INTEGER) AS month_id
FROM ({sighting_instants_sql(AIRPORT_SIGHTINGS, "tdid, id")})
"""


#: Facts, devices and attractions per month and travel mode of the airport and railway facts.
TRAVEL_FACT_MONTHLY_SUMMARY_SQL = f"""
SELECT month_id, travel_type, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT tdid) AS BIGINT) AS devices,
       CAST(count(DISTINCT scenery_id) AS BIGINT) AS attractions
FROM (SELECT * FROM ({AIRPORT_VISITS_SQL}) UNION ALL SELECT * FROM ({TRAIN_VISITS_SQL})) GROUP BY month_id, travel_type
"""


def airport_visits(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Daily airport facts for the cohort export's devices."""
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    return ops.airport_visits(table(spark, folder, AIRPORT_SIGHTINGS), cohort, tz)


def train_visits(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Daily railway-station facts for the cohort export's devices."""
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    return ops.train_visits(table(spark, folder, STATION_SIGHTINGS), cohort, tz)


def sighting_days(spark: SparkSession, folder: str, tz: str = "+08:00") -> DataFrame:
    """Local days (default UTC+8, without daylight saving) on which each device was seen at each airport."""
    return ops.device_days(table(spark, folder, AIRPORT_SIGHTINGS), tz)


def travel_fact_monthly_summary(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Per month and travel mode of the airport and railway facts: rows, devices and attractions."""
    facts = airport_visits(spark, folder, tz).unionByName(train_visits(spark, folder, tz))
    return ops.monthly_summary(facts)


def run_travel_facts(
    spark: SparkSession,
    sightings_path: str,
    cohort_path: str,
    output: str,
    travel_type: int,
    tz: str = "UTC",
    sep: str = ",",
) -> DataFrame:
    """Read sightings (Parquet) and a cohort export (text), write headerless delimited facts.

    Returns the facts that were written.
    """
    cohort = read_cohort(spark, cohort_path)
    sightings = scan_parquet(spark, sightings_path)
    if travel_type == ops.AIRPORT:
        facts = ops.airport_visits(sightings, cohort, tz)
    else:
        facts = ops.train_visits(sightings, cohort, tz)
    write_delimited(facts, output, sep=sep)
    return facts


def main(argv: list[str] | None = None) -> int:
    """Write daily travel facts from files: airport (0), railway (1) or hotel (2) sightings.

    ``python -m wayfarer.plans.travel --kind 0 --sightings DIR --cohort TEXT --output DIR``;
    hotel facts also need ``--coords`` (POI JSON lines) and ``--brands`` (Parquet dictionary).
    """
    import argparse

    from wayfarer.plans.hotels import run_hotel_stays
    from wayfarer.session import build_session
    from wayfarer.sources.files import scan_poi_json

    parser = argparse.ArgumentParser(description="Daily travel facts for attraction visitors, from files.")
    parser.add_argument("--kind", type=int, required=True, choices=[0, 1, 2], help="0 airport, 1 railway, 2 hotel")
    parser.add_argument("--sightings", required=True, help="Parquet sightings")
    parser.add_argument("--cohort", required=True, help="cohort export: tdid|scenery_id text lines")
    parser.add_argument("--output", required=True, help="output folder for headerless delimited facts")
    parser.add_argument("--coords", help="hotel coordinates, JSON lines (hotel facts)")
    parser.add_argument("--brands", help="brand dictionary, Parquet (priority, brand, tier) (hotel facts)")
    parser.add_argument("--tz", default="UTC")
    parser.add_argument("--sep", default=",")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.kind == 2:
        if not (args.coords and args.brands):
            parser.error("hotel facts need --coords and --brands")
        run_hotel_stays(
            spark, args.sightings, args.cohort, scan_poi_json(spark, args.coords), spark.read.parquet(args.brands), args.output, args.tz, args.sep
        )
    else:
        run_travel_facts(spark, args.sightings, args.cohort, args.output, args.kind, args.tz, args.sep)
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
