"""Attraction visit jobs over the warehouse's daily visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import demand, reshape, visits as ops
from wayfarer.plans.tables import DEFAULT_MONTH, MARCH_COHORT_SQL, SCENIC_VISITS, table
from wayfarer.sources.writers import replace_output

MONTHLY_COHORT_SQL = MARCH_COHORT_SQL
VISIT_DEDUPE_SQL = "SELECT DISTINCT scenery_id, tdid, date_id FROM scenic_visits"
DAILY_SCENERY_VISITORS_SQL = """
SELECT scenery_id, date_id, CAST(count(DISTINCT tdid) AS BIGINT) AS visitors
FROM scenic_visits WHERE date_id IS NOT NULL GROUP BY scenery_id, date_id
"""
APPROX_DAILY_SCENERY_VISITORS_EXACT_SQL = DAILY_SCENERY_VISITORS_SQL
#: Exact devices per attraction and month, for checking the merged sketch estimates.
APPROX_MONTHLY_SCENERY_VISITORS_EXACT_SQL = """
SELECT scenery_id, CAST(year(date_id) * 100 + month(date_id) AS INTEGER) AS month_id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM scenic_visits WHERE date_id IS NOT NULL GROUP BY 1, 2
"""
SCENERY_MONTHLY_VISITORS_SQL = """
SELECT scenery_id, CAST(year(date_id) * 100 + month(date_id) AS INTEGER) AS month_id,
       CAST(count(DISTINCT tdid) AS BIGINT) AS devices, CAST(count(DISTINCT (tdid, date_id)) AS BIGINT) AS device_days
FROM scenic_visits WHERE date_id IS NOT NULL GROUP BY 1, 2
"""
REPEAT_VISITORS_SQL = """
SELECT scenery_id, CAST(count(*) AS BIGINT) AS tdid_cnt, CAST(count(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_cnt
FROM (SELECT scenery_id, tdid, count(DISTINCT date_id) AS days FROM scenic_visits GROUP BY scenery_id, tdid)
GROUP BY scenery_id
"""
PIVOT_MAX_SQL = """
SELECT tdid,
       max(date_id) FILTER (WHERE scenery_id = 1001) AS v1001,
       max(date_id) FILTER (WHERE scenery_id = 1002) AS v1002,
       max(date_id) FILTER (WHERE scenery_id = 1003) AS v1003
FROM scenic_visits GROUP BY tdid
"""

#: Attractions whose latest visit day per device becomes a column.
PIVOT_ATTRACTIONS = (1001, 1002, 1003)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, SCENIC_VISITS)


def monthly_cohort(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Distinct (device, attraction) pairs that visited during the ``yyyyMM`` month."""
    return ops.monthly_cohort(_visits(spark, folder), month)


def visit_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse visits without repeated rows."""
    return ops.dedupe_visits(_visits(spark, folder))


def attraction_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of attractions that many visitors combine, for joint tickets and tour routes."""
    return demand.attraction_bundles(_visits(spark, folder))


def visitor_forecast(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 1, 1), weeks: int = 24, days: int = 14) -> DataFrame:
    """Each attraction's expected daily visitors after the ``weeks`` weeks from ``first`` on, next to the real counts."""
    return demand.forecast_visitors(_visits(spark, folder), first, weeks, days)


def daily_scenery_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visiting devices per attraction and day."""
    return ops.daily_visitors(_visits(spark, folder))


def approx_daily_scenery_visitors(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visiting devices per attraction and day (HLL sketch at ``rsd``)."""
    return ops.daily_visitors(_visits(spark, folder), rsd)


def approx_monthly_scenery_visitors(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices per attraction and month, merged from daily visitor sketches."""
    return ops.monthly_visitors_from_sketches(ops.daily_visitor_sketches(_visits(spark, folder), rsd))


def run_daily_visitor_sketches(spark: SparkSession, visits: DataFrame, output: str, rsd: float = 0.02) -> DataFrame:
    """Store one visitor sketch per attraction and day as Parquet, replacing an earlier run."""
    sketches = ops.daily_visitor_sketches(visits, rsd)
    replace_output(sketches, output)
    return sketches


def scenery_monthly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and device-days per attraction and month."""
    return ops.scenery_monthly_visitors(_visits(spark, folder))


def repeat_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per attraction, all visiting devices and those that came on two or more days."""
    return ops.repeat_visitors(_visits(spark, folder))


def pivot_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's latest visit day to three attractions, one column per attraction."""
    out = reshape.pivot_max(_visits(spark, folder), "tdid", "scenery_id", list(PIVOT_ATTRACTIONS), "date_id")
    return out.select("tdid", *[F.col(str(v)).alias(f"v{v}") for v in PIVOT_ATTRACTIONS])


def run_visit_dedupe(spark: SparkSession, visits: DataFrame, output: str) -> DataFrame:
    """Write a clean copy of the visits as Parquet, replacing any earlier output."""
    clean = ops.dedupe_visits(visits)
    replace_output(clean, output)
    return clean
