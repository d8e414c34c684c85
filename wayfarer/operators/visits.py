"""Attraction visit statistics over the warehouse's daily visits ``(scenery_id, tdid, date_id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import filter_month, month_id
from wayfarer.functions.sketches import approx_distinct, distinct_sketch

VISIT_COLUMNS = ("scenery_id", "tdid", "date_id")


def monthly_cohort(visits: DataFrame, month: int) -> DataFrame:
    """Distinct (tdid, scenery_id) of visits in the ``yyyyMM`` month; NULL dates are out."""
    return filter_month(visits, month).select("tdid", "scenery_id").dropDuplicates()


def dedupe_visits(visits: DataFrame) -> DataFrame:
    """Distinct visit rows; NULL dates compare equal to each other."""
    return visits.select(*VISIT_COLUMNS).dropDuplicates()


def daily_visitors(visits: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct devices per (scenery_id, date_id), dated rows only.

    With ``rsd`` the count is a HyperLogLog sketch estimate at that relative
    standard deviation: one compact, mergeable sketch per group instead of a
    shuffle of distinct (group, device) keys.
    """
    dated = visits.where(F.col("date_id").isNotNull())
    count = F.count_distinct("tdid") if rsd is None else approx_distinct("tdid", rsd)
    return dated.groupBy("scenery_id", "date_id").agg(count.cast("bigint").alias("visitors"))


def daily_visitor_sketches(visits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One HLL sketch of visiting devices per (scenery_id, date_id), for storing and later merging.

    Sketches are small and mergeable, so a month, a quarter or any set of days
    is estimated by unioning stored daily sketches instead of rescanning visits.
    """
    dated = visits.where(F.col("date_id").isNotNull())
    return dated.groupBy("scenery_id", "date_id").agg(distinct_sketch("tdid", rsd).alias("sketch"))


def monthly_visitors_from_sketches(daily: DataFrame) -> DataFrame:
    """Estimated distinct devices per (scenery_id, month_id), merged from daily sketches."""
    months = daily.withColumn("month_id", month_id("date_id"))
    merged = months.groupBy("scenery_id", "month_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("scenery_id", "month_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("devices"))


def devices_and_days(df: DataFrame, keys, device: str = "tdid", day: str = "date_id") -> DataFrame:
    """Per ``keys``: distinct devices and distinct (device, day) pairs.

    Deduplicating (keys, device, day) first hashes on the day as well, so a very
    active device spreads over tasks; the per-device and per-key steps then run
    on already distinct, much smaller data.
    """
    keys = list(keys)
    distinct = df.select(*keys, device, day).dropDuplicates()
    per_device = distinct.groupBy(*keys, device).agg(F.count(F.lit(1)).alias("__days"))
    return per_device.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"), F.sum("__days").cast("bigint").alias("device_days")
    )


def scenery_monthly_visitors(visits: DataFrame) -> DataFrame:
    """Distinct devices and device-days per attraction and month of dated visits."""
    dated = visits.where(F.col("date_id").isNotNull()).withColumn("month_id", month_id("date_id"))
    return devices_and_days(dated, ["scenery_id", "month_id"])


def repeat_visitors(visits: DataFrame) -> DataFrame:
    """Per attraction: all visiting devices, and those seen on two or more distinct dates.

    Two distinct non-NULL dates exist exactly when the smallest and largest
    differ, so one partially aggregated ``min``/``max`` per (attraction, device)
    replaces a distinct count.
    """
    per_device = visits.groupBy("scenery_id", "tdid").agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    return per_device.groupBy("scenery_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tdid_cnt"),
        F.count_if(F.col("first") < F.col("last")).cast("bigint").alias("repeat_cnt"),
    )
