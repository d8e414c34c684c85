"""How many devices were at a hub at the same time.

A *stay* is a run of a device's instants at one hub without a gap over ``STAY_GAP_MS``. Stays are cut at UTC midnights,
so that no task holds more than one day of a hub. Instants near midnight are also given to the day beside theirs,
which tells whether a stay goes on there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.calendar import MILLIS_PER_DAY

#: Devices seen again after no more than two hours were there all the time.
STAY_GAP_MS = 2 * 3_600_000


def _day(instant: Column) -> Column:
    return F.floor(instant / MILLIS_PER_DAY)


def peak_crowds(placings: DataFrame) -> DataFrame:
    """Per hub and UTC day, the largest number of devices present at one instant (``peak``), and the first such instant.

    ``placings`` has one row for each instant ``t`` (epoch milliseconds) at which ``tdid`` was at hub ``travel_type``, ``id``.
    Devices are present from the first to the last instant of a stay, both included. Repeated rows change nothing.
    """
    t = F.col("t")
    days = F.array_distinct(F.array(_day(t - STAY_GAP_MS), _day(t), _day(t + STAY_GAP_MS)))
    rows = placings.select("tdid", "travel_type", "id", "t", F.explode(days).alias("day"))
    own = Window.partitionBy("tdid", "travel_type", "id", "day").orderBy("t")
    rows = rows.withColumns({"before": F.lag("t").over(own), "after": F.lead("t").over(own)}).where(_day(t) == F.col("day"))

    midnight = F.col("day") * MILLIS_PER_DAY
    stays_on = lambda gap: F.coalesce(gap <= STAY_GAP_MS, F.lit(False))
    arrives = F.when(~stays_on(t - F.col("before")), t).when(F.col("before") < midnight, midnight)
    leaves = F.when(~stays_on(F.col("after") - t), t + 1)
    changes = F.array(F.struct(arrives.alias("at"), F.lit(1).alias("change")), F.struct(leaves.alias("at"), F.lit(-1).alias("change")))
    changes = rows.select("travel_type", "id", "day", F.inline(changes)).where("at IS NOT NULL")

    so_far = Window.partitionBy("travel_type", "id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = changes.groupBy("travel_type", "id", "day", "at").agg(F.sum("change").alias("change")).withColumn("present", F.sum("change").over(so_far))
    top = F.max(F.struct("present", (-F.col("at")).alias("earlier"))).alias("top")
    return present.groupBy("travel_type", "id", "day").agg(top).select(
        "travel_type", "id", F.date_from_unix_date(F.col("day").cast("int")).alias("date_id"),
        F.col("top.present").alias("peak"), (-F.col("top.earlier")).alias("peak_at"),
    )
