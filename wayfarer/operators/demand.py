"""Demand for attractions: which ones visitors combine, and how many visitors to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.visits import daily_visitors


def attraction_bundles(visits: DataFrame, share: float = 1 / 2000, least: int = 2) -> DataFrame:
    """Sets of two or more attractions that at least ``least`` devices, and this ``share`` of all devices, visited.

    Per set its ``attractions`` in numeric order, their number ``size``, its ``visitors``, and ``lift``: how many times more
    they are than if devices chose each attraction independently. Visits without device or attraction do not count.
    A device's attractions are gathered once each, so no row holds more than there are attractions.
    """
    known = visits.where("tdid IS NOT NULL AND scenery_id IS NOT NULL")
    baskets = known.groupBy("tdid").agg(F.collect_set("scenery_id").alias("items"))
    devices = known.agg(F.count_distinct("tdid")).first()[0]
    needed = max(least, -int(-devices * share // 1))
    # The model rounds the share it is given up to a whole number of devices; half a device less is safe from rounding.
    sets = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(devices, 1))).fit(baskets).freqItemsets.where(F.col("freq") >= needed)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / devices).alias("chance"))
    bundles = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    chances = bundles.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy("items", "freq").agg(F.product("chance").alias("chance"))
    return chances.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("attractions"), F.size("items").alias("size"),
        F.col("freq").alias("visitors"), (F.col("freq") / devices / F.col("chance")).alias("lift"),
    )


def forecast_visitors(visits: DataFrame, first: dt.date, weeks: int, days: int) -> DataFrame:
    """Expected daily visitors of each attraction for ``days`` days, learned from the ``weeks`` weeks from ``first`` on before them.

    The forecast is the attraction's mean for the day of the week, drawn towards its mean for all days as far as differences
    between days of the week may be chance. ``visitors`` is the real count where ``visits`` has it, else 0. Attractions
    without a visit in the weeks to learn from are left out.
    """
    start = first + dt.timedelta(weeks=weeks)
    end = start + dt.timedelta(days=days)
    counts = daily_visitors(visits.where(F.col("date_id").between(first, end - dt.timedelta(days=1))))
    weekday = lambda date: F.pmod(F.date_diff(date, F.lit(first)), F.lit(7))

    # Days without visits have no row, but count as 0 in all sums.
    sums = [F.sum(F.when(weekday(F.col("date_id")) == d, F.col("visitors")).otherwise(0)) for d in range(7)]
    learned = counts.where(F.col("date_id") < start).groupBy("scenery_id").agg(
        F.transform(F.array(*sums), lambda s: s / weeks).alias("means"), F.sum(F.col("visitors") * F.col("visitors")).alias("squares")
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    learned = learned.withColumn("mean", total(F.col("means")) / 7)
    squared = total(F.transform("means", lambda m: m * m))
    chance = (F.col("squares") - weeks * squared) / (7 * (weeks - 1)) / weeks  # variance of a weekday's mean by chance
    between = total(F.transform("means", lambda m: (m - F.col("mean")) * (m - F.col("mean")))) / 6
    learned = learned.withColumn("rhythm", F.when(between > 0, F.greatest(1 - chance / between, F.lit(0.0))).otherwise(0.0))

    ahead = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("date_id")
    expected = learned.select("scenery_id", "means", "mean", "rhythm", ahead)
    forecast = F.col("mean") + F.col("rhythm") * (F.get("means", weekday(F.col("date_id"))) - F.col("mean"))
    return expected.join(counts, ["scenery_id", "date_id"], "left").select(
        "scenery_id", "date_id", F.coalesce("visitors", F.lit(0)).alias("visitors"), F.greatest(forecast, F.lit(0.0)).alias("forecast")
    )
