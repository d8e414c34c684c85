"""Residency statistics over ``(tdid, city, times)``: how often a device was seen in each city.

``times`` arrives as text and is parsed once, strictly (``'07'`` is 7, anything
non-numeric fails the job), so that numeric comparisons never rank ``'9'``
above ``'10'``.

The *top rows* of a device are its distinct cities at its largest ``times``.
They are built with two partially aggregated steps - a ``collect_set`` of
cities per (device, times), then a ``max`` over ``(times, cities)`` structs per
device - so no device's rows are ever gathered whole, and the per-device set is
bounded by the city vocabulary rather than by the device's row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import visit_days
from wayfarer.functions.sketches import approx_distinct
from wayfarer.functions.text import strict_int


def parse_times(residency: DataFrame) -> DataFrame:
    """``tdid, city, times int`` with ``times`` parsed strictly."""
    return residency.select("tdid", "city", strict_int("times", "residency times").alias("times"))


def usable_rows(residency: DataFrame) -> DataFrame:
    """Parsed rows with non-NULL device, city and times."""
    return parse_times(residency).where(
        F.col("tdid").isNotNull() & F.col("city").isNotNull() & F.col("times").isNotNull()
    )


def _device_count(rsd: float | None):
    return F.count_distinct("tdid") if rsd is None else approx_distinct("tdid", rsd)


def device_count(df: DataFrame, rsd: float | None = None) -> DataFrame:
    """One row: distinct non-NULL devices (``cnt``), exact or a HyperLogLog sketch estimate."""
    return df.agg(_device_count(rsd).cast("bigint").alias("cnt"))


def city_devices(residency: DataFrame, rsd: float | None = None, count_col: str = "cnt") -> DataFrame:
    """Distinct devices per city (NULL city is its own group), whatever ``times`` says."""
    return residency.groupBy("city").agg(_device_count(rsd).cast("bigint").alias(count_col))


def city_ranking(residency: DataFrame) -> DataFrame:
    """:func:`city_devices` as ``tdid_cnt``, largest first, then city ascending with NULL last."""
    counts = city_devices(residency, count_col="tdid_cnt")
    return counts.orderBy(F.desc("tdid_cnt"), F.asc_nulls_last("city"))


def city_count_histogram(residency: DataFrame) -> DataFrame:
    """Devices by their number of distinct non-NULL cities (``cnt``; 0 when all are NULL)."""
    per_device = residency.groupBy("tdid").agg(F.count_distinct("city").alias("cnt"))
    return per_device.groupBy("cnt").agg(F.count(F.lit(1)).alias("tdid_cnt")).select(
        F.col("cnt").cast("bigint"), F.col("tdid_cnt").cast("bigint")
    )


def times_histogram(residency: DataFrame) -> DataFrame:
    """Distinct devices per integer ``times`` (NULL its own group), largest count first."""
    parsed = parse_times(residency)
    counts = parsed.groupBy("times").agg(F.count_distinct("tdid").cast("bigint").alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_last("times"))


def tied_device_count(residency: DataFrame) -> DataFrame:
    """One row: devices with two or more distinct cities at one ``times`` value.

    Two distinct cities exist exactly when the smallest and largest differ, so
    one partially aggregated ``min``/``max`` per (device, times) does the work.
    """
    groups = usable_rows(residency).groupBy("tdid", "times").agg(F.min("city").alias("lo"), F.max("city").alias("hi"))
    tied = groups.where(F.col("lo") < F.col("hi")).select("tdid")
    return tied.agg(F.count_distinct("tdid").cast("bigint").alias("cnt"))


def top_sets(residency: DataFrame) -> DataFrame:
    """One row per device: ``times`` (its largest) and ``cities`` (its sorted distinct cities there)."""
    per_times = usable_rows(residency).groupBy("tdid", "times").agg(F.collect_set("city").alias("cities"))
    best = per_times.groupBy("tdid").agg(F.max(F.struct("times", "cities")).alias("top"))
    return best.select("tdid", F.col("top.times").alias("times"), F.array_sort("top.cities").alias("cities"))


def top_cities(residency: DataFrame) -> DataFrame:
    """The top rows: one ``(tdid, times, city)`` per city a device has at its largest ``times``."""
    return top_sets(residency).select("tdid", "times", F.explode("cities").alias("city"))


def sets_of_tops(tops: DataFrame) -> DataFrame:
    """Per device of stored top rows: ``times`` and its sorted set of top ``cities``."""
    return tops.groupBy("tdid", "times").agg(F.array_sort(F.collect_set("city")).alias("cities"))


def top_city_distribution(residency: DataFrame, city_col: str = "city", times_col: str = "times") -> DataFrame:
    """Devices per (sorted, comma-joined top city set, top times)."""
    counts = top_sets(residency).groupBy("cities", "times").agg(F.count(F.lit(1)).cast("bigint").alias("tdid_cnt"))
    return _joined_text(counts, city_col, times_col)


def exact_combination_devices(residency: DataFrame) -> DataFrame:
    """Exact devices per (top city set, top times), single cities included; columns ``cities, time, tdid_cnt``."""
    return top_city_distribution(residency, city_col="cities", times_col="time")


def approx_combination_devices(residency: DataFrame, rsd: float | None = 0.01) -> DataFrame:
    """As :func:`exact_combination_devices`, with a HyperLogLog sketch estimate of devices per
    combination (``rsd=None`` counts exactly)."""
    return _combination_counts(top_sets(residency), rsd)


def approx_combination_devices_of_tops(tops: DataFrame, rsd: float | None = 0.01) -> DataFrame:
    """:func:`approx_combination_devices` over stored top rows."""
    return _combination_counts(sets_of_tops(tops), rsd)


def _combination_counts(sets: DataFrame, rsd: float | None) -> DataFrame:
    return _joined_text(sets.groupBy("cities", "times").agg(_device_count(rsd).cast("bigint").alias("tdid_cnt")), "cities", "time")


def _joined_text(counts: DataFrame, city_col: str, times_col: str) -> DataFrame:
    """City sets as text. Only the result is joined, as a city's name may have a comma itself."""
    return counts.select(F.array_join("cities", ",").alias(city_col), F.col("times").alias(times_col), "tdid_cnt")


def shared_city_devices(residency: DataFrame) -> DataFrame:
    """One row: devices with a top row in a city that has more than one top row.

    The per-city counts are one row per city, a small table that adaptive
    execution broadcasts for the semi join.
    """
    return shared_city_devices_of_tops(top_cities(residency))


def shared_city_devices_of_tops(tops: DataFrame) -> DataFrame:
    """:func:`shared_city_devices` over stored top rows."""
    shared = tops.groupBy("city").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select("city")
    devices = tops.join(shared, "city", "left_semi")
    return devices.agg(F.count_distinct("tdid").cast("bigint").alias("cnt"))


def city_times_devices(residency: DataFrame) -> DataFrame:
    """Devices per top (city, times), where more than one.

    A device has one top ``times`` and each of its top cities once, so a row
    count per (city, times) is its distinct device count.
    """
    return city_times_devices_of_tops(top_cities(residency))


def city_times_devices_of_tops(tops: DataFrame) -> DataFrame:
    """:func:`city_times_devices` over stored top rows."""
    counts = tops.groupBy("city", "times").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    return counts.where(F.col("cnt") > 1)


def approx_cities_by_times(residency: DataFrame, rsd: float | None = 0.03, cap: int = 1000) -> DataFrame:
    """Per top ``times``: the first ``cap`` distinct top cities in code-point order, and an estimated device count.

    One aggregation does both: the city set is merged partially on the map side
    and is bounded by the city vocabulary, the device sketch has a fixed size.
    ``rsd=None`` counts devices exactly.
    """
    return approx_cities_by_times_of_tops(top_cities(residency), rsd, cap)


def approx_cities_by_times_of_tops(tops: DataFrame, rsd: float | None = 0.03, cap: int = 1000) -> DataFrame:
    """:func:`approx_cities_by_times` over stored top rows."""
    return tops.groupBy("times").agg(
        F.array_join(F.slice(F.array_sort(F.collect_set("city")), 1, cap), ",").alias("cities"),
        _device_count(rsd).cast("bigint").alias("tdid_cnt"),
    ).select("cities", "times", "tdid_cnt")


def top_city_ranking(residency: DataFrame) -> DataFrame:
    """Cities by the devices that have them among their top cities, largest first, then city."""
    counts = top_cities(residency).groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("tdid_cnt"))
    return counts.orderBy(F.desc("tdid_cnt"), F.asc("city"))


def concat_by_key(df: DataFrame, key: str = "tdid", value: str = "city", sep: str = ",", out_col: str = "cities") -> DataFrame:
    """Per key, its non-NULL values with repeats, sorted by code point and joined (``''`` when none).

    Repeats are counted per (key, value) first, so a key with a huge number of
    rows is reduced to one entry per distinct value before anything is gathered.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    gathered = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("__n").alias("n"))))).alias("__bag")
    )
    expanded = F.flatten(F.transform("__bag", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return gathered.select(key, F.array_join(expanded, sep).alias(out_col))


def yearly_residency(sightings: list[DataFrame], year: int) -> DataFrame:
    """Residency rows of a year: for each device and city, the number of distinct UTC days seen there, as decimal text.

    ``sightings`` have ``tdid``, ``city`` and ``sentTime``; rows without city do not count. Days are made distinct before
    they are counted for each device and city, so a very active device takes many tasks.
    """
    days = [s.where("city IS NOT NULL").select("tdid", "city", F.explode(visit_days("sentTime")).alias("day")) for s in sightings]
    seen = reduce(DataFrame.unionByName, days).where(F.year("day") == year).dropDuplicates()
    return seen.groupBy("tdid", "city").agg(F.count("*").cast("string").alias("times"))
