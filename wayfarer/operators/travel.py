"""Daily travel facts: attraction visitors seen at airports and railway stations.

A fact row is (device, attraction, hub, day). Sightings carry an array of
instants; each distinct local day of a sighting gives one row per cohort
attraction of the device.

Plan shape, chosen for very large sighting tables:

1. Days are deduplicated inside each row (``array_distinct`` before ``explode``).
2. Sightings of devices outside the cohort are dropped in the scan, by a bitmap of fixed size.
3. Sighting-days are deduplicated *before* the cohort join, spread by device, hub
   and day, so a device with a huge share of sightings still takes many tasks.
4. The join with the distinct cohort then yields distinct rows without a
   second deduplication of the (larger) joined output. A device that is hot on
   the sighting side is split by adaptive execution's skew-join handling; the
   cohort side is broadcast automatically only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import month_id, visit_days
from wayfarer.functions.key_filter import key_filter, may_match
from wayfarer.operators.joins import hot_keys, skew_join

AIRPORT = 0
RAILWAY = 1

#: Hub attributes copied from a sighting into its facts.
HUB_COLUMNS = ("id", "poiid", "name", "address", "lat", "lng", "province", "city", "district")

#: Output columns of the travel fact table, in file order.
TRAVEL_FACT_COLUMNS = (
    "tdid",
    "scenery_id",
    "travel_type",
    "month_id",
    "id",
    "poiid",
    "name",
    "address",
    "lat",
    "lng",
    "province",
    "city",
    "district",
    "date_id",
)


def filter_has_poi(sightings: DataFrame) -> DataFrame:
    """Drop sightings whose ``poiid`` is NULL or empty."""
    return sightings.where(F.length(F.col("poiid")) > 0)


def explode_visit_days(df: DataFrame, columns, tz: str = "UTC", instants: str = "sentTime") -> DataFrame:
    """``columns`` plus ``date_id``: one row per distinct local day of each row's instants.

    A NULL or empty instant array gives no rows.
    """
    return df.select(*columns, F.explode(visit_days(instants, tz)).alias("date_id"))


def sighting_days(sightings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (tdid, hub columns..., date_id) of hub sightings."""
    return explode_visit_days(sightings, ("tdid", *HUB_COLUMNS), tz).dropDuplicates()


def of_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """The rows of ``df`` whose device is in the cohort, by a bitmap that the scan applies before anything is shuffled.

    A few other rows may pass; the join with the cohort that follows drops them.
    """
    return may_match(df, [F.col("tdid")], key_filter(cohort.select("tdid")))


def join_cohort(df: DataFrame, cohort: DataFrame, hot_fraction: float | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Pair every row with every cohort attraction of its device (many-to-many, by exact tdid).

    With ``hot_fraction``, devices holding at least that share of ``df`` are
    salted across tasks (see :func:`wayfarer.operators.joins.skew_join`);
    otherwise adaptive execution splits skewed partitions at run time.
    """
    pairs = cohort.select("tdid", "scenery_id")
    if hot_fraction is None:
        return df.join(pairs, "tdid", "inner")
    return skew_join(df, pairs, ["tdid"], hot_fraction, hot=hot)


def project_travel_fact(df: DataFrame, travel_type: int) -> DataFrame:
    """Select the fact columns in file order and tag the travel mode."""
    return df.select(
        "tdid",
        "scenery_id",
        F.lit(travel_type).cast("int").alias("travel_type"),
        month_id("date_id").alias("month_id"),
        *HUB_COLUMNS,
        "date_id",
    )


def travel_facts(
    sightings: DataFrame,
    cohort: DataFrame,
    travel_type: int,
    tz: str = "UTC",
    require_poi: bool = False,
    hot_fraction: float | None = None,
) -> DataFrame:
    """Distinct fact rows for one travel mode.

    ``cohort`` holds (tdid, scenery_id) pairs; repeats are removed here.
    Sightings are not limited to any month: ``month_id`` comes from each day.
    ``hot_fraction`` salts the cohort join for very active devices.
    """
    rows = filter_has_poi(sightings) if require_poi else sightings
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    seen = of_cohort(rows.select("tdid", *HUB_COLUMNS, visit_days("sentTime", tz).alias("days")), pairs)
    days = seen.select("tdid", *HUB_COLUMNS, F.explode("days").alias("date_id"))
    days = days.repartition("tdid", "id", "date_id").dropDuplicates()  # not by device alone, which may be hot
    hot = None if hot_fraction is None else hot_keys(rows.select("tdid"), ["tdid"], hot_fraction)
    return project_travel_fact(join_cohort(days, pairs, hot_fraction, hot), travel_type)


def airport_visits(sightings: DataFrame, cohort: DataFrame, tz: str = "UTC", hot_fraction: float | None = None) -> DataFrame:
    """Airport facts (travel_type 0); sightings with an empty POI id are kept."""
    return travel_facts(sightings, cohort, AIRPORT, tz, hot_fraction=hot_fraction)


def train_visits(sightings: DataFrame, cohort: DataFrame, tz: str = "UTC", hot_fraction: float | None = None) -> DataFrame:
    """Railway facts (travel_type 1); sightings without a POI id are dropped first."""
    return travel_facts(sightings, cohort, RAILWAY, tz, require_poi=True, hot_fraction=hot_fraction)


def dedupe_facts(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates."""
    return df.dropDuplicates()


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Per (month_id, travel_type) of fact rows: rows, distinct devices and distinct attractions.

    The two distinct counts are planned by Spark as one expanded aggregation
    with partial aggregation on both levels.
    """
    return facts.groupBy("month_id", "travel_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.count_distinct("tdid").cast("bigint").alias("devices"),
        F.count_distinct("scenery_id").cast("bigint").alias("attractions"),
    )


def device_days(sightings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (tdid, id, date_id, month_id): the local days each device was seen at each hub."""
    days = explode_visit_days(sightings, ("tdid", "id"), tz).dropDuplicates()
    return days.select("tdid", "id", "date_id", month_id("date_id").alias("month_id"))
