"""Hotel stays: daily hotel facts with coordinates and canonical brands, and hotel choice.

Sightings of devices outside the cohort are dropped first. The brand rule depends only on a row's brand and category, so it runs once
per sighting row, before the row is expanded into days. Coordinates come from
an inner join on ``poiid``: a hotel without a coordinates row drops out, and
one with two rows yields both. Busy hotels make ``poiid`` skewed on the
sighting side; adaptive execution splits those partitions at join time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.brands import star_class, with_normalized_brand
from wayfarer.functions.calendar import instant_day, visit_days
from wayfarer.operators.joins import hot_keys, skew_join
from wayfarer.operators.travel import of_cohort

#: Output columns of the hotel fact table, in file order.
HOTEL_FACT_COLUMNS = (
    "tdid",
    "date_id",
    "scenery_id",
    "poiid",
    "lat",
    "lng",
    "name",
    "brand",
    "price",
    "type_name",
    "province",
    "city",
    "district",
)

#: Text columns whose NULLs are written as empty strings in hotel facts.
BLANKED_COLUMNS = ("name", "brand", "price", "type_name", "province", "city", "district")


def normalize_brands(sightings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (poiid, brand, type_small) with their canonical brand and type."""
    distinct = sightings.select("poiid", "brand", "type_small").dropDuplicates()
    return with_normalized_brand(distinct, dictionary)


def blank_nulls(df: DataFrame, columns=BLANKED_COLUMNS) -> DataFrame:
    """Replace NULL with ``''`` in the given text columns; other text is left verbatim."""
    return df.fillna("", subset=list(columns))


def join_poi_coords(df: DataFrame, coords: DataFrame, hot_fraction: float | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Attach ``lat``/``lng`` by ``poiid`` (inner join; repeated coordinate rows collapse first).

    With ``hot_fraction``, hotels holding at least that share of ``df`` are
    salted across tasks.
    """
    points = coords.select("poiid", "lat", "lng").dropDuplicates()
    if hot_fraction is None:
        return df.join(points, "poiid", "inner")
    return skew_join(df, points, ["poiid"], hot_fraction, hot=hot)


def hotel_stays(
    sightings: DataFrame,
    cohort: DataFrame,
    coords: DataFrame,
    dictionary: DataFrame,
    tz: str = "UTC",
    hot_fraction: float | None = None,
) -> DataFrame:
    """Distinct hotel fact rows: device, day, attraction, hotel, coordinates, canonical brand and tier.

    ``hot_fraction`` salts both joins for very busy hotels and very active devices.
    """
    rows = sightings.select("tdid", "poiid", "name", "brand", "price", "type_small", "province", "city", "district", "sentTime")
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    rows = with_normalized_brand(of_cohort(rows, pairs), dictionary, out_brand="brand", out_type="type_name", texts=sightings)
    days = rows.select(
        "tdid",
        "poiid",
        "name",
        "brand",
        "price",
        "type_name",
        "province",
        "city",
        "district",
        F.explode(visit_days("sentTime", tz)).alias("date_id"),
    )
    days = blank_nulls(days).repartition("tdid", "poiid", "date_id").dropDuplicates()  # not by device alone, which may be hot
    if hot_fraction is None:
        joined = join_poi_coords(days, coords).join(pairs, "tdid", "inner")
    else:
        hot_hotels = hot_keys(sightings.select("poiid"), ["poiid"], hot_fraction)
        hot_devices = hot_keys(sightings.select("tdid"), ["tdid"], hot_fraction)
        located = join_poi_coords(days, coords, hot_fraction, hot_hotels)
        joined = skew_join(located, pairs, ["tdid"], hot_fraction, hot=hot_devices)
    return joined.select(*HOTEL_FACT_COLUMNS)


def pick_by_star_class(candidates: DataFrame, keys, order, brand: str = "brand") -> DataFrame:
    """One row per ``keys`` group: the candidate chosen by the star class named in its brand.

    Candidates are ordered by the ``order`` columns (ascending, NULLs first); the
    ``order`` columns must make the order total. The last candidate of the
    highest class wins when that class is above 0, otherwise the first
    candidate. Both choices are ``max``/``min`` over structs, so they aggregate
    partially on the map side and a large group never gathers in one place.
    """
    keys, order = list(keys), list(order)
    carried = [c for c in candidates.columns if c not in keys and c not in order]
    chosen = candidates.groupBy(*keys).agg(
        F.max(F.struct(star_class(brand).alias("stars"), *order, *carried)).alias("best"),
        F.min(F.struct(*order, *carried)).alias("first"),
    )
    starred = F.col("best.stars") > 0
    fields = order + carried
    return chosen.select(
        *keys, *[F.when(starred, F.col(f"best.{c}")).otherwise(F.col(f"first.{c}")).alias(c) for c in fields]
    )


def pick_hotel(sightings: DataFrame, dictionary: DataFrame, tz: str = "UTC") -> DataFrame:
    """One hotel per device and day, chosen by the star class named in its brand.

    Candidates are the distinct (poiid, brand, type_small) a device was seen at
    on a day, positioned by their earliest instant that day and ordered by
    position, then poiid, brand, type_small; the chosen hotel's brand is then
    normalised.
    """
    instants = sightings.select(
        "tdid", "poiid", "brand", "type_small", F.explode(F.filter("sentTime", lambda x: x.isNotNull())).alias("t")
    )
    candidates = (
        instants.withColumn("date_id", instant_day("t", tz))
        .groupBy("tdid", "date_id", "poiid", "brand", "type_small")
        .agg(F.min("t").alias("position"))
    )
    picked = pick_by_star_class(candidates, ["tdid", "date_id"], ["position", "poiid", "brand", "type_small"])
    normalized = with_normalized_brand(picked, dictionary, out_brand="brand", out_type="type_name", texts=sightings)
    return normalized.select("tdid", "date_id", "poiid", "brand", "type_name")


def choice_tier_share(choices: DataFrame, entries: DataFrame) -> DataFrame:
    """Per attraction and canonical tier (``''`` for none), the devices that chose a hotel of it, and their share of all its guests.

    ``choices`` holds ``scenery_id``, ``tdid`` and ``type_name``. A device that chose several tiers counts in each.
    """
    tiers = entries.select(F.col("tier").alias("type_name"), "tier").dropDuplicates()
    chosen = choices.select("scenery_id", "tdid", "type_name").dropDuplicates().join(tiers, "type_name", "left")
    chosen = chosen.select("scenery_id", "tdid", F.coalesce("tier", F.lit("")).alias("tier")).dropDuplicates()
    guests = chosen.select("scenery_id", "tdid").dropDuplicates().groupBy("scenery_id").agg(F.count("*").alias("guests"))
    devices = chosen.groupBy("scenery_id", "tier").agg(F.count("*").alias("devices"))
    return devices.join(guests, "scenery_id").select("scenery_id", "tier", "devices", "guests", (F.col("devices") / F.col("guests")).alias("share"))


def hotel_coverage_gaps(sightings: DataFrame, coords: DataFrame) -> DataFrame:
    """Hotels sighted but absent from the coordinates export, with their rows and devices.

    Traffic is aggregated per hotel first, so the anti join sees one row per
    hotel rather than every sighting.
    """
    traffic = sightings.groupBy("poiid").agg(
        F.count(F.lit(1)).alias("sighting_rows"), F.count_distinct("tdid").alias("devices")
    )
    known = coords.select("poiid").where(F.col("poiid").isNotNull()).dropDuplicates()
    return traffic.join(known, "poiid", "left_anti").select(
        "poiid", F.col("sighting_rows").cast("bigint"), F.col("devices").cast("bigint")
    )
