"""Where devices came from: arrival hubs of visits, journeys between hubs, and impossible travel.

A *placing* is one instant at which a device was seen somewhere. No step gathers a device's whole history,
which may be a large share of all sightings: rows are grouped by device and UTC day, and what the next day needs
of the one before is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.calendar import MILLIS_PER_DAY, instant_day, visit_days
from wayfarer.operators.travel import AIRPORT, RAILWAY

#: Mean radius of the earth in kilometres.
EARTH_KM = 6371.0
#: A jump is farther than this, and faster than this.
JUMP_KM, JUMP_KM_PER_HOUR = 100.0, 1000.0


def hub_placings(airports: DataFrame, stations: DataFrame, *columns: str) -> DataFrame:
    """One row for each non-NULL instant ``t`` of both sighting tables, with ``tdid``, ``travel_type``, ``id`` and ``columns``."""
    kinds = [
        rows.select("tdid", F.lit(kind).alias("travel_type"), "id", *columns, F.explode("sentTime").alias("t"))
        for rows, kind in ((airports, AIRPORT), (stations, RAILWAY))
    ]
    return kinds[0].unionByName(kinds[1]).where("t IS NOT NULL")


def arrival_hubs(visits: DataFrame, placings: DataFrame) -> DataFrame:
    """For each distinct dated visit, the hub of the device's latest placing before the end of that UTC day.

    Of placings at one instant the smallest ``travel_type`` counts, then the smallest ``id``. Both sides are reduced to one
    row for each device and day before they are put in order, so no device has more rows there than there are days.
    """
    dated = visits.where("date_id IS NOT NULL").select("tdid", "scenery_id", "date_id").dropDuplicates()
    latest = F.max(F.struct("t", (-F.col("travel_type")).alias("kind"), (-F.col("id").cast("long")).alias("hub")))
    seen = placings.groupBy("tdid", instant_day("t").alias("date_id")).agg(latest.alias("last"))
    days = seen.unionByName(dated.select("tdid", "date_id").dropDuplicates(), allowMissingColumns=True)
    days = days.groupBy("tdid", "date_id").agg(F.max("last").alias("last"))
    so_far = Window.partitionBy("tdid").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    known = days.withColumn("last", F.last("last", ignorenulls=True).over(so_far))
    return dated.join(known, ["tdid", "date_id"], "left").select(
        "tdid", "scenery_id", "date_id", (-F.col("last.kind")).cast("int").alias("travel_type"),
        (-F.col("last.hub")).cast("int").alias("id"), instant_day("last.t").alias("arrival_date"),
    )


def with_previous(placings: DataFrame, *place: str) -> DataFrame:
    """Distinct placings (``tdid``, ``t``, ``place``) with the device's ``previous`` one, in the order of ``t`` and ``place``.

    ``previous`` is found for neighbours up to 24 hours apart; it is NULL if none was that near, and may be NULL or not if
    it was up to 48 hours before.
    """
    rows = placings.select("tdid", "t", *place).dropDuplicates()
    rows = rows.withColumn("day", F.floor(F.col("t") / MILLIS_PER_DAY)).withColumn("own", F.struct("t", *place))
    last = rows.groupBy("tdid", "day").agg(F.max("own").alias("day_before")).withColumn("day", F.col("day") + 1)
    inside = Window.partitionBy("tdid", "day").orderBy("t", *place)
    found = rows.withColumn("before", F.lag("own").over(inside)).join(last, ["tdid", "day"], "left")
    return found.select("tdid", "t", *place, F.coalesce("before", "day_before").alias("previous"))


def hub_journey_flows(placings: DataFrame, max_hours: int = 24) -> DataFrame:
    """Journeys between each pair of different hubs, and the devices that made them.

    A journey leads from a placing to the device's next one, at most ``max_hours`` (24 or less) later.
    """
    if max_hours > 24:
        raise ValueError("neighbours are found within 24 hours only")
    moves = with_previous(placings, "travel_type", "id").where(F.col("t") - F.col("previous.t") <= max_hours * 3_600_000)
    moves = moves.where((F.col("travel_type") != F.col("previous.travel_type")) | (F.col("id") != F.col("previous.id")))
    made = moves.groupBy(
        F.col("previous.travel_type").alias("from_type"), F.col("previous.id").alias("from_id"),
        F.col("travel_type").alias("to_type"), F.col("id").alias("to_id"), "tdid",
    ).agg(F.count("*").alias("n"))  # first for each device, so that a busy pair of hubs takes many tasks
    return made.groupBy("from_type", "from_id", "to_type", "to_id").agg(F.sum("n").alias("journeys"), F.count("*").alias("devices"))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def implausible_devices(placings: DataFrame) -> DataFrame:
    """Devices with neighbouring placings (``lat``, ``lng``) that nobody can travel between, their number and the longest distance.

    Placings without valid coordinates are left out. The longest way on earth takes 20 hours at the limit, so neighbours a
    day apart are always possible.
    """
    valid = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"  # false for NaN, which is above all numbers
    moves = with_previous(placings.where(valid), "lat", "lng").where("previous IS NOT NULL")
    km = distance_km(F.col("previous.lat"), F.col("previous.lng"), F.col("lat"), F.col("lng"))
    hours = (F.col("t") - F.col("previous.t")) / 3_600_000
    jumps = moves.withColumn("km", km).where((F.col("km") > JUMP_KM) & (F.col("km") > JUMP_KM_PER_HOUR * hours))
    return jumps.groupBy("tdid").agg(F.count("*").alias("jumps"), F.max("km").alias("max_km"))


def visitor_trips(visits: DataFrame, airports: DataFrame, stations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Trips of attraction visitors: longest runs of consecutive UTC days on which a device was seen, with a visit at least.

    ``visit_days``, ``airport_days``, ``station_days`` and ``hotel_days`` count the days of each kind; ``route`` lists the
    attractions in the order of their first day, then number. Runs are formed from one row for each device and day.
    """
    kinds = ("visit", "airport", "station", "hotel")
    days = visits.where("date_id IS NOT NULL").select("tdid", "scenery_id", "date_id")
    dated = days.dropDuplicates()
    sources = [days.select("tdid", "date_id")]
    for rows in (airports, stations, hotels):
        sources.append(rows.select("tdid", F.explode(visit_days("sentTime")).alias("date_id")))
    tagged = [rows.select("tdid", "date_id", *[F.lit(k == kind).alias(k) for k in kinds]) for rows, kind in zip(sources, kinds)]
    active = tagged[0].union(tagged[1]).union(tagged[2]).union(tagged[3]).groupBy("tdid", "date_id").agg(*[F.bool_or(k).alias(k) for k in kinds])
    # Consecutive days keep the same distance from their number in the device's order.
    number = F.row_number().over(Window.partitionBy("tdid").orderBy("date_id"))
    runs = active.withColumn("run", F.date_sub("date_id", number))
    # Each visit day carries its whole trip, so visits are joined to their days only, and runs are formed once.
    trip = {"start_date": F.min("date_id"), "end_date": F.max("date_id")} | {f"{k}_days": F.count_if(k) for k in kinds}
    in_run = Window.partitionBy("tdid", "run")
    visited = runs.withColumns({name: value.over(in_run) for name, value in trip.items()}).where("visit").select("tdid", "date_id", *trip)
    stops = dated.join(visited, ["tdid", "date_id"]).groupBy("tdid", *trip, "scenery_id").agg(F.min("date_id").alias("first"))
    ordered = F.array_sort(F.collect_list(F.struct("first", "scenery_id")))  # no more than there are attractions
    return stops.groupBy("tdid", *trip).agg(F.array_join(F.transform(ordered, lambda s: s["scenery_id"].cast("string")), ",").alias("route"))
