"""Audience checks: reach of audited points of interest and overlap of geofence device lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.calendar import month_id, visit_days

#: Blocks that fence names are dealt into to make their pairs.
NAME_BLOCKS = 32


def union_sightings(*sightings: DataFrame, columns=("tdid", "poiid")) -> DataFrame:
    """Stack sighting tables on the given columns (by name)."""
    cols = list(columns)
    out = sightings[0].select(*cols)
    for more in sightings[1:]:
        out = out.unionByName(more.select(*cols))
    return out


def filter_pois(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep rows whose ``poiid`` is listed in ``targets`` (a semi join on exact ``poiid``)."""
    return df.join(targets.select("poiid").dropDuplicates(), "poiid", "left_semi")


def filter_poi_scenery_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep rows whose (poiid, scenery_id) is a listed pair."""
    return df.join(pairs.select("poiid", "scenery_id").dropDuplicates(), ["poiid", "scenery_id"], "left_semi")


def poi_devices(sightings: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct devices per listed POI, in the cohort or not; unseen POIs give no row."""
    seen = filter_pois(sightings.select("tdid", "poiid"), targets)
    return seen.groupBy("poiid").agg(F.count_distinct("tdid").cast("bigint").alias("cnt"))


def scenery_poi_matches(sightings: DataFrame, cohort: DataFrame, targets: DataFrame) -> DataFrame:
    """Per attraction, cohort devices also seen at a POI paired with that attraction.

    Sightings are cut to audited POIs first (the pair list is tiny), then
    turned into distinct (device, attraction) candidates and matched against
    the cohort with one semi join.
    """
    pairs = targets.select("poiid", "scenery_id").dropDuplicates()
    candidates = filter_pois(sightings.select("tdid", "poiid"), pairs).join(pairs, "poiid").select("tdid", "scenery_id").dropDuplicates()
    matched = candidates.join(cohort.select("tdid", "scenery_id"), ["tdid", "scenery_id"], "left_semi")
    return matched.groupBy("scenery_id").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def poi_reach_by_month(sightings: DataFrame, targets: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices per listed POI and month of its sighting instants."""
    seen = filter_pois(sightings.select("tdid", "poiid", "sentTime"), targets)
    months = seen.select(
        "tdid", "poiid", F.explode(F.array_distinct(F.transform(visit_days("sentTime", tz), lambda d: month_id(d)))).alias("month_id")
    )
    return months.groupBy("poiid", "month_id").agg(F.count_distinct("tdid").cast("bigint").alias("devices"))


def _fence_lines(fences: DataFrame) -> DataFrame:
    return fences.where(F.length("line") > 0).select("fence", "line").dropDuplicates()


def fence_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: distinct lines of each list and lines common to both (whole-string comparison)."""
    tagged = a.select("line", F.lit(True).alias("in_a"), F.lit(False).alias("in_b")).unionByName(
        b.select("line", F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    ).where(F.length("line") > 0)
    per_line = tagged.groupBy("line").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    return per_line.agg(
        F.count_if("in_a").cast("bigint").alias("a_cnt"),
        F.count_if("in_b").cast("bigint").alias("b_cnt"),
        F.count_if(F.col("in_a") & F.col("in_b")).cast("bigint").alias("overlap_cnt"),
    )


def monthly_fence_overlap(fences: DataFrame, a_prefix: str = "map-", b_prefix: str = "drawn-") -> DataFrame:
    """Per month M with both ``<a_prefix>M`` and ``<b_prefix>M`` fences: sizes and overlap.

    All months are computed in one pass: lines are tagged by fence kind,
    reduced per (month, line), then counted per month.
    """
    kind = F.when(F.col("fence").startswith(a_prefix), "a").when(F.col("fence").startswith(b_prefix), "b")
    month = F.when(kind == "a", F.substr("fence", F.lit(len(a_prefix) + 1))).when(
        kind == "b", F.substr("fence", F.lit(len(b_prefix) + 1))
    )
    rows = fences.select(month.alias("month"), kind.alias("kind"), "line").where(F.col("kind").isNotNull())
    present = rows.groupBy("month").agg(
        F.bool_or(F.col("kind") == "a").alias("has_a"), F.bool_or(F.col("kind") == "b").alias("has_b")
    ).where("has_a AND has_b")
    per_line = (
        rows.where(F.length("line") > 0)
        .groupBy("month", "line")
        .agg(F.bool_or(F.col("kind") == "a").alias("in_a"), F.bool_or(F.col("kind") == "b").alias("in_b"))
    )
    counts = per_line.groupBy("month").agg(
        F.count_if("in_a").cast("bigint").alias("a_cnt"),
        F.count_if("in_b").cast("bigint").alias("b_cnt"),
        F.count_if(F.col("in_a") & F.col("in_b")).cast("bigint").alias("overlap_cnt"),
    )
    return present.select("month").join(counts, "month", "left").select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("a_cnt", "b_cnt", "overlap_cnt")],
    )


def fence_overlap_matrix(fences: DataFrame) -> DataFrame:
    """Sizes and overlap for every pair of distinct fence names ``fence_a < fence_b``.

    Lines are reduced to their *membership signature* (the sorted fences that
    contain them) and counted per signature, so fence pairs are generated once
    per distinct signature rather than per line. All fence pairs, including
    those with no common line, are made from blocks of names: each pair of
    names meets in the pair of their blocks, so many tasks share the work.
    """
    lines = _fence_lines(fences)
    sizes = lines.groupBy("fence").agg(F.count(F.lit(1)).alias("cnt"))
    signatures = lines.groupBy("line").agg(F.array_sort(F.collect_list("fence")).alias("sig"))
    by_sig = signatures.groupBy("sig").agg(F.count(F.lit(1)).alias("lines")).where(F.size("sig") > 1)
    pair_hits = (
        by_sig.select(F.explode(_ordered_pairs(F.col("sig"))).alias("p"), "lines")
        .groupBy(F.col("p.a").alias("fence_a"), F.col("p.b").alias("fence_b"))
        .agg(F.sum("lines").alias("overlap_cnt"))
    )
    names = fences.select("fence", F.pmod(F.xxhash64("fence"), F.lit(NAME_BLOCKS)).alias("own")).dropDuplicates()
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(NAME_BLOCKS - 1).cast("long")))
    first = names.select(F.col("fence").alias("fence_a"), F.col("own").alias("block_a"), every_block.alias("block_b"))
    second = names.select(F.col("fence").alias("fence_b"), every_block.alias("block_a"), F.col("own").alias("block_b"))
    all_pairs = first.join(second, ["block_a", "block_b"]).where("fence_a < fence_b").select("fence_a", "fence_b")
    size_a = sizes.select(F.col("fence").alias("fence_a"), F.col("cnt").alias("a_cnt"))
    size_b = sizes.select(F.col("fence").alias("fence_b"), F.col("cnt").alias("b_cnt"))
    return (
        all_pairs.join(size_a, "fence_a", "left")
        .join(size_b, "fence_b", "left")
        .join(pair_hits, ["fence_a", "fence_b"], "left")
        .select(
            "fence_a",
            "fence_b",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("a_cnt", "b_cnt", "overlap_cnt")],
        )
    )


def _ordered_pairs(names):
    """All pairs ``(a, b)`` with ``a`` before ``b`` in a sorted array of distinct names."""
    return F.flatten(
        F.transform(
            names,
            lambda x, i: F.transform(F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        )
    )
