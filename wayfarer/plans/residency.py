"""Residency jobs: device counts, city rankings, top cities, tied and top city combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import combinations, overlap, residency as ops
from wayfarer.plans.tables import AIRPORT_SIGHTINGS, HOTEL_SIGHTINGS, RESIDENCY, STATION_SIGHTINGS, sighting_instants_sql, table
from wayfarer.session import new_work_dir
from wayfarer.sources.files import table_path
from wayfarer.sources.writers import replace_output, write_delimited, write_parquet

#: Residency rows with times as an integer.
_PARSED = "SELECT tdid, city, CAST(times AS INTEGER) AS times FROM residency"
#: Rows usable for ties and top cities: device, city and times all present.
_USABLE = f"SELECT * FROM ({_PARSED}) WHERE tdid IS NOT NULL AND city IS NOT NULL AND times IS NOT NULL"
#: Distinct top rows: each device's cities at its largest times.
TOP_ROWS_SQL = f"""
SELECT DISTINCT u.tdid, u.times, u.city
FROM ({_USABLE}) u
JOIN (SELECT tdid, max(times) AS m FROM ({_USABLE}) GROUP BY tdid) x ON x.tdid = u.tdid AND u.times = x.m
"""
#: Per device: top times and its sorted, comma-joined top city set.
_TOP_SETS = f"""
SELECT tdid, times, string_agg(city, ',' ORDER BY city) AS cities FROM ({TOP_ROWS_SQL}) GROUP BY tdid, times
"""
#: Tie groups as sorted lists with repeats.
_TIE_LISTS = f"""
SELECT tdid, times, list(city ORDER BY city) AS items, count(*) AS n
FROM ({_USABLE}) GROUP BY tdid, times HAVING count(*) >= 2
"""

DEVICE_COUNT_SQL = "SELECT CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM residency"
CITY_COUNT_HISTOGRAM_SQL = """
SELECT CAST(cnt AS BIGINT) AS cnt, CAST(count(*) AS BIGINT) AS tdid_cnt
FROM (SELECT tdid, count(DISTINCT city) AS cnt FROM residency GROUP BY tdid) GROUP BY cnt
"""
CITY_DEVICES_SQL = "SELECT city, CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM residency GROUP BY city"
CITY_RANKING_SQL = "SELECT city, CAST(count(DISTINCT tdid) AS BIGINT) AS tdid_cnt FROM residency GROUP BY city"
TIMES_HISTOGRAM_SQL = f"SELECT times, CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM ({_PARSED}) GROUP BY times"
TIED_DEVICE_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT tdid) AS BIGINT) AS cnt
FROM (SELECT tdid, times FROM ({_USABLE}) GROUP BY tdid, times HAVING count(DISTINCT city) >= 2)
"""
TIE_COMBINATIONS_SQL = f"""
SELECT array_to_string(items, ',') AS cities, times, CAST(count(*) AS BIGINT) AS tdid_cnt
FROM ({_TIE_LISTS}) GROUP BY items, times
"""
TIE_SUBSET_SUPPORT_SQL = f"""
WITH lists AS (SELECT items, times, n, count(*) AS devices FROM ({_TIE_LISTS}) GROUP BY items, times, n),
masks AS (SELECT items, times, devices, n, unnest(range(1, CAST(pow(2, n) AS BIGINT))) AS mask FROM lists)
SELECT array_to_string(list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1), ',') AS cities, times,
       CAST(sum(devices) AS BIGINT) AS tdid_cnt
FROM masks GROUP BY 1, 2
"""
TOP_CITIES_SQL = TOP_ROWS_SQL
TOP_CITY_DISTRIBUTION_SQL = f"""
SELECT cities AS city, times, CAST(count(*) AS BIGINT) AS tdid_cnt FROM ({_TOP_SETS}) GROUP BY cities, times
"""
EXACT_COMBINATION_DEVICES_SQL = f"""
SELECT cities, times AS time, CAST(count(*) AS BIGINT) AS tdid_cnt FROM ({_TOP_SETS}) GROUP BY cities, times
"""
SHARED_CITY_DEVICES_SQL = f"""
WITH tops AS ({TOP_ROWS_SQL})
SELECT CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM tops
WHERE city IN (SELECT city FROM tops GROUP BY city HAVING count(*) > 1)
"""
CITY_TIMES_DEVICES_SQL = f"""
SELECT city, times, CAST(count(DISTINCT tdid) AS BIGINT) AS cnt FROM ({TOP_ROWS_SQL})
GROUP BY city, times HAVING count(DISTINCT tdid) > 1
"""
TOP_CITY_RANKING_SQL = f"""
SELECT city, CAST(count(DISTINCT tdid) AS BIGINT) AS tdid_cnt FROM ({TOP_ROWS_SQL}) GROUP BY city
"""
CONCAT_BY_KEY_SQL = """
SELECT tdid, coalesce(string_agg(city, ',' ORDER BY city) FILTER (WHERE city IS NOT NULL), '') AS cities
FROM residency GROUP BY tdid
"""
#: Exact counterparts of the estimated counts, for accuracy checks.
APPROX_DEVICE_COUNT_EXACT_SQL = DEVICE_COUNT_SQL
APPROX_CITY_DEVICES_EXACT_SQL = CITY_DEVICES_SQL
APPROX_COMBINATION_DEVICES_EXACT_SQL = EXACT_COMBINATION_DEVICES_SQL
APPROX_CITIES_BY_TIMES_EXACT_SQL = f"""
SELECT array_to_string(list_slice(list(DISTINCT city ORDER BY city), 1, 1000), ',') AS cities, times,
       CAST(count(DISTINCT tdid) AS BIGINT) AS tdid_cnt
FROM ({TOP_ROWS_SQL}) GROUP BY times
"""


def _residency(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, RESIDENCY)


def device_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct devices in the residency table."""
    return ops.device_count(_residency(spark, folder))


def approx_device_count(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct devices (HLL sketch at ``rsd``), for billions of devices."""
    return ops.device_count(_residency(spark, folder), rsd)


def city_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Devices by how many distinct cities they were resident in."""
    return ops.city_count_histogram(_residency(spark, folder))


def city_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct resident devices per city."""
    return ops.city_devices(_residency(spark, folder))


def approx_city_devices(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct resident devices per city (HLL sketch at ``rsd``)."""
    return ops.city_devices(_residency(spark, folder), rsd)


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked by distinct resident devices, largest first."""
    return ops.city_ranking(_residency(spark, folder))


def times_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per residency frequency value, largest count first."""
    return ops.times_histogram(_residency(spark, folder))


def tied_device_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of devices with two or more distinct cities at one frequency value."""
    return ops.tied_device_count(_residency(spark, folder))


def tie_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per exact tied city list and frequency value."""
    return combinations.tie_combinations(_residency(spark, folder))


def tie_subset_support(spark: SparkSession, folder: str) -> DataFrame:
    """Support of every sub-list of tied cities per frequency value."""
    return combinations.tie_subset_support(_residency(spark, folder))


def tie_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of tie groups sharing a city at one frequency value: cores and larger members."""
    return overlap.tie_overlap_groups(_residency(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's cities at its highest frequency value, ties kept."""
    return ops.top_cities(_residency(spark, folder))


def top_city_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per combination of top cities and top frequency value."""
    return ops.top_city_distribution(_residency(spark, folder))


def shared_city_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose top city is shared with at least one other top row."""
    return ops.shared_city_devices(_residency(spark, folder))


def city_times_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per top city and frequency value, where more than one."""
    return ops.city_times_devices(_residency(spark, folder))


def exact_combination_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact devices per set of top cities and top frequency value, single cities included."""
    return ops.exact_combination_devices(_residency(spark, folder))


def approx_combination_devices(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated devices per set of top cities and top frequency value (HLL sketch at ``rsd``)."""
    return ops.approx_combination_devices(_residency(spark, folder), rsd)


def approx_cities_by_times(spark: SparkSession, folder: str, rsd: float = 0.03, cap: int = 1000) -> DataFrame:
    """Per top frequency value: its first ``cap`` cities and an estimated device count."""
    return ops.approx_cities_by_times(_residency(spark, folder), rsd, cap)


def top_city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked by the devices that have them among their top cities."""
    return ops.top_city_ranking(_residency(spark, folder))


def concat_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's residency cities, repeats kept, sorted and joined into one text value."""
    return ops.concat_by_key(_residency(spark, folder))


def run_tie_combinations(spark: SparkSession, residency: DataFrame, output: str, sep: str = ";") -> DataFrame:
    """Write cities, times and device count as headerless delimited text."""
    result = combinations.tie_combinations(residency)
    write_delimited(result, output, sep=sep)
    return result


def run_top_cities(spark: SparkSession, residency: DataFrame, output: str) -> DataFrame:
    """Write the top rows as Parquet for the statistics that build on them."""
    result = ops.top_cities(residency)
    write_parquet(result, output)
    return result


#: Statistics that are stored as Parquet tables, by output sub-folder.
PARQUET_REPORTS = {
    "top_city_distribution": ops.top_city_distribution,
    "city_times_devices": ops.city_times_devices,
    "approx_combination_devices": ops.approx_combination_devices,
    "approx_cities_by_times": ops.approx_cities_by_times,
}


#: Statistics computed from stored top rows, by output sub-folder.
TOP_ROW_REPORTS = {
    "shared_city_devices": ops.shared_city_devices_of_tops,
    "city_times_devices": ops.city_times_devices_of_tops,
    "approx_combination_devices": ops.approx_combination_devices_of_tops,
    "approx_cities_by_times": ops.approx_cities_by_times_of_tops,
}


def run_top_row_statistics(spark: SparkSession, top_rows_path: str, output: str) -> dict[str, DataFrame]:
    """Read top rows stored by :func:`run_top_cities` and write their statistics as Parquet."""
    tops = spark.read.parquet(top_rows_path)
    results = {name: op(tops) for name, op in TOP_ROW_REPORTS.items()}
    for name, df in results.items():
        replace_output(df, f"{output}/{name}")
    return results


def run_parquet_reports(spark: SparkSession, residency: DataFrame, output: str, names=tuple(PARQUET_REPORTS)) -> dict[str, DataFrame]:
    """Write the chosen residency statistics as Parquet, each replacing its earlier output."""
    results = {name: PARQUET_REPORTS[name](residency) for name in names}
    for name, df in results.items():
        replace_output(df, f"{output}/{name}")
    return results


_SOURCES = (AIRPORT_SIGHTINGS, STATION_SIGHTINGS, HOTEL_SIGHTINGS)
_CITY_INSTANTS_SQL = " UNION ALL ".join(f"({sighting_instants_sql(name, 'tdid, city')})" for name in _SOURCES)
#: Distinct days of 2024 on which each device was seen in each city.
YEARLY_RESIDENCY_BUILD_SQL = f"""
SELECT tdid, city, CAST(count(DISTINCT CAST(epoch_ms(t) AS DATE)) AS VARCHAR) AS times
FROM ({_CITY_INSTANTS_SQL}) WHERE city IS NOT NULL AND year(epoch_ms(t)) = 2024 GROUP BY tdid, city
"""


def yearly_residency_build(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Build a year's residency table from device sightings, store it as the residency jobs read it, and return it."""
    target = new_work_dir(spark, "yearly-residency")
    ops.yearly_residency([table(spark, folder, name) for name in _SOURCES], year).write.parquet(table_path(target, RESIDENCY))
    return table(spark, target, RESIDENCY).select("tdid", "city", "times")
