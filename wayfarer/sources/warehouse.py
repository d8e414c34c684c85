"""The SQL warehouse: reading a month of visits and appending fact rows over JDBC.

Reads are split across executors by a numeric column when one is given, and
the month's date range is expressed as a DataFrame filter, which Spark's JDBC
source turns into the query's ``WHERE`` clause. Appends run one transaction
per partition; a rerun appends again, as the monthly load is defined to.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wayfarer.functions.calendar import filter_month, month_bounds
from wayfarer.session import FAN_OUT_CONF, session_conf


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings of one warehouse table."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def scan_jdbc(
    spark: SparkSession,
    target: JdbcTarget,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a warehouse table, in parallel slices of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
    for key, value in target.properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def read_month_visits(visits: DataFrame, month: int, date_col: str = "date_id") -> DataFrame:
    """The month's visit rows; the range filter is pushed into the JDBC or Parquet scan."""
    return filter_month(visits, month, date_col)


def scan_month_jdbc(spark: SparkSession, target: JdbcTarget, month: int, date_col: str = "date_id") -> DataFrame:
    """Read one month of a dated warehouse table as one parallel query per day.

    Each partition's ``WHERE`` holds its own day, so the warehouse serves the
    month in as many concurrent slices as it has days, and rows outside the
    month (or with NULL dates) are never transferred.
    """
    first, last = month_bounds(month)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    predicates = [f"{date_col} = DATE '{d.isoformat()}'" for d in days]
    return spark.read.jdbc(target.url, target.table, predicates=predicates, properties=dict(target.properties))


def append_jdbc(df: DataFrame, target: JdbcTarget, num_partitions: int | None = None) -> None:
    """Append rows to a warehouse table; errors propagate and fail the job."""
    writer = df.write.mode("append").format("jdbc").option("url", target.url).option("dbtable", target.table)
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()


def load_table(df: DataFrame, url: str, table: str, options: dict | None = None) -> None:
    """Append rows to the warehouse table ``table`` at ``url`` (a rerun appends again)."""
    append_jdbc(df, JdbcTarget(url, table, dict(options or {})))


def append_parquet(df: DataFrame, path: str, partition_by=()) -> None:
    """Append rows to a Parquet fact table, optionally in ``partition_by`` folders.

    Partitioning a fact table by month lets later monthly reads skip every other
    month's files.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(df.sparkSession, FAN_OUT_CONF):
        writer.parquet(path)
