"""File sources: Parquet tables, JSON POI exports and plain or gzip text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.schemas import TABLE_SCHEMAS

#: POI coordinates as exported by the map service, one JSON object per line.
POI_COORDS_SCHEMA = T.StructType(
    [
        T.StructField("poiid", T.StringType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, with its declared schema when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a Parquet file or directory, optionally only files matching ``glob`` (e.g. ``*.gz.parquet``)."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def scan_poi_json(spark: SparkSession, path: str) -> DataFrame:
    """Read POI coordinates from JSON lines with a declared schema (no inference pass)."""
    return spark.read.schema(POI_COORDS_SCHEMA).json(path)


def scan_lines(spark: SparkSession, path: str, drop_empty: bool = True) -> DataFrame:
    """Read plain or gzip text (a path or glob) as a ``line`` column, dropping zero-length lines."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return drop_empty_lines(lines) if drop_empty else lines


def drop_empty_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines of zero length (a line of blanks is kept)."""
    return lines.where(F.length(F.col(line_col)) > 0)
