"""Comma-separated residency deliveries and the ragged city-combination report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import INTEGER_TEXT, split_fields, strict_int
from wayfarer.sources.files import drop_empty_lines, scan_lines

#: Column orders in which residency text is delivered.
DEVICE_TIMES_CITY = ("tdid", "times", "city")
DEVICE_CITY_TIMES = ("tdid", "city", "times")


def parse_residency_lines(lines: DataFrame, order: tuple[str, str, str] = DEVICE_TIMES_CITY, line_col: str = "line") -> DataFrame:
    """Parse comma-separated residency lines, failing on a line that does not have three fields or an integer ``times``.

    ``times`` is read as an integer, so ``'07'`` becomes 7; text stays as it is, empty text and quotes included. The output columns are
    ``tdid, times, city`` whatever the delivery order.
    """
    fields = split_fields(F.col(line_col), ",")
    failure = F.raise_error(F.concat(F.lit("residency line does not have three fields: '"), F.col(line_col), F.lit("'")))
    named = lines.select(F.when(F.size(fields) == len(order), fields).otherwise(failure.cast("array<string>")).alias("f"))
    field = lambda name: F.get("f", F.lit(order.index(name)))
    return named.select(field("tdid").alias("tdid"), strict_int(field("times"), "times").alias("times"), field("city").alias("city"))


def read_residency_text(spark: SparkSession, path: str, order: tuple[str, str, str] = DEVICE_TIMES_CITY) -> DataFrame:
    """Read residency text files, failing on malformed lines; empty lines are skipped."""
    return parse_residency_lines(scan_lines(spark, path), order)


def parse_combo_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``city,...,city,times,count[,...]`` lines into ``(cities, times, tdid_cnt)``.

    Empty lines are skipped. The tokens before the first integer token are the
    cities, rejoined with ``,``; the next two tokens are ``times`` and the device
    count. A line without them fails the job.
    """
    tokens = split_fields(F.col(line_col), ",")
    first_int = F.array_position(F.transform(tokens, lambda t: t.rlike(INTEGER_TEXT)), True).cast("int")
    count_text = F.get(tokens, first_int)
    ok = (first_int > 0) & F.coalesce(count_text.rlike(INTEGER_TEXT), F.lit(False))
    failure = F.raise_error(F.concat(F.lit("report line lacks times and count: '"), F.col(line_col), F.lit("'")))
    return drop_empty_lines(lines, line_col).select(
        F.when(ok, F.array_join(F.slice(tokens, 1, first_int - 1), ",")).otherwise(failure.cast("string")).alias("cities"),
        strict_int(F.get(tokens, first_int - 1), "times").alias("times"),
        strict_int(count_text, "device count").alias("tdid_cnt"),
    )


def read_combo_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse report text files at ``path``."""
    return parse_combo_report(scan_lines(spark, path))
