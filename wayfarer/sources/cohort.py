"""The cohort export: ``tdid|scenery_id`` text lines, one (device, attraction) pair each.

Lines of zero length are skipped. Field 1 and field 2, with characters up to
U+0020 trimmed from both ends, are the device and the attraction id; further
fields are ignored. A missing or non-integer attraction id fails the job, as a
silently dropped pair would understate every downstream count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import INTEGER_TEXT, split_fields, strip_control
from wayfarer.sources.files import drop_empty_lines, scan_lines


def _fields(line_col: str):
    return split_fields(F.col(line_col), "|")


def _scenery_id(line_col: str):
    sid = strip_control(F.get(_fields(line_col), 1))
    return (
        F.when(sid.rlike(INTEGER_TEXT) & sid.try_cast("int").isNotNull(), sid.try_cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit("cohort line has no integer attraction id: '"), F.col(line_col), F.lit("'")))
        )
        .cast("int")
    )


def parse_cohort(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(tdid string, scenery_id int)``, one row per non-empty line, repeats kept."""
    fields = _fields(line_col)
    return drop_empty_lines(lines, line_col).select(
        strip_control(F.get(fields, 0)).alias("tdid"), _scenery_id(line_col).alias("scenery_id")
    )


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Parse cohort text files (plain or gzip) at ``path``."""
    return parse_cohort(scan_lines(spark, path))


def cohort_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct (tdid, scenery_id) pairs of the export: the cohort used by the fact jobs."""
    return parse_cohort(lines, line_col).dropDuplicates(["tdid", "scenery_id"])


def cohort_quality_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row of line counts that show how clean the export is.

    ``total_lines`` all lines; ``empty_lines`` zero-length ones;
    ``extra_field_lines`` non-empty lines with more than two fields;
    ``padded_lines`` non-empty lines whose first or second field changes when
    trimmed; ``distinct_pairs`` distinct parsed pairs (parsing fails on a bad
    line, as in :func:`parse_cohort`). All counts come from one scan.
    """
    line = F.col(line_col)
    fields = _fields(line_col)
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    non_empty = F.length(line) > 0
    padded = (f1 != strip_control(f1)) | F.coalesce(f2 != strip_control(f2), F.lit(False))
    # The parsed pair is carried only for non-empty lines, so a single scan and a
    # single aggregation give every count; the distinct count is planned by Spark
    # as a two-level aggregation that spreads over the cluster.
    flags = lines.select(
        non_empty.alias("non_empty"),
        (non_empty & (F.size(fields) > 2)).alias("extra"),
        (non_empty & padded).alias("padded"),
        F.when(non_empty, strip_control(f1)).alias("tdid"),
        F.when(non_empty, _scenery_id(line_col)).alias("scenery_id"),
    )
    return flags.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(~F.col("non_empty")).alias("empty_lines"),
        F.count_if(F.col("extra")).alias("extra_field_lines"),
        F.count_if(F.col("padded")).alias("padded_lines"),
        F.count_distinct(F.col("tdid"), F.col("scenery_id")).alias("distinct_pairs"),
    ).select(
        *[F.col(c).cast("bigint") for c in ("total_lines", "empty_lines", "extra_field_lines", "padded_lines", "distinct_pairs")]
    )
