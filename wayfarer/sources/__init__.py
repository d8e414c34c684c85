"""Readers and writers: Parquet tables, JSON, text exports, delimited files and JDBC."""

from wayfarer.sources.cohort import cohort_pairs, cohort_quality_report, parse_cohort, read_cohort
from wayfarer.sources.fact_lines import parse_fact_lines, split_rejects
from wayfarer.sources.files import read_table, scan_lines, scan_parquet, scan_poi_json, table_path
from wayfarer.sources.reports import parse_combo_report, parse_residency_lines, read_combo_report, read_residency_text
from wayfarer.sources.warehouse import JdbcTarget, append_jdbc, append_parquet, load_table, read_month_visits, scan_jdbc, scan_month_jdbc
from wayfarer.sources.writers import replace_output, write_delimited, write_parquet

__all__ = [
    "JdbcTarget",
    "append_jdbc",
    "append_parquet",
    "cohort_pairs",
    "cohort_quality_report",
    "load_table",
    "parse_cohort",
    "parse_combo_report",
    "parse_fact_lines",
    "parse_residency_lines",
    "read_cohort",
    "read_combo_report",
    "read_month_visits",
    "read_residency_text",
    "read_table",
    "replace_output",
    "scan_jdbc",
    "scan_lines",
    "scan_month_jdbc",
    "scan_parquet",
    "scan_poi_json",
    "split_rejects",
    "table_path",
    "write_delimited",
    "write_parquet",
]
