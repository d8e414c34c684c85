"""Every job runs on empty tables: no failures, no spurious rows."""

from __future__ import annotations

import os

import pytest

from wayfarer import cli
from wayfarer.plans import loading
from wayfarer.schemas import TABLE_SCHEMAS

#: Jobs whose result is a single summary row even over empty input.
ONE_ROW = {"device_count", "approx_device_count", "tied_device_count", "shared_city_devices", "cohort_quality_report"}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_job_on_empty_tables(spark, empty_folder, name):
    rows = cli.JOBS[name](spark, empty_folder).collect()
    if name in ONE_ROW:
        assert len(rows) == 1 and all(v in (0, None) for v in rows[0])
    else:
        assert rows == []


def test_command_entry_point_on_empty_tables(spark, empty_folder):
    assert loading.travel_task(spark, empty_folder).collect() == []
