"""Work folders come from the session's checkpoint setting and are never reused."""

from __future__ import annotations

from wayfarer.session import RECOMMENDED_CONF, checkpoint_root, new_work_dir


def test_checkpoint_root_reads_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_root(spark) == (configured or spark.sparkContext.getCheckpointDir())


def test_work_dirs_are_fresh_and_inside_the_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_recommended_settings_cover_adaptive_execution_and_state():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"]
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
