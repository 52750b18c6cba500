"""The shared folder for written tables comes from the session, never from a guess."""

from __future__ import annotations

from rigflow.session import shared_dir, table_path, work_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")


def test_work_dirs_are_new_for_every_run(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/rigflow/job/")


def test_table_path():
    assert table_path("/data/x", "events") == "/data/x/events.parquet"
