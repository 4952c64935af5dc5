"""Tests for the Spark session helpers and job documentation coverage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside.jobs import discover_jobs
from quayside.session import run_concurrently, default_setting, get_shared_folder
from tests.helpers import Stop, stop

CONFIG_KEY = "spark.sql.pivotMaxValues"


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_default_setting_persists_until_outermost_context_exits(spark):
    with default_setting(spark, CONFIG_KEY, "7"):
        with default_setting(spark, CONFIG_KEY, "7"):
            pass
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_default_setting_does_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set(CONFIG_KEY, "3")
    with default_setting(session, CONFIG_KEY, "7"):
        assert session.conf.get(CONFIG_KEY) == "3"
    assert session.conf.get(CONFIG_KEY) == "3"


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(Stop):
        run_concurrently(spark, stop, lambda: results.append(spark.range(3).count()))
    assert results == [3]


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "JOBS.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []
