from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from basketline import session
from tests.support import settings

APPLICATION_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from basketline.plans.modelling import trend_cycle
from basketline.session import build_session

spark = build_session()
print(spark.conf.get("spark.sql.session.timeZone"))
print(trend_cycle(spark, sys.argv[2]).where("trend > 0").count())
"""


def make_unconfigured_session(master):
    """Return a stub SparkSession with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_temporary_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {session.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            with session.temporary_folder(spark, "test") as folder:
                assert session.stage(spark.range(3), folder).count() == 3
    assert Path(folder).is_relative_to(tmp_path)
    assert not Path(folder).exists() and tmp_path.exists()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_unconfigured_session("yarn"))


def test_local_session_creates_and_reuses_temporary_folder():
    local_session = make_unconfigured_session("local[2]")
    assert Path(session.get_shared_folder(local_session)).is_dir()
    assert session.get_shared_folder(local_session) == session.get_shared_folder(
        local_session
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_submit_conf_overrides_defaults_and_workers_run_without_package(
    odd_dir, tmp_path
):
    submit_args = (
        "--master local[2] --conf spark.sql.session.timeZone=Asia/Tokyo pyspark-shell"
    )
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            APPLICATION_SCRIPT,
            str(Path(session.__file__).parents[1]),
            odd_dir,
        ],
        cwd=tmp_path,
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    time_zone, row_count = result.stdout.split()[-2:]
    assert time_zone == "Asia/Tokyo" and int(row_count) > 0
