"""Tests for the shared checkpoint directory, session defaults and concurrent steps."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from boardtrail.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialize,
    materialized,
    get_shared_folder,
    apply_default_conf,
)
from tests.support import configured


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(cluster_session)


def test_config_overrides_spark_context_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get(CHECKPOINT_DIR) in get_shared_folder(spark)


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3).coalesce(1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and df.count() == 3
    assert not file.exists()


def test_application_deletes_only_its_intermediate_files_on_exit(tmp_path):
    (tmp_path / "other.parquet").touch()
    settings = {"spark.master": "local[1]", CHECKPOINT_DIR: str(tmp_path)}
    script = (
        "from boardtrail.session import build_session, materialize;"
        f"print(materialize(build_session(settings={settings}).range(3)).inputFiles())"
    )
    # The JVM inherits the pipes, so reading them to EOF also waits for it to exit.
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
    )
    assert result.returncode == 0 and str(tmp_path) in result.stdout.decode()
    assert list(tmp_path.rglob("*.parquet")) == [tmp_path / "other.parquet"]


def test_caller_config_overrides_defaults(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        assert (
            apply_default_conf(spark).conf.get("spark.sql.files.maxPartitionBytes")
            == "1g"
        )


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
