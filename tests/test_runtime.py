"""Test shared storage, concurrent jobs and metric logging."""

import logging
import sys
import zipfile
from types import SimpleNamespace

import pytest

from tests.helpers import assert_rows_equal
from tillwise.runtime.figures import report
from tillwise.runtime.scratch import materialize, new_scratch_dir, get_shared_dir
from tillwise.runtime.session import settings, get_shuffle_partitions
from tillwise.runtime.threads import parallel_map, run_concurrently
from tillwise.runtime.workers import ship_package


def make_stub_session(master, conf):
    """Return a stub session and the checkpoint directories set on it, as tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session, checkpoint_dirs = make_stub_session(master, {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    assert not checkpoint_dirs


def test_shared_dir_falls_back_to_default_in_local_mode():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [get_shared_dir(session)] == checkpoint_dirs


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, zip(range(3)))
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialized_df.inputFiles())
    assert new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "analytics")
    assert run_concurrently(
        spark, lambda: 1, lambda: context.getLocalProperty("team")
    ) == [1, "analytics"]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, [1, 0], lambda divisor: 1 / divisor)


def test_report_logs_and_returns_metrics(spark, caplog):
    with caplog.at_level(logging.INFO, "tillwise"):
        assert_rows_equal(report("sizes", spark.range(2)), [(0,), (1,)])
    assert caplog.messages == ["sizes: id=0", "sizes: id=1"]


def test_aqe_initial_partition_num_overrides_shuffle_partitions(spark):
    assert get_shuffle_partitions(spark) == 8
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000"}
    ):
        assert get_shuffle_partitions(spark) == 4000


def test_ship_package_adds_archive_to_worker_path(spark):
    def is_package_on_path(_):
        archives = [zipfile.ZipFile(path) for path in sys.path if "/package-" in path]
        return any("tillwise/schemas.py" in archive.namelist() for archive in archives)

    ship_package(spark)
    assert spark.sparkContext.parallelize([0], 1).map(is_package_on_path).collect() == [
        True
    ]
