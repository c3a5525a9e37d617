from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from wavelift.session import (
    SHUFFLE_PARTITIONS,
    materialize,
    new_scratch_path,
    get_parallelism,
)
from wavelift.streaming.runner import _with_cloned_session


def mock_cluster_session(cores: int, master: str = "yarn") -> Mock:
    """Return a mock cluster session with no shared checkpoint directory configured."""
    context = Mock(
        master=master, defaultParallelism=cores, getCheckpointDir=lambda: None
    )
    conf = {
        SHUFFLE_PARTITIONS: "400",
        "spark.sql.warehouse.dir": "file:/home/job/warehouse",
    }
    return Mock(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint_dir in Path(new_scratch_path(spark, "rows")).parents
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_falls_back_to_warehouse_dir(spark, tmp_path):
    session = mock_cluster_session(cores=8, master="local[8]")
    session._jvm, session._jsc = spark._jvm, spark._jsc
    session.conf["spark.sql.warehouse.dir"] = f"file:{tmp_path}"
    assert new_scratch_path(session, "rows").startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_rejects_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(8, master), "rows")


@pytest.mark.parametrize("cores, tasks", [(2, 400), (4000, 4000)])
def test_parallelism_allows_for_pending_executors(cores, tasks):
    assert get_parallelism(mock_cluster_session(cores)) == tasks


def test_stream_can_clone_reconfigured_session(spark, tmp_path):
    session = spark.newSession()
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(tmp_path))
    df = _with_cloned_session(session.range(3), {SHUFFLE_PARTITIONS: "7"})
    assert df.sparkSession.conf.get(SHUFFLE_PARTITIONS) == "7" and df.count() == 3
