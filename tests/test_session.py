from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sluiceway import session
from tests.comparing import assert_rows


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    parent = session.clone_session(spark, {"made.up.inherited": "1"})
    child = session.clone_session(parent, {"made.up.own": "2"})
    assert child.conf.get("made.up.inherited") == "1"
    assert parent.conf.get("made.up.own", None) is None


def test_cut_and_measure_reads_from_checkpoint_dir(spark):
    df, metrics = session.cut_and_measure(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert_rows(df, [(n,) for n in range(5)])
    assert all(
        spark.conf.get(session.CHECKPOINT_DIR_CONF) in path for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.make_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
