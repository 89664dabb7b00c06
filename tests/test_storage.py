"""Test the storage location of materialized intermediate results."""

from types import SimpleNamespace

import pytest

from repomart.sources import storage


def test_materialize_writes_to_session_shared_folder(spark):
    [file_path] = storage.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file_path


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert storage.shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
