from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from rxcadence.plans.customers import customer_features
from rxcadence.sources import workspace
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_cluster_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    assert (
        workspace.get_shared_folder(mock_cluster_session(master, "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session(master, None))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_dir = get_table_dir(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope(spark):
        scoped_dir = get_table_dir(workspace.materialize(spark.range(3)))
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_job_cleans_up_scratch_tables_after_writing_output(spark, rough_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("scratch-*"))
    result_df = customer_features(spark, rough_dir, str(tmp_path))
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_dirs_before
    assert result_df.count() > 0


def test_output_is_replaced_only_by_successful_write(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read_table("numbers")
    first_version_df = output.write_table("numbers", spark.range(5))
    with pytest.raises(PySparkException, match="broken"):
        output.write_table(
            "numbers", spark.range(3).filter("assert_true(id < 2, 'broken') IS NULL")
        )
    assert output.read_table("numbers").count() == 5
    output.write_table("numbers", spark.range(2))
    assert read_table(spark, str(tmp_path), "numbers").count() == 2
    assert first_version_df.count() == 5
