"""Test that scratch paths use the shared directory and `staged` cleans up only its own data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from serieslake.folders import make_scratch_path
from serieslake.operators.staging import checkpoint, staged


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, shared):
    first_path, second_path = (Path(make_scratch_path(spark, "same")) for _ in range(2))
    assert first_path != second_path
    assert first_path.parent == second_path.parent == shared


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "any")


def test_staged_cleans_up_only_its_own_data_on_error(spark, shared):
    checkpointed_df = checkpoint(spark.range(3), "twin")
    with pytest.raises(KeyError), staged(spark.range(5), "twin") as staged_df:
        assert staged_df.count() == 5
        raise KeyError
    assert len(list(shared.glob("twin-*"))) == 1
    assert checkpointed_df.count() == 3
