import pytest

from crashmart.session import run_concurrently
from crashmart.sources import filesystem, workspace


def test_scratch_folder_is_removed_on_failure_without_affecting_siblings(spark):
    sibling_dir = workspace.new_temp_path(spark, "kept")
    filesystem.make_folder(spark, sibling_dir)
    with pytest.raises(LookupError), workspace.scratch_folder(spark) as scratch_dir:
        raise LookupError
    assert scratch_dir.startswith(workspace.get_shared_folder(spark))
    assert not filesystem.exists(spark, scratch_dir)
    assert filesystem.exists(spark, sibling_dir)


def test_cluster_requires_explicit_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.crashmart.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor can reach"):
        workspace.get_shared_folder(spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
