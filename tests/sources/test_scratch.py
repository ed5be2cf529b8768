from types import SimpleNamespace

import pytest

from tillhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    make_scratch_path,
    get_shared_folder,
)


def mock_cluster_session(settings):
    """A stand-in for a session on a cluster."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: settings.get(SHARED_FOLDER_SETTING)
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_new_and_lie_in_the_shared_folder():
    paths = {
        make_scratch_path(
            mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}), "job"
        )
        for _ in range(2)
    }
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/tillhouse/job-") for path in paths
    )


def test_a_cluster_never_falls_back_on_a_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))
