from pathlib import Path
from unittest.mock import Mock

import pytest

from tradebook.session import materialize, resolve_output_folder, get_shared_folder


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )
    assert Path(resolve_output_folder(spark, None, "job")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")
    folder = get_shared_folder(session)
    assert Path(folder).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
