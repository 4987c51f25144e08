from pathlib import Path
from types import SimpleNamespace

import pytest

from turnfold.sources.folders import HadoopFolder
from turnfold.workspace import (
    SHARED_ROOT_SETTING,
    materialize,
    materialize_with_cleanup,
    get_shared_root,
    short_lived_steps,
)


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_ROOT_SETTING) in path for path in files)


def test_cleanup_removes_only_tables_materialized_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        files = materialize(retained_df).inputFiles()
    assert files and not any(HadoopFolder(spark, path).exists() for path in files)
    assert retained_df.count() == materialize(retained_df).count() == 3


def test_materialize_with_cleanup_retains_only_final_result(spark):
    intermediates = []
    result = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(materialize(spark.range(3)))
        or intermediates[0].where("id > 0"),
    )
    assert result.count() == 2 and not any(
        HadoopFolder(spark, path).exists() for path in intermediates[0].inputFiles()
    )


def test_cluster_session_requires_configured_shared_root():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_ROOT_SETTING):
        get_shared_root(cluster_session)


def test_local_session_creates_and_reuses_default_shared_root():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        Path(get_shared_root(local_session)).is_dir()
        and get_shared_root(local_session) == checkpoint_dirs[1]
    )


def test_preexisting_directory_is_never_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError), HadoopFolder(
        spark, str(tmp_path)
    ).kept_on_failure():
        pass
    with pytest.raises(FileExistsError):
        HadoopFolder(spark, str(tmp_path)).create_until_exit()
    assert tmp_path.exists()
