"""Tests for materializing intermediate results and running jobs concurrently."""

import uuid

import pytest

from feedlens import session
from feedlens.sources.files import Folder


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = session.materialize(spark.range(10))
    assert df.count() == 10
    assert all(
        spark.conf.get(session.CHECKPOINT_DIR_CONF) in file for file in df.inputFiles()
    )


def test_scratch_deletes_only_results_written_in_its_scope(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        session, "new_shared_folder", lambda _: str(tmp_path / uuid.uuid4().hex)
    )
    existing_df = session.materialize(spark.range(1))
    with session.scratch():
        with session.scratch(keep_last=True):
            session.run_concurrently(
                spark, session.materialize, [spark.range(2), spark.range(3)]
            )
            last_df = session.materialize(spark.range(4))
        assert (last_df.count(), len(list(tmp_path.iterdir()))) == (4, 2)
    assert (existing_df.count(), len(list(tmp_path.iterdir()))) == (1, 1)


def test_cluster_never_falls_back_to_local_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", staticmethod({"spark.master": "yarn"}.get)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_CONF):
        session.new_shared_folder(spark)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder.temporary(spark, str(tmp_path))


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    counts = []

    def record_count(divisor):
        counts.append(spark.range(12 // divisor).count())

    assert session.run_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, record_count, [0, 1, 2])
    assert sorted(counts) == [6, 12]
