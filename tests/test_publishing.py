"""Tests that outputs are published atomically, even on stores without directory renames. All names are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same, rows
from ticketveil.plans import annotations, evaluation, experiments
from ticketveil.sources import storage
from ticketveil.sources.storage import (
    commit_batch,
    committed_rows,
    list_folder_entries,
    published,
    publishing,
    list_uncommitted_folders,
)


@pytest.fixture
def object_store(monkeypatch):
    """Treat the local filesystem as an object store without rename support for the duration of the test."""
    monkeypatch.setattr(storage, "RENAMING_SCHEMES", ())


def stop(*arguments):
    raise RuntimeError("stopped")


def test_failed_publish_exposes_no_output_and_can_be_retried(
    spark, object_store, monkeypatch, tmp_path
):
    def publish(after_first_write=lambda: None):
        with publishing(spark, f"{tmp_path}/version=1") as staging_path:
            spark.range(2).write.parquet(f"{staging_path}/first")
            after_first_write()
            spark.range(3).write.parquet(f"{staging_path}/second")
        return staging_path

    with pytest.raises(RuntimeError):
        publish(stop)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(storage, "write_record", stop)
        publish()
    assert list_folder_entries(spark, str(tmp_path), "version=") == []
    assert not Path(
        urlparse(published(spark, f"{tmp_path}/version=1/first")).path
    ).exists()

    written_path = publish()
    assert list_folder_entries(spark, str(tmp_path), "version=") == ["1"]
    assert (
        urlparse(published(spark, f"{tmp_path}/version=1")).path == written_path
    ), "the files were moved"
    assert (
        spark.read.parquet(published(spark, f"{tmp_path}/version=1/second")).count()
        == 3
    )
    assert (
        len(uncommitted := list_uncommitted_folders(spark, str(tmp_path))) == 2
        and Path(written_path).name not in uncommitted
    )
    with pytest.raises(FileExistsError):
        publish()


@pytest.mark.parametrize("method", ["rename", "manifest"])
def test_only_first_concurrent_writer_to_finish_commits(spark, tmp_path, method):
    session = spark.newSession()
    session.conf.set(storage.COMMIT_SETTING, method)
    with pytest.raises(FileExistsError, match="in the meantime"), publishing(
        session, f"{tmp_path}/out"
    ) as slow_staging_path:
        session.range(5).write.parquet(slow_staging_path)
        with publishing(session, f"{tmp_path}/out") as fast_staging_path:
            session.range(1).write.parquet(fast_staging_path)
    assert rows(spark.read.parquet(published(spark, f"{tmp_path}/out"))) == [(0,)]
    assert (tmp_path / "out").exists() == (method == "rename")


def test_output_modified_after_commit_is_rejected(spark, object_store, tmp_path):
    with publishing(spark, f"{tmp_path}/out") as staging_path:
        spark.range(5).write.parquet(staging_path)
    next(Path(staging_path).glob("*.parquet")).write_bytes(b"")
    with pytest.raises(OSError, match="have changed"):
        published(spark, f"{tmp_path}/out")


def test_batches_and_snapshots_are_committed_by_manifests(
    spark, object_store, monkeypatch, tmp_path
):
    monkeypatch.setattr(storage, "SNAPSHOT_EVERY", 2)
    for batch_id in (0, 1, 1, 2, 3):
        commit_batch(
            spark.range(batch_id, batch_id + 2),
            str(tmp_path),
            batch_id,
            lambda df: df.distinct(),
        )
    assert_same(
        committed_rows(spark, str(tmp_path), "id bigint"),
        [(0,), (1,), (2,), (3,), (3,), (4,)],
    )
    assert not list(tmp_path.glob("*=*"))


def test_datasets_and_experiments_round_trip_without_renames(
    spark, object_store, analyzer, tmp_path
):
    entries = [
        [f"mine is 123-45-67{n:02}", {"entities": [[8, 19, "SSN"]]}]
        for n in range(10, 30)
    ]
    (tmp_path / "labels.json").write_text(json.dumps({"annotations": entries}))
    first_path, second_path = (
        annotations.convert(spark, f"{tmp_path}/*.json", f"{tmp_path}/sets", seed=seed)
        for seed in (0, 1)
    )
    samples_df = spark.read.parquet(
        published(spark, f"{tmp_path}/sets/conversion=2/test")
    )
    assert first_path != second_path and sorted(samples_df.collect()) == sorted(
        spark.read.parquet(f"{first_path}/test").collect()
    )

    ssn_analyzer = analyzer.without(*(set(analyzer.detector_names) - {"detect_ssns"}))
    experiment = evaluation.run_experiment(
        samples_df, ssn_analyzer, f"{tmp_path}/results"
    )
    assert experiments.list_runs(spark, f"{tmp_path}/results") == [experiment.run_id]
    report = rows(experiments.review_run(spark, f"{tmp_path}/results").report)
    assert (
        experiment.scores.first().weighted_f2 == 1.0
        and (experiment.run_id, "metric", "weighted_f2", 1.0) in report
    )
    assert not [path for path in tmp_path.rglob("*=*") if path.is_dir()]
