"""Test the CLI end to end, from annotation files to anonymized tickets. All personal data is synthetic."""

import json
from datetime import datetime

import pytest

from tests.compare import rows
from ticketveil.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_command


def test_convert_train_evaluate_review_and_anonymize(run, tmp_path):
    annotations = [
        [f"Dear Kim{n:02}, thanks", {"entities": [[5, 10, "CLIENT_NAME"]]}]
        for n in range(30)
    ]
    (tmp_path / "labels.json").write_text(json.dumps({"annotations": annotations}))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.txt").write_text("Dear Kim77, thanks for 123-45-6789")
    tagger_args = [tmp_path / "models", "desk", "1"]

    splits_dir = run("convert", tmp_path / "*.json", tmp_path / "sets").splitlines()[-1]
    assert "dev F1 1.0000" in run(
        "train", f"{splits_dir}/training", f"{splits_dir}/dev", *tagger_args
    )
    assert "choose a new version" in run(
        "train", f"{splits_dir}/training", f"{splits_dir}/dev", *tagger_args, status=1
    )
    run_id = run(
        "evaluate", f"{splits_dir}/test", tmp_path / "results", "--tagger", *tagger_args
    ).splitlines()[-1]
    assert run("runs", tmp_path / "results") == run_id
    assert "weighted_f2" in run(
        "review", tmp_path / "results", "--errors", tmp_path / "errors"
    )
    run(
        "anonymize-folder",
        tmp_path / "in",
        tmp_path / "out",
        "--tagger",
        *tagger_args,
        "--entities",
        "PERSON",
        "US_SSN",
    )
    assert (
        tmp_path / "out" / "t.anonymized.txt"
    ).read_text() == "Dear <PERSON>, thanks for <US_SSN>"


def test_recognizer_trained_on_draft_annotations_anonymizes_text(spark, run, tmp_path):
    tickets = [
        (f"{n}.txt", n, datetime(2024, 1, 1), f"the codes are {482900 + n} now")
        for n in range(30)
    ]
    spark.createDataFrame(tickets).toDF(
        "path", "doc_id", "modified_at", "text"
    ).write.parquet(f"{tmp_path}/tickets")
    spark.createDataFrame([("now", [1.0])]).toDF("word", "vector").write.parquet(
        f"{tmp_path}/vectors"
    )
    recognizer_args = [tmp_path / "models", "net", "1"]
    options = ["--vector-size", 1, "--max-steps", 50]

    assert "30 tickets" in run(
        "export-drafts", tmp_path / "tickets", tmp_path / "drafts", "--inflected-cues"
    )
    splits_dir = run(
        "convert", tmp_path / "drafts" / "*.json", tmp_path / "sets"
    ).splitlines()[-1]
    input_paths = [f"{splits_dir}/training", f"{splits_dir}/dev", tmp_path / "vectors"]
    assert "dev F1 1.0000" in run(
        "train-neural", *input_paths, *recognizer_args, *options
    )
    assert run(
        "try-text", "the codes are 775533 now", "--recognizer", *recognizer_args
    ).endswith("are <PASSWORD_CODE> now")


def test_loads_custom_patterns_from_file(spark, run, tmp_path):
    (tmp_path / "patterns.json").write_text(
        '[{"name": "rooms", "entity_type": "ROOM", "pattern": "R[0-9]+", "score": 1}]'
    )
    options = ["--patterns", tmp_path / "patterns.json", "--entities", "ROOM"]
    spark.createDataFrame([(1, "in R12")], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/in"
    )
    run("anonymize-table", tmp_path / "in", tmp_path / "out", *options)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, 1, 3, "in <ROOM>")]
    assert run("try-text", "in R12", *options).endswith("in <ROOM>")


def test_export_writes_latest_snapshot_of_upserted_table(spark, run, tmp_path):
    for doc_id, text in ((1, "first"), (2, "second 123-45-6789")):
        batch_df = spark.createDataFrame(
            [("a", doc_id, datetime(2024, 1, doc_id), text)]
        )
        batch_df.toDF("path", "doc_id", "modified_at", "text").write.parquet(
            f"{tmp_path}/{doc_id}"
        )
        run(
            "upsert", tmp_path / str(doc_id), tmp_path / "table", "--entities", "US_SSN"
        )
    run("export", tmp_path / "table", tmp_path / "now", "--kind", "tickets")
    assert rows(spark.read.parquet(f"{tmp_path}/now").drop("modified_at")) == [
        ("a", 2, "second <US_SSN>")
    ]
    assert "no batches" in run(
        "export", tmp_path / "typo", tmp_path / "none", "--kind", "tickets", status=1
    )


def test_anonymizes_single_file(run, tmp_path):
    (tmp_path / "t.txt").write_text("mine is 123-45-6789")
    assert (
        run("anonymize-file", tmp_path / "t.txt", "--entities", "US_SSN")
        == f"{tmp_path}/t.anonymized.txt"
    )
    assert (tmp_path / "t.anonymized.txt").read_text() == "mine is <US_SSN>"
    assert "missing" in run(
        "anonymize-file", tmp_path / "gone.txt", "--entities", "US_SSN", status=1
    )


def test_reports_user_errors_without_traceback(run, tmp_path):
    assert "sum to 1" in run(
        "convert",
        tmp_path / "*.json",
        tmp_path / "sets",
        "--shares",
        0.5,
        0.1,
        0.1,
        status=1,
    )
    assert "no run 1" in run("review", tmp_path, "--run-id", 1, status=1)
