"""Streaming results match batch results regardless of arrival order or restarts."""

import json
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same, rows
from ticketveil.sources import storage
from ticketveil.sources.storage import commit_batch, committed_rows
from ticketveil.streaming import deliveries, drop_folders
from ticketveil.streaming.deliveries import FILE_BYTES, JOURNAL_SCHEMA, Journal


def commit_and_crash(new_rows, table, *arguments, **options):
    commit_batch(new_rows, table, *arguments, **options)
    if not table.endswith("/salt"):
        raise RuntimeError("stopped")


@pytest.fixture
def deliver(spark, help_desk, monkeypatch, tmp_path):
    """Stream a shuffled table to a job in two overlapping files, crashing between the commit and the checkpoint."""

    def run(table_name, start_query, *arguments):
        table = pq.read_table(f"{help_desk.folder}/{table_name}.parquet")
        indices = random.Random(5).sample(range(len(table)), len(table))
        input_dir = tmp_path / "drop"
        output_dir = f"{tmp_path}/job"
        input_dir.mkdir()

        pq.write_table(
            table.take(pa.array(indices[: len(indices) * 2 // 3])),
            input_dir / "1.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(drop_folders, "commit_batch", commit_and_crash)
            start_query(
                spark, str(input_dir), output_dir, *arguments
            ).awaitTermination()

        pq.write_table(
            table.take(pa.array(indices[len(indices) // 2 :])), input_dir / "2.parquet"
        )
        start_query(spark, str(input_dir), output_dir, *arguments).awaitTermination()
        assert any(
            tmp_path.glob("job/checkpoint/state/**/*.zip")
        ), "the state is not kept by RocksDB"
        return output_dir

    return run


def test_anonymizes_each_ticket_exactly_once(spark, analyzer, help_desk, deliver):
    output_dir = deliver("tickets", drop_folders.start_anonymization, analyzer)
    assert_same(
        spark.read.parquet(f"{output_dir}/anonymized").drop("batch"),
        help_desk.anonymize_stream(),
    )


def test_counts_late_tickets_by_event_date(spark, analyzer, help_desk, deliver):
    output_dir = deliver("tickets", drop_folders.start_daily_counts, analyzer)
    counts_df = committed_rows(
        spark, f"{output_dir}/daily_counts", drop_folders.DAILY_COUNTS_SCHEMA
    )
    assert_same(
        drop_folders.add_up_days(counts_df), help_desk.stream_daily_pii_counts()
    )


def test_alerts_once_per_secret_without_leaking_it(spark, analyzer, help_desk, deliver):
    output_dir = deliver("tickets", drop_folders.start_secret_alerts, analyzer)
    alerts_df = committed_rows(
        spark, f"{output_dir}/alerts", drop_folders.ALERTS_SCHEMA
    )
    assert_same(
        drop_folders.first_sightings(alerts_df).drop("alert_id"),
        help_desk.stream_secret_alerts(),
    )
    alerts_text = str(rows(alerts_df))
    assert not any(row[-1] in alerts_text for row in help_desk.detect("detect_ssns"))


def test_ingests_valid_annotation_files_and_rejects_invalid_ones(
    spark, help_desk, deliver
):
    output_dir = deliver("annotation_files", drop_folders.start_annotation_intake)
    counts_df = committed_rows(
        spark, f"{output_dir}/label_counts", drop_folders.LABEL_COUNTS_SCHEMA
    )
    assert_same(
        drop_folders.add_up_labels(counts_df), help_desk.stream_annotation_intake()
    )
    assert_same(
        spark.read.parquet(f"{output_dir}/samples").select(
            "file_name", "entry_index", "text"
        ),
        [row[1:4] for row in help_desk.read_annotations()],
    )
    assert ("_ödd 2.json", None, "invalid_json") in rows(
        spark.read.parquet(f"{output_dir}/rejected").drop("batch")
    )


def annotation_file(label, num_entries):
    return json.dumps(
        {
            "annotations": [
                [f"tëxt {n}", {"entities": [[0, 4, label]]}] for n in range(num_entries)
            ]
        }
    )


def test_streams_large_annotation_files_exactly_once_across_restart(
    spark, monkeypatch, tmp_path
):
    def run():
        drop_folders.start_annotation_intake(
            spark, str(input_dir), output_dir, plain_files=True, portion_bytes=2000
        )

    def parse_small_file(files_df):
        assert rows(files_df.select("file_name")) == [("small.json",)]
        return parse_entries(files_df)

    input_dir = tmp_path / "drop"
    output_dir = f"{tmp_path}/job"
    parse_entries = drop_folders.parse_entries
    input_dir.mkdir()
    (input_dir / "small.json").write_text(annotation_file("SSN", 2))
    (input_dir / "large.json").write_text(annotation_file("USERNAME", 300))
    # Simulate a corrupt file by truncating the JSON.
    (input_dir / "cut.json").write_text(annotation_file("ADDRESS", 300)[:-9])
    monkeypatch.setattr(drop_folders, "parse_entries", parse_small_file)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(drop_folders, "commit_batch", commit_and_crash)
        run()
    run()

    samples_df = spark.read.parquet(f"{output_dir}/samples").dropna(subset="saved_at")
    expected = [
        (name, n, f"tëxt {n}")
        for name, size in (("small.json", 2), ("large.json", 300))
        for n in range(size)
    ]
    assert_same(samples_df.select("file_name", "entry_index", "text"), expected)
    assert rows(spark.read.parquet(f"{output_dir}/rejected").drop("batch")) == [
        ("cut.json", None, "invalid_json")
    ]
    counts_df = committed_rows(
        spark, f"{output_dir}/label_counts", drop_folders.LABEL_COUNTS_SCHEMA
    )
    assert_same(
        counts_df.drop("last_saved"), [("SSN", 2, 2, 1), ("USERNAME", 300, 300, 1)]
    )


def test_counts_both_versions_of_annotation_file_in_same_batch(spark, tmp_path):
    (input_dir := tmp_path / "drop").mkdir()
    (input_dir / "a.json").write_text(annotation_file("SSN", 3))
    Journal(spark, str(input_dir), f"{tmp_path}/job/deliveries").take_in()
    os.utime(input_dir / "a.json", (0, 1_700_000_000))
    drop_folders.start_annotation_intake(
        spark, str(input_dir), f"{tmp_path}/job", plain_files=True
    )
    counts_df = committed_rows(
        spark, f"{tmp_path}/job/label_counts", drop_folders.LABEL_COUNTS_SCHEMA
    )
    assert_same(counts_df.drop("last_saved"), [("SSN", 6, 6, 2)])


def test_anonymizes_plain_files_from_drop_folder(spark, analyzer, tmp_path):
    (tmp_path / "drop" / "a b").mkdir(parents=True)
    # The SSN and the invalid UTF-8 byte are synthetic test data.
    (tmp_path / "drop" / "a b" / "one.txt").write_text("mine is 123-45-6789")
    (tmp_path / "drop" / "two.txt").write_bytes(b"\xff")
    input_dir = f"{tmp_path}/drop"
    output_dir = f"{tmp_path}/job"
    drop_folders.start_anonymization(
        spark, input_dir, output_dir, analyzer, ["US_SSN"], plain_files=True
    ).awaitTermination()
    assert_same(
        spark.read.parquet(f"{output_dir}/anonymized").drop("doc_id", "batch"),
        [("a b/one.anonymized.txt", 1, "mine is <US_SSN>"), (None, 0, None)],
    )


def test_processes_each_plain_file_version_exactly_once_across_restarts(
    spark, analyzer, monkeypatch, tmp_path
):
    def run():
        drop_folders.start_anonymization(
            spark, str(input_dir), output_dir, analyzer, ["US_SSN"], True
        ).awaitTermination()

    input_dir = tmp_path / "drop"
    output_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    for name, text in {
        "a.txt": "first",
        "_b.txt": "under",
        ".c.txt": "dot",
        "d.txt": "",
    }.items():
        (input_dir / name).write_text(text)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(drop_folders, "commit_batch", commit_and_crash)
        run()
    run()
    (input_dir / "a.txt").write_text("again")
    for _ in range(2):
        run()
    anonymized_df = spark.read.parquet(f"{output_dir}/anonymized")
    assert_same(
        anonymized_df.select("anonymized_text"),
        [("first",), ("under",), ("dot",), ("",), ("again",)],
    )
    assert anonymized_df.select("doc_id").distinct().count() == 5
    assert not any(
        b"a.txt" in path.read_bytes()
        for path in tmp_path.glob("job/checkpoint/**/*")
        if path.is_file()
    )


@pytest.mark.parametrize(
    "renaming", [storage.RENAMING_SCHEMES, ()], ids=["file system", "object store"]
)
def test_processes_backlog_exactly_once_in_bounded_batches_across_restart(
    spark, monkeypatch, tmp_path, renaming
):
    def write_batch(files_df, batch_id):
        commit_batch(files_df, f"{tmp_path}/seen", batch_id)
        if batch_id in failing_batch_ids:
            failing_batch_ids.remove(batch_id)
            raise RuntimeError("stopped")

    def write_files_and_run(file_ids):
        for file_id in file_ids:
            (input_dir / f"{file_id}.txt").write_text(f"{file_id:04}" * 250)
            os.utime(input_dir / f"{file_id}.txt", (0, 1_700_000_000 + file_id))
        drop_folders._watch_files(
            spark,
            str(input_dir),
            f"{tmp_path}/job",
            write_batch,
            None,
            5 * (1000 + FILE_BYTES),
        )

    monkeypatch.setattr(storage, "RENAMING_SCHEMES", renaming)
    (input_dir := tmp_path / "drop").mkdir()
    failing_batch_ids = [1]
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_files_and_run(range(12))
    write_files_and_run(range(12, 15))
    write_files_and_run(range(15, 22))

    assert storage.list_folder_entries(spark, f"{tmp_path}/seen", "batch=") == list(
        "01234"
    )
    for batch_id in range(5):
        batch_df = spark.read.parquet(
            storage.published(spark, f"{tmp_path}/seen/batch={batch_id}")
        )
        files_df = batch_df.selectExpr("path", "bigint(modified_at)", "text")
        assert_same(
            files_df,
            [
                (f"{n}.txt", 1_700_000_000 + n, f"{n:04}" * 250)
                for n in range(22)
                if n // 5 == batch_id
            ],
        )


def test_idle_poll_skips_file_listing_and_journal_read(spark, monkeypatch, tmp_path):
    def poll():
        calls.clear()
        journal.take_in()
        return calls, sorted(
            row.path
            for row in committed_rows(
                spark, f"{tmp_path}/journal", JOURNAL_SCHEMA
            ).collect()
        )

    def spy_on(name, function):
        monkeypatch.setattr(
            deliveries,
            name,
            lambda *arguments: calls.append(name) or function(*arguments),
        )

    calls = []
    spy_on("list_tree", deliveries.list_tree)
    spy_on("committed_rows", committed_rows)
    monkeypatch.setattr(deliveries, "CLOCK_TICK_NS", 0)
    (queue_dir := tmp_path / "drop" / "queue").mkdir(parents=True)
    (queue_dir / "a").write_text("first")
    journal = Journal(spark, f"{tmp_path}/drop", f"{tmp_path}/journal")
    assert poll() == (["list_tree", "committed_rows"], ["queue/a"])
    assert poll() == ([], ["queue/a"])

    (queue_dir / "late").write_text("written years ago")
    os.utime(queue_dir / "late", (0, 0))
    assert poll() == (["list_tree", "committed_rows"], ["queue/a", "queue/late"])

    monkeypatch.setattr(deliveries, "SWEEP_SECONDS", 0)
    assert poll() == (["list_tree"], ["queue/a", "queue/late"])
    (queue_dir / "a").write_text("rewritten in place")
    assert poll() == (
        ["list_tree", "committed_rows"],
        ["queue/a", "queue/a", "queue/late"],
    )


def test_poll_lists_only_new_and_modified_folders(spark, monkeypatch, tmp_path):
    def write_and_poll(*names):
        for name in names:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(name)
        journal.take_in()
        return {row.path for row in listings.pop().collect() if row.is_file}

    input_dir = tmp_path / "drop"
    listings = []
    list_tree = deliveries.list_tree
    monkeypatch.setattr(
        deliveries,
        "list_tree",
        lambda *args: listings.append(list_tree(*args)) or listings[-1],
    )
    monkeypatch.setattr(deliveries, "CLOCK_TICK_NS", 0)
    (input_dir / "gone").mkdir(parents=True)
    journal = Journal(spark, str(input_dir), f"{tmp_path}/journal")
    assert write_and_poll("old/a", "old/busy/b") == {"old/a", "old/busy/b"}
    (input_dir / "gone").rmdir()
    assert write_and_poll("old/busy/c", "new/d", "gone") == {
        "old/busy/b",
        "old/busy/c",
        "new/d",
        "gone",
    }
    assert write_and_poll("new/e") == {"new/d", "new/e"}
    journal.take_in()
    assert not listings
    journal_rows = committed_rows(
        spark, f"{tmp_path}/journal", JOURNAL_SCHEMA
    ).collect()
    assert sorted(row.path for row in journal_rows) == [
        "gone",
        "new/d",
        "new/e",
        "old/a",
        "old/busy/b",
        "old/busy/c",
    ]


def test_running_stream_processes_files_on_arrival(spark, analyzer, tmp_path):
    (input_dir := tmp_path / "drop").mkdir()
    options = {"plain_files": True, "interval": "1 second"}
    query = drop_folders.start_anonymization(
        spark, str(input_dir), f"{tmp_path}/job", analyzer, ["US_SSN"], **options
    )
    try:
        # The SSN is synthetic test data.
        (tmp_path / "complete").write_text("mine is 123-45-6789")
        (tmp_path / "complete").rename(input_dir / "new.txt")
        deadline = time.monotonic() + 300
        while (
            query.isActive
            and not any(tmp_path.glob("job/anonymized/batch=*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert rows(
        spark.read.parquet(f"{tmp_path}/job/anonymized").select("anonymized_text")
    ) == [("mine is <US_SSN>",)]
