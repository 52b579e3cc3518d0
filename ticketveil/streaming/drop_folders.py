"""Streaming jobs over drop folders: anonymization, daily counts, exposed-secret alerts and annotation ingestion.

Each input is counted exactly once, regardless of redeliveries or job restarts. A micro-batch that is retried
after a failure has the same batch ID and rows, and each table commits a given batch ID only once.

The drop folder contains Parquet records or, with ``plain_files``, raw files. Records are deduplicated by key
in Spark's state store. There is no watermark because a duplicate can arrive arbitrarily late; the state holds
only the keys and is stored on disk. Plain files are read through the source in
:mod:`ticketveil.streaming.deliveries`, so every version of every file is processed regardless of name or size.

Each job stores its checkpoint and tables in its output folder. It triggers every ``interval`` (e.g. "1 minute")
or, if no interval is given, processes all available input and stops. A backlog is split into micro-batches of
approximately ``batch_bytes``.
"""

import secrets
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticketveil import schemas
from ticketveil.functions.skew import join_skewed
from ticketveil.operators.detection import Analyzer
from ticketveil.plans.annotations import parse_entries, parse_large_files
from ticketveil.plans.anonymization import OUTPUT_NAME_REWRITE, anonymize
from ticketveil.schemas import ANONYMIZED_TYPES
from ticketveil.sources.json_portions import CHUNK_BYTES
from ticketveil.sources.storage import commit_batch, committed_rows
from ticketveil.streaming.deliveries import DELIVERIES_SCHEMA, Journal

ANONYMIZED_SCHEMA = (
    "doc_id bigint, out_path string, replaced int, anonymized_text string"
)
DAILY_COUNTS_SCHEMA = (
    "ticket_day date, entity_type string, findings bigint, tickets bigint"
)
ALERTS_SCHEMA = (
    "alert_id string, path string, entity_type string,"
    " doc_id bigint, start_pos int, first_seen timestamp, deliveries bigint"
)
LABEL_COUNTS_SCHEMA = (
    "label string, entities bigint, samples bigint, files bigint, last_saved timestamp"
)

BATCH_BYTES = 64 << 30

SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    # By default, Spark ignores files last modified more than a week before the newest file.
    "maxFileAge": "36500d",
}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SECONDS_PER_DAY = 86_400

BatchJob = Callable[[DataFrame, int], None]


def _watch_files(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    job: BatchJob,
    interval: str | None,
    batch_bytes: int,
    text_bytes: int | None = None,
) -> StreamingQuery:
    """Run ``job`` on micro-batches of new file versions (``doc_id``, ``path``, ``modified_at`` and ``text``).

    Without an interval, this blocks until all available input is processed, then stops the query. Spark's
    ``availableNow`` trigger is not used because it would run only a single batch for a Python data source.
    For ``text_bytes``, see :meth:`Journal.stream`.
    """
    journal = Journal(spark, drop_folder, f"{output_folder}/deliveries")
    journal.take_in()

    def process_batch_and_poll(files: DataFrame, batch_id: int) -> None:
        if not files.isEmpty():
            job(files, batch_id)
        if interval:
            journal.take_in()

    query = (
        journal.stream(batch_bytes, keep_polling=bool(interval), text_bytes=text_bytes)
        .writeStream.foreachBatch(process_batch_and_poll)
        .option("checkpointLocation", f"{output_folder}/checkpoint")
        .trigger(processingTime=interval or "0 seconds")
        .start()
    )
    if not interval:
        query.processAllAvailable()
        query.stop()
    return query


def _read_record_stream(
    spark: SparkSession, drop_folder: str, schema: str, batch_bytes: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **SOURCE_OPTIONS
    )
    return reader.parquet(drop_folder)


def _watch_records(
    records: DataFrame,
    key: str,
    output_folder: str,
    job: BatchJob,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate a record stream by ``key`` and run ``job`` on each micro-batch."""

    # Deduplicate within each Arrow batch first to limit skew: on a stream, Spark would otherwise shuffle
    # every duplicate of a hot key to one task.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].dictionary_encode("encode").indices, return_index=True
            )
            yield batch.take(first_indices)

    # A streaming query copies the session config on start, so the original provider can be restored afterwards.
    conf = records.sparkSession.conf
    original_provider = conf.get(STATE_STORE_SETTING)
    conf.set(STATE_STORE_SETTING, ROCKSDB)
    try:
        return (
            records.mapInArrow(deduplicate_within_batches, records.schema)
            .dropDuplicates([key])
            .writeStream.foreachBatch(job)
            .option("checkpointLocation", f"{output_folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
    finally:
        conf.set(STATE_STORE_SETTING, original_provider)


def start_anonymization(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    entities: Collection[str] = ANONYMIZED_TYPES,
    plain_files: bool = False,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Anonymize each ticket version and append it to the ``anonymized`` Parquet table, omitting the original text."""

    def anonymize_batch(tickets: DataFrame, batch_id: int) -> None:
        # The state store commits only if the batch is fully consumed, even when its output is already committed.
        tickets.persist().count()
        out_path = when(
            col("anonymized_text").isNotNull(),
            regexp_replace("path", *OUTPUT_NAME_REWRITE),
        )
        anonymized = anonymize(tickets, analyzer.spans(tickets, entities))
        rows = anonymized.select(
            "doc_id", out_path.alias("out_path"), "replaced", "anonymized_text"
        )
        commit_batch(rows, f"{output_folder}/anonymized", batch_id)
        tickets.unpersist()

    if plain_files:
        return _watch_files(
            spark, drop_folder, output_folder, anonymize_batch, interval, batch_bytes
        )
    records = _read_record_stream(spark, drop_folder, DELIVERIES_SCHEMA, batch_bytes)
    return _watch_records(records, "doc_id", output_folder, anonymize_batch, interval)


def add_up_days(counts: DataFrame) -> DataFrame:
    """Aggregate the committed rows of ``daily_counts`` into totals per day and entity type."""
    return counts.groupBy("ticket_day", "entity_type").agg(
        F.sum("findings").alias("findings"), F.sum("tickets").alias("tickets")
    )


def start_daily_counts(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    plain_files: bool = False,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Count email addresses, phone numbers and social security numbers per UTC day in the ``daily_counts`` table.

    Each batch writes incremental counts, so a late-arriving ticket is counted under its event date;
    see :func:`add_up_days`.
    """

    def write_daily_counts(tickets: DataFrame, batch_id: int) -> None:
        tickets.persist().count()
        # Embed the day in the doc_id struct to avoid joining it back after detection.
        day = date_from_unix_date(
            floor(unix_seconds("modified_at") / SECONDS_PER_DAY).cast("int")
        )
        docs = tickets.select(
            struct("doc_id", day.alias("ticket_day")).alias("doc_id"), "text"
        )
        counts = (
            analyzer.detect(
                docs, only=["detect_emails", "detect_phones", "detect_ssns"]
            )
            .groupBy("doc_id.ticket_day", "entity_type")
            .agg(
                count("*").alias("findings"),
                count_distinct("doc_id.doc_id").alias("tickets"),
            )
        )
        commit_batch(
            counts, f"{output_folder}/daily_counts", batch_id, merge=add_up_days
        )
        tickets.unpersist()

    if plain_files:
        return _watch_files(
            spark, drop_folder, output_folder, write_daily_counts, interval, batch_bytes
        )
    records = _read_record_stream(spark, drop_folder, DELIVERIES_SCHEMA, batch_bytes)
    return _watch_records(
        records, "doc_id", output_folder, write_daily_counts, interval
    )


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate the committed rows of ``alerts`` into one per thread and secret, keeping the earliest occurrence."""
    earliest = F.min(struct("first_seen", "doc_id", "start_pos"))
    return sightings.groupBy("alert_id", "path", "entity_type").agg(
        earliest.doc_id.alias("doc_id"),
        earliest.start_pos.alias("start_pos"),
        earliest.first_seen.alias("first_seen"),
        F.sum("deliveries").alias("deliveries"),
    )


def start_secret_alerts(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    plain_files: bool = False,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Record the locations of each thread's passcodes and social security numbers in the ``alerts`` table.

    See :func:`first_sightings`. The alert ID is a hash derived from the secret. Six-character codes
    could be brute-forced from an unsalted hash, so a random salt is generated on the first run
    and stored next to the checkpoint, outside the ``alerts`` table.
    """
    commit_batch(
        spark.createDataFrame(pa.table({"salt": [secrets.token_hex(32)]})),
        f"{output_folder}/salt",
        0,
    )
    salt = committed_rows(spark, f"{output_folder}/salt", "salt string").first().salt

    def write_alerts(tickets: DataFrame, batch_id: int) -> None:
        tickets.persist().count()
        version = struct("doc_id", "path", col("modified_at").alias("first_seen"))
        alert_id = sha2(
            to_json(array(lit(salt), "doc_id.path", "entity_type", "matched")), 256
        )
        occurrences = (
            analyzer.detect(
                tickets.select(version.alias("doc_id"), "text"),
                only=["detect_passcodes", "detect_ssns"],
            )
            .select(alert_id.alias("alert_id"), "entity_type", "start_pos", "doc_id.*")
            .groupBy("alert_id", "path", "entity_type", "doc_id", "first_seen")
            .agg(F.min("start_pos").alias("start_pos"), lit(1).alias("deliveries"))
        )
        commit_batch(
            first_sightings(occurrences),
            f"{output_folder}/alerts",
            batch_id,
            merge=first_sightings,
        )
        tickets.unpersist()

    if plain_files:
        return _watch_files(
            spark, drop_folder, output_folder, write_alerts, interval, batch_bytes
        )
    records = _read_record_stream(spark, drop_folder, DELIVERIES_SCHEMA, batch_bytes)
    return _watch_records(records, "doc_id", output_folder, write_alerts, interval)


def add_up_labels(counts: DataFrame) -> DataFrame:
    """Aggregate the committed rows of ``label_counts`` into totals per label."""
    totals = [F.sum(name).alias(name) for name in ("entities", "samples", "files")]
    return counts.groupBy("label").agg(*totals, F.max("last_saved").alias("last_saved"))


def _parse_deliveries(
    files: DataFrame, drop_folder: str, portion_bytes: int
) -> DataFrame:
    """Parse annotation files into entries. Large files, flagged ``unread``, are streamed once for all versions."""
    version_cols = col("path").alias("file_name"), col("modified_at").alias("saved_at")
    entries = parse_entries(
        files.filter(~col("unread")).select(*version_cols, col("text").alias("content"))
    )
    large_files = files.filter(col("unread"))
    if not large_files.count():
        return entries
    streamed = parse_large_files(
        large_files.select("path").distinct(), drop_folder, portion_bytes
    )
    return entries.unionByName(
        join_skewed(
            streamed,
            large_files.select(*version_cols),
            "file_name",
            payload=["text", "entities"],
        )
    )


def start_annotation_intake(
    spark: SparkSession,
    drop_folder: str,
    output_folder: str,
    plain_files: bool = False,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    portion_bytes: int = CHUNK_BYTES,
) -> StreamingQuery:
    """Append valid entries to the ``samples`` table and invalid ones to ``rejected``, and update ``label_counts``.

    Each batch writes incremental counts; see :func:`add_up_labels`. A re-saved plain file is treated as a new
    version, and ``saved_at`` distinguishes its samples from earlier ones. Plain files have no size limit: those
    larger than ``portion_bytes`` are streamed and parsed in parallel, in chunks of that size.
    """

    def ingest_entries(entries: DataFrame, batch_id: int) -> None:
        entries.persist().count()
        samples = entries.filter(col("problem").isNull()).drop("problem")
        rejected = entries.filter(col("problem").isNotNull()).select(
            "file_name", "entry_index", "problem"
        )
        counts_per_file = (
            samples.select(
                "file_name",
                "saved_at",
                "entry_index",
                explode("entities.label").alias("label"),
            )
            .groupBy("file_name", "saved_at", "label")
            .agg(
                count("*").alias("entities"),
                count_distinct("entry_index").alias("samples"),
                lit(1).alias("files"),
                F.max("saved_at").alias("last_saved"),
            )
        )
        commit_batch(samples, f"{output_folder}/samples", batch_id)
        commit_batch(rejected, f"{output_folder}/rejected", batch_id)
        commit_batch(
            add_up_labels(counts_per_file),
            f"{output_folder}/label_counts",
            batch_id,
            merge=add_up_labels,
        )
        entries.unpersist()

    def ingest_records(files: DataFrame, batch_id: int) -> None:
        ingest_entries(parse_entries(files), batch_id)

    def ingest_files(files: DataFrame, batch_id: int) -> None:
        ingest_entries(
            _parse_deliveries(files.persist(), drop_folder, portion_bytes), batch_id
        )
        files.unpersist()

    if plain_files:
        return _watch_files(
            spark,
            drop_folder,
            output_folder,
            ingest_files,
            interval,
            batch_bytes,
            portion_bytes,
        )
    records = _read_record_stream(
        spark, drop_folder, schemas.ANNOTATION_FILES, batch_bytes
    )
    return _watch_records(records, "file_name", output_folder, ingest_records, interval)
