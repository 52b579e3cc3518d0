"""A streaming source for plain files in a drop folder, with offset tracking and a byte limit per micro-batch.

Spark's file source skips empty files and names with a leading dot or underscore, processes each path only once, and
tracks all paths in one process. Here the executors list the folder and append each new file version to a *journal*.
The journal assigns the files consecutive byte ranges, so a stream offset is a byte position, a micro-batch is a range
of positions, and each task reads the files that start in its part of the range. Paths are never collected to the driver.

The journal is a table of batches, called segments here. A small metadata record stores each segment's end position.
"""

import json
import posixpath
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ticketveil.functions.skew import add_prefix_sum
from ticketveil.sources.storage import (
    commit_batch,
    committed_rows,
    list_folder_entries,
    hadoop_path,
    published,
    read_json_record,
    get_parallelism,
    write_record,
)
from ticketveil.sources.text_files import (
    connect,
    has_folders,
    inside,
    list_tree,
    put_file,
    with_texts,
)

DELIVERIES_SCHEMA = "doc_id bigint, path string, modified_at timestamp, text string"
JOURNAL_SCHEMA = (
    "doc_id bigint, path string, modified_ns bigint, size bigint, position bigint"
)

# Fixed overhead added to each file's size, so that a batch of empty files is also bounded.
FILE_BYTES = 1024

# Approximate maximum number of bytes read per task.
TASK_BYTES = 64 << 20

# Interval between full scans, which are needed because rewriting a file in place does not update its folder's mtime.
SWEEP_SECONDS = 600

# Worst-case mtime resolution. A folder modified this shortly before a listing may have changed again undetected.
CLOCK_TICK_NS = 2 * 10**9

_DAY_NS = 86_400 * 10**9


class Journal:
    """An append-only log of a drop folder's file versions, in discovery order. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, drop_folder: str, table: str):
        self._spark = spark
        self._drop_folder, self._table = (
            hadoop_path(spark, path)[1].toString() for path in (drop_folder, table)
        )
        self._folders: DataFrame | None = None
        self._listed_ns = self._swept_ns = 0
        self._digests: dict[int, int] = {}
        self._end = self._announce()

    def stream(
        self, batch_bytes: int, keep_polling: bool, text_bytes: int | None = None
    ) -> DataFrame:
        """Return the journal's files as a streaming DataFrame with ``DELIVERIES_SCHEMA``.

        All files in a micro-batch start within a range of ``batch_bytes``. Unreadable files have a null ``text``.
        With ``keep_polling``, every trigger runs a batch, even an empty one, so the job can then call :meth:`take_in`.
        With ``text_bytes``, larger files are not opened. An extra ``unread`` column flags them for the job to stream.
        """
        if batch_bytes < 1:
            raise ValueError("batch_bytes must be positive")
        self._spark.dataSource.register(DeliverySource)
        options = {
            "folder": self._drop_folder,
            "journal": self._table,
            "tasks": get_parallelism(self._spark),
        }
        if text_bytes is not None:
            options["maxTextBytes"] = text_bytes
        reader = self._spark.readStream.format(DeliverySource.name())
        return reader.options(
            maxBytesPerTrigger=batch_bytes, keepPolling=keep_polling, **options
        ).load()

    def take_in(self) -> None:
        """Append new file versions to the journal, oldest first.

        Most polls find no changes and return early. Between full scans, only modified folders are listed. The listing
        is checksummed by modification day, and only the range of days with changed checksums is compared with the journal.
        """
        listed_ns = time.time_ns()
        folders_df = self._checked_folders()
        if folders_df is not None:
            if not folders_df.filter(col("changed")).count():
                return
            folders_df = folders_df.dropna().checkpoint()
        filesystem, root = connect(self._drop_folder)
        root_df = self._spark.range(1).select(
            lit(""), lit(filesystem.get_file_info(root).mtime_ns).cast("bigint")
        )
        listing_df = list_tree(self._spark, self._drop_folder, "**", folders_df)
        version_cols = ["path", "modified_ns", "size"]
        versions_df = listing_df.filter(col("is_file")).select(
            xxhash64(*version_cols).alias("doc_id"), *version_cols
        )

        day = col("modified_ns") - pmod("modified_ns", lit(_DAY_NS))
        digests = dict(versions_df.groupBy(day).agg(bit_xor("doc_id")).collect())
        if changed_days := [
            start
            for start, digest in digests.items()
            if digest != self._digests.get(start)
        ]:
            in_changed_range = col("modified_ns").between(
                min(changed_days), max(changed_days) + _DAY_NS - 1
            )
            existing_df = committed_rows(
                self._spark, self._table, JOURNAL_SCHEMA
            ).filter(in_changed_range)
            new_df = versions_df.filter(in_changed_range).join(
                existing_df, ["doc_id", "path"], "left_anti"
            )
            positioned_df = add_prefix_sum(
                new_df, "position", col("size") + FILE_BYTES, "modified_ns", "path"
            )
            if not positioned_df.isEmpty():
                segment_df = positioned_df.withColumn(
                    "position", col("position") + self._end
                )
                commit_batch(
                    segment_df, self._table, merge=lambda df: df.orderBy("modified_ns")
                )
                self._end = self._announce()

        self._digests, self._listed_ns = self._digests | digests, listed_ns
        listed_folders_df = listing_df.filter(~col("is_file")).select(
            "path", "modified_ns"
        )
        if folders_df is not None:
            all_folders_df = listed_folders_df.join(
                folders_df, "path", "left_anti"
            ).unionByName(folders_df.drop("changed"))
            self._folders = all_folders_df.coalesce(
                get_parallelism(self._spark)
            ).checkpoint()
        elif has_folders(filesystem):
            self._folders, self._swept_ns = listed_folders_df.union(root_df), listed_ns

    def _announce(self) -> int:
        """Return the journal's end position, writing the last segment's metadata if missing (e.g. after a crash)."""
        last_segment = max(
            map(int, list_folder_entries(self._spark, self._table, "batch=")),
            default=None,
        )
        if last_segment is None:
            return 0
        if not (
            metadata := read_json_record(
                self._spark, f"{self._table}/_segments/{last_segment}"
            )
        ):
            path = published(self._spark, f"{self._table}/batch={last_segment}")
            end_df = (
                self._spark.read.schema(JOURNAL_SCHEMA)
                .parquet(path)
                .agg(F.max(col("position") + col("size")))
            )
            metadata = {
                "folder": posixpath.basename(path),
                "end": end_df.first()[0] + FILE_BYTES,
            }
            write_record(
                self._spark, f"{self._table}/_segments/{last_segment}", metadata
            )
        return metadata["end"]

    def _checked_folders(self) -> DataFrame | None:
        """Return the known folders with their current ``modified_ns`` (null if deleted) and a ``changed`` flag.

        Returns None if folder mtimes cannot be relied on and a full scan is required.
        """
        if (
            self._folders is None
            or time.time_ns() - self._swept_ns > SWEEP_SECONDS * 10**9
        ):
            return None
        uri = self._drop_folder
        cutoff_ns = self._listed_ns - CLOCK_TICK_NS

        def fetch_mtimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = connect(uri)
            for batch in batches:
                infos = filesystem.get_file_info(
                    [inside(root, path) for path in batch["path"].to_pylist()]
                )
                mtimes = [
                    info.mtime_ns if info.type == fs.FileType.Directory else None
                    for info in infos
                ]
                yield batch.append_column("now", pa.array(mtimes, pa.int64()))

        current_mtime = col("now")
        previous_mtime = col("modified_ns")
        has_changed = coalesce(
            (current_mtime != previous_mtime) | (previous_mtime > cutoff_ns), lit(True)
        )
        mtimes_df = self._folders.mapInArrow(
            fetch_mtimes, "path string, modified_ns bigint, now bigint"
        )
        return mtimes_df.select(
            "path", current_mtime.alias("modified_ns"), has_changed.alias("changed")
        )


class DeliverySource(DataSource):
    """A data source that reads the files in ``folder`` in ``journal`` order; see :meth:`Journal.stream`."""

    @classmethod
    def name(cls) -> str:
        return "ticketveil_deliveries"

    def schema(self) -> str:
        return (
            f"{DELIVERIES_SCHEMA}, unread boolean"
            if "maxTextBytes" in self.options
            else DELIVERIES_SCHEMA
        )

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _DeliveryReader(
            self.options["folder"],
            self.options["journal"],
            int(self.options["maxBytesPerTrigger"]),
            int(self.options["tasks"]),
            self.options["keepPolling"] == "true",
            (
                int(self.options["maxTextBytes"])
                if "maxTextBytes" in self.options
                else None
            ),
        )


@dataclass
class _SegmentRange(InputPartition):
    """An input partition of the files in one segment whose start position is in ``[start, end)``."""

    folder: str
    start: int
    end: int


@dataclass
class _DeliveryReader(DataSourceStreamReader):
    """A stream reader whose offsets hold a byte ``position``, the next ``segment`` to read and a count of empty ``polls``.

    Spark requests the latest offset without passing the previous one, so each planned batch's end offset is also stored
    with the journal. Spark's offset log remains the source of truth; the copy only bounds the first batch after a restart.
    """

    folder: str
    journal: str
    batch_bytes: int
    tasks: int
    keep_polling: bool
    text_bytes: int | None

    def _record(self, name: str) -> dict | None:
        filesystem, root = connect(self.journal)
        try:
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return json.loads(stream.read())
        except FileNotFoundError:
            return None

    def initialOffset(self) -> dict:
        return {"position": 0, "segment": 0, "polls": 0}

    def latestOffset(self) -> dict:
        previous = self._record("_planned") or self.initialOffset()
        position = previous["position"]
        segment_id = previous["segment"]
        limit = previous["position"] + self.batch_bytes
        while position < limit and (segment := self._record(f"_segments/{segment_id}")):
            position = min(segment["end"], limit)
            segment_id += position == segment["end"]
        empty_polls = previous["polls"] + (
            self.keep_polling and position == previous["position"]
        )
        return {"position": position, "segment": segment_id, "polls": empty_polls}

    def partitions(self, start: dict, end: dict) -> list[_SegmentRange]:
        filesystem, root = connect(self.journal)
        filesystem.create_dir(root)
        put_file(filesystem, f"{root}/_planned", [json.dumps(end).encode()])

        position, segment_id, ranges = start["position"], start["segment"], []
        step = min(TASK_BYTES, (end["position"] - position) // self.tasks + FILE_BYTES)
        while position < end["position"]:
            segment = self._record(f"_segments/{segment_id}")
            stop = min(segment["end"], end["position"])
            ranges += [
                _SegmentRange(segment["folder"], low, min(low + step, stop))
                for low in range(position, stop, step)
            ]
            position, segment_id = stop, segment_id + 1
        return ranges

    def read(self, partition: _SegmentRange) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(self.journal)
        in_range = (ds.field("position") >= partition.start) & (
            ds.field("position") < partition.end
        )
        file_batches = ds.dataset(
            f"{root}/{partition.folder}", filesystem=filesystem
        ).to_batches(filter=in_range)
        for files in file_batches:
            is_large = pc.greater(
                files["size"], pa.scalar(self.text_bytes, pa.int64())
            ).fill_null(False)
            for small_files in with_texts(
                self.folder, [files.filter(pc.invert(is_large))]
            ):
                yield self._deliveries(small_files, unread=False)
            if len(large_files := files.filter(is_large)):
                yield self._deliveries(
                    large_files.append_column(
                        "text", pa.nulls(len(large_files), pa.string())
                    ),
                    unread=True,
                )

    def _deliveries(self, files: pa.RecordBatch, unread: bool) -> pa.RecordBatch:
        modified_at = (
            files["modified_ns"]
            .cast(pa.timestamp("ns"))
            .cast(pa.timestamp("us", "UTC"), safe=False)
        )
        batch = files.select(["doc_id", "path", "text"]).add_column(
            2, "modified_at", modified_at
        )
        return (
            batch
            if self.text_bytes is None
            else batch.append_column("unread", pa.repeat(unread, len(batch)))
        )
