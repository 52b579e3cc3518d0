"""Parallel reads and writes for delimited text files of any size.

Each file is divided into byte-range splits, and a split owns every record whose preceding delimiter starts in its range.
The first pass counts the records and characters in each split. Prefix sums over these few rows give each split its
starting index and offset, so the second pass can assign each record its position without shuffling any text.

Spark's text source also supports custom delimiters, but it does not expose offsets, strips a leading byte order mark,
and skips empty files and files whose names start with a dot or underscore.
"""

import posixpath
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    zeroifnull,
)

from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    hadoop_path,
    new_scratch_path,
    get_parallelism,
)
from ticketveil.sources.text_files import (
    PROBLEMS,
    connect,
    inside,
    put_file,
    write_texts,
)

SPLIT_BYTES = 16 << 20

_SCAN_BYTES = 64 << 10

_SPLIT_SCHEMA = "path string, split bigint, start bigint, end bigint, size bigint"
_SPLIT_STATS_SCHEMA = pa.schema(
    {
        "pieces": pa.int64(),
        "characters": pa.int64(),
        "checksum": pa.int64(),
        "problem": pa.string(),
    }
)


def read_pieces(
    files: DataFrame, folder: str, delimiter: str
) -> tuple[DataFrame, DataFrame]:
    """Read delimited records from the UTF-8 files listed by ``path`` and ``size``.

    The text is not persisted, so the job fails if a split has changed when it is read again.

    Returns:
        A DataFrame of records, and a DataFrame with the ``path`` and ``problem`` of each unreadable file. Each record
        has a ``path``, ``split``, zero-based ``piece_index``, zero-based ``start_pos`` in code points, and ``text``,
        which may be empty.

    Raises:
        ValueError: If the delimiter is empty or can overlap itself, since splits could then not find record
            boundaries independently.
    """
    if not delimiter or any(
        delimiter.startswith(delimiter[shift:]) for shift in range(1, len(delimiter))
    ):
        raise ValueError(f"the delimiter {delimiter!r} is empty or can overlap itself")
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    uri = hadoop_path(spark, folder)[1].toString()
    num_partitions = get_parallelism(spark)

    split_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(SPLIT_BYTES)
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        files.select("path", "size", posexplode(split_offsets).alias("split", "start"))
        .select(
            "path",
            col("split").cast("bigint"),
            "start",
            (col("start") + SPLIT_BYTES).alias("end"),
            "size",
        )
        .repartition(num_partitions, "path", "split")
        .mapInArrow(
            partial(_compute_split_stats, uri, delimiter),
            f"{_SPLIT_SCHEMA}, pieces long, characters long, checksum long, problem string",
        )
        .withColumn("first_index", zeroifnull(F.sum("pieces").over(preceding_window)))
        .withColumn("first_pos", zeroifnull(F.sum("characters").over(preceding_window)))
        .withColumn("problem", F.max("problem").over(file_window))
        .checkpoint()
    )
    valid_splits = splits.filter(isnull("problem") & (col("pieces") > 0)).repartition(
        num_partitions, "path", "split"
    )
    records = valid_splits.mapInArrow(
        partial(_parse_splits, uri, delimiter),
        "path string, split bigint, piece_index bigint, start_pos bigint, text string",
    )
    return records, splits.filter(isnotnull("problem") & (col("split") == 0)).select(
        "path", "problem"
    )


def write_concatenated_splits(splits: DataFrame, folder: str) -> None:
    """Write one file per ``path`` by concatenating its ``text`` values in ``split`` order, overwriting existing files.

    The splits of a large file are staged in parallel as part files in shared storage. Since a file can have only one
    writer, a single task then merges them with a buffered copy. The input DataFrame is evaluated more than once.
    """
    spark = splits.sparkSession
    multipart_files = (
        splits.groupBy("path")
        .agg(sort_array(collect_list("split")).alias("splits"))
        .filter(array_size("splits") > 1)
    )
    if multipart_files.isEmpty():
        write_texts(splits.select("path", "text"), folder)
        return
    write_texts(
        splits.join(multipart_files, "path", "left_anti").select("path", "text"), folder
    )

    staging_dir = new_scratch_path(spark, "parts")
    path_hash = sha2("path", 256)
    parts = splits.join(multipart_files, "path", "left_semi").select(
        concat_ws("/", path_hash, "split").alias("path"), "text"
    )
    write_texts(parts, staging_dir)
    source_uri, target_uri = (
        hadoop_path(spark, path)[1].toString() for path in (staging_dir, folder)
    )
    files = multipart_files.withColumn("name", path_hash).repartition(
        get_parallelism(spark), "name"
    )
    files.mapInArrow(
        partial(_concatenate, source_uri, target_uri), "path string"
    ).count()


# Executor-side helpers


def _next_delimiter(
    file: pa.NativeFile, delimiter: bytes, start: int, stop: int
) -> int | None:
    """Return the byte offset of the first delimiter that starts in ``[start, stop)``, or None if there is none."""
    for offset in range(start, stop, _SCAN_BYTES):
        match_index = file.read_at(
            min(_SCAN_BYTES, stop - offset) + len(delimiter) - 1, offset
        ).find(delimiter)
        if match_index >= 0:
            return offset + match_index
    return None


def _read_split_bytes(
    filesystem: fs.FileSystem, root: str, delimiter: bytes, split: dict
) -> bytes | None:
    """Read a split's records as delimited bytes, or return None if it lies entirely within an earlier record."""
    scan_limit = split["size"] - len(delimiter) + 1
    with filesystem.open_input_file(inside(root, split["path"])) as file:
        start = 0
        if split["start"]:
            if (
                start := _next_delimiter(
                    file, delimiter, split["start"], min(split["end"], scan_limit)
                )
            ) is None:
                return None
            start += len(delimiter)
        end = (
            _next_delimiter(file, delimiter, split["end"], scan_limit) or split["size"]
        )
        return file.read_at(end - start, start)


def _compute_split_stats(
    uri: str, delimiter: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = connect(uri)

    def compute_stats(split: dict) -> dict:
        try:
            if (
                data := _read_split_bytes(filesystem, root, delimiter.encode(), split)
            ) is None:
                return {}
            text = data.decode() + delimiter
        except tuple(PROBLEMS) as error:
            return {"problem": PROBLEMS[type(error)]}
        return {
            "pieces": text.count(delimiter),
            "characters": len(text),
            "checksum": zlib.crc32(data),
        }

    for batch in batches:
        stats = pa.RecordBatch.from_pylist(
            list(map(compute_stats, batch.to_pylist())), _SPLIT_STATS_SCHEMA
        )
        yield pa.record_batch(
            batch.columns + stats.columns, batch.column_names + stats.column_names
        )


def _parse_splits(
    uri: str, delimiter: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = connect(uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        data = _read_split_bytes(filesystem, root, delimiter.encode(), split)
        if data is None or zlib.crc32(data) != split["checksum"]:
            raise OSError(f"{split['path']} has changed while it was being read")
        records = pa.array(data.split(delimiter.encode()), pa.binary()).cast(
            pa.string()
        )
        lengths_with_delimiter = pc.utf8_length(records).to_numpy().astype(
            np.int64
        ) + len(delimiter)
        yield pa.record_batch(
            {
                "path": pa.repeat(split["path"], len(records)),
                "split": pa.repeat(split["split"], len(records)),
                "piece_index": split["first_index"] + np.arange(len(records)),
                "start_pos": split["first_pos"]
                + np.cumsum(lengths_with_delimiter)
                - lengths_with_delimiter,
                "text": records,
            }
        )


def _concatenate(
    source_uri: str, target_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_root), (target_fs, target_root) = connect(source_uri), connect(
        target_uri
    )

    def read_chunks(file: dict) -> Iterator[bytes]:
        for split in file["splits"]:
            with source_fs.open_input_stream(
                f"{source_root}/{file['name']}/{split}", compression=None
            ) as stream:
                yield from iter(partial(stream.read, _SCAN_BYTES), b"")

    for batch in batches:
        for file in batch.to_pylist():
            path = inside(target_root, file["path"])
            target_fs.create_dir(posixpath.dirname(path))
            put_file(target_fs, path, read_chunks(file))
        yield batch.select(["path"])
