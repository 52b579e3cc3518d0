"""Split large JSON files into chunks that Spark can parse in parallel.

Most of such a file is in the arrays directly under its top-level value. A task streams the file block by block, tracks
the nesting depth, and emits these arrays as chunks of complete elements. It neither parses nor validates the JSON: the
file is valid if and only if all its chunks are.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ticketveil.sources.storage import hadoop_path, get_parallelism
from ticketveil.sources.text_files import PROBLEMS, connect, inside

CHUNK_BYTES = 4 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "array": pa.int64(),
        "first_index": pa.int64(),
        "json": pa.string(),
    }
)

_BYTES = np.arange(256)
_IS_STRUCTURAL_BYTE = np.isin(_BYTES, list(b'"[]{},'))
_DEPTH_CHANGE = np.isin(_BYTES, list(b"[{")).astype(np.int64) - np.isin(
    _BYTES, list(b"]}")
)


def read_json_chunks(
    files_df: DataFrame, folder: str, placeholder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each ``path`` in ``files_df`` as ``json`` chunks, each at most about ``chunk_bytes`` or a single element.

    A chunk of the n-th ``array`` is itself a JSON array, and ``first_index`` is its first element's index in the source
    array. One more row, with a null ``array``, holds the rest of the file, with each array's elements replaced by
    ``placeholder % n``. If the file cannot be read as UTF-8, that row's ``json`` is null.
    """
    spark = files_df.sparkSession
    uri = hadoop_path(spark, folder)[1].toString()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with filesystem.open_input_stream(
                    inside(root, path), compression=None
                ) as stream:
                    blocks = iter(partial(stream.read, chunk_bytes), b"")
                    for array_index, first_index, data in _iter_chunks(
                        blocks, placeholder.encode(), chunk_bytes
                    ):
                        yield pa.record_batch(
                            [[path], [array_index], [first_index], [data.decode()]],
                            schema=_CHUNK_SCHEMA,
                        )
            except tuple(PROBLEMS):
                yield pa.RecordBatch.from_pylist([{"path": path}], _CHUNK_SCHEMA)

    paths_df = files_df.select("path").repartition(
        get_parallelism(spark), xxhash64("path")
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def _split_at_second_level(blocks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Split a file at each bracket and comma at nesting depth 2, yielding the preceding bytes and the delimiter.

    The delimiter is empty at the end of a block.
    """
    pending_escape, in_string, depth = b"", 0, 0
    for block in blocks:
        masked = (
            (pending_escape + block)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")[len(pending_escape) :]
        )
        pending_escape = b"\\" * masked.endswith(b"\\")
        data = np.frombuffer(masked, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
        is_quote = data[offsets] == ord('"')
        offsets = offsets[((in_string + np.cumsum(is_quote)) % 2 == 0) & ~is_quote]
        depth_changes = _DEPTH_CHANGE[data[offsets]]
        levels = depth + np.cumsum(depth_changes) + (depth_changes < 0)
        in_string = (in_string + is_quote.sum()) % 2
        depth = depth + depth_changes.sum()

        start = 0
        for offset in offsets[levels == 2].tolist():
            yield block[start:offset], block[offset : offset + 1]
            start = offset + 1
        yield block[start:], b""


def _iter_chunks(
    blocks: Iterable[bytes], placeholder: bytes, chunk_bytes: int
) -> Iterator[tuple[int | None, int, bytes]]:
    envelope = bytearray()
    elements = None
    array_index = -1
    for data, delimiter in _split_at_second_level(blocks):
        if elements is None:
            envelope += data + delimiter
            if delimiter == b"[":
                elements = bytearray()
                array_index = array_index + 1
                first_index = 0
                comma_count = 0
            continue
        elements += data
        comma_count += delimiter == b","
        if delimiter in (b"]", b"}") or (delimiter and len(elements) >= chunk_bytes):
            # A missing element before or after a comma is invalid JSON and must not become a valid empty array.
            yield array_index, first_index, b"[%b]" % (
                elements if elements.strip() or not comma_count else b","
            )
            elements, first_index = bytearray(), comma_count
            if delimiter != b",":
                envelope += placeholder % array_index + delimiter
                elements = None
        else:
            elements += delimiter
    yield None, 0, envelope + (elements or b"")
