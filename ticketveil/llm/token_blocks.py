"""A pre-tokenized corpus for jobs that alternate between processing its texts and its vocabulary.

Texts are stored in dictionary-encoded *blocks*, each with its own dictionary. The vocabulary is hash-partitioned into
*shards*. A block and a shard agree on the order of the words they share, so a message between them is one small packed
array that omits the words themselves. Each word takes one entry per block, regardless of its frequency.

Both tables are bucketed on shared storage, so they survive executor loss and only messages are shuffled.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketveil.llm.arrays import (
    ROW_BYTES,
    counts_to_bounds,
    hash_ranges,
    iter_text_slices,
    unpack,
)
from ticketveil.sources.storage import new_scratch_path, get_parallelism

# End-of-text token, also used as the start-of-text marker. It cannot collide with a word.
END_TOKEN = b"\n"

# Target sizes: bytes of text per block, and block dictionary entries per shard.
BLOCK_BYTES = 32 << 20
SHARD_ENTRIES = 1 << 18

# Arrays are stored compressed in binary columns. A block's dictionary is sorted by hash.
_BLOCKS_SCHEMA = "block long, n_words long, rows binary, tokens binary, letters binary, lengths binary, counts binary"
_SHARDS_SCHEMA = "shard long, letters binary, lengths binary, counts binary, blocks binary, sizes binary, places binary"

Task = Callable[[pa.Table, pa.Table], pa.Table]


def compress_integers(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest type that fits, split into byte planes and compress with zstd."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = pa.compress(
        downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )
    return (len(downcast) << 8 | downcast.itemsize).to_bytes(8) + planes


def unsqueezed(cell: pa.Scalar) -> np.ndarray:
    """Decompress a value written by :func:`compress_integers`, keeping its downcast unsigned type."""
    data = cell.as_buffer()
    count, width = divmod(int.from_bytes(data[:8].to_pybytes()), 1 << 8)
    planes = np.frombuffer(
        pa.decompress(data[8:], count * width, "zstd"), np.uint8
    ).reshape(width, count)
    return np.stack(list(planes), axis=1).view(f"u{width}").ravel()


def field(row: pa.Table, name: str) -> np.ndarray:
    """Decompress a column of a single-row block or shard table into an int64 array."""
    return unsqueezed(row[name][0]).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hashes used to partition words. Equality checks always compare the words' bytes."""
    data, bounds = unpack(words, np.uint8)
    return hash_ranges(data, bounds[:-1], bounds[1:])


def _assign_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    return ((word_hashes(words) >> 32) * n_shards >> 32).astype(np.int64)


def _encode_word_counts(words: pa.Array, counts: np.ndarray) -> dict[str, bytes]:
    word_bytes, bounds = unpack(words, np.uint8)
    return {
        "letters": compress_integers(word_bytes),
        "lengths": compress_integers(np.diff(bounds)),
        "counts": compress_integers(counts),
    }


def decode_word_counts(rows: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Decode the words and their counts, concatenated in row order."""
    word_bytes, lengths, counts = (
        np.concatenate(list(map(unsqueezed, rows[name])))
        for name in ("letters", "lengths", "counts")
    )
    buffers = [None, pa.py_buffer(counts_to_bounds(lengths)), pa.py_buffer(word_bytes)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ), counts.astype(np.int64)


def read_block_rows(block: pa.Table) -> pa.Table:
    """Read a block's rows (``doc_id``, ``counted`` and ``n_tokens``) in the same order as its tokens."""
    return pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()


def scatter_to_blocks(shard: pa.Table, **word_values: np.ndarray) -> pa.Table:
    """Build one message for each block that shares words with the shard, containing the values for those words."""
    bounds = counts_to_bounds(field(shard, "sizes"))
    word_indices = field(shard, "places")
    parts = [word_indices[start:end] for start, end in pairwise(bounds)]
    columns = {
        name: [compress_integers(values[part]) for part in parts]
        for name, values in word_values.items()
    }
    return pa.table(
        {
            "block": field(shard, "blocks"),
            "shard": pa.repeat(shard["shard"][0], len(parts)),
            **columns,
        }
    )


def gather_from_shards(messages: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's messages into one value per dictionary word, plus the bounds of each shard's slice."""
    parts = list(map(unsqueezed, messages[name]))
    return np.concatenate(parts, dtype=np.int64, casting="unsafe"), counts_to_bounds(
        list(map(len, parts))
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into lowercase words, followed by an empty string as the end marker."""
    # Trimming and then appending a space makes the split yield exactly one trailing empty string.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )


def _build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokenized = [_tokenize(batch["text"]) for batch in batches]
    encoded = (
        pa.chunked_array([part.flatten().cast(pa.binary()) for part in tokenized])
        .dictionary_encode()
        .chunks
    )
    words = pc.if_else(
        pc.equal(encoded[-1].dictionary, b""), END_TOKEN, encoded[-1].dictionary
    )
    order = np.argsort(word_hashes(words))
    tokens = np.argsort(order).astype(np.uint32)[
        np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
    ]

    rows = pa.Table.from_batches(batches).select(["doc_id", "counted"]).combine_chunks()
    rows = rows.append_column(
        "n_tokens", pa.concat_arrays([part.value_lengths() for part in tokenized])
    )
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), rows.schema) as stream:
        stream.write(rows)
    counts = np.bincount(
        tokens[np.repeat(rows["counted"], rows["n_tokens"])], minlength=len(words)
    )
    columns = {
        "rows": sink.getvalue().to_pybytes(),
        "tokens": compress_integers(tokens),
        **_encode_word_counts(words.take(order), counts),
    }
    return pa.RecordBatch.from_pylist(
        [{"block": batches[0]["row"][0].as_py(), "n_words": len(words), **columns}]
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for rows in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], min(BLOCK_BYTES, 1 << 20))
    ):
        buffer.append(rows)
        buffered_bytes += rows["text"].nbytes + ROW_BYTES * len(rows)
        if buffered_bytes >= BLOCK_BYTES:
            yield _build_block(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block(buffer)


def _build_shard(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("block")
    words, counts = decode_word_counts(entries)
    encoded = words.dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    routing = {
        "blocks": entries["block"].to_numpy(),
        "sizes": entries["size"].to_numpy(),
        "places": word_indices,
    }
    columns = _encode_word_counts(
        encoded.dictionary, np.bincount(word_indices, counts).astype(np.int64)
    )
    columns |= {name: compress_integers(values) for name, values in routing.items()}
    return pa.Table.from_pylist([{"shard": entries["shard"][0].as_py(), **columns}])


def _materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write rows to a bucketed table so Spark knows their partitioning. Drop the catalog entry once it is resolved."""
    spark = rows.sparkSession
    table_name = f"{key}s_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_parallelism(spark), key).options(
        path=new_scratch_path(spark, key), compression="none"
    )
    writer.option("parquet.enable.dictionary", False).saveAsTable(table_name, "parquet")
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


class TokenizedCorpus:
    """A corpus in which each ``text`` is ASCII-lowercased, split on ASCII whitespace and followed by the end token.

    All rows are included, even duplicates and rows with a null ``doc_id``. A null text is treated as empty.
    Text is never shuffled.

    Args:
        counted: A predicate selecting the rows that contribute to the word counts. Defaults to all rows.

    Attributes:
        blocks: One row per ``block``, with its ``tokens`` and its ``rows`` (see :func:`read_block_rows`).
        shards: One row per ``shard``, with its words (see :func:`decode_word_counts`). For each of the ``blocks``
            that shares words with it, ``sizes`` holds the number of shared words and ``places`` their indices.
    """

    def __init__(self, docs: DataFrame, counted: Column | None = None):
        texts = docs.select(
            col("doc_id").cast("long"),
            coalesce("text", lit("")).alias("text"),
            (lit(True) if counted is None else coalesce(counted, lit(False))).alias(
                "counted"
            ),
            monotonically_increasing_id().alias("row"),
        )
        self.blocks = _materialize_bucketed(
            texts.mapInArrow(_build_blocks, _BLOCKS_SCHEMA), "block"
        )
        n_entries, n_blocks = self.blocks.agg(
            zeroifnull(F.sum("n_words")), F.count("*")
        ).first()
        self._n_shards = n_shards = max(1, n_blocks, -(-n_entries // SHARD_ENTRIES))

        def partition_dictionaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                words, counts = decode_word_counts(block)
                shards, starts = np.unique(
                    _assign_shards(words, n_shards), return_index=True
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "block": block["block"][0].as_py(),
                            "size": end - start,
                        }
                        | _encode_word_counts(words[start:end], counts[start:end])
                        for shard, (start, end) in zip(
                            shards.tolist(), pairwise([*starts.tolist(), len(words)])
                        )
                    ]
                )

        entries = self.blocks.select(
            "block", "letters", "lengths", "counts"
        ).mapInArrow(
            partition_dictionaries,
            "shard long, block long, size long, letters binary, lengths binary, counts binary",
        )
        by_shard = entries.repartition(
            get_parallelism(docs.sparkSession), "shard"
        ).groupBy("shard")
        self.shards = _materialize_bucketed(
            by_shard.applyInArrow(_build_shard, _SHARDS_SCHEMA), "shard"
        )

    def at_blocks(self, messages: DataFrame, task: Task, schema: str) -> DataFrame:
        """Apply ``task`` to each block and its cogrouped messages, sorted by shard."""
        blocks = self.blocks.select("block", "rows", "tokens").groupBy("block")
        grouped_messages = messages.groupBy("block")
        return blocks.cogroup(grouped_messages).applyInArrow(
            lambda block, msgs: task(block, msgs.sort_by("shard")), schema
        )

    def at_shards(self, messages: DataFrame, task: Task, schema: str) -> DataFrame:
        """Apply ``task`` to each shard and its cogrouped messages."""
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        cogrouped = self.shards.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, msgs: task(shard, msgs) if len(shard) else empty_table, schema
        )

    def addressed(self, rows: DataFrame) -> DataFrame:
        """Add a ``shard`` column with the shard ID of each row's ``word``."""
        n_shards = self._n_shards

        @arrow_udf("long")
        def get_shard_ids(words: pa.Array) -> pa.Array:
            return pa.array(_assign_shards(words, n_shards))

        return rows.withColumn("shard", get_shard_ids("word"))
