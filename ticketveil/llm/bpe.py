"""Distributed BPE encoding and decoding, with deduplication so that content shared by documents is encoded once.

1. Split each text by content-defined chunking with a rolling hash. A boundary depends only on the bytes just before
   it, so a passage yields the same chunks wherever it occurs. Boundaries can fall anywhere, mostly inside words.
2. Count chunk fingerprints across the corpus. A chunk that occurs in several texts is encoded once, and its token
   IDs are joined back to those texts. All other chunks are encoded locally.
3. Re-encode the text around each boundary, where a chunk's IDs differ from those of the full text. The window
   grows until its IDs exactly match those of the chunks on both sides.

Fingerprints are shuffled for all texts, but text and token IDs only for those that share a chunk.
"""

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    getbit,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ticketveil.functions.skew import join_skewed
from ticketveil.llm.arrays import (
    counts_to_bounds,
    mix64,
    pack,
    positions_in_runs,
    iter_text_slices,
    unpack,
)
from ticketveil.llm.bpe_codec import ID, Decoder, Encoder, concat_id_runs, word_starts
from ticketveil.sources.storage import ensure_checkpoint_dir, spread

# Gear hash lookup table. Each step computes (hash << 1) + GEAR[byte], so a 16-bit hash covers the last 16 bytes.
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
GEAR_WINDOW = 16

# Maximum size, in 64-bit words, of the Bloom filter of texts that share a chunk, which uses about 16 bits per text.
# A saturated filter only lets more false positives into the join.
MAX_BITMAP_WORDS = 1 << 20

# Bytes of text that a task processes at a time.
SLICE_BYTES = 2 << 20

# Length of the SHA-256 prefix that identifies a chunk. Its first eight bytes are the fingerprint, used only for routing.
DIGEST_BYTES = 16


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given ranges of an array into a binary column, one range per row."""
    lengths = ends - starts
    return pack(
        data[np.repeat(starts, lengths) + positions_in_runs(lengths)],
        counts_to_bounds(lengths),
    )


class Chunks:
    """Content-defined chunks of about ``chunk_bytes`` each, split where the rolling hash falls below a threshold.

    Attributes:
        data, text_bounds: The UTF-8 bytes of all texts, and the offsets of each text in them.
        bounds, firsts: The offsets of each chunk, and the index in ``bounds`` of each text boundary.
        texts, digests: The bytes and the digest of each chunk.
    """

    def __init__(self, texts: pa.Array, chunk_bytes: int):
        self.data, self.text_bounds = unpack(texts, np.uint8)
        rolling_hashes, step = GEAR.take(self.data), 1
        while step < GEAR_WINDOW:
            rolling_hashes[step:] += rolling_hashes[:-step] << step
            step *= 2

        cut_points = np.flatnonzero(
            rolling_hashes < max(1, (1 << GEAR_WINDOW) // chunk_bytes)
        )
        text_starts = self.text_bounds[
            np.searchsorted(self.text_bounds, cut_points, "right") - 1
        ]
        # Drop cut points that hash bytes of the previous text, split a UTF-8 character, or closely follow another.
        cut_points = cut_points[
            (cut_points - text_starts >= GEAR_WINDOW)
            & (self.data[cut_points] & 0xC0 != 0x80)
        ]
        self.bounds = np.union1d(
            cut_points[np.diff(cut_points, prepend=-chunk_bytes) > GEAR_WINDOW],
            self.text_bounds,
        )
        self.firsts = np.searchsorted(self.bounds, self.text_bounds)

        self.texts = pack(self.data, self.bounds)
        digests = [
            hashlib.sha256(chunk).digest()[:DIGEST_BYTES]
            for chunk in self.texts.to_numpy(zero_copy_only=False)
        ]
        self.digests = pa.array(digests, pa.binary())

    @property
    def fingerprints(self) -> np.ndarray:
        return unpack(self.digests, np.int64)[0][:: DIGEST_BYTES // 8]


def merge_chunk_encodings(
    chunks: Chunks, chunk_encodings: pa.Array, encoder: Encoder
) -> pa.Array:
    """Merge independently encoded chunks into the token IDs of the full texts.

    Each chunk drops a *margin* of whole words at each cut point and keeps the IDs of the *core* between them. The *gap*
    between consecutive cores is re-encoded. It matches a chunk if the margin, encoded alone, has the same IDs as it
    does within the chunk, and the gap has the same token next to the core. Every pair of adjacent tokens in the result
    is then adjacent in some valid encoding, which under BPE guarantees that the full encoding is correct. A mismatched
    margin is doubled, and a chunk whose margins meet is re-encoded entirely as part of a gap.
    """
    data = chunks.data
    word_bounds = word_starts(chunks.data, chunks.text_bounds)
    ids, id_bounds = unpack(chunk_encodings, ID)
    chunk_ranges = np.stack([chunks.bounds[:-1], chunks.bounds[1:]])
    nearest_words = np.stack(
        [
            np.searchsorted(word_bounds, chunk_ranges[0]),
            np.searchsorted(word_bounds, chunk_ranges[1], "right") - 1,
        ]
    )
    margins = np.where(np.isin(chunk_ranges, chunks.text_bounds), 0, [[1], [-1]])

    while True:
        core_starts, core_ends = word_bounds.take(nearest_words + margins, mode="clip")
        cores = np.flatnonzero(core_starts < core_ends)
        core_starts = core_starts[cores]
        core_ends = core_ends[cores]
        id_starts = id_bounds[cores]
        id_ends = id_bounds[cores + 1]
        # Cores and gaps alternate, and together they cover each text.
        segment_bounds = np.unique(
            np.concatenate([core_starts, core_ends, chunks.text_bounds])
        )
        core_segments = np.searchsorted(segment_bounds, core_starts)
        gap_ends = segment_bounds[1:].copy()
        gap_ends[core_segments] = core_starts
        starts = np.concatenate(
            [chunk_ranges[0, cores], core_ends, segment_bounds[:-1]]
        )
        encoded = encoder.encode(
            _extract_byte_ranges(
                data,
                starts,
                np.concatenate([core_starts, chunk_ranges[1, cores], gap_ends]),
            )
        )
        heads = encoded[: len(cores)]
        tails = encoded[len(cores) : 2 * len(cores)]
        gaps = encoded[2 * len(cores) :]

        core_id_starts = np.minimum(
            id_starts + pc.binary_length(heads).to_numpy() // ID.itemsize, id_ends
        )
        core_id_ends = np.maximum(
            id_ends - pc.binary_length(tails).to_numpy() // ID.itemsize, core_id_starts
        )
        is_mismatch = np.zeros(margins.shape, bool)
        for side, margin_ids, ids_in_chunk, gap_segments, boundary_slice in (
            (
                0,
                heads,
                _extract_byte_ranges(ids, id_starts, core_id_starts),
                core_segments - 1,
                (-ID.itemsize,),
            ),
            (
                1,
                tails,
                _extract_byte_ranges(ids, core_id_ends, id_ends),
                core_segments + 1,
                (0, ID.itemsize),
            ),
        ):
            gap_ids = gaps.take(np.clip(gap_segments, 0, len(gaps) - 1))
            boundary_matches = pc.equal(
                pc.binary_slice(margin_ids, *boundary_slice),
                pc.binary_slice(gap_ids, *boundary_slice),
            )
            is_mismatch[side, cores] = ~np.asarray(
                pc.and_(pc.equal(margin_ids, ids_in_chunk), boundary_matches)
            )
        if not margins[is_mismatch].any():
            break
        margins[is_mismatch] *= 2

    core_encodings = pack(
        ids, np.append(np.column_stack([core_id_starts, core_id_ends]), len(ids))
    )
    take_indices = len(core_encodings) + np.arange(len(gaps))
    take_indices[core_segments] = 2 * np.arange(len(cores))
    return concat_id_runs(
        pa.concat_arrays([core_encodings, gaps]).take(take_indices),
        np.searchsorted(segment_bounds, chunks.text_bounds),
    )


def _split_by_shared_key(
    df: DataFrame, shared_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``shared_keys_df`` and all other rows."""
    n_words = min(
        MAX_BITMAP_WORDS,
        1 + shared_keys_df.agg(approx_count_distinct("key")).first()[0] // 4,
    )
    word_index = pmod(shiftright("key", 6), lit(n_words))
    bit_index = pmod("key", lit(64)).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap_df = shared_keys_df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    joined_df = df.join(broadcast(bitmap_df), word_index == col("word"), "left")
    is_set = getbit(zeroifnull("bits"), bit_index) == 1
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)


def encode_texts(
    docs_df: DataFrame, tokenizer_file: str, chunk_bytes: int = 512
) -> DataFrame:
    """Encode each text to the same IDs the tokenizer would produce. ``chunk_bytes`` only affects how much is reused.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``. Null or empty texts
    have no IDs, and invalid UTF-8 is read with replacement characters. Texts are never truncated. Ties between merges
    are broken as in the tokenizer. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces
    empty output.

    To avoid skew, duplicate texts get a separate join key per input partition, and frequent chunks are salted.

    Returns:
        A DataFrame with ``doc_id``; ``ids``, packed as little-endian uint32; ``n_chunks``; and ``n_shared``, the
        number of chunks that reused a corpus-wide shared encoding.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    ensure_checkpoint_dir(docs_df.sparkSession)
    encoder = docs_df.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def iter_chunked_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES)
        ):
            yield rows, Chunks(rows["text"], chunk_bytes)

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunks in iter_chunked_batches(batches):
            fingerprints = pa.ListArray.from_arrays(chunks.firsts, chunks.fingerprints)
            yield pa.record_batch({"key": rows["key"], "held": fingerprints})

    def encode_owned_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunks in iter_chunked_batches(batches):
            # Add the row index so that a fingerprint only matches within the text that owns the chunk.
            chunk_keys = chunks.fingerprints + np.repeat(
                np.arange(len(rows)), np.diff(chunks.firsts)
            )
            owned_keys = (
                rows["owned"].flatten().to_numpy()
                + rows["owned"].value_parent_indices().to_numpy()
            )
            owned_indices = np.intersect1d(chunk_keys, owned_keys, return_indices=True)[
                1
            ]
            columns = {
                "fingerprint": chunks.fingerprints[owned_indices],
                "digest": chunks.digests.take(owned_indices),
            }
            yield pa.record_batch(
                columns
                | {"ids": encoder.value.encode(chunks.texts.take(owned_indices))}
            )

    def assemble_encodings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunks in iter_chunked_batches(batches):
            digests, ids = (
                column.cast(pa.binary())
                for column in rows["shared"].flatten().flatten()
            )
            shared_indices = pc.index_in(chunks.digests, digests)
            local_chunks = chunks.texts.filter(
                shared_indices.is_null()
            ).dictionary_encode()
            ids = pa.concat_arrays([ids, encoder.value.encode(local_chunks.dictionary)])
            local_indices = pc.add(
                local_chunks.indices, pa.scalar(len(digests), pa.int32())
            )
            chunk_encodings = ids.take(
                pc.replace_with_mask(
                    shared_indices, shared_indices.is_null(), local_indices
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "ids": merge_chunk_encodings(
                        chunks, chunk_encodings, encoder.value
                    ),
                    "n_chunks": np.diff(chunks.firsts),
                    "n_shared": np.diff(
                        counts_to_bounds(np.asarray(shared_indices.is_valid()))[
                            chunks.firsts
                        ]
                    ),
                }
            )

    # If the input is partitioned differently when re-read, the join keys won't match and chunks are encoded locally.
    texts_df = docs_df.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    keyed_df = texts_df.withColumn("key", xxhash64("text", spark_partition_id()))
    fingerprints_df = (
        keyed_df.drop("doc_id")
        .mapInArrow(fingerprint_chunks, "key long, held array<long>")
        .checkpoint()
    )
    chunk_refs_df = fingerprints_df.select(
        "key", explode(array_distinct("held")).alias("fingerprint")
    )
    duplicate_chunks_df = (
        chunk_refs_df.groupBy("fingerprint")
        .agg(F.min("key").alias("key"), count("*").alias("texts"))
        .filter(col("texts") > 1)
        .checkpoint()
    )
    shared_refs_df = join_skewed(
        chunk_refs_df,
        duplicate_chunks_df.select("fingerprint").hint("merge"),
        "fingerprint",
        "left_semi",
    )
    shared_refs_df = shared_refs_df.distinct().checkpoint()

    candidates_df, unshared_df = _split_by_shared_key(keyed_df, shared_refs_df)
    candidates_df = candidates_df.repartition("key")
    owners_df = duplicate_chunks_df.groupBy("key").agg(
        collect_list("fingerprint").alias("owned")
    )
    encoded_chunks_df = (
        candidates_df.join(owners_df.hint("merge"), "key")
        .dropDuplicates(["key"])
        .mapInArrow(encode_owned_chunks, "fingerprint long, digest binary, ids binary")
    )
    shared_encodings_df = (
        join_skewed(shared_refs_df, encoded_chunks_df.hint("merge"), "fingerprint")
        .groupBy("key")
        .agg(collect_list(struct("digest", "ids")).alias("shared"))
    )
    schema = StructType(
        [
            docs_df.schema["doc_id"],
            *StructType.fromDDL("ids binary, n_chunks long, n_shared long"),
        ]
    )
    enriched_df = candidates_df.join(
        shared_encodings_df.hint("merge"), "key", "left"
    ).unionByName(unshared_df, allowMissingColumns=True)
    return enriched_df.mapInArrow(assemble_encodings, schema)


def decode_texts(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the output of :func:`encode_texts` without a shuffle, returning ``doc_id``, ``ids`` and ``text``.

    Special tokens are kept, and out-of-vocabulary IDs are skipped. Null or empty ``ids`` decode to an empty string.
    Each input row produces one output row, regardless of length or duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    decoder = encoded_df.sparkSession.sparkContext.broadcast(Decoder(tokenizer_file))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["ids"], SLICE_BYTES)
        ):
            yield rows.append_column(
                "text", decoder.value.decode(rows["ids"].fill_null(b""))
            )

    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(
        decode_batches, StructType([*ids_df.schema, *StructType.fromDDL("text string")])
    )


def encode_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the IDs and decoded text."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs_df = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    return decode_texts(encode_texts(docs_df, tokenizer_file), tokenizer_file).select(
        "doc_id",
        floor(length("ids") / ID.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
