"""LLM tokenization jobs: pack documents into training sequences and count tokens without materializing them."""

import json
import math
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from ticketveil.llm.arrays import (
    counts_to_bounds,
    pack,
    positions_in_runs,
    with_memory_release,
    iter_text_slices,
)
from ticketveil.sources.storage import spread

# Vocabularies are broadcast, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Unicode whitespace characters.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Approximate minimum partition size, in documents or bytes of text. Too few documents leave sequences underfilled,
# but with enough text that overhead is negligible.
MIN_POOL = 1024
MIN_POOL_BYTES = 1 << 20

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, entry_id long, sequence_id long, offset long"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Side length of the lookup table of character bigrams that occur within vocabulary pieces.
PAIR_SIDE = 2048

# Maximum entries in each per-task LRU cache (text segments and piece pairs).
CACHE_SIZE = 1 << 18

# (inclusive end index, (piece, length, score, token cost))
Match = tuple[int, tuple[str, int, float, int]]


def _read_vocabulary(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def _load_bpe_ranks(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Load the mergeable ranks and added tokens of a byte-level BPE from a ``tokenizers`` JSON file.

    With these, ``tiktoken`` produces the same token IDs seven times as fast. It applies merges in token ID order,
    so files with a different merge order are rejected.
    """
    config = json.loads(_read_vocabulary(tokenizer_file))
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_plain:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(f"the ids of {tokenizer_file} do not follow its merges")

    # The file stores visible Latin-1 bytes as is and remaps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped_bytes, start=0x100))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    base_vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return {
        token.translate(to_latin).encode("latin-1"): rank
        for token, rank in base_vocab.items()
    }, added_tokens


def _encode_text(encoding: tiktoken.Encoding, text: str, eos_id: int) -> np.ndarray:
    """Encode text as token IDs and append ``eos_id``.

    The regex overflows its stack on a very long whitespace run, unless the run ends the text. To avoid this,
    split before the last character of each such run, where the regex would split anyway.
    """
    runs = (
        re.finditer(f"(?<!{WHITE_SPACE}){WHITE_SPACE}{{100000,}}", text)
        if len(text) > 100_000
        else ()
    )
    bounds = [0, *(run.end() - 1 for run in runs if run.end() < len(text)), len(text)]
    parts = [
        encoding.encode_to_numpy(text[start:end], allowed_special="all")
        for start, end in zip(bounds, bounds[1:])
    ]
    return np.concatenate([*parts, np.array([eos_id], np.uint32)])


def best_fit_decreasing(
    lengths: np.ndarray, bin_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, longest first, into the tightest-fitting bin and return each item's bin ID and offset.

    Uses a segment tree with one leaf per remaining capacity. Each node stores the largest capacity of any open
    bin in its subtree, so the best fit is found by descending left whenever the left subtree has room.
    """
    n_leaves = 1 << bin_size.bit_length()
    tree = [0] * (2 * n_leaves)
    bins_by_capacity = [[] for _ in range(bin_size + 1)]

    def update_tree(capacity: int) -> None:
        node = n_leaves + capacity
        tree[node] = capacity if bins_by_capacity[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if tree[1] < length:
            bin_id, capacity, n_bins = n_bins, bin_size, n_bins + 1
        else:
            node = 1
            while node < n_leaves:
                node = 2 * node + (tree[2 * node] < length)
            capacity = node - n_leaves
            bin_id = bins_by_capacity[capacity].pop()
            update_tree(capacity)
        bin_ids[item_idx], offsets[item_idx] = bin_id, bin_size - capacity
        bins_by_capacity[capacity - length].append(bin_id)
        update_tree(capacity - length)
    return bin_ids, offsets


def _pack_by_pool(
    chunks: pa.Table, seq_len: int, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each ``doc_id``'s chunks round-robin to ``epochs`` pools, then pack each pool into separate bins."""
    doc_codes = (
        chunks["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    pool_ids, bin_ids, offsets = np.zeros((3, len(chunks)), np.int64)
    pool_ids[np.argsort(doc_codes, kind="stable")] = (
        positions_in_runs(np.unique(doc_codes, return_counts=True)[1]) % epochs
    )
    for pool_id in range(epochs):
        first_bin_id = bin_ids[pool_ids < pool_id].max(initial=-1) + 1
        in_pool = pool_ids == pool_id
        local_bin_ids, offsets[in_pool] = best_fit_decreasing(
            chunks["length"].to_numpy()[in_pool], seq_len
        )
        bin_ids[in_pool] = first_bin_id + local_bin_ids
    return bin_ids, offsets


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_file: str,
    seq_len: int = 1024,
    eos_id: int = 0,
    pool_size: int = 16384,
    epochs: int = 1,
    in_order: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``seq_len`` tokens (Ding et al., 2024).

    Each document is encoded, terminated with ``eos_id`` and split into full-length chunks plus a remainder. Full
    chunks form their own sequences. Remainders are never split: each task buffers them and packs them with best-fit
    decreasing once ``pool_size`` have accumulated. Packing needs no shuffle, and the buffer bounds memory use.

    Null or empty text encodes to just ``eos_id``. Every row is packed, including duplicates and rows with a null
    ``doc_id``. Chunks of equal length are ordered by a hash of ``doc_id`` so that task retries are deterministic.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.

    Args:
        epochs: Up to this many rows with the same ``doc_id`` are guaranteed separate sequences. Copies have equal
            lengths, so they would otherwise often be packed together.
        in_order: Process rows in input order, e.g. for a pre-shuffled data mix. The order must be the same on
            every task attempt, as it is when reading from files.

    Returns:
        One row per chunk with ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``; ``ids`` as
        little-endian uint32 values; ``entry_id``, which distinguishes copies of a document; and ``sequence_id``
        with the chunk's ``offset`` in that sequence.
    """
    if seq_len < 1 or epochs < 1:
        raise ValueError("window and epochs must be positive")
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _load_bpe_ranks(tokenizer_file)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch], next_entry_id: int
    ) -> Iterator[pa.RecordBatch]:
        ranks, added_tokens = vocab_broadcast.value
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], 1 << 20)
        ):
            token_ids = [
                _encode_text(encoding, text, eos_id)
                for text in rows["text"].to_pylist()
            ]
            doc_lengths = np.array([len(document) for document in token_ids])
            chunk_counts = -(-doc_lengths // seq_len)
            row_indices = np.repeat(np.arange(len(rows)), chunk_counts)
            starts = positions_in_runs(chunk_counts) * seq_len
            lengths = np.minimum(doc_lengths[row_indices] - starts, seq_len)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": pack(
                        np.concatenate(token_ids, dtype="<u4"),
                        counts_to_bounds(lengths),
                    ),
                    "doc_tokens": doc_lengths[row_indices],
                    "entry_id": next_entry_id + row_indices,
                }
            )
            next_entry_id += len(rows)

    def assign_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        buffer = []
        for chunks in batches:
            is_full = chunks["length"].to_numpy() == seq_len
            full_chunks = pa.Table.from_batches([chunks.filter(is_full)])
            yield full_chunks, np.arange(len(full_chunks)), np.zeros(
                len(full_chunks), np.int64
            )
            if sum(map(len, buffer)) >= pool_size:
                remainders = pa.Table.from_batches(buffer)
                buffer = []
                yield remainders, *_pack_by_pool(remainders, seq_len, epochs)
            buffer.append(chunks.filter(~is_full))
        if buffer:
            remainders = pa.Table.from_batches(buffer)
            yield remainders, *_pack_by_pool(remainders, seq_len, epochs)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = first_id = TaskContext.get().partitionId() << 33
        for chunks, bin_ids, offsets in assign_bins(
            tokenize_and_chunk(batches, first_id)
        ):
            assigned_chunks = chunks.append_column(
                "sequence_id", pa.array(next_sequence_id + bin_ids)
            )
            yield from assigned_chunks.append_column(
                "offset", pa.array(offsets)
            ).to_batches()
            next_sequence_id += int(bin_ids.max(initial=-1)) + 1

    n_rows, n_bytes = docs_df.agg(
        F.count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    coalesced_df = texts_df.coalesce(
        max(1, n_rows // MIN_POOL, n_bytes // MIN_POOL_BYTES)
    )
    ordered_df = (
        coalesced_df
        if in_order
        else coalesced_df.sortWithinPartitions(xxhash64("doc_id"), "text")
    )
    return ordered_df.mapInArrow(with_memory_release(pack_partition), PIECES_SCHEMA)


def assemble_sequences(
    chunks_df: DataFrame, seq_len: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence with ``sequence_id``, chunk ``lengths`` and ``ids``.

    Each sequence is padded to ``seq_len`` with ``pad_id``, unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, 4 * seq_len, lit(pad_id.to_bytes(4, "little")))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            when(bit_count("used") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        )
    )


def pack_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with a checksum of its token IDs."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs_df = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    return pack_sequences(docs_df, tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _count_viterbi_tokens(n_chars: int, matches: list[Match]) -> int:
    """Count the tokens on the highest-scoring (Viterbi) path.

    Matches must be sorted by end index, longest first. On a tie, the earlier match wins.
    A cost of 0 marks an unknown character; consecutive unknown characters count as one token.
    """
    # Entry i describes the best path ending at character i. The sentinel at index -1 is the empty path.
    best_scores = [-math.inf] * n_chars + [0.0]
    counts = [0] * (n_chars + 1)
    last_costs = [1] * (n_chars + 1)
    for end, (_, length, score, cost) in matches:
        prev = end - length
        if (path_score := best_scores[prev] + score) > best_scores[end]:
            best_scores[end], counts[end], last_costs[end] = (
                path_score,
                counts[prev] + (cost or last_costs[prev]),
                cost,
            )
    return counts[n_chars - 1]


def _count_bpe_tokens(
    n_chars: int, matches: list[Match], is_valid_pair: Callable[[str, str], bool]
) -> int:
    """Count BPE tokens by backtracking to find the unique path on which all adjacent pieces form valid pairs.

    At most one such path reaches any position, so each match is tried at most once.
    """
    candidates = [[] for _ in range(n_chars)]
    for end, match in matches:
        candidates[end + 1 - match[1]].append(match)
    stack, (start, prev_piece, count, last_cost) = [], (0, "", 0, 1)
    while start < n_chars:
        if not candidates[start]:
            start, prev_piece, count, last_cost = stack.pop()
            continue
        piece, length, _, cost = candidates[start].pop()
        if is_valid_pair(prev_piece, piece):
            stack.append((start, prev_piece, count, last_cost))
            start = start + length
            prev_piece = piece
            count = count + (cost or last_cost)
            last_cost = cost
    return count


def _make_token_counter(
    model: sentencepiece.SentencePieceProcessor, with_merges: bool = False
) -> Callable[[list[str]], np.ndarray]:
    """Build a function that returns one row per text: its unigram count, plus its BPE count if ``with_merges``."""
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in reserved_checks)
    }
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (piece, len(piece), score, 1))
    automaton.make_automaton()
    alphabet = {piece for piece in scores if len(piece) == 1}
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    has_byte_fallback = any(map(model.is_byte, piece_ids))

    # Every path has a token boundary between characters that no piece spans, so the segments between such boundaries
    # can be counted independently and cached. Collisions in this table only make segments longer than necessary.
    is_spanned = np.zeros((PAIR_SIDE, PAIR_SIDE), bool)
    is_known = np.zeros(sys.maxunicode + 1, bool)
    for first, second in {pair for piece in scores for pair in pairwise(piece)}:
        is_spanned[ord(first) % PAIR_SIDE, ord(second) % PAIR_SIDE] = True
    is_known[list(map(ord, alphabet))] = True

    @lru_cache(CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        """Check whether BPE (highest score first, then leftmost) encodes ``left + right`` as exactly these pieces."""
        symbols = list(left + right)
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])

    @lru_cache(CACHE_SIZE)
    def count_segment(segment: str) -> tuple[int, ...]:
        matches = list(automaton.iter(segment))
        if not alphabet.issuperset(segment):
            matches += [
                (
                    end,
                    (
                        character,
                        1,
                        unknown_score,
                        len(character.encode()) if has_byte_fallback else 0,
                    ),
                )
                for end, character in enumerate(segment)
                if character not in alphabet
            ]
            matches.sort(key=lambda match: match[0])
        n_tokens = _count_viterbi_tokens(len(segment), matches)
        return (
            (n_tokens, _count_bpe_tokens(len(segment), matches, is_valid_pair))
            if with_merges
            else (n_tokens,)
        )

    def count_batch(texts: list[str]) -> np.ndarray:
        normalized = [model.normalize(text) for text in texts]
        joined = "".join(normalized)
        bounds = counts_to_bounds([len(text) for text in normalized])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        utf8 = np.frombuffer(joined.encode(), np.uint8)
        buckets = code_points % PAIR_SIDE
        in_vocab = is_known[code_points]
        is_split = np.ones(len(code_points) + 1, bool)
        is_split[1:-1] = ~is_spanned[buckets[:-1], buckets[1:]] & (
            in_vocab[:-1] | in_vocab[1:]
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        byte_offsets = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
        segments = pack(utf8, byte_offsets[splits]).dictionary_encode()
        segment_counts = [
            count_segment(segment)
            for segment in segments.dictionary.cast(pa.string()).to_numpy(
                zero_copy_only=False
            )
        ]
        counts = np.array(segment_counts, np.int64).reshape(-1, 1 + with_merges)[
            segments.indices.to_numpy()
        ]
        return np.column_stack(
            [
                np.diff(counts_to_bounds(column)[np.searchsorted(splits, bounds)])
                for column in counts.T
            ]
        )

    return count_batch


def count_tokens(
    docs_df: DataFrame, model_file: str, with_merges: bool = False
) -> DataFrame:
    """Count each text's tokens under a unigram tokenizer without materializing them.

    ``model_file`` is a SentencePiece model that supplies the normalizer, the pieces and their scores.
    Aho-Corasick finds all pieces in a word, and a Viterbi pass tracks only the best score and its token count.
    Semantics match the unigram model in ``tokenizers``: scores are summed in double precision, and ties go to
    the longer final piece. With byte fallback, an unknown character costs one token per byte; otherwise,
    consecutive unknown characters count as one token.

    Produces one row per input row, including duplicates and rows with a null ``doc_id``. Null or empty text has
    zero tokens, and text is never truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        with_merges: Also count BPE tokens in a second pass over the matches. Use this for models trained as BPE,
            whose tokenizer follows the merge order instead of the highest-scoring path. User-defined symbols are
            treated as regular pieces.

    Returns:
        ``doc_id``, ``n_bytes`` and ``n_tokens``, plus ``n_bpe_tokens`` if ``with_merges`` is set.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _read_vocabulary(model_file)
    )
    field_names = ["n_tokens", "n_bpe_tokens"] if with_merges else ["n_tokens"]

    @arrow_udf(StructType([StructField(name, LongType()) for name in field_names]))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, count_batch = (
            sentencepiece.SentencePieceProcessor(model_proto=model_broadcast.value),
            None,
        )
        for texts in batches:
            count_batch = count_batch or _make_token_counter(model, with_merges)
            counts = np.concatenate(
                [
                    count_batch(texts[part].to_pylist())
                    for part in iter_text_slices(texts, 1 << 20)
                ]
            )
            yield pa.StructArray.from_arrays(list(counts.T), field_names)

    text = coalesce("text", lit(""))
    return docs_df.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        count_tokens_udf(make_valid_utf8(text)).alias("counts"),
    ).select("doc_id", "n_bytes", "counts.*")


def count_document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute unigram and BPE token counts for every document using the 32,000-piece vocabulary."""
    model_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    docs_df = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    return count_tokens(docs_df, model_file, with_merges=True)
