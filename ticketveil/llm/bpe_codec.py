"""Executor-side encoding and decoding of short texts with a BPE tokenizer in the ``tokenizers`` JSON format.

Each distinct word in a column is encoded once. Merges for ordinary words are vectorized, which is several times
faster than ``tokenizers``. Other words and unsupported tokenizer configurations fall back to that library.
"""

import json
import os
import sys
import unicodedata
from array import array
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ticketveil.llm.arrays import counts_to_bounds, pack, unpack

# Larger tokenizer files are rejected because their content is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20

# Vectorized merging takes one iteration per merge of the longest word, so words over this many bytes use the library.
MAX_PLAIN_WORD_LENGTH = 64

# Token IDs are packed as little-endian uint32.
ID = np.dtype("<u4")

# Normalizers that map each plain character independently, provided there is no consecutive whitespace.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Default pre-tokenization pattern for byte-level BPE.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Sentinel for any character that is not plain, as defined in _ArrayMerger.
NOT_PLAIN = "\uffff"


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of all text boundaries and of each space known not to follow Unicode whitespace."""
    spaces = 1 + np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20))
    # All non-ASCII whitespace has a UTF-8 lead byte of 0xC2, or 0xE1 to 0xE3.
    third_last, second_last = (
        data.take(spaces - lookback, mode="clip") for lookback in (3, 2)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        spaces[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = is_start[bounds] = True
    return np.flatnonzero(is_start)


def concat_id_runs(packed_ids: pa.Array, group_bounds: np.ndarray) -> pa.Array:
    """Concatenate the rows of packed token IDs between consecutive ``group_bounds`` into one row per group."""
    ids, bounds = unpack(packed_ids, ID)
    return pack(ids, bounds[group_bounds])


def _steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _piece_pattern(config: dict) -> str | None:
    """Return the pre-tokenization pattern of a byte-level tokenizer, or None if its configuration is unsupported."""
    model = config["model"]
    normalizers = _steps(config["normalizer"], "normalizers")
    if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        return None
    if any(step not in LOCAL_NORMALIZERS for step in normalizers):
        return None
    if normalizers and any(token["normalized"] for token in config["added_tokens"]):
        return None
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


class _ArrayMerger:
    """Vectorized byte-level BPE for words made of plain characters.

    A character is plain if it does not combine with a preceding character, it normalizes to a single character, and
    both have the same category as in Unicode 3.2, so that all libraries classify them the same way.
    """

    def __init__(self, tokenizer: Tokenizer, model: dict, pattern: str):
        def is_stable(char: str) -> bool:
            category = unicodedata.category(char)
            is_combining = category[0] == "M" or "\u1100" <= char <= "\u11ff"
            is_ambiguous = category in ("Cn", "Cs", "Cf") or "\x1c" <= char <= "\x1f"
            return not (
                is_combining or is_ambiguous
            ) and category == unicodedata.ucd_3_2_0.category(char)

        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        normalized_forms = (
            normalize(char) if is_stable(char) else ""
            for char in map(chr, range(0x10000))
        )
        self._forms = "".join(
            form if len(form) == 1 and is_stable(form) else NOT_PLAIN
            for form in normalized_forms
        )
        self._pattern = regex.compile(pattern)

        # The byte-level alphabet maps visible Latin-1 bytes to themselves, and the rest to code points from U+0100 on.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        alphabet = [
            chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        vocab = model["vocab"]
        suffixes = ("", model.get("end_of_word_suffix") or "")
        self._inner, self._last = np.array(
            [[vocab.get(char + suffix, -1) for char in alphabet] for suffix in suffixes]
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_table = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in merges
        }
        self._pairs = pd.Index(list(merge_table), np.int64)
        self._results = np.array(list(merge_table.values()), np.int64)
        is_complete = min(*self._inner, *self._last) >= 0 and len(merge_table) == len(
            model["merges"]
        )
        self.is_usable = (
            is_complete and not self._pattern.groups and not self._pattern.match("")
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value if the pair has no merge rule."""
        return self._pairs.get_indexer(left_ids << 32 | right_ids).astype(np.uint32)

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge each row's lowest-ranked pair in place, leftmost on ties, until no merge applies.

        Rows are padded with -1 on both sides. A symbol merged into its left neighbour is set to -1 and removed from
        the linked list of symbols.
        """
        flat = symbols.reshape(-1)
        width = symbols.shape[1]
        ranks = np.full(len(flat), np.iinfo(np.uint32).max, np.uint32)
        pair_starts = np.flatnonzero((flat[:-1] | flat[1:]) >= 0)
        ranks[pair_starts] = self._ranks(flat[pair_starts], flat[pair_starts + 1])
        next_offset = np.ones(len(flat), np.int16)
        prev_offset = np.ones(len(flat), np.int16)
        active_rows = np.arange(len(symbols))
        while len(active_rows):
            left_pos = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[left_pos] < len(self._results)
            active_rows = active_rows[can_merge]
            left_pos = left_pos[can_merge]
            prev_pos = left_pos - prev_offset[left_pos]
            right_pos = left_pos + next_offset[left_pos]
            next_pos = right_pos + next_offset[right_pos]
            flat[left_pos] = merged_ids = self._results[ranks[left_pos]]
            flat[right_pos], ranks[right_pos] = -1, np.iinfo(np.uint32).max
            next_offset[left_pos] = prev_offset[next_pos] = next_pos - left_pos
            ranks[prev_pos], ranks[left_pos] = self._ranks(
                flat[prev_pos], merged_ids
            ), self._ranks(merged_ids, flat[next_pos])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, bounds = unpack(pieces, np.uint8)
        lengths = np.diff(bounds)
        byte_ids = self._inner[data]
        byte_ids[bounds[1:] - 1] = self._last[data[bounds[1:] - 1]]
        widths = (lengths + 9) // 8 * 8
        encoded = [pa.array([], pa.binary())]
        for width in np.unique(widths):
            is_filled = np.roll(np.arange(width), 1) < lengths[widths == width, None]
            symbols = np.full(is_filled.shape, -1)
            symbols[is_filled] = byte_ids[np.repeat(widths == width, lengths)]
            self._merge(symbols)
            encoded.append(
                pack(
                    symbols[symbols >= 0].astype(ID),
                    counts_to_bounds((symbols >= 0).sum(axis=1)),
                )
            )
        return pc.scatter(
            pa.concat_arrays(encoded),
            np.argsort(widths.astype(np.int16), kind="stable"),
        )

    def encode(self, words: list[str]) -> pa.Array:
        """Return the packed token IDs of each word, or null for words that are not plain."""
        translation_table = self._forms.ljust(sys.maxunicode + 1, NOT_PLAIN)
        normalized = [word.translate(translation_table) for word in words]
        matches = list(map(self._pattern.findall, normalized))
        pieces = pa.array(chain.from_iterable(matches), pa.string()).dictionary_encode()
        ids = concat_id_runs(
            self._encode_pieces(pieces.dictionary).take(pieces.indices),
            counts_to_bounds(list(map(len, matches))),
        )
        return pc.if_else(
            pa.array(
                [NOT_PLAIN in word or "  " in word for word in normalized], pa.bool_()
            ),
            None,
            ids,
        )


class _TokenizerFile:
    """A tokenizer that is loaded lazily on each worker, with truncation and padding disabled.

    Raises:
        ValueError: If the file is too large, is not a BPE model, or uses BPE dropout.
    """

    def __init__(self, path: str):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError(f"{path} is not a deterministic BPE")
        self._content = json.dumps(config)
        self._prepare(config)

    def _prepare(self, config: dict) -> None:
        raise NotImplementedError

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._content)


class Encoder(_TokenizerFile):
    """Encodes text columns. Special tokens are not added, but are recognized when they appear in the text."""

    def _prepare(self, config: dict) -> None:
        tokenizer = Tokenizer.from_str(self._content)
        added_tokens = config["added_tokens"]
        probes = [f"{left} {right}" for left in "aA1." for right in "aA1."]
        self._added = [token["content"] for token in added_tokens]
        self._stops_at_words = (
            tokenizer.pre_tokenizer is not None
            and all(
                tokenizer.pre_tokenizer.pre_tokenize_str(probe)[0][1] == (0, 1)
                for probe in probes
            )
            and not any(
                token["rstrip"] or " " in token["content"] for token in added_tokens
            )
        )
        pattern = _piece_pattern(config)
        merger = pattern and _ArrayMerger(tokenizer, config["model"], pattern)
        self._merger = merger if merger and merger.is_usable else None

    def _by_library(self, texts: pa.Array) -> pa.Array:
        batches = batched(texts.cast(pa.string()).to_pylist(), 1024)
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [
                array("I", encoding.ids).tobytes()
                for encoding in chain.from_iterable(encodings)
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = pa.nulls(len(words), pa.binary())
        if self._merger:
            is_eligible = pc.less_equal(pc.binary_length(words), MAX_PLAIN_WORD_LENGTH)
            for token in self._added:
                is_eligible = pc.and_not(is_eligible, pc.match_substring(words, token))
            eligible_words = (
                words.filter(is_eligible)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = pc.replace_with_mask(
                ids, is_eligible, self._merger.encode(eligible_words)
            )
        return pc.replace_with_mask(
            ids, ids.is_null(), self._by_library(words.filter(ids.is_null()))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text independently into packed token IDs."""
        if not self._stops_at_words:
            return self._by_library(texts)
        data, bounds = unpack(texts, np.uint8)
        starts = word_starts(data, bounds)
        words = pack(data, starts).dictionary_encode()
        return concat_id_runs(
            self._encode_words(words.dictionary).take(words.indices),
            np.searchsorted(starts, bounds),
        )


class Decoder(_TokenizerFile):
    """Decodes columns of packed token IDs. Special tokens are kept, and out-of-vocabulary IDs are skipped."""

    def _prepare(self, config: dict) -> None:
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # Out-of-range IDs are clamped to an extra null entry at the end.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token, default=0) + 2)), pa.string()
        )
        self._has_rules = config["decoder"] is not None

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of token IDs to text. If the tokenizer defines no decoder, join the tokens with spaces."""
        ids, bounds = unpack(packed_ids, ID)
        if self._has_rules:
            sequences = [ids[start:end].tolist() for start, end in pairwise(bounds)]
            return pa.array(
                self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
                pa.string(),
            )
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            tokens, bounds = (
                tokens.drop_null(),
                counts_to_bounds(np.asarray(tokens.is_valid()))[bounds],
            )
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), " ")
