"""Compute token and pattern match offsets, the only detection step that runs Python on the executors.

Spark's regex functions return the matched text but not its offsets. This module evaluates each pattern once
per distinct word (or text) in an Arrow batch, then maps the offsets to every occurrence with vectorized
operations. All further processing is done in Spark; see :mod:`ticketveil.functions.candidates`.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    lower,
    make_valid_utf8,
    regexp_replace,
    shiftright,
)
from pyspark.sql.types import ArrayType, StructField, StructType

# Python's \s also matches the four separator control characters, which are not Unicode whitespace.
# They are replaced with another control character before pattern matching.
_CONTROL_REPLACEMENTS = dict.fromkeys(range(0x1C, 0x20), 0x01)

# Lookup table indexed by code point, up to one past the last Unicode whitespace character.
_IS_WHITE_SPACE = np.array(
    [
        chr(point).isspace() and point not in _CONTROL_REPLACEMENTS
        for point in range(0x3002)
    ]
)

# Token types, in order of precedence.
_TOKEN_KINDS = {
    "web address": r"https?://[\S\x1c-\x1f]+",
    "e-mail address": r"[\w.+%-]++@[\w-]+(?:\.[\w-]+)*",
    "handle": r"@[\w.]+",
    "legal suffix": r"\b(?ai:inc|llc|ltd|co|corp)\.",
    "word": r"[^\W_]++(?:[._'][^\W_]++)*+",
    "symbol": r"[\S\x1c-\x1f]",
    "white space": r"\s{2,}|\n",
}
_TOKEN = re.compile("|".join(_TOKEN_KINDS.values()))
_NON_EMAIL_TOKEN = re.compile(
    "|".join(regex for kind, regex in _TOKEN_KINDS.items() if kind != "e-mail address")
)
_LOCAL_PART = re.compile(r"[\w.+%-]*")

# Word keys use only ASCII letters and digits. I and K are excluded because non-ASCII letters also lowercase to them.
_NON_KEY_CHARS = "[^A-HJL-Za-hjl-z0-9]+"

# Bytes of text per chunk. The offset arrays need about 40 times as much memory, which a worker retains after its task.
_PORTION_BYTES = 1 << 20


@dataclass(frozen=True)
class Pattern:
    """A regular expression with optional optimizations that speed up the search without changing its results.

    Attributes:
        regex: The pattern in Python syntax; matches are leftmost and non-overlapping. If it has a
            group named ``span``, that group is reported instead of the whole match.
        hint: An RE2 prefilter that matches wherever ``regex`` does. Text that fails it is skipped.
        within_word: Whether matches never contain whitespace, so each distinct word is searched only once.
        dead_end: A pattern for spans in which no match can start unless one starts at the beginning.
            Skipping these spans keeps the search linear on long runs of similar characters.
        equivalent: An alternative to ``regex`` with the same matches and less backtracking.
    """

    regex: str
    hint: str = ""
    within_word: bool = False
    dead_end: str | None = None
    equivalent: str | None = None

    def finder(self) -> Callable[[str], list[tuple[int, int]]]:
        """Build a function that returns the spans of all non-empty matches in a string."""
        source = self.equivalent or self.regex
        compiled = re.compile(
            f"(?:{source})|(?P<dead_end>{self.dead_end})" if self.dead_end else source
        )
        group = compiled.groupindex.get("span", 0)
        return lambda string: [
            match.span(group)
            for match in compiled.finditer(string)
            if match.lastgroup != "dead_end" and match[group]
        ]


class BatchTokens(NamedTuple):
    """Dictionary-encoded tokens of a batch: token i is ``distinct[ids[i]]`` and spans ``starts[i]`` to ``ends[i]``.

    ``firsts`` holds the index of each text's first token, followed by the total token count.
    """

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    distinct: pa.Array
    firsts: np.ndarray


def _tokenize_word(word: str) -> list[str]:
    if word.isalnum():
        return [word]
    if "@" not in word:
        return _NON_EMAIL_TOKEN.findall(word)
    # Avoid rescanning a run of local-part characters that already failed to match an email address.
    tokens, position, scanned_until = [], 0, 0
    while match := (_TOKEN if position >= scanned_until else _NON_EMAIL_TOKEN).match(
        word, position
    ):
        if position >= scanned_until:
            scanned_until = _LOCAL_PART.match(word, position).end()
        tokens.append(match[0])
        position = match.end()
    return tokens


def _lengths(items: Iterable) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks of bounded size. Individual texts are never split.

    After the last slice, unused Arrow memory is released to the OS so that it does not accumulate in the worker.
    """
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _PORTION_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    pa.default_memory_pool().release_unused()


def _concat_ranges(firsts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``first, first + 1, ...`` of the given lengths."""
    return np.arange(counts.sum()) + np.repeat(
        firsts - (np.cumsum(counts) - counts), counts
    )


def _expand_to_occurrences(
    ids: np.ndarray, match_string_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map matches found in distinct strings to every occurrence of those strings.

    ``match_string_ids`` holds the string ID of each match, in ascending order. For every occurrence of a
    match, returns its index in ``match_string_ids`` and its index in ``ids``.
    """
    counts = np.bincount(match_string_ids, minlength=ids.max(initial=0) + 1)
    indices = np.flatnonzero((counts > 0).take(ids))
    matched_ids = ids.take(indices)
    repeats = counts.take(matched_ids)
    return _concat_ranges(
        (np.cumsum(counts) - counts).take(matched_ids), repeats
    ), np.repeat(indices, repeats)


class TextBatch:
    """Concatenated texts, so that a single offset identifies a position in any of them. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.fill_null("")
        strings = self._texts.to_numpy(zero_copy_only=False)
        self._joined = "".join(strings)
        self.text_starts = np.append(0, np.cumsum(_lengths(strings)))

    @cached_property
    def _word_starts(self) -> np.ndarray:
        """The start offset of each word and whitespace run, followed by the end offset of the batch."""
        is_whitespace = _IS_WHITE_SPACE.take(
            np.frombuffer(self._joined.encode("utf-32-le"), "<i4"), mode="clip"
        )
        is_boundary = np.append(np.diff(is_whitespace, prepend=False), True)
        is_boundary[self.text_starts] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _words(self) -> pa.DictionaryArray:
        data = np.frombuffer(self._joined.encode(), np.uint8)
        char_to_byte = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        byte_offsets = char_to_byte.take(self._word_starts)
        words = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        return words.dictionary_encode()

    @cached_property
    def _has_controls(self) -> bool:
        return any(chr(control) in self._joined for control in _CONTROL_REPLACEMENTS)

    def find(self, pattern: Pattern) -> np.ndarray:
        """Return the start and end offsets of the pattern's matches as a (2, n) array."""
        if pattern.within_word:
            segments = self._words
            base_offsets = self._word_starts
        else:
            segments = self._texts.dictionary_encode()
            base_offsets = self.text_starts
        candidate_ids = np.flatnonzero(
            pc.match_substring_regex(segments.dictionary, pattern.hint)
        )
        strings = segments.dictionary.take(candidate_ids).to_numpy(zero_copy_only=False)
        if self._has_controls:
            strings = [string.translate(_CONTROL_REPLACEMENTS) for string in strings]
        matches = list(map(pattern.finder(), strings))
        bounds = np.array(list(chain.from_iterable(matches)), np.int64).reshape(-1, 2)
        match_idx, segment_idx = _expand_to_occurrences(
            segments.indices.to_numpy(), np.repeat(candidate_ids, _lengths(matches))
        )
        return bounds[match_idx].T + base_offsets[segment_idx]

    @cached_property
    def tokens(self) -> BatchTokens:
        """The tokens of all texts. A word's tokens are contiguous, so their offsets are derived from their lengths."""
        word_tokens = list(
            map(_tokenize_word, self._words.dictionary.to_numpy(zero_copy_only=False))
        )
        flat_tokens = list(chain.from_iterable(word_tokens))
        counts = _lengths(word_tokens)
        lengths = _lengths(flat_tokens)
        word_ids = np.repeat(np.arange(len(word_tokens)), counts)
        flat_offsets = np.cumsum(lengths) - lengths
        offsets = flat_offsets - flat_offsets.take(
            (np.cumsum(counts) - counts).take(word_ids)
        )
        token_idx, word_idx = _expand_to_occurrences(
            self._words.indices.to_numpy(), word_ids
        )
        starts = self._word_starts.take(word_idx) + offsets.take(token_idx)
        encoded = pa.array(flat_tokens, pa.string()).dictionary_encode()
        ids = encoded.indices.to_numpy().take(token_idx)
        list_offsets = np.searchsorted(starts, self.text_starts)
        return BatchTokens(
            starts,
            starts + lengths.take(token_idx),
            ids,
            encoded.dictionary,
            list_offsets,
        )

    def find_tokens(self, regex: str) -> np.ndarray:
        """Return the start and end offsets of tokens containing a match of an RE2 expression, as a (2, n) array."""
        starts, ends, ids, distinct, _ = self.tokens
        indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(distinct, regex)).take(ids)
        )
        return np.stack([starts[indices], ends[indices]])

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    def token_columns(self) -> tuple[np.ndarray, list]:
        """Return each text's first token index, and the text-relative starts, ends and strings of all tokens."""
        starts, ends, ids, distinct, list_offsets = self.tokens
        base_offsets = np.repeat(self.text_starts[:-1], np.diff(list_offsets))
        return list_offsets, [
            (starts - base_offsets).astype(np.int32),
            (ends - base_offsets).astype(np.int32),
            distinct.take(ids),
        ]

    def token_places(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the half-open, text-relative range of tokens overlapping each character range, as a (2, n) array."""
        indices = np.searchsorted(
            self.tokens.ends, starts, side="right"
        ), np.searchsorted(self.tokens.starts, ends)
        return np.stack(indices) - self.tokens.firsts[self.text_at(starts)]

    def token_keys(self) -> np.ndarray:
        """Return the :func:`word_key` of each token."""
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(self.tokens.distinct, _NON_KEY_CHARS, "")
        ).cast(pa.binary())
        checksums = np.fromiter(
            map(zlib.crc32, normalized.to_numpy(zero_copy_only=False)), np.uint32
        )
        return (checksums >> 1).astype(np.int32).take(self.tokens.ids)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substring for each range."""
        return pa.array(
            [
                self._joined[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.string(),
        )


def word_key(word: Column) -> Column:
    """Hash a word to an integer join key, ignoring case and characters other than ASCII letters and digits."""
    return shiftright(
        crc32(lower(regexp_replace(word, _NON_KEY_CHARS, "")).cast("binary")), 1
    ).cast("int")


def tokenize(text: Column) -> Column:
    """Split a text into an array of ``(start_pos, end_pos, token)`` structs. Null input gives an empty array.

    URLs, email addresses, handles and dotted words are single tokens. A line break, or two or more
    whitespace characters, form one token; a single space produces none.
    """

    @arrow_udf("array<struct<start_pos: int, end_pos: int, token: string>>")
    def token_lists(texts: pa.Array) -> pa.Array:
        arrays = []
        for row_slice in iter_batch_slices(texts):
            list_offsets, fields = TextBatch(texts[row_slice]).token_columns()
            tokens = pa.StructArray.from_arrays(
                fields, ["start_pos", "end_pos", "token"]
            )
            arrays.append(pa.ListArray.from_arrays(list_offsets, tokens))
        return pa.concat_arrays(arrays)

    return token_lists(make_valid_utf8(text))


def tokenize_batches(docs_df: DataFrame) -> DataFrame:
    """Tokenize ``docs_df(doc_id, text)`` into one row per chunk, so per-token work runs once per distinct token.

    ``tokens`` holds the chunk's distinct tokens. For each occurrence, ``ids`` indexes into ``tokens``, and ``starts``
    and ``ends`` give its offsets within its text. ``firsts`` marks the boundaries between the texts in ``doc_ids``.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            text_batch = TextBatch(chunk["text"])
            list_offsets, (starts, ends, _) = text_batch.token_columns()
            columns = {
                "doc_ids": chunk["doc_id"],
                "tokens": text_batch.tokens.distinct,
                "ids": text_batch.tokens.ids,
            }
            columns |= {
                "starts": starts,
                "ends": ends,
                "firsts": list_offsets.astype(np.int32),
            }
            arrays = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in columns.values()
            ]
            yield pa.record_batch(arrays, list(columns))

    doc_ids_field = StructField("doc_ids", ArrayType(docs_df.schema["doc_id"].dataType))
    token_schema = "tokens array<string>, ids array<int>, starts array<int>, ends array<int>, firsts array<int>"
    texts_df = docs_df.select("doc_id", make_valid_utf8("text").alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        StructType([doc_ids_field, *StructType.fromDDL(token_schema)]),
    )


class Scan(NamedTuple):
    """Scan configuration: ``patterns`` by ID, whether to emit ``tokens``, and nested scans ``inside`` matches.

    A pattern given as a string is an RE2 expression that selects each whole token containing a match.
    If ``keys`` is set, the output also includes each token's :func:`word_key`.
    """

    patterns: Mapping[int, Pattern | str]
    tokens: bool = False
    inside: Mapping[int, "Scan"] = {}
    keys: bool = False


_MATCH_SCHEMA = (
    "struct<pattern: int, start_pos: int, end_pos: int, first: int, beyond: int>"
)
_OFFSETS_SCHEMA = f"""
    text string, inside {_MATCH_SCHEMA}, matches array<{_MATCH_SCHEMA}>,
    starts array<int>, ends array<int>, tokens array<string>, keys array<int>
"""


def _scan(
    scan: Scan, doc_ids: pa.Array, texts: pa.Array, inside: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    batch = TextBatch(texts)
    sorted_ids = sorted(scan.patterns)
    patterns = map(scan.patterns.get, sorted_ids)
    results = [
        batch.find_tokens(pattern) if isinstance(pattern, str) else batch.find(pattern)
        for pattern in patterns
    ]
    bounds = np.concatenate([np.zeros((2, 0), np.int64), *results], axis=1)
    pattern_ids = np.repeat(
        np.int32(sorted_ids), _lengths(spans[0] for spans in results)
    )
    text_idx = batch.text_at(bounds[0])
    token_ranges = batch.token_places(*bounds) if scan.tokens else np.zeros_like(bounds)
    fields = [
        pattern_ids,
        *(bounds - batch.text_starts[text_idx]).astype(np.int32),
        *token_ranges.astype(np.int32),
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["pattern", "start_pos", "end_pos", "first", "beyond"]
    )
    match_list_offsets = np.append(
        0, np.cumsum(np.bincount(text_idx, minlength=len(texts)))
    )

    token_list_offsets, token_cols = (
        batch if scan.tokens else TextBatch(pa.nulls(len(texts), pa.string()))
    ).token_columns()
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        "inside": pa.nulls(len(texts), matches.type) if inside is None else inside,
        "matches": pa.ListArray.from_arrays(
            match_list_offsets, matches.take(np.argsort(text_idx, kind="stable"))
        ),
    }
    for name, values in zip(("starts", "ends", "tokens"), token_cols):
        columns[name] = pa.ListArray.from_arrays(token_list_offsets, values)
    keys = batch.token_keys() if scan.keys else np.zeros(0, np.int32)
    columns["keys"] = pa.ListArray.from_arrays(token_list_offsets * scan.keys, keys)
    yield pa.record_batch(columns).filter(
        np.diff(match_list_offsets + token_list_offsets) > 0
    )

    for pattern_id, nested_scan in scan.inside.items():
        if len(idx := np.flatnonzero(pattern_ids == pattern_id)):
            yield from _scan(
                nested_scan,
                doc_ids.take(text_idx[idx]),
                batch.excerpts(*bounds[:, idx]),
                matches.take(idx),
            )


def scan_offsets(docs_df: DataFrame, scan: Scan) -> DataFrame:
    """Return match and token arrays for each row of ``docs_df(doc_id, text)`` that has an ID and a match or token.

    ``matches`` is sorted by ``(pattern, start_pos, end_pos)``. ``starts`` and ``ends`` hold the offsets of ``tokens``.
    If tokens are requested, a match overlaps those from index ``first`` (inclusive) to ``beyond`` (exclusive).
    A nested scan emits an additional row with the matched substring as its text and the outer match in ``inside``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            yield from _scan(scan, chunk["doc_id"], chunk["text"])

    texts_df = docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        scan_partition,
        StructType([docs_df.schema["doc_id"], *StructType.fromDDL(_OFFSETS_SCHEMA)]),
    )
