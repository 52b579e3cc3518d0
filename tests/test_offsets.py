"""Tests that the offset helpers match a plain regex search and stay fast on pathological input."""

import re
import time
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force.text import mask_control_chars, tokens
from tests.odd_rows import FRAGMENTS, SEPARATORS
from ticketveil.functions import offsets
from ticketveil.functions.offsets import Pattern, TextBatch, iter_batch_slices
from ticketveil.operators import detection, phone_numbers

PATTERNS = {
    **{
        name: value
        for module in (detection, phone_numbers)
        for name, value in vars(module).items()
        if isinstance(value, Pattern)
    },
    **{f"FINGERPRINT_{n}": pattern for n, pattern in enumerate(detection.FINGERPRINTS)},
}

ADDRESS_PARTS = [
    "1",
    "22 ",
    "a",
    "St",
    "é",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    ",",
    ".",
    "DE 19901",
    "ab\n12345",
    "Mail Stop 4",
    "USA",
]
MAIL_PARTS = [
    "a",
    "org",
    "1",
    "é",
    "_",
    ".",
    ".",
    "-",
    "+",
    "'",
    "@",
    "@?",
    ".?",
    "?",
    "/",
    "http://",
    "co",
    " ",
    "\x1c",
]


def texts_strategy(parts, max_parts):
    return st.lists(
        st.lists(st.sampled_from(parts), max_size=max_parts).map("".join),
        min_size=1,
        max_size=20,
    )


ANY_TEXTS = (
    texts_strategy(FRAGMENTS + SEPARATORS * 4, 10)
    | texts_strategy(ADDRESS_PARTS, 14)
    | texts_strategy(MAIL_PARTS, 16)
)


def to_text_offsets(batch, starts, ends):
    text_indices = batch.text_at(starts)
    return list(
        zip(
            text_indices,
            starts - batch.text_starts[text_indices],
            ends - batch.text_starts[text_indices],
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(ANY_TEXTS)
def test_optimized_search_matches_plain_regex(texts):
    batch = TextBatch(pa.array(texts))
    for pattern in PATTERNS.values():
        plain_regex = re.compile(pattern.regex)
        group = plain_regex.groupindex.get("span", 0)
        expected = [
            (n, *match.span(group))
            for n, text in enumerate(texts)
            for match in plain_regex.finditer(mask_control_chars(text))
        ]
        assert to_text_offsets(batch, *batch.find(pattern)) == expected, pattern.regex


@settings(max_examples=300, deadline=None, database=None)
@given(ANY_TEXTS | st.lists(st.none() | st.text(), max_size=5))
def test_tokenization_matches_brute_force(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    starts, ends, token_ids, vocabulary, _ = batch.tokens
    actual = [
        (*bounds, token)
        for bounds, token in zip(
            to_text_offsets(batch, starts, ends), vocabulary.take(token_ids).to_pylist()
        )
    ]
    assert actual == [
        (n, *token) for n, text in enumerate(texts) for token in tokens(text)
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "-",
        ".",
        "a-",
        "1.",
        "a.",
        "a?",
        "ab:",
        " ",
        "1 ",
        "1 a ",
        "\n",
        " \n",
        ", ",
        "Co ",
    ],
)
def test_repetitive_input_is_processed_in_linear_time(unit):
    repeated_text = unit * 100_000
    start_time = time.process_time()
    batch = TextBatch(
        pa.array(
            [
                f"7 {repeated_text}@?!x.org x@ {repeated_text}! 1 Hall Mail Stop 4 and DE 19901"
            ]
        )
    )
    for pattern in PATTERNS.values():
        batch.find(pattern)
    assert len(batch.tokens.ids) > 0
    assert time.process_time() - start_time < 15


def test_batch_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(offsets, "_PORTION_BYTES", 10)
    texts = ["abc", None, "x" * 35, "", "defg", "hi"]
    chunks = [texts[row_slice] for row_slice in iter_batch_slices(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_large_batch_offsets_use_bounded_memory():
    texts = pa.array(["the job on node 12 stopped, twice. " * 20] * 10_000)
    tracemalloc.start()
    try:
        token_count = sum(
            len(TextBatch(texts[row_slice]).tokens.starts)
            for row_slice in iter_batch_slices(texts)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert token_count == 9 * 20 * 10_000 and peak_bytes < 48 << 20
