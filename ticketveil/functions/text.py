"""Column expressions over a text and its token or span arrays, each running in near-linear time.

Spark re-evaluates the body of a lambda for every element. To compute a value only once, these
expressions wrap it in a single-element array and bind it to the argument of an outer lambda.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    length,
    lit,
    log2,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ticketveil.schemas import OUTSIDE

# ``rlike`` patterns: any character except Unicode whitespace, any letter or number, and anything except punctuation.
NOT_BLANK = r"\P{IsWhite_Space}"
ALPHANUMERIC = r"[\p{L}\p{N}]"
NOT_PUNCTUATION = r"\P{P}"

# Character class fragments for cased letters.
_UPPERCASE = r"\p{IsUppercase}\p{IsTitlecase}"
_LOWERCASE = r"\p{IsLowercase}"

# Tokens that end a sentence.
SENTENCE_ENDS = (".", "!", "?")


def encode_fixed_width(text: Column) -> tuple[Column, Column]:
    """Return an ``is_ascii`` flag and the text as binary ``data``: one byte per character if ASCII, otherwise four.

    ``substring`` scans UTF-8 from the start on every call, which is quadratic for a long text with
    many spans. With a fixed-width encoding, extracting a span is linear in the span's length.
    """
    is_ascii = octet_length(text) == length(text)
    data = when(is_ascii, text.cast("binary")).otherwise(encode(text, "UTF-32"))
    return is_ascii.alias("is_ascii"), data.alias("data")


def fixed_width_substring(
    is_ascii: Column, data: Column, start: Column, end: Column
) -> Column:
    """Extract the characters in ``[start, end)`` from a text encoded by :func:`encode_fixed_width`."""
    ascii_text = substring(data, start + 1, end - start).cast("string")
    # The decoder strips one leading byte order mark, so prepend one to preserve a BOM in the text itself.
    utf32_bytes = concat(
        lit(codecs.BOM_UTF32_BE), substring(data, start * 4 + 1, (end - start) * 4)
    )
    return when(is_ascii, ascii_text).otherwise(decode(utf32_bytes, "UTF-32"))


def excerpts(text: Column, spans: Column) -> Column:
    """Add a ``matched`` field to each struct in ``spans``, holding the text from ``start_pos`` to ``end_pos``."""

    def add_matched_text(encoded: Column, span: Column) -> Column:
        return span.withField(
            "matched",
            fixed_width_substring(
                encoded.is_ascii, encoded.data, span.start_pos, span.end_pos
            ),
        )

    wrapped_text = F.array(struct(*encode_fixed_width(text)))
    return transform(
        wrapped_text,
        lambda encoded: transform(spans, lambda span: add_matched_text(encoded, span)),
    )[0]


def is_title_case(token: Column) -> Column:
    """Check that a token has a cased letter, and that each run of cased letters starts with its only capital."""
    cased = _UPPERCASE + _LOWERCASE
    return token.rlike(f"[{_UPPERCASE}]") & ~token.rlike(
        rf"[{cased}][{_UPPERCASE}]|(?:\A|[^{cased}\p{{Cs}}]){_LOWERCASE}"
    )


def count_leading(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate`` using binary search. They must precede all others."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(try_element_at(array, candidate)), candidate).otherwise(
            count
        )

    highest_bit = log2(array_size(array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)


def split_before(array: Column, start_indices: Column) -> Column:
    """Split an array into slices that begin at the ascending, 0-based ``start_indices``. Null indices are ignored."""

    def build_slices(inputs: Column) -> Column:
        def get_slice(start: Column, index: Column) -> Column:
            end = coalesce(get(inputs.cuts, index + 1), array_size(inputs.elements))
            return F.slice(inputs.elements, start + 1, end - start)

        return transform(inputs.cuts, get_slice)

    return transform(
        F.array(
            struct(array.alias("elements"), array_compact(start_indices).alias("cuts"))
        ),
        build_slices,
    )[0]


def token_labels(token_count: Column, ranges: Column) -> Column:
    """Expand a column of sorted, disjoint ``(first_token, last_token, label)`` ranges into one label per token."""

    def label_gap_and_range(token_range: Column, previous_last: Column) -> Column:
        gap_labels = array_repeat(
            lit(OUTSIDE),
            coalesce(token_range.first_token, token_count) - previous_last - 1,
        )
        range_labels = array_repeat(
            token_range.label, token_range.last_token - token_range.first_token + 1
        )
        return when(token_range.isNull(), gap_labels).otherwise(
            concat(gap_labels, range_labels)
        )

    return flatten(
        zip_with(ranges, array_prepend(ranges.last_token, -1), label_gap_and_range)
    )


def sentences(text: Column, tokens: Column) -> Column:
    """Split a tokenized text into sentences, each with ``start_pos``, ``end_pos``, ``tokens`` and ``matched`` text.

    After a full stop, exclamation mark or question mark, the next token that is not punctuation
    starts a new sentence.
    """

    def build_marker(token: Column, index: Column) -> Column:
        is_terminator = token.isin(*SENTENCE_ENDS)
        is_boundary_candidate = (
            (index == 0) | is_terminator | token.rlike(NOT_PUNCTUATION)
        )
        return when(
            is_boundary_candidate,
            struct(index.alias("place"), is_terminator.alias("closes")),
        )

    def find_sentence_starts(markers: Column) -> Column:
        def get_start_index(marker: Column, index: Column) -> Column:
            return when(
                (index == 0) | (get(markers, index - 1).closes & ~marker.closes),
                marker.place,
            )

        return transform(markers, get_start_index)

    def build_span(sentence_tokens: Column) -> Column:
        start = sentence_tokens[0].start_pos
        end = element_at(sentence_tokens, -1).end_pos
        return struct(
            start.alias("start_pos"),
            end.alias("end_pos"),
            sentence_tokens.alias("tokens"),
        )

    start_indices = transform(
        F.array(array_compact(transform(tokens.token, build_marker))),
        find_sentence_starts,
    )[0]
    return excerpts(text, transform(split_before(tokens, start_indices), build_span))
