"""Test periodic run detection against a brute-force search over all periods."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_invalid_utf8_docs, documents, words
from ticketveil.llm.periodic_runs import (
    remove_repeats,
    list_runs,
    periodic_runs,
    summarize_runs,
)


def brute_force_runs(text, min_length=12):
    token_ids = np.unique(np.array(words(text), object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(token_ids) // 2 + 1):
        is_equal = np.concatenate(
            [[False], token_ids[period:] == token_ids[:-period], [False]]
        )
        match_spans = np.flatnonzero(np.diff(is_equal)).reshape(-1, 2)
        for start, end in match_spans[
            np.diff(match_spans)[:, 0] >= max(period, min_length - period)
        ].tolist():
            min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(text, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words(text)) if index not in dropped
    )


def expected_summary(text):
    runs = brute_force_runs(text)
    longest = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(value.encode()).hexdigest()
        for value in (serialized_runs, collapse_runs(text, runs))
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *digests,
    )


def collect_periodic_runs(spark, texts, min_length=12):
    df = documents(spark, texts).select(
        "doc_id", periodic_runs(col("text"), min_length)
    )
    return [
        ([tuple(run.values()) for run in result["runs"]], result["collapsed"])
        for _, result in sorted(rows(df))
    ]


@pytest.mark.parametrize("min_length", [1, 5, 12])
def test_finds_all_nested_and_overlapping_runs(spark, min_length):
    generator = random.Random(min_length)
    fibonacci = ["a", "a b"]
    for _ in range(12):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    noise = [
        " ".join(generator.choices("abcd"[: n % 4 + 1], k=generator.randrange(200)))
        for n in range(200)
    ]
    repetitive_texts = [
        "".join(
            f"{generator.choice(noise)[: 2 * generator.randrange(9)]} "
            * generator.randint(1, 6)
            for _ in range(9)
        )
        for _ in range(200)
    ]
    texts = fibonacci + noise + repetitive_texts
    expected = [brute_force_runs(text, min_length) for text in texts]
    assert collect_periodic_runs(spark, texts, min_length) == [
        (runs, collapse_runs(text, runs)) for text, runs in zip(texts, expected)
    ]


def test_summary_matches_brute_force_on_sample_data(spark, given):
    folder, read_table = given
    expected = [
        (row["doc_id"], *expected_summary(row["text"]))
        for row in read_table("documents")
    ]
    assert any(row[1] for row in expected)
    assert_same(
        summarize_runs(spark.read.parquet(f"{folder}/documents.parquet")), expected
    )


def test_summary_handles_edge_cases_ties_and_empty_input(spark):
    tied_runs = "x " * 12 + "stop " + "a b " * 6
    half_run = "a b " * 3
    texts = [
        *EDGE_CASE_TEXTS,
        tied_runs,
        half_run,
        half_run,
        "x " * 11,
        "X x " * 5 + "X\xa0x",
    ]
    records = [*enumerate(texts), (None, tied_runs), (1, tied_runs), (1, tied_runs)]
    assert_same(
        summarize_runs(documents(spark, records)),
        [(doc_id, *expected_summary(text)) for doc_id, text in records],
    )
    assert expected_summary(tied_runs)[:5] == (2, 0, 12, 1, 12_000)
    assert_same(
        summarize_runs(documents(spark, [None, ""])),
        [(0, *expected_summary("")), (1, *expected_summary(""))],
    )
    assert_same(
        summarize_runs(make_invalid_utf8_docs(spark)),
        [(7, *expected_summary("\ufffd cut off"))],
    )
    assert summarize_runs(documents(spark, [])).isEmpty()


def test_long_texts_do_not_take_quadratic_time(spark):
    repeated_word = "a " * 150_000 + "b " + "a " * 150_000
    recurring_phrase = " ".join(f"w{n} and so say all of us" for n in range(40_000))
    assert collect_periodic_runs(
        spark,
        [repeated_word, recurring_phrase, f"{recurring_phrase} {recurring_phrase}"],
    ) == [
        ([(0, 150_000, 1), (150_001, 150_000, 1)], "a b a"),
        ([], recurring_phrase),
        ([(0, 560_000, 280_000)], recurring_phrase),
    ]


def test_run_spans_and_repeat_removal_preserve_whitespace(spark):
    def expected_spans(text):
        matches = list(re.finditer(r"\S+", text or "", re.ASCII))
        for start, length, period in brute_force_runs(text):
            yield matches[start].start(), matches[start + period - 1].end(), matches[
                start + length - 1
            ].end(), length, period

    def expected_text(text):
        dropped = {
            index
            for _, repeat_start, end, *_ in expected_spans(text)
            for index in range(repeat_start, end)
        }
        return text and "".join(
            character for index, character in enumerate(text) if index not in dropped
        )

    generator = random.Random(3)
    repetitive = " Dear all,\n\n" + "né 😀\n" * 9 + "\tBye\n"
    fragments = [
        word + sep for word in ("é", "é", "é", "😀b") for sep in (" ", "\n", "\r\n\t")
    ]
    noise = ["".join(generator.choices(fragments, k=n)) for n in range(150)]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *noise, "a " * 3000]),
        (None, repetitive),
        (1, repetitive),
        (1, repetitive),
    ]
    docs = documents(spark, records)
    assert expected_text(repetitive) == " Dear all,\n\nné 😀\n\tBye\n"
    assert_same(
        list_runs(docs),
        [(doc_id, *span) for doc_id, text in records for span in expected_spans(text)],
    )
    assert_same(
        remove_repeats(docs).select("doc_id", "text"),
        [(doc_id, expected_text(text)) for doc_id, text in records],
    )
    assert remove_repeats(docs).dtypes == docs.dtypes
    assert rows(remove_repeats(docs.limit(0))) == rows(list_runs(docs.limit(0))) == []
