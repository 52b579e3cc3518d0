"""Tests for substring containment joins against large lookup lists. All addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same, rows
from ticketveil import Analyzer, Dictionaries
from ticketveil.functions import containment
from ticketveil.functions.containment import GramIndex, containment_join
from ticketveil.operators.detection import join_address_blocks
from ticketveil.sources import dictionaries

CONTAINMENT_DETECTORS = [
    "detect_embedded_usernames",
    "detect_phones",
    "detect_postal_addresses",
    "detect_urls",
]


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "broadcast_bytes", [containment.BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_containment_join_returns_each_occurrence_once(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(containment, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(containment, "PAGE_BYTES", 16)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abé😀", [9, 3, 1, 1], k=rng.randrange(200)))
        for _ in range(40)
    ]
    slices = [
        (rng.choice(texts), rng.randrange(100), rng.randrange(1, 20))
        for _ in range(150)
    ]
    entries = [text[start : start + size] for text, start, size in slices] + [
        "",
        None,
        "a",
        "a",
        "nowhere at all",
    ]
    texts += [None, "", texts[0], "a" * 300]

    matches_df = containment_join(
        table(spark, doc_id=range(len(texts)), text=texts), table(spark, entry=entries)
    )
    assert_same(
        matches_df,
        [
            (doc_id, entry, match.start())
            for doc_id, text in enumerate(texts)
            for entry in set(entries)
            if None not in (text, entry)
            for match in re.finditer(b"(?=%s)" % entry.encode(), text.encode())
        ],
    )


def test_containment_join_is_empty_if_either_side_is_empty(spark):
    texts_df = table(spark, text=["some text"])
    entries_df = table(spark, entry=["some"])
    assert rows(containment_join(texts_df, entries_df)) == [("some", 0)]
    assert (
        containment_join(texts_df.limit(0), entries_df).isEmpty()
        and containment_join(texts_df, entries_df.limit(0)).isEmpty()
    )


def test_entries_are_not_indexed_by_common_ngrams(spark):
    entries = [f"service-desk-{n:04}@lab.example.org" for n in range(2000)]
    index = GramIndex(table(spark, entry=entries), {len(entries[0])})
    text = "service-desk-none@lab.example.org " * 1000 + entries[77]
    assert rows(
        index.suspects(table(spark, text=[text]), "text").drop("gram_offset")
    ) == [(34_000, entries[77])]


@pytest.mark.parametrize(
    "broadcast_bytes", [containment.BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_indexed_detectors_match_brute_force(
    spark, monkeypatch, dictionary_tables, help_desk, broadcast_bytes
):
    monkeypatch.setattr(containment, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(dictionaries, "SHORT_LIST_BYTES", 0)
    tickets_df = spark.read.parquet(f"{help_desk.folder}/tickets.parquet")
    findings_df = Analyzer(Dictionaries(*dictionary_tables)).detect(
        tickets_df, only=CONTAINMENT_DETECTORS
    )
    assert_same(
        findings_df,
        [
            (*row, name)
            for name in CONTAINMENT_DETECTORS
            for row in help_desk.detect(name)
        ],
    )
    assert_same(
        join_address_blocks(spark, help_desk.folder), help_desk.join_address_blocks()
    )


def test_very_long_url_is_checked_against_large_allow_list(spark):
    allowed_emails = [f"{'x' * (n % 40)}desk{n:05}@lab.org" for n in range(100_000)]
    near_misses = "/".join(
        entry.replace(".org", ".net") for entry in allowed_emails[:54_000]
    )
    urls = [
        f"https://lab.org/jroe/{near_misses}/{suffix}"
        for suffix in ("end", allowed_emails[-1], allowed_emails[-1][1:])
    ]
    assert (
        len({len(entry) for entry in allowed_emails}) == 40 and len(urls[0]) > 2_000_000
    )

    word_lists_df = table(spark, entry=allowed_emails).select(
        lit("allow_email").alias("kind"), "entry"
    )
    analyzer = Analyzer(
        Dictionaries(
            word_lists_df, table(spark, username=["jroe"], full_name=["Jane Roe"])
        )
    )
    findings_df = analyzer.detect(
        table(spark, doc_id=range(3), text=urls), only=["detect_embedded_usernames"]
    )
    assert_same(
        findings_df.select("doc_id", "start_pos", "matched"),
        [(0, 16, "jroe"), (2, 16, "jroe")],
    )
