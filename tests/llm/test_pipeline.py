"""Test the corpus pipeline stage by stage and end to end on synthetic and edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    words,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOC_IDS = set(range(240))
NO_LETTERS, JUNK, COPY, NEAR_COPY, UNLABELLED, LONG = range(500, 506)


@pytest.fixture(scope="module")
def planted():
    generator = random.Random(1)
    languages = list(SYLLABLES) * 80
    clean_rows = [
        (n, prose(generator, 80 + n, lang), lang, f"source{n % 2}")
        for n, lang in enumerate(languages)
    ]
    return [
        *clean_rows,
        (NO_LETTERS, " ".join(map(str, range(90))), "en", "source0"),
        (JUNK, prose(generator, 90).replace(" ", "### "), "en", "source0"),
        (COPY, *clean_rows[0][1:]),
        (NEAR_COPY, clean_rows[3][1] + " Thing.", "en", None),
        (UNLABELLED, prose(generator, 90), None, None),
        (LONG, prose(generator, 20_000), "en", "source1"),
        clean_rows[5],
        (None, *clean_rows[6][1:]),
        *((600 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]


def count_retained_ids(spark, stage, records):
    docs = documents(spark, records)
    retained_df = STAGES[stage](spark, docs, "")
    retained_rows = rows(retained_df)
    assert retained_df.dtypes == docs.dtypes and set(retained_rows) <= set(rows(docs))
    return Counter(row[0] for row in retained_rows)


def test_language_stage(spark, planted):
    id_counts = count_retained_ids(spark, "language_id", planted)
    assert (
        CLEAN_DOC_IDS | {UNLABELLED, LONG, None} <= set(id_counts) and id_counts[5] == 2
    )
    assert not {NO_LETTERS, 600, 601, 602} & set(id_counts)
    assert count_retained_ids(spark, "language_id", ["no label", "42"]) == {0: 1}


def test_quality_stage(spark, planted):
    assert set(count_retained_ids(spark, "quality_rules", planted)) == CLEAN_DOC_IDS | {
        COPY,
        NEAR_COPY,
        UNLABELLED,
        LONG,
    }


def test_quality_stage_keeps_clean_row_with_same_id_as_low_quality_row(spark, planted):
    assert count_retained_ids(
        spark, "quality_rules", [planted[0], (0, "too short", "en", "source0")]
    ) == {0: 1}


def test_near_duplicate_stage(spark, planted):
    expected = {row[0] for row in planted} - {
        COPY,
        NEAR_COPY,
        None,
        600 + EDGE_CASE_TEXTS.index("one two three"),
    }
    assert count_retained_ids(spark, "jaccard_join", planted) == dict.fromkeys(
        expected, 1
    )


def test_mixing_stage(spark, planted):
    counts = count_retained_ids(spark, "mixing", planted)
    sizes = {row[0]: len(words(row[1])) for row in planted if row[0] is not None}
    assert sum(sizes[n] * count for n, count in counts.items()) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.1
    )
    assert (
        {counts[n] for n in range(0, 240, 2)} == {2}
        and max(counts.values()) == 2
        and not {None, 600, 601} & set(counts)
    )


@pytest.mark.parametrize(
    ("stage", "winner"), [("jaccard_join", "zebra"), ("mixing", "a longer text")]
)
def test_deduplication_by_id_is_order_independent(spark, stage, winner):
    records = [
        (1, text, "en", "web", note)
        for text in ("zebra", "a longer text", "b longer text")
        for note in "xzy"
    ]
    for ordered_records in (records, records[::-1]):
        docs = spark.createDataFrame(
            ordered_records, f"{DOCUMENTS_SCHEMA}, others string"
        ).coalesce(1)
        assert set(rows(STAGES[stage](spark, docs, ""))) == {
            (1, winner, "en", "web", "z")
        }


def test_packing_stage_preserves_order_and_puts_repeated_documents_in_separate_sequences(
    spark,
):
    records = [
        *enumerate([None, "", "short", prose(random.Random(2), 600)] * 10),
        (None, "no id"),
    ] * 2
    chunks = STAGES["packing"](spark, documents(spark, records), "").collect()
    first_chunks = sorted(
        (chunk for chunk in chunks if chunk.start == 0),
        key=lambda chunk: chunk.entry_id,
    )
    assert [(chunk.doc_id, chunk.doc_tokens == 1) for chunk in first_chunks] == [
        (n, not text) for n, text in records
    ]
    assert len({(chunk.sequence_id, chunk.doc_id) for chunk in chunks}) == len(chunks)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, stage):
    assert rows(STAGES[stage](spark, documents(spark, []), "")) == []


def test_end_to_end_run_packs_clean_documents(spark, planted, tmp_path):
    documents(spark, planted).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    draw_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert set(draw_counts) == CLEAN_DOC_IDS | {UNLABELLED, LONG} and set(
        draw_counts.values()
    ) == {1, 2}
    assert sum(chunk.length for chunk in chunks) == sum(
        {c.entry_id: c.doc_tokens for c in chunks}.values()
    )
