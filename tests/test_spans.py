"""Tests for span operators on dense, long and large-offset spans that cross many band and page boundaries."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.brute_force import spans as brute
from tests.brute_force.text import overlapping_token_indices, tokens
from tests.compare import assert_same
from ticketveil import anonymize
from ticketveil.functions.skew import join_skewed
from ticketveil.operators import spans

SCHEMA = "doc_id bigint, start_pos int, end_pos int, entity_type string, score double"


@pytest.fixture(scope="module")
def spans_by_doc():
    rng = random.Random(3)

    def generate_random_spans(count, max_offset, lengths):
        starts = [rng.randrange(max_offset) for _ in range(count)]
        return [
            (s, s + rng.choice(lengths), rng.choice("ABC"), rng.randint(1, 40) / 40)
            for s in starts
        ]

    return {
        1: generate_random_spans(300, 40, range(1, 12)),
        2: generate_random_spans(500, 3000, range(1, 30)),
        3: generate_random_spans(200, 5000, [1, 5, 255, 256, 700]),
        4: [*generate_random_spans(50, 10**9, [1, 10**7]), (0, 2**31 - 1, "A", 0.5)],
        5: [(start, start + 3, "A", 0.5) for start in range(0, 900, 2)],
        6: [(start, start + 1, "A", 0.5) for start in range(600)],
        7: [(depth, 700 - depth, "A", (depth + 1) / 350) for depth in range(300)],
    }


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (spans.dedupe_spans, brute.dedupe),
        (spans.merge_overlapping_spans, brute.merge),
        (spans.drop_contained_spans, brute.drop_contained),
        (spans.keep_longest_spans, brute.keep_longest),
    ],
)
def test_span_job_matches_brute_force(spark, tmp_path, spans_by_doc, job, rule):
    duplicated_rows = [
        (doc_id, *span)
        for doc_id, doc_spans in spans_by_doc.items()
        for span in doc_spans * 2
    ]
    spark.createDataFrame(duplicated_rows, SCHEMA).write.parquet(
        f"{tmp_path}/model_spans.parquet"
    )
    expected = [
        (doc_id, *span)
        for doc_id, doc_spans in spans_by_doc.items()
        for span in rule(doc_spans)
    ]
    assert_same(job(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "job",
    [
        spans.dedupe_spans,
        spans.merge_overlapping_spans,
        spans.drop_contained_spans,
        spans.keep_longest_spans,
    ],
)
def test_single_document_spans_are_distributed_across_partitions(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spans_df = session.createDataFrame(
        [(1, start, start + 5, "A", 0.5) for start in range(0, 90_000, 9)], SCHEMA
    )
    spans_df.write.parquet(f"{tmp_path}/model_spans.parquet")
    partition_sizes = dict(
        job(session, str(tmp_path)).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 10_000
        and max(partition_sizes.values()) < 2_500
    )


def test_overlap_groups_crossing_bands_are_distributed_across_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    overlapping_spans = [
        (1, start + n, start + 2000, "A", 0.5)
        for start in range(0, 100_000, 2000)
        for n in range(20)
    ]
    session.createDataFrame(overlapping_spans, SCHEMA).write.parquet(
        f"{tmp_path}/model_spans.parquet"
    )
    partition_sizes = dict(
        spans.keep_longest_spans(session, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 50 and max(partition_sizes.values()) < 15


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skewed_join_distributes_hot_keys_across_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    id_col = col("id")
    facts_df = session.range(9000).withColumn(
        "key", when(id_col % 3 < 2, id_col % 3).when(id_col > 9, id_col)
    )
    lookup_df = session.range(0, 9000, 2).select(
        id_col.alias("key"), (-id_col).alias("value")
    )
    joined_df = join_skewed(facts_df, lookup_df, "key", how)
    assert_same(joined_df, facts_df.join(lookup_df, "key", how))
    assert (
        max(dict(joined_df.groupBy(spark_partition_id()).count().collect()).values())
        < 3000
    )


def test_dense_span_merge_is_distributed_and_preserves_anonymized_output(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    dense_spans = [
        (1, start, start + size, "AB"[start % 2], 0.5)
        for start in range(0, 90_000, 9)
        for size in (3, 5, 12)
    ]
    spans_df = session.createDataFrame(
        [*dense_spans, (1, 100, 9_000, "A", 0.9)], SCHEMA
    )
    docs_df = session.createDataFrame(
        [(1, "ab " * 29_999)], "doc_id bigint, text string"
    )

    merged_df = spans.merge_in_bounds_spans(spans_df, docs_df)
    partition_sizes = dict(merged_df.groupBy(spark_partition_id()).count().collect())
    # Each of the 10,000 groups merges into one span, or two if a band boundary falls between its end positions.
    num_bands = math.ceil(
        math.log1p(90_000 * spans.BAND_GROWTH / spans.FIRST_BAND_WIDTH)
        / spans.BAND_GROWTH
    )
    assert (
        sum(partition_sizes.values()) <= 10_000 + num_bands
        and max(partition_sizes.values()) < 2_500
    )
    assert_same(
        anonymize(docs_df, merged_df),
        anonymize(docs_df, spans_df.filter(col("end_pos") <= 89_997)),
    )


def test_matched_text_and_token_expansion_handle_any_span_length(spark, tmp_path):
    text = "\ufeffé😀 word  a.b " * 3000
    boundary_offsets = [
        size + delta
        for size in (0, *spans.PAGE_SIZES[:2], 2 * spans.PAGE_SIZES[0])
        for delta in (-1, 0, 1)
    ]
    bounds = [
        (start, end)
        for start in boundary_offsets
        for end in (*boundary_offsets, len(text), len(text) + 1)
    ]
    spans_df = spark.createDataFrame(
        [(1, *pair) for pair in bounds], "doc_id bigint, start_pos int, end_pos int"
    )
    docs_df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    valid_bounds = [
        (start, end) for start, end in bounds if 0 <= start < end <= len(text)
    ]

    assert_same(
        spans.with_matched_text(spans_df, docs_df),
        [(1, s, e, text[s:e] if (s, e) in valid_bounds else None) for s, e in bounds],
    )
    text_tokens = tokens(text)
    overlaps = [
        (start, end, overlapping_token_indices(text_tokens, start, end))
        for start, end in valid_bounds
    ]
    expanded_spans = [
        (
            1,
            s,
            e,
            "A",
            indices[0],
            indices[-1],
            text_tokens[indices[0]].start,
            text_tokens[indices[-1]].end,
        )
        for s, e, indices in overlaps
        if indices
    ]
    docs_df.write.parquet(f"{tmp_path}/tickets.parquet")
    spans_df.withColumns({"entity_type": lit("A"), "score": lit(0.5)}).write.parquet(
        f"{tmp_path}/model_spans.parquet"
    )
    expected = [(*row, text[row[-2] : row[-1]]) for row in expanded_spans]
    assert_same(spans.expand_spans_to_tokens(spark, str(tmp_path)), expected)


def test_anonymize_merges_spans_across_spaces_and_clips_overlaps(spark):
    # The name is synthetic.
    docs_df = spark.createDataFrame(
        [(1, "😀 Jane  Roe\tRoe at Dover!"), (2, None), (3, "plain")],
        "doc_id bigint, text string",
    )
    findings = [
        (2, 6, "PERSON"),
        (8, 11, "PERSON"),
        (12, 17, "PERSON"),
        (16, 24, "LOCATION"),
        (19, 22, "NRP"),
    ]
    assert_same(
        anonymize(
            docs_df,
            spark.createDataFrame([(1, *span, 0.5) for span in findings], SCHEMA),
        ),
        [
            (1, 3, 21, "😀 <PERSON>\t<PERSON><LOCATION>!"),
            (2, 0, 0, None),
            (3, 0, 0, "plain"),
        ],
    )


def test_drop_dominated_shuffles_once_without_coalescing_partitions(spark, capsys):
    result_df = spans.drop_dominated(
        spark.createDataFrame([(1, 0, 9, "A", 0.5), (1, 2, 4, "A", 0.5)], SCHEMA)
    )
    assert result_df.collect() == [(1, 0, 9, "A", 0.5)]
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "coalesced" not in plan
