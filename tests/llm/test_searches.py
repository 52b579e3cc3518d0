"""Test nearest-neighbour search and URL filtering against brute-force and SQL reference implementations."""

import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size, spark_partition_id, struct

from tests.compare import assert_same, rows, run_duckdb_query
from tests.llm.corpus import CONFLICTING_COLUMNS
from ticketveil.llm import neighbours, url_filter
from ticketveil.llm.neighbours import nearest_neighbours
from ticketveil.llm.url_filter import filter_urls

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def table(spark, data, schema):
    return (
        spark.createDataFrame(data, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
        .checkpoint()
    )


@pytest.mark.parametrize(
    "query", [neighbours.search_embeddings, url_filter.filter_pages]
)
def test_query_matches_reference_sql(spark, given, query):
    sql_path = Path(neighbours.__file__).with_name("sql") / f"{query.__name__}.sql"
    assert_same(
        query(spark, given[0]), run_duckdb_query(sql_path.read_text(), given[0])
    )


@pytest.mark.parametrize(
    ("block_numbers", "fan_in"),
    [(neighbours.BLOCK_NUMBERS, neighbours.FAN_IN), (400, 3)],
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, block_numbers, fan_in
):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", block_numbers)
    monkeypatch.setattr(neighbours, "STRIP_CELLS", block_numbers)
    monkeypatch.setattr(neighbours, "FAN_IN", fan_in)
    rng = np.random.default_rng(1)
    # Cover duplicates, vectors closer than a quantization step, exact ties, and widely varying magnitudes.
    vector_groups = [
        np.ones((150, 8)),
        5 + rng.normal(scale=1e-3, size=(90, 8)),
        rng.integers(1, 3, (90, 8)),
    ]
    vector_groups.append(
        rng.normal(size=(120, 8)) * 10.0 ** rng.integers(-20, 4, (120, 1))
    )
    valid_vectors = dict(
        enumerate(
            rng.permutation(np.concatenate(vector_groups)).astype(np.float32).tolist()
        )
    )
    valid_vectors |= {500: [1.0] * 2000, 501: [2.0] * 2000, 505: [3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([1.0] * 7 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    edge_case_rows = [
        (1000 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(0, valid_vectors[0]), (None, valid_vectors[0])]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA)

    expected = []
    for query_id in range(0, 506, 5):
        query = np.array(valid_vectors.get(query_id, []))
        candidates = [
            (n, vector)
            for n, vector in valid_vectors.items()
            if n != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.sqrt(np.cumsum((vector - query) ** 2)[-1]), n)
            for n, vector in candidates
        )[:10]
        expected += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(nearest, 1)
        ]
    assert_same(
        nearest_neighbours(vectors_df.filter(col("vec_id") % 5 == 0), vectors_df),
        expected,
    )


def test_nearest_neighbours_is_empty_without_queries_or_candidates(spark):
    df = table(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for queries_df, candidates_df in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert rows(nearest_neighbours(queries_df, candidates_df)) == []


def expected_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_url_rules_match_brute_force_across_range_partitions(spark):
    rng = random.Random(2)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(400)
    ] + [("block", "b.a", "")]
    urls = [
        f"http://{random_host()}{rng.choice([random_path(), random_path(), ''])}?q=/a"
        for _ in range(1500)
    ]
    urls += ["https://a.b.a/ab"] * 700 + [
        None,
        "",
        "a.b/a",
        "://",
        "x://É.A/A",
        "x://a.:80#/",
    ]
    urls += ["x://?://a/", "x://a/\n", f"x://{'a.' * 50_000}a/{'b' * 200_000}"]
    pages = [*enumerate(urls), (None, urls[0])]
    raw_rules = [
        *rules[:-1],
        ("block", "B.A", None),
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    result_df = filter_urls(
        table(spark, pages + pages[:5], PAGES_SCHEMA),
        spark.createDataFrame(raw_rules, RULES_SCHEMA),
    )
    assert_same(
        result_df, [(page_id, *expected_verdict(url, rules)) for page_id, url in pages]
    )


def test_skewed_key_is_balanced_across_range_partitions(spark):
    points_df = spark.range(8000).select(
        struct("id").alias("page"), lit("org.example.").alias("key")
    )
    result_df = url_filter._find_enclosing_intervals(
        points_df, spark.createDataFrame([("org.", 1)], "key string, value int")
    )
    partition_sizes = dict(
        result_df.filter(size("stack") == 1)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 8000
        and max(partition_sizes.values())
        < 2 * 8000 / spark.sparkContext.defaultParallelism
    )


def test_filter_urls_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, [(1, "x://a/")], PAGES_SCHEMA)
    rules_df = spark.createDataFrame([("allow", "a", "/")], RULES_SCHEMA)
    assert (
        rows(filter_urls(pages_df.limit(0), rules_df))
        == rows(filter_urls(pages_df.limit(0), rules_df.limit(0)))
        == []
    )
    assert rows(filter_urls(pages_df, rules_df.limit(0), default="block")) == [
        (1, "a", "/", None, "block")
    ]
