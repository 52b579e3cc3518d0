"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count_if

from tests.compare import assert_same, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_docs,
    documents,
    lowercase_words,
    prose,
)
from ticketveil.llm import near_duplicates
from ticketveil.llm.near_duplicates import (
    connected_components,
    group_similar_documents,
    jaccard_components,
)


def find_component_roots(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def shingle_sets(texts, width):
    sets = {}
    for doc_id, text in texts.items():
        tokens = lowercase_words(text)
        sets[doc_id] = {
            " ".join(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    return sets


def find_similar_pairs(sets, percent):
    return [
        (left_id, right_id, overlap / len(left | right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= percent * (len(left) + len(right) - overlap)
    ]


def brute_force_components(texts, width, percent):
    sets = shingle_sets(texts, width)
    edges = [pair[:2] for pair in find_similar_pairs(sets, percent)]
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_component_roots(texts, edges).items()
    ]


def apply_random_edits(generator, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        tokens[generator.randrange(len(tokens))] = generator.choice(
            ["", "swap", f"new{generator.randrange(10**6)}"]
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def tangled_texts():
    """Build duplicates, near-threshold clusters, a long chain, prefixes, a shared passage and tiny-vocabulary texts."""
    generator = random.Random(1)
    passage = prose(generator, 60)
    long_tokens = prose(generator, 400).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[prose(generator, 30)] * 90]
    for size in (12, 40, 90, 150):
        base_tokens = prose(generator, size).split()
        texts += [
            apply_random_edits(generator, base_tokens, generator.randint(0, 3))
            for _ in range(70)
        ]
    texts += [" ".join(long_tokens[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(long_tokens[::-1][:end]) for end in range(3, 400, 9)]
    texts += [
        f"{passage} {prose(generator, generator.randint(1, 25))}" for _ in range(80)
    ]
    texts += [
        " ".join(generator.choices("ab", k=generator.randint(4, 30))) for _ in range(80)
    ]
    return dict(zip(generator.sample(range(-500, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_entries"),
    [(4, 85, 1 << 20), (5, 80, 2048), (1, 50, 4096)],
)
def test_components_match_brute_force(
    spark, monkeypatch, tangled_texts, width, percent, tile_entries
):
    monkeypatch.setattr(near_duplicates, "TILE_ENTRIES", tile_entries)
    monkeypatch.setattr(near_duplicates, "STRIP_CELLS", tile_entries)
    actual = jaccard_components(
        documents(spark, list(tangled_texts.items())), width, percent
    )
    assert_same(actual, brute_force_components(tangled_texts, width, percent))


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark, tangled_texts):
    sets = shingle_sets(dict(sorted(tangled_texts.items(), reverse=True)), 5)
    min_id_by_set = {frozenset(shingles): doc_id for doc_id, shingles in sets.items()}
    min_ids = {
        doc_id: min_id_by_set[frozenset(shingles)]
        for doc_id, shingles in sets.items()
        if shingles
    }
    duplicates = [
        (doc_id, min_id, 1.0) for doc_id, min_id in min_ids.items() if min_id != doc_id
    ]
    edges = find_similar_pairs(
        {
            doc_id: sets[doc_id]
            for doc_id, min_id in min_ids.items()
            if min_id == doc_id
        },
        80,
    )
    assert_same(
        near_duplicates.jaccard_pairs(documents(spark, list(tangled_texts.items()))),
        duplicates + edges,
    )


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    tokens = [f"w{n}" for n in range(300_000)]
    texts = [
        (1, " ".join(tokens[:17])),
        (2, " ".join(tokens[:20])),
        (3, " ".join(tokens[:24])),
    ]
    texts += [
        (4, " ".join(tokens)),
        (5, " ".join(tokens[9:])),
        (6, "a"),
        (6, "b c"),
        (6, "b c"),
        (None, "b c"),
    ]
    actual = jaccard_components(
        documents(spark, texts).union(make_invalid_utf8_docs(spark)),
        width=1,
        percent=85,
    )
    assert_same(
        actual,
        [
            (1, 17, 1),
            (2, 20, 1),
            (3, 24, 3),
            (4, 300_000, 4),
            (5, 299_991, 4),
            (6, 2, 6),
            (7, 3, 7),
        ],
    )


def test_skewed_id_does_not_create_oversized_block(spark, monkeypatch):
    original_shingle_sets = near_duplicates._shingle_sets

    def shingle_with_size_limit(texts, width):
        if len(texts) > 10:
            raise MemoryError(f"a block of {len(texts)} rows")
        return original_shingle_sets(texts, width)

    monkeypatch.setattr(near_duplicates, "_shingle_sets", shingle_with_size_limit)
    records = [*((1, f"a {n % 7}") for n in range(3000)), (2, "a 6"), (3, "a 5")]
    assert_same(
        jaccard_components(documents(spark, records)), [(1, 1, 1), (2, 1, 1), (3, 1, 3)]
    )


def test_handles_empty_input_and_empty_texts(spark):
    assert rows(jaccard_components(documents(spark, []))) == []
    assert_same(
        jaccard_components(documents(spark, [None, ""])), [(0, 0, 0), (1, 0, 1)]
    )


@pytest.mark.parametrize(
    ("drifting", "most_pairs"), [(False, 3 * 3000), (True, math.comb(3000, 2) // 8)]
)
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, drifting, most_pairs
):
    original_multiply = near_duplicates._multiply
    pair_counts = []

    def multiply_spy(matrix, factors, percent):
        side_counts = factors.groupBy("product").agg(
            count_if("on_left"), count_if(~col("on_left"))
        )
        pair_counts.extend(left * right for _, left, right in side_counts.collect())
        return original_multiply(matrix, factors, percent)

    monkeypatch.setattr(near_duplicates, "_multiply", multiply_spy)
    generator = random.Random(2)
    texts = [prose(generator, 200)]
    for _ in range(3000):
        texts.append(
            apply_random_edits(
                generator,
                (generator.choice(texts) if drifting else texts[0]).split(),
                1,
            )
        )
    actual = jaccard_components(documents(spark, texts[1:]))
    assert {row[2] for row in rows(actual)} == {0} and sum(pair_counts) < most_pairs


def test_connected_components_of_chain_and_star_graphs_across_partitions(uncoalesced):
    generator = random.Random(3)
    chain = generator.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4000, 4400)),
        (9, 9),
    ]
    actual = connected_components(
        uncoalesced.createDataFrame(edges, "doc_id long, root long")
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert_same(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_group_similar_documents_on_sample_data(spark, given):
    folder, read_table = given
    texts = {row["doc_id"]: row["text"] for row in read_table("documents")}
    assert_same(
        group_similar_documents(spark, folder), brute_force_components(texts, 4, 85)
    )
