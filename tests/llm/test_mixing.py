"""Test per-source targets, the quota-splitting tree and the resulting data mixture."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_invalid_utf8_docs, documents, words
from ticketveil.llm import mixing
from ticketveil.llm.mixing import (
    draw_hypergeometric,
    mix_documents,
    mix_sources,
    repeating_weights,
    split_quotas,
)


def expected_targets(sizes, weights, volume=1.5, epochs=2):
    capped = set()
    while True:
        budget = volume * sum(sizes) - sum(epochs * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            epochs * size if n in capped else budget * weights[n] / uncapped_weight
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                n for n, size in enumerate(sizes) if targets[n] > epochs * size
            }
        ):
            return targets
        capped |= over_cap


def test_skewed_sources_are_rebalanced_and_sharded_with_multiple_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    monkeypatch.setattr(mixing, "TREE_SOURCES", 7)
    generator = random.Random(2)
    sizes = [2000, *(int(generator.expovariate(0.05)) + 1 for _ in range(299))]
    sources = [f"{index:03}" for index, size in enumerate(sizes) for _ in range(size)]
    docs = documents(
        spark, [(n, "w", None, source) for n, source in enumerate(sources)]
    )
    mixture = mix_sources(
        docs, repeating_weights(5, 2, 1), volume=1.5, block_words=1, shard_blocks=500
    )

    targets = [
        target
        for _, target in sorted(set(rows(mixture.documents.select("source", "target"))))
    ]
    assert targets == pytest.approx(expected_targets(sizes, [5, 2, 1] * 100))
    draws = mixture.draws.collect()
    draw_counts = Counter(int(sources[draw.doc_id]) for draw in draws)
    assert [draw_counts[index] for index in range(300)] == pytest.approx(
        targets, abs=0.5
    )
    assert list(Counter(draw.shard for draw in draws).values()) == pytest.approx(
        [490] * mixture.shards, abs=10
    )


def test_split_quotas_assigns_each_slot_once_and_matches_random_shuffle_variance():
    quotas = np.array([30_000, 0, 7, 70_000])
    splits = [
        split
        for shard_ids in (range(77), range(77, 501))
        for split in split_quotas(quotas, 501, shard_ids, [1])
    ]
    slots = [pair for _, sources, slots in splits for pair in zip(sources, slots)]
    assert sorted(slots) == [
        (source, slot) for source, quota in enumerate(quotas) for slot in range(quota)
    ]
    assert {len(sources) for _, sources, _ in splits} == {199, 200}
    assert np.var([sum(sources == 0) for _, sources, _ in splits]) == pytest.approx(
        200 * 0.3 * 0.7, rel=0.2
    )


def test_draws_are_hypergeometric_for_small_and_large_populations():
    generator = np.random.default_rng(0)
    counts = np.array([4, 0, 2, 3])
    frequencies = Counter(
        tuple(draw_hypergeometric(generator, counts, 4)) for _ in range(20_000)
    )
    for draw, frequency in frequencies.items():
        assert frequency / 20_000 == pytest.approx(
            math.prod(map(math.comb, counts, draw)) / math.comb(9, 4), abs=0.01
        )

    large_draws = np.array(
        [
            draw_hypergeometric(generator, np.array([2, 2]) * 10**10, 2 * 10**10)
            for _ in range(100)
        ]
    )
    assert (
        large_draws.sum(axis=1) == 2 * 10**10
    ).all() and large_draws.std() == pytest.approx(50_000, rel=0.25)


def test_block_table_is_not_broadcast(spark, capsys):
    draws = mix_sources(
        documents(spark, ["word " * 500] * 20), lit(1), block_words=1
    ).draws
    assert len(draws.collect()) == 20
    draws.explain()
    assert set(
        re.findall(r"(\w+Join) \[source_number#\w+, block#", capsys.readouterr().out)
    ) == {"SortMergeJoin"}


def test_mixture_meets_targets_with_balanced_shuffled_shards(spark):
    generator = random.Random(1)
    sources = ["Z", "a", "hot", "é", None]
    weights = [1, 3, 8, 1, 2]
    records = [
        (n, "w " * generator.randint(1, 40), "en", *generator.choices(sources, weights))
        for n in range(3000)
    ]
    records += [(4000 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(
        spark, [*records, records[0], (1, None, None, "a"), (None, "no id", None, "a")]
    )
    options = {"volume": 1.5, "block_words": 100, "shard_blocks": 100}
    mixture = mix_sources(docs, repeating_weights(5, 2, 1), **options)

    sizes = [
        sum(len(words(row[1])) for row in records if row[3] == source)
        for source in sources
    ]
    plan = dict(zip(sources, zip(sizes, expected_targets(sizes, [5, 2, 1, 5, 2]))))
    doc_stats = mixture.documents.select("doc_id", "size", "source_size", "target")
    assert_same(
        doc_stats,
        [(n, len(words(text)), *plan[source]) for n, text, _, source in records],
    )

    draws = mixture.draws.collect()
    source_by_id = {row[0]: row[3] for row in records}
    assert (
        max(Counter(draw.doc_id for draw in draws).values()) == 2
        and min(draw.size for draw in draws) > 0
    )
    for source, (_, target) in plan.items():
        assert (
            abs(
                sum(draw.size for draw in draws if source_by_id[draw.doc_id] == source)
                - target
            )
            <= 1
        )
    shards = defaultdict(list)
    for draw in sorted(draws, key=lambda draw: draw.position):
        assert draw.position == len(shards[draw.shard])
        shards[draw.shard].append(draw)
    for shard in shards.values():
        assert sum(draw.size for draw in shard) == pytest.approx(
            1.5 * sum(sizes) / len(shards), rel=0.05
        )
        assert len({source_by_id[draw.doc_id] for draw in shard[:100]}) == len(sources)

    assert_same(
        mix_sources(docs.repartition(7), repeating_weights(5, 2, 1), **options).draws,
        draws,
    )
    assert set(
        mix_sources(docs, repeating_weights(5, 2, 1), seed=1, **options).draws.collect()
    ) != set(draws)


def test_handles_long_texts_unweighted_sources_and_empty_input(spark):
    records = [
        (1, "w " * 500_000, None, "books"),
        (2, "w " * 500_000, None, "spam"),
        (3, "", None, "void"),
    ]
    docs = documents(spark, records).union(make_invalid_utf8_docs(spark))
    mixture = mix_sources(
        docs, when(col("source").isin("books", "void"), 0.5), volume=2
    )
    assert_same(
        mixture.draws.select("doc_id", "epoch", "size"),
        [(1, 0, 500_000), (1, 1, 500_000)],
    )
    for texts in ([], [None]):
        mixture = mix_sources(documents(spark, texts), repeating_weights(1))
        assert rows(mixture.draws) == [] and mixture.documents.count() == len(texts)


def test_mix_documents_on_sample_data(spark, given):
    folder, read_table = given
    actual = {row.doc_id: row for row in mix_documents(spark, folder).collect()}
    by_source = defaultdict(list)
    for row in sorted(read_table("documents"), key=lambda row: row["source"]):
        by_source[row["source"]].append(mixed := actual.pop(row["doc_id"]))
        assert mixed.size == len(words(row["text"])) and mixed.taken in (
            0,
            mixed.size,
            2 * mixed.size,
        )
    sizes = [sum(row.size for row in group) for group in by_source.values()]
    for group, size, target in zip(
        by_source.values(),
        sizes,
        expected_targets(sizes, ([5, 2, 1] * 7)[: len(sizes)]),
    ):
        assert all(
            (row.source_size, row.target) == pytest.approx((size, target))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    assert not actual
