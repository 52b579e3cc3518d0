"""Test quality rules against reference counts and injected outliers, and the line classifier on held-out texts."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.compare import assert_same, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_docs,
    documents,
    prose,
    words,
)
from ticketveil.llm import quality
from ticketveil.llm.quality import (
    apply_quality_rules,
    forward_backward,
    label_lines,
    train_line_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def base_rules(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def junk(generator, n_words):
    """Generate synthetic prose corrupted with symbols between words."""
    return prose(generator, n_words).replace(
        " ", generator.choice(["### ", " | ", "$$% "])
    )


def test_rules_handle_edge_cases_and_small_peer_groups(spark):
    generator = random.Random(1)
    tokens = [f"w{n}" for n in range(50)]
    boundary_cases = [
        tokens,
        tokens[:49],
        tokens[:39] + tokens[:13],
        tokens[:38] + tokens[:13],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *map(" ".join, boundary_cases),
        prose(generator, 300_000, "ru"),
    ]
    records = [*enumerate(texts), (3, "one"), (None, prose(generator, 60))]
    base_metrics = [(doc_id, *base_rules(text)) for doc_id, text in records]
    expected = [
        (*row, *((False, None) if row[-1] else (True, 0.0))) for row in base_metrics
    ]
    actual = apply_quality_rules(
        documents(spark, records).union(make_invalid_utf8_docs(spark))
    )
    assert_same(actual, [*expected, (7, 3, 7, 0, 0, 0, True, False, None)])
    assert rows(apply_quality_rules(documents(spark, []))) == []


@pytest.mark.parametrize("broadcast_limit", [quality.MAX_BROADCAST_ESTIMATES, 0])
def test_detects_outliers_within_peer_groups(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quality, "MAX_BROADCAST_ESTIMATES", broadcast_limit)
    generator = random.Random(2)
    cases = [(prose(generator, 90), "en", "web", True) for _ in range(700)]
    cases += [(junk(generator, 90), "en", "web", False) for _ in range(100)] + [
        cases[0]
    ] * 50
    cases += [(junk(generator, 90), "en", "web", False)] * 900
    cases += [
        (prose(generator, 60 + n).replace(" ", "|| "), "en", "tables", True)
        for n in range(150)
    ]
    cases += [(prose(generator, 90), "en", "tables", False)]
    for lang, source in (("en", None), ("en", "rare"), (None, None)):
        cases += [
            (prose(generator, 90), lang, source, True),
            (junk(generator, 90), lang, source, False),
        ]
    actual = apply_quality_rules(
        documents(spark, [(n, *case[:3]) for n, case in enumerate(cases)])
    )
    assert_same(
        actual.select("doc_id", "kept"), [(n, case[3]) for n, case in enumerate(cases)]
    )


def test_rejects_mostly_duplicate_lines_but_allows_one_third_duplicates(spark):
    generator = random.Random(6)

    def make_repetitive_text(n_distinct, n_repeats, words_per_repeat):
        """Generate synthetic prose padded with duplicates of one line."""
        line = (
            " ".join(words(prose(generator, 25))[:words_per_repeat])
            if words_per_repeat > 1
            else "thing"
        )
        return "\n".join(
            [prose(generator, 25 * (n_distinct - 1)), *[line] * (n_repeats + 1)]
        )

    texts = [
        make_repetitive_text(10, 90, 1),
        make_repetitive_text(12, 6, 1),
        make_repetitive_text(12, 6, 25),
    ]
    texts += [prose(generator, 300) for _ in range(100)]
    actual = apply_quality_rules(documents(spark, texts))
    assert_same(
        actual.select("doc_id", "base_failed", "kept"),
        [(n, False, n > 0) for n in range(len(texts))],
    )


def test_correlation_outlier_detection_matches_numpy_reference(spark):
    generator = random.Random(7)

    def make_text(capital_every, period_every):
        tokens = [word.lower().strip(".") for word in words(prose(generator, 600))]
        tokens = [
            word.capitalize() if n % capital_every == 0 else word
            for n, word in enumerate(tokens)
        ]
        return " ".join(
            word + "." * ((n + 1) % period_every == 0) for n, word in enumerate(tokens)
        )

    def squared_distances(subset, consistency, mask=1):
        covariance = (
            consistency * np.cov(subset.T, bias=True) * mask
            + np.diag([0.004, 0.002, 0.002, 0.15]) ** 2
        )
        offsets = points - subset.mean(axis=0)
        return (
            (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
            * (len(points) - 7)
            / (len(points) + 30)
        )

    texts = [
        make_text(9, 20),
        *(
            make_text(length, length)
            for length in generator.choices(range(6, 30), k=500)
        ),
    ]
    counts = np.array(
        [
            (len(text) - 599, text.count("."), sum(map(str.isupper, text)))
            for text in texts
        ]
    )
    repeats = np.sqrt([base_rules(text)[4] / 600 for text in texts])
    subset = points = np.column_stack(
        [np.log(counts[:, 0] / 600), np.sqrt(counts[:, 1:] / counts[:, :1]), repeats]
    )
    for _ in range(20):
        subset = points[np.argsort(squared_distances(subset, 1))[:376]]
    # Consistency factors and quantiles come from the chi-square distribution with seven degrees of freedom.
    subset = points[squared_distances(subset, 1.325) <= 16.01]
    assert squared_distances(subset, 1.045, mask=np.eye(4))[0] < 9

    actual = sorted(
        rows(
            apply_quality_rules(documents(spark, texts)).select(
                "doc_id", "kept", "distance"
            )
        )
    )
    assert (
        [row[1] for row in actual]
        == list(squared_distances(subset, 1.045) <= 45.7)
        == [False] + [True] * 500
    )
    np.testing.assert_allclose(
        [row[2] for row in actual], np.sqrt(squared_distances(subset, 1.045)), 0.05, 0.1
    )


def test_mcd_estimate_matches_numpy_concentration_steps(spark):
    generator = np.random.default_rng(3)
    inliers = generator.normal(size=(1600, 7)) @ generator.normal(
        scale=300, size=(7, 7)
    )
    points = np.rint([*inliers, *generator.normal(4000, 50, size=(400, 7))])
    vectors = spark.createDataFrame(
        [(1, point) for point in points.tolist()], "peers long, vector array<double>"
    )
    actual = quality._estimate_mcd(
        vectors.checkpoint(), support=0.75, max_steps=30
    ).first()

    subset = inliers[:1500]
    for _ in range(30):
        offsets = points - subset.mean(axis=0)
        covariance = np.cov(subset.T) + quality.RIDGE
        subset = points[
            np.argsort((offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1))[
                :1500
            ]
        ]
    assert actual.log_determinant == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.05
    )
    np.testing.assert_allclose(actual.centre, subset.mean(axis=0), atol=15)


def test_rules_on_sample_data(spark, given):
    folder, read_table = given
    actual = quality.check_documents(spark, folder).collect()
    assert_same(
        [row[:7] for row in actual],
        [(row["doc_id"], *base_rules(row["text"])) for row in read_table("documents")],
    )
    labels = {row["doc_id"]: row["quality"] for row in read_table("labels")}
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.99 and not any(
        row.kept and row.base_failed for row in actual
    )


def test_forward_backward_marginals_match_brute_force():
    generator = np.random.default_rng(4)
    lengths = np.array([1, 7, 0, 2, 9])
    log_odds = generator.normal(scale=3, size=lengths.sum())
    transitions = generator.normal(size=(2, 2))
    expected_marginals = []
    expected_pair_counts = np.zeros((2, 2))
    for chain in np.split(log_odds, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(chain))), int)
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(weights @ paths / weights.sum())
        np.add.at(
            expected_pair_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    marginals, pair_counts = forward_backward(log_odds, transitions, lengths)
    np.testing.assert_allclose(marginals, expected_marginals)
    np.testing.assert_allclose(pair_counts, expected_pair_counts)


def test_labels_lines_of_unseen_and_edge_case_texts(spark):
    generator = random.Random(5)
    texts = [
        (prose if n % 4 else junk)(generator, generator.randint(20, 120))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (300, 0),
        (301, None),
        (999, 1),
        (None, 1),
        (303, 7),
    ]
    model = train_line_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        250,
        600,
    )

    mixed = "\n".join(
        [prose(generator, 100), "", junk(generator, 75), prose(generator, 50)]
    )
    records = [
        *enumerate(
            [mixed, prose(generator, 300_000), junk(generator, 50), *EDGE_CASE_TEXTS]
        ),
        (0, mixed),
        (None, "x"),
    ]
    actual = label_lines(
        documents(spark, records).union(make_invalid_utf8_docs(spark)), model
    ).collect()
    lines = actual[0].lines
    assert [(line.number, line.good > 0.5) for line in lines] == [
        (n, n not in (5, 6, 7)) for n in range(10) if n != 4
    ]
    assert [line.chars for line in lines] == [
        len("".join(words(line))) for line in mixed.split("\n") if line
    ]
    assert actual[0].score == pytest.approx(
        np.average([line.good for line in lines], weights=[n for _, n, _ in lines])
    )
    assert (
        actual[1].score > 0.9
        and actual[2].score < 0.1
        and [row[1:] for row in actual[3:6]] == [([], 0.0)] * 3
    )
    assert (
        actual[0] == actual[-3]
        and len(actual) == len(records) + 1
        and all(0 <= row.score <= 1 for row in actual)
    )


def test_classifier_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, ["some text"])
    model = train_line_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        label_lines(docs, model).first().score == 0.5
        and rows(label_lines(docs.limit(0), model)) == []
    )


def test_classifier_on_held_out_sample_data(spark, given):
    folder, read_table = given
    labels = {row["doc_id"]: row["quality"] for row in read_table("labels")}
    actual = quality.classify_documents(spark, folder).collect()
    folds = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in read_table("documents")
    ]
    assert_same([row[:2] for row in actual], folds)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in actual
                    if row.held_out and labels.get(row[0]) == label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("broadcast", [True, False])
def test_with_rows_returns_original_rows_with_same_filter_results(
    spark, monkeypatch, capsys, broadcast
):
    generator = random.Random(4)
    clean_texts = [prose(generator, 80 + n) for n in range(100)]
    texts = [*clean_texts, clean_texts[0].replace(" ", "### "), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts).withColumn("counts", create_map(lit("id"), "doc_id"))
    if not broadcast:
        monkeypatch.setattr(quality, "MAX_BROADCAST_ESTIMATES", 0)
    retained_df = (
        apply_quality_rules(docs, with_rows=True).filter(col("kept")).select("row.*")
    )
    assert (
        retained_df.dtypes == docs.dtypes
        and sorted(rows(retained_df)) == sorted(rows(docs))[:100]
    )

    retained_df.select("*").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert not broadcast or "hashpartitioning" not in plan
