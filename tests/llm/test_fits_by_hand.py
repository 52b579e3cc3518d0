"""Check the language identifier and line classifier, from features to fitted weights, against naive reference code."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose, words
from ticketveil.llm import language_id, quality
from ticketveil.llm.language_id import (
    FEATURES,
    Ftrl,
    LanguageIdentifier,
    predicted_language,
)


def ngram_counts(text):
    padded, counts = f" {text.lower()} ", Counter()
    for size in (1, 2, 3):
        for start in range(len(padded) - size + 1):
            hash_value = 0
            for char in padded[start : start + size]:
                hash_value = (
                    (hash_value + ord(char)) * int(language_id.MULTIPLIER) % 2**32
                )
            counts[hash_value * FEATURES >> 32] += 1
    return counts


def softmax(logits):
    exps = [math.exp(logit - max(logits)) for logit in logits]
    return [exp / sum(exps) for exp in exps]


def ftrl_weight(ftrl, z, n):
    if abs(z) <= ftrl.l1:
        return 0.0
    return (math.copysign(ftrl.l1, z) - z) / (
        (ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2
    )


def compute_logits(vector, state, ftrl):
    return [
        sum(
            value * ftrl_weight(ftrl, *state.get((feature, label), (0, 0)))
            for feature, value in vector.items()
        )
        for label in range(len(SYLLABLES))
    ]


def run_ftrl(initial_state, examples, ftrl):
    state = dict(initial_state)
    for vector, target in examples:
        for label, prob in enumerate(softmax(compute_logits(vector, state, ftrl))):
            for feature, value in vector.items():
                z, n = state.get((feature, label), (0, 0))
                gradient = (prob - (label == target)) * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.alpha
                state[feature, label] = (
                    z + gradient - sigma * ftrl_weight(ftrl, z, n),
                    n + gradient**2,
                )
    return state


def test_language_weights_temperature_and_scores(spark, monkeypatch):
    generator = random.Random(6)
    languages = sorted(SYLLABLES)
    ftrl = Ftrl()
    rows = [
        (n, prose(generator, generator.randint(1, 12), lang), lang)
        for n, lang in enumerate(languages * 30)
    ]
    docs = documents(spark, rows)
    monkeypatch.setattr(language_id, "SHARD_DOCUMENTS", len(rows) // 2)
    model = language_id.train_language_identifier(docs)

    doc_freq = Counter(feature for _, text, _ in rows for feature in ngram_counts(text))
    idf = {
        feature: 1 + math.log((1 + len(rows)) / (1 + count))
        for feature, count in doc_freq.items()
    }

    def vectorize(text):
        tfidf = {
            feature: (1 + math.log(count)) * idf[feature]
            for feature, count in ngram_counts(text).items()
        }
        return {
            feature: value / math.hypot(*tfidf.values())
            for feature, value in tfidf.items()
        }

    ranks, shards, holdout = Counter(), ([], []), []
    for text, lang in docs.orderBy(xxhash64("doc_id")).select("text", "lang").collect():
        block, offset = divmod(ranks[lang], 5)
        (holdout if offset == 4 else shards[block % 2]).append(
            (vectorize(text), languages.index(lang))
        )
        ranks[lang] += 1
    state = {}
    for _ in range(2):
        states = [run_ftrl(state, shard, ftrl) for shard in shards]
        state = {
            key: tuple(np.mean([s.get(key, (0, 0)) for s in states], axis=0))
            for key in states[0] | states[1]
        }
    weights = np.zeros_like(model.weights)
    for (feature, label), accumulators in state.items():
        weights[label, feature] = ftrl_weight(ftrl, *accumulators)
    np.testing.assert_allclose(model.idf[list(idf)], list(idf.values()), rtol=1e-6)
    np.testing.assert_allclose(model.weights, weights, atol=1e-4)

    def predict_proba(vector, temperature):
        return softmax(
            [logit / temperature for logit in compute_logits(vector, state, ftrl)]
        )

    def cross_entropy(temperature):
        smoothing = 1 / (len(holdout) + 2)
        return -sum(
            ((label == target) * (1 - smoothing) + smoothing / len(languages))
            * math.log(prob)
            for vector, target in holdout
            for label, prob in enumerate(predict_proba(vector, temperature))
        )

    assert model.temperature == pytest.approx(
        min(np.geomspace(0.05, 20, 121), key=cross_entropy)
    )
    for text, (lang, score) in docs.select(
        "text", predicted_language(spark, model, col("text"))
    ).collect():
        best_prob, best_lang = max(
            zip(predict_proba(vectorize(text), model.temperature), languages)
        )
        assert (lang, score) == (best_lang, pytest.approx(best_prob, abs=1e-3))


def test_predicts_first_language_on_tie(spark):
    uniform_model = LanguageIdentifier(
        ("de", "en"), np.ones(FEATURES, np.float32), np.ones((2, FEATURES), np.float32)
    )
    predictions = documents(spark, ["any"]).select(
        predicted_language(spark, uniform_model, col("text"))
    )
    assert predictions.first()[0] == ("de", 0.5)


def single_line_features(line, previous_lines):
    tokens, chars = words(line), "".join(words(line))
    char_classes = (
        quality.BYTE_KINDS[kind].decode()
        for kind in ("upper", "digit", "symbol", "punctuation", "mark")
    )
    return [
        *(
            math.sqrt(sum(char in char_class for char in chars) / len(chars))
            for char_class in char_classes
        ),
        math.log(len(tokens)),
        math.log(len(chars) / len(tokens)),
        1 - len(set(tokens)) / len(tokens),
        sum(first == second for first, second in pairwise(tokens)) / len(tokens),
        sum(len(token.encode()) == 1 for token in tokens) / len(tokens),
        "a" <= chars[0] <= "z",
        chars[-1] in ".?!",
        line in previous_lines,
    ]


def test_line_features():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(7), 90),
        "go go go! 4 U\n\nwhy? [x] = y",
    ]
    expected = []
    for text in texts:
        lines = [line for line in (text or "").split("\n") if words(line)]
        vectors = [
            single_line_features(line, lines[:i]) for i, line in enumerate(lines)
        ]
        for i, features in enumerate(vectors):
            is_first, is_last = i == 0, i == len(vectors) - 1
            neighbor_features = [
                *vectors[i if is_first else i - 1],
                *vectors[i if is_last else i + 1],
            ]
            expected.append(
                [*features, *neighbor_features, is_first, is_last, is_first and is_last]
            )
    np.testing.assert_allclose(
        quality._line_features(quality._Lines(pa.array(texts))), expected, atol=1e-5
    )


def test_crf_fit_matches_rprop_on_brute_force_likelihood():
    features = np.random.default_rng(8).normal(size=(12, 2))
    sequences = [range(3), range(3, 8), range(8, 12)]
    labels = np.array([1, 1, 0, 0, 0, 1, 1, 1, 1, 0, 0, 1])
    l2_penalty = 0.7
    standardized = (features - features.mean(axis=0)) / (features.std(axis=0) + 0.05)

    def objective(params):
        emissions = standardized @ params[:2] + params[2]
        total = -l2_penalty / 2 * params @ params
        for sequence in sequences:
            scores = {
                path: emissions[sequence] @ path
                + sum(params[3 + 2 * prev + curr] for prev, curr in pairwise(path))
                for path in product([0, 1], repeat=len(sequence))
            }
            total += scores[tuple(labels[sequence])] - math.log(
                sum(map(math.exp, scores.values()))
            )
        return total

    params = np.zeros(7)
    step_sizes = [0.02] * 7
    prev_signs = [0] * 7
    for _ in range(20):
        finite_diffs = [
            objective(params + delta) - objective(params - delta)
            for delta in 1e-6 * np.eye(7)
        ]
        for i, sign in enumerate(np.sign(finite_diffs)):
            if sign * prev_signs[i] < 0:
                step_sizes[i], sign = step_sizes[i] / 2, 0
            elif sign * prev_signs[i] > 0:
                step_sizes[i] *= 1.2
            params[i] += step_sizes[i] * sign
            prev_signs[i] = sign

    model = quality._fit_crf(
        features, labels, np.array(list(map(len, sequences))), l2_penalty, 20
    )
    np.testing.assert_allclose(
        features @ model.weights + model.bias, standardized @ params[:2] + params[2]
    )
    np.testing.assert_allclose(model.transitions.ravel(), params[3:])
