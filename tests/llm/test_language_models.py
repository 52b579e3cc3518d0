"""Test language identification on held-out texts and class bigram scores against a reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, is_valid_utf8

from tests.compare import assert_same, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_invalid_utf8_docs,
    documents,
    lowercase_words,
    prose,
)
from ticketveil.llm import language_id, perplexity, token_blocks
from ticketveil.llm.language_id import (
    Ftrl,
    predicted_language,
    train_language_identifier,
)
from ticketveil.llm.perplexity import score_texts, train_class_bigrams
from ticketveil.llm.token_blocks import TokenizedCorpus


def make_labelled_rows(seed, count):
    generator = random.Random(seed)
    languages = generator.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, prose(generator, generator.randint(3, 40), lang), lang)
        for n, lang in enumerate(languages)
    ]


def predict(docs, model):
    predictions = docs.select(
        predicted_language(docs.sparkSession, model, col("text")).alias("found")
    )
    return rows(predictions.select("found.*"))


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(None, text, "en") for text in EDGE_CASE_TEXTS] + [
        (1, "unlabelled", None)
    ] * 2
    return documents(spark, make_labelled_rows(1, 600) + edge_cases).union(
        make_invalid_utf8_docs(spark)
    )


@pytest.fixture(scope="module")
def identifier(training):
    return train_language_identifier(training, sample_per_language=100)


def test_predicts_language_of_unseen_texts_with_high_confidence(spark, identifier):
    test_rows = make_labelled_rows(2, 300)
    predictions = predict(documents(spark, test_rows), identifier)
    assert [lang for lang, _ in predictions] == [row[2] for row in test_rows]
    assert (
        0.9 < np.mean([score for _, score in predictions]) < 1
        and identifier.temperature != 1
    )


def test_idf_uses_all_texts_and_l1_penalty_increases_sparsity(training, identifier):
    feature = language_id._ngram_counts(pa.array(["ß"]))[0]
    texts = [
        row.text.lower()
        for row in training.filter(is_valid_utf8("text"))
        .dropna(subset="lang")
        .collect()
    ]
    n_docs = 1 + sum(any(map(str.isalpha, text)) for text in texts)
    expected = 1 + math.log((1 + n_docs) / (1 + sum("ß" in text for text in texts)))
    assert np.isclose(identifier.idf[feature], expected).any()
    sparse_model = train_language_identifier(
        training, sample_per_language=100, ftrl=Ftrl(l1=0.5)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(identifier.weights) / 2
    )


def test_language_id_handles_edge_cases_and_long_texts(spark, identifier):
    generator = random.Random(3)
    mostly_german = prose(generator, 3000) + prose(generator, 200_000, "de")
    actual = predict(
        documents(spark, [None, "", "12 -- 😀", "中文", "中文", mostly_german]),
        identifier,
    )
    assert (
        actual[:3] == [("und", 0.0)] * 3
        and actual[3] == actual[4]
        and actual[3][1] < 0.6
        and actual[5][0] == "de"
    )
    assert len(predict(make_invalid_utf8_docs(spark), identifier)) == 1


def test_language_id_handles_empty_or_single_language_training_set(spark):
    docs = documents(spark, [(1, "only this", "en")])
    assert predict(docs, train_language_identifier(docs.limit(0))) == [("und", 0.0)]
    model = train_language_identifier(docs)
    assert predict(docs, model) == [("en", 1.0)] and predict(docs.limit(0), model) == []


def test_identify_languages_on_sample_data(spark, given):
    folder, read_table = given
    labels = {row["doc_id"]: row["lang"] for row in read_table("documents")}
    actual = language_id.identify_languages(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )


def tokenize_with_end(text):
    return [word.encode() for word in lowercase_words(text)] + [perplexity.END_TOKEN]


def base_scores(tokens, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(tokens),
        sum(t in counts for t in tokens),
        sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
    )


def ending_slot(word):
    return perplexity.ending_slots(pa.array([word[-3:]]))[0]


def collect_word_classes(model):
    return {bytes(row.word): row.word_class for row in model.vocabulary.collect()}


@pytest.mark.parametrize("shard_entries", [token_blocks.SHARD_ENTRIES, 500])
def test_scores_match_reference_implementation(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(token_blocks, "SHARD_ENTRIES", shard_entries)
    generator = random.Random(4)
    seen = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(generator, 50) for _ in range(100)),
        prose(generator, 200_000),
    ]
    unseen = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(generator, 200_000, "de"), prose(generator, 80)]
        ),
        (3, "one"),
        (None, "th"),
    ]
    model = train_class_bigrams(documents(spark, seen), n_classes=6)

    counts = Counter(token for text in seen for token in tokenize_with_end(text))
    class_of = collect_word_classes(model)
    votes = defaultdict(Counter)
    assert class_of.keys() == counts.keys() and [
        word for word in class_of if not class_of[word]
    ] == [perplexity.END_TOKEN]
    for word, class_id in class_of.items():
        votes[ending_slot(word)][class_id] += 1
    largest_class = max(range(1, 6), key=list(class_of.values()).count)
    for word in {
        token for _, text in unseen for token in tokenize_with_end(text)
    } - counts.keys():
        class_of[word] = max(
            ((n, c) for c, n in votes[ending_slot(word)].items()),
            default=(0, largest_class),
        )[1]
    stream = [class_of[token] for text in seen for token in tokenize_with_end(text)]
    bigrams = Counter(zip([0, *stream], stream))
    totals = Counter(stream)
    sizes = Counter(map(class_of.get, counts))

    def score(tokens):
        classes = [class_of[token] for token in tokens]
        return sum(
            math.log10(
                (bigrams[prev_class_id, class_id] + 0.5)
                / (totals[prev_class_id] + 0.5 * 6)
            )
            + math.log10(
                (counts[token] + 0.5) / (totals[class_id] + 0.5 * (sizes[class_id] + 1))
            )
            for token, prev_class_id, class_id in zip(tokens, [0, *classes], classes)
        )

    actual = sorted(
        rows(score_texts(documents(spark, unseen), model)), key=lambda row: str(row[0])
    )
    assert (model.n_tokens, model.n_words, len(actual)) == (
        counts.total(),
        len(counts),
        len(unseen),
    )
    for row, (doc_id, text) in zip(actual, sorted(unseen, key=lambda row: str(row[0]))):
        tokens = tokenize_with_end(text)
        expected = (
            *base_scores(tokens, counts),
            score(tokens),
            10 ** (-score(tokens) / len(tokens)),
        )
        assert row[0] == doc_id and row[1:] == pytest.approx(expected)
    assert rows(score_texts(make_invalid_utf8_docs(spark), model))[0][:2] == (7, 4)


def test_exchange_clustering_converges_to_local_optimum(spark):
    def log_likelihood(classes):
        pairs = np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]
        return sum(n * math.log(n) for n in pairs.flat if n) - 2 * sum(
            n * math.log(n) for n in pairs.sum(axis=0) if n
        )

    generator = random.Random(5)
    bigrams = np.zeros((13, 13))
    texts = []
    for _ in range(400):
        tokens = [
            0,
            generator.randint(1, 4),
            *generator.choices(range(5, 9), k=2),
            generator.randint(9, 12),
            0,
        ]
        np.add.at(bigrams, (tokens[:-1], tokens[1:]), 1)
        texts.append(" ".join(map(str, tokens[1:-1])))
    class_of = collect_word_classes(
        train_class_bigrams(documents(spark, texts), n_classes=4, passes=50)
    )
    classes = np.array(
        [
            class_of[perplexity.END_TOKEN],
            *(class_of[b"%d" % word] for word in range(1, 13)),
        ]
    )
    assert [len(set(classes[start : start + 4])) for start in (1, 5, 9)] == [
        1,
        1,
        1,
    ] and len(set(classes)) == 4
    moves = [
        np.where(np.arange(13) == word, new_class, classes)
        for word in range(1, 13)
        for new_class in range(1, 4)
    ]
    assert max(map(log_likelihood, moves)) == pytest.approx(log_likelihood(classes))


@pytest.mark.parametrize("shard_entries", [token_blocks.SHARD_ENTRIES, 500])
def test_context_distinguishes_rare_words_with_same_suffix(
    spark, monkeypatch, shard_entries
):
    monkeypatch.setattr(token_blocks, "SHARD_ENTRIES", shard_entries)
    templates = ["the {}ing falls", "we {}ing it"]
    original, swapped = (
        [templates[(n + shift) % 2].format(n) for n in range(3000)] for shift in (0, 1)
    )
    model = train_class_bigrams(documents(spark, original * 5))
    scores = dict(
        rows(
            score_texts(documents(spark, original + swapped), model).select(
                "doc_id", "score"
            )
        )
    )
    assert sum(scores[n] > scores[3000 + n] + 1 for n in range(3000)) == 3000


def test_classes_do_not_depend_on_batches_blocks_or_shards(spark, monkeypatch):
    generator = random.Random(6)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [
        prose(generator, 200, lang).replace(" ", " the ", 90)
        for lang in list(SYLLABLES) * 50
    ]
    unsharded = TokenizedCorpus(documents(spark, texts).coalesce(1))
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(token_blocks, "SHARD_ENTRIES", 200)
    sharded = TokenizedCorpus(documents(session, texts[::-1]))
    assert (
        unsharded.shards.count() == 1
        and sharded.shards.count() >= 64
        and sharded.blocks.count() > 8
    )
    expected, actual = (
        collect_word_classes(train_class_bigrams(corpus, n_classes=8, passes=4))
        for corpus in (unsharded, sharded)
    )
    assert (
        expected == actual
        and sum(class_id != 7 for class_id in actual.values())
        > 2 * perplexity.FREQUENT_WORD_RATIO
    )


def test_gain_bound_prunes_candidates_without_missing_moves():
    generator, pruned = np.random.default_rng(7), []
    for n_tokens in [30, 300, 3000, 30_000] * 10:
        tokens = np.unique(generator.zipf(1.2, n_tokens), return_inverse=True)[1]
        class_of = generator.choice(
            6, tokens.max() + 1, p=generator.dirichlet([0.5] * 6)
        )
        pairs = np.zeros((6, 6))
        contexts = np.zeros((len(class_of), 13))
        next_tokens = np.roll(tokens, -1)
        np.add.at(pairs, (class_of[tokens], class_of[next_tokens]), 1)
        np.add.at(
            contexts,
            (tokens, np.where(tokens == next_tokens, 12, class_of[next_tokens])),
            1,
        )
        np.add.at(contexts, (next_tokens, 6 + class_of[tokens]), tokens != next_tokens)
        may_move = perplexity._may_move(pairs, class_of, contexts)
        assert may_move[
            perplexity._best_classes(pairs, class_of, contexts) != class_of
        ].all()
        pruned += (~may_move).tolist()
    assert np.mean(pruned) > 0.2


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    model = train_class_bigrams(documents(spark, []), n_classes=10)
    assert rows(score_texts(documents(spark, ["a b"]), model)) == [
        pytest.approx((0, 3, 0, 0.0, -3.0, 10.0))
    ]
    assert rows(score_texts(documents(spark, []), model)) == []


def test_class_bigrams_outperform_unigram_baseline_on_held_out_sample_data(
    spark, given
):
    folder, read_table = given
    tokens = {
        row["doc_id"]: tokenize_with_end(row["text"]) for row in read_table("documents")
    }
    held_out = {n for n in tokens if zlib.crc32(str(n).encode()) % 5 == 1}
    counts = Counter(token for n in tokens.keys() - held_out for token in tokens[n])
    actual = perplexity.score_documents(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n in held_out) for n in sorted(tokens)
    ]
    assert {row.train_tokens for row in actual} == {counts.total()}
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            base_scores(tokens[row.doc_id], counts)
        )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


def test_duplicate_rows_are_scored_across_multiple_blocks(spark, monkeypatch):
    records = [(1, "a b"), (1, "b a a"), (None, "a b c d"), (2, None)]
    model = train_class_bigrams(documents(spark, records))
    baseline = rows(
        score_texts(documents(spark, [text for _, text in records]), model).orderBy(
            "doc_id"
        )
    )
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 5000)
    corpus = TokenizedCorpus(documents(spark, records * 500))
    assert corpus.blocks.count() > 12
    expected = [(doc_id, *scored[1:]) for (doc_id, _), scored in zip(records, baseline)]
    assert_same(score_texts(corpus, model), expected * 500)
