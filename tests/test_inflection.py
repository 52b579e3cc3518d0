"""Tests for inflected context words and the built-in vocabulary. All numbers and codes are synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same, rows
from ticketveil import Analyzer, Dictionaries
from ticketveil.functions.inflection import (
    inflection_prefilter,
    lemma_among,
    past,
    plural,
    progressive,
)
from ticketveil.plans.reports import screen_wordlike_usernames
from ticketveil.sources.dictionaries import complete_word_lists, english_words

FORMS = [
    tuple(line.split())
    for line in (
        "port ports ported porting",
        "phone phones phoned phoning",
        "listen listens listened listening",
        "mail mails mailed mailing",
        "access accesses accessed accessing",
        "patch patches patched patching",
        "cache caches cached caching",
        "query queries queried querying",
        "key keys keyed keying",
        "log logs logged logging",
        "debug debugs debugged debugging",
        "submit submits submitted submitting",
        "limit limits limited limiting",
        "fix fixes fixed fixing",
        "tie ties tied tying",
        "agree agrees agreed agreeing",
        "use uses used using",
    )
]


def test_inflection_and_lemmatization_round_trip(spark):
    word_col = col("word")
    lemmas = [row[0] for row in FORMS]
    words_df = spark.createDataFrame([(lemma,) for lemma in lemmas], "word string")
    assert_same(
        words_df.select(
            word_col, plural(word_col), past(word_col), progressive(word_col)
        ),
        FORMS,
    )

    non_matches = [
        "portal",
        "portes",
        "report",
        "mailer",
        "phoneing",
        "loged",
        "querys",
        "listenned",
        "s",
        "ing",
        "",
        None,
    ]
    expected = [(form, row[0]) for row in FORMS for form in row] + [
        (word, None) for word in non_matches
    ]
    words_df = spark.createDataFrame([row[:1] for row in expected], "word string")
    assert_same(words_df.select(word_col, lemma_among(word_col, lemmas)), expected)


def test_prefilter_matches_all_inflections_and_rejects_unrelated_words():
    for forms in [
        *FORMS,
        ("ip", "IPs"),
        ("key", "\u212aeys"),
        ("café", "CAFÉS"),
        ("c++", "C++"),
        ("e", "ed"),
    ]:
        assert all(
            pc.match_substring_regex(
                pa.array(forms), inflection_prefilter(forms[:1])
            ).to_pylist()
        )
    non_matches = pa.array(["is", "in", "the", "please", "report", "closed", "."])
    assert not any(
        pc.match_substring_regex(
            non_matches, inflection_prefilter(["ip", "port", "call"])
        ).to_pylist()
    )


def test_detectors_match_inflected_context_words_only_when_enabled(spark):
    texts = [
        "the Codes 482913",
        "accessing it with 482913",
        "the coder 482913",
        "IPs 10.0.0.7",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for inflected, expected in (
        (False, [(3, 0.6)]),
        (True, [(0, 0.4), (1, 0.4), (3, 0.95)]),
    ):
        analyzer = Analyzer(Dictionaries(), inflected_cues=inflected).without(
            "detect_ssns"
        )
        findings_df = analyzer.detect(
            docs_df, only=["detect_passcodes", "detect_ip_addresses"]
        )
        assert_same(findings_df.select("doc_id", "score"), expected)


def test_builtin_vocabulary_extends_word_lists_and_screens_usernames(spark, help_desk):
    vocabulary = {entry for (entry,) in rows(english_words(spark))}
    lowercase_words = {word for word in vocabulary if word.islower()}
    assert len(lowercase_words) > 5000 and vocabulary == lowercase_words | {
        word.capitalize() for word in lowercase_words
    }
    assert (
        all(map(str.isalpha, lowercase_words))
        and {"will", "mark", "page", "grant", "bill", "green", "stopped"}
        <= lowercase_words
    )
    word_list_rows = rows(complete_word_lists(spark, help_desk.folder))
    assert {
        row[1] for row in word_list_rows if row[0] == "common_word"
    } == vocabulary | set(help_desk.words["common_word"])

    expected = [
        (name, name in vocabulary, *counts)
        for name, *counts in help_desk.screen_wordlike_usernames()
    ]
    assert any(row[1] for row in expected)
    assert_same(screen_wordlike_usernames(spark, help_desk.folder), expected)
