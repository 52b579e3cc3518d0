"""Test each search type against a brute-force token scan. All texts are synthetic."""

import random
import re
import sys
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lower, raise_error, reverse, when

from tests.brute_force.text import mask_control_chars, tokens
from tests.compare import assert_same
from ticketveil.functions import candidates
from ticketveil.functions.candidates import (
    PatternSearch,
    PhraseSearch,
    TokenSearch,
    find_candidates,
    words_containing,
)
from ticketveil.functions.offsets import Pattern, TextBatch, word_key
from ticketveil.functions.text import is_title_case
from ticketveil.operators.detection import CLOCK_TIME, EMAIL, KNOWN_USERNAMES

PARTS = [
    "Ann",
    "ann",
    "Lee",
    "Éa",
    "Ltd",
    "x",
    "7",
    "12:30",
    ":8",
    "a@b.org",
    "😀",
    ",",
    *" " * 8,
    "\t",
    "\n",
    "  ",
]
GENERATOR = random.Random(3)
TEXTS = [
    None,
    "",
    " ",
    "Ltd",
    *(
        "".join(GENERATOR.choices(PARTS, k=GENERATOR.randint(1, 40)))
        for _ in range(300)
    ),
]
CONTEXT_COLUMNS = (
    "doc_id",
    "start_pos",
    "end_pos",
    "matched",
    "before",
    "covered",
    "after",
)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        pa.table(
            {"doc_id": [*range(len(TEXTS)), None], "text": [*TEXTS, "Ann Lee Ltd 7"]}
        )
    )


def collect_with_context(candidates_df):
    return [
        (*row[:4], *map("|".join, row[4:]))
        for row in candidates_df.select(*CONTEXT_COLUMNS).collect()
    ]


def expected_candidate(doc_id, start, end, context_size):
    doc_tokens = tokens(TEXTS[doc_id])
    before = [token[2] for token in doc_tokens if token[1] <= start]
    after = [token[2] for token in doc_tokens if token[0] >= end]
    covered = [token[2] for token in doc_tokens if token[1] > start and token[0] < end]
    return (
        doc_id,
        start,
        end,
        TEXTS[doc_id][start:end],
        *map("|".join, (before[-context_size:], covered, after[:context_size])),
    )


def test_pattern_search_skips_excluded_words_and_returns_context(docs):
    search = PatternSearch(
        Pattern(r":\d"),
        unless_word_has=CLOCK_TIME,
        skip=1,
        before=2,
        covered=True,
        after=2,
    )
    expected = [
        expected_candidate(
            doc_id, word.start() + match.start() + 1, word.start() + match.end(), 2
        )
        for doc_id, text in enumerate(TEXTS)
        for word in re.finditer(r"\S+", text or "")
        for match in re.finditer(r":\d", word[0])
        if not re.search(CLOCK_TIME.regex, word[0])
    ]
    assert_same(
        collect_with_context(find_candidates(docs, {"port": [search]})), expected
    )


def test_extend_left_stops_at_first_non_matching_token_or_start_of_text(docs):
    search = TokenSearch(
        "^Ltd$", extend_left=is_title_case, before=1, covered=True, after=1
    )
    expected = []
    for doc_id, doc_tokens in enumerate(map(tokens, TEXTS)):
        for last in (
            index for index, token in enumerate(doc_tokens) if token[2] == "Ltd"
        ):
            first = last
            while first and doc_tokens[first - 1][2].istitle():
                first -= 1
            expected.append(
                expected_candidate(doc_id, doc_tokens[first][0], doc_tokens[last][1], 1)
            )
    assert_same(
        collect_with_context(find_candidates(docs, {"company": [search]})), expected
    )


@pytest.mark.parametrize("buckets", [candidates.MAX_BUCKETS, 1])
def test_phrase_search_finds_all_matches_regardless_of_bucket_count(
    spark, docs, monkeypatch, buckets
):
    monkeypatch.setattr(candidates, "MAX_BUCKETS", buckets)
    names = [
        "ann lee",
        "ann , lee",
        "éa x",
        "x x",
        "x 7 x",
        "lee",
        *(f"filler{n} word" for n in range(200)),
    ]
    entries = [f"name:{name}" for name in names]
    search = PhraseSearch("name", lower, min_tokens=2, before=1, after=1)
    candidates_df = find_candidates(
        docs, {"name": [search]}, spark.createDataFrame(pa.table({"entry": entries}))
    )
    expected = [
        expected_candidate(doc_id, doc_tokens[start][0], doc_tokens[stop - 1][1], 1)
        for doc_id, doc_tokens in enumerate(map(tokens, TEXTS))
        for start in range(len(doc_tokens))
        for stop in range(start + 2, len(doc_tokens) + 1)
        if " ".join(token[2].lower() for token in doc_tokens[start:stop]) in names
    ]
    assert expected
    assert_same(
        collect_with_context(candidates_df.filter(search.term.isin(entries))), expected
    )


def test_tokens_that_start_no_entry_are_pruned_before_normalization(spark):
    def normalize_or_raise(token):
        return when(token == "printer", raise_error("needless form")).otherwise(
            KNOWN_USERNAMES.form(token)
        )

    docs_df = spark.createDataFrame(
        pa.table({"doc_id": [1], "text": ["the printer of @JRoe broke"]})
    )
    entries_df = spark.createDataFrame(pa.table({"entry": ["any_case:jroe"]}))
    candidates_df = find_candidates(
        docs_df,
        {"user": [replace(KNOWN_USERNAMES, form=normalize_or_raise)]},
        entries_df,
    )
    assert_same(candidates_df.select("start_pos", "matched"), [(15, "@JRoe")])


@pytest.mark.parametrize("buckets", [candidates.MAX_BUCKETS, 1])
def test_key_pruning_preserves_all_phrase_matches(spark, docs, monkeypatch, buckets):
    monkeypatch.setattr(candidates, "MAX_BUCKETS", buckets)
    entries = [
        "name:ann lee",
        "name:éa x",
        "name:😀 ,",
        "any_case:ann",
        "any_case:a",
        "backwards:eeL",
    ]
    searches = {
        "name": PhraseSearch("name", lower, min_tokens=2, keeps_letters=True),
        "user": KNOWN_USERNAMES,
        "backwards": PhraseSearch("backwards", reverse),
    }
    entries_df = spark.createDataFrame(pa.table({"entry": entries}))
    input_df = docs.union(
        spark.createDataFrame(pa.table({"doc_id": [-1], "text": ["ANN Lee Éa x"]}))
    )
    term_col = coalesce(
        *(when(col("search") == name, search.term) for name, search in searches.items())
    )

    def find_matches(searches_by_name):
        candidates_df = find_candidates(
            input_df,
            {name: [search] for name, search in searches_by_name.items()},
            entries_df,
        )
        return candidates_df.select(
            "doc_id", "start_pos", "end_pos", term_col.alias("term")
        ).filter(col("term").isin(entries))

    unpruned = find_matches(
        {
            name: replace(search, keeps_letters=False)
            for name, search in searches.items()
        }
    ).collect()
    assert {row.term for row in unpruned} == set(entries)
    assert_same(find_matches(searches), list(map(tuple, unpruned)))


def test_word_key_is_unchanged_by_lowercasing_in_all_unicode_scripts(spark):
    letters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if chr(codepoint).lower() != chr(codepoint)
    ]
    batch = TextBatch(
        pa.array([f"a{letter}7 {letter}" for letter in letters] + ["x.Y'z , 😀 \n"])
    )
    token_keys = pa.table(
        {
            "token": batch.tokens.distinct.take(batch.tokens.ids),
            "key": batch.token_keys(),
        }
    )
    token, key = col("token"), col("key")
    assert (
        spark.createDataFrame(token_keys)
        .filter((word_key(token) != key) | (word_key(lower(token)) != key))
        .isEmpty()
    )


def test_inner_searches_run_inside_matches_only(spark):
    docs_df = spark.createDataFrame(pa.table({"doc_id": [1], "text": ["x (a x) (b)"]}))
    bracket_searches = {"brackets": [PatternSearch(Pattern(r"\(.*?\)"), after=1)]}
    token_searches = {"x": [TokenSearch("x")]}
    candidates_df = find_candidates(
        docs_df, bracket_searches, inner={"brackets": token_searches}
    ).select("search", "start_pos", "inside.start_pos")
    assert_same(
        candidates_df.toDF("search", "own", "outer"),
        [("brackets", 2, None), ("brackets", 8, None), ("x", 3, 2)],
    )
    assert (
        find_candidates(docs_df, {}).isEmpty()
        and find_candidates(docs_df.limit(0), bracket_searches).isEmpty()
    )
    with pytest.raises(ValueError, match="whole matches"):
        find_candidates(docs_df, token_searches, inner={"x": bracket_searches})


def test_token_loop_runs_in_single_codegen_stage(analyzer, docs, capsys):
    findings_df = analyzer.detect(docs)
    findings_df.collect()
    findings_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    loop_nodes = [
        line
        for line in plan.splitlines()
        if re.search(r"(Generate|Project) .*\bdata#\d+", line)
    ]
    codegen_stages = {
        re.search(r"(\*\(\d+\) )?(Generate|Project)", line)[1]
        for line in loop_nodes
        if "AS data#" not in line
    }
    assert len(codegen_stages) == 1 and None not in codegen_stages


@pytest.mark.parametrize("pattern", [CLOCK_TIME, EMAIL])
def test_words_containing_finds_matches_in_linear_time(pattern):
    texts = [text or "" for text in TEXTS]
    batch = TextBatch(pa.array([*texts, "a." * 300_000 + "@ 1:"]))
    words = (
        word for text in texts for word in re.findall(r"\S+", mask_control_chars(text))
    )
    actual = batch.excerpts(*batch.find(words_containing(pattern))).to_pylist()
    assert actual == [word for word in words if re.search(pattern.regex, word)]


def test_is_title_case_matches_python_istitle(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("AaÉéǅß1.' 中𐐀𐐨", k=rng.randint(0, 4))) for _ in range(2000)
    ]
    result_df = spark.createDataFrame(pa.table({"word": words})).select(
        "word", is_title_case(col("word"))
    )
    assert_same(result_df, [(word, word.istitle()) for word in words])
