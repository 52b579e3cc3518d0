"""Detect PII in tickets with twenty rule-based detectors, optionally combined with external models.

Regardless of how many detectors run, the texts are scanned once and :meth:`Analyzer.detect` takes the same steps:

1. ``find_candidates`` turns the texts into candidate rows with their surrounding tokens.
2. The candidates are checked for context words, and their lookup terms are joined with the dictionaries.
3. One aggregation collects each candidate's matched terms. It also deduplicates candidates from
   duplicate tickets, so the texts themselves need no shuffle.
4. Each detector's rule, a column expression, scores its own candidates.

Each rule below is followed by its standalone job. The analyzer and its jobs come last.
"""

import copy
import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib import resources
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_prepend,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from ticketveil import schemas
from ticketveil.functions.candidates import (
    SITE_FIELDS,
    PatternSearch,
    PhraseSearch,
    Search,
    TokenSearch,
    find_candidates,
)
from ticketveil.functions.inflection import MAX_SUFFIX_LENGTH, lemma_among
from ticketveil.functions.offsets import Pattern
from ticketveil.functions.text import NOT_PUNCTUATION, is_title_case
from ticketveil.operators.spans import (
    drop_dominated,
    merge_in_bounds_spans,
    clean_spans,
    with_matched_text,
)
from ticketveil.schemas import (
    ANONYMIZED_TYPES,
    MODEL_TYPES,
    SPAN_COLUMNS,
    TECHNICAL_SECRETS,
)
from ticketveil.sources.dictionaries import (
    IGNORED_IN_COMPANIES,
    LEGAL_SUFFIXES,
    NO_SUFFIX,
    Dictionaries,
    has_lexicon_match,
    term,
)
from ticketveil.sources.storage import spread


class Rule(NamedTuple):
    """A detector's candidate searches and scoring logic.

    Attributes:
        searches: The searches that generate candidates.
        score: The score expression, null for no finding. Besides the candidate columns it may reference ``cue``
            and ``listed``, which holds the candidate's terms that matched the lexicon.
        cues: Context words. The first one found in a candidate's tokens or context window becomes its ``cue``,
            which replaces ``before`` and ``after``.
        lists: The dictionaries that the rule requires.
        look_up: An array of the candidate's terms to look up in the lexicon.
        entity_type: The entity type expression, for a detector that emits more than one type.
        parts: The ``(start_pos, end_pos, matched)`` sub-spans to report instead of the whole candidate.
        evidence: Rule-specific overrides for the columns in ``EVIDENCE``.
    """

    searches: Sequence[Search]
    score: Column
    cues: Sequence[str] = ()
    lists: Sequence[str] = ()
    look_up: Column | None = None
    entity_type: Column | None = None
    parts: Column | None = None
    evidence: Mapping[str, Column] = {}


class Detector(NamedTuple):
    """A named rule with the entity types it can emit and the explanation shown for its findings.

    If ``looks_inside`` is set, the other detectors also scan the matched text of each of its findings.
    """

    name: str
    entity_types: tuple[str, ...]
    rule: Callable[[Dictionaries], Rule]
    explanation: str = "N/A"
    looks_inside: bool = False


# A context word within ten tokens on either side boosts the score by 0.35, to at least 0.4.
CONTEXT_WINDOW = 10
CONTEXT_SCORE_BOOST = 0.35
MIN_SCORE_WITH_CONTEXT = 0.4

# Matches a token from its first to its last ASCII alphanumeric character.
TRIMMED_TOKEN_REGEX = r"[A-Za-z0-9](?s:.*[A-Za-z0-9])?"

# Columns for the signals that can affect a score besides the pattern match itself.
EVIDENCE = ("unknown_word", "in_header", "cue_word")


def _trim_token(token: Column) -> Column:
    return regexp_extract(token, TRIMMED_TOKEN_REGEX, 0)


def _context_options(
    cues: Sequence[str], vocabulary_lengths: Sequence[int] = ()
) -> dict:
    """Return the search options needed to match tokens against the cues and, optionally, the vocabulary."""
    max_token_length = max(
        [
            0,
            *(len(cue.lower()) + MAX_SUFFIX_LENGTH for cue in cues),
            *vocabulary_lengths,
        ]
    )
    return {
        "before": CONTEXT_WINDOW,
        "covered": True,
        "after": CONTEXT_WINDOW,
        "longest": max_token_length,
    }


def _candidate_vocabulary_terms() -> Column:
    """Convert a candidate's tokens to vocabulary lookup terms."""
    return transform("covered", lambda token: term("vocabulary", lower(token)))


def _has_unknown_word() -> Column:
    """Check for an out-of-vocabulary token. Requires a prior lookup of :func:`_candidate_vocabulary_terms`."""
    return array_size(array_except(_candidate_vocabulary_terms(), "listed")) > 0


# Usernames and account holders

# Tokens that typically precede a username.
USERNAME_CUES = ("user", "users", "username", "usernames", "/", "finger")

# The tokens that follow the author's name in a comment header.
COMMENT_HEADER = ["(", "Additional", "comments", ")"]

# A campus id such as smith.42.
NAME_NUMBER = r"(?:^|[^\p{L}\p{N}\p{Cs}_])[a-zA-Z]{2,}\.[0-9]+(?![\p{L}\p{N}_])"

# Social network names that signal a handle within the next five tokens.
SOCIAL_NETWORKS = ("linkedin", "twitter", "bluesky")
HANDLE_CONTEXT_WINDOW = 5

KNOWN_USERNAMES = PhraseSearch(
    "any_case",
    lambda token: lower(_trim_token(token)),
    max_tokens=1,
    keeps_letters=True,
    before=1,
    after=len(COMMENT_HEADER),
)


def known_username_rule(dictionaries: Dictionaries) -> Rule:
    """Match trimmed tokens to known usernames, ignoring case. Vocabulary words score 0 without supporting context."""
    previous_token = lower(get("before", 0))
    candidate_term = KNOWN_USERNAMES.term
    previous_term = array(term("any_case", previous_token))
    score = (
        when(_has_unknown_word(), 0.8)
        .when(
            previous_token.isin(*USERNAME_CUES)
            | arrays_overlap("listed", previous_term),
            0.5,
        )
        .when(col("after") == lit(COMMENT_HEADER), 0.9)
        .otherwise(0.0)
    )
    score_col = col("score")
    return Rule(
        [KNOWN_USERNAMES],
        when(array_contains("listed", candidate_term), score),
        lists=["usernames", "vocabulary"],
        look_up=concat(
            array(candidate_term), previous_term, _candidate_vocabulary_terms()
        ),
        evidence={
            "unknown_word": score_col == 0.8,
            "in_header": score_col == 0.9,
            "cue_word": when(score_col == 0.5, previous_token),
        },
    )


def detect_known_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known usernames, scored by vocabulary membership and context."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists, accounts))
        .detect(docs, only=["detect_known_usernames"])
        .drop("recognizer")
    )


def poster_username_rule(dictionaries: Dictionaries) -> Rule:
    """The unlisted name in a header of the form ``- name (Additional comments)``."""
    username = _trim_token(col("matched"))
    is_author = (get("before", 0) == "-") & (col("after") == lit(COMMENT_HEADER))
    return Rule(
        [
            TokenSearch(
                f"^{COMMENT_HEADER[1]}$", shift=-2, before=1, after=len(COMMENT_HEADER)
            )
        ],
        when(is_author & ~username.contains("@") & ~has_lexicon_match("any_case"), 0.9),
        lists=["usernames"],
        look_up=array(term("any_case", lower(username))),
        evidence={"in_header": lit(True)},
    )


def detect_poster_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Detect unknown usernames that appear as the author in a comment header."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    analyzer = Analyzer(Dictionaries(word_lists, accounts))
    return analyzer.detect(docs, only=["detect_poster_usernames"]).drop("recognizer")


def embedded_username_rule(dictionaries: Dictionaries) -> Rule:
    """Match usernames delimited by ``@`` or ``/``, skipping tokens that contain an allowlisted e-mail address."""

    def to_username_span(segment: Column, offset: Column) -> Column:
        start = col("start_pos") + offset
        fields = (
            start.alias("start_pos"),
            (start + length(segment)).alias("end_pos"),
            segment.alias("matched"),
        )
        return when(
            array_contains("listed", term("username", segment)), struct(*fields)
        )

    address = _trim_token(col("matched"))
    segments = split("matched", "[@/]")
    delimiter_ends = transform(
        split("matched", ""), lambda char, index: when(char.isin("@", "/"), index + 1)
    )
    offsets = array_prepend(array_compact(delimiter_ends), 0)
    segment_terms = transform(
        array_distinct(segments), lambda segment: term("username", segment)
    )
    return Rule(
        [TokenSearch(".[@/]|[@/].")],
        when(
            has_lexicon_match("username")
            & address.rlike("[@/]")
            & ~has_lexicon_match("allow_email"),
            0.7,
        ),
        lists=["usernames", "settings"],
        look_up=concat(
            segment_terms, dictionaries.contained_terms("allow_email", address)
        ),
        parts=when(
            has_lexicon_match("username"),
            array_compact(zip_with(segments, offsets, to_username_span)),
        ),
    )


def detect_embedded_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known usernames inside e-mail addresses and URLs."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    analyzer = Analyzer(Dictionaries(word_lists, accounts))
    return analyzer.detect(docs, only=["detect_embedded_usernames"]).drop("recognizer")


def name_number_rule(dictionaries: Dictionaries) -> Rule:
    """Match tokens that contain a campus id, even as part of an e-mail address or URL."""
    trimmed_token = _trim_token(col("matched"))
    return Rule(
        [TokenSearch(r"[a-zA-Z]{2}\.[0-9]")],
        when(trimmed_token.rlike(NAME_NUMBER), 0.5),
    )


def detect_name_number_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Detect campus ids of the form name.number, without a dictionary lookup."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries())
        .detect(docs, only=["detect_name_number_ids"])
        .drop("recognizer")
    )


def social_handle_rule(dictionaries: Dictionaries) -> Rule:
    """Match the first ``@``-prefixed token shortly after a social network name."""

    def update_handle_state(expects_handle: Column, token: Column) -> Column:
        is_network_name = lower(_trim_token(token)).isin(*SOCIAL_NETWORKS)
        return is_network_name | (expects_handle & ~token.startswith("@"))

    return Rule(
        [TokenSearch("^@", before=HANDLE_CONTEXT_WINDOW)],
        when(aggregate("before", lit(False), update_handle_state), 0.7),
    )


def detect_social_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Detect handles that follow a social network name."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries())
        .detect(docs, only=["detect_social_handles"])
        .drop("recognizer")
    )


def account_name_rule(dictionaries: Dictionaries) -> Rule:
    """Match account holder names of two or more tokens, ignoring case."""
    name_search = PhraseSearch("name", lower, min_tokens=2, keeps_letters=True)
    return Rule(
        [name_search],
        when(has_lexicon_match("name"), 0.85),
        lists=["full_names"],
        look_up=array(name_search.term),
    )


def detect_account_names(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the full names of account holders, so that PERSON entities are found without a model."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    dictionaries = Dictionaries(user_accounts=accounts)
    return (
        Analyzer(dictionaries)
        .detect(docs, only=["detect_account_names"])
        .drop("recognizer")
    )


# Projects and client companies

# Number of leading characters used to build the shape (prefix pattern) for each project code length.
SHAPE_LENGTH = 8


def project_code_rule(dictionaries: Dictionaries) -> Rule:
    """Match tokens that contain a project code, in its original case or all lowercase.

    Substring matching is done as an equi-join: every substring with the length and shape of known codes is looked
    up. A shape is the set of characters seen at each position. Only one row per code length is collected to the driver.
    """
    chars_by_position = (
        collect_set(F.substring("code", index + 1, 1)) for index in range(SHAPE_LENGTH)
    )
    shapes = (
        dictionaries.project_codes.select(
            explode(array("entry", lower("entry"))).alias("code")
        )
        .groupBy(length("code"))
        .agg(array(*chars_by_position))
        .collect()
    )

    def build_regex_parts(code_length: int, shape: list[list[str]]) -> tuple[str, str]:
        char_classes = (
            "".join(rf"\x{{{ord(char):x}}}" for char in sorted(chars))
            for chars in shape[:code_length]
        )
        return (
            f"[{']['.join(char_classes)}]",
            f"(?s).{{{max(code_length - SHAPE_LENGTH, 0)}}}",
        )

    regex_parts = [build_regex_parts(*shape) for shape in sorted(shapes)]
    prefix_search = TokenSearch("|".join(prefix for prefix, _ in regex_parts))
    matches = (
        regexp_extract_all("matched", lit(f"(?=({prefix}{suffix}))"))
        for prefix, suffix in regex_parts
    )
    substrings = array(*map(array_distinct, matches))
    return Rule(
        [prefix_search] if regex_parts else [],
        when(has_lexicon_match("project"), 0.7),
        lists=["project_codes"],
        look_up=(
            transform(flatten(substrings), lambda substring: term("project", substring))
            if regex_parts
            else None
        ),
    )


def detect_project_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect tokens that contain one of the centre's project codes."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    projects = spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet")
    dictionaries = Dictionaries(projects=projects)
    return (
        Analyzer(dictionaries)
        .detect(docs, only=["detect_project_codes"])
        .drop("recognizer")
    )


def company_name_rule(dictionaries: Dictionaries) -> Rule:
    """Match known companies, ignoring case and punctuation. A name matched without its legal suffix scores lower."""

    def normalize_token(token: Column) -> Column:
        return lower(regexp_replace(token, IGNORED_IN_COMPANIES, ""))

    name_search = PhraseSearch("company", normalize_token, keeps_letters=True, after=1)
    next_token = normalize_token(get("after", 0))
    name_term = name_search.term
    next_suffix = when(next_token.isin(*LEGAL_SUFFIXES), next_token).otherwise(
        NO_SUFFIX
    )
    return Rule(
        [name_search],
        when(has_lexicon_match("company"), 0.9).when(
            has_lexicon_match("short_company"), 0.8
        ),
        lists=["companies"],
        look_up=array(
            name_term, concat(lit("short_"), name_term, lit(" "), next_suffix)
        ),
    )


def detect_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known client companies, with or without their legal suffix."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        f"{folder}/companies.parquet"
    )
    dictionaries = Dictionaries(companies=companies)
    return (
        Analyzer(dictionaries)
        .detect(docs, only=["detect_company_names"])
        .drop("recognizer")
    )


def company_suffix_rule(dictionaries: Dictionaries) -> Rule:
    """Match a legal suffix together with the preceding title-case words and punctuation."""

    def is_name_token(token: Column) -> Column:
        return is_title_case(token) | ~token.rlike(NOT_PUNCTUATION)

    suffix_search = TokenSearch(
        rf"^(?i:{'|'.join(LEGAL_SUFFIXES)})\.*$",
        extend_left=is_name_token,
        covered=True,
    )
    words = F.filter("covered", lambda token: token.rlike(NOT_PUNCTUATION))
    return Rule([suffix_search], when(array_size(words) > 1, 0.5))


def detect_company_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect capitalized names that end in a legal suffix, whether or not the company is known."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries())
        .detect(docs, only=["detect_company_suffixes"])
        .drop("recognizer")
    )


# E-mail addresses and phone numbers

EMAIL = Pattern(
    r"\b[\w.%+-]+@[\w-]+(?:\.[\w-]+)+\b",
    hint="@",
    within_word=True,
    dead_end=r"\b[\w.%+-]+",
)

# An address defanged by a mail filter, such as first.?last@?example.?edu, and its context words.
DEFANGED_EMAIL = Pattern(
    r"\b[A-Za-z0-9._%+-]+(?:\?[A-Za-z0-9._%+-]+)*@(?:\?[A-Za-z0-9-]+)+(?:\.(?:\?[A-Za-z0-9-]+)+)+\b",
    hint=r"@\?",
    within_word=True,
    dead_end=r"\b[A-Za-z0-9._%+-]+(?:\?[A-Za-z0-9._%+-]+)*",
)
EMAIL_CUES = ("email", "contact", "mail")

# A North American number, or one with another country code.
PHONE = Pattern(
    r"(?=[0-9+(])(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
    r"|\+[2-9](?:[ -]?[0-9]){7,14})(?!\w)",
    hint=r"[0-9]{3}[) .-]{0,2}[0-9]{3}[ .-]?[0-9]{4}|\+[2-9]",
)
PHONE_SCORE = 0.4

# Identifies a word as a time of day.
CLOCK_TIME = Pattern("[0-9]:[0-9]", hint="[0-9]:[0-9]", within_word=True)

# Unix time from the start of 2015 to the end of 2030.
EPOCH_SECONDS_RANGE = (1420070400, 1924991999)


def email_rule(dictionaries: Dictionaries) -> Rule:
    """Match e-mail addresses that have a known top-level domain and are not allowlisted."""
    address = col("matched")
    tld_terms = array(term("tld", lower(substring_index(address, ".", -1))))
    return Rule(
        [PatternSearch(EMAIL)],
        when(has_lexicon_match("tld") & ~has_lexicon_match("allow_email"), 1.0),
        lists=["settings"],
        look_up=concat(tld_terms, dictionaries.public_terms("EMAIL_ADDRESS", address)),
    )


def detect_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Detect e-mail addresses, excluding the centre's allowlisted ones."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_emails"])
        .drop("recognizer")
    )


def defanged_email_rule(dictionaries: Dictionaries) -> Rule:
    """Match e-mail addresses with a question mark before every domain label."""
    return Rule(
        [PatternSearch(DEFANGED_EMAIL, **_context_options(EMAIL_CUES))],
        when(
            ~has_lexicon_match("allow_email"),
            when(isnotnull("cue"), 0.95).otherwise(0.6),
        ),
        cues=EMAIL_CUES,
        lists=["settings"],
        look_up=dictionaries.public_terms("EMAIL_ADDRESS", col("matched")),
    )


def detect_defanged_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Detect e-mail addresses that a mail filter has defanged with question marks."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_defanged_emails"])
        .drop("recognizer")
    )


def phone_rule(dictionaries: Dictionaries) -> Rule:
    """Match phone numbers that are not allowlisted, part of a time of day, or a plausible Unix timestamp."""
    number = col("matched")
    leading_digits = when(
        number.rlike("^[0-9]{10}"), left(number, lit(10)).try_cast("bigint")
    ).otherwise(0)
    return Rule(
        [PatternSearch(PHONE, unless_word_has=CLOCK_TIME)],
        when(
            ~has_lexicon_match("allow_phone")
            & ~leading_digits.between(*EPOCH_SECONDS_RANGE),
            PHONE_SCORE,
        ),
        lists=["settings"],
        look_up=dictionaries.public_terms("PHONE_NUMBER", number),
    )


def detect_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Detect phone numbers, excluding the centre's allowlisted ones and false positives such as timestamps."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_phones"])
        .drop("recognizer")
    )


# Postal addresses

ADDRESS_SCORE = 0.7

# Adjacent parts of these patterns can all match spaces, which causes catastrophic backtracking on
# column-aligned logs. The ``equivalent`` regexes try only the splits that can change the result: a
# part starts either after the whole whitespace run or at the first space in it.

# A room and a mail stop: "12 North Hall, Mail Stop 4B".
CAMPUS_ADDRESS = Pattern(
    r"\b[0-9]{1,5}\s+[\w .'-]+?\s*,?\s*(?ai:Mail)\s+(?ai:Stop)\s+[A-Za-z0-9]{1,6}\b",
    hint="(?i)Mail[^!-~]+Stop",
    dead_end=r"[0-9](?<!\w.)[0-9]{0,4}+\s++[\w .'-]+(?=[ .'-]\w)",
    equivalent=(
        r"[0-9](?<!\w.)[0-9]{0,4}+(?:\s++|\s[^\S ]*+)[\w .'-]+?"
        r"(?! )\s*+,?\s*+(?ai:Mail)\s+(?ai:Stop)\s+[A-Za-z0-9]{1,6}\b"
    ),
)

# A street, city, state and ZIP code, with or without the country: "4 Elm Road, Dover, DE 19901".
STREET_ADDRESS = Pattern(
    r"\b[0-9]{1,6}\s+[A-Za-z0-9 .'-]+?(?:,?\s*|)[A-Za-z .'-]+\s*,?\s*[A-Za-z]{2}\s+[0-9]{5}(?:-[0-9]{4})?"
    r"(?:\s+(?ai:USA)|\s+(?ai:United)\s+(?ai:States))?\b",
    hint="[A-Za-z]{2}[^!-~]+[0-9]{5}(?:[^0-9]|$)",
    dead_end=r"[0-9](?<!\w.)[0-9]{0,5}+\s++[A-Za-z0-9 .'-]+(?=[ .'-][A-Za-z0-9])",
    equivalent=(
        r"[0-9](?<!\w.)[0-9]{0,5}+(?:\s++|\s+(?= ,)|\s[^\S ]*+)[A-Za-z0-9 .'-]+?"
        r"(?:[A-Za-z .'-]|(?:,|[^\S ])(?:\s*+|[^\S ]*+)[A-Za-z .'-]+?)"
        r"(?! )\s*+,?\s*+[A-Za-z]{2}\s++[0-9]{5}(?:-[0-9]{4})?(?:\s+(?ai:USA)|\s+(?ai:United)\s+(?ai:States))?\b"
    ),
)

# A PO box: "Box 1450".
PO_BOX = Pattern(r"(?ai:Box)\s[0-9]{3,6}", hint="(?i)Box[^!-~][0-9]{3}")

# An address block allows at most one line (the organisation name) between its campus and street lines.
MAX_LINE_FEEDS_IN_GAP = 2


def postal_address_rule(dictionaries: Dictionaries) -> Rule:
    """Match any of the three address patterns, skipping matches that contain an allowlisted address."""
    return Rule(
        [
            PatternSearch(CAMPUS_ADDRESS),
            PatternSearch(STREET_ADDRESS),
            PatternSearch(PO_BOX),
        ],
        when(~has_lexicon_match("allow_address"), ADDRESS_SCORE),
        lists=["settings"],
        look_up=dictionaries.public_terms("ADDRESS", col("matched")),
    )


def detect_postal_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect campus, street and PO box addresses, excluding the centre's own."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_postal_addresses"])
        .drop("recognizer")
    )


def join_address_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each campus line, optional organisation line and following street address into one ADDRESS finding."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet")
    )
    mail_stop_docs = docs.filter(col("text").rlike(CAMPUS_ADDRESS.hint))

    searches = {
        "campus": [PatternSearch(CAMPUS_ADDRESS)],
        "street": [PatternSearch(STREET_ADDRESS)],
        "line_feed": [PatternSearch(Pattern("\n"))],
    }
    is_campus, is_street, is_line_feed = (col("search") == name for name in searches)
    candidates = find_candidates(mail_stop_docs, searches).select(
        "doc_id", *SITE_FIELDS, "matched"
    )
    allowlist_terms = when(
        ~is_line_feed, dictionaries.public_terms("ADDRESS", col("matched"))
    )
    markers = (
        dictionaries.lexicon(["settings"])
        .look_up(candidates, ["doc_id", *SITE_FIELDS], allowlist_terms)
        .filter(~has_lexicon_match("allow_address"))
        .withColumn(
            "position", when(is_campus, col("end_pos")).otherwise(col("start_pos"))
        )
    )

    # In descending position order, the next street address and the remaining line feed count are running aggregates.
    reverse_window = (
        Window.partitionBy("doc_id")
        .orderBy(desc("position"), is_campus)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    street_marker = when(is_street, struct("end_pos", "lines_left"))
    blocks = (
        markers.withColumn("lines_left", count_if(is_line_feed).over(reverse_window))
        .withColumn(
            "street", last(street_marker, ignorenulls=True).over(reverse_window)
        )
        .filter(
            is_campus
            & (col("lines_left") - col("street.lines_left") <= MAX_LINE_FEEDS_IN_GAP)
        )
        .select("doc_id", "start_pos", "street.end_pos")
        .withColumns({"entity_type": lit("ADDRESS"), "score": lit(ADDRESS_SCORE)})
    )
    return with_matched_text(blocks, mail_stop_docs)


# IP addresses and ports

# A number from 0 to 255.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"

IPV4 = Pattern(
    rf"\b{_OCTET}(?:\.{_OCTET}){{3}}\b", hint=r"[0-9](?:\.[0-9]+){3}", within_word=True
)

# Uncompressed addresses only: the "::" form is too easily confused with source code.
IPV6 = Pattern(
    r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    hint="(?::[0-9A-Fa-f]+){7}",
    within_word=True,
)

# An address that a mail filter may have defanged, such as 10.?0.?0.?1.
DEFANGED_IPV4 = Pattern(
    rf"\b{_OCTET}(?:\.\??{_OCTET}){{3}}\b",
    hint=r"[0-9](?:\.\??[0-9]+){3}",
    within_word=True,
)

# Context words for IP addresses.
IP_CUES = ("ip", "ipv4", "ipv6")
DEFANGED_IP_CUES = ("ip", "ipv4")

# A port follows either a colon that is not between two digits, or one of these context words.
COLON_PORT = Pattern(
    r":(?!(?<=[0-9]:)[0-9])\s*[0-9]{1,5}\b", hint="(?:^|[^0-9]):[0-9]|:[^!-~]+[0-9]"
)
PORT_CUES = ("on", "port")
MAX_PORT = 65535


def ip_address_rule(dictionaries: Dictionaries) -> Rule:
    """Match IPv4 and IPv6 addresses, with a higher score near a context word."""
    searches = [
        PatternSearch(IPV4, **_context_options(IP_CUES)),
        PatternSearch(IPV6, **_context_options(IP_CUES)),
    ]
    return Rule(searches, when(isnotnull("cue"), 0.95).otherwise(0.6), cues=IP_CUES)


def detect_ip_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect IPv4 addresses and uncompressed IPv6 addresses."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries())
        .detect(docs, only=["detect_ip_addresses"])
        .drop("recognizer")
    )


def defanged_ip_rule(dictionaries: Dictionaries) -> Rule:
    """Match IPv4 addresses with an optional question mark after each dot."""
    searches = [PatternSearch(DEFANGED_IPV4, **_context_options(DEFANGED_IP_CUES))]
    return Rule(
        searches, when(isnotnull("cue"), 0.95).otherwise(0.6), cues=DEFANGED_IP_CUES
    )


def detect_defanged_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Detect IPv4 addresses that a mail filter may have defanged with question marks."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries())
        .detect(docs, only=["detect_defanged_ips"])
        .drop("recognizer")
    )


def port_rule(dictionaries: Dictionaries) -> Rule:
    """Match numbers in the valid port range, excluding minutes in a time of day and line numbers after a file name."""
    # Look back one character past the longest extension and its colon, so a longer word is never mistaken for one.
    lookbehind_length = max(dictionaries.entry_sizes("file_ext"), default=0) + 2
    colon_search = PatternSearch(
        COLON_PORT, unless_word_has=CLOCK_TIME, skip=1, lead=lookbehind_length
    )
    cue_search = TokenSearch(f"^(?i:{'|'.join(PORT_CUES)})$", shift=1)

    digits = regexp_extract("matched", r"\A\p{IsWhite_Space}*+([0-9]++)\z", 1)
    in_range = nullif(digits, lit("")).try_cast("bigint") <= MAX_PORT
    extension = lower(regexp_extract("lead", r"([^.\p{IsWhite_Space}]*):\z", 1))
    return Rule(
        [colon_search, cue_search],
        when(in_range & ~has_lexicon_match("file_ext"), 0.25),
        lists=["settings"],
        look_up=array(term("file_ext", extension)),
    )


def detect_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Detect port numbers after a colon or a context word."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_ports"])
        .drop("recognizer")
    )


# Access codes, social security numbers and key fingerprints

# The access code pattern, its context words, and software names that are known false positives.
PASSCODE = "^(?:[A-Z2-9]{6}|[0-9]{6})$"
PASSCODE_CUES = ("access", "code", "passcode")
PASSCODE_EXCLUSIONS = ("ABAQUS",)

# A social security number, and the digit groups that are never issued.
SSN = Pattern(
    r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    hint="[0-9]{3}-[0-9]{2}-[0-9]{4}",
    within_word=True,
)
UNISSUED_SSN = "^(?:000|666|9)|-00-|-0000"

# MD5, SHA-1 and SHA-256 digests written as colon-separated bytes, and their context words.
FINGERPRINTS = tuple(
    Pattern(
        rf"\b(?:[A-Fa-f0-9]{{2}}:){{{num_bytes - 1}}}[A-Fa-f0-9]{{2}}\b",
        hint="(?::[A-Fa-f0-9]{2}){15}",
        within_word=True,
    )
    for num_bytes in (16, 20, 32)
)
FINGERPRINT_CUES = (
    "fingerprint",
    "fp",
    "ssh",
    "host",
    "hostkey",
    "pubkey",
    "public",
    "key",
    "auth",
    "verify",
    "known_hosts",
    "sha1",
    "sha256",
    "md5",
    "rsa",
)


def passcode_rule(dictionaries: Dictionaries) -> Rule:
    """Match six-character out-of-vocabulary tokens near a context word."""
    return Rule(
        [
            TokenSearch(
                PASSCODE,
                **_context_options(
                    PASSCODE_CUES, dictionaries.entry_sizes("vocabulary")
                ),
            )
        ],
        when(
            isnotnull("cue")
            & _has_unknown_word()
            & ~col("matched").isin(*PASSCODE_EXCLUSIONS),
            0.4,
        ),
        cues=PASSCODE_CUES,
        lists=["vocabulary"],
        look_up=_candidate_vocabulary_terms(),
        evidence={"unknown_word": lit(True)},
    )


def detect_passcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect six-character access codes near a context word."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_passcodes"])
        .drop("recognizer")
    )


def ssn_rule(dictionaries: Dictionaries) -> Rule:
    """Match numbers in SSN format that could have been issued."""
    return Rule([PatternSearch(SSN)], when(~col("matched").rlike(UNISSUED_SSN), 0.5))


def detect_ssns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect US social security numbers, excluding those with invalid digit groups."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    return (
        Analyzer(Dictionaries()).detect(docs, only=["detect_ssns"]).drop("recognizer")
    )


def fingerprint_rule(dictionaries: Dictionaries) -> Rule:
    """Match fingerprints with a score of 0.35, plus 0.25 for a context word and 0.1 for an out-of-vocabulary token."""
    score = (
        0.35
        + when(isnotnull("cue"), 0.25).otherwise(0.0)
        + when(_has_unknown_word(), 0.1).otherwise(0.0)
    )
    search_options = _context_options(
        FINGERPRINT_CUES, dictionaries.entry_sizes("vocabulary")
    )
    return Rule(
        [PatternSearch(pattern, **search_options) for pattern in FINGERPRINTS],
        F.round(score, 2),
        cues=FINGERPRINT_CUES,
        lists=["vocabulary"],
        look_up=array_distinct(_candidate_vocabulary_terms()),
        evidence={"unknown_word": _has_unknown_word()},
    )


def detect_hex_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Detect colon-separated key fingerprints of 16, 20 or 32 bytes, scored by their context."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    return (
        Analyzer(Dictionaries(word_lists))
        .detect(docs, only=["detect_hex_fingerprints"])
        .drop("recognizer")
    )


# URLs

# Optional scheme, dotted host, optional port and path; trailing sentence punctuation is excluded.
URL = Pattern(
    r"""\b(?ai:https?://)?(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\b(?::[0-9]+)?(?:[/?#][^\s<>"]*)?(?<![.,;:!?)'])""",
    hint=r"[A-Za-z0-9-]\.[A-Za-z]{2}",
    within_word=True,
    dead_end=r"\b[A-Za-z0-9-](?:(?!\.\.|(?ai:https?://))[A-Za-z0-9.-])*",
)
URL_SCHEME = "^(?i:https?://)"

# Capture group 1 extracts the host and the path, respectively.
URL_HOST = f"{URL_SCHEME}?([A-Za-z0-9.-]+)"
URL_PATH = f"{URL_SCHEME}?[^/?#]+([^?#]*)"

# Keywords that mark an external URL as secret, and the form submission pages that are secret on the centre's own site.
SENSITIVE_KEYWORDS = "personal|pwd"
SUBMISSION_PAGE = (
    r"https://www\.(?=(.{{0,{longest_host}}}?)/node/[0-9]+/submission/[0-9])"
)

# Any finding inside a URL marks the URL as secret, except findings of these types.
TYPES_IGNORED_IN_URLS = {"PORT_NUMBER", "SECRET_URL_IP", "PUBLIC_URL_IP"}
SENSITIVE_URL_SCORE = 0.9


def _domain_terms(url: Column) -> Column:
    """Return top-level domain and file extension lookup terms for the last label of the URL's host."""
    label = lower(substring_index(regexp_extract(url, URL_HOST, 1), ".", -1))
    return array(term("tld", label), term("file_ext", label))


def _is_web_address(url: Column) -> Column:
    """Check that the match has a known top-level domain and is not a bare file name such as ``run.sh``."""
    return has_lexicon_match("tld") & ~(
        has_lexicon_match("file_ext") & (regexp_extract(url, URL_PATH, 1) == "")
    )


def extract_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Extract URLs from the tickets and parse their host and path, excluding e-mail domains and file names."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet")
    )
    key_columns = ["doc_id", "start_pos", "end_pos"]
    candidates = find_candidates(
        docs, {"url": [PatternSearch(URL, unless_word_has=EMAIL)]}
    )
    return (
        dictionaries.lexicon(["settings"])
        .look_up(
            candidates.select(*key_columns, col("matched").alias("url")),
            key_columns,
            _domain_terms(col("url")),
        )
        .filter(_is_web_address(col("url")))
        .drop("listed")
        .withColumn("host", lower(regexp_extract("url", URL_HOST, 1)))
        .withColumn("tld", substring_index("host", ".", -1))
        .withColumn("url_path", regexp_extract("url", URL_PATH, 1))
    )


def url_rule(dictionaries: Dictionaries) -> Rule:
    """Match URLs, classifying internal form submissions and external URLs with a sensitive keyword as secret."""
    url = col("matched")
    submission_regex = SUBMISSION_PAGE.format(
        longest_host=max(dictionaries.entry_sizes("home_host"), default=0)
    )
    submission_host_terms = transform(
        regexp_extract_all(url, lit(submission_regex), 1),
        lambda host: term("home_host", host),
    )
    is_internal = has_lexicon_match("home_host")
    is_secret = when(
        is_internal, arrays_overlap("listed", submission_host_terms)
    ).otherwise(url.rlike(SENSITIVE_KEYWORDS))
    return Rule(
        [PatternSearch(URL, unless_word_has=EMAIL)],
        when(_is_web_address(url), when(url.rlike(URL_SCHEME), 0.6).otherwise(0.5)),
        lists=["settings"],
        look_up=concat(
            _domain_terms(url), dictionaries.contained_terms("home_host", url)
        ),
        entity_type=when(is_secret, "SECRET_URL_IP").otherwise("PUBLIC_URL_IP"),
    )


def detect_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Detect URLs and classify them as public or secret by their target and what other detectors find in them."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    return Analyzer(dictionaries).detect(docs, only=["detect_urls"]).drop("recognizer")


# Custom patterns from a centre's configuration


@dataclass(frozen=True)
class CustomPattern:
    """A regular expression with a base ``score`` that is boosted near one of the ``context`` words."""

    name: str
    entity_type: str
    pattern: str
    score: float
    context: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.score <= 1:
            raise ValueError(f"{self.name}: the score must lie between 0 and 1")
        if isinstance(self.context, str):
            raise ValueError(f"{self.name}: the context must be a list of words")
        try:
            re.compile(self.pattern)
        except re.error as error:
            raise ValueError(f"{self.name}: invalid pattern: {error}") from error

    @property
    def boosted_score(self) -> float:
        """The score of a match near a context word."""
        return min(
            1.0,
            max(MIN_SCORE_WITH_CONTEXT, round(self.score + CONTEXT_SCORE_BOOST, 10)),
        )

    def detector(self) -> Detector:
        """Convert the pattern to a detector that can be added to an analyzer."""

        def build_rule(dictionaries: Dictionaries) -> Rule:
            score = when(isnotnull("cue"), self.boosted_score).otherwise(
                float(self.score)
            )
            return Rule(
                [
                    PatternSearch(
                        Pattern(self.pattern), **_context_options(self.context)
                    )
                ],
                score,
                cues=self.context,
            )

        return Detector(
            self.name, (self.entity_type,), build_rule, "matches a configured pattern"
        )


def _value_by_detector(
    detector_column: str, values: Mapping[str, object], default: Column
) -> Column:
    """Map the detector name in ``detector_column`` to its value, using ``default`` if it is missing or None."""
    cases = [
        (col(detector_column) == name, value)
        for name, value in values.items()
        if value is not None
    ]
    if not cases:
        return default
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], when(*cases[0])
    ).otherwise(default)


def _first_cue(cues: Mapping[str, Sequence[str]], lemmatize: bool = False) -> Column:
    """Return the first of the search's cues found in a candidate's tokens or context window, in lowercase.

    If ``lemmatize`` is set, regular inflections of a cue also match.
    """

    def find_first_match(words: list[str]) -> Column:
        normalized_tokens = (
            transform(context_tokens, lambda token: lemma_among(token, words))
            if lemmatize
            else context_tokens
        )
        return get(array_intersect(normalized_tokens, lit(words)), 0)

    # Only whitespace tokens contain spaces, so joining, lowercasing and re-splitting keeps the other tokens intact.
    context_tokens = split(lower(concat_ws(" ", "before", "covered", "after")), " ")
    first_cue_by_search = {
        name: find_first_match([word.lower() for word in cue_words])
        for name, cue_words in cues.items()
        if cue_words
    }
    return _value_by_detector("search", first_cue_by_search, lit(None).cast("string"))


def scan_custom_patterns(
    spark: SparkSession, folder: str, configuration: str | None = None
) -> DataFrame:
    """Return every custom pattern match, with its score and whether a context word ``boosted`` it.

    ``configuration`` is a JSON list of objects with the fields of :class:`CustomPattern`. The default
    finds badge ids, base64 fingerprints and job numbers.
    """
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    if configuration is None:
        configuration = (
            resources.files(__package__).joinpath("custom_patterns.json").read_text()
        )
    patterns = {
        fields["name"]: CustomPattern(**fields) for fields in json.loads(configuration)
    }

    searches = {
        name: [PatternSearch(Pattern(spec.pattern), **_context_options(spec.context))]
        for name, spec in patterns.items()
    }
    entity_types = {name: spec.entity_type for name, spec in patterns.items()}
    scores = {
        name: when(col("boosted"), spec.boosted_score).otherwise(float(spec.score))
        for name, spec in patterns.items()
    }
    return (
        find_candidates(docs, searches)
        .withColumn(
            "boosted",
            _first_cue(
                {name: spec.context for name, spec in patterns.items()}
            ).isNotNull(),
        )
        .select("doc_id", *SITE_FIELDS, "boosted", "matched")
        .distinct()
        .withColumn(
            "entity_type",
            _value_by_detector("search", entity_types, lit(None).cast("string")),
        )
        .withColumn(
            "score", _value_by_detector("search", scores, lit(None).cast("double"))
        )
        .select(*SPAN_COLUMNS, "boosted", "matched")
    )


# The analyzer

BUILT_IN = (
    Detector(
        "detect_known_usernames",
        ("USERNAME",),
        known_username_rule,
        "is a listed username",
    ),
    Detector(
        "detect_poster_usernames",
        ("USERNAME",),
        poster_username_rule,
        "is the author in a comment header",
    ),
    Detector(
        "detect_embedded_usernames",
        ("USERNAME",),
        embedded_username_rule,
        "is a listed username in an address",
    ),
    Detector(
        "detect_name_number_ids",
        ("USERNAME",),
        name_number_rule,
        "holds a campus id of the form name.number",
    ),
    Detector(
        "detect_social_handles",
        ("USERNAME",),
        social_handle_rule,
        "is a handle after a social network's name",
    ),
    Detector(
        "detect_account_names",
        ("PERSON",),
        account_name_rule,
        "is the full name of an account holder",
    ),
    Detector(
        "detect_project_codes",
        ("PROJECT_NUMBER",),
        project_code_rule,
        "holds a listed project code",
    ),
    Detector(
        "detect_company_names",
        ("CLIENT_COMPANY_NAME",),
        company_name_rule,
        "is a listed client company",
    ),
    Detector(
        "detect_company_suffixes",
        ("CLIENT_COMPANY_NAME",),
        company_suffix_rule,
        "ends in a legal suffix",
    ),
    Detector(
        "detect_emails",
        ("EMAIL_ADDRESS",),
        email_rule,
        "is an e-mail address with a known top-level domain",
    ),
    Detector(
        "detect_defanged_emails",
        ("EMAIL_ADDRESS",),
        defanged_email_rule,
        "is a broken-up e-mail address",
    ),
    Detector(
        "detect_phones", ("PHONE_NUMBER",), phone_rule, "has the form of a phone number"
    ),
    Detector(
        "detect_postal_addresses",
        ("ADDRESS",),
        postal_address_rule,
        "has the form of a postal address",
    ),
    Detector(
        "detect_ip_addresses", ("SECRET_URL_IP",), ip_address_rule, "is an IP address"
    ),
    Detector(
        "detect_defanged_ips",
        ("SECRET_URL_IP",),
        defanged_ip_rule,
        "is an IPv4 address, possibly broken up",
    ),
    Detector(
        "detect_ports",
        ("PORT_NUMBER",),
        port_rule,
        "is a port number after a colon or a telling word",
    ),
    Detector(
        "detect_passcodes",
        ("PASSWORD_CODE",),
        passcode_rule,
        "is a six-character code near a telling word",
    ),
    Detector(
        "detect_ssns", ("US_SSN",), ssn_rule, "has the form of a social security number"
    ),
    Detector(
        "detect_hex_fingerprints",
        ("HEX_FINGERPRINT",),
        fingerprint_rule,
        "has the form of a key fingerprint",
    ),
    Detector(
        "detect_urls",
        ("PUBLIC_URL_IP", "SECRET_URL_IP"),
        url_rule,
        "is a web address",
        looks_inside=True,
    ),
)

MODEL_RECOGNIZER = "model"


class SpanModel(Protocol):
    """A model that an analyzer can run alongside its rules, such as a trained tagger."""

    @property
    def entity_types(self) -> Collection[str]:
        """The entity types that the model can predict."""

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the predicted spans for ``docs(doc_id, text)``."""


class Analyzer:
    """Detects PII in ``docs(doc_id, text)``, with one row per ``doc_id``. The id may have any data type.

    Runs its detectors and, optionally, the centre's own ``tagger``. An analyzer is immutable and
    builds its rules and dictionaries once, so reuse it across all batches of a job.

    With ``inflected_cues``, context words also match their regular inflections, e.g. "codes" for "code".
    """

    def __init__(
        self,
        dictionaries: Dictionaries,
        detectors: Iterable[Detector] = BUILT_IN,
        tagger: SpanModel | None = None,
        inflected_cues: bool = False,
    ):
        self._inflected_cues = inflected_cues
        self._dictionaries = dictionaries
        self._tagger = tagger
        self._detectors = {detector.name: detector for detector in detectors}
        self._rules: dict[str, Rule] = {}

    @property
    def detector_names(self) -> list[str]:
        """The names of the registered detectors, sorted."""
        return sorted(self._detectors)

    @property
    def entity_types(self) -> set[str]:
        """The supported entity types: those of the detectors, the tagger and external models."""
        detector_types = {
            name
            for detector in self._detectors.values()
            for name in detector.entity_types
        }
        tagger_types = self._tagger.entity_types if self._tagger else ()
        return {*detector_types, *tagger_types, *MODEL_TYPES, *ANONYMIZED_TYPES}

    def with_detectors(self, *detectors: Detector) -> "Analyzer":
        """Return a new analyzer with these detectors added, replacing any with the same name."""
        return Analyzer(
            self._dictionaries,
            [*self._detectors.values(), *detectors],
            self._tagger,
            self._inflected_cues,
        )

    def without(self, *names: str) -> "Analyzer":
        """Return a new analyzer without the named detectors."""
        removed = self._chosen(None, names)
        remaining = [
            detector for detector in self._detectors.values() if detector not in removed
        ]
        return Analyzer(
            self._dictionaries, remaining, self._tagger, self._inflected_cues
        )

    def with_tagger(self, tagger: SpanModel) -> "Analyzer":
        """Return a copy that also reports this tagger's spans. The copy shares the rule cache."""
        analyzer = copy.copy(self)
        analyzer._tagger = tagger
        return analyzer

    def _chosen(
        self, entities: Collection[str] | None, names: Collection[str] | None
    ) -> list[Detector]:
        # Fail fast: a misspelt entity type or detector name would otherwise silently leave PII unredacted.
        if unknown := sorted(set(entities or ()) - self.entity_types):
            raise ValueError(f"unknown entity types: {', '.join(unknown)}")
        if unknown := sorted(set(names or ()) - set(self._detectors)):
            raise ValueError(f"unknown detectors: {', '.join(unknown)}")
        return [
            detector
            for detector in self._detectors.values()
            if (names is None or detector.name in names)
            and (
                entities is None or not set(entities).isdisjoint(detector.entity_types)
            )
        ]

    def detect(
        self,
        docs: DataFrame,
        entities: Collection[str] | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Return each detector's findings, including zero scores: the span columns, ``matched`` and ``recognizer``.

        ``entities`` and ``only`` filter the result by entity type and detector. Detectors that cannot
        contribute are skipped, and filtering never changes the remaining findings. Here ``docs`` may
        contain duplicate rows, whose findings are deduplicated.
        """
        return self._findings(docs, entities, only, with_evidence=False)

    def _findings(
        self,
        docs: DataFrame,
        entities: Collection[str] | None,
        only: Collection[str] | None,
        with_evidence: bool,
    ) -> DataFrame:
        selected_detectors = self._chosen(entities, only)
        outer_detector_names = [
            detector.name for detector in selected_detectors if detector.looks_inside
        ]
        inner_detectors = [
            detector
            for detector in self._detectors.values()
            if outer_detector_names
            and TYPES_IGNORED_IN_URLS.isdisjoint(detector.entity_types)
        ]
        for detector in (*selected_detectors, *inner_detectors):
            if detector.name not in self._rules:
                self._rules[detector.name] = detector.rule(self._dictionaries)
        rules = {
            detector.name: self._rules[detector.name]
            for detector in (*selected_detectors, *inner_detectors)
        }
        dictionary_names = {name for rule in rules.values() for name in rule.lists}
        lexicon = (
            self._dictionaries.lexicon(dictionary_names) if dictionary_names else None
        )

        candidates = find_candidates(
            docs,
            {
                detector.name: rules[detector.name].searches
                for detector in selected_detectors
            },
            lexicon.searched if lexicon else None,
            inner=dict.fromkeys(
                outer_detector_names,
                {
                    detector.name: rules[detector.name].searches
                    for detector in inner_detectors
                },
            ),
        )
        cues = {name: rule.cues for name, rule in rules.items() if rule.cues}
        context_columns = {
            side: when(~col("search").isin(*cues), col(side))
            for side in ("before", "after")
        }
        candidates = candidates.withColumns(
            {"cue": _first_cue(cues, self._inflected_cues), **context_columns}
        )
        if lexicon:
            empty_terms = array().cast("array<string>")
            terms = _value_by_detector(
                "search",
                {name: rule.look_up for name, rule in rules.items()},
                empty_terms,
            )
            candidates = lexicon.look_up(
                candidates, ["doc_id", *SITE_FIELDS, "inside"], terms
            )
        else:
            candidates = candidates.distinct()

        entity_types = {
            detector.name: detector.entity_types[0] for detector in selected_detectors
        }
        entity_types |= {
            name: rule.entity_type
            for name, rule in rules.items()
            if rule.entity_type is not None
        }
        scores = {name: rule.score for name, rule in rules.items()}
        parts = {name: rule.parts for name, rule in rules.items()}
        findings = (
            candidates.select(
                *candidates.drop(*SITE_FIELDS, "matched").columns,
                col("search").alias("recognizer"),
                _value_by_detector(
                    "search", parts, array(struct("start_pos", "end_pos", "matched"))
                ).alias("parts"),
                _value_by_detector(
                    "search", entity_types, lit(None).cast("string")
                ).alias("entity_type"),
                _value_by_detector("search", scores, lit(None).cast("double")).alias(
                    "score"
                ),
            )
            # Drop null scores via inline, because a filter would make Spark evaluate the score twice.
            .select("*", inline(when(isnotnull("score"), col("parts"))))
        )
        evidence_defaults = (
            dict(zip(EVIDENCE, [lit(False), lit(False), col("cue")]))
            if with_evidence
            else {}
        )
        evidence = [
            _value_by_detector(
                "recognizer",
                {name: rule.evidence.get(column) for name, rule in rules.items()},
                default,
            ).alias(column)
            for column, default in evidence_defaults.items()
        ]
        findings = findings.select(
            *SPAN_COLUMNS, "matched", "recognizer", *evidence, "inside"
        )

        if outer_detector_names:
            # A nested finding with a positive score marks its enclosing URL as secret.
            span_key = struct(col("recognizer").alias("search"), "start_pos", "end_pos")
            outer_span_window = Window.partitionBy(
                "doc_id", coalesce("inside", span_key)
            )
            contains_pii = col("revealing")
            findings = (
                findings.withColumn(
                    "revealing",
                    F.max(isnotnull("inside") & (col("score") > 0)).over(
                        outer_span_window
                    ),
                )
                .filter(isnull("inside"))
                .withColumn(
                    "entity_type",
                    when(contains_pii, "SECRET_URL_IP").otherwise(col("entity_type")),
                )
                .withColumn(
                    "score",
                    when(contains_pii, SENSITIVE_URL_SCORE).otherwise(col("score")),
                )
            )
        findings = findings.drop("inside", "revealing")
        return (
            findings
            if entities is None
            else findings.filter(col("entity_type").isin(list(entities)))
        )

    def spans(
        self,
        docs: DataFrame,
        entities: Collection[str] | None = None,
        model_spans: DataFrame | None = None,
    ) -> DataFrame:
        """Return spans with a score above 0 from the detectors, the tagger and external models. They may overlap.

        After overlap resolution they give the same result as :meth:`analyze`, and are cheaper to compute.
        """
        spans = (
            self.detect(docs, entities).filter(col("score") > 0).select(*SPAN_COLUMNS)
        )
        if self._tagger:
            spans = spans.unionByName(self._tagger.spans(docs))
        if model_spans is not None:
            supported_spans = model_spans.filter(col("entity_type").isin(*MODEL_TYPES))
            spans = spans.unionByName(merge_in_bounds_spans(supported_spans, docs))
        return (
            spans
            if entities is None
            else spans.filter(col("entity_type").isin(list(entities)))
        )

    def analyze(
        self,
        docs: DataFrame,
        entities: Collection[str] | None = None,
        model_spans: DataFrame | None = None,
        with_evidence: bool = False,
    ) -> DataFrame:
        """Return the findings with their ``matched`` text, ``recognizer`` and ``explanation``.

        A finding contained in one of the same type with an equal or higher score is dropped; others may overlap.
        ``with_evidence`` adds the signals behind each score, in the explanation and as columns: whether
        the rule found an ``unknown_word``, whether the finding is ``in_header``, and its ``cue_word``.
        """
        findings = self._findings(docs, entities, None, with_evidence).filter(
            col("score") > 0
        )
        predictions = [self._tagger.spans(docs)] if self._tagger else []
        if model_spans is not None:
            predictions.append(
                model_spans.filter(col("entity_type").isin(*MODEL_TYPES)).select(
                    *SPAN_COLUMNS
                )
            )
        if predictions:
            valid_predictions = with_matched_text(
                clean_spans(reduce(DataFrame.unionByName, predictions)), docs
            ).dropna(subset="matched")
            model_findings = valid_predictions.withColumn(
                "recognizer", lit(MODEL_RECOGNIZER)
            )
            findings = findings.unionByName(
                model_findings, allowMissingColumns=True
            ).fillna(False)
        if entities is not None:
            findings = findings.filter(col("entity_type").isin(list(entities)))

        explanations = {
            name: detector.explanation for name, detector in self._detectors.items()
        }
        explanation = _value_by_detector("recognizer", explanations, lit("N/A"))
        if with_evidence:
            explanation = concat_ws(
                "; ",
                when(
                    col("recognizer") == MODEL_RECOGNIZER, "was scored by a model"
                ).otherwise(explanation),
                when(col("unknown_word"), "is not in the vocabulary"),
                when(col("in_header"), "stands before '(Additional comments)'"),
                concat(lit("stands near the word '"), "cue_word", lit("'")),
            )
        return drop_dominated(findings, tie_break=["recognizer"]).withColumn(
            "explanation", explanation
        )


def analyze_tickets(
    spark: SparkSession,
    folder: str,
    entities: Collection[str] | None = None,
    with_evidence: bool = False,
) -> DataFrame:
    """Return detector and external model findings with scores and explanations, optionally filtered by entity type."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    return Analyzer(dictionaries).analyze(docs, entities, model_spans, with_evidence)


def explain_finding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding with the evidence for its score: an unknown word, a comment header or a context word."""
    return analyze_tickets(spark, folder, with_evidence=True).drop("matched")


def analyze_entity_subset(
    spark: SparkSession, folder: str, entities: Collection[str] = TECHNICAL_SECRETS
) -> DataFrame:
    """Return findings of the given entity types only, defaulting to technical secrets."""
    return analyze_tickets(spark, folder, entities).select(*SPAN_COLUMNS, "matched")
