"""Find PII candidates in text, with their context: pattern matches, anchored tokens and dictionary phrases.

:mod:`ticketveil.functions.offsets` provides each text's tokens and matches as arrays. The rest is native Spark:

1. Array expressions filter the matches, extend names to the left, and collect context tokens.
2. A code-generated loop iterates over these candidate sites and all tokens. Each token is joined to the first words
   of the dictionary phrases, first on an integer key and then on its text. Each token sequence that starts with such
   a word is joined again on its last word.
3. The matched text is extracted for the remaining candidates, and the per-text arrays are dropped.

The texts are never shuffled. Search settings are looked up in arrays, so the plan barely grows with more searches.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from ticketveil.functions.offsets import Pattern, Scan, scan_offsets, word_key
from ticketveil.functions.text import (
    count_leading,
    fixed_width_substring,
    encode_fixed_width,
)

SITE_FIELDS = ("search", "start_pos", "end_pos")

# Dictionary phrase prefixes are hashed into at most this many 20-byte rows, which are broadcast.
# Each row holds a 64-bit bitmap. Saturating the bitmaps only increases the false positive rate.
MAX_BUCKETS = 1 << 21

# Lookback window sizes in tokens. The next size is tried only if the current window contains no boundary.
_WINDOW_SIZES = [8**power for power in range(1, 11)]

_WHOLE_TEXT = -1
_MAX_BYTES_PER_CHARACTER = 4
_SITE_SCHEMA = """
    struct<number: int, start_pos: int, end_pos: int,
    before: array<string>, covered: array<string>, after: array<string>>
"""


@dataclass(frozen=True, kw_only=True)
class Context:
    """Context returned with a candidate: tokens ``before`` and ``after`` it, ``covered`` tokens, ``lead`` characters.

    A single long token can contain or adjoin any number of matches. If the context is only compared with words
    of at most ``longest`` characters, longer tokens can never match and may be replaced with null.
    """

    before: int = 0
    covered: bool = False
    after: int = 0
    lead: int = 0
    longest: int | None = None

    @property
    def has_tokens(self) -> bool:
        """Whether any context tokens are requested."""
        return bool(self.before or self.covered or self.after)


@dataclass(frozen=True)
class PatternSearch(Context):
    """Search for pattern matches, excluding those that start in a word containing a match of ``unless_word_has``.

    The first ``skip`` characters of each match are omitted from the candidate.
    """

    pattern: Pattern
    unless_word_has: Pattern | None = None
    skip: int = 0


@dataclass(frozen=True)
class TokenSearch(Context):
    """Search for the token ``shift`` positions after each token containing a match of the RE2 expression ``anchor``.

    If ``extend_left`` is set, the candidate includes the consecutive preceding tokens that satisfy this predicate.
    """

    anchor: str
    shift: int = 0
    extend_left: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class PhraseSearch(Context):
    """Search for token sequences that may match a dictionary entry of the given ``kind``, or its leading words.

    ``form`` normalizes a token and runs in the loop over all tokens. It must not use higher-order functions, which
    Spark's code generation does not support. Set ``keeps_letters`` if it only changes case and removes characters
    other than ASCII letters and digits. Most tokens are then filtered out before normalization, with the same result.
    """

    kind: str
    form: Callable[[Column], Column]
    min_tokens: int = 1
    max_tokens: int = 2**31 - 1
    keeps_letters: bool = False
    covered: bool = field(default=True, init=False)

    @property
    def term(self) -> Column:
        """The candidate's dictionary lookup key. A lookup is still needed to rule out false positives."""
        return concat(
            lit(f"{self.kind}:"), array_join(transform("covered", self.form), " ")
        )


Search = PatternSearch | TokenSearch | PhraseSearch
Searches = Mapping[str, Sequence[Search]]


def words_containing(pattern: Pattern) -> Pattern:
    """Build a pattern that matches each whitespace-delimited word containing a match of ``pattern``."""
    step = rf"(?>{pattern.dead_end}|\S)" if pattern.dead_end else r"\S"
    return Pattern(
        rf"(?<!\S)(?:(?!{pattern.regex}){step})*+\S+", pattern.hint, within_word=True
    )


class _SearchIndex:
    """Assigns numeric IDs to the searches of one pass. A pattern shares its search's ID; exclusion patterns come last.

    Attributes:
        scopes: The search IDs for each scope, which is either the whole text or the matches of one pattern.
        barring: The ID of each exclusion pattern.
    """

    def __init__(self, searches: Searches, inner: Mapping[str, Searches]):
        search_ids: dict[tuple[str, Search], int] = {}

        def assign_ids(group: Searches) -> list[int]:
            return [
                search_ids.setdefault((name, search), len(search_ids))
                for name in group
                for search in group[name]
            ]

        self.scopes = {_WHOLE_TEXT: assign_ids(searches)}
        for name, search in (
            (name, search) for name in inner for search in searches[name]
        ):
            if not isinstance(search, PatternSearch) or search.skip:
                raise ValueError(
                    f"{name}: only whole matches of a pattern can be searched inside"
                )
            self.scopes[search_ids[name, search]] = assign_ids(inner[name])
        self.names = [name for name, _ in search_ids]
        self.searches = [search for _, search in search_ids]
        exclusions = dict.fromkeys(
            search.unless_word_has for search in self.of(PatternSearch).values()
        )
        self.barring = {
            pattern: number
            for number, pattern in enumerate(exclusions, len(search_ids))
            if pattern
        }

    def of(self, kind: type) -> dict[int, Search]:
        """Return the searches of the given class, keyed by ID."""
        return {
            number: search
            for number, search in enumerate(self.searches)
            if isinstance(search, kind)
        }

    def scan(self, scope: int = _WHOLE_TEXT) -> Scan:
        """Build the offset scan configuration for the searches in a scope."""
        search_ids = self.scopes[scope]
        pattern_searches = {
            number: search
            for number, search in self.of(PatternSearch).items()
            if number in search_ids
        }
        patterns = {
            number: search.pattern for number, search in pattern_searches.items()
        }
        patterns |= {
            number: search.anchor
            for number, search in self.of(TokenSearch).items()
            if number in search_ids
        }
        exclusions = {search.unless_word_has for search in pattern_searches.values()}
        patterns |= {
            number: words_containing(pattern)
            for pattern, number in self.barring.items()
            if pattern in exclusions
        }
        needs_tokens = any(
            number not in pattern_searches or pattern_searches[number].has_tokens
            for number in search_ids
        )
        nested_scopes = [
            number for number in self.scopes if scope == _WHOLE_TEXT != number
        ]
        needs_keys = any(
            search.keeps_letters
            for number, search in self.of(PhraseSearch).items()
            if number in search_ids
        )
        return Scan(
            patterns,
            needs_tokens,
            {number: self.scan(number) for number in nested_scopes},
            needs_keys,
        )

    def applies(self, number: int) -> Column:
        """Return whether a search applies to the row's scope."""
        scopes = [
            scope for scope, search_ids in self.scopes.items() if number in search_ids
        ]
        return (
            lit(True) if len(scopes) == len(self.scopes) else col("scope").isin(scopes)
        )

    def setting(self, name: str, number: Column) -> Column:
        """Look up a setting by search ID and return it as an integer, or -1 if it is unset."""
        return _literal_at(
            [getattr(search, name, None) for search in self.searches], number
        )


def _literal_at(values: Iterable[int | None], index: Column) -> Column:
    """Index into integer literals, mapping None to -1. If all are equal, return a constant that Spark can fold."""
    values = [-1 if value is None else int(value) for value in values]
    return (
        get(lit(np.array(values, np.int32)), index)
        if len(set(values)) > 1
        else lit(max(values, default=-1))
    )


def _case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _range_struct(
    number: Column, start: Column, end: Column, first: Column, beyond: Column
) -> Column:
    """Build a struct with a match's search ID, character offsets and token range."""
    fields = {
        "number": number,
        "start_pos": start,
        "end_pos": end,
        "first": first,
        "beyond": beyond,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _token_range(number: Column, first: Column, last: Column) -> Column:
    return _range_struct(
        number, get("starts", first), get("ends", last), first, last + 1
    )


def _match_ranges(numbering: _SearchIndex) -> Column:
    """Return the ranges of matches that do not start in an excluded word, which is checked by binary search."""
    exclusion_ids = [
        numbering.barring.get(getattr(search, "unless_word_has", None))
        for search in numbering.searches
    ]
    search_ids = list(numbering.of(PatternSearch))

    def is_candidate(match: Column) -> Column:
        exclusion_id = _literal_at(exclusion_ids, match.pattern)
        start = match.start_pos

        def precedes(other: Column) -> Column:
            return (other.pattern < exclusion_id) | (
                (other.pattern == exclusion_id) & (other.start_pos <= start)
            )

        nearest_word = array(
            get("matches", count_leading(col("matches"), precedes) - 1)
        )
        is_excluded = exists(
            nearest_word,
            lambda word: word.pattern.eqNullSafe(exclusion_id) & (word.end_pos > start),
        )
        return match.pattern.isin(search_ids) & ((exclusion_id < 0) | ~is_excluded)

    def to_range(match: Column) -> Column:
        skip = numbering.setting("skip", match.pattern)
        has_tokens = numbering.setting("has_tokens", match.pattern) == 1
        start = match.start_pos + skip
        first = when(skip == 0, match.first).otherwise(
            count_leading(col("ends"), lambda end: end <= start)
        )
        return _range_struct(
            match.pattern,
            start,
            match.end_pos,
            when(has_tokens, first),
            when(has_tokens, match.beyond),
        )

    return transform(F.filter("matches", is_candidate), to_range)


def _anchored_ranges(numbering: _SearchIndex) -> Column:
    """Return the ranges of tokens at the configured offset from an anchor, extended left where requested."""
    searches = numbering.of(TokenSearch)
    predicates = {
        number: search.extend_left
        for number, search in searches.items()
        if search.extend_left
    }

    def find_range_start(last: Column, predicate: Callable[[Column], Column]) -> Column:
        def find_boundary(acc: Column, window_size: Column) -> Column:
            indices = sequence(greatest(last - window_size, lit(-1)), last - 1)
            boundaries = F.filter(
                indices, lambda index: (index < 0) | ~predicate(get("tokens", index))
            )
            return coalesce(acc, array_max(boundaries))

        return (
            aggregate(
                lit(np.int32(_WINDOW_SIZES)), lit(None).cast("int"), find_boundary
            )
            + 1
        )

    def get_target(anchor: Column) -> Column:
        last = anchor.first + numbering.setting("shift", anchor.pattern)
        return struct(anchor.pattern.alias("number"), last.alias("last"))

    def to_range(target: Column) -> Column:
        first = target.last
        for number, predicate in predicates.items():
            first = when(
                target.number == number, find_range_start(target.last, predicate)
            ).otherwise(first)
        return _token_range(target.number, first, target.last)

    targets = transform(
        F.filter("matches", lambda match: match.pattern.isin(list(searches))),
        get_target,
    )
    return transform(
        F.filter(targets, lambda target: target.last.between(0, size("tokens") - 1)),
        to_range,
    )


def _build_site(
    span: Column,
    numbering: _SearchIndex,
    slice_tokens: Callable[[Column, Column], Column],
) -> Column:
    """Attach the requested context tokens to a range. ``slice_tokens`` returns the tokens in a half-open range."""
    before, covered, after = (
        numbering.setting(side, span.number) for side in ("before", "covered", "after")
    )
    first, beyond = span.first, span.beyond
    return struct(
        *(span[name].alias(name) for name in ("number", "start_pos", "end_pos")),
        slice_tokens(greatest(first - before, lit(0)), first).alias("before"),
        slice_tokens(first, first + covered * (beyond - first)).alias("covered"),
        slice_tokens(beyond, least(beyond + after, size("tokens"))).alias("after"),
    )


def _find_sites(numbering: _SearchIndex) -> Column:
    """Return all candidate sites in a text that need no dictionary lookup."""

    def to_site(span: Column) -> Column:
        max_bytes = _MAX_BYTES_PER_CHARACTER * numbering.setting("longest", span.number)

        def get_token(index: Column) -> Column:
            token = get("tokens", index)
            return when((max_bytes < 0) | (octet_length(token) <= max_bytes), token)

        # Inside a lambda, ``slice`` would copy the text's entire token array on every call.
        def slice_tokens(start: Column, end: Column) -> Column:
            return when(
                start < end, transform(sequence(start, end - 1), get_token)
            ).when(start == end, array())

        return _build_site(span, numbering, slice_tokens)

    range_builders = {PatternSearch: _match_ranges, TokenSearch: _anchored_ranges}
    ranges = [
        build_ranges(numbering)
        for kind, build_ranges in range_builders.items()
        if numbering.of(kind)
    ]
    return (
        transform(concat(*ranges), to_site)
        if ranges
        else array().cast(f"array<{_SITE_SCHEMA}>")
    )


def _phrase_hash(kind: Column, first: Column, last: Column, length: Column) -> Column:
    return xxhash64(kind, first, length, when(length > 1, last))


def _bucket_and_bit() -> tuple[Column, Column]:
    return pmod("hash", lit(MAX_BUCKETS)).alias("entry_bucket"), shiftrightunsigned(
        "hash", 58
    ).cast("int")


def _phrase_words(entries_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse the entries of the given kinds into ``kind`` and ``words`` columns."""
    kind = substring_index("entry", ":", 1)
    words = split(substr("entry", F.length(kind) + 2), " ")
    return entries_df.filter(kind.isin(kinds)).select(
        kind.alias("kind"), words.alias("words")
    )


def _join_phrase_searches(
    steps_df: DataFrame, searches: Mapping[int, PhraseSearch], entries_df: DataFrame
) -> DataFrame:
    """Emit each token once per search ``number`` whose entries may start with its key. Sites get a null number."""
    step = col("step")
    search_ids = lit(np.int32(list(searches)))
    keyed_kinds = {
        number: search.kind
        for number, search in searches.items()
        if search.keeps_letters
    }
    unkeyed_ids = lit(
        [number for number in searches if number not in keyed_kinds]
    ).cast("array<int>")
    if keyed_kinds:
        keyed_ids = array_compact(
            array(
                *(
                    when(col("kind") == kind, number)
                    for number, kind in keyed_kinds.items()
                )
            )
        )
        first_words_df = (
            _phrase_words(entries_df, list(keyed_kinds.values()))
            .select(
                (word_key(col("words")[0]) % MAX_BUCKETS).alias("entry_key"),
                explode(keyed_ids).alias("number"),
            )
            .groupBy("entry_key")
            .agg(concat(collect_set("number"), unkeyed_ids).alias("numbers"))
        )
        steps_df = steps_df.join(
            broadcast(first_words_df),
            get("keys", step) % MAX_BUCKETS == col("entry_key"),
            "left",
        )
        search_ids = coalesce("numbers", unkeyed_ids)
    step_search_ids = when(step < 0, array(lit(None).cast("int"))).otherwise(search_ids)
    return steps_df.withColumn("number", explode(step_search_ids)).drop(
        "entry_key", "numbers"
    )


def _build_prefix_bitmaps(entries_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build each bucket's bitmap of phrase prefix hashes (``bits``) and maximum entry length (``most_words``)."""
    bucket, bit = _bucket_and_bit()
    return (
        _phrase_words(entries_df, kinds)
        .select(
            "kind",
            col("words")[0].alias("first"),
            size("words").alias("size"),
            posexplode("words"),
        )
        .withColumn(
            "hash", _phrase_hash(col("kind"), col("first"), col("col"), col("pos") + 1)
        )
        .groupBy(bucket)
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(
                "bits"
            ),
            F.max("size").alias("most_words"),
        )
    )


def _explode_sites(
    texts_df: DataFrame, numbering: _SearchIndex, entries_df: DataFrame | None
) -> DataFrame:
    """Emit one ``site`` row per element of ``sites`` and per token sequence that may be a dictionary phrase.

    Both come from a single loop so that the texts are scanned only once. Negative steps index the sites and the
    rest index the tokens. Generated code passes the text's arrays through the loop without copying them.
    """
    searches = numbering.of(PhraseSearch) if entries_df is not None else {}
    step = col("step")
    last_step = size("tokens") if searches else lit(0)
    steps_df = texts_df.withColumn("step", explode(sequence(-size("sites"), last_step)))
    precomputed_site = get("sites", -step - 1)
    if not searches:
        return steps_df.filter(step < 0).withColumn("site", precomputed_site)

    bitmaps_df = broadcast(
        _build_prefix_bitmaps(entries_df, [search.kind for search in searches.values()])
    )
    number, first, (bucket, bit) = col("number"), col("first"), _bucket_and_bit()

    def filter_by_prefix(df: DataFrame, length: Column) -> DataFrame:
        endpoints = get("tokens", first), get("tokens", first + length - 1)
        hash_cases = [
            (
                (number == i) & numbering.applies(i),
                _phrase_hash(lit(search.kind), *map(search.form, endpoints), length),
            )
            for i, search in searches.items()
        ]
        return (
            df.withColumn("hash", _case_when(hash_cases))
            .select("*", bucket)
            .join(bitmaps_df, "entry_bucket", "left")
            .filter((step < 0) | (getbit("bits", bit) == 1))
        )

    def slice_tokens(start: Column, end: Column) -> Column:
        return F.slice("tokens", start + 1, end - start)

    # A phrase's step is the index of its first token. Sites pass through as single-token sequences.
    tokens_df = _join_phrase_searches(steps_df, searches, entries_df).withColumn(
        "first", step
    )
    length = col("length")
    max_length = least("most_words", numbering.setting("max_tokens", number))
    is_valid_length = (length >= numbering.setting("min_tokens", number)) & (
        first + length <= size("tokens")
    )
    ngrams_df = (
        filter_by_prefix(tokens_df, lit(1))
        .select(
            *tokens_df.columns,
            explode(sequence(lit(1), when(step < 0, 1).otherwise(max_length))).alias(
                "length"
            ),
        )
        .filter((step < 0) | is_valid_length)
    )
    return (
        filter_by_prefix(ngrams_df, length)
        .withColumn("run", _token_range(number, first, first + length - 1))
        .withColumn(
            "site",
            when(step < 0, precomputed_site).otherwise(
                _build_site(col("run"), numbering, slice_tokens)
            ),
        )
    )


def find_candidates(
    docs_df: DataFrame,
    searches: Searches,
    entries_df: DataFrame | None = None,
    inner: Mapping[str, Searches] | None = None,
) -> DataFrame:
    """Return one row per candidate the named searches find in ``docs_df(doc_id, text)``, in one shuffle-free pass.

    Each row has the ``doc_id``, the ``search`` name, ``start_pos``, ``end_pos``, the ``matched`` text, and the
    context requested by the search. Rows with a null text or ``doc_id`` produce no candidates.

    Args:
        entries_df: The dictionary for :class:`PhraseSearch`, of any size. The ``entry`` format is ``kind:some words``.
        inner: Nested searches, keyed by outer search name. They treat each outer pattern match as a separate text,
            and their rows identify that match in the ``inside`` column.
    """
    numbering = _SearchIndex(searches, inner or {})
    texts_df = (
        scan_offsets(docs_df, numbering.scan())
        .withColumn("scope", coalesce("inside.pattern", lit(_WHOLE_TEXT)))
        .select(
            "*", *encode_fixed_width(col("text")), _find_sites(numbering).alias("sites")
        )
    )

    names = lit(numbering.names).cast("array<string>")
    site = col("site")
    inside = col("inside")
    start = site.start_pos
    lead = numbering.setting("lead", site.number)
    text = (col("is_ascii"), col("data"))

    def build_site_fields(number: Column, span: Column) -> list[Column]:
        return [
            get(names, number).alias("search"),
            *(span[name].alias(name) for name in SITE_FIELDS[1:]),
        ]

    candidate = struct(
        *build_site_fields(site.number, site),
        fixed_width_substring(*text, start, site.end_pos).alias("matched"),
        when(
            lead > 0,
            fixed_width_substring(*text, greatest(start - lead, lit(0)), start),
        ).alias("lead"),
        *(site[side].alias(side) for side in ("before", "covered", "after")),
        when(
            inside.isNotNull(), struct(*build_site_fields(inside.pattern, inside))
        ).alias("inside"),
    )
    # Spark would collapse a plain projection into the caller's lambdas, copying the whole text for each candidate.
    return _explode_sites(texts_df, numbering, entries_df).select(
        "doc_id", inline(array(candidate))
    )
